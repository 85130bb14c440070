"""Readers and writers for CSV exports, the line archive, feed tables and the table store."""
