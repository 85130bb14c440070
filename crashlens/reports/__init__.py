"""Casualty statistics by time, street, road user and vehicle."""
