"""Audits and profiles that report data quality issues and how the load handles them."""
