"""Literal columns for small lookup tables, such as fitted model parameters."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def constant_map(entries: dict, value_type: str) -> Column:
    """Build a string-keyed map literal, sent to the JVM as one JSON string and parsed only once."""
    return from_json(lit(json.dumps(entries)), f"MAP<STRING, {value_type}>")
