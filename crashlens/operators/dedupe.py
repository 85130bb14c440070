"""Deduplication by key. Each operator reduces map-side to avoid shuffling duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from crashlens.operators.frames import require


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, ordered by SQL sort expressions such as ``["age DESC"]``.

    Spark plans the rank filter as a group limit on both sides of the shuffle, so each task emits
    one row per key regardless of how many it read.
    """
    row_number = f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {', '.join(order_by)})"
    return (
        df.selectExpr("*", f"{row_number} AS _place")
        .filter("_place = 1")
        .drop("_place")
    )


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], prefer: Sequence[str] = ()
) -> DataFrame:
    """Keep one input row per key, dropping rows with a null in any key column.

    Rows are ordered by ``prefer``, with ties broken by the non-key columns: left to right,
    ascending, nulls last. The result is therefore independent of row order and partitioning.
    """
    valid_df = require(df, *key)
    value_cols = [column for column in df.columns if column not in key]
    if not value_cols:
        return valid_df.distinct()
    if len(value_cols) == 1 and not prefer:
        return valid_df.groupBy(*key).agg(F.min(value_cols[0]).alias(value_cols[0]))
    return first_per_key(
        valid_df, key, [*prefer, *(f"`{column}` NULLS LAST" for column in value_cols)]
    )


def column_max_per_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the column-wise maximum per key, dropping rows with a null in any key column."""
    valid_df = require(df, *key)
    max_exprs = [
        F.max(column).alias(column) for column in df.columns if column not in key
    ]
    return valid_df.groupBy(*key).agg(*max_exprs) if max_exprs else valid_df.distinct()


def nulls_last_struct(columns: Sequence[str]) -> Column:
    """Build a struct whose ``min`` aggregate selects the same row as ``deduplicate_by_key``."""
    fields = ", ".join(
        f"`{column}` IS NULL AS `no_{column}`, `{column}`" for column in columns
    )
    return expr(f"struct({fields})")
