"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    unhex,
)


def to_valid_utf8(column: str = "text") -> Column:
    """Convert a column to valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def sha256_digest(value: Column) -> Column:
    """Return the 32-byte SHA-256 digest, used in place of full text as a join or grouping key."""
    return unhex(sha2(value, 256))


def null_safe_key(value: Column) -> Column:
    """Wrap a join key in a struct so that nulls compare equal."""
    return struct(value.alias("value"))


def pack_row(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``temp_cols`` without name collisions."""
    aliased_cols = (column.alias(name) for name, column in temp_cols.items())
    return df.select(struct("*").alias("row"), *aliased_cols)


def unpack_row(packed_df: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the input columns and append ``result_cols``, replacing any with the same name."""
    input_cols = (
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in result_cols
    )
    return packed_df.select(
        *(col("row")[name].alias(name) for name in input_cols), *result_cols
    )
