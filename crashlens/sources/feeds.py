"""Feed tables: historical exports, parsed into columns, with an ingestion timestamp."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crashlens.functions.times import parse_time, time_literal
from crashlens.model import RECEIVED_AT, REPORT_TIME, Feed


def raw_feed_schema(feed: Feed) -> str:
    """Return the DDL schema of the columns used from a feed, with the accident time as a string."""
    types = {
        name: "string" if name == REPORT_TIME else dtype
        for name, dtype in feed.types.items()
    }
    types[RECEIVED_AT] = "timestamp_ntz"
    return ", ".join(f"{name} {dtype}" for name, dtype in types.items())


def read_raw_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a raw feed table, omitting its unused columns."""
    return spark.read.schema(raw_feed_schema(feed)).parquet(
        f"{data_dir}/{feed.name}.parquet"
    )


def stage_raw_feed(df: DataFrame) -> DataFrame:
    """Convert a raw feed DataFrame, batch or streaming, to the staging column types."""
    if REPORT_TIME in df.columns:
        return df.withColumn(REPORT_TIME, parse_time(REPORT_TIME))
    return df


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed table with staging column types, plus ``received_at``."""
    return stage_raw_feed(read_raw_feed(spark, data_dir, feed))


def received_between(
    df: DataFrame, since: datetime | None, before: datetime | None
) -> DataFrame:
    """Filter to rows received in ``[since, before)``. Either bound may be None."""
    if since:
        df = df.filter(col(RECEIVED_AT) >= time_literal(since))
    if before:
        df = df.filter(col(RECEIVED_AT) < time_literal(before))
    return df
