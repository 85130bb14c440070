"""Version history (SCD Type 2) of reports across deliveries, for reproducing past figures."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_date

from crashlens.functions.times import time_literal
from crashlens.model import RECEIVED_AT, REPORT_NUMBER, REPORTS
from crashlens.operators.dedupe import deduplicate_by_key
from crashlens.operators.ordering import (
    RunningAggregate,
    add_grouped_running_aggregates,
)
from crashlens.warehouse import FeedWarehouse


def report_versions(feeds: FeedWarehouse) -> DataFrame:
    """Return one row per report and ``version``, effective from ``valid_from`` until ``valid_to``.

    A delivery starts a new version if any value differs from the previous delivery. A report's
    validity intervals are contiguous, and its latest version has a null ``valid_to``.
    """
    delivery_key = [REPORT_NUMBER, RECEIVED_AT]
    staged = feeds.staged(REPORTS.feed).select(*delivery_key, *REPORTS.attributes)
    deliveries = deduplicate_by_key(staged, delivery_key).select(
        *delivery_key, struct(*REPORTS.attributes).alias("content")
    )

    def add_report_aggregates(df: DataFrame, **aggs: RunningAggregate) -> DataFrame:
        skew = feeds.skew(REPORTS, REPORT_NUMBER)
        return add_grouped_running_aggregates(
            df, skew, [RECEIVED_AT], to_date(RECEIVED_AT), **aggs
        )

    with_previous = add_report_aggregates(
        deliveries, before=RunningAggregate(F.max, struct(RECEIVED_AT, "content"))
    )
    changes = with_previous.filter("NOT before.content <=> content").drop("before")
    versions = add_report_aggregates(
        changes,
        earlier=RunningAggregate(F.sum, lit(1)),
        valid_to=RunningAggregate(F.min, RECEIVED_AT, after=True),
    )
    return versions.selectExpr(
        REPORT_NUMBER,
        "content.*",
        "INT(coalesce(earlier, 0) + 1) AS version",
        f"{RECEIVED_AT} AS valid_from",
        "valid_to",
    )


def reports_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the reports as they were known at ``as_of``."""
    as_of_ts = time_literal(as_of)
    not_expired = col("valid_to").isNull() | (col("valid_to") > as_of_ts)
    return versions.filter((col("valid_from") <= as_of_ts) & not_expired).select(
        *REPORTS.columns
    )
