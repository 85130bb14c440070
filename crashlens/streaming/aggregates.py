"""Stateful streaming aggregations. Spark manages the state, and changed rows are upserted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from crashlens.functions.times import SECONDS_PER_DAY, local_epoch_micros
from crashlens.model import (
    DISTRICT,
    RECEIVED_AT,
    REPORT_NUMBER,
    REPORT_TIME,
    REPORTS,
    STREET_ID,
    STREET_NAME,
)
from crashlens.operators.dedupe import nulls_last_struct
from crashlens.operators.frames import require, union_all
from crashlens.streaming.runner import start_job

FIRST_DELIVERIES = "first_deliveries"
STREET_COUNTS = "street_counts"
DISTRICT_WINDOWS = "district_windows"


def _start_upserts(
    updates: DataFrame, job_dir: str, table: str, key: Sequence[str], every: str | None
) -> StreamingQuery:
    return start_job(
        updates, job_dir, lambda store, batch: store.upsert(table, batch, key), every
    )


def start_first_deliveries(
    reports: DataFrame, job_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``first_deliveries``: each report's earliest row, however late duplicates arrive."""
    earliest_record = F.min(
        nulls_last_struct([RECEIVED_AT, *REPORTS.attributes])
    ).alias("first")
    updates = (
        require(reports, REPORT_NUMBER).groupBy(REPORT_NUMBER).agg(earliest_record)
    )
    columns = [f"first.{name}" for name in (*REPORTS.attributes, RECEIVED_AT)]
    updates = updates.select(REPORT_NUMBER, *columns)
    return _start_upserts(updates, job_dir, FIRST_DELIVERIES, REPORTS.key, every)


def start_street_counts(
    locations: DataFrame, job_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``street_counts``: each street's distinct report count, name and last arrival time.

    Rows are deduplicated by street and report for the count only. The name and time use all rows.
    """
    valid_locations = require(locations, STREET_ID, REPORT_NUMBER)
    street_reports = valid_locations.select(STREET_ID, REPORT_NUMBER).dropDuplicates()
    updates = (
        union_all(
            [
                street_reports,
                valid_locations.select(STREET_ID, STREET_NAME, RECEIVED_AT),
            ]
        )
        .groupBy(STREET_ID)
        .agg(
            F.max(STREET_NAME).alias(STREET_NAME),
            count(REPORT_NUMBER).alias("accidents"),
            F.max(RECEIVED_AT).alias("last_received"),
        )
    )
    return _start_upserts(updates, job_dir, STREET_COUNTS, [STREET_ID], every)


def start_district_windows(
    reports: DataFrame,
    job_dir: str,
    every: str | None = None,
    window_days: int = 7,
    late_after_days: int = 30,
) -> StreamingQuery:
    """Maintain ``district_windows``: accident counts per district in windows sliding by one day.

    An accident is late if none of its records arrived on time. The late count is therefore the
    distinct total minus the distinct on-time count. Both of those counts increase monotonically,
    regardless of the order in which records are processed.
    """
    event_key = [REPORT_NUMBER, DISTRICT, REPORT_TIME]
    delay_micros = local_epoch_micros(RECEIVED_AT) - local_epoch_micros(REPORT_TIME)
    is_on_time = delay_micros <= late_after_days * SECONDS_PER_DAY * 1_000_000
    tags = when(is_on_time, lit(["seen", "in time"])).otherwise(lit(["seen"]))
    tagged_events = require(reports, *event_key).select(
        *event_key, explode(tags).alias("mark")
    )
    window_counts = (
        tagged_events.dropDuplicates()
        .withColumn("days_in", expr(f"explode(sequence(0, {window_days - 1}))"))
        .groupBy(DISTRICT, expr(f"date_sub(DATE({REPORT_TIME}), days_in) AS first_day"))
        .agg(
            expr("count_if(mark = 'seen') AS seen"),
            expr("count_if(mark != 'seen') AS in_time"),
        )
    )
    updates = window_counts.selectExpr(
        DISTRICT,
        "CAST(first_day AS TIMESTAMP_NTZ) AS window_start",
        f"CAST(first_day + {window_days} AS TIMESTAMP_NTZ) AS window_end",
        "in_time AS on_time_events",
        "seen - in_time AS late_events",
    )
    return _start_upserts(
        updates, job_dir, DISTRICT_WINDOWS, [DISTRICT, "window_start"], every
    )
