"""Detect accident bursts by sessionising the accidents in each grid cell with a one-day gap.

Spark's session windows require a watermark, which would drop a late report that connects two
sessions. Sessions are stored in a table instead, and each batch merges and recounts only those
it affects.

A cell's accidents on the same calendar day always belong to one session. Each cell is therefore
processed as one row per day or session, so its row count is bounded by the number of days,
regardless of accident volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, count_if, explode, expr, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from crashlens.functions.records import grid_cell, has_valid_coordinates
from crashlens.functions.times import SECONDS_PER_DAY, local_epoch_seconds
from crashlens.model import REPORT_NUMBER, REPORT_TIME
from crashlens.operators.frames import require, union_all
from crashlens.operators.joins import compute_key_ranges, lookup_join, prune_by_keys
from crashlens.runtime import temporary_tables
from crashlens.sources.store import TableStore
from crashlens.streaming.runner import start_job

_CELL_KEY = ["cell_x", "cell_y"]
_EVENTS_TABLE = "sightings"
_SESSIONS_TABLE = "runs"
_SESSION_SCHEMA = """cell_x INT, cell_y INT, first_time TIMESTAMP_NTZ, last_time TIMESTAMP_NTZ,
    accidents BIGINT, first_day INT, last_day INT"""


def _to_day_number(timestamp_col: str) -> Column:
    """Convert a timestamp to epoch days, as Parquet scans cannot skip pages by TIMESTAMP_NTZ."""
    return expr(f"unix_date(DATE({timestamp_col}))")


def _read_adjacent_sessions(store: TableStore, events: DataFrame) -> DataFrame:
    """Read stored sessions that are in the events' cells and within a day of their date ranges."""
    day_ranges = (
        key_range["day"] for key_range in compute_key_ranges(events.select("day"))
    )
    predicates = (
        f"first_day <= {max_day + 1} AND last_day >= {min_day - 1}"
        for min_day, max_day in day_ranges
    )
    return store.read(
        _SESSIONS_TABLE,
        events.select(*_CELL_KEY),
        expr(" OR ".join([*predicates, "false"])),
    )


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Add session bounds ``run_start`` and ``run_end``; keep only sessions with a new interval."""
    cell_window = Window.partitionBy(*_CELL_KEY).orderBy("first_time", "last_time")
    preceding_window = cell_window.rowsBetween(Window.unboundedPreceding, -1)
    max_previous_end = F.max(local_epoch_seconds("last_time")).over(preceding_window)
    session_window = Window.partitionBy(*_CELL_KEY, "run")
    return (
        intervals.withColumn(
            "starts_run",
            local_epoch_seconds("first_time") - max_previous_end > SECONDS_PER_DAY,
        )
        .withColumn("run", count_if("starts_run").over(cell_window))
        .withColumns(
            {
                "run_start": F.min("first_time").over(session_window),
                "run_end": F.max("last_time").over(session_window),
                "touched": F.max("is_new").over(session_window),
            }
        )
        .filter("touched")
    )


def apply_sightings(store: TableStore, batch: DataFrame) -> None:
    """Append a batch of events and upsert the sessions that it extends, merges or starts."""
    store.ensure(_SESSIONS_TABLE, _SESSION_SCHEMA)
    new_events = store.append(
        _EVENTS_TABLE, batch.distinct().sortWithinPartitions("day")
    )
    daily_intervals = new_events.groupBy(*_CELL_KEY, "day").agg(
        F.min(REPORT_TIME).alias("first_time"),
        F.max(REPORT_TIME).alias("last_time"),
        lit(True).alias("is_new"),
    )
    with temporary_tables(store.spark) as materialize:
        intervals = materialize(
            _merge_intervals(
                union_all([daily_intervals, _read_adjacent_sessions(store, new_events)])
            )
        )
        bounds = intervals.selectExpr(
            *_CELL_KEY, "run_start AS first_time", "run_end AS last_time"
        )
        sessions = bounds.distinct()
        day_bounds = {
            "first_day": _to_day_number("first_time"),
            "last_day": _to_day_number("last_time"),
        }
        session_days = materialize(
            sessions.withColumn("day", explode(sequence(*day_bounds.values())))
        )
        join_key = [*_CELL_KEY, "day"]
        events = prune_by_keys(
            store.read(_EVENTS_TABLE), session_days.select(*join_key), stored_by=["day"]
        )
        updated_sessions = (
            lookup_join(events, session_days, join_key)
            .groupBy(*sessions.columns)
            .agg(count_distinct(REPORT_NUMBER).alias("accidents"))
            .withColumns(day_bounds)
        )
        session_key = ["first_time", *_CELL_KEY]
        obsolete_keys = intervals.filter(
            "is_new IS NULL AND first_time != run_start"
        ).select(*session_key)
        store.upsert(
            _SESSIONS_TABLE, updated_sessions, session_key, removed=obsolete_keys
        )


def start_accident_bursts(
    reports: DataFrame, job_dir: str, every: str | None = None, cell_metres: int = 1000
) -> StreamingQuery:
    """Maintain the accident sessions of each grid cell. Read them with ``get_accident_bursts``."""
    geolocated = require(
        reports.filter(has_valid_coordinates()), REPORT_NUMBER, REPORT_TIME
    )
    day = _to_day_number(REPORT_TIME).alias("day")
    events = geolocated.select(*grid_cell(cell_metres), day, REPORT_TIME, REPORT_NUMBER)
    return start_job(events, job_dir, apply_sightings, every)


def get_accident_bursts(store: TableStore, min_accidents: int = 2) -> DataFrame:
    """Return sessions with at least ``min_accidents``. Smaller ones stay stored, as they may grow."""
    return (
        store.read(_SESSIONS_TABLE)
        .filter(f"accidents >= {min_accidents}")
        .drop("first_day", "last_day")
    )
