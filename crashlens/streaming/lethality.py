"""Incrementally maintain the hourly lethality report from out-of-order report and person records.

A later record can replace a person or move a report to another hour. That requires retracting
earlier contributions, which Spark's streaming aggregations do not support. Each batch therefore
propagates its deltas through three tables: people, per-report counts and hourly totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from crashlens.model import (
    DEAD,
    PEOPLE,
    PERSON_NUMBER,
    REPORT_NUMBER,
    REPORT_TIME,
    SEVERITY,
)
from crashlens.operators.dedupe import nulls_last_struct, deduplicate_by_key
from crashlens.operators.frames import require, union_all
from crashlens.reports.charts import lethality_by_hour
from crashlens.runtime import temporary_tables
from crashlens.sources.store import TableStore
from crashlens.streaming.runner import start_job

HOURLY_LETHALITY = "hourly_lethality"
_PEOPLE_TABLE = "people"
_REPORT_COUNTS_TABLE = "report_tallies"


def _upsert_people(store: TableStore, incoming: DataFrame) -> DataFrame:
    """Upsert person rows that are new or sort before the stored row; return their count deltas."""
    people = deduplicate_by_key(incoming, PEOPLE.key).select(
        *PEOPLE.key, nulls_last_struct(PEOPLE.attributes).alias("row")
    )
    store.ensure(_PEOPLE_TABLE, people.schema)
    existing = store.read(_PEOPLE_TABLE, matching=incoming.select(*PEOPLE.key))
    joined = people.join(
        existing.selectExpr(*PEOPLE.key, "row AS old"), list(PEOPLE.key), "left"
    )
    updates = joined.filter("old IS NULL OR row < old").selectExpr(
        *PEOPLE.key,
        "row",
        "BIGINT(old IS NULL) AS people",
        f"BIGINT(row.{SEVERITY} <=> {DEAD}) - BIGINT(old.{SEVERITY} <=> {DEAD}) AS deaths",
    )
    return store.upsert(_PEOPLE_TABLE, updates, PEOPLE.key).select(
        REPORT_NUMBER, "people", "deaths"
    )


def _update_report_counts(store: TableStore, updates: DataFrame) -> DataFrame:
    """Merge new times and deltas into the per-report counts; return them with ``old`` values."""
    store.ensure(_REPORT_COUNTS_TABLE, updates.schema)
    existing = store.read(_REPORT_COUNTS_TABLE, matching=updates.select(REPORT_NUMBER))
    existing = existing.withColumn("old", struct(REPORT_TIME, "people", "deaths"))
    report_counts = (
        union_all([updates, existing])
        .groupBy(REPORT_NUMBER)
        .agg(
            F.min(REPORT_TIME).alias(REPORT_TIME),
            F.sum("people").alias("people"),
            F.sum("deaths").alias("deaths"),
            F.max("old").alias("old"),
        )
    )
    return store.upsert(_REPORT_COUNTS_TABLE, report_counts, [REPORT_NUMBER])


def _update_hourly_lethality(store: TableStore, report_counts: DataFrame) -> None:
    deltas = report_counts.selectExpr(f"""stack(2, hour({REPORT_TIME}), people, deaths,
                     hour(old.{REPORT_TIME}), -old.people, -old.deaths)
            AS (hora_dia, people, deaths)""")
    if HOURLY_LETHALITY in store:
        deltas = deltas.union(store.read(HOURLY_LETHALITY).drop("letalidade_por_mil"))
    store.replace(HOURLY_LETHALITY, lethality_by_hour(deltas))


def apply_deliveries(store: TableStore, batch: DataFrame) -> None:
    """Update all three tables from a batch containing both report times and person records."""
    with temporary_tables(store.spark) as materialize:
        batch = materialize(batch)
        count_deltas = _upsert_people(
            store, require(batch, PERSON_NUMBER).select(*PEOPLE.columns)
        )
        report_times = require(batch, REPORT_TIME).select(REPORT_NUMBER, REPORT_TIME)
        _update_hourly_lethality(
            store, _update_report_counts(store, union_all([report_times, count_deltas]))
        )


def start_hourly_lethality(
    reports: DataFrame, people: DataFrame, job_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``hourly_lethality`` so it matches the batch report over all data received."""
    combined = union_all(
        [reports.select(REPORT_NUMBER, REPORT_TIME), people.select(*PEOPLE.columns)]
    )
    return start_job(require(combined, REPORT_NUMBER), job_dir, apply_deliveries, every)
