"""A monthly casualty summary, refreshed incrementally for late-arriving rows and corrections."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crashlens.functions.times import month_start
from crashlens.model import (
    PEOPLE,
    RECEIVED_AT,
    REPORT_NUMBER,
    REPORT_TIME,
    REPORTS,
    Table,
)
from crashlens.operators.frames import require, union_all
from crashlens.operators.joins import prefilter, salted_join
from crashlens.runtime import run_in_parallel, materialize
from crashlens.sources.store import TableStore
from crashlens.views import accidents, build_casualty_aggregates
from crashlens.warehouse import FeedWarehouse, Warehouse

SUMMARY_TABLE = "monthly_casualties"
_SCHEMA = "accident_month DATE, accidents BIGINT, people BIGINT, deaths BIGINT"
_COUNT_COLUMNS = ("accidents", "people", "deaths")
_INPUT_TABLES = (REPORTS, PEOPLE)


def monthly_casualties(warehouse: Warehouse) -> DataFrame:
    """Count ``accidents``, ``people`` and ``deaths`` per ``accident_month``."""
    dated_df = require(accidents(warehouse, [REPORT_TIME]), REPORT_TIME)
    return dated_df.groupBy(month_start(REPORT_TIME).alias("accident_month")).agg(
        *build_casualty_aggregates()
    )


def _deliveries(feeds: FeedWarehouse, column: str) -> DataFrame:
    return union_all(feeds.staged(table.feed).select(column) for table in _INPUT_TABLES)


def _compute_monthly_deltas(feeds: FeedWarehouse, since: datetime) -> DataFrame:
    """Return signed monthly count deltas for rows received at or after ``since``.

    Only the affected reports are recomputed: their previous counts are retracted and their
    current counts are added.
    """
    affected_keys = materialize(
        _deliveries(feeds.received(since=since), REPORT_NUMBER).distinct()
    )

    def read_affected_rows(table: Table) -> DataFrame:
        df = prefilter(
            feeds.staged(table.feed).select(*table.columns, RECEIVED_AT), affected_keys
        )
        skew = feeds.skew(table, REPORT_NUMBER)
        if skew.hot:
            # Deduplicate hot-key rows, since exact duplicates would all get the same salt.
            df = df.filter(~skew.is_hot()).union(df.filter(skew.is_hot()).distinct())
        return materialize(salted_join(df, affected_keys, skew, "left_semi"))

    affected_dfs = run_in_parallel(feeds.spark, read_affected_rows, _INPUT_TABLES)
    staged_by_feed = {table.feed: df for table, df in zip(_INPUT_TABLES, affected_dfs)}
    affected_feeds = FeedWarehouse(feeds.spark, staged_by_feed.__getitem__)
    retractions_df = monthly_casualties(
        affected_feeds.received(before=since)
    ).selectExpr("accident_month", *(f"-{name} AS {name}" for name in _COUNT_COLUMNS))
    return monthly_casualties(affected_feeds).union(retractions_df)


def _overwrite_month_partitions(store: TableStore, refreshed_df: DataFrame) -> None:
    """Write new partitions for added and changed months, and reuse those of unchanged months."""
    schema = StructType.fromDDL(_SCHEMA)
    changed_df = refreshed_df.filter("refresh_action IN ('added', 'changed')").select(
        *schema.names
    )
    repartitioned_df = changed_df.repartition(
        store.spark.sparkContext.defaultParallelism, "accident_month"
    )
    folders = store.write_parts(SUMMARY_TABLE, repartitioned_df, "accident_month")
    unchanged_df = refreshed_df.filter("refresh_action = 'unchanged'")
    for (month,) in unchanged_df.selectExpr("STRING(accident_month)").collect():
        folders[month] = store.notes["month_folders"][month]
    store.define(SUMMARY_TABLE, schema, sorted(folders.values()))
    store.notes["month_folders"] = folders


def refresh_monthly_casualties(
    store: TableStore, feeds: FeedWarehouse, before: datetime | None = None
) -> DataFrame:
    """Refresh the stored summary with rows received earlier than ``before`` (default: all rows).

    Progress is tracked by a watermark in the store; the first call builds the full summary. Returns
    each month with its new counts and a ``refresh_action``: added, removed, changed or unchanged.
    """
    watermark = store.notes.get("summarised_before")
    since = datetime.fromisoformat(watermark) if watermark else None
    if before is None:
        max_received_at = (
            _deliveries(feeds, RECEIVED_AT).agg(F.max(RECEIVED_AT)).first()[0]
        )
        before = (max_received_at or datetime.min) + timedelta(microseconds=1)
    before = max(before, since or before)
    feeds = feeds.received(before=before)

    store.ensure(SUMMARY_TABLE, _SCHEMA)
    counts_sql = f"struct({', '.join(_COUNT_COLUMNS)})"
    stored_df = store.read(SUMMARY_TABLE).selectExpr("*", f"{counts_sql} AS old")
    deltas_df = (
        _compute_monthly_deltas(feeds, since) if since else monthly_casualties(feeds)
    )
    totals_df = (
        union_all([stored_df, deltas_df])
        .groupBy("accident_month")
        .agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            F.max("old").alias("old"),
        )
    )
    action_sql = f"""CASE WHEN old IS NULL THEN 'added'
                      WHEN accidents = 0 THEN 'removed'
                      WHEN old = {counts_sql} THEN 'unchanged'
                      ELSE 'changed' END AS refresh_action"""
    refreshed_df = materialize(
        totals_df.selectExpr("accident_month", *_COUNT_COLUMNS, action_sql)
    )
    _overwrite_month_partitions(store, refreshed_df)
    store.commit(summarised_before=before.isoformat())
    return refreshed_df
