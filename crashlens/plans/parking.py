"""An incremental load that buffers child rows arriving before their parent report.

A plain incremental load drops these rows as orphans. This one holds them in ``<table>_waiting``
and moves them to the target table in the batch that contains the report.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import MAXYEAR, datetime
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, explode, expr, lit
from pyspark.sql.types import StructType

from crashlens.model import (
    CHILD_TABLES,
    FEEDS,
    RECEIVED_AT,
    REPORT_NUMBER,
    REPORTS,
    Feed,
    Table,
)
from crashlens.operators.dedupe import deduplicate_by_key
from crashlens.operators.frames import union_all
from crashlens.operators.joins import prune_by_keys, salted_join
from crashlens.plans.incremental import insert_if_absent, read_candidate_rows
from crashlens.runtime import (
    run_in_parallel,
    session_settings,
    small_tasks,
    temporary_tables,
)
from crashlens.sources.store import TableStore
from crashlens.warehouse import FeedWarehouse

# Feed batches keyed by the calendar year in which they were received.
Batches = Mapping[int, FeedWarehouse]

ROUTES_TABLE = "child_routes"
_ROUTE_SCHEMA = (
    StructType()
    .add("table_name", "string")
    .add("batch_year", "integer")
    .add("route", "string")
)
_LOADED_ROUTES = ("loaded_at_once", "replayed")
_PENDING_ROUTES = ("parked", "left_waiting")
_ROUTE_SQL = """CASE WHEN report_year <= batch_year THEN IF(is_new, 'loaded_at_once', 'replayed')
                 ELSE IF(is_new, 'parked', 'left_waiting') END AS route"""

# A small task keeps one writer open per year and route, and only sorts its rows above this limit.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


def pending_table_name(table: Table) -> str:
    return f"{table.name}_waiting"


def _write_routes(
    store: TableStore,
    table: Table,
    feeds: FeedWarehouse,
    child_df: DataFrame,
    reports_df: DataFrame,
) -> dict[str, str]:
    """Route child rows by ``report_year``, write them and return a folder per ``<year>_<route>``."""
    joined_df = salted_join(
        child_df, reports_df.hint("merge"), feeds.skew(table, REPORT_NUMBER), "left"
    )
    routed_df = joined_df.selectExpr(
        *table.columns, f"'{table.name}' AS table_name", "batch_year", _ROUTE_SQL
    )
    partition_key = concat_ws("_", "batch_year", "route")
    return store.write_parts(
        table.name, routed_df.withColumn("part", partition_key), "part"
    )


def _union_yearly_candidates(batches: Batches, table: Table) -> DataFrame:
    return union_all(
        batch.offered(table).withColumn("batch_year", lit(year))
        for year, batch in batches.items()
    )


def _union_new_and_pending_children(
    store: TableStore, table: Table, batches: Batches
) -> DataFrame:
    """Union incoming and pending child rows, assigning the pending rows to the earliest batch."""
    first_year = min(batches)
    for name in (table.name, pending_table_name(table)):
        store.ensure(name, batches[first_year].offered(table).schema)
    incoming_df = _union_yearly_candidates(batches, table).selectExpr(
        "*", "true AS is_new"
    )
    return incoming_df.union(
        store.read(pending_table_name(table)).selectExpr("*", f"{first_year}", "false")
    )


def _get_first_report_years(
    store: TableStore, batches: Batches, report_keys: DataFrame
) -> DataFrame:
    """Return the first batch year in which each report is available.

    Stored reports that are not in ``report_keys`` may be omitted.
    """
    first_year = min(batches)
    store.ensure(REPORTS.name, batches[first_year].offered(REPORTS).schema)
    incoming_df = _union_yearly_candidates(batches, REPORTS).select(
        REPORT_NUMBER, "batch_year"
    )
    stored_df = read_candidate_rows(store, REPORTS, report_keys).select(
        REPORT_NUMBER, lit(first_year)
    )
    return deduplicate_by_key(incoming_df.union(stored_df), REPORTS.key).toDF(
        REPORT_NUMBER, "report_year"
    )


def _route_children(
    store: TableStore, feeds: FeedWarehouse, batches: Batches
) -> dict[Table, dict[str, str]]:
    """Route each new child row in its first batch, and pending rows in the earliest batch.

    All batches share one pass per table, so no batch has to read back keys written by another.
    """
    candidates = {
        table: _union_new_and_pending_children(store, table, batches)
        for table in CHILD_TABLES
    }
    report_keys = union_all(df.select(REPORT_NUMBER) for df in candidates.values())
    report_years = _get_first_report_years(store, batches, report_keys)

    def route_table(reports_df: DataFrame, table: Table) -> dict[str, str]:
        # Rows already pending or loaded take precedence over their duplicates in these batches.
        deduped_df = deduplicate_by_key(
            candidates[table], table.key, prefer=["batch_year", "is_new"]
        )
        stored_df = read_candidate_rows(
            store, table, candidates[table].filter("is_new")
        )
        child_df = deduped_df.join(stored_df, list(table.key), "left_anti")
        return _write_routes(store, table, feeds, child_df, reports_df)

    with (
        temporary_tables(store.spark) as write_temp,
        small_tasks(report_keys, report_years),
        session_settings(store.spark, _CONCURRENT_WRITERS_CONF),
    ):
        route_folders = run_in_parallel(
            store.spark, partial(route_table, write_temp(report_years)), CHILD_TABLES
        )
    return dict(zip(CHILD_TABLES, route_folders))


def _replay_pending_children(
    store: TableStore,
    table: Table,
    feeds: FeedWarehouse,
    new_reports_df: DataFrame,
    year: int,
) -> dict[str, str]:
    """Reroute pending child rows. Only newly inserted reports can resolve them."""
    if not store.folders(pending_table_name(table)):
        return {}
    pending_df = store.read(pending_table_name(table))
    child_df = pending_df.selectExpr("*", f"{year} AS batch_year", "false AS is_new")
    pruned_df = prune_by_keys(new_reports_df, pending_df.select(REPORT_NUMBER))
    reports_df = pruned_df.selectExpr(REPORT_NUMBER, f"{year} AS report_year")
    return _write_routes(store, table, feeds, child_df, reports_df)


def _load_batch(
    store: TableStore,
    feeds: FeedWarehouse,
    batches: Batches,
    route_folders: Mapping[Table, dict[str, str]],
    year: int,
) -> None:
    """Insert a year's reports, register its loaded and pending child partitions, and commit."""
    new_reports_df = insert_if_absent(store, REPORTS, batches[year])

    def register_partitions(table: Table) -> list[str]:
        folders, schema = route_folders[table], batches[year].offered(table).schema
        if year > min(batches):
            folders = folders | _replay_pending_children(
                store, table, feeds, new_reports_df, year
            )
        loaded = [
            folders[key]
            for route in _LOADED_ROUTES
            if (key := f"{year}_{route}") in folders
        ]
        pending = [
            folders[key]
            for route in _PENDING_ROUTES
            if (key := f"{year}_{route}") in folders
        ]
        store.define(table.name, schema, [*store.folders(table.name), *loaded])
        store.define(pending_table_name(table), schema, pending)
        return [*loaded, *pending]

    new_folders = run_in_parallel(store.spark, register_partitions, CHILD_TABLES)
    store.define(
        ROUTES_TABLE,
        _ROUTE_SCHEMA,
        [*store.folders(ROUTES_TABLE), *chain(*new_folders)],
    )
    store.commit(years=[*store.notes.get("years", []), year])


def _load_batches(store: TableStore, feeds: FeedWarehouse, batches: Batches) -> None:
    loaded_years = store.notes.get("years", [])
    pending_batches = {
        year: batch for year, batch in batches.items() if year not in loaded_years
    }
    if not pending_batches:
        return
    route_folders = _route_children(store, feeds, pending_batches)
    for year in sorted(pending_batches):
        _load_batch(store, feeds, pending_batches, route_folders, year)


def load_year(store: TableStore, feeds: FeedWarehouse, year: int) -> None:
    """Load and commit the rows received in one calendar year. Skips a year already loaded."""
    next_year = datetime(year + 1, 1, 1) if year < MAXYEAR else None
    batch = feeds.received(since=datetime(year, 1, 1), before=next_year)
    _load_batches(store, feeds, {year: batch})


def _list_partition_years(rows: DataFrame) -> set[int]:
    """Parse the ``batch_year`` partition values from file paths, without reading any rows."""
    return {
        int(path.split("/")[-2].removeprefix("batch_year="))
        for path in rows.inputFiles()
    }


def load_all_years(store: TableStore, feeds: FeedWarehouse) -> None:
    """Load all yearly batches, oldest first. Each feed is partitioned by year in a single pass."""
    with temporary_tables(store.spark) as write_temp:

        def partition_by_year(feed: Feed) -> DataFrame:
            staged_df = feeds.staged(feed).withColumn("batch_year", F.year(RECEIVED_AT))
            return write_temp(staged_df, partition_by="batch_year")

        feed_dfs = dict(
            zip(FEEDS, run_in_parallel(store.spark, partition_by_year, FEEDS))
        )
        batches = {}
        for year in sorted(set().union(*map(_list_partition_years, feed_dfs.values()))):
            batch = {
                feed: df.filter(f"batch_year = {year}") for feed, df in feed_dfs.items()
            }
            batches[year] = FeedWarehouse(store.spark, batch.__getitem__)
        _load_batches(store, feeds, batches)


def summarize_child_routes(store: TableStore) -> DataFrame:
    """Count rows by route for each child table and loaded year."""
    table_years_df = (
        store.spark.range(0, 1, 1, 1)
        .select(
            explode(lit([table.name for table in CHILD_TABLES])).alias("table_name")
        )
        .withColumn(
            "batch_year", explode(lit(store.notes.get("years", [])).cast("array<int>"))
        )
    )
    routes_df = union_all(
        [table_years_df, store.scan(_ROUTE_SCHEMA, store.folders(ROUTES_TABLE))]
    )
    return routes_df.groupBy("table_name", "batch_year").agg(
        expr("count_if(route = 'loaded_at_once') AS loaded_at_once"),
        expr("count_if(route = 'parked') AS parked"),
        expr("count_if(route = 'replayed') AS replayed"),
        count_if(col("route").isin(*_PENDING_ROUTES)).alias("still_waiting"),
    )
