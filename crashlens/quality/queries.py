"""Entry points for data quality audits of a data directory's feed tables and line archive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crashlens.model import (
    CODE_TABLES,
    DIMENSION_TABLES,
    FEEDS,
    REPORT_FEED,
    TABLES,
    Table,
)
from crashlens.operators.frames import union_all
from crashlens.quality import conflicts, duplicates, feeds, files, keys
from crashlens.runtime import (
    Materializer,
    run_in_parallel,
    materialize_in_small_tasks,
    new_temp_path,
    small_tasks,
    temporary_tables,
)
from crashlens.sources.archive import read_archive, restore_folder
from crashlens.sources.exports import stage_exports
from crashlens.sources.feeds import read_raw_feed
from crashlens.sources.store import TableStore
from crashlens.warehouse import FeedWarehouse


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed rows by outcome: null key, orphan, duplicate, conflicting version or loaded."""
    with FeedWarehouse.open(spark, data_dir).in_small_scans() as warehouse:
        return conflicts.load_reconciliation(warehouse)


def key_conflict_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact keys with conflicting versions and the fields that differ."""
    return conflicts.key_conflicts(FeedWarehouse.open(spark, data_dir))


def dimension_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loaded and most frequent descriptions of each code that has more than one."""
    return conflicts.label_conflicts(FeedWarehouse.open(spark, data_dir))


def corrected_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deaths per year that the load misses or wrongly retains, given later corrections."""
    return conflicts.corrected_deaths(FeedWarehouse.open(spark, data_dir))


def fatality_flag_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports whose fatality flag disagrees with the severities of the people involved."""
    return conflicts.fatality_flag_mismatches(FeedWarehouse.open(spark, data_dir))


def street_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of streets in the same neighbourhood whose names are spelling variants."""
    return duplicates.street_name_variants(FeedWarehouse.open(spark, data_dir))


def double_reported_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of reports that probably describe the same accident."""
    return duplicates.double_reported_accidents(FeedWarehouse.open(spark, data_dir))


def approx_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the delay from accident to report arrival, per district."""
    return feeds.delivery_delays(FeedWarehouse.open(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate row counts for hot join keys: catch-all report numbers and dominant streets."""
    return feeds.find_heavy_hitters(FeedWarehouse.open(spark, data_dir))


def timestamp_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accident timestamps by delivery month and format."""
    return feeds.timestamp_formats(read_raw_feed(spark, data_dir, REPORT_FEED))


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each used feed column: null, blank and distinct counts, max length and mode."""
    return feeds.column_profile(
        {feed: read_raw_feed(spark, data_dir, feed) for feed in FEEDS}
    )


def export_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw file with its feed, delimiter, field count and size."""
    return files.file_manifest(read_archive(spark, data_dir))


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the lines that staging skips, with file name, line number and reason."""
    store = TableStore(spark, new_temp_path(spark, "quarantine"))
    return files.quarantine(read_archive(spark, data_dir), store)


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each field position in the four feeds' export files."""
    return files.infer_column_types(read_archive(spark, data_dir))


def _run_audits_by_layer(
    spark: SparkSession, **audits: Callable[[], DataFrame]
) -> DataFrame:
    def run_audit(layer: str) -> DataFrame:
        return materialize_in_small_tasks(
            audits[layer]().selectExpr(f"'{layer}' AS layer", "*")
        )

    return union_all(run_in_parallel(spark, run_audit, audits))


def audit_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit primary keys in each table's distinct source rows and in the warehouse tables."""
    with FeedWarehouse.open(spark, data_dir).in_small_scans() as warehouse:
        source_dfs = {table: warehouse.offered(table).distinct() for table in TABLES}
        return _run_audits_by_layer(
            spark,
            raw=lambda: keys.audit_primary_keys(source_dfs),
            warehouse=lambda: keys.audit_primary_keys(warehouse.tables()),
        )


def _parent_keys(
    warehouse: FeedWarehouse, materializer: Materializer
) -> dict[Table, DataFrame]:
    """Return the primary key values of each table.

    Dimension keys are materialized once, in a shared DataFrame with one column per dimension.
    """
    with small_tasks(*map(warehouse.staged, FEEDS)):
        code_warehouse = warehouse.over_code_lists(materializer)
        parents = {
            table: (code_warehouse if table in CODE_TABLES else warehouse).table(
                table, [], orphans_ok=True
            )
            for table in TABLES
        }
        dimension_keys = materializer(
            union_all(parents[table] for table in DIMENSION_TABLES)
        )
    return parents | dict.fromkeys(DIMENSION_TABLES, dimension_keys)


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit foreign keys within the warehouse and from the archived exports to the warehouse."""
    with (
        FeedWarehouse.open(spark, data_dir).in_small_scans() as warehouse,
        temporary_tables(spark) as materializer,
    ):
        parents = _parent_keys(warehouse, materializer)

        def audit_tables() -> DataFrame:
            return keys.audit_foreign_keys(warehouse.tables(), parents)

        def audit_exports() -> DataFrame:
            staged = stage_exports(
                spark, restore_folder(read_archive(spark, data_dir)), FEEDS
            )
            return keys.audit_foreign_keys(
                {table: staged[table.feed] for table in TABLES}, parents
            )

        return _run_audits_by_layer(
            spark, warehouse=audit_tables, incoming=audit_exports
        )
