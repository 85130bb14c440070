"""Entry points that run the load plans end to end on a data folder.

Each function works in its own temporary folder and returns the job's stored output. The
incremental jobs replay history: they load the earlier rows, then apply the later ones as a batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from crashlens import model
from crashlens.model import Feed, Table
from crashlens.operators.frames import count_rows, union_all
from crashlens.plans import (
    catalog,
    history,
    incremental,
    mart,
    monthly,
    parking,
    rebuild,
)
from crashlens.reports import charts
from crashlens.runtime import run_in_parallel, new_temp_path
from crashlens.sources.archive import read_archive, restore_folder
from crashlens.sources.store import TableStore
from crashlens.warehouse import FeedWarehouse, StoredWarehouse

# Default cutoffs between the initial load and the incremental batch in a replay.
BATCH_START = datetime(2023, 1, 1)
REFRESH_START = datetime(2023, 10, 1)


def _create_temp_store(spark: SparkSession) -> TableStore:
    return TableStore(spark, new_temp_path(spark, "tables"))


def _store_tables(
    spark: SparkSession, data_dir: str, tables: Sequence[Table]
) -> list[DataFrame]:
    feeds = FeedWarehouse.open(spark, data_dir)
    store = _create_temp_store(spark)
    stored_dfs = run_in_parallel(
        spark, lambda table: store.replace(table.name, feeds.table(table)), tables
    )
    store.commit()
    return stored_dfs


def _store_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return _store_tables(spark, data_dir, [table])[0]


def _store_code_tables(
    spark: SparkSession, data_dir: str, feed: Feed, code_type: str
) -> DataFrame:
    tables = [table for table in model.DIMENSION_TABLES if table.feed is feed]
    return union_all(
        stored_df.selectExpr(
            f"'{table.name}' AS table_name",
            f"CAST({table.key[0]} AS {code_type}) AS code",
            f"{table.attributes[0]} AS description",
        )
        for table, stored_df in zip(tables, _store_tables(spark, data_dir, tables))
    )


def _rebuild_from_archive(spark: SparkSession, data_dir: str) -> str:
    warehouse_dir = new_temp_path(spark, "warehouse")
    rebuild.rebuild_warehouse(
        spark, restore_folder(read_archive(spark, data_dir)), warehouse_dir
    )
    return warehouse_dir


def rebuild_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse from archived CSV exports and return row and null counts per table."""
    warehouse_dir = _rebuild_from_archive(spark, data_dir)
    return catalog.describe_tables(StoredWarehouse.open(spark, warehouse_dir))


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild from archived CSV exports, publish the reports and return the three chart series."""
    warehouse_dir = _rebuild_from_archive(spark, data_dir)
    reports = charts.publish_reports(
        spark, warehouse_dir, new_temp_path(spark, "reports")
    )
    return charts.chart_series(reports)


def open_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, reopen it for SQL queries and list its columns."""
    warehouse_dir = new_temp_path(spark, "warehouse")
    rebuild.build_warehouse(FeedWarehouse.open(spark, data_dir), warehouse_dir)
    return catalog.describe_columns(StoredWarehouse.open(spark, warehouse_dir))


def rebuild_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: interrupt a rebuild at the first child table, then resume it."""
    warehouse_dir = new_temp_path(spark, "warehouse")
    feeds = FeedWarehouse.open(spark, data_dir)
    with rebuild.RebuildRun(spark, warehouse_dir) as interrupted_run:
        interrupted_run.complete(feeds, rebuild.PARENTS)
        interrupted_run.write(feeds, model.REPORT_STREETS)

    with rebuild.RebuildRun(spark, warehouse_dir, resume=True) as resumed_run:
        tables = resumed_run.finish(feeds).tables()
    run_map_args = ", ".join(
        f"'{table.name}', {resumed_run.completed_in(table)}" for table in tables
    )
    counts_df = count_rows({table.name: df for table, df in tables.items()})
    return counts_df.withColumn(
        "completed_in_run", expr(f"map({run_map_args})[table_name]")
    )


def incremental_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse from the feed tables, then load the archived exports as a new batch."""
    warehouse_dir = new_temp_path(spark, "warehouse")
    rebuild.build_warehouse(FeedWarehouse.open(spark, data_dir), warehouse_dir)
    raw_dir = restore_folder(read_archive(spark, data_dir))
    return incremental.load_exports(spark, raw_dir, warehouse_dir)


def load_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``boletins``: one typed row per accident report."""
    return _store_table(spark, data_dir, model.REPORTS)


def load_report_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``boletim_logradouros``, the bridge table between reports and streets."""
    return _store_table(spark, data_dir, model.REPORT_STREETS)


def load_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``veiculos``, the vehicles in each report."""
    return _store_table(spark, data_dir, model.VEHICLES)


def load_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``envolvidos``, the people in each report."""
    return _store_table(spark, data_dir, model.PEOPLE)


def report_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five code tables of the report feed and list their codes."""
    return _store_code_tables(spark, data_dir, model.REPORT_FEED, "string")


def vehicle_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four code tables of the vehicle feed and list their codes."""
    return _store_code_tables(spark, data_dir, model.VEHICLE_FEED, "int")


def people_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the two code tables of the people feed and list their codes."""
    return _store_code_tables(spark, data_dir, model.PEOPLE_FEED, "string")


def dim_accident_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``tipo_acidente`` dimension."""
    return _store_table(spark, data_dir, model.ACCIDENT_TYPES)


def dim_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``tempo`` dimension."""
    return _store_table(spark, data_dir, model.WEATHER)


def dim_road_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``pavimento`` dimension."""
    return _store_table(spark, data_dir, model.ROAD_SURFACES)


def dim_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``regional`` dimension."""
    return _store_table(spark, data_dir, model.DISTRICTS)


def dim_outcome_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``ups`` dimension."""
    return _store_table(spark, data_dir, model.OUTCOME_CLASSES)


def dim_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``bairro`` dimension."""
    return _store_table(spark, data_dir, model.NEIGHBOURHOODS)


def dim_street(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``logradouro`` dimension."""
    return _store_table(spark, data_dir, model.STREETS)


def dim_vehicle_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``categoria_veiculo`` dimension."""
    return _store_table(spark, data_dir, model.VEHICLE_CATEGORIES)


def dim_vehicle_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``especie_veiculo`` dimension."""
    return _store_table(spark, data_dir, model.VEHICLE_KINDS)


def dim_vehicle_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``situacao_veiculo`` dimension."""
    return _store_table(spark, data_dir, model.VEHICLE_STATES)


def dim_rescue_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``tipo_socorro`` dimension."""
    return _store_table(spark, data_dir, model.RESCUE_TYPES)


def dim_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``severidade_envolvido`` dimension."""
    return _store_table(spark, data_dir, model.SEVERITIES)


def dim_licence_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``categoria_habilitacao`` dimension."""
    return _store_table(spark, data_dir, model.LICENCES)


def accident_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one denormalized row per accident, partitioned by year."""
    return mart.publish_mart(
        FeedWarehouse.open(spark, data_dir), _create_temp_store(spark)
    )


def _store_initial_batch(
    feeds: FeedWarehouse, table: Table, cutoff: datetime
) -> TableStore:
    store = _create_temp_store(feeds.spark)
    store.replace(table.name, feeds.received(before=cutoff).table(table))
    store.commit()
    return store


def insert_if_absent(
    spark: SparkSession, data_dir: str, cutoff: datetime = BATCH_START
) -> DataFrame:
    """Append later reports with new keys; ``origin`` marks each row as stored or inserted."""
    feeds = FeedWarehouse.open(spark, data_dir)
    store = _store_initial_batch(feeds, model.REPORTS, cutoff)
    stored_df = store.read(model.REPORTS.name).selectExpr("*", "'stored' AS origin")
    inserted_df = incremental.insert_if_absent(
        store, model.REPORTS, feeds.received(since=cutoff)
    )
    store.commit()
    return stored_df.union(inserted_df.selectExpr("*", "'inserted' AS origin"))


def merge_street_dimension(
    spark: SparkSession, data_dir: str, cutoff: datetime = BATCH_START
) -> DataFrame:
    """Merge location rows received at or after ``cutoff`` into the street dimension."""
    feeds = FeedWarehouse.open(spark, data_dir)
    store = _store_initial_batch(feeds, model.STREETS, cutoff)
    merged_df = incremental.merge_dimension(
        store, model.STREETS, feeds.received(since=cutoff)
    )
    store.commit()
    return merged_df


def upsert_people_corrections(
    spark: SparkSession, data_dir: str, cutoff: datetime = BATCH_START
) -> DataFrame:
    """Upsert later rows from the people feed, keeping the latest record for each person."""
    feeds = FeedWarehouse.open(spark, data_dir)
    store = _create_temp_store(spark)
    for batch in (feeds.received(before=cutoff), feeds.received(since=cutoff)):
        incremental.upsert_people(store, batch, feeds.table(model.REPORTS, []))
        store.commit()
    return store.read(incremental.CURRENT_PEOPLE)


def report_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each report with its validity period (SCD Type 2)."""
    store = _create_temp_store(spark)
    versions_df = history.report_versions(FeedWarehouse.open(spark, data_dir))
    stored_df = store.replace("report_versions", versions_df)
    store.commit()
    return stored_df


def replay_early_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feeds year by year, buffering child rows until their parent report arrives."""
    store = _create_temp_store(spark)
    parking.load_all_years(store, FeedWarehouse.open(spark, data_dir))
    return parking.summarize_child_routes(store)


def refresh_changed_months(
    spark: SparkSession, data_dir: str, cutoff: datetime = REFRESH_START
) -> DataFrame:
    """Build the monthly summary from rows received before ``cutoff``, then apply the rest."""
    feeds = FeedWarehouse.open(spark, data_dir)
    store = _create_temp_store(spark)
    monthly.refresh_monthly_casualties(store, feeds, before=cutoff)
    return monthly.refresh_monthly_casualties(store, feeds)
