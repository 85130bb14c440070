"""A denormalized mart with one row per accident, so analysts can query without joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, min_by, year

from crashlens.model import (
    ACCIDENT_TYPES,
    DISTRICTS,
    NEIGHBOURHOOD_ID,
    NEIGHBOURHOODS,
    REPORT_NUMBER,
    REPORT_STREETS,
    REPORT_TIME,
    STREET_ID,
    STREET_NAME,
    STREETS,
    VEHICLES,
    WEATHER,
)
from crashlens.operators.joins import lookup_join, salted_join
from crashlens.runtime import run_in_parallel, materialize
from crashlens.sources.store import TableStore
from crashlens.views import accidents
from crashlens.warehouse import Warehouse

MART = "accident_mart"
_CODE_TABLES = (ACCIDENT_TYPES, WEATHER, DISTRICTS)


def _summarize_locations(warehouse: Warehouse) -> DataFrame:
    """Return each report's distinct street count and its first street's name and neighbourhood."""
    report_streets = warehouse.table(REPORT_STREETS, [STREET_ID], orphans_ok=True)
    first_streets = report_streets.groupBy(REPORT_NUMBER).agg(
        min_by(STREET_ID, "seq_logradouros").alias(STREET_ID),
        count_distinct(STREET_ID).alias("streets"),
    )
    names_df = salted_join(
        warehouse.table(STREETS, [STREET_NAME, NEIGHBOURHOOD_ID]),
        warehouse.table(NEIGHBOURHOODS),
        warehouse.skew(STREETS, NEIGHBOURHOOD_ID),
        "left",
    )
    return salted_join(
        first_streets, names_df, warehouse.skew(REPORT_STREETS, STREET_ID), "left"
    )


def accident_mart(warehouse: Warehouse) -> DataFrame:
    """Enrich each report with code descriptions, its first street and child row counts."""
    vehicles = warehouse.table(VEHICLES, [], orphans_ok=True).groupBy(REPORT_NUMBER)
    mart_df = (
        accidents(warehouse, [REPORT_TIME, *(table.key[0] for table in _CODE_TABLES)])
        .join(
            vehicles.agg(count("*").alias("vehicles")).hint("merge"),
            REPORT_NUMBER,
            "left",
        )
        .join(_summarize_locations(warehouse).hint("merge"), REPORT_NUMBER, "left")
        .fillna(0, ["streets", "vehicles"])
    )
    lookup_dfs = run_in_parallel(
        warehouse.spark, materialize, map(warehouse.table, _CODE_TABLES)
    )
    for table, lookup_df in zip(_CODE_TABLES, lookup_dfs):
        mart_df = lookup_join(mart_df, lookup_df, table.key, "left")
    return mart_df.select(
        REPORT_NUMBER,
        REPORT_TIME,
        year(REPORT_TIME).alias("accident_year"),
        *(table.attributes[0] for table in _CODE_TABLES),
        STREET_ID,
        STREET_NAME,
        "nome_bairro",
        "streets",
        "vehicles",
        "people",
        "deaths",
    )


def publish_mart(warehouse: Warehouse, store: TableStore) -> DataFrame:
    """Write the mart partitioned by ``accident_year`` to allow partition pruning."""
    # Without the rebalance every task would write a small file for every year.
    rebalanced_df = accident_mart(warehouse).hint("rebalance", "accident_year")
    stored_df = store.replace(MART, rebalanced_df, partition_by="accident_year")
    store.commit()
    return stored_df
