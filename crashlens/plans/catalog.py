"""Table and column profiles computed from the warehouse data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crashlens.model import TABLES
from crashlens.operators.frames import count_by_label, union_all
from crashlens.warehouse import Warehouse


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Return each ``table_name`` with its ``row_count`` and ``null_cells`` across all columns."""
    null_counts = union_all(
        warehouse.table(table).selectExpr(
            f"{index} AS label",
            " + ".join(f"INT({column} IS NULL)" for column in table.columns)
            + " AS nulls",
        )
        for index, table in enumerate(TABLES)
    )
    labels = {"table_name": [table.name for table in TABLES]}
    return count_by_label(null_counts, labels, row_count="1", null_cells="nulls")


def describe_columns(warehouse: Warehouse) -> DataFrame:
    """Register the tables as SQL views and return one row per view column.

    Each row has the column's position, data type, key flag and non-null count (``filled_rows``).
    """
    warehouse.register_views()
    profiles = []
    for table in TABLES:
        view = warehouse.spark.table(table.name)
        column_structs = ", ".join(
            f"struct('{table.name}' AS table_name, '{name}' AS column_name, "
            f"{position} AS column_position, '{data_type}' AS data_type, "
            f"{name in table.key} AS is_key, count({name}) AS filled_rows)"
            for position, (name, data_type) in enumerate(view.dtypes, start=1)
        )
        profiles.append(view.selectExpr(f"array({column_structs}) AS columns"))
    return union_all(profiles).selectExpr("inline(columns)")
