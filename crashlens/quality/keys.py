"""Primary- and foreign-key audits. Parquet enforces no keys, so loads run these before publishing.

Each audit unions all its tables and aggregates them together. This avoids join skew from hot keys,
and the number of stages does not grow with the number of tables. A task holds all its keys in
memory, so use ``small_scans`` and ``small_tasks`` when auditing a large warehouse.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from crashlens.model import CODED_COLUMNS, FOREIGN_KEYS, TABLES, ForeignKey, Table
from crashlens.operators.frames import count_by_label, unpivot_values, union_all
from crashlens.runtime import run_in_parallel, small_scans, small_tasks

# Each parent's key values are unpivoted once, labelled with the first foreign key referencing it.
_FIRST_FOREIGN_KEY_BY_PARENT = {key.parent: key for key in reversed(FOREIGN_KEYS)}


class IntegrityError(RuntimeError):
    """Raised when tables about to be published violate a primary- or foreign-key constraint."""


def audit_primary_keys(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count total rows, rows with null keys and duplicated keys for each table."""

    def select_keys(label: int, table: Table) -> DataFrame:
        code_column, sequence_sql = (*table.key, "0")[:2]
        return tables[table].selectExpr(
            f"{label} AS label",
            f"CAST({code_column} AS STRING) AS code",
            f"{sequence_sql} AS sequence",
        )

    keys = union_all(select_keys(label, table) for label, table in enumerate(tables))
    key_counts = keys.groupBy("label", "code", "sequence").agg(
        count("*").alias("copies")
    )
    key_not_null_sql = "code IS NOT NULL AND sequence IS NOT NULL"
    return count_by_label(
        key_counts,
        {"table_name": [table.name for table in tables]},
        row_count="copies",
        null_keys=f"IF({key_not_null_sql}, 0, copies)",
        duplicate_keys=f"IF({key_not_null_sql} AND copies > 1, 1, 0)",
    )


def _unpivot_key_values(
    df: DataFrame, keys: Sequence[ForeignKey], is_parent: bool
) -> DataFrame:
    columns_by_label = {FOREIGN_KEYS.index(key): key.column for key in keys}
    # Aggregating coded columns separately from other columns would evaluate the DataFrame twice.
    coded_columns = (
        CODED_COLUMNS if CODED_COLUMNS.issuperset(columns_by_label.values()) else ()
    )
    return unpivot_values(df, columns_by_label, coded_columns).selectExpr(
        "*", f"{is_parent} AS is_parent"
    )


def _count_references(key_values: DataFrame) -> DataFrame:
    """Count references (``uses``) per ``label`` and child value, flagging matches as ``known``.

    Foreign keys to the same parent share one group per value, with a separate sum for each key.
    """
    first_labels = [
        FOREIGN_KEYS.index(_FIRST_FOREIGN_KEY_BY_PARENT[key.parent])
        for key in FOREIGN_KEYS
    ]
    labels = [
        "first_label",
        *(
            label
            for label, first_label in enumerate(first_labels)
            if label != first_label
        ),
    ]
    sum_exprs = (
        f"sum(IF(label = {expr} AND NOT is_parent, count, 0)) AS n_{expr}"
        for expr in labels
    )
    value_counts = (
        key_values.filter("value IS NOT NULL")
        .withColumn("first_label", lit(first_labels)[col("label")])
        .groupBy("first_label", "value")
        .agg(F.expr("max(is_parent) AS known"), *map(F.expr, sum_exprs))
    )
    stack_args = ", ".join(f"{expr}, n_{expr}" for expr in labels)
    reference_counts = value_counts.selectExpr(
        f"stack({len(labels)}, {stack_args}) AS (label, uses)", "known"
    )
    return reference_counts.filter("uses > 0")


def audit_foreign_keys(
    children: Mapping[Table, DataFrame], parents: Mapping[Table, DataFrame]
) -> DataFrame:
    """Count foreign-key violations per ``child_table`` and ``column_name``.

    ``checked_rows`` counts rows with a non-null value, ``orphan_rows`` those whose value is missing
    from the parent table, and ``missing_values`` the distinct missing values.
    """
    # Several tables may be columns of one DataFrame, so group keys by source to scan it only once.
    keys_by_source = defaultdict(list)
    for key in FOREIGN_KEYS:
        keys_by_source[children[key.child], False].append(key)
    for parent, key in _FIRST_FOREIGN_KEY_BY_PARENT.items():
        keys_by_source[parents[parent], True].append(key)
    unpivoted_dfs = (
        _unpivot_key_values(df, keys, is_parent)
        for (df, is_parent), keys in keys_by_source.items()
    )
    return count_by_label(
        _count_references(union_all(unpivoted_dfs)),
        {
            "child_table": [key.child.name for key in FOREIGN_KEYS],
            "column_name": [key.column for key in FOREIGN_KEYS],
        },
        checked_rows="uses",
        orphan_rows="IF(known, 0, uses)",
        missing_values="IF(known, 0, 1)",
    )


def verify_keys(tables: Mapping[Table, DataFrame]) -> None:
    """Raise ``IntegrityError`` if any primary- or foreign-key constraint is violated."""
    spark = tables[TABLES[0]].sparkSession
    with small_scans(spark, tables) as scanned_tables, small_tasks(
        *scanned_tables.values()
    ):
        audits = [
            lambda: audit_primary_keys(scanned_tables).filter(
                "null_keys > 0 OR duplicate_keys > 0"
            ),
            lambda: audit_foreign_keys(scanned_tables, scanned_tables).filter(
                "orphan_rows > 0"
            ),
        ]
        results = run_in_parallel(spark, lambda audit: audit().collect(), audits)
    if violations := [row.asDict() for rows in results for row in rows]:
        raise IntegrityError(f"broken keys: {violations}")
