"""DataFrame reshaping helpers."""

from __future__ import annotations

from collections.abc import Container, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("nothing to stack")
    if len(dfs) == 1:
        return dfs[0]
    # A balanced union tree avoids quadratic plan analysis when there are dozens of tables.
    middle = len(dfs) // 2
    left = union_all(dfs[:middle])
    right = union_all(dfs[middle:])
    return left.unionByName(right, allowMissingColumns=True)


def conform_to_schema(rows: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Rename and cast the columns of ``rows``, by position, to match ``schema``."""
    if rows.dtypes == list(schema.items()):
        return rows
    pairs = zip(rows.columns, schema.items(), strict=True)
    return rows.selectExpr(
        *(f"CAST(`{old}` AS {dtype}) AS `{new}`" for old, (new, dtype) in pairs)
    )


def require(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, the filter is pushed down."""
    return rows.filter(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def decode_labels(
    rows: DataFrame, labels: Mapping[str, Sequence[str | int]]
) -> DataFrame:
    """Replace ``label``, an index into each list in ``labels``, with one leading column per list.

    Unioned tables carry an integer label because it is cheaper to shuffle than their names.
    """
    label_exprs = (
        f"array({', '.join(map(repr, values))})[label] AS {name}"
        for name, values in labels.items()
    )
    return rows.selectExpr(*label_exprs, "* EXCEPT (label)")


def count_by_label(
    rows: DataFrame, labels: Mapping[str, Sequence[str | int]], **counts: str
) -> DataFrame:
    """Sum SQL expressions per ``label`` and decode the labels. Labels with no rows get zeros."""
    all_labels = rows.sparkSession.range(0, len(next(iter(labels.values()))), 1, 1)
    values = rows.selectExpr(
        "label", *(f"{expr} AS {name}" for name, expr in counts.items())
    )
    zeros = all_labels.selectExpr(
        "INT(id) AS label", *(f"0 AS {name}" for name in counts)
    )
    sums = (F.expr(f"sum({name}) AS {name}") for name in counts)
    return decode_labels(values.union(zeros).groupBy("label").agg(*sums), labels)


def unpivot_values(
    rows: DataFrame, columns: Mapping[int, str], categorical_cols: Container[str]
) -> DataFrame:
    """Unpivot numbered columns into ``label``, a string ``value`` and a row ``count``.

    ``categorical_cols`` have low cardinality, so their combinations are pre-aggregated. This costs
    one hash probe per row, whereas unpivoting first would cost one per cell.
    """

    def unpivot(df: DataFrame, labels: list[int], count_expr: str) -> DataFrame:
        stack_args = ", ".join(f"{label}, STRING({columns[label]})" for label in labels)
        return df.selectExpr(
            f"stack({len(labels)}, {stack_args}) AS (label, value)", count_expr
        )

    group_labels = [
        label for label, column in columns.items() if column in categorical_cols
    ]
    if len(group_labels) < 2:
        return unpivot(rows, list(columns), "1L AS count")
    counts = unpivot(
        rows.groupBy(*(columns[label] for label in group_labels)).count(),
        group_labels,
        "count",
    )
    other_labels = [label for label in columns if label not in group_labels]
    return (
        counts.union(unpivot(rows, other_labels, "1L AS count"))
        if other_labels
        else counts
    )


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table, computed in a single pass."""
    unioned = union_all(
        df.selectExpr(f"{index} AS label") for index, df in enumerate(tables.values())
    )
    return count_by_label(unioned, {"table_name": list(tables)}, row_count="1")
