"""Running aggregates over ordered rows, without sorting a large group in one task.

A large group is split into consecutive blocks. Each block is aggregated independently, then
combined with an offset from a second, much smaller prefix scan over the per-block totals.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from crashlens.operators.joins import KeySkew
from crashlens.runtime import Materializer, materialize

_BLOCK = "_block"


def _add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


_COMBINE = {F.sum: _add, F.min: least, F.max: greatest}


class RunningAggregate(NamedTuple):
    """``F.sum``, ``F.min`` or ``F.max`` of a value over preceding rows, or following rows if ``after``.

    The current row is excluded, and the result is null when the window frame is empty.
    """

    aggregate: Callable[[Column | str], Column]
    value: Column | str
    after: bool = False

    def over(self, partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
        direction = desc if self.after else asc
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        return self.aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def _scan(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    aggs: dict[str, RunningAggregate],
) -> DataFrame:
    return rows.withColumns(
        {name: agg.over(partition_by, order_by) for name, agg in aggs.items()}
    )


def _add_running_aggregates_by_block(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    aggs: dict[str, RunningAggregate],
) -> DataFrame:
    block_key = [*partition_by, _BLOCK]
    block_totals = rows.groupBy(*block_key).agg(
        *(agg.aggregate(agg.value).alias(f"_{name}") for name, agg in aggs.items())
    )
    offset_aggs = {
        f"_{name}": agg._replace(value=f"_{name}") for name, agg in aggs.items()
    }
    offsets = _scan(block_totals, partition_by, [_BLOCK], offset_aggs)
    combined_cols = {
        name: _COMBINE[agg.aggregate](col(name), col(f"_{name}"))
        for name, agg in aggs.items()
    }
    with_offsets = _scan(rows, block_key, order_by, aggs).join(offsets, block_key)
    return with_offsets.withColumns(combined_cols).drop(_BLOCK, *offset_aggs)


def add_grouped_running_aggregates(
    rows: DataFrame,
    skew: KeySkew,
    order_by: Sequence[str],
    block: Column,
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add running aggregates partitioned by ``skew.key``, which must not be null.

    ``block`` splits the hot groups and must be non-decreasing along ``order_by``. Other groups use
    a regular window.
    """
    if not skew.hot:
        return _scan(rows, skew.key, order_by, aggs)
    rows = materialize(rows)
    regular_rows = _scan(rows.filter(~skew.is_hot()), skew.key, order_by, aggs)
    hot_rows = rows.filter(skew.is_hot()).withColumn(_BLOCK, block)
    return regular_rows.unionByName(
        _add_running_aggregates_by_block(hot_rows, skew.key, order_by, aggs)
    )


def add_global_running_aggregates(
    rows: DataFrame, order_by: Sequence[str], **aggs: RunningAggregate
) -> DataFrame:
    """Add running aggregates over a whole table, using Spark's range partitions as the blocks.

    Range bounds come from a sample, so the rows are materialized before sampling and the block
    IDs are materialized before use.
    """
    partitioned = materialize(rows).repartitionByRange(*order_by)
    blocks = materialize(partitioned.withColumn(_BLOCK, spark_partition_id()))
    return _add_running_aggregates_by_block(blocks, [], order_by, aggs)


def add_row_index(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    materializer: Materializer = materialize,
) -> DataFrame:
    """Add a zero-based global row index, ``position``, to a table of any size in one shuffle.

    Rows are numbered within sorted range partitions and materialized. Only one row per partition
    is broadcast.
    """
    partitioned = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_cols = {_BLOCK: spark_partition_id(), "position": monotonically_increasing_id()}
    blocks = materializer(partitioned.withColumns(id_cols))
    block_stats = blocks.groupBy(_BLOCK).agg(
        count("*").alias("rows"), F.min("position").alias("first")
    )
    preceding_count = coalesce(
        RunningAggregate(F.sum, "rows").over([], [_BLOCK]), lit(0)
    )
    offsets = block_stats.select(
        _BLOCK, (preceding_count - col("first")).alias("_shift")
    )
    with_offsets = blocks.join(broadcast(offsets), _BLOCK)
    return with_offsets.withColumn("position", expr("position + _shift")).drop(
        _BLOCK, "_shift"
    )


def position(*order_by: Column | str) -> Column:
    """Return a zero-based row index. Use only for small, bounded results such as a top 10."""
    return row_number().over(Window.orderBy(*order_by)) - 1
