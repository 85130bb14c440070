"""Skew-tolerant equi-joins for data in which one key holds a large share of the rows.

Adaptive query execution splits a skewed join only if both inputs come directly from a shuffle,
which is rare next to an aggregation. These operators therefore salt the hot keys themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import chain
from math import ceil, log2
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
)

from crashlens.runtime import (
    BROADCAST_ROWS,
    HOT_KEY_ROWS,
    PREFILTER_BYTES,
    estimated_bytes,
)

# A key outside the 1,000 most frequent holds less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000
_SAMPLED_ROWS_PER_HOT_KEY = 50
_BYTES_PER_ROW = 80

# The hot-key threshold is divided by this factor for many-to-many joins.
_FAN_OUT = 50

# Salt buckets per hot key: the minimum at the threshold, growing in proportion to the row count.
_MIN_LANES, _MAX_LANES = 8, 4_096

# The upper bound is Spark's default auto-broadcast threshold.
_BROADCAST_GUARD_BYTES = (2**20, 10 * 2**20)

# 134 million bits, which gives a 7% false positive rate for a batch of ten million keys.
_BITMAP_WORDS = 2**21

# Up to this many stored rows per batch key are shuffled rather than filtered with a bitmap.
_SHUFFLED_ROWS_PER_KEY = 16

_MAX_KEY_RANGES = 48
_PREFIX_LENGTHS = range(25)

_UNHASHABLE = re.compile("map<|variant")


class KeySkew(NamedTuple):
    """Key columns and the hot values that would overload a task, as (hash, salt bucket count)."""

    key: tuple[str, ...]
    hot: tuple[tuple[int, int], ...] = ()
    fans_out: bool = False

    def is_hot(self) -> Column:
        return (
            self._is_among(key_hash for key_hash, _ in self.hot)
            if self.hot
            else lit(False)
        )

    def lanes(self) -> Column:
        """Return the number of salt buckets for each row's key."""
        tiers = (
            when(
                self._is_among(
                    key_hash
                    for key_hash, num_buckets in self.hot
                    if num_buckets == tier
                ),
                tier,
            )
            for tier in sorted({num_buckets for _, num_buckets in self.hot})
        )
        return when(self.is_hot(), coalesce(*tiers)).otherwise(1)

    def renamed(self, *key_cols: str) -> KeySkew:
        """Return a copy with the same hot values and different key column names."""
        return self._replace(key=key_cols)

    def _is_among(self, hashes: Iterable[int]) -> Column:
        columns = ", ".join(f"`{column}`" for column in self.key)
        return expr(
            f"xxhash64({columns}) IN ({', '.join(f'{key_hash}L' for key_hash in hashes)})"
        )


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def measure_skews(
    df: DataFrame, keys: Sequence[Sequence[str]], fans_out: bool = False
) -> list[KeySkew]:
    """Detect the hot values of several keys from one small sample of their columns.

    Set ``fans_out`` for many-to-many joins, which use a much lower hot-key threshold. An input
    small enough for one task is not sampled. The result only affects how work is distributed,
    never which rows are processed.
    """
    hot_key_rows = max(
        HOT_KEY_ROWS.get(df.sparkSession) // (_FAN_OUT if fans_out else 1), 2
    )
    if estimated_bytes(df) < hot_key_rows * _BYTES_PER_ROW:
        return [KeySkew(tuple(key)) for key in keys]
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_key_rows)
    sample = df.select(*dict.fromkeys(chain(*keys))).sample(fraction, seed=0)
    hashes = sample.select(posexplode(array(*(xxhash64(*key) for key in keys))))
    threshold = hot_key_rows * fraction
    counts = hashes.groupBy(*hashes.columns).count().filter(f"count >= {threshold}")
    top_counts = counts.orderBy(desc("count")).take(MAX_HOT_KEYS * len(keys))
    max_buckets = min(4 * _shuffle_partitions(df), _MAX_LANES)
    hot_values: list[list[tuple[int, int]]] = [[] for _ in keys]
    for key_index, key_hash, count in top_counts:
        num_buckets = _MIN_LANES * 2 ** ceil(log2(count / threshold))
        hot_values[key_index].append((key_hash, min(num_buckets, max_buckets)))
    return [
        KeySkew(tuple(key), tuple(values), fans_out)
        for key, values in zip(keys, hot_values)
    ]


def measure_skew(
    df: DataFrame, key_cols: Sequence[str], fans_out: bool = False
) -> KeySkew:
    """Detect the hot values of a single key. See ``measure_skews``."""
    return measure_skews(df, [key_cols], fans_out)[0]


def _guard_broadcast(lookup: DataFrame) -> DataFrame:
    """Prevent Spark from broadcasting a table whose size it may underestimate.

    The estimate counts compressed bytes, and a few megabytes can hold millions of keys. Above the
    broadcast threshold, Spark waits for runtime statistics anyway.
    """
    min_bytes, max_bytes = _BROADCAST_GUARD_BYTES
    return (
        lookup.hint("merge")
        if min_bytes < estimated_bytes(lookup) <= max_bytes
        else lookup
    )


def salted_join(
    df: DataFrame, lookup: DataFrame, skew: KeySkew, how: str = "inner"
) -> DataFrame:
    """Join on ``skew.key``, salting hot keys. The key must have the same types on both sides.

    Hot-key rows of ``df`` are salted with a hash of their content and input partition, so even
    identical rows are spread out and a retried task assigns the same salts. Matching ``lookup``
    rows are replicated to every salt bucket. Without hot keys this is a plain join.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied lookup rows")
    lookup = _guard_broadcast(lookup)
    if not skew.hot:
        return df.join(lookup, list(skew.key), how)
    num_buckets = skew.lanes()
    hashable_cols = (
        f"`{name}`" for name, dtype in df.dtypes if not _UNHASHABLE.search(dtype)
    )
    salted = df.withColumn(
        "_lane", pmod(F.hash(spark_partition_id(), *hashable_cols), num_buckets)
    )
    if skew.fans_out:
        # Spark sizes tasks by their input, so it would coalesce the salt buckets despite the fan-out.
        salted = salted.repartition(_shuffle_partitions(df), *skew.key, "_lane")
    replicated = lookup.withColumn("_lane", explode(sequence(lit(0), num_buckets - 1)))
    return salted.join(replicated, [*skew.key, "_lane"], how).drop("_lane")


def lookup_join(
    df: DataFrame, lookup: DataFrame, key_cols: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table, using a broadcast join if its row count allows, else a salted join.

    ``lookup`` is evaluated twice, so it should be stored or materialized.
    """
    if lookup.count() <= BROADCAST_ROWS.get(df.sparkSession):
        return df.join(broadcast(lookup), list(key_cols), how)
    return salted_join(df, lookup, measure_skew(df, key_cols), how)


class _PrefixStats(NamedTuple):
    """Approximate distinct count and sort-column min/max bounds for the keys sharing a prefix."""

    keys: int
    box: dict[str, tuple]


def _group_keys_by_prefix(
    keys: DataFrame, sort_cols: Sequence[str]
) -> tuple[Column, dict[str, _PrefixStats]]:
    """Return a prefix expression on the first sort column and stats for its few dozen key groups."""

    def prefix_expr(length: int) -> Column:
        return (
            substring(col(sort_cols[0]).cast("string"), 1, length)
            if sort_cols
            else lit("")
        )

    estimates = (
        approx_count_distinct(prefix_expr(length), 0.2) for length in _PREFIX_LENGTHS
    )
    counts = keys.select(*estimates).first()
    length = max(
        n
        for n, num_groups in zip(_PREFIX_LENGTHS, counts)
        if num_groups <= _MAX_KEY_RANGES
    )
    distinct_count = approx_count_distinct(xxhash64(*keys.columns), 0.2)
    bounds = (struct(F.min(name), F.max(name)) for name in sort_cols)
    groups = keys.groupBy(prefix_expr(length)).agg(distinct_count, *bounds).collect()
    return prefix_expr(length), {
        prefix: _PrefixStats(count, dict(zip(sort_cols, map(tuple, ranges))))
        for prefix, count, *ranges in groups
    }


def compute_key_ranges(keys: DataFrame) -> list[dict[str, tuple]]:
    """Return up to a few dozen ranges that cover all keys, each as a (min, max) per column.

    Keys are grouped by the longest prefix of their first column that stays within the range limit.
    An old outlier key then gets its own range instead of widening the range of recent keys.
    """
    return [
        stats.box for stats in _group_keys_by_prefix(keys, keys.columns)[1].values()
    ]


def _bitmap_join(
    df: DataFrame, keys: DataFrame, how: str, num_words: int = _BITMAP_WORDS
) -> DataFrame:
    key_hash = f"xxhash64({', '.join(keys.columns)})"
    word_index = f"pmod({key_hash} >> 6, {num_words})"
    bit_mask = f"shiftleft(1L, INT({key_hash} & 63))"
    bitmap = keys.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({bit_mask}) AS _bits")
    )
    is_set = expr(f"{word_index} = _word AND ({bit_mask} & _bits) != 0")
    return df.join(broadcast(bitmap), is_set, how)


def prefilter(history: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a large table to rows whose key may be in ``keys``, with no false negatives.

    Joining a batch to its history would shuffle the entire history. Instead, the batch keys are
    hashed into a fixed-size bitmap, which is broadcast to filter the history during the scan.
    False positives are possible, so an exact join must follow.
    """
    if estimated_bytes(history) < PREFILTER_BYTES.get(history.sparkSession):
        return history
    return _bitmap_join(history, keys, "left_semi")


def prune_by_keys(
    history: DataFrame, keys: DataFrame, stored_by: Sequence[str] = ()
) -> DataFrame:
    """Prune a large table to roughly a batch's size, retaining every row that matches ``keys``.

    The table is sorted by ``stored_by`` (default: all key columns), so the scan skips pages outside
    the batch's key ranges (see ``compute_key_ranges``). A bitmap then filters ranges where stored
    rows far outnumber the keys. Because it is collected and broadcast, the bitmap omits keys in all
    other ranges, usually most of the batch. An exact join must follow.
    """
    if estimated_bytes(history) < PREFILTER_BYTES.get(history.sparkSession):
        return history
    dtypes = dict(keys.dtypes)
    sort_cols = [
        name
        for name in stored_by or dtypes
        if dtypes[name] in ("string", "int", "bigint")
    ]
    prefix_col, prefix_stats = _group_keys_by_prefix(keys, sort_cols)
    range_filters = (
        reduce(
            and_,
            (col(name).between(*bounds) for name, bounds in key_range.items()),
            lit(True),
        )
        for _, key_range in prefix_stats.values()
    )
    in_range = history.filter(reduce(or_, range_filters, lit(False)))
    stored_counts = (
        in_range.groupBy(prefix_col.alias("start"))
        .count()
        .filter(col("start").isin(*prefix_stats))
    )
    sparse_ranges = {
        prefix: row_count
        for prefix, row_count in stored_counts.collect()
        if row_count > _SHUFFLED_ROWS_PER_KEY * prefix_stats[prefix].keys
    }
    if not sparse_ranges:
        return in_range
    # One bit per tested row gives about one false positive per key.
    num_words = min(ceil(sum(sparse_ranges.values()) / 64), _BITMAP_WORDS)
    in_sparse_range = prefix_col.isin(*sparse_ranges)
    joined = _bitmap_join(in_range, keys.filter(in_sparse_range), "left", num_words)
    return joined.filter(~in_sparse_range | isnotnull("_word")).drop("_word", "_bits")


def split_by_candidate_keys(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split wide rows into candidates, whose key may be in ``keys``, and definite non-matches.

    Only candidates need an exact join, so the rest are never shuffled. Null is treated as a regular
    key. All rows are returned as candidates if the table is too small to justify a second scan, or
    if the keys would saturate the bitmap. ``keys`` is evaluated more than once, so it should be
    stored or materialized.
    """
    is_small = estimated_bytes(df) < PREFILTER_BYTES.get(df.sparkSession)
    if is_small or keys.count() > 64 * _BITMAP_WORDS:
        return df, df.filter(lit(False))
    return _bitmap_join(df, keys, "left_semi"), _bitmap_join(df, keys, "left_anti")


def item_pairs(members: DataFrame, skew: KeySkew, item_col: str) -> DataFrame:
    """Self-join on ``skew.key`` to pair each row with every greater ``item_col`` value, as ``other``.

    Output is quadratic, so use only for groups of bounded size or when all pairs are required.
    """
    others = members.select(*skew.key, col(item_col).alias("other"))
    return salted_join(members, others, skew).filter(f"`{item_col}` < other")
