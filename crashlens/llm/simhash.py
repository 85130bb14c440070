"""Near-duplicate detection with SimHash (Charikar, 2002) and Gray-order indexes.

Distinct fingerprints are partitioned into bounded shards so that every near-duplicate pair shares
at least one shard. Each shard is indexed and searched in one task, which returns a spanning forest
of its matches. The search is exact, and exact duplicates cost no more than a single document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    struct,
    to_json,
)
from xxhash import xxh64_intdigest

from crashlens.llm.arrays import map_texts
from crashlens.llm.columns import sha256_digest, pack_row, unpack_row, to_valid_utf8
from crashlens.llm.gray_index import GrayIndex
from crashlens.llm.groups import group_connected_nodes
from crashlens.operators.components import union_find
from crashlens.operators.frames import union_all
from crashlens.operators.joins import lookup_join, measure_skew, salted_join
from crashlens.runtime import Materializer, materialize, temporary_tables

_SEED = 42
_VOTES_PER_BATCH = 2**16

# Target this fraction of the shard size limit, so only heavily skewed shards need another split.
_FILL_FACTOR = 1 / 16


@dataclass(frozen=True)
class SimHash:
    """SimHash settings. Documents match if at most ``max_distance`` of 64 fingerprint bits differ.

    Text is split on ASCII whitespace, with A to Z lower-cased. Each shingle of ``shingle_words``
    words, or all the words of a shorter text, is hashed with XXH64. A fingerprint bit is set if it
    is set in more than half of these hashes, so a text without words has fingerprint 0.
    ``max_shard_rows`` limits the size of each index and does not affect results.
    """

    shingle_words: int = 3
    max_distance: int = 3
    max_shard_rows: int = 2**15

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 <= self.max_distance < self.max_shard_rows.bit_length()
        ):
            raise ValueError(
                "a shingle needs a word, and a shard room for 2 ** max_distance rows"
            )


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.uint32)
    for start in range(0, len(hashes), _VOTES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _VOTES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Compute a text's SimHash as a signed 64-bit integer."""

    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.binary()).to_pylist()
        packed = b"".join(
            _fingerprint(text_bytes, shingle_words) for text_bytes in encoded
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return map_texts(fingerprint_texts, text, "bigint")


def _plan_shard_splits(
    assignments: DataFrame, config: SimHash, above: int
) -> DataFrame:
    """Compute bit ``masks`` and a bucket count (``ways``) for each shard over ``above`` rows.

    The bits that vary within the shard are assigned round-robin to ``max_distance + 1`` masks. By
    the pigeonhole principle, a near-duplicate pair agrees under some mask and so shares a bucket.
    """
    num_masks = config.max_distance + 1
    shard_stats = assignments.groupBy("shard").agg(
        count("*").alias("rows"), expr("bit_and(node) ^ bit_or(node) AS varying")
    )
    bits_expr = "array_remove(transform(sequence(0, 63), place -> varying & shiftleft(1L, place)), 0L)"
    mask_expr = f"aggregate(filter({bits_expr}, (bit, i) -> i % {num_masks} = turn), 0L, (all, bit) -> all | bit)"
    return shard_stats.filter(f"rows > {above}").select(
        "shard",
        expr(f"transform(sequence(0, {num_masks - 1}), turn -> {mask_expr}) AS masks"),
        ceil(col("rows") / (config.max_shard_rows * _FILL_FACTOR)).alias("ways"),
    )


def _split_shards(
    assignments: DataFrame, config: SimHash, materialize_temp: Materializer
) -> Iterator[DataFrame]:
    """Yield (``shard``, ``node``) rows, splitting all shards once and oversized ones repeatedly."""
    plans = materialize_temp(_plan_shard_splits(assignments, config, above=1))
    while not plans.isEmpty():
        yield lookup_join(assignments, plans, ["shard"], "left_anti")
        replicated = lookup_join(assignments, plans, ["shard"]).withColumn(
            "mask", explode("masks")
        )
        bucket_expr = "pmod(xxhash64(shard, node & mask), ways)"
        assignments = materialize_temp(
            replicated.selectExpr(
                f"xxhash64(shard, mask, {bucket_expr}) AS shard", "node"
            )
        )
        plans = materialize_temp(
            _plan_shard_splits(assignments, config, above=config.max_shard_rows)
        )
    yield assignments


def _group_fingerprints(fingerprints: DataFrame, config: SimHash) -> DataFrame:
    """Return each fingerprint ``node`` with its ``first`` row and its group's ``group_first``."""

    def build_spanning_forest(shard: pa.Table) -> pa.Table:
        index = GrayIndex(shard["node"].to_numpy().view(np.uint64))
        nodes = index.fingerprints.view(np.int64)
        roots = np.arange(len(shard))
        for left, right in index.close_pairs(config.max_distance):
            roots = union_find(roots, left, right)
        is_non_root = nodes[roots] != nodes
        return pa.table(
            {"source": nodes[roots][is_non_root], "target": nodes[is_non_root]}
        )

    with temporary_tables(fingerprints.sparkSession) as materialize_temp:
        nodes = materialize_temp(fingerprints.selectExpr("*", "0L AS shard"))
        shards = union_all(
            _split_shards(nodes.select("shard", "node"), config, materialize_temp)
        ).groupBy("shard")
        edges = shards.applyInArrow(
            build_spanning_forest, "source BIGINT, target BIGINT"
        )
        labelled = nodes.join(
            group_connected_nodes(nodes, edges).hint("merge"), "node", "left"
        )
        representative = coalesce("group_first", "first").alias("group_first")
        return materialize(labelled.select("node", "first", representative))


def near_duplicate_groups(docs: DataFrame, config: SimHash = SimHash()) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    ``component_id`` is the smallest id in the row's connected component, including its own. Null
    text is treated as empty and matches like any text with fingerprint 0. Duplicate rows are
    preserved. A row with a null id still connects others, and a component with only null ids has a
    null ``component_id``. Other columns are ignored. Empty input produces empty output.
    """
    node = fingerprint(to_valid_utf8(), config.shingle_words).alias("node")
    fingerprints = materialize(docs.select("doc_id", node))
    groups = _group_fingerprints(
        fingerprints.groupBy("node").agg(F.min("doc_id").alias("first")), config
    )
    labelled = salted_join(fingerprints, groups, measure_skew(fingerprints, ["node"]))
    return labelled.selectExpr(
        "doc_id", "node AS fingerprint", "group_first AS component_id"
    )


def drop_near_duplicates(docs: DataFrame, config: SimHash = SimHash()) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all columns unchanged.

    The row with the smallest ``doc_id`` is kept, nulls last. Ties are broken by a digest of the
    whole row, and identical rows are deduplicated. Groups match ``near_duplicate_groups``.
    """
    row_digest = sha256_digest(to_json(struct("*")))
    ranked = docs.select(
        fingerprint(to_valid_utf8(), config.shingle_words).alias("node"),
        struct(
            isnull("doc_id").alias("last"), "doc_id", row_digest.alias("content")
        ).alias("row"),
    )
    groups = _group_fingerprints(
        ranked.groupBy("node").agg(F.min("row").alias("first")), config
    )
    representatives = groups.filter("first = group_first").select("first.content")
    deduplicated = pack_row(docs, content=row_digest).dropDuplicates(["content"])
    return unpack_row(deduplicated.join(representatives.hint("merge"), "content"))
