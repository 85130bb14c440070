"""Connected components by randomised contraction (after Bögeholz, Brand and Todor, ICDE 2020).

Each pass partitions the edges by node, and every task contracts each of its local components into
the node with the lowest hash. The next pass connects roots that share a node. The graph shrinks
by a constant factor regardless of topology, so even a long chain needs only a logarithmic number
of passes, each cheaper than the last. Iteration stops when no edges remain.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_set,
    explode,
    lit,
    min_by,
    xxhash64,
)

from crashlens.operators.joins import measure_skew, salted_join
from crashlens.runtime import materialize, temporary_tables

# Half a million edges at Spark's default Arrow batch size.
_BATCHES_PER_CHUNK = 50


def union_find(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorised union-find, where ``parent`` maps each index to the lowest index in its set.

    Returns the updated mapping after merging the sets of each ``left`` and ``right`` pair.
    """
    parent = parent.copy()
    while (is_disjoint := parent[left] != parent[right]).any():
        left = parent[left[is_disjoint]]
        right = parent[right[is_disjoint]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    return parent


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        node, neighbour, *hashes = map(np.asarray, pa.Table.from_batches(chunk).columns)
        ids, first_idx, inverse = np.unique(
            [node, neighbour], return_index=True, return_inverse=True
        )
        hash_order = np.argsort(np.concatenate(hashes)[first_idx])
        ids, (node_idx, neighbour_idx) = (
            ids[hash_order],
            np.argsort(hash_order)[inverse],
        )
        roots = union_find(np.arange(len(ids)), node_idx, neighbour_idx)
        # Every edge appears in both directions, so only one direction needs to emit the neighbour.
        members = np.union1d(node_idx, neighbour_idx[node < neighbour])
        yield pa.record_batch({"node": ids[members], "root": ids[roots[members]]})


def _contract_graph(edges: DataFrame, seed: int) -> DataFrame:
    """Run one pass, returning each ``node``, its ``roots`` and the lowest-hash root as ``leader``.

    A high-degree node's edges may span tasks, but each task gives it one root whatever its degree.
    Sorting keeps retries deterministic: a retried task merges the same edges into the same rows.
    """
    directed = edges.selectExpr(
        "stack(2, source, target, target, source) AS (node, neighbour)"
    )
    hashes = {
        f"{column}_draw": xxhash64(column, lit(seed)) for column in directed.columns
    }
    rebalanced = (
        directed.hint("rebalance", "node")
        .sortWithinPartitions(*directed.columns)
        .withColumns(hashes)
    )
    roots = rebalanced.mapInArrow(_find_local_roots, "node BIGINT, root BIGINT")
    leader = min_by("root", xxhash64("root", lit(seed)))
    return roots.groupBy("node").agg(
        leader.alias("leader"), collect_set("root").alias("roots")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` with its ``component``, identified by a member's id.

    ``edges`` is undirected, has bigint ``source`` and ``target`` columns, and is read once.
    """
    with temporary_tables(edges.sparkSession) as materialize_temp:
        passes: list[DataFrame] = []
        while not passes or not edges.isEmpty():
            # A pass leaves star graphs around the lowest hashes; reusing the seed collapses them.
            contracted = materialize_temp(_contract_graph(edges, seed=len(passes) // 2))
            passes.append(contracted.select("node", "leader"))
            other_roots = explode(array_remove("roots", col("leader")))
            edges = contracted.select("leader", other_roots).toDF("source", "target")
        labels = passes.pop().withColumnRenamed("leader", "component")
        for leaders in reversed(passes):
            leader_labels = labels.withColumnRenamed("node", "leader")
            joined = salted_join(
                leaders, leader_labels, measure_skew(leaders, ["leader"]), "left"
            )
            labels = joined.selectExpr(
                "node", "coalesce(component, leader) AS component"
            )
        return materialize(labels)
