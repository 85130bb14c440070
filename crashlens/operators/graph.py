"""Co-occurrence graph in which two nodes are linked once for each group they share.

A group of n nodes implies O(n^2) edges. Small groups are expanded into explicit edges. Large groups
are stored as membership rows and traversed through a per-group aggregate, so their cost stays linear.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from crashlens.operators.components import connected_components
from crashlens.operators.frames import union_all
from crashlens.operators.joins import (
    KeySkew,
    item_pairs,
    lookup_join,
    measure_skew,
    salted_join,
)
from crashlens.runtime import PAIRED_GROUP_SIZE, materialize, temporary_tables

_ITERATIONS_PER_CHECKPOINT = 5
_LEVELS_PER_CHECKPOINT = 6


def _expand_frontier(
    visited: DataFrame, edges: DataFrame, skew: KeySkew, frontier_filter: str
) -> DataFrame:
    """Follow all edges from the frontier, and zero-length edges from every visited vertex."""
    traversed = salted_join(edges, visited, skew).filter(
        f"length = 0 OR {frontier_filter}"
    )
    path_expr = "struct(hops + length AS hops, IF(length = 0, via, place.id) AS via)"
    shortest = traversed.groupBy(col("next").alias("place")).agg(
        expr(f"min({path_expr}) AS way")
    )
    return shortest.select("place", "way.via", "way.hops")


class CoOccurrenceGraph:
    """Undirected graph built from distinct ``(group, node)`` rows, which are read several times.

    ``links`` holds the small groups' edges in both directions: ``source``, ``target``, ``weight``.
    ``crowds`` holds the large groups' memberships: ``group``, ``node``, ``size``, ``first_node`` and
    a unique ``number`` per group. It is ``None`` if there are no large groups.
    """

    def __init__(self, memberships: DataFrame):
        group_sizes = memberships.groupBy("group").agg(
            count("*").alias("size"), F.min("node").alias("first_node")
        )
        large_groups = group_sizes.filter(
            f"size > {PAIRED_GROUP_SIZE.get(group_sizes.sparkSession)}"
        )
        large_groups = materialize(
            large_groups.withColumn("number", monotonically_increasing_id())
        )
        self.crowds: DataFrame | None = None
        if not large_groups.isEmpty():
            self.crowds = materialize(lookup_join(memberships, large_groups, ["group"]))
            memberships = lookup_join(memberships, large_groups, ["group"], "left_anti")
        pairs = (
            item_pairs(memberships, KeySkew(("group",)), "node")
            .groupBy("node", "other")
            .count()
        )
        both_directions = "stack(2, node, other, other, node) AS (source, target)"
        self.links = materialize(pairs.selectExpr(both_directions, "count AS weight"))

    @cached_property
    def _hubs(self) -> KeySkew:
        return measure_skew(self.links, ["source"])

    @cached_property
    def _hot_crowds(self) -> KeySkew:
        return measure_skew(self.crowds, ["group"])

    @cached_property
    def _hot_members(self) -> KeySkew:
        return measure_skew(self.crowds, ["node"])

    def _from_sources(self, edges: DataFrame, nodes: DataFrame) -> DataFrame:
        return salted_join(edges, nodes.withColumnRenamed("node", "source"), self._hubs)

    def components(self) -> DataFrame:
        """Return each linked ``node`` and its ``component``. Large groups only need star edges."""
        edges = self.links.filter("source < target").select("source", "target")
        if self.crowds is not None:
            edges = edges.union(self.crowds.select("first_node", "node"))
        return connected_components(edges)

    def degrees(self) -> DataFrame:
        """Return each linked ``node`` with its number of distinct ``neighbours``."""
        if self.crowds is None:
            return self.links.groupBy(col("source").alias("node")).agg(
                count("*").alias("neighbours")
            )
        # Nodes in the same set of large groups share their neighbours in those groups, so overlaps
        # are computed once per group set. The "circle" column is a 128-bit hash of that set.
        hash_halves = (bit_xor(xxhash64(lit(seed), "group")) for seed in (0, 1))
        group_sets = materialize(
            self.crowds.groupBy("node").agg(struct(*hash_halves).alias("circle"))
        )
        members = salted_join(self.crowds, group_sets, self._hot_members)
        set_counts = materialize(members.groupBy("group", "circle").count())
        other_sets = set_counts.selectExpr(
            "group", "circle AS other", "count AS members"
        )
        set_pairs = salted_join(
            set_counts, other_sets, measure_skew(set_counts, ["group"], fans_out=True)
        )
        overlaps = materialize(
            set_pairs.select("circle", "other", "members").distinct()
        )
        set_degrees = overlaps.groupBy("circle").agg(
            expr("sum(members) - 1 AS neighbours")
        )
        large_group_degrees = salted_join(
            group_sets, set_degrees, measure_skew(group_sets, ["circle"])
        )
        edges = self.links
        for node_col, set_col in [("source", "circle"), ("target", "other")]:
            edges = salted_join(
                edges,
                group_sets.toDF(node_col, set_col),
                self._hubs.renamed(node_col),
                "left",
            )
        edges = materialize(edges)
        extra_edges = salted_join(
            edges, overlaps, measure_skew(edges, ["circle", "other"]), "left_anti"
        )
        counts = union_all(
            [
                large_group_degrees,
                extra_edges.selectExpr("source AS node", "1 AS neighbours"),
            ]
        )
        return counts.groupBy("node").agg(F.sum("neighbours").alias("neighbours"))

    def pagerank(self, iterations: int, damping: float) -> DataFrame:
        """Return each linked ``node`` with its total edge ``weight`` and its PageRank ``score``."""
        weights = self.links.selectExpr("source AS node", "weight")
        if self.crowds is not None:
            weights = weights.union(self.crowds.selectExpr("node", "size - 1"))
        nodes = materialize(weights.groupBy("node").agg(F.sum("weight").alias("total")))
        node_count = max(nodes.count(), 1)
        transitions = self._from_sources(self.links, nodes)
        scores = nodes.selectExpr("node", f"1D / {node_count} AS score")
        new_score = expr(
            f"{1 - damping}D / {node_count} + {damping}D * sum(flow) AS score"
        )
        with temporary_tables(nodes.sparkSession) as materialize_temp:
            transitions = materialize_temp(
                transitions.selectExpr("source", "target", "weight / total AS share")
            )
            for iteration in range(1, iterations + 1):
                contributions = self._from_sources(transitions, scores).selectExpr(
                    "target AS node", "score * share AS flow"
                )
                if self.crowds is not None:
                    contributions = contributions.union(
                        self._flows_within_crowds(scores.join(nodes, "node"))
                    )
                scores = contributions.groupBy("node").agg(new_score)
                if iteration == iterations:
                    scores = materialize(scores)
                elif (
                    self.crowds is not None
                    or iteration % _ITERATIONS_PER_CHECKPOINT == 0
                ):
                    scores = materialize_temp(scores)
        return nodes.join(scores, "node").withColumnRenamed("total", "weight")

    def _flows_within_crowds(self, nodes: DataFrame) -> DataFrame:
        """Compute each large-group member's incoming rank: the group total minus its own contribution."""
        contributions = nodes.selectExpr("node", "score / total AS offer")
        members = salted_join(self.crowds, contributions, self._hot_members)
        group_totals = members.groupBy("group").agg(F.sum("offer").alias("pool"))
        return salted_join(members, group_totals, self._hot_crowds).selectExpr(
            "node", "pool - offer"
        )

    def _steps(self, origins: DataFrame) -> DataFrame:
        """Build the BFS edges ``(place, next, length)``. A vertex is a node or a large group.

        Entering a large group costs one hop and leaving it costs none. Every node also has a
        self-loop, which carries results to the next level without referencing the current one twice.
        """

        def vertex_expr(column: str) -> str:
            return f"struct({column == 'number'} AS is_crowd, {column} AS id)"

        def build_edges(
            df: DataFrame, source_col: str, target_col: str, length: int
        ) -> DataFrame:
            endpoints = (
                f"{vertex_expr(source_col)} AS place",
                f"{vertex_expr(target_col)} AS next",
            )
            return df.selectExpr(*endpoints, f"{length} AS length")

        edge_dfs = [build_edges(self.links, "source", "target", 1)]
        nodes = origins.select("node").union(self.links.select("source"))
        if (members := self.crowds) is not None:
            edge_dfs += [
                build_edges(members, "node", "number", 1),
                build_edges(members, "number", "node", 0),
            ]
            nodes = nodes.union(members.select("node"))
        return union_all([*edge_dfs, build_edges(nodes.distinct(), "node", "node", 0)])

    def shortest_hops(self, origins: DataFrame) -> DataFrame:
        """Return each ``node`` reachable from the origins, its ``hops`` and smallest predecessor ``via``.

        Runs a breadth-first search with several levels per query plan, which share one shuffle of
        the edges. The graph is undirected, so an edge can only lead back into the last two levels.
        """
        with temporary_tables(origins.sparkSession) as materialize_temp:
            origins = materialize_temp(origins)
            edges = materialize_temp(self._steps(origins))
            skew = measure_skew(edges, ["place"])
            origin_exprs = (
                "struct(false AS is_crowd, node AS id) AS place",
                "BIGINT(NULL) AS via",
            )
            visited = origins.selectExpr(*origin_exprs, "0 AS hops")
            levels = [visited]
            # Hops are relative to the last checkpoint, so every plan reuses the first one's generated code.
            while not visited.filter("hops = 0").isEmpty():
                for level in range(_LEVELS_PER_CHECKPOINT):
                    visited = _expand_frontier(visited, edges, skew, f"hops = {level}")
                    if self.crowds is not None:
                        visited = _expand_frontier(visited, edges, skew, "false")
                discovered, hop_offset = materialize_temp(
                    visited.filter("hops > 0")
                ), _LEVELS_PER_CHECKPOINT * len(levels[1:])
                levels.append(discovered.withColumn("hops", col("hops") + hop_offset))
                visited = discovered.withColumn(
                    "hops", col("hops") - _LEVELS_PER_CHECKPOINT
                )
                visited = visited.filter("hops >= -1")
            return materialize(
                union_all(levels).selectExpr("place.id AS node", "via", "hops")
            )
