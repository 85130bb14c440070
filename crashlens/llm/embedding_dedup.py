"""Near-duplicate embedding detection by sorted random projections (based on Charikar, 2002).

Each pass hashes every vector to the sign bits of 64 random projections, sorts by that signature,
and compares each vector with the next ``window`` vectors. Pairs that meet the cosine threshold are
unioned across passes. Only compact sketches are sorted; a full vector is joined in for a pass only
if a nearby sketch is similar.

Vectors that cluster around one direction share many leading bits, which lowers a window's recall.
Each pass therefore measures every vector's probability of sharing a window with a near-duplicate,
and vectors still below the target recall get additional passes among themselves.

In a dense cluster, a window cannot hold all of a vector's near-duplicates, and there would be too
many pairs to enumerate. There a pass only establishes connectivity. Links are then counted exactly,
without a window and without emitting a row per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)

from crashlens.llm.groups import group_connected_nodes
from crashlens.operators.components import union_find
from crashlens.operators.frames import union_all
from crashlens.operators.joins import lookup_join, measure_skew, prefilter, salted_join
from crashlens.operators.ordering import add_row_index
from crashlens.runtime import Materializer, materialize, temporary_tables

_WINDOWS_PER_BLOCK = 4

# A vector with more links than this in one window forms a dense cluster with its linked vectors.
_DENSE_CLUSTER_LINKS = 8

# Safety margin: real embeddings yield skewed signatures, so a window covers a narrower range.
_SPARE_BITS = 2

# Maximum number of passes in each additional sweep. The number of sweeps is not limited.
_PASSES_PER_SWEEP = 64

# Signatures per sketch, and the margin in standard deviations by which the Hamming distance of
# similar sketches may exceed the expected distance of a pair at the threshold.
_SKETCH_WORDS, _SKETCH_MARGIN = 4, 5


@dataclass(frozen=True)
class RandomProjectionConfig:
    """Settings for linking vectors with cosine similarity >= ``threshold``, in double precision.

    Enough passes are run to find a pair exactly at the threshold with a probability of about
    ``recall``, regardless of the number of vectors or their skew. Closer pairs have higher recall.
    Recall is measured for every pair with a vector outside the dense clusters that fill whole
    windows; between two such clusters it is estimated by ``passes``.
    """

    threshold: float = 0.93
    window: int = 256
    recall: float = 0.99
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1
            and 0 < self.recall < 1
            and self.window > _DENSE_CLUSTER_LINKS
        ):
            raise ValueError(
                f"threshold and recall lie in (0, 1), window above {_DENSE_CLUSTER_LINKS}"
            )

    @property
    def block_rows(self) -> int:
        return self.window * _WINDOWS_PER_BLOCK

    @property
    def differing(self) -> float:
        """The probability that a pair at the threshold differs in a given signature bit."""
        return math.acos(self.threshold) / math.pi

    @property
    def max_sketch_distance(self) -> float:
        bits = 64 * _SKETCH_WORDS
        mismatch_prob = self.differing
        return bits * mismatch_prob + _SKETCH_MARGIN * math.sqrt(
            bits * mismatch_prob * (1 - mismatch_prob)
        )

    def passes(self, num_vectors: int) -> int:
        """Return the initial number of passes, sufficient for near-uniformly distributed vectors.

        A pair collides if it agrees on the leading bits that distinguish one window from the rest.
        """
        prefix_bits = math.log2(max(num_vectors / self.window, 1)) + _SPARE_BITS
        collision_prob = (1 - self.differing) ** prefix_bits
        return math.ceil(math.log1p(-self.recall) / math.log1p(-collision_prob))


def _normalise_embeddings(embeddings: pa.Array) -> np.ndarray:
    """L2-normalise valid, equal-length vectors into a matrix, scaling first to avoid overflow."""
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _signatures(
    embedding: Column, first_pass: int, num_signatures: int, seed: int
) -> Column:
    @arrow_udf("array<bigint>")
    def project(embeddings: pa.Array) -> pa.Array:
        lengths = embeddings.value_lengths().to_numpy()
        signatures = np.empty((len(embeddings), num_signatures), np.int64)
        for length in np.unique(lengths):
            matrix = _normalise_embeddings(embeddings.filter(lengths == length))
            for i in range(num_signatures):
                hyperplanes = np.random.default_rng(
                    [seed, first_pass + i]
                ).standard_normal((length, 64))
                signatures[lengths == length, i] = np.packbits(
                    matrix @ hyperplanes > 0
                ).view(">i8")
        return pa.ListArray.from_arrays(
            np.arange(len(embeddings) + 1) * num_signatures, signatures.ravel()
        )

    return project(embedding)


def _filter_by_sketch_similarity(
    method: RandomProjectionConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Drop rows whose window lies entirely within the batch and contains no similar sketch."""
    window = method.window
    for batch in (unsorted.sort_by("position") for unsorted in batches):
        words = (
            batch["sketch"].flatten().to_numpy().view(np.uint64).reshape(len(batch), -1)
        )
        words = np.ascontiguousarray(words.T)
        positions = batch["position"].to_numpy()
        is_candidate = np.ones(len(batch), bool)
        is_candidate[window:-window] = (
            positions[2 * window :] - positions[: -2 * window] > 2 * window
        )
        for offset in range(1, window + 1):
            distances = np.bitwise_count(words[:, offset:] ^ words[:, :-offset]).sum(
                0, dtype=np.uint16
            )
            (similar,) = np.nonzero(distances <= method.max_sketch_distance)
            is_candidate[similar] = is_candidate[similar + offset] = True
        yield batch.select(["node", "pass", "position"]).filter(is_candidate)


def _run_sweep(
    points: DataFrame,
    first_pass: int,
    num_passes: int,
    method: RandomProjectionConfig,
    materializer: Materializer,
) -> DataFrame:
    """Return each ``node``'s sort ``position`` in ``num_passes`` passes from ``first_pass`` on."""
    signatures = _signatures(
        col("embedding"), first_pass, _SKETCH_WORDS + num_passes, method.seed
    )
    hashed = points.select("node", "space", xxhash64("embedding"), signatures)
    passes = materializer(hashed.toDF("node", "space", "tie", "signatures")).selectExpr(
        "* EXCEPT (signatures)",
        f"slice(signatures, -{_SKETCH_WORDS}, {_SKETCH_WORDS}) AS sketch",
        f"posexplode(slice(signatures, 1, {num_passes})) AS (pass, signature)",
    )
    numbered = passes.withColumn("pass", col("pass") + first_pass)
    return add_row_index(numbered, ["pass", "space", "signature", "tie"], materializer)


def _estimate_coverage(
    ranked: DataFrame, num_passes: int, method: RandomProjectionConfig
) -> DataFrame:
    """Estimate each ``node``'s ``gain`` over ``num_passes`` passes, as -log(miss probability).

    A near-duplicate is guaranteed to be in the window if it shares more leading bits with the node
    than the first row outside the window does, on either side. A node is flagged ``immersed`` if
    that row is itself a near-duplicate in most passes. A node whose window covered its entire
    ``space`` in any pass cannot have missed a match, and is omitted.
    """
    current = ranked.selectExpr(
        "position", "pass", "space", "struct(node, signature, sketch) AS own"
    )
    boundary = current.withColumn("position", col("position") - method.window - 1)
    boundary = boundary.withColumnRenamed("own", "far").hint("merge")
    prefix_bits = "65 - length(bin(own.signature ^ far.signature))"
    word_distances = (
        f"bit_count(own.sketch[{n}] ^ far.sketch[{n}])" for n in range(_SKETCH_WORDS)
    )
    boundary_stats = current.join(boundary, ["position", "pass", "space"]).selectExpr(
        "pass",
        f"IF(own.signature = far.signature, 0, pow({1 - method.differing}D, {prefix_bits})) AS meeting",
        f"{' + '.join(word_distances)} <= {64 * _SKETCH_WORDS * method.differing}D AS near_copy",
        "explode(array(own.node, far.node)) AS node",
    )
    by_pass = boundary_stats.repartition("node").groupBy("node", "pass")
    window_stats = by_pass.agg(
        expr("min(meeting) AS meeting"), expr("any(near_copy) AS near_copy")
    )
    totals = window_stats.groupBy("node").agg(
        expr("count(*) AS passes"),
        expr("-sum(log1p(-meeting)) AS gain"),
        expr("2 * count_if(near_copy) > count(*) AS immersed"),
    )
    return totals.filter(col("passes") == num_passes).drop("passes")


def _sweep_until_target_recall(
    points: DataFrame, method: RandomProjectionConfig, materializer: Materializer
) -> Iterator[DataFrame]:
    """Yield sweeps of sorted passes until every vector reaches the target recall.

    A pair is covered once either of its vectors is, so only vectors below the target are sorted
    again. Vectors inside a dense cluster, which no pass would split, are retained only while other
    vectors still need to be matched against them.
    """
    (max_space_size,) = points.groupBy("space").count().agg(F.max("count")).first()
    target_gain = lit(-math.log1p(-method.recall))
    pending = points.select("node", "space", "embedding", target_gain.alias("lack"))
    first_pass = 0
    num_passes = method.passes(max_space_size or 1)
    while True:
        yield (
            ranked := _run_sweep(pending, first_pass, num_passes, method, materializer)
        )
        if (max_space_size or 0) <= method.window + 1:
            return
        with_coverage = pending.join(
            _estimate_coverage(ranked, num_passes, method).hint("merge"), "node"
        )
        below_target = materializer(
            with_coverage.withColumn("lack", expr("lack - gain")).filter("lack > 0")
        )
        passes_needed = (
            f"least({num_passes} * try_divide(lack, gain), {_PASSES_PER_SWEEP})"
        )
        spaces = below_target.groupBy("space").agg(
            expr("count(*) AS vectors"),
            expr(
                f"percentile_approx({passes_needed}, 0.99) FILTER (WHERE NOT immersed) AS needed"
            ),
        )
        spaces = materializer(spaces.filter("vectors > 1 AND needed IS NOT NULL"))
        max_space_size, extra_passes = spaces.agg(
            F.max("vectors"), F.max("needed")
        ).first()
        if max_space_size is None:
            return
        pending = lookup_join(
            below_target.drop("gain", "immersed"), spaces.select("space"), ["space"]
        )
        first_pass += num_passes + _SKETCH_WORDS
        num_passes = (
            1
            if max_space_size <= method.window + 1
            else max(math.ceil(extra_passes), method.passes(1))
        )


def _sorted_passes(
    points: DataFrame, method: RandomProjectionConfig, materializer: Materializer
) -> DataFrame:
    """Return each ``node``'s ``position`` in every ``pass`` where it is a link candidate."""
    sketch_filter = partial(_filter_by_sketch_similarity, method)
    schema = "node LONG, pass INT, position LONG"
    return union_all(
        materializer(
            ranked.select("node", "pass", "position", "sketch").mapInArrow(
                sketch_filter, schema
            )
        )
        for ranked in _sweep_until_target_recall(points, method, materializer)
    )


def _find_window_links(
    points: DataFrame, method: RandomProjectionConfig, materializer: Materializer
) -> DataFrame:
    """Return verified ``source``/``target`` links; ``crowded`` ones only connect dense clusters."""

    def find_block_links(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        nodes = block["node"].to_numpy()
        matrix = _normalise_embeddings(block["embedding"].combine_chunks())
        queries = matrix[~block["guest"].to_numpy()]
        positions = block["position"].to_numpy()
        in_window = positions <= positions[: len(queries), None] + method.window
        left, right = np.nonzero(
            np.triu(queries @ matrix.T >= method.threshold, 1) & in_window
        )
        is_high_degree = (
            np.bincount(np.concatenate([left, right]), minlength=len(matrix))
            > _DENSE_CLUSTER_LINKS
        )
        is_dense = is_high_degree[left] | is_high_degree[right]
        roots = union_find(np.arange(len(matrix)), left[is_dense], right[is_dense])
        (non_roots,) = np.nonzero(roots != np.arange(len(matrix)))
        endpoints = nodes[
            np.hstack(
                [[left[~is_dense], right[~is_dense]], [roots[non_roots], non_roots]]
            )
        ]
        is_cluster_link = np.arange(endpoints.shape[1]) >= np.count_nonzero(~is_dense)
        return pa.table(
            {
                "source": endpoints.min(0),
                "target": endpoints.max(0),
                "crowded": is_cluster_link,
            }
        )

    candidates = _sorted_passes(points, method, materializer)
    vectors = prefilter(points, candidates.select("node")).hint("merge")
    # Replicate each block's first rows to the previous block, whose windows overlap them.
    block_rows = method.block_rows
    overlap_flags = f"IF(position % {block_rows} < {method.window}, array(false, true), array(false))"
    members = candidates.join(vectors, "node").selectExpr(
        "pass",
        "space",
        "position",
        "node",
        "embedding",
        f"explode({overlap_flags}) AS guest",
    )
    blocks = members.withColumn(
        "block", expr(f"position DIV {block_rows} - INT(guest)")
    )
    schema = "source BIGINT, target BIGINT, crowded BOOLEAN"
    return (
        blocks.groupBy("pass", "space", "block")
        .applyInArrow(find_block_links, schema)
        .distinct()
    )


def _flag_core_vectors(
    dense_points: DataFrame, threshold: float, materializer: Materializer
) -> DataFrame:
    """Flag vectors within half the threshold angle of their component's centroid as ``core``."""

    def dot(left: str, right: str) -> str:
        products = f"zip_with({left}, {right}, (x, y) -> DOUBLE(x) * y)"
        return f"aggregate({products}, 0D, (total, product) -> total + product)"

    mean = vector_to_array(Summarizer.mean(array_to_vector(col("embedding"))))
    centroids = materializer(
        dense_points.groupBy("component").agg(mean.alias("centre"))
    )
    norms = f"sqrt({dot('embedding', 'embedding')} * {dot('centre', 'centre')})"
    cosine = expr(f"nanvl(try_divide({dot('embedding', 'centre')}, {norms}), NULL)")
    is_core = coalesce(cosine > math.sqrt((1 + threshold) / 2) + 1e-9, lit(False))
    with_centroids = salted_join(
        dense_points, centroids, measure_skew(dense_points, ["component"])
    )
    return with_centroids.withColumn("core", is_core).drop("centre")


def _count_dense_cluster_links(
    dense_points: DataFrame, method: RandomProjectionConfig, materializer: Materializer
) -> DataFrame:
    """Return, as ``in_crowd``, the exact number of rows each ``node`` links to in its cluster.

    By the triangle inequality, all core vectors link to each other, so a sum gives their counts.
    Only non-core vectors are compared with the whole cluster, in one bounded-size tile per task.
    """

    def count_tile_links(tile: pa.Table) -> pa.Table:
        columns = ("node", "copies", "core", "asks")
        nodes, copies, is_core, is_query = (tile[name].to_numpy() for name in columns)
        matrix = _normalise_embeddings(tile["embedding"].combine_chunks())
        is_linked = matrix[is_query] @ matrix[~is_query].T >= method.threshold
        is_linked &= nodes[is_query, None] != nodes[~is_query]
        counts = np.zeros(len(tile), np.int64)
        counts[is_query], counts[~is_query] = (
            is_linked @ copies[~is_query],
            copies[is_query] @ is_linked * is_core[~is_query],
        )
        return pa.table({"node": nodes, "links": counts})

    members = materializer(
        _flag_core_vectors(dense_points, method.threshold, materializer)
    )
    totals = members.groupBy("component").agg(
        expr("sum(IF(core, copies, 0)) AS in_core"),
        expr(f"ceil(count_if(NOT core) / {method.block_rows}) AS rim_bands"),
        expr(f"ceil(count(*) / {method.block_rows}) AS bands"),
    )
    members = salted_join(
        members, materializer(totals), measure_skew(members, ["component"])
    )

    def assign_tiles(
        df: DataFrame, is_query: bool, hash_col: str, explode_col: str
    ) -> DataFrame:
        band_exprs = (
            f"pmod(xxhash64(node), {hash_col}s) {hash_col}",
            f"explode(sequence(0, {explode_col}s - 1)) {explode_col}",
        )
        passthrough_cols = "component", "node", "copies", "core", "embedding"
        return df.selectExpr(*passthrough_cols, f"{is_query} AS asks", *band_exprs)

    queries = assign_tiles(
        members.filter("NOT core"), True, hash_col="rim_band", explode_col="band"
    )
    candidates = assign_tiles(
        members.filter("rim_bands > 0"), False, hash_col="band", explode_col="rim_band"
    )
    tiles = queries.unionByName(candidates).groupBy("component", "rim_band", "band")
    tile_counts = tiles.applyInArrow(count_tile_links, "node BIGINT, links BIGINT")
    core_counts = members.filter("core").selectExpr("node", "in_core - copies AS links")
    return (
        tile_counts.union(core_counts)
        .groupBy("node")
        .agg(F.sum("links").alias("in_crowd"))
    )


def _group_linked_points(
    points: DataFrame, method: RandomProjectionConfig, materializer: Materializer
) -> DataFrame:
    """Return each linked ``node`` with its ``group_first`` id and linked row count (``others``)."""
    links = materializer(_find_window_links(points, method, materializer))
    directed_links = links.selectExpr(
        "stack(2, source, target, target, source) AS (node, other)", "crowded"
    )
    dense_flags = directed_links.groupBy("node").agg(F.max("crowded").alias("crowded"))
    groups = group_connected_nodes(points, links)
    linked = prefilter(points, groups.select("node")).join(groups.hint("merge"), "node")
    linked = materializer(linked.join(dense_flags.hint("merge"), "node"))
    dense_points = linked.filter("crowded").select(
        "component", "node", "copies", "embedding"
    )

    neighbours = linked.selectExpr("node AS other", "copies", "crowded").hint("merge")
    pairs = (
        directed_links.filter("NOT crowded").drop("crowded").join(neighbours, "other")
    )
    pair_counts = pairs.groupBy("node").agg(
        expr("sum(copies) AS listed"),
        expr("sum(IF(crowded, 0, copies)) AS outside_crowd"),
    )
    cluster_counts = _count_dense_cluster_links(
        dense_points, method, materializer
    ).hint("merge")
    with_counts = linked.join(pair_counts.hint("merge"), "node", "left").join(
        cluster_counts, "node", "left"
    )
    link_count_expr = (
        "IF(crowded, in_crowd + coalesce(outside_crowd, 0), listed) AS others"
    )
    return with_counts.selectExpr("node", "group_first", link_count_expr)


def near_duplicate_embeddings(
    vectors: DataFrame, method: RandomProjectionConfig = RandomProjectionConfig()
) -> DataFrame:
    """Group rows of ``vec_id``, ``embedding`` and ``label`` by cosine similarity.

    For every row, returns its ``vec_id``, ``n_links`` (the number of other rows directly linked to
    it), ``component_id`` (the smallest id in its connected component, including its own) and
    ``kept`` (whether these two ids are equal). Pairs below the threshold are never linked.

    Only vectors with the same label and length are compared. A row has no links if its label is
    null, or its vector is null, empty, all zeros or contains a null or non-finite value. Duplicate
    rows are all returned and link to each other. A row with a null id is linked as usual but is
    never marked ``kept``. Other columns are ignored. Empty input produces empty output.
    """
    is_valid = expr("""(label IS NOT NULL AND exists(embedding, x -> x != 0)
            AND forall(embedding, x -> abs(x) < DOUBLE('Infinity'))) IS TRUE""")
    # Use two differently seeded hashes as the join key to avoid shuffling the full vectors.
    content_hash = struct(
        *(xxhash64(lit(seed), "label", "embedding") for seed in (0, 1))
    )
    hashed = vectors.select("vec_id", "label", "embedding").withColumn(
        "content", content_hash
    )
    blocking_key = struct("label", size("embedding").alias("length")).alias("space")
    by_content = hashed.filter(is_valid).groupBy("content", blocking_key, "embedding")
    deduplicated = by_content.agg(
        count("*").alias("copies"), F.min("vec_id").alias("first")
    )
    with temporary_tables(vectors.sparkSession) as materializer:
        points = materializer(
            deduplicated.withColumn("node", monotonically_increasing_id())
        )
        linked = _group_linked_points(points, method, materializer).hint("merge")
        results = points.join(linked, "node", "left").selectExpr(
            "content",
            "copies - 1 + coalesce(others, 0) AS n_links",
            "coalesce(group_first, first) AS component_id",
        )
        results = materialize(results)
    members = materialize(
        hashed.select("vec_id", when(is_valid, col("content")).alias("content"))
    )
    joined = salted_join(members, results, measure_skew(members, ["content"]), "left")
    coalesce_exprs = (
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    )
    is_representative = expr("(vec_id = component_id) IS TRUE")
    return joined.selectExpr("vec_id", *coalesce_exprs).withColumn(
        "kept", is_representative
    )
