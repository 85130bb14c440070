"""Check generic operators against brute force, on inputs that trigger their large-scale plans."""

from __future__ import annotations

from itertools import combinations, pairwise, product
from random import Random

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, desc, expr, spark_partition_id

from crashlens.operators.centres import fit_k_means, k_means
from crashlens.operators.components import connected_components
from crashlens.operators.dedupe import (
    column_max_per_key,
    nulls_last_struct,
    deduplicate_by_key,
)
from crashlens.operators.density import density_clusters
from crashlens.operators.frames import conform_to_schema
from crashlens.operators.graph import CoOccurrenceGraph
from crashlens.operators.joins import (
    compute_key_ranges,
    measure_skew,
    measure_skews,
    prefilter,
    salted_join,
    split_by_candidate_keys,
)
from crashlens.operators.ordering import (
    RunningAggregate,
    add_row_index,
    add_global_running_aggregates,
    add_grouped_running_aggregates,
)
from crashlens.operators.patches import PATCH_KEY, cover_with_patches
from crashlens.operators.proximity import proximity_join
from crashlens.operators.similarity import similar_pairs
from crashlens.runtime import HOT_KEY_ROWS, materialize
from tests.support import sort_rows, measured, collect_sorted_rows


@pytest.fixture(scope="module")
def uncoalesced(spark):
    """Return a session without AQE or auto-broadcast, so shuffles keep all eight partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def stored(spark, rows, schema):
    return materialize(spark.createDataFrame(rows, schema).coalesce(2))


@pytest.mark.parametrize("partitions", [1, 7])
def test_deduplicate_keeps_smallest_row_per_key_with_nulls_last(spark, partitions):
    rng = Random(partitions)
    values = ([*range(30), None], ["Z", "a", "Á", None], [1, 2, None])
    rows = [tuple(map(rng.choice, values)) for _ in range(120)]
    expected = sort_rows(
        {row[0]: row for row in sort_rows(rows)[::-1] if row[0] is not None}.values()
    )
    df = spark.createDataFrame(rows, "k INT, a STRING, b INT").repartition(partitions)
    assert collect_sorted_rows(deduplicate_by_key(df, ["k"])) == expected
    aggregated_df = (
        df.dropna(subset="k")
        .groupBy("k")
        .agg(F.min(nulls_last_struct("ab")).alias("m"))
    )
    assert collect_sorted_rows(aggregated_df, "k", "m.a", "m.b") == expected


def test_column_max_compares_strings_by_code_point(spark):
    rows = [(1, text) for text in ("Z", "a", "Á", None)] + [(2, None), (None, "x")]
    df = spark.createDataFrame(rows, "k INT, text STRING")
    assert collect_sorted_rows(column_max_per_key(df, ["k"])) == [(1, "Á"), (2, None)]


def test_conform_renames_and_casts_by_position(spark):
    df = spark.sql("SELECT '7' AS a, 8 AS b")
    assert conform_to_schema(df, {"x": "bigint", "y": "string"}).first().asDict() == {
        "x": 7,
        "y": "8",
    }
    with pytest.raises(ValueError, match="shorter"):
        conform_to_schema(df, {"x": "int"})


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(strained, how):
    key_expr = (
        "CASE id % 5 WHEN 0 THEN 1 WHEN 1 THEN -1 WHEN 2 THEN NULL ELSE id END AS k"
    )
    df = strained.range(500).selectExpr(key_expr, "id AS v")
    lookup_df = strained.range(600).selectExpr("id DIV 2 AS k", "id AS w")
    skew = measure_skew(df, ["k"])
    assert len(skew.hot) == 3
    assert collect_sorted_rows(
        salted_join(df, lookup_df, skew, how)
    ) == collect_sorted_rows(df.join(lookup_df, "k", how))


@pytest.mark.parametrize("value", ["id", "'identical'"])
def test_salted_join_spreads_hot_key_across_partitions(uncoalesced, value):
    df = uncoalesced.range(0, 600_000, 1, 64).selectExpr(
        "IF(id % 3 = 0, 7, id) k", f"{value} v"
    )
    lookup_df = uncoalesced.range(600_000).selectExpr("id AS k")

    def get_max_partition_share(joined_df):
        return (
            max(
                row[1]
                for row in joined_df.groupBy(spark_partition_id()).count().collect()
            )
            / 6e5
        )

    assert get_max_partition_share(df.join(lookup_df, "k")) > 0.4
    assert (
        get_max_partition_share(salted_join(df, lookup_df, measure_skew(df, ["k"])))
        < 0.2
    )


def test_measure_skews_matches_per_column_measurements(strained):
    df = strained.range(500).selectExpr("least(id, 400) AS a", "id % 2 AS b", "id AS c")
    skews = measure_skews(df, ["a", "b", "c"])
    assert [len(skew.hot) for skew in skews] == [1, 2, 0]
    assert [set(skew.hot) for skew in skews] == [
        set(measure_skew(df, k).hot) for k in "abc"
    ]


def test_outlier_key_does_not_widen_other_key_ranges(spark):
    keys_df = spark.range(5_000).selectExpr(
        "IF(id = 7, 'R00-0', 'R23-' || (id + 10000)) k", "id n"
    )
    key_ranges = sorted(
        compute_key_ranges(keys_df), key=lambda key_range: key_range["k"]
    )
    assert key_ranges[0] == {"k": ("R00-0", "R00-0"), "n": (7, 7)}
    assert (key_ranges[1]["k"][0], key_ranges[-1]["k"][1]) == ("R23-10000", "R23-14999")
    assert len(key_ranges) < 100
    assert compute_key_ranges(keys_df.limit(0)) == []


def test_prefilter_keeps_all_matches_with_few_false_positives(strained):
    history_df = strained.range(300_000).selectExpr(
        "STRING(id) AS k", "INT(id % 3) AS n"
    )
    batch_df = strained.range(0, 300_000, 30).selectExpr("STRING(id) AS k", "0 AS n")
    candidates_df = prefilter(history_df, batch_df)
    assert batch_df.subtract(candidates_df).isEmpty()
    assert candidates_df.count() < 10_100


def test_split_by_candidate_keys_has_no_false_negatives_or_lost_rows(spark, strained):
    df = strained.range(100_000).selectExpr("nullif(id % 50000, 0) AS k", "id")
    candidates_df, unmatched_df = split_by_candidate_keys(
        df, strained.range(100).selectExpr("nullif(id, 0) AS k")
    )
    assert (
        unmatched_df.filter("k IS NULL OR k < 100").isEmpty()
        and 200 <= candidates_df.count() < 220
    )
    counts_df = candidates_df.union(unmatched_df).selectExpr(
        "count(*)", "count(DISTINCT id)"
    )
    assert collect_sorted_rows(counts_df) == [(100_000, 100_000)]
    assert [
        split_df.count()
        for split_df in split_by_candidate_keys(spark.range(9), spark.range(2))
    ] == [9, 0]


RUNNING_AGGREGATES = {
    "total": RunningAggregate(F.sum, "v"),
    "high": RunningAggregate(F.max, "v"),
    "low_after": RunningAggregate(F.min, "v", after=True),
}


def sequences(spark):
    return spark.range(400).selectExpr(
        "IF(id % 2 = 0, 0, id % 41) AS g",
        "id AS t",
        "IF(id % 50 > 20, hash(id) % 100, NULL) AS v",
    )


def with_reference_windows(df, window):
    preceding = window.rowsBetween(-999, -1)
    following = window.rowsBetween(1, 999)
    return df.select(
        "*",
        F.sum("v").over(preceding),
        F.max("v").over(preceding),
        F.min("v").over(following),
    )


def test_grouped_running_aggregates_match_window_on_skewed_data(strained):
    df = sequences(strained)
    skew = measure_skew(df, ["g"])
    assert len(skew.hot) == 1
    result_df = add_grouped_running_aggregates(
        df, skew, ["t"], expr("t DIV 16"), **RUNNING_AGGREGATES
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        with_reference_windows(df, Window.partitionBy("g").orderBy("t"))
    )


def test_global_running_aggregates_match_unpartitioned_window(uncoalesced):
    df = sequences(uncoalesced)
    result_df = add_global_running_aggregates(df, ["g", "t"], **RUNNING_AGGREGATES)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        with_reference_windows(df, Window.orderBy("g", "t"))
    )


def test_row_index_is_consecutive_across_range_partitions(uncoalesced):
    indexed_df = add_row_index(uncoalesced.range(1_000), [desc("id")])
    assert collect_sorted_rows(indexed_df) == [(n, 999 - n) for n in range(1_000)]


def edit_distance(a, b):
    previous = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        current = [i]
        for j, char_b in enumerate(b):
            current.append(
                min(
                    previous[j + 1] + 1,
                    current[j] + 1,
                    previous[j] + (char_a != char_b),
                )
            )
        previous = current
    return previous[-1]


def test_similar_pairs_finds_all_pairs_within_edit_distance_two(strained):
    rng = Random(0)
    texts = {
        "".join(letters)
        for size in range(1, 6)
        for letters in product("AB", repeat=size)
    }
    for _ in range(200):
        letters = list("ABCDÉFGHIJKLM")
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(letters) + 1)
            letters[position : position + rng.randint(0, 1)] = rng.choice(["", "X"])
        texts.add("".join(letters))
    df = stored(
        strained, [*((1, text) for text in texts), (2, "A")], "g INT, text STRING"
    )
    actual = similar_pairs(df, "g", "text").collect()
    pair_distances = (
        (a, b, edit_distance(a, b)) for a, b in combinations(sorted(texts), 2)
    )
    expected = [pair for pair in pair_distances if pair[2] <= 2]
    assert (
        sorted((*sorted([row.a.text, row.b.text]), row.edits) for row in actual)
        == expected
    )


def test_proximity_join_returns_each_nearby_pair_once(strained):
    rng = Random(0)
    points = [
        (n, *(rng.randint(-20, 20) for _ in "xy"), rng.randint(-60, 60))
        for n in range(300)
    ]
    df = stored(strained, points, "id INT, x BIGINT, y BIGINT, second BIGINT")
    expected = [
        (a[0], b[0])
        for a, b in product(points, points)
        if (a[1] - b[1]) ** 2 + (a[2] - b[2]) ** 2 <= 25 and abs(a[3] - b[3]) <= 3
    ]
    assert (
        collect_sorted_rows(proximity_join(df, df, 5, seconds=3), "id", "other_id")
        == expected
    )


@pytest.mark.parametrize("session", ["strained", "uncoalesced"])
def test_connected_components_handles_long_chain_star_and_self_loop(request, session):
    chain = Random(0).sample(range(-200, 200), 400)
    star = [(1000, leaf) for leaf in range(1001, 1100)]
    edges = [*pairwise(chain), *star, (2000, 2000)]
    edges_df = stored(
        request.getfixturevalue(session), edges, "source BIGINT, target BIGINT"
    )
    components = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(collect_list("node"))
        .collect()
    )
    assert sorted(sorted(nodes) for _, nodes in components) == [
        sorted(chain),
        [*range(1000, 1100)],
        [2000],
    ]


def test_degrees_shuffle_size_scales_linearly_for_hub_node(strained):
    def measure_shuffle_bytes(num_groups):
        # Node 0 belongs to every group; the other five nodes in each group are unique to it.
        df = strained.range(6 * num_groups).selectExpr(
            "id DIV 6 group", "IF(id % 6 = 0, 0, id) node"
        )
        with measured(strained) as metrics:
            degrees = dict(CoOccurrenceGraph(materialize(df)).degrees().collect())
        assert degrees.pop(0) == 5 * num_groups and set(degrees.values()) == {5}
        return metrics["shuffled_bytes"]

    assert measure_shuffle_bytes(1_000) < 12 * measure_shuffle_bytes(100)


def test_shortest_hops_matches_bfs_on_long_chain_with_cliques_and_branches(spark):
    # Disable AQE: replanning after each of a thousand tiny stages would dominate the runtime.
    spark = spark.newSession()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    chain = Random(0).sample(range(600), 600)
    cliques = [
        [chain[i], chain[i + 1], *range(1000 * i, 1000 * i + 80)]
        for i in (3, 15, 16, 300)
    ]
    branches = [[300_079, 900], [300_005, 900], [3000, 901], [5000, 5001]]
    groups = [*pairwise(chain), *cliques, *branches]
    expected, frontier = {chain[0]: (None, 0)}, [chain[0]]
    while frontier:
        edges = [
            (n, parent)
            for parent in frontier
            for group in groups
            if parent in group
            for n in group
        ]
        level = {
            n: (parent, expected[parent][1] + 1)
            for n, parent in sorted(edges)[::-1]
            if n not in expected
        }
        expected, frontier = expected | level, list(level)

    rows = [(group_id, node) for group_id, group in enumerate(groups) for node in group]
    graph = CoOccurrenceGraph(stored(spark, rows, "group INT, node BIGINT"))
    hops_df = graph.shortest_hops(spark.sql(f"SELECT {chain[0]}L AS node"))
    assert collect_sorted_rows(hops_df) == sort_rows(
        (node, *parent_and_hops) for node, parent_and_hops in expected.items()
    )


def test_patches_cover_each_circle_exactly_with_far_fewer_rows_than_pairs(spark):
    rng = np.random.default_rng(0)
    points = np.vstack(
        [rng.integers(0, 256, (6000, 2)), rng.integers(-200, 500, (300, 2))]
    )
    rows = [(point_id, x, y, 0) for point_id, (x, y) in enumerate(points.tolist())]
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS.name, "10000")
    events_df = stored(session, rows, "id INT, x BIGINT, y BIGINT, second BIGINT")
    cover = cover_with_patches(
        events_df.filter("id BETWEEN 5950 AND 6049"), events_df, 100, seconds=0
    )

    patch_totals_df = cover.events.groupBy(*PATCH_KEY).agg(
        count("*").alias("n"), F.sum("id").alias("ids")
    )
    result_df = (
        cover.probes.join(patch_totals_df, list(PATCH_KEY))
        .groupBy("id")
        .sum("n", "ids")
    )
    neighbours = {
        point_id: np.flatnonzero(
            ((points - points[point_id]) ** 2).sum(axis=1) <= 100**2
        )
        for point_id in range(5950, 6050)
    }
    assert collect_sorted_rows(result_df) == [
        (point_id, len(ids), ids.sum()) for point_id, ids in neighbours.items()
    ]
    assert cover.probes.count() < sum(map(len, neighbours.values())) / 4


def test_density_clusters_match_reference_dbscan(spark):
    rng = np.random.default_rng(0)
    blobs = [
        rng.normal(centre, 7, (150, 2)) for centre in rng.integers(40, 260, (8, 2))
    ]
    points = np.unique(
        np.vstack([*blobs, rng.uniform(0, 300, (700, 2))]).astype(int), axis=0
    )
    weights = rng.choice([1, 1, 1, 2], len(points))
    adjacency = ((points[:, None] - points[None]) ** 2).sum(axis=2) <= 100
    is_core = adjacency @ weights >= 5
    noise_label = len(points)
    labels = np.where(is_core, np.arange(len(points)), noise_label)
    while (
        (propagated := np.where(adjacency & is_core, labels, noise_label).min(axis=1))
        != labels
    ).any():
        labels = propagated
    expected = [
        row
        for row in zip(*points.T.tolist(), labels.tolist(), is_core.tolist())
        if row[2] != noise_label
    ]

    rows = list(zip(*points.T.tolist(), weights.tolist(), range(len(points))))
    points_df = spark.createDataFrame(
        rows, "x BIGINT, y BIGINT, weight BIGINT, label INT"
    )
    assert (
        collect_sorted_rows(density_clusters(points_df, radius=10, min_weight=5))
        == expected
    )


def test_k_means_recovers_well_separated_imbalanced_clusters(spark):
    rng = np.random.default_rng(0)
    sizes = {(0, 0): 6000, (900, 0): 300, (0, 900): 30, (9e6, 9e6): 1}
    points = np.vstack(
        [rng.normal(centre, 10, (size, 2)) for centre, size in sizes.items()]
    )
    centres = k_means(stored(spark, points.tolist(), "x DOUBLE, y DOUBLE"), 4).collect()
    assert sorted(row.points for row in centres) == sorted(sizes.values())


def test_k_means_grows_partitions_to_size_limit_before_adding_more(
    uncoalesced, monkeypatch
):
    monkeypatch.setattr(KMeans, "fit", lambda _, df: df.rdd.getNumPartitions())
    sizes = (100_000, 9_000_000, 54_000_000)
    partition_counts = [
        fit_k_means(uncoalesced.range(size), ["id"], "id", k=2, seed=0)
        for size in sizes
    ]
    assert partition_counts == [4, 48, 108]


def test_k_means_returns_one_centre_per_distinct_point_when_fewer_than_k(spark):
    points_df = stored(
        spark, [(5.01, 1.0), (5.0, 1.0), (5.0, 1.0), (2.0, 9.0)], "x DOUBLE, y DOUBLE"
    )
    expected = [(1, 2.0, 9.0, 1, 0.0), (2, 5.0, 1.0, 2, 0.0), (3, 5.01, 1.0, 1, 0.0)]
    assert collect_sorted_rows(k_means(points_df, 20)) == expected
