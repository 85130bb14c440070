from __future__ import annotations

import math

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from crashlens.llm.embedding_dedup import (
    RandomProjectionConfig,
    near_duplicate_embeddings,
)
from crashlens.llm.queries import embedding_groups
from crashlens.llm.sql import EMBEDDING_GROUPS
from crashlens.runtime import materialize
from tests.llm.support import find_connected_components
from tests.support import assert_same_rows, collect_sorted_rows

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"


def generate_clustered_vectors(
    rng: np.random.Generator, n_clusters: int, cluster_size: int, noise: float
) -> np.ndarray:
    """Generate vectors with a within-cluster cosine similarity of about 1 / (1 + noise**2)."""
    centroids = np.repeat(rng.standard_normal((n_clusters, 32)), cluster_size, axis=0)
    return (centroids + noise * rng.standard_normal(centroids.shape)).astype(np.float32)


def make_embedding_table(vectors: np.ndarray, labels: np.ndarray) -> pa.Table:
    return pa.table(
        {"vec_id": range(len(vectors)), "embedding": list(vectors), "label": labels}
    )


def compute_adjacency_matrix(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    normalized = vectors / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    return (
        (normalized @ normalized.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )


def make_vector_at_angle(degrees: float, length: float = 1.0) -> list[float]:
    return [
        length * math.cos(math.radians(degrees)),
        length * math.sin(math.radians(degrees)),
    ]


def test_groups_vectors_transitively_by_similarity_threshold_and_label(spark):
    max_angle = math.degrees(math.acos(0.93))
    angles = {5: 0, 3: max_angle - 1e-6, 8: 2 * max_angle - 2e-6, 1: 3 * max_angle}
    rows = [
        (n, make_vector_at_angle(angle, 10.0 ** (n * 30)), 1)
        for n, angle in angles.items()
    ]
    vectors = spark.createDataFrame([*rows, (2, make_vector_at_angle(0), 2)], SCHEMA)
    assert collect_sorted_rows(near_duplicate_embeddings(vectors)) == [
        (1, 0, 1, True),
        (2, 0, 2, True),
        (3, 2, 3, True),
        (5, 1, 3, False),
        (8, 1, 3, False),
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    singletons = (
        [(vector, 1) for vector in invalid_vectors * 2]
        + [([1.0, 0.0], None)] * 2
        + [([1.0], 1)]
    )
    duplicates = [(n, [1.0, 0.0], 1) for n in (50, 50, 60, None)] + [
        (70, [2.0, 0.1], 1)
    ]
    vectors = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(singletons)] + duplicates, SCHEMA
    )
    colliding_columns = dict.fromkeys(
        ["node", "content", "space", "kept", "n_links"], lit("x")
    )
    assert collect_sorted_rows(
        near_duplicate_embeddings(vectors.withColumns(colliding_columns))
    ) == [
        *((n, 0, n, True) for n in range(len(singletons))),
        *((n, 4, 50, n == 50) for n in (50, 50, 60, 70, None)),
    ]
    assert near_duplicate_embeddings(materialize(vectors.limit(0))).isEmpty()


def test_finds_all_edges_in_clusters_much_larger_than_window(strained):
    rng = np.random.default_rng(1)
    tight = generate_clustered_vectors(rng, 1, 500, 0.05)
    loose = generate_clustered_vectors(rng, 2, 200, 0.2)
    duplicates = generate_clustered_vectors(rng, 1, 80, 0)
    pairs = generate_clustered_vectors(rng, 99, 2, 0.1)
    vectors = rng.permutation(np.vstack([tight, loose, loose[:30], duplicates, pairs]))
    labels = np.zeros(len(vectors), np.int32)
    adjacency = compute_adjacency_matrix(vectors, labels)
    components = find_connected_components(len(vectors), np.argwhere(adjacency))
    df = strained.createDataFrame(make_embedding_table(vectors, labels))
    rows = collect_sorted_rows(
        near_duplicate_embeddings(df, RandomProjectionConfig(window=16))
    )
    assert [row[1:3] for row in rows] == list(zip(adjacency.sum(axis=1), components))


def test_meets_recall_target_for_pairs_near_threshold(spark):
    vectors = generate_clustered_vectors(np.random.default_rng(2), 2_500, 2, 0.27)
    labels = np.zeros(len(vectors), np.int32)
    expected_counts = compute_adjacency_matrix(vectors, labels).sum(axis=1)
    df = spark.createDataFrame(make_embedding_table(vectors, labels))
    rows = collect_sorted_rows(
        near_duplicate_embeddings(df, RandomProjectionConfig(window=32))
    )
    actual_counts = np.array([n_links for _, n_links, _, _ in rows])
    assert expected_counts.sum() > 1_000 and np.all(actual_counts <= expected_counts)
    assert actual_counts.sum() / expected_counts.sum() >= 0.98


@pytest.mark.parametrize("evenly_spread", [0, 6_000])
def test_meets_recall_target_for_large_label_with_anisotropic_vectors(
    spark, evenly_spread
):
    def normalize(rows: np.ndarray) -> np.ndarray:
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    def rotate_randomly(rows: np.ndarray, cosine: float) -> np.ndarray:
        orthogonal = rng.standard_normal(rows.shape)
        orthogonal -= rows * (orthogonal * rows).sum(axis=1, keepdims=True)
        return cosine * rows + math.sqrt(1 - cosine**2) * normalize(orthogonal)

    rng = np.random.default_rng(4)
    cone = rotate_randomly(
        normalize(np.ones((9_000 - evenly_spread, 64))), math.sqrt(0.8)
    )
    isotropic = normalize(rng.standard_normal((evenly_spread, 64)))
    vectors = np.vstack([cone, rotate_randomly(cone[:1_000], 0.931), isotropic])
    expected_counts = np.hstack(
        [(batch @ vectors.T >= 0.93).sum(axis=1) - 1 for batch in np.split(vectors, 10)]
    )
    df = spark.createDataFrame(
        make_embedding_table(vectors, np.zeros(len(vectors), np.int32))
    )
    rows = collect_sorted_rows(
        near_duplicate_embeddings(df, RandomProjectionConfig(window=32))
    )
    actual_counts = np.array([n_links for _, n_links, _, _ in rows])
    assert expected_counts.sum() >= 2_000 and np.all(actual_counts <= expected_counts)
    assert actual_counts.sum() / expected_counts.sum() >= 0.98


def test_pass_count_grows_with_vector_count():
    assert list(
        map(RandomProjectionConfig().passes, (1, 10**4, 10**6, 10**9))
    ) == [4, 10, 25, 95]
    with pytest.raises(ValueError):
        RandomProjectionConfig(recall=1)


def test_embedding_groups_matches_reference_sql(spark, sample_dir, tmp_path):
    rng = np.random.default_rng(3)
    synthetic_table = make_embedding_table(
        generate_clustered_vectors(rng, 30, 20, 0.25), rng.integers(0, 3, 600)
    )
    pq.write_table(synthetic_table, tmp_path / "embeddings.parquet")
    for data_dir in (sample_dir, str(tmp_path)):
        with duckdb.connect() as conn:
            conn.execute(
                f"CREATE VIEW embeddings AS FROM '{data_dir}/embeddings.parquet'"
            )
            expected = conn.sql(EMBEDDING_GROUPS).fetchall()
        assert_same_rows(embedding_groups(spark, data_dir).collect(), expected)
