"""Distributed k-means on the full dataset. Only cluster centres are collected to the driver."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil, dist

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, desc, element_at, expr, lit

from crashlens.runtime import run_in_parallel, materialize

_MIN_ROWS_PER_TASK = 25_000
_MAX_ROWS_PER_TASK = 500_000
_ENOUGH_TASKS, _MAX_TASKS = 48, 8_192
_NUM_INITIALIZATIONS = 4

# Absolute tolerance between a centre and its cluster mean, so single-point clusters converge too.
_DRIFT_TOLERANCE = 0.005


def _task_count(row_count: int) -> int:
    """Choose a task count, favouring larger tasks since each iteration collects from every task."""
    parallelism = min(ceil(row_count / _MIN_ROWS_PER_TASK), _ENOUGH_TASKS)
    return min(max(parallelism, ceil(row_count / _MAX_ROWS_PER_TASK)), _MAX_TASKS)


def fit_k_means(
    df: DataFrame,
    key: Sequence[str],
    weight_col: str,
    k: int,
    seed: int,
    tolerance: float = 1e-4,
) -> KMeansModel:
    """Fit k-means on the ``features`` column of a non-empty DataFrame with a unique ``key``.

    Initial centres are sampled per partition, so fixed partitioning and order make it reproducible.
    """
    num_partitions = _task_count(df.count())
    # The block solver fails if there are fewer distinct vectors than centres.
    estimator = KMeans(
        k=k, seed=seed, weightCol=weight_col, tol=tolerance, solver="row"
    )
    return estimator.fit(
        df.repartition(num_partitions, *key).sortWithinPartitions(*key)
    )


def _select_initial_centres(points: DataFrame, k: int) -> list[tuple[float, float]]:
    if k == 1:
        return [tuple(points.first()[:2])]
    vectors = points.withColumn("features", array_to_vector(array("x", "y")))

    def fit_with_seed(seed: int) -> tuple[float, list[tuple[float, float]]]:
        model = fit_k_means(vectors, ["x", "y"], "weight", k, seed)
        centres = sorted({tuple(centre.tolist()) for centre in model.clusterCenters()})
        return model.summary.trainingCost, centres

    return min(
        run_in_parallel(points.sparkSession, fit_with_seed, range(_NUM_INITIALIZATIONS))
    )[1]


def _assign_nearest_centre(
    points: DataFrame, centres: list[tuple[float, float]]
) -> DataFrame:
    """Add the nearest ``centre`` and its ``squared`` distance, breaking ties by lowest index."""
    distances = ", ".join(
        f"pow(x - {x!r}D, 2) + pow(y - {y!r}D, 2)" for x, y in centres
    )
    return points.selectExpr("*", f"array({distances}) AS distances").selectExpr(
        *points.columns,
        "INT(array_position(distances, array_min(distances))) AS centre",
        "DOUBLE(array_min(distances)) AS squared",
    )


def k_means(points: DataFrame, k: int, tolerance: float = 0.05) -> DataFrame:
    """Compute up to ``k`` cluster centres for points with double ``x`` and ``y`` columns.

    Fits several initialisations on the distinct points, weighted by count, then refines the best
    with Lloyd's algorithm. Returns ``centre`` (numbered by ``x``, then ``y``), ``x``, ``y``, the
    number of assigned ``points`` and their ``rms`` distance. No cluster is empty, and each centre
    lies within ``tolerance * rms`` of its cluster mean.
    """
    weighted_points = materialize(
        points.groupBy("x", "y").agg(count("*").alias("weight"))
    )
    if not (k := min(k, weighted_points.count())):
        schema = "centre INT, x DOUBLE, y DOUBLE, points BIGINT, rms DOUBLE"
        return points.sparkSession.createDataFrame([], schema)
    centres = _select_initial_centres(weighted_points, k)
    while True:
        assigned = _assign_nearest_centre(weighted_points, centres)
        stats_df = assigned.groupBy("centre").agg(
            expr("sum(weight) AS points"),
            expr("sqrt(sum(weight * squared) / sum(weight)) AS rms"),
            expr(
                "struct(sum(weight * x) / sum(weight), sum(weight * y) / sum(weight)) AS mean"
            ),
        )
        stats = stats_df.collect()
        means = [tuple(row.mean) for row in stats]
        drift = max(
            dist(row.mean, centres[row.centre - 1]) - tolerance * row.rms
            for row in stats
        )
        if len(stats) < k:
            means.append(tuple(assigned.orderBy(desc("squared"), "x", "y").first()[:2]))
        elif drift <= _DRIFT_TOLERANCE:
            break
        centres = sorted(set(means))
    x_col, y_col = (
        element_at(lit(list(axis)), col("centre")) for axis in zip(*centres)
    )
    return stats_df.select(
        "centre", x_col.alias("x"), y_col.alias("y"), "points", "rms"
    )
