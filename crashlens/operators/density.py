"""Exact grid-based density clustering (DBSCAN), after Gan and Tao (SIGMOD 2015).

A cell's diagonal is at most the radius, so all points in a cell are neighbours. A cell with enough
weight is therefore core without any distance computation, and clusters are built by connecting
cells rather than points. Dense regions, where pairwise comparisons would explode, are the cheapest.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, explode, expr

from crashlens.functions.geometry import (
    bounding_box,
    min_squared_distance_to_box,
    squared_length,
)
from crashlens.operators.components import connected_components
from crashlens.operators.joins import KeySkew, measure_skew, salted_join
from crashlens.operators.proximity import proximity_join
from crashlens.runtime import Materializer, materialize, temporary_tables

# Cell id = grid column * _CELLS_PER_COLUMN + grid row.
_CELLS_PER_COLUMN = 2**31


def _find_sparse_cell_neighbours(
    points: DataFrame, skew: KeySkew, radius: int, min_weight: int
) -> DataFrame:
    """Pair each point in a cell below ``min_weight`` with its neighbours, including itself.

    Sparse cells hold only a few points each, which bounds the join fan-out per neighbour.
    """
    weights = points.groupBy("cell").agg(F.sum("weight").alias("weight"))
    sparse_points = salted_join(
        points, weights.filter(f"weight >= {min_weight}"), skew, "left_anti"
    )
    return proximity_join(
        sparse_points.select("x", "y"), points.select("x", "y", "weight"), radius
    )


def _build_cell_edges(
    core: DataFrame, radius: int, cell_size: int, materialize_temp: Materializer
) -> DataFrame:
    """Build edges between cells that have core points within ``radius`` of each other.

    A cell's nearest point to any outside point is the first or last in its row or column. Only
    these boundary points are compared: at most ``4 * cell_size`` per cell, regardless of density.
    Points too far from the other cell's bounding box are pruned; the first match ends the search.
    """
    lines = core.selectExpr(
        "cell", "stack(2, true, y, x, false, x, y) AS (is_row, line, along)"
    )
    extremes = lines.groupBy("cell", "is_row", "line").agg(
        expr("array(min(along), max(along)) AS ends")
    )
    boundaries = materialize_temp(
        extremes.withColumn("along", explode(array_distinct("ends")))
        .selectExpr(
            "cell", "IF(is_row, along, line) AS x", "IF(is_row, line, along) AS y"
        )
        .groupBy("cell")
        .agg(
            expr("collect_set(struct(x, y)) AS rim"),
            bounding_box("x", "y").alias("box"),
        )
    )
    axis_offsets = range(-(radius // cell_size + 1), radius // cell_size + 2)
    cell_offsets = [
        dx * _CELLS_PER_COLUMN + dy for dx in axis_offsets for dy in axis_offsets
    ]
    targets = ", ".join(f"cell + {offset}" for offset in cell_offsets if offset > 0)
    candidates = boundaries.selectExpr(
        "cell AS source", "rim", f"explode(array({targets})) AS target"
    )
    is_near_box = f"{min_squared_distance_to_box('a.x', 'a.y', 'box')} <= {radius**2}"
    is_within_radius = f"{squared_length('a.x - b.x', 'a.y - b.y')} <= {radius**2}"
    return (
        candidates.join(boundaries.toDF("target", "other_rim", "box"), "target")
        .filter(
            f"exists(rim, a -> {is_near_box} AND exists(other_rim, b -> {is_within_radius}))"
        )
        .select("source", "target")
    )


def _assign_cell_clusters(
    core: DataFrame, radius: int, cell_size: int, materialize_temp: Materializer
) -> DataFrame:
    components = connected_components(
        _build_cell_edges(core, radius, cell_size, materialize_temp)
    )
    cells = materialize_temp(
        core.groupBy("cell")
        .agg(F.min("label").alias("label"))
        .join(components.withColumnRenamed("node", "cell"), "cell", "left")
        .selectExpr("cell", "label", "coalesce(component, cell) AS component")
    )
    labels = cells.groupBy("component").agg(F.min("label").alias("cluster"))
    return salted_join(cells, labels, measure_skew(cells, ["component"])).select(
        "cell", "cluster"
    )


def density_clusters(points: DataFrame, radius: int, min_weight: int) -> DataFrame:
    """Cluster distinct points with non-negative integer ``x``, ``y``, ``weight`` and ``label``.

    A point is core if the weight within ``radius``, including its own, is at least ``min_weight``.
    Returns ``x``, ``y``, ``cluster`` and ``is_core`` for the clustered points. A cluster's id is
    its minimum core label, and a border point joins the neighbouring cluster with the lowest id.
    """
    cell_size = isqrt(radius * radius // 2) + 1
    cell_id = expr(f"x DIV {cell_size} * {_CELLS_PER_COLUMN} + y DIV {cell_size}")
    with temporary_tables(points.sparkSession) as materialize_temp:
        points = materialize_temp(points.withColumn("cell", cell_id))
        skew = measure_skew(points, ["cell"])
        neighbours = materialize_temp(
            _find_sparse_cell_neighbours(points, skew, radius, min_weight)
        )
        density = neighbours.groupBy("x", "y").agg(
            F.sum("other_weight").alias("weight")
        )
        core = materialize_temp(
            points.join(
                density.filter(f"weight < {min_weight}"), ["x", "y"], "left_anti"
            )
        )
        clusters = _assign_cell_clusters(core, radius, cell_size, materialize_temp)
        clustered = materialize_temp(
            salted_join(core, clusters, skew).select("x", "y", "cluster")
        )
        border = (
            neighbours.join(
                clustered.toDF("other_x", "other_y", "cluster"), ["other_x", "other_y"]
            )
            .groupBy("x", "y")
            .agg(F.min("cluster").alias("cluster"))
            .join(clustered, ["x", "y"], "left_anti")
            .selectExpr("*", "false")
        )
        return materialize(clustered.selectExpr("*", "true AS is_core").union(border))
