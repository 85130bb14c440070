"""Accident hotspot analysis using grid aggregation and clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from crashlens.functions.records import (
    coordinates_in_centimetres,
    grid_cell,
    has_valid_coordinates,
)
from crashlens.model import COORDINATES, REPORT_NUMBER, REPORTS
from crashlens.operators.centres import k_means
from crashlens.operators.density import density_clusters
from crashlens.operators.joins import measure_skew, salted_join
from crashlens.runtime import materialize
from crashlens.views import accidents, build_casualty_aggregates
from crashlens.warehouse import Warehouse


def grid_hotspots(
    warehouse: Warehouse, cell_metres: int = 100, min_peak: int = 5
) -> DataFrame:
    """Count accidents and deaths per grid cell, and accidents in each cell's 3x3 neighbourhood.

    A peak has at least ``min_peak`` accidents and more than each neighbour. Each cell's totals are
    replicated to its eight neighbours, so the smoothing is an aggregation and needs no join.
    """
    geolocated = accidents(warehouse, COORDINATES).filter(has_valid_coordinates())
    cell_totals = geolocated.groupBy(*grid_cell(cell_metres)).agg(
        *build_casualty_aggregates()
    )
    offsets = ", ".join(
        f"struct({dx} AS dx, {dy} AS dy)" for dx in (-1, 0, 1) for dy in (-1, 0, 1)
    )
    replicated = cell_totals.selectExpr("*", f"inline(array({offsets}))").selectExpr(
        "cell_x + dx AS cell_x",
        "cell_y + dy AS cell_y",
        "dx = 0 AND dy = 0 AS own",
        "accidents",
        "deaths",
    )
    neighbourhoods = replicated.groupBy("cell_x", "cell_y").agg(
        expr("max(IF(own, accidents, 0)) AS accidents"),
        expr("max(IF(own, deaths, 0)) AS deaths"),
        expr("sum(accidents) AS block_accidents"),
        expr("max(IF(own, 0, accidents)) AS highest_neighbour"),
    )
    is_peak = expr(f"accidents >= {min_peak} AND accidents > highest_neighbour")
    return (
        neighbourhoods.filter("accidents > 0")
        .withColumn("is_peak", is_peak)
        .drop("highest_neighbour")
    )


def _get_geolocated_reports(warehouse: Warehouse) -> DataFrame:
    return warehouse.table(REPORTS, COORDINATES).filter(has_valid_coordinates())


def black_spot_clusters(
    warehouse: Warehouse, metres: int = 30, min_neighbours: int = 4
) -> DataFrame:
    """Find black spots with DBSCAN and return each clustered report with its cluster id and size.

    A report is a core point if at least ``min_neighbours`` others lie within ``metres``. Connected
    core points form a cluster, whose id is their smallest report number. Non-core reports within
    ``metres`` of a core point join its cluster as border points.
    """
    reports = materialize(
        _get_geolocated_reports(warehouse).select(
            REPORT_NUMBER, *coordinates_in_centimetres()
        )
    )
    points = reports.groupBy("x", "y").agg(
        count("*").alias("weight"), F.min(REPORT_NUMBER).alias("label")
    )
    clusters = density_clusters(points, metres * 100, min_neighbours + 1)
    members = materialize(
        salted_join(reports, clusters, measure_skew(reports, ["x", "y"]))
    )
    cluster_sizes = members.groupBy("cluster").agg(count("*").alias("cluster_size"))
    return salted_join(
        members, cluster_sizes, measure_skew(members, ["cluster"])
    ).selectExpr(REPORT_NUMBER, "cluster AS cluster_id", "is_core", "cluster_size")


def rescue_base_placement(warehouse: Warehouse, bases: int = 20) -> DataFrame:
    """Choose rescue base sites by running k-means on accident coordinates.

    Each row includes the number of ``accidents`` nearest to the base and their RMS distance.
    """
    coordinate_cols = [
        col(axis).cast("double").alias(name) for axis, name in zip(COORDINATES, "xy")
    ]
    points = materialize(_get_geolocated_reports(warehouse).select(*coordinate_cols))
    return k_means(points, bases).toDF(
        "base_id", "base_x", "base_y", "accidents", "rms_metres"
    )
