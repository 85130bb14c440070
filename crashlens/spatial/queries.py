"""Entry points that run the spatial analyses directly on the feed tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.spatial import addresses, forerunners, hotspots
from crashlens.warehouse import FeedWarehouse


def grid_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a smoothed heat map on a 100-metre grid and flag its peaks."""
    return hotspots.grid_hotspots(FeedWarehouse.open(spark, data_dir))


def black_spot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster reports by spatial density."""
    return hotspots.black_spot_clusters(FeedWarehouse.open(spark, data_dir))


def rescue_base_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose 20 rescue base sites by running k-means on accident coordinates."""
    return hotspots.rescue_base_placement(FeedWarehouse.open(spark, data_dir))


def accidents_before_fatal_ones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nearby accidents in the year before each fatal accident."""
    return forerunners.accidents_before_fatal_ones(FeedWarehouse.open(spark, data_dir))


def worst_street_stretch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the range of 200 building numbers with the most accidents on each street."""
    return addresses.worst_street_stretch(FeedWarehouse.open(spark, data_dir))


def fill_missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing report coordinates from the nearest address on the same street."""
    return addresses.fill_missing_coordinates(FeedWarehouse.open(spark, data_dir))
