"""Entry points that run the network analyses directly on the feed tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.network import streets
from crashlens.warehouse import FeedWarehouse


def street_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the street graph built from junction accidents."""
    return streets.street_network_components(FeedWarehouse.open(spark, data_dir))


def street_network_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each street's PageRank in the graph built from junction accidents."""
    return streets.street_network_pagerank(FeedWarehouse.open(spark, data_dir))


def hops_from_busiest_street(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reachable street's hop count from the street with the most accidents."""
    return streets.hops_from_busiest_street(FeedWarehouse.open(spark, data_dir))
