"""Street graph analyses. Two streets share an edge when a report lists both."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from crashlens.model import STREET_ID
from crashlens.operators.graph import CoOccurrenceGraph
from crashlens.operators.joins import measure_skew, salted_join
from crashlens.runtime import materialize
from crashlens.views import get_distinct_report_streets
from crashlens.warehouse import Warehouse


def _build_memberships(warehouse: Warehouse) -> DataFrame:
    return materialize(get_distinct_report_streets(warehouse).toDF("group", "node"))


def street_network_components(warehouse: Warehouse) -> DataFrame:
    """Return each street's degree and connected component, identified by its minimum street id."""
    memberships = _build_memberships(warehouse)
    graph = CoOccurrenceGraph(memberships)
    streets = materialize(
        memberships.select("node")
        .distinct()
        .join(graph.components(), "node", "left")
        .join(graph.degrees(), "node", "left")
        .selectExpr("node", "coalesce(component, node) AS component", "neighbours")
    )
    components = streets.groupBy("component").agg(
        F.min("node").alias("network_id"), count("*").alias("network_streets")
    )
    return salted_join(
        streets, components, measure_skew(streets, ["component"])
    ).selectExpr(
        f"node AS {STREET_ID}",
        "network_id",
        "network_streets",
        "coalesce(neighbours, 0) AS linked_streets",
    )


def street_network_pagerank(
    warehouse: Warehouse, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for non-isolated streets, weighting edges by shared accident count."""
    scores = CoOccurrenceGraph(_build_memberships(warehouse)).pagerank(
        iterations, damping
    )
    return scores.selectExpr(f"node AS {STREET_ID}", "weight AS link_weight", "score")


def hops_from_busiest_street(warehouse: Warehouse) -> DataFrame:
    """Return shortest-path hop counts and predecessors from the street with the most accidents."""
    memberships = _build_memberships(warehouse)
    streets = memberships.groupBy("node").agg(count("*").alias("accidents"))
    busiest = streets.orderBy(desc("accidents"), "node").limit(1)
    reachable = CoOccurrenceGraph(memberships).shortest_hops(busiest)
    return reachable.join(streets, "node").selectExpr(
        f"node AS {STREET_ID}", "hops", "via AS via_street", "accidents"
    )
