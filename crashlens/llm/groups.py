"""Group linked near-duplicates into connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.components import connected_components
from crashlens.operators.joins import measure_skew, salted_join
from crashlens.runtime import materialize, temporary_tables


def group_connected_nodes(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each linked ``node``, its ``component`` and that component's ``group_first`` id.

    ``nodes`` has one row per ``node``, where ``first`` identifies the first row it represents.
    ``group_first`` is the minimum ``first`` in the component.
    """
    components = connected_components(links).hint("merge")
    with temporary_tables(nodes.sparkSession) as materializer:
        members = materializer(nodes.select("node", "first").join(components, "node"))
        min_ids = materializer(
            members.groupBy("component").agg(F.min("first").alias("group_first"))
        )
        labelled = salted_join(members, min_ids, measure_skew(members, ["component"]))
        return materialize(labelled.select("node", "component", "group_first"))
