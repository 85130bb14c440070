"""Accident reports by road condition and vehicle type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, grouping_id

from crashlens.functions.numbers import rate
from crashlens.model import REPORT_NUMBER, ROAD_CONDITIONS, VEHICLE_KIND, VEHICLE_KINDS
from crashlens.views import accidents, build_casualty_aggregates, count_vehicles_by_type
from crashlens.warehouse import Warehouse


def road_conditions_cube(warehouse: Warehouse) -> DataFrame:
    """Build a casualty cube over accident type, weather, road surface and speed limit.

    ``rolled_up`` is the grouping ID bitmask (8, 4, 2 and 1 for these columns, respectively), which
    distinguishes subtotals from null values. Reports are pre-aggregated at the finest grain so
    that the cube's 16x row expansion applies to the aggregates rather than to every report.
    """
    base_totals = (
        accidents(warehouse, ROAD_CONDITIONS)
        .groupBy(*ROAD_CONDITIONS)
        .agg(*build_casualty_aggregates())
    )
    measure_cols = ["accidents", "people", "deaths"]
    cube = base_totals.cube(*ROAD_CONDITIONS).agg(
        grouping_id().cast("int").alias("rolled_up"),
        *(F.sum(name).alias(name) for name in measure_cols),
    )
    fatality_rate = rate("deaths", "people", per=1000).alias("deaths_per_1000")
    return cube.select("rolled_up", *ROAD_CONDITIONS, *measure_cols, fatality_rate)


def vehicle_kind_lethality(warehouse: Warehouse) -> DataFrame:
    """Return accident counts and fatality rates by vehicle type.

    People are not linked to vehicles, so each person counts once per vehicle type in the accident.
    """
    totals_by_type = (
        count_vehicles_by_type(warehouse)
        .join(accidents(warehouse), REPORT_NUMBER)
        .groupBy(VEHICLE_KIND)
        .agg(F.sum("vehicles").alias("vehicles"), *build_casualty_aggregates())
    )
    enriched_totals = warehouse.table(VEHICLE_KINDS).join(totals_by_type, VEHICLE_KIND)
    return enriched_totals.withColumn(
        "deaths_per_1000", rate("deaths", "people", per=1000)
    )


def vehicle_kind_pairs(warehouse: Warehouse) -> DataFrame:
    """Build the vehicle type co-occurrence matrix, with total and fatal accident counts.

    Pair counts are computed by multiplication rather than by enumerating vehicle pairs. A report's
    ``mix`` array has one entry per type, so its size is bounded by the number of type codes.
    Reports with the same ``mix`` are aggregated before it is exploded.
    """
    totals_by_mix = (
        count_vehicles_by_type(warehouse)
        .groupBy(REPORT_NUMBER)
        .agg(
            expr(
                f"sort_array(collect_list(struct({VEHICLE_KIND} AS kind, vehicles))) AS mix"
            )
        )
        .join(accidents(warehouse), REPORT_NUMBER)
        .groupBy("mix")
        .agg(expr("count(*) AS reports"), expr("count_if(deaths > 0) AS fatal"))
    )
    type_pairs = (
        totals_by_mix.withColumn("a", explode("mix"))
        .withColumn("b", explode("mix"))
        .filter("a.kind < b.kind OR (a.kind = b.kind AND a.vehicles > 1)")
    )
    num_pairs = "IF(a.kind = b.kind, a.vehicles * (a.vehicles - 1) DIV 2, a.vehicles * b.vehicles)"
    return type_pairs.groupBy(expr("a.kind AS kind_a"), expr("b.kind AS kind_b")).agg(
        expr(f"sum(reports * {num_pairs}) AS vehicle_pairs"),
        expr("sum(reports) AS accidents"),
        expr("sum(fatal) AS fatal_accidents"),
    )
