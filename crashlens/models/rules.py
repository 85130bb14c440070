"""Association rules between accident factors and fatal outcomes."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr

from crashlens.model import REPORT_NUMBER, ROAD_CONDITIONS, VEHICLE_KIND
from crashlens.operators.joins import lookup_join
from crashlens.runtime import materialize
from crashlens.views import accidents, count_vehicles_by_type
from crashlens.warehouse import Warehouse


def factor(column: str) -> str:
    """Return a SQL expression that yields ``column=value``, or null if the value is null."""
    return f"concat('{column}=', STRING({column}))"


def with_vehicle_factors(
    warehouse: Warehouse, reports: DataFrame, *factors: str
) -> DataFrame:
    """Add an ``items`` array of each report's non-null ``factors`` and distinct vehicle types."""
    vehicle_types = count_vehicles_by_type(warehouse).groupBy(REPORT_NUMBER)
    vehicle_types = vehicle_types.agg(
        expr(f"collect_set({factor(VEHICLE_KIND)}) AS kinds")
    )
    items_expr = (
        f"concat(array_compact(array({', '.join(factors)})), coalesce(kinds, array()))"
    )
    joined = reports.join(vehicle_types, REPORT_NUMBER, "left")
    return joined.withColumn("items", expr(f"sort_array({items_expr})")).drop("kinds")


def fatal_factor_rules(
    warehouse: Warehouse, min_support: float = 0.005, min_lift: float = 1.5
) -> DataFrame:
    """Find itemsets of road conditions and vehicle types with an elevated fatal accident rate.

    An itemset must cover at least ``min_support`` of the accidents with people, and its fatal rate
    (``confidence``) must reach ``min_lift`` times the overall rate. FP-growth mines itemsets of any
    size; each is then counted against the distinct fatal baskets containing its rarest item.
    """
    reports = accidents(warehouse, ROAD_CONDITIONS).filter("people > 0")
    baskets = with_vehicle_factors(warehouse, reports, *map(factor, ROAD_CONDITIONS))
    baskets = materialize(baskets.selectExpr("items", "deaths > 0 AS fatal"))
    total, fatal_count = baskets.selectExpr("count(*)", "count_if(fatal)").first()

    # Compare both thresholds as integers, so an itemset exactly at the threshold is kept.
    min_count = max(ceil(Fraction(str(min_support)) * total), 1)
    min_conf = Fraction(str(min_lift)) * Fraction(fatal_count, max(total, 1))
    fp_growth = FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / max(total, 1))
    frequent_itemsets = fp_growth.fit(baskets).freqItemsets.selectExpr(
        "items[0] AS item", "sort_array(items) AS itemset", "freq AS accidents"
    )
    fatal_df = (
        baskets.filter("fatal")
        .groupBy("items")
        .count()
        .withColumn("item", explode("items"))
    )
    itemset_counts = (
        lookup_join(fatal_df, materialize(frequent_itemsets), ["item"])
        .filter("forall(itemset, each -> array_contains(items, each))")
        .groupBy("itemset", "accidents")
        .agg(F.sum("count").alias("fatal_accidents"))
    )
    meets_lift = f"fatal_accidents * {min_conf.denominator}BD >= accidents * {min_conf.numerator}BD"
    return itemset_counts.filter(meets_lift).selectExpr(
        "array_join(itemset, ' & ') AS factors",
        "accidents",
        "fatal_accidents",
        "fatal_accidents / accidents AS confidence",
        f"try_divide(fatal_accidents / accidents, try_divide({fatal_count}, {total})) AS lift",
    )
