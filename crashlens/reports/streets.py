"""Accident reports by street, junction and neighbourhood."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, row_number

from crashlens.functions.records import is_death, is_yes
from crashlens.model import (
    DISTRICT,
    NEIGHBOURHOOD_ID,
    NEIGHBOURHOODS,
    REPORT_NUMBER,
    REPORT_STREETS,
    REPORT_TIME,
    REPORTS,
    STREET_ID,
    STREET_NAME,
    STREETS,
)
from crashlens.operators.frames import require
from crashlens.operators.joins import item_pairs, lookup_join, measure_skew, salted_join
from crashlens.operators.ordering import RunningAggregate, add_global_running_aggregates
from crashlens.reports.charts import street_name_totals
from crashlens.runtime import materialize
from crashlens.views import (
    accidents,
    get_distinct_report_streets,
    count_people_per_report,
    get_report_streets,
)
from crashlens.warehouse import Warehouse


def street_concentration(warehouse: Warehouse) -> DataFrame:
    """Rank all street names by accident count, with their cumulative share of accidents."""
    totals = materialize(street_name_totals(warehouse, once_per_report=True).fillna(0))
    ranked = add_global_running_aggregates(
        totals.withColumn("fewness", -col("accidents")),
        ["fewness", STREET_NAME],
        names_above=RunningAggregate(F.sum, lit(1)),
        accidents_above=RunningAggregate(F.sum, "accidents"),
    )
    total_accidents = totals.select(F.sum("accidents")).scalar()
    return ranked.withColumn("all_accidents", total_accidents).selectExpr(
        *totals.columns,
        "coalesce(names_above, 0) + 1 AS street_rank",
        "100D * (coalesce(accidents_above, 0) + accidents) / all_accidents AS cumulative_pct",
    )


def top_streets_by_district_year(warehouse: Warehouse, top: int = 10) -> DataFrame:
    """Return the top streets by accident count per district and year, with prior-year rank.

    The prior-year rank can exceed ``top``. It is computed by counting higher-ranked streets, which
    avoids sorting all of a district's streets in a single task.
    """
    group_cols = [DISTRICT, "accident_year"]
    reports = require(
        warehouse.table(REPORTS, [REPORT_TIME, DISTRICT]), REPORT_TIME, DISTRICT
    )
    reports = reports.select(
        REPORT_NUMBER, DISTRICT, F.year(REPORT_TIME).alias("accident_year")
    )
    by_street = get_distinct_report_streets(warehouse, reports).groupBy(
        *group_cols, STREET_ID
    )
    counts = materialize(by_street.agg(count("*").alias("accidents")))

    rank = row_number().over(
        Window.partitionBy(*group_cols).orderBy(desc("accidents"), STREET_ID)
    )
    top_streets = materialize(
        counts.withColumn("street_rank", rank).filter(f"street_rank <= {top}")
    )
    prior_year = counts.selectExpr(
        DISTRICT,
        "accident_year + 1 AS accident_year",
        STREET_ID,
        f"struct(-accidents, {STREET_ID}) AS standing",
    )
    top_streets_prior_year = materialize(
        lookup_join(prior_year, top_streets, [*group_cols, STREET_ID], "left_semi")
    )
    previous_ranks = (
        lookup_join(
            prior_year.selectExpr(*group_cols, "standing AS rival"),
            top_streets_prior_year,
            group_cols,
        )
        .filter("rival <= standing")
        .groupBy(*group_cols, STREET_ID)
        .agg(expr("INT(count(*)) AS previous_rank"))
    )
    return (
        top_streets.join(warehouse.table(STREETS, [STREET_NAME]), STREET_ID)
        .join(previous_ranks, [*group_cols, STREET_ID], "left")
        .select(
            *group_cols,
            "street_rank",
            STREET_ID,
            STREET_NAME,
            "accidents",
            "previous_rank",
        )
    )


def worsening_streets(
    warehouse: Warehouse,
    year: int | None = None,
    earlier_years: int = 3,
    min_accidents: int = 5,
    threshold: float = 3.0,
) -> DataFrame:
    """Find streets whose accidents rose significantly in ``year`` relative to the citywide trend.

    Unlike the rankings, this detects emerging rather than persistent hotspots. ``expected`` assumes
    that ``year`` accounts for the same share of a street's recent accidents as it does citywide.
    ``score`` is the binomial z-score relative to ``expected``. ``year`` defaults to the latest year
    with an accident and is returned as ``accident_year``.
    """
    reports = warehouse.table(REPORTS, [REPORT_TIME])
    if year is None:
        year = reports.agg(F.max(F.year(REPORT_TIME))).first()[0] or 0
    reports = reports.selectExpr(
        REPORT_NUMBER, f"{year} - year({REPORT_TIME}) AS years_back"
    )
    recent_report_streets = get_distinct_report_streets(
        warehouse, reports.filter(f"years_back BETWEEN 0 AND {earlier_years}")
    )
    counts = materialize(
        recent_report_streets.groupBy(STREET_ID).agg(
            expr("count_if(years_back > 0) AS earlier_accidents"),
            expr("count_if(years_back = 0) AS accidents"),
        )
    )
    city_share = counts.selectExpr(
        "sum(accidents) / sum(accidents + earlier_accidents)"
    ).scalar()
    flagged = (
        counts.withColumn("share", city_share)
        .withColumn("expected", expr("share * (accidents + earlier_accidents)"))
        .withColumn(
            "score",
            expr("try_divide(accidents - expected, sqrt(expected * (1 - share)))"),
        )
        .filter(f"accidents >= {min_accidents} AND score > {threshold}")
    )
    with_names = warehouse.table(STREETS, [STREET_NAME]).join(
        flagged.drop("share"), STREET_ID
    )
    return with_names.withColumn("accident_year", lit(year))


def junction_ranking(warehouse: Warehouse) -> DataFrame:
    """Rank junctions (pairs of streets in the same report) by accident count, then by deaths.

    Tied junctions share a rank, so ranks are computed once per distinct (accidents, deaths) pair.
    """
    report_streets = materialize(
        get_distinct_report_streets(warehouse, accidents(warehouse).drop("people"))
    )
    pairs = item_pairs(
        report_streets,
        measure_skew(report_streets, [REPORT_NUMBER], fans_out=True),
        STREET_ID,
    )
    junctions = materialize(
        pairs.groupBy(expr(f"{STREET_ID} AS street_a"), expr("other AS street_b")).agg(
            expr("count(*) AS accidents"), expr("sum(deaths) AS deaths")
        )
    )
    rank_cols = ["accidents", "deaths"]
    tie_counts = junctions.groupBy(*rank_cols).count()
    ranks = add_global_running_aggregates(
        tie_counts, rank_cols, ahead=RunningAggregate(F.sum, "count", after=True)
    )
    ranked = lookup_join(junctions, materialize(ranks), rank_cols)
    street_names = warehouse.table(STREETS, [STREET_NAME])
    street_skew = warehouse.skew(REPORT_STREETS, STREET_ID)
    for id_col, name_col in (("street_a", "name_a"), ("street_b", "name_b")):
        ranked = salted_join(
            ranked, street_names.toDF(id_col, name_col), street_skew.renamed(id_col)
        )
    rank_expr = "coalesce(ahead, 0) + 1 AS junction_rank"
    return ranked.selectExpr(
        "street_a", "street_b", "name_a", "name_b", *rank_cols, rank_expr
    )


def neighbourhood_casualties(warehouse: Warehouse) -> DataFrame:
    """Count streets, accidents, pedestrians and deaths per neighbourhood.

    Each accident is counted once per neighbourhood that its streets map to in the street table.
    """
    is_pedestrian = is_yes("pedestre")
    conditions = {
        "pedestrians": is_pedestrian,
        "pedestrian_deaths": is_pedestrian & is_death(),
    }
    reports = accidents(
        warehouse, totals=count_people_per_report(warehouse, ["pedestre"], conditions)
    )
    report_streets = require(
        get_report_streets(warehouse, reports, [NEIGHBOURHOOD_ID]), NEIGHBOURHOOD_ID
    )
    # Grouping sets deduplicate both reports and streets per neighbourhood in a single shuffle.
    deduplicated = report_streets.groupingSets(
        [[NEIGHBOURHOOD_ID, *reports.columns], [NEIGHBOURHOOD_ID, STREET_ID]],
        NEIGHBOURHOOD_ID,
        STREET_ID,
        *reports.columns,
    ).count()
    measure_cols = ["people", "pedestrians", "deaths", "pedestrian_deaths"]
    totals = deduplicated.groupBy(NEIGHBOURHOOD_ID).agg(
        count(STREET_ID).alias("streets"),
        count(REPORT_NUMBER).alias("accidents"),
        *(F.sum(name).alias(name) for name in measure_cols),
    )
    return warehouse.table(NEIGHBOURHOODS).join(totals, NEIGHBOURHOOD_ID)
