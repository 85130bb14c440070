"""Accident reports by hour, weekday, day and month.

Window functions run on daily or monthly aggregates, so partition size is bounded by the date range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lit,
    to_date,
    unix_date,
)

from crashlens.functions.numbers import rate, wilson_interval
from crashlens.functions.records import is_yes_or_no, is_yes
from crashlens.model import DISTRICT, REPORT_NUMBER, REPORT_TIME, REPORTS
from crashlens.operators.frames import count_by_label, require
from crashlens.runtime import materialize
from crashlens.views import (
    accidents,
    build_casualty_aggregates,
    count_people_per_report,
)
from crashlens.warehouse import Warehouse


def weekday_hour_lethality(warehouse: Warehouse, z: float = 1.96) -> DataFrame:
    """Return casualties and deaths per 1,000 people for all 168 hours of the week (Monday is 1).

    Wilson confidence intervals help distinguish real differences between hours from noise.
    """
    hour_of_week = expr(f"weekday({REPORT_TIME}) * 24 + hour({REPORT_TIME})")
    reports = require(accidents(warehouse, [REPORT_TIME]), REPORT_TIME)
    hours = range(7 * 24)
    hourly_totals = count_by_label(
        reports.withColumn("label", hour_of_week),
        {
            "weekday": [hour // 24 + 1 for hour in hours],
            "hora_dia": [hour % 24 for hour in hours],
        },
        accidents="1",
        people="people",
        deaths="deaths",
    )
    lower_bound, upper_bound = wilson_interval("deaths", "people", z)
    return hourly_totals.withColumns(
        {
            "deaths_per_1000": rate("deaths", "people", per=1000),
            "low_per_1000": lower_bound * 1000,
            "high_per_1000": upper_bound * 1000,
        }
    )


def monthly_district_trend(warehouse: Warehouse) -> DataFrame:
    """Return accidents and deaths per district and month, filling missing months with zeros.

    Includes a rolling 12-month death total and the year-over-year change in accidents.
    """
    reports = require(
        accidents(warehouse, [REPORT_TIME, DISTRICT]), REPORT_TIME, DISTRICT
    )
    month_index = expr(f"year({REPORT_TIME}) * 12 + month({REPORT_TIME}) - 1 AS month")
    totals = materialize(
        reports.groupBy(DISTRICT, month_index).agg(*build_casualty_aggregates())
    )
    all_months = totals.selectExpr("sequence(min(month), max(month))").scalar()
    date_spine = totals.select(DISTRICT).distinct().withColumn("months", all_months)
    date_spine = date_spine.select(DISTRICT, explode("months").alias("month"))
    district_window = Window.partitionBy(DISTRICT).orderBy("month")
    trend = date_spine.join(totals, [DISTRICT, "month"], "left").fillna(0)
    trend = trend.select(
        DISTRICT,
        expr("make_date(INT(month DIV 12), month % 12 + 1, 1) AS accident_month"),
        "accidents",
        "deaths",
        F.sum("deaths")
        .over(district_window.rowsBetween(-11, 0))
        .alias("deaths_12_months"),
        lag("accidents", 12).over(district_window).alias("accidents_year_before"),
    )
    yoy_change = (
        "try_divide(100D * (accidents - accidents_year_before), accidents_year_before)"
    )
    return trend.withColumn("change_pct", expr(yoy_change))


def daily_accidents(warehouse: Warehouse) -> DataFrame:
    """Count ``accidents`` per district and ``accident_day``, omitting days with no accidents."""
    reports = require(
        warehouse.table(REPORTS, [REPORT_TIME, DISTRICT]), REPORT_TIME, DISTRICT
    )
    by_district_day = reports.groupBy(
        DISTRICT, to_date(REPORT_TIME).alias("accident_day")
    )
    return by_district_day.agg(count("*").alias("accidents"))


def daily_accident_spikes(
    warehouse: Warehouse, baseline_days: int = 28, threshold: float = 3.0
) -> DataFrame:
    """Detect days when a district's accident count spikes above its trailing average.

    ``score`` is the Poisson z-score relative to ``baseline``. The variance is floored at 0.25 so
    that a single accident after a month with none is not flagged.
    """
    daily = materialize(
        daily_accidents(warehouse).withColumn("day", unix_date("accident_day"))
    )
    baseline_window = (
        Window.partitionBy(DISTRICT).orderBy("day").rangeBetween(-baseline_days, -1)
    )
    baseline = (
        coalesce(F.sum("accidents").over(baseline_window), lit(0)) / baseline_days
    )
    first_eligible_day = daily.select(F.min("day") + baseline_days).scalar()
    return (
        daily.withColumn("baseline", baseline)
        .withColumn(
            "score", expr("(accidents - baseline) / sqrt(greatest(baseline, 0.25D))")
        )
        .filter((col("day") >= first_eligible_day) & (col("score") > threshold))
        .drop("day")
    )


def drunk_driving_by_hour(warehouse: Warehouse) -> DataFrame:
    """Count accidents with a tested driver and with a drunk driver, by district and hour."""
    is_driver = is_yes("condutor")
    conditions = {
        "tested": is_driver & is_yes_or_no("embriaguez"),
        "drunk": is_driver & is_yes("embriaguez"),
    }
    totals = count_people_per_report(
        warehouse, ["condutor", "embriaguez"], conditions
    ).filter("tested > 0")
    reports = require(
        warehouse.table(REPORTS, [REPORT_TIME, DISTRICT]), REPORT_TIME, DISTRICT
    )
    return (
        reports.join(totals, REPORT_NUMBER)
        .groupBy(DISTRICT, F.hour(REPORT_TIME).alias("hora_dia"))
        .agg(
            expr("count(*) AS accidents"),
            expr("count_if(drunk > 0) AS drunk_accidents"),
            expr("100D * count_if(drunk > 0) / count(*) AS drunk_pct"),
            expr("sum(deaths) AS deaths"),
            expr("sum(IF(drunk > 0, deaths, 0)) AS drunk_accident_deaths"),
        )
    )
