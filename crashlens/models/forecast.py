"""Forecast one year of daily accident counts per district.

Daily counts per district are too sparse to model separately. Instead, one Poisson regression fits
citywide trend, weekday and seasonal effects, and its forecast is allocated to districts by their
recency-weighted share of accidents.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from crashlens.model import DISTRICT
from crashlens.reports.calendar import daily_accidents
from crashlens.runtime import materialize
from crashlens.warehouse import Warehouse

PATTERN_HALF_LIFE_YEARS = 4
SHARE_HALF_LIFE_YEARS = 2
_DAYS_PER_YEAR = 365.25

# Ridge penalty: an effect supported by only this many accidents is shrunk by half. If the history
# is too short to estimate seasonality or trend, those coefficients therefore stay near zero.
_PRIOR_ACCIDENTS = 100


def _years_since_sql(start: date) -> str:
    return f"(datediff(accident_day, DATE '{start}') / {_DAYS_PER_YEAR}D)"


def _calendar_features(start: date) -> Column:
    """Build a feature vector of one-hot weekdays, seasonal Fourier terms and a linear trend."""
    years = _years_since_sql(start)
    weekdays = [f"DOUBLE(weekday(accident_day) = {day})" for day in range(7)]
    fourier_terms = [
        f"{func}({2 * n} * pi() * {years})" for n in (1, 2) for func in ("sin", "cos")
    ]
    return array_to_vector(
        expr(f"array({', '.join([*weekdays, *fourier_terms, years])})")
    )


def _forecast_city_accidents(
    history_df: DataFrame, start: date, end: date
) -> DataFrame:
    """Return the citywide ``prediction`` for each ``accident_day`` from ``start`` through ``end``.

    The model is trained on the full history. Days without accidents are zero-filled unless the
    whole month has none, which is treated as missing data (e.g. the years after a mistyped date).
    """
    future_df = history_df.sparkSession.range(
        0, (end - start).days + 1, 1, 1
    ).selectExpr(f"date_add(DATE '{start}', INT(id)) AS accident_day")
    months_df = history_df.selectExpr(
        "trunc(accident_day, 'month') AS month"
    ).distinct()
    calendar_df = months_df.selectExpr(
        "month", "explode(sequence(0, day(last_day(month)) - 1)) AS days"
    )
    zeros_df = calendar_df.selectExpr(
        "date_add(month, days) AS accident_day", "0 AS accidents"
    )
    by_day = zeros_df.union(history_df.select("accident_day", "accidents")).groupBy(
        "accident_day"
    )
    weight = expr(
        f"pow(2, {_years_since_sql(start)} / {PATTERN_HALF_LIFE_YEARS}) AS weight"
    )
    train_df = materialize(by_day.agg(F.sum("accidents").alias("label"), weight))
    (weighted_count,) = train_df.selectExpr("sum(weight * label)").first()
    if not weighted_count:
        return future_df.selectExpr("accident_day", "0D AS prediction")
    regression = GeneralizedLinearRegression(
        family="poisson", weightCol="weight", regParam=_PRIOR_ACCIDENTS / weighted_count
    )
    features = {"features": _calendar_features(start)}
    model = regression.fit(train_df.withColumns(features))
    return model.transform(future_df.withColumns(features)).select(
        "accident_day", "prediction"
    )


def district_accident_forecast(warehouse: Warehouse, year: int = 2023) -> DataFrame:
    """Return the ``forecast`` and actual ``accidents`` for each district and day of ``year``.

    Only earlier years are used for training.
    """
    start, end = date(year, 1, 1), date(year, 12, 31)
    daily_df = materialize(daily_accidents(warehouse))
    history_df = daily_df.filter(f"accident_day < DATE '{start}'")
    weighted_count = expr(
        f"sum(accidents * pow(2, {_years_since_sql(start)} / {SHARE_HALF_LIFE_YEARS}))"
    )
    districts_df = history_df.groupBy(DISTRICT).agg(weighted_count.alias("recent"))
    district_days_df = (
        districts_df.withColumn(
            "city_recent", history_df.select(weighted_count).scalar()
        )
        .withColumn("offset", expr(f"explode(sequence(0, {(end - start).days}))"))
        .withColumn("accident_day", expr(f"date_add(DATE '{start}', offset)"))
    )
    return (
        district_days_df.join(
            _forecast_city_accidents(history_df, start, end), "accident_day"
        )
        .join(daily_df, [DISTRICT, "accident_day"], "left")
        .selectExpr(
            DISTRICT,
            "accident_day",
            "coalesce(accidents, 0) AS accidents",
            "coalesce(prediction * try_divide(recent, city_recent), 0D) AS forecast",
        )
    )
