"""Entry points that run each report directly on the feed tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.reports import calendar, charts, conditions, estimates, people, streets
from crashlens.runtime import new_temp_path
from crashlens.sources.store import TableStore
from crashlens.warehouse import FeedWarehouse


def street_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten street names by accident count, with fatality rates and chart labels."""
    return charts.street_ranking(FeedWarehouse.open(spark, data_dir))


def driver_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, share and mean age of drivers involved in accidents, by sex."""
    return charts.driver_profile(FeedWarehouse.open(spark, data_dir))


def hourly_lethality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return people, deaths and deaths per 1,000 people by hour of day."""
    return charts.hourly_lethality(FeedWarehouse.open(spark, data_dir))


def casualties_per_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people and deaths for each report with at least one recorded person."""
    return charts.casualties_per_report(FeedWarehouse.open(spark, data_dir))


def weekday_hour_lethality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fatality rate and its confidence interval for each hour of the week."""
    return calendar.weekday_hour_lethality(FeedWarehouse.open(spark, data_dir))


def monthly_district_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly accidents and deaths per district, with rolling and year-over-year metrics."""
    return calendar.monthly_district_trend(FeedWarehouse.open(spark, data_dir))


def daily_accident_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a district's accident count spikes above its trailing four-week average."""
    return calendar.daily_accident_spikes(FeedWarehouse.open(spark, data_dir))


def drunk_driving_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents involving a drunk driver by district and hour."""
    return calendar.drunk_driving_by_hour(FeedWarehouse.open(spark, data_dir))


def road_user_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outcomes for drivers, passengers and pedestrians by sex and age band."""
    return people.road_user_severity(FeedWarehouse.open(spark, data_dir))


def seat_belt_odds_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly crude and adjusted odds ratios of death for unbelted occupants."""
    return people.seat_belt_odds_ratio(FeedWarehouse.open(spark, data_dir))


def driver_age_by_licence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean driver age and age quartiles by licence category and sex."""
    return people.driver_age_by_licence(FeedWarehouse.open(spark, data_dir))


def road_conditions_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fatality rates for every combination of road conditions, including subtotals."""
    return conditions.road_conditions_cube(FeedWarehouse.open(spark, data_dir))


def vehicle_kind_lethality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accident counts and fatality rates by vehicle type."""
    return conditions.vehicle_kind_lethality(FeedWarehouse.open(spark, data_dir))


def vehicle_kind_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and fatal accidents for each pair of co-occurring vehicle types."""
    return conditions.vehicle_kind_pairs(FeedWarehouse.open(spark, data_dir))


def street_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all street names by accident count, with their cumulative share of accidents."""
    return streets.street_concentration(FeedWarehouse.open(spark, data_dir))


def top_streets_by_district_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten streets by accident count per district and year, with prior-year rank."""
    return streets.top_streets_by_district_year(FeedWarehouse.open(spark, data_dir))


def worsening_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streets whose accidents rose significantly in 2023 relative to the citywide trend."""
    return streets.worsening_streets(FeedWarehouse.open(spark, data_dir))


def junction_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank junctions by accident count, then by deaths."""
    return streets.junction_ranking(FeedWarehouse.open(spark, data_dir))


def neighbourhood_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents, pedestrians and deaths per neighbourhood."""
    return streets.neighbourhood_casualties(FeedWarehouse.open(spark, data_dir))


def approx_street_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct accident count per street name."""
    return estimates.street_accident_estimates(FeedWarehouse.open(spark, data_dir))


def approx_streets_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct accident streets by month, year and overall from monthly sketches."""
    store = TableStore(spark, new_temp_path(spark, "sketches"))
    estimates.store_monthly_sketches(FeedWarehouse.open(spark, data_dir), store)
    return estimates.streets_per_period(store)
