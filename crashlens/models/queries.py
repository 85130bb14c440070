"""Entry points that fit the models directly on the feed tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.models import bootstrap, forecast, people, rules, streets
from crashlens.warehouse import FeedWarehouse


def death_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each person's probability of death from 2022 onward, training on earlier years."""
    return people.death_risk(FeedWarehouse.open(spark, data_dir))


def death_odds_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate adjusted odds ratios of death: night, speed, age, sex, belt, alcohol, pedestrian."""
    return people.death_odds(FeedWarehouse.open(spark, data_dir))


def impute_missing_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages, and predict recent known ages for validation."""
    return people.estimate_ages(FeedWarehouse.open(spark, data_dir))


def district_accident_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily accidents per district for 2023 from earlier years."""
    return forecast.district_accident_forecast(FeedWarehouse.open(spark, data_dir))


def hourly_lethality_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap confidence intervals for hourly lethality, resampling at the accident level."""
    return bootstrap.hourly_lethality_intervals(FeedWarehouse.open(spark, data_dir))


def accident_factor_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find combinations of road conditions and vehicle types associated with fatal outcomes."""
    return rules.fatal_factor_rules(FeedWarehouse.open(spark, data_dir))


def street_expected_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each street's expected accident count, shrunk toward the mean of its street type."""
    return streets.street_expected_accidents(FeedWarehouse.open(spark, data_dir))


def street_typology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster streets by their distribution of accident types, hours, vehicles and outcomes."""
    return streets.street_typology(FeedWarehouse.open(spark, data_dir))
