"""Registry of the queries and analyses that can be run by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from crashlens.models import bootstrap, forecast, rules
from crashlens.models import people as people_models
from crashlens.models import streets as street_models
from crashlens.network import streets as network
from crashlens.plans import catalog, mart, monthly
from crashlens.quality import conflicts, duplicates
from crashlens.reports import calendar, charts, conditions, people, streets
from crashlens.spatial import addresses, forerunners, hotspots
from crashlens.warehouse import Warehouse

Query = Callable[[SparkSession, str], DataFrame]
Analysis = Callable[[Warehouse], DataFrame]

_QUERY_PACKAGES = (
    "sources",
    "plans",
    "quality",
    "reports",
    "drilldowns",
    "spatial",
    "network",
    "models",
    "streaming",
)

_ANALYSES = (
    catalog.describe_tables,
    catalog.describe_columns,
    mart.accident_mart,
    monthly.monthly_casualties,
    conflicts.fatality_flag_mismatches,
    duplicates.street_name_variants,
    duplicates.double_reported_accidents,
    charts.street_ranking,
    charts.driver_profile,
    charts.hourly_lethality,
    charts.casualties_per_report,
    calendar.weekday_hour_lethality,
    calendar.monthly_district_trend,
    calendar.daily_accident_spikes,
    calendar.drunk_driving_by_hour,
    conditions.road_conditions_cube,
    conditions.vehicle_kind_lethality,
    conditions.vehicle_kind_pairs,
    people.road_user_severity,
    people.seat_belt_odds_ratio,
    people.driver_age_by_licence,
    streets.street_concentration,
    streets.top_streets_by_district_year,
    streets.worsening_streets,
    streets.junction_ranking,
    streets.neighbourhood_casualties,
    addresses.worst_street_stretch,
    addresses.fill_missing_coordinates,
    forerunners.accidents_before_fatal_ones,
    hotspots.grid_hotspots,
    hotspots.black_spot_clusters,
    hotspots.rescue_base_placement,
    network.street_network_components,
    network.street_network_pagerank,
    network.hops_from_busiest_street,
    bootstrap.hourly_lethality_intervals,
    forecast.district_accident_forecast,
    people_models.death_risk,
    people_models.death_odds,
    people_models.estimate_ages,
    rules.fatal_factor_rules,
    street_models.street_expected_accidents,
    street_models.street_typology,
)


def get_analyses() -> dict[str, Analysis]:
    """Return the analyses that require only a warehouse, keyed by name."""
    return {analysis.__name__: analysis for analysis in _ANALYSES}


def queries() -> dict[str, Query]:
    """Return the queries that run on a data directory, keyed by name.

    These are the public functions defined in each package's ``queries`` module.
    """
    modules = [
        import_module(f"crashlens.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
