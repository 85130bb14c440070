"""Common joins between warehouse tables, shared by many analyses.

Where possible, people are aggregated per report before being joined to another table. This reduces
a catch-all report with millions of people to one row and avoids skew. The aggregates grow with the
data and are already partitioned by report, so they are hinted to use a sort-merge join rather than
a broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, expr

from crashlens.functions.records import is_death
from crashlens.model import (
    DEAD,
    PEOPLE,
    REPORT_NUMBER,
    REPORT_STREETS,
    REPORTS,
    SEVERITY,
    STREET_ID,
    STREETS,
    VEHICLE_KIND,
    VEHICLES,
)
from crashlens.operators.frames import require
from crashlens.operators.joins import salted_join
from crashlens.warehouse import Warehouse


def count_people_per_report(
    warehouse: Warehouse,
    attributes: Sequence[str] = (),
    extra_conditions: Mapping[str, Column] | None = None,
    fatal_code: int = DEAD,
) -> DataFrame:
    """Count ``people``, ``deaths`` and the people matching each extra condition, per report.

    Conditions may reference ``attributes``. The result may contain orphans; join it to reports to
    drop them.
    """
    people = warehouse.table(PEOPLE, [*attributes, SEVERITY], orphans_ok=True)
    conditions = {"deaths": is_death(fatal_code), **(extra_conditions or {})}
    totals = people.groupBy(REPORT_NUMBER).agg(
        count("*").alias("people"),
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
    )
    return totals.hint("merge")


def accidents(
    warehouse: Warehouse,
    attributes: Sequence[str] = (),
    totals: DataFrame | None = None,
) -> DataFrame:
    """Return every report with its ``attributes`` and ``count_people_per_report`` totals.

    Totals are 0 for reports with no people.
    """
    totals = count_people_per_report(warehouse) if totals is None else totals
    joined = warehouse.table(REPORTS, attributes).join(totals, REPORT_NUMBER, "left")
    return joined.fillna(0, totals.columns[1:])


def get_recorded_casualties(
    warehouse: Warehouse, attributes: Sequence[str] = ()
) -> DataFrame:
    """Return the same rows as ``accidents``, but with null totals for reports with no people.

    A sum over only such reports is also null.
    """
    reports = warehouse.table(REPORTS, attributes)
    return reports.join(count_people_per_report(warehouse), REPORT_NUMBER, "left")


def build_casualty_aggregates() -> list[Column]:
    """Build the ``accidents``, ``people`` and ``deaths`` aggregates over ``accidents`` rows."""
    return [
        expr("count(*) AS accidents"),
        expr("sum(people) AS people"),
        expr("sum(deaths) AS deaths"),
    ]


def join_people_to_reports(
    warehouse: Warehouse,
    person_attributes: Sequence[str],
    report_attributes: Sequence[str],
) -> DataFrame:
    """Join each person to their report, selecting the given attributes from each side."""
    return salted_join(
        warehouse.table(PEOPLE, person_attributes, orphans_ok=True),
        warehouse.table(REPORTS, report_attributes),
        warehouse.skew(PEOPLE, REPORT_NUMBER),
    )


def get_report_streets(
    warehouse: Warehouse, reports: DataFrame, street_attributes: Sequence[str] = ()
) -> DataFrame:
    """Return one row per street entry of ``reports``, with that street's attributes."""
    report_streets = require(
        warehouse.table(REPORT_STREETS, [STREET_ID], orphans_ok=True), STREET_ID
    )
    if street_attributes:
        streets = warehouse.table(STREETS, street_attributes)
        report_streets = salted_join(
            report_streets, streets, warehouse.skew(REPORT_STREETS, STREET_ID)
        )
    return salted_join(
        report_streets, reports, warehouse.skew(REPORT_STREETS, REPORT_NUMBER)
    )


def get_distinct_report_streets(
    warehouse: Warehouse, reports: DataFrame | None = None
) -> DataFrame:
    """Return one row per distinct pair of report and street id."""
    reports = warehouse.table(REPORTS, []) if reports is None else reports
    return (
        get_report_streets(warehouse, reports)
        .select(*reports.columns, STREET_ID)
        .distinct()
    )


def count_vehicles_by_type(warehouse: Warehouse) -> DataFrame:
    """Count ``vehicles`` per report and non-null vehicle type. The result may contain orphans."""
    vehicles = require(
        warehouse.table(VEHICLES, [VEHICLE_KIND], orphans_ok=True), VEHICLE_KIND
    )
    totals = vehicles.groupBy(REPORT_NUMBER, VEHICLE_KIND).agg(
        count("*").alias("vehicles")
    )
    return totals.hint("merge")
