"""Street-level accident analyses based on building numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, min_by, struct, when

from crashlens.functions.records import building_number, has_valid_coordinates
from crashlens.model import (
    COORDINATES,
    REPORT_NUMBER,
    REPORT_STREETS,
    REPORTS,
    STREET_ID,
)
from crashlens.operators.frames import require
from crashlens.operators.joins import measure_skew, salted_join
from crashlens.operators.ordering import (
    RunningAggregate,
    add_grouped_running_aggregates,
)
from crashlens.runtime import materialize
from crashlens.warehouse import Warehouse

# Partition streets into blocks of this many building numbers so no task sorts a whole street.
_HOUSE_NUMBERS_PER_BLOCK = 16_384
_ADDRESS_KEY = [STREET_ID, "number"]


def worst_street_stretch(warehouse: Warehouse, numbers: int = 200) -> DataFrame:
    """Find the range of ``numbers`` building numbers with the most accidents on each street.

    Ties are broken by the lowest starting number.
    """
    report_streets = warehouse.table(REPORT_STREETS).withColumn(
        "number", building_number()
    )
    address_counts = (
        report_streets.groupBy(REPORT_NUMBER, STREET_ID)
        .agg(F.min("number").alias("number"))
        .transform(require, *_ADDRESS_KEY)
        .groupBy(*_ADDRESS_KEY)
        .count()
    )
    # Replicate an address to a preceding block if a window starting there can include it.
    own_block = f"number DIV {_HOUSE_NUMBERS_PER_BLOCK}"
    blocks = f"sequence(greatest(number - {numbers - 1}, 0) DIV {_HOUSE_NUMBERS_PER_BLOCK}, {own_block})"
    window = (
        Window.partitionBy(STREET_ID, "block")
        .orderBy("number")
        .rangeBetween(0, numbers - 1)
    )
    stretches = (
        address_counts.withColumn("block", expr(f"explode({blocks})"))
        .withColumn("accidents", F.sum("count").over(window))
        .filter(f"block = {own_block}")
    )
    street_stats = stretches.groupBy(STREET_ID).agg(
        expr("min_by(number, struct(-accidents, number)) AS from_number"),
        expr("max(accidents) AS accidents"),
        expr("sum(count) AS street_accidents"),
    )
    return street_stats.selectExpr(
        STREET_ID,
        "from_number",
        f"from_number + {numbers - 1} AS to_number",
        "accidents",
        "street_accidents",
    )


def fill_missing_coordinates(warehouse: Warehouse) -> DataFrame:
    """Return reports that lack valid coordinates, with coordinates imputed from a donor report.

    A report's address is its first listed street. The donor is the nearest report by building
    number on that street with valid coordinates. Ties are broken by the lower building number,
    then the lower report number. The donor columns are null if there is no donor.
    """
    report_streets = warehouse.table(REPORT_STREETS, orphans_ok=True)
    report_streets = report_streets.withColumn("number", building_number())
    addresses = report_streets.groupBy(REPORT_NUMBER).agg(
        *(min_by(column, "seq_logradouros").alias(column) for column in _ADDRESS_KEY)
    )
    reports = materialize(
        warehouse.table(REPORTS, COORDINATES).join(addresses, REPORT_NUMBER, "left")
    )

    donor = when(has_valid_coordinates(), struct("number", REPORT_NUMBER, *COORDINATES))
    by_address = require(reports, *_ADDRESS_KEY).groupBy(*_ADDRESS_KEY)
    by_address = by_address.agg(
        F.min(donor).alias("here"), F.max(~has_valid_coordinates()).alias("wanted")
    )
    with_neighbors = add_grouped_running_aggregates(
        by_address,
        warehouse.skew(REPORT_STREETS, STREET_ID),
        ["number"],
        expr(f"number DIV {_HOUSE_NUMBERS_PER_BLOCK}"),
        below=RunningAggregate(F.max, "here"),
        above=RunningAggregate(F.min, "here", after=True),
    )
    above_is_nearer = "below IS NULL OR above.number - number < number - below.number"
    donors = with_neighbors.filter("wanted").selectExpr(
        *_ADDRESS_KEY, f"coalesce(here, IF({above_is_nearer}, above, below)) AS donor"
    )
    to_impute = reports.filter(~has_valid_coordinates())
    return salted_join(
        to_impute, donors, measure_skew(to_impute, _ADDRESS_KEY), "left"
    ).selectExpr(
        REPORT_NUMBER,
        f"donor.{REPORT_NUMBER} AS donor_report",
        *(f"donor.{axis}" for axis in COORDINATES),
        "abs(donor.number - number) AS number_gap",
    )
