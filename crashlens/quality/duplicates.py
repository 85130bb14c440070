"""Fuzzy duplicate detection for streets and accident reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crashlens.functions.records import (
    coordinates_in_centimetres,
    has_valid_coordinates,
)
from crashlens.functions.text import normalise_name
from crashlens.functions.times import local_epoch_seconds
from crashlens.model import (
    COORDINATES,
    NEIGHBOURHOOD_ID,
    REPORT_NUMBER,
    REPORT_TIME,
    REPORTS,
    STREET_NAME,
    STREETS,
)
from crashlens.operators.frames import require
from crashlens.operators.joins import measure_skew, salted_join
from crashlens.operators.proximity import proximity_join
from crashlens.operators.similarity import similar_pairs
from crashlens.runtime import materialize
from crashlens.warehouse import Warehouse


def street_name_variants(warehouse: Warehouse) -> DataFrame:
    """Return pairs of streets in the same neighbourhood whose names are spelling variants.

    Such variants split a street's accidents in the ranking by name. Names match if their edit
    distance (``edits``) is at most two after normalising case, accents and extra spaces. Names
    are deduplicated first, so each is compared once regardless of how many streets share it.
    """
    name_key = [NEIGHBOURHOOD_ID, STREET_NAME]
    streets = materialize(require(warehouse.table(STREETS, name_key), *name_key))
    names = (
        streets.select(*name_key)
        .distinct()
        .withColumn("folded", normalise_name(STREET_NAME))
    )
    matches = similar_pairs(
        materialize(names.filter("folded != ''")), NEIGHBOURHOOD_ID, "folded"
    )
    pairs = matches.selectExpr(
        f"a.{NEIGHBOURHOOD_ID}",
        f"a.{STREET_NAME} AS a",
        f"b.{STREET_NAME} AS b",
        "edits",
    )
    name_skew = measure_skew(streets, name_key, fans_out=True)
    for side in ("a", "b"):
        side_streets = streets.toDF(f"id_{side}", NEIGHBOURHOOD_ID, side)
        pairs = salted_join(
            side_streets, pairs, name_skew.renamed(NEIGHBOURHOOD_ID, side)
        )
    return pairs.selectExpr(
        "least(id_a, id_b) AS street_a",
        "greatest(id_a, id_b) AS street_b",
        NEIGHBOURHOOD_ID,
        "IF(id_a < id_b, a, b) AS name_a",
        "IF(id_a < id_b, b, a) AS name_b",
        "edits",
    )


def double_reported_accidents(
    warehouse: Warehouse, metres: int = 50, seconds: int = 1800
) -> DataFrame:
    """Return likely duplicate reports: pairs within ``metres`` and ``seconds`` of each other."""
    reports = warehouse.table(REPORTS, [REPORT_TIME, *COORDINATES, "tipo_acidente"])
    valid_reports = require(reports.filter(has_valid_coordinates()), REPORT_TIME)
    epoch_seconds = local_epoch_seconds(REPORT_TIME).alias("second")
    events = materialize(
        valid_reports.select(
            REPORT_NUMBER, *coordinates_in_centimetres(), epoch_seconds, "tipo_acidente"
        )
    )
    pairs = proximity_join(events, events, metres * 100, seconds)
    return pairs.filter(f"{REPORT_NUMBER} < other_{REPORT_NUMBER}").selectExpr(
        f"{REPORT_NUMBER} AS report_a",
        f"other_{REPORT_NUMBER} AS report_b",
        "abs(second - other_second) AS seconds_apart",
        "sqrt(squared_distance) / 100 AS metres_apart",
        "coalesce(tipo_acidente = other_tipo_acidente, false) AS same_type",
    )
