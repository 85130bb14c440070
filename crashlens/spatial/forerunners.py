"""Find the accidents that occurred near each fatal accident in the period before it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from crashlens.functions.records import (
    coordinates_in_centimetres,
    has_valid_coordinates,
)
from crashlens.functions.times import SECONDS_PER_DAY, local_epoch_seconds
from crashlens.model import COORDINATES, REPORT_NUMBER, REPORT_TIME
from crashlens.operators.frames import require, union_all
from crashlens.operators.joins import measure_skew
from crashlens.operators.ordering import (
    RunningAggregate,
    add_grouped_running_aggregates,
)
from crashlens.operators.patches import PATCH_KEY, cover_with_patches
from crashlens.runtime import materialize
from crashlens.views import accidents
from crashlens.warehouse import Warehouse


def accidents_before_fatal_ones(
    warehouse: Warehouse, metres: int = 100, days: int = 365
) -> DataFrame:
    """Count prior accidents within ``metres`` and ``days`` of each fatal one, and find the latest.

    To avoid a pairwise self-join, running totals are computed per spatial patch. Each fatal
    accident probes the totals of nearby patches at the start and end of its lookback window.
    """
    lookback_seconds = days * SECONDS_PER_DAY
    reports = accidents(warehouse, [REPORT_TIME, *COORDINATES]).filter(
        has_valid_coordinates()
    )
    events = materialize(
        require(reports, REPORT_TIME).select(
            REPORT_NUMBER,
            *coordinates_in_centimetres(),
            local_epoch_seconds(REPORT_TIME).alias("second"),
            "deaths",
        )
    )
    # An accident is within its own radius, so every fatal one matches a patch and is in the output.
    cover = cover_with_patches(
        events.filter("deaths > 0"), events, metres * 100, lookback_seconds
    )
    boundary_probes = cover.probes.selectExpr(
        *PATCH_KEY,
        f"{REPORT_NUMBER} AS reader",
        "second AS reader_second",
        f"stack(2, second - {lookback_seconds}, -1, second, 1) AS (second, sign)",
    )
    patch_events = cover.events.selectExpr(
        *PATCH_KEY,
        "second",
        "1 AS accident",
        "INT(deaths > 0) AS fatal",
        f"struct(-second AS recency, {REPORT_NUMBER}) AS event",
    )
    # Probe rows have a null `accident`, so they sort before accidents in the same second.
    running_totals = add_grouped_running_aggregates(
        union_all([patch_events, boundary_probes]),
        measure_skew(cover.events, PATCH_KEY),
        ["second", "accident"],
        expr(f"second DIV {SECONDS_PER_DAY}"),
        accidents=RunningAggregate(F.sum, "accident"),
        fatal_accidents=RunningAggregate(F.sum, "fatal"),
        latest=RunningAggregate(F.min, "event"),
    )
    in_lookback = f"-latest.recency >= reader_second - {lookback_seconds}"
    return (
        require(running_totals, "reader")
        .groupBy("reader", "reader_second")
        .agg(
            expr("sum(sign * coalesce(accidents, 0)) AS earlier_accidents"),
            expr("sum(sign * coalesce(fatal_accidents, 0)) AS earlier_fatal"),
            expr(f"min(latest) FILTER (WHERE {in_lookback}) AS latest"),
        )
        .selectExpr(
            f"reader AS {REPORT_NUMBER}",
            "earlier_accidents",
            "earlier_fatal",
            f"latest.{REPORT_NUMBER} AS last_report",
            "reader_second + latest.recency AS seconds_since",
        )
    )
