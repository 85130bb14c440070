"""Emit one alert per death once both the person record and the report have arrived.

A stream-stream join would pair every death under a catch-all report number with every record of
that report. To avoid this join explosion, each report's records are bucketed by arrival time, with
the maximum gap as the bucket width. Each death looks up running minima in at most three buckets.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from crashlens.functions.records import is_death
from crashlens.functions.times import SECONDS_PER_DAY, local_epoch_micros
from crashlens.model import DISTRICT, PEOPLE, PERSON_NUMBER, RECEIVED_AT, REPORT_NUMBER
from crashlens.operators.dedupe import nulls_last_struct, deduplicate_by_key
from crashlens.operators.frames import require, union_all
from crashlens.sources.store import TableStore
from crashlens.streaming.runner import start_job

DEATH_ALERTS = "death_alerts"
_ARRIVALS_TABLE = "arrivals"


def _find_candidate_matches(arrivals: DataFrame, gap: int) -> DataFrame:
    """Find the report records that could produce the earliest alert for each death record.

    A report received up to ``gap`` microseconds earlier triggers an alert at the death's arrival
    time. A report received up to ``gap`` microseconds later triggers one at its own arrival time.
    """
    district = nulls_last_struct([DISTRICT]).alias("district")
    reports = arrivals.filter(f"{PERSON_NUMBER} IS NULL").select(
        REPORT_NUMBER,
        "micros",
        district,
        struct(RECEIVED_AT, district).alias("delivery"),
    )
    probes = (
        require(arrivals, PERSON_NUMBER)
        .withColumn("side", explode(lit([-1, 0, 1])))
        .selectExpr(
            *PEOPLE.key, RECEIVED_AT, "side", f"micros + side * {gap}L AS micros"
        )
    )
    bucket_window = Window.partitionBy(REPORT_NUMBER, "period")
    asc_window = bucket_window.orderBy("micros")
    desc_window = bucket_window.orderBy(desc("micros"))
    bucketed = union_all([reports, probes]).withColumn(
        "period", expr(f"micros - pmod(micros, {gap})")
    )
    running_minima = bucketed.withColumns(
        {
            "earlier": when(
                expr("side = -1"), F.min("district").over(desc_window)
            ).when(expr("side = 0"), F.min("district").over(asc_window)),
            "later": when(expr("side = 0"), F.min("delivery").over(desc_window)).when(
                expr("side = 1"), F.min("delivery").over(asc_window)
            ),
        }
    )
    candidates = require(running_minima, PERSON_NUMBER).selectExpr(
        *PEOPLE.key,
        f"""stack(2, {RECEIVED_AT}, earlier, later.{RECEIVED_AT}, later.district)
            AS (alert_at, found)""",
    )
    return require(candidates, "found").select(
        *PEOPLE.key, "alert_at", f"found.{DISTRICT}"
    )


def apply_arrivals(store: TableStore, batch: DataFrame, gap: int) -> None:
    """Append a batch, match it to stored arrivals within ``gap`` microseconds and upsert alerts."""
    new_arrivals = store.append(_ARRIVALS_TABLE, batch.distinct())
    min_micros, max_micros = new_arrivals.selectExpr(
        "coalesce(min(micros), 0)", "coalesce(max(micros), 0)"
    ).first()
    arrivals_in_range = store.read(_ARRIVALS_TABLE).filter(
        col("micros").between(min_micros - gap, max_micros + gap)
    )
    matches = _find_candidate_matches(arrivals_in_range, gap)
    store.ensure(DEATH_ALERTS, matches.schema)
    existing_alerts = store.read(
        DEATH_ALERTS, matching=arrivals_in_range.select(*PEOPLE.key)
    )
    # Ties resolve to the stored alert, so unchanged alerts are not rewritten.
    candidates = union_all([matches, existing_alerts.selectExpr("*", "true AS stored")])
    earliest_alerts = deduplicate_by_key(candidates, PEOPLE.key)
    store.upsert(
        DEATH_ALERTS,
        earliest_alerts.filter("stored IS NULL").drop("stored"),
        PEOPLE.key,
    )


def start_death_alerts(
    reports: DataFrame,
    people: DataFrame,
    job_dir: str,
    every: str | None = None,
    within_days: int = 7,
) -> StreamingQuery:
    """Maintain ``death_alerts``: deaths received at most ``within_days`` apart from their report.

    ``alert_at`` is the earliest time both records were available. Corrections never retract alerts.
    """
    deaths = require(people.filter(is_death()), PERSON_NUMBER).select(
        *PEOPLE.key, RECEIVED_AT
    )
    combined = union_all([deaths, reports.select(REPORT_NUMBER, DISTRICT, RECEIVED_AT)])
    arrivals = require(combined, REPORT_NUMBER).withColumn(
        "micros", local_epoch_micros(RECEIVED_AT)
    )
    gap = within_days * SECONDS_PER_DAY * 1_000_000
    return start_job(arrivals, job_dir, partial(apply_arrivals, gap=gap), every)
