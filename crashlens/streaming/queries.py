"""Entry points that replay a data directory through a streaming job and return its final table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crashlens.model import LOCATION_FEED, PEOPLE_FEED, REPORT_FEED, Feed
from crashlens.runtime import new_temp_path
from crashlens.sources.archive import read_archive
from crashlens.sources.store import TableStore
from crashlens.streaming import aggregates, alerts, bursts, ingest, lethality
from crashlens.streaming.replay import replay_exports, replay_feeds


def _replay(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[..., StreamingQuery],
    *feeds: Feed,
) -> TableStore:
    return replay_feeds(
        spark, data_dir, feeds, start_query, new_temp_path(spark, "stream")
    )


def stream_ingest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage exports as they arrive in a landing directory and return row counts per file."""
    store = replay_exports(
        read_archive(spark, data_dir), new_temp_path(spark, "stream")
    )
    return ingest.summarise_staged_files(store)


def stream_load_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the report stream, keeping the earliest received record of each report."""
    store = _replay(spark, data_dir, aggregates.start_first_deliveries, REPORT_FEED)
    return store.read(aggregates.FIRST_DELIVERIES)


def stream_street_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count distinct accidents per street."""
    store = _replay(spark, data_dir, aggregates.start_street_counts, LOCATION_FEED)
    return store.read(aggregates.STREET_COUNTS)


def stream_district_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late-arriving accidents per district in sliding seven-day windows."""
    store = _replay(spark, data_dir, aggregates.start_district_windows, REPORT_FEED)
    return store.read(aggregates.DISTRICT_WINDOWS)


def stream_hourly_lethality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute hourly lethality from separate streams of reports and people."""
    store = _replay(
        spark, data_dir, lethality.start_hourly_lethality, REPORT_FEED, PEOPLE_FEED
    )
    return store.read(lethality.HOURLY_LETHALITY)


def stream_death_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per death whose person record and report arrived at most a week apart."""
    store = _replay(
        spark, data_dir, alerts.start_death_alerts, REPORT_FEED, PEOPLE_FEED
    )
    return store.read(alerts.DEATH_ALERTS)


def stream_accident_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accident bursts in each one-kilometre grid cell, using a one-day session gap."""
    store = _replay(spark, data_dir, bursts.start_accident_bursts, REPORT_FEED)
    return bursts.get_accident_bursts(store)
