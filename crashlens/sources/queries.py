"""Staging queries over the exports restored from a data folder's line archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from crashlens.model import (
    LOCATION_FEED,
    PEOPLE_FEED,
    REPORT_FEED,
    REPORT_NUMBER,
    VEHICLE_FEED,
    Feed,
)
from crashlens.operators.frames import conform_to_schema
from crashlens.runtime import new_temp_path
from crashlens.sources.archive import matches_feed, read_archive, restore_folder
from crashlens.sources.exports import (
    find_exports,
    read_fields,
    stage_exports,
    stage_fields,
)
from crashlens.sources.store import TableStore


def _restore_raw_folder(spark: SparkSession, data_dir: str, feed: Feed) -> str:
    return restore_folder(read_archive(spark, data_dir).filter(matches_feed(feed)))


def _stage_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return stage_exports(spark, _restore_raw_folder(spark, data_dir, feed), [feed])[
        feed
    ]


def _read_text_fields(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    header_widths = find_exports(
        spark, _restore_raw_folder(spark, data_dir, feed), [feed]
    )[feed]
    return read_fields(spark, header_widths, feed)


def stage_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the report files as typed rows."""
    return _stage_feed(spark, data_dir, REPORT_FEED)


def stage_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the location files as typed rows."""
    return _stage_feed(spark, data_dir, LOCATION_FEED)


def stage_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the vehicle files as typed rows."""
    return _stage_feed(spark, data_dir, VEHICLE_FEED)


def stage_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the people files as typed rows."""
    return _stage_feed(spark, data_dir, PEOPLE_FEED)


def report_fields_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the report files as string columns, for inspecting the raw values an office sent."""
    return _read_text_fields(spark, data_dir, REPORT_FEED)


def get_valid_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return location rows that pass field count and numeric validation, with their file names."""
    return stage_fields(
        _read_text_fields(spark, data_dir, LOCATION_FEED), LOCATION_FEED
    )


def count_report_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines and files per report number. Files are unioned without deduplication."""
    lines = _read_text_fields(spark, data_dir, REPORT_FEED)
    return lines.groupBy(REPORT_NUMBER).agg(
        count("*").alias("copies"), count_distinct("file_name").alias("files")
    )


def store_staged_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged vehicle rows to a typed table and read it back from storage."""
    folder = new_temp_path(spark, "staging")
    store = TableStore(spark, folder)
    store.replace(
        "staged_veic",
        conform_to_schema(stage_vehicles(spark, data_dir), VEHICLE_FEED.types),
    )
    store.commit()
    return TableStore(spark, folder).read("staged_veic")
