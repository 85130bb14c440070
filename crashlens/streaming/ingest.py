"""Watch the raw directory and stage each new export exactly once.

The stream contains new file paths, and each micro-batch reads those files with their feed's
declared layout, using the same code as a batch load. A CSV streaming source is unsuitable: its
fixed schema cannot adapt to each file's column count, and Spark reads the files of a batch
repeatedly if one of their names contains a glob character such as ``[``.
"""

from __future__ import annotations

from fnmatch import fnmatchcase
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct
from pyspark.sql.streaming import StreamingQuery

from crashlens.functions.delimited import DELIMITER
from crashlens.model import FEEDS, REPORT_NUMBER, Feed
from crashlens.operators.frames import union_all
from crashlens.runtime import run_in_parallel
from crashlens.sources.exports import (
    check_headers,
    read_fields,
    source_file,
    stage_fields,
)
from crashlens.sources.store import TableStore
from crashlens.streaming.runner import FILE_SOURCE_OPTIONS, start_job

_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


def get_staging_table_name(feed: Feed) -> str:
    return f"staged_{feed.code}"


def stage_files(
    store: TableStore, files: DataFrame, delimiter: str = DELIMITER
) -> None:
    """Append the exports listed by ``file_path`` and ``file_name`` to the staging tables.

    Only the file list is collected to the driver, and ``maxFilesPerTrigger`` bounds its size.
    """
    batch_files = set(files.collect())

    def stage_feed(feed: Feed) -> None:
        paths = sorted(
            path for path, name in batch_files if fnmatchcase(name, feed.file_pattern)
        )
        if paths:
            header_widths = check_headers(store.spark, paths, feed, delimiter)
            fields = read_fields(store.spark, header_widths, feed, delimiter)
            store.append(get_staging_table_name(feed), stage_fields(fields, feed))

    run_in_parallel(store.spark, stage_feed, FEEDS)


def start_ingest(
    spark: SparkSession,
    raw_dir: str,
    job_dir: str,
    every: str | None = None,
    delimiter: str = DELIMITER,
) -> StreamingQuery:
    """Append the rows of new exports, with their ``file_name``, to four staging tables.

    Malformed lines and files that match no feed are skipped. A header with too few columns fails
    the job. Files must be fully written before they are moved into the directory.
    """
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    file_stream = reader.load(raw_dir, **FILE_SOURCE_OPTIONS)
    files = file_stream.select(source_file("file_path"), source_file("file_name"))
    return start_job(files, job_dir, partial(stage_files, delimiter=delimiter), every)


def summarise_staged_files(store: TableStore) -> DataFrame:
    """Count the rows and distinct report numbers of each file that has staged rows."""

    def read_staged_rows(feed: Feed) -> DataFrame:
        store.ensure(
            get_staging_table_name(feed), f"file_name STRING, {REPORT_NUMBER} STRING"
        )
        staged = store.read(get_staging_table_name(feed))
        return staged.selectExpr("file_name", f"'{feed.code}' AS feed", REPORT_NUMBER)

    rows_by_file = union_all(map(read_staged_rows, FEEDS)).groupBy("file_name", "feed")
    return rows_by_file.agg(
        count("*").alias("staged_rows"),
        count_distinct(REPORT_NUMBER).alias("report_numbers"),
    )
