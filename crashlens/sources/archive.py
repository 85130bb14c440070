"""The line archive: raw files stored as one table of ``(file_name, line_no, line_bytes)``.

Audits use it to reference individual lines, and loads can be replayed from it after the source
files have been deleted.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    when,
)

from crashlens.functions.delimited import (
    DELIMITER,
    count_fields,
    decode_line,
    split_fields,
)
from crashlens.model import FEEDS, Feed
from crashlens.operators.frames import require
from crashlens.operators.joins import lookup_join
from crashlens.runtime import materialize, new_temp_path
from crashlens.sources.exports import source_file
from crashlens.sources.files import FileSystem, escape_glob

LINES_PER_PIECE = 500_000

# Excludes headers and empty lines. A line with only a carriage return counts as empty.
IS_DATA_LINE = "line_no > 1 AND line_bytes NOT IN (X'', X'0D')"


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    schema = "file_name STRING, line_no BIGINT, line_bytes BINARY"
    return spark.read.schema(schema).parquet(f"{data_dir}/export_lines.parquet")


def matches_feed(feed: Feed) -> Column:
    """Return whether ``file_name`` matches the feed's file pattern."""
    return expr(f"file_name LIKE '{feed.file_prefix}%.csv'")


def feed_code() -> Column:
    """Return the feed code for ``file_name``, or null if no feed matches."""
    return coalesce(*(when(matches_feed(feed), feed.code) for feed in FEEDS))


def data_lines(archive: DataFrame, delimiter: str = DELIMITER) -> DataFrame:
    """Parse the lines of each feed's files, skipping headers and empty lines.

    Each row includes ``feed``, ``line_text``, a ``fields`` array and ``header_fields``, the field
    count of its file's header.
    """
    lines = archive.withColumns(
        {"feed": feed_code(), "line_text": decode_line("line_bytes")}
    )
    lines = require(lines, "feed")
    headers = lines.filter("line_no = 1").select(
        "file_name", count_fields("line_text", delimiter).alias("header_fields")
    )
    body = lines.filter(IS_DATA_LINE).drop("line_bytes")
    fields = split_fields("line_text", max(feed.width for feed in FEEDS), delimiter)
    # The explode blocks predicate pushdown, which would re-evaluate the split in later filters.
    joined = lookup_join(body, materialize(headers), ["file_name"])
    return joined.withColumn("fields", explode(array(fields)))


def archive_folder(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read every file in a folder into a DataFrame with the archive schema.

    Large files are read in splits. Lines are numbered within each split, then offset by the line
    count of the preceding splits.
    """
    lines = materialize(
        spark.read.text(raw_dir, lineSep="\n").select(
            source_file("file_name"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("serial"),
            col("value").cast("binary").alias("line_bytes"),
        )
    )
    splits = lines.groupBy("file_name", "split").agg(
        count("*").alias("lines"), F.max("serial").alias("last_serial")
    )
    last_line = F.sum("lines").over(Window.partitionBy("file_name").orderBy("split"))
    offsets = splits.select(
        "file_name", "split", (last_line - col("last_serial")).alias("shift")
    )
    lines_with_offsets = lookup_join(
        lines, materialize(offsets), ["file_name", "split"]
    )
    return lines_with_offsets.selectExpr(
        "file_name", "serial + shift AS line_no", "line_bytes"
    )


def _rename_restored_files(spark: SparkSession, target: str) -> None:
    """Rename Spark's part files to the original file names, without copying data."""
    fs = FileSystem(spark, target)
    moves = []
    for part_file in fs.glob(f"{escape_glob(target)}/_written/*/*/part-*"):
        chunk_id, file_name = (
            segment.partition("=")[2] for segment in part_file.split("/")[-3:-1]
        )
        # Keep separators escaped to prevent path traversal.
        file_name = unquote(file_name).replace("/", "%2F").replace(":", "%3A")
        moves.append((part_file, f"{target}/piece-{chunk_id}/{file_name}"))
    fs.move_all(moves)


def restore_folder(archive: DataFrame, target: str | None = None) -> str:
    """Restore archived lines as files under a new folder and return a glob for its subfolders.

    No task writes more than ``LINES_PER_PIECE`` lines of a file. Longer files are restored as
    chunks with the same name in sibling folders, each with the header, and stage to the same rows.
    """
    spark = archive.sparkSession
    target = target or new_temp_path(spark, "raw")
    lines = archive.withColumn("piece", expr(f"(line_no - 1) DIV {LINES_PER_PIECE}"))
    extra_chunks = (
        lines.filter(f"line_no > {LINES_PER_PIECE}")
        .select("file_name", "piece")
        .distinct()
    )
    repeated_headers = archive.filter("line_no = 1").join(extra_chunks, "file_name")
    (
        lines.unionByName(repeated_headers)
        .repartition("piece", "file_name")
        .sortWithinPartitions("piece", "file_name", "line_no")
        # The text writer outputs a string's bytes unchanged, preserving the Latin-1 encoding.
        .selectExpr("piece", "file_name", "CAST(line_bytes AS STRING)")
        .write.partitionBy("piece", "file_name")
        .option("maxRecordsPerFile", 0)
        .text(f"{target}/_written", compression="none", lineSep="\n")
    )
    _rename_restored_files(spark, target)
    return f"{escape_glob(target)}/piece-*"
