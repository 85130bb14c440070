"""Stage raw Latin-1 CSV exports as typed DataFrames.

Fields are mapped by position because header names vary. Lines are skipped if their field count
differs from the header's or they contain an invalid number. Staging requires no shuffle, and
large files are split across tasks.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, isnull, when

from crashlens.functions.delimited import (
    DELIMITER,
    ENCODING,
    csv_options,
    field_name,
    quoted_field_pattern,
    text_schema,
    strip_trailing_cr,
)
from crashlens.functions.numbers import is_bad_number
from crashlens.model import Feed
from crashlens.operators.frames import union_all
from crashlens.sources.feeds import stage_raw_feed
from crashlens.sources.files import FileSystem, escape_glob

# Above this file count, headers are fetched by a Spark job instead of on the driver.
FEW_FILES = 256


class ExportError(ValueError):
    """The raw folder cannot be loaded. ``reason`` is a short code for logs and monitoring."""

    reason: str


class MissingFeedError(ExportError):
    reason = "missing_feed"


class BadLayoutError(ExportError):
    reason = "bad_layout"


def _fetch_first_line(path: str) -> bytes | None:
    """Return a file's first line, or None if Arrow cannot access it from this executor."""
    uri = quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@")
    try:
        fs, file_path = arrow_fs.FileSystem.from_uri(uri)
        with fs.open_input_stream(file_path) as stream:
            buffer = b""
            while b"\n" not in buffer and (chunk := stream.read(65_536)):
                buffer += chunk
    except (OSError, pa.ArrowException):
        return None
    return buffer.partition(b"\n")[0]


def _add_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines = [_fetch_first_line(path) for path in batch["path"].to_pylist()]
        yield batch.append_column("line", pa.array(lines, pa.binary()))


def read_headers(spark: SparkSession, paths: Sequence[str]) -> dict[str, str]:
    """Return each file's header line, reading only the start of the file."""
    headers: dict[str, bytes] = {}
    if len(paths) > FEW_FILES:
        paths_df = spark.createDataFrame([(path,) for path in paths], "path STRING")
        headers_df = paths_df.mapInArrow(_add_first_lines, "path STRING, line BINARY")
        headers = dict(headers_df.dropna().collect())
    if remaining_paths := [path for path in paths if path not in headers]:
        fs = FileSystem(spark, remaining_paths[0])
        headers.update({path: fs.first_line(path) for path in remaining_paths})
    return {path: line.decode(ENCODING) for path, line in headers.items()}


def check_headers(
    spark: SparkSession, paths: Sequence[str], feed: Feed, delimiter: str = DELIMITER
) -> dict[str, int]:
    """Validate the headers and return their widths (field counts) by path.

    Raises ``BadLayoutError`` if a header has fewer fields than the feed requires. This usually
    indicates a wrong delimiter, which would otherwise produce an empty table.
    """
    quoted_field_re = re.compile(quoted_field_pattern(delimiter))
    widths = {}
    for path, header in read_headers(spark, paths).items():
        widths[path] = quoted_field_re.sub("", header).count(delimiter) + 1
        if widths[path] < feed.width:
            raise BadLayoutError(
                f"{path}: the header has {widths[path]} field(s) separated by {delimiter!r}, "
                f"but {feed.file_pattern} needs {feed.width}"
            )
    return widths


def find_exports(
    spark: SparkSession, raw_dir: str, feeds: Sequence[Feed], delimiter: str = DELIMITER
) -> dict[Feed, dict[str, int]]:
    """Return each feed's file paths and header widths. ``raw_dir`` may be a glob pattern."""
    fs = FileSystem(spark, raw_dir)
    paths = {feed: fs.glob(f"{raw_dir}/{feed.file_pattern}") for feed in feeds}
    if missing := [feed.file_pattern for feed in feeds if not paths[feed]]:
        raise MissingFeedError(f"no file in {raw_dir} matches {', '.join(missing)}")
    return {feed: check_headers(spark, paths[feed], feed, delimiter) for feed in feeds}


def source_file(part: str) -> Column:
    """Return the URL-decoded ``file_name`` or ``file_path`` of a row's source file."""
    return expr(f"url_decode(replace(_metadata.{part}, '+', '%2B')) AS {part}")


def read_fields(
    spark: SparkSession,
    widths: Mapping[str, int],
    feed: Feed,
    delimiter: str = DELIMITER,
) -> DataFrame:
    """Read lines with the expected field count as named string columns plus ``file_name``.

    Empty fields become null. Some offices add fields to every line, so files are read in one scan
    per header width.
    """
    paths_by_width = defaultdict(list)
    for path, width in widths.items():
        paths_by_width[width].append(escape_glob(path))

    def read_csv_files(width: int) -> DataFrame:
        # Column pruning would stop the parser from validating each line's field count.
        reader = spark.read.schema(text_schema(width)).options(
            header=True, encoding=ENCODING, mode="DROPMALFORMED", columnPruning=False
        )
        df = reader.options(**csv_options(delimiter)).csv(paths_by_width[width])
        last_col = field_name(width)
        df = df.select("*", source_file("file_name"))
        exprs = (
            f"nullif({field_name(field.position)}, '') AS {field.name}"
            for field in feed.fields
        )
        return df.withColumn(last_col, strip_trailing_cr(last_col)).selectExpr(
            *exprs, "file_name"
        )

    return union_all(map(read_csv_files, sorted(paths_by_width)))


def first_invalid_numeric_field(feed: Feed) -> Column:
    """Return the name of the first numeric field that is neither blank nor valid for its type."""
    numeric_fields = sorted(field for field in feed.fields if field.is_numeric)
    return coalesce(
        *(when(is_bad_number(f.name, f.type), f.name) for f in numeric_fields)
    )


def stage_fields(fields: DataFrame, feed: Feed) -> DataFrame:
    """Cast fields to staging types. Rows with invalid numbers are dropped; invalid times are null."""
    numeric_casts = {
        field.name: expr(f"try_cast(nullif(trim({field.name}), '') AS {field.type})")
        for field in feed.fields
        if field.is_numeric
    }
    return stage_raw_feed(
        fields.filter(isnull(first_invalid_numeric_field(feed))).withColumns(
            numeric_casts
        )
    )


def stage_exports(
    spark: SparkSession, raw_dir: str, feeds: Sequence[Feed], delimiter: str = DELIMITER
) -> dict[Feed, DataFrame]:
    """Return each feed's staging table. Any ``ExportError`` is raised before data is read."""
    return {
        feed: stage_fields(read_fields(spark, widths, feed, delimiter), feed).drop(
            "file_name"
        )
        for feed, widths in find_exports(spark, raw_dir, feeds, delimiter).items()
    }
