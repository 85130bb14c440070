"""Pre-load validation of the raw files, run on their line archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, lit, substring, trim, when

from crashlens.functions.delimited import (
    DELIMITER,
    KNOWN_DELIMITERS,
    count_fields,
    decode_line,
)
from crashlens.functions.numbers import is_decimal_text, is_number
from crashlens.functions.times import parse_time
from crashlens.model import FEEDS
from crashlens.operators.frames import union_all
from crashlens.sources.archive import IS_DATA_LINE, matches_feed, data_lines, feed_code
from crashlens.sources.exports import first_invalid_numeric_field
from crashlens.sources.store import TableStore

QUARANTINE = "quarantine"
LIKELY_TYPE_PCT = 95
_LAYOUT_WIDTHS = (
    "map(" + ", ".join(f"'{feed.code}', {feed.width}" for feed in FEEDS) + ")"
)


def file_manifest(archive: DataFrame) -> DataFrame:
    """Return each file's feed, detected delimiter, field count, size and whether it is loadable."""
    file_stats = archive.groupBy("file_name").agg(
        expr(f"count_if({IS_DATA_LINE}) AS data_lines"),
        expr("sum(length(line_bytes) + 1) AS byte_count"),
    )
    header = decode_line("line_bytes")
    field_counts = [
        count_fields(header, delimiter, KNOWN_DELIMITERS)
        for delimiter in KNOWN_DELIMITERS
    ]
    best_position = expr("INT(array_position(widths, array_max(widths)))")
    headers = (
        archive.filter("line_no = 1")
        .withColumn("widths", array(*field_counts))
        .withColumn("best", substring(lit(KNOWN_DELIMITERS), best_position, lit(1)))
        .selectExpr(
            "file_name",
            "IF(array_max(widths) > 1, best, NULL) AS delimiter",
            "array_max(widths) AS header_fields",
            "endswith(line_bytes, X'0D') AS crlf",
        )
    )
    is_loadable_sql = (
        f"delimiter = '{DELIMITER}' AND header_fields >= {_LAYOUT_WIDTHS}[feed]"
    )
    return (
        file_stats.join(headers, "file_name", "left")
        .withColumn("feed", feed_code())
        .selectExpr(
            "file_name",
            "feed",
            "delimiter",
            "header_fields",
            "data_lines",
            "byte_count",
            "crlf",
            f"coalesce({is_loadable_sql}, false) AS loadable",
        )
    )


def malformed_lines(archive: DataFrame, delimiter: str = DELIMITER) -> DataFrame:
    """Return the lines that staging skips, each with its ``reason`` and any ``bad_column``."""
    numeric_columns = {
        field.name: expr(f"get(fields, {field.position - 1})")
        for feed in FEEDS
        for field in feed.fields
        if field.is_numeric
    }
    invalid_field = coalesce(
        *(when(matches_feed(feed), first_invalid_numeric_field(feed)) for feed in FEEDS)
    )
    lines = data_lines(archive, delimiter).withColumns(numeric_columns)
    lines = lines.withColumns(
        {"surplus": expr("size(fields) - header_fields"), "bad_number": invalid_field}
    )
    return lines.filter("surplus != 0 OR bad_number IS NOT NULL").selectExpr(
        "file_name",
        "line_no",
        """CASE WHEN surplus < 0 THEN 'too_few_fields'
                WHEN surplus > 0 THEN 'too_many_fields'
                ELSE 'bad_number' END AS reason""",
        "IF(surplus = 0, bad_number, NULL) AS bad_column",
        "line_text",
    )


def quarantine(
    archive: DataFrame, store: TableStore, delimiter: str = DELIMITER
) -> DataFrame:
    """Overwrite the ``quarantine`` table with ``malformed_lines`` so they can be repaired."""
    quarantined = store.replace(QUARANTINE, malformed_lines(archive, delimiter))
    store.commit()
    return quarantined


def _infer_type_sql(min_pct: int) -> str:
    """Build SQL for the narrowest type matching at least ``min_pct``% of the non-blank values."""
    type_by_count_column = {
        "integers": "bigint",
        "numbers": "double",
        "times": "timestamp",
    }
    when_clauses = " ".join(
        f"WHEN 100 * {count_column} >= {min_pct} * filled THEN '{type_name}'"
        for count_column, type_name in type_by_count_column.items()
    )
    return f"CASE WHEN filled = 0 THEN 'string' {when_clauses} ELSE 'string' END"


def infer_column_types(archive: DataFrame, delimiter: str = DELIMITER) -> DataFrame:
    """Infer the data type of each field position in each feed.

    ``strict_type`` matches all non-blank values and ``likely_type`` matches most of them. No
    sampling is used. Values are aggregated first so each distinct value is tested once.
    """
    lines = data_lines(archive, delimiter).filter("size(fields) = header_fields")
    field_values = lines.selectExpr("feed", "posexplode(fields) AS (index, value)")
    layout_values = field_values.filter(f"index < {_LAYOUT_WIDTHS}[feed]")
    value_counts = layout_values.groupBy("feed", "index", "value").count()
    all_positions = archive.sparkSession.sql(
        f"""SELECT feed, explode(sequence(0, width - 1)) AS index
            FROM explode({_LAYOUT_WIDTHS}) AS layouts(feed, width)"""
    )
    conditions = {
        "filled": trim("value") != "",
        "integers": is_number("value", "bigint"),
        "numbers": is_decimal_text("value"),
        "times": parse_time("value").isNotNull(),
    }

    def count_matching_rows(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    type_counts = (
        union_all([value_counts, all_positions])
        .groupBy("feed", expr("index + 1 AS field_position"))
        .agg(
            *(
                count_matching_rows(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    return type_counts.selectExpr(
        "*",
        f"{_infer_type_sql(100)} AS strict_type",
        f"{_infer_type_sql(LIKELY_TYPE_PCT)} AS likely_type",
    )
