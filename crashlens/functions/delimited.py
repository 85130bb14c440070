"""CSV dialect of the exports: Spark reader options and helpers for parsing lines in a column."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    concat,
    contains,
    expr,
    from_csv,
    lit,
    regexp_replace,
    size,
    split,
    transform,
    when,
)

ENCODING = "ISO-8859-1"
DELIMITER = ";"

# Candidates for detecting a header's delimiter, in priority order.
KNOWN_DELIMITERS = ";,\t|"


def csv_options(delimiter: str) -> dict[str, str]:
    """Return Spark CSV options. Fields may be double-quoted, with quotes escaped by doubling."""
    return {"sep": delimiter, "quote": '"', "escape": '"', "lineSep": "\n"}


def field_name(position: int) -> str:
    return f"field_{position}"


def text_schema(num_fields: int) -> str:
    """Return a DDL schema of ``num_fields`` string columns, named by position."""
    return ", ".join(
        f"{field_name(position)} STRING" for position in range(1, num_fields + 1)
    )


def quoted_field_pattern(delimiters: str) -> str:
    """Return a regex for quoted text. As in Spark's reader, the opening quote must start a field."""
    return rf'(?<![^{re.escape(delimiters)}])"(?:[^"]++|"")*+"?'


def strip_trailing_cr(column: str) -> Column:
    return expr(
        rf"IF(endswith({column}, '\r'), left({column}, length({column}) - 1), {column})"
    )


def decode_line(line_bytes: str) -> Column:
    """Decode an export line, stripping its trailing carriage return."""
    length_expr = f"length({line_bytes}) - INT(endswith({line_bytes}, X'0D'))"
    return expr(f"decode(substring({line_bytes}, 1, {length_expr}), '{ENCODING}')")


def count_fields(
    line: Column | str, delimiter: str, delimiters: str | None = None
) -> Column:
    """Count the fields in a line. A quoted field may follow any of ``delimiters``."""
    unquoted = regexp_replace(line, quoted_field_pattern(delimiters or delimiter), "")
    return size(split(unquoted, re.escape(delimiter)))


def split_fields(line: str, num_fields: int, delimiter: str) -> Column:
    """Split a line into an array of fields. Elements beyond ``num_fields`` may be null.

    Only the few lines containing a quote need Spark's CSV parser; the rest use a faster split.
    """
    # Binding the record in a lambda parses it once instead of once per field.
    parsed = array(from_csv(line, text_schema(num_fields), csv_options(delimiter)))
    names = [field_name(position) for position in range(1, num_fields + 1)]
    values = transform(parsed, lambda record: array(*(record[name] for name in names)))[
        0
    ]
    actual_count = count_fields(line, delimiter)
    padded = concat(values, array_repeat(lit(None).cast("string"), actual_count))
    simple_split = split(line, re.escape(delimiter))
    return when(contains(line, lit('"')), F.slice(padded, 1, actual_count)).otherwise(
        simple_split
    )
