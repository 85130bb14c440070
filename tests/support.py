"""Helpers for writing small test datasets and comparing results."""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from tempfile import TemporaryDirectory

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from crashlens.model import FEEDS, RECEIVED_AT, Feed

DEFAULT_ARRIVAL = datetime(2021, 6, 1)

# Feed tables store the accident timestamp as an unparsed string.
_ARROW_TYPES = {
    "string": pa.string(),
    "timestamp_ntz": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "decimal(12,2)": pa.decimal128(12, 2),
}


def make_records(columns: str, *rows: Sequence) -> list[dict]:
    """Convert rows to dictionaries keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def write_feed(path: Path, feed: Feed, rows: Iterable[Mapping]) -> None:
    """Write feed rows to a single Parquet file. Omitted feed columns default to null."""
    fields = [(field.name, _ARROW_TYPES[field.type]) for field in feed.fields]
    schema = pa.schema([*fields, (RECEIVED_AT, pa.timestamp("us"))])
    records = [{RECEIVED_AT: DEFAULT_ARRIVAL, **row} for row in rows]
    for row in records:
        assert set(row) <= set(schema.names), row
        for axis in ("coordenada_x", "coordenada_y"):
            if row.get(axis) is not None:
                row[axis] = Decimal(f"{row[axis]:.2f}")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_data(
    data_dir: Path,
    reports: Iterable[Mapping] = (),
    locations: Iterable[Mapping] = (),
    vehicles: Iterable[Mapping] = (),
    people: Iterable[Mapping] = (),
    files: Mapping[str, Sequence[str]] | None = None,
) -> str:
    """Write the four feed tables and an ``export_lines`` table built from ``files``."""
    for feed, rows in zip(FEEDS, (reports, locations, vehicles, people)):
        write_feed(data_dir / f"{feed.name}.parquet", feed, rows)
    lines = [
        {"file_name": name, "line_no": line_no, "line_bytes": line.encode("latin-1")}
        for name, content in (files or {}).items()
        for line_no, line in enumerate(content, start=1)
    ]
    schema = pa.schema(
        {"file_name": pa.string(), "line_no": pa.int64(), "line_bytes": pa.binary()}
    )
    pq.write_table(
        pa.Table.from_pylist(lines[::-1], schema), data_dir / "export_lines.parquet"
    )
    return str(data_dir)


def header(feed: Feed, extra: int = 0) -> str:
    return ";".join(
        f"Campo nº {position}" for position in range(1, feed.width + extra + 1)
    )


def format_export_line(feed: Feed, row: Mapping, extra: int = 0) -> str:
    """Format a row as a CSV line in the feed's layout, without quoting values."""
    fields = [""] * (feed.width + extra)
    for field in feed.fields:
        if row.get(field.name) is not None:
            fields[field.position - 1] = str(row[field.name])
    return ";".join(fields)


def write_raw(raw_dir: Path, files: Mapping[str, Sequence[str]]) -> str:
    """Write Latin-1 encoded files to a raw data directory."""
    raw_dir.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (raw_dir / name).write_bytes(
            "".join(f"{line}\n" for line in lines).encode("latin-1")
        )
    return str(raw_dir)


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a data directory and return its column names and rows."""
    with duckdb.connect() as conn:
        for name in [*(feed.name for feed in FEEDS), "export_lines"]:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls last."""

    def sort_key(row: tuple) -> list:
        return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in row]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in value and type, ignoring order. Floats use a tolerance."""

    def values_match(a: object, b: object) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
        return type(a) is type(b) and a == b

    actual, expected = sort_rows(actual), sort_rows(expected)
    mismatches = [
        (a, b) for a, b in zip(actual, expected) if not all(map(values_match, a, b))
    ]
    assert mismatches[:3] == []
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of task metrics, populated from the Spark event log when the block exits.

    ``rows_read``, ``shuffled_rows``, ``shuffled_bytes`` and ``collected_bytes`` are totals across
    tasks. ``task_rows`` is the maximum number of shuffle records read by a single task.
    ``scan_rows`` is the maximum number of rows a single task read from files into a shuffle.
    """
    sc = spark._jsc.sc()
    jvm = spark._jvm
    metrics = Counter()
    conf = sc.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        for event in map(json.loads, Path(log_dir, "events").read_text().splitlines()):
            if task := event.get("Task Metrics"):
                metrics["rows_read"] += task["Input Metrics"]["Records Read"]
                metrics["shuffled_bytes"] += task["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                metrics["shuffled_rows"] += task["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                metrics["collected_bytes"] += task["Result Size"]
                shuffle_read_rows = task["Shuffle Read Metrics"]["Total Records Read"]
                metrics["task_rows"] = max(metrics["task_rows"], shuffle_read_rows)
                input_rows = task["Input Metrics"]["Records Read"]
                shuffled_rows = task["Shuffle Write Metrics"]["Shuffle Records Written"]
                metrics["scan_rows"] = max(
                    metrics["scan_rows"], min(input_rows, shuffled_rows)
                )
