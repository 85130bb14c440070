"""Spark runtime utilities: size thresholds, shared temporary storage and concurrent actions."""

from __future__ import annotations

import os
import re
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from functools import cache
from threading import Lock
from typing import NamedTuple, TypeVar
from uuid import uuid4

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from crashlens.sources.files import FileSystem, escape_glob

Item = TypeVar("Item")
Result = TypeVar("Result")

# Writes a DataFrame and reads it back: ``materialize``, or the function from ``temporary_tables``.
Materializer = Callable[..., DataFrame]

CHECKPOINT_DIR = "spark.checkpoint.dir"
CONCURRENT_ACTIONS = 8

_TASK_SIZE_CONF_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
)
_INITIAL_PARTITIONS_CONF_KEY = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_MAX_PARTITIONS = 32_768
_UNKNOWN_BYTES = 2**63 - 1

# Converts the small-task size in bytes to a row limit per scan task: two million rows by default.
_BYTES_PER_SCANNED_ROW = 4
# Spark packs several small files into one task.
_FILES_PER_SCAN = 8

# Per session: the number of active ``small_tasks`` contexts and the stack that restores its config.
_active_contexts: dict[SparkSession, tuple[int, ExitStack]] = {}
_ACTIVE_CONTEXTS_LOCK = Lock()


class Setting(NamedTuple):
    """A configurable threshold for choosing between equivalent plans. It never affects results."""

    name: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


HOT_KEY_ROWS = Setting("spark.crashlens.hotKeyRows", 50_000)
BROADCAST_ROWS = Setting("spark.crashlens.broadcastRows", 200_000)
PREFILTER_BYTES = Setting("spark.crashlens.prefilterBytes", 64 * 2**20)
PAIRED_GROUP_SIZE = Setting("spark.crashlens.pairedGroupSize", 64)
# A shuffled key compresses to about ten bytes, so this is roughly a million keys.
SMALL_TASK_BYTES = Setting("spark.crashlens.smallTaskBytes", 8 * 2**20)


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for a DataFrame, based on file sizes, without running a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _largest_source_bytes(rows: DataFrame) -> int:
    """Return the largest source table's size, which joins do not inflate, unlike plan estimates."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size()))
    return max((size for size in sizes if size < _UNKNOWN_BYTES), default=0)


def _small_task_settings(spark: SparkSession, source_bytes: int) -> dict[str, str]:
    """Return the config overrides for small tasks, keeping any sizes that are already smaller."""
    task_bytes = SMALL_TASK_BYTES.get(spark)
    as_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    keys_to_lower = (
        key
        for key in _TASK_SIZE_CONF_KEYS
        if as_bytes(spark.conf.get(key)) > task_bytes
    )
    overrides = dict.fromkeys(keys_to_lower, str(task_bytes))
    # AQE coalesces an aggregation's partitions but never splits them, and rows grow when shuffled.
    num_partitions = min(2 * source_bytes // task_bytes, _MAX_PARTITIONS)
    current_partitions = spark.conf.get(_INITIAL_PARTITIONS_CONF_KEY) or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    if num_partitions > int(current_partitions):
        overrides[_INITIAL_PARTITIONS_CONF_KEY] = str(num_partitions)
    return overrides


@contextmanager
def small_tasks(*frames: DataFrame) -> Iterator[None]:
    """Use smaller partitions for actions on ``frames`` to limit per-task sort and hash memory.

    Spark sizes tasks by compressed bytes. Keys and codes compress so well that, by default, one
    task gets many millions of them and builds gigabytes of hash tables. Contexts may nest or
    overlap across threads; the session config is restored when the last one exits.
    """
    spark = frames[0].sparkSession
    source_bytes = max(map(_largest_source_bytes, frames))
    with _ACTIVE_CONTEXTS_LOCK:
        ref_count, exit_stack = _active_contexts.get(spark, (0, ExitStack()))
        exit_stack.enter_context(
            session_settings(spark, _small_task_settings(spark, source_bytes))
        )
        _active_contexts[spark] = ref_count + 1, exit_stack
    try:
        yield
    finally:
        with _ACTIVE_CONTEXTS_LOCK:
            ref_count, exit_stack = _active_contexts.pop(spark)
            if ref_count > 1:
                _active_contexts[spark] = ref_count - 1, exit_stack
            else:
                exit_stack.close()


def shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to the temp directory."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*])?", context.master):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    return f"file:{os.path.realpath(tempfile.gettempdir())}"


@cache
def _application_folder(context: SparkContext, root: str) -> str:
    folder = f"{root}/crashlens-{uuid4().hex}"
    fs = FileSystem(context, root)
    fs.make_folder(folder)
    fs.delete_on_exit(folder)
    return folder


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage that is cleaned up when the application exits."""
    folder = _application_folder(spark.sparkContext, shared_root(spark))
    return f"{folder}/{prefix}-{uuid4().hex[:16]}"


def _write_and_reopen(
    folder: str,
    rows: DataFrame,
    partition_by: str | None = None,
    file_rows: int | None = None,
) -> DataFrame:
    writer = (
        rows.write.option("maxRecordsPerFile", file_rows) if file_rows else rows.write
    )
    writer.parquet(folder, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(folder))


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back to truncate their lineage.

    The copy survives executor loss. Parquet also gives downstream plans column pruning and
    accurate size statistics for choosing a join strategy.
    """
    return _write_and_reopen(new_temp_path(rows.sparkSession, "rows"), rows)


def materialize_in_small_tasks(rows: DataFrame) -> DataFrame:
    """Run ``materialize`` within ``small_tasks``, for aggregations over many narrow rows."""
    with small_tasks(rows):
        return materialize(rows)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer whose output is deleted when the context exits."""
    folder = new_temp_path(spark, "temporary")
    try:
        yield lambda rows, **options: _write_and_reopen(
            f"{folder}/{uuid4().hex}", rows, **options
        )
    finally:
        FileSystem(spark, folder).delete(folder)


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs can use idle executors.

    The actions inherit the caller's job group and scheduler pool. Results are in input order.
    """
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


@contextmanager
def small_scans(
    spark: SparkSession, tables: Mapping[Item, DataFrame]
) -> Iterator[dict[Item, DataFrame]]:
    """Yield the tables, rewritten where needed so that ``small_tasks`` can split their scans.

    A Parquet row group is read by one task regardless of size and may hold tens of millions of
    keys. Tables that exceed the per-task row limit are rewritten as small files, which are deleted
    when the context exits. Other tables are read in place.
    """
    task_bytes = SMALL_TASK_BYTES.get(spark)
    max_task_rows = max(task_bytes // _BYTES_PER_SCANNED_ROW, _FILES_PER_SCAN)

    def ensure_splittable(rows: DataFrame, materializer: Materializer) -> DataFrame:
        with small_tasks(rows):
            partition_counts = rows.groupBy(spark_partition_id()).count()
            if partition_counts.filter(f"count > {max_task_rows}").isEmpty():
                return rows
            return materializer(rows, file_rows=max_task_rows // _FILES_PER_SCAN)

    large_tables = [
        name for name, df in tables.items() if _largest_source_bytes(df) > task_bytes
    ]
    with temporary_tables(spark) as materializer:
        splittable_dfs = run_in_parallel(
            spark,
            lambda name: ensure_splittable(tables[name], materializer),
            large_tables,
        )
        yield {**tables, **dict(zip(large_tables, splittable_dfs))}
