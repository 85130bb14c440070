"""Replay history through a streaming job in chunks, to backfill its tables or test a deployment.

The job is restarted for each chunk and resumes from its checkpoint every time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlens.model import RECEIVED_AT, Feed
from crashlens.operators.frames import union_all
from crashlens.runtime import estimated_bytes, run_in_parallel, new_temp_path
from crashlens.sources.archive import restore_folder
from crashlens.sources.feeds import read_raw_feed, received_between
from crashlens.sources.files import FileSystem, escape_glob
from crashlens.sources.store import TableStore
from crashlens.streaming.ingest import start_ingest
from crashlens.streaming.runner import query_settings, read_feed_stream

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_HISTORY_BYTES_PER_PARTITION = 32 * 2**20


def _estimate_state_partitions(spark: SparkSession, history_bytes: int) -> int:
    """Estimate the shuffle partition count from the input size.

    Spark never coalesces a stateful query's partitions, and each needs a state store per batch.
    """
    target_partitions = history_bytes // _HISTORY_BYTES_PER_PARTITION
    return min(
        max(target_partitions, spark.sparkContext.defaultParallelism),
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
    )


def replay_feeds(
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[Feed],
    start_query: Callable[..., StreamingQuery],
    job_dir: str,
    num_chunks: int = 3,
) -> TableStore:
    """Replay feeds in arrival order to ``start_query(*streams, job_dir)`` and return its tables."""
    raw_feeds = {feed: read_raw_feed(spark, data_dir, feed) for feed in feeds}
    arrival_times = union_all(df.select(RECEIVED_AT) for df in raw_feeds.values())
    min_time, max_time = arrival_times.agg(
        F.min(RECEIVED_AT), F.max(RECEIVED_AT)
    ).first()
    boundaries = (
        [
            min_time + (max_time - min_time) * i / num_chunks
            for i in range(1, num_chunks)
        ]
        if min_time
        else []
    )
    num_partitions = _estimate_state_partitions(
        spark, sum(map(estimated_bytes, raw_feeds.values()))
    )

    def publish_chunk(
        time_range: tuple[datetime | None, datetime | None], feed: Feed
    ) -> DataFrame:
        landing_dir = f"{job_dir}/landing/{feed.name}"
        received_between(raw_feeds[feed], *time_range).write.parquet(
            landing_dir, mode="append"
        )
        return read_feed_stream(spark, landing_dir, feed)

    for time_range in pairwise([None, *boundaries, None]):
        streams = run_in_parallel(spark, partial(publish_chunk, time_range), feeds)
        with query_settings(spark, {_SHUFFLE_PARTITIONS_KEY: str(num_partitions)}):
            query = start_query(*streams, job_dir)
        query.awaitTermination()
    return TableStore(spark, job_dir)


def replay_exports(archive: DataFrame, job_dir: str, num_chunks: int = 2) -> TableStore:
    """Replay archived exports through a landing directory and return the staging tables."""
    spark = archive.sparkSession
    restored_dir = restore_folder(archive)
    landing_dir = new_temp_path(spark, "watched")
    fs = FileSystem(spark, landing_dir)
    moves = [
        (path, "/".join([landing_dir, *path.split("/")[-2:]]))
        for path in fs.glob(f"{restored_dir}/*")
    ]
    for i in range(min(num_chunks, len(moves))):
        fs.move_all(moves[i::num_chunks])
        start_ingest(spark, f"{escape_glob(landing_dir)}/*", job_dir).awaitTermination()
    return TableStore(spark, job_dir)
