"""Shared streaming sources and an exactly-once ``foreachBatch`` sink.

Records can arrive years late and must still be counted, so no job uses a watermark. Job state is
kept on disk, either in Spark's RocksDB state store or in the job's own tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crashlens.model import Feed
from crashlens.runtime import session_settings
from crashlens.sources.feeds import raw_feed_schema, stage_raw_feed
from crashlens.sources.store import TableStore

# By default, Spark ignores files that are more than a week older than the newest file.
FILE_SOURCE_OPTIONS = {"maxFilesPerTrigger": "1000", "maxFileAge": "36500d"}

# Keep state on disk instead of the executor heap, unless the session overrides these settings.
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = RLock()


def read_feed_stream(spark: SparkSession, landing_dir: str, feed: Feed) -> DataFrame:
    """Stream a feed's Parquet files from ``landing_dir``, casting columns to staging types."""
    reader = spark.readStream.schema(raw_feed_schema(feed)).options(
        **FILE_SOURCE_OPTIONS
    )
    return stage_raw_feed(reader.parquet(landing_dir))


@contextmanager
def query_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A query started in this block keeps its own copy."""
    with _QUERY_START_LOCK, session_settings(spark, settings):
        yield


def start_job(
    stream: DataFrame,
    job_dir: str,
    apply_batch: Callable[[TableStore, DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Apply each micro-batch to the tables in ``job_dir``, resuming from the checkpoint there.

    The batch id is committed together with the tables, so a batch that Spark retries after a
    crash is not applied twice. ``every`` is the trigger interval, such as ``"1 minute"``. If it
    is omitted, the job processes all available data and stops.
    """

    def apply_idempotently(batch: DataFrame, batch_id: int) -> None:
        store = TableStore(batch.sparkSession, job_dir)
        last_committed_id = store.notes.get("batch", -1)
        if batch_id < last_committed_id:
            raise RuntimeError(f"the checkpoint in {job_dir} is older than its tables")
        if batch_id == last_committed_id:
            # Stateful operators commit their state only if the batch is consumed.
            batch.write.format("noop").mode("append").save()
            return
        apply_batch(store, batch)
        store.commit(batch=batch_id)

    writer = (
        stream.writeStream.foreachBatch(apply_idempotently)
        .outputMode("update")
        .option("checkpointLocation", f"{job_dir}/checkpoint")
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    spark = stream.sparkSession
    state_config = {
        name: spark.conf.get(name, default)
        for name, default in _ROCKSDB_STATE_CONFIG.items()
    }
    with query_settings(spark, state_config):
        return writer.start()
