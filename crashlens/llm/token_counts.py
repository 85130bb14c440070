"""Token counts cached by content digest, so each text is encoded once per tokenizer version.

The cache is a Parquet table of ``content`` digests and ``n_tokens``, partitioned by tokenizer
digest. It is append-only and every entry is independently valid, so an interrupted run leaves it
usable and duplicate entries are harmless.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.arrays import rebatch_by_size
from crashlens.llm.columns import sha256_digest, to_valid_utf8
from crashlens.llm.tokenizer import Tokenizer
from crashlens.operators.joins import (
    measure_skew,
    prefilter,
    salted_join,
    split_by_candidate_keys,
)
from crashlens.runtime import materialize, temporary_tables
from crashlens.sources.files import FileSystem, escape_glob

_CACHE_SCHEMA = "content BINARY, n_tokens BIGINT"
_ENCODE_BATCH_BYTES = 16 * 2**20


def _count_batch_tokens(
    tokenizer: Tokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encode = tokenizer.encoder()
    for batch in rebatch_by_size(batches, _ENCODE_BATCH_BYTES):
        counts = np.diff(encode(batch["text"]).offsets)
        yield pa.record_batch({"content": batch["content"], "n_tokens": counts})


def _read_cached_counts(partition_dir: str, digests: DataFrame) -> DataFrame:
    """Read counts for ``digests``, plus a few false positives, without shuffling a large cache."""
    entries = digests.sparkSession.read.schema(_CACHE_SCHEMA).parquet(
        escape_glob(partition_dir)
    )
    return (
        prefilter(entries, digests)
        .groupBy("content")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def _distinct_cache_misses(
    texts: DataFrame, cache_lookup: DataFrame, miss_rate: float
) -> DataFrame:
    """Return one text per uncached digest, shuffling few texts.

    With a warm cache, most texts are filtered out during the scan. With a cold cache, most are
    neither cached nor duplicated, and are encoded in their input partition.
    """
    misses = cache_lookup.filter("n_tokens IS NULL").select("content")

    def select_distinct_misses(df: DataFrame) -> DataFrame:
        return df.dropDuplicates(["content"]).join(misses.hint("merge"), "content")

    if miss_rate < 0.5:
        return select_distinct_misses(prefilter(texts, misses))
    cached_or_duplicated = cache_lookup.filter(
        "n_tokens IS NOT NULL OR count > 1"
    ).select("content")
    candidates, unique_misses = split_by_candidate_keys(texts, cached_or_duplicated)
    return unique_misses.unionByName(select_distinct_misses(candidates))


def count_tokens(docs: DataFrame, tokenizer: Tokenizer, cache_dir: str) -> DataFrame:
    """Return the ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row.

    Distinct uncached texts are encoded and their counts appended to the cache in ``cache_dir``.
    All counts are then read from the cache, which does not support concurrent writers.

    Text is normalised only in ways that cannot change a count: null becomes empty, and invalid
    bytes become U+FFFD. Case, whitespace and Unicode form affect the tokenizer, so they are kept.
    Duplicate rows and null ids are preserved, and other columns are ignored. Empty input produces
    empty output.
    """
    spark, text = docs.sparkSession, to_valid_utf8()
    partition_dir = f"{cache_dir}/tokenizer={tokenizer.version_digest()}"
    FileSystem(spark, partition_dir).make_folder(partition_dir)
    texts = docs.select(
        "doc_id", sha256_digest(text).alias("content"), text.alias("text")
    )
    doc_metadata = materialize(
        texts.selectExpr("doc_id", "content", "BIGINT(octet_length(text)) n_bytes")
    )
    digests = doc_metadata.select("content")
    with temporary_tables(spark) as materialize_temp:
        cached_counts = _read_cached_counts(partition_dir, digests).hint("merge")
        cache_lookup = materialize_temp(
            digests.groupBy("content").count().join(cached_counts, "content", "left")
        )
        (miss_rate,) = cache_lookup.selectExpr("avg(INT(n_tokens IS NULL))").first()
        if miss_rate:
            misses = _distinct_cache_misses(
                texts.drop("doc_id"), cache_lookup, miss_rate
            )
            misses.mapInArrow(
                partial(_count_batch_tokens, tokenizer), _CACHE_SCHEMA
            ).write.parquet(partition_dir, "append")
    counts = materialize(_read_cached_counts(partition_dir, digests))
    doc_counts = salted_join(
        doc_metadata, counts, measure_skew(doc_metadata, ["content"])
    )
    return doc_counts.select("doc_id", "n_bytes", "n_tokens")
