"""Store a tokenised corpus as wavelet-matrix shards that can be queried without decoding.

``shards/`` has one Zstandard-compressed Parquet file per shard, each a single self-contained
record (see ``_SHARD_SCHEMA``). Spark writes these files itself, so task retries leave no orphaned
files and any Hadoop file system is supported. ``parts/`` is written last and stores the global
token offset at which each partition's shards begin.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    spark_partition_id,
    xxhash64,
)

from crashlens.llm.arrays import rebatch_by_size, slice_by_size
from crashlens.llm.columns import to_valid_utf8
from crashlens.llm.tokenizer import Encoder, Tokenizer
from crashlens.llm.wavelet import BitPlane, WaveletMatrix
from crashlens.operators.ordering import RunningAggregate
from crashlens.sources.files import escape_glob

_SHARD_SCHEMA = """
    part INT COMMENT 'the task that wrote the shard',
    start_in_part BIGINT COMMENT 'the tokens in the earlier shards of that task',
    n_tokens BIGINT,
    doc_ids ARRAY<BIGINT>,
    doc_offsets ARRAY<BIGINT> COMMENT 'where each document starts, and then n_tokens',
    alphabet ARRAY<INT> COMMENT 'the token id of each code',
    planes ARRAY<BINARY> COMMENT 'the bit-planes of the codes, from the highest bit down'
"""


class _Shard(NamedTuple):
    start: int
    doc_ids: pa.Array
    doc_offsets: np.ndarray
    tokens: WaveletMatrix

    @staticmethod
    def read(record: pa.StructScalar) -> _Shard:
        n_tokens = record["n_tokens"].as_py()
        planes = [
            BitPlane(plane.as_py(), n_tokens) for plane in record["planes"].values
        ]
        tokens = WaveletMatrix(record["alphabet"].values.to_numpy(), planes)
        offsets = record["doc_offsets"].values.to_numpy()
        return _Shard(
            record["start"].as_py(), record["doc_ids"].values, offsets, tokens
        )


def _build_shard_record(
    docs: pa.RecordBatch, encode: Encoder, end_id: int, start: int
) -> pa.RecordBatch:
    ids, offsets = encode(docs["text"])
    ids = np.insert(ids, offsets[1:], end_id)
    tokens = WaveletMatrix.of(ids)
    arrays = {
        "doc_ids": docs["doc_id"],
        "doc_offsets": offsets + np.arange(len(offsets)),
        "alphabet": tokens.alphabet,
        "planes": [plane.words.tobytes() for plane in tokens.planes],
    }
    header = {
        "part": docs["part"][:1],
        "start_in_part": [start],
        "n_tokens": [tokens.size],
    }
    body = {
        name: pa.ListArray.from_arrays([0, len(arr)], arr)
        for name, arr in arrays.items()
    }
    return pa.record_batch(header | body)


def _build_shards(
    tokenizer: Tokenizer,
    end_id: int,
    shard_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encode, start = tokenizer.encoder(), 0
    for docs in rebatch_by_size(batches, shard_bytes):
        record = _build_shard_record(docs, encode, end_id, start)
        start += record["n_tokens"][0].as_py()
        yield record


def _read_shard_documents(shard: _Shard) -> Iterator[dict]:
    ids = shard.tokens.decode().astype("<i4", copy=False)
    for doc_slice in slice_by_size(np.diff(shard.doc_offsets)):
        starts, ends = (
            shard.doc_offsets[:-1][doc_slice],
            shard.doc_offsets[1:][doc_slice],
        )
        packed = [ids[start:end].tobytes() for start, end in zip(starts, ends)]
        yield {
            "doc_id": shard.doc_ids[doc_slice],
            "start": shard.start + starts,
            "token_ids": packed,
        }


def _read_token_range(start: int, end: int, shard: _Shard) -> Iterator[dict]:
    positions = np.arange(
        max(start - shard.start, 0), min(end - shard.start, shard.tokens.size)
    )
    yield {
        "position": shard.start + positions,
        "token_id": shard.tokens.access(positions),
    }


def _count_occurrences(token_ids: Sequence[int], shard: _Shard) -> Iterator[dict]:
    counts = pa.array(map(shard.tokens.count, token_ids), pa.int64())
    yield {"token_id": pa.array(token_ids, pa.int32()), "occurrences": counts}


def _find_occurrences(token_id: int, shard: _Shard) -> Iterator[dict]:
    positions = shard.tokens.occurrences(token_id)
    doc_indices = np.searchsorted(shard.doc_offsets, positions, side="right") - 1
    offsets = positions - shard.doc_offsets[doc_indices]
    yield {
        "position": shard.start + positions,
        "doc_id": shard.doc_ids.take(doc_indices),
        "offset": offsets,
    }


@dataclass(frozen=True)
class TokenShards:
    """Reader for a shard directory. Positions are global offsets from the corpus's first token."""

    spark: SparkSession
    folder: str

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{escape_glob(self.folder)}/{name}"
        )

    def _parts(self) -> DataFrame:
        """Read the partition offsets: one row per write task, always small enough to broadcast."""
        return self._table("parts", "part INT, part_start BIGINT, part_end BIGINT")

    def _scan(
        self,
        read_fn: Callable[[_Shard], Iterator[dict]],
        schema: str,
        predicate: str = "true",
    ) -> DataFrame:
        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for record in batch.to_struct_array():
                    yield from map(pa.record_batch, read_fn(_Shard.read(record)))

        shards_df = self._table("shards", _SHARD_SCHEMA).join(
            broadcast(self._parts()), "part"
        )
        with_start_df = shards_df.withColumn(
            "start", expr("part_start + start_in_part")
        )
        return with_start_df.filter(predicate).mapInArrow(read_shards, schema)

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with its ``start`` and ``token_ids`` (little-endian int32)."""
        return self._scan(
            _read_shard_documents, "doc_id BIGINT, start BIGINT, token_ids BINARY"
        )

    def checksums(self) -> DataFrame:
        """Return each ``doc_id`` and ``start`` with the count and CRC-32 of its decoded ids."""
        checksum_exprs = (
            "length(token_ids) DIV 4 AS n_tokens",
            "crc32(token_ids) AS ids_crc32",
        )
        return self.documents().selectExpr("doc_id", "start", *checksum_exprs)

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return the ``token_id`` at each ``position`` in the half-open range ``[start, end)``.

        Files from partitions outside the range are skipped using their Parquet statistics.
        """
        overlapping_df = self._parts().filter(
            f"part_start < {end} AND part_end > {start}"
        )
        min_part, max_part = overlapping_df.agg(F.min("part"), F.max("part")).first()
        predicate = f"part BETWEEN {min_part or 0} AND {max_part or 0}"
        predicate += f" AND start < {end} AND start + n_tokens > {start}"
        return self._scan(
            partial(_read_token_range, start, end),
            "position BIGINT, token_id INT",
            predicate,
        )

    def count(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each given ``token_id``."""
        count_fn = partial(_count_occurrences, sorted(set(token_ids)))
        shard_counts_df = self._scan(count_fn, "token_id INT, occurrences BIGINT")
        return shard_counts_df.groupBy("token_id").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return each ``position`` of a token, with its ``doc_id`` and in-document ``offset``."""
        schema = "position BIGINT, doc_id BIGINT, offset BIGINT"
        return self._scan(partial(_find_occurrences, token_id), schema)


def write_token_shards(
    docs_df: DataFrame,
    tokenizer: Tokenizer,
    output_dir: str,
    order_by: Sequence[str] = ("doc_id",),
    end_id: int = 0,
    shard_bytes: int = 16 * 2**20,
) -> TokenShards:
    """Tokenise documents, append ``end_id`` to each, and write them as shards to a new directory.

    Documents are sorted by ``order_by``, ascending with nulls last, and ties are broken by a hash
    of the text. If ``order_by`` is empty, input order is preserved and there is no shuffle. Each
    shard holds whole documents, up to about ``shard_bytes`` of text.

    Null or empty text is encoded as just ``end_id``. Duplicate rows and rows with a null id are
    kept. Other columns are ignored, and empty input produces a directory with no tokens. If
    ``output_dir`` already contains shards, an error is raised and they are never overwritten.
    """
    sort_cols = [f"key_{i}" for i in range(len(order_by))]
    df = docs_df.select(col("doc_id").cast("bigint"), to_valid_utf8(), *order_by)
    df = df.toDF("doc_id", "text", *sort_cols)
    if sort_cols:
        # Salt with the input partition id, as there may be too many duplicate rows for one task.
        sort_keys = [*map(asc_nulls_last, sort_cols), "tie", "lane"]
        df = df.withColumns({"tie": xxhash64("text"), "lane": spark_partition_id()})
        df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with_part_df = df.select("doc_id", "text", spark_partition_id().alias("part"))
    shards_df = with_part_df.mapInArrow(
        partial(_build_shards, tokenizer, end_id, shard_bytes), _SHARD_SCHEMA
    )
    writer = shards_df.write.option("maxRecordsPerFile", 1).option(
        "parquet.enable.dictionary", False
    )
    writer.parquet(f"{output_dir}/shards", compression="zstd")

    written_df = docs_df.sparkSession.read.schema(_SHARD_SCHEMA).parquet(
        f"{escape_glob(output_dir)}/shards"
    )
    sizes_df = written_df.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    start = coalesce(RunningAggregate(F.sum, "size").over([], ["part"]), lit(0))
    parts_df = sizes_df.withColumns(
        {"part_start": start, "part_end": start + col("size")}
    )
    parts_df.drop("size").write.parquet(f"{output_dir}/parts")
    return TokenShards(docs_df.sparkSession, output_dir)
