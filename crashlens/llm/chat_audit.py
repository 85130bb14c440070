"""Checksums for validating formatted conversations against their source data."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length
from pyspark.sql.pandas.types import from_arrow_schema

from crashlens.llm.arrays import SLICE_BYTES, rebatch_by_size
from crashlens.llm.chat import ChatTemplate

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.utf8(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.utf8(),
        "formatted_chars": pa.int64(),
    }
)
_ROWS_PER_BATCH = 10_000


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hasher = hashlib.sha256()
    loss_hasher = hashlib.sha256()
    totals = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars"], 0)
    for part in parts:
        turns_hasher.update(part["text"].encode())
        loss_hasher.update(part["loss"].encode())
        totals = {name: total + part[name] for name, total in totals.items()}
    digests = {
        "turns_sha256": turns_hasher.hexdigest(),
        "loss_sha256": loss_hasher.hexdigest(),
    }
    return {"conv_id": conv_id, **totals, **digests}


def _digest_sorted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parts = (
        part
        for batch in rebatch_by_size(batches, SLICE_BYTES)
        for part in batch.to_pylist()
    )
    digests = (
        _digest_conversation(*conversation)
        for conversation in groupby(parts, itemgetter("conv_id"))
    )
    for rows in batched(digests, _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(rows), _DIGEST_SCHEMA)


def _parse_and_digest(parts_df: DataFrame, template: ChatTemplate) -> DataFrame:
    parsed_df = parts_df.select(
        col("conv_id").cast("bigint"),
        length("text").alias("formatted_chars"),
        template.read_turns(col("text")).alias("turns"),
        template.read_loss_text(col("text"), col("loss_spans")).alias("loss"),
    )
    text_expr = r"array_join(transform(turns, turn -> turn.role || '\n' || turn.text || '\n'), '')"
    size_exprs = "size(turns) AS n_turns", "length(loss) AS loss_chars"
    flattened_df = parsed_df.selectExpr(
        "* EXCEPT (turns)", f"{text_expr} AS text", *size_exprs
    )
    return flattened_df.mapInArrow(
        _digest_sorted_batches, from_arrow_schema(_DIGEST_SCHEMA)
    )


def audit_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse ``format_conversations`` output and compute counts and checksums per ``conv_id``.

    ``turns_sha256`` hashes the role and text of all ``n_turns`` turns, each value followed by a
    newline. ``loss_chars`` and ``loss_sha256`` cover the unescaped text in the loss spans, and
    ``formatted_chars`` is the length of the formatted text. Hashing is sequential, so the parts of
    a long conversation are streamed in order through one task. Other rows are not shuffled.
    """
    multipart_df = formatted_df.where("n_parts > 1").repartition("conv_id")
    sorted_df = multipart_df.sortWithinPartitions("conv_id", "part")
    return _parse_and_digest(
        formatted_df.where("n_parts = 1").union(sorted_df), template
    )
