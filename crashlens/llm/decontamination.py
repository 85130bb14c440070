"""Benchmark decontamination using BM25 retrieval and question/answer overlap verification.

Spark computes BM25 weights for the terms of the benchmark items. Terms are word bigrams, because
unigrams would match every passage on an item's topic. Each passage of each document is then run as
a query against that index, and all items above their threshold are retrieved and verified. Tasks
build the index in size-bounded blocks and write them to the shared scratch directory. Each task
that scans the documents loads one block from there, so the corpus is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    least,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
)

from crashlens.llm.arrays import (
    SLICE_BYTES,
    count_pairs,
    map_texts,
    lengths_to_offsets,
    rebatch_by_size,
)
from crashlens.llm.columns import sha256_digest, pack_row, unpack_row, to_valid_utf8
from crashlens.llm.wand import BlockMaxIndex
from crashlens.llm.words import ngram_hashes, split_words
from crashlens.operators.frames import union_all
from crashlens.operators.joins import lookup_join, measure_skew, salted_join
from crashlens.runtime import materialize, new_temp_path, temporary_tables
from crashlens.sources.files import escape_glob

_K1, _B = 1.2, 0.75
_TERM_WORDS, _VERIFIED_WORDS = 2, 3

# Impacts are quantized to integers, with each item's threshold scaled to this, so sums are exact.
_SCORE_THRESHOLD = 2**24

_LEAK_SCHEMA = pa.schema(
    {
        "item_id": pa.int64(),
        "shared_words": pa.int64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
        "bm25": pa.float64(),
    }
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Thresholds for detecting a benchmark item in a document, ignoring case and punctuation.

    Passages are sliding windows of ``passage_words`` words with 50% overlap. A passage retrieves
    an item if its score reaches the weight of ``evidence_terms`` of the item's average terms, or
    half of the item's total weight, whichever is lower.

    An item word is shared if it is part of a trigram that also occurs in or around the passage.
    The item has leaked if at least ``min_words`` words are shared (all, for a shorter item), and
    they cover ``item_share`` of the item, ``question_share`` of its question, or ``run_words``
    consecutive words.

    ``block_words`` bounds the size of the index block each task loads and does not affect results.
    """

    passage_words: int = 64
    evidence_terms: float = 6.0
    min_words: int = 8
    item_share: float = 0.5
    question_share: float = 0.8
    run_words: int = 13
    block_words: int = 1_000_000

    def __post_init__(self) -> None:
        if not 0 < self.evidence_terms <= self.passage_words // 2:
            raise ValueError("the evidence must fit into the overlap of two passages")


class _Overlap(NamedTuple):
    shared_words: int
    question_overlap: float | None
    answer_overlap: float | None


def _shared_word_mask(words: np.ndarray, context: np.ndarray) -> np.ndarray:
    """Flag the words covered by an n-gram that also occurs in ``context``. Requires 1+ words."""
    length = min(_VERIFIED_WORDS, len(words))
    ngram_matches = np.isin(ngram_hashes(words, length), ngram_hashes(context, length))
    return np.convolve(ngram_matches, np.ones(length, bool))


def _verify_leak(
    config: LeakSearchConfig,
    item_words: np.ndarray,
    question_length: int,
    context: np.ndarray,
) -> _Overlap | None:
    shared_mask = _shared_word_mask(item_words, context)
    question_mask, answer_mask = (
        shared_mask[:question_length],
        shared_mask[question_length:],
    )
    if 0 < len(answer_mask) < _VERIFIED_WORDS:
        answer_mask |= _shared_word_mask(item_words[question_length:], context)
    gaps = np.flatnonzero(np.concatenate([[True], ~shared_mask, [True]]))
    is_leak = shared_mask.sum() >= min(config.min_words, len(item_words)) and (
        shared_mask.mean() >= config.item_share
        or question_mask.sum()
        >= max(config.question_share * len(question_mask), config.min_words)
        or np.diff(gaps).max() > config.run_words
    )
    overlap_ratios = (
        mask.mean() if len(mask) else None for mask in (question_mask, answer_mask)
    )
    return _Overlap(shared_mask.sum(), *overlap_ratios) if is_leak else None


class _ItemBlock:
    """A shard of benchmark items, addressed by sorted row position, and their inverted index."""

    def __init__(self, config: LeakSearchConfig, items: pa.Table, postings: pa.Table):
        items = items.sort_by("item")
        words = items["words"].combine_chunks()
        self.search = config
        self.ids = items["item_id"].to_pylist()
        self.words = words.flatten().to_numpy()
        self.offsets = lengths_to_offsets(words.value_lengths())
        self.question_words = items["question_words"].to_numpy()
        item_indices = np.searchsorted(items["item"], postings["item"])
        self.thresholds = np.zeros(len(items))
        self.thresholds[item_indices] = postings["threshold"]
        impacts = np.ceil(
            postings["bm25"].to_numpy()
            / self.thresholds[item_indices]
            * _SCORE_THRESHOLD
        )
        self.index = BlockMaxIndex(
            postings["term"].to_numpy(), item_indices, impacts.astype(np.int64)
        )

    def _retrieve(self, words: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield (text index, passage word offset in the text, item index, BM25 score) per hit."""
        stride = self.search.passage_words // 2
        posting_list_ids = self.index.lists_of(ngram_hashes(words, _TERM_WORDS))
        (positions,) = np.nonzero(posting_list_ids >= 0)
        text_indices = np.searchsorted(offsets, positions, side="right") - 1
        in_bounds = positions + _TERM_WORDS <= offsets[text_indices + 1]
        positions = positions[in_bounds]
        text_indices = text_indices[in_bounds]
        # Passages are keyed by start offset. They overlap, so a term is also in the previous one.
        starts = positions - (positions - offsets[text_indices]) % stride
        passages = np.concatenate(
            [starts, np.maximum(starts - stride, offsets[text_indices])]
        )
        queries, terms, _ = count_pairs(
            passages, np.tile(posting_list_ids[positions], 2)
        )
        for passage, item_idx, score in self.index.search(
            queries, terms, _SCORE_THRESHOLD
        ):
            text_idx = np.searchsorted(offsets, passage, side="right") - 1
            yield text_idx, passage - offsets[
                text_idx
            ], item_idx, score / _SCORE_THRESHOLD * self.thresholds[item_idx]

    def leaks(self, texts: pa.Array) -> dict[tuple[int, int], dict]:
        """Return the best verified hit per (text, item), ranked by shared words, then by score."""
        tokenized = split_words(texts)
        words, best_hits = tokenized.hashes(), {}
        for text_idx, start, item_idx, bm25 in self._retrieve(words, tokenized.offsets):
            item_words = self.words[self.offsets[item_idx] : self.offsets[item_idx + 1]]
            window = slice(
                max(start - len(item_words), 0),
                start + self.search.passage_words + len(item_words),
            )
            context = words[
                tokenized.offsets[text_idx] : tokenized.offsets[text_idx + 1]
            ][window]
            if overlap := _verify_leak(
                self.search, item_words, self.question_words[item_idx], context
            ):
                hit = overlap.shared_words, bm25, -start, overlap
                best_hits[text_idx, item_idx] = max(
                    hit, best_hits.get((text_idx, item_idx), hit)
                )
        return {
            (text_idx, item_idx): {
                "item_id": self.ids[item_idx],
                "bm25": bm25,
                **overlap._asdict(),
            }
            for (text_idx, item_idx), (_, bm25, _, overlap) in best_hits.items()
        }


def _build_block(
    config: LeakSearchConfig, items: pa.Table, postings: pa.Table
) -> pa.Table:
    """Build an index block and serialize it into numbered chunks to keep stored rows small."""
    data = cloudpickle.dumps(_ItemBlock(config, items, postings))
    chunks = [
        data[start : start + SLICE_BYTES] for start in range(0, len(data), SLICE_BYTES)
    ]
    block_ids = pa.repeat(items["block"][0], len(chunks))
    return pa.table({"block": block_ids, "piece": range(len(chunks)), "data": chunks})


def _load_block(folder: str) -> _ItemBlock:
    """Load an index block on an executor. Arrow expects ``s3`` in place of Hadoop's ``s3a``."""
    fs, path = FileSystem.from_uri(
        quote(folder.replace("s3a://", "s3://", 1), safe="/:@")
    )
    chunks = pq.read_table(path, filesystem=fs, partitioning=None).sort_by("piece")
    return cloudpickle.loads(b"".join(chunks["data"].to_pylist()))


def _search_block(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block = _load_block(folder)
    for batch in rebatch_by_size(batches, SLICE_BYTES):
        if leaks := block.leaks(batch["text"]):
            keys = batch["key"].take([text_idx for text_idx, _ in leaks])
            yield pa.RecordBatch.from_pylist(
                [*leaks.values()], _LEAK_SCHEMA
            ).add_column(0, "key", keys)


def _hash_text_ngrams(length: int, texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    hashes_by_text = np.split(words.hashes(), words.offsets[1:-1])
    return pa.array(
        [ngram_hashes(hashes, length) for hashes in hashes_by_text],
        pa.list_(pa.int64()),
    )


def _hash_items(items_df: DataFrame) -> DataFrame:
    question = to_valid_utf8("question")
    text = concat_ws(" ", question, to_valid_utf8("answer"))
    distinct_df = items_df.select(
        col("item_id").cast("bigint"), question, text
    ).distinct()
    hash_words = partial(_hash_text_ngrams, 1)
    hash_terms = partial(_hash_text_ngrams, _TERM_WORDS)
    return distinct_df.toDF("item_id", "question", "text").select(
        "item_id",
        monotonically_increasing_id().alias("item"),
        size(map_texts(hash_words, col("question"), "array<bigint>")).alias(
            "question_words"
        ),
        map_texts(hash_words, col("text"), "array<bigint>").alias("words"),
        map_texts(hash_terms, col("text"), "array<bigint>").alias("terms"),
    )


def _build_postings(items_df: DataFrame, config: LeakSearchConfig) -> DataFrame:
    """Compute the ``bm25`` weight per ``item`` and ``term``, and each item's ``threshold``."""
    n_items, mean_length = items_df.agg(count("*"), avg(size("terms"))).first()
    terms_df = items_df.selectExpr(
        "item", "size(terms) AS length", "explode(terms) AS term"
    )
    term_freq_df = terms_df.groupBy("item", "length", "term").agg(
        count("*").alias("frequency")
    )
    doc_freq_df = term_freq_df.groupBy("term").agg(count("*").alias("items"))
    idf = log1p((n_items - col("items") + 0.5) / (col("items") + 0.5))
    saturation = col("frequency") + _K1 * (
        1 - _B + _B * col("length") / (mean_length or 1)
    )
    weighted_df = salted_join(
        term_freq_df, doc_freq_df, measure_skew(terms_df, ["term"])
    ).withColumn("bm25", idf * col("frequency") * (_K1 + 1) / saturation)
    threshold_ratio = least(lit(0.5), config.evidence_terms / col("length"))
    threshold = threshold_ratio * F.sum("bm25").over(Window.partitionBy("item"))
    return weighted_df.select("item", "term", "bm25", threshold.alias("threshold"))


def _store_blocks(items_df: DataFrame, config: LeakSearchConfig) -> list[str]:
    """Write the index blocks and return their directories.

    A block may exceed ``block_words`` by less than the length of its longest item.
    """

    def build_group_block(block_items: pa.Table, block_postings: pa.Table) -> pa.Table:
        return _build_block(config, block_items, block_postings)

    index_path = new_temp_path(items_df.sparkSession, "item-index")
    schema = "block BIGINT, piece BIGINT, data BINARY"
    with temporary_tables(items_df.sparkSession) as materialize_temp:
        hashed_df = materialize_temp(_hash_items(items_df)).filter("size(terms) > 0")
        postings_df = materialize_temp(_build_postings(hashed_df, config))
        is_oversized = F.sum(size("words")) - F.max(size("words")) >= config.block_words
        for n_blocks in (2**exponent for exponent in range(32)):
            block_id = pmod(xxhash64("item"), lit(n_blocks))
            if (
                hashed_df.groupBy(block_id)
                .agg(is_oversized.alias("full"))
                .filter("full")
                .isEmpty()
            ):
                break
        grouped_items, grouped_postings = (
            df.withColumn("block", block_id).groupBy("block")
            for df in (hashed_df.drop("terms"), postings_df)
        )
        blocks_df = grouped_items.cogroup(grouped_postings).applyInArrow(
            build_group_block, schema
        )
        blocks_df.write.parquet(index_path, partitionBy="block")
    stored_df = items_df.sparkSession.read.schema(schema).parquet(
        escape_glob(index_path)
    )
    return sorted({unquote(file).rpartition("/")[0] for file in stored_df.inputFiles()})


def _search_leaks(
    texts: DataFrame, items_df: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    schema = f"""key {texts.schema["key"].dataType.simpleString()}, item_id BIGINT,
        shared_words BIGINT, question_overlap DOUBLE, answer_overlap DOUBLE, bm25 DOUBLE"""
    block_paths = _store_blocks(items_df, config)
    if not block_paths:
        return texts.sparkSession.createDataFrame([], schema)
    return union_all(
        texts.mapInArrow(partial(_search_block, path), schema) for path in block_paths
    )


def find_leaks(
    docs_df: DataFrame,
    items_df: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Find documents that contain benchmark items (``item_id``, ``question``, ``answer``).

    Returns one row per document and leaked item: ``doc_id``, ``item_id``, ``shared_words``, the
    ``question_overlap`` and ``answer_overlap`` ratios, and the passage's ``bm25`` score.

    Null texts, questions and answers are treated as empty strings, and the overlap of an empty
    question or answer is null. Items with fewer than two words have no terms and never match.
    Items are deduplicated, while duplicate documents are each reported. Null IDs are preserved,
    and extra columns are ignored. The result is empty if either input is empty.

    The index stays in the shared scratch directory until the application ends. Tasks read it with
    ``pyarrow.fs``, so it must be on a filesystem Arrow can access: a mount, HDFS or S3.
    """
    texts_df = docs_df.select(col("doc_id").alias("key"), to_valid_utf8().alias("text"))
    return _search_leaks(texts_df, items_df, config).withColumnRenamed("key", "doc_id")


def decontaminate(
    docs_df: DataFrame,
    items_df: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Drop documents flagged by ``find_leaks``. Other rows, including duplicates, are unchanged.

    Rows are matched on text alone, so null or duplicate IDs never cause clean rows to be dropped.
    """
    text_hash = sha256_digest(to_valid_utf8())
    texts_df = docs_df.select(text_hash.alias("key"), to_valid_utf8().alias("text"))
    contaminated_keys_df = materialize(
        _search_leaks(texts_df, items_df, config).select("key").distinct()
    )
    return unpack_row(
        lookup_join(
            pack_row(docs_df, key=text_hash), contaminated_keys_df, ["key"], "left_anti"
        )
    )
