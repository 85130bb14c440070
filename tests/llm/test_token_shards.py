from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from crashlens.llm.queries import token_shard_contents
from crashlens.llm.token_shards import TokenShards, write_token_shards
from crashlens.llm.wavelet import WaveletMatrix
from tests.llm.support import documents, make_hypothesis_settings, generate_text
from tests.support import collect_sorted_rows

TEXTS = [
    None,
    "<|endoftext|>!",
    *(generate_text(seed, seed * 3) for seed in range(120)),
]


def assert_index_matches_array(ids: np.ndarray, query_ids: list[int]) -> None:
    matrix = WaveletMatrix.of(ids)
    assert np.array_equal(matrix.decode(), ids)
    assert np.array_equal(matrix.access(np.arange(len(ids))[::-1]), ids[::-1])
    for token_id in query_ids:
        assert matrix.count(token_id) == np.count_nonzero(ids == token_id)
        assert np.array_equal(
            matrix.occurrences(token_id), np.flatnonzero(ids == token_id)
        )


@make_hypothesis_settings(200)
@given(st.lists(st.integers(0, 9) | st.integers(0, 70_000), min_size=1, max_size=200))
def test_access_rank_and_select_on_short_sequences(ids):
    assert_index_matches_array(np.array(ids, np.int32), [*ids[:5], 3, 70_001])


@pytest.mark.parametrize("distinct", [1, 2, 255, 256, 257, 70_000])
def test_wavelet_matrix_across_word_chunk_and_code_width_boundaries(distinct):
    ids = np.random.default_rng(distinct).permutation(np.arange(2**17 + 64) % distinct)
    assert_index_matches_array(ids.astype(np.int32), [0, distinct - 1, distinct])


@pytest.fixture(scope="module")
def shards(spark, tokenizer, tmp_path_factory) -> TokenShards:
    """Write multiple partitions with several shards each, then reopen them from disk."""
    session = spark.newSession()
    output_dir = str(tmp_path_factory.mktemp("tokens[1]"))
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = documents(session, TEXTS).repartition(5, "text")
    write_token_shards(docs, tokenizer, output_dir, shard_bytes=5_000)
    return TokenShards(spark, output_dir)


@pytest.fixture(scope="module")
def expected(library_ids) -> list[list[int]]:
    return [[*library_ids(text), 0] for text in TEXTS]


def test_documents_round_trip_in_id_order(shards, expected):
    start_offsets = accumulate(map(len, expected), initial=0)
    packed_ids = (np.array(ids, "<u4").tobytes() for ids in expected)
    assert collect_sorted_rows(shards.documents()) == list(
        zip(range(len(TEXTS)), start_offsets, packed_ids)
    )


def test_each_shard_is_one_compressed_file(shards):
    files = [
        pq.ParquetFile(path)
        for path in pq.ParquetDataset(f"{shards.folder}/shards").files
    ]
    assert len(files) > 20 and len({file.read()["part"][0] for file in files}) > 1
    assert {file.metadata.num_rows for file in files} == {1}
    assert {file.metadata.row_group(0).column(6).compression for file in files} == {
        "ZSTD"
    }


def test_tokens_are_read_counted_and_located_across_shards(shards, expected):
    stream = [
        (n, offset, id_)
        for n, ids in enumerate(expected)
        for offset, id_ in enumerate(ids)
    ]
    ids = [token_id for _, _, token_id in stream]
    for start, end in [
        (0, 3),
        (9_000, 30_000),
        (len(ids) - 2, len(ids) + 5),
        (10**9, 10**10),
    ]:
        assert (
            collect_sorted_rows(shards.tokens_between(start, end))
            == list(enumerate(ids))[start:end]
        )
    query_ids = [0, 262, 49_999, 50_256]
    assert collect_sorted_rows(shards.count(query_ids)) == [
        (id_, ids.count(id_)) for id_ in query_ids
    ]
    for token_id in (262, 49_999):
        expected_occurrences = [
            (n, *stream[n][:2]) for n, id_ in enumerate(ids) if id_ == token_id
        ]
        assert collect_sorted_rows(shards.occurrences(token_id)) == expected_occurrences


def test_preserves_input_order_when_order_by_is_empty(spark, tokenizer, tmp_path):
    rows = [(7, "a"), (None, "b"), (2, "c"), (7, "a")]
    docs = spark.createDataFrame(rows, "doc_id INT, text STRING")
    for order_by, doc_ids in [((), [7, None, 2, 7]), (["doc_id"], [2, 7, 7, None])]:
        written_shards = write_token_shards(
            docs, tokenizer, f"{tmp_path}/{len(order_by)}", order_by
        )
        assert collect_sorted_rows(
            written_shards.documents(), "start", "doc_id"
        ) == list(zip([0, 2, 4, 6], doc_ids))


def test_existing_shards_are_not_overwritten(spark, tokenizer, shards):
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_shards(documents(spark, ["other"]), tokenizer, shards.folder)


def test_token_shard_contents_query_matches_reference_encoding(
    spark, sample_dir, sample_texts, library_ids
):
    encoded = [
        np.array([*library_ids(text), 0], "<u4") for text in sample_texts.values()
    ]
    start_offsets = accumulate(map(len, encoded), initial=0)
    expected = zip(
        sample_texts, start_offsets, map(len, encoded), map(zlib.crc32, encoded)
    )
    assert collect_sorted_rows(token_shard_contents(spark, sample_dir)) == list(
        expected
    )
