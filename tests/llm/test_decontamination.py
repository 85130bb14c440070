"""Tests for benchmark decontamination. All items are synthetic, not from any real benchmark."""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql.functions import lit

from crashlens.llm.decontamination import LeakSearchConfig, decontaminate, find_leaks
from crashlens.llm.queries import benchmark_leaks
from crashlens.llm.wand import BlockMaxIndex
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    get_physical_plan,
    generate_text,
)
from tests.support import assert_same_rows, collect_sorted_rows

SCHEMA = "item_id BIGINT, question STRING, answer STRING"
ITEMS = [
    (n, generate_text(("question", n), 30), generate_text(("answer", n), 10))
    for n in range(40)
]
MEASURES = ("doc_id", "item_id", "shared_words", "question_overlap", "answer_overlap")


def within(passage: str, words_before: int = 50) -> str:
    return f"{generate_text('before', words_before)} xx {passage} xx {generate_text('after', 80)}"


@pytest.mark.parametrize("threshold", [1, 150, 400, 10_000])
def test_wand_matches_brute_force_scoring(threshold):
    rng = np.random.default_rng(threshold)
    term_probs = 1 / np.arange(1, 81)[:, None] ** 0.7
    impacts = (rng.random((80, 300)) < term_probs) * (
        rng.pareto(2, (80, 300)) * 20 + 1
    ).astype(int)
    query_matrix = rng.random((200, 80)) < rng.random((200, 1)) / 3
    terms, items = np.nonzero(impacts)
    index = BlockMaxIndex(terms * -7, items, impacts[terms, items])
    queries, query_terms = np.nonzero(query_matrix)
    hits = sorted(index.search(queries, index.lists_of(query_terms * -7), threshold))
    scores = query_matrix @ impacts
    assert hits == [(*idx, scores[*idx]) for idx in np.argwhere(scores >= threshold)]


def test_distinguishes_full_edited_and_partial_leaks_from_clean_documents(
    spark, strained
):
    _, question, answer = ITEMS[7]
    words = question.split()
    edited_words = [word if i % 10 != 5 else "changed" for i, word in enumerate(words)]
    passages = [
        f"{question} {answer}",
        f"Q: {' -- '.join(words).upper()}?\nA: «{answer}»",
        question,
        " ".join([*edited_words, answer]),
        " ".join(words[4:17]),
        " ".join(words[4:16]),
        " ".join(sorted(words)),
        answer,
    ]
    texts = list(map(within, passages))
    leaks = find_leaks(documents(spark, texts), spark.createDataFrame(ITEMS, SCHEMA))
    assert collect_sorted_rows(leaks, *MEASURES) == [
        (0, 7, 40, 1.0, 1.0),
        (1, 7, 40, 1.0, 1.0),
        (2, 7, 30, 1.0, 0.0),
        (3, 7, 37, 0.9, 1.0),
        (4, 7, 13, 13 / 30, 0.0),
    ]
    assert "Exchange" not in get_physical_plan(leaks)
    items = strained.createDataFrame(ITEMS, SCHEMA)
    block_config = LeakSearchConfig(block_words=600)
    blockwise_leaks = find_leaks(documents(strained, texts), items, block_config)
    assert_same_rows(blockwise_leaks.collect(), leaks.collect())


def test_score_is_bm25_over_bigrams(spark):
    items = spark.createDataFrame([(1, "a b a b", None), (2, "a b", None)], SCHEMA)
    scores = dict(
        collect_sorted_rows(
            find_leaks(documents(spark, ["a b a b"]), items), "item_id", "bm25"
        )
    )
    common_idf = math.log(1 + 0.5 / 2.5)
    rare_idf = math.log(1 + 1.5 / 1.5)
    long_norm = 1.2 * (0.25 + 0.75 * 3 / 2)
    short_norm = 1.2 * (0.25 + 0.75 * 1 / 2)
    first_score = common_idf * 4.4 / (2 + long_norm) + rare_idf * 2.2 / (1 + long_norm)
    assert scores == pytest.approx(
        {1: first_score, 2: common_idf * 2.2 / (1 + short_norm)}, rel=1e-5
    )


def test_finds_items_at_any_offset_but_not_across_document_boundaries(spark):
    short_text = generate_text("short", 8)
    long_text = generate_text("long", 900)
    texts = [within(short_text, offset) for offset in range(70)] + [
        within(long_text, 200_000)
    ]
    halves = [" ".join(short_text.split()[:4]), " ".join(short_text.split()[4:])]
    items = spark.createDataFrame(
        [*ITEMS, (100, short_text, None), (101, long_text, "42")], SCHEMA
    )
    leaks = find_leaks(documents(spark, texts + halves).coalesce(1), items)
    expected = [(offset, 100, 8, 1.0, None) for offset in range(70)] + [
        (70, 101, 900, 1.0, 0.0)
    ]
    assert collect_sorted_rows(leaks, *MEASURES) == expected


def test_index_is_not_collected_or_serialized_into_tasks(spark, monkeypatch, tmp_path):
    def dumps_and_record_size(
        serializer: CloudPickleSerializer, value: object
    ) -> bytes:
        payload_sizes.append(len(payload := original_dumps(serializer, value)))
        return payload

    payload_sizes = []
    original_dumps = CloudPickleSerializer.dumps
    monkeypatch.setattr(
        "crashlens.runtime.shared_root", lambda _: f"{tmp_path}/shared 100%"
    )
    rows = [(n, generate_text(("many", n), 40), None) for n in range(500)]
    docs = documents(spark, [within(question) for _, question, _ in rows[::10]])
    items = spark.createDataFrame(rows, SCHEMA)
    monkeypatch.setattr(CloudPickleSerializer, "dumps", dumps_and_record_size)
    monkeypatch.setattr(
        type(items), "toArrow", lambda _: pytest.fail("a table was collected")
    )
    leaks = find_leaks(docs, items, LeakSearchConfig(block_words=8_000))
    assert collect_sorted_rows(leaks, "doc_id", "item_id") == [
        (n, 10 * n) for n in range(50)
    ]
    # Task closures still contain code, but must be smaller than a single block's word hashes.
    assert max(payload_sizes) < 8 * 8_000


def test_handles_edge_case_items_and_empty_benchmark(spark):
    question = generate_text("odd", 12)
    edge_cases = [
        (1, None, None),
        (2, "", "..."),
        (3, "the", None),
        *[(None, question, "Paris")] * 2,
    ]
    items = spark.createDataFrame(edge_cases, SCHEMA).withColumns(
        {"text": lit(0), "item": lit(0)}
    )
    docs = documents(spark, [f"{question} Answer: Paris", "the", None])
    assert collect_sorted_rows(find_leaks(docs, items), *MEASURES) == [
        (0, None, 13, 1.0, 1.0)
    ]
    assert find_leaks(docs, items.limit(0)).isEmpty()
    assert decontaminate(docs, items.limit(0)).count() == 3


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_drops_contaminated_rows_but_keeps_clean_rows_with_same_id(request, session):
    spark = request.getfixturevalue(session)
    leaked_text = within(ITEMS[0][1])
    clean_text = within("nothing")
    rows = [
        (n, text, "en", "web", 0)
        for n in (1, 1, None)
        for text in (leaked_text, clean_text)
    ] * 20
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    items = spark.createDataFrame(ITEMS, SCHEMA)
    assert_same_rows(
        decontaminate(docs, items).collect(),
        [row for row in rows if row[1] == clean_text],
    )


def test_benchmark_leaks_matches_substring_search(spark, sample_dir, sample_texts):
    def normalize(text: str) -> str:
        return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "

    items = pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    item_texts = {item["item_id"]: normalize(item["text"]) for item in items}
    doc_texts = {doc_id: normalize(text) for doc_id, text in sample_texts.items()}
    expected = sorted(
        (n, item_id)
        for n in doc_texts
        for item_id, text in item_texts.items()
        if text in doc_texts[n]
    )
    assert (
        expected
        and collect_sorted_rows(benchmark_leaks(spark, sample_dir), "doc_id", "item_id")
        == expected
    )
