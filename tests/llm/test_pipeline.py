"""Test the pipeline on a synthetic corpus with junk, toxic text, duplicates and benchmark leaks."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from crashlens.llm.corpus import Corpus
from crashlens.llm.token_shards import TokenShards
from crashlens.runtime import materialize
from tests.llm.support import DOCUMENT_SCHEMA, generate_text
from tests.support import collect_sorted_rows

BENCHMARK_ITEM = (
    f"{generate_text('question', 25)}? {generate_text('answer', 8).replace('.', '')}."
)
CLEAN, JUNK, RUDE, COPIES, LEAKS = (
    set(range(*bounds))
    for bounds in [(0, 400), (400, 480), (480, 560), (560, 600), (600, 620)]
)


def make_document_text(doc_id: int) -> str:
    if doc_id in COPIES:
        return (
            make_document_text(doc_id % 4).replace(" ", "  ", doc_id % 3).capitalize()
        )
    text = generate_text(doc_id, 100)
    if doc_id in JUNK:
        return text.replace(" ", "$$$ ")
    return (
        text
        + " you nitwit nitwit" * (doc_id in RUDE)
        + f" {BENCHMARK_ITEM}" * (doc_id in LEAKS)
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    docs = [
        (n, make_document_text(n), "en", "web" if n % 10 else "books", 0)
        for n in range(620)
    ]
    labels = [(n, int(n not in JUNK), int(n in RUDE)) for n in range(0, 620, 2)]
    tables = {
        "documents": (docs, DOCUMENT_SCHEMA),
        "labels": (labels, "doc_id BIGINT, quality INT, toxic INT"),
        "benchmark": (
            [(1, BENCHMARK_ITEM), (2, None), (3, "No stop")],
            "item_id BIGINT, text STRING",
        ),
    }
    folder = str(tmp_path_factory.mktemp("corpus"))
    for name, table in tables.items():
        spark.createDataFrame(*table).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def after(spark, folder) -> dict[str, Counter]:
    """Return the row count per doc_id after each stage, keyed by stage name."""
    docs, counts_by_stage = Corpus(spark, folder).documents(), {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, folder))
        counts_by_stage[name] = Counter(row.doc_id for row in docs.collect())
    return counts_by_stage


def test_benchmark_items_are_split_into_question_and_answer(spark, folder):
    question, answer = BENCHMARK_ITEM.split("? ")
    expected = [(1, f"{question}?", answer), (2, None, None), (3, "No stop", "")]
    assert collect_sorted_rows(Corpus(spark, folder).benchmark_items()) == expected


def test_each_filter_removes_exactly_its_target_documents(after):
    assert after["quality"] == Counter(CLEAN | COPIES | LEAKS)
    assert after["near_duplicates"] == Counter(CLEAN | LEAKS)
    assert after["decontamination"] == Counter(CLEAN)


def test_mixing_upsamples_minority_source(after):
    assert set(after["mixing"]) <= CLEAN
    book_count = sum(
        copies for doc_id, copies in after["mixing"].items() if doc_id % 10 == 0
    )
    assert book_count / after["mixing"].total() == pytest.approx(0.25, abs=0.06)


def test_run_writes_mix_to_configured_shard_dir(
    spark, folder, after, library_ids, tmp_path
):
    session = spark.newSession()
    session.conf.set(corpus_pipeline.SHARD_DIR_SETTING, str(tmp_path))
    written_doc_ids = [
        n
        for _, n in collect_sorted_rows(
            corpus_pipeline.run(session, folder), "start", "doc_id"
        )
    ]
    assert Counter(written_doc_ids) == after["token_shards"] == after["mixing"]
    assert written_doc_ids != sorted(written_doc_ids)
    for doc_id, _, packed_ids in (
        TokenShards(spark, str(tmp_path)).documents().collect()
    ):
        assert np.frombuffer(packed_ids, "<u4").tolist() == [
            *library_ids(make_document_text(doc_id)),
            0,
        ]


def test_empty_corpus_produces_no_tokens(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        Corpus(spark, folder).table(name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
