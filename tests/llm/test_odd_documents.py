"""Test every document transform and stage on nulls, extremes, duplicates and column collisions."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from corpus_pipeline import PIPELINE_STAGES
from crashlens.llm.corpus import CLEAN_PROSE, TOKENIZER_FILE, Corpus
from crashlens.llm.decontamination import find_leaks
from crashlens.llm.mixing import mix_sources, compute_sampling_rates
from crashlens.llm.quality import grade_documents
from crashlens.llm.sanitisation import sanitise
from crashlens.llm.secret_scan import redact_secrets
from crashlens.llm.simhash import near_duplicate_groups
from crashlens.llm.token_counts import count_tokens
from crashlens.llm.token_shards import write_token_shards
from crashlens.llm.tokenizer import Tokenizer
from crashlens.runtime import materialize, new_temp_path
from tests.llm.support import DOCUMENT_SCHEMA, generate_text
from tests.support import collect_sorted_rows

# The email address and password are synthetic.
DUPLICATE_ROW = (
    3,
    f"{generate_text('repeated', 40)} ann@example.org password=letmein",
    "en",
    "web",
    0,
)
ROWS = [
    (None, None, None, None, None),
    (1, None, "en", "web", None),
    (2, "", "en", None, 0),
    *[DUPLICATE_ROW] * 30,
    (3, generate_text("same id", 40), "en", "web", -1),
    (None, f"{generate_text('no id', 40)} 10.0.0.1", "en", "", 0),
    (4, f"{generate_text('long', 320_000)} ann@example.org", "en", "books", 0),
    (5, "x" * 200_000, "en", "web", 0),
    (6, " \n\0\U0010ffff İ ", "en", "web", 0),
]
INTERNAL_COLUMN_NAMES = """row node content key draw rate size share lane tie part score grade first
    document mentions count _lane spans copy shuffle_key Selected n_tokens fingerprint""".split()


def counted(docs: DataFrame, corpus: Corpus) -> DataFrame:
    return count_tokens(
        docs, Tokenizer.load(TOKENIZER_FILE), new_temp_path(corpus.spark, "test")
    )


def sharded(docs: DataFrame, corpus: Corpus) -> DataFrame:
    output_dir = new_temp_path(corpus.spark, "test")
    return write_token_shards(
        docs, Tokenizer.load(TOKENIZER_FILE), output_dir
    ).checksums()


ROW_PRESERVING_TRANSFORMS = {
    "sanitise": lambda docs, corpus: sanitise(docs),
    "redact": lambda docs, corpus: redact_secrets(docs),
    "grade": lambda docs, corpus: grade_documents(
        docs, corpus.quality_model(), CLEAN_PROSE
    ),
    "group": lambda docs, corpus: near_duplicate_groups(docs),
    "count": counted,
    "shard": sharded,
}


@pytest.fixture(scope="module")
def corpus(strained, sample_dir) -> Corpus:
    return Corpus(strained, sample_dir)


@pytest.fixture(scope="module")
def odd(strained) -> DataFrame:
    invalid_utf8_df = strained.sql("SELECT 7L, STRING(X'61FF20C3'), 'en', 'web', 4L")
    docs = strained.createDataFrame(ROWS, DOCUMENT_SCHEMA).union(invalid_utf8_df)
    tags = create_map(lit("kind"), lit("odd")).alias("meta.tags")
    return docs.select(
        "*", *(lit("mine").alias(name) for name in INTERNAL_COLUMN_NAMES), tags
    )


@pytest.fixture(scope="module")
def empty(odd) -> DataFrame:
    """Return an empty DataFrame, materialized so that Spark cannot optimise it away."""
    return materialize(odd.limit(0))


def assert_extra_columns_preserved(
    result: DataFrame, overwritten_columns: set[str] = frozenset()
) -> None:
    columns = [
        name for name in INTERNAL_COLUMN_NAMES if name not in overwritten_columns
    ]
    assert collect_sorted_rows(
        result.select(*columns, "`meta.tags`.kind").distinct()
    ) == [(*["mine"] * len(columns), "odd")]
    assert len({name.lower() for name in result.columns}) == len(result.columns)


@pytest.mark.parametrize("name", ROW_PRESERVING_TRANSFORMS)
def test_transform_returns_one_row_per_input_row(odd, empty, corpus, name):
    result = ROW_PRESERVING_TRANSFORMS[name](odd, corpus)
    assert sorted(map(str, result.toArrow()["doc_id"])) == sorted(
        map(str, odd.toArrow()["doc_id"])
    )
    if "text" in result.columns:
        assert_extra_columns_preserved(
            result, {"Selected"} if name == "grade" else {"spans"}
        )
    assert ROW_PRESERVING_TRANSFORMS[name](empty, corpus).collect() == []


def test_mixing_samples_edge_case_rows(odd):
    mixed_df = mix_sources(odd, compute_sampling_rates(odd, epochs=12))
    assert set(collect_sorted_rows(mixed_df, "doc_id", "source")) == set(
        collect_sorted_rows(odd, "doc_id", "source")
    )
    assert_extra_columns_preserved(mixed_df, {"copy", "shuffle_key"})


def test_finds_no_benchmark_leaks_in_edge_case_documents(odd, corpus):
    assert find_leaks(odd, corpus.benchmark_items()).collect() == []


@pytest.mark.parametrize(("name", "stage"), PIPELINE_STAGES)
def test_stage_handles_edge_cases_and_empty_input(odd, empty, corpus, name, stage):
    result = stage(corpus.spark, odd, corpus.folder)
    doc_ids = result.toArrow()["doc_id"].to_pylist()
    if name == "near_duplicates":
        assert sorted(map(str, doc_ids)) == ["1", "3", "3", "4", "5", "6", "7", "None"]
    if name in ("decontamination", "token_shards"):
        assert len(doc_ids) == odd.count()
    if name != "token_shards":
        assert result.dtypes == odd.dtypes
        assert_extra_columns_preserved(result)
    assert stage(corpus.spark, empty, corpus.folder).collect() == []
