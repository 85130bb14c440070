"""Synthetic documents and helpers for the corpus tests."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable, Sequence

from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

_SYLLABLES = "ka lo mi nu pe ré sa ti vo wü ban dor fel gun his jor".split()
_COMMON_WORDS = "the of and to in a is that".split()


def make_hypothesis_settings(max_examples: int) -> settings:
    """Build deterministic Hypothesis settings, without timing checks that are flaky under load."""
    timing_options = {"deadline": None, "suppress_health_check": [HealthCheck.too_slow]}
    return settings(max_examples=max_examples, derandomize=True, **timing_options)


def generate_text(seed: Hashable, n_words: int) -> str:
    """Generate sentences of synthetic words and stop words, deterministically for a given seed."""
    rng = random.Random(str(seed))

    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(_COMMON_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) + "." * (
            rng.random() < 0.1
        )

    return " ".join(generate_word() for _ in range(n_words))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids from 0 and a single source."""
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA)


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def find_connected_components(
    n_nodes: int, edges: Iterable[Sequence[int]]
) -> list[int]:
    """Return the smallest node id in each node's connected component, using union-find."""
    parent = list(range(n_nodes))

    def find(node: int) -> int:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for left, right in edges:
        low, high = sorted([find(int(left)), find(int(right))])
        parent[high] = low
    return [find(node) for node in range(n_nodes)]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
