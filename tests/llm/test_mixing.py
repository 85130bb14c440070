from __future__ import annotations

import math
from collections import Counter
from itertools import accumulate, count, pairwise, product

import pytest
from pyspark.sql.functions import expr, lit

from crashlens.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates
from crashlens.llm.queries import source_mix
from tests.llm.support import collect_by_id, get_physical_plan

WEIGHTS = {"web": 2, "books": 1, None: 1, "absent": 5}


def corpus(spark, partitions: int = 4):
    """Build 30,000 documents of 10 bytes each (with terminator): 80% web, a few with null source."""
    source_expr = "CASE WHEN id < 24000 THEN 'web' WHEN id < 27000 THEN 'books'"
    source_expr += " WHEN id < 29000 THEN 'spam' END AS source"
    return spark.range(0, 30_000, 1, partitions).selectExpr(
        "id doc_id", "'123456789' text", source_expr
    )


def compute_poisson_quantile(probability: float, mean: float) -> int:
    pmf = (math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count())
    return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)


def test_poisson_quantile_is_exact_for_small_and_large_means(spark):
    cases = list(
        product([1e-9, 0.03, 0.37, 0.5, 0.91, 1 - 1e-7], [1e-4, 0.3, 1.0, 7.5, 2_500.0])
    )
    df = spark.createDataFrame(
        [*cases, (0.5, 0.0), (0.5, None)], "uniform DOUBLE, mean DOUBLE"
    )
    quantiles = [row[0] for row in df.select(poisson_quantile(*df)).collect()]
    assert quantiles == [*(compute_poisson_quantile(*case) for case in cases), 0, 0]


def test_sampling_rates_scale_sources_to_target_shares(spark):
    rows = collect_by_id(compute_sampling_rates(corpus(spark), WEIGHTS, epochs=2))
    assert {source: row[1:] for source, row in rows.items()} == {
        "web": (240_000, 0.5, 1.25),
        "books": (30_000, 0.25, 5.0),
        "spam": (20_000, 0.0, 0.0),
        None: (10_000, 0.25, 15.0),
    }


def test_temperature_flattens_source_distribution(spark):
    rows = collect_by_id(
        compute_sampling_rates(corpus(spark), temperature=3, size=lit(1))
    )
    assert rows["web"].share / rows["books"].share == pytest.approx(2)
    assert sum(row.rate * row.size for row in rows.values()) == pytest.approx(30_000)


@pytest.mark.parametrize(
    "target", [{"weights": {"web": -1}}, {"temperature": 0}, {"epochs": -1}]
)
def test_rejects_invalid_sampling_targets(spark, target):
    with pytest.raises(ValueError):
        compute_sampling_rates(corpus(spark), **target)


@pytest.fixture(scope="module")
def mixed(spark):
    docs = corpus(spark)
    return mix_sources(docs, compute_sampling_rates(docs, WEIGHTS)).collect()


def test_mix_matches_target_shares_with_poisson_copy_counts(mixed):
    source_counts = Counter(row.source for row in mixed)
    assert source_counts == pytest.approx(
        {"web": 15_000, "books": 7_500, None: 7_500}, rel=0.04
    )
    copy_counts = Counter(row.doc_id for row in mixed if row.source == "books")
    for k in range(6):
        expected = 3_000 * math.exp(-2.5) * 2.5**k / math.factorial(k)
        observed = sum(copy_counts[doc_id] == k for doc_id in range(24_000, 27_000))
        assert abs(observed - expected) < 4 * math.sqrt(expected)
    assert len({(row.doc_id, row.copy) for row in mixed}) == len(mixed)


def test_mix_is_globally_shuffled(mixed):
    assert all(a.shuffle_key <= b.shuffle_key for a, b in pairwise(mixed))
    assert sum(a.doc_id == b.doc_id for a, b in pairwise(mixed)) < 15
    assert sum(row.source == "web" for row in mixed[:2_000]) == pytest.approx(
        1_000, rel=0.1
    )


def test_mix_depends_on_seed_but_not_partitioning(strained, mixed):
    docs = corpus(strained, partitions=11)
    rates = compute_sampling_rates(docs, WEIGHTS)
    assert mix_sources(docs, rates).collect() == mixed
    assert mix_sources(docs, rates, seed=1).take(100) != mixed[:100]


def test_duplicate_rows_are_sampled_independently(spark, strained):
    def collect_mix(session, partitions):
        docs = corpus(session, partitions).withColumn(
            "doc_id", expr("greatest(doc_id, 9999)")
        )
        return mix_sources(docs, compute_sampling_rates(docs, epochs=1.5)).collect()

    rows = collect_mix(spark, 4)
    assert sum(row.doc_id == 9_999 for row in rows) == pytest.approx(15_000, rel=0.03)
    assert sum(row.doc_id == 9_999 for row in rows[:3_000]) == pytest.approx(
        1_000, rel=0.1
    )
    assert collect_mix(strained, 11) == rows


def test_source_mix_query_avoids_python_udfs_and_hash_partitioning(
    spark, sample_dir, sample_texts
):
    mixed_df = source_mix(spark, sample_dir)
    plan = get_physical_plan(mixed_df)
    assert (
        "Python" not in plan and "Arrow" not in plan and "hashpartitioning" not in plan
    )
    rows = mixed_df.collect()
    assert len(rows) == pytest.approx(len(sample_texts), rel=0.15)
    assert all((row.text or "") == sample_texts[row.doc_id] for row in rows)
