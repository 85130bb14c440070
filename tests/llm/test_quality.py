"""Test quality grading on synthetic rated texts, some of which are deliberately degraded."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, substring, xxhash64

from crashlens.llm.corpus import CLEAN_PROSE, JUNK, TOXIC_PROSE, Corpus
from crashlens.llm.ordinal import (
    SparseRows,
    fit_cumulative_link,
    negative_log_likelihood,
)
from crashlens.llm.quality import (
    QualityModel,
    fit_quality_model,
    grade_documents,
    select_documents,
)
from crashlens.llm.queries import quality_grades
from tests.llm.support import collect_by_id, documents, get_physical_plan, generate_text
from tests.support import collect_sorted_rows

RATING_SCHEMA = "doc_id BIGINT, grade INT"
GRADES = (1, 2, 4, 5)
RESULT_COLUMNS = ("expected_grade", "tail_probability", "selected")


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    n_rows, n_cols = matrix.shape
    return SparseRows(
        np.tile(np.arange(n_cols), n_rows),
        matrix.ravel(),
        np.arange(n_rows + 1) * n_cols,
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    loss_args = to_sparse_rows(rng.normal(size=(50, 4))), np.arange(50) % 4, 4, 0.3
    params = rng.normal(size=7)
    loss, gradient = negative_log_likelihood(params, *loss_args)
    perturbed_losses = [
        negative_log_likelihood(params + step, *loss_args)[0]
        for step in np.eye(7) * 1e-7
    ]
    assert gradient == pytest.approx((perturbed_losses - loss) / 1e-7, rel=1e-4)


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20_000, 3))
    weights = [1.5, -0.7, 0]
    thresholds = [-1, 0.5, 0.9]
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted_params = np.concatenate(
        fit_cumulative_link(to_sparse_rows(features), levels, 3, ridge=0.01)
    )
    assert fitted_params == pytest.approx([*weights, *thresholds], abs=0.06)


def rated_text(number: int) -> str:
    text = generate_text(number, 40 + number % 50)
    junk_text = text.upper().replace(" ", "!! ")
    return [junk_text, f"{text} spam spam", text, f"{text} cited"][number % 4]


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, map(rated_text, range(600)))


@pytest.fixture(scope="module")
def ratings(spark):
    return spark.createDataFrame(
        [(n, GRADES[n % 4]) for n in range(400)], RATING_SCHEMA
    )


@pytest.fixture(scope="module")
def model(docs, ratings) -> QualityModel:
    return fit_quality_model(docs, ratings)


def test_predicts_grades_of_held_out_documents(docs, model):
    assert tuple(model.grades) == GRADES and np.all(np.diff(model.thresholds) > 0)
    graded_df = grade_documents(docs.filter("doc_id >= 400"), model, min_grade=3)
    rows = graded_df.collect()
    assert (
        np.mean([abs(row.expected_grade - GRADES[row.doc_id % 4]) for row in rows])
        < 0.2
    )
    assert np.mean([row.selected == (row.doc_id % 4 >= 2) for row in rows]) >= 0.98
    assert "Exchange" not in get_physical_plan(graded_df)


def test_tail_probabilities_decrease_with_grade_and_sum_to_expected_grade(docs, model):
    rows = [
        collect_by_id(grade_documents(docs, model, grade))[501] for grade in range(1, 7)
    ]
    tail_probs = [row.tail_probability for row in rows]
    assert tail_probs == sorted(tail_probs, reverse=True) and (
        tail_probs[0],
        tail_probs[-1],
    ) == (1, 0)
    assert sum(tail_probs) == pytest.approx(rows[0].expected_grade)


def test_select_documents_returns_selected_rows_unchanged(docs, model):
    expected_df = (
        grade_documents(docs, model, 5, 0.9).filter("selected").select(docs.columns)
    )
    assert (
        collect_sorted_rows(select_documents(docs, model, 5, 0.9))
        == collect_sorted_rows(expected_df)
        != []
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(
    docs, ratings, model
):
    sampled_model = fit_quality_model(docs, ratings, max_rows=40)
    refitted_model = fit_quality_model(
        docs.union(docs).repartition(7), ratings.union(ratings), max_rows=40
    )
    assert np.array_equal(sampled_model.weights, refitted_model.weights)
    assert np.count_nonzero(sampled_model.weights) < np.count_nonzero(model.weights) / 3


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    assert all(
        map(np.array_equal, QualityModel.load(spark, f"{tmp_path}/model"), model)
    )


@pytest.mark.parametrize(
    ("rated", "results"),
    [
        ([], (None, None, True)),
        ([(None, 1), (0, None), (10**6, 3)], (None, None, True)),
        ([(0, 1), (1, 1)], (1.0, 0.0, False)),
        ([(0, 2)], (2.0, 1.0, True)),
        ([(0, 1), (0, 3)], (2.0, 0.5, True)),
    ],
)
def test_handles_missing_uniform_and_conflicting_ratings(spark, docs, rated, results):
    model = fit_quality_model(docs, spark.createDataFrame(rated, RATING_SCHEMA))
    assert set(
        collect_sorted_rows(grade_documents(docs, model, 2), *RESULT_COLUMNS)
    ) == {results}


@pytest.mark.parametrize(
    ("max_rows", "clean", "junk", "toxic"),
    [(6_000, 0.99, 0.02, 0.08), (400, 0.98, 0.04, 0.25)],
)
def test_held_out_accuracy_on_labelled_corpus(
    spark, data_root, max_rows, clean, junk, toxic
):
    corpus = Corpus(spark, f"{data_root}/sf0.1")
    # Hash the text prefix so that duplicates do not leak across the train/test split.
    is_held_out = xxhash64(substring("text", 1, 20)) % 5 == 0
    model = fit_quality_model(
        corpus.documents().filter(~is_held_out), corpus.ratings(), max_rows
    )
    graded_df = grade_documents(
        corpus.documents().filter(is_held_out), model, CLEAN_PROSE
    )
    by_grade = graded_df.join(corpus.ratings(), "doc_id").groupBy("grade")
    pass_rates = dict(by_grade.agg(avg(col("selected").cast("int"))).collect())
    assert (
        pass_rates[CLEAN_PROSE] >= clean
        and pass_rates[JUNK] <= junk
        and pass_rates[TOXIC_PROSE] <= toxic
    )


def test_quality_grades_query_covers_every_document(spark, sample_dir, sample_texts):
    rows = collect_by_id(quality_grades(spark, sample_dir))
    assert rows.keys() == sample_texts.keys()
    assert all(
        0 <= 2 * row.tail_probability <= row.expected_grade <= 2
        for row in rows.values()
    )
