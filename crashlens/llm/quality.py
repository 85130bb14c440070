"""A quality classifier for graded ratings: ordinal regression on hashed text features.

A single weight vector scores each document, and ordered thresholds convert the score into the
probability of reaching each grade. The features are words, word stems and binned style metrics:
character class ratios, length and lexical diversity.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, exp, lit, xxhash64

from crashlens.llm.arrays import (
    classify_bytes,
    count_pairs,
    map_texts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    string_bytes,
)
from crashlens.llm.columns import pack_row, unpack_row, to_valid_utf8
from crashlens.llm.ordinal import SparseRows, fit_cumulative_link
from crashlens.llm.words import Words, hash_strings, split_words
from crashlens.operators.frames import require
from crashlens.sources.files import escape_glob

# Use several prefix lengths because stem length varies by language.
_STEM_LENGTHS = (4, 5, 6)

# Bytes are counted per character class, with one extra class for all remaining bytes.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,",
    string.punctuation,
)
_BYTE_CLASSES = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES)
            if chr(byte) in chars
        ),
        len(_CHAR_CLASSES),
    )
    for byte in range(256)
)

_TERM_COLUMNS = 2**19
_FORM_MEASURES = len(_CHAR_CLASSES) + 3
_FORM_BINS = 32
_FORM_VALUE = 0.3
_NUM_FEATURES = _TERM_COLUMNS + _FORM_MEASURES * _FORM_BINS

# Ridge penalty and contrast-based feature scaling parameters, tuned on held-out ratings.
_RIDGE = 0.1
_PRIOR_SIGHTINGS = 3
_MIN_CONTRAST = 0.4
_CONTRAST_POWER = 3

# Term counts in longer texts are normalised to this many words, and all counts are capped.
_SIGHTING_WORDS, _MAX_SIGHTINGS = 200, 3

_FEATURES_TYPE = "struct<columns:array<int>,values:array<float>,words:bigint>"


class QualityModel(NamedTuple):
    """A fixed-size model. ``thresholds[k]`` separates ``grades[k]`` from ``grades[k + 1]``."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        table = pa.table({name: [values] for name, values in self._asdict().items()})
        spark.createDataFrame(table).write.parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> QualityModel:
        table = spark.read.parquet(escape_glob(path)).toArrow()
        return QualityModel(
            *(table[name][0].values.to_numpy() for name in QualityModel._fields)
        )


def _style_feature_indices(
    texts: pa.Array, word_counts: np.ndarray, distinct_counts: np.ndarray
) -> np.ndarray:
    data, offsets = string_bytes(texts)
    byte_classes = classify_bytes(data, _BYTE_CLASSES)
    sizes = np.diff(offsets)
    class_positions = (
        np.flatnonzero(byte_classes == class_id)
        for class_id in range(len(_CHAR_CLASSES))
    )
    counts = [
        np.diff(np.searchsorted(positions, offsets)) for positions in class_positions
    ]
    sqrt_ratios = np.sqrt([*counts, sizes - sum(counts)] / np.maximum(sizes, 1)).T
    diversity = distinct_counts / np.maximum(word_counts, 1)
    bins = np.column_stack(
        [10 * sqrt_ratios, 10 * diversity, np.log2(1 + word_counts)]
    ).astype(np.int64)
    return _TERM_COLUMNS + np.arange(_FORM_MEASURES) * _FORM_BINS + bins


def _extract_features(texts: pa.Array, words: Words) -> SparseRows:
    """Build sparse features. Terms use sqrt(relative frequency) to normalise for text length."""
    word_counts = np.diff(words.offsets)
    word_row_ids = offsets_to_segment_ids(words.offsets)

    def build_term_features(
        hashes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row_ids, columns, counts = count_pairs(
            word_row_ids, (hashes % _TERM_COLUMNS)[words.codes]
        )
        return row_ids, columns, np.sqrt(counts / word_counts[row_ids])

    def hash_stems(length: int) -> np.ndarray:
        stems = pc.utf8_slice_codeunits(words.vocabulary, 0, length).dictionary_encode()
        return hash_strings(stems.dictionary)[stems.indices.to_numpy()] + length

    word_features = build_term_features(hash_strings(words.vocabulary))
    stem_features = [
        build_term_features(hash_stems(length)) for length in _STEM_LENGTHS
    ]
    bins = _style_feature_indices(
        texts, word_counts, np.bincount(word_features[0], minlength=len(texts))
    ).ravel()
    style_features = (
        np.arange(len(bins)) // _FORM_MEASURES,
        bins,
        np.full(len(bins), _FORM_VALUE),
    )
    row_ids, columns, values = map(
        np.concatenate, zip(word_features, *stem_features, style_features)
    )
    order = np.argsort(row_ids, kind="stable")
    offsets = lengths_to_offsets(np.bincount(row_ids))
    return SparseRows(
        columns[order].astype(np.int32), values[order].astype(np.float32), offsets
    )


def _extract_feature_structs(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    columns, values, offsets = _extract_features(texts, words)
    fields = [pa.ListArray.from_arrays(offsets, array) for array in (columns, values)]
    word_counts = pa.array(np.diff(words.offsets))
    return pa.StructArray.from_arrays(
        [*fields, word_counts], ["columns", "values", "words"]
    )


def _sample_rated_documents(
    docs: DataFrame, ratings: DataFrame, max_rows: int
) -> pa.Table:
    """Collect grades and features for at most ``max_rows`` rated documents, sampled by hash."""
    valid_ratings = require(
        ratings.select("doc_id", "grade"), "doc_id", "grade"
    ).distinct()
    matched_ratings = valid_ratings.join(
        docs.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi"
    )
    sampled_ratings = matched_ratings.orderBy(xxhash64("doc_id", "grade")).limit(
        max_rows
    )
    texts = docs.select("doc_id", to_valid_utf8().alias("text")).join(
        broadcast(sampled_ratings), "doc_id"
    )
    deduplicated = texts.groupBy("doc_id", "grade").agg(F.min("text").alias("text"))
    sample = deduplicated.withColumn(
        "text", map_texts(_extract_feature_structs, col("text"), _FEATURES_TYPE)
    )
    return sample.select("doc_id", "grade", "text.*").toArrow()


def _compute_feature_scales(
    features: SparseRows, word_counts: np.ndarray, levels: np.ndarray
) -> np.ndarray:
    """Compute a scale per feature that grows with how unevenly it is distributed across grades.

    This lets a few discriminative words outweigh many noisy ones (after Wang and Manning, ACL
    2012). A term that is frequent within a text is stronger evidence than an incidental occurrence
    in a long text. Features that are evenly distributed, or occur in only one text, get scale 0.
    """
    nnz_per_row = np.diff(features.offsets)
    capped_lengths = np.repeat(
        np.clip(word_counts, 1, _SIGHTING_WORDS).astype(np.float32), nnz_per_row
    )
    counts = np.minimum(features.values**2 * capped_lengths, _MAX_SIGHTINGS)
    counts[features.columns >= _TERM_COLUMNS] = 1
    entry_levels = np.repeat(levels.astype(np.int16), nnz_per_row)
    level_masks = (entry_levels == level for level in range(levels.max() + 1))
    observed = np.array(
        [
            np.bincount(features.columns[mask], counts[mask], _NUM_FEATURES)
            for mask in level_masks
        ]
    )
    expected = np.outer(observed.sum(axis=1) / observed.sum(), observed.sum(axis=0))
    contrast = np.ptp(
        np.log((observed + _PRIOR_SIGHTINGS) / (expected + _PRIOR_SIGHTINGS)), axis=0
    )
    is_discriminative = (contrast >= _MIN_CONTRAST) & (
        np.bincount(features.columns, minlength=_NUM_FEATURES) > 1
    )
    return (is_discriminative * contrast**_CONTRAST_POWER).astype(np.float32)


def _fit(
    features: SparseRows, word_counts: np.ndarray, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit thresholds and weights, excluding terms with scale 0 from the optimisation."""
    scales = _compute_feature_scales(features, word_counts, levels)
    feature_mask = (scales > 0) | (np.arange(_NUM_FEATURES) >= _TERM_COLUMNS)
    entry_mask = feature_mask[features.columns]
    columns = features.columns[entry_mask]
    offsets = lengths_to_offsets(np.add.reduceat(entry_mask, features.offsets[:-1]))
    column_map = np.cumsum(feature_mask) - 1
    selected_features = SparseRows(
        column_map[columns], features.values[entry_mask] * scales[columns], offsets
    )
    weights = np.zeros(_NUM_FEATURES)
    weights[feature_mask], thresholds = fit_cumulative_link(
        selected_features, levels, feature_mask.sum(), _RIDGE
    )
    return thresholds, weights * scales


def fit_quality_model(
    docs: DataFrame, ratings: DataFrame, max_rows: int = 6_000
) -> QualityModel:
    """Fit the model to ``ratings``, which map ``doc_id`` to an integer ``grade``; higher is better.

    At most ``max_rows`` ratings are used, and only their features are collected to the driver.
    Ratings with a null or no matching document are ignored. Duplicate ratings count once and
    conflicting ones both count. If documents share an id, the lexicographically smallest text is
    used. With a single grade the model always predicts that grade; with none it predicts null.
    """
    sample = _sample_rated_documents(docs, ratings, max_rows)
    sample = sample.sort_by([("doc_id", "ascending"), ("grade", "ascending")])
    grades, levels = np.unique(sample["grade"], return_inverse=True)
    if len(grades) < 2:
        return QualityModel(grades, np.empty(0), np.zeros(_NUM_FEATURES))
    columns, values = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("columns", "values")
    )
    features = SparseRows(
        columns, values, lengths_to_offsets(pc.list_value_length(sample["columns"]))
    )
    return QualityModel(grades, *_fit(features, sample["words"].to_numpy(), levels))


def _score_documents(
    docs: DataFrame, model: QualityModel, min_grade: int, min_probability: float
) -> DataFrame:
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            _extract_features(texts, split_words(texts)).times(model.weights)
        )

    scored = pack_row(docs, score=map_texts(score_texts, to_valid_utf8(), "double"))
    expected_grade = tail_prob = lit(None).cast("double")
    if len(model.grades):
        threshold_probs = (
            1 / (1 + exp(threshold - col("score")))
            for threshold in model.thresholds.tolist()
        )
        tail_probs = [lit(1.0), *threshold_probs, lit(0.0)]
        grade_steps = np.diff(model.grades, prepend=0).tolist()
        expected_grade = sum(step * prob for step, prob in zip(grade_steps, tail_probs))
        tail_prob = tail_probs[np.searchsorted(model.grades, min_grade)]
    is_selected = coalesce(tail_prob >= min_probability, lit(True))
    output_columns = {
        "expected_grade": expected_grade,
        "tail_probability": tail_prob,
        "selected": is_selected,
    }
    return scored.withColumns(output_columns)


def grade_documents(
    docs: DataFrame, model: QualityModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (the probability of ``min_grade`` or better)
    and ``selected`` (whether that probability is at least ``min_probability``).

    Runs in one scan without a shuffle. Null text is graded as empty, and duplicate rows are
    preserved. A model without grades predicts nulls and selects every row. Other columns pass
    through, including nulls, but existing columns with the three output names are overwritten.
    Empty input produces empty output.
    """
    graded = _score_documents(docs, model, min_grade, min_probability)
    return unpack_row(graded, "expected_grade", "tail_probability", "selected")


def select_documents(
    docs: DataFrame, model: QualityModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that ``grade_documents`` selects, with all columns unchanged."""
    return unpack_row(
        _score_documents(docs, model, min_grade, min_probability).filter("selected")
    )
