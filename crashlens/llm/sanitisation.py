"""Information-theoretic sanitisation of personal data (after Sánchez and Batet, JASIST 2016).

Masking an address is not enough if it can be inferred from context. With probabilities taken over
all distinct texts, an entity c carries IC(c) = -log p(c) bits, and a term t discloses
PMI(c; t) = log p(c, t) / (p(c) p(t)) of them. The term is considered revealing when

    PMI(c; t) >= IC(c) / strictness.

It is then replaced by its first non-revealing generalisation, or removed if there is none.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from graphlib import TopologicalSorter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    expr,
    least,
    log2,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from crashlens.llm.arrays import (
    SLICE_BYTES,
    count_pairs,
    map_texts,
    offsets_to_segment_ids,
    rebatch_by_size,
    text_slices,
)
from crashlens.llm.columns import sha256_digest, pack_row, to_valid_utf8
from crashlens.llm.personal_data import PII_DETECTORS
from crashlens.llm.spans import (
    REDACTION_TYPE,
    Detector,
    Span,
    sort_spans,
    detect_spans,
    build_redactions,
)
from crashlens.llm.words import FOLDED_WORD, normalise_texts, split_words
from crashlens.operators.joins import (
    measure_skew,
    prefilter,
    salted_join,
    split_by_candidate_keys,
)
from crashlens.runtime import Materializer, materialize, temporary_tables

_PROFILE_SCHEMA = pa.schema(
    {
        "content": "binary",
        "entities": pa.list_(pa.int64()),
        "terms": pa.list_(pa.utf8()),
    }
)
_SEPARATOR_PATTERN = re.compile("[ ()-]")
_COUNT_BATCH_BYTES = 8 * 2**20


@dataclass(frozen=True)
class SanitisationPolicy:
    """Configuration for which entities to protect and how strictly.

    ``detectors`` find the entities. A term and an entity co-occur if a document contains both, at
    any distance. Every entity is tested, and duplicate texts count once. A pair seen in fewer than
    ``min_documents`` texts may be coincidental, so ``smoothing`` is added to the term's document
    frequency; the term is revealing only if it still meets the threshold.
    ``strictness`` 1 redacts only terms that always co-occur with the entity; higher values redact
    more. ``broader`` maps lower-case terms to more general ones. At the end of that hierarchy, a
    term is generalised to its first ``stem_length`` letters followed by an asterisk.
    """

    detectors: Sequence[Detector] = PII_DETECTORS
    strictness: float = 1.5
    min_documents: int = 2
    broader: Mapping[str, str] = field(default_factory=dict)
    stem_length: int = 3
    smoothing: float = 4.0

    def __post_init__(self) -> None:
        if self.strictness < 1:
            raise ValueError("strictness must be at least 1")
        if self.smoothing < 0:
            raise ValueError("smoothing must not be negative")
        if any(term.endswith("*") for term in self.broader):
            raise ValueError("a stem has no broader term")
        TopologicalSorter(
            {term: [parent] for term, parent in self.broader.items()}
        ).prepare()

    def ladder(self, term: str) -> list[str]:
        """Return the term followed by its generalisations, from most to least specific."""
        forms = [term]
        while term in self.broader:
            forms.append(term := self.broader[term])
        if len(term) > self.stem_length:
            forms.append(f"{term[: self.stem_length]}*")
        return forms


def _short_hash(*values: str) -> int:
    return xxh3_64_intdigest(" ".join(values).encode()) >> 1


class _ScannedText(NamedTuple):
    text: str
    folded: str
    entities: list[Span]

    def other_words(self) -> list[re.Match]:
        """Return the normalised words that do not overlap an entity."""
        entity_mask = bytearray(len(self.text))
        for span in self.entities:
            entity_mask[span.start : span.end] = b"\1" * (span.end - span.start)
        words = FOLDED_WORD.finditer(self.folded)
        return [word for word in words if entity_mask.find(1, *word.span()) < 0]


def _scan(texts: pa.Array, policy: SanitisationPolicy) -> Iterator[_ScannedText]:
    entities = detect_spans(texts, policy.detectors)
    return map(
        _ScannedText, texts.to_pylist(), normalise_texts(texts).to_pylist(), entities
    )


def _has_entity(policy: SanitisationPolicy, texts: pa.Array) -> pa.Array:
    return pa.array(map(bool, detect_spans(texts, policy.detectors)), pa.bool_())


def _build_profile(scanned: _ScannedText, policy: SanitisationPolicy) -> dict:
    """Return a text's entity hashes and all of its terms, including their generalisations."""
    entity_hashes = set()
    for span in scanned.entities:
        value = _SEPARATOR_PATTERN.sub("", scanned.text[span.start : span.end].lower())
        entity_hashes.add(_short_hash(f"{span.kind}:{value}"))
    words = {word[0] for word in scanned.other_words()}
    terms = {form for word in words for form in policy.ladder(word)}
    return {"entities": sorted(entity_hashes), "terms": sorted(terms)}


def _profile_batches(
    policy: SanitisationPolicy, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, SLICE_BYTES):
        texts = zip(batch["content"].to_pylist(), _scan(batch["text"], policy))
        rows = [
            {"content": digest, **_build_profile(scanned, policy)}
            for digest, scanned in texts
        ]
        yield pa.RecordBatch.from_pylist(rows, _PROFILE_SCHEMA)


def _count_terms(
    policy: SanitisationPolicy, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield per-batch document frequencies for each word and its generalisations."""
    for batch in rebatch_by_size(batches, _COUNT_BATCH_BYTES):
        words = split_words(batch["text"])
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        hierarchies = pa.array(map(policy.ladder, vocabulary), pa.list_(pa.utf8()))
        terms = hierarchies.flatten().dictionary_encode()
        row_ids, word_ids, _ = count_pairs(
            offsets_to_segment_ids(words.offsets), words.codes
        )
        forms = pa.ListArray.from_arrays(hierarchies.offsets, terms.indices).take(
            word_ids
        )
        _, term_ids, _ = count_pairs(
            row_ids[forms.value_parent_indices()], forms.flatten().to_numpy()
        )
        yield pa.record_batch(
            {"term": terms.dictionary, "documents": np.bincount(term_ids)}
        )


def _sanitise_texts(
    policy: SanitisationPolicy, texts: pa.Array, revealing_terms: pa.Array
) -> pa.Array:
    def build_spans(scanned: _ScannedText, doc_terms: pa.Scalar) -> list[Span]:
        terms = set(doc_terms.as_py() or ())
        term_spans = []
        for word in scanned.other_words() if terms else ():
            if word[0] in terms:
                mask = next(
                    (form for form in policy.ladder(word[0]) if form not in terms), ""
                )
                term_spans.append(
                    Span("generalised" if mask else "removed", *word.span(), mask)
                )
        return sort_spans(scanned.entities + term_spans)

    return build_redactions(
        texts, list(map(build_spans, _scan(texts, policy), revealing_terms))
    )


def _deduplicate_texts(
    docs: DataFrame, materialize_temp: Materializer
) -> tuple[DataFrame, int]:
    """Return the distinct texts and their count. Texts known to be unique are not shuffled."""
    texts = docs.select(sha256_digest(col("text")).alias("content"), "text")
    digest_counts = materialize_temp(texts.groupBy("content").count())
    candidates, unique_texts = split_by_candidate_keys(
        texts, digest_counts.where("count > 1").select("content")
    )
    return (
        unique_texts.select("text").union(candidates.select("text").distinct()),
        digest_counts.count(),
    )


def _skew_aware_join(
    df: DataFrame, lookup: DataFrame, *join_keys: str, how: str = "inner"
) -> DataFrame:
    return salted_join(df, lookup.hint("merge"), measure_skew(df, join_keys), how)


def _build_entity_cohorts(
    profiles: DataFrame, materialize_temp: Materializer
) -> DataFrame:
    """Return each entity ``cohort`` per ``document``, with its document frequency ``with_entity``.

    Entities that occur in exactly the same documents are revealed by the same terms. They are
    tested as one cohort, so a long list of addresses generates no more pairs than a single address.
    """
    mentions = profiles.selectExpr("document", "explode(entities) AS entity")
    entity_stats = mentions.groupBy("entity").agg(
        expr("bit_xor(xxhash64(document)) AS cohort"), expr("count(*) AS with_entity")
    )
    return materialize_temp(
        _skew_aware_join(mentions, materialize_temp(entity_stats), "entity")
        .drop("entity")
        .distinct()
    )


def _document_terms(
    texts: DataFrame,
    profiles: DataFrame,
    policy: SanitisationPolicy,
    materialize_temp: Materializer,
) -> DataFrame:
    """Return each profile's terms with their document frequency in ``texts`` as ``with_term``."""
    doc_terms = profiles.selectExpr("document", "explode(terms) AS term")
    count_terms = partial(_count_terms, policy)
    partial_counts = texts.mapInArrow(count_terms, "term STRING, documents BIGINT")
    filtered_counts = prefilter(partial_counts, doc_terms.select("term"))
    frequencies = materialize_temp(
        filtered_counts.groupBy("term").agg(F.sum("documents").alias("with_term"))
    )
    return _skew_aware_join(doc_terms, frequencies, "term")


def _discloses(
    pair_count: Column, num_texts: int, policy: SanitisationPolicy
) -> Column:
    """Test whether a term reveals an entity, given that they co-occur in ``pair_count`` texts."""
    information_content = log2(num_texts / col("with_entity"))
    smoothing = when(pair_count < policy.min_documents, policy.smoothing).otherwise(0)
    pmi = information_content + log2(pair_count / (col("with_term") + smoothing))
    return (pmi > 0) & (pmi >= information_content / policy.strictness)


def _find_revealing_terms(
    docs: DataFrame, pii_docs: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """For each ``content`` digest in ``pii_docs``, find its ``terms`` that reveal its entities."""
    with temporary_tables(docs.sparkSession) as materialize_temp:
        texts, num_texts = _deduplicate_texts(docs, materialize_temp)
        build_profiles = partial(_profile_batches, policy)
        profiles = pii_docs.distinct().mapInArrow(
            build_profiles, from_arrow_schema(_PROFILE_SCHEMA)
        )
        profiles = materialize_temp(
            profiles.withColumn("document", monotonically_increasing_id())
        )
        doc_terms = _document_terms(texts, profiles, policy, materialize_temp)
        cohorts = _build_entity_cohorts(profiles, materialize_temp)
        # The smaller document frequency bounds the pair count, so pruning drops no revealing pair.
        is_candidate = _discloses(least("with_entity", "with_term"), num_texts, policy)
        pairs = materialize_temp(
            doc_terms.join(cohorts.hint("merge"), "document").where(is_candidate)
        )
        pair_counts = pairs.groupBy(
            "cohort", "term", "with_entity", "with_term"
        ).count()
        revealing_pairs = pair_counts.where(_discloses(col("count"), num_texts, policy))
        disclosures = _skew_aware_join(
            pairs,
            materialize_temp(revealing_pairs.select("cohort", "term")),
            "cohort",
            "term",
        )
        terms = disclosures.groupBy("document").agg(collect_set("term").alias("terms"))
        terms_by_digest = profiles.select("document", "content").join(
            terms.hint("merge"), "document"
        )
        return materialize(terms_by_digest.drop("document"))


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Mask protected entities, and generalise or remove the terms that would reveal them.

    Returns every row, with ``text`` rewritten and a ``spans`` column holding each change's kind,
    start and end in the original text, and mask. Kinds are those of the detectors, plus
    ``generalised`` and ``removed``. A term that reveals an entity is redacted throughout every
    document that contains both. Documents without an entity are unchanged, and in a large table
    are shuffled only if they may be duplicates. Documents with an entity remain unmasked in the
    shared scratch directory until the application ends.

    Null text becomes empty. Rows with identical text count as one document and are all returned.
    Other columns pass through, including nulls, but an existing ``spans`` column is overwritten.
    Empty input produces empty output.
    """
    docs = docs.drop("spans").withColumn("text", to_valid_utf8())
    has_entity = map_texts(partial(_has_entity, policy), col("text"), "boolean")
    pii_docs = materialize(
        pack_row(docs.where(has_entity), content=sha256_digest(col("text")))
    )
    terms = _find_revealing_terms(docs, pii_docs.select("content", "row.text"), policy)

    @arrow_udf(REDACTION_TYPE)
    def rewrite(texts: pa.Array, revealing_terms: pa.Array) -> pa.Array:
        chunks = text_slices(texts)
        return pa.concat_arrays(
            [
                _sanitise_texts(policy, texts[chunk], revealing_terms[chunk])
                for chunk in chunks
            ]
        )

    joined = _skew_aware_join(pii_docs, terms, "content", how="left")
    rewritten = joined.select("row", rewrite("row.text", "terms").alias("new"))
    updated_row = (
        col("row")
        .withField("text", col("new.text"))
        .withField("spans", col("new.spans"))
    )
    sanitised = rewritten.select(updated_row.alias("row")).select("row.*")
    empty_spans = array().cast(sanitised.schema["spans"].dataType)
    return sanitised.union(docs.where(~has_entity).withColumn("spans", empty_spans))
