"""Queries that apply each corpus operator to its full input table in a corpus directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from crashlens.llm.corpus import (
    CLEAN_PROSE,
    CONTEXT_TOKENS,
    MIX_TEMPERATURE,
    TOKENIZER_FILE,
    Corpus,
)
from crashlens.llm.decontamination import find_leaks
from crashlens.llm.embedding_dedup import near_duplicate_embeddings
from crashlens.llm.mixing import mix_sources, compute_sampling_rates
from crashlens.llm.personal_data import PII_DETECTORS
from crashlens.llm.quality import grade_documents
from crashlens.llm.sanitisation import sanitise
from crashlens.llm.secret_scan import PATTERN_SECRET_DETECTORS, redact_secrets
from crashlens.llm.simhash import near_duplicate_groups
from crashlens.llm.spans import Detector
from crashlens.llm.token_counts import count_tokens
from crashlens.llm.token_shards import write_token_shards
from crashlens.llm.tokenizer import Tokenizer
from crashlens.runtime import new_temp_path


def _summarise_spans(
    redacted: DataFrame, base_detectors: Sequence[Detector]
) -> DataFrame:
    """Count and hash each document's spans from ``base_detectors``, and list all of its spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    kinds = [detector.kind for detector in base_detectors]
    return redacted.select(
        "doc_id",
        *(size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate PII, and terms that would reveal it, in each document."""
    return _summarise_spans(
        sanitise(Corpus(spark, data_dir).documents()), PII_DETECTORS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, downsampling large sources and upsampling small ones."""
    docs = Corpus(spark, data_dir).documents()
    return mix_sources(docs, compute_sampling_rates(docs, temperature=MIX_TEMPERATURE))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate credentials, private keys and signed tokens in each document."""
    return _summarise_spans(
        redact_secrets(Corpus(spark, data_dir).documents()), PATTERN_SECRET_DETECTORS
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens with a fresh cache, and flag documents over the context limit."""
    docs = Corpus(spark, data_dir).documents()
    cache_dir = new_temp_path(spark, "token-counts")
    counts = count_tokens(docs, Tokenizer.load(TOKENIZER_FILE), cache_dir)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every (document, benchmark item) pair where the document contains the item."""
    corpus = Corpus(spark, data_dir)
    return find_leaks(corpus.documents(), corpus.benchmark_items())


def token_shard_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token shards in id order, and return checksums of the contents."""
    docs = Corpus(spark, data_dir).documents()
    output_dir = new_temp_path(spark, "token-shards")
    return write_token_shards(
        docs, Tokenizer.load(TOKENIZER_FILE), output_dir
    ).checksums()


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(Corpus(spark, data_dir).documents())
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edge count within its label, its group and a representative flag."""
    return near_duplicate_embeddings(Corpus(spark, data_dir).table("embeddings"))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and whether it is more likely clean prose than not."""
    corpus = Corpus(spark, data_dir)
    graded = grade_documents(corpus.documents(), corpus.quality_model(), CLEAN_PROSE)
    return graded.select("doc_id", "expected_grade", "tail_probability", "selected")
