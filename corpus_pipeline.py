"""Pipeline that turns raw documents into training-ready token shards.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
All but the last preserve the input columns, whatever their names, including values and nulls.
Text is never truncated, null text is treated as empty, and empty input produces empty output.
To run all stages:

    spark-submit corpus_pipeline.py CORPUS_FOLDER NEW_SHARD_FOLDER
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from crashlens.llm.corpus import CLEAN_PROSE, MIX_TEMPERATURE, TOKENIZER_FILE, Corpus
from crashlens.llm.decontamination import decontaminate
from crashlens.llm.mixing import mix_sources, compute_sampling_rates
from crashlens.llm.quality import select_documents
from crashlens.llm.simhash import SimHash, drop_near_duplicates
from crashlens.llm.token_shards import write_token_shards
from crashlens.llm.tokenizer import Tokenizer
from crashlens.runtime import materialize, new_temp_path, temporary_tables
from crashlens.session import create_session

SHARD_DIR_SETTING = "spark.crashlens.tokenShardDir"


def keep_clean_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality or toxic text using a classifier trained on the labelled documents.

    Only the text is scored, so duplicates get the same result. Keeps all rows if no labels are usable.
    """
    return select_documents(docs, Corpus(spark, sf_dir).quality_model(), CLEAN_PROSE)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Null ids sort last, and a row hash breaks ties. Identical rows are reduced to one, and all
    texts without words form a single group.
    """
    return drop_near_duplicates(docs, SimHash(shingle_words=3, max_distance=3))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the corpus's benchmark.

    Only the text is checked. Empty texts and duplicates of uncontaminated documents are kept.
    """
    return decontaminate(docs, Corpus(spark, sf_dir).benchmark_items())


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample one shuffled epoch. Upsampled copies keep the original document id.

    Null is treated as its own source. Every row is sampled independently, including duplicates.
    """
    rates = compute_sampling_rates(docs, temperature=MIX_TEMPERATURE)
    return mix_sources(docs, rates, with_keys=False)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token shards and return each document's location and checksum.

    Documents are not re-sorted, to preserve the shuffled order. Shards are written to the new
    directory configured by ``SHARD_DIR_SETTING``, or to a temporary path if unset. Every row is
    written, even if its id is null. Empty text is encoded as just the end-of-document token.
    """
    shard_dir = spark.conf.get(SHARD_DIR_SETTING, None) or new_temp_path(
        spark, "token-shards"
    )
    return write_token_shards(
        docs, Tokenizer.load(TOKENIZER_FILE), shard_dir, order_by=()
    ).checksums()


PIPELINE_STAGES = [
    ("quality", keep_clean_prose),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_target_weights),
    ("token_shards", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing intermediate results as Parquet."""
    *intermediate_stages, (_, final_stage) = PIPELINE_STAGES
    docs = Corpus(spark, sf_dir).documents()
    with temporary_tables(spark) as checkpoint:
        for _, stage in intermediate_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = ArgumentParser(description="Turn a corpus folder into token shards.")
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("shards", help="a new folder for the shards")
    args = parser.parse_args()
    checksums_df = run(create_session({SHARD_DIR_SETTING: args.shards}), args.corpus)
    checksums_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
