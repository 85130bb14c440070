"""Table readers and preprocessing settings for the corpus."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, when

from crashlens.llm.quality import QualityModel, fit_quality_model
from crashlens.sources.files import escape_glob

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512

# Each source's sampling weight is proportional to the square root of its size.
MIX_TEMPERATURE = 2.0

JUNK, TOXIC_PROSE, CLEAN_PROSE = range(3)

_LAST_SENTENCE = r"(?s)^(.*[.?!])\s++(\S.*)"


@dataclass(frozen=True)
class Corpus:
    """A directory of Parquet tables such as ``documents``, ``labels`` and ``benchmark``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{escape_glob(self.folder)}/{name}.parquet")

    def documents(self) -> DataFrame:
        return self.table("documents")

    def ratings(self) -> DataFrame:
        """Combine the ``quality`` and ``toxic`` labels into a ``grade``, null if undetermined."""
        prose_grade = when(col("toxic") == 0, CLEAN_PROSE).when(
            col("toxic") == 1, TOXIC_PROSE
        )
        grade = when(col("quality") == 0, JUNK).when(col("quality") == 1, prose_grade)
        return self.table("labels").select("doc_id", grade.alias("grade"))

    def quality_model(self) -> QualityModel:
        return fit_quality_model(self.documents(), self.ratings())

    def benchmark_items(self) -> DataFrame:
        """Split each item into ``question`` and ``answer`` (its last sentence, if it has several)."""
        question, answer = (
            regexp_extract("text", _LAST_SENTENCE, group) for group in (1, 2)
        )
        question = when(answer != "", question).otherwise(col("text"))
        qa_cols = question.alias("question"), answer.alias("answer")
        return self.table("benchmark").select("item_id", *qa_cols)
