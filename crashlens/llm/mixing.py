"""Mix sources to target weights by Poisson resampling, using only built-in Spark functions.

A source is upsampled if its target share exceeds its share of the corpus, and downsampled if it is
lower. One operation handles both: each document is emitted a Poisson-distributed number of times,
with the source's sampling rate as the mean. The random draw is a hash of the document, so it is
deterministic across partitionings and task retries.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    ceil,
    coalesce,
    col,
    exp,
    lit,
    log,
    octet_length,
    posexplode,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    sqrt,
    struct,
    when,
    xxhash64,
)

from crashlens.llm.columns import null_safe_key, pack_row, unpack_row, to_valid_utf8
from crashlens.operators.joins import lookup_join
from crashlens.operators.ordering import add_row_index
from crashlens.runtime import materialize


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``probability``.

    Terms are computed in log space to avoid underflow for large means. The sum is truncated where
    the remaining tail is negligible in double precision.
    """

    def add_term(acc: Column, count: Column) -> Column:
        total = acc["total"] + exp(acc["log_term"])
        return build_state(
            acc["log_term"] + log(mean / (count + 1)),
            total,
            acc["quantile"] + (total <= probability).cast("int"),
        )

    def build_state(log_term: Column, total: Column, quantile: Column) -> Column:
        fields = {"log_term": log_term, "total": total, "quantile": quantile}
        return struct(*(value.alias(name) for name, value in fields.items()))

    counts = sequence(lit(0), ceil(mean + 9 * sqrt(mean) + 12))
    final_state = aggregate(counts, build_state(-mean, lit(0.0), lit(0)), add_term)
    return when(mean > 0, final_state["quantile"]).otherwise(0)


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 1.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Compute the ``size``, target ``share`` and sampling ``rate`` of each ``source``.

    Shares are proportional to ``weights`` (by default, the source sizes) raised to the power
    1 / ``temperature``. The mix is ``epochs`` times the size of the corpus. A document's ``size``
    defaults to its byte length plus one; pass a token count to weight by tokens.

    Null is treated as a regular source. A source gets rate 0 if it is missing from ``weights`` or
    its sizes are all null or zero. Weights for sources with no documents are ignored.
    """
    if temperature <= 0 or not all(
        0 <= w < inf for w in [epochs, *(weights or {}).values()]
    ):
        raise ValueError(
            "weights and epochs must be finite and not negative, temperature positive"
        )
    size = octet_length(to_valid_utf8()) + 1 if size is None else size
    sizes = materialize(docs.groupBy("source").agg(F.sum(size).alias("size")))
    weight = col("size")
    if weights is not None:
        weight_exprs = (
            when(col("source").eqNullSafe(name), w) for name, w in weights.items()
        )
        weight = coalesce(*weight_exprs, lit(0.0))
    weight = when(col("size") > 0, F.pow(weight, 1 / temperature))
    total_weight, total_size = sizes.agg(F.sum(weight), F.sum("size")).first()
    share = coalesce(weight / (total_weight or 1), lit(0.0))
    rate = when(share > 0, share * epochs * (total_size or 0) / col("size")).otherwise(
        0.0
    )
    return sizes.withColumns({"share": share, "rate": rate})


def _add_random_draws(docs: DataFrame, seed: int) -> DataFrame:
    """Return each packed ``row`` with its ``source`` key and an independent 64-bit ``draw``.

    Rows with duplicate ids may be identical and would get the same draw, so those few rows are
    indexed and rehashed.
    """
    source_key = null_safe_key(col("source"))
    id_key = null_safe_key(col("doc_id"))
    draw = xxhash64(lit(seed), "doc_id", "source", "text")
    packed = pack_row(docs, source=source_key, identity=id_key, draw=draw)
    id_counts = docs.groupBy(id_key.alias("identity")).count()
    duplicate_ids = materialize(id_counts.filter("count > 1").drop("count"))
    if duplicate_ids.isEmpty():
        return packed
    # Salt with the input partition id, as there may be too many identical rows for one task.
    duplicates = lookup_join(
        packed.withColumn("lane", spark_partition_id()), duplicate_ids, ["identity"]
    )
    indexed = add_row_index(duplicates, ["draw", "lane"])
    rehashed = indexed.withColumn("draw", xxhash64("draw", "position")).select(
        packed.columns
    )
    return lookup_join(packed, duplicate_ids, ["identity"], "left_anti").unionByName(
        rehashed
    )


def mix_sources(
    docs: DataFrame, rates: DataFrame, seed: int = 0, with_keys: bool = True
) -> DataFrame:
    """Resample documents at the ``rate`` of their ``source`` and shuffle them globally.

    Returns the input columns and, if ``with_keys`` is set, each row's zero-based ``copy`` number
    and the ``shuffle_key`` that the rows are sorted by. Copies of a document are spread across the
    output. Texts are shuffled once and never grouped by source. ``rates`` has one row per source
    and is broadcast only if its row count is small.

    Sources without a rate are dropped. Null ids, texts and sources are sampled as usual and stay
    null, and duplicate rows are sampled independently. Other columns pass through, except that
    the two added columns replace any with the same name. Empty input produces empty output.
    """
    rate_lookup = rates.select(
        null_safe_key(col("source")).alias("source"), col("rate").cast("double")
    )
    with_rates = lookup_join(_add_random_draws(docs, seed), rate_lookup, ["source"])
    num_copies = poisson_quantile(shiftrightunsigned("draw", 11) / 2.0**53, col("rate"))
    copies = with_rates.select(
        "row", posexplode(array_repeat("draw", num_copies)).alias("copy", "draw")
    )
    keyed = copies.select("row", "copy", xxhash64("draw", "copy").alias("shuffle_key"))
    shuffled = keyed.orderBy("shuffle_key")
    return (
        unpack_row(shuffled, "copy", "shuffle_key")
        if with_keys
        else unpack_row(shuffled)
    )
