"""Find strings within an edit distance of two without comparing all pairs.

Each string is split into four segments. Two edits change at most two of them, so the other two also
occur in the edited string, shifted by preceding insertions and deletions. Joining on these segment
pairs finds every match, and only compares strings that share half their characters. This is the
partition filter of Li, Deng, Wang and Feng (Pass-Join, VLDB 2011) with one extra segment.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement, product

from pyspark.sql import DataFrame

from crashlens.operators.joins import lookup_join, measure_skew, salted_join
from crashlens.runtime import PAIRED_GROUP_SIZE, materialize

MAX_EDITS = 2
_SEGMENTS = MAX_EDITS + 2
_ALIGNMENT_TYPE = (
    "STRUCT<growth INT, first INT, first_shift INT, second INT, second_shift INT>"
)


def _alignments() -> list[tuple[int, int, int, int, int]]:
    """List the alignments of two unchanged segments in an edited string of equal or greater length.

    An alignment is (length increase, first segment, its shift, second segment, its shift).
    """
    edits = list(product(range(_SEGMENTS), (-1, 0, 1)))
    alignments = set()
    for applied_edits in combinations_with_replacement(edits, MAX_EDITS):
        shifts = [
            sum(delta for segment, delta in applied_edits if segment < n)
            for n in range(_SEGMENTS + 1)
        ]
        first, second = sorted(
            set(range(_SEGMENTS)) - {segment for segment, _ in applied_edits}
        )[:2]
        if shifts[-1] >= 0:
            alignments.add((shifts[-1], first, shifts[first], second, shifts[second]))
    return sorted(alignments)


def _signatures(
    df: DataFrame,
    group_col: str,
    text_col: str,
    alignments: Sequence[tuple[int, ...]],
    alias: str,
) -> DataFrame:
    """Return one row per distinct signature of each string, with the input row as struct ``alias``."""
    base_length = f"(length({text_col}) - way.growth)"

    def segment_expr(index: str, shift: str) -> str:
        start, end = (
            f"({base_length} * ({index} + {offset}) DIV {_SEGMENTS})"
            for offset in (0, 1)
        )
        return (
            f"substring({text_col}, INT({start} + {shift} + 1), INT({end} - {start}))"
        )

    alignment_structs = ", ".join(f"struct{alignment}" for alignment in alignments)
    alignment_array = f"CAST(array({alignment_structs}) AS ARRAY<{_ALIGNMENT_TYPE}>)"
    segments = [
        segment_expr(f"way.{field}", f"way.{field}_shift")
        for field in ("first", "second")
    ]
    signature = f"xxhash64({group_col}, {base_length}, way.first, way.second, {', '.join(segments)})"
    signatures = f"array_distinct(transform({alignment_array}, way -> {signature}))"
    return df.selectExpr(
        f"struct(* EXCEPT (_large)) AS {alias}",
        f"explode(IF(_large, {signatures}, array(xxhash64({group_col})))) AS signature",
    )


def similar_pairs(df: DataFrame, group_col: str, text_col: str) -> DataFrame:
    """Return the unique pairs of different rows in a group whose strings are at most two ``edits`` apart.

    Paired rows are returned as structs ``a`` and ``b``. Input rows must be distinct and cheap to
    re-read. Groups of a few dozen rows share one signature, as comparing all pairs is cheaper.
    """
    large_groups = (
        df.groupBy(group_col)
        .count()
        .filter(f"count > {PAIRED_GROUP_SIZE.get(df.sparkSession)}")
    )
    large_groups = materialize(large_groups.selectExpr(group_col, "true AS _large"))
    df = lookup_join(df, large_groups, [group_col], "left")
    identity_alignments = [
        (0, first, 0, second, 0) for first, second in combinations(range(_SEGMENTS), 2)
    ]
    shorter = _signatures(df, group_col, text_col, identity_alignments, "a")
    longer = _signatures(df, group_col, text_col, _alignments(), "b")
    candidates = salted_join(
        shorter, longer, measure_skew(shorter, ["signature"], fans_out=True)
    )
    is_ordered = f"(length(a.{text_col}), a) < (length(b.{text_col}), b)"
    distances = candidates.filter(
        f"a.{group_col} = b.{group_col} AND {is_ordered}"
    ).selectExpr(
        "a", "b", f"levenshtein(a.{text_col}, b.{text_col}, {MAX_EDITS}) AS edits"
    )
    return distances.filter("edits >= 0").distinct()
