"""Text span detection and redaction. Offsets are in code points, and end offsets are exclusive."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce

from crashlens.llm.columns import to_valid_utf8

REDACTION_TYPE = (
    "struct<text:string,spans:array<struct<kind:string,start:int,end:int,mask:string>>>"
)
_SPAN_TYPE = pa.struct(
    {"kind": pa.utf8(), "start": pa.int32(), "end": pa.int32(), "mask": pa.utf8()}
)


class Span(NamedTuple):
    """A range in the original text and the ``mask`` that replaces it."""

    kind: str
    start: int
    end: int
    mask: str


class Detector(NamedTuple):
    """Detect one span kind: leftmost non-overlapping ``pattern`` matches that pass ``accepts``.

    Rejected matches are not rescanned. ``hint`` is a cheap RE2 prefilter that must match every text
    with an accepted match; other texts are never converted to Python strings.
    """

    kind: str
    hint: str
    pattern: regex.Pattern
    accepts: Callable[[regex.Match], bool] = bool

    def find(self, text: str) -> list[Span]:
        matches = filter(self.accepts, self.pattern.finditer(text))
        return [
            Span(self.kind, *match.span(), f"[{self.kind.upper()}]")
            for match in matches
        ]


def sort_spans(spans: Sequence[Span]) -> list[Span]:
    """Sort spans by start offset, preserving the order of ties."""
    return sorted(spans, key=attrgetter("start"))


def detect_spans(texts: pa.Array, detectors: Sequence[Detector]) -> list[list[Span]]:
    """Return the spans in each text, sorted by start offset and then by detector order."""
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    for detector in detectors:
        for row in np.flatnonzero(pc.match_substring_regex(texts, detector.hint)):
            spans_by_row[row] = sort_spans(
                spans_by_row[row] + detector.find(texts[row].as_py())
            )
    return spans_by_row


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], span.mask]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def build_redactions(
    texts: pa.Array, spans_by_row: Sequence[Sequence[Span]]
) -> pa.Array:
    """Build a ``REDACTION_TYPE`` struct per text. Its ``text`` field is null if nothing changed.

    Overlapping spans are merged and replaced with the first span's mask.
    """
    masked = [
        _mask_spans(text.as_py(), spans) if spans else None
        for text, spans in zip(texts, spans_by_row)
    ]
    fields = [pa.array(masked, pa.utf8()), pa.array(spans_by_row, pa.list_(_SPAN_TYPE))]
    return pa.StructArray.from_arrays(fields, ["text", "spans"])


def apply_redaction(docs: DataFrame, redaction: Column) -> DataFrame:
    """Set the ``text`` and ``spans`` columns from a ``REDACTION_TYPE`` struct."""
    text = coalesce(redaction["text"], to_valid_utf8())
    return docs.withColumns({"text": text, "spans": redaction["spans"]})
