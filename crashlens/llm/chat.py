"""Vectorized chat template rendering on Arrow buffers.

Spark escapes the turns and groups them by conversation. Each task then renders a whole batch at
once: it converts segment lengths to offsets and scatters markers, roles and texts into one
preallocated Arrow buffer. This avoids creating a Python string per turn.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    arrow_udf,
    ceil,
    col,
    collect_list,
    expr,
    isnull,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
)

from crashlens.llm.arrays import (
    lengths_to_offsets,
    slice_by_size,
    string_bytes,
    strings_from_buffers,
)
from crashlens.llm.columns import null_safe_key, to_valid_utf8
from crashlens.operators.joins import lookup_join
from crashlens.operators.ordering import add_row_index
from crashlens.runtime import materialize

_FORMATTED_TYPE = "struct<text:string,loss_spans:array<struct<start:int,end:int>>>"
_TURN_ORDER = ("unnumbered", "turn", "role", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, role, ``role_end``, text and ``turn_end``.

    These markers and the ``reserved`` strings are control strings. Inside a role or text, each is
    escaped with a backslash after its first character, and backslashes are doubled. This prevents
    marker injection and lets the original content be restored exactly.
    """

    turn_start: str = "<s>"
    role_end: str = "<sep>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters and may hold no backslash"
            )
        if len(set(self.controls)) < len(self.controls):
            raise ValueError("control strings must differ")
        for first, second in product(self.controls, repeat=2):
            suffixes = (first[start:] for start in range(first == second, len(first)))
            if any(
                second.startswith(suffix) or suffix.startswith(second)
                for suffix in suffixes
            ):
                raise ValueError(f"{second!r} could start inside {first!r}")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def escape(self, content: Column) -> Column:
        patterns = (
            f"{re.escape(ctrl[0])}(?={re.escape(ctrl[1:])})" for ctrl in self.controls
        )
        return regexp_replace(content, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, content: Column) -> Column:
        return regexp_replace(content, r"(?s)\\(.)", "$1")

    def read_turns(self, text: Column) -> Column:
        """Parse formatted text into the original ``role`` and ``text`` of each turn."""

        def parse_turn(turn: Column) -> Column:
            fields = split(substr(turn, lit(len(self.turn_start) + 1)), role_end)
            role = self.unescape(fields[0])
            content = self.unescape(fields[1])
            return struct(role.alias("role"), content.alias("text"))

        role_end = re.escape(self.role_end)
        turn_end = re.escape(self.turn_end)
        return transform(array_remove(split(text, turn_end), ""), parse_turn)

    def read_loss_text(self, text: Column, loss_spans: Column) -> Column:
        """Return the text covered by ``loss_spans``, concatenated and unescaped."""

        def extract_span(span: Column) -> Column:
            return substr(text, span["start"] + 1, span["end"] - span["start"])

        return self.unescape(array_join(transform(loss_spans, extract_span), ""))


def _render_conversations(
    template: ChatTemplate, conversations: pa.ListArray
) -> pa.Array:
    turns = conversations.flatten()
    turn_offsets = lengths_to_offsets(conversations.value_lengths().to_numpy())
    markers = (template.turn_start, template.role_end, template.turn_end)
    turn_start, role_end, turn_end = (
        pa.repeat(marker, len(turns)) for marker in markers
    )
    segments = [
        turn_start,
        turns.field("role"),
        role_end,
        turns.field("text"),
        turn_end,
    ]
    stride, text_idx = len(segments), 3

    # Offsets are in row-major order: all segments of the first turn, then the second, and so on.
    byte_offsets = lengths_to_offsets(
        np.column_stack([pc.binary_length(seg) for seg in segments])
    )
    buffer = pa.allocate_buffer(byte_offsets[-1])
    output = np.frombuffer(buffer, np.uint8)
    for segment_idx, segment in enumerate(segments):
        data, source_offsets = string_bytes(segment)
        shifts = byte_offsets[segment_idx:-1:stride] - source_offsets[:-1]
        output[np.arange(len(data)) + np.repeat(shifts, np.diff(source_offsets))] = data
    texts = strings_from_buffers(buffer, byte_offsets[turn_offsets * stride])

    char_offsets = lengths_to_offsets(
        np.column_stack([pc.utf8_length(seg) for seg in segments])
    )
    conv_starts = np.repeat(
        char_offsets[turn_offsets[:-1] * stride], np.diff(turn_offsets)
    )
    loss_mask = np.asarray(turns.field("learned"))
    bounds = [
        char_offsets[idx::stride] - conv_starts for idx in (text_idx, text_idx + 1)
    ]
    spans = pa.StructArray.from_arrays(
        [pa.array(bound[loss_mask], pa.int32()) for bound in bounds], ["start", "end"]
    )
    loss_spans = pa.ListArray.from_arrays(
        lengths_to_offsets(loss_mask)[turn_offsets], spans
    )
    return pa.StructArray.from_arrays([texts, loss_spans], ["text", "loss_spans"])


def _chunk_conversations(turns_df: DataFrame, part_turns: int) -> DataFrame:
    """Group each conversation into ``n_parts`` rows of at most ``part_turns`` sorted turns."""

    def collect_turns(df: DataFrame, part: Column, n_parts: Column) -> DataFrame:
        part_cols = part.cast("int").alias("part"), n_parts.cast("int").alias("n_parts")
        sorted_turns = sort_array(collect_list(struct(*_TURN_ORDER, "learned")))
        return df.groupBy("conversation", *part_cols).agg(sorted_turns.alias("turns"))

    oversized_df = materialize(
        turns_df.groupBy("conversation").count().filter(f"count > {part_turns}")
    )
    regular_turns_df = lookup_join(
        turns_df, oversized_df, ["conversation"], "left_anti"
    )
    single_part_df = collect_turns(regular_turns_df, lit(0), lit(1))
    if oversized_df.isEmpty():
        return single_part_df
    oversized_turns_df = lookup_join(turns_df, oversized_df, ["conversation"])
    indexed_df = add_row_index(oversized_turns_df, ["conversation", *_TURN_ORDER])
    starts_df = materialize(
        indexed_df.groupBy("conversation").agg(F.min("position").alias("origin"))
    )
    with_start_df = lookup_join(indexed_df, starts_df, ["conversation"])
    part = expr(f"(position - origin) DIV {part_turns}")
    return single_part_df.union(
        collect_turns(with_start_df, part, ceil(col("count") / part_turns))
    )


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 1_000,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training texts.

    Returns ``conv_id``, ``part``, ``n_parts``, the formatted ``text`` and ``loss_spans``: the start
    and end offsets, in code points, of each text whose role is in ``loss_roles``. A conversation
    produces one row unless it has more than ``part_turns`` turns. Longer conversations are split
    into zero-indexed parts that are formatted in separate tasks. Concatenating the parts in order
    gives the full conversation.

    Null roles and texts are treated as empty strings. Turns are sorted by ``turn`` (nulls last),
    then by escaped role and text; duplicate rows are kept as separate turns. Rows with a null
    ``conv_id`` form one conversation. Extra columns are ignored, and empty input returns no rows.
    """
    role = to_valid_utf8("role")
    escaped_df = turns_df.select(
        null_safe_key(col("conv_id")).alias("conversation"),
        isnull("turn").alias("unnumbered"),
        "turn",
        template.escape(role).alias("role"),
        template.escape(to_valid_utf8()).alias("text"),
        role.isin(*template.loss_roles).alias("learned"),
    )

    @arrow_udf(_FORMATTED_TYPE)
    def render_batch(conversations: pa.Array) -> pa.Array:
        text_offsets = lengths_to_offsets(
            pc.binary_length(conversations.flatten().field("text"))
        )
        sizes = np.diff(text_offsets[lengths_to_offsets(conversations.value_lengths())])
        return pa.concat_arrays(
            [
                _render_conversations(template, conversations[chunk])
                for chunk in slice_by_size(sizes)
            ]
        )

    formatted_df = _chunk_conversations(escaped_df, part_turns).withColumn(
        "formatted", render_batch("turns")
    )
    return formatted_df.selectExpr(
        "conversation.value AS conv_id", "part", "n_parts", "formatted.*"
    )
