"""Check the Arrow array helpers against their plain Python equivalents."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from crashlens.llm.arrays import rebatch_by_size, text_slices
from crashlens.llm.words import FOLDED_WORD, normalise_texts, split_words
from tests.llm.support import make_hypothesis_settings


def tokenise_texts(texts: pa.Array) -> list[list[str]]:
    words = split_words(texts)
    return pa.ListArray.from_arrays(
        words.offsets, words.vocabulary.take(words.codes)
    ).to_pylist()


def test_tokens_are_lowercase_alphanumeric_sequences():
    texts = pa.array(["skipped", "Él dijo: «AÑO 2—ok»", "", "end", "start_x"])[1:]
    assert tokenise_texts(texts) == [
        ["él", "dijo", "año", "2", "ok"],
        [],
        ["end"],
        ["start", "x"],
    ]


@make_hypothesis_settings(200)
@given(st.lists(st.text(), min_size=1, max_size=5))
def test_normalisation_preserves_length_and_tokenisation_matches_regex(texts):
    normalised = normalise_texts(pa.array(texts)).to_pylist()
    assert list(map(len, normalised)) == list(map(len, texts))
    assert tokenise_texts(pa.array(texts)) == list(map(FOLDED_WORD.findall, normalised))


def test_text_slices_are_bounded_and_keep_texts_intact():
    texts = pa.array(["aaaa", "bb", "c" * 50, "", "d", "ee"])
    chunks = [texts[text_slice].to_pylist() for text_slice in text_slices(texts, 5)]
    assert chunks == [["aaaa", "bb"], ["c" * 50], ["", "d", "ee"]]


def test_rebatching_merges_small_batches_and_splits_large_ones():
    texts = [f"{i:096}" for i in range(200)]
    offsets = [0, 1, 2, 3, 150, 200]
    batches = [
        pa.record_batch({"text": texts[a:b]}) for a, b in zip(offsets, offsets[1:])
    ]
    rebatched = [batch["text"].to_pylist() for batch in rebatch_by_size(batches, 4_000)]
    assert sum(rebatched, []) == texts
    assert all(40 <= len(batch) <= 46 for batch in rebatched[:-1])
