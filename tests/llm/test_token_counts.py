from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given
from hypothesis import strategies as st

from crashlens.llm.queries import token_counts
from crashlens.llm.token_counts import count_tokens
from crashlens.llm.tokenizer import Tokenizer
from tests.llm.support import documents, make_hypothesis_settings, generate_text
from tests.support import collect_sorted_rows

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　'.,7é×語😀́\0s",
    "'ll",
    "word",
    "<|endoftext|>",
]
TEXTS = ["", "It's  a <s>test</s>.\n\n Ünï<|endoftext|> ", generate_text(1, 2_000)]


def encode_texts(encode, texts: list[str]) -> list[list[int]]:
    token_ids, offsets = encode(pa.array(texts))
    return [part.tolist() for part in np.split(token_ids, offsets[1:-1])]


@pytest.fixture(scope="module")
def encode(tokenizer):
    return tokenizer.encoder()


@make_hypothesis_settings(1_000)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_encoding_distinct_pretokens_matches_full_text_encoding(
    encode, library_ids, texts
):
    assert encode_texts(encode, texts) == list(map(library_ids, texts))


@pytest.mark.parametrize("remembered_bytes", [0, 300, 2**20])
def test_token_ids_are_independent_of_word_cache_size(
    tokenizer, library_ids, remembered_bytes
):
    encode = tokenizer.encoder(remembered_bytes)
    for texts in (
        TEXTS,
        [generate_text(2, 30)],
        [""],
        TEXTS,
        TEXTS,
        [generate_text(3, 500), "語" * 1_000],
    ):
        assert encode_texts(encode, texts) == list(map(library_ids, texts))


def test_other_tokenizer_types_match_reference_libraries():
    sp_tokenizer = Tokenizer.load("piece_bpe_32k.model")
    hf_tokenizer = Tokenizer.load("word_bpe_49k.json")
    processor = sentencepiece.SentencePieceProcessor(model_proto=sp_tokenizer.content)
    assert encode_texts(sp_tokenizer.encoder(), TEXTS) == processor.encode(TEXTS)
    model = tokenizers.Tokenizer.from_buffer(hf_tokenizer.content)
    expected = [model.encode(text, add_special_tokens=False).ids for text in TEXTS]
    assert encode_texts(hf_tokenizer.encoder(), TEXTS) == expected


def test_ignores_truncation_setting_in_tokenizer_file(tokenizer, library_ids):
    truncation = {
        "direction": "Right",
        "max_length": 8,
        "strategy": "LongestFirst",
        "stride": 0,
    }
    content = json.dumps(
        json.loads(tokenizer.content) | {"truncation": truncation}
    ).encode()
    tokenizer_with_truncation = tokenizer._replace(content=content)
    assert encode_texts(tokenizer_with_truncation.encoder(), TEXTS) == list(
        map(library_ids, TEXTS)
    )


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_only_distinct_cache_misses_are_appended(
    request, session, tokenizer, library_ids, tmp_path
):
    spark = request.getfixturevalue(session)

    def run_and_get_cache_size(texts: list) -> int:
        counts_df = count_tokens(documents(spark, texts), tokenizer, str(tmp_path))
        sizes = [(len((text or "").encode()), len(library_ids(text))) for text in texts]
        assert collect_sorted_rows(counts_df) == [
            (doc_id, *size) for doc_id, size in enumerate(sizes)
        ]
        return spark.read.parquet(str(tmp_path)).count()

    assert run_and_get_cache_size(["one text"] * 200 + ["One text", None, ""]) == 3
    assert run_and_get_cache_size(["", "one text"]) == 3
    assert run_and_get_cache_size(["one text", "añother", "añother"]) == 4
    assert run_and_get_cache_size(["One text", "new", "newer", "newest", "newest"]) == 7


def test_cached_counts_are_reused_only_for_same_tokenizer(spark, tokenizer, tmp_path):
    # Seed the cache with a deliberately wrong count, stored twice, to show the text is not re-encoded.
    cache_df = spark.range(2).selectExpr(
        "unhex(sha2('hello', 256)) AS content", "999L AS n_tokens"
    )
    cache_df.write.parquet(f"{tmp_path}/tokenizer={tokenizer.version_digest()}")
    docs = documents(spark, ["hello"])
    other_tokenizer = Tokenizer.load("word_bpe_49k.json")
    assert collect_sorted_rows(count_tokens(docs, tokenizer, str(tmp_path))) == [
        (0, 5, 999)
    ]
    assert collect_sorted_rows(count_tokens(docs, other_tokenizer, str(tmp_path))) == [
        (0, 5, 1)
    ]


def test_token_counts_query_covers_every_document(
    spark, sample_dir, sample_texts, library_ids
):
    sizes = {
        n: (len(text.encode()), len(library_ids(text)))
        for n, text in sample_texts.items()
    }
    expected = [
        (n, n_bytes, n_tokens, n_tokens > 512)
        for n, (n_bytes, n_tokens) in sizes.items()
    ]
    assert collect_sorted_rows(token_counts(spark, sample_dir)) == expected
