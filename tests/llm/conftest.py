from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
import tokenizers

from crashlens.llm.corpus import TOKENIZER_FILE
from crashlens.llm.tokenizer import Tokenizer


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.load(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes a full text to token ids with the ``tokenizers`` library."""
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="session")
def sample_texts(sample_dir: str) -> dict[int, str]:
    """Return the sample document texts keyed by document id, in ascending id order."""
    rows = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    return {row["doc_id"]: row["text"] or "" for row in rows}
