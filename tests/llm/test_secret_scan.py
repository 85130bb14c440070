"""Test secret scanning. All keys, tokens and passwords are synthetic and grant no access."""

from __future__ import annotations

import hashlib
import json
import random
import re
import textwrap
from base64 import b64encode, urlsafe_b64encode

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from crashlens.llm.key_formats import is_private_key
from crashlens.llm.queries import secret_spans
from crashlens.llm.secret_scan import (
    VALIDATED_SECRET_DETECTORS,
    PATTERN_SECRET_DETECTORS,
    redact_secrets,
)
from crashlens.llm.spans import detect_spans
from tests.llm.support import (
    collect_by_id,
    documents,
    make_hypothesis_settings,
    get_physical_plan,
)

RANDOM_BYTES = random.Random(1).randbytes(600)


def encode_der(tag: int, *contents: bytes) -> bytes:
    body = b"".join(contents)
    length = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2)
    return bytes([tag]) + length + body


def integers(*values: int) -> bytes:
    return b"".join(
        encode_der(2, value.to_bytes(value.bit_length() // 8 + 1)) for value in values
    )


def encode_ssh_strings(*strings: bytes) -> bytes:
    return b"".join(len(string).to_bytes(4) + string for string in strings)


def pem(label: str, data: bytes, headers: str = "") -> str:
    body = textwrap.fill(b64encode(data).decode(), 64)
    return f"-----BEGIN {label}-----\n{headers}{body}\n-----END {label}-----"


def make_jwt(header: object, signature_length: int) -> str:
    parts = (
        json.dumps(header).encode(),
        b'{"sub": "nobody"}',
        RANDOM_BYTES[:signature_length],
    )
    return ".".join(urlsafe_b64encode(part).decode().rstrip("=") for part in parts)


P, Q = 2**521 - 1, 2**607 - 1
ALGORITHM = encode_der(0x30, encode_der(6, bytes.fromhex("2b6570")))
PASSWORD_SCHEME = encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d")))
SSH_HEADER = (
    b"openssh-key-v1\0" + encode_ssh_strings(b"none", b"none", b"") + b"\0\0\0\1"
)
KEYS = {
    "rsa": encode_der(0x30, integers(0, P * Q, 65537, 3, P, Q, 5, 7, 11)),
    "dsa": encode_der(0x30, integers(0, 2 * P + 1, P, 4, 9, 13)),
    "curve": encode_der(
        0x30,
        integers(1),
        encode_der(4, RANDOM_BYTES[:32]),
        encode_der(0xA0, encode_der(6, RANDOM_BYTES[:8])),
    ),
    "wrapped": encode_der(
        0x30, integers(0), ALGORITHM, encode_der(4, encode_der(4, RANDOM_BYTES[:32]))
    ),
    "encrypted": encode_der(0x30, PASSWORD_SCHEME, encode_der(4, RANDOM_BYTES[:64])),
    "openssh": SSH_HEADER
    + encode_ssh_strings(RANDOM_BYTES[:51], b"same" * 2 + RANDOM_BYTES[:128]),
}
NON_PRIVATE_KEYS = {
    "noise": RANDOM_BYTES,
    "public": encode_der(0x30, ALGORITHM, encode_der(3, RANDOM_BYTES[:33])),
    "truncated": KEYS["rsa"][:-9],
    "wrong modulus": encode_der(0x30, integers(0, P * Q + 2, 65537, 3, P, Q, 5, 7, 11)),
    "inner overrun": encode_der(
        0x30, integers(0), ALGORITHM, encode_der(4, b"\x04\x40" + RANDOM_BYTES[:32])
    ),
    "wrong check": SSH_HEADER
    + encode_ssh_strings(RANDOM_BYTES[:51], b"not same" + RANDOM_BYTES[:128]),
}
ENCODINGS = {
    "pem": lambda data: pem("PRIVATE KEY", data),
    "pem in a string": lambda data: json.dumps(pem("PRIVATE KEY", data))[1:-1],
    "pem in base64": lambda data: b64encode(pem("PRIVATE KEY", data).encode()).decode(),
    "base64": lambda data: b64encode(data).decode(),
    "wrapped base64": lambda data: textwrap.fill(b64encode(data).decode(), 44),
    "base64 for urls": lambda data: urlsafe_b64encode(data).decode().rstrip("="),
    "hex": lambda data: data.hex().upper(),
}


def found(text: str, detectors=VALIDATED_SECRET_DETECTORS) -> list[tuple]:
    return [span[:3] for span in detect_spans(pa.array([text]), detectors)[0]]


def find_reference_spans(text: str) -> list[tuple]:
    """Find assignment, access key and hex spans using unoptimised reference regexes."""
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Z0-9+/_.=-]+)"""
    rules = {
        "assign": (assignment_pattern, 2, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_detects_private_keys_without_false_positives(encoding):
    for name, key in KEYS.items():
        encoded = ENCODINGS[encoding](key)
        assert found(f"clé: {encoded} ok") == [
            ("private_key", 5, 5 + len(encoded))
        ], name
    for name, data in NON_PRIVATE_KEYS.items():
        assert found(f"clé: {ENCODINGS[encoding](data)} ok") == [], name


def test_legacy_encrypted_pem_requires_whole_cipher_blocks():
    headers = f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{'0F' * 16}\n\n"
    assert len(found(pem("RSA PRIVATE KEY", RANDOM_BYTES[:320], headers))) == 1
    assert found(pem("RSA PRIVATE KEY", RANDOM_BYTES[:321], headers)) == []


def test_jwt_algorithm_must_match_signature_length():
    for algorithm, signature_length in [("HS256", 32), ("ES384", 96), ("RS256", 256)]:
        token = make_jwt({"alg": algorithm}, signature_length)
        assert found(f"Bearer {token}.") == [("signed_token", 7, 7 + len(token))]
    for header in [
        {"alg": "HS512"},
        {"alg": "none"},
        {"typ": "JWT"},
        {"alg": ["HS256"]},
    ]:
        assert found(make_jwt(header, 32)) == []


@make_hypothesis_settings(500)
@given(st.sampled_from(list(KEYS.values())), st.integers(0, 60), st.binary(max_size=4))
def test_corrupted_keys_do_not_raise(key, offset, replacement):
    assert is_private_key(key[:offset] + replacement + key[offset + 1 :]) in (
        True,
        False,
    )


TEXT_FRAGMENTS = [
    *" :='\"x-",
    "ToKen",
    "apikey",
    "ſecret",
    "abcdef",
    "0123456789ab",
    "AKIA",
    "ABCDEFGH",
]


@make_hypothesis_settings(2_000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join))
def test_optimised_patterns_match_reference(text):
    assert found(text, PATTERN_SECRET_DETECTORS) == find_reference_spans(text)


def test_rejected_assignment_is_not_rescanned():
    assert found("token=token: long-enough", PATTERN_SECRET_DETECTORS) == []


def test_overlapping_spans_are_redacted_with_single_mask(spark):
    texts = [
        f"é token = {'ab' * 12} end",
        f"use {make_jwt({'alg': 'HS256'}, 32)}",
        "nothing",
        None,
    ]
    redacted_df = redact_secrets(documents(spark, texts))
    rows = collect_by_id(redacted_df)
    redacted_texts = [rows[doc_id].text for doc_id in range(4)]
    assert redacted_texts == ["é [ASSIGN] end", "use [SIGNED_TOKEN]", "nothing", ""]
    assert [span[:3] for span in rows[0].spans] == [("assign", 2, 34), ("hex", 10, 34)]
    assert "Exchange" not in get_physical_plan(redacted_df)


def test_secret_spans_query_reports_reference_spans(spark, sample_dir, sample_texts):
    rows = collect_by_id(secret_spans(spark, sample_dir))
    assert rows.keys() == sample_texts.keys()
    for doc_id, text in sample_texts.items():
        spans = find_reference_spans(text)
        formatted_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert rows[doc_id][1:] == (
            *counts,
            hashlib.sha256(formatted_spans.encode()).hexdigest(),
            formatted_spans,
        )
