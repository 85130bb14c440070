"""Secret scanning with structural validation.

Matches of three simple patterns are reported directly. Base64 and hex strings are too common for
that, so they are decoded and reported only if the bytes parse as a private key or a signed token.
The scan makes one pass over the documents without a shuffle.
"""

from __future__ import annotations

from base64 import urlsafe_b64decode
from collections.abc import Sequence

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from crashlens.llm.arrays import map_texts
from crashlens.llm.columns import to_valid_utf8
from crashlens.llm.key_formats import is_private_key, is_signed_token
from crashlens.llm.spans import (
    REDACTION_TYPE,
    Detector,
    detect_spans,
    build_redactions,
    apply_redaction,
)

_SECRET_KEYWORDS = "password|passwd|secret|token|api_?key"
_ASSIGNMENT = regex.compile(
    rf"""(?ai)({_SECRET_KEYWORDS})["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)"""
)

# Encoded data, PEM-armoured or bare. Bare data may be line-wrapped, including by an escaped "\n".
_BASE64_CHAR = "[A-Za-z0-9+/_-]"
_LINE_BREAK = r"(?:\r?\n|(?:\\r)?\\n)[ \t]*+"
_ENCODED_BLOB = regex.compile(
    r"-----BEGIN (?P<label>[A-Z0-9 ]++)-----"
    r"(?P<cipher>[\s\\rn]++Proc-Type: 4,ENCRYPTED[\s\\rn]++DEK-Info: [A-Z0-9-]++,[0-9A-F]{16,32})?"
    r"(?P<body>[^-]++)-----END (?P=label)-----"
    rf"|(?<!{_BASE64_CHAR})(?P<body>{_BASE64_CHAR}{{40,}}+"
    rf"(?:{_LINE_BREAK}{_BASE64_CHAR}{{40,}}+)*+(?:{_LINE_BREAK}(?!-----){_BASE64_CHAR}++)?)={{0,2}}"
)
_NON_BASE64 = regex.compile(r"\\[rn]|[^A-Za-z0-9+/_-]")
_HEX_BYTES = regex.compile("(?:0x)?((?:[0-9A-Fa-f]{2}){20,}+)")

# A JSON object starts with "ey" or "ew" in base64.
_JWT_PATTERN = regex.compile(
    r"(?a)(?<![\w-])(?P<header>e[wy][\w-]++)\.[\w-]*+\.(?P<signature>[\w-]++)"
)


def _decode_base64(payload: str) -> bytes:
    """Decode unpadded standard or URL-safe base64, dropping a last character that fills no byte."""
    return urlsafe_b64decode(payload[: len(payload) - (len(payload) % 4 == 1)] + "==")


def _has_long_value(assignment: regex.Match) -> bool:
    return len(assignment[2]) >= 6


def _contains_private_key(encoded: regex.Match) -> bool:
    payload = _NON_BASE64.sub("", encoded["body"])
    hex_match = _HEX_BYTES.match(payload)
    decoded = bytes.fromhex(hex_match[1]) if hex_match else _decode_base64(payload)
    if encoded["cipher"]:
        return (
            encoded["label"].endswith("PRIVATE KEY")
            and len(decoded) >= 48
            and len(decoded) % 8 == 0
        )
    # Config files often embed an entire key file under a second layer of encoding.
    nested_matches = (
        _ENCODED_BLOB.finditer(decoded.decode("latin-1"))
        if decoded[:32].isascii()
        else ()
    )
    return is_private_key(decoded) or any(map(_contains_private_key, nested_matches))


def _is_signed_jwt(token: regex.Match) -> bool:
    return is_signed_token(
        _decode_base64(token["header"]), _decode_base64(token["signature"])
    )


PATTERN_SECRET_DETECTORS = (
    Detector("assign", f"(?i){_SECRET_KEYWORDS}", _ASSIGNMENT, _has_long_value),
    Detector("access", "AKIA", regex.compile("AKIA[A-Z0-9]{16,}")),
    Detector("hex", "[0-9a-f]{24}", regex.compile("[0-9a-f]{24,}")),
)
VALIDATED_SECRET_DETECTORS = (
    Detector(
        "private_key",
        f"-----BEGIN |{_BASE64_CHAR}{{40}}",
        _ENCODED_BLOB,
        _contains_private_key,
    ),
    Detector("signed_token", r"\.[\w-]{43}", _JWT_PATTERN, _is_signed_jwt),
)


def redact_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = PATTERN_SECRET_DETECTORS
    + VALIDATED_SECRET_DETECTORS,
) -> DataFrame:
    """Find and mask the secrets in every text.

    Returns every row, with ``text`` masked and a ``spans`` column holding each finding's kind,
    start and end in the original text, and mask. The kinds are ``assign`` (a password, secret,
    token or API key set to six or more characters), ``access`` (a cloud access key id), ``hex``
    (24 or more lower-case hex digits), ``private_key`` (PKCS #1, PKCS #8, SEC 1, DSA or OpenSSH)
    and ``signed_token`` (a JSON Web Signature). Spans of different kinds may overlap.

    Null text becomes empty, and duplicate rows are preserved. Other columns pass through, including
    nulls, but an existing ``spans`` column is overwritten. Empty input produces empty output.
    """

    def redact_texts(texts: pa.Array) -> pa.Array:
        return build_redactions(texts, detect_spans(texts, detectors))

    return apply_redaction(
        docs, map_texts(redact_texts, to_valid_utf8(), REDACTION_TYPE)
    )
