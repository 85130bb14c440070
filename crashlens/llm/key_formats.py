"""Structural checks that distinguish private keys and signed tokens from other encoded data."""

from __future__ import annotations

import json

_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_OPENSSH_MAGIC = b"openssh-key-v1\0"

# OID prefixes of the password-based encryption schemes in PKCS #5 and PKCS #12.
_PASSWORD_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)

# Signature lengths in bytes for the algorithms of RFC 7518 and RFC 8037.
_SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **dict.fromkeys(
        ("RS256", "RS384", "RS512", "PS256", "PS384", "PS512"), (128, 256, 384, 512)
    ),
}


def _read_bytes(data: memoryview, count: int) -> tuple[memoryview, memoryview]:
    if count > len(data):
        raise ValueError("a length reaches past the end of its container")
    return data[:count], data[count:]


def _parse_der_value(data: memoryview) -> tuple[int, memoryview, memoryview]:
    """Parse the first DER value and return its tag, its content and the remaining bytes."""
    (tag, length), data = _read_bytes(data, 2)
    if length >= 0x80:
        length_bytes, data = _read_bytes(data, length - 0x80)
        length = int.from_bytes(length_bytes)
    return tag, *_read_bytes(data, length)


def _parse_der_fields(data: memoryview) -> tuple[list[int], list[memoryview]]:
    """Parse all of ``data`` as consecutive DER values and return their tags and contents."""
    tags, contents = [], []
    while data:
        tag, content, data = _parse_der_value(data)
        tags.append(tag)
        contents.append(content)
    return tags, contents


def _is_der_key(data: memoryview) -> bool:
    tag, content, _ = _parse_der_value(data)
    tags, fields = _parse_der_fields(content) if tag == _SEQUENCE else ([], [])
    if tags == [_INTEGER] * 9:  # PKCS #1 RSA key
        version, modulus, _, _, p, q, *_ = map(int.from_bytes, fields)
        return version == 0 and modulus == p * q > 1
    if tags == [_INTEGER] * 6:  # DSA key
        version, p, q, *_ = map(int.from_bytes, fields)
        return version == 0 and q > 1 and p % q == 1
    if tags[:2] == [_INTEGER, _OCTETS]:  # SEC 1 elliptic-curve key
        return (
            fields[0] == b"\1"
            and 20 <= len(fields[1]) <= 66
            and set(tags[2:]) <= {0xA0, 0xA1}
        )
    if tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS]:  # PKCS #8 key, any algorithm
        algorithm_tags = _parse_der_fields(fields[1])[0]
        key_tags = _parse_der_fields(fields[2])[0]
        return (
            fields[0] in (b"\0", b"\1")
            and algorithm_tags[:1] == [_OBJECT_ID]
            and len(key_tags) == 1
        )
    if tags == [_SEQUENCE, _OCTETS]:  # Password-encrypted PKCS #8 key
        tag, scheme, _ = _parse_der_value(fields[0])
        return tag == _OBJECT_ID and bytes(scheme).startswith(_PASSWORD_SCHEMES)
    return False


def _read_ssh_string(data: memoryview) -> tuple[memoryview, memoryview]:
    length, data = _read_bytes(data, 4)
    return _read_bytes(data, int.from_bytes(length))


def _is_openssh_key(data: memoryview) -> bool:
    cipher, data = _read_ssh_string(data)
    _kdf_name, data = _read_ssh_string(data)
    _kdf_options, data = _read_ssh_string(data)
    num_keys, data = _read_bytes(data, 4)
    _public, data = _read_ssh_string(data)
    private, _ = _read_ssh_string(data)
    # Unless encrypted, the private section starts with two identical check integers.
    check_ok = cipher != b"none" or private[:4] == private[4:8]
    return (
        int.from_bytes(num_keys) == 1
        and len(private) > 8
        and len(private) % 8 == 0
        and check_ok
    )


def is_private_key(data: bytes) -> bool:
    """Check if ``data`` starts with a complete private key (not a public key or certificate)."""
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return _is_openssh_key(memoryview(data)[len(_OPENSSH_MAGIC) :])
        return _is_der_key(memoryview(data))
    except ValueError:
        return False


def is_signed_token(header: bytes, signature: bytes) -> bool:
    """Check if a JSON Web Signature names a known algorithm and has a valid length for it."""
    try:
        return len(signature) in _SIGNATURE_BYTES[json.loads(header)["alg"]]
    except (ValueError, LookupError, TypeError, RecursionError):
        return False
