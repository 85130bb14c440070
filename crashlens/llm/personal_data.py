"""Detectors for personally identifiable information (PII), used in sanitisation."""

from __future__ import annotations

from collections.abc import Collection

import regex

from crashlens.llm.spans import Detector

_DOUBLED_DIGIT_SUMS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def _extract_digits(match: regex.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def _is_ip_address(match: regex.Match) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in match[0].split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(match: regex.Match) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        _DOUBLED_DIGIT_SUMS[digit] for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(match: regex.Match) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


# A match that fails at the start of a character run also fails anywhere inside it. (*SKIP) resumes
# after the run, which keeps the search linear on long unbroken strings.
_EMAIL = regex.compile(
    r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
_IP_ADDRESS = regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}")
_CARD_NUMBER = regex.compile(r"[0-9]++(?:[ -][0-9]++)*+")
_PHONE_NUMBER = regex.compile(r"\+[0-9][ ().0-9-]+[0-9]")

PII_DETECTORS = (
    Detector("email", "@", _EMAIL),
    Detector("ip", r"\.[0-9]+\.", _IP_ADDRESS, _is_ip_address),
    Detector("card", "(?:[0-9][ -]?){12}", _CARD_NUMBER, _is_card_number),
    Detector("phone", r"\+[0-9]", _PHONE_NUMBER, _is_phone_number),
)


def build_entity_detector(kind: str, names: Collection[str]) -> Detector:
    """Build a case-insensitive, whole-word detector for ``names``, such as people or diagnoses."""
    if not names or not all(names):
        raise ValueError("there must be names, and none may be empty")
    return Detector(
        kind, "", regex.compile(r"(?i)(?<!\w)\L<names>(?!\w)", names=list(names))
    )
