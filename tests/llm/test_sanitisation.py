"""Test PII detection and sanitisation. All addresses, numbers and diagnoses are synthetic."""

from __future__ import annotations

import hashlib
import math
import re
import time
from graphlib import CycleError

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from crashlens.llm.personal_data import PII_DETECTORS, build_entity_detector
from crashlens.llm.queries import personal_data_spans
from crashlens.llm.sanitisation import SanitisationPolicy, sanitise
from crashlens.llm.spans import detect_spans
from tests.llm.support import (
    collect_by_id,
    documents,
    make_hypothesis_settings,
    generate_text,
)


def passes_luhn(digits: str) -> bool:
    values = [
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    ]
    return sum(value // 10 + value % 10 for value in values) % 10 == 0


def find_reference_spans(text: str) -> list[tuple]:
    """Find email, IP, card and phone spans using unoptimised reference regexes."""

    def extract_digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_pii_spans(text: str) -> list[tuple]:
    return [span[:3] for span in detect_spans(pa.array([text]), PII_DETECTORS)[0]]


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ("😀 ann@example.org.", [("email", 2, 17)]),
        ("a@b.c_d@e.f", [("email", 0, 5), ("email", 5, 11)]),
        ("10.0.0.255 10.0.0.256 999.1.2.3.4", [("ip", 0, 10)]),
        ("4111 1111 1111 1111, 4111 1111 1111 1112", [("card", 0, 19)]),
        ("+1 (202) 555-0100 or +1 555-0100", [("phone", 0, 17)]),
        ("1.2.3.4@example.org", [("email", 0, 19), ("ip", 0, 7)]),
    ],
)
def test_detects_expected_pii_spans(text, spans):
    assert detect_pii_spans(text) == spans


TEXT_FRAGMENTS = [
    *"a_@.-+( é09",
    "255",
    "256",
    "1.2.3",
    "@b.c",
    "4111111111111111",
    "+1202555",
    "0000",
]


@make_hypothesis_settings(2_000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_optimised_patterns_match_reference(text):
    assert detect_pii_spans(text) == find_reference_spans(text)


def test_long_unbroken_strings_are_scanned_in_linear_time():
    text = f"{'a' * 400_000} {'7' * 400_000} 1.2.3.{'9' * 5_000} {'1 ' * 100_000}x@example.org"
    start_time = time.perf_counter()
    assert [kind for kind, _, _ in detect_pii_spans(text)] == ["email"]
    assert time.perf_counter() - start_time < 10


@pytest.fixture(scope="module")
def corpus() -> list[str]:
    """Return three distinct texts sharing an email signature, followed by 60 texts without PII."""
    signature = "Zorblax, of Quillford clinic: ann@example.org"
    pii_texts = [f"{generate_text(('before', n), 40)} {signature}" for n in range(3)]
    clean_texts = [f"{generate_text(n, 30)} quiet clinic" for n in range(60)]
    return [*pii_texts, *clean_texts]


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_quasi_identifiers_are_generalised_if_sufficient_otherwise_removed(
    request, session, corpus
):
    rows = collect_by_id(sanitise(documents(request.getfixturevalue(session), corpus)))
    for doc_id in range(3):
        assert (
            rows[doc_id].text
            == f"{generate_text(('before', doc_id), 40)} , of qui* clinic: [EMAIL]"
        )
        redactions = [
            (s.kind, corpus[doc_id][s.start : s.end], s.mask)
            for s in rows[doc_id].spans
        ]
        assert redactions == [
            ("removed", "Zorblax", ""),
            ("generalised", "Quillford", "qui*"),
            ("email", "ann@example.org", "[EMAIL]"),
        ]
    assert all(
        (rows[n].text, rows[n].spans) == (corpus[n], []) for n in range(3, len(corpus))
    )


def test_threshold_is_information_content_divided_by_strictness(spark, corpus):
    texts = [*corpus, *(f"zorblax {generate_text(('else', n), 5)}" for n in range(9))]
    information_content = math.log2(72 / 3)
    pmi = math.log2(72 * 3 / (3 * 12))
    for factor, should_redact in [(1.01, True), (0.99, False)]:
        policy = SanitisationPolicy(strictness=factor * information_content / pmi)
        rows = collect_by_id(sanitise(documents(spark, texts), policy))
        assert ("Zorblax" not in rows[0].text) == should_redact
        assert rows[71].text == texts[71]


def test_name_is_redacted_regardless_of_distance_from_email(spark, corpus):
    pii_texts = [
        f"Zorblax {generate_text(('letter', n), 200)} ann@example.org" for n in range(3)
    ]
    rows = collect_by_id(sanitise(documents(spark, pii_texts + corpus[3:])))
    assert [tuple(rows[n].spans[0]) for n in range(3)] == [("removed", 0, 7, "")] * 3


def test_quasi_identifier_is_redacted_in_every_document_containing_its_entity(
    spark, corpus
):
    pii_text = f"Zorblax {generate_text('letter', 200)} ann@example.org"
    rows = collect_by_id(sanitise(documents(spark, [pii_text, *corpus])))
    assert not any("Zorblax" in row.text for row in rows.values())


def test_duplicate_documents_do_not_inflate_cooccurrence_counts(spark, corpus):
    rows = collect_by_id(sanitise(documents(spark, [corpus[0]] * 5 + corpus[3:])))
    assert [span.kind for span in rows[0].spans] == ["email"]


def test_name_in_long_shared_signature_is_redacted(spark, corpus):
    signature = f"{generate_text('greeting', 30)} Zorblax ann@example.org {generate_text('footer', 30)}"
    pii_texts = [f"{generate_text(('letter', n), 40)} {signature}" for n in range(3)]
    rows = collect_by_id(sanitise(documents(spark, pii_texts + corpus[3:])))
    assert not any("Zorblax" in row.text for row in rows.values())


@pytest.mark.parametrize(("session", "copies"), [("spark", 1), ("strained", 60)])
def test_entity_in_single_text_is_evaluated_and_duplicates_count_once(
    request, session, copies
):
    pii_texts = ["Zorblax of the clinic: ann@example.org"] * copies
    other_texts = ["Zorblax again"] * copies + [
        f"{generate_text(n, 9)} of the clinic" for n in range(400)
    ]
    rows = collect_by_id(
        sanitise(documents(request.getfixturevalue(session), pii_texts + other_texts))
    )
    assert [rows[n].text for n in sorted(rows)] == [
        " of the clinic: [EMAIL]"
    ] * copies + other_texts


def test_applies_custom_entity_list_and_taxonomy(spark):
    diagnosis_texts = [
        f"{generate_text(('case', n), 3)} Blue Fever needs zantrex" for n in range(2)
    ]
    other_texts = [f"{generate_text(n, 20)} needs aspirin" for n in range(40)]
    policy = SanitisationPolicy(
        detectors=[build_entity_detector("diagnosis", ["blue fever"])],
        broader={
            "zantrex": "antiviral",
            "antiviral": "medicine",
            "aspirin": "medicine",
        },
    )
    rows = collect_by_id(
        sanitise(documents(spark, diagnosis_texts + other_texts), policy)
    )
    assert rows[0].text.endswith(" [DIAGNOSIS] needs medicine")


def test_rejects_cyclic_taxonomy():
    with pytest.raises(CycleError):
        SanitisationPolicy(broader={"a": "b", "b": "a"})


def test_personal_data_spans_query_reports_reference_spans(
    spark, sample_dir, sample_texts
):
    rows = collect_by_id(personal_data_spans(spark, sample_dir))
    assert rows.keys() == sample_texts.keys()
    for doc_id, text in sample_texts.items():
        spans = find_reference_spans(text)
        formatted_spans = [":".join(map(str, span)) for span in spans]
        counts = map(
            [span[0] for span in spans].count, ("email", "ip", "card", "phone")
        )
        assert rows[doc_id][1:6] == (
            *counts,
            hashlib.sha256(",".join(formatted_spans).encode()).hexdigest(),
        )
        assert set(formatted_spans) <= set(rows[doc_id].spans.split(","))
        assert bool(rows[doc_id].spans) == bool(spans)
