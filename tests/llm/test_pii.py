"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import documents, generate_edge_case_documents, read_sample_rows
from tests.support import get_sample_dir, to_sorted_tuples
from tripmart.llm import queries
from tripmart.llm.pii import BASE_KINDS, find_pii, find_pii_spans, redact_pii

CARD = "4111111111111111"
IBAN = "GB82 WEST 1234 5698 7654 32"
KEY = "9f86d081884c7d659a2feaa0c55a"
FRAGMENTS = [
    *"@.-_+ ()aé19",
    "255",
    "256",
    "007",
    "b@c.d",
    "1.2.3.4",
    "+1 555 010 0199",
    CARD,
]


def extract_digits(value):
    return re.sub(r"\D", "", value)


def passes_luhn_check(value):
    weighted = (
        int(digit) * (1 + index % 2)
        for index, digit in enumerate(extract_digits(value)[::-1])
    )
    return sum(int(digit) for number in weighted for digit in str(number)) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19
        and passes_luhn_check(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_base_spans_match_reference_regexes(text):
    base_spans = [span[:3] for span in find_pii_spans(text) if span.kind in BASE_KINDS]
    assert base_spans == reference_pii_spans(text)


@pytest.mark.parametrize(
    ("text", "kinds"),
    [
        (f"pay {CARD} now", ["card"]),
        (f"pay {CARD[:-1]}2 now", []),
        (f"{CARD} {CARD}", ["bank_card", "bank_card"]),
        ("3782 822463 10005 12/25", ["bank_card"]),
        (f"send it to {IBAN}.", ["iban"]),
        (f"send it to {IBAN.replace('82', '83')}.", []),
        ("call me on 555-010-0199", ["national_phone"]),
        ("we counted 555-010-0199", []),
        ("it was 219-09-9999", ["ssn"]),
        ("order 219-09-9999", []),
        ("ssn 666-09-9999", []),
        ("routing 123456780", ["routing_number"]),
        ("routing 123456781", []),
        ("from 2001:db8::7 at 12:30:45", ["ipv6"]),
        (f'api_key = "{KEY}"', ["secret"]),
        (f"commit {KEY}", []),
        ("Licensed under version 2.0 of 2004.", []),
    ],
)
def test_detection_uses_checksums_and_context(text, kinds):
    assert [span.kind for span in find_pii_spans(text)] == kinds


@pytest.mark.parametrize(
    "after", ["", " EUR", " 2024", " 50 euros", " SEPA ONLY", f" {IBAN}"]
)
@pytest.mark.parametrize(
    "account", [IBAN, "BE68 5390 0754 7034", "MT84 MALT 0110 0001 2345 MTLC AST0 01S"]
)
def test_checksum_determines_iban_span_end(account, after):
    text = f"to {account}{after}"
    ibans = [
        text[span.start : span.end]
        for span in find_pii_spans(text)
        if span.kind == "iban"
    ]
    assert ibans == ([account, IBAN] if IBAN in after else [account])


def test_context_adjusts_score_without_dropping_base_span():
    scores = [
        find_pii_spans(f"{word} 10.0.0.1")[0].score
        for word in ("version", "at", "server")
    ]
    assert scores == [0.4, 0.7, 1.0]


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "a@", "+1 ", "0 ", "a.b@c.de ", "AB12 "]
)
def test_adversarial_input_takes_linear_time(unit):
    start_time = time.process_time()
    find_pii_spans(unit * (200_000 // len(unit)) + "@")
    assert time.process_time() - start_time < 5


def test_redaction_changes_only_pii_spans(spark):
    pii_rows = [(900, f"😀 jo@mail.example, {CARD}!"), (None, "+1 10.20.30.40 ok")] * 2
    redacted_rows = [(900, "😀 [EMAIL], [CARD]!"), (None, "[PHONE] ok")] * 2
    result = redact_pii(documents(spark, generate_edge_case_documents() + pii_rows))
    assert to_sorted_tuples(result) == to_sorted_tuples(
        documents(spark, generate_edge_case_documents() + redacted_rows)
    )


def test_returns_code_point_offsets_for_every_row(spark):
    rows = [
        (1, "😀é a@b.cd"),
        (1, "😀é a@b.cd"),
        (2, None),
        (3, ""),
        (None, " " * 10**6 + "a@b.cd"),
    ]
    spans_df = find_pii(documents(spark, rows)).select("doc_id", "spans.start")
    assert to_sorted_tuples(spans_df) == [
        (1, [3]),
        (1, [3]),
        (2, []),
        (3, []),
        (None, [10**6]),
    ]
    assert find_pii(documents(spark, [])).collect() == []


def test_query_counts_and_hashes_base_spans(spark):
    result = queries.personal_data(spark, get_sample_dir("sf0.01"))
    rows_by_id = {row.doc_id: row for row in result.collect()}
    for doc_id, text in read_sample_rows("documents", "doc_id", "text", size="sf0.01"):
        spans, row = reference_pii_spans(text), rows_by_id[doc_id]
        span_strings = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert set(span_strings) <= set(row.spans.split(","))
