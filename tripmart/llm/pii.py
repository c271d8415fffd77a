"""Detect and redact personally identifiable information (PII).

A regex matches a candidate span, a validator such as a checksum verifies it, and context words
raise or lower its score. Every pattern runs in time linear in the text length.
"""

from __future__ import annotations

import ipaddress
import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce
from pyspark.sql.pandas.types import from_arrow_type

from tripmart.llm.arrays import segment_sums
from tripmart.llm.tasks import apply_text_udf
from tripmart.llm.texts import Texts

MIN_SCORE = 0.5
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
CONTEXT_WEIGHT = 0.3

# Context words that indicate a non-personal identifier, such as an order number.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "build checksum commit invoice isbn order serial sku version".split()
)

# Every PII kind contains one of these bytes, so texts without any can be skipped.
PREFILTER_BYTES = b"0123456789@"

SPAN_LIST = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
        }
    )
)


class Span(NamedTuple):
    """A PII match from ``start`` (inclusive) to ``end`` (exclusive), in code points."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """A detector for one kind of PII. The pattern's ``span`` group captures the candidate.

    If ``open_ended`` is set, a candidate may include trailing words. These are trimmed one at a
    time until it passes validation.
    """

    kind: str
    pattern: str
    confirms: Callable[[str], bool]
    score: float
    context_words: str
    open_ended: bool = False

    def confirmed_part(self, candidate: str) -> str:
        """Return the validated candidate, trimmed if open-ended, or an empty string if invalid."""
        while candidate and not self.confirms(candidate):
            candidate = candidate.rpartition(" ")[0] if self.open_ended else ""
        return candidate

    def find(self, text: str) -> Iterator[Span]:
        """Yield a scored span for each leftmost non-overlapping match that passes validation."""
        for match in re.finditer(self.pattern, text):
            if match["span"] and (validated := self.confirmed_part(match["span"])):
                start = match.start("span")
                end = start + len(validated)
                prefix = text[max(start - CONTEXT_BEFORE, 0) : start]
                context_end = end + CONTEXT_AFTER
                context = set(
                    re.findall(
                        r"[^\W\d_]+", f"{prefix} {text[end:context_end]}".lower()
                    )
                )
                has_keyword = bool(context.intersection(self.context_words.split()))
                score = self.score + CONTEXT_WEIGHT * (
                    has_keyword - bool(context & NEGATIVE_CONTEXT_WORDS)
                )
                yield Span(self.kind, start, end, round(min(score, 1), 2))


def _digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value: str) -> bool:
    """Return whether a card number has 12 to 19 digits and a valid Luhn checksum."""
    digits = _digits(value)[::-1]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def passes_mod_97(value: str) -> bool:
    """Return whether an IBAN has a valid length and mod-97 checksum."""
    account = value.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in account[4:] + account[:4])
    return 15 <= len(account) <= 34 and int(number) % 97 == 1


def _is_routing_number(value: str) -> bool:
    return (
        sum(digit * weight for digit, weight in zip(_digits(value), cycle([3, 7, 1])))
        % 10
        == 0
    )


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        return bool(_digits(value)) and not ipaddress.IPv6Address(value).is_reserved
    except ValueError:
        return False


def _is_phone(value: str) -> bool:
    return 9 <= len(_digits(value)) <= 15


def _is_social_security_number(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _looks_random(value: str) -> bool:
    return 2 <= len(_digits(value)) < len(value) and len(set(value)) >= 10


CARD_WORDS = "amex card credit debit mastercard payment visa"
PHONE_WORDS = "call cell fax mobile phone tel telephone"
HOST_WORDS = "address client host ip server"

# Spans of these kinds are reported regardless of score. The email pattern's second alternative
# consumes a non-address run in one step, instead of retrying from each of its characters.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?P<span>[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+",
        bool,
        0.9,
        "contact email mail write",
    ),
    Recognizer(
        "ip", r"(?<![0-9])(?P<span>[0-9]++(?:\.[0-9]++){3})", _is_ip, 0.7, HOST_WORDS
    ),
    Recognizer("card", r"(?P<span>[0-9](?:[ -]?[0-9])+)", passes_luhn, 0.8, CARD_WORDS),
    Recognizer(
        "phone", r"(?P<span>\+[0-9][ ().0-9-]+[0-9])", _is_phone, 0.7, PHONE_WORDS
    ),
)
BASE_KINDS = tuple(recognizer.kind for recognizer in BASE_RECOGNIZERS)

# These must meet the minimum score. The first two detect numbers adjacent to other digits. The
# IBAN pattern uses a lookahead, so a match that extends into the next IBAN doesn't consume it.
SCORED_RECOGNIZERS = (
    Recognizer(
        "bank_card",
        r"(?<![\w.])(?P<span>[0-9]{15,16}"
        r"|[0-9]{4}(?:(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{5}))\b",
        passes_luhn,
        0.6,
        CARD_WORDS,
    ),
    Recognizer(
        "national_phone",
        r"(?P<span>(?:\+1 ?)?\([0-9]{3}\) ?[0-9]{3}-[0-9]{4})\b",
        _is_phone,
        0.6,
        PHONE_WORDS,
    ),
    Recognizer(
        "national_phone",
        r"\b(?P<span>[0-9]{3,4}[ .-][0-9]{3,4}[ .-][0-9]{4})\b",
        _is_phone,
        0.3,
        PHONE_WORDS,
    ),
    Recognizer(
        "iban",
        r"\b(?=(?P<span>[A-Z]{2}[0-9]{2}"
        r"(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?))\b)",
        passes_mod_97,
        0.8,
        "account bank iban transfer",
        open_ended=True,
    ),
    Recognizer(
        "routing_number",
        r"\b(?P<span>[0-9]{9})\b",
        _is_routing_number,
        0.3,
        "aba bank routing",
    ),
    Recognizer(
        "ssn",
        r"\b(?P<span>[0-9]{3}-[0-9]{2}-[0-9]{4})\b",
        _is_social_security_number,
        0.5,
        "security social ssn taxpayer",
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])(?P<span>[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7})(?![\w:])",
        _is_ipv6,
        0.6,
        HOST_WORDS,
    ),
    Recognizer(
        "secret",
        r"(?P<span>[A-Za-z0-9_+/-]{20,})",
        _looks_random,
        0.3,
        "apikey bearer key password secret token",
    ),
)


def find_pii(documents: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` detected by ``find_pii_spans``.

    Each row's full text is scanned independently, including duplicate rows and rows with a null
    id, without a shuffle. Null or empty text has no spans. Other columns are ignored, and empty
    input returns no rows.
    """
    find_spans = partial(_span_lists, min_score=min_score)
    spans = apply_text_udf(
        documents.sparkSession, find_spans, from_arrow_type(SPAN_LIST).simpleString()
    )
    return documents.select("doc_id", spans.alias("spans"))


def redact_pii(documents: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. All rows are returned; texts
    without PII, null texts and other columns are unchanged.
    """
    redact = partial(_redact_batch, min_score=min_score)
    redacted = apply_text_udf(documents.sparkSession, redact, "string")
    return documents.withColumn("text", coalesce(redacted, "text"))


def find_pii_spans(text: str, min_score: float = MIN_SCORE) -> list[Span]:
    """Return the PII spans in a text, sorted by ``start`` with ties in recognizer order.

    All validated spans of the base kinds are included, even if they overlap. Any other span is
    included if it meets ``min_score`` and is not contained in a base span.
    """
    base_spans = [
        span for recognizer in BASE_RECOGNIZERS for span in recognizer.find(text)
    ]
    base_spans.sort(key=lambda span: span.start)
    starts = [span.start for span in base_spans]
    max_ends = list(accumulate((span.end for span in base_spans), max, initial=0))
    scored_spans = [
        span
        for recognizer in SCORED_RECOGNIZERS
        for span in recognizer.find(text)
        if span.score >= min_score
        and span.end > max_ends[bisect_right(starts, span.start)]
    ]
    return sorted(base_spans + scored_spans, key=lambda span: span.start)


def _iter_matches(
    column: pa.Array, min_score: float
) -> Iterator[tuple[int, str, list[Span]]]:
    """Yield the row index, text and spans for each text that contains PII."""
    texts = Texts.of(column)
    for row in np.flatnonzero(
        segment_sums(texts.among(PREFILTER_BYTES), texts.offsets)
    ):
        text = column[row].as_py()
        if spans := find_pii_spans(text, min_score):
            yield row, text, spans


def _span_lists(column: pa.Array, min_score: float) -> pa.Array:
    spans_by_row = {row: spans for row, _, spans in _iter_matches(column, min_score)}
    return pa.array(
        [spans_by_row.get(row, []) for row in range(len(column))], SPAN_LIST
    )


def _redact_batch(column: pa.Array, min_score: float) -> pa.Array:
    """Redact a batch, returning null for unchanged texts to avoid sending them back to the JVM."""
    redacted = {
        row: _redact_text(text, spans)
        for row, text, spans in _iter_matches(column, min_score)
    }
    return pa.array([redacted.get(row) for row in range(len(column))], pa.string())


def _redact_text(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
