"""Detect and redact plain or obfuscated PII: email addresses, IP addresses, card numbers and phone numbers.

The detectors run on both the original and the deobfuscated text. Spans found in the latter are mapped
back to source offsets. The running time is linear in the text length.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cellarmart.llm.disguises import OBFUSCATION_PATTERN, DeobfuscatedText
from cellarmart.llm.runtime import to_valid_utf8, with_computed_columns

PII_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Common card and phone number formats, used to separate a number from adjacent digits.
_FORMATTED_CARD = re.compile(
    r"[2-6](?<![0-9]{2})(?:[0-9]{13,18}|[0-9]{3}([ -])[0-9]{4}(?:\1[0-9]{4}){2})(?![0-9])"
)
_FORMATTED_PHONE = re.compile(r"\+[0-9](?:[ ().-]{0,2}[0-9]){9,14}?(?![.-]?[0-9])")

_SPAN_FIELDS = "kind: string, start: long, end: long, recovered: boolean"
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "recovered": pa.bool_(),
    }
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    recovered: bool = False


def find_personal_data(
    df: DataFrame, text_col: str = "text", spans_col: str = "spans"
) -> DataFrame:
    """Add ``spans_col`` with the ``kind``, ``start`` and exclusive ``end`` of each PII match, in code points.

    ``recovered`` flags matches that were obfuscated or adjacent to other digits. Spans are sorted by start, then
    in ``PII_KINDS`` order. Null or empty text has no spans, and long text is scanned in full. Rows are processed
    independently, including duplicates, and empty input gives empty output. An existing ``spans_col`` is replaced.
    """

    def detect_batch(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [
                    _find_spans(candidate) if candidate else []
                    for candidate in _prefilter_texts(texts)
                ],
                pa.list_(_SPAN_TYPE),
            )
        ]

    return with_computed_columns(
        df,
        detect_batch,
        f"`{spans_col}` array<struct<{_SPAN_FIELDS}>>",
        to_valid_utf8(text_col),
    )


def redact_personal_data(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace every span detected by ``find_personal_data`` with a placeholder such as ``<EMAIL>``.

    Overlapping spans share the first span's placeholder. Nulls and all other text, rows and columns are preserved.
    """

    def redact_batch(texts: pa.Array) -> list[pa.Array]:
        redacted = [
            candidate and _redact_text(candidate)
            for candidate in _prefilter_texts(texts)
        ]
        return [pc.coalesce(pa.array(redacted, texts.type), texts)]

    return with_computed_columns(
        df, redact_batch, f"`{text_col}` string", to_valid_utf8(text_col)
    )


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    """Replace texts that cannot contain PII (the common case) with ``None``."""
    return pc.if_else(
        pc.match_substring_regex(texts, f"[0-9@]|{OBFUSCATION_PATTERN}"), texts, None
    ).to_pylist()


def _find_spans(text: str) -> list[Span]:
    plain_spans = list(_detect(text))
    ranges_by_kind = {
        kind: [(span.start, span.end) for span in plain_spans if span.kind == kind]
        for kind in PII_KINDS
    }
    deobfuscated = DeobfuscatedText(text)
    deobfuscated_spans = (
        plain_spans if deobfuscated.text == text else _detect(deobfuscated.text)
    )
    recovered_spans = set()
    for span in (*deobfuscated_spans, *_detect_formatted_numbers(deobfuscated.text)):
        start, end = deobfuscated.source_span(span.start, span.end)
        insertion_index = bisect_right(ranges_by_kind[span.kind], (start, len(text)))
        if (
            not insertion_index
            or ranges_by_kind[span.kind][insertion_index - 1][1] < end
        ):
            recovered_spans.add(Span(span.kind, start, end, True))
    return sorted(
        [*plain_spans, *recovered_spans],
        key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end),
    )


def _redact_text(text: str) -> str:
    parts, cursor = [], 0
    for span in _find_spans(text):
        if span.start >= cursor:
            parts += text[cursor : span.start], f"<{span.kind.upper()}>"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _detect(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each PII kind, skipping those that fail validation."""
    yield from _find_emails(text)
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _DIGIT_RUN, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        yield from (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _detect_formatted_numbers(text: str) -> Iterator[Span]:
    """Match card and phone numbers by format, since ``_detect`` drops matches that extend into an adjacent number."""
    yield from (
        Span("card", *match.span())
        for match in _FORMATTED_CARD.finditer(text)
        if _is_card(match[0])
    )
    yield from (
        Span("phone", *match.span()) for match in _FORMATTED_PHONE.finditer(text)
    )


def _find_emails(text: str) -> Iterator[Span]:
    """Find email addresses by scanning left from each "@". A forward search would be quadratic on long words."""
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            search_start = domain.end()
        else:
            search_start = domain.start() + 1


def _is_ip(candidate: str) -> bool:
    octets = (octet.lstrip("0") for octet in candidate.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(candidate: str) -> bool:
    """Return whether the candidate has 14 to 19 digits and a valid Luhn checksum."""
    digits = [
        int(character) for character in reversed(candidate) if character.isdigit()
    ]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 14 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone(candidate: str) -> bool:
    return 10 <= sum(map(str.isdigit, candidate)) <= 15
