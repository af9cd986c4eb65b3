"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

from cellarmart.llm import queries
from cellarmart.llm.personal_data import (
    PII_KINDS,
    find_personal_data,
    redact_personal_data,
)
from tests.llm.support import DOCUMENTS_SCHEMA, read_document_texts
from tests.support import assert_rows_equal, create_df

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
OBFUSCATED_EXAMPLES = [
    ("email", "ada [at] example [dot] org"),
    ("email", "ada(AT)mail.example.museum"),
    ("email", "ada dot king at mail dot example dot com"),
    ("email", "ada @ example.org"),
    ("email", "ada AT example.org"),
    ("email", "ada@example[.]org"),
    ("email", "ada arroba example punto es"),
    (
        "email",
        "\N{CYRILLIC SMALL LETTER A}da\N{FULLWIDTH COMMERCIAL AT}ex\N{CYRILLIC SMALL LETTER A}mple.org",
    ),
    ("email", "a\N{ZERO WIDTH SPACE}da@exam\N{SOFT HYPHEN}ple.org"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "one nine two dot zero dot two dot Seven"),
    ("card", "４１１１ １１１１ １１１１ １１１１"),
    ("card", "four one one one 1111 1111 one-one-one-one"),
    ("phone", "plus one two oh two five five five zero one four three"),
    ("phone", "+\N{MATHEMATICAL BOLD DIGIT ONE} 202 fünf fünf fünf ٠١٤٣"),
]


def is_valid_match(kind: str, matched_text: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", matched_text)]
    if kind == "card":
        luhn_digits = "".join(
            str(digit * (1 + position % 2))
            for position, digit in enumerate(reversed(digits))
        )
        return 14 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    if kind == "ip":
        return max(map(int, matched_text.split("."))) <= 255
    return kind == "email" or 10 <= len(digits) <= 15


def plain_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid_match(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def find_spans(spark, texts: list) -> list[list]:
    return [
        row.spans
        for row in find_personal_data(
            create_df(spark, DOCUMENTS_SCHEMA, enumerate(texts))
        )
        .sort("doc_id")
        .collect()
    ]


def test_query_returns_counts_and_digests_of_plain_matches(spark, medium_dir):
    expected = []
    texts = dict(read_document_texts(medium_dir))
    for doc_id, text in texts.items():
        spans = plain_spans(text)
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *(sum(span[0] == kind for span in spans) for kind in PII_KINDS),
                digest,
            )
        )
    actual = queries.personal_data_spans(spark, medium_dir).collect()
    assert_rows_equal([row[:6] for row in actual], expected)
    for row in actual:
        text, raw_spans = texts[row.doc_id], re.findall(
            "([a-z]+):([0-9]+):([0-9]+)", row.spans
        )
        spans = [(kind, int(start), int(end)) for kind, start, end in raw_spans]
        assert set(spans) >= set(plain_spans(text))
        # These texts contain no obfuscated PII, so any recovered span must match a plain pattern in isolation.
        assert all(
            (kind, 0, end - start) in plain_spans(text[start:end])
            for kind, start, end in spans
        )


def test_plain_spans_match_reference_patterns_on_random_text(spark):
    rng = random.Random(0)
    parts = [
        *"a@@..+- ()0é𝕏",
        "b.c",
        "1.",
        "255",
        "256",
        "0007",
        "4111111111111111",
        "+1 202 555 0143",
        " at ",
    ]
    texts = ["".join(rng.choices(parts, k=25)) for _ in range(4000)]
    actual = [
        [span[:3] for span in spans if not span.recovered]
        for spans in find_spans(spark, texts)
    ]
    assert actual == list(map(plain_spans, texts))
    assert {span[0] for spans in actual for span in spans} == set(PII_KINDS)


def test_obfuscated_pii_maps_to_original_offsets(spark):
    for prefix in "Write to: ", "😀 seven\N{ZERO WIDTH JOINER} [dot] ｘ; ":
        actual = find_spans(
            spark,
            [f"{prefix}{obfuscated}; thanks" for _, obfuscated in OBFUSCATED_EXAMPLES],
        )
        assert actual == [
            [(kind, len(prefix), len(prefix + obfuscated), True)]
            for kind, obfuscated in OBFUSCATED_EXAMPLES
        ]


def test_no_false_positives_in_prose(spark):
    prose = [
        "Look at example.com at noon, at which point UK offices are shut.",
        "One or two of the three, plus four more, came at five on the dot.",
        "Version 2.0.1 of 2024-03-01 costs 1 234 567 and 999.1.1.1 is no address.",
        "Это обычный текст.",
        "La commande 411111111111111 un jour.",
    ]
    assert find_spans(spark, prose) == [[]] * len(prose)


def test_redacts_adjacent_and_overlapping_pii(spark):
    rows = [
        (1, "Call +1 (202) 555-0143 4111111111111111 now"),
        (2, "From 192.0.2.17 4111 1111 1111 1111."),
        (3, "é 192.0.2.17@example.org é ada [at] example [dot] org"),
        (4, None),
        (4, None),
        (None, ""),
        (5, "Nothing but 1 digit"),
    ]
    expected = [
        (1, "Call <PHONE> <CARD> now"),
        (2, "From <IP> <CARD>."),
        (3, "é <EMAIL> é <EMAIL>"),
        *rows[3:],
    ]
    assert_rows_equal(
        redact_personal_data(create_df(spark, DOCUMENTS_SCHEMA, rows)), expected
    )


def test_detects_pii_at_end_of_long_adversarial_texts(spark):
    prefixes = [
        "a" * 10**6,
        "7" * 10**6,
        "@a" * 10**5,
        "+1" + " " * 10**6,
        "a at " * 10**5,
        "one " * 10**5,
    ]
    prefixes += ["a dot " * 10**4, "1." * 3 + "." * 10**6]
    actual = find_spans(spark, [f"{prefix}; ada@example.org" for prefix in prefixes])
    assert actual == [
        [("email", len(prefix) + 2, len(prefix) + 17, False)] for prefix in prefixes
    ]


def test_handles_column_name_collisions_and_empty_input(spark):
    df = create_df(spark, "spans int, text string, `a.b` int", [(1, None, 2)])
    assert find_personal_data(df).collect() == [([], None, 2)]
    assert find_personal_data(df.limit(0)).collect() == []
