"""Transducers that deobfuscate identifiers and track character offsets back to the source text."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import regex

# The words for the digits 0 to 9 in English, German, French and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
# The words for "@" and "." in the same languages.
AT_NAMES = "at|arobase|arroba"
DOT_NAMES = "dot|punkt|point|punto"
# Unbracketed, these words are common in prose, so they only match in a domain that ends in one of these TLDs.
COMMON_TLDS = "com|org|net|edu|gov|info|biz|dev|example|test|au|ca|ch|co|de|es|eu|fr|io|nl|ru|uk|us"
# Cyrillic letters, Greek letters and punctuation, paired with their ASCII lookalikes.
HOMOGLYPHS = (
    ("авеіјкмнорстухѕАВЕІЈКМНОРСТУХЅ", "abeijkmhopctyxsABEIJKMHOPCTYXS"),
    ("αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aikvopuABEZHIKMNOPTYX"),
    ("‐‑‒–−。", "-----."),
)

_DIGITS_BY_NAME = {
    name: str(digit)
    for names in DIGIT_NAMES
    for digit, name in enumerate(names.split())
} | {"oh": "0"}
_HOMOGLYPH_TO_ASCII = {
    glyph: char
    for glyphs, chars in HOMOGLYPHS
    for glyph, char in zip(glyphs, chars, strict=True)
}

_DIGIT_NAME = f"(?:{'|'.join(_DIGITS_BY_NAME)})"
# Anything but ASCII and the accented Latin letters.
_UNUSUAL_CHARACTER = "[^\\x00-\\x7fÀ-įĲ-ž]"
_OPEN, _CLOSE = r"[\[({<]", r"[\])}>]"
_DOMAIN_LABEL = "[A-Za-z0-9-]++"

# Prefilter in RE2 syntax: the transducers can only reveal an identifier in a text that matches it.
OBFUSCATION_PATTERN = "|".join(
    (
        _UNUSUAL_CHARACTER,
        rf"(?i:{_OPEN} ?at ?{_CLOSE}|arobase|arroba)| AT ",
        rf"(?i:(?:{DOT_NAMES}|{_OPEN} ?\.)\W{{1,3}}(?:{COMMON_TLDS})\b)",
        rf"(?i:{_DIGIT_NAME}\W+(?:(?:{DOT_NAMES})\W+)?{_DIGIT_NAME})",
    )
)


class Alignment:
    """Tracks one transducer's edits to map spans of its output back to its input."""

    def __init__(self):
        self._starts = [0]
        self._edits = [(0, 0, 0)]

    def record(self, source_start: int, source_end: int, length: int) -> None:
        """Record that a source span was replaced by ``length`` characters. Edits must be recorded in order."""
        last_end, _, last_source_end = self._edits[-1]
        self._starts.append(last_end + source_start - last_source_end)
        self._edits.append((self._starts[-1] + length, source_start, source_end))

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        return self._source_of(start)[0], self._source_of(end - 1)[1]

    def _source_of(self, pos: int) -> tuple[int, int]:
        end, source_start, source_end = self._edits[bisect_right(self._starts, pos) - 1]
        return (
            (source_start, source_end)
            if pos < end
            else (source_end + pos - end, source_end + pos - end + 1)
        )


@dataclass(frozen=True)
class Transducer:
    """Replaces every match of ``pattern`` with ``rewrite(match)``."""

    pattern: re.Pattern | regex.Pattern
    rewrite: Callable[[re.Match], str]

    def __call__(self, text: str) -> tuple[str, Alignment]:
        alignment = Alignment()

        def replace(match: re.Match) -> str:
            replacement = self.rewrite(match)
            if len(replacement) != len(match[0]):
                alignment.record(*match.span(), len(replacement))
            return replacement

        return self.pattern.sub(replace, text), alignment


@lru_cache(maxsize=1 << 16)
def _normalize_character(character: str) -> str:
    """Return the character's ASCII equivalent, or the character itself if it has none."""
    if character.isdecimal():
        return str(unicodedata.decimal(character))
    normalized = _HOMOGLYPH_TO_ASCII.get(character) or unicodedata.normalize(
        "NFKC", character
    )
    return normalized if len(normalized) == 1 and normalized.isascii() else character


def _make_transducer(
    pattern: str, rewrite: str | Callable[[re.Match], str]
) -> Transducer:
    return Transducer(
        re.compile(pattern, re.IGNORECASE),
        rewrite if callable(rewrite) else lambda _: rewrite,
    )


def _bracketed_pattern(alternatives: str) -> str:
    return rf" ?{_OPEN} ?(?:{alternatives}) ?{_CLOSE} ?"


_BRACKETED_DOT = _bracketed_pattern(rf"{DOT_NAMES}|\.")
_SPELLED_DOT = f"(?:{_BRACKETED_DOT}| (?:{DOT_NAMES}) )"
_ANY_DOT = rf"(?:{_SPELLED_DOT}|\.)"
# A domain has at most 127 labels, which also bounds the lookahead.
_DOMAIN_LABELS = f"(?:{_DOMAIN_LABEL}{_ANY_DOT}){{0,125}}"
_DIGIT_SEPARATOR = "(?:, |[ -])"
# A standalone "one" is prose. Only match it next to another spelled-out digit or dot, or inside a number.
_SPELLED_DIGIT = regex.compile(
    rf"\b({_DIGIT_NAME})\b(?:{_DIGIT_SEPARATOR}(?={_DIGIT_NAME}\b)|(?={_SPELLED_DOT})"
    rf"|(?<=(?:\b{_DIGIT_NAME}{_DIGIT_SEPARATOR}|{_SPELLED_DOT})\1)|(?<=(?:[0-9+]|\bplus)[ -]?\1)(?=[ -][0-9(]))",
    regex.IGNORECASE,
)

TRANSDUCERS = (
    # Strip soft hyphens and zero-width characters.
    _make_transducer(r"[\xad\u200b-\u200f\u2060\ufeff]+", ""),
    Transducer(
        re.compile(f"{_UNUSUAL_CHARACTER}+"),
        lambda match: "".join(map(_normalize_character, match[0])),
    ),
    Transducer(
        _SPELLED_DIGIT, lambda match: _DIGITS_BY_NAME.get(match[1].lower(), match[0])
    ),
    _make_transducer(r"\bplus ?(?=[0-9])", "+"),
    _make_transducer(_bracketed_pattern(f"{AT_NAMES}|@"), "@"),
    # Lowercase "at" needs a spelled-out dot other than "point", to skip "look at example.com" and "at which point UK".
    _make_transducer(
        rf" at (?={_DOMAIN_LABELS}{_DOMAIN_LABEL}(?:{_BRACKETED_DOT}| dot | punkt )(?:{COMMON_TLDS})\b)",
        "@",
    ),
    _make_transducer(
        rf" (?:@|(?-i:AT(?= [a-z]))|arobase|arroba) (?={_DOMAIN_LABEL}{_ANY_DOT}{_DOMAIN_LABELS}(?:{COMMON_TLDS})\b)",
        "@",
    ),
    # An unbracketed "dot" matches between digits, in a domain, and in the local part of an email address.
    _make_transducer(
        rf"{_BRACKETED_DOT}|(?<=[0-9]) (?:{DOT_NAMES}) (?=[0-9])"
        rf"| (?:{DOT_NAMES}) (?={_DOMAIN_LABELS}(?:{_DOMAIN_LABEL}@|(?:{COMMON_TLDS})\b))",
        ".",
    ),
)


class DeobfuscatedText:
    """The result of applying all transducers to a text, with offset mappings back to the source."""

    def __init__(self, source: str):
        self.text = source
        self._alignments = []
        for transducer in TRANSDUCERS:
            self.text, alignment = transducer(self.text)
            self._alignments.append(alignment)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the deobfuscated text back to the source text."""
        for alignment in reversed(self._alignments):
            start, end = alignment.source_span(start, end)
        return start, end
