"""Normalization and fuzzy-matching keys for names and URLs."""

from __future__ import annotations

import string
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    concat,
    greatest,
    length,
    levenshtein,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sequence,
    sort_array,
    split,
    substr,
    transform,
    translate,
    trim,
    try_divide,
    xxhash64,
)


def name_key(name: Column | str) -> Column:
    """Normalize a name by lowercasing it, trimming it and collapsing repeated spaces."""
    return trim(regexp_replace(lower(name), " +", " "))


def site_key(website: Column | str) -> Column:
    """Normalize a URL by lowercasing it and stripping the scheme, a leading ``www.`` and trailing slashes."""
    return rtrim(
        regexp_replace(lower(website), r"\A(?:https?://)?(?:www\.)?", ""), lit("/")
    )


@cache
def _build_accent_table() -> tuple[str, str]:
    """Return the accented lowercase Latin letters and their corresponding ASCII base letters."""
    bases = {
        letter: unicodedata.normalize("NFD", letter)[0]
        for letter in map(chr, range(0xC0, 0x250))
    }
    ascii_bases = {
        letter: base
        for letter, base in bases.items()
        if letter.islower() and base.isascii()
    }
    return "".join(ascii_bases), "".join(ascii_bases.values())


def plain_words(name: Column | str) -> Column:
    """Tokenize a name into lowercase words, removing accents and punctuation."""
    unaccented = regexp_replace(
        translate(lower(name), *_build_accent_table()), r"\p{M}", ""
    )
    return regexp_extract_all(unaccented, lit(r"[\p{L}\p{N}]+"), 0)


def edit_similarity(left: Column | str, right: Column | str) -> Column:
    """Compute the normalized Levenshtein similarity, ``1 - distance / max length``; null if either input is null."""
    return 1 - try_divide(
        levenshtein(left, right), greatest(length(left), length(right))
    )


def typo_keys(name: Column) -> Column:
    """Build an array of blocking keys. Names that differ only by word order and one typo share at least one key.

    Each key is a hash of the name's sorted words after deleting at most one character.
    """

    def build_deletion_key(index: Column) -> Column:
        variant = concat(F.left(name, index), substr(name, index + 2))
        return xxhash64(sort_array(array_remove(split(variant, " "), "")))

    return array_distinct(transform(sequence(lit(0), length(name)), build_deletion_key))


def letter_signatures(text: Column | str) -> Column:
    """Build an array of three signatures, at least one of which is unchanged by any reordering plus one typo.

    The alphabet is split into three character classes, and each signature hashes the text's sorted characters
    from one class. A typo removes at most one character and adds at most one, so one class is always unaffected.
    """

    def build_signature(index: int, chars: str) -> Column:
        matching_chars = regexp_replace(text, f"[^{chars}]+", "")
        return xxhash64(lit(index), sort_array(split(matching_chars, "")))

    alphabet = string.ascii_lowercase + string.digits
    char_classes = (alphabet[0::3], alphabet[1::3], alphabet[2::3] + r"\x80-\x{10FFFF}")
    return array(
        *(build_signature(index, chars) for index, chars in enumerate(char_classes))
    )
