"""Lists written as text, such as ``['Nuts, Salted', "Hunter's Pot"]`` or ``[2021, 'N.V.']``.

A list is a pair of brackets around comma-separated items, with optional spaces. An item is a run
of digits, or text in single or double quotes in which a backslash is an ordinary character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    isnull,
    lit,
    regexp_extract_all,
    rlike,
    transform,
    translate,
    when,
)

# Possessive quantifiers keep matching linear and avoid a JVM stack overflow on long lists.
_ITEM_PATTERN = r"""(?:[0-9]++|'[^']*+'|"[^"]*+")"""
_LIST_PATTERN = rf"\A *+\[ *+(?:{_ITEM_PATTERN} *+(?:, *+{_ITEM_PATTERN} *+)*+)?\] *+\z"
# Matches one item of a well-formed list and its leading delimiter. Group 2 captures the value.
_NEXT_ITEM_PATTERN = r"""[\[,] *+(['"]?)((?<=')[^']*+|(?<=")[^"]*+|[0-9]++)\1"""


def is_list(text: Column | str) -> Column:
    """Check whether ``text`` is a well-formed list. Returns null for null input."""
    return rlike(text, lit(_LIST_PATTERN))


def list_problem(text: Column | str) -> Column:
    """Return the error reason (``'null'`` or ``'malformed'``) for an invalid list, or null for a valid one."""
    return when(isnull(text), "null").when(~is_list(text), "malformed")


def parse_list_items(text: Column | str) -> Column:
    """Extract the list items without validation. ``text`` must be a well-formed list."""
    return regexp_extract_all(text, lit(_NEXT_ITEM_PATTERN), 2)


def parse_list(text: Column | str) -> Column:
    """Parse a list into a string array, keeping duplicates. Returns null for null or malformed input."""
    return when(is_list(text), parse_list_items(text))


def distinct_items(text: Column | str) -> Column:
    """Return the distinct items in order of first occurrence, or an empty array for null or malformed input."""
    return coalesce(array_distinct(parse_list(text)), array().cast("array<string>"))


def prefix_items(column: str) -> Column:
    """Prefix each distinct list item with the column name, so that grape and food values cannot collide."""
    return transform(
        distinct_items(column), lambda item: concat(lit(f"{column}="), item)
    )


def strip_brackets(text: Column | str) -> Column:
    """Remove all square brackets from ``text``, whether or not it is a well-formed list."""
    return translate(text, "[]", "")
