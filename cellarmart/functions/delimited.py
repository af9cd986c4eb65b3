"""Strict parsing of a single CSV line.

Spark's CSV parser tolerates stray quotes and padded numbers, and does not report why a line is
invalid. Per-line validation needs both strictness and error reasons, so these expressions split the fields.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import DataType, DoubleType, LongType, TimestampNTZType

# Represents null in unquoted files.
NULL_MARKER = r"\N"

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_TYPE_PATTERNS = {
    LongType(): r"[+-]?[0-9]++",
    DoubleType(): r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    TimestampNTZType(): r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def plain_fields(line: Column) -> Column:
    """Split a line on every comma, treating quotes as data. Empty fields and ``NULL_MARKER`` become null."""
    return transform(
        split(line, ",", -1), lambda text: when(~text.isin("", NULL_MARKER), text)
    )


def quoted_fields(line: Column) -> Column:
    """Split a line whose fields may be double-quoted. Empty fields become null.

    Returns null if the line has an unclosed quote or an unescaped (not doubled) quote inside a field.
    """
    fields = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD_PATTERN})"), 1)
    return when(
        line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        transform(fields, _unquote),
    )


def _unquote(text: Column) -> Column:
    unquoted = replace(text.substr(lit(2), length(text) - 2), lit('""'), lit('"'))
    return (
        when(text.isin("", '""'), None)
        .when(text.startswith('"'), unquoted)
        .otherwise(text)
    )


def parse_value(text: Column, data_type: DataType) -> Column:
    """Strictly cast ``text`` to ``data_type``, returning null if it is malformed, padded or out of range."""
    value = text.try_cast(data_type)
    if data_type not in _TYPE_PATTERNS:
        return value
    in_range = F.abs(value) < math.inf if data_type == DoubleType() else lit(True)
    return when(text.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z") & in_range, value)
