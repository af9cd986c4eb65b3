"""Strict parsing of downloaded payloads, each expected to be a single JSON array of objects."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    create_map,
    floor,
    forall,
    from_json,
    get,
    get_json_object,
    isnotnull,
    lit,
    map_from_entries,
    map_keys,
    regexp_replace,
    size,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_TAIL_PATTERN = r'((?:[^"\\]++|\\.)*+")'
_MARKER = "~"


def _payload_checksum(payload: Column) -> Column:
    return xxhash64(payload).cast("string")


def _wrap_with_checksum(payload: Column) -> Column:
    """Wrap the payload in a two-element JSON array whose second element holds its checksum.

    Spark's JSON parsers stop after the first value and ignore trailing content. Finding the checksum
    in the second element confirms that the payload was exactly one JSON value.
    """
    return concat(
        lit("["), payload, lit(',[{"seal":'), _payload_checksum(payload), lit("}]]")
    )


def record_count(payload: Column) -> Column:
    """Count the objects in the payload. Returns null unless it is one complete array containing only objects.

    No record fields are read, because Spark ignores syntax errors in the fields that it reads.
    """

    def count_if_valid(parts: Column) -> Column:
        records = get(parts, 0)
        checksum = get(get(parts, 1), 0)["seal"]
        return when(
            (checksum == _payload_checksum(payload)) & forall(records, isnotnull),
            size(records),
        )

    parts = from_json(
        _wrap_with_checksum(payload),
        "array<array<struct<seal:string>>>",
        _STRICT_JSON_OPTIONS,
    )
    # Bind the result to a lambda argument so the payload is parsed once, however often it is referenced.
    return transform(array(parts), count_if_valid)[0]


def json_records(payload: Column, fields: Iterable[str] | None = None) -> Column:
    """Parse the payload into an array of records. Returns null if its ``record_count`` is null.

    Each record is a struct of ``fields`` if given, otherwise a map of all its fields. Decode the values with
    ``json_value`` and ``json_kind``. All values are read as strings, so a type mismatch cannot corrupt a record.
    JSON strings are prefixed with a marker before parsing to distinguish them from other JSON types.
    """
    marked = regexp_replace(payload, f'"{_STRING_TAIL_PATTERN}', f'"{_MARKER}$1')
    if fields:
        parsed = from_json(
            marked, _records_schema(_MARKER + name for name in fields)
        ).cast(_records_schema(fields))
    else:
        parsed = transform(
            from_json(marked, "array<map<string,string>>"), _strip_key_markers
        )
    return when(record_count(payload).isNotNull(), parsed)


def _records_schema(fields: Iterable[str]) -> ArrayType:
    return ArrayType(StructType([StructField(name, StringType()) for name in fields]))


def _strip_key_markers(record: Column) -> Column:
    keys = array_distinct(map_keys(record))
    return map_from_entries(
        transform(keys, lambda key: struct(_strip_marker(key), record[key]))
    )


def _strip_marker(text: Column) -> Column:
    return substr(text, lit(len(_MARKER) + 1))


def classify_payload_error(payload: Column) -> Column:
    """Classify a payload with a null ``record_count`` as ``'empty'``, ``'malformed'`` or ``'not_records'``."""
    trailer = get(
        from_json(_wrap_with_checksum(payload), "array<string>", _STRICT_JSON_OPTIONS),
        1,
    )
    return (
        when(payload.isNull() | payload.rlike(r"(?U)\A\s*+\z"), "empty")
        .when(
            get_json_object(trailer, "$[0].seal") == _payload_checksum(payload),
            "not_records",
        )
        .otherwise("malformed")
    )


def json_kind(value: Column) -> Column:
    """Return the JSON type: ``'number'``, ``'string'``, ``'boolean'``, ``'array'`` or ``'object'``; null for null."""
    json_types = {
        _MARKER: "string",
        "t": "boolean",
        "f": "boolean",
        "[": "array",
        "{": "object",
    }
    type_by_first_char = create_map(
        *(lit(text) for entry in json_types.items() for text in entry)
    )
    return when(
        value.isNotNull(),
        coalesce(type_by_first_char[substring(value, 1, 1)], lit("number")),
    )


def json_value(value: Column, data_type: DataType) -> Column:
    """Cast a ``json_records`` field. Numeric types accept only JSON numbers, and integral types only whole numbers."""
    if isinstance(data_type, IntegralType):
        decimal = value.try_cast("decimal(38,18)")
        return coalesce(
            value.try_cast(data_type),
            when(decimal == floor(decimal), decimal.try_cast(data_type)),
        )
    if isinstance(data_type, NumericType):
        return value.try_cast(data_type)
    unmarked_json = regexp_replace(value, f'"{_MARKER}{_STRING_TAIL_PATTERN}', '"$1')
    return when(value.startswith(_MARKER), _strip_marker(value)).otherwise(
        unmarked_json
    )
