"""Normalize JSON or typed records in various prompt, instruction and message layouts to canonical turns.

A layout declares which fields of a record contain its turns. A record's *fingerprint* is the hash of its nested field
paths, and a lookup table maps each fingerprint to a layout. Only built-in Spark functions are used.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    create_map,
    flatten,
    from_json,
    is_variant_null,
    lit,
    map_entries,
    map_filter,
    nullif,
    posexplode,
    sha2,
    sort_array,
    struct,
    to_variant_object,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import VariantType

# Alternative names that datasets use for the user and assistant roles.
ROLE_ALIASES = {
    "human": "user",
    "prompter": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}

# Maximum object nesting depth when collecting field paths.
_MAX_PATH_DEPTH = 3


def _get_field(value: Column, path: str, data_type: str = "string") -> Column:
    return try_variant_get(value, f"$.{path}", data_type)


def _build_turn(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )


@dataclass(frozen=True)
class FixedRoleTurn:
    """A turn with a fixed ``role``, whose text is the non-empty ``fields`` joined by blank lines.

    An ``optional`` turn is omitted if its text is empty.
    """

    role: str
    fields: Sequence[str]
    optional: bool = False

    def paths(self) -> dict[str, bool]:
        """Map each field path this turn reads to whether it is required."""
        return {
            path: index == 0 and not self.optional
            for index, path in enumerate(self.fields)
        }

    def turns(self, record: Column) -> Column:
        text = concat_ws(
            "\n\n", *(nullif(_get_field(record, path), lit("")) for path in self.fields)
        )
        turns = array(_build_turn(lit(self.role), text))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class Message:
    """A single-turn record. ``role`` and ``text`` name the fields to read."""

    role: str
    text: str

    def paths(self) -> dict[str, bool]:
        return {self.role: True, self.text: True}

    def turns(self, record: Column) -> Column:
        return array(
            _build_turn(_get_field(record, self.role), _get_field(record, self.text))
        )


@dataclass(frozen=True)
class Messages:
    """An array of turns in the field named by ``within``, with roles normalized using ``ROLE_ALIASES``.

    If ``part`` is set, the text may also be an array of objects whose values for that field are concatenated.
    """

    within: str
    role: str
    text: str
    part: str | None = None

    def paths(self) -> dict[str, bool]:
        fields = [
            self.role,
            self.text,
            *([f"{self.text}[].{self.part}"] if self.part else []),
        ]
        return {f"{self.within}[].{field}": True for field in fields}

    def turns(self, record: Column) -> Column:
        aliases = create_map(
            *(lit(name) for alias in ROLE_ALIASES.items() for name in alias)
        )

        def parse_message(message: Column) -> Column:
            role = _get_field(message, self.role)
            text = _get_field(message, self.text)
            if self.part:
                content_parts = _get_field(message, self.text, "array<variant>")
                text = coalesce(
                    array_join(
                        transform(
                            content_parts, lambda part: _get_field(part, self.part)
                        ),
                        "",
                    ),
                    text,
                )
            return _build_turn(coalesce(try_element_at(aliases, role), role), text)

        return transform(
            _get_field(record, self.within, "array<variant>"), parse_message
        )


@dataclass(frozen=True)
class Layout:
    """A named mapping from record fields to turns. Turns are read from ``sources`` in order."""

    name: str
    sources: Sequence[FixedRoleTurn | Message | Messages]

    def paths(self) -> dict[str, bool]:
        return {
            path: is_required
            for source in self.sources
            for path, is_required in source.paths().items()
        }

    def fingerprints(self) -> Iterator[str]:
        """Yield a fingerprint for the required paths combined with each subset of the optional paths."""
        required_paths = [
            path for path, is_required in self.paths().items() if is_required
        ]
        optional_paths = [path for path in self.paths() if path not in required_paths]
        for size in range(len(optional_paths) + 1):
            for subset in combinations(optional_paths, size):
                yield hashlib.sha256(
                    "\n".join(sorted([*required_paths, *subset])).encode()
                ).hexdigest()


_SYSTEM_TURN = FixedRoleTurn("system", ["system"], optional=True)

LAYOUTS = (
    Layout("turn", [Message("role", "text")]),
    Layout("message", [Message("role", "content")]),
    Layout(
        "prompt and completion",
        [
            _SYSTEM_TURN,
            FixedRoleTurn("user", ["prompt"]),
            FixedRoleTurn("assistant", ["completion"]),
        ],
    ),
    Layout(
        "prompt and response",
        [
            _SYSTEM_TURN,
            FixedRoleTurn("user", ["prompt"]),
            FixedRoleTurn("assistant", ["response"]),
        ],
    ),
    Layout(
        "instruction and output",
        [
            _SYSTEM_TURN,
            FixedRoleTurn("user", ["instruction", "input"]),
            FixedRoleTurn("assistant", ["output"]),
        ],
    ),
    Layout(
        "instruction and response",
        [
            FixedRoleTurn("user", ["instruction", "context"]),
            FixedRoleTurn("assistant", ["response"]),
        ],
    ),
    Layout(
        "question and answer",
        [
            _SYSTEM_TURN,
            FixedRoleTurn("user", ["question", "context"]),
            FixedRoleTurn("assistant", ["answer"]),
        ],
    ),
    Layout("messages", [_SYSTEM_TURN, Messages("messages", "role", "content")]),
    Layout(
        "messages in parts",
        [_SYSTEM_TURN, Messages("messages", "role", "content", part="text")],
    ),
    Layout("conversations", [_SYSTEM_TURN, Messages("conversations", "from", "value")]),
)


def as_record(*columns: Column | str, keep_nulls: bool = True) -> Column:
    """Combine typed columns into a variant record. Use ``keep_nulls=False`` if a table mixes several layouts.

    Spark rejects variants larger than 128 MB, so an oversized record fails the job instead of being dropped.
    """
    record = to_variant_object(struct(*columns))
    if keep_nulls:
        return record
    fields = record.cast("map<string, variant>")
    return to_variant_object(
        map_filter(fields, lambda _, value: ~is_variant_null(value))
    )


def normalize_turns(
    records_df: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    key: str = "conv_id",
    record_col: str = "record",
    position: str | None = None,
) -> DataFrame:
    """Return one row per turn with its ``key``, record ``position``, ``step`` within the record, ``role`` and ``text``.

    Records may be variants or JSON strings. A null role or text becomes an empty string, and text is never truncated.
    Unmapped fields and other columns are ignored. Duplicates are kept, and empty input yields empty output.

    A record yields no turns if it is null, matches no layout, or cannot be parsed by Spark (malformed JSON, a
    duplicate key, or a string longer than 20 million characters). Use ``profile_layouts`` to count these records.
    """

    def extract_turns(layout: Layout) -> Column:
        turns = concat(*(source.turns(col("value")) for source in layout.sources))
        return when(col("layout") == layout.name, turns)

    position_expr = col(position) if position else lit(0)
    parsed_df = _with_layout(
        records_df.select(key, position_expr.cast("long"), record_col).toDF(
            "key", "position", "record"
        ),
        layouts,
    )
    exploded_df = parsed_df.select(
        "key",
        "position",
        posexplode(coalesce(*map(extract_turns, layouts))).alias("step", "turn"),
    )
    return exploded_df.select(
        col("key").alias(key), "position", "step", "turn.role", "turn.text"
    )


def profile_layouts(
    records_df: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    record_col: str = "record",
) -> DataFrame:
    """Count ``records`` by their set of field ``paths`` and matching ``layout``, which is null if none matches."""
    parsed_df = _with_layout(
        records_df.select(col(record_col).alias("record")), layouts
    )
    return parsed_df.groupBy("paths", "layout").agg(count("*").alias("records"))


def _with_layout(records_df: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Add each record's parsed ``value``, its field ``paths``, and the ``layout`` matching their fingerprint."""
    layout_by_fingerprint: dict[str, str] = {}
    for layout in layouts:
        for fingerprint in layout.fingerprints():
            if (
                layout_by_fingerprint.setdefault(fingerprint, layout.name)
                != layout.name
            ):
                raise ValueError(
                    f"no field tells the layout {layout.name!r} from {layout_by_fingerprint[fingerprint]!r}"
                )
    known_paths = lit(sorted({path for layout in layouts for path in layout.paths()}))
    fingerprint = sha2(array_join(array_intersect("paths", known_paths), "\n"), 256)
    layout_lookup = from_json(
        lit(json.dumps(layout_by_fingerprint)), "map<string, string>"
    )
    is_variant = isinstance(records_df.schema["record"].dataType, VariantType)
    parsed_df = records_df.withColumn(
        "value", col("record") if is_variant else try_parse_json("record")
    )
    with_paths_df = parsed_df.withColumn(
        "paths",
        sort_array(
            array_distinct(_field_paths(col("value"), lit(""), _MAX_PATH_DEPTH))
        ),
    )
    return with_paths_df.withColumn(
        "layout", try_element_at(layout_lookup, fingerprint)
    )


def _field_paths(value: Column, prefix: Column, depth: int) -> Column:
    """Return an object's field paths, such as ``a``, ``a.b`` and ``a[].b``, or an empty array for non-objects."""

    def flatten_or_empty(arrays: Column) -> Column:
        return coalesce(flatten(arrays), array().cast("array<string>"))

    def collect_paths(field: Column) -> Column:
        path = concat(prefix, field["key"])
        field_value = field["value"]
        if depth == 1:
            return array(path)
        items = try_variant_get(field_value, "$", "array<variant>")
        item_paths = transform(
            items, lambda item: _field_paths(item, concat(path, lit("[].")), depth - 1)
        )
        return concat(
            array(path),
            _field_paths(field_value, concat(path, lit(".")), depth - 1),
            flatten_or_empty(item_paths),
        )

    return flatten_or_empty(
        transform(
            map_entries(try_variant_get(value, "$", "map<string, variant>")),
            collect_paths,
        )
    )
