"""Write canonical turns as training text with a loss mask, and read such text back.

A turn is written as ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line break. Within a text,
every ``<|`` gains a backslash between its two characters, also where some stand there already. So no text can
open or close a turn, the escape can be undone, and all other text stays as it is. Only built-in functions are used.
"""

from __future__ import annotations

import codecs
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    encode,
    floor,
    instr,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    url_decode,
    url_encode,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
LOSS_ROLE = "assistant"
POSITIONS_PER_PART = 1024


def escape(text: Column) -> Column:
    """The text without any control string."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def get_part_index(
    position: str, positions_per_part: int = POSITIONS_PER_PART
) -> Column:
    """The part of its conversation that a position lies in."""
    return floor(col(position) / positions_per_part)


def format_conversations(
    turns: DataFrame, key: str = "conv_id", positions_per_part: int = POSITIONS_PER_PART
) -> DataFrame:
    """One row per ``key`` and ``part`` of ``canonical_turns``: the ``formatted`` text and its ``loss_spans``.

    A span covers an assistant's text, with its ``start`` in code points from 0 and its ``length``. A long conversation
    comes in parts of ``positions_per_part`` positions, so that no task holds it whole.

    Turns go by position, then by step, and ties by role and text; those without a position are the last, null part.
    Repeated turns are written each time, and turns with a null key make one conversation. A null role or text is
    empty, and no text is shortened. Other columns are ignored, and no rows give no rows.
    """
    part = get_part_index("position", positions_per_part)
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    turns = turns.select(
        col(key).alias("key"), part.alias("part"), "position", "step", role, text
    )
    # Percent-encoding leaves ordinary roles as they are, and takes line breaks and control strings out of others.
    header = concat(lit(TURN_START), url_encode("role"), lit("\n"))
    body = escape(col("text"))
    in_order = Window.partitionBy("key", "part").orderBy(
        asc_nulls_last("position"), "step", "role", "text"
    )
    size = length(header) + length(body) + len(TURN_END)
    end = F.sum(size).over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    placed = turns.withColumn("end", end).withColumn("body", body)
    turn = struct(
        (col("end") - len(TURN_END) - length("body")).alias("start"),
        length("body").cast("long").alias("length"),
        (col("role") == LOSS_ROLE).alias("is_learned"),
        concat(header, "body", lit(TURN_END)).alias("written"),
    )
    gathered = placed.groupBy("key", "part").agg(
        sort_array(collect_list(turn)).alias("turns")
    )
    learned = F.filter("turns", lambda each: each["is_learned"])
    return gathered.select(
        col("key").alias(key),
        "part",
        array_join("turns.written", "").alias("formatted"),
        transform(learned, lambda each: each.dropFields("is_learned", "written")).alias(
            "loss_spans"
        ),
    )


def read_turns(formatted: Column) -> Column:
    """The ``role`` and ``text`` of each turn of a formatted text."""

    def turn(written: Column) -> Column:
        header_end = instr(written, "\n")
        role = substring(written, len(TURN_START) + 1, header_end - len(TURN_START) - 1)
        return struct(
            url_decode(role).alias("role"),
            unescape(substr(written, header_end + 1)).alias("text"),
        )

    return transform(array_remove(split(formatted, re.escape(TURN_END)), ""), turn)


def read_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """The original text under each span of the loss mask."""

    # At four bytes each, a character is found at once, whereas a string is walked from its start for every span.
    def under(characters: Column, span: Column) -> Column:
        covered = substring(characters, 4 * span["start"] + 1, 4 * span["length"])
        return unescape(decode(concat(lit(codecs.BOM_UTF32_BE), covered), "UTF-32"))

    encoded_once = array(encode(formatted, "UTF-32"))
    return transform(
        encoded_once,
        lambda encoded: transform(loss_spans, lambda span: under(encoded, span)),
    )[0]
