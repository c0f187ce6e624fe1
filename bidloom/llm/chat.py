"""Format conversations for training with a loss mask, and parse them back, using only Spark expressions.

A formatted conversation looks like this::

    <s>[SYS]Be brief.[/SYS][INST]Hello[MORE]Anyone there?[/INST][ANSWER]Yes.</s>

Adjacent turns with the same role are merged into one message, separated by ``[MORE]``. Custom roles are written as
``[ROLE]name[SAYS]text[/ROLE]``. A control string inside a text is escaped with a backslash after its first character,
even if it already has backslashes there. This prevents text from injecting a turn and keeps escaping reversible.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    isnull,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from bidloom.distributed.ordering import with_running_sums, with_tie_breaker
from bidloom.llm.joins import broadcast_if_small
from bidloom.llm.text import let, or_empty, integer_divide

BEGIN, MORE = "<s>", "[MORE]"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
OTHER_OPEN = "[ROLE]"
OTHER_SAYS = "[SAYS]"
OTHER_CLOSE = "[/ROLE]"
LOSS_ROLE = "assistant"
MAX_TURNS_PER_PART = 2_048

_OPENERS, _CLOSERS = zip(*ROLE_MARKERS.values(), (OTHER_OPEN, OTHER_CLOSE))
CONTROL_STRINGS = (BEGIN, MORE, OTHER_SAYS, *_OPENERS, *_CLOSERS)


def format_conversations(
    turns_df: DataFrame, part_turns: int = MAX_TURNS_PER_PART
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows as ``(conv_id, part, formatted, loss_spans)`` rows.

    Loss spans (0-based ``start`` and ``length``, in code points) cover exactly the assistant's text. Each conversation
    produces one row, part 0, unless it has more than ``part_turns`` turns. Longer conversations are split into
    multiple parts, which bounds the turns collected per group without dropping any.

    Turns are sorted by ``turn`` (nulls last), then by role and text. Duplicates are kept. A null text or role is
    treated as empty, and rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    sort_key = struct(
        isnull("turn"),
        "turn",
        or_empty("role").alias("role"),
        or_empty("text").alias("text"),
    )
    parts_df = _assign_parts(
        turns_df.select("conv_id", sort_key.alias("turn")), part_turns
    )
    grouped_df = parts_df.groupBy("conv_id", "part").agg(
        sort_array(collect_list("turn")).alias("turns")
    )
    segments = flatten(
        transform(
            _merge_adjacent_turns(col("turns")),
            lambda message: _pieces(message, col("turns")),
        )
    )
    segments_df = grouped_df.select("conv_id", "part", segments.alias("pieces"))
    return segments_df.select(
        "conv_id",
        "part",
        concat(lit(BEGIN), array_join("pieces.text", "")).alias("formatted"),
        _loss_spans(col("pieces")).alias("loss_spans"),
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted conversation into an array of turns, each with its ``role`` and original ``text``."""

    def parse_message(message: Column) -> Column:
        name = substring_index(substr(message, lit(len(OTHER_OPEN) + 1)), OTHER_SAYS, 1)
        fallback = struct(
            unescape(name).alias("role"),
            substring_index(message, OTHER_SAYS, -1).alias("body"),
        )
        known_role_cases = (
            when(
                message.startswith(opener),
                struct(
                    lit(role).alias("role"),
                    substr(message, lit(len(opener) + 1)).alias("body"),
                ),
            )
            for role, (opener, _) in ROLE_MARKERS.items()
        )
        return let(
            coalesce(*known_role_cases, fallback),
            lambda parsed: transform(
                split(parsed["body"], re.escape(MORE)),
                lambda text: struct(
                    parsed["role"].alias("role"), unescape(text).alias("text")
                ),
            ),
        )

    messages = split(
        substr(formatted, lit(len(BEGIN) + 1)), "|".join(map(re.escape, _CLOSERS))
    )
    return flatten(transform(array_remove(messages, ""), parse_message))


def extract_loss_text(formatted: Column | str, spans: Column | str) -> Column:
    """Unescape and concatenate the text covered by the loss spans."""
    span_texts = transform(
        spans,
        lambda span: unescape(substr(formatted, span["start"] + 1, span["length"])),
    )
    return array_join(span_texts, "")


def escape(text: Column) -> Column:
    """Escape each control string by inserting a backslash after its first character."""
    return regexp_replace(text, _control_start_pattern(), r"$0\\")


def unescape(text: Column) -> Column:
    """Restore text escaped by :func:`escape`."""
    return regexp_replace(text, rf"({_control_start_pattern()})\\", "$1")


def _control_start_pattern() -> str:
    """Build a regex matching the first character of a control string, which may be followed by backslashes."""
    return "|".join(
        rf"{re.escape(control[0])}(?=\\*+{re.escape(control[1:])})"
        for control in CONTROL_STRINGS
    )


def _assign_parts(turns_df: DataFrame, part_turns: int) -> DataFrame:
    """Add each turn's ``part``. Only conversations that need multiple parts are ranked, using range partitioning."""
    counts_df = turns_df.groupBy(col("conv_id").alias("long_id")).count()
    long_ids_df = broadcast_if_small(
        counts_df.where(col("count") > part_turns).select("long_id")
    )
    is_long = col("conv_id").eqNullSafe(col("long_id"))
    first_part = lit(0).cast("long")
    if long_ids_df.count() == 0:
        return turns_df.withColumn("part", first_part)
    long_df = with_tie_breaker(
        turns_df.join(long_ids_df, is_long, "semi"), "copy"
    ).withColumn("one", lit(1))
    ranked_df = with_running_sums(
        long_df, by=["conv_id"], order=["turn", "copy"], sums={"rank": "one"}
    )
    short_df = turns_df.join(long_ids_df, is_long, "anti").withColumn(
        "part", first_part
    )
    return short_df.union(
        ranked_df.select("conv_id", "turn", integer_divide(col("rank") - 1, part_turns))
    )


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge adjacent same-role turns into messages with a ``role``, 1-based ``first`` turn and turn ``count``."""

    def make_message(role: Column, first: Column, count: Column) -> Column:
        return array(
            struct(role.alias("role"), first.alias("first"), count.alias("count"))
        )

    def add_turn(acc: Column, role: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        merged = concat(
            F.slice(acc, 1, size(acc) - 1),
            make_message(role, last["first"], last["count"] + 1),
        )
        appended = concat(
            acc,
            make_message(role, coalesce(last["first"] + last["count"], lit(1)), lit(1)),
        )
        return when(last["role"] == role, merged).otherwise(appended)

    return aggregate(
        turns["role"],
        array().cast("array<struct<role: string, first: int, count: int>>"),
        add_turn,
    )


def _pieces(message: Column, turns: Column) -> Column:
    """Return a message's markers and escaped texts as ordered segments; ``learnt`` flags those in the loss mask."""
    role = message["role"]

    def get_marker(index: int, default: Column) -> Column:
        return coalesce(
            *(
                when(role == name, markers[index])
                for name, markers in ROLE_MARKERS.items()
            ),
            default,
        )

    def make_segment(text: Column, in_loss: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(in_loss).alias("learnt"))

    opener = get_marker(0, concat(lit(OTHER_OPEN), escape(role), lit(OTHER_SAYS)))

    def format_turn(turn: Column, index: Column) -> Column:
        prefix = when(index == 0, opener).otherwise(MORE)
        return array(
            make_segment(prefix), make_segment(escape(turn["text"]), role == LOSS_ROLE)
        )

    turn_segments = transform(
        F.slice(turns, message["first"], message["count"]), format_turn
    )
    return concat(
        flatten(turn_segments), array(make_segment(get_marker(1, lit(OTHER_CLOSE))))
    )


def _loss_spans(segments: Column) -> Column:
    def add_segment(acc: Column, segment: Column) -> Column:
        length = F.length(segment["text"])
        span = array(struct(acc["at"].alias("start"), length.alias("length")))
        spans = when(
            segment["learnt"] & (length > 0), concat(acc["spans"], span)
        ).otherwise(acc["spans"])
        return struct((acc["at"] + length).alias("at"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, length: int>>")
    return aggregate(
        segments,
        struct(lit(len(BEGIN)).alias("at"), empty_spans.alias("spans")),
        add_segment,
    )["spans"]
