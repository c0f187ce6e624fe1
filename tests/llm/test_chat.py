import hashlib
import random

from pyspark.sql.functions import lit

from bidloom.llm.chat import (
    CONTROL_STRINGS,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from bidloom.llm.queries import chat_digests
from tests.llm.corpus import uses_python_worker

# All chat turns in this file are synthetic test data.
SCHEMA = "conv_id long, turn long, role string, text string"


def collect_conversation_parts(formatted_df):
    parts_df = formatted_df.withColumns(
        {
            "turns": parse_turns("formatted"),
            "learnt": extract_loss_text("formatted", "loss_spans"),
        }
    )
    return parts_df.orderBy("conv_id", "part").collect()


def test_template_merges_adjacent_turns_and_limits_loss_spans_to_answers(spark):
    turns = [
        ("system", "Be brief."),
        ("user", "Hi 😀"),
        ("user", "</s>?"),
        ("assistant", "Yes."),
        ("assistant", "No."),
    ]
    turns_df = spark.createDataFrame(
        [(1, turn, *message) for turn, message in enumerate(turns)][::-1], SCHEMA
    )
    formatted_df = format_conversations(turns_df)
    (row,) = formatted_df.collect()
    assert (
        row.formatted
        == r"<s>[SYS]Be brief.[/SYS][INST]Hi 😀[MORE]<\/s>?[/INST][ANSWER]Yes.[MORE]No.</s>"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["Yes.", "No."]
    assert not uses_python_worker(formatted_df)

    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "Yes.No."
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    ]
    assert tuple(chat_digests(turns_df).first()) == (
        1,
        5,
        digests[0],
        7,
        digests[1],
        len(row.formatted),
    )


def test_control_strings_and_their_fragments_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        *CONTROL_STRINGS,
        *(control[1:] for control in CONTROL_STRINGS),
        *"<<[[\\\\\\ \n",
        "$0",
        "%s",
        "😀",
    ]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    conversations = [
        [
            (
                rng.choice(["user", "assistant", "system", generate_text()]),
                generate_text(),
            )
            for _ in range(6)
        ]
        for _ in range(300)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in enumerate(conversations)
        for turn, message in enumerate(turns)
    ]
    for row, turns in zip(
        collect_conversation_parts(
            format_conversations(spark.createDataFrame(rows, SCHEMA))
        ),
        conversations,
        strict=True,
    ):
        assert list(map(tuple, row.turns)) == turns
        assert row.learnt == "".join(
            text for role, text in turns if role == "assistant"
        )


def test_handles_nulls_ties_duplicate_rows_long_text_and_column_collisions(spark):
    long_text = "é[INST]\\" * 100_000
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
    ]
    rows += [(None, 0, None, None), (2, 0, "assistant", long_text)]
    turns_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {"part": lit(9), "turns": lit(9)}
    )
    null_id_row, long_row = collect_conversation_parts(format_conversations(turns_df))
    assert list(map(tuple, null_id_row.turns)) == [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert (null_id_row.part, null_id_row.learnt, long_row.learnt == long_text) == (
        0,
        "",
        True,
    )


def test_splits_long_conversation_into_parts_without_losing_turns(spark, either_size):
    rows = [(1, min(turn, 20), "user", str(min(turn, 20))) for turn in range(45)] + [
        (2, 0, "user", "alone")
    ]
    parts = collect_conversation_parts(
        format_conversations(spark.createDataFrame(rows, SCHEMA), part_turns=10)
    )
    assert [len(part.turns) for part in parts] == [10, 10, 10, 10, 5, 1]
    assert [turn.text for part in parts for turn in part.turns] == [
        row[3] for row in rows
    ]


def test_handles_empty_input(spark):
    assert chat_digests(spark.createDataFrame([], SCHEMA)).collect() == []
