import random

import pytest
from pyspark.sql.functions import lit

from bidloom.llm.decontamination import find_contamination
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_words,
    uses_python_worker,
)

# These benchmark questions are synthetic test data.
QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to meet {1} and then {0} walks {3} {4} back home."
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format("Tom", "Anna", 5, 3, "km")
SHORT_BENCHMARK_ITEM = "how many legs does a spider really have?"
NUMERIC_BENCHMARK_ITEM = "totals: " + " ".join(map(str, range(10, 30)))
BENCHMARK_ITEMS = [
    (1, BENCHMARK_ITEM),
    (1, BENCHMARK_ITEM),
    (2, SHORT_BENCHMARK_ITEM),
    (3, "too short"),
    (4, None),
    (5, NUMERIC_BENCHMARK_ITEM),
    (None, ""),
]

CASES = {
    "verbatim": (f"see this. {BENCHMARK_ITEM} and so on", [1], False),
    "other values": (
        QUESTION_TEMPLATE.format("Éva", "Li", "1,200.5", 80, "miles"),
        [1],
        True,
    ),
    "numbers in words": (
        QUESTION_TEMPLATE.format("Tom", "Anna", "twelve", "Forty", "km"),
        [1],
        True,
    ),
    "numbers in words that do not correspond": (
        QUESTION_TEMPLATE.format("Tom", "Anna", "six", "six", "km"),
        [],
        False,
    ),
    "lower case": (BENCHMARK_ITEM.lower(), [1], False),
    "upper case with noise": (BENCHMARK_ITEM.upper().replace(" ", "!!\n"), [1], False),
    "title case": (BENCHMARK_ITEM.title(), [1], False),
    "end of a very long text": (
        " ".join([*generate_words(random.Random(1), 100_000), BENCHMARK_ITEM]),
        [1],
        False,
    ),
    "short item": (f"quiz: {SHORT_BENCHMARK_ITEM}", [2], False),
    "same figures": (NUMERIC_BENCHMARK_ITEM, [5], False),
    "other figures": ("totals: " + " ".join(map(str, range(40, 60))), [], False),
    "names that do not correspond": (
        "Bob walks 5 km to meet Eve and then Eve walks 3 km back home.",
        [],
        False,
    ),
    "units that do not correspond": (
        "Tom walks 5 km to meet Anna and then Tom walks 3 kg back home.",
        [],
        False,
    ),
    "other wording": (
        "Tom drives 5 km to see Anna and later Tom drives 3 km back home.",
        [],
        False,
    ),
    "too little": ("Tom walks 5 km to meet Anna, which is too short", [], False),
    "null": (None, [], False),
    "empty": ("", [], False),
}


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(
        BENCHMARK_ITEMS, "item_id long, text string"
    ).withColumn("doc_id", lit(7))


def test_flags_only_copies_and_consistently_reparameterised_variants(
    spark, benchmark, either_size
):
    docs_df = documents(spark, [text for text, _, _ in CASES.values()]).withColumns(
        {"key": lit(1), "item_id": lit(9)}
    )
    contamination_df = find_contamination(docs_df, benchmark)
    rows = collect_by_id(contamination_df)
    assert not uses_python_worker(contamination_df)
    for doc_id, (case, (_, item_ids, is_reparameterised)) in enumerate(CASES.items()):
        row = rows[doc_id]
        assert (row.contaminated, row.item_ids) == (bool(item_ids), item_ids), case
        assert (row.reparameterised_windows > 0) == is_reparameterised, case


def test_detects_long_items_with_few_spaces(spark):
    # These questions and their surrounding text are synthetic test data.
    items = [
        "如果小河在冬天结冰，鱼为什么还能活下去？",
        "コンピューターはどうしてねむらないのですか",
        "ทำไมแมวจึงชอบนอนกลางวัน",
        "Wozu dient Donaudampfschifffahrt?",
        "你好",
    ]
    cases = {
        f"请回答{items[0][:-1]}然后交卷": [0],
        f"では{items[1]}ときいた": [1],
        f"เขาถามว่า{items[2]}ครับ": [2],
        f"quiz: {items[3].upper()} weiter": [3],
        "Wem dient Anna?": [],
        "你好，小河在冬天很安静。": [],
    }
    benchmark_df = spark.createDataFrame(enumerate(items), "item_id long, text string")
    rows = collect_by_id(
        find_contamination(documents(spark, list(cases)), benchmark_df)
    )
    assert [rows[doc_id].item_ids for doc_id in range(len(cases))] == list(
        cases.values()
    )


def test_aggregates_matches_for_duplicate_and_null_ids(spark, benchmark):
    docs_df = spark.createDataFrame(
        [
            (None, BENCHMARK_ITEM),
            (None, "clean"),
            (1, BENCHMARK_ITEM),
            (1, BENCHMARK_ITEM),
        ],
        "doc_id long, text string",
    )
    assert {
        row.doc_id: row.matched_windows
        for row in find_contamination(docs_df, benchmark).collect()
    } == {None: 3, 1: 6}


def test_handles_empty_inputs(spark, benchmark):
    assert find_contamination(documents(spark, []), benchmark).collect() == []
    assert (
        not find_contamination(documents(spark, [BENCHMARK_ITEM]), benchmark.limit(0))
        .first()
        .contaminated
    )
