import random
from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    floor,
    lit,
    spark_partition_id,
    struct,
)

from bidloom.distributed import ordering
from bidloom.distributed.fanout import explode_settings
from bidloom.distributed.lookup import DEFAULT_BROADCAST_BYTES, Lookup, join_lookups
from bidloom.distributed.ordering import (
    find_cut_points,
    get_top_n,
    with_row_numbers,
    with_running_sums,
    with_tie_breaker,
)
from tests.helpers import (
    assert_same_rows,
    column,
    make_df,
    get_physical_plan,
    count_shuffled_rows,
)

SCHEMA = "grp string, place int, amount bigint"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    groups = ["hot"] * 12 + [None, None, None, "", "a", "z"]
    return [
        (rng.choice(groups), sort_key, rng.randrange(-9, 99))
        for sort_key in rng.sample(range(9999), 400)
    ]


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        column(df.withColumn("task", spark_partition_id()), "task")
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_running_sums_match_brute_force(spark, either_size, rows):
    result = with_running_sums(
        make_df(spark, rows, SCHEMA),
        by=["grp"],
        order=[-col("place")],
        sums={"so_far": "amount"},
        peaks={"peak": "amount"},
        totals={"all": "amount"},
    )

    def expected_row(group, sort_key, amount):
        window = [a for g, k, a in rows if g == group and k >= sort_key]
        return (
            group,
            sort_key,
            amount,
            sum(window),
            max(window),
            sum(a for g, _, a in rows if g == group),
        )

    assert_same_rows(result, [expected_row(*row) for row in rows])


def test_running_sums_spread_skewed_group_across_partitions(spark, as_if_large, rows):
    result = with_running_sums(
        make_df(spark, rows, SCHEMA),
        by=["grp"],
        order=["place"],
        sums={"so_far": "amount"},
    )
    assert largest_task_share(result) < 0.2


def test_running_sums_shuffle_each_row_once(spark, as_if_large):
    input_df = spark.range(5_000, numPartitions=3).withColumn("amount", lit(1))
    with patch.object(ordering, "materialize", lambda df: df):
        result = with_running_sums(
            input_df, by=[], order=["id"], sums={"so_far": "amount"}
        )
    assert 5_000 <= count_shuffled_rows(result) < 5_100


def test_row_numbers_match_brute_force(spark, either_size, rows):
    result = with_row_numbers(
        make_df(spark, rows, SCHEMA),
        by=["grp"],
        order=["place"],
        name="position",
        size="size",
    )

    def expected_row(group, sort_key, amount):
        sorted_keys = sorted(k for g, k, _ in rows if g == group)
        return (
            group,
            sort_key,
            amount,
            sorted_keys.index(sort_key) + 1,
            len(sorted_keys),
        )

    assert_same_rows(result, [expected_row(*row) for row in rows])


def test_tie_breakers_are_independent_of_row_order_within_partition(spark):
    keys = ["b", "a", "b", "c", "b"]
    forward_rows, reversed_rows = (
        with_tie_breaker(
            make_df(spark, zip(input_keys), "key string").coalesce(1), "number"
        ).collect()
        for input_keys in (keys, keys[::-1])
    )
    assert forward_rows == reversed_rows and len(set(forward_rows)) == len(keys)


def test_top_n_ranks_rows_in_sort_order(spark, rows):
    result = get_top_n(
        make_df(spark, rows, SCHEMA),
        7,
        ascending=[-col("amount"), "place"],
        name="rank",
    )
    top_rows = sorted(rows, key=lambda row: (-row[2], row[1]))[:7]
    assert_same_rows(result, [(rank, *row) for rank, row in enumerate(top_rows, 1)])


def test_cut_points_are_exact_with_duplicates(spark, either_size):
    values = [*range(40), *[25] * 30]
    positions = [0, 10, 25, 26, 55, 56, 69]
    df = make_df(spark, zip(values), "x int")
    result = find_cut_points(
        df, order=["x"], bucket=floor(col("x") / 10), places=lambda n: positions
    )[()]
    counts_below = df.agg(
        *(count_if(struct("x") < cut.key) for cut in result.cuts)
    ).first()
    assert result.rows == len(values)
    assert [
        count + cut.copies_before for count, cut in zip(counts_below, result.cuts)
    ] == positions
    assert [cut.copies for cut in result.cuts] == [1, 1, 31, 31, 31, 1, 1]


@pytest.fixture
def attached(spark):
    def build_joined_df():
        join_key = expr(
            "case id % 4 when 0 then 'hot' when 1 then null when 2 then 'stranger' else string(id % 500) end"
        )
        lookup_df = make_df(
            spark,
            [("hot", -1), *((str(n), n) for n in range(250))],
            "key string, value int",
        )
        return join_lookups(
            spark.range(40_000, numPartitions=8).select("id", join_key.alias("key")),
            Lookup.of(lookup_df, "key"),
        )

    return build_joined_df


def test_lookup_join_does_not_drop_or_duplicate_rows(either_size, attached):
    def expected_value(row_id):
        return {0: -1, 3: row_id % 500 if row_id % 500 < 250 else None}.get(row_id % 4)

    assert sorted(attached().select("id", "value").collect()) == [
        (n, expected_value(n)) for n in range(40_000)
    ]


def test_small_lookup_is_broadcast(attached):
    assert "BroadcastHashJoin" in get_physical_plan(attached())


@pytest.mark.parametrize("budget_share, broadcasts", [(1.0, 2), (0.5, 1)])
def test_lookups_share_one_broadcast_budget(spark, budget_share, broadcasts):
    size_fractions = {"a": 0.7, "b": 0.2, "c": 0.4}
    df = make_df(spark, [("x", "x", "x")], "a string, b string, c string")
    lookups = [
        Lookup(df.select(key), key, DEFAULT_BROADCAST_BYTES * fraction)
        for key, fraction in size_fractions.items()
    ]
    joined_df = join_lookups(df, *lookups, budget_share=budget_share)
    assert (
        get_physical_plan(joined_df)
        .rpartition("== Initial Plan ==")[2]
        .count("BroadcastHashJoin")
        == broadcasts
    )


def test_large_lookup_uses_shuffle_join_without_skew(as_if_large, attached):
    result = attached()
    assert "Broadcast" not in get_physical_plan(result)
    assert largest_task_share(result) < 0.25


def test_explode_settings_returns_cartesian_product(spark, either_size):
    result = explode_settings(
        spark.range(3), spark.range(40).toDF("setting"), "setting"
    )
    assert_same_rows(
        result, [(row_id, setting) for row_id in range(3) for setting in range(40)]
    )
