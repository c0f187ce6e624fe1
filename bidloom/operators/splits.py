"""Deterministic time-based, stratified and hash-based splits of the log, independent of partitioning and row order."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    struct,
    substring,
    when,
)

from bidloom.distributed.ordering import (
    find_cut_points,
    with_row_numbers,
    with_tie_breaker,
)
from bidloom.functions.calendar import epoch_hour
from bidloom.functions.hashing import is_in_hash_sample, salted_digest
from bidloom.operators.cleaning import deduplicate_requests
from bidloom.session import materialize

REFERENCE, CURRENT = "reference", "current"
REFERENCE_SHARE = Fraction(7, 10)
TIME_ORDER_COLUMNS = ("timestamp", "request_id")

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
TRAIN_SHARE = Fraction(6, 10)
SPLIT_SALT = "split_42"


@dataclass(frozen=True)
class Holdout:
    """A deterministic hash sample of requests. Membership depends only on the request ID."""

    name: str
    share: float
    salt: str

    def contains(self) -> Column:
        """Return a boolean column that is true for requests in the sample."""
        return is_in_hash_sample("request_id", self.salt, self.share)


REPLAY_HOLDOUT = Holdout("replay", 0.2, "42")
EXPERIMENT_HOLDOUT = Holdout("experiment", 0.3, "123")


def sample_holdouts(auctions_df: DataFrame, *holdouts: Holdout) -> DataFrame:
    """Sample multiple holdouts in one scan, tagging each row with its ``sample_name``."""
    sample_name = explode(
        array(*(when(holdout.contains(), holdout.name) for holdout in holdouts))
    )
    return auctions_df.select(sample_name.alias("sample_name"), "*").where(
        col("sample_name").isNotNull()
    )


def collect_distinct_dates(df: DataFrame, date_column: Column) -> list[date]:
    """Collect the distinct dates in ``df`` to the driver."""
    return df.agg(collect_set(date_column)).first()[0]


@dataclass(frozen=True)
class PeriodSplit:
    """A chronological split of a log: ``rows`` tagged with ``period_name``, and the row count of each period."""

    rows: DataFrame
    reference_rows: int
    current_rows: int

    def only(self, period: str) -> DataFrame:
        """Return the rows in the given period."""
        return self.rows.where(col("period_name") == period).drop("period_name")


def split_periods(
    auctions_df: DataFrame, reference_share: Fraction = REFERENCE_SHARE
) -> PeriodSplit:
    """Assign the earliest ``reference_share`` of rows to ``reference`` and the rest to ``current``.

    The split is exact but does not sort or shuffle the log: each row is compared with the key at the cut point.
    """
    _validate_split_share(reference_share)

    def get_reference_count(row_count: int) -> int:
        return math.floor(reference_share * row_count)

    cut_points = find_cut_points(
        auctions_df,
        order=TIME_ORDER_COLUMNS,
        bucket=epoch_hour(),
        places=lambda row_count: [get_reference_count(row_count)],
    )
    if not cut_points:
        return PeriodSplit(auctions_df.withColumn("period_name", lit(CURRENT)), 0, 0)

    row_count, (cut_point,) = cut_points[()].rows, cut_points[()].cuts
    sort_key = struct(*TIME_ORDER_COLUMNS)
    split_df = auctions_df.withColumn(
        "period_name", _period_label(sort_key < cut_point.key)
    )
    if cut_point.copies_before:
        # Duplicate rows span the cut point. They are indistinguishable, so regenerate them with an index to split on.
        boundary_row = (
            auctions_df.where(sort_key == cut_point.key)
            .limit(1)
            .select(struct("*"))
            .scalar()
        )
        duplicates_df = auctions_df.sparkSession.range(cut_point.copies).select(
            boundary_row.alias("row"), "id"
        )
        split_df = split_df.where(sort_key != cut_point.key).union(
            duplicates_df.select(
                "row.*", _period_label(col("id") < cut_point.copies_before)
            )
        )
    return PeriodSplit(
        split_df,
        get_reference_count(row_count),
        row_count - get_reference_count(row_count),
    )


def assign_time_positions(
    auctions_df: DataFrame, reference_share: Fraction = REFERENCE_SHARE
) -> DataFrame:
    """Return each row's chronological row number and the period that :func:`split_periods` assigns it to."""
    _validate_split_share(reference_share)
    keys_df = with_tie_breaker(auctions_df.select(*TIME_ORDER_COLUMNS), "copy")
    numbered_df = with_row_numbers(
        keys_df, order=[*TIME_ORDER_COLUMNS, "copy"], name="row_position", size="rows"
    )
    is_reference = (
        col("row_position") * reference_share.denominator
        <= col("rows") * reference_share.numerator
    )
    return numbered_df.select(
        "row_position",
        "request_id",
        "timestamp",
        _period_label(is_reference).alias("period_name"),
    )


def _period_label(is_reference: Column) -> Column:
    return when(is_reference, REFERENCE).otherwise(CURRENT)


def _validate_split_share(share: Fraction) -> None:
    if not 0 < share < 1:
        raise ValueError(f"A split needs a share between 0 and 1, not {share}")


@dataclass(frozen=True)
class StratifiedSplit:
    """Labelled requests tagged with ``split_name``, and the row count per (split, class)."""

    rows: DataFrame
    counts: dict[tuple[str, int], int]

    def only(self, split_name: str) -> DataFrame:
        """Return the requests in the given split."""
        return self.rows.where(col("split_name") == split_name)

    def size(self, split_name: str) -> int:
        """Return the number of requests in the given split."""
        return self.counts[split_name, 0] + self.counts[split_name, 1]

    def with_weights(self) -> DataFrame:
        """Add two sample weight columns, each of which balances the classes in the training set.

        ``balanced_weight`` sums to the training set size; ``boost_weight`` keeps non-clicks at 1.
        """
        negative_count = self.counts[TRAIN, 0]
        positive_count = self.counts[TRAIN, 1]
        is_train = col("split_name") == TRAIN
        boost_weight = when(
            col("actual_click") == 1, negative_count / max(positive_count, 1)
        ).otherwise(1.0)
        return self.rows.withColumns(
            {
                "balanced_weight": when(
                    is_train, balanced_weight(negative_count, positive_count)
                ),
                "boost_weight": when(is_train, boost_weight),
            }
        )


def balanced_weight(negative_count: int, positive_count: int) -> Column:
    """Return a sample weight such that each class sums to half of ``negative_count + positive_count``."""
    weight_per_class = (negative_count + positive_count) / 2
    return when(
        col("actual_click") == 1, weight_per_class / max(positive_count, 1)
    ).otherwise(weight_per_class / max(negative_count, 1))


def split_stratified(
    processed_df: DataFrame, train_share: Fraction = TRAIN_SHARE, salt: str = SPLIT_SALT
) -> StratifiedSplit:
    """Deduplicate labelled requests and split them into train, validation and test sets, stratified by label.

    Each class is ordered by a salted hash and split at exact row counts: the first ``train_share`` goes to
    training, and the remainder is divided evenly between validation and test.
    """
    _validate_split_share(train_share)

    def get_split_boundaries(row_count: int) -> list[int]:
        train_count = math.floor(train_share * row_count)
        return [train_count, train_count + (row_count - train_count) // 2]

    labelled_df = deduplicate_requests(
        processed_df.where(col("actual_click").isin(0, 1))
    )
    requests_df = materialize(
        labelled_df.withColumn("draw", salted_digest("request_id", salt))
    )
    sort_columns = ["draw", "request_id"]
    cut_points_by_class = find_cut_points(
        requests_df,
        by=["actual_click"],
        order=sort_columns,
        bucket=substring("draw", 1, 2),
        places=get_split_boundaries,
    )

    counts = {
        (name, label): 0 for name in (TRAIN, VALIDATION, TEST) for label in (0, 1)
    }
    split_exprs = []
    for (label,), cut_points in cut_points_by_class.items():
        train_end, validation_end = get_split_boundaries(cut_points.rows)
        counts[TRAIN, label] = train_end
        counts[VALIDATION, label] = validation_end - train_end
        counts[TEST, label] = cut_points.rows - validation_end
        for name, cut_point in zip((TRAIN, VALIDATION), cut_points.cuts):
            split_exprs.append(
                when(
                    (col("actual_click") == label)
                    & (struct(*sort_columns) < cut_point.key),
                    name,
                )
            )
    return StratifiedSplit(
        requests_df.withColumn("split_name", coalesce(*split_exprs, lit(TEST))).drop(
            "draw"
        ),
        counts,
    )
