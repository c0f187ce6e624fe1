"""Supply quality scoring for publishers and exchanges.

Scoring has two steps: :func:`entity_totals` aggregates the log into additive totals that can be stored and
merged, and :func:`score_totals` converts totals to scores. Batch, daily and streaming scoring share both steps.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lag,
    lead,
    lit,
    when,
)

from bidloom.distributed.lookup import Lookup, join_lookups
from bidloom.functions.calendar import event_date
from bidloom.functions.numeric import present, ratio_or_zero, round_half_even, total
from bidloom.session import materialize
from bidloom.sources.schemas import require_columns

PUBLISHER = "publisher_id"
EXCHANGE = "exchange_id"
ENTITY_KEY = ("entity_type", "entity_id")
TOTAL_COLUMNS = (
    "impressions",
    "clicks",
    "conversions",
    "fraud_count",
    "total_cost",
    "total_revenue",
)
METRICS = ("ctr", "cvr", "fraud_rate", "avg_roi", "revenue_per_imp")
LOWER_IS_BETTER = ("fraud_rate",)

# Inclusive upper score bound of each quality tier, ordered from worst to best.
TIER_UPPER_BOUNDS = {"Low": 33.0, "Medium": 66.0, "High": 100.0}
LOW_VOLUME_IMPRESSIONS = 50
NEUTRAL_QUALITY_SCORE = 50.0
ROI_EPSILON = 1e-6

_OUTCOME_COLUMNS = ("actual_click", "conversion", "fraud_flag", "cost", "revenue")


@dataclass(frozen=True)
class QualityWeights:
    """The weight of each metric in the quality score."""

    ctr: float = 0.25
    cvr: float = 0.20
    fraud_rate: float = 0.25
    avg_roi: float = 0.20
    revenue_per_imp: float = 0.10

    def __post_init__(self) -> None:
        weights = asdict(self).values()
        if min(weights) < 0 or not math.isclose(sum(weights), 1, abs_tol=1e-9):
            raise ValueError(
                f"Quality weights must not be negative and must sum to 1, unlike {self}"
            )


def entity_totals(
    log_df: DataFrame,
    entity_types: Sequence[str] = (PUBLISHER, EXCHANGE),
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the additive :data:`TOTAL_COLUMNS` per entity, for all entity types in one scan and one shuffle."""
    require_columns(log_df, [*entity_types, *_OUTCOME_COLUMNS], "Supply scoring")
    unpivoted_df = log_df.unpivot(
        [*by, *_OUTCOME_COLUMNS], list(entity_types), *ENTITY_KEY
    )
    return (
        unpivoted_df.where(col("entity_id").isNotNull())
        .groupBy(*by, *ENTITY_KEY)
        .agg(*_total_aggregates())
    )


def _total_aggregates() -> list[Column]:
    sum_columns = [
        "actual_click",
        "conversion",
        "fraud_flag",
        present("cost"),
        present("revenue"),
    ]
    aggregates = [count("*"), *map(total, sum_columns)]
    return [aggregate.alias(name) for name, aggregate in zip(TOTAL_COLUMNS, aggregates)]


def compute_daily_totals(log_df: DataFrame) -> DataFrame:
    """Aggregate totals for each publisher and exchange by calendar day."""
    return entity_totals(
        log_df.withColumn("event_date", event_date()), by=["event_date"]
    )


def score_totals(
    totals_df: DataFrame,
    weights: QualityWeights = QualityWeights(),
    by: Sequence[str] = (),
) -> DataFrame:
    """Score entities from 0 to 100 relative to others with the same entity type and ``by`` values.

    Each metric is min-max scaled within the group; a metric that is constant across the group scales to 0.5.
    """
    impressions = col("impressions")
    cost = col("total_cost")
    revenue = col("total_revenue")
    metric_exprs = {
        "ctr": col("clicks") / impressions,
        "cvr": col("conversions") / greatest("clicks", lit(1)),
        "fraud_rate": col("fraud_count") / impressions,
        "avg_roi": ratio_or_zero(revenue - cost, cost + ROI_EPSILON),
        "revenue_per_imp": revenue / impressions,
        "low_volume_flag": impressions < LOW_VOLUME_IMPRESSIONS,
    }
    metrics_df = materialize(totals_df.withColumns(metric_exprs))

    def normalize_metric(metric: str) -> Column:
        low = col(f"low_{metric}")
        high = col(f"high_{metric}")
        scaled = when(high > low, (col(metric) - low) / (high - low)).otherwise(0.5)
        return 1 - scaled if metric in LOWER_IS_BETTER else scaled

    score = 100 * sum(
        weight * normalize_metric(metric) for metric, weight in asdict(weights).items()
    )
    group_keys = [*by, "entity_type"]
    # Safe to broadcast: one row per entity type and scoring date.
    ranges_df = broadcast(
        metrics_df.groupBy(*group_keys).agg(*metric_range_aggregates())
    )
    return (
        metrics_df.join(ranges_df, group_keys, "left")
        .select(*metrics_df.columns, round_half_even(score, 2).alias("quality_score"))
        .withColumn("quality_tier", quality_tier(col("quality_score")))
    )


def metric_range_aggregates() -> list[Column]:
    """Return min (``low_<metric>``) and max (``high_<metric>``) aggregates for all :data:`METRICS`."""
    return [
        agg_func(name).alias(f"{prefix}_{name}")
        for name in METRICS
        for prefix, agg_func in (("low", F.min), ("high", F.max))
    ]


def quality_tier(score: Column) -> Column:
    """Map a quality score to its tier."""
    return coalesce(
        *(
            when(score <= upper_bound, tier)
            for tier, upper_bound in TIER_UPPER_BOUNDS.items()
        )
    )


def score_entities(
    log_df: DataFrame,
    entity_types: Sequence[str] = (PUBLISHER, EXCHANGE),
    weights: QualityWeights = QualityWeights(),
) -> DataFrame:
    """Score the entities in a log. Pass the raw log: if fraud rows are filtered out, every fraud rate is zero."""
    return score_totals(entity_totals(log_df, entity_types), weights)


def compute_score_history(
    log_df: DataFrame, weights: QualityWeights = QualityWeights()
) -> DataFrame:
    """Compute cumulative publisher scores as of the end of each day in the log, with the previous day's tier.

    The log is scanned once into daily totals, so each window partition has at most one row per calendar day.
    """
    daily_df = materialize(
        log_df.groupBy(
            event_date().alias("day"), col(PUBLISHER).alias("entity_id")
        ).agg(*_total_aggregates())
    )
    log_days = daily_df.agg(collect_set("day")).scalar()

    publisher_window = Window.partitionBy("entity_id").orderBy("day")
    cumulative_df = daily_df.where(col("entity_id").isNotNull()).select(
        "entity_id",
        "day",
        lead("day").over(publisher_window).alias("next_day"),
        *(F.sum(name).over(publisher_window).alias(name) for name in TOTAL_COLUMNS),
    )
    effective_dates = F.filter(
        "log_days",
        lambda day: (day >= col("day")) & ~(day >= col("next_day")).eqNullSafe(True),
    )
    totals_df = cumulative_df.withColumn("log_days", log_days).select(
        explode(effective_dates).alias("score_date"),
        lit(PUBLISHER).alias("entity_type"),
        "entity_id",
        *TOTAL_COLUMNS,
    )
    previous_tier = lag("quality_tier").over(
        Window.partitionBy("entity_id").orderBy("score_date")
    )
    return score_totals(totals_df, weights, by=["score_date"]).select(
        "score_date",
        "entity_id",
        "impressions",
        "quality_score",
        "quality_tier",
        previous_tier.alias("previous_tier"),
    )


def build_publisher_quality_lookup(scores_df: DataFrame) -> Lookup:
    """Build a lookup of publisher scores and tiers to join to auctions."""
    publishers_df = scores_df.where(col("entity_type") == PUBLISHER)
    return Lookup.of(
        publishers_df.select(
            col("entity_id").alias(PUBLISHER), "quality_score", "quality_tier"
        ),
        PUBLISHER,
    )


def with_quality(auctions_df: DataFrame, quality_lookup: Lookup | None) -> DataFrame:
    """Add the publisher's ``quality_score``, ``quality_tier`` and ``is_scored`` flag to each auction.

    Unscored publishers (all of them if ``quality_lookup`` is None) get the neutral score and the ``Unscored`` tier.
    """
    if quality_lookup is None:
        enriched_df = auctions_df.withColumns(
            {"quality_score": lit(None), "quality_tier": lit(None)}
        )
    else:
        enriched_df = join_lookups(auctions_df, quality_lookup)
    return enriched_df.withColumns(
        {
            "is_scored": col("quality_score").isNotNull(),
            "quality_score": coalesce("quality_score", lit(NEUTRAL_QUALITY_SCORE)),
            "quality_tier": coalesce("quality_tier", lit("Unscored")),
        }
    )
