"""Bidding strategies. Each is a named column expression, so custom strategies run as fast as the built-in ones.

markup = Strategy("Floor-Markup", ("floor_price",), lambda floor: floor * 1.2)
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, try_divide, when

from bidloom.functions.numeric import clip, present
from bidloom.sources.schemas import require_columns

STATIC = "Static"
CTR_BASED = "CTR-Based"
VALUE_BASED = "Value-Based"

# Default parameter values for the built-in strategies.
DEFAULT_BID_PARAMS = {
    "default_bid": 1.0,
    "base_bid": 1.0,
    "target_ctr": 0.05,
    "cpa_goal": 25.0,
    "avg_cvr": 0.15,
}

MAX_CTR_MULTIPLIER = 5.0
MIN_VALUE_BID = 0.01

Parameter = Column | float


@dataclass(frozen=True)
class Strategy:
    """A bidding rule. ``rule`` receives the ``inputs`` columns in order; a null or NaN result means no bid."""

    name: str
    inputs: tuple[str, ...]
    rule: Callable[..., Column]

    def bid(self, auctions_df: DataFrame) -> Column:
        """Return the bid expression for ``auctions_df``. Raises ``ValueError`` if an input column is missing."""
        require_columns(auctions_df, self.inputs, f"Strategy {self.name}")
        return present(self.rule(*map(col, self.inputs)))


def static(default_bid: Parameter = DEFAULT_BID_PARAMS["default_bid"]) -> Strategy:
    """Build a strategy that bids ``default_bid`` on every auction."""
    return Strategy(STATIC, (), lambda: lit(default_bid))


def build_ctr_strategy(
    base_bid: Parameter = DEFAULT_BID_PARAMS["base_bid"],
    target_ctr: Parameter = DEFAULT_BID_PARAMS["target_ctr"],
) -> Strategy:
    """Build a strategy that scales ``base_bid`` by the ratio of predicted CTR to ``target_ctr``, capped at 5x."""

    def compute_bid(ctr: Column) -> Column:
        return base_bid * clip(
            try_divide(ctr, lit(target_ctr)), 0.0, MAX_CTR_MULTIPLIER
        )

    return Strategy(CTR_BASED, ("predicted_ctr",), compute_bid)


def build_value_strategy(
    cpa_goal: Parameter = DEFAULT_BID_PARAMS["cpa_goal"],
    avg_cvr: Parameter = DEFAULT_BID_PARAMS["avg_cvr"],
) -> Strategy:
    """Build a strategy that bids expected impression value, adjusted for publisher quality, up to ``cpa_goal``."""

    def compute_bid(ctr: Column, quality_score: Column) -> Column:
        return clip(
            cpa_goal * avg_cvr * ctr * quality_multiplier(quality_score),
            MIN_VALUE_BID,
            cpa_goal,
        )

    return Strategy(VALUE_BASED, ("predicted_ctr", "quality_score"), compute_bid)


def quality_multiplier(quality_score: Column) -> Column:
    """Map a publisher quality score (0 to 100) to a bid multiplier (0.5 to 1.5)."""
    return 0.5 + quality_score / 100


# Default strategies used by the jobs unless overridden.
DEFAULT_STATIC_STRATEGY = static(1.5)
DEFAULT_CTR_STRATEGY = build_ctr_strategy(base_bid=1.2, target_ctr=0.06)
DEFAULT_VALUE_STRATEGY = build_value_strategy(cpa_goal=20.0, avg_cvr=0.15)
DEFAULT_STRATEGIES = (
    DEFAULT_STATIC_STRATEGY,
    DEFAULT_CTR_STRATEGY,
    DEFAULT_VALUE_STRATEGY,
)


def resolve_bidder_settings(settings_df: DataFrame) -> DataFrame:
    """Convert bidder settings to (``strategy_id``, ``setting``) rows, filling missing parameters with defaults."""
    parameters = (
        coalesce(present(name), lit(default)).alias(name)
        for name, default in DEFAULT_BID_PARAMS.items()
    )
    return settings_df.select(
        "strategy_id", struct("strategy", *parameters).alias("setting")
    )


def build_strategy_from_setting(setting: Column) -> Strategy:
    """Return the built-in strategy for a ``setting`` from :func:`resolve_bidder_settings`. Unknown types never bid."""

    def compute_bid(ctr: Column, quality_score: Column) -> Column:
        strategy_type = setting["strategy"]
        return (
            when(strategy_type == STATIC, static(setting["default_bid"]).rule())
            .when(
                strategy_type == CTR_BASED,
                build_ctr_strategy(setting["base_bid"], setting["target_ctr"]).rule(
                    ctr
                ),
            )
            .when(
                strategy_type == VALUE_BASED,
                build_value_strategy(setting["cpa_goal"], setting["avg_cvr"]).rule(
                    ctr, quality_score
                ),
            )
        )

    return Strategy("Configured", ("predicted_ctr", "quality_score"), compute_bid)
