"""Tunable parameters of the analysis, with their defaults."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields
from typing import Self

# Heat weights per feature: a positive weight raises the score, a negative one lowers it.
LISTING_WEIGHTS = {
    "median_listing_price_yy": 1.5,
    "median_days_on_market_yy": -1.0,
    "pending_ratio": 1.2,
    "price_reduced_share": -1.0,
    "active_listing_count_yy": -0.5,
}
SALE_WEIGHTS = {
    "median_sale_price_yoy": 1.5,
    "median_dom_yoy": -1.0,
    "sold_above_list": 1.2,
    "avg_sale_to_list": 1.0,
    "inventory_yoy": -0.5,
}

# Features used to cluster markets into tiers, and tier labels from hottest to coolest.
TIER_FEATURES = ("median_listing_price_yy", "pending_ratio", "price_reduced_share")
TIER_LABELS = ("Hot", "Rising", "Balanced", "Cooling", "Soft")

_POSITIVE_FIELDS = (
    "lookback_months",
    "tier_starts",
    "max_snapshots",
    "forecast_top",
    "forecast_periods",
    "forecast_min_observations",
    "changepoint_prior_scale",
    "backtest_top",
    "backtest_horizon",
    "backtest_min_training",
)
_NON_EMPTY_FIELDS = ("listing_weights", "sale_weights", "tier_features", "tier_labels")


@dataclass(frozen=True)
class Settings:
    """Configuration for a run. The length of ``tier_labels`` sets the number of tiers."""

    lookback_months: int = 3
    listing_weights: Mapping[str, float] = field(default_factory=LISTING_WEIGHTS.copy)
    sale_weights: Mapping[str, float] = field(default_factory=SALE_WEIGHTS.copy)

    tier_features: Sequence[str] = TIER_FEATURES
    tier_labels: Sequence[str] = TIER_LABELS
    tier_starts: int = 10
    seed: int = 42

    max_snapshots: int = 120

    forecast_top: int = 30
    forecast_periods: int = 12
    forecast_min_observations: int = 12
    changepoint_prior_scale: float = 0.15
    interval_width: float = 0.90

    backtest_top: int = 30
    backtest_horizon: int = 6
    backtest_min_training: int = 30
    min_plausible_price: float = 10000.0

    fetch_when_unverifiable: bool = True

    def __post_init__(self) -> None:
        for name in _POSITIVE_FIELDS:
            if getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive, not {getattr(self, name)}")
        for name in _NON_EMPTY_FIELDS:
            if not getattr(self, name):
                raise ValueError(f"{name} must not be empty")
        if not 0 < self.interval_width < 1:
            raise ValueError(
                f"interval_width must lie between 0 and 1, not {self.interval_width}"
            )

    @property
    def backtest_min_observations(self) -> int:
        return self.backtest_min_training + self.backtest_horizon

    @classmethod
    def from_toml(cls, *paths: str) -> Self:
        """Load top-level TOML keys matching the field names; later files override earlier ones."""
        values = {}
        for path in paths:
            with open(path, "rb") as file:
                values |= tomllib.load(file)
        unknown_keys = values.keys() - {f.name for f in fields(cls)}
        if unknown_keys:
            raise ValueError(f"unknown settings: {', '.join(sorted(unknown_keys))}")
        return cls(**values)


DEFAULTS = Settings()
