"""Market scoring: roll up a feed over a trailing window, then compute heat scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketheat.functions.dates import date_literal, month_index
from marketheat.operators.heat import Weights, heat_scores
from marketheat.operators.ranking import rank_by_heat
from marketheat.operators.rollup import (
    Rollup,
    roll_up_listings,
    min_required_months,
    roll_up_sales,
)
from marketheat.settings import DEFAULTS, Settings
from marketheat.sources.panels import ListingFeed, SaleTracker


def score_listings(
    feed: ListingFeed,
    settings: Settings = DEFAULTS,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Roll up the feed's ZIPs or counties and score them relative to each other.

    Scoring materializes the rollup, so a later ``select`` cannot prune columns from the scan. Pass
    ``columns`` to read only those columns plus the key and the weighted features.
    """
    include_name = columns is None or feed.name in columns
    markets = roll_up_listings(feed, settings.lookback_months, include_name)
    return _score_markets(markets, feed.key, settings.listing_weights, columns)


def score_sales(
    tracker: SaleTracker,
    settings: Settings = DEFAULTS,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Score each ZIP from closed sales, on a scale independent of the listing scores."""
    markets = roll_up_sales(tracker, settings.lookback_months)
    return _score_markets(markets, "zip", settings.sale_weights, columns)


def _score_markets(
    markets: DataFrame, key: str, weights: Weights, columns: Sequence[str] | None
) -> DataFrame:
    if columns is not None:
        markets = markets.select(*dict.fromkeys([key, *columns, *weights]))
    return heat_scores(markets, weights)


def score_by_lookback(
    feed: ListingFeed, lookbacks: Sequence[int], settings: Settings = DEFAULTS
) -> DataFrame:
    """Score and rank markets for each of ``lookbacks`` in a single scan of the feed."""
    windows = F.array(
        *(
            F.struct(
                F.lit(months).alias("lookback"),
                F.lit(min_required_months(months)).alias("need"),
            )
            for months in sorted(set(lookbacks))
        )
    )
    age_months = month_index(date_literal(feed.newest_period)) - month_index(
        F.col("period")
    )
    weights = settings.listing_weights
    rollup = Rollup(list(weights), None, max(lookbacks))
    monthly_totals = (
        rollup.subtotals(feed.trailing(max(lookbacks)), [feed.key, "period"])
        .withColumn("age", age_months)
        .select("*", F.inline(windows))
        .filter(F.col("age") < F.col("lookback"))
    )
    markets = (
        rollup.combine(monthly_totals, [feed.key, "lookback", "need"])
        .filter(F.col("data_months") >= F.col("need"))
        .drop("need")
    )
    scores = heat_scores(markets, weights, by=["lookback"])
    output_df = scores.select("lookback", feed.key, "data_months", "heat_score")
    return rank_by_heat(output_df, feed.key, by=["lookback"])
