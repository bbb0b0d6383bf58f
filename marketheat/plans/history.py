"""Score history and momentum queries."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketheat.jobs import history
from marketheat.jobs.learn import retune_weights
from marketheat.jobs.validate import validate_heat
from marketheat.operators import momentum, snapshots
from marketheat.operators.heat import Scorer, Weights, heat_scores, standard_scores
from marketheat.runtime import materialize
from marketheat.settings import DEFAULTS
from marketheat.sources.inputs import Inputs
from marketheat.sources.results import Results
from marketheat.streaming.panel import follow_panel
from marketheat.streaming.releases import follow_releases

DEMAND_WEIGHTS = {
    "pending_ratio": 1.2,
    "price_reduced_share": -1.0,
    "median_days_on_market_yy": -1.0,
}
_WEIGHT_NAMES = {
    "median_listing_price_yy": "w_price",
    "median_days_on_market_yy": "w_days",
    "pending_ratio": "w_pending",
    "price_reduced_share": "w_reduced",
    "active_listing_count_yy": "w_supply",
}


def snapshot_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Build the score history by upserting successive releases by data month."""
    return history.apply_releases(
        Inputs(spark, folder).releases, Results.scratch(spark)
    )


def snapshot_retention(spark: SparkSession, folder: str, keep: int = 3) -> DataFrame:
    """Report which data months remain stored under a retention limit of ``keep`` snapshots."""
    releases = Inputs(spark, folder).releases
    results = Results.scratch(spark)
    history.apply_releases(releases, results, replace(DEFAULTS, max_snapshots=keep))
    outcomes = snapshots.release_outcomes(releases.panel([]), DEFAULTS.lookback_months)
    return snapshots.retention_by_month(outcomes, results.score_history.read_or_empty())


def snapshot_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill ten years of score history from the full panel."""
    backfilled = history.backfill_history(
        Inputs(spark, folder).zips, Results.scratch(spark)
    )
    return backfilled.drop("snapshot_at")


def _compute_release_momentum(
    spark: SparkSession, folder: str, weights: Weights, scorer: Scorer
) -> DataFrame:
    """Compute momentum directly from the releases, rolling up only the two that are needed."""
    panel = Inputs(spark, folder).releases.panel()
    lookback = DEFAULTS.lookback_months
    retained = snapshots.get_retained_releases(
        snapshots.release_outcomes(panel, lookback), keep=2
    )
    latest_two = snapshots.build_release_snapshots(
        panel, F.broadcast(retained), lookback
    )
    features = materialize(
        latest_two.select("data_through", "zip", "zip_name", *weights)
    )
    return momentum.compute_latest_momentum(features, weights, scorer)


def score_momentum(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each market's heat change between the two latest snapshots, on a shared scale."""
    return _compute_release_momentum(
        spark, folder, DEFAULTS.listing_weights, heat_scores
    )


def momentum_custom_scorer(
    spark: SparkSession,
    folder: str,
    scorer: Scorer = standard_scores,
    weights: Weights = DEMAND_WEIGHTS,
) -> DataFrame:
    """Compute momentum with a custom scoring function."""
    return _compute_release_momentum(spark, folder, weights, scorer).select(
        "zip",
        F.col("heat_prev").alias("score_prev"),
        F.col("heat_latest").alias("score_latest"),
        "delta",
    )


def momentum_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the history job and return the top ten gainers and losers from the stored history."""
    results = Results.scratch(spark)
    history.apply_releases(Inputs(spark, folder).releases, results)
    return history.report_momentum(results)


def biggest_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 15 and bottom 15 markets by heat score change."""
    return momentum.build_movers_table(score_momentum(spark, folder))


def momentum_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute month-over-month momentum per market across the full backfilled history."""
    feed = Inputs(spark, folder).zips
    months = feed.periods[: DEFAULTS.max_snapshots]
    markets = snapshots.backfill_snapshots(feed, months, DEFAULTS.lookback_months)
    return momentum.compute_momentum_by_month(
        markets, DEFAULTS.listing_weights, DEFAULTS.max_snapshots
    )


def heat_forward_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Measure, per past month, whether hotter markets saw more price growth over the next year."""
    feed = Inputs(spark, folder).zips
    results = Results.scratch(spark)
    history.backfill_history(feed, results)
    return validate_heat(feed, results)


def heat_weight_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit heat weights to past price growth for each month and compare them with the defaults."""
    feed = Inputs(spark, folder).zips
    results = Results.scratch(spark)
    history.backfill_history(feed, results)
    return retune_weights(feed, results).withColumnsRenamed(_WEIGHT_NAMES)


def stream_release_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the releases and return the score history and current scores."""
    refreshed = follow_releases(Inputs(spark, folder), Results.scratch(spark))
    return refreshed.select(
        "data_through", "zip", "zip_name", "heat_score", "snapshot_at", "is_current"
    )


def stream_panel_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the releases and return the latest metrics for each ZIP and month."""
    return follow_panel(Inputs(spark, folder), Results.scratch(spark))
