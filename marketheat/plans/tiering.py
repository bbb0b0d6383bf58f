"""Market tier queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketheat.jobs.history import backfill_history
from marketheat.jobs.learn import save_tier_model, track_tiers
from marketheat.jobs.mine import publish_market_scores
from marketheat.operators import tiers, views
from marketheat.plans.scores import scored_zips
from marketheat.runtime import run_concurrently
from marketheat.settings import TIER_FEATURES
from marketheat.sources.inputs import Inputs
from marketheat.sources.results import Results

_CENTER_COLUMN_ALIASES = {
    "center_median_listing_price_yy": "center_price_yy",
    "center_pending_ratio": "center_pending",
    "center_price_reduced_share": "center_reduced",
}
_SCALED_FEATURE_COLUMNS = ("scaled_price_yy", "scaled_pending", "scaled_reduced")


def tiered_zips(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Return ``scored_zips`` with each market's tier."""
    return tiers.assign_tiers(scored_zips(spark, folder, *columns, *TIER_FEATURES))


def market_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each ZIP a tier, from Hot to Soft, based on price growth, demand and price cuts."""
    return tiered_zips(spark, folder).select("zip", "heat_score", *tiers.TIER_KEY)


def market_scores_table(
    spark: SparkSession, folder: str, states: Sequence[str] = (), count: int = 500
) -> DataFrame:
    """Return the top ZIPs by heat score with tiers and metrics, optionally filtered by state."""
    filtered = views.filter_by_states(
        tiered_zips(spark, folder, "zip_name", *views.DISPLAY_METRICS), states
    )
    return views.build_scores_table(filtered, "zip", "zip_name", count)


def tier_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each tier's size and typical heat, price, growth, demand and days on market."""
    return tiers.describe_tiers(tiered_zips(spark, folder, *views.DISPLAY_METRICS))


def tier_heat(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and mean heat score of the scored markets in each tier."""
    return tiers.heat_by_tier(tiered_zips(spark, folder))


def tier_boxplot(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the distribution of heat scores in each tier."""
    return tiers.heat_distribution_by_tier(tiered_zips(spark, folder))


def tier_count_sweep(
    spark: SparkSession, folder: str, counts: Sequence[int] = range(2, 9)
) -> DataFrame:
    """Return cluster centers and costs per tier count, to help choose the number of tiers."""
    sweep = tiers.sweep_tier_counts(scored_zips(spark, folder, *TIER_FEATURES), counts)
    return sweep.withColumnsRenamed(_CENTER_COLUMN_ALIASES)


def tier_refinement(spark: SparkSession, folder: str) -> DataFrame:
    """Assign tiers without random initialization by refining heat bands until convergence."""
    refined = tiers.refine_heat_bands(scored_zips(spark, folder, *TIER_FEATURES))
    return refined.select("zip", "heat_score", *tiers.TIER_KEY)


def _build_tracking_results(spark: SparkSession, folder: str) -> Results:
    feed = Inputs(spark, folder).zips
    results = Results.scratch(spark)
    run_concurrently(
        spark,
        lambda: publish_market_scores(feed, results),
        lambda: backfill_history(feed, results),
    )
    save_tier_model(results)
    track_tiers(results)
    return results


def tier_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Return each market's monthly tier history and time in tier under the current tier model."""
    feature_columns = (
        F.col("point")[i].alias(name) for i, name in enumerate(_SCALED_FEATURE_COLUMNS)
    )
    tracking_columns = ("distance", "prev_cluster_id", "months_in_tier")
    history = _build_tracking_results(spark, folder).tier_history.read()
    return history.select(
        "data_through", "zip", *feature_columns, *tiers.TIER_KEY, *tracking_columns
    )


def tier_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Count monthly market transitions for each pair of tiers under the current tier model."""
    return _build_tracking_results(spark, folder).tier_moves.read()
