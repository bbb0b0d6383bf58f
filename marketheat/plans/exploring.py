"""Queries that write intermediate results and then read only from the stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketheat.jobs import explore
from marketheat.jobs.forecast import forecast_every_market
from marketheat.jobs.ingest import write_panel
from marketheat.jobs.mine import run_sale_scoring, run_zip_scoring
from marketheat.jobs.validate import compare_with_baselines
from marketheat.operators.ranking import collect_top_market_codes
from marketheat.operators.scoring import score_listings
from marketheat.operators.tiers import with_null_tiers
from marketheat.operators.views import filter_by_states
from marketheat.plans.scores import HOME_STATES
from marketheat.runtime import run_concurrently
from marketheat.sources.inputs import Inputs
from marketheat.sources.results import Results

# ZIP codes the feed assigns to listings with an unknown location.
PLACEHOLDER_ZIPS = ("99999", "00000")


def market_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return each market's heat score, tier, sale score, projected change and forecast error."""
    inputs = Inputs(spark, folder)
    results = Results.scratch(spark)
    feed = inputs.zips
    run_concurrently(
        spark,
        lambda: run_zip_scoring(feed, results),
        lambda: run_sale_scoring(inputs, results),
        lambda: forecast_every_market(feed, results),
        lambda: compare_with_baselines(feed, results),
    )
    return explore.publish_scorecard(results)


def forecast_watchlist(
    spark: SparkSession, folder: str, zips: Sequence[str] | None = None
) -> DataFrame:
    """Return prices and forecasts for the selected markets, ranked by projected change.

    ``zips`` defaults to the 25 hottest markets in the home states plus the placeholder ZIPs.
    """
    feed = Inputs(spark, folder).zips
    results = Results.scratch(spark)
    scores, *_ = run_concurrently(
        spark,
        lambda: results.market_scores.overwrite(with_null_tiers(score_listings(feed))),
        lambda: write_panel(feed, results.zip_panel),
        lambda: forecast_every_market(feed, results),
    )
    if zips is None:
        zips = [
            *collect_top_market_codes(filter_by_states(scores, HOME_STATES), 25),
            *PLACEHOLDER_ZIPS,
        ]
    return explore.publish_watchlist(results, zips)


def seasonal_patterns(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Summarize each ZIP and metric by calendar month, passing ``options`` to ``publish_seasons``."""
    results = Results.scratch(spark)
    write_panel(Inputs(spark, folder).zips, results.zip_panel)
    return explore.publish_seasons(results, **options)


def market_deep_dive(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return a market's history, year-over-year change and forecast.

    ``options`` are passed to ``publish_deep_dive``.
    """
    feed = Inputs(spark, folder).zips
    results = Results.scratch(spark)
    run_concurrently(
        spark,
        lambda: results.market_scores.overwrite(with_null_tiers(score_listings(feed))),
        lambda: write_panel(feed, results.zip_panel),
    )
    return explore.publish_deep_dive(results, **options)
