"""Queries that compute, explain, rank and publish heat scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketheat.jobs import mine
from marketheat.operators import heat, views
from marketheat.operators.ranking import top_n_by_heat
from marketheat.operators.rollup import roll_up_listings
from marketheat.operators.scoring import score_by_lookback, score_listings
from marketheat.settings import DEFAULTS, Settings
from marketheat.sources.inputs import Inputs
from marketheat.sources.results import Results

HOME_STATES = ("bo", "el")

_SHORT_FEATURE_NAMES = {
    "median_listing_price_yy": "price",
    "median_days_on_market_yy": "days",
    "pending_ratio": "pending",
    "price_reduced_share": "reduced",
    "active_listing_count_yy": "supply",
}


def scored_zips(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Return each rolled-up ZIP with its heat features, score and any extra ``columns``."""
    return score_listings(Inputs(spark, folder).zips, columns=columns)


def _load_display_zips(spark: SparkSession, folder: str) -> DataFrame:
    return scored_zips(spark, folder, "zip_name", *views.DISPLAY_METRICS)


def _load_display_counties(spark: SparkSession, folder: str) -> DataFrame:
    feed = Inputs(spark, folder).counties
    return score_listings(feed, columns=["county_name", *views.DISPLAY_METRICS])


def zip_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Average the latest three months of metrics for each ZIP with sufficient coverage."""
    return roll_up_listings(Inputs(spark, folder).zips, DEFAULTS.lookback_months)


def zip_heat_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an outlier-resistant heat score from 0 to 100 for each ZIP market."""
    return scored_zips(spark, folder, "zip_name").select(
        "zip", "zip_name", "heat_score"
    )


def heat_scores_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute heat scores from single-pass approximate clipping bounds, included on every row."""
    markets = zip_rollup(spark, folder).select(
        "zip", "zip_name", *DEFAULTS.listing_weights
    )
    scores = heat.approximate_heat_scores(markets, DEFAULTS.listing_weights)
    aliases = {
        f"{feature}_{bound}": f"{short_name}_{bound}"
        for feature, short_name in _SHORT_FEATURE_NAMES.items()
        for bound in ("lo", "hi")
    }
    return scores.select("zip", "zip_name", "heat_score", *aliases).withColumnsRenamed(
        aliases
    )


def heat_feature_scaling(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each market's score into raw, clipped, scaled and weighted feature values."""
    return heat.explain_heat(zip_rollup(spark, folder), DEFAULTS.listing_weights, "zip")


def lookback_sweep(
    spark: SparkSession, folder: str, lookbacks: Sequence[int] = (1, 3, 6, 12)
) -> DataFrame:
    """Score and rank each market over several lookback windows to assess rank stability."""
    return score_by_lookback(Inputs(spark, folder).zips, lookbacks)


def mine_markets(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the mining job and return the stored market scores with their tiers."""
    return mine.mine(Inputs(spark, folder), Results.scratch(spark), settings)


def county_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Run the mining job's county stage, which scores counties relative to each other."""
    results = Results.scratch(spark)
    mine.run_county_scoring(Inputs(spark, folder), results)
    return results.county_scores.read_or_empty()


def sale_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Run the mining job's closed-sales stage, which computes an independent heat score per ZIP."""
    results = Results.scratch(spark)
    mine.run_sale_scoring(Inputs(spark, folder), results)
    return results.sale_scores.read_or_empty()


def top_markets(spark: SparkSession, folder: str, count: int = 25) -> DataFrame:
    """Return the top ZIP markets by current heat score."""
    return views.market_leaders(_load_display_zips(spark, folder), count)


def top_markets_in_states(
    spark: SparkSession,
    folder: str,
    states: Sequence[str] = HOME_STATES,
    count: int = 25,
) -> DataFrame:
    """Return the top markets in ``states``, scored on the national scale."""
    top_zips = top_n_by_heat(
        views.filter_by_states(scored_zips(spark, folder, "zip_name"), states), count
    )
    return top_zips.select("zip", "position", "zip_name", "state", "heat_score")


def top_counties(spark: SparkSession, folder: str, count: int = 25) -> DataFrame:
    """Return the top counties by current heat score."""
    return views.county_leaders(_load_display_counties(spark, folder), count)


def county_scores_table(
    spark: SparkSession, folder: str, count: int = 500
) -> DataFrame:
    """Return the top counties by heat score with their underlying metrics."""
    scores = _load_display_counties(spark, folder)
    return views.build_scores_table(scores, "county_fips", "county_name", count)


def state_heat(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean heat score per state and flag the hottest state."""
    return views.heat_by_state(scored_zips(spark, folder, "zip_name"))


def market_table_export(
    spark: SparkSession, folder: str, count: int = 300
) -> DataFrame:
    """Return the top markets by heat score, formatted for export."""
    return views.market_table(_load_display_zips(spark, folder), count)


def market_search(
    spark: SparkSession,
    folder: str,
    terms: Sequence[str] = ("PEÑÉ", "Lake", ", EL", "$4"),
) -> DataFrame:
    """For each of ``terms``, return the scored markets whose display values contain it."""
    return views.search_markets(_load_display_zips(spark, folder), terms)


def scatter_sample(spark: SparkSession, folder: str, count: int = 2000) -> DataFrame:
    """Return a deterministic sample of markets for plotting price against pending ratio."""
    return views.sample_markets(_load_display_zips(spark, folder), DEFAULTS.seed, count)
