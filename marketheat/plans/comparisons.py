"""Queries that compare listing scores with closed sales, the price index and census data."""

from pyspark.sql import DataFrame, SparkSession

from marketheat.jobs.ingest import ingest_demographics
from marketheat.operators import crosschecks
from marketheat.operators.rollup import roll_up_listings, roll_up_sales
from marketheat.operators.scoring import score_listings, score_sales
from marketheat.operators.tiers import with_null_tiers
from marketheat.plans.scores import scored_zips
from marketheat.plans.tiering import tiered_zips
from marketheat.runtime import run_concurrently
from marketheat.settings import DEFAULTS
from marketheat.sources.census import demographics
from marketheat.sources.inputs import Inputs
from marketheat.sources.price_index import parse_state_index
from marketheat.sources.results import Results


def _load_provider_scores(
    spark: SparkSession, folder: str, with_tiers: bool = False
) -> DataFrame:
    listing_query = tiered_zips if with_tiers else scored_zips
    provider_scores = run_concurrently(
        spark,
        lambda: listing_query(spark, folder, "zip_name"),
        lambda: score_sales(Inputs(spark, folder).sales, columns=[]),
    )
    return crosschecks.join_provider_scores(*provider_scores)


def provider_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ZIP's listing-based and sale-based heat scores, with its tier."""
    return _load_provider_scores(spark, folder, with_tiers=True)


def provider_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation between the two providers' scores over ZIPs scored by both."""
    return crosschecks.compute_provider_correlation(
        _load_provider_scores(spark, folder)
    )


def provider_disagreement(
    spark: SparkSession, folder: str, count: int = 25
) -> DataFrame:
    """Return the ZIPs with the largest score differences between the two providers."""
    return crosschecks.get_largest_disagreements(
        _load_provider_scores(spark, folder), count
    )


def state_price_crosscheck(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each state's year-over-year price change across three independent sources."""
    inputs = Inputs(spark, folder)
    lookback = DEFAULTS.lookback_months
    return crosschecks.price_signals_by_state(
        roll_up_listings(inputs.zips, lookback),
        roll_up_sales(inputs.sales, lookback),
        parse_state_index(inputs.read("hpi_state_lines")),
    )


def demographics_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the census payloads into cleaned metrics per ZIP, with the homeownership rate."""
    return demographics(Inputs(spark, folder).read("acs_payloads"))


def demographics_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Run the census job and return the stored demographics for ZIPs in the market scores."""
    inputs = Inputs(spark, folder)
    results = Results.scratch(spark)
    results.market_scores.overwrite(with_null_tiers(score_listings(inputs.zips)))
    return ingest_demographics(inputs, results)


def market_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each market's heat score and price with income, rent burden and homeownership."""
    return crosschecks.with_demographics(
        scored_zips(spark, folder, "median_listing_price"),
        demographics_flatten(spark, folder),
    )
