"""Queries for syncing sources and refreshing results."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketheat.functions.dates import date_literal
from marketheat.jobs.daily import refresh
from marketheat.jobs.fetch import SCORED_FEEDS, sync_sources
from marketheat.jobs.mine import fetch_and_score
from marketheat.operators import manifest
from marketheat.settings import DEFAULTS, Settings
from marketheat.sources.fetch_state import parse_latest_versions
from marketheat.sources.inputs import Inputs
from marketheat.sources.layouts import PRICE
from marketheat.sources.results import Results
from marketheat.streaming.intake import follow_intake, rejected_files

# A fixed timestamp keeps queries deterministic; pass the current time for live results.
FIXED_NOW = datetime(2026, 6, 20, 6, tzinfo=UTC)


def fetch_state_read(spark: SparkSession, folder: str) -> DataFrame:
    """Read each source's latest recorded version from the JSON state files."""
    return parse_latest_versions(Inputs(spark, folder).read("fetch_states"))


def source_change_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each probed source has changed since its last fetch, with the reason."""
    probes = Inputs(spark, folder).read("source_probes")
    plan = manifest.plan_fetch(probes, fetch_state_read(spark, folder))
    probed = plan.filter(F.col("probed_at").isNotNull())
    return probed.select("source_name", "feed", "decision", "reason")


def source_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Run the fetch job and return each source's outcome and recorded version."""
    return sync_sources(Inputs(spark, folder), Results.scratch(spark)).drop(
        "feed", "reason"
    )


def source_sync_forced(spark: SparkSession, folder: str) -> DataFrame:
    """Force a fetch of every probed source and return each outcome with its reason."""
    return sync_sources(Inputs(spark, folder), Results.scratch(spark), force=True).drop(
        "feed"
    )


def fetch_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Run the fetch job and aggregate its results by feed."""
    return manifest.totals_by_feed(
        sync_sources(Inputs(spark, folder), Results.scratch(spark))
    )


def data_freshness(
    spark: SparkSession, folder: str, now: datetime = FIXED_NOW
) -> DataFrame:
    """Return each source's age, along with the latest fetch time and the latest data month."""
    data_through = Inputs(spark, folder).zips.newest_period
    return manifest.compute_freshness(
        fetch_state_read(spark, folder), now, data_through
    )


def mine_fetched_files(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS, force: bool = False
) -> DataFrame:
    """Fetch the sources and score the three feeds directly from the landed files."""
    results = Results.scratch(spark)
    landed = fetch_and_score(Inputs(spark, folder), results, settings, force)
    latest_periods = (
        [feed.newest_period for feed in (landed.zips, landed.counties, landed.sales)]
        if landed
        else [None] * len(SCORED_FEEDS)
    )
    listing_columns = ["data_months", PRICE]
    sale_columns = ["data_periods", "median_sale_price"]
    tables = [
        (results.market_scores, ["zip", "zip_name", *listing_columns]),
        (results.county_scores, ["county_fips", "county_name", *listing_columns]),
        (results.sale_scores, ["zip", F.lit(None).cast("string"), *sale_columns]),
    ]
    scores = (
        table.read_or_empty().select(
            F.lit(feed), *columns, "heat_score", date_literal(month)
        )
        for feed, (table, columns), month in zip(SCORED_FEEDS, tables, latest_periods)
    )
    output_columns = (
        "feed",
        "code",
        "name",
        "periods",
        "price",
        "heat_score",
        "data_through",
    )
    return reduce(DataFrame.union, scores).toDF(*output_columns)


def daily_refresh(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS, force: bool = False
) -> DataFrame:
    """Run the daily job on an empty results folder and return each stage's status and row count."""
    summary = refresh(Inputs(spark, folder), Results.scratch(spark), settings, force)
    return summary.select("stage", "status", "row_count")


def stream_file_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the files and count accepted files, records and bytes, and rejected files, per feed."""
    return follow_intake(Inputs(spark, folder), Results.scratch(spark))


def stream_rejected_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files rejected by the intake stream, with their missing columns."""
    results = Results.scratch(spark)
    follow_intake(Inputs(spark, folder), results)
    return rejected_files(results)
