"""Scoring job: compute heat scores and tiers for ZIPs, and scores for counties and closed sales."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketheat.functions.dates import date_literal
from marketheat.jobs import fetch
from marketheat.jobs.history import write_snapshots
from marketheat.operators.scoring import score_listings, score_sales
from marketheat.operators.tiers import assign_tiers
from marketheat.runtime import literal_table, run_concurrently
from marketheat.settings import DEFAULTS, Settings
from marketheat.sources.inputs import Inputs, LandedInputs
from marketheat.sources.panels import ZipFeed
from marketheat.sources.results import Results

log = logging.getLogger(__name__)


def mine(inputs: Inputs, results: Results, settings: Settings = DEFAULTS) -> DataFrame:
    """Run ZIP, county and sale scoring and return market scores. Only the ZIP feed is required."""
    feed = inputs.zips
    scores, *_ = run_concurrently(
        inputs.spark,
        lambda: run_zip_scoring(feed, results, settings),
        lambda: run_county_scoring(inputs, results, settings),
        lambda: run_sale_scoring(inputs, results, settings),
    )
    return scores


def fetch_and_score(
    inputs: Inputs, results: Results, settings: Settings = DEFAULTS, force: bool = False
) -> LandedInputs | None:
    """Fetch sources, then score the landed files if housing data changed or ``force`` is set.

    Returns the scored inputs, or None if scoring was skipped. The fetch state is committed after
    the results are written, so an interrupted run is retried by the next one.
    """
    manifest = fetch.land_changed_sources(inputs, results, settings, force)
    landed_inputs = None
    if force or fetch.has_scored_feed_changes(manifest):
        fetch.backfill_landing_files(inputs, results, manifest)
        landed_inputs = LandedInputs(inputs, results.landing_folder)
        mine(landed_inputs, results, settings)
    fetch.commit_fetch(results, manifest)
    return landed_inputs


def run_zip_scoring(
    feed: ZipFeed, results: Results, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the market scores and upsert them into the history as their data month's snapshot."""
    now = datetime.now(UTC)
    scores = publish_market_scores(feed, results, settings, now)
    snapshot = scores.withColumns(
        {"data_through": date_literal(feed.newest_period), "snapshot_at": F.lit(now)}
    )
    write_snapshots(results.score_history, snapshot, settings.max_snapshots)
    return scores


def publish_market_scores(
    feed: ZipFeed,
    results: Results,
    settings: Settings = DEFAULTS,
    now: datetime | None = None,
) -> DataFrame:
    """Score ZIPs and assign tiers, then overwrite the market scores and run metadata tables."""
    scores = results.market_scores.overwrite(
        assign_tiers(score_listings(feed, settings), settings)
    )
    metadata = (feed.newest_period, settings.lookback_months, now or datetime.now(UTC))
    results.run_metadata.overwrite(
        literal_table(results.spark, [metadata], results.run_metadata.schema)
    )
    return scores


def run_county_scoring(
    inputs: Inputs, results: Results, settings: Settings = DEFAULTS
) -> DataFrame | None:
    """Write the county scores, or return None without writing if the feed is missing."""
    if not inputs.has("county_listings"):
        log.warning("No county feed in %s; county scores skipped", inputs.folder)
        return None
    return results.county_scores.overwrite(score_listings(inputs.counties, settings))


def run_sale_scoring(
    inputs: Inputs, results: Results, settings: Settings = DEFAULTS
) -> DataFrame | None:
    """Write the closed-sale scores, unless the tracker is missing (returns None) or empty."""
    if not inputs.has("sale_tracker"):
        log.warning("No sale tracker in %s; sale scores skipped", inputs.folder)
        return None
    if inputs.sales.newest_period is None:
        log.warning(
            "The sale tracker has no ZIP-level, all-residential rows; sale scores skipped"
        )
        return literal_table(results.spark, [], results.sale_scores.schema)
    return results.sale_scores.overwrite(score_sales(inputs.sales, settings))
