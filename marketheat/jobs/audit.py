"""Data quality jobs that quarantine invalid rows and track revisions in provider feeds."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketheat.operators.metrics import CategoryMetrics
from marketheat.operators.quarantine import (
    ACCEPTED,
    REJECTION_REASONS,
    summarize_quality_by_market,
    validate_rows,
)
from marketheat.operators.revisions import revision_log
from marketheat.runtime import run_concurrently
from marketheat.settings import DEFAULTS, Settings
from marketheat.sources.inputs import Inputs
from marketheat.sources.panels import ListingFeed, ZipFeed
from marketheat.sources.results import Results
from marketheat.sources.tables import Table

log = logging.getLogger(__name__)


def quarantine_feeds(
    inputs: Inputs, results: Results, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write clean listing panels, quarantine invalid rows and return a per-market quality summary.

    A clean panel has at most one row per market and month. The ZIP feed is required; the county
    feed is skipped if absent. Nothing is written if either is missing a required column.
    """
    feed_specs = [("zip", inputs.zips, results.clean_zip_panel)]
    if inputs.has("county_listings"):
        feed_specs.append(("county", inputs.counties, results.clean_county_panel))
    else:
        log.warning("No county feed in %s; it is not validated", inputs.folder)
    tasks = (partial(_write_valid_rows, *spec, settings) for spec in feed_specs)
    accepted_dfs, rejected_dfs = zip(*run_concurrently(inputs.spark, *tasks))

    union_all = partial(
        reduce, partial(DataFrame.unionByName, allowMissingColumns=True)
    )
    metrics = CategoryMetrics("verdict", REJECTION_REASONS)
    quarantine_df = results.quarantine.overwrite(metrics.watch(union_all(rejected_dfs)))
    for verdict, stats in metrics.groups().items():
        log.info("Quarantined %d rows as %s", stats.rows, verdict)
    return results.feed_faults.overwrite(
        summarize_quality_by_market(union_all([*accepted_dfs, quarantine_df]))
    )


def _write_valid_rows(
    panel: str, feed: ListingFeed, table: Table, settings: Settings
) -> list[DataFrame]:
    """Write the valid rows; return accepted and rejected rows with standardized column names."""
    validated_df = validate_rows(feed, settings.min_plausible_price)
    is_accepted = F.col("verdict") == ACCEPTED
    accepted_df = table.overwrite(validated_df.filter(is_accepted)).withColumn(
        "verdict", F.lit(ACCEPTED)
    )
    column_mapping = {feed.key: "code", feed.name: "name"}
    split_dfs = (accepted_df, validated_df.filter(~is_accepted))
    return [
        df.withColumnsRenamed(column_mapping).withColumn("panel", F.lit(panel))
        for df in split_dfs
    ]


def log_revisions(releases: ZipFeed, results: Results) -> DataFrame:
    """Overwrite the revision log with every value that a release added, dropped or restated."""
    return results.revision_log.overwrite(revision_log(releases.panel()))
