"""Snapshots: market rollups for one data month, built from releases or from the full panel.

A snapshot stores the raw features alongside the score. Scores are relative to their own month's
population, so comparing two months requires rescoring their features together.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketheat.functions.dates import subtract_months
from marketheat.operators.rollup import Rollup, measure_totals, min_required_months
from marketheat.runtime import literal_table
from marketheat.sources.layouts import LISTING_MEASURES
from marketheat.sources.panels import ZipFeed

TOTALS_KEY = ["published_at", "zip", "period", "zip_name"]
_SNAPSHOT_KEY = ["zip", "data_through", "snapshot_at"]


def aggregate_release_totals(releases: DataFrame, *extra_keys: Column) -> DataFrame:
    """Aggregate a typed panel to the sums and counts scoring needs, grouped by ``TOTALS_KEY``.

    Rows with a null ZIP are kept because they also determine their release's latest data month.
    """
    dated = releases.dropna(subset=["published_at", "period"])
    return dated.groupBy(*TOTALS_KEY, *extra_keys).agg(
        *measure_totals(LISTING_MEASURES)
    )


def release_outcomes(releases: DataFrame, lookback: int) -> DataFrame:
    """Compute ``data_through`` and ``has_markets`` for each release in a panel or its totals.

    A ZIP is covered if enough of its latest months fall within the lookback window, so this needs
    neither the measures nor a join back to the source rows.
    """
    periods = F.sort_array(F.collect_set("period"), asc=False)
    zip_coverage = releases.groupBy("published_at", "zip").agg(
        F.get(periods, 0).alias("newest"),
        F.get(periods, min_required_months(lookback) - 1).alias("covered_from"),
    )
    max_covered_from = F.max(F.when(F.col("zip").isNotNull(), F.col("covered_from")))
    has_markets = max_covered_from >= F.add_months(F.max("newest"), 1 - lookback)
    return zip_coverage.groupBy("published_at").agg(
        F.max("newest").alias("data_through"),
        F.coalesce(has_markets, F.lit(False)).alias("has_markets"),
    )


def releases_by_month(outcomes: DataFrame) -> DataFrame:
    """Return the count and latest publication time of releases with markets, per data month."""
    return (
        outcomes.filter("has_markets")
        .groupBy("data_through")
        .agg(F.count("*").alias("releases"), F.max("published_at").alias("snapshot_at"))
    )


def get_retained_releases(outcomes: DataFrame, keep: int) -> DataFrame:
    """Return the latest release with markets for each of the ``keep`` most recent data months.

    This matches applying releases sequentially, each overwriting its month and evicting the
    oldest, so superseded releases never need to be rolled up.
    """
    months = releases_by_month(outcomes).select("data_through", "snapshot_at")
    return months.orderBy(F.desc("data_through")).limit(keep)


def retention_by_month(outcomes: DataFrame, history: DataFrame) -> DataFrame:
    """Report whether ``history`` retains each released data month, and its stored row count."""
    stored_counts = history.groupBy("data_through").count()
    return (
        releases_by_month(outcomes)
        .join(stored_counts, "data_through", "left")
        .withColumns(
            {
                "kept": F.col("count").isNotNull(),
                "stored_rows": F.coalesce("count", F.lit(0)),
            }
        )
        .drop("count")
    )


def build_release_snapshots(
    releases: DataFrame, retained: DataFrame, lookback: int
) -> DataFrame:
    """Build unscored snapshots of the ``retained`` releases, rolling up each independently."""
    rollup = Rollup(LISTING_MEASURES, "zip_name", lookback)
    return rollup.covered_markets(
        _filter_to_lookback(releases, retained, lookback), _SNAPSHOT_KEY
    )


def build_snapshots_from_totals(
    totals: DataFrame, retained: DataFrame, lookback: int
) -> DataFrame:
    """Build the same snapshots as ``build_release_snapshots`` from ``aggregate_release_totals``."""
    rollup = Rollup(LISTING_MEASURES, "zip_name", lookback)
    return rollup.from_monthly_totals(
        _filter_to_lookback(totals, retained, lookback), _SNAPSHOT_KEY
    )


def _filter_to_lookback(
    releases: DataFrame, retained: DataFrame, lookback: int
) -> DataFrame:
    joined = releases.join(retained, F.col("published_at") == F.col("snapshot_at"))
    return joined.filter(F.col("period") >= F.add_months("data_through", 1 - lookback))


def backfill_snapshots(
    feed: ZipFeed, months: Sequence[date], lookback: int
) -> DataFrame:
    """Build unscored snapshots as of each data month in ``months``."""
    # Each period contributes to at most ``lookback`` of the requested snapshots.
    pairs = sorted(
        {(subtract_months(end, lag), end) for end in months for lag in range(lookback)}
    )
    windows = literal_table(
        feed.raw.sparkSession, pairs, "period date, data_through date"
    )
    rollup = Rollup(LISTING_MEASURES, "zip_name", lookback)
    monthly = rollup.subtotals(
        feed.since(pairs[0][0] if pairs else None), ["zip", "period"]
    )
    # Partition by ZIP so that fanning months out to their snapshots needs no further shuffle.
    expanded = monthly.repartition("zip").join(F.broadcast(windows), "period")
    return rollup.covered(rollup.combine(expanded, ["zip", "data_through"]))


def get_latest_snapshot_months(history: DataFrame, count: int) -> list[date]:
    """Return up to ``count`` distinct data months from ``history``, newest first."""
    months = history.select("data_through").distinct().orderBy(F.desc("data_through"))
    return [row.data_through for row in months.take(count)]
