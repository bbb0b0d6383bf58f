"""Merge overlapping, revised releases into one panel with the latest values per ZIP and month.

The state is one row of sums and counts per ZIP and month, double-buffered in two ``place``
partitions per month. A batch merges its rows with the active partition, writes to the inactive one,
and then records the switch in a versions table with one row per month. A batch therefore reads and
writes only the affected months, regardless of how many batches preceded it, and replays are
idempotent.
"""

from functools import partial

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from marketheat.runtime import literal_table
from marketheat.sources.inputs import Inputs
from marketheat.sources.layouts import ZIP_MEASURES
from marketheat.sources.panels import ZipFeed
from marketheat.sources.results import Results
from marketheat.sources.tables import Table
from marketheat.streaming.batches import (
    DEFAULT_TRIGGER,
    TriggerOptions,
    run_file_stream,
)

_JOB = "panel"
_KEY = ["zip", "period"]
_TOTAL_COLUMNS = [
    f"{name}_{suffix}" for name in ZIP_MEASURES for suffix in ("sum", "count")
]


def follow_panel(
    inputs: Inputs, results: Results, pace: TriggerOptions = DEFAULT_TRIGGER
) -> DataFrame:
    """Run the stream and return the stored panel."""
    run_file_stream(
        inputs,
        "listing_releases",
        partial(apply_panel_batch, results),
        results,
        _JOB,
        pace,
    )
    return results.merged_panel.read_or_empty()


def apply_panel_batch(results: Results, batch: DataFrame, batch_id: int) -> None:
    """Upsert one batch of raw release rows into the stored panel."""
    feed = ZipFeed(batch)
    if not feed.periods:
        return
    state_table = _state_table(results)
    versions_table = _versions_table(results)
    current_versions = {
        row.period: row for row in versions_table.read_or_empty().collect()
    }
    previous_versions = [
        current_versions[period]
        for period in feed.periods
        if period in current_versions
    ]
    if all(version.batch != batch_id for version in previous_versions):
        previous_state_df = state_table.read_partitions(
            version.place for version in previous_versions
        ).drop("place")
        for period in feed.periods:
            target_partition = (
                current_versions[period].place ^ 1
                if period in current_versions
                else 2 * len(current_versions)
            )
            current_versions[period] = Row(
                period=period, batch=batch_id, place=target_partition
            )
        versions_df = literal_table(
            results.spark, list(current_versions.values()), versions_table.schema
        )
        merged_df = _merge_subtotals(
            _compute_subtotals(feed.panel()).unionByName(previous_state_df)
        )
        state_table.replace_partitions(
            merged_df.join(F.broadcast(versions_df), "period")
        )
        versions_table.overwrite(versions_df.coalesce(1))

    means = {
        name: F.try_divide(f"{name}_sum", f"{name}_count") for name in ZIP_MEASURES
    }
    affected_state_df = state_table.read_partitions(
        current_versions[period].place for period in feed.periods
    )
    results.merged_panel.replace_partitions(affected_state_df.withColumns(means))


def _compute_subtotals(panel_df: DataFrame) -> DataFrame:
    """Compute sums and counts per ZIP, month and release."""
    return (
        panel_df.dropna(subset=_KEY)
        .groupBy(*_KEY, "published_at")
        .agg(
            F.col("published_at").alias("first_published_at"),
            *(F.sum(name).alias(f"{name}_sum") for name in ZIP_MEASURES),
            *(F.count(name).alias(f"{name}_count") for name in ZIP_MEASURES),
        )
    )


def _merge_subtotals(subtotals_df: DataFrame) -> DataFrame:
    """Merge subtotals into one row per key, summing only those from its latest release."""
    latest_published_at = F.max("published_at").over(Window.partitionBy(_KEY))
    is_latest = F.col("is_latest")
    return (
        subtotals_df.withColumn(
            "is_latest", F.col("published_at") == latest_published_at
        )
        .groupBy(_KEY)
        .agg(
            F.min("first_published_at").alias("first_published_at"),
            F.max("published_at").alias("published_at"),
            *(
                F.sum(F.when(is_latest, F.col(name))).alias(name)
                for name in _TOTAL_COLUMNS
            ),
        )
    )


def _state_table(results: Results) -> Table:
    totals_ddl = ", ".join(
        f"{name}_sum double, {name}_count bigint" for name in ZIP_MEASURES
    )
    return results.table(
        f"streams/{_JOB}/state",
        f"zip string, period date, first_published_at timestamp, published_at timestamp, {totals_ddl}",
        "place",
    )


def _versions_table(results: Results) -> Table:
    """Return the table that tracks each month's last applied batch and active state partition."""
    return results.table(
        f"streams/{_JOB}/versions", "period date, batch bigint, place bigint"
    )
