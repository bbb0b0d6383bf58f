"""Score history jobs: maintain one replaceable snapshot per data month and report top movers."""

import logging
from collections.abc import Collection
from datetime import date
from itertools import chain, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketheat.operators import snapshots
from marketheat.operators.heat import heat_scores
from marketheat.operators.momentum import (
    get_gainers_and_losers,
    compute_latest_momentum,
)
from marketheat.runtime import broadcast_if_small, literal_table, materialize
from marketheat.settings import DEFAULTS, Settings
from marketheat.sources.layouts import LISTING_MEASURES
from marketheat.sources.panels import ZipFeed
from marketheat.sources.results import Results
from marketheat.sources.tables import Table

log = logging.getLogger(__name__)


def write_snapshots(history: Table, scores: DataFrame, keep: int) -> None:
    """Upsert the monthly snapshots in ``scores``, retaining the latest ``keep`` months overall.

    Snapshots are keyed by data month rather than by run, so a rerun adds no rows.
    """
    incoming_months = snapshots.get_latest_snapshot_months(scores, keep)
    slots = read_snapshot_slots(history)
    retained_months = sorted({*slots, *incoming_months})[-keep:]
    replace_months(history, slots, scores, incoming_months, retained_months)


def read_snapshot_slots(history: Table) -> dict[date, int]:
    """Map each stored data month to its partition slot. The retention limit bounds the size."""
    if not history.exists():
        return {}
    return dict(
        history.read("slot").select("data_through", "slot").distinct().collect()
    )


def replace_months(
    history: Table,
    slots: dict[date, int],
    scores: DataFrame | None,
    incoming_months: Collection[date],
    kept: Collection[date],
) -> dict[date, int]:
    """Write ``incoming_months`` from ``scores``, retaining only the months in ``kept``.

    New months overwrite the partition slots of expired months, so eviction needs no extra write
    and does not touch other months' files. Expired slots that are not reused are truncated.
    Returns the updated month-to-slot mapping.
    """
    expired_slots = [slot for month, slot in sorted(slots.items()) if month not in kept]
    free_slots = chain(
        expired_slots, (slot for slot in count() if slot not in slots.values())
    )
    assignments = {
        month: slots[month] if month in slots else next(free_slots)
        for month in sorted(set(incoming_months) & set(kept))
    }
    if assignments:
        slot_lookup = literal_table(
            history.spark, list(assignments.items()), "data_through date, slot long"
        )
        history.replace_partitions(
            scores.join(F.broadcast(slot_lookup), "data_through")
        )
    for slot in set(expired_slots) - set(assignments.values()):
        history.empty_partition(slot)
    if expired_slots:
        log.info("Evicted %d snapshots", len(expired_slots))
    return {month: slot for month, slot in slots.items() if month in kept} | assignments


def score_releases(
    totals: DataFrame, releases: DataFrame, settings: Settings
) -> DataFrame:
    """Build a snapshot per release from ``totals`` and score the markets within each release."""
    markets = snapshots.build_snapshots_from_totals(
        totals, releases, settings.lookback_months
    )
    return heat_scores(markets, settings.listing_weights, by=["snapshot_at"])


def apply_releases(
    releases: ZipFeed, results: Results, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert each release as the snapshot for its data month and return the stored history.

    All releases are scored in one pass, then written one at a time in publication order. Each
    write evicts expired snapshots, so the history stays valid if the run is interrupted.
    """
    history = results.score_history
    release_col = F.unix_micros("snapshot_at").alias("release")
    totals = materialize(
        snapshots.aggregate_release_totals(releases.panel(LISTING_MEASURES))
    )
    outcomes = snapshots.release_outcomes(totals, settings.lookback_months).filter(
        "has_markets"
    )
    nonempty_releases = broadcast_if_small(
        outcomes.withColumnRenamed("published_at", "snapshot_at")
    )
    staging = Results.scratch(results.spark).table(
        "releases", history.schema, "release"
    )
    staging.replace_partitions(
        score_releases(totals, nonempty_releases, settings).select("*", release_col)
    )

    slots = read_snapshot_slots(history)
    release_months = (
        staging.read_or_empty().select(release_col, "data_through").distinct()
    )
    for release_id, month in release_months.orderBy("release").toLocalIterator():
        retained_months = sorted({*slots, month})[-settings.max_snapshots :]
        slots = replace_months(
            history,
            slots,
            staging.read_partitions([release_id]),
            [month],
            retained_months,
        )
    return history.read_or_empty()


def backfill_history(
    feed: ZipFeed, results: Results, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill scores as of each month in the retention window and return the stored history."""
    months = feed.periods[: settings.max_snapshots]
    markets = snapshots.backfill_snapshots(feed, months, settings.lookback_months)
    scores = heat_scores(markets, settings.listing_weights, by=["data_through"])
    timestamped = scores.withColumn("snapshot_at", F.current_timestamp())
    write_snapshots(results.score_history, timestamped, settings.max_snapshots)
    return results.score_history.read_or_empty()


def report_momentum(results: Results, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the top gainers and losers in the history, or no rows with under two snapshots."""
    history = results.score_history.read_or_empty()
    return get_gainers_and_losers(
        compute_latest_momentum(history, settings.listing_weights)
    )
