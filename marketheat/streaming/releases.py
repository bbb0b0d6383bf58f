"""Incrementally update the score history and current scores as listing releases arrive.

A score depends on its entire release, whose rows may arrive out of order and across micro-batches.
A stateful aggregation holds running totals per release, ZIP and month, so each raw row is read once
and never stored. Totals are windowed by arrival day, and a watermark on arrival time lets Spark
evict closed windows. State therefore does not grow with the age of the stream, and late rows are
never dropped: a row that arrives years after its release starts a new total in that day's window.

Each micro-batch emits only the totals that changed. To score a release, these are merged with its
existing totals, which are stored in one of the release's two table partitions (the ``shelf``
column). The merge writes to the inactive partition and only then marks it as active, so an
interrupted batch can be replayed safely.
"""

from collections.abc import Sequence
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from marketheat.functions.dates import date_literal
from marketheat.jobs.history import replace_months, score_releases, read_snapshot_slots
from marketheat.operators import snapshots
from marketheat.runtime import literal_table, materialize
from marketheat.settings import DEFAULTS, Settings
from marketheat.sources.inputs import Inputs
from marketheat.sources.layouts import LISTING_MEASURES
from marketheat.sources.panels import ZipFeed
from marketheat.sources.results import Results
from marketheat.sources.tables import KeyedTable, Table
from marketheat.streaming.batches import (
    DEFAULT_TRIGGER,
    TriggerOptions,
    run_file_stream,
)

_JOB = "releases"
_RELEASES_AT_ONCE = 256
_ARRIVAL_WINDOW = "1 day"
_KEY = [*snapshots.TOTALS_KEY, "arrived_at"]


def follow_releases(
    inputs: Inputs,
    results: Results,
    settings: Settings = DEFAULTS,
    pace: TriggerOptions = DEFAULT_TRIGGER,
) -> DataFrame:
    """Run the stream and return the history, with ``is_current`` on the latest release's rows."""
    apply_batch = partial(apply_release_batch, results, settings)
    run_file_stream(
        inputs,
        "listing_releases",
        apply_batch,
        results,
        _JOB,
        pace,
        _aggregate_running_totals,
    )
    latest_snapshot_at = (
        results.current_scores.read_or_empty().agg(F.max("snapshot_at")).scalar()
    )
    history = results.score_history.read_or_empty()
    return history.withColumn(
        "is_current", F.col("snapshot_at").eqNullSafe(latest_snapshot_at)
    )


def apply_release_batch(
    results: Results, settings: Settings, changed: DataFrame, batch_id: int
) -> None:
    """Merge a micro-batch's changed totals and rescore the retained releases they affect."""
    # Write and read back to move the rows into the job's own session, where AQE is not disabled.
    changed = results.table(
        f"streams/{_JOB}/changed", _totals_table(results).schema
    ).overwrite(changed)
    if changed.isEmpty():
        return
    existing_outcomes = _outcomes_table(results).read_or_empty()
    affected_releases = (
        changed.select("published_at")
        .distinct()
        .join(existing_outcomes, "published_at", "left")
    )
    active_partitions = materialize(
        affected_releases.select(F.coalesce("shelf", 2 * F.unix_micros("published_at")))
    )
    for chunk in batched(active_partitions.toLocalIterator(), _RELEASES_AT_ONCE):
        outcomes = _merge_totals(
            results, changed, [partition for [partition] in chunk], settings
        )
        _outcomes_table(results).upsert(
            outcomes.withColumn("batch", F.lit(batch_id).cast("long"))
        )
    _refresh_scores(results, settings, batch_id)


def _aggregate_running_totals(rows: DataFrame) -> DataFrame:
    """Aggregate release totals per arrival window.

    The batch timestamp is checkpointed, so a replayed batch falls into the same window.
    """
    panel = (
        ZipFeed(rows)
        .panel(LISTING_MEASURES)
        .withColumn("arrived_at", F.current_timestamp())
    )
    totals = snapshots.aggregate_release_totals(
        panel.withWatermark("arrived_at", _ARRIVAL_WINDOW),
        F.window("arrived_at", _ARRIVAL_WINDOW),
    )
    return totals.withColumn("arrived_at", F.col("window.start")).drop("window")


def _merge_totals(
    results: Results,
    changed: DataFrame,
    active_partitions: Sequence[int],
    settings: Settings,
) -> DataFrame:
    """Merge changed and existing totals into the inactive partitions; return release outcomes."""
    table = _totals_table(results)
    target_partitions = [partition ^ 1 for partition in active_partitions]
    partition_lookup = [(partition >> 1, partition) for partition in target_partitions]
    partition_lookup = F.broadcast(
        literal_table(
            table.spark, partition_lookup, "published_at timestamp, shelf long"
        )
    )
    existing = table.read_partitions(active_partitions).drop("shelf")
    join_condition = [existing[name].eqNullSafe(changed[name]) for name in _KEY]
    merged = changed.unionByName(existing.join(changed, join_condition, "left_anti"))
    table.replace_partitions(merged.join(partition_lookup, "published_at"))
    outcomes = snapshots.release_outcomes(
        table.read_partitions(target_partitions), settings.lookback_months
    )
    return outcomes.join(partition_lookup, "published_at")


def _refresh_scores(results: Results, settings: Settings, batch_id: int) -> None:
    """Rescore stale months in the history and overwrite the current scores.

    Both lists of months collected to the driver are bounded by the history's retention limit.
    """
    history = results.score_history
    outcomes = _outcomes_table(results).read()
    versions = outcomes.select(
        F.col("published_at").alias("snapshot_at"),
        "shelf",
        (F.col("batch") == batch_id).alias("is_touched"),
    )

    def collect_by_month(releases: DataFrame) -> dict:
        rows = (
            releases.join(versions, "snapshot_at", "left").drop("snapshot_at").collect()
        )
        return {row.data_through: row for row in rows}

    retained = collect_by_month(
        snapshots.get_retained_releases(outcomes, settings.max_snapshots)
    )
    stored = collect_by_month(
        history.read_or_empty().select("data_through", "snapshot_at").distinct()
    )
    stale = [
        row
        for month, row in retained.items()
        if row.is_touched or stored.get(month) != row
    ]
    # A month loses its snapshot when late rows show that its release runs through a later month.
    unchanged_months = {month for month, row in stored.items() if not row.is_touched}
    months_to_keep = sorted(unchanged_months | retained.keys())[
        -settings.max_snapshots :
    ]
    rescored = _rescore_releases(results, settings, stale) if stale else None
    rescored_months = [row.data_through for row in stale]
    replace_months(
        history, read_snapshot_slots(history), rescored, rescored_months, months_to_keep
    )

    current_month = date_literal(
        max(retained, key=lambda month: retained[month].shelf, default=None)
    )
    is_current = F.col("data_through") == current_month
    results.current_scores.overwrite(history.read_or_empty().filter(is_current))


def _rescore_releases(
    results: Results, settings: Settings, releases: Sequence[Row]
) -> DataFrame:
    release_rows = [(row.data_through, row.shelf >> 1) for row in releases]
    releases_df = literal_table(
        results.spark, release_rows, "data_through date, snapshot_at timestamp"
    )
    totals = _totals_table(results).read_partitions(row.shelf for row in releases)
    return score_releases(totals, F.broadcast(releases_df), settings)


def _totals_table(results: Results) -> Table:
    """Return the running totals table, partitioned by ``shelf``.

    A release published at epoch microsecond ``n`` uses partitions ``2n`` and ``2n + 1``.
    """
    measure_schema = ", ".join(
        f"{name}_sum double, {name}_n bigint" for name in LISTING_MEASURES
    )
    key_schema = "published_at timestamp, zip string, period date, zip_name string, arrived_at timestamp"
    return results.table(
        f"streams/{_JOB}/totals", f"{key_schema}, {measure_schema}", "shelf"
    )


def _outcomes_table(results: Results) -> KeyedTable:
    return results.keyed_table(
        f"streams/{_JOB}/outcomes",
        "published_at timestamp, data_through date, has_markets boolean, shelf long, batch long",
    )
