"""Delivery job: detect new, changed and missing files by scanning a folder, and land updates."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketheat.jobs.fetch import SCORED_FEEDS
from marketheat.jobs.mine import mine
from marketheat.operators.metrics import CategoryMetrics
from marketheat.runtime import materialize, collect_scalar
from marketheat.settings import DEFAULTS, Settings
from marketheat.sources.deliveries import DeliveryFolder
from marketheat.sources.feed_files import missing_columns
from marketheat.sources.inputs import Inputs, LandedInputs
from marketheat.sources.results import Results

log = logging.getLogger(__name__)

INGESTED_OUTCOMES = ("new", "changed")
ERROR_OUTCOMES = ("missing", "rejected", "failed")
_VERSION_COLUMNS = ("accepted_run", "size_bytes", "modified_at", "digest")


class DeliveryResult(NamedTuple):
    """The stored outcome for each source, and whether any file from a scored feed was ingested."""

    outcomes: DataFrame
    is_scoring_due: bool


def sync_folder(
    folder: str,
    results: Results,
    force: bool = False,
    quick: bool = False,
    run_id: int | None = None,
) -> DeliveryResult:
    """Land the folder's new and changed files, then commit their versions."""
    delivery = land_delivery(folder, results, force, quick, run_id)
    commit_delivery(results, delivery)
    return delivery


def sync_and_score(
    folder: str,
    results: Results,
    settings: Settings = DEFAULTS,
    force: bool = False,
    quick: bool = False,
) -> DeliveryResult:
    """Like ``sync_folder``, but score the landed files, if needed, before committing."""
    delivery = land_delivery(folder, results, force, quick)
    if delivery.is_scoring_due:
        mine(
            LandedInputs(Inputs(results.spark, folder), results.landing_folder),
            results,
            settings,
        )
    commit_delivery(results, delivery)
    return delivery


def land_delivery(
    folder: str,
    results: Results,
    force: bool = False,
    quick: bool = False,
    run_id: int | None = None,
) -> DeliveryResult:
    """Land files and write the ``outcome`` of every source in the folder or the state table.

    A source is 'missing' if its file no longer exists, and 'unchanged' if its content matches the
    recorded version, regardless of modification time; ``force`` disables the 'unchanged' check.
    Any other file is 'rejected' if it lacks a required column, 'failed' if it cannot be read or
    landed, and otherwise 'new' or 'changed'. Only new and changed files overwrite the landed copy
    and get a new version. Its ``accepted_run`` is ``run_id``, which defaults to the highest
    recorded value plus one.

    With ``quick``, a file whose size and modification time match the state is treated as unchanged
    without being read. The modification time of an unchanged file is updated in its version, so a
    touched file is read only once. This function does not update the state table: reruns ingest
    the same files until ``commit_delivery`` is called.
    """
    delivery_folder = DeliveryFolder(results.spark, folder)
    state_df = materialize(results.delivery_state.read_or_empty())
    run_id = run_id or (collect_scalar(state_df.agg(F.max("accepted_run"))) or 0) + 1
    classified_df = materialize(
        _classify_sources(
            _join_recorded_versions(delivery_folder, state_df, quick and not force),
            force,
        )
    )
    is_ingested = F.col("outcome").isin(*INGESTED_OUTCOMES)
    is_unchanged = F.col("outcome") == "unchanged"
    landing_results_df = delivery_folder.land(
        classified_df.filter(is_ingested), results.landing_folder
    )

    outcome = F.when(F.col("landing_error").isNull(), F.col("outcome")).otherwise(
        "failed"
    )
    version = (
        F.when(is_ingested, F.struct(*_VERSION_COLUMNS))
        .when(
            is_unchanged, F.col("seen").withField("modified_at", F.col("modified_at"))
        )
        .otherwise(F.col("seen"))
    )
    outcomes_df = (
        classified_df.join(landing_results_df, "source_name", "left")
        .withColumns({"outcome": outcome, "accepted_run": F.lit(run_id)})
        .withColumn("version", version)
        .withColumn("reason", F.coalesce("landing_error", "reason"))
        .select(
            F.lit(run_id).alias("run"),
            "source_name",
            "feed",
            "outcome",
            "reason",
            "version.*",
        )
    )
    metrics = CategoryMetrics(
        "outcome",
        (*INGESTED_OUTCOMES, "unchanged", *ERROR_OUTCOMES),
        example=(F.min, F.concat_ws(": ", "source_name", "reason")),
        is_scored=(F.bool_or, F.col("feed").isin(*SCORED_FEEDS)),
    )
    stored_df = results.delivery_outcomes.overwrite(metrics.watch(outcomes_df))
    stats_by_outcome = metrics.groups()
    for name, (count, example, _) in stats_by_outcome.items():
        level = logging.WARNING if name in ERROR_OUTCOMES else logging.INFO
        log.log(level, "%d sources %s, such as %s", count, name, example)
    is_scoring_due = any(
        stats_by_outcome[name].is_scored
        for name in INGESTED_OUTCOMES
        if name in stats_by_outcome
    )
    log.info("Scoring is due" if is_scoring_due else "No housing file was taken in")
    return DeliveryResult(stored_df, is_scoring_due)


def commit_delivery(results: Results, delivery: DeliveryResult) -> None:
    """Upsert new versions and modification times so that the next run skips those files."""
    state_table = results.delivery_state
    state_df = results.delivery_state.read_or_empty()
    current_df = delivery.outcomes.filter(
        F.col("outcome").isin(*INGESTED_OUTCOMES, "unchanged")
    )
    state_table.upsert(current_df.select(state_df.columns).subtract(state_df))


def _join_recorded_versions(
    delivery_folder: DeliveryFolder, state_df: DataFrame, quick: bool
) -> DataFrame:
    """Full outer join the file listing to the recorded versions (``seen``) and inspect the files."""
    versions_df = state_df.select("source_name", "feed", F.struct(*_VERSION_COLUMNS))
    sources_df = materialize(
        delivery_folder.inventory()
        .join(
            versions_df.toDF("source_name", "seen_feed", "seen"), "source_name", "full"
        )
        .withColumn("feed", F.coalesce("feed", "seen_feed"))
    )
    size_matches, mtime_matches = (
        F.col(name) == F.col("seen")[name] for name in ("size_bytes", "modified_at")
    )
    should_read = F.col("size_bytes").isNotNull() & ~(
        F.lit(quick) & size_matches & mtime_matches
    ).eqNullSafe(True)
    skipped_df = sources_df.filter(~should_read).withColumn(
        "digest", F.col("seen.digest")
    )
    return delivery_folder.examine(sources_df.filter(should_read)).unionByName(
        skipped_df, allowMissingColumns=True
    )


def _classify_sources(sources_df: DataFrame, force: bool) -> DataFrame:
    missing_cols = F.col("lacking")
    outcome = (
        F.when(F.col("size_bytes").isNull(), "missing")
        .when(F.col("error").isNotNull(), "failed")
        .when(F.lit(not force) & (F.col("digest") == F.col("seen.digest")), "unchanged")
        .when(missing_cols != "", "rejected")
        .when(F.col("seen").isNull(), "new")
        .otherwise("changed")
    )
    rejection_reason = F.when(
        F.col("outcome") == "rejected",
        F.concat(F.lit("missing columns: "), missing_cols),
    )
    return (
        sources_df.withColumn("lacking", missing_columns(F.col("header")))
        .withColumn("outcome", outcome)
        .withColumn("reason", F.coalesce("error", rejection_reason))
        .drop("header")
    )
