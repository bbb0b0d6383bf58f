"""Incremental fetch job: ingest changed sources, validate their headers, record their versions."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketheat.operators.manifest import (
    PROBED_OUTCOMES,
    STATE_COLUMNS,
    plan_fetch,
    build_manifest,
)
from marketheat.operators.metrics import CategoryMetrics
from marketheat.runtime import broadcast_if_small, materialize
from marketheat.settings import DEFAULTS, Settings
from marketheat.sources.feed_files import audit_headers
from marketheat.sources.fetch_state import parse_latest_versions
from marketheat.sources.inputs import Inputs
from marketheat.sources.landing import (
    land_files,
    filter_unlanded_sources,
    require_landed,
)
from marketheat.sources.layouts import COUNTY_HISTORY, SALE_TRACKER, ZIP_HISTORY
from marketheat.sources.results import Results
from marketheat.sources.tables import Table

log = logging.getLogger(__name__)

# Only changes to these feeds can affect scores.
SCORED_FEEDS = (ZIP_HISTORY.name, COUNTY_HISTORY.name, SALE_TRACKER.name)


def sync_sources(
    inputs: Inputs, results: Results, settings: Settings = DEFAULTS, force: bool = False
) -> DataFrame:
    """Land changed sources (all with ``force``), commit the fetch state and return the manifest."""
    manifest = land_changed_sources(inputs, results, settings, force)
    commit_fetch(results, manifest)
    return manifest


def last_seen_versions(inputs: Inputs, results: Results) -> DataFrame:
    """Return each source's committed version, falling back to the JSON state files."""
    seed_versions = parse_latest_versions(inputs.read_or_empty("fetch_states")).drop(
        "state_id"
    )
    if not results.fetch_state.exists():
        return seed_versions
    committed = results.fetch_state.read()
    return committed.unionByName(
        seed_versions.join(committed, "source_name", "left_anti")
    )


def land_changed_sources(
    inputs: Inputs, results: Results, settings: Settings = DEFAULTS, force: bool = False
) -> DataFrame:
    """Land valid files from changed sources, then write and return each source's outcome.

    Does not update the fetch state, so reruns fetch the same sources until ``commit_fetch`` runs.
    """
    plan = materialize(
        plan_fetch(
            inputs.read("source_probes"),
            last_seen_versions(inputs, results),
            force,
            settings.fetch_when_unverifiable,
        )
    )
    changed = plan.filter(F.col("decision") == "changed")
    landing_results = land_files(
        _read_downloads(inputs, changed), results.landing_folder
    )
    return _write_outcomes(
        build_manifest(plan, landing_results), results.fetch_outcomes
    )


def backfill_landing_files(
    inputs: Inputs, results: Results, manifest: DataFrame
) -> None:
    """Land valid files from unchanged sources that are missing from the landing folder.

    These sources were fetched before the folder existed. Without a backfill, it would contain
    only the regions that have changed since.
    """
    unchanged = manifest.filter(F.col("outcome") == "unchanged")
    missing_sources = filter_unlanded_sources(unchanged, results.landing_folder)
    require_landed(
        land_files(_read_downloads(inputs, missing_sources), results.landing_folder)
    )


def has_scored_feed_changes(manifest: DataFrame) -> bool:
    """Return whether any source of a scored feed was fetched."""
    fetched = manifest.filter(
        (F.col("outcome") == "fetched") & F.col("feed").isin(*SCORED_FEEDS)
    )
    return not fetched.isEmpty()


def _read_downloads(inputs: Inputs, sources: DataFrame) -> DataFrame:
    """Read the files for ``sources``, adding their size in bytes and header audit results."""
    source_names = broadcast_if_small(sources.select("source_name"))
    files = inputs.read_or_empty("source_files").join(
        source_names, "source_name", "left_semi"
    )
    return audit_headers(files.withColumn("bytes", F.octet_length("file_text")))


def commit_fetch(results: Results, manifest: DataFrame) -> None:
    """Upsert the manifest's versions into the fetch state so the next run skips those sources.

    Only new or changed versions are written, so only their buckets are rewritten.
    """
    versions = manifest.select("source_name", *STATE_COLUMNS).dropna(
        "all", subset=STATE_COLUMNS
    )
    state = results.fetch_state
    state.upsert(versions.subtract(state.read()) if state.exists() else versions)


def _write_outcomes(manifest: DataFrame, table: Table) -> DataFrame:
    metrics = CategoryMetrics(
        "outcome",
        (*PROBED_OUTCOMES, "not_probed"),
        size=(F.sum, F.col("bytes_fetched")),
        example=(F.min, F.concat_ws(": ", "source_name", "reason")),
    )
    stored = table.overwrite(metrics.watch(manifest))
    for outcome, (count, size, example) in metrics.groups().items():
        if outcome in ("failed", "rejected"):
            log.warning(
                "%d sources %s, such as %s; see %s", count, outcome, example, table.path
            )
        else:
            log.info("%d sources %s, %d bytes", count, outcome, size)
    return stored
