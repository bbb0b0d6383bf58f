"""Daily job: fetch, refresh auxiliary feeds, recompute if housing data changed, and report."""

import logging
from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketheat.errors import StageFailedError
from marketheat.jobs.fetch import (
    has_scored_feed_changes,
    commit_fetch,
    land_changed_sources,
    backfill_landing_files,
)
from marketheat.jobs.forecast import backtest_hottest, forecast_hottest
from marketheat.jobs.ingest import ingest_macro, ingest_price_index
from marketheat.jobs.mine import run_county_scoring, run_sale_scoring, run_zip_scoring
from marketheat.jobs.report import publish_report
from marketheat.runtime import literal_table, run_concurrently
from marketheat.settings import DEFAULTS, Settings
from marketheat.sources.inputs import Inputs, LandedInputs
from marketheat.sources.results import Results

log = logging.getLogger(__name__)

STAGES = (
    "fetch",
    "macro",
    "hpi",
    "markets",
    "counties",
    "sale_scores",
    "forecast",
    "backtest",
    "report",
)
# Nothing depends on these stages, so their failure must not block scoring or reporting.
OPTIONAL_STAGES = ("macro", "hpi", "backtest")

# A stage returns its output DataFrame, or None if it had no input.
Stage = Callable[[], DataFrame | None]


class _StageResult(NamedTuple):
    status: str = "skipped"
    row_count: int | None = None
    error: Exception | None = None
    finished_at: datetime | None = None


class _PipelineRun:
    """Tracks the outcome of each stage in a pipeline run."""

    def __init__(self, results: Results):
        self.results = results
        self.outcomes = dict.fromkeys(STAGES, _StageResult())

    def attempt(self, **stages: Stage) -> None:
        """Run independent stages concurrently, then raise if a required stage failed."""
        tasks = [partial(_run_stage, name, stage) for name, stage in stages.items()]
        self.outcomes |= zip(stages, run_concurrently(self.results.spark, *tasks))
        for name in stages:
            error = self.outcomes[name].error
            if error is not None and name not in OPTIONAL_STAGES:
                raise StageFailedError(f"stage {name} failed: {error}") from error

    def store_summary(self) -> DataFrame:
        rows = [
            (name, status, row_count, error and repr(error), finished_at)
            for name, (status, row_count, error, finished_at) in self.outcomes.items()
        ]
        table = self.results.run_summary
        return table.overwrite(literal_table(table.spark, rows, table.schema))


def _run_stage(name: str, stage: Stage) -> _StageResult:
    try:
        output_df = stage()
        if output_df is None:
            return _StageResult()
        return _StageResult(
            "ok", row_count=output_df.count(), finished_at=datetime.now(UTC)
        )
    except Exception as error:
        log.exception("Stage %s failed", name)
        return _StageResult("failed", error=error, finished_at=datetime.now(UTC))


def refresh(
    inputs: Inputs,
    results: Results,
    settings: Settings = DEFAULTS,
    force: bool = False,
    landed: bool = False,
) -> DataFrame:
    """Run the daily pipeline and return the run summary, which is written even on failure.

    Fetch state is committed only after the results are written. Restarting an interrupted run
    therefore detects the same changed sources, and all writes overwrite rather than append.
    With ``landed``, housing feeds are read from the landing folder instead of the inputs folder.
    """
    pipeline_run = _PipelineRun(results)
    if landed:
        inputs = LandedInputs(inputs, results.landing_folder)

    def fetch_sources() -> DataFrame:
        manifest_df = land_changed_sources(inputs, results, settings, force)
        if landed:
            backfill_landing_files(inputs, results, manifest_df)
        return manifest_df.filter(F.col("outcome") == "fetched")

    try:
        pipeline_run.attempt(
            fetch=fetch_sources,
            macro=lambda: ingest_macro(inputs, results),
            hpi=lambda: ingest_price_index(inputs, results),
        )
        manifest_df = results.fetch_outcomes.read()
        if force or has_scored_feed_changes(manifest_df):
            pipeline_run.attempt(
                markets=lambda: run_zip_scoring(inputs.zips, results, settings),
                counties=lambda: run_county_scoring(inputs, results, settings),
                sale_scores=lambda: run_sale_scoring(inputs, results, settings),
            )
            pipeline_run.attempt(
                forecast=lambda: forecast_hottest(inputs.zips, results, settings),
                backtest=lambda: backtest_hottest(inputs.zips, results, settings),
            )
        else:
            log.info(
                "No housing source changed; scores, forecasts and backtest stay as they are"
            )
        commit_fetch(results, manifest_df)
        if results.market_scores.exists():
            pipeline_run.attempt(report=lambda: publish_report(results, settings))
    finally:
        summary_df = pipeline_run.store_summary()
    return summary_df
