"""Run a single job against an inputs folder and a results folder."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketheat.errors import MarketHeatError
from marketheat.jobs import (
    audit,
    daily,
    deliver,
    explore,
    fetch,
    forecast,
    history,
    ingest,
    learn,
    mine,
    report,
    validate,
)
from marketheat.operators.manifest import totals_by_feed
from marketheat.operators.tiers import describe_tiers
from marketheat.runtime import build_session
from marketheat.settings import Settings
from marketheat.sources.inputs import Inputs
from marketheat.sources.layouts import PRICE
from marketheat.sources.results import Results
from marketheat.streaming.batches import TriggerOptions
from marketheat.streaming.intake import follow_intake
from marketheat.streaming.macro import follow_macro
from marketheat.streaming.panel import follow_panel
from marketheat.streaming.releases import follow_releases

log = logging.getLogger(__name__)


def _int_option(flag: str, dest: str, help_text: str) -> tuple[str, dict]:
    return flag, {"dest": dest, "type": int, "metavar": "N", "help": help_text}


def _flag_option(flag: str, help_text: str) -> tuple[str, dict]:
    return flag, {"action": "store_true", "help": help_text}


def _list_option(
    flag: str, item_type: type, metavar: str, help_text: str
) -> tuple[str, dict]:
    return flag, {
        "type": item_type,
        "nargs": "+",
        "metavar": metavar,
        "help": help_text,
    }


def _date_option(flag: str, help_text: str) -> tuple[str, dict]:
    return flag, {
        "type": date.fromisoformat,
        "metavar": "YYYY-MM-DD",
        "help": help_text,
    }


_FORCE_OPTION = _flag_option("--force", "take every source, changed or not")
_LOOKBACK_OPTION = _int_option(
    "--lookback", "lookback_months", "months to average over"
)
_MAX_SNAPSHOTS_OPTION = _int_option("--keep", "max_snapshots", "data months to retain")
_FORECAST_TOP_OPTION = _int_option(
    "--top", "forecast_top", "hottest markets to forecast"
)
_PERIODS_OPTION = _int_option("--periods", "forecast_periods", "months to forecast")
_EVERY_MARKET_OPTION = _flag_option(
    "--every-market", "forecast every ZIP with enough history"
)
_BACKTEST_TOP_OPTION = _int_option("--top", "backtest_top", "hottest markets to test")
_LANDED_OPTION = _flag_option(
    "--landed", "score the fetched files instead of the feeds in the inputs folder"
)
_QUICK_OPTION = _flag_option(
    "--quick", "trust a file of the recorded size and time without reading it"
)
_MINE_OPTION = _flag_option(
    "--mine", "score the landed files if housing data was taken in"
)
_MIN_PRICE_OPTION = _int_option(
    "--least-price", "min_plausible_price", "the lowest price that is real"
)
_FITTED_WEIGHTS_OPTION = _flag_option(
    "--fitted-weights", "score with the weights that fit-weights published"
)
_MODEL_FROM_OPTION = "--model-from", {
    "metavar": "FOLDER",
    "help": "another results folder with the tier model",
}
_ZIPS_OPTION = _list_option("--zips", str, "ZIP", "the markets to show")
_SCALES_OPTION = _list_option(
    "--scales", float, "SCALE", "the changepoint prior scales to try"
)
_LENGTHS_OPTION = _list_option(
    "--lengths", int, "N", "the numbers of observations to learn from"
)
_METRIC_OPTION = "--metric", {
    "default": PRICE,
    "metavar": "COLUMN",
    "help": "the numeric column to show",
}
_METRICS_OPTION = _list_option(
    "--metrics", str, "COLUMN", "the numeric columns to show"
)
_DATE_RANGE_OPTIONS = _date_option("--first", "the first month to take"), _date_option(
    "--last", "the last month to take"
)
_TRIGGER_OPTIONS = (
    _int_option(
        "--files-per-batch", "files_per_batch", "most files to take in at once"
    ),
    _int_option(
        "--poll-seconds", "poll_seconds", "keep running and look for files this often"
    ),
)

# Maps each job name to its description, followed by its job-specific options.
_JOBS = {
    "fetch": ("land the sources that changed and record their versions", _FORCE_OPTION),
    "sync-folder": (
        "land the changed files of a delivery folder",
        _FORCE_OPTION,
        _QUICK_OPTION,
        _MINE_OPTION,
    ),
    "quarantine": (
        "split the listing feeds into clean panels and faulty rows",
        _MIN_PRICE_OPTION,
    ),
    "revisions": ("log the figures that releases added, dropped or restated",),
    "panels": ("store the typed ZIP and county panels",),
    "macro": ("store the economic series as one table",),
    "hpi": ("store the house price index",),
    "census": ("store demographics for the scored ZIPs",),
    "mine": (
        "score and tier ZIPs; score counties and closed sales",
        _LOOKBACK_OPTION,
        _FITTED_WEIGHTS_OPTION,
    ),
    "mine-fetched": (
        "fetch, and score the landed files if they changed",
        _FORCE_OPTION,
        _LOOKBACK_OPTION,
    ),
    "releases": (
        "apply listing releases to the score history",
        _LOOKBACK_OPTION,
        _MAX_SNAPSHOTS_OPTION,
    ),
    "backfill": (
        "rebuild the score history from the full panel",
        _LOOKBACK_OPTION,
        _MAX_SNAPSHOTS_OPTION,
    ),
    "history": ("show the biggest gainers and losers in heat",),
    "forecast": (
        "forecast listing prices",
        _FORECAST_TOP_OPTION,
        _PERIODS_OPTION,
        _EVERY_MARKET_OPTION,
    ),
    "backtest": ("measure the forecast on held-out months", _BACKTEST_TOP_OPTION),
    "compare-models": ("measure the forecast against the baselines on every ZIP",),
    "band-coverage": ("measure how often held-out prices fall inside the band",),
    "compare-bands": (
        "measure every model's band at several lengths of history",
        _LENGTHS_OPTION,
    ),
    "replay": ("measure the full forecast from every past year", _PERIODS_OPTION),
    "tune": ("find each market's best trend flexibility", _SCALES_OPTION),
    "heat-growth": ("measure the price growth that followed each heat band",),
    "fit-weights": (
        "learn heat weights from the growth that followed the stored history",
    ),
    "tier-model": ("keep the tiers of the stored scores as a model",),
    "track-tiers": (
        "follow the markets of the stored history between those tiers",
        _MODEL_FROM_OPTION,
    ),
    "scorecard": ("join the stored results into one row per market",),
    "watchlist": (
        "set chosen markets' stored prices beside their forecasts",
        _ZIPS_OPTION,
    ),
    "seasons": (
        "sum up each calendar month of the stored panel",
        _ZIPS_OPTION,
        _METRICS_OPTION,
        *_DATE_RANGE_OPTIONS,
    ),
    "deep-dive": (
        "trace and forecast stored markets' metric",
        _ZIPS_OPTION,
        _METRIC_OPTION,
        *_DATE_RANGE_OPTIONS,
        _PERIODS_OPTION,
    ),
    "report": ("publish the market report's tables",),
    "daily": (
        "fetch, recompute what changed, report",
        _FORCE_OPTION,
        _LANDED_OPTION,
        _LOOKBACK_OPTION,
        _FORECAST_TOP_OPTION,
        _PERIODS_OPTION,
    ),
    "stream-releases": (
        "keep scores current as releases arrive",
        _LOOKBACK_OPTION,
        _MAX_SNAPSHOTS_OPTION,
        *_TRIGGER_OPTIONS,
    ),
    "stream-panel": ("merge arriving releases into one panel", *_TRIGGER_OPTIONS),
    "stream-intake": ("check source files as they arrive", *_TRIGGER_OPTIONS),
    "stream-macro": ("keep the latest macro readings current", *_TRIGGER_OPTIONS),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return the exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        settings = _load_settings(args)
    except (OSError, ValueError) as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("marketheat").setLevel(logging.INFO)

    spark = SparkSession.getActiveSession() or build_session()
    try:
        summary_df = _run_job(
            args, Inputs(spark, args.inputs), Results(spark, args.results), settings
        )
    except MarketHeatError as error:
        log.error("%s", error)
        return 1
    if summary_df is not None:
        summary_df.show(truncate=False)
    return 0


def _run_job(
    args: argparse.Namespace, inputs: Inputs, results: Results, settings: Settings
) -> DataFrame | None:
    """Run the selected job and return its summary DataFrame for display, if it has one."""
    match args.job:
        case "fetch":
            return totals_by_feed(
                fetch.sync_sources(inputs, results, settings, args.force)
            )
        case "sync-folder" if args.mine:
            deliver.sync_and_score(
                inputs.folder, results, settings, args.force, args.quick
            )
        case "sync-folder":
            delivery = deliver.sync_folder(
                inputs.folder, results, args.force, args.quick
            )
            return (
                delivery.outcomes.groupBy("feed", "outcome")
                .count()
                .orderBy("feed", "outcome")
            )
        case "quarantine":
            audit.quarantine_feeds(inputs, results, settings)
        case "revisions":
            audit.log_revisions(inputs.releases, results)
        case "panels":
            ingest.write_panel(inputs.zips, results.zip_panel)
            ingest.write_panel(inputs.counties, results.county_panel)
        case "macro":
            ingest.ingest_macro(inputs, results)
        case "hpi":
            ingest.ingest_price_index(inputs, results)
        case "census":
            ingest.ingest_demographics(inputs, results)
        case "mine":
            if args.fitted_weights:
                settings = learn.with_fitted_weights(results, settings)
            return describe_tiers(mine.mine(inputs, results, settings)).orderBy(
                "cluster_id"
            )
        case "mine-fetched":
            mine.fetch_and_score(inputs, results, settings, args.force)
        case "releases":
            history.apply_releases(inputs.releases, results, settings)
        case "backfill":
            history.backfill_history(inputs.zips, results, settings)
        case "history":
            return history.report_momentum(results, settings).orderBy(
                "direction", "position"
            )
        case "forecast" if args.every_market:
            forecast.forecast_every_market(inputs.zips, results, settings)
        case "forecast":
            forecast.forecast_hottest(inputs.zips, results, settings)
        case "backtest":
            forecast.backtest_hottest(inputs.zips, results, settings)
        case "compare-models":
            comparison_df = validate.compare_with_baselines(
                inputs.zips, results, settings
            )
            return comparison_df.groupBy("best_model").count()
        case "band-coverage":
            return validate.validate_band(inputs.zips, results, settings).orderBy(
                "months_ahead"
            )
        case "compare-bands":
            lengths = args.lengths or validate.HISTORY_LENGTHS
            validate.compare_bands(inputs.zips, results, settings, lengths)
        case "replay":
            validate.replay_forecasts(inputs.zips, results, settings)
        case "tune":
            scales = args.scales or validate.PRIOR_SCALES
            validate.tune_forecasts(inputs.zips, results, settings, scales)
        case "heat-growth":
            validate.validate_heat(inputs.zips, results, settings)
        case "fit-weights":
            learn.retune_weights(inputs.zips, results, settings)
            return results.heat_weights.read()
        case "tier-model":
            return learn.save_tier_model(results, settings).orderBy("cluster_id")
        case "track-tiers":
            learn.track_tiers(
                results, args.model_from and Results(results.spark, args.model_from)
            )
        case "scorecard":
            explore.publish_scorecard(results)
        case "watchlist":
            explore.publish_watchlist(results, args.zips)
            return results.watchlist_changes.read().orderBy("position")
        case "seasons":
            explore.publish_seasons(
                results, args.zips, args.metrics, args.first, args.last
            )
        case "deep-dive":
            selection_args = args.zips, args.metric, args.first, args.last
            explore.publish_deep_dive(results, *selection_args, settings)
        case "report":
            return report.publish_report(results, settings)
        case "daily":
            summary_df = daily.refresh(
                inputs, results, settings, args.force, args.landed
            )
            return summary_df.orderBy("finished_at")
        case "stream-releases":
            follow_releases(inputs, results, settings, _build_trigger_config(args))
        case "stream-panel":
            follow_panel(inputs, results, _build_trigger_config(args))
        case "stream-intake":
            return follow_intake(inputs, results, _build_trigger_config(args))
        case "stream-macro":
            follow_macro(inputs, results, _build_trigger_config(args))
    return None


def _build_trigger_config(args: argparse.Namespace) -> TriggerOptions:
    return TriggerOptions(args.files_per_batch, args.poll_seconds)


def _load_settings(args: argparse.Namespace) -> Settings:
    """Load settings. CLI options override the settings files, which override the defaults."""
    cli_values = {
        field.name: getattr(args, field.name, None) for field in fields(Settings)
    }
    overrides = {name: value for name, value in cli_values.items() if value is not None}
    return replace(Settings.from_toml(*args.settings), **overrides)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketheat", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, (description, *options) in _JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=description, description=description
        )
        job_parser.add_argument("--inputs", default="inputs", metavar="FOLDER")
        job_parser.add_argument("--results", default="results", metavar="FOLDER")
        job_parser.add_argument(
            "--settings", action="append", default=[], metavar="TOML"
        )
        for flag, kwargs in options:
            job_parser.add_argument(flag, **kwargs)
    return parser
