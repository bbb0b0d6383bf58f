"""The forecast and backtest jobs."""

import logging
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketheat.operators.backtesting import backtest
from marketheat.operators.forecasting import (
    fit_trends,
    explode_forecasts,
    build_trend_model,
)
from marketheat.operators.metrics import CategoryMetrics
from marketheat.operators.ranking import rank_by_heat, collect_top_market_codes
from marketheat.operators.series import monthly_series
from marketheat.runtime import materialize
from marketheat.settings import DEFAULTS, Settings
from marketheat.sources.layouts import PRICE
from marketheat.sources.panels import ZipFeed
from marketheat.sources.results import Results

log = logging.getLogger(__name__)

# Up to this many markets are pushed down to the scan as a filter; larger sets use a semi join.
_MOST_MARKETS_IN_A_FILTER = 1000


def forecast_hottest(
    feed: ZipFeed, results: Results, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write price forecasts for the highest-scoring markets. Skipped markets are not replaced."""
    panel, num_requested = _get_top_market_prices(feed, results, settings.forecast_top)
    return _write_forecasts(panel, results, settings, num_requested)


def _get_top_market_prices(
    feed: ZipFeed, results: Results, count: int
) -> tuple[DataFrame, int]:
    """Return the price panel of the top ``count`` markets by stored score, and the number found."""
    scores = results.market_scores.read().select("zip", "heat_score")
    if count <= _MOST_MARKETS_IN_A_FILTER:
        zips = collect_top_market_codes(scores, count)
        return feed.of_markets(zips, [PRICE]), len(zips)
    top_markets = rank_by_heat(scores).filter(F.col("position") <= count)
    return (
        feed.panel([PRICE]).join(top_markets, "zip", "left_semi"),
        top_markets.count(),
    )


def forecast_every_market(
    feed: ZipFeed, results: Results, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write price forecasts for every ZIP with enough history, including unscored ZIPs."""
    return _write_forecasts(feed.panel([PRICE]), results, settings)


def _write_forecasts(
    panel: DataFrame, results: Results, settings: Settings, num_requested: int = 0
) -> DataFrame:
    with _log_fit_counts(
        fit_trends(monthly_series(panel), settings), num_requested
    ) as fits:
        return results.forecasts.overwrite(explode_forecasts(fits))


def materialize_fits(fits: DataFrame) -> DataFrame:
    """Materialize the fits and log how many series were too short or failed to fit."""
    with _log_fit_counts(fits) as instrumented_fits:
        return materialize(instrumented_fits)


@contextmanager
def _log_fit_counts(fits: DataFrame, num_requested: int = 0) -> Iterator[DataFrame]:
    metrics = CategoryMetrics(
        "status", ("ok", "short", "failed"), error=(F.min, F.col("error"))
    )
    yield metrics.watch(fits)
    groups = metrics.groups()
    counts = Counter({status: group.rows for status, group in groups.items()})
    # Requested markets with no prices have no series, so also count them as too short.
    num_short = max(counts.total(), num_requested) - counts["ok"] - counts["failed"]
    log.info(
        "Forecast %d series; skipped %d with too short a history",
        counts["ok"],
        num_short,
    )
    if failed := groups.get("failed"):
        log.warning(
            "Skipped %d series on which the model failed, such as with %s", *failed
        )


def backtest_hottest(
    feed: ZipFeed, results: Results, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the forecast model's holdout errors for the highest-scoring markets."""
    panel, num_requested = _get_top_market_prices(feed, results, settings.backtest_top)
    backtest_df = backtest(
        monthly_series(panel), {"trend": build_trend_model(settings)}, settings
    )
    stored = results.backtest.overwrite(backtest_df)
    errors = stored.groupBy("zip").agg((100 * F.avg("abs_pct_error")).alias("error"))
    num_tested, median_mape, worst_zip = errors.agg(
        F.count("*"), F.percentile_approx("error", 0.5), F.max_by("zip", "error")
    ).first()
    if num_tested:
        log.info(
            "Tested %d of %d; median error %.1f%%, worst %s",
            num_tested,
            num_requested,
            median_mape,
            worst_zip,
        )
    else:
        log.warning(
            "None of the %d requested markets could be backtested", num_requested
        )
    return stored
