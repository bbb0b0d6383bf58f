"""Jobs that evaluate forecasts and heat scores against historical data for every market."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketheat.jobs.forecast import materialize_fits
from marketheat.operators import validation
from marketheat.operators.backtesting import backtest, compare_models
from marketheat.operators.forecasting import (
    build_calibrated_baselines,
    build_trend_model,
)
from marketheat.operators.models import BASELINES
from marketheat.operators.series import monthly_series
from marketheat.runtime import materialize
from marketheat.settings import DEFAULTS, Settings
from marketheat.sources.layouts import PRICE
from marketheat.sources.panels import ZipFeed
from marketheat.sources.results import Results

PRIOR_SCALES = (0.001, 0.01, 0.05, 0.15, 0.5)
HISTORY_LENGTHS = (12, 18, 24, 36, 60)


def compare_with_baselines(
    feed: ZipFeed, results: Results, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write each market's holdout error for the forecast model and the baselines."""
    models = BASELINES | {"trend": build_trend_model(settings)}
    backtest_df = backtest(_get_monthly_prices(feed), models, settings)
    return results.model_comparison.overwrite(compare_models(backtest_df, list(models)))


def validate_band(
    feed: ZipFeed, results: Results, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the prediction interval's coverage of holdout prices for each forecast horizon."""
    backtest_df = backtest(
        _get_monthly_prices(feed), {"trend": build_trend_model(settings)}, settings
    )
    return results.band_coverage.overwrite(validation.band_coverage(backtest_df))


def compare_bands(
    feed: ZipFeed,
    results: Results,
    settings: Settings = DEFAULTS,
    history_lengths: Sequence[int] = HISTORY_LENGTHS,
) -> DataFrame:
    """Write prediction interval coverage and width by model, history length and horizon."""
    models = build_calibrated_baselines(settings) | {
        "trend": build_trend_model(settings)
    }
    backtest_df = validation.backtest_by_history_length(
        _get_monthly_prices(feed), models, history_lengths, settings
    )
    coverage = validation.band_coverage(
        backtest_df, ("model", "history", "months_ahead")
    )
    return results.band_comparison.overwrite(coverage)


def replay_forecasts(
    feed: ZipFeed, results: Results, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write rolling-origin backtest errors, refitting the full model per market and past year."""
    series = materialize(_get_monthly_prices(feed))
    fits = materialize_fits(validation.fit_rolling_origins(series, settings))
    errors = validation.compute_rolling_origin_errors(fits, series, settings)
    return results.rolling_backtest.overwrite(errors)


def tune_forecasts(
    feed: ZipFeed,
    results: Results,
    settings: Settings = DEFAULTS,
    scales: Sequence[float] = PRIOR_SCALES,
) -> DataFrame:
    """Write errors per market and changepoint prior scale, flagging each market's best scale."""
    series = materialize(_get_monthly_prices(feed))
    fits = materialize_fits(validation.fit_prior_scales(series, scales, settings))
    errors = validation.errors_by_prior_scale(fits, series, settings)
    return results.forecast_tuning.overwrite(errors)


def validate_heat(
    feed: ZipFeed, results: Results, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write forward price growth for each heat band in the stored score history, if any."""
    history = results.score_history.read_or_empty()
    growth = validation.growth_by_heat_band(
        history, _get_monthly_prices(feed), settings
    )
    return results.heat_forward_growth.overwrite(growth)


def _get_monthly_prices(feed: ZipFeed) -> DataFrame:
    return monthly_series(feed.panel([PRICE]))
