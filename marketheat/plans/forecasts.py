"""Queries for forecasting and backtesting."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketheat.jobs import validate
from marketheat.jobs.forecast import (
    backtest_hottest,
    forecast_every_market,
    forecast_hottest,
)
from marketheat.operators import backtesting, forecasting, outlook
from marketheat.operators.models import BASELINES, Model
from marketheat.operators.ranking import collect_top_market_codes
from marketheat.operators.scoring import score_listings
from marketheat.operators.seasonal_trend import seasonal_trend_forecast
from marketheat.operators.series import monthly_series, monthly_series_by_metric
from marketheat.operators.tiers import with_null_tiers
from marketheat.plans.trends import deep_dive_series, zip_prices
from marketheat.runtime import materialize
from marketheat.settings import DEFAULTS, Settings
from marketheat.sources.inputs import Inputs
from marketheat.sources.layouts import PRICE
from marketheat.sources.panels import ZipFeed
from marketheat.sources.results import Results

SUPPLY_DEMAND_METRICS = (
    "active_listing_count",
    "median_days_on_market",
    "pending_ratio",
)


def _prepare_feed_and_scores(
    spark: SparkSession, folder: str, settings: Settings
) -> tuple[ZipFeed, Results]:
    """Prepare inputs for the forecast and backtest jobs, which rank by score and need no tiers."""
    feed = Inputs(spark, folder).zips
    results = Results.scratch(spark)
    results.market_scores.overwrite(with_null_tiers(score_listings(feed, settings)))
    return feed, results


def forecast_hot_markets(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast prices 12 months ahead for the 30 hottest ZIPs, with a 90% prediction interval."""
    return forecast_hottest(
        *_prepare_feed_and_scores(spark, folder, settings), settings
    )


def forecast_all_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Run the forecast job for every ZIP with enough history."""
    return forecast_every_market(Inputs(spark, folder).zips, Results.scratch(spark))


def forecast_other_metrics(
    spark: SparkSession, folder: str, metrics: Sequence[str] = SUPPLY_DEMAND_METRICS
) -> DataFrame:
    """Forecast supply, days on market and demand for every ZIP."""
    series = monthly_series_by_metric(
        Inputs(spark, folder).zips.panel(metrics), metrics
    )
    return forecasting.forecast(series, keys=["zip", "metric"])


def market_slice_forecast(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return the deep-dive forecast, fitted only on the selected market, metric and date range."""
    return forecasting.forecast(deep_dive_series(spark, folder, **options))


def forecast_seasonal_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast prices for every ZIP using a linear trend plus month-of-year effects."""
    return seasonal_trend_forecast(zip_prices(spark, folder))


def _forecast_top_markets(
    spark: SparkSession, folder: str, top_n: int
) -> tuple[DataFrame, DataFrame]:
    """Return forecasts for the ``top_n`` hottest markets and scores for all markets."""
    feed = Inputs(spark, folder).zips
    scores = score_listings(feed, columns=["zip_name"])
    series = monthly_series(
        feed.of_markets(collect_top_market_codes(scores, top_n), [PRICE])
    )
    return forecasting.forecast(series), scores


def forecast_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five hottest markets' fitted and forecast series, connected for one chart."""
    return outlook.chart_paths(
        *_forecast_top_markets(spark, folder, outlook.CHART_MARKETS)
    )


def forecast_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot future prices of the five hottest forecast markets into a month-by-market table."""
    forecasts, scores = _forecast_top_markets(spark, folder, DEFAULTS.forecast_top)
    return outlook.pivot_top_market_forecasts(materialize(forecasts), scores)


def projected_change(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the forecast markets by projected 12-month price change."""
    return outlook.rank_forecast_changes(
        *_forecast_top_markets(spark, folder, DEFAULTS.forecast_top)
    )


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split each price series with enough history into training and six holdout observations."""
    return backtesting.split_holdout(zip_prices(spark, folder))


def backtest_hot_markets(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest the forecast model on the last six observations of the 30 hottest ZIPs."""
    return backtest_hottest(
        *_prepare_feed_and_scores(spark, folder, settings), settings
    )


def _backtest_top_markets(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    """Return backtest results for the hottest markets and the number of markets requested."""
    feed = Inputs(spark, folder).zips
    zips = collect_top_market_codes(
        score_listings(feed, columns=[]), DEFAULTS.backtest_top
    )
    series = monthly_series(feed.of_markets(zips, [PRICE]))
    return backtesting.backtest(
        series, {"trend": forecasting.build_trend_model()}
    ), len(zips)


def backtest_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean absolute percentage error (MAPE) per hot market, most accurate first."""
    backtest_results, _ = _backtest_top_markets(spark, folder)
    return backtesting.accuracy_by_market(backtest_results)


def backtest_headline(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize forecast accuracy in a single row."""
    return backtesting.summarize_accuracy(*_backtest_top_markets(spark, folder))


def backtest_custom_models(
    spark: SparkSession, folder: str, named_models: Mapping[str, Model] = BASELINES
) -> DataFrame:
    """Backtest the given models on every ZIP."""
    backtest_results = backtesting.backtest(zip_prices(spark, folder), named_models)
    return backtest_results.drop("months_ahead", "yhat_lower", "yhat_upper")


def backtest_skipped(spark: SparkSession, folder: str) -> DataFrame:
    """Return the scored markets that cannot be backtested, with the reason."""
    feed = Inputs(spark, folder).zips
    scored = score_listings(feed, columns=[]).filter(F.col("heat_score").isNotNull())
    return backtesting.find_untestable_markets(
        scored, monthly_series(feed.panel([PRICE]))
    )


def backtest_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the forecast model with the flat and drift baselines on every ZIP."""
    return validate.compare_with_baselines(
        Inputs(spark, folder).zips, Results.scratch(spark)
    )


def backtest_band_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 90% prediction interval's holdout coverage by horizon, across all ZIPs."""
    return validate.validate_band(Inputs(spark, folder).zips, Results.scratch(spark))


def backtest_calibrated_models(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the flat and drift models on every ZIP, with intervals calibrated on past errors."""
    return backtesting.backtest(
        zip_prices(spark, folder), forecasting.build_calibrated_baselines()
    )


def backtest_band_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare interval coverage and width by model, for one to five years of market history."""
    return validate.compare_bands(Inputs(spark, folder).zips, Results.scratch(spark))


def backtest_rolling_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Compare 12-month forecasts from yearly rolling origins with actuals, for every ZIP."""
    return validate.replay_forecasts(Inputs(spark, folder).zips, Results.scratch(spark))


def forecast_tuning(
    spark: SparkSession, folder: str, scales: Sequence[float] = validate.PRIOR_SCALES
) -> DataFrame:
    """Backtest several prior scales (trend flexibility) and identify the best for each ZIP."""
    feed = Inputs(spark, folder).zips
    return validate.tune_forecasts(feed, Results.scratch(spark), scales=scales)
