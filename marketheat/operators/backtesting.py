"""Backtesting: hold out the end of each series and evaluate forecasts against the actuals."""

from collections.abc import Mapping, Sequence
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketheat.functions.dates import month_index
from marketheat.operators.forecasting import fit_series, explode_forecasts
from marketheat.operators.models import PREDICTION_COLUMNS, Model
from marketheat.operators.population import Quantile, exact_quantiles
from marketheat.operators.ranking import rank_all
from marketheat.runtime import materialize
from marketheat.settings import DEFAULTS, Settings


def _with_holdout_cutoff(
    series: DataFrame, horizon: int, keys: Sequence[str] = ("zip",)
) -> DataFrame:
    """Add the series length and training cutoff, and flag the last ``horizon`` rows as held out."""
    series_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("ds"))
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return series.withColumns(
        {
            "observations": F.count("*").over(series_window),
            "cutoff": F.nth_value("ds", horizon + 1).over(series_window),
        }
    ).withColumn("is_held_out", F.col("ds") > F.col("cutoff"))


def split_holdout(
    series: DataFrame, settings: Settings = DEFAULTS, keys: Sequence[str] = ("zip",)
) -> DataFrame:
    """Flag the last observations of each series as held out, dropping series that are too short."""
    return (
        _with_holdout_cutoff(series, settings.backtest_horizon, keys)
        .filter(F.col("observations") >= settings.backtest_min_observations)
        .drop("observations")
    )


def backtest(
    series: DataFrame,
    named_models: Mapping[str, Model],
    settings: Settings = DEFAULTS,
    keys: Sequence[str] = ("zip",),
) -> DataFrame:
    """Return one row per model and predicted holdout observation, with its relative error.

    Models predict the calendar months right after their training data, so a gap in the series
    leaves some holdout observations unmatched. Implausibly low actuals are excluded because they
    are placeholders and would dominate the error metrics.
    """
    split = split_holdout(series, settings, keys)
    months_ahead = month_index(F.col("ds")) - month_index(F.col("cutoff"))
    actuals = split.filter(
        F.col("is_held_out") & (F.col("y") >= settings.min_plausible_price)
    ).select(
        *keys, "ds", months_ahead.alias("months_ahead"), F.col("y").alias("actual")
    )
    training = split.filter(~F.col("is_held_out"))
    horizon = settings.backtest_horizon
    fits = fit_series(training, named_models, horizon, keys=keys, with_history=False)
    error = relative_error(F.col("actual"), F.col("yhat"))
    return join_actuals(
        explode_forecasts(fits, ["model", *keys]), actuals, [*keys, "ds"]
    ).select(
        "model",
        *keys,
        "ds",
        "months_ahead",
        "actual",
        *PREDICTION_COLUMNS,
        error.alias("abs_pct_error"),
    )


def join_actuals(
    predictions: DataFrame, actuals: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join predictions to actuals with a sort-merge join, since both sides grow with the feed.

    Spark estimates their sizes from the compressed feed and misses the fan-out across models and
    months. Without the hint it would collect millions of rows for a broadcast join.
    """
    return predictions.join(actuals.hint("merge"), list(join_keys))


def relative_error(actual: Column, predicted: Column) -> Column:
    """Return the absolute error as a fraction of the actual value, or null if the actual is 0."""
    return F.try_divide(F.abs(actual - predicted), actual)


def find_untestable_markets(
    requested_zips: DataFrame, series: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the requested ZIPs that cannot be backtested, with the reason for each."""
    is_predicted = F.col("is_held_out") & (
        F.col("ds") <= F.add_months("cutoff", settings.backtest_horizon)
    )
    series_stats = (
        _with_holdout_cutoff(series, settings.backtest_horizon)
        .groupBy("zip")
        .agg(
            F.count("*").alias("observations"),
            F.max(F.when(is_predicted, F.col("y"))).alias("highest_actual"),
        )
    )
    reason = (
        F.when(
            F.col("observations") < settings.backtest_min_observations, "short_history"
        )
        .when(F.col("highest_actual").isNull(), "no_month_matched")
        .when(
            F.col("highest_actual") < settings.min_plausible_price, "implausible_prices"
        )
    )
    return (
        requested_zips.select("zip")
        .join(series_stats, "zip", "left")
        .fillna({"observations": 0})
        .select("zip", "observations", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def mean_error(error: Column) -> Column:
    """Average a market's monthly errors, summing in sorted order so equal inputs tie exactly."""
    return deterministic_mean(F.collect_list(error))


def deterministic_mean(errors: Column) -> Column:
    """Return the mean of a null-free array, summed in ascending order, or null if it is empty."""
    return F.try_divide(
        F.aggregate(F.sort_array(errors), F.lit(0.0), add), F.size(errors)
    )


def _compute_mape_by_market(results: DataFrame) -> DataFrame:
    error = F.col("abs_pct_error")
    market_mape = results.groupBy("zip").agg(
        F.count(error).alias("months_tested"), mean_error(error).alias("mape")
    )
    return materialize(market_mape.withColumn("mape_pct", F.col("mape") * 100))


def accuracy_by_market(results: DataFrame) -> DataFrame:
    """Rank markets by one model's mean absolute percentage error (MAPE), most accurate first."""
    ranked = rank_all(
        _compute_mape_by_market(results), [F.asc_nulls_last("mape"), "zip"]
    )
    return ranked.withColumn("position", F.col("position").cast("int"))


def summarize_accuracy(results: DataFrame, num_requested: int) -> DataFrame:
    """Return one row with the tested and skipped market counts, median MAPE and worst market."""
    market_mape = _compute_mape_by_market(results)
    median = exact_quantiles(market_mape, {"median": Quantile("mape_pct", 0.5)})
    worst = F.max(F.struct("mape", "zip", "mape_pct"))
    return market_mape.agg(F.count("*").alias("tested"), worst.alias("worst")).select(
        "tested",
        (num_requested - F.col("tested")).alias("skipped"),
        median.scalar().alias("median_mape_pct"),
        F.col("worst.zip").alias("worst_zip"),
        F.col("worst.mape_pct").alias("worst_mape_pct"),
    )


def compare_models(results: DataFrame, model_names: Sequence[str]) -> DataFrame:
    """Return each market's MAPE per model and its best model. Ties go to the model listed first."""
    errors = {
        name: F.when(F.col("model") == name, F.col("abs_pct_error"))
        for name in model_names
    }
    comparison = results.groupBy("zip").agg(
        F.array_max(F.array(*map(F.count, errors.values()))).alias("months_tested"),
        *(
            (mean_error(error) * 100).alias(f"{name}_mape_pct")
            for name, error in errors.items()
        ),
    )
    mape_values = F.array(*(f"{name}_mape_pct" for name in model_names))
    best_index = F.array_position(mape_values, F.array_min(mape_values)).cast("int")
    return comparison.withColumn(
        "best_model", F.try_element_at(F.lit(list(model_names)), best_index)
    )
