"""Validation of the forecasts and the heat score against historical data."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketheat.functions.dates import month_index
from marketheat.operators import population
from marketheat.operators.backtesting import (
    backtest,
    deterministic_mean,
    relative_error,
    split_holdout,
    join_actuals,
)
from marketheat.operators.forecasting import (
    fit_series,
    explode_forecasts,
    build_trend_model,
)
from marketheat.operators.models import PREDICTION_COLUMNS, Model
from marketheat.operators.population import Quantile, exact_quantiles
from marketheat.operators.ranking import rank_by_heat
from marketheat.operators.series import MONTHS_PER_YEAR
from marketheat.runtime import materialize
from marketheat.settings import DEFAULTS, Settings

NUM_HEAT_BANDS = 5

_ORIGIN_COLUMNS = ["zip", "cutoff", "last_price"]


def band_coverage(
    backtest_results: DataFrame, by: Sequence[str] = ("months_ahead",)
) -> DataFrame:
    """Count the backtest actuals below, inside and above their prediction interval, per group."""
    actual = F.col("actual")
    lower = F.col("yhat_lower")
    upper = F.col("yhat_upper")
    intervals = materialize(
        backtest_results.select(
            *by, actual, lower, upper, ((upper - lower) / actual).alias("width")
        )
    )
    widths = exact_quantiles(intervals, {"median_width": Quantile("width", 0.5)}, by)
    return (
        intervals.groupBy(*by)
        .agg(
            F.count("*").alias("tested"),
            F.count_if(actual < lower).alias("below"),
            F.count_if(actual.between(lower, upper)).alias("inside"),
            F.count_if(actual > upper).alias("above"),
        )
        .withColumn("coverage", F.col("inside") / F.col("tested"))
        .join(widths, list(by))
    )


def backtest_by_history_length(
    series: DataFrame,
    named_models: Mapping[str, Model],
    lengths: Sequence[int],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backtest each market with its training set truncated to the last ``history`` observations.

    New markets are forecast but have too little history to backtest, so older ones act as proxies.
    A market is tested at each of the ``lengths`` it has enough data for, on the same holdout months.
    """
    newest_first = Window.partitionBy("zip").orderBy(F.desc("ds"))
    full_window = newest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        "age": F.row_number().over(newest_first),
        "length": F.count("*").over(full_window),
    }
    required_length = F.col("history") + settings.backtest_horizon
    truncated = (
        series.withColumns(window_cols)
        .withColumn("history", F.explode(F.lit(sorted(set(lengths)))))
        .filter(required_length.between(F.col("age"), F.col("length")))
    )
    settings = replace(settings, backtest_min_training=min(lengths))
    return backtest(truncated, named_models, settings, keys=("zip", "history"))


def fit_rolling_origins(series: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Fit forecasts at rolling origins: one horizon ago, two horizons ago, and so on.

    The ``cutoff`` steps back by observation count for as long as enough training data remains.
    """
    horizon = settings.forecast_periods
    newest_first = Window.partitionBy("zip").orderBy(F.desc("ds"))
    rows_after = F.row_number().over(newest_first) - 1
    full_window = newest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_min_training = (
        F.count("*").over(full_window) - rows_after >= settings.backtest_min_training
    )
    is_origin = (rows_after > 0) & (rows_after % horizon == 0) & has_min_training
    origin = F.struct(F.col("ds").alias("cutoff"), F.col("y").alias("last_price"))
    training = (
        series.withColumn("origin", F.when(is_origin, origin))
        .withColumn("origins", F.collect_list("origin").over(newest_first))
        .select("zip", "ds", "y", F.inline("origins"))
    )
    model = {"trend": build_trend_model(settings)}
    return fit_series(
        training, model, horizon, keys=_ORIGIN_COLUMNS, with_history=False
    )


def compute_rolling_origin_errors(
    fits: DataFrame, series: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute rolling-origin forecast and no-change baseline errors against plausible actuals."""
    actuals = series.filter(F.col("y") >= settings.min_plausible_price)
    actual = F.col("y")
    return join_actuals(
        explode_forecasts(fits, _ORIGIN_COLUMNS), actuals, ["zip", "ds"]
    ).select(
        "zip",
        "cutoff",
        "ds",
        (month_index(F.col("ds")) - month_index(F.col("cutoff"))).alias("months_ahead"),
        actual.alias("actual"),
        *PREDICTION_COLUMNS,
        relative_error(actual, F.col("yhat")).alias("abs_pct_error"),
        relative_error(actual, F.col("last_price")).alias("flat_error"),
    )


def fit_prior_scales(
    series: DataFrame, scales: Sequence[float], settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit the backtest training split at each changepoint prior scale, stored as ``model``."""
    models_by_scale = {
        str(float(scale)): build_trend_model(
            replace(settings, changepoint_prior_scale=scale)
        )
        for scale in scales
    }
    training = split_holdout(series, settings).filter(~F.col("is_held_out"))
    return fit_series(training, models_by_scale, settings.backtest_horizon)


def errors_by_prior_scale(
    fits: DataFrame, series: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute training RMSE and holdout MAPE per market and scale; ties favor the smaller scale.

    Each fit stays in one row and joins to a single map of its market's prices, which must have at
    most one price per month.
    """
    observation = F.struct(month_index(F.col("ds")), "y")
    prices = series.groupBy("zip").agg(
        F.map_from_entries(F.collect_list(observation)).alias("y")
    )

    def holdout_error(month: Column, predicted: Column) -> Column:
        actual = F.try_element_at("y", month)
        is_tested = (month > F.col("last_month")) & (
            actual >= settings.min_plausible_price
        )
        return F.when(is_tested, relative_error(actual, predicted))

    def training_squared_error(month: Column, predicted: Column) -> Column:
        return F.when(
            month <= F.col("last_month"),
            (F.try_element_at("y", month) - predicted) ** 2,
        )

    best_first = Window.partitionBy("zip").orderBy(
        F.round("mape_pct", 6), "prior_scale"
    )
    return (
        join_actuals(fits, prices, ["zip"])
        .select(
            "zip",
            "model",
            F.array_compact(F.zip_with("months", "yhat", holdout_error)).alias(
                "errors"
            ),
            F.array_compact(F.zip_with("months", "yhat", training_squared_error)).alias(
                "squares"
            ),
        )
        .select(
            "zip",
            F.col("model").cast("double").alias("prior_scale"),
            F.size("errors").cast("bigint").alias("months_tested"),
            F.sqrt(deterministic_mean(F.col("squares"))).alias("train_rmse"),
            (deterministic_mean(F.col("errors")) * 100).alias("mape_pct"),
        )
        .filter(F.col("months_tested") > 0)
        .withColumn("is_best", F.row_number().over(best_first) == 1)
    )


def compute_next_year_growth(
    series: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute ``growth`` over the year after ``data_through``, where both prices are plausible."""
    next_year_window = (
        Window.partitionBy("zip")
        .orderBy(month_index(F.col("ds")))
        .rangeBetween(MONTHS_PER_YEAR, MONTHS_PER_YEAR)
    )
    growth = (F.max("y").over(next_year_window) / F.col("y") - 1).alias("growth")
    plausible = series.filter(F.col("y") >= settings.min_plausible_price)
    return plausible.select("zip", F.col("ds").alias("data_through"), growth).dropna()


def growth_by_heat_band(
    history: DataFrame, series: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize next-year price growth per snapshot and heat quintile (band 0 is the hottest).

    ``excess_growth`` is the band's median minus the snapshot's median. A market's growth is null
    unless both prices exist and are plausible.
    """
    month, band = "data_through", "band"
    growth = compute_next_year_growth(series, settings)
    ranked = rank_by_heat(
        history.select(month, "zip", "heat_score").dropna(), by=[month]
    )
    banded = materialize(
        population.with_aggregates(ranked, {"size": F.count("*")}, [month])
        .withColumn(band, F.expr(f"int((position - 1) * {NUM_HEAT_BANDS} div size)"))
        .join(growth, ["zip", month], "left")
        .select(month, band, "heat_score", "growth")
    )
    median = Quantile("growth", 0.5)
    return (
        banded.groupBy(month, band)
        .agg(
            F.count("*").alias("markets"),
            F.avg("heat_score").alias("avg_heat"),
            F.count("growth").alias("measured"),
        )
        .join(
            exact_quantiles(banded, {"median_growth": median}, [month, band]),
            [month, band],
        )
        .join(exact_quantiles(banded, {"overall": median}, [month]), month)
        .withColumn("excess_growth", F.col("median_growth") - F.col("overall"))
        .drop("overall")
    )
