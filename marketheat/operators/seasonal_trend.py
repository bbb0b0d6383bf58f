"""Linear trend forecast with an intercept per calendar month, fitted using only aggregates.

A series uses a single intercept if it lacks a calendar month or would have no residual degrees of
freedom. In both cases, the least-squares slope is Sxy / Sxx, pooled within the seasonal levels.
"""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketheat.functions.dates import month_from_index, month_index
from marketheat.operators.series import MONTHS_PER_YEAR
from marketheat.settings import DEFAULTS, Settings


def seasonal_trend_forecast(
    series: DataFrame, settings: Settings = DEFAULTS, key: str = "zip"
) -> DataFrame:
    """Forecast each series with enough observations, with residual-based prediction intervals."""
    observations = _with_seasonality_flag(series, key).filter(
        F.col("length") >= settings.forecast_min_observations
    )
    future_months = F.sequence(
        F.col("last_t") + 1, F.col("last_t") + settings.forecast_periods
    )
    level_mean = F.col("means")[_seasonal_level()]
    yhat = level_mean["y"] + F.col("slope") * (F.col("t") - level_mean["t"])
    half_width = F.col("deviation") * _z_score_for_coverage(settings.interval_width)
    return (
        _fit_least_squares(observations, key)
        .withColumn("t", F.explode(future_months))
        .select(
            key,
            month_from_index(F.col("t")).alias("ds"),
            F.when(F.col("is_seasonal"), "seasonal").otherwise("trend").alias("model"),
            yhat.alias("yhat"),
            (yhat - half_width).alias("yhat_lower"),
            (yhat + half_width).alias("yhat_upper"),
        )
    )


def _with_seasonality_flag(series: DataFrame, key: str) -> DataFrame:
    """Add the month index ``t``, the series ``length`` and the ``is_seasonal`` flag."""
    series_window = Window.partitionBy(key)
    month_bit = F.expr(f"shiftleft(1, pmod(t, {MONTHS_PER_YEAR}))")
    has_every_month = (
        F.bit_count(F.bit_or(month_bit).over(series_window)) == MONTHS_PER_YEAR
    )
    length = F.count("*").over(series_window)
    return series.withColumn("t", month_index(F.col("ds"))).withColumns(
        {
            "length": length,
            "is_seasonal": has_every_month & (length > MONTHS_PER_YEAR + 1),
        }
    )


def _seasonal_level() -> Column:
    return F.when(F.col("is_seasonal"), F.pmod("t", MONTHS_PER_YEAR)).otherwise(0)


def _fit_least_squares(observations: DataFrame, key: str) -> DataFrame:
    """Fit each series, returning its last month, level means, slope and residual standard error."""
    level_stats = observations.groupBy(
        key, "is_seasonal", _seasonal_level().alias("level")
    ).agg(
        F.count("*").alias("n"),
        F.max("t").alias("last_t"),
        F.struct(F.avg("t").alias("t"), F.avg("y").alias("y")).alias("mean"),
        F.regr_sxx("y", "t").alias("tt"),
        F.regr_sxy("y", "t").alias("ty"),
        F.regr_syy("y", "t").alias("yy"),
    )
    slope = F.try_divide(F.sum("ty"), F.sum("tt"))
    squared_error = F.greatest(F.sum("yy") - slope * F.sum("ty"), F.lit(0.0))
    return level_stats.groupBy(key, "is_seasonal").agg(
        F.max("last_t").alias("last_t"),
        F.map_from_entries(F.collect_list(F.struct("level", "mean"))).alias("means"),
        slope.alias("slope"),
        F.sqrt(F.try_divide(squared_error, F.sum("n") - F.count("*") - 1)).alias(
            "deviation"
        ),
    )


def _z_score_for_coverage(coverage: float) -> float:
    """Return the two-sided z-score, rounded as in tables (e.g. 1.6448536) for reproducibility."""
    return round(NormalDist().inv_cdf(0.5 + coverage / 2), 7)
