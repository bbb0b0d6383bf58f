"""Chart data, pivots and rankings derived from forecast results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketheat.functions.dates import format_month
from marketheat.functions.formatting import market_label
from marketheat.operators.models import PREDICTION_COLUMNS
from marketheat.operators.ranking import (
    top_n_by_heat,
    collect_top_market_codes,
    rank_all,
)
from marketheat.runtime import materialize

CHART_MARKETS = 5


def chart_paths(
    forecasts: DataFrame, scores: DataFrame, count: int = CHART_MARKETS
) -> DataFrame:
    """Return labelled forecast series for the top markets by heat score, with shared axis bounds.

    The last fitted point is repeated in the 'Forecast' segment so that the two lines connect.
    """
    top_markets = top_n_by_heat(scores, count).select(
        "zip", market_label(F.col("zip"), F.col("zip_name")).alias("market")
    )
    next_is_forecast = F.lead("is_forecast").over(
        Window.partitionBy("zip").orderBy("ds")
    )
    segments = (
        F.when(F.col("is_forecast"), F.lit(["Forecast"]))
        .when(next_is_forecast, F.lit(["Historical", "Forecast"]))
        .otherwise(F.lit(["Historical"]))
    )
    paths = materialize(
        forecasts.join(F.broadcast(top_markets), "zip")
        .withColumn("segments", segments)
        .select(
            "zip",
            F.explode("segments").alias("segment"),
            "ds",
            "market",
            *PREDICTION_COLUMNS,
        )
    )
    bounds = F.struct(
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
        F.min("yhat_lower").alias("band_low"),
        F.max("yhat_upper").alias("band_high"),
    )
    return paths.withColumn("chart", paths.agg(bounds).scalar()).select(
        *paths.columns, "chart.*"
    )


def pivot_top_market_forecasts(
    forecasts: DataFrame, scores: DataFrame, count: int = CHART_MARKETS
) -> DataFrame:
    """Pivot forecast prices by month for the top-scoring markets that have a forecast.

    Each market gets two columns. ``forecasts`` is read twice, so it should be materialized.
    """
    zips = collect_top_market_codes(
        scores.join(forecasts.filter("is_forecast"), "zip", "left_semi"), count
    )
    return pivot_forecast_prices(forecasts, zips + [None] * (count - len(zips)))


def pivot_forecast_prices(
    forecasts: DataFrame, zips: Sequence[str | None]
) -> DataFrame:
    """Pivot forecasts to one row per month, with a ZIP and a price column for each of ``zips``."""
    columns = []
    for position, zip_code in enumerate(zips, start=1):
        zip_literal = F.lit(zip_code).cast("string")
        price = F.max(F.when(F.col("zip") == zip_literal, F.col("yhat")))
        columns += [
            zip_literal.alias(f"zip_{position}"),
            price.alias(f"yhat_{position}"),
        ]
    future_df = forecasts.filter(F.col("is_forecast") & F.col("zip").isin(list(zips)))
    monthly_df = future_df.withColumn("month", format_month(F.col("ds")))
    return (
        monthly_df.groupBy("month").agg(*columns)
        if columns
        else monthly_df.select("month")
    )


def compute_forecast_changes(forecasts: DataFrame) -> DataFrame:
    """Compute each market's change from its last fitted value to its last forecast value."""
    fitted_month = F.when(~F.col("is_forecast"), F.col("ds"))
    future_month = F.when(F.col("is_forecast"), F.col("ds"))
    change = F.col("end_yhat") - F.col("base_yhat")
    return (
        forecasts.groupBy("zip")
        .agg(
            F.max(fitted_month).alias("base_ds"),
            F.max(future_month).alias("end_ds"),
            F.max_by("yhat", fitted_month).alias("base_yhat"),
            F.max_by("yhat", future_month).alias("end_yhat"),
        )
        .dropna(subset=["base_ds", "end_ds"])
        .withColumns(
            {"change": change, "change_pct": F.try_divide(change, "base_yhat")}
        )
    )


def rank_forecast_changes(forecasts: DataFrame, scores: DataFrame) -> DataFrame:
    """Label the output of ``compute_forecast_changes`` and rank by descending relative change."""
    changes = compute_forecast_changes(forecasts)
    labelled = changes.join(scores.select("zip", "zip_name"), "zip", "left").select(
        "zip",
        market_label(F.col("zip"), F.col("zip_name")).alias("market"),
        *changes.columns[1:],
    )
    return rank_all(
        materialize(labelled), [F.desc_nulls_last("change_pct"), "zip"]
    ).withColumn("position", F.col("position").cast("int"))
