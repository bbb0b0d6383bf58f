"""Exploratory analysis jobs that read only the results folder, not the raw feeds."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketheat.errors import MissingColumnsError
from marketheat.operators import crosschecks, forecasting, outlook, series
from marketheat.operators.ranking import rank_by_heat, collect_top_market_codes
from marketheat.operators.seasonality import seasonal_patterns
from marketheat.runtime import materialize, run_concurrently
from marketheat.settings import DEFAULTS, Settings
from marketheat.sources.layouts import PRICE
from marketheat.sources.results import Results


def publish_scorecard(results: Results) -> DataFrame:
    """Write and return one row per market: heat score, tier, sale score, forecast and its error.

    Also writes the provider comparison tables. Market scores are required. If the sale scores,
    forecasts or model comparison table is missing, the corresponding columns are null.
    """
    scores = results.market_scores.read()
    sale_scores = results.sale_scores.read_or_empty()
    pairs = results.provider_pairs.overwrite(
        crosschecks.join_provider_scores(scores, sale_scores)
    )
    correlation, _, ranked = run_concurrently(
        results.spark,
        lambda: results.provider_correlation.overwrite(
            crosschecks.compute_provider_correlation(pairs)
        ),
        lambda: results.provider_disagreement.overwrite(
            crosschecks.get_largest_disagreements(pairs)
        ),
        lambda: rank_by_heat(
            scores.select("zip", "zip_name", "heat_score", "cluster_label")
        ),
    )
    forecast_changes = outlook.compute_forecast_changes(
        results.forecasts.read_or_empty()
    )
    errors = results.model_comparison.read_or_empty()
    return results.scorecard.overwrite(
        ranked.join(
            sale_scores.select("zip", F.col("heat_score").alias("sale_score")),
            "zip",
            "left",
        )
        .join(
            forecast_changes.withColumnRenamed("end_ds", "forecast_through"),
            "zip",
            "left",
        )
        .join(errors.withColumnRenamed("trend_mape_pct", "mape_pct"), "zip", "left")
        .withColumn("score_diff", F.col("sale_score") - F.col("heat_score"))
        .withColumn("correlation", correlation.select("correlation").scalar())
    )


def publish_watchlist(results: Results, zips: Sequence[str] | None = None) -> DataFrame:
    """Write and return actual and forecast prices for the selected markets.

    Also writes forecast prices pivoted by month and market, and the ranked projected changes.
    Defaults to the five highest-scoring markets with a forecast; markets without one produce no
    rows. Forecasts and the ZIP panel are required. Without scores, markets are labeled by ZIP only.
    """
    forecasts = results.forecasts.read()
    panel = results.zip_panel.read()
    scores = results.market_scores.read_or_empty()
    if zips is None:
        zips = collect_top_market_codes(
            scores.join(forecasts, "zip", "left_semi"), outlook.CHART_MARKETS
        )
    selected = materialize(_filter_by_zips(forecasts, zips))
    changes = results.watchlist_changes.overwrite(
        outlook.rank_forecast_changes(selected, scores)
    )
    ranked = sorted(changes.select("position", "zip").collect())
    results.watchlist_matrix.overwrite(
        outlook.pivot_forecast_prices(selected, [row.zip for row in ranked])
    )
    prices = series.monthly_series(_filter_by_zips(panel, zips)).withColumnRenamed(
        "y", "actual"
    )
    return results.watchlist_paths.overwrite(
        selected.join(prices, ["zip", "ds"], "left").join(changes, "zip")
    )


def publish_seasons(
    results: Results,
    zips: Sequence[str] | None = None,
    metrics: Sequence[str] | None = None,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Write the year-over-year overlay, then write and return a summary per calendar month.

    Requires the stored ZIP panel and defaults to all of its markets, numeric columns and dates.
    ``first`` and ``last`` are inclusive.
    """
    panel, metrics = _read_panel(results, zips, metrics)
    observed = _series_between(
        series.repartition_by_market(panel, metrics), metrics, first, last
    )
    keys = ("zip", "metric")
    overlay = series.with_year_and_month(observed, *keys)
    results.seasonal_overlay.overwrite(overlay)
    # Recompute from the panel: the stored overlay has one row per value and shuffles far more data.
    return results.seasonal_patterns.overwrite(seasonal_patterns(overlay, *keys))


def publish_deep_dive(
    results: Results,
    zips: Sequence[str] | None = None,
    metric: str = PRICE,
    first: date | None = None,
    last: date | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write and return monthly ``metric``, its year-over-year change and a new forecast per market.

    The change and forecast use only the months from ``first`` to ``last``; markets with too few
    months get no forecast. Defaults to the market with the highest stored score. Requires the
    stored ZIP panel, whose sort order and Bloom filters let the scan skip other markets' row groups.
    """
    if zips is None:
        zips = collect_top_market_codes(results.market_scores.read(), 1)
    panel, metrics = _read_panel(results, zips, [metric])
    observed = materialize(_series_between(panel, metrics, first, last))
    forecasts = forecasting.forecast(observed, settings, keys=("zip", "metric"))
    joined = series.year_over_year(observed).join(
        forecasts, ["zip", "metric", "ds"], "full"
    )
    return results.deep_dive.overwrite(joined.fillna({"is_forecast": False}))


def _read_panel(
    results: Results, zips: Sequence[str] | None, metrics: Sequence[str] | None
) -> tuple[DataFrame, list[str]]:
    """Return the ZIP panel filtered to ``zips`` and the validated metrics. None selects all."""
    panel = results.zip_panel.read()
    numeric_columns = [name for name, dtype in panel.dtypes if dtype == "double"]
    metrics = list(dict.fromkeys(metrics or numeric_columns))
    if missing := set(metrics) - set(numeric_columns):
        raise MissingColumnsError(results.zip_panel.path, missing)
    return panel if zips is None else _filter_by_zips(panel, zips), metrics


def _series_between(
    panel: DataFrame, metrics: Sequence[str], first: date | None, last: date | None
) -> DataFrame:
    observed = series.monthly_series_by_metric(panel, metrics)
    return series.between(observed, first or date.min, last or date.max)


def _filter_by_zips(df: DataFrame, zips: Sequence[str]) -> DataFrame:
    return df.filter(F.col("zip").isin(sorted(set(zips))))
