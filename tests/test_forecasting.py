"""Tests for forecasts and backtests: synthetic series, holdout accuracy and consistency of views."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketheat.operators import backtesting, forecasting, models, outlook
from marketheat.operators.conformal import calibrated_half_widths
from marketheat.operators.seasonal_trend import seasonal_trend_forecast
from marketheat.plans import forecasts, forecasts_sql, scores_sql, trends_sql
from marketheat.runtime import literal_table
from marketheat.settings import DEFAULTS
from tests.support import assert_same_table, month, run_sql, sorted_tuples

SHORT_BACKTEST_SETTINGS = replace(DEFAULTS, backtest_horizon=3, backtest_min_training=6)
MONTHS = np.arange(600, 648)
FUTURE = np.arange(648, 660)


def make_series_df(spark, **values_by_zip):
    """Build one monthly series per ZIP code from January 2020, omitting months set to None."""
    rows = [
        (zip_code, month(index), float(value))
        for zip_code, values in values_by_zip.items()
        for index, value in enumerate(values)
        if value is not None
    ]
    return literal_table(spark, rows, "zip string, ds date, y double")


def make_linear_trend(slope=1000, months=24) -> list:
    return [100_000 + slope * index for index in range(months)]


def make_seasonal_trend(months: np.ndarray) -> np.ndarray:
    return (
        200_000 + 1500 * (months - 600) + 20_000 * np.sin(2 * np.pi * months / 12 + 1)
    )


def test_trend_model_extrapolates_linear_trend_with_yearly_seasonality():
    yhat, _, _ = forecasting.build_trend_model()(
        MONTHS, make_seasonal_trend(MONTHS), FUTURE
    )
    assert yhat == pytest.approx(make_seasonal_trend(FUTURE), rel=0.002)


def test_trend_model_adapts_to_changepoint():
    def make_piecewise_trend(months):
        return make_seasonal_trend(months) - 4000 * np.maximum(months - 625, 0)

    yhat, _, _ = forecasting.build_trend_model()(
        MONTHS, make_piecewise_trend(MONTHS), FUTURE
    )
    assert yhat == pytest.approx(make_piecewise_trend(FUTURE), rel=0.02)


@pytest.mark.parametrize("place", [0, 20, 47])
def test_trend_model_is_robust_to_placeholder_price(place):
    values = make_seasonal_trend(MONTHS)
    values[place] = 1
    yhat, _, _ = forecasting.build_trend_model()(MONTHS, values, FUTURE)
    assert yhat == pytest.approx(make_seasonal_trend(FUTURE), rel=0.05)


@pytest.mark.parametrize("level", [0.0, -3.0, 250_000.0])
def test_constant_series_yields_constant_forecast(level):
    for predictions in forecasting.build_trend_model()(
        MONTHS[-12:], np.full(12, level), FUTURE
    ):
        assert predictions == pytest.approx(np.full(12, level), rel=1e-4)


def test_trend_model_fit_converges(monkeypatch):
    rng = np.random.default_rng(6)
    values = make_seasonal_trend(MONTHS) + rng.normal(
        0, 2500, (40, len(MONTHS))
    ).cumsum(axis=1)
    args = np.tile(MONTHS, (40, 1)), values, np.tile(FUTURE, (40, 1))
    yhat, _, _ = forecasting.build_trend_model()(*args)
    monkeypatch.setattr(models, "_TOLERANCE", 1e-9)
    converged_yhat, _, _ = forecasting.build_trend_model()(*args)
    assert np.median(np.abs(yhat / converged_yhat - 1)) < 1e-4


def test_band_widens_with_horizon_and_interval_width():
    values = make_seasonal_trend(MONTHS) + np.random.default_rng(2).normal(
        0, 3000, len(MONTHS)
    )
    _, lower, upper = forecasting.build_trend_model()(MONTHS, values, FUTURE)
    narrow_band = forecasting.build_trend_model(replace(DEFAULTS, interval_width=0.5))(
        MONTHS, values, FUTURE
    )
    assert (
        upper[-1] - lower[-1]
        > upper[0] - lower[0]
        > narrow_band[2][0] - narrow_band[1][0]
        > 0
    )


@pytest.mark.parametrize("width", [0.5, 0.9])
@pytest.mark.parametrize("memory", [0.0, 0.8])
def test_band_achieves_nominal_coverage_per_horizon_regardless_of_autocorrelation(
    width, memory
):
    months = np.tile(np.arange(600, 720), (400, 1))
    shocks = 2500 * np.random.default_rng(8).standard_t(4, months.shape)
    values = make_seasonal_trend(months) + shocks @ np.triu(
        memory ** abs(months[:120] - months[:120].T)
    )
    model = forecasting.build_trend_model(replace(DEFAULTS, interval_width=width))
    _, lower, upper = model(months[:, :-12], values[:, :-12], months[:, -12:])
    is_covered = (lower <= values[:, -12:]) & (values[:, -12:] <= upper)
    assert is_covered.mean() == pytest.approx(width, abs=0.05)
    assert is_covered.mean(axis=0) == pytest.approx(width, abs=0.15)


def test_half_widths_use_error_quantiles_and_fall_back_to_model():
    errors = np.outer(np.arange(1, 10), [-1, 5, 100])
    months_ahead = np.tile([1, 2, 3], (9, 1))
    months_ahead[2:, 2] = 0
    model_half_widths = np.array([2.0, 4.0, 6.0])
    assert calibrated_half_widths(
        errors, months_ahead, model_half_widths, 0.75
    ).tolist() == [7.5, 37.5, 56.25]
    assert calibrated_half_widths(
        errors[:2], months_ahead[:2], model_half_widths, 0.75
    ).tolist() == [2, 4, 6]


def test_band_is_independent_of_forecast_length_and_other_series():
    values = make_seasonal_trend(MONTHS) + np.random.default_rng(3).normal(
        0, 3000, (5, len(MONTHS))
    )
    targets = np.arange(648, 672)
    batch_forecast = forecasting.build_trend_model()(
        np.tile(MONTHS, (5, 1)), values, np.tile(targets, (5, 1))
    )
    single_forecast = forecasting.build_trend_model()(MONTHS, values[2], targets[:3])
    assert np.array(batch_forecast)[:, 2, :3] == pytest.approx(
        np.array(single_forecast), rel=1e-12
    )
    assert (np.diff(batch_forecast[2] - batch_forecast[1])[:, :11] >= -1e-6).all()


def test_forecast_requires_twelve_observations_regardless_of_gaps(spark):
    values_with_gaps = [*make_linear_trend(months=11), *[None] * 8, 150_000]
    forecast_df = forecasting.forecast(
        make_series_df(
            spark, short=make_linear_trend(months=11), gappy=values_with_gaps
        )
    )
    assert sorted_tuples(forecast_df, "zip", "ds", "is_forecast") == [
        ("gappy", month(index), index > 19) for index in [*range(11), *range(19, 32)]
    ]


def test_failed_fit_is_reported_without_affecting_other_series(spark):
    def failing_model(months, values, targets):
        if values[0] == 1:
            raise ValueError("no")
        values[:] = np.nan if values[0] == 2 else 7
        return values[: len(targets)]

    series_df = make_series_df(
        spark, raises=[1, 1], not_finite=[2, 2], fine=[3, 3], short=[4]
    )
    fits_df = forecasting.fit_series(
        series_df,
        {"picky": failing_model, "flat": models.flat},
        1,
        min_observations=2,
        with_history=False,
    )
    assert sorted_tuples(fits_df, "model", "zip", "status", "yhat") == [
        ("flat", "fine", "ok", [3]),
        ("flat", "not_finite", "ok", [2]),
        ("flat", "raises", "ok", [1]),
        ("flat", "short", "short", []),
        ("picky", "fine", "ok", [7]),
        ("picky", "not_finite", "failed", []),
        ("picky", "raises", "failed", []),
        ("picky", "short", "short", []),
    ]


def test_backtest_ranks_models_and_markets(spark):
    prices_df = make_series_df(
        spark,
        slow=make_linear_trend(1000),
        fast=make_linear_trend(5000),
        young=make_linear_trend(months=5),
    )
    backtest_df = backtesting.backtest(
        prices_df, forecasts.BASELINES, SHORT_BACKTEST_SETTINGS
    )
    accuracy_df = backtesting.accuracy_by_market(backtest_df.where("model = 'flat'"))
    assert sorted_tuples(
        accuracy_df, "position", "zip", "months_tested", "mape_pct"
    ) == [
        (1, "slow", 3, pytest.approx(1.634938)),
        (2, "fast", 3, pytest.approx(4.725891)),
    ]
    comparison_df = backtesting.compare_models(backtest_df, ["flat", "drift"])
    assert set(sorted_tuples(comparison_df, "drift_mape_pct", "best_model")) == {
        (0.0, "drift")
    }


def test_backtest_supports_pandas_forecaster(spark):
    def forecast_last_value(history, periods):
        future_dates = pd.date_range(
            history["ds"].max(), periods=periods + 1, freq="MS"
        )[1:]
        return pd.DataFrame({"ds": future_dates, "yhat": history["y"].iloc[-1]})

    candidate_models = {
        "theirs": models.from_pandas(forecast_last_value),
        "flat": models.flat,
    }
    backtest_df = backtesting.backtest(
        make_series_df(spark, only=make_linear_trend()),
        candidate_models,
        SHORT_BACKTEST_SETTINGS,
    )
    [comparison] = backtesting.compare_models(
        backtest_df, list(candidate_models)
    ).collect()
    assert comparison.theirs_mape_pct == comparison.flat_mape_pct
    assert comparison.best_model == "theirs"


def test_every_market_is_backtested_or_skipped_with_a_reason(spark):
    prices_df = make_series_df(
        spark,
        glitch=[*make_linear_trend(), 1],
        young=make_linear_trend(months=8),
        gap=[*make_linear_trend(), None, None, None, *make_linear_trend(months=3)],
        placeholders=[*make_linear_trend(), 0, 1, 9999],
    )
    zip_rows = [
        [zip_code] for zip_code in ("glitch", "young", "gap", "placeholders", "unseen")
    ]
    requested_df = literal_table(spark, zip_rows, "zip string")
    backtest_df = backtesting.backtest(
        prices_df, {"drift": models.drift}, SHORT_BACKTEST_SETTINGS
    )
    assert sorted_tuples(backtest_df, "zip", "abs_pct_error") == [("glitch", 0.0)] * 2
    assert sorted_tuples(
        backtesting.find_untestable_markets(
            requested_df, prices_df, SHORT_BACKTEST_SETTINGS
        )
    ) == [
        ("gap", 27, "no_month_matched"),
        ("placeholders", 27, "implausible_prices"),
        ("unseen", 0, "short_history"),
        ("young", 8, "short_history"),
    ]


def test_holdout_prices_do_not_leak_into_predictions(spark):
    train_values = list(make_seasonal_trend(MONTHS))
    prices_df = make_series_df(
        spark, boom=[*train_values, *[9e5] * 6], bust=[*train_values, *[2e4] * 6]
    )
    backtest_df = backtesting.backtest(
        prices_df, {"trend": forecasting.build_trend_model()}
    )
    predictions = sorted_tuples(backtest_df, "ds", *models.PREDICTION_COLUMNS)
    assert len(predictions) == 12
    assert predictions[::2] == predictions[1::2]


def test_seasonal_trend_forecast_matches_least_squares_on_series_with_gaps(spark):
    values = make_seasonal_trend(MONTHS) + np.random.default_rng(4).normal(
        0, 3000, len(MONTHS)
    )
    observed_months = np.array([index for index in range(48) if index % 7])
    values_with_gaps = [
        value if index in observed_months else None
        for index, value in enumerate(values)
    ]

    def build_design_matrix(months):
        return np.column_stack([months, np.eye(12)[months % 12]])

    coefficients, [squared_error], *_ = np.linalg.lstsq(
        build_design_matrix(observed_months), values[observed_months]
    )
    expected_yhat = build_design_matrix(np.arange(48, 60)) @ coefficients
    half_width = 1.6448536 * np.sqrt(squared_error / (len(observed_months) - 13))
    actual_pdf = (
        seasonal_trend_forecast(make_series_df(spark, gappy=values_with_gaps))
        .orderBy("ds")
        .toPandas()
    )
    assert actual_pdf.yhat.to_numpy() == pytest.approx(expected_yhat)
    assert actual_pdf.yhat_upper.to_numpy() == pytest.approx(expected_yhat + half_width)


def test_matrix_handles_series_ending_in_different_months(spark):
    forecast_df = forecasting.forecast(
        make_series_df(
            spark, a=make_linear_trend(months=12), b=make_linear_trend(months=14)
        )
    )
    scores_df = literal_table(
        spark, [("a", 1), ("b", 2), ("c", 3)], "zip string, heat_score double"
    )
    matrix_pdf = outlook.pivot_top_market_forecasts(forecast_df, scores_df).toPandas()
    assert len(matrix_pdf) == 14
    assert set(zip(matrix_pdf.zip_1, matrix_pdf.zip_2, matrix_pdf.zip_3)) == {
        ("b", "a", None)
    }
    assert list(matrix_pdf.filter(like="yhat").count()) == [12, 12, 0, 0, 0]


def assert_fits_observations(
    forecast_pdf: pd.DataFrame, observed_pdf: pd.DataFrame, jump: float
):
    observed_pdf = observed_pdf[observed_pdf.groupby("zip").y.transform("size") >= 12]
    fitted_pdf = (
        forecast_pdf[~forecast_pdf.is_forecast]
        .merge(observed_pdf, validate="one_to_one")
        .sort_values("ds")
    )
    future_pdf = forecast_pdf[forecast_pdf.is_forecast].sort_values("ds")
    assert len(fitted_pdf) == len(observed_pdf) == len(forecast_pdf) - len(future_pdf)
    assert len(future_pdf) == 12 * observed_pdf.zip.nunique()
    assert forecast_pdf.yhat.between(
        forecast_pdf.yhat_lower, forecast_pdf.yhat_upper
    ).all()

    fitted_pdf = fitted_pdf[fitted_pdf.groupby("zip").y.transform("std") > 1e-9]
    assert (
        0.85
        < fitted_pdf.y.between(fitted_pdf.yhat_lower, fitted_pdf.yhat_upper).mean()
        < 0.97
    )

    def is_no_worse_than_linear_fit(series_pdf: pd.DataFrame) -> bool:
        months = np.array([12 * ds.year + ds.month for ds in series_pdf.ds])
        linear_fit = np.polynomial.Polynomial.fit(months, series_pdf.y, 1)(months)
        return ((series_pdf.y - series_pdf.yhat) ** 2).sum() <= 1.05 * (
            (series_pdf.y - linear_fit) ** 2
        ).sum()

    assert (
        np.mean(
            [
                is_no_worse_than_linear_fit(series_pdf)
                for _, series_pdf in fitted_pdf.groupby("zip")
            ]
        )
        > 0.9
    )
    first_step_change = (
        future_pdf.groupby("zip").yhat.first() / fitted_pdf.groupby("zip").yhat.last()
        - 1
    )
    assert (first_step_change.dropna().abs() < jump).mean() > 0.95


@pytest.fixture(scope="module")
def hot(spark, sample_folder) -> pd.DataFrame:
    forecast_pdf = forecasts.forecast_hot_markets(spark, sample_folder).toPandas()
    return forecast_pdf.sort_values(["zip", "ds"], ignore_index=True)


@pytest.fixture(scope="module")
def hot_markets(sample_folder) -> pd.DataFrame:
    markets_pdf = run_sql(forecasts_sql.FORECAST_MARKETS, sample_folder).to_pandas()
    return markets_pdf.sort_values("position")


def test_all_market_forecasts_fit_observations_and_match_hot_market_forecasts(
    spark, sample_folder, hot, hot_markets
):
    forecast_pdf = forecasts.forecast_all_markets(spark, sample_folder).toPandas()
    observed_pdf = run_sql(trends_sql.ZIP_PRICES, sample_folder).to_pandas()
    assert_fits_observations(forecast_pdf, observed_pdf, jump=0.15)
    hot_forecast_pdf = forecast_pdf[forecast_pdf.zip.isin(hot_markets.zip)]
    expected = hot_forecast_pdf.sort_values(["zip", "ds"], ignore_index=True)
    pd.testing.assert_frame_equal(hot, expected, check_exact=True)


def test_supply_demand_forecasts_fit_observations(spark, roughened_folder):
    forecast_pdf = forecasts.forecast_other_metrics(spark, roughened_folder).toPandas()
    assert set(forecast_pdf.metric) == set(forecasts.SUPPLY_DEMAND_METRICS)
    for metric, metric_pdf in forecast_pdf.groupby("metric"):
        statement = f"""SELECT zip, period AS ds, avg({metric}) AS y FROM ({trends_sql.ZIP_PANEL})
                        GROUP BY ALL"""
        observed_pdf = run_sql(statement, roughened_folder).to_pandas().dropna()
        assert_fits_observations(metric_pdf, observed_pdf, jump=0.5)


def test_deep_dive_forecast_trains_only_on_selected_date_range(spark, sample_folder):
    forecast_df = forecasts.market_slice_forecast(spark, sample_folder)
    market_slice = run_sql(trends_sql.HOTTEST_MARKET_SLICE, sample_folder)
    slice_df = spark.createDataFrame(market_slice).toDF("ds", "zip", "y")
    assert forecast_df.count() == market_slice.num_rows + 12
    assert_same_table(forecast_df, forecasting.forecast(slice_df))


def test_comparison_connects_history_and_forecast_for_top_five_markets(
    spark, sample_folder, hot
):
    top_markets_pdf = (
        run_sql(scores_sql.TOP_MARKETS, sample_folder)
        .to_pandas()
        .query("position <= 5")
    )
    forecast_pdf = hot.merge(top_markets_pdf[["zip", "label"]])
    chart_pdf = forecasts.forecast_comparison(spark, sample_folder).toPandas()
    fitted_pdf = forecast_pdf[~forecast_pdf.is_forecast]
    forecast_segment_pdf = pd.concat(
        [fitted_pdf.groupby("zip").tail(1), forecast_pdf[forecast_pdf.is_forecast]]
    )
    for segment, expected_pdf in {
        "Historical": fitted_pdf,
        "Forecast": forecast_segment_pdf,
    }.items():
        actual_pdf = chart_pdf[chart_pdf.segment == segment]
        assert sorted(zip(actual_pdf.market, actual_pdf.ds, actual_pdf.yhat)) == sorted(
            zip(expected_pdf.label, expected_pdf.ds, expected_pdf.yhat)
        )
    assert set(
        zip(
            chart_pdf.first_ds,
            chart_pdf.last_ds,
            chart_pdf.band_low,
            chart_pdf.band_high,
        )
    ) == {
        (
            forecast_pdf.ds.min(),
            forecast_pdf.ds.max(),
            forecast_pdf.yhat_lower.min(),
            forecast_pdf.yhat_upper.max(),
        )
    }


def test_matrix_contains_forecasts_for_top_five_markets(
    spark, sample_folder, hot, hot_markets
):
    matrix_pdf = (
        forecasts.forecast_matrix(spark, sample_folder).orderBy("month").toPandas()
    )
    for rank, zip_code in enumerate(hot_markets.zip[:5], start=1):
        future_pdf = hot[(hot.zip == zip_code) & hot.is_forecast]
        non_null_pdf = matrix_pdf.dropna(subset=f"yhat_{rank}")
        assert set(matrix_pdf[f"zip_{rank}"]) == {zip_code}
        assert list(non_null_pdf[f"yhat_{rank}"]) == list(future_pdf.yhat)
        assert list(non_null_pdf.month) == [f"{ds:%Y-%m}" for ds in future_pdf.ds]


def test_projected_change_compares_last_fitted_and_last_forecast_values(
    spark, sample_folder, hot
):
    ranked_pdf = (
        forecasts.projected_change(spark, sample_folder).orderBy("position").toPandas()
    )
    last_fitted, last_forecast = (
        hot[hot.is_forecast == is_forecast].groupby("zip").yhat.last()
        for is_forecast in (False, True)
    )
    expected = (last_forecast / last_fitted - 1).sort_values(ascending=False)
    assert list(ranked_pdf.zip) == list(expected.index)
    assert list(ranked_pdf.change_pct) == pytest.approx(list(expected))
    assert list(ranked_pdf.position) == list(range(1, len(expected) + 1))


def test_hot_market_backtest_beats_flat_baseline_and_matches_summaries(
    spark, sample_folder, hot_markets
):
    backtest_pdf = forecasts.backtest_hot_markets(spark, sample_folder).toPandas()
    baselines_pdf = run_sql(forecasts_sql.BASELINE_BACKTEST, sample_folder).to_pandas()
    flat_pdf = baselines_pdf[
        (baselines_pdf.model == "flat") & baselines_pdf.zip.isin(hot_markets.zip)
    ]
    assert sorted(zip(backtest_pdf.zip, backtest_pdf.ds)) == sorted(
        zip(flat_pdf.zip, flat_pdf.ds)
    )
    assert backtest_pdf.abs_pct_error.median() < flat_pdf.abs_pct_error.median()

    mape_by_zip = (100 * backtest_pdf.groupby("zip").abs_pct_error.mean()).sort_values()
    accuracy_pdf = (
        forecasts.backtest_accuracy(spark, sample_folder).orderBy("position").toPandas()
    )
    assert list(accuracy_pdf.zip) == list(mape_by_zip.index)
    assert list(accuracy_pdf.mape_pct) == pytest.approx(list(mape_by_zip))
    assert tuple(
        forecasts.backtest_headline(spark, sample_folder).first()
    ) == pytest.approx(
        (
            len(mape_by_zip),
            30 - len(mape_by_zip),
            mape_by_zip.median(),
            mape_by_zip.index[-1],
            mape_by_zip.max(),
        )
    )


def test_trend_model_beats_flat_baseline_across_all_markets(spark, sample_folder):
    comparison_df = forecasts.backtest_model_comparison(spark, sample_folder)
    statement = f"""
        SELECT zip, count(*) // 2 AS months_tested,
               100 * avg(abs_pct_error) FILTER (model = 'flat') AS flat_mape_pct,
               100 * avg(abs_pct_error) FILTER (model = 'drift') AS drift_mape_pct
        FROM ({forecasts_sql.BASELINE_BACKTEST}) GROUP BY zip"""
    baselines_df = comparison_df.drop("trend_mape_pct", "best_model")
    assert_same_table(baselines_df, run_sql(statement, sample_folder))
    trend_mape, flat_mape = comparison_df.agg(
        F.median("trend_mape_pct"), F.median("flat_mape_pct")
    ).first()
    assert trend_mape < 0.8 * flat_mape


def test_empty_input_produces_no_forecasts_or_backtests(spark, empty_folder):
    for query in (
        forecasts.forecast_hot_markets,
        forecasts.forecast_comparison,
        forecasts.forecast_matrix,
        forecasts.projected_change,
        forecasts.backtest_hot_markets,
        forecasts.backtest_accuracy,
    ):
        assert query(spark, empty_folder).collect() == []
    assert sorted_tuples(forecasts.backtest_headline(spark, empty_folder)) == [
        (0, 0, None, None, None)
    ]
