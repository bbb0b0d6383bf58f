"""Test prediction interval coverage, rolling-origin backtests, tuning and forward growth by heat band."""

import numpy as np
import pytest

from marketheat.operators import backtesting, forecasting, models, validation
from marketheat.plans import forecasts, forecasts_sql, trends_sql
from marketheat.runtime import literal_table
from tests.support import (
    assert_same_table,
    collect_by_key,
    month,
    run_sql,
    sorted_tuples,
)
from tests.test_forecasting import make_seasonal_trend, make_series_df


def test_band_coverage_bounds_are_inclusive(spark):
    rows = [
        (1, 10, 10, 12),
        (1, 20, 10, 20),
        (1, 10, 11, 12),
        (1, 10, 2, 9),
        (2, 10, 0, 30),
    ]
    schema = "months_ahead int, actual double, yhat_lower double, yhat_upper double"
    assert sorted_tuples(
        validation.band_coverage(literal_table(spark, rows, schema))
    ) == [
        (1, 4, 1, 2, 1, 0.5, pytest.approx(0.35)),
        (2, 1, 0, 1, 0, 1.0, 3.0),
    ]


def test_band_coverage_evaluates_all_holdout_prices(spark, sample_folder):
    coverage_pdf = forecasts.backtest_band_coverage(spark, sample_folder).toPandas()
    assert sorted(coverage_pdf.months_ahead) == [1, 2, 3, 4, 5, 6]
    assert 2 * coverage_pdf.tested.sum() == len(
        run_sql(forecasts_sql.BASELINE_BACKTEST, sample_folder)
    )
    assert coverage_pdf.coverage.between(0.7, 0.99).all()


def test_rolling_origin_forecast_does_not_leak_future_data(spark):
    months = np.arange(600, 654)
    values = make_seasonal_trend(months) + np.random.default_rng(0).normal(
        0, 3000, len(months)
    )
    prices_df = make_series_df(spark, long=values, short=values[:41])
    fits_df = validation.fit_rolling_origins(prices_df)
    errors_df = validation.compute_rolling_origin_errors(fits_df, prices_df)
    assert sorted_tuples(errors_df, "cutoff", "months_ahead", "yhat") == [
        (month(n_train - 1), horizon, pytest.approx(yhat))
        for n_train in (30, 42)
        for horizon, yhat in enumerate(
            forecasting.build_trend_model()(
                months[:n_train], values[:n_train], months[n_train:][:12]
            )[0],
            start=1,
        )
    ]


def test_rolling_origin_backtest_covers_all_yearly_cutoffs_and_beats_naive_baseline(
    spark, sample_folder
):
    statement = f"""
        WITH prices AS ({trends_sql.ZIP_PRICES}),
        origins AS (
            SELECT zip, ds AS cutoff, y AS last FROM prices
            QUALIFY row_number() OVER (PARTITION BY zip ORDER BY ds) >= 30
                AND row_number() OVER (PARTITION BY zip ORDER BY ds DESC) IN range(13, 999, 12))
        SELECT zip, cutoff, ds, abs(y - last) / y AS flat_error FROM origins JOIN prices USING (zip)
        WHERE ds > cutoff AND ds <= cutoff + INTERVAL 12 MONTH AND y >= 10000"""
    actual = forecasts.backtest_rolling_origin(spark, sample_folder).toArrow()
    expected = run_sql(statement, sample_folder)
    assert_same_table(actual.select(expected.column_names), expected)
    assert np.median(actual["abs_pct_error"]) < np.median(actual["flat_error"])


def test_tuning_matches_backtest_and_selects_best_prior_scale_per_zip(
    spark, sample_folder
):
    tuning_pdf = forecasts.forecast_tuning(spark, sample_folder).toPandas()
    mape_pdf, train_rmse_pdf = (
        tuning_pdf.pivot(index="zip", columns="prior_scale", values=metric)
        for metric in ("mape_pct", "train_rmse")
    )
    comparison_df = forecasts.backtest_model_comparison(spark, sample_folder)
    assert dict(mape_pdf[0.15]) == pytest.approx(
        collect_by_key(comparison_df, "zip", "trend_mape_pct")
    )
    best_pdf = tuning_pdf[tuning_pdf.is_best].sort_values("zip")
    assert list(best_pdf.prior_scale) == list(mape_pdf.round(6).idxmin(axis=1))
    assert (train_rmse_pdf[0.5] < train_rmse_pdf[0.001]).mean() > 0.8


def tuning_errors(prices_df):
    return validation.errors_by_prior_scale(
        validation.fit_prior_scales(prices_df, [0.15]), prices_df
    )


def replayed_errors(prices_df):
    return validation.compute_rolling_origin_errors(
        validation.fit_rolling_origins(prices_df), prices_df
    )


def baseline_errors(prices_df):
    return backtesting.backtest(prices_df, models.BASELINES)


@pytest.mark.parametrize("errors_of", [tuning_errors, replayed_errors, baseline_errors])
def test_predictions_and_prices_are_not_broadcast_even_below_threshold(
    spark, session_settings, errors_of
):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "1g"})
    errors_df = errors_of(
        make_series_df(spark, a=make_seasonal_trend(np.arange(600, 654)))
    )
    assert errors_df.collect()
    assert "Broadcast" not in errors_df._jdf.queryExecution().executedPlan().toString()


def test_tuning_aligns_prices_by_month_despite_gaps_and_placeholders(spark):
    months = np.arange(600, 648)
    values = make_seasonal_trend(months) + np.random.default_rng(0).normal(
        0, 3000, len(months)
    )
    values[44] = 1
    gapped_values = [None if i in (7, 42) else value for i, value in enumerate(values)]
    train_index = np.r_[:7, 8:41]
    test_index = np.array([41, 43, 45, 46])
    residuals = (
        values
        - forecasting.build_trend_model()(
            months[train_index], values[train_index], months
        )[0]
    )
    rmse = np.sqrt(np.mean(residuals[train_index] ** 2))
    mape = 100 * np.mean(np.abs(residuals[test_index]) / values[test_index])
    prices_df = make_series_df(
        spark, gapped=gapped_values, unpriced=[*values[:40], *[1] * 6], short=values[:9]
    )
    assert sorted_tuples(tuning_errors(prices_df)) == [
        ("gapped", 0.15, 4, pytest.approx(rmse), pytest.approx(mape), True)
    ]


def test_growth_requires_two_valid_prices_exactly_one_year_apart(spark):
    def make_prices(start_price, end_price, gap_months=11):
        return [start_price, *[None] * gap_months, end_price]

    prices_df = make_series_df(
        spark,
        a=make_prices(1e5, 1.3e5),
        b=make_prices(1e5, 1.1e5),
        c=make_prices(1, 1e5),
        d=make_prices(1e5, 2e5, 12),
    )
    score_rows = [
        (month(0), zip_code, score)
        for zip_code, score in zip("abcde", [90, 50, 50, 10, None])
    ]
    history_df = literal_table(
        spark, score_rows, "data_through date, zip string, heat_score double"
    )
    assert sorted_tuples(
        validation.growth_by_heat_band(history_df, prices_df).drop("data_through")
    ) == [
        pytest.approx((0, 1, 90, 1, 0.3, 0.1)),
        pytest.approx((1, 1, 50, 1, 0.1, -0.1)),
        (2, 1, 50, 0, None, None),
        (3, 1, 10, 0, None, None),
    ]


@pytest.mark.parametrize(
    "query",
    [
        forecasts.backtest_band_coverage,
        forecasts.backtest_rolling_origin,
        forecasts.forecast_tuning,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []
