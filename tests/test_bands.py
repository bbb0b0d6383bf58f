"""Tests for prediction interval coverage on holdout data, for short histories and custom models."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketheat.cli import main
from marketheat.operators import forecasting, models, validation
from marketheat.plans import forecasts, forecasts_sql
from tests.support import (
    assert_same_table,
    make_listing,
    run_sql,
    sorted_tuples,
    write_inputs,
)
from tests.test_forecasting import (
    SHORT_BACKTEST_SETTINGS,
    make_linear_trend,
    make_series_df,
)


def coverage(
    model, months: np.ndarray, values: np.ndarray, horizon: int = 6
) -> np.ndarray:
    """Return the fraction of series inside the prediction interval for each holdout month."""
    _, lower, upper = model(
        months[:, :-horizon], values[:, :-horizon], months[:, -horizon:]
    )
    return ((lower <= values[:, -horizon:]) & (values[:, -horizon:] <= upper)).mean(
        axis=0
    )


@pytest.mark.parametrize("length", [12, 14, 17, 20, 26])
def test_trend_model_does_not_overfit_short_history(length):
    months = np.tile(np.arange(600, 606 + length), (400, 1))
    noise = np.random.default_rng(length).normal(0, 3000, months.shape)
    values = 1000 * months + 6000 * np.sin(2 * np.pi * months / 12) + noise
    assert coverage(forecasting.build_trend_model(), months, values).min() > 0.75


@pytest.mark.parametrize("share", [0.5, 0.9])
@pytest.mark.parametrize("model", [models.flat, models.drift])
def test_conformal_band_achieves_nominal_coverage(model, share):
    months = np.tile(np.arange(600, 720), (1000, 1))
    values = np.random.default_rng(1).standard_t(3, months.shape).cumsum(axis=1)
    conformal_model = models.with_conformal_band(model, share)
    assert coverage(conformal_model, months, values) == pytest.approx(share, abs=0.05)


def test_conformal_calibration_prevents_leakage_and_input_mutation():
    calls = []

    def mutating_model(months, values, targets):
        calls.append((months[-1], values.tolist(), targets[0]))
        values[:] = 0
        return (np.zeros(len(targets)),) * 3

    conformal_model = models.with_conformal_band(mutating_model, 0.5, least_history=2)
    band = conformal_model(
        np.array([1, 2, 3, 9]), np.array([5.0, 6.0, 7.0, 8.0]), np.array([10])
    )
    assert calls == [(2, [5, 6], 3), (3, [5, 6, 7], 9), (9, [5, 6, 7, 8], 10)]
    assert np.ravel(band) == pytest.approx([0, -7, 7])
    assert not models.is_stackable(conformal_model)


def test_backtest_by_history_length_uses_latest_window_and_skips_short_series(spark):
    def first_value_model(months, values, targets):
        return np.full(len(targets), values[0])

    prices_df = make_series_df(
        spark, old=make_linear_trend(1, months=20), young=make_linear_trend(1, months=7)
    )
    backtest_df = validation.backtest_by_history_length(
        prices_df, {"oldest": first_value_model}, [4, 10, 4], SHORT_BACKTEST_SETTINGS
    )
    assert sorted_tuples(backtest_df.groupBy("zip", "history", "yhat").count()) == [
        ("old", 4, 100_013, 3),
        ("old", 10, 100_007, 3),
        ("young", 4, 100_000, 3),
    ]


def test_sample_bands_cover_most_prices_at_every_history_length(spark, sample_folder):
    comparison_df = forecasts.backtest_band_comparison(spark, sample_folder)
    statement = f"""
        SELECT model, months_ahead, count(*) AS tested
        FROM ({forecasts_sql.CALIBRATED_BASELINE_BACKTEST}) WHERE zip IN (
            SELECT zip FROM ({forecasts_sql.HOLDOUT_SPLIT}) GROUP BY zip HAVING count(*) >= 66)
        GROUP BY ALL"""
    longest_history_df = comparison_df.filter("history = 60 AND model != 'trend'")
    expected = run_sql(statement, sample_folder)
    assert_same_table(longest_history_df.select(expected.column_names), expected)

    summary_df = comparison_df.groupBy("model", "history").agg(
        F.avg("coverage"), F.avg("median_width")
    )
    band_stats = {
        (model, history): (avg_coverage, width)
        for model, history, avg_coverage, width in summary_df.collect()
    }
    assert (
        len(band_stats) == 15
        and min(avg_coverage for avg_coverage, _ in band_stats.values()) > 0.75
    )
    assert (
        band_stats["trend", 60][1]
        < band_stats["flat", 60][1]
        < band_stats["drift", 60][1]
    )


def test_compare_bands_accepts_custom_lengths_and_skips_those_exceeding_history(
    results, tmp_path
):
    rows = [
        make_listing("1", f"2025{month:02}", level=1e5 + month)
        for month in range(1, 11)
    ]
    inputs = write_inputs(tmp_path / "inputs", zip_listings=rows)
    options = [
        f"--inputs={inputs}",
        f"--results={results.folder}",
        "--lengths",
        "4",
        "5",
    ]
    assert main(["compare-bands", *options]) == 0
    stored = set(sorted_tuples(results.band_comparison.read(), "model", "history"))
    assert stored == {("flat", 4), ("drift", 4), ("trend", 4)}
