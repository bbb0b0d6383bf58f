"""Tests for fitted heat weights and tier tracking against NumPy and pandas references."""

import numpy as np
import pandas as pd
import pytest

from marketheat import Results
from marketheat.cli import main
from marketheat.errors import MissingTableError
from marketheat.jobs import learn
from marketheat.operators import migration
from marketheat.plans import history, history_sql, tiering, trends_sql
from marketheat.runtime import literal_table
from marketheat.settings import DEFAULTS, LISTING_WEIGHTS, TIER_FEATURES
from marketheat.sources.tables import double_columns_ddl
from tests.support import collect_by_key, month, run_sql, sorted_tuples

FEATURES = list(LISTING_WEIGHTS)
AXES = list(TIER_FEATURES)


@pytest.fixture(scope="module")
def snapshots(sample_folder) -> pd.DataFrame:
    pdf = run_sql(history_sql.BACKFILLED_HISTORY, sample_folder).to_pandas()
    pdf["month"] = [12 * day.year + day.month for day in pdf.data_through]
    return pdf.sort_values(["zip", "month"], ignore_index=True)


def test_weights_match_point_in_time_ridge_fit_on_price_growth(
    spark, sample_folder, snapshots
):
    rows = run_sql(
        f"FROM ({trends_sql.ZIP_PRICES}) WHERE y >= 10000", sample_folder
    ).to_pylist()
    prices = {
        (row["zip"], 12 * row["ds"].year + row["ds"].month): row["y"] for row in rows
    }

    def winsorize_and_scale(values: pd.Series) -> pd.Series:
        low, high = values.quantile([0.01, 0.99])
        return (values.clip(low, high) - low) / (high - low)

    examples = snapshots.dropna(subset="heat_score").copy()
    examples[FEATURES] = examples.groupby("month")[FEATURES].transform(
        winsorize_and_scale
    )
    examples["growth"] = [
        prices.get((zip_code, as_of + 12), np.nan)
        / prices.get((zip_code, as_of), np.nan)
        - 1
        for zip_code, as_of in zip(examples.zip, examples.month)
    ]
    examples = examples.dropna(subset="growth")

    actual = history.heat_weight_fit(spark, sample_folder).collect()
    fits = {12 * day.year + day.month: fit_values for day, *fit_values in actual}
    assert set(fits) == {
        as_of for as_of in snapshots.month if as_of >= examples.month.min() + 12
    }
    for as_of in sorted(fits)[::7]:
        train, test = (
            examples[examples.month <= as_of - 12],
            examples[examples.month == as_of],
        )
        design = np.hstack([train[FEATURES], pd.get_dummies(train.month, dtype=float)])
        augmented = np.vstack([design, np.eye(5, design.shape[1])]), np.pad(
            train.growth, (0, 5)
        )
        weights = np.linalg.lstsq(*augmented)[0][:5]
        scores = test[FEATURES] @ weights, test.heat_score
        correlations = [
            test.growth.corr(score) if len(test) else None for score in scores
        ]
        assert fits[as_of] == pytest.approx(
            [len(train), *weights, len(test), *correlations], abs=1e-9
        )


def test_historical_tiers_use_nearest_current_centroid(spark, sample_folder, snapshots):
    current = (
        tiering.tiered_zips(spark, sample_folder).toPandas().dropna(subset="cluster_id")
    )
    mins = current[AXES].min()
    ranges = np.ptp(current[AXES], axis=0)
    centroids = (
        ((current[AXES] - mins) / ranges).groupby(current.cluster_id).mean().to_numpy()
    )
    expected = snapshots.dropna(subset=AXES).reset_index(drop=True)
    points = ((expected[AXES] - mins) / ranges).to_numpy()
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    tier = pd.Series(distances.argmin(axis=1))
    prev_tier = tier.shift().where(expected.groupby("zip").month.diff() == 1)

    actual = tiering.tier_migration(spark, sample_folder).toPandas()
    actual = actual.sort_values(["zip", "data_through"], ignore_index=True)
    np.testing.assert_allclose(actual.filter(like="scaled_"), points, atol=1e-9)
    np.testing.assert_allclose(actual.distance, distances.min(axis=1), atol=1e-9)
    np.testing.assert_array_equal(
        actual[["cluster_id", "prev_cluster_id"]].T, [tier, prev_tier]
    )
    assert (
        actual.months_in_tier
        == tier.groupby((tier != prev_tier).cumsum()).cumcount() + 1
    ).all()
    latest = actual[actual.data_through == actual.data_through.max()].merge(
        current, on="zip"
    )
    assert (latest.cluster_label_x == latest.cluster_label_y).mean() >= 0.98

    transitions = actual.groupby(
        ["data_through", "prev_cluster_id", "cluster_id"]
    ).size()
    assert sorted_tuples(tiering.tier_moves(spark, sample_folder)) == [
        (*k, n) for k, n in transitions.items()
    ]


def test_tier_tracking_handles_gaps_ties_constant_features_and_out_of_range_values(
    spark,
):
    tiered = [(0, "Hot", 4, 7, 1), (1, "Soft", 0, 7, 1), (None, None, 9, None, 1)]
    tiered = literal_table(
        spark,
        tiered,
        f"cluster_id long, cluster_label string, {double_columns_ddl(AXES)}",
    )
    rows = [
        (month(i), "a", value, 99, 1) for i, value in enumerate([8, 2, None, 3, 3, -4])
    ]
    history_df = literal_table(
        spark, rows, f"data_through date, zip string, {double_columns_ddl(AXES)}"
    )
    assigned_df = migration.assign_nearest_tiers(
        history_df, migration.tier_model(tiered)
    )
    assert [
        row[2:] for row in sorted_tuples(migration.with_tier_transitions(assigned_df))
    ] == [
        ([2.0, 0, 0], 0, "Hot", 1.0, None, 1),
        ([0.5, 0, 0], 0, "Hot", 0.5, 0, 2),
        ([0.75, 0, 0], 0, "Hot", 0.25, None, 1),
        ([0.75, 0, 0], 0, "Hot", 0.25, 0, 2),
        ([-1.0, 0, 0], 1, "Soft", 1.0, 0, 1),
    ]


def test_cli_applies_fitted_weights_and_tier_model(
    spark, tiny_folder, results, tmp_path
):
    def run(command: str, folder: str = results.folder) -> int:
        return main([*command.split(), "--inputs", tiny_folder, "--results", folder])

    with pytest.raises(MissingTableError, match="tier_model"):
        learn.track_tiers(results)
    assert run("mine --fitted-weights") == 1
    assert [run(job) for job in ("backfill --keep 20", "fit-weights")] == [0, 0]
    baseline = results.score_history.read().where("data_through = '2026-05-01'")
    baseline = collect_by_key(baseline, "zip", "heat_score")
    latest_fit = max(results.weight_fits.read().collect())
    assert learn.with_fitted_weights(results).listing_weights == {
        f: latest_fit[f] for f in FEATURES
    }
    assert DEFAULTS.listing_weights["pending_ratio"] == 1.2
    assert [run(job) for job in ("mine --fitted-weights", "tier-model")] == [0, 0]
    assert collect_by_key(
        results.market_scores.read(), "zip", "heat_score"
    ) != pytest.approx(baseline)

    other_results = Results(spark, tmp_path / "other")
    assert run("releases --keep 2", other_results.folder) == 0
    assert run(f"track-tiers --model-from {results.folder}", other_results.folder) == 0
    assert (
        not other_results.tier_moves.read().isEmpty()
        and not other_results.tier_model.exists()
    )


@pytest.mark.parametrize("query", [history.heat_weight_fit, tiering.tier_migration])
def test_empty_input_returns_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []
