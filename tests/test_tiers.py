"""Test market tiering against synthetic clusters and an in-memory reference k-means."""

from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest

from marketheat.operators import kmeans, tiers
from marketheat.plans import comparisons, comparisons_sql, scores, scores_sql, tiering
from marketheat.runtime import literal_table
from marketheat.settings import TIER_FEATURES, TIER_LABELS
from marketheat.sources.layouts import ZIP_MEASURES
from marketheat.sources.tables import double_columns_ddl
from tests.support import assert_same_table, collect_by_key, run_sql, sorted_tuples


def markets(spark, points, heat_scores):
    rows = [
        (f"{i:05}", *point, score)
        for i, (point, score) in enumerate(zip(points, heat_scores))
    ]
    return literal_table(
        spark,
        rows,
        f"zip string, {double_columns_ddl(TIER_FEATURES)}, heat_score double",
    )


def min_max_scale_features(pdf: pd.DataFrame) -> np.ndarray:
    features = pdf[list(TIER_FEATURES)].to_numpy()
    return (features - features.min(axis=0)) / np.ptp(features, axis=0)


def squared_distances(points, centers) -> np.ndarray:
    return ((points[:, None] - np.asarray(centers)) ** 2).sum(axis=2)


def run_lloyd_kmeans(points, centers) -> tuple[np.ndarray, float]:
    labels = None
    while (
        labels is None
        or (labels != squared_distances(points, centers).argmin(axis=1)).any()
    ):
        labels = squared_distances(points, centers).argmin(axis=1)
        centers = [
            points[labels == index].mean(axis=0) if index in labels else center
            for index, center in enumerate(centers)
        ]
    return labels, squared_distances(points, centers).min(axis=1).sum()


def best_kmeans_inertia(points, count: int) -> float:
    rng = np.random.default_rng(0)
    return min(
        run_lloyd_kmeans(points, rng.choice(points, count, replace=False))[1]
        for _ in range(10)
    )


@pytest.fixture(scope="module")
def sample(spark, sample_folder) -> pd.DataFrame:
    tiered_pdf = (
        tiering.tiered_zips(spark, sample_folder, *ZIP_MEASURES)
        .toPandas()
        .sort_values("zip")
    )
    has_all_features = tiered_pdf[list(TIER_FEATURES)].notna().all(axis=1)
    assert (tiered_pdf.cluster_id.notna() == has_all_features).all()
    return tiered_pdf[has_all_features].reset_index(drop=True)


def test_recovers_synthetic_clusters_and_labels_by_heat_score(spark):
    rng = np.random.default_rng(3)
    centers = np.array([[0, 0, 0], [9, 0, 0], [0, 9, 0], [0, 0, 9], [9, 9, 9]])
    cluster_ids = np.repeat(range(5), [200, 20, 20, 5, 40])
    heat_scores = [[10.0, None, 90.0, 50.0, 70.0][index] for index in cluster_ids]
    points = [
        *(centers[cluster_ids] + rng.normal(0, 0.3, (len(cluster_ids), 3))),
        (1, None, 1),
    ]
    tiered_df = tiers.assign_tiers(markets(spark, points, [*heat_scores, 99.0]))
    cluster_labels = ["Cooling", "Soft", "Hot", "Balanced", "Rising"]
    actual_labels = [
        label for _, label in sorted_tuples(tiered_df, "zip", "cluster_label")
    ]
    assert actual_labels == [*(cluster_labels[index] for index in cluster_ids), None]


def test_outlier_in_all_features_does_not_merge_other_clusters(spark):
    points = [(x, x, x) for x in (0, 0.01, 1, 1.01, 2, 2.01, 3, 3.01, 1e7)]
    tiered_df = tiers.assign_tiers(markets(spark, points, range(9)))
    assert [tier for _, tier in sorted_tuples(tiered_df, "zip", "cluster_id")] == [
        4,
        4,
        3,
        3,
        2,
        2,
        1,
        1,
        0,
    ]


def test_assigns_no_tiers_with_too_few_markets(spark):
    markets_df = markets(spark, np.eye(4, 3), range(4))
    assert set(sorted_tuples(tiers.assign_tiers(markets_df), *tiers.TIER_KEY)) == {
        (None, None)
    }
    assert tiers.refine_heat_bands(markets_df).isEmpty()


def test_few_distinct_points_populate_only_top_tiers(spark):
    duplicates_df = markets(spark, [(1, 5, 1)] * 4 + [(2, 5, 3)] * 3, [1] * 4 + [2] * 3)
    assert collect_by_key(
        tiers.heat_by_tier(tiers.assign_tiers(duplicates_df)),
        "cluster_label",
        "markets",
    ) == {
        "Hot": 3,
        "Rising": 4,
    }
    sweep_df = tiers.sweep_tier_counts(duplicates_df, [2, 3])
    assert sorted_tuples(sweep_df) == [
        (2, 0, 3, 1.0, 0.0, 1.0, 0.0),
        (2, 1, 4, 0.0, 0.0, 0.0, 0.0),
    ]


def test_large_dataset_inertia_is_comparable_to_in_memory_kmeans(spark):
    points = np.random.default_rng(5).beta(2, 3, (49_152, 3))
    points_df = spark.createDataFrame(pd.DataFrame(points, columns=list("xyz")))
    [centers] = kmeans.fit_centers(points_df, [5], starts=10, seed=42)
    assert (
        squared_distances(points, centers).min(axis=1).sum()
        <= 1.01 * run_lloyd_kmeans(points, points[:5])[1]
    )


@pytest.mark.parametrize("size", [3000, 40_000])
def test_kmeans_converges_on_full_dataset_in_few_bounded_passes(
    spark, monkeypatch, size
):
    points = np.random.default_rng(6).beta([2, 1, 3], [3, 6, 3], (size, 3))
    points[::3] = points[0]
    gather_spy = Mock(wraps=kmeans._gather)
    monkeypatch.setattr(kmeans, "_gather", gather_spy)
    points_df = spark.createDataFrame(pd.DataFrame(points, columns=list("xyz")))
    [centers] = kmeans.fit_centers(points_df, [5], starts=10, seed=42)
    assert gather_spy.call_count <= 10
    assert (
        max(call.args[2] for call in gather_spy.call_args_list)
        <= min(size / 4, 2048) + 6
    )
    inertia = squared_distances(points, centers).min(axis=1).sum()
    assert inertia == pytest.approx(run_lloyd_kmeans(points, centers)[1], rel=1e-5)


def test_tiers_converge_with_low_inertia(sample):
    points = min_max_scale_features(sample)
    labels = sample.cluster_id.to_numpy(int)
    sq_distances = squared_distances(
        points, [points[labels == tier].mean(axis=0) for tier in range(5)]
    )
    assert (sq_distances.argmin(axis=1) == labels).mean() >= 0.99
    assert sq_distances[range(len(points)), labels].sum() <= 1.05 * best_kmeans_inertia(
        points, 5
    )
    assert (
        sample.groupby("cluster_id").heat_score.mean().dropna().is_monotonic_decreasing
    )
    assert list(sample.cluster_label) == [TIER_LABELS[tier] for tier in labels]


@pytest.mark.parametrize("collected_bytes", [0, 2**24])
def test_tiers_ignore_row_order_and_partitioning(
    spark, sample, monkeypatch, collected_bytes
):
    monkeypatch.setattr(kmeans, "_MOST_COLLECTED_BYTES", collected_bytes)
    shuffled_pdf = sample[["zip", *TIER_FEATURES, "heat_score"]].sample(
        frac=1, random_state=1
    )
    repartitioned_df = (
        spark.createDataFrame(shuffled_pdf).replace(float("nan"), None).repartition(5)
    )
    expected = dict(zip(sample.zip, sample.cluster_id))
    assert (
        collect_by_key(tiers.assign_tiers(repartitioned_df), "zip", "cluster_id")
        == expected
    )


def test_tier_summaries_match_pandas_aggregates(spark, sample_folder, sample):
    profile_rows = sorted_tuples(tiering.tier_profile(spark, sample_folder))
    heat_rows = sorted_tuples(tiering.tier_heat(spark, sample_folder))
    boxplot_rows = sorted_tuples(tiering.tier_boxplot(spark, sample_folder))
    profile_columns = [
        "heat_score",
        "median_listing_price",
        "median_listing_price_yy",
        "pending_ratio",
    ]
    for profile_row, (_, tier_pdf) in zip(
        profile_rows, sample.groupby("cluster_id"), strict=True
    ):
        means = tier_pdf[[*profile_columns, "median_days_on_market"]].mean()
        assert profile_row[2:] == pytest.approx((len(tier_pdf), *means))
    scores_by_tier = sample.dropna(subset="heat_score").groupby("cluster_id").heat_score
    for heat_row, boxplot_row, (_, values) in zip(
        heat_rows, boxplot_rows, scores_by_tier, strict=True
    ):
        assert heat_row[2:] == pytest.approx((len(values), values.mean()))
        q1, q2, q3 = values.quantile([0.25, 0.5, 0.75])
        inliers = values[values.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))]
        whisker_stats = (inliers.min(), inliers.max(), len(values) - len(inliers))
        assert boxplot_row[2:] == pytest.approx(
            (len(values), q1, q2, q3, *whisker_stats)
        )


@pytest.mark.parametrize(
    "query, statement",
    [
        (scores.mine_markets, scores_sql.SCORED_ZIPS),
        (
            tiering.market_tiers,
            f"SELECT zip, heat_score FROM ({scores_sql.SCORED_ZIPS})",
        ),
        (tiering.market_scores_table, scores_sql.ZIP_SCORES_TABLE),
        (comparisons.provider_pairs, comparisons_sql.PROVIDER_SCORES),
    ],
    ids=["mined", "tiers", "table", "providers"],
)
def test_tiers_are_consistent_across_queries(
    spark, sample_folder, sample, query, statement
):
    result_df = query(spark, sample_folder)
    assert_same_table(
        result_df.drop(*tiers.TIER_KEY), run_sql(statement, sample_folder)
    )
    labels = collect_by_key(result_df, "zip", "cluster_label")
    expected = sample.set_index("zip").cluster_label
    assert labels == {zip_code: expected.get(zip_code) for zip_code in labels}


def test_sweep_inertia_is_near_reference_and_decreases_with_k(
    spark, sample_folder, sample
):
    sweep_pdf = tiering.tier_count_sweep(spark, sample_folder).toPandas()
    points = min_max_scale_features(sample)
    assert sweep_pdf.groupby("k").cost.sum().is_monotonic_decreasing
    assert sorted(set(sweep_pdf.k)) == list(range(2, 9))
    for k, clusters_pdf in sweep_pdf.groupby("k"):
        assert sorted(clusters_pdf.cluster_id) == list(range(k))
        assert clusters_pdf.markets.sum() == len(points)
        inertia = (
            squared_distances(points, clusters_pdf.filter(like="center_"))
            .min(axis=1)
            .sum()
        )
        assert clusters_pdf.cost.sum() == pytest.approx(inertia, rel=0.005)
        assert clusters_pdf.cost.sum() <= 1.1 * best_kmeans_inertia(points, k)


def test_refinement_matches_lloyd_kmeans_initialized_from_heat_bands(
    spark, sample_folder, sample
):
    points = min_max_scale_features(sample)
    ranked_index = (
        (-sample.heat_score.dropna().round(6)).sort_values(kind="stable").index
    )
    bands = 5 * np.arange(len(ranked_index)) // len(ranked_index)
    labels, _ = run_lloyd_kmeans(
        points, [points[ranked_index[bands == band]].mean(axis=0) for band in range(5)]
    )
    tier_ids = (
        sample.heat_score.groupby(labels)
        .mean()
        .rank(ascending=False, na_option="bottom")
        - 1
    )
    refined_df = tiering.tier_refinement(spark, sample_folder)
    assert collect_by_key(refined_df, "zip", "cluster_id") == dict(
        zip(sample.zip, tier_ids[labels])
    )


@pytest.mark.parametrize(
    "query",
    [
        tiering.market_tiers,
        tiering.tier_boxplot,
        tiering.tier_count_sweep,
        tiering.tier_refinement,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []
