"""Tests for rollups and heat scoring."""

import math
from datetime import date

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketheat.operators import heat, views
from marketheat.operators.rollup import roll_up_listings, roll_up_sales
from marketheat.plans import scores as score_plans
from marketheat.plans import scores_sql
from marketheat.runtime import literal_table
from marketheat.settings import LISTING_WEIGHTS
from marketheat.sources.panels import SaleTracker, ZipFeed
from tests.support import (
    assert_same_table,
    collect_by_key,
    input_frame,
    make_listing,
    month,
    run_sql,
    sorted_tuples,
)

WEIGHTS = {"a": 3.0, "b": -2.0}


@pytest.fixture(scope="module")
def score(spark):
    def compute_scores(a, b, scorer=heat.heat_scores, partitions=1) -> list:
        df = literal_table(
            spark, list(zip(range(len(a)), a, b)), "id int, a double, b double"
        )
        scored_df = scorer(df.repartition(partitions), WEIGHTS)
        return [value for _, value in sorted_tuples(scored_df, "id", "heat_score")]

    return compute_scores


def brute_force(features: np.ndarray, weights, bounds=None) -> np.ndarray:
    low, high = (
        np.quantile(features, [0.01, 0.99], axis=0) if bounds is None else bounds
    )
    sums = (
        (np.clip(features, low, high) - low)
        / np.where(high > low, high - low, 1)
        @ weights
    )
    return 100 * (sums - sums.min()) / (np.ptp(sums) + 1e-9)


def test_feature_contribution_is_proportional_to_signed_weight(score):
    # The four min/max feature combinations have weighted sums of 0, -2, 3 and 1.
    assert score([0.2, 0.2, 0.9, 0.9], [31, 78, 31, 78]) == pytest.approx(
        [40, 0, 100, 60]
    )


def test_incomplete_market_gets_null_score_and_does_not_affect_others(score):
    demand = [0.41, 0.77, 0.58, 0.13]
    days = [52, 19, 64, 33]
    actual = score([*demand, None, 1e9, math.inf], [*days, -400, math.nan, 40])
    assert actual == [*score(demand, days), None, None, None]
    assert score([0.41, None], [None, 52]) == [None, None]


def test_identical_markets_score_zero(score):
    assert score([4], [2]) == [0]
    assert score([0.1, (0.1 + 0.1 + 0.1) / 3], [2, 2]) == [0, 0]


def test_outlier_magnitude_does_not_affect_scores(score):
    growth, days = np.random.default_rng(11).normal([0.04, 45], [0.05, 12], (150, 2)).T
    mild, extreme = (
        score([*growth, size, 0], [*days, 45, -size]) for size in (3, 249_999)
    )
    assert mild == pytest.approx(extreme)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(-50, 50), st.integers(0, 3)), min_size=1, max_size=40
    ),
    st.integers(1, 5),
    st.sampled_from([1.0, 1024.0]),
)
def test_scores_match_brute_force_for_any_scale_and_partitioning(
    score, pairs, partitions, scale
):
    features = np.array(pairs, dtype=float)
    actual = score(features[:, 0] * scale, features[:, 1], partitions=partitions)
    assert actual == pytest.approx(brute_force(features, [3, -2]), abs=1e-4)
    assert all(0 <= value <= 100 for value in actual)


def test_standard_scores_ignore_constant_feature(score):
    assert score([1, 3, None], [5, 5, 5], heat.standard_scores) == [-3, 3, None]


def test_approximate_scores_are_consistent_with_reported_bounds(spark, sample_folder):
    rollup = score_plans.zip_rollup(spark, sample_folder).toPandas().set_index("zip")
    actual = (
        score_plans.heat_scores_approx(spark, sample_folder).toPandas().set_index("zip")
    )
    features = rollup[list(LISTING_WEIGHTS)].dropna()
    assert set(actual.index) == set(rollup.index)
    assert set(actual.heat_score.dropna().index) == set(features.index)

    [bounds] = actual.iloc[:, 2:].drop_duplicates().to_numpy()
    bounds = bounds.reshape(-1, 2).T
    max_rank = len(features) - 1
    ordered = np.sort(features.to_numpy(), axis=0)
    for quantile, bound in zip((0.01, 0.99), bounds):
        assert (
            ordered[max(0, math.floor((quantile - 0.002) * max_rank - 1))] <= bound
        ).all()
        assert (
            bound
            <= ordered[min(max_rank, math.ceil((quantile + 0.002) * max_rank + 1))]
        ).all()
    expected = brute_force(features.to_numpy(), list(LISTING_WEIGHTS.values()), bounds)
    assert actual.heat_score[features.index].to_numpy() == pytest.approx(
        expected, abs=1e-6
    )


def test_rollup_handles_lookback_coverage_names_and_duplicates(spark):
    rows = [
        make_listing(None, "202605"),
        make_listing("501", "202604", name=None, level=1.0),
        make_listing("00501", "202604.0", name="", level=1.0),
        make_listing("00501", "202603", name="old, st", level=4.0),
        make_listing("00501", "202603", name="Older, st", level=float("nan")),
        make_listing("00501", "202602", name="too old, st", level=100.0),
        make_listing("00501", "202613", level=100.0),
        make_listing("20000", "202604", level=None),
        make_listing("20000", "202605", name="renamed, st", level=None),
        make_listing("30000", "202605"),
        make_listing("30000", "202605"),
    ]
    rollup_df = roll_up_listings(ZipFeed(input_frame(spark, "zip_listings", rows)), 3)
    assert sorted_tuples(
        rollup_df, "zip", "zip_name", "pending_ratio", "data_months"
    ) == [
        ("00501", "old, st", 2.0, 2),
        ("20000", "renamed, st", None, 2),
    ]


@pytest.mark.parametrize("lookback", [1, 64, 65, 130])
def test_rollup_counts_distinct_months_for_any_lookback(spark, lookback):
    rows = [
        make_listing("10000", f"{month(index):%Y%m}") for index in range(-660, -520)
    ] * 2
    rollup_df = roll_up_listings(
        ZipFeed(input_frame(spark, "zip_listings", rows)), lookback
    )
    assert sorted_tuples(rollup_df, "data_months") == [(lookback,)]


def test_sale_window_clamps_to_month_end_and_ignores_invalid_rows(spark):
    def sale(day, region="Zip Code: 01234", prop_type="All Residential"):
        return dict(
            period_end=day,
            region_type="zip code",
            region=region,
            property_type=prop_type,
        )

    rows = [
        sale(day) for day in ("2026-04-30", "2026-04-30", "2026-02-28", "2026-02-27")
    ]
    rows += [
        sale("2026-06-31"),
        sale("2026-07-31", "Zip Code: 12"),
        sale("2026-08-31", prop_type="Row"),
    ]
    tracker = SaleTracker(input_frame(spark, "sale_tracker", rows))
    assert tracker.newest_period == date(2026, 4, 30)
    assert sorted_tuples(roll_up_sales(tracker, 3), "zip", "data_periods") == [
        ("01234", 2)
    ]


@pytest.fixture(scope="module")
def many_markets(spark):
    return spark.range(10_000).selectExpr(
        "lpad(id, 5, '0') AS zip",
        "CASE id WHEN 0 THEN 'PEÑÉ el, bo' WHEN 1 THEN 'a.b, el' END AS zip_name",
        "id / 100 AS heat_score",
        "CASE WHEN id < 9000 THEN 250000D END AS median_listing_price",
        "0.5D AS pending_ratio",
        "0.01D AS median_listing_price_yy",
        "30D AS median_days_on_market",
    )


def test_sample_is_uniform_and_independent_of_row_order(many_markets):
    sample = sorted_tuples(views.sample_markets(many_markets, 42))
    assert sample == sorted_tuples(
        views.sample_markets(many_markets.repartition(3), 42)
    )
    assert sample != sorted_tuples(views.sample_markets(many_markets, 43))
    quantiles = np.array([int(zip_code) for zip_code, *_ in sample]) / 9000
    assert len(set(quantiles)) == 2000
    assert np.abs(quantiles - np.linspace(0, 1, 2000)).max() < 0.06
    assert quantiles.max() < 1


def test_sample_of_small_population_includes_all_eligible_rows(spark, sample_folder):
    eligible_sql = f"""
        SELECT zip, zip_name, median_listing_price / 1000 AS price_k, pending_ratio, heat_score
        FROM ({scores_sql.SCORED_ZIPS}) WHERE heat_score IS NOT NULL AND price_k IS NOT NULL"""
    sample_df = score_plans.scatter_sample(spark, sample_folder)
    assert_same_table(sample_df, run_sql(eligible_sql, sample_folder))


def test_search_matches_literally_within_a_single_column(many_markets):
    matches_df = views.search_markets(
        many_markets, ["peñé", "pene", "A.B", "a.b,", "e.", "bo 0", "A.B"]
    )
    assert sorted_tuples(matches_df, "term", "zip") == [
        ("A.B", "00001"),
        ("a.b,", "00001"),
        ("peñé", "00000"),
    ]


def test_state_filter_ignores_state_code_in_town_name(many_markets):
    assert collect_by_key(
        views.filter_by_states(many_markets, ["el"]), "zip", "state"
    ) == {"00001": "el"}
    assert views.filter_by_states(many_markets, []).count() == 10_000
