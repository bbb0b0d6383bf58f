"""Test queries against hand-calculated results. All locations and values are synthetic."""

import json
from datetime import UTC, date, datetime

import pytest

from marketheat.plans import (
    comparisons,
    economy,
    feeds,
    fetching,
    history,
    overview,
    scores,
    trends,
)
from marketheat.sources.census import ZIP_FIELD
from marketheat.sources.layouts import LISTING_MEASURES, PRICE, SALE_MEASURES
from tests.support import make_listing, month, sorted_tuples, write_inputs


def approx_rows(*rows) -> list:
    return [pytest.approx(row) for row in rows]


@pytest.fixture(scope="module")
def gappy(tmp_path_factory) -> str:
    """Write one market's listings for January 2020 to March 2021, priced at 100 * zero-based month index.

    March 2020 is missing, and the last month has two records, priced at 1300 and 1500.
    """
    prices = [
        *((offset, 100 * offset) for offset in range(14) if offset != 2),
        (14, 1300),
        (14, 1500),
    ]
    rows = [
        make_listing("7", f"{month(offset):%Y%m}", **{PRICE: price})
        for offset, price in prices
    ]
    return write_inputs(tmp_path_factory.mktemp("gappy"), zip_listings=rows)


@pytest.fixture(scope="module")
def markets(tmp_path_factory) -> str:
    """Write auxiliary feeds and March-May 2026 listings for three ZIPs differing only in pending ratio."""
    pending_by_zip = {"00001": ("x, aa", [0, 0, 0]), "00002": ("y, aa", [3, 3, 0])}
    pending_by_zip["00003"] = ("z, bb", [0, 0, 3])
    zip_rows = [
        make_listing(
            zip_code,
            f"20260{month_num}",
            name,
            pending_ratio=ratio,
            price_increased_share=None,
        )
        for zip_code, (name, ratios) in pending_by_zip.items()
        for month_num, ratio in enumerate(ratios, start=3)
    ]
    county_rows = [
        dict.fromkeys(LISTING_MEASURES, 1.0)
        | dict(
            county_fips=fips, county_name=name, month_date_yyyymm=f"20260{month_num}"
        )
        | {"pending_ratio": ratio, PRICE: 10 * month_num}
        for fips, ratio, names in [
            ("1", 1, ["old", "new"]),
            ("3", 2, [None] * 2),
            ("2", 2, "bb"),
        ]
        for month_num, name in enumerate(names, start=4)
    ]
    sale_rows = [
        dict.fromkeys(SALE_MEASURES, 0.5)
        | dict(
            region=f"Zip Code: {zip_code}",
            period_end="2026-04-30",
            sold_above_list=share,
        )
        | dict(region_type="zip code", property_type="All Residential")
        for zip_code, share in [("00001", 2), ("00002", 0), ("00003", 1)]
    ]
    income_batches = [
        [["00001", "9"], ["00009", "5"]],
        [["00001", "4"], ["00002", "0"]],
    ]
    payloads = [
        json.dumps([[ZIP_FIELD, "B19013_001E"], *records]) for records in income_batches
    ]
    csv_by_series = {
        "a": "DATE,a\n2026-01-01,1\n2026-02-01,.",
        "b": "DATE,b",
        "c": None,
    }
    base_probe = dict(
        feed="zip_current", probed_at=datetime(2026, 6, 1, tzinfo=UTC), has_local=True
    )
    downloads = {"good": "postal_code,zip_name,median_listing_price", "bad": "<html>"}
    return write_inputs(
        tmp_path_factory.mktemp("markets"),
        zip_listings=zip_rows,
        county_listings=county_rows,
        sale_tracker=sale_rows,
        acs_payloads=[
            dict(batch_id=batch_id, payload=text)
            for batch_id, text in enumerate(payloads)
        ],
        macro_catalog=[dict(series_id=name) for name in "abcd"],
        macro_files=[
            dict(series_id=name, file_text=text) for name, text in csv_by_series.items()
        ],
        hpi_state_lines=[
            dict(csv_line=line) for line in ("AA,2025,1,200", "AA,2026,1,210")
        ],
        hpi_metro_lines=[
            dict(csv_line=line) for line in ("M,1,2025,4,9,(2)", "M,1,2026,1,9,-")
        ],
        source_probes=[
            base_probe | dict(source_name=name, probe_ok=name != "silent")
            for name in ("good", "bad", "lost", "silent")
        ],
        source_files=[
            dict(source_name=name, feed="zip_current", file_text=text)
            for name, text in downloads.items()
        ],
    )


def test_price_series_averages_prices_per_observed_month(spark, gappy):
    prices = sorted_tuples(trends.price_series(spark, gappy))
    assert prices[-1] == ("00007", month(14), 1400, 14, True, False)
    overlay_df = (
        trends.seasonal_overlay(spark, gappy).filter("month_num IN (2, 3)").drop("zip")
    )
    assert sorted_tuples(overlay_df) == [
        (2020, 2, "Feb", 100),
        (2021, 2, "Feb", 1300),
        (2021, 3, "Mar", 1400),
    ]


def test_missing_month_shifts_row_based_yoy_but_not_calendar_yoy(spark, gappy):
    def collect_yoy(df) -> list[tuple]:
        return sorted_tuples(
            df.dropna(subset="prev_year"), "ds", "prev_year", "yoy_pct"
        )

    expected_row_yoy = [(month(13), 0, None), (month(14), 100, 13)]
    assert collect_yoy(trends.yoy_compare(spark, gappy)) == expected_row_yoy
    assert collect_yoy(trends.yoy_recent(spark, gappy)) == expected_row_yoy
    assert (
        collect_yoy(trends.market_slice_yoy(spark, gappy, market="7", first=month(0)))
        == expected_row_yoy
    )
    assert trends.market_slice_yoy(spark, gappy, market="7", first=month(2)).isEmpty()
    expected_calendar_yoy = [(month(12), 0, None), (month(13), 100, 12)]
    assert collect_yoy(trends.yoy_calendar(spark, gappy)) == expected_calendar_yoy


def test_feature_is_clipped_scaled_and_weighted(spark, markets):
    scaling_df = scores.heat_feature_scaling(spark, markets).filter(
        "feature = 'pending_ratio'"
    )
    assert sorted_tuples(
        scaling_df, "value", "clipped", "scaled", "contribution"
    ) == approx_rows((0, 0.02, 0, 0), (1, 1, 0.5, 0.6), (2, 1.98, 1, 1.2))


def test_lookback_changes_ranking_with_ties_broken_by_zip(spark, markets):
    sweep_df = scores.lookback_sweep(spark, markets, [1, 3]).orderBy(
        "lookback", "position"
    )
    assert [(int(row.zip), round(row.heat_score)) for row in sweep_df.collect()] == [
        *[(3, 100), (1, 0), (2, 0)],
        *[(2, 100), (3, 50), (1, 0)],
    ]


def test_state_and_county_heat_score_ties_are_broken_by_code(spark, markets):
    states = sorted_tuples(scores.state_heat(spark, markets))
    assert states == approx_rows(("aa", 2, 50, True), ("bb", 1, 50, False))
    counties = sorted_tuples(
        scores.top_counties(spark, markets), "position", "label", PRICE
    )
    assert counties == [(1, "b", 45), (2, "3", 45), (3, "new", 45)]


def test_named_county_reports_full_history_under_latest_name(spark, markets):
    trend = sorted_tuples(
        trends.county_price_trend(spark, markets), "county_name", PRICE
    )
    assert trend == [("b", 40), ("b", 50), ("new", 40), ("new", 50)]


def test_momentum_compares_months_on_shared_scale(spark, markets):
    # The six means are 0, 3, 0 in April and 0, 2, 1 in May, so the clipped range is 0 to 2.95.
    deltas = sorted_tuples(history.momentum_history(spark, markets), "zip", "delta")
    assert deltas == approx_rows(
        ("00001", 0), ("00002", -95 / 2.95), ("00003", 100 / 2.95)
    )


def test_provider_disagreement_ranks_by_magnitude_and_preserves_sign(spark, markets):
    disagreement_df = comparisons.provider_disagreement(spark, markets)
    assert sorted_tuples(disagreement_df, "position", "zip", "score_diff") == [
        (position, zip_code, pytest.approx(score_diff, abs=1e-6))
        for position, zip_code, score_diff in [
            (1, "00001", 100),
            (2, "00002", -100),
            (3, "00003", 0),
        ]
    ]


def test_price_signals_by_state(spark, markets):
    assert sorted_tuples(comparisons.state_price_crosscheck(spark, markets)) == [
        ("AA", 2, 1, 0.5, date(2026, 1, 1), pytest.approx(0.05)),
        ("BB", 1, 1, 0.5, None, None),
    ]


def test_demographics_ingests_duplicate_zips_and_reports_latest_record(spark, markets):
    ingested_df = comparisons.demographics_ingest(spark, markets)
    incomes = sorted_tuples(ingested_df, "zip", "median_household_income")
    assert incomes == [("00001", 4), ("00001", 9), ("00002", 0)]
    ratios = sorted_tuples(
        comparisons.market_demographics(spark, markets), "zip", "price_to_income"
    )
    assert ratios == [("00001", 0.25), ("00002", None), ("00003", None)]


def test_reports_feed_profiles_metrics_and_distinct_domains(spark, markets):
    assert sorted_tuples(feeds.panel_profile(spark, markets)) == [
        ("county", 6, 3, date(2026, 4, 1), date(2026, 5, 1)),
        ("sale", 3, 3, date(2026, 4, 30), date(2026, 4, 30)),
        ("zip", 9, 3, date(2026, 3, 1), date(2026, 5, 1)),
    ]
    metrics = sorted_tuples(feeds.metric_discovery(spark, markets))
    assert dict(metrics) == dict.fromkeys(LISTING_MEASURES, 9)
    domain_rows = (
        overview.distinct_domains(spark, markets)
        .orderBy("domain", "position")
        .collect()
    )
    assert [row.code for row in domain_rows] == [
        "2",
        "1",
        "aa",
        "bb",
        "00001",
        "00002",
        "00003",
    ]


def test_reports_macro_and_hpi_coverage(spark, markets):
    january = date(2026, 1, 1)
    assert sorted_tuples(economy.macro_coverage(spark, markets)) == [
        ("a", "ok", 2, 1, january),
        ("b", "empty", 0, 0, None),
        ("c", "failed", 0, 0, None),
        ("d", "failed", 0, 0, None),
    ]
    assert sorted_tuples(economy.hpi_coverage(spark, markets)) == [
        ("metro", 2, 1, january, date(2025, 10, 1)),
        ("state", 2, 1, january, None),
    ]


def test_fetch_totals_counts_sources_by_outcome(spark, markets):
    assert sorted_tuples(fetching.fetch_totals(spark, markets)) == [
        ("zip_current", 4, 1, 1, 1, 1, 41)
    ]
