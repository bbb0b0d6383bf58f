"""Tests for the exploration jobs, which read only stored result tables."""

import re

import pytest

from marketheat.cli import main
from marketheat.errors import MissingColumnsError, MissingTableError
from marketheat.jobs import explore
from marketheat.operators import series
from marketheat.plans import (
    comparisons_sql,
    exploring,
    exploring_sql,
    scores_sql,
    trends_sql,
)
from marketheat.runtime import literal_table
from marketheat.sources.tables import Table
from tests.support import assert_same_table, month, run_sql, sorted_tuples

PANEL_SCHEMA = "zip string, period date, median_listing_price double, `sq.ft` double"


def write_rows(table, rows, schema: str) -> None:
    """Overwrite a table with the given rows, filling its other declared columns with nulls."""
    empty_df = literal_table(table.spark, [], table.schema or schema)
    rows_df = literal_table(table.spark, rows, schema)
    table.overwrite(empty_df.unionByName(rows_df, allowMissingColumns=True))


def write_forecast_rows(results, **forecast_by_zip: float) -> None:
    rows = [
        row
        for zip_code, value in forecast_by_zip.items()
        for row in [(zip_code, month(0), 100, False), (zip_code, month(1), value, True)]
    ]
    write_rows(
        results.forecasts, rows, "zip string, ds date, yhat double, is_forecast boolean"
    )


def run_cli_job(job: str, results, *options) -> None:
    assert main([job, "--results", results.folder, *options]) == 0


@pytest.mark.parametrize(
    "job",
    [
        explore.publish_scorecard,
        explore.publish_watchlist,
        explore.publish_seasons,
        explore.publish_deep_dive,
    ],
)
def test_job_raises_when_upstream_tables_are_missing(results, job):
    with pytest.raises(MissingTableError):
        job(results)


def test_scorecard_joins_optional_tables_when_present(results):
    scores_schema = "zip string, heat_score double"
    write_rows(
        results.market_scores,
        [("b", 80), ("a", 80), ("c", 20), ("d", None)],
        scores_schema,
    )
    columns = ["zip", "position", "score_diff", "correlation", "change_pct", "mape_pct"]
    assert sorted_tuples(explore.publish_scorecard(results), *columns)[0] == (
        "a",
        1,
        None,
        None,
        None,
        None,
    )

    write_rows(results.sale_scores, [("a", 70), ("c", 30), ("d", 50)], scores_schema)
    write_rows(
        results.model_comparison, [("c", 2.5)], "zip string, trend_mape_pct double"
    )
    write_forecast_rows(results, a=150)
    run_cli_job("scorecard", results)
    perfect_correlation = pytest.approx(1)
    assert sorted_tuples(results.scorecard.read(), *columns) == [
        ("a", 1, -10, perfect_correlation, 0.5, None),
        ("b", 2, None, perfect_correlation, None, None),
        ("c", 3, 10, perfect_correlation, None, 2.5),
        ("d", None, None, perfect_correlation, None, None),
    ]
    assert sorted_tuples(results.provider_disagreement.read(), "position", "zip") == [
        (1, "a"),
        (2, "c"),
    ]


def test_watchlist_ranks_only_selected_markets(results):
    write_rows(
        results.zip_panel,
        [("a", month(0), 90, None), ("a", month(0), 100, None)],
        PANEL_SCHEMA,
    )
    write_forecast_rows(results, a=110, b=130, c=120)
    run_cli_job("watchlist", results, "--zips", "a", "c", "a", "unknown")
    assert sorted_tuples(
        results.watchlist_paths.read(), "market", "ds", "actual", "position"
    ) == [
        ("a", month(0), 95, 2),
        ("a", month(1), None, 2),
        ("c", month(0), None, 1),
        ("c", month(1), None, 1),
    ]
    assert sorted_tuples(results.watchlist_matrix.read()) == [
        ("2020-02", "c", 120, "a", 110)
    ]
    assert explore.publish_watchlist(results, []).isEmpty()

    scores = [("b", "town, st", 5), ("no forecast", None, 9)]
    write_rows(
        results.market_scores, scores, "zip string, zip_name string, heat_score double"
    )
    assert set(sorted_tuples(explore.publish_watchlist(results), "market")) == {
        ("b  town, st",)
    }


def test_seasons_job_filters_by_market_metric_and_date_range(results):
    rows = [
        (zip_code, month(offset), None, offset % 12 + 100 * (offset // 12))
        for zip_code in "ab"
        for offset in range(40)
    ]
    write_rows(results.zip_panel, rows, PANEL_SCHEMA)
    options = "--zips a --metrics sq.ft --first 2020-02-01 --last 2022-01-01"
    run_cli_job("seasons", results, *options.split())
    patterns = sorted_tuples(results.seasonal_patterns.read())
    assert (len(patterns), results.seasonal_overlay.read().count()) == (12, 24)
    assert patterns[0] == ("a", "sq.ft", 1, 2, 100, 150, 200, -5.5)
    with pytest.raises(MissingColumnsError, match="rent"):
        explore.publish_seasons(results, metrics=["rent"])


def test_seasons_job_shuffles_by_market_before_unpivoting(results, monkeypatch):
    write_rows(
        results.zip_panel,
        [
            (zip_code, month(offset), offset, 1)
            for zip_code in "ab"
            for offset in range(30)
        ],
        PANEL_SCHEMA,
    )
    plans, original_overwrite = [], Table.overwrite

    def capture_plan(table, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_overwrite(table, df)

    monkeypatch.setattr(Table, "overwrite", capture_plan)
    assert explore.publish_seasons(results).count() == 2 * 2 * 12
    assert results.seasonal_overlay.read().count() == 2 * 2 * 30
    for plan in plans:
        shuffle_keys = re.findall(
            r"Exchange hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+", "", plan)
        )
        assert shuffle_keys == ["zip", "zip, period"]
        assert plan.rindex("Generate") < plan.index("Exchange")


def test_skewed_market_is_preaggregated_before_repartitioning(spark, monkeypatch):
    monkeypatch.setattr(series, "_CROWDED_ROWS", 10)
    monkeypatch.setattr(series, "_VALUES_PER_TASK", 4)
    skewed_rows = [("crowded", month(index % 2), index, None) for index in range(40)]
    other_rows = [("a", month(0), 1, 5), ("a", month(0), 2, None), ("a", None, 9, 9)]
    panel_df = literal_table(
        spark, [*skewed_rows, *other_rows, (None, month(0), 9, 9)], PANEL_SCHEMA
    )
    metrics = panel_df.columns[2:]
    repartitioned_df = series.repartition_by_market(panel_df, metrics)
    assert sorted_tuples(repartitioned_df, "zip") == [
        ("a",),
        ("a",),
        ("crowded",),
        ("crowded",),
    ]
    assert repartitioned_df.rdd.getNumPartitions() >= 42 * 2 / 4
    assert sorted_tuples(
        series.monthly_series_by_metric(repartitioned_df, metrics)
    ) == [
        ("a", month(0), "median_listing_price", 1.5),
        ("a", month(0), "sq.ft", 5),
        ("crowded", month(0), "median_listing_price", 19),
        ("crowded", month(1), "median_listing_price", 20),
    ]


def test_deep_dive_compares_and_forecasts_using_selected_date_range(results):
    rows = [
        (zip_code, month(offset), None, 100 + offset if offset < 24 else 0)
        for zip_code in "ab"
        for offset in range(30)
    ]
    write_rows(results.zip_panel, [*rows, ("young", month(9), None, 5)], PANEL_SCHEMA)
    options = (
        "--zips a young unknown --metric sq.ft --first 2020-07-01 --last 2021-12-01"
    )
    run_cli_job("deep-dive", results, *options.split(), "--periods=1")
    *_, last_observed_row, forecast_row, short_history_row = actual = sorted_tuples(
        results.deep_dive.read()
    )
    assert [row[2] for row in actual] == [*map(month, range(6, 25)), month(9)]
    assert [row[5] for row in actual] == [None] * 12 + [12] * 6 + [None] * 2
    assert (last_observed_row[-1], forecast_row[-1], forecast_row[7]) == (
        False,
        True,
        pytest.approx(124, rel=1e-3),
    )
    assert short_history_row == ("young", "sq.ft", month(9), 5, *[None] * 6, False)


def test_sample_deep_dive_selects_hottest_market(spark, sample_folder):
    deep_dive_df = exploring.market_deep_dive(spark, sample_folder)
    expected = run_sql(exploring_sql.HOTTEST_MARKET_HISTORY, sample_folder)
    assert_same_table(
        deep_dive_df.filter("NOT is_forecast").select(expected.column_names), expected
    )
    assert (
        deep_dive_df.filter("yhat BETWEEN yhat_lower AND yhat_upper").count()
        == len(expected) + 12
    )


def test_sample_scorecard_matches_reference_sql(spark, sample_folder):
    scorecard_df = exploring.market_scorecard(spark, sample_folder)
    scores = run_sql(scores_sql.ZIP_HEAT_SCORES, sample_folder)
    assert_same_table(scorecard_df.select(scores.column_names), scores)
    top_zips = (
        run_sql(scores_sql.TOP_MARKETS, sample_folder)
        .sort_by("position")["zip"]
        .to_pylist()
    )
    assert sorted_tuples(scorecard_df, "position", "zip")[:25] == list(
        enumerate(top_zips, start=1)
    )
    correlation_df = scorecard_df.selectExpr(
        "count(score_diff) AS markets", "min(correlation) AS correlation"
    )
    assert_same_table(
        correlation_df, run_sql(comparisons_sql.PROVIDER_CORRELATION, sample_folder)
    )
    assert scorecard_df.dropna().count() > len(scores) / 2


def test_sample_watchlist_prices_match_reference_sql(spark, sample_folder):
    statement = f"""
        SELECT zip, ds, y AS actual FROM ({trends_sql.PRICE_SERIES}) WHERE can_forecast
        AND (zip = '99999' OR zip IN (SELECT zip FROM ({scores_sql.TOP_MARKETS_IN_STATES})))"""
    fitted_df = exploring.forecast_watchlist(spark, sample_folder).filter(
        "NOT is_forecast"
    )
    assert_same_table(
        fitted_df.select("zip", "ds", "actual"), run_sql(statement, sample_folder)
    )


@pytest.mark.parametrize(
    "query",
    [
        exploring.market_scorecard,
        exploring.forecast_watchlist,
        exploring.market_deep_dive,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []
