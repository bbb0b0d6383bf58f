"""Tests for physical plan properties that determine whether a query scales to large inputs."""

import re

import pytest

from marketheat import Inputs, runtime
from marketheat.jobs.mine import mine
from marketheat.operators import heat
from marketheat.operators.crosschecks import join_provider_scores
from marketheat.operators.series import monthly_series
from marketheat.plans import (
    comparisons,
    economy,
    feeds,
    fetching,
    forecasts,
    history,
    scores,
    trends,
)
from marketheat.settings import LISTING_WEIGHTS
from marketheat.sources.layouts import PRICE


@pytest.fixture
def plan_of(session_settings):
    session_settings({"spark.sql.maxMetadataStringLength": "10000"})
    return lambda df: df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def rollup_plan_of(spark, tiny_folder, plan_of, monkeypatch):
    """Return a function that gets a query's rollup plan, or its final plan if it has no scoring."""
    captured_plans = []

    def spy_materialize(df):
        captured_plans.append(plan_of(df))
        return runtime.materialize(df)

    def get_first_plan(query) -> str:
        final_plan = plan_of(query(spark, tiny_folder))
        return captured_plans[0] if captured_plans else final_plan

    monkeypatch.setattr(heat, "materialize", spy_materialize)
    return get_first_plan


def test_rollup_uses_single_pruned_scan(rollup_plan_of):
    plan = rollup_plan_of(scores.zip_rollup)
    assert "GreaterThanOrEqual(month_date_yyyymm,202603)" in plan
    assert "median_square_feet" not in plan
    assert plan.count("FileScan") == 1


@pytest.mark.parametrize(
    "query", [scores.zip_rollup, scores.zip_heat_scores, history.snapshot_backfill]
)
def test_raw_rows_are_hash_aggregated_before_any_sort_join_or_explode(
    rollup_plan_of, query
):
    above_scan = rollup_plan_of(query).split("FileScan")[0]
    operators = re.findall(
        r"- (\w*(?:Aggregate|Exchange|Sort|Join|Generate))", above_scan
    )
    assert operators[-3:] == ["HashAggregate", "Exchange", "HashAggregate"]


def test_scoring_prunes_unused_columns(rollup_plan_of):
    plan = rollup_plan_of(scores.scored_zips)
    assert plan.count("Exchange") == 1
    scanned_columns = set(re.findall(r"(\w+):", plan.split("ReadSchema: ")[1]))
    assert scanned_columns == {"postal_code", "month_date_yyyymm", *LISTING_WEIGHTS}
    assert not re.search("SortAggregate|ObjectHashAggregate", plan)


def test_market_filter_is_pushed_down_to_scan(spark, tiny_folder, plan_of):
    panel = Inputs(spark, tiny_folder).zips.of_markets(["00501"], [PRICE])
    plan = plan_of(monthly_series(panel))
    assert "In(postal_code, [00501,0501,501])" in plan
    assert f"struct<postal_code:string,month_date_yyyymm:string,{PRICE}:double>" in plan


def test_stored_scores_support_shuffle_free_join_and_bucket_pruning(
    spark, tiny_folder, results, plan_of, session_settings
):
    scores_df = mine(Inputs(spark, tiny_folder), results)
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joined_df = join_provider_scores(scores_df, results.sale_scores.read())
    assert "SortMergeJoin" in plan_of(joined_df) and "Exchange" not in plan_of(
        joined_df
    )
    single_zip_df = joined_df.where(joined_df.zip == joined_df.first().zip)
    assert plan_of(single_zip_df).count("SelectedBucketsCount: 1 out of 16") == 2
    assert single_zip_df.count() == 1


def test_headline_series_filter_is_pushed_down_before_parsing(
    spark, tiny_folder, plan_of
):
    plan = plan_of(economy.macro_headlines(spark, tiny_folder))
    assert re.search(r"PushedFilters: \[.*In\(series_id.*file_text:string>", plan)


def test_top_n_query_avoids_global_sort(spark, tiny_folder, plan_of):
    plan = plan_of(scores.top_markets(spark, tiny_folder))
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "query",
    [
        trends.price_series,
        trends.yoy_recent,
        trends.yoy_calendar,
        forecasts.holdout_split,
    ],
)
def test_monthly_aggregation_precedes_shuffle_by_zip(
    spark, tiny_folder, plan_of, query
):
    plan = plan_of(query(spark, tiny_folder))
    shuffles = [
        re.sub(r"#\d+", "", keys) for keys in re.findall(r"Exchange (.*?\))", plan)
    ]
    assert shuffles == ["hashpartitioning(zip, 8)", "hashpartitioning(zip, period, 8)"]


@pytest.mark.parametrize(
    "query",
    [
        feeds.header_audit,
        feeds.sale_panel_load,
        fetching.source_change_check,
        economy.macro_year_ago,
        economy.rate_sensitivity,
        economy.hpi_coverage,
        comparisons.demographics_flatten,
        forecasts.forecast_seasonal_trend,
    ],
)
def test_plan_has_no_python_udfs_or_cartesian_joins(spark, tiny_folder, plan_of, query):
    plan = plan_of(query(spark, tiny_folder))
    assert not re.search("EvalPython|InArrow|InPandas|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "limit, join", [(10**6, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_broadcast_if_small_respects_size_limit(
    spark, plan_of, session_settings, monkeypatch, limit, join
):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", limit)
    right_df = runtime.broadcast_if_small(spark.range(99))
    assert join in plan_of(spark.range(1000).join(right_df, "id"))
