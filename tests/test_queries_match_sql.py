"""Test that every query with a SQL equivalent returns the same rows as that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from marketheat.errors import NoDataError
from marketheat.plans import (
    comparisons,
    comparisons_sql,
    economy,
    economy_sql,
    exploring,
    exploring_sql,
    feeds,
    feeds_sql,
    fetching,
    fetching_sql,
    forecasts,
    forecasts_sql,
    history,
    history_sql,
    overview,
    overview_sql,
    scores,
    scores_sql,
    trends,
    trends_sql,
)
from tests.support import assert_same_table, run_sql

REFERENCE_SQL_BY_QUERY = {
    feeds.zip_panel_load: feeds_sql.ZIP_PANEL,
    feeds.county_panel_load: feeds_sql.COUNTY_PANEL,
    feeds.sale_panel_load: feeds_sql.SALE_PANEL,
    feeds.header_audit: feeds_sql.HEADER_AUDIT,
    feeds.listing_files_read: feeds_sql.ZIP_FILE_PANEL,
    feeds.county_files_read: feeds_sql.COUNTY_FILE_PANEL,
    feeds.tracker_files_read: feeds_sql.SALE_FILE_PANEL,
    feeds.panel_profile: feeds_sql.PANEL_PROFILE,
    feeds.metric_discovery: feeds_sql.METRICS_WITH_DATA,
    feeds.feed_quarantine: feeds_sql.QUALITY_BY_MARKET,
    feeds.release_revisions: feeds_sql.REVISION_LOG,
    feeds.revision_summary: feeds_sql.REVISIONS_BY_RELEASE,
    fetching.fetch_state_read: fetching_sql.RECORDED_VERSIONS,
    fetching.source_change_check: fetching_sql.CHANGE_CHECK,
    fetching.source_sync: fetching_sql.MANIFEST_AFTER_SYNC,
    fetching.source_sync_forced: fetching_sql.MANIFEST_AFTER_FORCED_SYNC,
    fetching.fetch_totals: fetching_sql.FETCH_TOTALS,
    fetching.data_freshness: fetching_sql.FRESHNESS,
    fetching.mine_fetched_files: fetching_sql.LANDED_FILE_SCORES,
    fetching.daily_refresh: fetching_sql.DAILY_SUMMARY,
    fetching.stream_file_intake: fetching_sql.INTAKE_TOTALS,
    fetching.stream_rejected_files: fetching_sql.REJECTED_FILES,
    scores.zip_rollup: scores_sql.ZIP_ROLLUP,
    scores.zip_heat_scores: scores_sql.ZIP_HEAT_SCORES,
    scores.heat_feature_scaling: scores_sql.FEATURE_SCALING,
    scores.lookback_sweep: scores_sql.SCORES_BY_LOOKBACK,
    scores.county_scores: scores_sql.COUNTY_SCORES,
    scores.sale_scores: scores_sql.SALE_SCORES,
    scores.top_markets: scores_sql.TOP_MARKETS,
    scores.top_markets_in_states: scores_sql.TOP_MARKETS_IN_STATES,
    scores.top_counties: scores_sql.TOP_COUNTIES,
    scores.county_scores_table: scores_sql.COUNTY_SCORES_TABLE,
    scores.state_heat: scores_sql.STATE_HEAT,
    scores.market_table_export: scores_sql.MARKET_TABLE,
    scores.market_search: scores_sql.MARKET_SEARCH,
    history.snapshot_upsert: history_sql.RELEASE_HISTORY,
    history.snapshot_retention: history_sql.RETENTION_LAST_THREE_MONTHS,
    history.snapshot_backfill: history_sql.BACKFILLED_HISTORY,
    history.score_momentum: history_sql.LATEST_MOMENTUM,
    history.momentum_custom_scorer: history_sql.STANDARD_SCORE_MOMENTUM,
    history.momentum_report: history_sql.GAINERS_AND_LOSERS,
    history.biggest_movers: history_sql.BIGGEST_MOVERS,
    history.momentum_history: history_sql.MOMENTUM_BY_MONTH,
    history.heat_forward_growth: history_sql.GROWTH_BY_HEAT_BAND,
    history.stream_release_refresh: history_sql.HISTORY_WITH_CURRENT,
    history.stream_panel_upsert: history_sql.MERGED_PANEL,
    trends.price_series: trends_sql.PRICE_SERIES,
    trends.market_series_slice: trends_sql.HOTTEST_MARKET_SLICE,
    trends.market_slice_yoy: trends_sql.HOTTEST_MARKET_YEAR_OVER_YEAR,
    trends.yoy_compare: trends_sql.YEAR_OVER_YEAR,
    trends.yoy_recent: trends_sql.RECENT_YEAR_OVER_YEAR,
    trends.yoy_calendar: trends_sql.CALENDAR_YEAR_OVER_YEAR,
    trends.seasonal_overlay: trends_sql.PRICES_BY_CALENDAR_MONTH,
    trends.county_price_trend: trends_sql.COUNTY_PRICE_HISTORY,
    forecasts.forecast_seasonal_trend: forecasts_sql.SEASONAL_TREND_FORECAST,
    forecasts.holdout_split: forecasts_sql.HOLDOUT_SPLIT,
    forecasts.backtest_custom_models: forecasts_sql.BASELINE_BACKTEST,
    forecasts.backtest_calibrated_models: forecasts_sql.CALIBRATED_BASELINE_BACKTEST,
    forecasts.backtest_skipped: forecasts_sql.UNTESTABLE_MARKETS,
    economy.macro_ingest: economy_sql.MACRO_SERIES,
    economy.macro_latest: economy_sql.LATEST_OBSERVATIONS,
    economy.macro_year_ago: economy_sql.YEAR_AGO_VALUES,
    economy.macro_headlines: economy_sql.HEADLINE_OBSERVATIONS,
    economy.macro_coverage: economy_sql.SERIES_COVERAGE,
    economy.stream_macro_latest: economy_sql.LATEST_OBSERVATIONS,
    economy.rate_sensitivity: economy_sql.RATE_SENSITIVITY,
    economy.hpi_ingest: economy_sql.PRICE_INDEX,
    economy.hpi_coverage: economy_sql.INDEX_COVERAGE,
    economy.metro_movers: economy_sql.FASTEST_METROS,
    comparisons.provider_correlation: comparisons_sql.PROVIDER_CORRELATION,
    comparisons.provider_disagreement: comparisons_sql.PROVIDER_DISAGREEMENT,
    comparisons.state_price_crosscheck: comparisons_sql.PRICE_SIGNALS_BY_STATE,
    comparisons.demographics_flatten: comparisons_sql.CENSUS_RECORDS,
    comparisons.demographics_ingest: comparisons_sql.MARKET_CENSUS_RECORDS,
    comparisons.market_demographics: comparisons_sql.MARKET_DEMOGRAPHICS,
    overview.market_report: overview_sql.REPORT_HEADLINE,
    overview.distinct_domains: overview_sql.CHOICE_LISTS,
    exploring.seasonal_patterns: exploring_sql.SEASONAL_PATTERNS,
}

FOLDER_FIXTURES = ("sample_folder", "roughened_folder", "empty_folder")


@pytest.fixture(scope="module")
def running(spark, request):
    """Yield futures for the selected queries, run concurrently since one leaves most cores idle."""

    def run_query(query, folder):
        return query(spark, folder).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["query"], case["tables"]): pool.submit(
            run_query, case["query"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
@pytest.mark.parametrize("tables", FOLDER_FIXTURES)
def test_query_matches_reference_sql(request, running, query, tables):
    future = running[query, tables]
    if query is economy.macro_ingest and tables == "empty_folder":
        # The macro job raises rather than overwriting its table with an empty result.
        assert isinstance(future.exception(), NoDataError)
        return
    expected = run_sql(REFERENCE_SQL_BY_QUERY[query], request.getfixturevalue(tables))
    assert expected.num_rows > 0 or tables == "empty_folder"
    assert_same_table(future.result(), expected)
