"""Queries spanning most of the pipeline: the market report and its filter choice lists."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketheat.functions.cleaning import state_of
from marketheat.jobs.fetch import last_seen_versions
from marketheat.jobs.forecast import backtest_hottest, forecast_hottest
from marketheat.jobs.history import apply_releases
from marketheat.jobs.ingest import ingest_price_index
from marketheat.jobs.mine import run_county_scoring, publish_market_scores
from marketheat.jobs.report import publish_report
from marketheat.operators.profiles import build_choice_lists
from marketheat.operators.ranking import collect_top_market_codes
from marketheat.operators.rollup import roll_up_listings
from marketheat.operators.scoring import score_listings
from marketheat.operators.series import monthly_series, with_eligibility_flags
from marketheat.plans.fetching import FIXED_NOW
from marketheat.runtime import run_concurrently
from marketheat.settings import DEFAULTS
from marketheat.sources.inputs import Inputs
from marketheat.sources.layouts import PRICE
from marketheat.sources.macro import macro_series
from marketheat.sources.results import Results


def market_report(
    spark: SparkSession, folder: str, results: Results | None = None
) -> DataFrame:
    """Write all upstream tables, run the report job and return its headline metrics."""
    results = results or Results.scratch(spark)
    _store_reported_results(Inputs(spark, folder), results)
    return publish_report(results)


def report_contents(
    spark: SparkSession, folder: str, now: datetime = FIXED_NOW
) -> DataFrame:
    """Return the report's table of contents: section sizes, caption metrics and timestamp."""
    results = Results.scratch(spark)
    _store_reported_results(Inputs(spark, folder), results)
    publish_report(results, now=now)
    return results.report.section("contents")


def _store_reported_results(inputs: Inputs, results: Results) -> None:
    spark, feed = inputs.spark, inputs.zips

    def score_and_forecast_markets() -> None:
        publish_market_scores(feed, results)
        run_concurrently(
            spark,
            lambda: forecast_hottest(feed, results),
            lambda: backtest_hottest(feed, results),
        )

    def ingest_macro_series() -> None:
        series = macro_series(inputs.read("macro_files"), inputs.read("macro_catalog"))
        results.macro_series.overwrite(
            series.withColumn("fetched_at", F.current_timestamp())
        )

    run_concurrently(
        spark,
        score_and_forecast_markets,
        ingest_macro_series,
        lambda: ingest_price_index(inputs, results),
        lambda: results.fetch_state.upsert(last_seen_versions(inputs, results)),
        lambda: run_county_scoring(inputs, results),
        lambda: apply_releases(inputs.releases, results),
    )


def distinct_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Return the filter choice lists: ZIPs, states, forecast ZIPs and named counties."""
    inputs = Inputs(spark, folder)
    scores = score_listings(inputs.zips, columns=["zip_name"])
    top_panel = inputs.zips.of_markets(
        collect_top_market_codes(scores, DEFAULTS.forecast_top), [PRICE]
    )
    forecastable = with_eligibility_flags(monthly_series(top_panel)).filter(
        "can_forecast"
    )
    counties = roll_up_listings(inputs.counties, DEFAULTS.lookback_months)
    return build_choice_lists(
        {
            "zip": inputs.zips.panel([]).select(F.col("zip").alias("code")),
            "state": scores.select(state_of(F.col("zip_name")).alias("code")),
            "forecast_zip": forecastable.select(F.col("zip").alias("code")),
            "county": counties.select("county_fips", "county_name")
            .toDF("code", "name")
            .dropna(),
        }
    )
