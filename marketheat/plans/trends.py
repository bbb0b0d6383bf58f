"""Price time series queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketheat.operators import series
from marketheat.operators.ranking import collect_top_market_codes
from marketheat.operators.rollup import roll_up_listings
from marketheat.operators.scoring import score_listings
from marketheat.runtime import collect_scalar
from marketheat.settings import DEFAULTS
from marketheat.sources.inputs import Inputs
from marketheat.sources.layouts import PRICE

DEEP_DIVE_START = date(2023, 1, 1)
DEEP_DIVE_END = date(2026, 4, 1)


def zip_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return one listing price observation per ZIP and month."""
    return series.monthly_series(Inputs(spark, folder).zips.panel([PRICE]))


def price_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ZIP's price series, flagging those long enough to forecast and backtest."""
    return series.with_eligibility_flags(zip_prices(spark, folder))


def deep_dive_series(
    spark: SparkSession,
    folder: str,
    market: str | None = None,
    metric: str = PRICE,
    first: date = DEEP_DIVE_START,
    last: date = DEEP_DIVE_END,
) -> DataFrame:
    """Return the monthly series of any numeric column for one market over a date range.

    Defaults to the market with the highest heat score, or the lowest ZIP code if none is scored.
    """
    feed = Inputs(spark, folder).zips
    zips = (
        [market]
        if market
        else collect_top_market_codes(score_listings(feed, columns=[]), 1)
    )
    if not zips:
        min_zip = collect_scalar(feed.panel([]).agg(F.min("zip")))
        zips = [min_zip] if min_zip else []
    observations = series.monthly_series(feed.of_markets(zips, [metric]), metric)
    return series.between(observations, first, last)


def market_series_slice(spark: SparkSession, folder: str, **kwargs) -> DataFrame:
    """Return one market's series, forwarding ``kwargs`` to ``deep_dive_series``."""
    market_series = deep_dive_series(spark, folder, **kwargs)
    return market_series.select(
        F.col("ds").alias("period"), "zip", F.col("y").alias("value")
    )


def market_slice_yoy(spark: SparkSession, folder: str, **kwargs) -> DataFrame:
    """Return the deep dive's year-over-year table, comparing only within the selected range."""
    return series.recent_year_over_year(deep_dive_series(spark, folder, **kwargs))


def yoy_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each ZIP's price with its value twelve observations earlier."""
    return series.year_over_year(zip_prices(spark, folder))


def yoy_recent(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest 24 rows of each ZIP's year-over-year table."""
    return series.recent_year_over_year(zip_prices(spark, folder))


def yoy_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return computed and feed-reported YoY price change, by calendar month to tolerate gaps."""
    return series.calendar_year_over_year(
        Inputs(spark, folder).zips.panel([PRICE, f"{PRICE}_yy"])
    )


def seasonal_overlay(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ZIP's prices with year and month columns for overlaying years on a chart."""
    return series.with_year_and_month(zip_prices(spark, folder), "zip")


def county_price_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full monthly price history of each named county in the county scores."""
    feed = Inputs(spark, folder).counties
    counties = roll_up_listings(feed, DEFAULTS.lookback_months)
    return series.county_price_history(feed.panel([PRICE]), counties)
