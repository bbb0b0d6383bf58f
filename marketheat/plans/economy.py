"""Queries over macroeconomic series and the house price index."""

from pyspark.sql import DataFrame, SparkSession

from marketheat.jobs.ingest import ingest_macro, ingest_price_index
from marketheat.operators import indicators
from marketheat.operators.series import monthly_series
from marketheat.sources.inputs import Inputs
from marketheat.sources.macro import macro_series, macro_values, with_labels
from marketheat.sources.price_index import parse_metro_index, price_index
from marketheat.sources.results import Results
from marketheat.streaming.macro import follow_macro


def _load_macro_series(inputs: Inputs) -> DataFrame:
    return macro_values(inputs.read("macro_files"), inputs.read("macro_catalog"))


def macro_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Run the macro job, combining the per-series files into one labelled, long-format table."""
    return ingest_macro(Inputs(spark, folder), Results.scratch(spark)).drop(
        "fetched_at"
    )


def macro_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each series' latest value and its change from the prior value and a year earlier."""
    inputs = Inputs(spark, folder)
    return with_labels(
        indicators.get_latest_observations(_load_macro_series(inputs)),
        inputs.read("macro_catalog"),
    )


def macro_year_ago(spark: SparkSession, folder: str) -> DataFrame:
    """Return every observation with its series' value as of one year earlier."""
    return indicators.with_year_ago_value(_load_macro_series(Inputs(spark, folder)))


def macro_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report's six headline indicators, formatted by unit."""
    inputs = Inputs(spark, folder)
    labelled = macro_series(inputs.read("macro_files"), inputs.read("macro_catalog"))
    return indicators.headline_readings(labelled)


def macro_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report the ingestion status, observation count and latest date of each catalog series."""
    inputs = Inputs(spark, folder)
    return indicators.summarize_series_coverage(
        inputs.read("macro_catalog"),
        inputs.read("macro_files"),
        _load_macro_series(inputs),
    )


def stream_macro_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the series files as a stream and return each series' latest value and changes."""
    return follow_macro(Inputs(spark, folder), Results.scratch(spark))


def rate_sensitivity(
    spark: SparkSession, folder: str, metric: str = "pending_ratio"
) -> DataFrame:
    """Estimate the sensitivity of each ZIP's buyer demand to the mortgage rate."""
    inputs = Inputs(spark, folder)
    demand = monthly_series(inputs.zips.panel([metric]), metric)
    return indicators.compute_rate_sensitivity(demand, _load_macro_series(inputs))


def hpi_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Run the price index job, combining the state and metro files into one quarterly table."""
    return ingest_price_index(Inputs(spark, folder), Results.scratch(spark))


def hpi_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report the index's row count, place count and latest quarter at state and metro level."""
    inputs = Inputs(spark, folder)
    index = price_index(inputs.read("hpi_state_lines"), inputs.read("hpi_metro_lines"))
    return indicators.summarize_index_coverage(index)


def metro_movers(spark: SparkSession, folder: str, count: int = 15) -> DataFrame:
    """Return the top metros by price index growth in the latest quarter with reported changes."""
    index = parse_metro_index(Inputs(spark, folder).read("hpi_metro_lines"))
    return indicators.fastest_metros(index, count)
