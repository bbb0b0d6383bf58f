"""Ingestion jobs that write the listing panels and supplementary feeds as typed tables."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketheat.errors import MissingTableError, NoDataError
from marketheat.operators.metrics import CategoryMetrics
from marketheat.sources.census import demographics
from marketheat.sources.inputs import Inputs
from marketheat.sources.macro import (
    has_dated_line,
    parse_labelled_rows,
    join_catalog_files,
)
from marketheat.sources.panels import ListingFeed
from marketheat.sources.price_index import price_index
from marketheat.sources.results import Results
from marketheat.sources.tables import Table

log = logging.getLogger(__name__)


def write_panel(feed: ListingFeed, table: Table) -> DataFrame:
    """Write a feed's typed panel, including extra metrics, sorted by market and period.

    Sorting lets single-market queries skip nearly every file.
    """
    panel = feed.panel(feed.metrics).withColumn("_split", F.spark_partition_id())
    # Use the input partition ID as the last sort key so a skewed (market, month) can span tasks.
    return table.overwrite(panel.orderBy(feed.key, "period", "_split").drop("_split"))


def ingest_macro(
    inputs: Inputs, results: Results, now: datetime | None = None
) -> DataFrame:
    """Write all catalogued macro series to one table, skipping invalid series.

    If none are valid, raises ``NoDataError`` before writing so the existing table is preserved.
    """
    files = inputs.read("macro_files")
    catalog = inputs.read("macro_catalog")
    if not has_dated_line(files, catalog):
        raise NoDataError("no catalogued macro series has a dated line")
    metrics = CategoryMetrics(
        "status", ("empty", "failed"), example=(F.min, F.col("series_id"))
    )
    series = parse_labelled_rows(metrics.watch(join_catalog_files(files, catalog)))
    fetched_at = F.lit(now or datetime.now(UTC))
    stored = results.macro_series.overwrite(series.withColumn("fetched_at", fetched_at))
    for status, (count, example) in metrics.groups().items():
        log.warning("Skipped %d %s macro series, such as %s", count, status, example)
    return stored


def ingest_price_index(inputs: Inputs, results: Results) -> DataFrame:
    """Write the state and metro house price indexes. At least one of the inputs is required."""
    table_names = ("hpi_state_lines", "hpi_metro_lines")
    if not any(map(inputs.has, table_names)):
        raise MissingTableError(
            f"neither {' nor '.join(table_names)} found in {inputs.folder}"
        )
    metrics = CategoryMetrics(
        "level", ("state", "metro"), last_period=(F.max, F.col("period"))
    )
    index = price_index(*map(inputs.read_or_empty, table_names))
    stored = results.price_index.overwrite(metrics.watch(index))
    for level, stats in metrics.groups().items():
        log.info("Price index, %s level: %d rows through %s", level, *stats)
    return stored


def ingest_demographics(inputs: Inputs, results: Results) -> DataFrame:
    """Write census records for the ZIPs in the stored market scores."""
    markets = results.market_scores.read().select("zip")
    records = demographics(inputs.read("acs_payloads"))
    return results.demographics.overwrite(records.join(markets, "zip", "left_semi"))
