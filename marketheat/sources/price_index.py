"""Parse the quarterly repeat-sales house price index, published as two headerless CSV files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketheat.functions.cleaning import (
    YEAR_PATTERN,
    matches_pattern,
    parse_bracketed_number,
    parse_number,
)
from marketheat.functions.columns import pushdown_barrier
from marketheat.functions.dates import quarter_start
from marketheat.functions.text import parse_delimited_line

STATE_FIELDS = ("place", "year", "quarter", "hpi")
METRO_FIELDS = ("place", "place_id", "year", "quarter", "hpi", "yoy")


def parse_state_index(lines_df: DataFrame) -> DataFrame:
    """Parse state rows. The state code is both name and ID, and no YoY change is published."""
    records_df = _parse_quarterly_records(lines_df, STATE_FIELDS)
    return _build_index_rows(
        records_df, "state", F.col("place"), F.lit(None).cast("double")
    )


def parse_metro_index(lines_df: DataFrame) -> DataFrame:
    """Parse metro rows, including the published YoY percentage change."""
    records_df = _parse_quarterly_records(lines_df, METRO_FIELDS)
    return _build_index_rows(
        records_df, "metro", F.col("place_id"), parse_bracketed_number(F.col("yoy"))
    )


def price_index(state_lines_df: DataFrame, metro_lines_df: DataFrame) -> DataFrame:
    """Return the union of the parsed state and metro indexes."""
    return parse_state_index(state_lines_df).unionByName(
        parse_metro_index(metro_lines_df)
    )


def _parse_quarterly_records(lines_df: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Parse the CSV lines with a valid year and quarter, dropping footnotes and empty lines."""
    record = parse_delimited_line(F.col("csv_line"), fields)
    return (
        lines_df.select(pushdown_barrier(record).alias("record"))
        .select("record.*")
        .filter(
            matches_pattern(F.col("year"), YEAR_PATTERN)
            & F.col("quarter").isin("1", "2", "3", "4")
        )
    )


def _build_index_rows(
    records_df: DataFrame, level: str, place_id: Column, yoy_pct: Column
) -> DataFrame:
    year = F.col("year").try_cast("bigint")
    quarter = F.col("quarter").try_cast("bigint")
    return records_df.select(
        F.lit(level).alias("level"),
        "place",
        place_id.alias("place_id"),
        year.alias("year"),
        quarter.alias("quarter"),
        quarter_start(year, quarter).alias("period"),
        parse_number(F.col("hpi")).alias("hpi"),
        yoy_pct.alias("yoy_pct"),
    )
