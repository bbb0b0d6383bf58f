"""Parse macroeconomic time series (one CSV file each) and join their catalog labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketheat.functions.cleaning import parse_date, parse_number
from marketheat.functions.columns import pushdown_barrier
from marketheat.functions.text import split_lines
from marketheat.sources.spreading import explode_and_repartition

LABEL_COLUMNS = ("label", "freq", "units")


def macro_series(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one labelled row per line with a valid date, for each series in the catalog."""
    return parse_labelled_rows(with_labels(files, catalog))


def join_catalog_files(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return every catalog series with its labels, text and ``status`` (ok, empty or failed)."""
    text = F.col("file_text")
    lines = split_lines(text)
    has_valid_date = F.exists(
        F.slice(lines, 2, F.size(lines)),
        lambda line: _parse_line_date(line).isNotNull(),
    )
    status = (
        F.when(text.isNull(), "failed").when(has_valid_date, "ok").otherwise("empty")
    )
    return with_labels(files, catalog, "left").withColumn("status", status)


def parse_labelled_rows(files: DataFrame) -> DataFrame:
    """Parse the lines with a valid date from files already joined to their labels."""
    observations = _parse_dated_rows(
        files.select("series_id", *LABEL_COLUMNS, "file_text")
    )
    return observations.select("series_id", "date", "value", *LABEL_COLUMNS)


def macro_values(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return ``macro_series`` without the labels, which are cheaper to join after aggregating."""
    return _parse_dated_rows(files.join(catalog, "series_id", "left_semi"))


def has_dated_line(files: DataFrame, catalog: DataFrame) -> bool:
    """Return whether ``macro_series`` has any rows, stopping at the first match."""
    lines = files.join(catalog, "series_id", "left_semi").select(
        F.posexplode(split_lines(F.col("file_text"))).alias("number", "record")
    )
    return not lines.filter(
        (F.col("number") > 0) & _parse_line_date("record").isNotNull()
    ).isEmpty()


def with_labels(df: DataFrame, catalog: DataFrame, how: str = "inner") -> DataFrame:
    """Join the catalog to ``df``, adding non-null ``LABEL_COLUMNS`` after ``series_id``."""
    labels = catalog.select(
        "series_id",
        F.coalesce("label", "series_id").alias("label"),
        F.coalesce("freq", F.lit("")).alias("freq"),
        F.coalesce("units", F.lit("")).alias("units"),
    )
    return labels.join(df, "series_id", how)


def _parse_line_date(line: Column | str) -> Column:
    return parse_date(F.trim(F.substring_index(line, ",", 1)))


def _parse_dated_rows(files: DataFrame) -> DataFrame:
    """Parse the first field as the date and the last as the value, since header names vary.

    Rows with a missing value ('.') are kept with a null value.
    """
    file_lines = files.withColumn("lines", split_lines(F.col("file_text"))).drop(
        "file_text"
    )
    return (
        explode_and_repartition(file_lines, "series_id", "lines")
        .withColumn("date", pushdown_barrier(_parse_line_date("record")))
        .filter(F.col("date").isNotNull())
        .withColumn("value", parse_number(F.substring_index("record", ",", -1)))
        .drop("record")
    )
