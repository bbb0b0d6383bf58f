"""Economic indicators: macro series at their native frequencies, and the house price index.

Duplicate dates are averaged before any window function, so a series has at most one row per day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketheat.functions.dates import format_quarter
from marketheat.functions.formatting import format_indicator_change, format_indicator
from marketheat.operators import population
from marketheat.operators.ranking import top_n_rows
from marketheat.runtime import materialize
from marketheat.sources.macro import LABEL_COLUMNS

# The series shown at the top of the report, in display order.
HEADLINE_SERIES = ("MORTGAGE30US", "DGS10", "FEDFUNDS", "UNRATE", "HOUST", "CSUSHPINSA")
MORTGAGE_RATE_SERIES_ID = "MORTGAGE30US"


def _aggregate_observations(macro: DataFrame, *extra_keys: str) -> DataFrame:
    return (
        macro.groupBy("series_id", *extra_keys, "date")
        .agg(F.avg("value").alias("value"))
        .filter(F.col("value").isNotNull())
    )


def with_year_ago_value(macro: DataFrame) -> DataFrame:
    """Add to each observation the latest value on or before the same day a year earlier.

    With dates encoded as yyyyMMdd integers, a year earlier is always 10,000 less, even on leap
    days. A single range window can therefore replace the as-of self-join.
    """
    date_key = F.year("date") * 10_000 + F.month("date") * 100 + F.dayofmonth("date")
    year_ago_window = (
        Window.partitionBy("series_id")
        .orderBy("day_number")
        .rangeBetween(Window.unboundedPreceding, -10_000)
    )
    return (
        _aggregate_observations(macro)
        .withColumn("day_number", date_key)
        .withColumns(
            {
                "year_ago_date": F.last("date").over(year_ago_window),
                "year_ago_value": F.last("value").over(year_ago_window),
            }
        )
        .withColumn("change_1y", F.col("value") - F.col("year_ago_value"))
        .drop("day_number")
    )


def get_latest_observations(macro: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each series' latest value and its change from the previous and year-ago values.

    Columns in ``by`` are extra grouping keys that distinguish versions of a series in the output.
    """
    observation_date = F.col("date")
    latest_date = F.col("latest")
    latest_value = F.max_by("value", observation_date)
    previous_value = F.max_by(
        "value", F.when(observation_date < latest_date, observation_date)
    )
    year_ago_value = F.max_by(
        "value",
        F.when(observation_date <= F.add_months(latest_date, -12), observation_date),
    )
    return (
        _aggregate_observations(macro, *by)
        .withColumn(
            "latest", F.max(observation_date).over(Window.partitionBy("series_id", *by))
        )
        .groupBy("series_id", *by)
        .agg(
            F.max(observation_date).alias("date"),
            latest_value.alias("value"),
            (latest_value - previous_value).alias("change"),
            (latest_value - year_ago_value).alias("change_1y"),
        )
    )


def headline_readings(
    macro: DataFrame, series_ids: Sequence[str] = HEADLINE_SERIES
) -> DataFrame:
    """Format each series' latest value for display. Missing series leave gaps in ``position``."""
    requested_ids = list(series_ids)
    return get_latest_observations(
        macro.filter(F.col("series_id").isin(requested_ids)), LABEL_COLUMNS
    ).select(
        "series_id",
        F.array_position(F.lit(requested_ids), F.col("series_id"))
        .cast("int")
        .alias("position"),
        "label",
        "date",
        format_indicator(F.col("value"), F.col("units")).alias("value_text"),
        format_indicator_change(F.col("change_1y"), F.col("units")).alias(
            "change_text"
        ),
    )


def summarize_series_coverage(
    catalog: DataFrame, files: DataFrame, macro: DataFrame
) -> DataFrame:
    """Return status ('ok', 'empty' or 'failed'), counts and last value date per catalog series."""
    received_files = files.filter(F.col("file_text").isNotNull()).select(
        "series_id", F.lit(True).alias("arrived")
    )
    series_stats = macro.groupBy("series_id").agg(
        F.count("*").alias("row_count"),
        F.count("value").alias("value_count"),
        F.max(F.when(F.col("value").isNotNull(), F.col("date"))).alias(
            "last_value_date"
        ),
    )
    status = (
        F.when(F.col("row_count") > 0, "ok")
        .when(F.col("arrived"), "empty")
        .otherwise("failed")
    )
    return (
        catalog.join(received_files, "series_id", "left")
        .join(series_stats, "series_id", "left")
        .select(
            "series_id",
            status.alias("status"),
            "row_count",
            "value_count",
            "last_value_date",
        )
        .fillna(0)
    )


def compute_rate_sensitivity(
    series: DataFrame,
    macro: DataFrame,
    rate_id: str = MORTGAGE_RATE_SERIES_ID,
    min_months: int = 12,
) -> DataFrame:
    """Compute the slope and correlation of each ZIP's monthly series against the rate in effect."""
    rates = materialize(_rate_by_month(macro.filter(F.col("series_id") == rate_id)))
    # Forward-fill the last known rate. With at most one row per month, rates are safe to broadcast.
    rate_month = F.least("ds", rates.agg(F.max("month")).scalar())
    with_rates = series.withColumn("month", rate_month).join(
        F.broadcast(rates), "month"
    )
    slope = F.when(population.is_constant("y"), 0.0).otherwise(
        F.regr_slope("y", "rate")
    )
    # Repartition first: a ZIP's rows are spread across partitions, so partial aggregates would be
    # larger than the rows themselves.
    return (
        with_rates.repartition("zip")
        .groupBy("zip")
        .agg(
            F.count("*").alias("months"),
            F.when(~population.is_constant("rate"), slope).alias("slope"),
            population.correlation("y", "rate").alias("correlation"),
        )
        .filter(F.col("months") >= min_months)
    )


def _rate_by_month(macro: DataFrame) -> DataFrame:
    """Return the rate as of the first of each month, until the last observation takes effect."""
    effective_month = F.date_add(F.last_day(F.date_sub("date", 1)), 1)
    next_effective_month = F.lead("since").over(
        Window.partitionBy("series_id").orderBy("since")
    )
    months = F.sequence("since", "until", F.expr("INTERVAL 1 MONTH"))
    return (
        _aggregate_observations(macro)
        .groupBy("series_id", effective_month.alias("since"))
        .agg(F.max_by("value", "date").alias("rate"))
        .withColumn(
            "until", F.coalesce(F.add_months(next_effective_month, -1), "since")
        )
        .select(F.explode(months).alias("month"), "rate")
    )


def fastest_metros(index: DataFrame, count: int = 15) -> DataFrame:
    """Return the top metros by year-over-year change in the latest quarter with any reported."""
    metro_changes = index.filter(
        (F.col("level") == "metro") & F.col("yoy_pct").isNotNull()
    )
    tiebreakers = [F.asc_nulls_last(name) for name in ("place_id", "place", "hpi")]
    # Ordering by period first finds the latest quarter and its top metros in a single scan.
    top_metros = top_n_rows(
        metro_changes, [F.desc("period"), F.desc("yoy_pct"), *tiebreakers], count
    )
    return (
        top_metros.withColumn("latest", F.max("period").over(Window.partitionBy()))
        .filter(F.col("period") == F.col("latest"))
        .withColumn("quarter_label", format_quarter(F.col("period")))
        .select(
            "position", "place_id", "place", "period", "quarter_label", "hpi", "yoy_pct"
        )
    )


def summarize_index_coverage(index: DataFrame) -> DataFrame:
    """Return the price index's row count, distinct place count and latest quarters per level."""
    return index.groupBy("level").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("place_id").alias("places"),
        F.max("period").alias("last_period"),
        F.max(F.when(F.col("yoy_pct").isNotNull(), F.col("period"))).alias(
            "last_change_period"
        ),
    )
