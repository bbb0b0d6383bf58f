"""Monthly time series per market and metrics derived from them.

Rows are averaged to one observation per market and month before any window function is applied.
This bounds each series by its number of months, regardless of the market's input row count.
"""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketheat.functions.columns import column_named
from marketheat.functions.dates import date_literal, month_index, format_month
from marketheat.runtime import broadcast_if_small
from marketheat.settings import DEFAULTS, Settings
from marketheat.sources.layouts import PRICE

MONTHS_PER_YEAR = 12

# Markets above this row count are averaged by month before repartitioning, to limit skew.
_CROWDED_ROWS = 10_000
# Number of values a task can aggregate in memory without spilling.
_VALUES_PER_TASK = 1_000_000


def monthly_series(
    panel: DataFrame, metric: str = PRICE, key: str = "zip"
) -> DataFrame:
    """Average non-null values to one (``ds``, ``y``) per market and month, without filling gaps."""
    value = column_named(metric)
    return (
        _drop_null_keys(panel, key)
        .filter(value.isNotNull())
        .groupBy(key, F.col("period").alias("ds"))
        .agg(F.avg(value).alias("y"))
    )


def monthly_series_by_metric(
    panel: DataFrame, metrics: Sequence[str], key: str = "zip"
) -> DataFrame:
    """Build series for all ``metrics`` in one aggregation, in long format keyed by ``metric``."""
    metric_structs = (
        F.struct(F.lit(name).alias("metric"), column_named(name).alias("y"))
        for name in metrics
    )
    # Use ``inline`` because Spark loses the partitioning information after ``unpivot``.
    return (
        _monthly_means(_drop_null_keys(panel, key), metrics, key)
        .select(key, F.col("period").alias("ds"), F.inline(F.array(*metric_structs)))
        .filter(F.col("y").isNotNull())
    )


def repartition_by_market(
    panel: DataFrame, metrics: Sequence[str], key: str = "zip"
) -> DataFrame:
    """Repartition the panel by market to avoid later shuffles, preserving its monthly means.

    Most markets have about one row per month and are shuffled unaggregated, in wide format. Skewed
    markets are averaged first. The partition count scales with the panel to keep task size bounded.
    """
    rows = _drop_null_keys(panel, key).select(
        key, "period", *map(column_named, metrics)
    )
    row_counts = rows.groupBy(key).count()
    skewed_keys = broadcast_if_small(
        row_counts.filter(F.col("count") > _CROWDED_ROWS).select(key)
    )
    skewed_means = _monthly_means(
        rows.join(skewed_keys, key, "left_semi"), metrics, key
    )
    num_partitions = max(
        panel.sparkSession.sparkContext.defaultParallelism,
        math.ceil(rows.count() * len(metrics) / _VALUES_PER_TASK),
    )
    return (
        rows.join(skewed_keys, key, "left_anti")
        .union(skewed_means)
        .repartition(num_partitions, key)
    )


def _monthly_means(panel: DataFrame, metrics: Sequence[str], key: str) -> DataFrame:
    means = (F.avg(column_named(name)).alias(name) for name in metrics)
    return panel.groupBy(key, "period").agg(*means)


def _drop_null_keys(panel: DataFrame, key: str) -> DataFrame:
    return panel.filter(F.col(key).isNotNull() & F.col("period").isNotNull())


def between(series: DataFrame, first: date, last: date) -> DataFrame:
    """Return the observations from ``first`` to ``last``, inclusive."""
    return series.filter(F.col("ds").between(date_literal(first), date_literal(last)))


def with_eligibility_flags(
    series: DataFrame, settings: Settings = DEFAULTS, key: str = "zip"
) -> DataFrame:
    """Flag whether each series has enough observations to forecast and to backtest."""
    observation_count = F.col("observations")
    counted_df = series.withColumn(
        "observations", F.count("*").over(Window.partitionBy(key))
    )
    return counted_df.withColumns(
        {
            "can_forecast": observation_count >= settings.forecast_min_observations,
            "can_backtest": observation_count >= settings.backtest_min_observations,
        }
    )


def year_over_year(series: DataFrame, key: str = "zip") -> DataFrame:
    """Compute year-over-year change with a 12-row lag, which exceeds a year if there are gaps."""
    window = Window.partitionBy(key).orderBy("ds")
    return _with_yoy_change(
        series.withColumn("prev_year", F.lag("y", MONTHS_PER_YEAR).over(window))
    )


def recent_year_over_year(
    series: DataFrame, limit: int = 24, key: str = "zip"
) -> DataFrame:
    """Return the latest ``limit`` year-over-year rows of each series with over 12 observations."""
    desc_window = Window.partitionBy(key).orderBy(F.desc("ds"))
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = series.withColumns(
        {
            "prev_year": F.lead("y", MONTHS_PER_YEAR).over(desc_window),
            "line": F.row_number().over(desc_window),
            "observations": F.count("*").over(full_window),
        }
    )
    recent = numbered.filter(
        (F.col("line") <= limit) & (F.col("observations") > MONTHS_PER_YEAR)
    )
    label = format_month(F.col("ds")).alias("period_label")
    return _with_yoy_change(recent.select(key, "ds", label, "y", "prev_year"))


def calendar_year_over_year(
    panel: DataFrame, metric: str = PRICE, key: str = "zip"
) -> DataFrame:
    """Compute the change from the same month a year earlier, alongside the feed's reported YoY."""
    prev_year_window = (
        Window.partitionBy(key)
        .orderBy(month_index(F.col("ds")))
        .rangeBetween(-MONTHS_PER_YEAR, -MONTHS_PER_YEAR)
    )
    series = (
        _drop_null_keys(panel, key)
        .groupBy(key, F.col("period").alias("ds"))
        .agg(F.avg(metric).alias("y"), F.avg(f"{metric}_yy").alias("reported_yy"))
        .filter(F.col("y").isNotNull())
        .withColumn("prev_year", F.max("y").over(prev_year_window))
    )
    return _with_yoy_change(series).select(
        key, "ds", "y", "prev_year", "yoy_pct", "reported_yy"
    )


def _with_yoy_change(series: DataFrame) -> DataFrame:
    delta = F.col("y") - F.col("prev_year")
    return series.withColumns(
        {"yoy_delta": delta, "yoy_pct": F.try_divide(delta, "prev_year")}
    )


def with_year_and_month(series: DataFrame, *keys: str) -> DataFrame:
    """Split ``ds`` into year and month columns for comparing months across years."""
    return series.select(
        *keys,
        F.year("ds").alias("year"),
        F.month("ds").alias("month_num"),
        F.monthname("ds").alias("month_label"),
        "y",
    )


def county_price_history(panel: DataFrame, counties: DataFrame) -> DataFrame:
    """Return the full monthly price history of each named county, using its current name."""
    county_names = counties.select("county_fips", "county_name").filter(
        F.col("county_name").isNotNull()
    )
    return (
        monthly_series(panel, PRICE, "county_fips")
        .join(county_names, "county_fips")
        .select(
            "county_fips",
            F.col("ds").alias("period"),
            "county_name",
            F.col("y").alias(PRICE),
        )
    )
