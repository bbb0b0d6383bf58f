"""Seasonal statistics by calendar month."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketheat.operators.series import MONTHS_PER_YEAR


def seasonal_patterns(series: DataFrame, *keys: str) -> DataFrame:
    """Return the year count, min, median, max and seasonal effect per series and calendar month.

    The effect is the month's median deviation from its annual mean across complete years, or null
    if no year has all twelve months. A series has one row per month, so it is small enough to
    collect into arrays. Each year is pivoted to one row before sorting, and input that is already
    partitioned by one of the ``keys`` is not shuffled.
    """
    month_cols = {month: f"month_{month}" for month in range(1, MONTHS_PER_YEAR + 1)}
    pivot_exprs = (
        F.max(F.when(F.col("month_num") == month, F.col("y"))).alias(name)
        for month, name in month_cols.items()
    )
    # A missing month makes the sum null.
    full_year_mean = sum(map(F.col, month_cols.values())) / MONTHS_PER_YEAR
    month_structs = (
        F.struct(
            F.lit(month).alias("month_num"),
            F.sort_array(F.collect_list(name)).alias("y"),
            F.sort_array(F.collect_list(F.col(name) - F.col("full_year_mean"))).alias(
                "effect"
            ),
        )
        for month, name in month_cols.items()
    )
    return (
        series.groupBy(*keys, "year")
        .agg(*pivot_exprs)
        .withColumn("full_year_mean", full_year_mean)
        .groupBy(*keys)
        .agg(F.array(*month_structs).alias("months"))
        .select(*keys, F.inline("months"))
        .filter(F.size("y") > 0)
        .select(
            *keys,
            "month_num",
            F.size("y").cast("bigint").alias("years"),
            F.array_min("y").alias("low"),
            _median_of_sorted(F.col("y")).alias("typical"),
            F.array_max("y").alias("high"),
            _median_of_sorted(F.col("effect")).alias("seasonal_effect"),
        )
    )


def _median_of_sorted(values: Column) -> Column:
    """Return the median of a sorted array, or null if it is empty."""
    size = F.size(values)
    return (
        F.get(values, F.shiftright(size - 1, 1)) / 2
        + F.get(values, F.shiftright(size, 1)) / 2
    )
