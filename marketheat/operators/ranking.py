"""Top-N selection and full rankings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketheat.functions.formatting import round_stable
from marketheat.runtime import broadcast_if_small, materialize


def top_n_rows(
    rows: DataFrame, order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows sorted by ``order_by``, with a 1-based ``position``.

    Each task keeps only its local top N, and the window runs only on the limited result.
    """
    position = F.row_number().over(Window.orderBy(*order_by))
    return rows.orderBy(*order_by).limit(count).withColumn("position", position)


def top_n_by_value(
    rows: DataFrame, value: Column, count: int, key: str = "zip"
) -> DataFrame:
    """Return the top ``count`` rows by non-null ``value``, breaking ties by ascending ``key``."""
    candidates = rows.filter(value.isNotNull()).withColumn(
        "_standing", round_stable(value)
    )
    return top_n_rows(candidates, [F.desc("_standing"), key], count).drop("_standing")


def top_n_by_heat(scores: DataFrame, count: int, key: str = "zip") -> DataFrame:
    """Return the top ``count`` markets by heat score, with their ``position``."""
    return top_n_by_value(scores, F.col("heat_score"), count, key)


def collect_top_market_codes(
    scores: DataFrame, count: int, key: str = "zip"
) -> list[str]:
    """Collect the top ``count`` market codes by descending heat score, for predicate pushdown."""
    return [
        row[key]
        for row in top_n_by_heat(scores.select(key, "heat_score"), count, key).collect()
    ]


def rank_by_heat(
    scores: DataFrame, key: str = "zip", by: Sequence[str] = ()
) -> DataFrame:
    """Rank markets by heat score within each group; ``position`` is null for unscored markets."""
    rounded_df = scores.withColumn("_standing", round_stable(F.col("heat_score")))
    ranked_df = rank_all(rounded_df, [F.desc_nulls_last("_standing"), key], by)
    position = F.when(F.col("heat_score").isNotNull(), F.col("position"))
    return ranked_df.select(*scores.columns, position.alias("position"))


def rank_all(
    rows: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's ``position`` within its group, scaling to groups of any size.

    A window would sort each group in one task. Instead, rows are range-partitioned, numbered
    within each partition, and offset by the group's row count in preceding partitions. The
    partitioned data is materialized because the range boundaries come from sampling.
    """
    partitioned_df = materialize(
        rows.repartitionByRange(*by, *order_by)
        .sortWithinPartitions(*by, *order_by)
        .withColumns(
            {"_slice": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    running_count = F.sum(F.count("*")).over(Window.partitionBy(*by).orderBy("_slice"))
    offsets = partitioned_df.groupBy(*by, "_slice").agg(
        (running_count - F.max("_row")).alias("_offset")
    )
    return partitioned_df.join(broadcast_if_small(offsets), [*by, "_slice"]).select(
        *rows.columns, (F.col("_row") + F.col("_offset")).alias("position")
    )
