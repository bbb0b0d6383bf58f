"""Feed profiling: row counts, non-null metrics, monthly statistics and choice lists."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketheat.functions.columns import column_named
from marketheat.operators.ranking import rank_all
from marketheat.sources.layouts import PRICE

# 2**14 HyperLogLog registers give a standard error of 0.8%; quantile rank error is at most 0.1%.
_DISTINCT_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 1000


def profile_panel(panel: DataFrame, panel_name: str, market_key: str) -> DataFrame:
    """Return one row with the panel's row count, distinct market count and period range."""
    return panel.agg(
        F.lit(panel_name).alias("panel"),
        F.count("*").alias("row_count"),
        F.count_distinct(market_key).alias("markets"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
    )


def count_non_null_metrics(panel: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Count non-null values per metric in one scan, omitting metrics that are entirely null."""
    counts = panel.agg(*(F.count(column_named(name)).alias(name) for name in metrics))
    return counts.unpivot([], None, "metric", "value_count").filter("value_count > 0")


def profile_months_approx(panel: DataFrame) -> DataFrame:
    """Return each month's exact row count and approximate market count and price quartiles."""
    quartiles = F.percentile_approx(PRICE, [0.25, 0.5, 0.75], _QUANTILE_ACCURACY)
    return (
        panel.filter(F.col("period").isNotNull())
        .groupBy("period")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg("zip", _DISTINCT_SKETCH_BITS)).alias(
                "markets"
            ),
            quartiles[0].alias("price_p25"),
            quartiles[1].alias("price_p50"),
            quartiles[2].alias("price_p75"),
        )
    )


def build_choice_lists(domains: Mapping[str, DataFrame]) -> DataFrame:
    """Number each domain's distinct ``code`` values, ordered by optional ``name``, then code."""

    def select_choices(domain: str, rows: DataFrame) -> DataFrame:
        name = F.col("name") if "name" in rows.columns else F.lit(None).cast("string")
        distinct_df = rows.filter(F.col("code").isNotNull()).distinct()
        return distinct_df.select(
            F.lit(domain).alias("domain"), "code", name.alias("name")
        )

    choices = reduce(
        DataFrame.unionByName, (select_choices(*item) for item in domains.items())
    )
    return rank_all(choices, ["name", "code"], by=["domain"])
