"""Momentum: the change in a market's heat score between consecutive snapshots.

Stored scores are ignored. Both snapshots are scored as one population, so a market whose features
did not change has a delta of zero, regardless of changes in other markets.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketheat.functions.dates import date_literal
from marketheat.functions.formatting import round_stable
from marketheat.operators.heat import Scorer, Weights, heat_scores
from marketheat.operators.ranking import top_n_rows, top_n_by_value
from marketheat.operators.snapshots import get_latest_snapshot_months
from marketheat.runtime import literal_table, materialize


def compute_latest_momentum(
    history_df: DataFrame, weights: Weights, scorer: Scorer = heat_scores
) -> DataFrame:
    """Return momentum for markets in both of the latest two snapshots; empty with fewer than two.

    ``scorer`` is any function that adds ``heat_score`` to a population, given ``weights``.
    """
    latest, previous = (*get_latest_snapshot_months(history_df, 2), None, None)[:2]
    month = F.col("data_through")
    pair_df = history_df.filter(month >= date_literal(previous)).drop("heat_score")
    scored_df = scorer(pair_df, weights).withColumns(
        {"prev_date": date_literal(previous), "latest_date": date_literal(latest)}
    )
    return _pivot_snapshot_pairs(scored_df, from_latest=["zip_name"])


def compute_momentum_by_month(
    history_df: DataFrame, weights: Weights, n_snapshots: int
) -> DataFrame:
    """Compute momentum for each consecutive pair among the latest ``n_snapshots`` in one pass."""
    features_df = materialize(history_df.select("data_through", "zip", *weights))
    months = get_latest_snapshot_months(features_df, n_snapshots)
    # A snapshot belongs to at most two pairs.
    pair_rows = [(month, *pair) for pair in pairwise(months) for month in pair]
    pairs_df = literal_table(
        history_df.sparkSession,
        pair_rows,
        "data_through date, latest_date date, prev_date date",
    )
    joined_df = features_df.join(F.broadcast(pairs_df), "data_through")
    deltas_df = _pivot_snapshot_pairs(
        heat_scores(joined_df, weights, by=["latest_date"])
    )
    return deltas_df.select(
        "latest_date", "zip", "prev_date", "heat_prev", "heat_latest", "delta"
    )


def _pivot_snapshot_pairs(
    scored_df: DataFrame, from_latest: Sequence[str] = ()
) -> DataFrame:
    """Pivot each market's two rows per snapshot pair into one, avoiding a self-join."""
    is_latest = F.col("data_through") == F.col("latest_date")
    return (
        scored_df.groupBy("zip", "prev_date", "latest_date")
        .agg(
            *(
                F.max(F.when(is_latest, F.col(name))).alias(name)
                for name in from_latest
            ),
            F.max(F.when(~is_latest, F.col("heat_score"))).alias("heat_prev"),
            F.max(F.when(is_latest, F.col("heat_score"))).alias("heat_latest"),
            (F.bool_or(is_latest) & F.bool_or(~is_latest)).alias("in_both"),
        )
        .filter("in_both")
        .withColumn("delta", F.col("heat_latest") - F.col("heat_prev"))
        .select(
            "zip",
            *from_latest,
            "prev_date",
            "latest_date",
            "heat_prev",
            "heat_latest",
            "delta",
        )
    )


def get_gainers_and_losers(momentum_df: DataFrame, count: int = 10) -> DataFrame:
    """Return the largest and smallest deltas. Signs are not checked, so the lists may overlap."""
    gainers_df = top_n_by_value(momentum_df, F.col("delta"), count).withColumn(
        "direction", F.lit("gainer")
    )
    losers_df = top_n_by_value(momentum_df, -F.col("delta"), count).withColumn(
        "direction", F.lit("loser")
    )
    return gainers_df.unionByName(losers_df).select(
        "direction", "position", "zip", "zip_name", "prev_date", "latest_date", "delta"
    )


def build_movers_table(momentum_df: DataFrame, count: int = 15) -> DataFrame:
    """Return the top and bottom markets by delta, with overall ranks and scores to one decimal.

    Bottom ranks are derived from the market count, which avoids a full sort.
    """
    deltas_df = materialize(
        momentum_df.filter(F.col("delta").isNotNull()).withColumn(
            "standing", round_stable(F.col("delta"))
        )
    )
    top_df = top_n_rows(deltas_df, [F.desc("standing"), F.asc("zip")], count)
    bottom_df = (
        top_n_rows(deltas_df, [F.asc("standing"), F.desc("zip")], count)
        .withColumn(
            "position", deltas_df.agg(F.count("*")).scalar() + 1 - F.col("position")
        )
        .filter(F.col("position") > count)
    )
    return top_df.unionByName(bottom_df).select(
        "zip",
        "position",
        "zip_name",
        *(
            F.bround(name, 1).alias(name)
            for name in ("heat_prev", "heat_latest", "delta")
        ),
    )
