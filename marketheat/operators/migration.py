"""Track market transitions between tiers using a fixed tier model.

Refitting every month would shift the tier boundaries. With a fixed model, a transition always means
that the market itself has changed.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from marketheat.functions.cleaning import all_finite
from marketheat.functions.dates import month_index
from marketheat.operators.kmeans import squared_distances
from marketheat.operators.tiers import TIER_KEY, with_scaled_features
from marketheat.runtime import literal_table
from marketheat.settings import DEFAULTS, Settings
from marketheat.sources.panels import require_columns

_TIER_ASSIGNMENT_SCHEMA = (
    "data_through date, zip string, point array<double>, cluster_id bigint, cluster_label string, "
    "distance double"
)


def tier_model(tiered_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per tier, with each feature's scaling bounds and tier mean in ``axes``."""
    scaled_df, scaled_cols = with_scaled_features(tiered_df, settings.tier_features)
    feature_stats = (
        F.struct(
            F.lit(name).alias("feature"),
            F.first(f"{name}_min").alias("least"),
            F.first(f"{name}_max").alias("greatest"),
            F.avg(scaled_col).alias("mean"),
        )
        for name, scaled_col in zip(settings.tier_features, scaled_cols)
    )
    assigned_df = scaled_df.filter(F.col("cluster_id").isNotNull())
    return assigned_df.groupBy(TIER_KEY).agg(F.array(*feature_stats).alias("axes"))


def assign_nearest_tiers(history_df: DataFrame, model: DataFrame) -> DataFrame:
    """Return the scaled ``point`` and nearest tier of each snapshot row with finite model features.

    A point may lie outside the unit cube, and ties go to the hotter tier. The result is empty if
    the model has no tiers.
    """
    tiers = sorted(model.select(*TIER_KEY, "axes").collect())
    if not tiers:
        return literal_table(history_df.sparkSession, [], _TIER_ASSIGNMENT_SCHEMA)
    ids, labels, tier_axes = zip(*tiers)
    features = [axis.feature for axis in tier_axes[0]]
    require_columns(history_df, features, "the score history")
    distances = squared_distances(
        features, np.array([[axis.mean for axis in axes] for axes in tier_axes])
    )
    nearest = F.array_position("distances", F.array_min("distances")).cast("int")
    return (
        history_df.filter(all_finite(features))
        .withColumns({axis.feature: _min_max_scale(axis) for axis in tier_axes[0]})
        .withColumn("distances", distances)
        .select(
            "data_through",
            "zip",
            F.array(*features).alias("point"),
            F.element_at(F.lit(list(ids)), nearest).cast("bigint").alias("cluster_id"),
            F.element_at(F.lit(list(labels)), nearest).alias("cluster_label"),
            F.sqrt(F.array_min("distances")).alias("distance"),
        )
    )


def with_tier_transitions(assigned_df: DataFrame) -> DataFrame:
    """Add each market's tier in the previous calendar month and its consecutive months in tier."""
    month = month_index(F.col("data_through"))
    tier = F.col("cluster_id")
    window = Window.partitionBy("zip").orderBy("data_through")
    prev_tier = F.when(F.lag(month).over(window) == month - 1, F.lag(tier).over(window))
    streak_start = F.when(~tier.eqNullSafe(F.col("prev_cluster_id")), month)
    streak = (month - F.max(streak_start).over(window) + 1).cast("bigint")
    return assigned_df.withColumn("prev_cluster_id", prev_tier).withColumn(
        "months_in_tier", streak
    )


def count_tier_transitions(tier_history_df: DataFrame) -> DataFrame:
    """Count ``markets`` by month, previous tier and current tier, including unchanged tiers."""
    transitions_df = tier_history_df.filter(F.col("prev_cluster_id").isNotNull())
    grouped = transitions_df.groupBy("data_through", "prev_cluster_id", "cluster_id")
    return grouped.agg(F.count("*").alias("markets"))


def _min_max_scale(axis: Row) -> Column:
    if math.isclose(axis.least, axis.greatest, rel_tol=1e-12):
        return F.lit(0.0)
    return (F.col(axis.feature) - axis.least) / (axis.greatest - axis.least)
