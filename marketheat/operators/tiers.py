"""Market tiers: clusters by price growth, demand and price cuts, labelled from Hot to Soft.

Tiers use unclipped features, and fewer of them than the heat score, so a market can have a tier
without having a score.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketheat.functions.cleaning import all_finite
from marketheat.operators import kmeans, population
from marketheat.operators.population import Quantile
from marketheat.operators.ranking import rank_by_heat
from marketheat.runtime import literal_table, materialize
from marketheat.settings import DEFAULTS, Settings
from marketheat.sources.tables import double_columns_ddl

TIER_KEY = ["cluster_id", "cluster_label"]
WHISKER_IQR_MULTIPLIER = 1.5


def assign_tiers(scores: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``cluster_id`` (0 is the hottest) and ``cluster_label`` from the best k-means restart.

    Both are null for a market missing a tier feature, and for all markets if fewer markets have
    complete features than there are tiers.
    """
    markets, scaled_cols = with_scaled_features(scores, settings.tier_features)
    points = markets.filter("is_point").select(scaled_cols)
    num_tiers = len(settings.tier_labels)
    if len(points.take(num_tiers)) < num_tiers:
        return with_null_tiers(scores)
    [centers] = kmeans.fit_centers(
        points, [num_tiers], settings.tier_starts, settings.seed
    )
    return _assign_labeled_tiers(markets, scaled_cols, centers, settings).select(
        *scores.columns, *TIER_KEY
    )


def refine_heat_bands(
    scores: DataFrame, settings: Settings = DEFAULTS, key: str = "zip"
) -> DataFrame:
    """Assign tiers deterministically by running k-means to convergence from equal-size heat bands.

    Returns only markets with all tier features, and no rows if any initial band would be empty.
    """
    markets, scaled_cols = with_scaled_features(scores, settings.tier_features)
    markets = markets.filter("is_point")
    scored = markets.filter(F.col("heat_score").isNotNull()).select(
        key, *scaled_cols, "heat_score"
    )
    num_tiers = len(settings.tier_labels)
    num_scored = scored.count()
    if num_scored < num_tiers:
        return with_null_tiers(scores).limit(0)
    bands = (
        rank_by_heat(scored, key)
        .groupBy(F.expr(f"(position - 1) * {num_tiers} div {num_scored}"))
        .avg(*scaled_cols)
    )
    band_means = np.array(sorted(bands.collect()))[:, 1:]
    centers = kmeans.refine_centers(markets.select(scaled_cols), band_means)
    return _assign_labeled_tiers(markets, scaled_cols, centers, settings).select(
        *scores.columns, *TIER_KEY
    )


def sweep_tier_counts(
    scores: DataFrame, k_values: Sequence[int], settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each cluster's size, center and cost for every tier count ``k`` with enough points."""
    markets, scaled_cols = with_scaled_features(scores, settings.tier_features)
    markets = markets.filter("is_point")
    fitted = kmeans.fit_centers(
        markets.select(scaled_cols), k_values, settings.tier_starts, settings.seed
    )
    assignments = [
        F.struct(
            F.lit(k).alias("k"),
            kmeans.nearest_center(scaled_cols, centers).alias("cluster"),
        )
        for k, centers in zip(k_values, fitted)
        if len(centers) == k
    ]
    center_cols = [f"center_{feature}" for feature in settings.tier_features]
    if not assignments:
        schema = f"k int, cluster_id bigint, markets bigint, {double_columns_ddl(center_cols)}, cost double"
        return literal_table(scores.sparkSession, [], schema)
    heat_rank = F.row_number().over(
        Window.partitionBy("k").orderBy(_order_by_heat_desc())
    )
    return (
        markets.select("heat_score", *scaled_cols, F.inline(F.array(*assignments)))
        .groupBy("k", "cluster")
        .agg(
            F.avg("heat_score").alias("mean_heat"),
            F.count("*").alias("markets"),
            *(
                F.avg(column).alias(name)
                for column, name in zip(scaled_cols, center_cols)
            ),
            (sum(map(F.var_pop, scaled_cols)) * F.count("*")).alias("cost"),
        )
        .withColumn("cluster_id", heat_rank.cast("bigint") - 1)
        .select("k", "cluster_id", "markets", *center_cols, "cost")
    )


def label_clusters(clustered: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Map arbitrary ``cluster`` numbers to ids and ``labels`` by descending mean heat."""
    ordered = (
        clustered.filter(F.col("cluster").isNotNull())
        .groupBy("cluster")
        .agg(F.avg("heat_score").alias("mean_heat"))
        .orderBy(_order_by_heat_desc())
        .take(len(labels))
    )
    rank = (
        F.array_position(F.lit([row.cluster for row in ordered]), F.col("cluster")) - 1
    )
    return clustered.withColumns(
        {
            "cluster_id": rank,
            "cluster_label": F.get(F.lit(list(labels)), rank.cast("int")),
        }
    )


def _order_by_heat_desc() -> list[Column]:
    """Return sort keys for per-cluster rows: descending mean heat, unscored clusters last."""
    return [F.round("mean_heat", 10).desc_nulls_last(), F.asc("cluster")]


def with_scaled_features(
    scores: DataFrame, features: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Add ``is_point`` and the features scaled to [0, 1]; also return the scaled column names."""
    markets = scores.withColumn("is_point", all_finite(features))
    ranges = markets.filter("is_point").agg(
        *(F.min(name).alias(f"{name}_min") for name in features),
        *(F.max(name).alias(f"{name}_max") for name in features),
    )
    scaled = {
        f"{name}_scaled": population.min_max_scale(name, f"{name}_min", f"{name}_max")
        for name in features
    }
    return population.with_statistics(markets, ranges).withColumns(scaled), list(scaled)


def _assign_labeled_tiers(
    markets: DataFrame,
    scaled_cols: Sequence[str],
    centers: np.ndarray,
    settings: Settings,
) -> DataFrame:
    cluster = F.when(F.col("is_point"), kmeans.nearest_center(scaled_cols, centers))
    return label_clusters(
        materialize(markets.withColumn("cluster", cluster)), settings.tier_labels
    )


def with_null_tiers(scores: DataFrame) -> DataFrame:
    """Add the tier columns, all null."""
    return scores.withColumns(
        {
            "cluster_id": F.lit(None).cast("bigint"),
            "cluster_label": F.lit(None).cast("string"),
        }
    )


def describe_tiers(tiered: DataFrame) -> DataFrame:
    """Return the market count and average metrics per tier, including unscored markets."""
    return (
        tiered.filter(F.col("cluster_id").isNotNull())
        .groupBy(TIER_KEY)
        .agg(
            F.count("*").alias("markets"),
            F.avg("heat_score").alias("avg_heat"),
            F.avg("median_listing_price").alias("avg_price"),
            F.avg("median_listing_price_yy").alias("avg_price_yy"),
            F.avg("pending_ratio").alias("avg_pending_ratio"),
            F.avg("median_days_on_market").alias("avg_days_on_market"),
        )
    )


def heat_by_tier(tiered: DataFrame) -> DataFrame:
    """Return the count and mean heat score of scored markets per tier."""
    return (
        _select_tier_scores(tiered)
        .groupBy(TIER_KEY)
        .agg(F.count("*").alias("markets"), F.avg("heat_score").alias("avg_heat"))
    )


def heat_distribution_by_tier(tiered: DataFrame) -> DataFrame:
    """Compute box plot statistics per tier: exact quartiles, Tukey whiskers and outlier count."""
    tier_scores = _select_tier_scores(tiered)
    quartile_specs = {f"q{i}": Quantile("heat_score", i / 4) for i in (1, 2, 3)}
    quartiles = population.exact_quantiles(tier_scores, quartile_specs, ["cluster_id"])
    fence_offset = (F.col("q3") - F.col("q1")) * WHISKER_IQR_MULTIPLIER
    is_inlier = F.col("heat_score").between(
        F.col("q1") - fence_offset, F.col("q3") + fence_offset
    )
    inlier_score = F.when(is_inlier, F.col("heat_score"))
    return (
        population.with_statistics(tier_scores, quartiles, ["cluster_id"])
        .groupBy(TIER_KEY)
        .agg(
            F.count("*").alias("markets"),
            *(F.first(name).alias(name) for name in quartile_specs),
            F.min(inlier_score).alias("whisker_low"),
            F.max(inlier_score).alias("whisker_high"),
            F.count_if(~is_inlier).alias("outliers"),
        )
    )


def _select_tier_scores(tiered: DataFrame) -> DataFrame:
    return tiered.select(*TIER_KEY, "heat_score").dropna()
