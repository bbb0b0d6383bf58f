"""Compute each market's heat score, from 0 to 100, relative to the rest of its population.

Each feature is clipped to its 1st and 99th percentiles, so that a placeholder price cannot compress
the other scores, then min-max scaled to [0, 1] and weighted. The weighted sums are rescaled to
0-100. Markets with missing features are excluded from the statistics and kept with a null score.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketheat.functions.cleaning import all_finite
from marketheat.operators import population
from marketheat.operators.population import Quantile
from marketheat.runtime import materialize

Weights = Mapping[str, float]
# A scorer adds a ``heat_score`` column to a whole population of markets.
Scorer = Callable[[DataFrame, Weights], DataFrame]

# The clipping quantiles, and an epsilon that avoids division by zero when all sums are equal.
CLIP_LOW = 0.01
CLIP_HIGH = 0.99
RANGE_EPSILON = 1e-9


def heat_scores(
    markets: DataFrame, weights: Weights, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``heat_score``, scoring each ``by`` group as a separate population."""
    with_bounds = _with_clip_bounds(markets, weights, by, population.exact_quantiles)
    return _with_heat_score(with_bounds, weights, by).select(
        *markets.columns, "heat_score"
    )


def approximate_heat_scores(markets: DataFrame, weights: Weights) -> DataFrame:
    """Add ``heat_score`` using approximate clip bounds, returned as ``FEATURE_lo`` and ``_hi``."""
    with_bounds = _with_clip_bounds(
        markets, weights, (), population.approximate_quantiles
    )
    return _with_heat_score(with_bounds, weights, ()).select(
        *markets.columns, "heat_score", *_clip_quantiles(weights)
    )


def scale_features(
    markets: DataFrame, weights: Weights, by: Sequence[str] = ()
) -> DataFrame:
    """Clip and scale the weighted features as for scoring, dropping markets that lack any."""
    with_bounds = _with_clip_bounds(markets, weights, by, population.exact_quantiles)
    scaled = {
        name: population.min_max_scale(name, f"{name}_lo", f"{name}_hi")
        for name in weights
    }
    return with_bounds.filter("is_complete").withColumns(scaled).select(markets.columns)


def explain_heat(markets: DataFrame, weights: Weights, key: str) -> DataFrame:
    """Return one row per market and feature with its raw, clipped, scaled and weighted values."""
    features = [
        F.struct(
            F.lit(name).alias("feature"),
            F.lit(float(weight)).alias("weight"),
            F.col(name).alias("value"),
            F.col(f"{name}_lo").alias("lo"),
            F.col(f"{name}_hi").alias("hi"),
        )
        for name, weight in weights.items()
    ]
    clipped = population.clamp(F.col("value"), F.col("lo"), F.col("hi"))
    is_complete = F.col("is_complete")
    return (
        _with_clip_bounds(
            markets.select(key, *weights), weights, (), population.exact_quantiles
        )
        .select(key, "is_complete", F.inline(F.array(*features)))
        .withColumn("clipped", F.when(is_complete, clipped))
        .withColumn(
            "scaled", F.when(is_complete, population.min_max_scale("value", "lo", "hi"))
        )
        .withColumn("contribution", F.col("weight") * F.col("scaled"))
        .select(
            key,
            "feature",
            "is_complete",
            "value",
            "lo",
            "hi",
            "clipped",
            "scaled",
            "contribution",
        )
    )


def standard_scores(markets: DataFrame, weights: Weights) -> DataFrame:
    """Add an alternative ``heat_score``: the weighted sum of z-scores, not clipped or rescaled."""
    markets = materialize(markets).withColumn("is_complete", all_finite(weights))
    moments = []
    weighted_terms = []
    for name, weight in weights.items():
        stddev = F.when(~population.is_constant(name), F.stddev_pop(name))
        moments += [
            F.avg(name).alias(f"{name}_mean"),
            stddev.alias(f"{name}_deviation"),
        ]
        z_score = F.try_divide(F.col(name) - F.col(f"{name}_mean"), f"{name}_deviation")
        weighted_terms.append(F.coalesce(z_score, F.lit(0.0)) * weight)
    score = F.when(F.col("is_complete"), reduce(add, weighted_terms))
    return (
        population.with_statistics(markets, markets.filter("is_complete").agg(*moments))
        .select(*markets.columns, score.alias("heat_score"))
        .drop("is_complete")
    )


def _clip_quantiles(weights: Weights) -> dict[str, Quantile]:
    return {
        f"{name}_{suffix}": Quantile(name, probability)
        for name in weights
        for suffix, probability in (("lo", CLIP_LOW), ("hi", CLIP_HIGH))
    }


def _with_clip_bounds(
    markets: DataFrame,
    weights: Weights,
    by: Sequence[str],
    quantile_fn: Callable[..., DataFrame],
) -> DataFrame:
    """Materialize the markets for reuse in later passes, and add their population's clip bounds."""
    markets = materialize(markets.withColumn("is_complete", all_finite(weights)))
    bounds = quantile_fn(markets.filter("is_complete"), _clip_quantiles(weights), by)
    return population.with_statistics(markets, bounds, by)


def _with_heat_score(
    with_bounds: DataFrame, weights: Weights, by: Sequence[str]
) -> DataFrame:
    weighted_terms = (
        population.min_max_scale(name, f"{name}_lo", f"{name}_hi") * weight
        for name, weight in weights.items()
    )
    with_sum = with_bounds.withColumn(
        "_sum", F.when(F.col("is_complete"), reduce(add, weighted_terms))
    )
    with_range = population.with_aggregates(
        with_sum, {"_least": F.min("_sum"), "_greatest": F.max("_sum")}, by
    )
    min_sum = F.col("_least")
    score = (
        100.0
        * (F.col("_sum") - min_sum)
        / (F.col("_greatest") - min_sum + RANGE_EPSILON)
    )
    return with_range.withColumn("heat_score", score)
