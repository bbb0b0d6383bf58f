"""Population statistics, computed without moving the full dataset to a single task."""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketheat.functions.columns import quoted
from marketheat.runtime import broadcast_if_small, collect_scalar

# Groups up to this size use Spark's exact percentile directly, which keeps each value in memory.
SMALL_GROUP_THRESHOLD = 20_000

_ROUNDING_TOLERANCE = 1e-12


class Quantile(NamedTuple):
    column: str
    share: float


def with_statistics(
    rows: DataFrame, statistics: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join ``statistics``, which has one row per group, onto ``rows``.

    Without grouping keys, the statistics are added as literals. Unlike a window function, neither
    case needs to collect each group's rows in one partition.
    """
    if by:
        return rows.join(broadcast_if_small(statistics), list(by), "left")
    literals = {
        name: F.lit(None).cast(data_type) if value is None else F.lit(value)
        for (name, data_type), value in zip(statistics.dtypes, statistics.first())
    }
    return rows.withColumns(literals)


def with_aggregates(
    rows: DataFrame, aggregates: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add per-group aggregates to every row. ``rows`` is read twice, so materialize it first."""
    return with_statistics(rows, _aggregate(rows, aggregates, by), by)


def _aggregate(
    rows: DataFrame, aggregates: Mapping[str, Column], by: Sequence[str]
) -> DataFrame:
    return rows.groupBy(*by).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )


def exact_quantiles(
    rows: DataFrame, quantiles: Mapping[str, Quantile], by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles: one row per group, one column per quantile.

    Spark's ``percentile`` holds every distinct value of a group in one task. For a large group, a
    first pass uses a sketch to find guaranteed lower and upper bounds on the quantile. Clamping
    the column to that bracket preserves the quantile and reduces n values to about sqrt(n)
    distinct ones (two-pass selection, after Munro and Paterson, 1980).

    ``rows`` is read up to three times, so it should be materialized.
    """
    group_sizes = rows.groupBy(*by).count()
    max_size = collect_scalar(group_sizes.agg(F.max("count"))) or 0
    values = {column: F.col(column) for column, _ in quantiles.values()}
    if max_size > SMALL_GROUP_THRESHOLD:
        rows = with_aggregates(
            rows, _quantile_brackets(quantiles, accuracy=8 * math.isqrt(max_size)), by
        )
        values = {column: _clamp_to_brackets(column, quantiles) for column in values}
    aggregates = _quantiles_by_column(
        quantiles, lambda column, probs: F.percentile(values[column], probs)
    )
    return _aggregate(rows, aggregates, by)


def approximate_quantiles(
    rows: DataFrame,
    quantiles: Mapping[str, Quantile],
    by: Sequence[str] = (),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Approximate ``exact_quantiles`` in one pass; each rank is within ``rank_error`` times n."""
    return _aggregate(rows, _approx_quantiles(quantiles, math.ceil(1 / rank_error)), by)


def _quantile_brackets(
    quantiles: Mapping[str, Quantile], accuracy: int
) -> dict[str, Column]:
    """Build lower and upper bounds for each quantile; null (unbounded) for small groups.

    The sketch's rank error is at most n / accuracy. A margin of three times that also covers the
    two ranks lost to rounding and interpolation, provided n is at least twice the accuracy.
    """
    margin = 3 / accuracy
    bounds = {}
    for name, (column, prob) in quantiles.items():
        bounds[f"{name}_floor"] = Quantile(column, max(prob - margin, 0.0))
        bounds[f"{name}_ceiling"] = Quantile(column, min(prob + margin, 1.0))
    return {
        name: F.when(F.count(bounds[name].column) >= 2 * accuracy, estimate)
        for name, estimate in _approx_quantiles(bounds, accuracy).items()
    }


def _clamp_to_brackets(column: str, quantiles: Mapping[str, Quantile]) -> Column:
    """Clamp values of ``column`` outside all brackets to a bracket boundary, preserving order."""
    names = sorted(
        (name for name in quantiles if quantiles[name].column == column),
        key=quantiles.get,
    )
    value = F.col(column)
    brackets = [(F.col(f"{name}_floor"), F.col(f"{name}_ceiling")) for name in names]
    clamped = clamp(value, *brackets[0])
    for lower, upper in brackets[1:]:
        clamped = F.when(value >= lower, F.least(value, upper)).otherwise(clamped)
    return clamped


def _approx_quantiles(
    quantiles: Mapping[str, Quantile], accuracy: int
) -> dict[str, Column]:
    return _quantiles_by_column(
        quantiles, lambda column, probs: F.percentile_approx(column, probs, accuracy)
    )


def _quantiles_by_column(
    quantiles: Mapping[str, Quantile],
    percentile_fn: Callable[[str, list[float]], Column],
) -> dict[str, Column]:
    """Build quantile expressions that share one aggregate per column, so Spark computes it once."""
    probs = {}
    for column, prob in sorted(set(quantiles.values())):
        probs.setdefault(column, []).append(prob)
    quantile_arrays = {column: percentile_fn(column, probs[column]) for column in probs}
    return {
        name: quantile_arrays[column][probs[column].index(prob)]
        for name, (column, prob) in quantiles.items()
    }


def clamp(value: Column, low: Column, high: Column) -> Column:
    """Clamp ``value`` to [low, high]. Null values stay null, and null bounds are ignored."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def _is_empty_range(low: str, high: str) -> str:
    """Return a SQL predicate for a zero-width range, allowing for rounding error, e.g. in means."""
    return f"{high} - {low} <= abs({high}) * {_ROUNDING_TOLERANCE}"


def min_max_scale(column: str, low_column: str, high_column: str) -> Column:
    """Min-max scale ``column``, clamping to [0, 1]. Return 0 if the range has zero width."""
    value, low, high = map(quoted, (column, low_column, high_column))
    return F.expr(f"""
        CASE WHEN {_is_empty_range(low, high)} OR {value} <= {low} THEN 0D
             WHEN {value} >= {high} THEN 1D
             ELSE ({value} - {low}) / ({high} - {low}) END""")


def is_constant(column: str) -> Column:
    """Return an aggregate that checks whether a group's values are equal within rounding error."""
    return F.expr(_is_empty_range(f"min({quoted(column)})", f"max({quoted(column)})"))


def correlation(left: str, right: str) -> Column:
    """Return a Pearson correlation aggregate; null instead of an error for a constant column."""
    r = F.try_divide(F.covar_pop(left, right), F.stddev_pop(left) * F.stddev_pop(right))
    return F.when(
        ~is_constant(left) & ~is_constant(right), clamp(r, F.lit(-1.0), F.lit(1.0))
    )
