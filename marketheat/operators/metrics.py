"""Metrics for job logs, observed during the write to avoid an extra pass over the data."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F


class CategoryMetrics:
    """Row counts and additional ``metrics`` for a small set of known values of a column.

    Each metric is a pair of an aggregate function and its input expression.
    """

    def __init__(
        self, column: str, values: Sequence[str], **metrics: tuple[Callable, Column]
    ):
        self._observation = Observation()
        self._groups = []
        for value in values:
            is_member = F.col(column) == value
            aggs = (
                fn(F.when(is_member, expr)).alias(name)
                for name, (fn, expr) in metrics.items()
            )
            self._groups.append(
                F.struct(F.count_if(is_member).alias("rows"), *aggs).alias(value)
            )

    def watch(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with the observation attached; its first action collects the metrics."""
        return df.observe(self._observation, *self._groups)

    def groups(self) -> dict[str, Row]:
        """Return ``rows`` and the metrics for each value that occurred. Call after the action."""
        return {
            value: group for value, group in self._observation.get.items() if group.rows
        }
