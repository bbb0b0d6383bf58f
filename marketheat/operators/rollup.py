"""Trailing-window rollups that aggregate a panel to one row of averages per market."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketheat.functions.dates import month_index
from marketheat.sources.layouts import SALE_MEASURES
from marketheat.sources.panels import ListingFeed, SaleTracker

_LONGEST_MONTH_DAYS = 31


def min_required_months(lookback: int) -> int:
    """Return the months of data required for a rollup, allowing one missing month."""
    return max(1, lookback - 1)


def measure_totals(measures: Sequence[str]) -> list[Column]:
    """Return sum and non-null count aggregates for each measure, used to compute means."""
    templates = ("sum({0}) AS {0}_sum", "count({0}) AS {0}_n")
    return [
        F.expr(template.format(name)) for name in measures for template in templates
    ]


def roll_up_listings(
    feed: ListingFeed, lookback: int, include_name: bool = True
) -> DataFrame:
    """Roll up the feed's latest ``lookback`` months for each ZIP or county with enough coverage."""
    rollup = Rollup(feed.measures, feed.name if include_name else None, lookback)
    return rollup.covered_markets(feed.trailing(lookback), [feed.key])


def roll_up_sales(tracker: SaleTracker, lookback: int) -> DataFrame:
    """Roll up closed sales by ZIP. One period is enough, since each spans multiple months."""
    day_bitset = _bitset_words_sql("_day", _LONGEST_MONTH_DAYS * lookback)
    return (
        tracker.trailing(lookback)
        .withColumn("_day", F.unix_date("period"))
        .groupBy("zip")
        .agg(
            *(F.avg(measure).alias(measure) for measure in SALE_MEASURES),
            _count_bits(day_bitset).alias("data_periods"),
        )
    )


@dataclass(frozen=True)
class Rollup:
    """Aggregate each market's latest ``name`` (optional), mean ``measures`` and month count.

    Spark needs a sort-based aggregate to take the maximum of strings. Raw rows are therefore
    hash-aggregated first, with the name in the grouping key, and only the much smaller subtotals
    are sorted or replicated across windows. This also keeps skewed keys from adding cost.
    """

    measures: Sequence[str]
    name: str | None
    lookback: int

    def covered_markets(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Roll up ``rows`` by ``keys``, keeping groups with enough months of data."""
        return self.covered(self.combine(self.subtotals(rows, keys), keys))

    def from_monthly_totals(self, totals: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute ``covered_markets`` from pre-aggregated, per-period ``measure_totals``."""
        month_bits = map(F.expr, _bitset_words_sql("last_month", self.lookback))
        monthly = totals.dropna(subset=keys).withColumn(
            "last_month", month_index(F.col("period"))
        )
        subtotals = monthly.withColumns(dict(zip(self._month_words, month_bits)))
        return self.covered(self.combine(subtotals, keys))

    def covered(self, markets: DataFrame) -> DataFrame:
        return markets.filter(
            F.col("data_months") >= min_required_months(self.lookback)
        )

    def subtotals(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute sums, counts and a bitset of observed months, grouped by ``keys`` and name."""
        month_words = zip(_bitset_words_sql("_month", self.lookback), self._month_words)
        bitset_aggs = (
            F.expr(f"bit_or({word_sql}) AS {alias}") for word_sql, alias in month_words
        )
        return (
            rows.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
            .withColumn("_month", month_index(F.col("period")))
            .groupBy(*keys, *self._names)
            .agg(
                F.max("_month").alias("last_month"),
                *measure_totals(self.measures),
                *bitset_aggs,
            )
        )

    def combine(self, subtotals: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Merge subtotals by ``keys``. Each group must span at most ``lookback`` months."""
        agg_exprs = [
            *(
                f"max(if({name} IS NULL, NULL, struct(last_month, {name}))).{name} AS {name}"
                for name in self._names
            ),
            *(
                f"try_divide(sum({name}_sum), sum({name}_n)) AS {name}"
                for name in self.measures
            ),
        ]
        month_count = _count_bits(self._month_words).alias("data_months")
        return subtotals.groupBy(*keys).agg(*map(F.expr, agg_exprs), month_count)

    @property
    def _names(self) -> list[str]:
        return [self.name] if self.name else []

    @property
    def _month_words(self) -> list[str]:
        return [f"months_{i}" for i in range(math.ceil(self.lookback / 64))]


def _bitset_words_sql(column: str, span: int) -> list[str]:
    """Return SQL for each 64-bit word of a bitset covering ``span`` consecutive integers.

    Used for distinct counts: ``count_distinct`` would need a second shuffle, and ``collect_set``
    would disable whole-stage code generation for the aggregation.
    """
    num_words = math.ceil(span / 64)
    mask = f"shiftleft(1L, pmod({column}, 64))"
    return [
        f"if(pmod({column}, {64 * num_words}) div 64 = {i}, {mask}, 0L)"
        for i in range(num_words)
    ]


def _count_bits(words: Sequence[str]) -> Column:
    """Return an aggregate that counts the set bits in the union of a group's bitsets."""
    return F.expr(" + ".join(f"bit_count(bit_or({word}))" for word in words)).cast(
        "bigint"
    )
