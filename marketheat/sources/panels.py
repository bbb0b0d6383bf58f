"""Convert the housing feeds to typed market-by-period panels.

Each feed keeps its raw DataFrame because only predicates on stored columns can be pushed down to
skip files and row groups. Date range and market filters are therefore applied to the raw columns.
Text feeds are parsed once and staged as Parquet with only the requested columns.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from marketheat.errors import MissingColumnsError
from marketheat.functions import cleaning
from marketheat.functions.columns import column_named, pushdown_barrier
from marketheat.functions.dates import date_literal, subtract_months
from marketheat.runtime import materialize_as_parquet, collect_scalar
from marketheat.sources import layouts
from marketheat.sources.feed_files import stage_as_parquet
from marketheat.sources.layouts import MONTH_COLUMN

# Source metadata columns, passed through to the panel when present in the feed.
_PROVENANCE_COLUMNS = ("source_name", "published_at")

# Filter values for the sale tracker rows that cover an entire ZIP market.
ZIP_REGION_TYPE = "zip code"
ALL_PROPERTY_TYPES = "All Residential"


def require_columns(df: DataFrame, required: Iterable[str], source: str) -> None:
    """Raise ``MissingColumnsError`` listing any ``required`` columns missing from ``df``."""
    missing = set(required) - set(df.columns)
    if missing:
        raise MissingColumnsError(source, missing)


def _cast_to_string(name: str) -> Column:
    return F.col(name).cast("string")


def _cast_measures(raw_df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Cast numeric or string measure columns to doubles, with non-finite values as null."""

    def cast_measure(name: str) -> Column:
        if isinstance(raw_df.schema[name].dataType, StringType):
            return cleaning.parse_number(column_named(name))
        return cleaning.finite_or_null(name)

    return [cast_measure(name).alias(name) for name in names]


def _provenance_columns(raw_df: DataFrame) -> list[str]:
    return [name for name in _PROVENANCE_COLUMNS if name in raw_df.columns]


def _parse_distinct_periods(
    raw_df: DataFrame, name: str, parse: Callable[[Column], Column]
) -> DataFrame:
    """Parse each distinct value of column ``name`` once into ``period``, dropping invalid ones."""
    distinct_df = raw_df.select(name).distinct()
    return distinct_df.select(
        pushdown_barrier(parse(_cast_to_string(name))).alias("period")
    ).dropna()


class ListingFeed(ABC):
    """Base class for monthly listing feeds. Subclasses define the geographic level."""

    layout: layouts.FeedLayout
    raw_key: str
    key: str
    name: str
    measures: tuple[str, ...]

    def __init__(self, raw_df: DataFrame, is_text: bool = False):
        require_columns(raw_df, self.layout.required, self.layout.name)
        self.raw, self._is_text = raw_df, is_text

    @cached_property
    def _standard(self) -> DataFrame:
        columns = [*_provenance_columns(self.raw), *self.layout.required]
        return (
            stage_as_parquet(self.raw, self.layout.name, columns)
            if self._is_text
            else self.raw
        )

    @cached_property
    def _whole(self) -> DataFrame:
        return (
            stage_as_parquet(self.raw, self.layout.name) if self._is_text else self.raw
        )

    def _holding(self, measures: Sequence[str] | None) -> DataFrame:
        return (
            self._standard if set(measures or ()) <= set(self.measures) else self._whole
        )

    @abstractmethod
    def _code(self) -> Column:
        """Return the expression that derives the market code from a raw row."""

    def _typed(
        self, raw_df: DataFrame, measures: Sequence[str] | None, *extra_columns: Column
    ) -> DataFrame:
        measures = self.measures if measures is None else measures
        require_columns(self.raw, measures, self.layout.name)
        return raw_df.select(
            *_provenance_columns(self.raw),
            self._code().alias(self.key),
            cleaning.null_if_empty(_cast_to_string(self.name)).alias(self.name),
            cleaning.parse_month(_cast_to_string(MONTH_COLUMN)).alias("period"),
            *_cast_measures(self.raw, measures),
            *extra_columns,
        )

    @property
    def metrics(self) -> tuple[str, ...]:
        """The standard measures, followed by any additional numeric columns in the feed."""
        extra_metrics = (
            field.name
            for field in self.raw.schema
            if isinstance(field.dataType, NumericType)
            and field.name not in self.layout.required
        )
        return (*self.measures, *extra_metrics)

    def panel(self, measures: Sequence[str] | None = None) -> DataFrame:
        """Return one typed row per feed row, keeping duplicates. Invalid values become null."""
        return self._typed(self._holding(measures), measures)

    def panel_with_originals(self) -> DataFrame:
        """Return the panel with the raw values in ``delivered_code`` and ``delivered_month``."""
        code = _cast_to_string(self.raw_key)
        month = _cast_to_string(MONTH_COLUMN)
        raw_columns = code.alias("delivered_code"), month.alias("delivered_month")
        return self._typed(self._standard, None, *raw_columns)

    @cached_property
    def periods(self) -> list[date]:
        """The distinct calendar months in the feed, in descending order."""
        months_df = _parse_distinct_periods(
            self._standard, MONTH_COLUMN, cleaning.parse_month
        )
        return sorted({row.period for row in months_df.collect()}, reverse=True)

    @property
    def newest_period(self) -> date | None:
        return next(iter(self.periods), None)

    def since(self, start_month: date | None) -> DataFrame:
        """Return the panel rows from ``start_month`` onward, or an empty panel if it is None."""
        if start_month is None:
            return self.panel().limit(0)
        raw_df = self._standard.filter(
            F.col(MONTH_COLUMN) >= f"{start_month.year:04}{start_month.month:02}"
        )
        return self._typed(raw_df, None).filter(F.col("period").isNotNull())

    def trailing(self, months: int) -> DataFrame:
        """Return the panel rows for ``months`` calendar months, ending at the feed's latest one."""
        latest_period = self.newest_period
        return self.since(latest_period and subtract_months(latest_period, months - 1))


class ZipFeed(ListingFeed):
    """ZIP-level listing feed. Codes are left-padded to restore missing leading zeros."""

    layout = layouts.ZIP_HISTORY
    raw_key = "postal_code"
    key = "zip"
    name = "zip_name"
    measures = layouts.ZIP_MEASURES

    def _code(self) -> Column:
        return cleaning.pad_zip(_cast_to_string("postal_code"))

    def of_markets(
        self, zips: Iterable[str], measures: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the panel rows for a short list of ZIPs, with or without leading zeros."""
        variants = sorted(
            {variant for code in zips for variant in _zip_code_variants(code)}
        )
        raw_df = self._holding(measures).filter(
            _cast_to_string("postal_code").isin(variants)
        )
        return self._typed(raw_df, measures)


def _zip_code_variants(code: str) -> list[str]:
    """Return every raw code that zero-pads to the same ZIP as ``code``."""
    padded = code.rjust(cleaning.ZIP_LENGTH, "0")
    suffixes = (padded[start:] for start in range(cleaning.ZIP_LENGTH))
    return [
        suffix
        for suffix in suffixes
        if suffix.rjust(cleaning.ZIP_LENGTH, "0") == padded
    ]


class CountyFeed(ListingFeed):
    """County-level listing feed. FIPS codes are compared as is, without padding."""

    layout = layouts.COUNTY_HISTORY
    raw_key = key = "county_fips"
    name = "county_name"
    measures = layouts.LISTING_MEASURES

    def _code(self) -> Column:
        return cleaning.null_if_empty(_cast_to_string("county_fips"))


class SaleTracker:
    """Closed sales feed from a second provider, by region, property type and period."""

    def __init__(self, raw_df: DataFrame, is_text: bool = False):
        raw_df = raw_df.toDF(*(name.lower() for name in raw_df.columns))
        require_columns(raw_df, layouts.SALE_COLUMNS, layouts.SALE_TRACKER.name)
        self.raw = raw_df.filter(
            (F.col("region_type") == ZIP_REGION_TYPE)
            & (F.col("property_type") == ALL_PROPERTY_TYPES)
        )
        if is_text:
            self.raw = materialize_as_parquet(
                self.raw.select(*layouts.SALE_COLUMNS), layouts.SALE_TRACKER.name
            )

    def _typed(self, raw_df: DataFrame) -> DataFrame:
        return raw_df.select(
            *_provenance_columns(self.raw),
            cleaning.zip_in_label(_cast_to_string("region")).alias("zip"),
            cleaning.parse_date(_cast_to_string("period_end")).alias("period"),
            *_cast_measures(self.raw, layouts.SALE_MEASURES),
        ).dropna(subset=["zip", "period"])

    def panel(self) -> DataFrame:
        """Return the ZIP-level, all-residential rows that have a valid ZIP code and date."""
        return self._typed(self.raw)

    @cached_property
    def newest_period(self) -> date | None:
        has_zip = cleaning.zip_in_label(_cast_to_string("region")).isNotNull()
        periods_df = _parse_distinct_periods(
            self.raw.filter(has_zip), "period_end", cleaning.parse_date
        )
        return collect_scalar(periods_df.agg(F.max("period")))

    def trailing(self, months: int) -> DataFrame:
        """Return the panel rows within ``months - 1`` calendar months of the latest period."""
        if self.newest_period is None:
            return self.panel().limit(0)
        start_date = date_literal(subtract_months(self.newest_period, months - 1))
        return self._typed(
            self.raw.filter(F.col("period_end") >= start_date.cast("string"))
        )
