"""Definitions of the intermediate and output tables in the results folder."""

from typing import Self

from pyspark.sql import SparkSession

from marketheat.runtime import new_scratch_path
from marketheat.sources.census import VARIABLES
from marketheat.sources.layouts import LISTING_MEASURES, SALE_MEASURES, ZIP_MEASURES
from marketheat.sources.report import Report
from marketheat.sources.tables import (
    BucketedTable,
    KeyedTable,
    Table,
    double_columns_ddl,
)

_VERSION_COLUMNS = (
    "etag string, last_modified string, content_length string, fetched_at timestamp"
)
_DELIVERY_COLUMNS = (
    "accepted_run int, size_bytes bigint, modified_at timestamp, digest string"
)
_FORECAST_COLUMNS = double_columns_ddl(["yhat", "yhat_lower", "yhat_upper"])
_SNAPSHOT_SCHEMA = (
    f"data_through date, zip string, zip_name string, {double_columns_ddl(LISTING_MEASURES)}, "
    f"heat_score double, snapshot_at timestamp"
)


class _TableDescriptor:
    """Descriptor for a table in the results folder, stored under the attribute's name."""

    def __init__(
        self,
        schema: str | None = None,
        *partition_by: str,
        kind: type[Table] = Table,
        **options,
    ):
        self._kind = kind
        self._options = {"schema": schema, **options}
        if partition_by:
            self._options["partition_by"] = partition_by

    def __set_name__(self, owner: type, name: str) -> None:
        self._name = name

    def __get__(self, results: "Results | None", owner: type) -> Table | Self:
        if results is None:
            return self
        return self._kind(
            results.spark, f"{results.folder}/{self._name}", **self._options
        )


def _declare_keyed_table(schema: str, **options) -> _TableDescriptor:
    """Declare a table that uses its first column as the upsert key."""
    return _TableDescriptor(schema, kind=KeyedTable, key=schema.split()[0], **options)


def _declare_bucketed_table(schema: str) -> _TableDescriptor:
    """Declare a table bucketed by its first column for joins and lookups."""
    return _TableDescriptor(schema, kind=BucketedTable, lookup_key=schema.split()[0])


class Results:
    """The tables in a results folder. Accessing a table attribute neither reads nor creates it."""

    fetch_state = _declare_keyed_table(f"source_name string, {_VERSION_COLUMNS}")
    fetch_outcomes = _TableDescriptor(
        f"source_name string, feed string, outcome string, reason string, {_VERSION_COLUMNS}, "
        "bytes_fetched bigint"
    )
    # Losing a version record only causes its source file to be treated as new.
    delivery_state = _declare_keyed_table(
        f"source_name string, feed string, {_DELIVERY_COLUMNS}", is_expendable=True
    )
    delivery_outcomes = _TableDescriptor(
        f"run int, source_name string, feed string, outcome string, reason string, {_DELIVERY_COLUMNS}"
    )
    macro_series = _TableDescriptor(
        "series_id string, date date, value double, label string, freq string, units string, "
        "fetched_at timestamp"
    )
    price_index = _TableDescriptor(
        "level string, place string, place_id string, year bigint, quarter bigint, period date, "
        "hpi double, yoy_pct double"
    )
    demographics = _TableDescriptor(
        f"zip string, {double_columns_ddl(VARIABLES.values())}, homeownership_rate double"
    )
    # The panels have no declared schema because they keep any additional metrics in their feeds.
    zip_panel = _TableDescriptor(lookup_key="zip")
    county_panel = _TableDescriptor(lookup_key="county_fips")

    clean_zip_panel = _TableDescriptor(
        f"zip string, zip_name string, period date, {double_columns_ddl(ZIP_MEASURES)}",
        lookup_key="zip",
    )
    clean_county_panel = _TableDescriptor(
        f"county_fips string, county_name string, period date, {double_columns_ddl(LISTING_MEASURES)}",
        lookup_key="county_fips",
    )
    quarantine = _TableDescriptor(
        "panel string, verdict string, delivered_code string, delivered_month string, "
        f"code string, name string, period date, {double_columns_ddl(ZIP_MEASURES)}"
    )
    feed_faults = _TableDescriptor()
    revision_log = _TableDescriptor(lookup_key="zip")

    market_scores = _declare_bucketed_table(
        f"zip string, zip_name string, {double_columns_ddl(ZIP_MEASURES)}, data_months bigint, "
        "heat_score double, cluster_id bigint, cluster_label string"
    )
    county_scores = _TableDescriptor(
        f"county_fips string, county_name string, {double_columns_ddl(LISTING_MEASURES)}, "
        "data_months bigint, heat_score double"
    )
    sale_scores = _declare_bucketed_table(
        f"zip string, {double_columns_ddl(SALE_MEASURES)}, data_periods bigint, heat_score double"
    )
    run_metadata = _TableDescriptor(
        "data_through date, lookback_months int, generated_at timestamp"
    )
    # Each data month occupies one numbered slot partition, which is reused once that month expires.
    score_history = _TableDescriptor(_SNAPSHOT_SCHEMA, "slot")
    forecasts = _TableDescriptor(
        f"zip string, ds date, {_FORECAST_COLUMNS}, is_forecast boolean"
    )
    backtest = _TableDescriptor(
        f"zip string, ds date, actual double, {_FORECAST_COLUMNS}, abs_pct_error double"
    )
    model_comparison = _declare_bucketed_table(
        "zip string, months_tested bigint, flat_mape_pct double, drift_mape_pct double, "
        "trend_mape_pct double, best_model string"
    )
    band_coverage = _TableDescriptor()
    band_comparison = _TableDescriptor()
    rolling_backtest = _TableDescriptor()
    forecast_tuning = _TableDescriptor()
    heat_forward_growth = _TableDescriptor()
    weight_fits = _TableDescriptor()
    heat_weights = _TableDescriptor("feature string, weight double, data_through date")
    tier_model = _TableDescriptor()
    tier_history = _TableDescriptor(lookup_key="zip")
    tier_moves = _TableDescriptor()
    run_summary = _TableDescriptor(
        "stage string, status string, row_count bigint, error string, finished_at timestamp"
    )

    scorecard = _TableDescriptor(
        "zip string, zip_name string, heat_score double, position bigint, cluster_label string, "
        "sale_score double, score_diff double, correlation double, forecast_through date, "
        "change_pct double, months_tested bigint, mape_pct double"
    )
    provider_pairs = _TableDescriptor()
    provider_correlation = _TableDescriptor()
    provider_disagreement = _TableDescriptor()
    watchlist_paths = _TableDescriptor(
        f"zip string, ds date, market string, is_forecast boolean, actual double, {_FORECAST_COLUMNS}, "
        "change_pct double, position int"
    )
    watchlist_matrix = _TableDescriptor()
    watchlist_changes = _TableDescriptor()
    seasonal_overlay = _TableDescriptor()
    seasonal_patterns = _TableDescriptor()
    deep_dive = _TableDescriptor(
        "zip string, metric string, ds date, y double, prev_year double, yoy_delta double, "
        f"yoy_pct double, {_FORECAST_COLUMNS}, is_forecast boolean"
    )

    current_scores = _TableDescriptor(_SNAPSHOT_SCHEMA)
    merged_panel = _TableDescriptor(
        f"zip string, period date, {double_columns_ddl(ZIP_MEASURES)}, first_published_at timestamp, "
        "published_at timestamp",
        "period",
    )
    intake_files = _declare_keyed_table(
        "source_name string, feed string, accepted boolean, missing_columns string, "
        "records bigint, bytes_accepted bigint"
    )
    intake_totals = _TableDescriptor(
        "feed string, accepted bigint, rejected bigint, records bigint, bytes_accepted bigint"
    )
    macro_latest = _declare_keyed_table(
        "series_id string, label string, freq string, units string, date date, value double, "
        "change double, change_1y double"
    )

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.landing_folder = f"{self.folder}/landing"
        self.report = Report(self.table("report", None, "section"))

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Return an empty ``Results`` in the session's shared scratch space."""
        return cls(spark, new_scratch_path(spark, "results"))

    def table(self, name: str, schema: str | None = None, *partition_by: str) -> Table:
        """Return a handle to the named table in this folder."""
        return Table(self.spark, f"{self.folder}/{name}", schema, partition_by)

    def keyed_table(self, name: str, schema: str) -> KeyedTable:
        """Return a handle to the named table in this folder, keyed by its first column."""
        return KeyedTable(
            self.spark, f"{self.folder}/{name}", schema, key=schema.split()[0]
        )
