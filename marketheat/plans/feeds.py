"""Queries that load and profile the housing feeds."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketheat.jobs.audit import log_revisions, quarantine_feeds
from marketheat.jobs.ingest import write_panel
from marketheat.operators import profiles
from marketheat.operators.revisions import revisions_by_release
from marketheat.sources import layouts
from marketheat.sources.feed_files import audit_headers, read_feed_files
from marketheat.sources.inputs import Inputs
from marketheat.sources.landing import feed_folder, land_files, require_landed
from marketheat.sources.panels import CountyFeed, ListingFeed, SaleTracker, ZipFeed
from marketheat.sources.results import Results
from marketheat.sources.tables import Table


def zip_panel_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ZIP listing feed into a typed panel table by market and month."""
    return _materialize_panel(
        Inputs(spark, folder).zips, Results.scratch(spark).zip_panel
    )


def county_panel_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the county listing feed into a typed panel table by county and month."""
    return _materialize_panel(
        Inputs(spark, folder).counties, Results.scratch(spark).county_panel
    )


def _materialize_panel(feed: ListingFeed, table: Table) -> DataFrame:
    return write_panel(feed, table).select(
        feed.key, feed.name, "period", *feed.measures
    )


def sale_panel_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sale tracker's ZIP-level, all-residential rows with a valid ZIP and date."""
    return Inputs(spark, folder).sales.panel()


def header_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each downloaded file's header and list any missing required columns."""
    audited = audit_headers(Inputs(spark, folder).read("source_files"))
    return audited.select("source_name", "feed", "is_valid", "missing_columns")


def listing_files_read(spark: SparkSession, folder: str) -> DataFrame:
    """Land the downloaded ZIP listing files as CSV and read them into one typed panel."""
    return ZipFeed(_read_landed_records(spark, folder, layouts.ZIP_HISTORY)).panel()


def county_files_read(spark: SparkSession, folder: str) -> DataFrame:
    """Land the downloaded county listing files as CSV and read them into one typed panel."""
    return CountyFeed(
        _read_landed_records(spark, folder, layouts.COUNTY_HISTORY)
    ).panel()


def tracker_files_read(spark: SparkSession, folder: str) -> DataFrame:
    """Land the downloaded sale tracker files as gzip and read them into one typed panel."""
    return SaleTracker(
        _read_landed_records(spark, folder, layouts.SALE_TRACKER)
    ).panel()


def _read_landed_records(
    spark: SparkSession, folder: str, layout: layouts.FeedLayout
) -> DataFrame:
    files = (
        Inputs(spark, folder).read("source_files").filter(F.col("feed") == layout.name)
    )
    landing_folder = Results.scratch(spark).landing_folder
    landing_results = land_files(audit_headers(files), landing_folder)
    require_landed(landing_results)
    return read_feed_files(
        spark, feed_folder(landing_folder, layout), layout, landing_results
    )


def panel_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each panel's row count, market count and date range. Counties are counted by name."""
    inputs = Inputs(spark, folder)
    panel_profiles = [
        profiles.profile_panel(inputs.zips.panel([]), "zip", "zip"),
        profiles.profile_panel(inputs.counties.panel([]), "county", "county_name"),
        profiles.profile_panel(inputs.sales.panel(), "sale", "zip"),
    ]
    return reduce(DataFrame.unionByName, panel_profiles)


def metric_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """List the available metrics: the ZIP feed's numeric columns that have non-null values."""
    feed = Inputs(spark, folder).zips
    return profiles.count_non_null_metrics(feed.panel(feed.metrics), feed.metrics)


def monthly_profile_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the ZIP feed in one pass: row count, market count and price quartiles per month."""
    return profiles.profile_months_approx(
        Inputs(spark, folder).zips.panel([layouts.PRICE])
    )


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Run the validation job, counting invalid rows and gaps in valid data per ZIP and county."""
    return quarantine_feeds(Inputs(spark, folder), Results.scratch(spark))


def release_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return every value a release added, dropped or revised for a previously published month."""
    return log_revisions(Inputs(spark, folder).releases, Results.scratch(spark))


def revision_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the count and size of revisions by release and measure."""
    return revisions_by_release(release_revisions(spark, folder))
