"""Read raw inputs from a folder of Parquet tables or original provider files."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketheat import paths
from marketheat.errors import MissingTableError
from marketheat.functions.cleaning import parse_number
from marketheat.functions.columns import column_named
from marketheat.functions.text import parse_delimited_line
from marketheat.operators.ranking import rank_all
from marketheat.runtime import literal_table
from marketheat.sources import layouts
from marketheat.sources.feed_files import (
    HEADER_MARKER,
    stage_as_parquet,
    read_feed_folder,
)
from marketheat.sources.landing import feed_folder
from marketheat.sources.layouts import FeedLayout
from marketheat.sources.panels import CountyFeed, SaleTracker, ZipFeed, require_columns
from marketheat.sources.tables import double_columns_ddl

_ZIP_COLUMNS = (
    "postal_code string, zip_name string, month_date_yyyymm string, "
    f"{double_columns_ddl(layouts.ZIP_MEASURES)}"
)
SCHEMAS = {
    "zip_listings": _ZIP_COLUMNS,
    "listing_releases": f"published_at timestamp, {_ZIP_COLUMNS}",
    "county_listings": (
        "county_fips string, county_name string, month_date_yyyymm string, "
        f"{double_columns_ddl(layouts.LISTING_MEASURES)}"
    ),
    "sale_tracker": (
        "period_end string, period_duration int, region_type string, region string, "
        f"property_type string, {double_columns_ddl(layouts.SALE_MEASURES)}"
    ),
    "macro_catalog": "series_id string, label string, freq string, units string",
    "macro_files": "series_id string, file_text string",
    "hpi_state_lines": "csv_line string",
    "hpi_metro_lines": "csv_line string",
    "acs_payloads": "batch_id bigint, payload string",
    "source_probes": (
        "source_name string, feed string, probed_at timestamp, probe_ok boolean, "
        "has_local boolean, etag string, last_modified string, content_length string"
    ),
    "fetch_states": "state_id bigint, file_text string",
    "source_files": "source_name string, feed string, file_text string",
}

_FEED_LAYOUTS = {
    "zip_listings": layouts.ZIP_HISTORY,
    "county_listings": layouts.COUNTY_HISTORY,
    "sale_tracker": layouts.SALE_TRACKER,
}
_SUFFIXES = (".parquet", ".csv", ".csv.gz", ".tsv", ".tsv.gz", ".json", "")


class Inputs:
    """Reader for an input folder on any file system that Spark supports.

    An input is ``NAME.parquet``, a delimited or JSON file (``NAME.csv``, ``NAME.tsv.gz``, etc.),
    or a folder ``NAME`` of such files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def locate(self, name: str) -> str | None:
        """Return the path of an input, or None if it does not exist."""
        candidates = (f"{self.folder}/{name}{suffix}" for suffix in _SUFFIXES)
        return next(
            (path for path in candidates if paths.exists(self.spark, path)), None
        )

    def has(self, name: str) -> bool:
        return self.locate(name) is not None

    def read(self, name: str) -> DataFrame:
        """Read an input's raw rows. Raises if the input or a required column is missing."""
        df = self._open(name)
        return stage_as_parquet(df, name) if HEADER_MARKER in df.columns else df

    def _open(self, name: str) -> DataFrame:
        path = self.locate(name)
        if path is None:
            raise MissingTableError(f"input {name} not found in {self.folder}")
        if name in _FEED_LAYOUTS:
            return self._read_feed(path, _FEED_LAYOUTS[name])
        if self._holds(path, ".parquet"):
            return _conform_to_schema(self._read_parquet(path), name)
        return self._read_text_input(name, path)

    def read_or_empty(self, name: str) -> DataFrame:
        """Like ``read``, but a missing input returns an empty DataFrame with its declared schema."""
        return (
            self.read(name)
            if self.has(name)
            else literal_table(self.spark, [], SCHEMAS[name])
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream an input's Parquet files, adding the file modification time as ``delivered_at``.

        Each delivery needs a unique file name; overwritten files are not reprocessed.
        """
        path = f"{self.folder}/{name}.parquet"
        if not paths.exists(self.spark, path):
            raise MissingTableError(f"input {name}.parquet not found in {self.folder}")
        if paths.is_file(self.spark, path):
            # The streaming file source accepts a directory or glob, but not a plain file path.
            path = f"{self.folder}/{{{name}.parquet}}"
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        delivered_at = F.col("_metadata.file_modification_time")
        return reader.parquet(path).withColumn("delivered_at", delivered_at)

    @cached_property
    def zips(self) -> ZipFeed:
        """The ZIP listing feed, which is a required input."""
        return ZipFeed(self._open("zip_listings"), self._is_text("zip_listings"))

    @cached_property
    def counties(self) -> CountyFeed:
        """The county listing feed; empty if the input is missing."""
        return CountyFeed(
            self._optional("county_listings"), self._is_text("county_listings")
        )

    @cached_property
    def sales(self) -> SaleTracker:
        """The closed-sales tracker; empty if the input is missing."""
        return SaleTracker(
            self._optional("sale_tracker"), self._is_text("sale_tracker")
        )

    @cached_property
    def releases(self) -> ZipFeed:
        """Successive releases of the ZIP feed, identified by ``published_at``."""
        return ZipFeed(self.read("listing_releases"), self._is_text("listing_releases"))

    def _optional(self, name: str) -> DataFrame:
        return self._open(name) if self.has(name) else self.read_or_empty(name)

    def _holds(self, path: str, suffix: str) -> bool:
        """Return whether ``path`` or the first file in it ends with ``suffix``."""
        return path.endswith(suffix) or paths.first_file(self.spark, path).endswith(
            suffix
        )

    def _is_text(self, name: str) -> bool:
        path = self.locate(name)
        return path is not None and not self._holds(path, ".parquet")

    def _read_parquet(self, path: str) -> DataFrame:
        """Read Parquet, merging schemas for plain folders since their files' columns may differ."""
        return self.spark.read.parquet(path, mergeSchema=not path.endswith(".parquet"))

    def _read_feed(self, path: str, layout: FeedLayout) -> DataFrame:
        """Read a housing feed with its source columns, so missing and extra ones are detectable."""
        if self._holds(path, ".parquet"):
            return self._read_parquet(path)
        if paths.is_file(self.spark, path):
            raw_df = self._read_delimited_file(path)
        else:
            raw_df = read_feed_folder(self.spark, path, layout)
        required = {name.lower() for name in (*layout.required, HEADER_MARKER)}
        extra_columns = [
            name for name in raw_df.columns if name.lower() not in required
        ]
        return raw_df.withColumns(
            {name: parse_number(column_named(name)) for name in extra_columns}
        )

    def _read_delimited_file(self, path: str) -> DataFrame:
        separator = "\t" if path.removesuffix(".gz").endswith(".tsv") else ","
        raw_df = self.spark.read.csv(path, header=True, sep=separator, escape='"')
        if not path.endswith(".gz"):
            return raw_df
        # Gzip is not splittable, so rebalance after decompression to parse in parallel.
        lines = self.spark.read.text(path).filter("trim(value) != ''")
        records = lines.filter(F.monotonically_increasing_id() > 0).hint("rebalance")
        fields = (f"field_{index}" for index in range(len(raw_df.columns)))
        parsed = records.select(
            F.inline(F.array(parse_delimited_line(F.col("value"), fields, separator)))
        )
        return parsed.toDF(*raw_df.columns)

    def _read_text_input(self, name: str, path: str) -> DataFrame:
        if name in ("hpi_state_lines", "hpi_metro_lines"):
            return self.spark.read.text(path).toDF("csv_line")
        if name == "macro_files":
            stem = F.regexp_replace("_metadata.file_name", r"\.csv(\.gz)?$", "")
            return (
                self._whole_files(path)
                .select(stem, "value")
                .toDF("series_id", "file_text")
            )
        if name == "acs_payloads":
            return self._files_by_age(path).toDF("batch_id", "payload")
        if name == "fetch_states":
            return self._files_by_age(path).toDF("state_id", "file_text")
        if self._holds(path, ".json"):
            return self.spark.read.schema(SCHEMAS[name]).json(path)
        raw_df = self.spark.read.csv(path, header=True, enforceSchema=False, escape='"')
        return _conform_to_schema(raw_df, name)

    def _whole_files(self, path: str) -> DataFrame:
        return self.spark.read.text(path, wholetext=True)

    def _files_by_age(self, path: str) -> DataFrame:
        """Read whole files and assign each a unique rank by modification time, then path."""
        sort_columns = ["file_modification_time", "file_path"]
        files = self._whole_files(path).select(
            *(f"_metadata.{name}" for name in sort_columns), "value"
        )
        return rank_all(files, sort_columns).select("position", "value")


class LandedInputs(Inputs):
    """Input reader that takes the housing feeds from the fetch job's landing folder."""

    def __init__(self, inputs: Inputs, landing_folder: str):
        super().__init__(inputs.spark, inputs.folder)
        self.landing_folder = landing_folder

    def locate(self, name: str) -> str | None:
        if name not in _FEED_LAYOUTS:
            return super().locate(name)
        folder = feed_folder(self.landing_folder, _FEED_LAYOUTS[name])
        return folder if paths.exists(self.spark, folder) else None

    def _holds(self, path: str, suffix: str) -> bool:
        """Check a landed feed's suffix against its layout to avoid listing its files."""
        for layout in _FEED_LAYOUTS.values():
            if path == feed_folder(self.landing_folder, layout):
                return layout.suffix.endswith(suffix)
        return super()._holds(path, suffix)


def _conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select an input's declared columns by name and cast them to their declared types."""
    schema = StructType.fromDDL(SCHEMAS[name])
    require_columns(df, schema.names, name)
    return df.selectExpr(
        *(
            f"try_cast({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in schema
        )
    )
