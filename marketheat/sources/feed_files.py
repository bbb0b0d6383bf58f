"""Validate and read delimited feed files whose column order varies from file to file."""

import logging
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from functools import cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketheat import paths
from marketheat.errors import MissingColumnsError
from marketheat.functions.columns import pushdown_barrier
from marketheat.functions.text import (
    parse_header,
    extract_header,
    parse_delimited_line,
    strip_carriage_return,
)
from marketheat.runtime import (
    materialize_as_parquet,
    broadcast_if_small,
    literal_table,
    materialize,
    register_module_by_value,
)
from marketheat.sources.files import read_first_line, open_folder
from marketheat.sources.layouts import LAYOUTS, FeedLayout
from marketheat.sources.scans import coalesce_small_files

register_module_by_value(__name__)

log = logging.getLogger(__name__)

# Marker column holding the file path on lines that match their file's header.
HEADER_MARKER = "_header_of"
# Codecs with Hadoop-specific framing, which only Spark's readers can decompress.
_HADOOP_CODECS = (".deflate", ".lz4", ".snappy")


def _missing_required_columns(column_names: Column, layout: FeedLayout) -> Column:
    return F.array_except(F.lit(sorted(layout.required)), column_names)


def missing_columns(header: Column) -> Column:
    """Return the required columns of the row's ``feed`` that the header lacks, comma-separated.

    Matching ignores order and extra columns but is case- and whitespace-sensitive. Unknown feeds
    have no required columns.
    """
    missing_by_feed = [
        F.when(
            F.col("feed") == layout.name,
            _missing_required_columns(parse_header(header, layout.separator), layout),
        )
        for layout in LAYOUTS
    ]
    return F.concat_ws(",", *missing_by_feed)


def audit_headers(files: DataFrame) -> DataFrame:
    """Add ``is_valid`` and ``missing_columns`` based on each row's ``feed`` and ``file_text``."""
    header = extract_header(F.coalesce("file_text", F.lit("")))
    return files.withColumn("missing_columns", missing_columns(header)).withColumn(
        "is_valid", F.col("missing_columns") == ""
    )


def read_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``header`` of each non-empty ``file`` under ``folder``, recursively.

    Tasks read and decompress only the start of each file. Falls back to a Spark scan if the file
    system or a compression codec is supported only by Spark.
    """
    folder = paths.qualified(spark, folder)
    listing = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    files = coalesce_small_files(
        listing, F.col("_metadata.file_path").alias("file"), "path"
    )
    headers = materialize(
        files.mapInArrow(
            partial(_read_first_lines, folder), "file string, header binary"
        )
    )
    if not headers.filter(F.col("header").isNull()).count():
        return headers.withColumn("header", F.col("header").cast("string"))
    log.info(
        "Some files in %s cannot be opened directly; scanning for their headers", folder
    )
    first_split_lines = _read_lines(spark, folder).filter("in_first_split")
    numbered_lines = first_split_lines.withColumn(
        "order", F.monotonically_increasing_id()
    )
    return numbered_lines.groupBy("file").agg(F.min_by("line", "order").alias("header"))


def read_feed_files(
    spark: SparkSession,
    folder: str,
    layout: FeedLayout,
    sources: DataFrame | None = None,
) -> DataFrame:
    """Read the required columns of all records in ``folder`` as strings, adding ``source_name``.

    Files missing required columns are rejected with a warning; raises if all files are rejected.
    ``sources`` maps ``file_name`` to ``source_name``, which otherwise defaults to the file name.
    """
    if not paths.exists(spark, folder):
        schema = ", ".join(
            f"{name} string" for name in ("source_name", *layout.required)
        )
        return literal_table(spark, [], schema)
    headers = broadcast_if_small(
        _resolve_headers(read_headers(spark, folder), layout, sources)
    )
    _check_headers(headers, folder, strict=False)
    valid_headers = headers.filter(F.size("missing") == 0)
    return stage_as_parquet(
        _parse_records(
            _read_lines(spark, folder), valid_headers, layout, layout.required
        ),
        layout.name,
    )


def read_feed_folder(spark: SparkSession, folder: str, layout: FeedLayout) -> DataFrame:
    """Read all files under ``folder`` as one feed, with the union of their columns as strings.

    Only headers are read eagerly; pass the needed columns to ``stage_as_parquet``. Raises if any
    file lacks a required column, since dropping a region would shift every score.
    """
    headers = broadcast_if_small(
        _resolve_headers(read_headers(spark, folder), layout, None)
    )
    _check_headers(headers, folder, strict=True)
    header_columns = sorted(
        name for [name] in headers.select(F.explode("names")).distinct().collect()
    )
    # Deduplicate ignoring case, because Spark column names are case-insensitive.
    column_names = {}
    for name in filter(None, [*layout.required, *header_columns]):
        column_names.setdefault(name.lower(), name)
    return _parse_records(
        _read_lines(spark, folder), headers, layout, [*column_names.values()]
    ).drop("source_name")


def stage_as_parquet(
    df: DataFrame, purpose: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Stage a text feed's ``columns`` (all by default) as Parquet in a single pass.

    Line numbers are unstable when executor loss changes the file splits, so header lines are
    marked by content instead. One marked line per file is dropped after staging.
    """
    marker_columns = [HEADER_MARKER] * (HEADER_MARKER in df.columns)
    staged = materialize_as_parquet(
        df if columns is None else df.select(*columns, *marker_columns), purpose
    )
    if not marker_columns:
        return staged
    matches_header = F.col(HEADER_MARKER).isNotNull()
    records = staged.filter(~matches_header)
    headers = staged.filter(matches_header)
    if headers.groupBy(HEADER_MARKER).count().filter("count > 1").count():
        records = records.union(materialize(headers.exceptAll(headers.distinct())))
    return records.drop(HEADER_MARKER)


def _read_first_lines(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each non-empty file's first line, or null if the file cannot be read directly."""
    open_folder_cached = cache(partial(open_folder, folder))
    for batch in batches:
        headers = {}
        for file, path in zip(*batch.to_pydict().values()):
            headers[file] = None
            if not path.endswith(_HADOOP_CODECS):
                with suppress(OSError, pa.ArrowException):
                    file_system, root = open_folder_cached()
                    headers[file] = read_first_line(
                        file_system, root + path.removeprefix(folder)
                    )
                    if headers[file] is None:
                        del headers[file]
        columns = [
            pa.array(list(headers), pa.string()),
            pa.array(headers.values(), pa.binary()),
        ]
        yield pa.record_batch(columns, ["file", "header"])


def _read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read files as raw lines, since Spark's CSV source would apply one header to all of them."""
    return coalesce_small_files(
        spark.read.text(folder, lineSep="\n", recursiveFileLookup=True),
        F.col("_metadata.file_path").alias("file"),
        (F.col("_metadata.file_block_start") == 0).alias("in_first_split"),
        strip_carriage_return(F.col("value")).alias("line"),
    )


def _parse_records(
    lines: DataFrame,
    headers: DataFrame,
    layout: FeedLayout,
    column_names: Sequence[str],
) -> DataFrame:
    """Parse non-empty lines into ``column_names`` (null if absent), keeping the source name."""
    raw_positions = F.transform(
        F.lit(list(column_names)), lambda name: F.array_position("names", name)
    )
    positions = F.transform(raw_positions, lambda pos: F.when(pos > 0, pos.cast("int")))
    headers = headers.withColumn("positions", positions)
    num_fields, has_gzip_files = headers.agg(
        F.max(F.array_max("positions")), F.bool_or(F.col("file").endswith(".gz"))
    ).first()
    line = F.col("line")
    header_marker = F.when(line == F.col("header"), F.col("file")).alias(HEADER_MARKER)
    records = lines.filter(line != "").join(headers, "file")
    records = records.select("source_name", "positions", line, header_marker)
    if has_gzip_files:
        # Gzip is not splittable, so rebalance after decompression to parse in parallel.
        records = records.hint("rebalance")
    fields = (f"field_{index}" for index in range(num_fields or 1))
    values = [
        F.try_element_at("fields", F.col("positions")[index]).alias(name)
        for index, name in enumerate(column_names)
    ]
    return (
        records.withColumn(
            "record",
            pushdown_barrier(parse_delimited_line(line, fields, layout.separator)),
        )
        .withColumn("fields", F.array("record.*"))
        .select("source_name", *values, HEADER_MARKER)
    )


def _resolve_headers(
    headers: DataFrame, layout: FeedLayout, sources: DataFrame | None
) -> DataFrame:
    """Add each file's source name, column ``names`` and ``missing`` required columns."""
    headers = headers.withColumn("file_name", F.substring_index("file", "/", -1))
    if sources is None:
        headers = headers.withColumn("source_name", F.col("file_name"))
    else:
        headers = headers.join(
            sources.select("file_name", "source_name"), "file_name", "left"
        )
    return headers.withColumn(
        "names", parse_header(F.col("header"), layout.separator)
    ).select(
        "file",
        F.coalesce("source_name", "file_name").alias("source_name"),
        "header",
        "names",
        _missing_required_columns(F.col("names"), layout).alias("missing"),
    )


def _check_headers(headers: DataFrame, folder: str, strict: bool) -> None:
    is_rejected = F.size("missing") > 0
    file_count, rejected_count, example = headers.agg(
        F.count("*"),
        F.count_if(is_rejected),
        F.min(F.when(is_rejected, F.struct("source_name", "missing"))),
    ).first()
    if rejected_count and (strict or rejected_count == file_count):
        raise MissingColumnsError(f"{example.source_name} in {folder}", example.missing)
    if rejected_count:
        log.warning(
            "Refused %d of %d files in %s; for one, %s lacks %s",
            rejected_count,
            file_count,
            folder,
            example.source_name,
            ", ".join(example.missing),
        )
