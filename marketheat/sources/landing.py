"""Write downloaded text to the landing folder atomically and byte for byte, one file per source.

Spark's writers generate their own file names and commit folders sequentially, so each task writes
the files for its rows directly. Task retries are idempotent: the same bytes go to the same paths.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marketheat import paths
from marketheat.errors import MarketHeatError
from marketheat.runtime import materialize, register_module_by_value
from marketheat.sources.files import open_folder, write_atomically
from marketheat.sources.layouts import LAYOUTS, FeedLayout
from marketheat.sources.scans import coalesce_small_files

register_module_by_value(__name__)

_FALLBACK_LAYOUT = FeedLayout("other", required=())
_READABLE_NAME_LENGTH = 80


def feed_folder(folder: str, layout: FeedLayout) -> str:
    """Return the landing subfolder for a feed."""
    return f"{folder}/{layout.name}"


def land_files(files: DataFrame, folder: str) -> DataFrame:
    """Write each valid row's ``file_text`` to its feed's folder, replacing the source's last file.

    ``files`` is the output of ``audit_headers``. Returns every row without ``file_text``, adding
    ``file_name`` and ``landing_error``, which is null unless writing that file failed.
    """
    folder = paths.qualified(files.sparkSession, folder)
    files_with_targets = files.withColumn("file_name", _safe_file_name()).withColumns(
        {
            "feed_folder": _feed_layout_attribute("name"),
            "file_text": F.when(F.col("is_valid"), F.col("file_text")),
        }
    )
    passthrough_schema = files_with_targets.drop("feed_folder", "file_text").schema
    result_schema = StructType(
        [*passthrough_schema, StructField("landing_error", StringType())]
    )
    results = materialize(
        files_with_targets.mapInArrow(partial(_land_batches, folder), result_schema)
    )
    if not paths.exists(files.sparkSession, folder):
        if not results.filter("is_valid AND landing_error IS NULL").isEmpty():
            raise MarketHeatError(
                f"{folder} is not shared between the machines of the cluster"
            )
    return results


def require_landed(results: DataFrame) -> None:
    """Raise if a valid file could not be written, since its records would be silently lost."""
    failure = results.filter(F.col("landing_error").isNotNull()).first()
    if failure is not None:
        raise MarketHeatError(
            f"could not land {failure.source_name}: {failure.landing_error}"
        )


def filter_unlanded_sources(sources: DataFrame, folder: str) -> DataFrame:
    """Return the sources (``source_name``, ``feed``) that have no file in the landing folder."""
    spark = sources.sparkSession
    if not paths.exists(spark, folder):
        return sources
    listing = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    landed_names = coalesce_small_files(
        listing, F.substring_index("path", "/", -1).alias("landed")
    )
    return sources.join(landed_names, _safe_file_name() == F.col("landed"), "left_anti")


def landed_path() -> Column:
    """Build the path relative to the landing folder from a row's ``source_name`` and ``feed``."""
    return F.concat_ws("/", _feed_layout_attribute("name"), _safe_file_name())


def _feed_layout_attribute(attribute: str) -> Column:
    cases = [
        F.when(F.col("feed") == layout.name, getattr(layout, attribute))
        for layout in LAYOUTS
    ]
    return F.coalesce(*cases, F.lit(getattr(_FALLBACK_LAYOUT, attribute)))


def _safe_file_name() -> Column:
    """Build a portable, readable file name, made unique by a hash of the source name."""
    slug = F.regexp_replace("source_name", "[^A-Za-z0-9]+", "-")
    digest = F.sha2("source_name", 256).substr(1, 32)
    return F.concat(
        slug.substr(1, _READABLE_NAME_LENGTH),
        F.lit("-"),
        digest,
        _feed_layout_attribute("suffix"),
    )


def _land_batches(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = open_folder(folder)
    for batch in batches:
        targets = zip(batch["feed_folder"].to_pylist(), batch["file_name"].to_pylist())
        errors = [
            (
                write_atomically(
                    file_system, f"{root}/{feed}/{name}", [text.as_buffer()], "detect"
                )
                if text.is_valid
                else None
            )
            for (feed, name), text in zip(targets, batch["file_text"])
        ]
        results = batch.drop_columns(["feed_folder", "file_text"])
        yield results.append_column("landing_error", pa.array(errors, pa.string()))
