"""List, hash and land the files that providers upload to a delivery folder.

Each top-level subfolder is named after the feed it contains, and a file's relative path is its
source name. Names starting with a dot or an underscore are ignored.

Spark's built-in file sources skip empty files and load a whole file into memory to hash it. To
support files of any size, tasks list the folders and stream the files directly.

Files are hashed in parallel in 256 MB parts. A single-part file's digest is its SHA-256. A
multipart digest is the SHA-256 of the ordered part digests, followed by a dash and the part count.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketheat import paths
from marketheat.errors import MissingTableError
from marketheat.functions.columns import pushdown_barrier
from marketheat.runtime import (
    literal_table,
    materialize,
    collect_scalar,
    register_module_by_value,
)
from marketheat.sources.files import (
    blocks_of,
    read_first_line,
    open_folder,
    write_atomically,
)
from marketheat.sources.landing import landed_path

register_module_by_value(__name__)

# Stored digests depend on the part size: changing it flags every multipart file as changed once.
_PART_BYTES = 256 * 2**20
_FILE_ENTRY_SCHEMA = pa.schema(
    {
        "source_name": pa.string(),
        "is_file": pa.bool_(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)
_PART_DIGEST_TYPE = pa.struct(
    {"digest": pa.string(), "header": pa.binary(), "error": pa.string()}
)


class DeliveryFolder:
    """A provider upload folder. Raises if missing, so it is not mistaken for an emptied folder."""

    def __init__(self, spark: SparkSession, folder: str):
        if not paths.exists(spark, str(folder)):
            raise MissingTableError(f"delivery folder {folder} not found")
        self.spark = spark
        self.folder = paths.qualified(spark, str(folder))

    def inventory(self) -> DataFrame:
        """List each file's ``source_name``, ``feed``, ``size_bytes`` and ``modified_at``.

        Folders at the same depth are listed in parallel, and no files are opened.
        """
        folders = literal_table(self.spark, [[""]], "source_name string")
        levels = []
        while not folders.isEmpty():
            repartitioned = folders.repartition(
                self.spark.sparkContext.defaultParallelism
            )
            entries = repartitioned.mapInArrow(
                partial(_list_entries, self.folder),
                from_arrow_schema(_FILE_ENTRY_SCHEMA),
            )
            levels.append(materialize(entries))
            folders = levels[-1].where("NOT is_file").select("source_name")
        name = F.col("source_name")
        feed = F.when(name.contains("/"), F.substring_index(name, "/", 1)).alias("feed")
        files = reduce(DataFrame.union, levels).where("is_file")
        return files.select(name, feed, "size_bytes", "modified_at")

    def examine(self, files: DataFrame) -> DataFrame:
        """Read the listed files and add their ``digest``, ``header`` and any read ``error``."""
        folder, part_bytes = self.folder, _PART_BYTES

        @F.arrow_udf("digest string, header binary, error string")
        def hash_parts(names: pa.Array, offsets: pa.Array) -> pa.Array:
            file_system, root = open_folder(folder)
            parts = zip(names.to_pylist(), offsets.to_pylist())
            results = (
                _hash_file_part(file_system, f"{root}/{name}", start, part_bytes)
                for name, start in parts
            )
            return pa.array(results, _PART_DIGEST_TYPE)

        last_byte = F.greatest(F.col("size_bytes") - 1, F.lit(0))
        parts = files.withColumn(
            "start", F.explode(F.sequence(F.lit(0), last_byte, F.lit(part_bytes)))
        )
        hashed_files = (
            parts.repartition(self._tasks_for(files), "source_name", "start")
            .withColumn("part", pushdown_barrier(hash_parts("source_name", "start")))
            .groupBy(files.columns)
            .agg(
                F.sort_array(F.collect_list(F.struct("start", "part"))).part.alias(
                    "parts"
                )
            )
        )
        part_count = F.size("parts")
        first_part = F.col("parts")[0]
        multipart_digest = F.concat_ws(
            "-", F.sha2(F.array_join("parts.digest", ""), 256), part_count
        )
        result_columns = {
            "digest": F.when(part_count == 1, first_part.digest).otherwise(
                multipart_digest
            ),
            "header": first_part.header.cast("string"),
            "error": F.array_min("parts.error"),
        }
        return materialize(hashed_files.withColumns(result_columns).drop("parts"))

    def land(self, files: DataFrame, landing_folder: str) -> DataFrame:
        """Copy files byte for byte to the landing folder, overwriting each source's previous copy.

        Returns each ``source_name`` with its ``landing_error``. A file whose digest no longer
        matches the one computed by ``examine`` is not landed.
        """
        folders = (self.folder, paths.qualified(self.spark, landing_folder))
        part_bytes = _PART_BYTES

        @F.arrow_udf("string")
        def copy_files(
            names: pa.Array, digests: pa.Array, targets: pa.Array
        ) -> pa.Array:
            (source_fs, source_root), (landing_fs, landing_root) = map(
                open_folder, folders
            )
            columns = (array.to_pylist() for array in (names, digests, targets))
            errors = []
            for name, digest, target in zip(*columns):
                read_blocks = partial(blocks_of, source_fs, f"{source_root}/{name}")
                verified_blocks = _read_verified_blocks(read_blocks, part_bytes, digest)
                errors.append(
                    write_atomically(
                        landing_fs, f"{landing_root}/{target}", verified_blocks
                    )
                )
            return pa.array(errors, pa.string())

        compression_suffix = F.regexp_extract("source_name", r"\.(gz|bz2|zst)$", 0)
        target = F.concat(
            F.regexp_replace(landed_path(), r"\.gz$", ""), compression_suffix
        )
        error = copy_files("source_name", "digest", target).alias("landing_error")
        repartitioned = files.repartition(self._tasks_for(files), "source_name")
        return materialize(repartitioned.select("source_name", error))

    def _tasks_for(self, files: DataFrame) -> int:
        """Derive the task count from total file size, since the metadata rows are tiny."""
        num_tasks = (collect_scalar(files.agg(F.sum("size_bytes"))) or 0) // _PART_BYTES
        return max(num_tasks, self.spark.sparkContext.defaultParallelism)


def _list_entries(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = open_folder(folder)
    for parent in (
        name for batch in batches for name in batch["source_name"].to_pylist()
    ):
        file_infos = file_system.get_file_info(
            pyarrow.fs.FileSelector(f"{root}/{parent}")
        )
        entries = [
            (
                f"{parent}/{entry.base_name}".lstrip("/"),
                entry.is_file,
                entry.size,
                entry.mtime,
            )
            for entry in file_infos
            if not entry.base_name.startswith((".", "_"))
        ]
        if entries:
            yield pa.record_batch(list(zip(*entries)), _FILE_ENTRY_SCHEMA)


def _hash_file_part(
    file_system: pyarrow.fs.FileSystem, path: str, start: int, size: int
) -> dict:
    """Return the digest of one file part, plus the file's header if it is the first part."""
    hasher = hashlib.sha256()
    try:
        for block in blocks_of(file_system, path, start, size):
            hasher.update(block)
        header = None if start else read_first_line(file_system, path) or b""
        return {"digest": hasher.hexdigest(), "header": header}
    except OSError as error:
        return {"error": str(error)}


def _read_verified_blocks(
    read_blocks: Callable[[int, int], Iterable[bytes]],
    part_bytes: int,
    expected_digest: str,
) -> Iterator[bytes]:
    """Stream each part via ``read_blocks(start, limit)``, then raise on a digest mismatch."""
    digests, bytes_read = [], 0
    while bytes_read == len(digests) * part_bytes:
        hasher = hashlib.sha256()
        for block in read_blocks(bytes_read, part_bytes):
            hasher.update(block)
            bytes_read += len(block)
            yield block
        digests.append(hasher.hexdigest())
    part_count = max(1, -(-bytes_read // part_bytes))
    combined_digest = hashlib.sha256("".join(digests[:part_count]).encode()).hexdigest()
    if expected_digest != (
        digests[0] if part_count == 1 else f"{combined_digest}-{part_count}"
    ):
        raise OSError("the file changed while it was being taken in")
