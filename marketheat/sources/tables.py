"""Parquet-backed result tables whose writes are all safe to retry after a failure."""

import hashlib
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marketheat import paths
from marketheat.errors import MissingTableError
from marketheat.runtime import literal_table, materialize


def double_columns_ddl(names: Iterable[str]) -> str:
    """Return a DDL schema string that declares each of ``names`` as a double."""
    return ", ".join(f"{name} double" for name in names)


@dataclass(frozen=True)
class Table:
    """A Parquet table whose rows are replaced only through Spark's writer, by one job at a time.

    Partition columns not declared in the schema are integers used only for physical layout.
    ``lookup_key`` gets Bloom filters so that point lookups can skip row groups. If
    ``is_expendable`` is set, corrupt files are ignored instead of failing the read.
    """

    spark: SparkSession
    path: str
    schema: str | None = None
    partition_by: tuple[str, ...] = ()
    lookup_key: str | None = None
    is_expendable: bool = False

    def exists(self) -> bool:
        # Dynamic partition overwrite leaves no _SUCCESS marker, so check for the folder instead.
        location = self._readable_path()
        if self.partition_by:
            return paths.exists(self.spark, location)
        return self._is_committed(location)

    def read(self, *partition_columns: str) -> DataFrame:
        """Read the table, including the named hidden ``partition_columns``. Raise if missing."""
        if not self.exists():
            raise MissingTableError(
                f"{self.path} not found; run the job that writes it first"
            )
        hidden_columns = (
            field.name
            for field in self._placement
            if field.name not in partition_columns
        )
        return self._read(self._readable_path()).drop(*hidden_columns)

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame with its schema if it does not exist."""
        return (
            self.read() if self.exists() else literal_table(self.spark, [], self.schema)
        )

    def has_partition(self, value: int | str) -> bool:
        """Return whether a partition exists for this value of the first partition column."""
        return paths.exists(
            self.spark, self._partition_path(self._readable_path(), value)
        )

    def read_partitions(self, values: Iterable[int | str]) -> DataFrame:
        """Read the top-level partitions for ``values`` without listing any other partitions."""
        location = self._readable_path()
        requested_paths = (self._partition_path(location, value) for value in values)
        existing_paths = [
            path for path in requested_paths if paths.exists(self.spark, path)
        ]
        if not existing_paths:
            return literal_table(self.spark, [], self._stored_schema.toDDL())
        return self._read(location, *existing_paths)

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from it, and read it back.

        Rows are written once, to a sibling staging folder that is then renamed to the table path.
        If interrupted in between, readers use the staging folder and the next write finishes the swap.
        """
        self._finish_interrupted_overwrite()
        if self.exists():
            self._write(df, self._staged_path)
            self._publish_staged()
        else:
            self._write(df, self.path)
        return self.read()

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving the others unchanged.

        Spark commits the new partitions only after every task has succeeded.
        """
        self._finish_interrupted_overwrite()
        # Rebalance to write reasonably sized files and split skewed partitions.
        self._write(df.hint("rebalance", self.partition_by[0]), self.path, "DYNAMIC")

    def empty_partition(self, value: int | str) -> None:
        """Truncate one partition by overwriting it with an empty DataFrame."""
        empty_df = literal_table(self.spark, [], self.schema).drop(*self.partition_by)
        empty_df.write.mode("overwrite").parquet(self._partition_path(self.path, value))

    @property
    def _staged_path(self) -> str:
        return f"{self.path}.staged"

    @property
    def _placement(self) -> list[StructField]:
        if self.schema is None or not self.partition_by:
            return []
        declared_columns = StructType.fromDDL(self.schema).names
        return [
            StructField(name, LongType())
            for name in self.partition_by
            if name not in declared_columns
        ]

    @property
    def _stored_schema(self) -> StructType:
        return StructType([*StructType.fromDDL(self.schema), *self._placement])

    def _partition_path(self, location: str, value: int | str) -> str:
        return f"{location}/{self.partition_by[0]}={value}"

    def _is_committed(self, location: str) -> bool:
        return paths.exists(self.spark, f"{location}/_SUCCESS")

    def _overwrite_was_interrupted(self) -> bool:
        return not self._is_committed(self.path) and self._is_committed(
            self._staged_path
        )

    def _readable_path(self) -> str:
        return self._staged_path if self._overwrite_was_interrupted() else self.path

    def _finish_interrupted_overwrite(self) -> None:
        if self._overwrite_was_interrupted():
            self._publish_staged()

    def _publish_staged(self) -> None:
        """Truncate the old data through Spark, then swap the table and staging folders."""
        empty_writer = literal_table(self.spark, [], "id int").write.mode("overwrite")
        empty_writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).parquet(self.path)
        temp_path = f"{self.path}.{uuid.uuid4().hex}"
        paths.rename(self.spark, self.path, temp_path)
        paths.rename(self.spark, self._staged_path, self.path)
        paths.rename(self.spark, temp_path, self._staged_path)

    def _read(self, location: str, *partition_paths: str) -> DataFrame:
        reader = self.spark.read.options(
            basePath=location, ignoreCorruptFiles=self.is_expendable
        )
        if self.schema is not None:
            reader = reader.schema(self._stored_schema)
        return self._stored_columns(reader.parquet(*partition_paths or [location]))

    def _stored_columns(self, df: DataFrame) -> DataFrame:
        if self.schema is None:
            return df
        names = self._stored_schema.names
        return df if df.columns == names else df.select(names)

    def _write(
        self, df: DataFrame, location: str, overwrite_mode: str = "STATIC"
    ) -> None:
        writer = self._writer(df).option("partitionOverwriteMode", overwrite_mode)
        writer.parquet(location, partitionBy=list(self.partition_by) or None)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}
        if self.lookup_key:
            options |= {
                f"parquet.bloom.filter.enabled#{self.lookup_key}": True,
                # Each Bloom filter uses the smallest candidate size (1 MB max) that fits its keys.
                "parquet.bloom.filter.adaptive.enabled": True,
                f"parquet.bloom.filter.candidates.number#{self.lookup_key}": 10,
            }
        return self._stored_columns(df).write.mode("overwrite").options(**options)


@dataclass(frozen=True, kw_only=True)
class BucketedTable(Table):
    """A Spark table bucketed by ``lookup_key``, with a few rows per key.

    Joins between such tables and aggregations on that key need no shuffle, and a single-key lookup
    opens one file. Spark gets bucketing metadata only from its catalog, so reading the table
    registers it as an external table.
    """

    buckets: int = 16

    def _read(self, location: str) -> DataFrame:
        table_name = self._catalog_name(location)
        key = self.lookup_key
        uri = (
            paths.qualified(self.spark, location)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        self.spark.sql(
            f"""
            CREATE TABLE IF NOT EXISTS {table_name} ({self.schema}) USING parquet
            CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.buckets} BUCKETS LOCATION '{uri}'"""
        )
        self.spark.catalog.refreshTable(table_name)
        return self.spark.table(table_name)

    def _write(self, df: DataFrame, location: str) -> None:
        # Use one task per bucket so that each bucket is written as a single file.
        writer = self._writer(df.repartition(self.buckets, self.lookup_key))
        writer.bucketBy(self.buckets, self.lookup_key).sortBy(
            self.lookup_key
        ).saveAsTable(
            self._catalog_name(location),
            "parquet",
            path=paths.qualified(self.spark, location),
        )

    def _catalog_name(self, location: str) -> str:
        table_spec = (
            f"{paths.qualified(self.spark, location)} {self.schema} {self.buckets}"
        )
        return f"marketheat_{hashlib.sha256(table_spec.encode()).hexdigest()[:24]}"


@dataclass(frozen=True, kw_only=True)
class KeyedTable(Table):
    """A table with one row per ``key``, hash-partitioned into a fixed number of ``buckets``."""

    key: str
    buckets: int = 16
    partition_by: tuple[str, ...] = ("bucket",)

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert ``df`` by key, rewriting only the affected buckets, and return the table."""
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets))
        bucketed_df = self._stored_columns(df.withColumn("bucket", bucket))
        if self.exists():
            bucketed_df = materialize(bucketed_df)
            affected_buckets = [
                row.bucket for row in bucketed_df.select("bucket").distinct().collect()
            ]
            existing_df = self.read_partitions(affected_buckets)
            bucketed_df = bucketed_df.unionByName(
                existing_df.join(bucketed_df, self.key, "left_anti")
            )
        self.replace_partitions(bucketed_df)
        return self.read_or_empty()
