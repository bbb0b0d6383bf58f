"""Helpers for applying batch functions to texts and checkpointing intermediate DataFrames."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketheat.functions.columns import pushdown_barrier
from marketheat.llm.arrays import run_offsets, bounded_slices
from marketheat.llm.columns import text_variant, temp_column_name
from marketheat.runtime import materialize

CHUNK_BYTES = 2 * 2**20
# Estimated per-row overhead in a block, on top of the text itself.
_ITEM_BYTES = 64
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class CachedBroadcast:
    """A broadcast value of bounded size, deserialized once per worker and cached across tasks.

    A plain broadcast cannot ship this package's objects to executors that do not have it installed.
    """

    def __init__(self, spark: SparkSession, value: Any):
        self._sent = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    @property
    def value(self) -> Any:
        cache = self._sent.value
        if "packed" in cache:
            cache["value"] = pickle.loads(cache.pop("packed"))
        return cache["value"]


def select_valid_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``variant`` and ``text``, dropping rows with a null id or text."""
    return docs.select(
        F.col("doc_id").cast("long"),
        text_variant().alias("variant"),
        F.col("text").cast("string"),
    ).where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())


def iter_item_blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Yield distinct, non-null ``item_id`` and ``text`` rows in blocks small enough to broadcast.

    A block holds at most ``block_bytes``, or a single oversized item. Rows are sorted by id, and
    an item is never split across blocks.
    """
    items = (
        items.select("item_id", F.make_valid_utf8("text").alias("text"))
        .dropna()
        .distinct()
    )
    items = materialize(items)
    item_id = F.col("item_id")
    item_sizes = items.groupBy(item_id).agg(F.sum(F.octet_length("text") + _ITEM_BYTES))
    remaining = item_sizes
    while page := remaining.orderBy(item_id).take(block_bytes // _ITEM_BYTES + 1):
        ids, byte_sizes = zip(*page)
        ids = ids[next(bounded_slices(np.array(byte_sizes), block_bytes))]
        block = items.where(item_id.between(ids[0], ids[-1])).toArrow()
        yield pa.concat_batches(block.sort_by("text").sort_by("item_id").to_batches())
        remaining = item_sizes.where(item_id > ids[-1])


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches at row boundaries into chunks of about ``chunk_bytes`` of ``text``."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        offsets = run_offsets(np.cumsum(lengths, dtype=np.int64) // chunk_bytes)
        for start, end in zip(offsets[:-1], offsets[1:]):
            yield batch[start:end]
        release_memory()


def release_memory() -> None:
    """Release unused Arrow memory, which reused workers would otherwise retain across tasks."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def with_text_results(
    docs: DataFrame,
    schema: str,
    compute: Callable[..., Sequence],
    *extra_cols: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by calling ``compute(texts, *extra_cols)`` on each chunk.

    Only those inputs are serialized to Python; the other columns stay in the JVM.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def text_results(rows: pa.Array) -> pa.Array:
        chunks = iter_text_chunks([pa.RecordBatch.from_struct_array(rows)], chunk_bytes)
        batches = [
            pa.record_batch(list(compute(*chunk.columns)), arrow_schema)
            for chunk in chunks
        ]
        return pa.concat_batches(batches).to_struct_array()

    result_col = temp_column_name("result")
    inputs = F.struct(F.make_valid_utf8("text").alias("text"), *extra_cols)
    return (
        docs.withColumn(result_col, pushdown_barrier(text_results(inputs)))
        .withColumns({name: F.col(result_col)[name] for name in spark_schema.names})
        .drop(result_col)
    )


def checkpoint_and_coalesce(df: DataFrame, rows_per_task: int = 100_000) -> DataFrame:
    """Checkpoint ``df``, free its shuffle files, and coalesce to about ``rows_per_task`` per task.

    A phase's output is often much smaller than the input its partitions were sized for.
    """
    checkpointed = materialize(with_shuffle_cleanup(df))
    return checkpointed.coalesce(checkpointed.count() // rows_per_task + 1)


def with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Return a copy of ``df`` whose shuffle files Spark deletes as soon as it is checkpointed.

    A multi-phase job then only needs enough scratch disk for its largest phase.
    """
    with _override_conf(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        # A DataFrame captures this setting when it is created.
        return df.select("*")


def limit_arrow_batch_bytes(
    spark: SparkSession, max_bytes: int
) -> AbstractContextManager:
    """Limit Arrow batches sent to Python to about ``max_bytes`` for jobs run in this context.

    Both the JVM and the worker hold each batch off-heap, and the default limit is 64 MB.
    """
    return _override_conf(spark, _BATCH_BYTES_CONF, str(max_bytes))


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)
