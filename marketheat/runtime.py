"""Spark session setup, shared scratch storage and common execution helpers."""

import atexit
import shutil
import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketheat import paths
from marketheat.errors import MarketHeatError

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_LIMIT_BYTES = 32 * 2**20

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run many small plans, whose generated code exceeds the default cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation enabled, each streaming query's session recompiles the generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Keyed streaming state may exceed the heap, and a micro-batch should upload only its changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Expired state can be evicted when new data arrives, so no-data micro-batches are unnecessary.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # Recording the Python call site of every Column operation doubles the cost of building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_checkpoint_lock = threading.Lock()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the job defaults; omit ``master`` to use ``spark-submit``'s."""
    builder = SparkSession.builder.appName("marketheat")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """This session's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _checkpoint_lock:
        current_dir = sc.getCheckpointDir()
        if current_dir is None:
            sc.setCheckpointDir(configured_dir or _create_local_temp_folder(sc.master))
        elif configured_dir and not current_dir.startswith(
            paths.qualified(spark, configured_dir) + "/"
        ):
            sc.setCheckpointDir(configured_dir)
        return sc.getCheckpointDir()


def _create_local_temp_folder(master: str) -> str:
    if not master.startswith("local"):
        raise MarketHeatError(
            f"set {CHECKPOINT_SETTING} to a folder shared by the cluster"
        )
    folder = tempfile.mkdtemp(prefix="marketheat-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch folder path in shared storage."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage so the result can be reused after executor loss."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` as Parquet so later reads can prune columns and row groups."""
    folder = new_scratch_path(rows.sparkSession, prefix)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if its measured size allows.

    Larger inputs fall back to a shuffle join, where adaptive query execution handles key skew.
    """
    rows = materialize(rows)
    size_bytes = (
        collect_scalar(rows.agg(F.sum(F.octet_length(F.to_json(F.struct("*")))))) or 0
    )
    return (
        F.broadcast(rows.coalesce(1)) if size_bytes <= BROADCAST_LIMIT_BYTES else rows
    )


def collect_scalar(df: DataFrame) -> Any:
    """Return the value of a single-column DataFrame with at most one row, or None if empty."""
    row = df.first()
    return None if row is None else row[0]


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Build a small, possibly empty, local relation that is inlined in the plan and needs no tasks."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(wrap_target(action)) for action in actions]
        return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
