"""Shared trigger, checkpointing and deduplication helpers for the streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketheat.sources.inputs import Inputs
from marketheat.sources.results import Results


@dataclass(frozen=True)
class TriggerOptions:
    """Micro-batch trigger settings. By default, a stream processes all available files and stops."""

    files_per_batch: int | None = None
    poll_seconds: int | None = None


DEFAULT_TRIGGER = TriggerOptions()


def run_file_stream(
    inputs: Inputs,
    input_name: str,
    apply_batch: Callable[[DataFrame, int], None],
    results: Results,
    job_name: str,
    trigger_options: TriggerOptions,
    aggregate: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Stream new files from ``input_name`` to ``apply_batch``, resuming from the job's checkpoint.

    If ``aggregate`` is given, it runs as a stateful aggregation over all rows so far, and each
    micro-batch contains only the groups updated by the new files.

    Spark commits a batch only after ``apply_batch`` returns, and otherwise replays it with the
    same rows and ID. Each job's writes are designed to be idempotent.
    """
    trigger = (
        {"processingTime": f"{trigger_options.poll_seconds} seconds"}
        if trigger_options.poll_seconds
        else {"availableNow": True}
    )
    stream_df = inputs.stream(input_name, trigger_options.files_per_batch)
    writer = (
        aggregate(stream_df).writeStream.outputMode("update")
        if aggregate
        else stream_df.writeStream
    )
    query = (
        writer.foreachBatch(apply_batch)
        .option("checkpointLocation", f"{results.folder}/streams/{job_name}/checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def deduplicate_by_latest_delivery(df: DataFrame, key: str) -> DataFrame:
    """Return the latest delivered row per ``key``, as if each delivery were a separate batch."""
    value_columns = [name for name in df.columns if name not in (key, "delivered_at")]
    latest_df = df.groupBy(key).agg(
        F.max(F.struct("delivered_at", *value_columns)).alias("latest")
    )
    return latest_df.select(key, "latest.*").drop("delivered_at")
