"""Validate source files as they arrive and maintain accepted and rejected totals per feed.

The audit table has one row per source, so a replayed batch is not double-counted and a corrected
file replaces the previous validation result.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketheat.functions.text import record_count
from marketheat.sources.feed_files import audit_headers
from marketheat.sources.inputs import Inputs
from marketheat.sources.results import Results
from marketheat.streaming.batches import (
    DEFAULT_TRIGGER,
    TriggerOptions,
    run_file_stream,
    deduplicate_by_latest_delivery,
)


def follow_intake(
    inputs: Inputs, results: Results, pace: TriggerOptions = DEFAULT_TRIGGER
) -> DataFrame:
    """Run the stream and return the stored totals per feed."""
    run_file_stream(
        inputs,
        "source_files",
        partial(apply_intake_batch, results),
        results,
        "intake",
        pace,
    )
    return results.intake_totals.read_or_empty()


def rejected_files(results: Results) -> DataFrame:
    """Return the files rejected so far and their missing columns."""
    audit_df = results.intake_files.read_or_empty()
    return audit_df.filter(~F.col("accepted")).select(
        "source_name", "feed", "missing_columns"
    )


def apply_intake_batch(results: Results, batch: DataFrame, batch_id: int) -> None:
    """Upsert a batch's validation results into the audit table and recompute the totals."""
    is_accepted = F.col("accepted")
    file_text = F.col("file_text")
    validation_df = (
        audit_headers(batch)
        .withColumnRenamed("is_valid", "accepted")
        .withColumns(
            {
                "records": F.when(is_accepted, record_count(file_text))
                .otherwise(0)
                .cast("bigint"),
                "bytes_accepted": F.when(is_accepted, F.octet_length(file_text))
                .otherwise(0)
                .cast("long"),
            }
        )
    )
    latest_df = deduplicate_by_latest_delivery(
        validation_df.drop("file_text"), "source_name"
    )
    audit_df = results.intake_files.upsert(latest_df)
    results.intake_totals.overwrite(
        audit_df.groupBy("feed").agg(
            F.count_if(is_accepted).alias("accepted"),
            F.count_if(~is_accepted).alias("rejected"),
            F.sum("records").alias("records"),
            F.sum("bytes_accepted").alias("bytes_accepted"),
        )
    )
