"""Maintain the latest observation of each economic series as files arrive.

Each file contains the full history of its series, so its latest observation replaces the stored one
and no other state is needed. A failed or empty download leaves the last valid observation in place.
"""

from functools import partial

from pyspark.sql import DataFrame

from marketheat.operators.indicators import get_latest_observations
from marketheat.sources.inputs import Inputs
from marketheat.sources.macro import macro_values, with_labels
from marketheat.sources.results import Results
from marketheat.streaming.batches import (
    DEFAULT_TRIGGER,
    TriggerOptions,
    run_file_stream,
    deduplicate_by_latest_delivery,
)


def follow_macro(
    inputs: Inputs, results: Results, pace: TriggerOptions = DEFAULT_TRIGGER
) -> DataFrame:
    """Run the stream and return the stored observations."""
    apply_batch = partial(apply_macro_batch, results, inputs.read("macro_catalog"))
    run_file_stream(inputs, "macro_files", apply_batch, results, "macro", pace)
    return results.macro_latest.read_or_empty()


def apply_macro_batch(
    results: Results, catalog_df: DataFrame, batch: DataFrame, batch_id: int
) -> None:
    """Upsert the latest observations from one batch of series files."""
    observations_df = get_latest_observations(
        macro_values(batch, catalog_df), by=["delivered_at"]
    )
    latest_df = with_labels(
        deduplicate_by_latest_delivery(observations_df, "series_id"), catalog_df
    )
    results.macro_latest.upsert(latest_df)
