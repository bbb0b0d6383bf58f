"""Distributed hash lookups in tables too large or too remote for a worker to memory-map in full.

Hashes are shuffled to one task per shard, which opens a single file of each table, and the matching
rows are shuffled back. Requests come from *payloads*: the NumPy arrays of one chunk of work,
serialized into one row. Hashes are deduplicated per payload, so frequent words or n-grams cannot
cause skew.
"""

import io
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketheat.llm.arrays import (
    from_list_array,
    argsort_hashes,
    narrowed,
    offsets_to_row_indices,
    run_offsets,
    sorted_distinct,
    to_list_array,
)
from marketheat.llm.hash_arrays import ShardedHashTable
from marketheat.runtime import materialize

PAYLOAD_SCHEMA = "parcel binary"
_MESSAGE_SCHEMA = "sender long, table long, shard long, numbers array<long>"


def serialize_payload(*arrays: np.ndarray) -> pa.RecordBatch:
    """Serialize the arrays into a single row with ``PAYLOAD_SCHEMA``."""
    buffer = io.BytesIO()
    np.savez(buffer, *arrays)
    return pa.record_batch({"parcel": [buffer.getvalue()]})


def route_lookups(
    payloads: DataFrame,
    tables: Sequence[ShardedHashTable],
    get_hashes: Callable[..., Iterable[np.ndarray]],
    build_result: Callable[..., pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Run each payload's lookups and return the output of ``build_result(matches, *arrays)``.

    ``get_hashes(*arrays)`` returns the hashes to look up in each table, and ``matches`` yields
    their rows in the same order, as ``HashArrays.lookup`` would. The output must match ``schema``.
    """

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for payload, sender in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            for table_id, hashes in enumerate(
                map(sorted_distinct, get_hashes(*_deserialize_payload(payload)))
            ):
                shards = tables[table_id].shard_of(hashes)
                offsets = run_offsets(shards)
                routing_columns = (
                    np.full(len(offsets) - 1, value)
                    for value in (sender.as_py(), table_id)
                )
                columns = [
                    *routing_columns,
                    shards[offsets[:-1]],
                    to_list_array(hashes.view(np.int64), offsets),
                ]
                yield pa.record_batch(columns, ["sender", "table", "shard", "numbers"])

    def serve_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_cache = {}
        for batch in batches:
            for table_id, table in enumerate(tables):
                requests = batch.filter(pc.equal(batch["table"], table_id))
                hashes, offsets = from_list_array(requests["numbers"])
                rows = table.lookup(hashes.view(np.uint64), shard_cache).astype(
                    np.int64
                )
                yield requests.set_column(
                    3, "numbers", to_list_array(rows.ravel(), offsets * table.width)
                )

    def process_responses(payload: pa.Table, responses: pa.Table) -> pa.Table:
        arrays = _deserialize_payload(payload["parcel"][0])
        matches = (
            _reorder_responses(
                hashes,
                responses.filter(pc.field("table") == table_id),
                tables[table_id].width,
            )
            for table_id, hashes in enumerate(get_hashes(*arrays))
        )
        return pa.Table.from_batches([build_result(matches, *arrays)])

    # Materialize so that each payload's id and contents stay stable across task retries.
    payloads = materialize(
        payloads.withColumn("sender", F.monotonically_increasing_id())
    )
    responses = (
        payloads.mapInArrow(build_requests, _MESSAGE_SCHEMA)
        .repartitionById(
            max(table.shards for table in tables), F.col("shard").cast("int")
        )
        .mapInArrow(serve_requests, _MESSAGE_SCHEMA)
    )
    cogrouped = payloads.groupBy("sender").cogroup(responses.groupBy("sender"))
    return cogrouped.applyInArrow(process_responses, schema)


def _deserialize_payload(payload: pa.Scalar) -> list[np.ndarray]:
    return list(np.load(io.BytesIO(payload.as_py())).values())


def _reorder_responses(
    hashes: np.ndarray, responses: pa.Table, width: int
) -> np.ndarray:
    """Return one response row per hash, in the order of ``hashes``.

    Once sorted by shard, the responses line up with the distinct hashes in ascending order.
    """
    rows = narrowed(from_list_array(responses.sort_by("shard")["numbers"])[0]).reshape(
        -1, width
    )
    order = argsort_hashes(hashes)
    row_indices = np.empty_like(order)
    row_indices[order] = offsets_to_row_indices(run_offsets(hashes.take(order)))
    return rows.take(row_indices, axis=0)
