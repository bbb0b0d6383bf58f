"""NumPy building blocks for the work inside a task.

Rows of unequal length are held as one flat array and ``offsets``, where row ``i`` is
``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

# The base of the polynomial hashes. Being odd, it has an inverse modulo 2**64.
HASH_BASE = 0xD1342543DE82EF95


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 step: a one-to-one map of 64-bit integers that spreads every bit."""
    values = values.astype(np.uint64)
    values += np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(multiplier)
    values ^= values >> 31
    return values


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """A 64-bit hash of each row, given as columns of unsigned integers."""
    hashes = np.zeros(len(columns[0]), dtype=np.uint64)
    for column in columns:
        hashes *= np.uint64(HASH_BASE)
        hashes += column
    return splitmix64(hashes)


def approx_argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """The order that sorts unsigned 64-bit hashes by all but their lowest bits.

    NumPy sorts values several times faster than it finds their order, so each position rides in
    those bits.
    """
    low = np.uint64((1 << len(hashes).bit_length()) - 1)
    tagged = hashes & ~low
    tagged |= np.arange(len(hashes), dtype=np.uint64)
    tagged.sort()
    tagged &= low
    return tagged.view(np.int64)


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """The exact order, for which the rough one leaves next to nothing to do."""
    order = approx_argsort_hashes(hashes)
    return order.take(np.argsort(hashes.take(order), kind="stable"))


def narrowed(values: np.ndarray) -> np.ndarray:
    """Integers that are not negative, in the smallest unsigned type that holds them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)), copy=False)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal neighbours."""
    edges = np.ones(len(values) + 1, dtype=bool)
    edges[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(edges)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Each value once, in ascending order."""
    values = np.sort(values)
    return values[run_offsets(values)[:-1]]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of rows with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """For each flat position, the row that it belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each range in turn."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def bounded_slices(loads: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose loads add up to at most ``limit``; a larger load stands alone."""
    totals, start = lengths_to_offsets(loads), 0
    while start < len(loads):
        end = max(
            int(totals.searchsorted(totals[start] + limit, side="right")) - 1, start + 1
        )
        yield slice(start, end)
        start = end


def row_sums(flat: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each row; 0 for an empty one."""
    filled = np.diff(offsets) > 0
    found = np.add.reduceat(flat, offsets[:-1][filled])
    sums = np.zeros((len(filled), *flat.shape[1:]), dtype=found.dtype)
    sums[filled] = found
    return sums


def to_list_array(flat: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """An Arrow list column from flat values and their offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)


def from_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The flat numbers and the offsets of an Arrow list column; a null list is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(), lengths_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    )
