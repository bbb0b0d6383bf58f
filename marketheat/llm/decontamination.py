"""Detect benchmark text in a training corpus with suffix arrays and drop contaminated documents.

Each task builds a suffix array per shard of its partition and searches it for every benchmark
suffix. No text is shuffled, so frequently repeated passages do not cause skew.

Throughout this module, a word is a run of ASCII letters, digits and non-ASCII characters, with A-Z
lowercased. Texts are never truncated, and null or empty texts have no words. Items with a null id
are ignored. Rows that share an id form one item, but matches never span their texts.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from marketheat.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
    bounded_slices,
    sorted_distinct,
    to_list_array,
)
from marketheat.llm.frames import (
    CachedBroadcast,
    iter_item_blocks,
    iter_text_chunks,
    with_text_results,
)
from marketheat.llm.suffix_array import ABSENT, Matches, Probe, SuffixArray
from marketheat.llm.words import split_terms
from marketheat.runtime import materialize

WINDOW = 10
PASS_BYTES = 8 * 2**20

_SHARD_BYTES = 4 * 2**20
_OCCURRENCES_AT_ONCE = 2**20
_SPANS_TYPE = "array<struct<start: long, length: long>>"
_LOW_32_MASK = 2**32 - 1


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Flag words covered by an exact match of ``window`` consecutive words with a benchmark item.

    Shorter items must match in full. Adds ``n_words``; ``spans``, the ``start`` and ``length`` in
    words of each matched span; ``n_hit``, their total length; the sorted matching ``item_ids``;
    and ``contaminated``. The corpus is scanned once per ``pass_bytes`` of items.

    Rows are evaluated independently of each other and of their ids, so identical texts get
    identical results, duplicate rows are preserved, and empty input returns no rows. Other columns
    are preserved unless an output column overwrites them. With no items, every document is clean.
    """
    if window < 1:
        raise ValueError("the window must be positive")
    item_ids_type = f"array<{items.schema['item_id'].dataType.simpleString()}>"
    schema = f"n_words long, spans {_SPANS_TYPE}, item_ids {item_ids_type}"
    empty = F.array()
    marked = docs.withColumns(
        {"spans": empty.cast(_SPANS_TYPE), "item_ids": empty.cast(item_ids_type)}
    )
    for pass_index, benchmark in enumerate(
        _broadcast_benchmark_blocks(items, pass_bytes)
    ):
        marked = materialize(marked) if pass_index else marked
        prev_results = F.col("spans"), F.col("item_ids")
        mark = partial(_mark_contamination, benchmark, window)
        marked = with_text_results(
            marked, schema, mark, *prev_results, chunk_bytes=_SHARD_BYTES
        )
    n_hit = F.aggregate(
        "spans.length", F.lit(0).cast("long"), lambda total, length: total + length
    )
    return marked.withColumns({"n_hit": n_hit, "contaminated": F.size("spans") > 0})


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` and return the rest unchanged."""
    marked = find_contamination(
        docs.select("text", F.struct("*").alias("row")), items, window
    )
    return marked.where(~F.col("contaminated")).select("row.*")


def longest_matches(
    docs: DataFrame, items: DataFrame, pass_bytes: int = PASS_BYTES
) -> DataFrame:
    """Find the longest exact corpus match starting at each word of each benchmark item.

    Each row has ``item_id``, the word index ``start``, the match ``length``, and its location as
    ``doc_id`` and ``position``; ties go to the smallest location. Words absent from the corpus have
    no row, so the result is empty if either input is. Documents with a null id are skipped,
    duplicate rows have no effect, and other columns are ignored.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    item_id_ddl = items.select("item_id").schema.toNullable().toDDL()
    schema = f"{item_id_ddl}, start long, length long, doc_id long, position long"
    match_dfs = (
        texts.dropna().mapInArrow(
            partial(_longest_matches_in_partition, benchmark), schema
        )
        for benchmark in _broadcast_benchmark_blocks(items, pass_bytes)
    )
    best = F.min(
        F.struct((-F.col("length")).alias("order"), "length", "doc_id", "position")
    )
    merged = (
        reduce(DataFrame.union, match_dfs)
        .groupBy("item_id", "start")
        .agg(best.alias("best"))
    )
    return merged.select(
        "item_id", "start", "best.length", "best.doc_id", "best.position"
    )


class _BenchmarkBlock:
    """A block of benchmark items, with the item index, start and word count of every suffix."""

    def __init__(self, block: pa.RecordBatch):
        self._words = words = split_terms(block["text"])
        item_offsets = run_offsets(block["item_id"].to_numpy(zero_copy_only=False))
        self.item_ids = block["item_id"].take(item_offsets[:-1])
        text_indices = offsets_to_row_indices(words.offsets)
        self.items = offsets_to_row_indices(item_offsets)[text_indices]
        self.starts = np.arange(len(text_indices)) - words.offsets[text_indices]
        self.lengths = words.counts[text_indices] - self.starts
        self.suffixes = np.arange(len(text_indices)) + text_indices

    def search(self, texts: pa.Array) -> tuple[Probe, Matches]:
        """Index a shard of training texts and find the longest match for each benchmark suffix."""
        words = split_terms(texts)
        codes = self._words.numbered_by(words.spellings)
        suffix_array = SuffixArray(words.codes, words.offsets, len(words.spellings))
        probe = suffix_array.probe(np.insert(codes, self._words.offsets[1:], ABSENT))
        return probe, probe.longest_matches(self.suffixes, self.lengths)


def _broadcast_benchmark_blocks(
    items: DataFrame, pass_bytes: int
) -> Iterator[CachedBroadcast]:
    """Broadcast each block of items, or a single empty block if there are no items."""
    blocks = iter_item_blocks(items, pass_bytes)
    empty = pa.RecordBatch.from_pylist(
        [], to_arrow_schema(items.select("item_id", "text").schema)
    )
    for block in chain([next(blocks, empty)], blocks):
        yield CachedBroadcast(items.sparkSession, _BenchmarkBlock(block))


def _mark_contamination(
    broadcast: CachedBroadcast,
    window: int,
    texts: pa.Array,
    spans: pa.ListArray,
    item_ids: pa.ListArray,
) -> list:
    """Return each text's word count, and its spans and item ids updated with this block's hits."""
    benchmark = broadcast.value
    probe, longest = benchmark.search(texts)
    suffix_array = probe.array
    min_lengths = np.minimum(benchmark.starts + benchmark.lengths, window)
    leaked = np.flatnonzero(longest.lengths >= min_lengths)
    windows = probe.longest_matches(benchmark.suffixes[leaked], min_lengths[leaked])

    # For each position, track the furthest end of any match starting there.
    match_ends = np.zeros(suffix_array.starts[-1], dtype=np.int64)
    starts, lengths = (field.to_numpy() for field in spans.flatten().flatten())
    starts = starts + np.repeat(suffix_array.starts[:-1], spans.value_lengths())
    match_ends[starts] = starts + lengths
    row_item_keys = [np.zeros(0, dtype=np.int64)]
    for (length, low, high), window_indices, items in _iter_window_matches(
        windows, benchmark.items[leaked]
    ):
        ranks = concat_ranges(low, high - low)
        hit_windows = offsets_to_row_indices(lengths_to_offsets(high - low))
        np.maximum.at(
            match_ends,
            suffix_array.positions[ranks],
            suffix_array.positions[ranks] + length[hit_windows],
        )
        window_row_keys = sorted_distinct(
            hit_windows << 32 | suffix_array.locate(ranks)[0]
        )
        key_starts, key_ends = (
            window_row_keys.searchsorted(bound << 32)
            for bound in (window_indices, window_indices + 1)
        )
        rows = (
            window_row_keys[concat_ranges(key_starts, key_ends - key_starts)]
            & _LOW_32_MASK
        )
        row_item_keys.append(
            sorted_distinct(rows << 32 | np.repeat(items, key_ends - key_starts))
        )
    row_item_keys = sorted_distinct(np.concatenate(row_item_keys))
    all_ids = _append_to_lists(
        item_ids,
        row_item_keys >> 32,
        benchmark.item_ids.take(row_item_keys & _LOW_32_MASK),
    )
    return [
        np.diff(suffix_array.starts) - 1,
        _build_hit_spans(match_ends, suffix_array.starts),
        all_ids,
    ]


def _iter_window_matches(
    windows: Matches, items: np.ndarray
) -> Iterator[tuple[Matches, np.ndarray, np.ndarray]]:
    """Yield distinct windows in bounded batches, with their (window index, item index) pairs."""
    distinct, window_indices = np.unique(
        np.stack(windows, axis=1), axis=0, return_inverse=True
    )
    pairs = sorted_distinct(window_indices << 32 | items)
    for batch in bounded_slices(distinct[:, 2] - distinct[:, 1], _OCCURRENCES_AT_ONCE):
        batch_pairs = pairs[
            slice(*pairs.searchsorted([batch.start << 32, batch.stop << 32]))
        ]
        yield Matches(*distinct[batch].T), (
            batch_pairs >> 32
        ) - batch.start, batch_pairs & _LOW_32_MASK


def _build_hit_spans(match_ends: np.ndarray, text_starts: np.ndarray) -> pa.ListArray:
    """Merge each text's matched words into spans. The sentinel after a text never matches."""
    is_hit = np.maximum.accumulate(match_ends) > np.arange(len(match_ends))
    starts, ends = np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2).T
    offsets = starts.searchsorted(text_starts)
    fields = [starts - text_starts[offsets_to_row_indices(offsets)], ends - starts]
    return to_list_array(
        pa.StructArray.from_arrays(fields, ["start", "length"]), offsets
    )


def _append_to_lists(
    lists: pa.ListArray, rows: np.ndarray, values: pa.Array
) -> pa.ListArray:
    """Return a copy of ``lists`` with each value appended to its row."""
    rows = np.concatenate(
        [offsets_to_row_indices(lengths_to_offsets(lists.value_lengths())), rows]
    )
    flat = pa.concat_arrays([lists.flatten(), values]).take(
        np.argsort(rows, kind="stable")
    )
    return to_list_array(
        flat, lengths_to_offsets(np.bincount(rows, minlength=len(lists)))
    )


def _longest_matches_in_partition(
    broadcast: CachedBroadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the best match for each benchmark suffix across all shards of a partition."""
    benchmark = broadcast.value
    best = np.zeros((3, len(benchmark.suffixes)), dtype=np.int64)
    for shard in iter_text_chunks(batches, _SHARD_BYTES):
        probe, matches = benchmark.search(shard["text"])
        eligible = np.flatnonzero(matches.lengths >= np.maximum(best[0], 1))
        rows, positions = probe.array.locate(np.arange(probe.array.starts[-1]))
        doc_ids, doc_ranks = np.unique(shard["doc_id"].to_numpy(), return_inverse=True)
        min_keys = _least(
            doc_ranks[rows] << 32 | positions,
            matches.low[eligible],
            matches.high[eligible],
        )
        candidates = np.stack(
            [
                matches.lengths[eligible],
                doc_ids[min_keys >> 32],
                min_keys & _LOW_32_MASK,
            ]
        )
        length, doc_id, position = best[:, eligible]
        is_earlier = (candidates[1] < doc_id) | (candidates[1] == doc_id) & (
            candidates[2] < position
        )
        is_better = (candidates[0] > length) | is_earlier
        best[:, eligible[is_better]] = candidates[:, is_better]
    columns = [benchmark.item_ids.take(benchmark.items), benchmark.starts, *best]
    names = ["item_id", "start", "length", "doc_id", "position"]
    yield pa.record_batch(columns, names).filter(best[0] > 0)


def _least(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Answer range minimum queries using two overlapping power-of-two ranges (a sparse table)."""
    minima = np.zeros(len(low), dtype=values.dtype)
    levels = np.frexp(high - low)[1] - 1
    for level in range(levels.max(initial=-1) + 1):
        level_mask, width = levels == level, 1 << level
        minima[level_mask] = np.minimum(
            values[low[level_mask]], values[high[level_mask] - width]
        )
        values = np.minimum(values[:-width], values[width:])
    return minima
