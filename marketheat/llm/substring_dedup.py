"""Cross-document substring deduplication using difference-cover anchors.

A difference cover modulo ``v`` is a set of about ``√v`` residues among which every difference
occurs (Burkhardt and Kärkkäinen, 2003). For any two copies of a passage, there is therefore an
offset below ``v`` words at which both are at a cover position. Only anchors starting at these
positions are hashed across the whole corpus. Duplicate anchors are expanded to the full windows
around them, and only those candidate windows are compared.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketheat.llm.arrays import (
    from_list_array,
    argsort_hashes,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
    splitmix64,
    to_list_array,
)
from marketheat.llm.columns import text_variant, temp_column_name
from marketheat.llm.frames import (
    select_valid_texts,
    with_shuffle_cleanup,
    iter_text_chunks,
    with_text_results,
)
from marketheat.llm.words import TokenizedTexts, to_utf8_bytes, split_words
from marketheat.runtime import broadcast_if_small

# Perfect difference sets, keyed by period: every difference occurs exactly once.
_DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}
# A row with ``run`` = 0 is a hash to check globally. Otherwise, ``run`` is the number of
# consecutive positions already confirmed as duplicates within their chunk.
_OCCURRENCES_SCHEMA = "hash long, doc_id long, variant int, position int, run int"
_CHUNK_BYTES = 4 * 2**20


@dataclass(frozen=True)
class DifferenceCover:
    """Anchor positions and length, chosen so that identical windows always share an anchor."""

    period: int
    residues: tuple[int, ...]
    anchor_length: int

    @classmethod
    def for_window(cls, window: int) -> "DifferenceCover":
        """Return the sparsest cover whose anchors stay selective (at least a third of a window)."""
        if window < 1:
            raise ValueError("a window has at least one word")
        period = max(
            period
            for period in _DIFFERENCE_COVERS
            if 3 * (window - period + 1) >= window
        )
        return cls(period, _DIFFERENCE_COVERS[period], window - period + 1)

    def anchor_starts(self, words: TokenizedTexts, window: int) -> np.ndarray:
        """Return cover positions where an anchor fits, skipping texts shorter than ``window``."""
        start_counts = np.where(
            words.counts >= window, words.counts - self.anchor_length + 1, 0
        )
        in_cover = np.isin(np.arange(self.period), self.residues)
        is_anchor = in_cover[
            concat_ranges(np.zeros_like(start_counts), start_counts) % self.period
        ]
        return concat_ranges(words.offsets[:-1], start_counts)[is_anchor]


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs under a smaller ``doc_id``.

    Rewrites ``text``, preserving the remaining whitespace, and adds ``n_words``, ``n_removed`` and
    ``removed`` (half-open spans of word positions). Windows are taken from the original input and
    compared by 64-bit hash. Repeats within a single document are kept.

    Null, empty and short texts are unchanged. Rows with the same id are not deduplicated against
    each other, and rows with a null id are excluded from matching. All rows are kept, including
    duplicates, and long texts are not truncated. Other columns are preserved, and empty input
    produces empty output.
    """
    spans_col = temp_column_name("found")
    spans = with_shuffle_cleanup(
        find_repeated_spans(docs, window).select(F.struct("*").alias(spans_col))
    )
    join_condition = (F.col("doc_id") == F.col(spans_col).doc_id) & (
        text_variant() == F.col(spans_col).variant
    )
    removed = F.coalesce(F.col(spans_col).spans, F.array())
    docs_with_spans = docs.join(
        broadcast_if_small(spans), join_condition, "left"
    ).withColumn("removed", removed)
    schema = "text string, n_words long, n_removed long"
    return with_text_results(
        docs_with_spans.drop(spans_col), schema, _remove_spans_batch, F.col("removed")
    )


def find_repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Return the word ``spans`` to remove for each affected ``doc_id`` and text ``variant``."""
    cover = DifferenceCover.for_window(window)
    texts = select_valid_texts(docs)
    by_hash = Window.partitionBy("hash")

    anchors = _find_occurrences(
        texts, lambda chunk: _find_anchor_occurrences(chunk, cover, window)
    )
    is_duplicate = F.count("*").over(by_hash) > 1
    window_starts = with_shuffle_cleanup(
        _build_spans(anchors, is_duplicate, before=cover.period - 1)
    )

    candidates = texts.join(broadcast_if_small(window_starts), ["doc_id", "variant"])
    windows = _find_occurrences(
        candidates, lambda chunk: _find_window_occurrences(chunk, window)
    )
    is_later_copy = F.col("doc_id") > F.min("doc_id").over(by_hash)
    return _build_spans(windows, is_later_copy, after=window - 1)


def _find_occurrences(
    texts: DataFrame, find_in_chunk: Callable[[pa.RecordBatch], pa.RecordBatch]
) -> DataFrame:
    """Find occurrences per chunk, resolving local duplicates before the shuffle.

    A chunk emits each hash for only one document, so a passage's hashes are shuffled once per
    chunk regardless of how many documents contain it.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            keys = np.stack(
                [chunk["doc_id"].to_numpy(), chunk["variant"].to_numpy()], axis=1
            )
            yield find_in_chunk(
                chunk.take(np.unique(keys, axis=0, return_index=True)[1])
            )

    return texts.mapInArrow(process_partition, _OCCURRENCES_SCHEMA)


def _find_anchor_occurrences(
    chunk: pa.RecordBatch, cover: DifferenceCover, window: int
) -> pa.RecordBatch:
    words = split_words(chunk["text"])
    starts = cover.anchor_starts(words, window)
    hashes = words.sequence_hashes(starts, cover.anchor_length)
    order = argsort_hashes(hashes)
    runs = run_offsets(hashes[order])
    duplicates = order[np.repeat(np.diff(runs) > 1, np.diff(runs))]
    return _build_occurrence_batch(
        chunk, words, starts, hashes, asked=order[runs[:-1]], settled=duplicates
    )


def _find_window_occurrences(chunk: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = split_words(chunk["text"])
    rows, span_starts, span_ends = _unpack_spans(chunk["spans"])
    window_counts = np.minimum(span_ends, words.counts[rows] - window + 1) - span_starts
    starts = concat_ranges(
        words.offsets[rows] + span_starts, np.maximum(window_counts, 0)
    )
    hashes = words.sequence_hashes(starts, window)
    order = argsort_hashes(hashes)
    runs = run_offsets(hashes[order])
    doc_ids = chunk["doc_id"].to_numpy()[
        offsets_to_row_indices(words.offsets)[starts[order]]
    ]
    is_later_copy = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, runs[:-1]), np.diff(runs)
    )
    return _build_occurrence_batch(
        chunk,
        words,
        starts,
        hashes,
        asked=order[~is_later_copy],
        settled=order[is_later_copy],
    )


def _build_occurrence_batch(
    chunk: pa.RecordBatch,
    words: TokenizedTexts,
    starts: np.ndarray,
    hashes: np.ndarray,
    asked: np.ndarray,
    settled: np.ndarray,
) -> pa.RecordBatch:
    row_indices = offsets_to_row_indices(words.offsets)
    asked = np.sort(asked)
    settled = starts[np.sort(settled)]
    runs = run_offsets(settled + row_indices[settled] - np.arange(len(settled)))
    positions = np.concatenate([starts[asked], settled[runs[:-1]]])
    keys = chunk.select(["doc_id", "variant"]).take(row_indices[positions])
    # Confirmed duplicate runs need no global check, so key them by location to avoid shuffle skew.
    synthetic_hashes = splitmix64(
        splitmix64(keys["doc_id"].to_numpy()[len(asked) :]) + splitmix64(runs[:-1])
    )
    columns = {
        "hash": np.concatenate([hashes[asked], synthetic_hashes]).view(np.int64),
        "doc_id": keys["doc_id"],
        "variant": keys["variant"],
        "position": (positions - words.offsets[row_indices[positions]]).astype(
            np.int32
        ),
        "run": np.concatenate([np.zeros(len(asked)), np.diff(runs)]).astype(np.int32),
    }
    return pa.record_batch(columns)


def _build_spans(
    occurrences: DataFrame, condition: Column, before: int = 0, after: int = 0
) -> DataFrame:
    """Build padded, merged spans per text from confirmed duplicates and ``condition`` matches."""
    position, run = F.col("position"), F.col("run")
    start = F.greatest(position - before, F.lit(0))
    end = position + F.greatest(run, F.lit(1)) + after
    return (
        occurrences.withColumn("holds", condition)
        .filter((run > 0) | F.col("holds"))
        .groupBy("doc_id", "variant")
        .agg(F.sort_array(F.collect_set(start * F.lit(2**32) + end)).alias("spans"))
        .mapInArrow(
            _merge_spans,
            "doc_id long, variant int, spans array<struct<start: int, end: int>>",
        )
    )


def _merge_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed, offsets = from_list_array(batch["spans"])
        # Put the row index in the high bits so that one running maximum works across all rows.
        row_base = offsets_to_row_indices(offsets) << 32
        starts = row_base + (packed >> 32)
        ends = np.maximum.accumulate(row_base + packed % 2**32)
        is_new_span = np.concatenate([[True], starts[1:] > ends[:-1]])
        bounds = [
            starts[is_new_span].astype(np.int32),
            ends[np.roll(is_new_span, -1)].astype(np.int32),
        ]
        merged = pa.StructArray.from_arrays(bounds, ["start", "end"])
        yield batch.set_column(
            2, "spans", to_list_array(merged, lengths_to_offsets(is_new_span)[offsets])
        )


def _unpack_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts, ends = spans.flatten().flatten()
    rows = offsets_to_row_indices(lengths_to_offsets(spans.value_lengths().to_numpy()))
    return rows, starts.to_numpy(), ends.to_numpy()


def _remove_spans_batch(
    texts: pa.Array, removed: pa.ListArray
) -> tuple[pa.Array, list[int], list[int]]:
    deduped_texts = []
    word_counts = []
    removed_counts = []
    for text, spans in zip(to_utf8_bytes(texts), removed.to_pylist()):
        word_counts.append(len(text.split()) if text else 0)
        removed_counts.append(sum(span["end"] - span["start"] for span in spans))
        deduped_texts.append(_remove_spans(text, spans) if spans else text)
    return pa.array(deduped_texts, pa.string()), word_counts, removed_counts


def _remove_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
    """Remove the words in ``spans`` from the text, along with their trailing whitespace."""
    data = np.frombuffer(b" " + text, np.uint8)
    is_whitespace = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    word_starts = np.append(
        np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(text)
    )
    byte_offsets = (
        word_starts[span[bound]] for span in spans for bound in ("start", "end")
    )
    return b"".join(
        text[start:end] for start, end in batched([0, *byte_offsets, len(text)], 2)
    )
