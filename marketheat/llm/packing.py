"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Based on Csirik and Johnson, *Bounded Space On-Line Bin Packing: Best is Better than First* (2001).
"""

import zlib
from collections.abc import Iterable, Iterator
from itertools import batched, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketheat.llm.bpe import Encoder
from marketheat.llm.frames import iter_text_chunks
from marketheat.llm.vocabularies import read_vocabulary
from marketheat.runtime import collect_scalar

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids_crc32": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "ids": pa.list_(pa.int32()),
    }
)
# Every task ends with a partially filled sequence, so smaller partitions are coalesced.
_MIN_BYTES_PER_TASK = 2 * 2**20
_CHUNK_BYTES = 4 * 2**20
_PIECES_PER_BATCH = 256


class _Piece(NamedTuple):
    doc_id: int | None
    number: int
    start: int
    ids: np.ndarray


class OpenBins:
    """Up to ``limit`` partially filled bins, indexed by free space.

    Bit ``n`` of a bitmask is set when an open bin has exactly ``n`` free. The best fit is the
    lowest set bit at or above the item's size, and the fullest bin is the lowest set bit overall.
    """

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._by_free_space: list[list[int]] = [[] for _ in range(capacity)]
        self._bits = self._open = self._made = 0

    def place(self, size: int) -> tuple[int, int]:
        """Put an item in the fullest bin that has room; return the bin id and the item's offset."""
        if fit_mask := self._bits >> size << size:
            bin_id, free_space = self._take_lowest(fit_mask)
        else:
            if self._open == self._limit and size < self._capacity:
                self._take_lowest(self._bits)
            bin_id, free_space = self._made, self._capacity
            self._made += 1
        if free_space > size:
            self._by_free_space[free_space - size].append(bin_id)
            self._bits |= 1 << (free_space - size)
            self._open += 1
        return bin_id, self._capacity - free_space

    def _take_lowest(self, mask: int) -> tuple[int, int]:
        free_space = (mask & -mask).bit_length() - 1
        bin_id = self._by_free_space[free_space].pop()
        if not self._by_free_space[free_space]:
            self._bits ^= 1 << free_space
        self._open -= 1
        return bin_id, free_space


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 0,
    open_bins: int = 2048,
    lookahead: int = 4096,
) -> DataFrame:
    """Pack documents, each followed by ``end_id``, into sequences of at most ``capacity`` tokens.

    Only documents that exceed ``capacity`` are split: the first piece holds the remainder and the
    rest are full. Each output row is a piece with its ``doc_id``, index ``piece``, ``start`` in the
    document, ``length``, token ``ids``, their checksum ``ids_crc32`` (over little-endian 32-bit
    integers), and assigned ``sequence_id`` and ``offset``. Sequences have no gaps.

    Each partition is packed as a stream with up to ``open_bins`` open sequences, avoiding a
    shuffle. Pieces are buffered ``lookahead`` at a time and packed longest first; a lookahead of 1
    keeps stream order. The stream is sorted by hash, which also breaks ties, so task retries are
    deterministic. Duplicate documents are no more likely to share a sequence than any other pair.

    A null or empty text becomes the single token ``end_id``. Document ids are passed through: nulls
    stay null and rows are not deduplicated. Other columns are ignored, and empty input returns no
    rows.
    """
    if min(capacity, open_bins, lookahead) < 1:
        raise ValueError("capacity, open_bins and lookahead must be positive")
    encoder = Encoder(docs.sparkSession, read_vocabulary(tokenizer_file))

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(capacity, open_bins)
        base_sequence_id = TaskContext.get().partitionId() << 32
        ordered_pieces = _iter_longest_first(
            _pieces(batches, encoder, capacity, end_id), lookahead
        )
        for pieces in batched(ordered_pieces, _PIECES_PER_BATCH):
            doc_ids, piece_numbers, starts, ids = zip(*pieces)
            lengths = list(map(len, ids))
            sequence_ids, offsets = zip(*map(bins.place, lengths))
            checksums = list(map(zlib.crc32, ids))
            sequence_ids = np.add(sequence_ids, base_sequence_id)
            columns = [
                doc_ids,
                piece_numbers,
                starts,
                lengths,
                checksums,
                sequence_ids,
                offsets,
                ids,
            ]
            yield pa.record_batch(columns, _PIECES_SCHEMA)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    total_bytes = (
        collect_scalar(
            texts.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1))
        )
        or 0
    )
    # The first sort makes row ids independent of input order; the second scatters duplicate rows.
    return (
        texts.coalesce(max(1, total_bytes // _MIN_BYTES_PER_TASK))
        .sortWithinPartitions(F.xxhash64("doc_id", "text"))
        .withColumn("draw", F.xxhash64(F.monotonically_increasing_id()))
        .sortWithinPartitions("draw")
        .mapInArrow(pack_partition, from_arrow_schema(_PIECES_SCHEMA))
    )


def build_training_sequences(pieces: DataFrame) -> DataFrame:
    """Return each sequence's token ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.flatten("pieces.ids").alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _iter_longest_first(pieces: Iterator[_Piece], lookahead: int) -> Iterator[_Piece]:
    """Yield pieces longest first within each buffer of ``lookahead`` pieces.

    Duplicates would sort next to each other, so repeats use the preceding piece's length, which is
    effectively random, as their sort key.
    """
    while buffer := list(islice(pieces, lookahead)):
        seen, sort_keys = set(), []
        for i, (doc_id, piece_number, _, ids) in enumerate(buffer):
            piece_key = doc_id, piece_number, len(ids)
            sort_keys.append(len(buffer[i - 1].ids if piece_key in seen else ids))
            seen.add(piece_key)
        buffer = [buffer[i] for i in np.argsort(sort_keys, kind="stable")]
        while buffer:
            yield buffer.pop()


def _pieces(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, capacity: int, end_id: int
) -> Iterator[_Piece]:
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        ids, offsets = encoder.encode(chunk["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype("<i4", copy=False)
        bounds = pairwise((offsets + np.arange(len(offsets))).tolist())
        for doc_id, (doc_start, doc_end) in zip(chunk["doc_id"].to_pylist(), bounds):
            split_points = [doc_start, *reversed(range(doc_end, doc_start, -capacity))]
            for piece_number, (start, end) in enumerate(pairwise(split_points)):
                yield _Piece(doc_id, piece_number, start - doc_start, ids[start:end])
