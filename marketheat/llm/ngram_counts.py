"""Count a corpus's words and n-grams in Spark and store them as sorted hash arrays.

Counts are additive, so each task pre-aggregates before the shuffle. Rows are sharded by the hash
of the full n-gram, so frequent words or contexts cannot cause skew. Each shard's rows are shuffled
as one compressed block, since one Spark row per n-gram would be larger than the source text.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketheat.llm.arrays import (
    argsort_hashes,
    hash_rows,
    narrowed,
    lengths_to_offsets,
    concat_ranges,
    approx_argsort_hashes,
    run_offsets,
)
from marketheat.llm.frames import (
    release_memory,
    with_shuffle_cleanup,
    limit_arrow_batch_bytes,
    iter_text_chunks,
)
from marketheat.llm.hash_arrays import ShardedHashTable, fits_in_worker_memory
from marketheat.llm.routed_lookups import (
    PAYLOAD_SCHEMA,
    serialize_payload,
    route_lookups,
)
from marketheat.llm.words import TokenizedTexts, hash_strings, split_words
from marketheat.runtime import materialize, collect_scalar

UNKNOWN, BEGIN, END, FIRST_WORD = range(4)
_BLOCKS_SCHEMA = "shard long, block binary"
_TEXT_BYTES_PER_SHARD = 16 * 2**20
_CHUNK_BYTES = 6 * 2**20
# A task merges its buffered blocks whenever they reach this many rows.
_ROWS_BEFORE_MERGING = 3_000_000

# Columnar data as unsigned integer arrays: key columns first, then the value columns to sum.
Columns = list[np.ndarray]


@dataclass(frozen=True)
class NgramCounts:
    """The ``vocabulary`` and one table in ``grams`` per n-gram order, starting at 1.

    The vocabulary maps a word's hash to its id and count. Highest-order n-grams store their count.
    Lower-order n-grams store five values: the continuation count (distinct preceding words) and,
    as a context for the next order, the sum of their successors' counts and the number of
    successors with a count of 1, 2, and 3 or more.
    """

    vocabulary: ShardedHashTable
    grams: tuple[ShardedHashTable, ...]


def count_ngrams(
    docs: DataFrame, order: int, folder: str, worker_bytes: int | None = None
) -> NgramCounts:
    """Count all words and all n-grams of up to ``order`` tokens, lowercasing A-Z."""
    texts = docs.select(F.make_valid_utf8("text").alias("text"))
    total_bytes = collect_scalar(texts.agg(F.sum(F.octet_length("text")))) or 1
    shard_bits = (total_bytes // _TEXT_BYTES_PER_SHARD).bit_length()
    run_id = uuid.uuid4().hex
    vocabulary = ShardedHashTable(f"{folder}/words-{run_id}", shard_bits, width=2)
    ngram_tables = tuple(
        ShardedHashTable(
            f"{folder}/{n}-grams-{run_id}",
            shard_bits,
            1 if n == order else 5,
            key_bits=32,
        )
        for n in range(1, order + 1)
    )
    # Leave headroom: the last text can overshoot the limit, and a batch should still be one chunk.
    with limit_arrow_batch_bytes(docs.sparkSession, _CHUNK_BYTES * 49 // 50):
        _count_words(texts, vocabulary)
        _count_ngram_tables(texts, vocabulary, ngram_tables, worker_bytes)
    return NgramCounts(vocabulary, ngram_tables)


def padded_tokens(
    words: TokenizedTexts, ids: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the padded token ids and the positions to predict.

    Each text is prefixed with ``order - 1`` ``BEGIN`` tokens and followed by one ``END`` token.
    """
    starts = lengths_to_offsets(words.counts + order)
    tokens = np.full(starts[-1], BEGIN, dtype=ids.dtype)
    tokens[concat_ranges(starts[:-1] + order - 1, words.counts)] = ids.take(words.codes)
    tokens[starts[1:] - 1] = END
    return tokens, concat_ranges(starts[:-1] + order - 1, words.counts + 1)


def _count_words(texts: DataFrame, vocabulary: ShardedHashTable) -> None:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            words = split_words(chunk["text"], lower=True)
            counts = np.bincount(words.codes, minlength=len(words.spellings))
            columns = [
                hash_strings(words.spellings)[counts > 0],
                narrowed(counts[counts > 0]),
            ]
            yield _pack_shard_blocks(columns, 1, vocabulary)

    def write_shard(
        shard: int, hashes: np.ndarray, columns: Columns
    ) -> Iterable[pa.RecordBatch]:
        # Frequent words get small ids, which keeps the n-gram blocks small.
        ranks = np.argsort(np.argsort(~columns[1], kind="stable"))
        ids = FIRST_WORD + ranks * vocabulary.shards + shard
        vocabulary.write(shard, hashes, [ids, columns[1]])
        return ()

    written = _reduce_by_shard(
        texts.mapInArrow(count_partition, _BLOCKS_SCHEMA),
        vocabulary.shards,
        1,
        1,
        write_shard,
    )
    materialize(with_shuffle_cleanup(written))


def _count_ngram_tables(
    texts: DataFrame,
    vocabulary: ShardedHashTable,
    ngram_tables: Sequence[ShardedHashTable],
    worker_bytes: int | None,
) -> None:
    order = len(ngram_tables)

    def count_chunk(
        words: TokenizedTexts, ids: np.ndarray, _: np.ndarray
    ) -> pa.RecordBatch:
        tokens, positions = padded_tokens(words, ids, order)
        columns = [tokens.take(positions - lag) for lag in reversed(range(order))]
        return _pack_shard_blocks(
            [*columns, np.ones(len(positions), dtype=np.uint8)], order, ngram_tables[-1]
        )

    def make_shard_writer(n: int) -> Callable:
        def write_shard(
            shard: int, hashes: np.ndarray, columns: Columns
        ) -> Iterator[pa.RecordBatch]:
            ngram_tables[n - 1].write(shard, hashes, columns[n:])
            for lower_order in (
                _derive_lower_order_ngrams(columns[: n + 1]) if n > 1 else ()
            ):
                yield _pack_shard_blocks(lower_order, n - 1, ngram_tables[n - 2])

        return write_shard

    blocks = map_known_words(
        texts, vocabulary, count_chunk, _BLOCKS_SCHEMA, worker_bytes
    )
    for n in range(order, 0, -1):
        blocks = _reduce_by_shard(
            blocks,
            vocabulary.shards,
            n,
            ngram_tables[n - 1].width,
            make_shard_writer(n),
        )
    materialize(with_shuffle_cleanup(blocks))


def look_up_words(
    words: TokenizedTexts, vocabulary: ShardedHashTable, mapped: dict
) -> np.ndarray:
    """Return the vocabulary ids and training counts of the distinct words."""
    return vocabulary.lookup(_hash_distinct_words(words), mapped).T


def map_known_words(
    texts: DataFrame,
    vocabulary: ShardedHashTable,
    compute: Callable[..., pa.RecordBatch],
    schema: str,
    worker_bytes: int | None = None,
) -> DataFrame:
    """Apply ``compute(words, ids, counts, *extra_columns)`` to each chunk of texts.

    Ids and counts match ``look_up_words``, and ``extra_columns`` are the numeric columns after
    ``text``. If the vocabulary does not fit in worker memory, lookups are routed to its shards.
    """

    def tokenize(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[TokenizedTexts, list[np.ndarray]]]:
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            yield split_words(chunk["text"], lower=True), list(
                map(np.asarray, chunk.columns[1:])
            )

    def compute_locally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mapped = {}
        for words, extra_columns in tokenize(batches):
            yield compute(
                words, *look_up_words(words, vocabulary, mapped), *extra_columns
            )

    def serialize_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, extra_columns in tokenize(batches):
            yield serialize_payload(
                _hash_distinct_words(words), words.codes, words.offsets, *extra_columns
            )

    def compute_from_lookups(
        lookup_results: Iterator[np.ndarray], *arrays: np.ndarray
    ) -> pa.RecordBatch:
        hashes, codes, offsets, *extra_columns = arrays
        return compute(
            TokenizedTexts(pa.array(hashes), codes, offsets),
            *next(lookup_results).T,
            *extra_columns,
        )

    if fits_in_worker_memory([vocabulary], worker_bytes):
        return texts.mapInArrow(compute_locally, schema)
    payloads = texts.mapInArrow(serialize_chunks, PAYLOAD_SCHEMA)
    return route_lookups(
        payloads,
        [vocabulary],
        lambda hashes, *_: [hashes],
        compute_from_lookups,
        schema,
    )


def _hash_distinct_words(words: TokenizedTexts) -> np.ndarray:
    return hash_rows([hash_strings(words.spellings)])


def _derive_lower_order_ngrams(columns: Columns) -> Iterator[Columns]:
    """Yield continuation counts for observed n-grams' suffixes, then stats for their contexts."""
    *ids, counts = (column[columns[-1] > 0] for column in columns)
    zeros = np.zeros(len(counts), dtype=np.uint8)
    count_buckets = (
        flags.view(np.uint8) for flags in (counts == 1, counts == 2, counts > 2)
    )
    yield [*ids[1:], zeros + 1, zeros, zeros, zeros, zeros]
    yield [*ids[:-1], zeros, counts, *count_buckets]


def _reduce_by_shard(
    blocks: DataFrame,
    num_shards: int,
    keys: int,
    num_values: int,
    write_shard: Callable,
) -> DataFrame:
    """Aggregate each shard and call ``write_shard(shard, hashes, columns)``, even if it is empty."""

    def reduce_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (pair for batch in batches for pair in zip(*batch.to_pydict().values()))
        for shard, group in groupby(pairs, itemgetter(0)):
            unpacked = (
                _unpack_block(block, keys + num_values) for _, block in group if block
            )
            yield from write_shard(
                shard, *_merge_partial_counts(unpacked, keys, num_values)
            )
            release_memory()

    empty_blocks = (
        blocks.sparkSession.range(num_shards)
        .coalesce(1)
        .withColumn("block", F.lit(b""))
    )
    partitioned = blocks.union(empty_blocks).repartitionById(
        num_shards, F.col("shard").cast("int")
    )
    return partitioned.sortWithinPartitions("shard").mapInArrow(
        reduce_partition, _BLOCKS_SCHEMA
    )


def _merge_partial_counts(
    parts: Iterable[Columns], keys: int, num_values: int
) -> tuple[np.ndarray, Columns]:
    """Return the key hashes in ascending order and one row of totals per key."""

    def merge(buffered: list[Columns]) -> tuple[np.ndarray, Columns]:
        columns = list(map(np.concatenate, zip(*buffered)))
        hashes = hash_rows(columns[:keys])
        return _sum_by_hash(columns, keys, hashes, argsort_hashes(hashes))

    buffered, unmerged_rows = [[np.zeros(0, dtype=np.uint8)] * (keys + num_values)], 0
    for part in parts:
        if unmerged_rows >= _ROWS_BEFORE_MERGING:
            buffered, unmerged_rows = [merge(buffered)[1]], 0
        buffered.append(part)
        unmerged_rows += len(part[0])
    return merge(buffered)


def _sum_by_hash(
    columns: Columns, keys: int, hashes: np.ndarray, sort_order: np.ndarray
) -> tuple[np.ndarray, Columns]:
    """Reorder hashes and rows by ``sort_order`` and sum adjacent rows with the same hash."""
    hashes = hashes.take(sort_order)
    bounds = run_offsets(hashes)
    first_indices = sort_order.take(bounds[:-1])

    def sum_runs(column: np.ndarray) -> np.ndarray:
        if not column.any():
            return column[: len(first_indices)]
        return narrowed(
            np.diff(lengths_to_offsets(column.take(sort_order)).take(bounds))
        )

    key_columns = (column.take(first_indices) for column in columns[:keys])
    return hashes.take(bounds[:-1]), [*key_columns, *map(sum_runs, columns[keys:])]


def _pack_shard_blocks(
    columns: Columns, keys: int, table: ShardedHashTable
) -> pa.RecordBatch:
    """Pre-aggregate rows and pack them into one compressed block per shard.

    A single sort by shard, first column and hash groups equal keys and keeps the deltas small when
    the first column is delta-encoded. Columns are stored as separate byte planes, which compress
    much better than interleaved bytes.
    """
    hashes = hash_rows(columns[:keys])
    shard_bits = table.shard_bits
    first_bits = int(columns[0].max(initial=1)).bit_length()
    secondary_key = (
        columns[0].astype(np.uint64) << (64 - first_bits)
        | hashes << shard_bits >> first_bits
    )
    sort_order = approx_argsort_hashes(
        hashes & np.uint64(2**64 - 2 ** (64 - shard_bits)) | secondary_key >> shard_bits
    )
    hashes, (first_column, *other_columns) = _sum_by_hash(
        columns, keys, hashes, sort_order
    )
    bounds = run_offsets(table.shard_of(hashes))
    deltas = first_column - np.roll(first_column, 1)
    deltas[bounds[:-1]] = first_column[bounds[:-1]]

    widths = bytes(column.itemsize for column in (deltas, *other_columns))
    planes = [
        column.view(np.uint8)[byte::width].copy()
        for column, width in zip((deltas, *other_columns), widths)
        for byte in range(width)
    ]
    compressor = zstandard.ZstdCompressor(level=1)
    blocks = [
        widths + _compress(compressor, planes, slice(*rows))
        for rows in pairwise(bounds)
    ]
    shards = table.shard_of(hashes[bounds[:-1]])
    return pa.record_batch({"shard": shards, "block": pa.array(blocks, pa.binary())})


def _compress(
    compressor: zstandard.ZstdCompressor, planes: Columns, rows: slice
) -> bytes:
    frame = compressor.compressobj(size=len(planes) * len(planes[0][rows]))
    flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    parts = [frame.compress(plane[rows]) + frame.flush(flush_mode) for plane in planes]
    return b"".join([*parts, frame.flush()])


def _unpack_block(block: bytes, column_count: int) -> Columns:
    widths = block[:column_count]
    data = np.frombuffer(zstandard.decompress(block[column_count:]), np.uint8)
    planes = iter(data.reshape(sum(widths), -1))
    columns = [
        np.stack(list(islice(planes, width)), axis=1).view(f"u{width}").ravel()
        for width in widths
    ]
    return [np.cumsum(columns[0], dtype=columns[0].dtype), *columns[1:]]
