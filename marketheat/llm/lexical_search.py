"""Exact BM25 search over posting lists that are blocked by document similarity.

The texts are scanned once into term-frequency vectors over the query vocabulary, from which Spark
aggregates the corpus statistics. Each task then indexes and searches its own shards of those
vectors, so postings are never shuffled and frequent terms cannot cause task skew.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketheat.llm.arrays import (
    from_list_array,
    offsets_to_row_indices,
    run_offsets,
    bounded_slices,
    to_list_array,
)
from marketheat.llm.blocked_lists import (
    BlockedInvertedIndex,
    TopKAccumulator,
    SparseRows,
)
from marketheat.llm.frames import iter_item_blocks, iter_text_chunks
from marketheat.llm.words import TokenizedTexts, split_terms
from marketheat.runtime import materialize_as_parquet, literal_table

VECTORS_SCHEMA = "doc_id long, length long, terms array<int>, counts array<int>"

# Maximum summary entries per shard, and the fixed overhead added for each document.
_SHARD_LOAD, _DOCUMENT_LOAD = 2**24, 2**11
_QUERIES_AT_ONCE = 512


@dataclass(frozen=True)
class Bm25:
    """BM25 in 64-bit integer arithmetic, so scores and ties do not depend on summation order.

    Scores are scaled by 10^9 and omit the constant factor ``k1 + 1``.
    """

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative, and b_percent must be in 0..100"
            )

    def weight(self, holders: int, num_docs: int) -> int:
        """Return the scaled IDF of a term that occurs in ``holders`` of ``num_docs`` documents."""
        return math.floor(1000 * math.log((2 * num_docs + 2) / (2 * holders + 1)))

    def length_norms(
        self, lengths: np.ndarray, num_docs: int, terms: int
    ) -> np.ndarray:
        """Return document length norms in percent, using Python integers to avoid overflow."""
        relative_lengths = lengths.astype(object) * (self.b_percent * num_docs) // terms
        return 100 - self.b_percent + relative_lengths.astype(np.int64)

    def impacts(self, counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequency, in millionths, for each count and length norm."""
        return 10**9 * counts // (1000 * counts + self.k1_tenths * norms)


@dataclass(frozen=True)
class CorpusStats:
    """Non-empty document count, total term count and per-term document frequency (``holders``)."""

    documents: int
    terms: int
    holders: np.ndarray


@dataclass(frozen=True)
class TermIndex:
    """Materialized term ``vectors`` of a corpus over a ``vocabulary``, reusable across searches."""

    vocabulary: pa.Array
    vectors: DataFrame
    statistics: CorpusStats


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    scoring: Bm25 = Bm25(),
    block_size: int = 8,
    pass_bytes: int = 2**20,
) -> DataFrame:
    """Return each item's top ``k`` documents as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each
    query term counts once and only positive scores are returned. Ranks start at 1, with ties broken
    by ascending id. The corpus is scanned once per ``pass_bytes`` of items.

    Texts are never truncated, and null or empty texts have no terms. Rows with a null id are
    skipped. Items that share an id are merged into one query; documents that share an id are
    counted and ranked separately. Other columns are ignored. If either input is empty, so is the
    result.
    """
    return rank_indexed(
        partial(index_terms, docs), items, k, scoring, block_size, pass_bytes
    )


def rank_indexed(
    get_index: Callable[[pa.Array], TermIndex],
    items: DataFrame,
    k: int = 10,
    scoring: Bm25 = Bm25(),
    block_size: int = 8,
    pass_bytes: int = 2**20,
) -> DataFrame:
    """Rank like ``rank_documents``, using the index ``get_index`` returns for the query terms."""
    if min(k, block_size) < 1:
        raise ValueError("k and block_size must be positive")
    schema = f"{items.select('item_id').schema.toNullable().toDDL()}, doc_id long, score long"
    results = [literal_table(items.sparkSession, [], schema)]
    for block in iter_item_blocks(items, pass_bytes):
        index = get_index(split_terms(block["text"]).spellings)
        query_batch = QueryBatch(block, index.vocabulary, index.statistics, scoring)
        results.append(
            index.vectors.mapInArrow(
                partial(query_batch.best_of, k, block_size), schema
            )
        )
    rank = F.row_number().over(
        Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    )
    ranked = reduce(DataFrame.union, results).select(
        "item_id", rank.alias("rank"), "doc_id", "score"
    )
    return ranked.filter(F.col("rank") <= k)


def index_terms(docs: DataFrame, vocabulary: pa.Array) -> TermIndex:
    """Materialize document lengths and vocabulary term counts, and compute corpus statistics."""

    def vectorize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = split_terms(chunk["text"])
            counts = _count_terms(words, words.offsets, vocabulary)
            list_arrays = (
                to_list_array(flat, counts.offsets)
                for flat in (counts.terms, counts.values)
            )
            columns = [chunk["doc_id"], words.counts.astype(np.int64), *list_arrays]
            yield pa.record_batch(columns, ["doc_id", "length", "terms", "counts"])

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    term_counts = texts.filter(F.col("doc_id").isNotNull()).mapInArrow(
        vectorize, VECTORS_SCHEMA
    )
    vectors = materialize_as_parquet(
        term_counts.filter(F.col("length") > 0), "term-vectors"
    )
    num_docs, total_terms = vectors.agg(F.count("*"), F.sum("length")).first()
    doc_counts = (
        vectors.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_freqs = np.zeros(len(vocabulary), dtype=np.int64)
    doc_freqs[doc_counts["term"].to_numpy()] = doc_counts["count"].to_numpy()
    statistics = CorpusStats(num_docs, total_terms or 0, doc_freqs)
    return TermIndex(vocabulary, vectors.filter(F.size("terms") > 0), statistics)


class QueryBatch:
    """A block of items as IDF-weighted queries, with term ids by descending document frequency."""

    def __init__(
        self,
        items: pa.RecordBatch,
        vocabulary: pa.Array,
        statistics: CorpusStats,
        scoring: Bm25,
    ):
        self._statistics = statistics
        self._scoring = scoring
        frequency_order = np.argsort(-statistics.holders, kind="stable")
        self._numbers = np.argsort(frequency_order)
        doc_freqs = statistics.holders[frequency_order].tolist()
        self._weights = np.array(
            [scoring.weight(n, statistics.documents) for n in doc_freqs]
        )

        words = split_terms(items["text"])
        item_offsets = run_offsets(items["item_id"].to_numpy(zero_copy_only=False))
        counts = _count_terms(
            words, words.offsets[item_offsets], vocabulary.take(frequency_order)
        )
        self._item_ids = items["item_id"].take(item_offsets[:-1])
        self.queries = SparseRows(
            counts.terms, self._weights[counts.terms], counts.offsets
        )

    def best_of(
        self, k: int, block_size: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each item's top ``k`` documents within one partition.

        Results from each shard raise the score thresholds used to prune the next.
        """
        starts = range(0, len(self.queries), _QUERIES_AT_ONCE)
        groups = [self.queries[start : start + _QUERIES_AT_ONCE] for start in starts]
        accumulators = [TopKAccumulator(len(queries), k) for queries in groups]
        for shard in self.shards(batches, block_size):
            for queries, top_k in zip(groups, accumulators):
                shard.search(queries, top_k)
        for start, top_k in zip(starts, accumulators):
            item_ids = self._item_ids.take(start + top_k.queries)
            columns = [item_ids, top_k.doc_ids, top_k.scores]
            yield pa.record_batch(columns, ["item_id", "doc_id", "score"])

    def shards(
        self, batches: Iterable[pa.RecordBatch], block_size: int
    ) -> Iterator[BlockedInvertedIndex]:
        """Yield a blocked inverted index for each size-bounded shard of the stored vectors."""
        for batch in batches:
            vectors = self._impacts(batch)
            doc_ids = batch["doc_id"].to_numpy()
            loads = BlockedInvertedIndex.summary_load(vectors.lengths) + _DOCUMENT_LOAD
            for rows in bounded_slices(loads, _SHARD_LOAD):
                yield BlockedInvertedIndex(
                    doc_ids[rows], vectors[rows], self._weights, block_size
                )

    def _impacts(self, batch: pa.RecordBatch) -> SparseRows:
        (terms, offsets), (counts, _) = from_list_array(
            batch["terms"]
        ), from_list_array(batch["counts"])
        terms = self._numbers[terms]
        rows = offsets_to_row_indices(offsets)
        order = np.argsort(rows << 32 | terms)
        totals = self._statistics.documents, self._statistics.terms
        norms = self._scoring.length_norms(batch["length"].to_numpy(), *totals)
        impacts = self._scoring.impacts(counts[order].astype(np.int64), norms[rows])
        return SparseRows(terms[order], impacts, offsets)


def _count_terms(
    words: TokenizedTexts, offsets: np.ndarray, vocabulary: pa.Array
) -> SparseRows:
    """Count the occurrences of each vocabulary term in each word range delimited by ``offsets``."""
    term_ids = words.numbered_by(vocabulary)
    keys = np.sort((offsets_to_row_indices(offsets) << 32 | term_ids)[term_ids >= 0])
    runs = run_offsets(keys)
    keys = keys[runs[:-1]]
    row_offsets = (keys >> 32).searchsorted(np.arange(len(offsets)))
    return SparseRows(
        keys.astype(np.int32), np.diff(runs).astype(np.int32), row_offsets
    )
