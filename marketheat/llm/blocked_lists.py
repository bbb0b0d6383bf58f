"""Posting lists split into blocks of similar documents, each with a summary that bounds its scores.

Based on Bruch, Nardini, Rulli and Venturini, *Efficient Inverted Indexes for Approximate Retrieval
over Learned Sparse Representations* (2024). No list or summary is pruned, so search is exact.

Term ids are assigned in descending order of frequency, and a query visits its posting lists rarest
first. A document is therefore scored or ruled out in the list of its rarest query term, so a list's
summaries only need to cover its own term and more frequent ones.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from marketheat.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
    splitmix64,
    bounded_slices,
)

# Documents are compared by signed feature hashing of weighted terms into this many dimensions.
_SKETCH_DIMENSIONS = 64
# Summary values are quantized to this many levels, rounding up.
_QUANTIZATION_LEVELS = 255
_ENTRIES_PER_BATCH = 2**18


@dataclass(frozen=True)
class SparseRows:
    """Sparse vectors in CSR format, each with ascending ``terms`` and positive ``values``."""

    terms: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def _keys(self) -> np.ndarray:
        return offsets_to_row_indices(self.offsets) << 32 | self.terms

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, rows: slice) -> "SparseRows":
        offsets = self.offsets[rows.start : rows.stop + 1]
        entries = slice(offsets[0], offsets[-1])
        return SparseRows(
            self.terms[entries], self.values[entries], offsets - offsets[0]
        )

    def products(
        self,
        rows: np.ndarray,
        other: "SparseRows",
        other_rows: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Compute each row's dot product with the first ``lengths`` entries of an ``other`` row."""
        products = np.zeros(len(rows), dtype=np.int64)
        for batch in bounded_slices(lengths, _ENTRIES_PER_BATCH):
            entries = concat_ranges(other.offsets[other_rows[batch]], lengths[batch])
            lookup_keys = (
                np.repeat(rows[batch] << 32, lengths[batch]) | other.terms[entries]
            )
            indices = np.minimum(
                self._keys.searchsorted(lookup_keys), len(self._keys) - 1
            )
            term_products = (
                other.values[entries]
                * self.values[indices]
                * (self._keys[indices] == lookup_keys)
            )
            products[batch] = row_sums(
                term_products, lengths_to_offsets(lengths[batch])
            )
        return products


class TopKAccumulator:
    """Tracks each query's top ``k`` documents and, in ``floors``, the minimum qualifying score."""

    def __init__(self, query_count: int, k: int):
        self._k = k
        self.queries = self.doc_ids = self.scores = np.zeros(0, dtype=np.int64)
        self.floors = np.ones(query_count, dtype=np.int64)

    def offer(
        self, queries: np.ndarray, doc_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge scored documents into the top k, breaking ties by smallest document id."""
        meets_threshold = scores >= self.floors[queries]
        if not meets_threshold.any():
            return
        current = np.stack([self.queries, self.doc_ids, self.scores])
        rows = np.hstack(
            [current, np.stack([queries, doc_ids, scores])[:, meets_threshold]]
        )
        rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
        ranks = np.arange(rows.shape[1]) - rows[0].searchsorted(rows[0])
        self.queries, self.doc_ids, self.scores = rows[:, ranks < self._k]
        full_queries, _, kth_scores = rows[:, ranks == self._k - 1]
        self.floors[full_queries] = kth_scores


class BlockedInvertedIndex:
    """An inverted index over one shard, averaging ``block_size`` documents per block.

    Single-document blocks need no summary. Building the other summaries takes time and memory
    bounded by ``summary_load`` per document.
    """

    def __init__(
        self,
        doc_ids: np.ndarray,
        vectors: SparseRows,
        weights: np.ndarray,
        block_size: int,
    ):
        self.doc_ids, self.vectors = doc_ids, vectors
        doc_rows = offsets_to_row_indices(vectors.offsets)
        postings = np.argsort(vectors.terms, kind="stable")
        list_offsets = lengths_to_offsets(
            np.bincount(vectors.terms, minlength=len(weights))
        )
        clusters = _cluster_postings(
            _compute_sketches(vectors, weights),
            doc_rows[postings],
            list_offsets,
            block_size,
        )
        order = np.argsort(clusters, kind="stable")
        postings = postings[order]

        self.members = doc_rows[postings]
        self.blocks = run_offsets(clusters[order])
        self.first_blocks = self.blocks.searchsorted(list_offsets)
        self.level_size = int(vectors.values.max(initial=0)) // _QUANTIZATION_LEVELS + 1
        self.summaries = self._summarise(postings)
        self._highest = np.zeros(len(weights), dtype=np.int64)
        np.maximum.at(self._highest, vectors.terms, vectors.values)

    @staticmethod
    def summary_load(lengths: np.ndarray) -> np.ndarray:
        """Return the maximum number of summary entries per document, given its term count."""
        return lengths * (lengths + 1) // 2

    def search(self, queries: SparseRows, top_k: TopKAccumulator) -> int:
        """Update ``top_k`` with all candidates and return the count of scored query-doc pairs."""
        is_scored = np.zeros((len(queries), len(self.vectors)), dtype=bool)
        cumulative_bounds = lengths_to_offsets(
            queries.values * self._highest[queries.terms]
        )
        active = np.arange(len(queries))
        terms_left = queries.lengths.copy()
        while True:
            # Terminate a query once its remaining terms' upper bound is below its top-k threshold.
            starts = queries.offsets[active]
            upper_bounds = (
                cumulative_bounds[starts + terms_left[active]]
                - cumulative_bounds[starts]
            )
            active = active[upper_bounds >= top_k.floors[active]]
            if not len(active):
                return int(is_scored.sum())
            query_rows, blocks = self._promising_blocks(
                queries, active, terms_left, top_k.floors
            )
            sizes = self.blocks[blocks + 1] - self.blocks[blocks]
            doc_rows = self.members[concat_ranges(self.blocks[blocks], sizes)]
            query_rows = np.repeat(query_rows, sizes)
            is_new = ~is_scored[query_rows, doc_rows]
            query_rows = query_rows[is_new]
            doc_rows = doc_rows[is_new]
            is_scored[query_rows, doc_rows] = True
            scores = self.vectors.products(
                doc_rows, queries, query_rows, queries.lengths[query_rows]
            )
            top_k.offer(query_rows, self.doc_ids[doc_rows], scores)
            terms_left[active] -= 1

    def _promising_blocks(
        self,
        queries: SparseRows,
        active: np.ndarray,
        terms_left: np.ndarray,
        thresholds: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate (query, block) pairs for each active query's rarest remaining term.

        Blocks whose upper bound is below the query's threshold are skipped.
        """
        terms = queries.terms[queries.offsets[active] + terms_left[active] - 1]
        counts = self.first_blocks[terms + 1] - self.first_blocks[terms]
        query_rows = np.repeat(active, counts)
        blocks = concat_ranges(self.first_blocks[terms], counts)
        summarised = np.flatnonzero(self.summaries.lengths[blocks])
        summary_queries = query_rows[summarised]
        quantized_bounds = self.summaries.products(
            blocks[summarised], queries, summary_queries, terms_left[summary_queries]
        )
        skipped = summarised[
            quantized_bounds * self.level_size < thresholds[summary_queries]
        ]
        return np.delete(query_rows, skipped), np.delete(blocks, skipped)

    def _summarise(self, postings: np.ndarray) -> SparseRows:
        """Compute each block's maximum quantized value per term, up to its posting list's term."""
        vectors = self.vectors
        sizes = np.diff(self.blocks)
        quantized = vectors.terms.astype(np.int64) << 8 | -(
            -vectors.values // self.level_size
        )
        starts = vectors.offsets[self.members]
        lengths = (postings - starts + 1) * np.repeat(sizes > 1, sizes)
        entry_counts = row_sums(lengths, self.blocks)
        parts = []
        for blocks in bounded_slices(entry_counts, _ENTRIES_PER_BATCH):
            posting_slice = slice(self.blocks[blocks.start], self.blocks[blocks.stop])
            block_keys = np.arange(len(entry_counts[blocks]) + 1) << 40
            keys = quantized[
                concat_ranges(starts[posting_slice], lengths[posting_slice])
            ]
            keys |= np.repeat(block_keys[:-1], entry_counts[blocks])
            keys.sort()
            max_keys = keys[run_offsets(keys >> 8)[1:] - 1]
            counts = np.diff(max_keys.searchsorted(block_keys))
            parts.append(
                ((max_keys >> 8).astype(np.int32), max_keys.astype(np.uint8), counts)
            )
        terms, levels, counts = map(np.concatenate, zip(*parts))
        return SparseRows(terms, levels, lengths_to_offsets(counts))


def _compute_sketches(vectors: SparseRows, weights: np.ndarray) -> np.ndarray:
    """Compute low-dimensional unit vectors whose dot products approximate cosine similarity."""
    hashes = (splitmix64(np.arange(len(weights))) >> 1).view(np.int64)
    signed_weights = weights * (hashes % 2 * 2 - 1)
    dimensions = hashes // 2 % _SKETCH_DIMENSIONS
    bins = (
        offsets_to_row_indices(vectors.offsets) * _SKETCH_DIMENSIONS
        + dimensions[vectors.terms]
    )
    weighted = signed_weights[vectors.terms] * vectors.values
    sums = np.bincount(bins, weighted, len(vectors) * _SKETCH_DIMENSIONS).reshape(
        len(vectors), -1
    )
    return (sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)).astype(
        np.float32
    )


def _cluster_postings(
    sketches: np.ndarray, rows: np.ndarray, list_offsets: np.ndarray, block_size: int
) -> np.ndarray:
    """Assign postings to the nearest centroid, using every ``block_size``-th document in a list."""
    clusters = np.repeat(list_offsets[:-1], np.diff(list_offsets))
    for start, end in pairwise(list_offsets.tolist()):
        if end - start > block_size:
            list_sketches = sketches.take(rows[start:end], axis=0)
            clusters[start:end] += (
                list_sketches @ list_sketches[::block_size].T
            ).argmax(axis=1)
    return clusters
