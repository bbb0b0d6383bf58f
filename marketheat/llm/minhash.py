"""Shingle sets, MinHash signatures, and a similarity join between two blocks of signatures."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from marketheat.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    splitmix64,
    sorted_distinct,
)
from marketheat.llm.words import split_words

# Cap on the collisions a candidate needs in the merged lists before the long lists are checked.
_MAX_MERGED_COLLISIONS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and false-negative rate for near-duplicate detection.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles, with A-Z
    lowercased, have a Jaccard similarity of at least ``percent``. A pair at the threshold is missed
    with probability at most ``miss_rate``.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 64
    miss_rate: float = 1e-7

    def __post_init__(self):
        if min(self.shingle_words, self.coordinates) < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words and coordinates must be positive, percent in 1..100"
            )

    @property
    def least_collisions(self) -> int:
        """The highest signature collision threshold that satisfies ``miss_rate``, at least 1."""
        num_hashes = self.coordinates
        similarity = self.percent / 100
        miss_prob = 0.0
        for k in range(num_hashes):
            miss_prob += (
                math.comb(num_hashes, k)
                * similarity**k
                * (1 - similarity) ** (num_hashes - k)
            )
            if miss_prob > self.miss_rate:
                return max(k, 1)
        return num_hashes

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes, and their offsets.

        A text shorter than one shingle yields a single shingle; a text with no words yields none.
        """
        words = split_words(texts, lower=True)
        lengths = np.minimum(words.counts, self.shingle_words)
        counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        hashes = words.sequence_hashes(starts, np.repeat(lengths, counts))
        sets = list(
            map(sorted_distinct, np.split(hashes, lengths_to_offsets(counts)[1:-1]))
        )
        return np.concatenate(sets), lengths_to_offsets(list(map(len, sets)))

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one MinHash signature per set; each entry hashes a coordinate with its minimum."""
        is_nonempty = np.diff(offsets) > 0
        minima = np.zeros((len(is_nonempty), self.coordinates), dtype=np.uint64)
        multipliers = splitmix64(np.arange(self.coordinates)) | np.uint64(1)
        for coordinate, multiplier in enumerate(multipliers):
            permuted = shingles * multiplier
            minima[is_nonempty, coordinate] = np.minimum.reduceat(
                permuted, offsets[:-1][is_nonempty]
            )
        return splitmix64(minima ^ multipliers).view(np.int64)


class BlockJoin:
    """Match rows of ``side`` 0 to their near duplicates on ``side`` 1 using an inverted index.

    ``family`` identifies a known connected component. Pairs that are already connected are skipped,
    so the join emits fewer edges than rows but yields the same components as the full edge set.

    A pair is also skipped if its *exclusive* shingles, those found in no other component, already
    put it below the threshold. This avoids comparing pages that share a template but each have
    unique content.
    """

    def __init__(self, rows: pa.Table, config: SimilarityConfig):
        self._resemblance = config
        self._least_collisions = config.least_collisions
        self._signatures = from_list_array(rows["signature"])[0].reshape(len(rows), -1)
        sides = (np.flatnonzero(rows["side"].to_numpy() == side) for side in (0, 1))
        self._probes, build_rows = sorted(sides, key=len)
        keys = self._signatures[build_rows].ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._postings = build_rows[order // config.coordinates]

        shingles, self._offsets = from_list_array(rows["shingles"])
        encoded = pa.array(shingles).dictionary_encode()
        self._shingles, self._sizes = encoded.indices.to_numpy(), np.diff(self._offsets)
        self._in_probe = np.zeros(len(encoded.dictionary), dtype=bool)
        self._families = rows["family"].to_numpy().copy()
        self._lone = self._lone_shingles()

    def links(self) -> list[tuple[int, int]]:
        """Return matching pairs of row indices, each verified against the full shingle sets."""
        edges, components = [], self._families
        for probe in self._probes:
            can_match = self._within_reach(probe)
            if not can_match.any():
                continue
            candidates = self._colliding(probe)
            candidates = candidates[can_match[candidates]]
            # Verify one member of each component first: if it matches, the rest can be skipped.
            first_indices = np.unique(components[candidates], return_index=True)[1]
            for batch in (
                candidates[first_indices],
                np.delete(candidates, first_indices),
            ):
                matches = self._confirmed(
                    probe, batch[components[batch] != components[probe]]
                )
                if len(matches):
                    to_merge, first_indices = np.unique(
                        components[matches], return_index=True
                    )
                    edges += [(probe, row) for row in matches[first_indices]]
                    components[np.isin(components, to_merge)] = components[probe]
        return edges

    def _lone_shingles(self) -> np.ndarray:
        components = np.repeat(self._families, self._sizes)
        component_by_shingle = np.empty(len(self._in_probe), dtype=components.dtype)
        component_by_shingle[self._shingles] = components
        is_exclusive = np.ones(len(component_by_shingle), dtype=bool)
        is_exclusive[
            self._shingles[component_by_shingle[self._shingles] != components]
        ] = False
        return row_sums(is_exclusive[self._shingles], self._offsets)

    def _within_reach(self, probe: int) -> np.ndarray:
        """Flag the rows in other components whose Jaccard upper bound meets the threshold."""
        max_overlap = np.minimum(
            self._sizes - self._lone, self._sizes[probe] - self._lone[probe]
        )
        union = self._sizes + self._sizes[probe] - max_overlap
        in_other_component = self._families != self._families[probe]
        return in_other_component & (
            100 * max_overlap >= self._resemblance.percent * union
        )

    def _colliding(self, probe: int) -> np.ndarray:
        """Return the rows in other components with enough signature collisions with the probe.

        Only the probe's shortest posting lists are merged (prefix filtering), since a row with too
        few collisions there cannot reach the threshold. The keys of the long lists are checked
        only for the remaining candidates.
        """
        keys = self._signatures[probe]
        starts = np.searchsorted(self._keys, keys)
        lengths = np.searchsorted(self._keys, keys, side="right") - starts
        required = min(_MAX_MERGED_COLLISIONS, self._least_collisions)
        short, long = np.split(
            np.argsort(lengths), [len(keys) - self._least_collisions + required]
        )
        collisions = np.bincount(
            self._postings[concat_ranges(starts[short], lengths[short])]
        )
        rows = np.flatnonzero(collisions >= required)
        rows = rows[self._families[rows] != self._families[probe]]
        long_list_collisions = (self._signatures[np.ix_(rows, long)] == keys[long]).sum(
            axis=1
        )
        return rows[collisions[rows] + long_list_collisions >= self._least_collisions]

    def _confirmed(self, probe: int, rows: np.ndarray) -> np.ndarray:
        if not len(rows):
            return rows
        probe_set = self._shingles[self._offsets[probe] : self._offsets[probe + 1]]
        sizes = self._sizes[rows]
        self._in_probe[probe_set] = True
        is_shared = self._in_probe[
            self._shingles[concat_ranges(self._offsets[rows], sizes)]
        ]
        self._in_probe[probe_set] = False
        overlap = row_sums(is_shared, lengths_to_offsets(sizes))
        return rows[
            100 * overlap
            >= self._resemblance.percent * (len(probe_set) + sizes - overlap)
        ]
