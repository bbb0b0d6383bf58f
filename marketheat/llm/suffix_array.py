"""A word-level suffix array over one shard of texts, with vectorized suffix search.

The array is built by prefix doubling (Manber and Myers, *Suffix Arrays*, 1993). The ranks from
every level are retained, so one binary search step compares ``2 ** level`` words exactly, and a
match of any length is found in a logarithmic number of searches.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from marketheat.llm.arrays import run_offsets

ABSENT = -1


class Matches(NamedTuple):
    """The match length in words and the matching suffix array range for each query suffix."""

    lengths: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """The start ``positions`` of all suffixes of the texts, sorted lexicographically by word code.

    Each text is terminated by a unique sentinel, so matches never cross text boundaries.
    """

    def __init__(self, codes: np.ndarray, offsets: np.ndarray, vocab_size: int):
        num_texts = len(offsets) - 1
        self.starts = offsets + np.arange(num_texts + 1)
        tokens = np.insert(
            codes.astype(np.int64) + num_texts, offsets[1:], np.arange(num_texts)
        )
        self.positions, self._ranks = _sort_suffixes(tokens)
        # The extra last entry makes an ABSENT (-1) code map to ABSENT.
        self._word_ranks = np.full(vocab_size + 1, ABSENT, dtype=np.int32)
        self._word_ranks[codes] = np.delete(self._ranks[0], self.starts[1:] - 1)

    def locate(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map suffix array indices to the text index and word offset where each suffix starts."""
        positions = self.positions[indices]
        text_indices = self.starts.searchsorted(positions, side="right") - 1
        return text_indices, positions - self.starts[text_indices]

    def probe(self, codes: np.ndarray) -> "Probe":
        """Prepare query texts for suffix search. Each text must end with ``ABSENT``."""
        query_ranks = [self._word_ranks[codes]]
        while True:
            level = len(query_ranks) - 1
            half_ranks = query_ranks[-1]
            step = 1 << level
            starts = np.flatnonzero(
                (half_ranks[:-step] != ABSENT) & (half_ranks[step:] != ABSENT)
            )
            if not len(starts):
                return Probe(self, query_ranks)
            half_matches = self.narrow(
                level, self.everything(len(starts)), half_ranks[starts]
            )
            full_matches = self.narrow(level, half_matches, half_ranks[starts + step])
            query_ranks.append(np.full_like(half_ranks, ABSENT))
            query_ranks[-1][starts] = np.where(
                full_matches.low < full_matches.high, full_matches.low, ABSENT
            )

    def everything(self, count: int) -> Matches:
        """Return the initial state of ``count`` searches: empty matches over the whole array."""
        return Matches(
            *(np.full(count, value) for value in (0, 0, len(self.positions)))
        )

    def narrow(self, level: int, matches: Matches, query_ranks: np.ndarray) -> Matches:
        """Narrow each range to the suffixes whose next ``2 ** level`` words have the query rank."""
        ranks = self._ranks[min(level, len(self._ranks) - 1)]

        def lower_bound(target_ranks: np.ndarray, low: np.ndarray) -> np.ndarray:
            low, high = low.copy(), matches.high.copy()
            active = np.flatnonzero(low < high)
            while len(active):
                middle = (low[active] + high[active]) >> 1
                next_ranks = ranks[self.positions[middle] + matches.lengths[active]]
                is_before = next_ranks < target_ranks[active]
                low[active[is_before]] = middle[is_before] + 1
                high[active[~is_before]] = middle[~is_before]
                active = active[low[active] < high[active]]
            return low

        low = lower_bound(query_ranks, matches.low)
        return Matches(
            matches.lengths + (1 << level), low, lower_bound(query_ranks + 1, low)
        )


@dataclass(frozen=True)
class Probe:
    """Query texts prepared for suffix search.

    ``names[level]`` holds the rank of the ``2 ** level`` words starting at each position.
    """

    array: SuffixArray
    names: list[np.ndarray]

    def longest_matches(self, starts: np.ndarray, max_lengths: np.ndarray) -> Matches:
        """Return the longest prefix match for each query suffix, up to ``max_lengths`` words."""
        matches = self.array.everything(len(starts))
        for level in reversed(range(len(self.names))):
            query_ranks = self.names[level][starts + matches.lengths]
            candidates = np.flatnonzero(
                (query_ranks != ABSENT)
                & (matches.lengths + (1 << level) <= max_lengths)
            )
            current = Matches(*(field[candidates] for field in matches))
            extended = self.array.narrow(level, current, query_ranks[candidates])
            has_match = extended.low < extended.high
            for field, values in zip(matches, extended):
                field[candidates[has_match]] = values[has_match]
        return matches


def _sort_suffixes(tokens: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the sorted suffix positions and the ranks at each prefix-doubling level.

    A suffix's rank is the index of the first suffix with the same prefix. Each level sorts only
    the suffixes that are still tied, so unique text drops out early.
    """
    positions = np.arange(len(tokens), dtype=np.int32)
    tied = np.arange(len(tokens))
    keys = tokens
    rank = np.zeros(len(tokens), dtype=np.int32)
    ranks = []
    while True:
        order = np.argsort(keys)
        sorted_positions = positions[tied] = positions[tied[order]]
        runs = run_offsets(keys[order])
        run_lengths = np.diff(runs)
        rank = rank.copy()
        rank[sorted_positions] = np.repeat(tied[runs[:-1]], run_lengths)
        still_tied = np.repeat(run_lengths > 1, run_lengths)
        tied = tied[still_tied]
        sorted_positions = sorted_positions[still_tied]
        keys = (
            rank[sorted_positions].astype(np.int64) << 32
            | rank[sorted_positions + (1 << len(ranks))]
        )
        ranks.append(rank)
        if not len(tied):
            return positions, ranks
