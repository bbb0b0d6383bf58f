"""Vectorized two-pointer merge that aligns two tokenizations of a batch of texts."""

from typing import NamedTuple

import numpy as np

from marketheat.llm.arrays import sorted_distinct

# Split long texts into lanes of about this many tokens so that one text cannot stall its batch.
_LANE_TOKENS = 256


class TokenLinks(NamedTuple):
    """Pairs of overlapping tokens, as indices into tokenizations ``a`` and ``b``, in text order.

    ``cuts`` flags shared boundaries, where both tokens end at the same byte. ``offsets`` gives the
    start of each text's pairs.
    """

    a: np.ndarray
    b: np.ndarray
    cuts: np.ndarray
    offsets: np.ndarray


def merge_in_lockstep(
    a_ends: np.ndarray, b_ends: np.ndarray, a_offsets: np.ndarray
) -> TokenLinks:
    """Align two tokenizations of the same bytes, each given as ascending token end offsets.

    ``a_offsets`` gives the index of each text's first token in ``a``. The state has one column per
    active lane. Each step pairs the two current tokens of every lane and advances the pointer
    whose token ends first, or both pointers at a shared boundary.
    """
    a_starts, b_starts = _lane_starts(a_ends, b_ends, a_offsets)
    state = np.stack([a_starts[:-1], b_starts[:-1], a_starts[1:]])
    # The sum of the pointers increases at every step, so it gives each pair a unique, ordered slot.
    a_by_slot = np.full(len(a_ends) + len(b_ends), -1, dtype=np.int32)
    is_shared_boundary = np.zeros(len(a_by_slot), dtype=bool)
    while state.size:
        a, b, a_stop = state
        end_diff = a_ends.take(a) - b_ends.take(b)
        slots = a + b
        a_by_slot[slots], is_shared_boundary[slots] = a, end_diff == 0
        a += end_diff <= 0
        b += end_diff >= 0
        is_active = a < a_stop
        if not is_active.all():
            state = state.compress(is_active, axis=1)
    slots = np.flatnonzero(a_by_slot >= 0)
    a = a_by_slot.take(slots).astype(np.int64)
    return TokenLinks(
        a, slots - a, is_shared_boundary.take(slots), a.searchsorted(a_offsets)
    )


def _lane_starts(
    a_ends: np.ndarray, b_ends: np.ndarray, a_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each lane's first token in both tokenizations.

    Lanes start at each text, and at evenly spaced positions that fall on a shared boundary.
    """
    starts = sorted_distinct(
        np.append(a_offsets, np.arange(0, len(a_ends), _LANE_TOKENS))
    )[1:]
    previous_ends = a_ends[starts - 1]
    b_indices = b_ends.searchsorted(previous_ends)
    is_shared_boundary = b_ends[b_indices] == previous_ends
    return np.append(0, starts[is_shared_boundary]), np.append(
        0, b_indices[is_shared_boundary] + 1
    )
