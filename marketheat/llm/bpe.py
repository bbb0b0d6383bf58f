"""Batch tokenization with a cache, so each distinct word is encoded only once per worker."""

from array import array
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from marketheat.llm.arrays import argsort_hashes, lengths_to_offsets, concat_ranges
from marketheat.llm.frames import CachedBroadcast
from marketheat.llm.vocabularies import Vocabulary
from marketheat.llm.words import to_utf8_bytes, hash_strings

# A worker stops caching new fragments once its cache holds this many token ids.
_MAX_CACHED_IDS = 6_000_000
_FRAGMENTS_PER_CALL = 256


class _FragmentCache(NamedTuple):
    """Encoded fragments sorted by ``hashes``, with the start and length of each in ``ids``."""

    hashes: np.ndarray = np.zeros(0, np.uint64)
    starts: np.ndarray = np.zeros(0, np.int32)
    lengths: np.ndarray = np.zeros(0, np.int32)
    ids: np.ndarray = np.zeros(0, np.int32)


class Encoder:
    """A caching encoder equivalent to tokenizing each full text without adding special tokens."""

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary):
        self._cuts_at_words = vocabulary.cuts_at_words
        self._worker = CachedBroadcast(spark, {"vocabulary": vocabulary})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and per-text offsets; null texts have no tokens."""
        text_bytes = to_utf8_bytes(texts.fill_null(""))
        data = np.frombuffer(b"".join(text_bytes), np.uint8)
        text_offsets = lengths_to_offsets(list(map(len, text_bytes)))
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        is_boundary[text_offsets] = True
        if self._cuts_at_words:
            is_boundary[_word_ends(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        fragments = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        fragments = fragments.dictionary_encode()

        cache, rows = self._look_up(fragments.dictionary)
        codes = fragments.indices.to_numpy()
        starts = cache.starts[rows].take(codes)
        lengths = cache.lengths[rows].take(codes)
        ids = cache.ids.take(concat_ranges(starts, lengths))
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, text_offsets)],
        )

    def _look_up(self, fragments: pa.Array) -> tuple[_FragmentCache, np.ndarray]:
        """Encode cache misses and return the extended cache with each fragment's row in it."""
        worker_state = self._worker.value
        hashes = hash_strings(fragments)
        cache = worker_state.get("remembered", _FragmentCache())
        order = argsort_hashes(hashes)
        sorted_hashes = hashes[order]
        positions = cache.hashes.searchsorted(sorted_hashes)
        is_miss = positions == cache.hashes.searchsorted(sorted_hashes, side="right")
        misses = order[is_miss]
        ids, lengths = _tokenize(
            worker_state["vocabulary"], to_utf8_bytes(fragments.take(misses))
        )
        cache = _FragmentCache(
            np.insert(cache.hashes, positions[is_miss], hashes[misses]),
            np.insert(
                cache.starts,
                positions[is_miss],
                len(cache.ids) + lengths_to_offsets(lengths)[:-1],
            ),
            np.insert(cache.lengths, positions[is_miss], lengths),
            np.concatenate([cache.ids, ids]),
        )
        if len(cache.ids) <= _MAX_CACHED_IDS:
            worker_state["remembered"] = cache
        rows = np.empty_like(order)
        rows[order] = positions + lengths_to_offsets(is_miss)[:-1]
        return cache, rows


def _tokenize(
    vocabulary: Vocabulary, fragments: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token ids and the token count of each fragment."""
    ids, lengths = array("i"), array("i")
    for batch in batched(fragments, _FRAGMENTS_PER_CALL):
        for encoded in vocabulary.encode(
            [fragment.decode(errors="replace") for fragment in batch]
        ):
            ids.extend(encoded)
            lengths.append(len(encoded))
    return np.asarray(ids), np.asarray(lengths)


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Find spaces that follow non-whitespace, and commas or periods that follow an ASCII letter."""
    spaces = np.flatnonzero(data[3:] == ord(" ")) + 3
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1-E3.
    lead_byte = data[spaces - 3]
    after_unicode_space = (data[spaces - 2] == 0xC2) | (
        (lead_byte >= 0xE1) & (lead_byte <= 0xE3)
    )
    punctuation = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
    prev_lower = data[punctuation - 1] | 0x20
    return np.concatenate(
        [
            spaces[(data[spaces - 1] > ord(" ")) & ~after_unicode_space],
            punctuation[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))],
        ]
    )
