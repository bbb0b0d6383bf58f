"""Vectorized word tokenization and n-gram hashing."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from marketheat.llm.arrays import HASH_BASE, splitmix64

# Lowercases A-Z and maps non-alphanumeric ASCII bytes to a space.
_TERM_TRANSLATION_TABLE = bytes(
    n if n > 127 or chr(n).isalnum() else ord(" ") for n in range(256)
).lower()


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, dictionary-encoded as indices into the distinct words."""

    spellings: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def numbered_by(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in ``vocabulary``, or -1 if it is out of vocabulary."""
        return (
            pc.index_in(self.spellings, vocabulary).fill_null(-1).to_numpy()[self.codes]
        )

    def sequence_hashes(
        self, starts: np.ndarray, length: int | np.ndarray
    ) -> np.ndarray:
        """Return a 64-bit rolling hash of the ``length`` words at each start, in O(1) per hash."""
        num_words = len(self.codes)
        terms = hash_strings(self.spellings)[self.codes] * _powers(HASH_BASE, num_words)
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
        window_sums = prefix_sums[starts + length] - prefix_sums[starts]
        return splitmix64(
            window_sums * _powers(pow(HASH_BASE, -1, 2**64), num_words)[starts]
        )


def split_words(texts: pa.Array, lower: bool = False) -> TokenizedTexts:
    """Split on ASCII whitespace. ``lower`` lowercases A-Z only."""
    texts = texts.fill_null("")
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    # Leading or trailing whitespace produces an empty token.
    empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    offsets = tokens.offsets.to_numpy()
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        offsets - empty_indices.searchsorted(offsets),
    )


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """Lowercase A-Z and split on non-alphanumeric ASCII characters."""
    texts = pa.concat_arrays([texts.fill_null("")])
    _, offsets, data = texts.buffers()
    normalized = pa.py_buffer(data.to_pybytes().translate(_TERM_TRANSLATION_TABLE))
    return split_words(
        pa.Array.from_buffers(texts.type, len(texts), [None, offsets, normalized])
    )


def to_utf8_bytes(strings: pa.Array) -> list[bytes]:
    """Return the raw UTF-8 bytes of each string, without validating them."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_utf8_bytes(strings)), np.uint64, len(strings)
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, dtype=np.uint64))
