"""Fingerprint documents with closed syncmers, using only built-in Spark functions.

A k-mer of words is a closed syncmer if its first or last s-mer has the smallest hash (Edgar,
*Syncmers are more sensitive than minimizers*, 2021). Selection depends only on the k-mer itself,
so a passage has the same anchors regardless of its position. About ``2 / (k - s + 1)`` of all
k-mers are selected, and every passage of ``2k - s - 1`` words contains at least one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketheat.llm.columns import let

# Match a word, or a single Chinese or Japanese character (these scripts do not use spaces).
_WORD_PATTERN = r"[^\s぀-鿿]+|[぀-鿿]"


def fingerprint_documents(
    docs: DataFrame, k: int = 8, s: int = 2, prefix: str = ""
) -> DataFrame:
    """Add the ``anchors`` of each full ``text`` and their string encoding, ``fingerprint``.

    All three column names start with ``prefix``, so a row can hold several texts to compare.

    Identical texts have identical fingerprints, and null or empty text has an empty fingerprint.
    Rows are processed independently of each other and of their ids, so duplicates are kept and
    empty input produces empty output. Other columns are preserved unless an output column has the
    same name.
    """
    docs_with_anchors = docs.withColumn(
        f"{prefix}anchors", anchors(F.col(f"{prefix}text"), k, s)
    )
    return docs_with_anchors.withColumn(
        f"{prefix}fingerprint", fingerprint(F.col(f"{prefix}anchors"))
    )


def anchors(text: Column, k: int = 8, s: int = 2) -> Column:
    """Return the zero-based word ``position`` and the ``hash`` of each closed syncmer in a text.

    If several s-mers tie for the smallest hash, any one of them being first or last is enough. The
    text is padded with blanks at both ends, so even a single word has anchors and the first
    positions are negative.
    """
    if not 0 < s < k:
        raise ValueError("s must be positive and smaller than k")

    def hash_ngram(words: Column, start: Column, length: int) -> Column:
        return F.xxhash64(*(words[start + offset] for offset in range(length)))

    def build_anchors(words: Column, starts: Column) -> Column:
        def build_anchor(start: Column) -> Column:
            return F.struct(
                (start - (k - 1)).alias("position"),
                hash_ngram(words, start, k).alias("hash"),
            )

        return F.transform(starts, build_anchor)

    def find_syncmer_starts(smer_hashes: Column) -> Column:
        def is_closed_syncmer(start: Column) -> Column:
            window = [smer_hashes[start + offset] for offset in range(k - s + 1)]
            return F.least(window[0], window[-1]) == F.least(*window)

        return F.filter(_window_starts(smer_hashes, k - s + 1), is_closed_syncmer)

    def extract_anchors(words: Column) -> Column:
        smer_hashes = F.transform(
            _window_starts(words, s), lambda start: hash_ngram(words, start, s)
        )
        syncmers = build_anchors(words, let(smer_hashes, find_syncmer_starts))
        return F.when(F.size(words) > 2 * (k - 1), syncmers).otherwise(F.array())

    padding = F.array_repeat(F.lit(" "), k - 1)
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD_PATTERN), 0)
    return let(F.concat(padding, words, padding), extract_anchors)


def fingerprint(anchors: Column) -> Column:
    """Encode anchors as space-separated ``position:hash`` pairs, with hashes in hexadecimal."""
    encoded = F.transform(
        anchors, lambda anchor: F.concat_ws(":", anchor.position, F.hex(anchor.hash))
    )
    return F.array_join(encoded, " ")


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two texts' anchor hash sets, or 1 if both are empty."""

    def compute_similarity(hash_sets: Column) -> Column:
        total_size = F.size(hash_sets[0]) + F.size(hash_sets[1])
        intersection_size = F.size(F.array_intersect(hash_sets[0], hash_sets[1]))
        return F.when(
            total_size > 0, let(intersection_size, lambda n: n / (total_size - n))
        ).otherwise(1.0)

    return let(
        F.array(F.array_distinct(left.hash), F.array_distinct(right.hash)),
        compute_similarity,
    )


def matching_positions(left: Column, right: Column) -> Column:
    """Return the first position of each shared anchor in the ``left`` and ``right`` texts.

    A shared passage appears as a run of pairs with a constant offset.
    """

    def tag_with_side(anchors: Column, side: int) -> Column:
        return F.transform(
            anchors,
            lambda anchor: F.struct(
                anchor.hash.alias("hash"),
                F.lit(side).alias("side"),
                (anchor.position * side).alias("at"),
            ),
        )

    def extract_pairs(merged: Column) -> Column:
        def is_match(index: Column) -> Column:
            entry = merged[index]
            next_entry = merged[index + 1]
            return (entry.hash == next_entry.hash) & (entry.side < next_entry.side)

        def build_pair(index: Column) -> Column:
            return F.struct(
                (-merged[index].at).alias("left"), merged[index + 1].at.alias("right")
            )

        return F.sort_array(
            F.transform(F.filter(_window_starts(merged, 2), is_match), build_pair)
        )

    # Negate the left positions so that the first occurrences from both sides sort adjacently.
    return let(
        F.sort_array(F.concat(tag_with_side(left, -1), tag_with_side(right, 1))),
        extract_pairs,
    )


def _window_starts(items: Column, length: int) -> Column:
    """Return the start index of every sliding window of ``length`` items."""
    last_start = F.size(items) - length
    return F.when(last_start >= 0, F.sequence(F.lit(0), last_start)).otherwise(
        F.array().cast("array<int>")
    )
