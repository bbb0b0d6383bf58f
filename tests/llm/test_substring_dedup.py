"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random
from collections import Counter

import pytest

from marketheat.llm.substring_dedup import DifferenceCover, remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_preserves_extra_columns,
    make_corpus,
    random_words,
    with_conflicting_columns,
    split_words,
)


def brute_force(rows, window: int) -> Counter:
    def enumerate_ngrams(words):
        return enumerate(zip(*(words[offset:] for offset in range(window))))

    docs = [(doc_id, split_words(text)) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, words in sorted(doc for doc in docs if doc[0] is not None):
        for _, ngram in enumerate_ngrams(words):
            first_doc_ids.setdefault(ngram, doc_id)
    results = Counter()
    for doc_id, words in docs:
        duplicate_starts = [
            pos
            for pos, ngram in enumerate_ngrams(words)
            if doc_id is not None and first_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            pos + offset for pos in duplicate_starts for offset in range(window)
        }
        remaining_words = tuple(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        results[doc_id, len(words), len(removed_positions), remaining_words] += 1
    return results


def assert_equals_brute_force(docs_df, window: int = 50) -> list:
    cleaned = remove_repeated_passages(docs_df, window).collect()
    actual = Counter(
        (r.doc_id, r.n_words, r.n_removed, tuple(split_words(r.text))) for r in cleaned
    )
    assert actual == brute_force(docs_df.select("doc_id", "text").collect(), window)
    return cleaned


def test_difference_cover_is_complete_and_anchor_fits_window():
    for window in range(1, 130):
        cover = DifferenceCover.for_window(window)
        differences = {
            (a - b) % cover.period for a in cover.residues for b in cover.residues
        }
        assert len(differences) == cover.period == window - cover.anchor_length + 1


def test_detects_minimum_length_duplicate_at_every_offset_pair(spark):
    rows = []
    for pair_id in range(31 * 31):
        passage = random_words(pair_id, 50 if pair_id % 7 else 49)
        for copy_index, prefix_length in enumerate(divmod(pair_id, 31)):
            doc_id = 2 * pair_id + copy_index
            rows.append(
                (
                    doc_id,
                    [f"own{doc_id}"] * prefix_length
                    + passage
                    + [f"own{doc_id}"] * (pair_id % 3),
                )
            )
    cleaned = assert_equals_brute_force(make_corpus(spark, rows))
    assert {row.n_removed for row in cleaned} == {0, 50}


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("window", [1, 9])
def test_handles_dense_overlaps_and_duplicate_ids(spark, window):
    rng = random.Random(window)
    rows = [
        (rng.randrange(-30, 30), random_words(seed, rng.randrange(60), 2))
        for seed in range(80)
    ]
    assert_equals_brute_force(make_corpus(spark, rows, partitions=5), window)


def test_handles_edge_case_rows_skew_and_conflicting_columns(spark):
    passage = random_words(1, 60)
    long_doc = random_words(2, 30_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, passage),
        (10, passage * 2),
        (10, passage * 2),
    ]
    rows += [
        (11, long_doc),
        (12, long_doc[5:]),
        (13, ["a"] * 500),
        (14, ["a"] * 70),
        (2**62, passage),
    ]
    rows += [
        (doc_id, random_words(doc_id, doc_id % 40) + passage)
        for doc_id in range(100, 400)
    ]
    rows += [(20, f" Keep\tthis\n\n{'  '.join(passage)}\nand  that ")]
    cleaned = assert_equals_brute_force(
        with_conflicting_columns(make_corpus(spark, rows))
    )
    by_id = {row.doc_id: row for row in cleaned}
    assert [
        by_id[doc_id].text for doc_id in range(len(EDGE_CASE_TEXTS))
    ] == EDGE_CASE_TEXTS
    assert (by_id[20].text, by_id[20].removed) == (
        " Keep\tthis\n\nand  that ",
        [(2, 62)],
    )
    assert_preserves_extra_columns(cleaned, "n_words", "removed")


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_corpus(spark, [])).collect() == []
