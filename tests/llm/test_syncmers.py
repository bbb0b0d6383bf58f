"""Tests for closed syncmer selection and document fingerprinting."""

from collections import Counter
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from marketheat.llm import succession
from marketheat.llm.syncmers import (
    anchors,
    fingerprint_documents,
    jaccard_similarity,
    matching_positions,
)
from marketheat.runtime import literal_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_preserves_extra_columns,
    make_corpus,
    random_words,
    with_conflicting_columns,
)


@pytest.mark.parametrize("k, s, vocabulary", [(8, 2, 5000), (5, 1, 4)])
def test_selects_kmers_with_minimum_smer_at_either_end(spark, k, s, vocabulary):
    words = random_words(0, 600, vocabulary)
    padded = [" "] * (k - 1) + words + [" "] * (k - 1)

    def hash_ngrams(length: int) -> list[int]:
        rows = list(zip(*(padded[pos:] for pos in range(length))))
        ngrams_df = literal_table(
            spark, rows, ", ".join(f"w{pos} string" for pos in range(length))
        )
        return [
            row[0] for row in ngrams_df.select(F.xxhash64(*ngrams_df.columns)).collect()
        ]

    smer_hashes = hash_ngrams(s)
    expected = [
        (pos - (k - 1), kmer_hash)
        for pos, kmer_hash in enumerate(hash_ngrams(k))
        if min(smer_hashes[pos : pos + k - s + 1])
        in (smer_hashes[pos], smer_hashes[pos + k - s])
    ]
    [row] = fingerprint_documents(make_corpus(spark, [(0, words)]), k, s).collect()
    assert row.anchors == expected
    assert max(b - a for (a, _), (b, _) in zip(expected, expected[1:])) <= k - s


def test_passage_anchors_are_shift_invariant(spark):
    passage = random_words(0, 200)
    cjk_text = "".join(map(chr, range(0x4E00, 0x4F00)))
    pairs = [
        (
            " ".join(random_words(1, 100) + passage),
            "\n".join(random_words(2, 37) + passage + random_words(3, 63)),
        ),
        (cjk_text, "あ" + cjk_text),
        (" ".join(random_words(4, 300)), " ".join(random_words(5, 300))),
        (None, ""),
        ("", "word"),
    ]
    left = anchors(F.col("one"))
    right = anchors(F.col("other"))
    pairs_df = literal_table(spark, pairs, "one string, other string")
    result_df = pairs_df.select(
        jaccard_similarity(left, right), matching_positions(left, right)
    )
    shared, shifted, *others = result_df.collect()
    assert shared[0] == pytest.approx(0.5, abs=0.1)
    assert {pair.left - pair.right for pair in shared[1]} == {63}
    assert {pair.right - pair.left for pair in shifted[1]} == {1}
    assert shifted[0] > 0.85
    assert others == [(0.0, []), (1.0, []), (0.0, [])]


def test_texts_of_any_length_partially_match_after_appending_words(spark):
    words = random_words(7, 40)
    lengths = product(range(1, 31), (3, 6))
    pairs = [
        (" ".join(words[:size]), " ".join(words[: size + extra]))
        for size, extra in lengths
    ]
    left = anchors(F.col("one"))
    right = anchors(F.col("other"))
    pairs_df = literal_table(spark, pairs, "one string, other string")
    result_df = pairs_df.select(
        jaccard_similarity(left, right), matching_positions(left, right)
    )
    for similarity, matches in result_df.collect():
        assert 0 < similarity < 1
        assert all(pair.left == pair.right for pair in matches)


@pytest.mark.usefixtures("no_broadcasts")
def test_compares_each_document_with_next_and_wraps_around(spark, monkeypatch):
    monkeypatch.setattr(succession, "_DOCUMENTS_PER_RUN", 4)
    long_doc = random_words(0, 50_000)
    rows = [
        (2**62, ["one", "more", *long_doc]),
        (2**40, long_doc),
        (99, "twice"),
        (99, "twice"),
    ]
    rows += [*((-i, text) for i, text in enumerate(EDGE_CASE_TEXTS)), (None, "no id")]
    results = succession.compare_with_next(
        with_conflicting_columns(make_corpus(spark, rows))
    ).collect()
    ids = [doc_id for doc_id, _ in rows]
    assert Counter((row.doc_id, row.next_id) for row in results) == Counter(
        pairwise([*ids, ids[0]])
    )
    similar_pairs = {(row.doc_id, row.next_id): row for row in results if row.near_next}
    assert set(similar_pairs) == {(2**62, 2**40), (99, 99), (0, -1), (-1, -2)}
    assert {
        pair.left - pair.right for pair in similar_pairs[2**62, 2**40].next_matches
    } == {2}


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_doc = random_words(0, 50_000)
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "one"), (8, long_doc), (8, long_doc)]
    rows += [(9, long_doc[:-20]), (10, ["a"] * 9)]
    results = fingerprint_documents(
        with_conflicting_columns(make_corpus(spark, rows))
    ).collect()
    fingerprints = {row.doc_id: row.fingerprint for row in results}
    assert len(results) == len(rows)
    assert fingerprints[0] == fingerprints[1] == fingerprints[2] == ""
    assert fingerprints[3] == fingerprints[None] != ""
    assert (
        fingerprints[8].startswith(fingerprints[9].rsplit(" ", 7)[0])
        and fingerprints[8] != fingerprints[9]
    )
    assert {"-7", "0", "1", "8"} <= {
        anchor.split(":")[0] for anchor in fingerprints[10].split()
    }
    assert_preserves_extra_columns(results, "anchors", "fingerprint")


def test_empty_input_returns_no_rows(spark):
    assert fingerprint_documents(make_corpus(spark, [])).collect() == []
    assert succession.compare_with_next(make_corpus(spark, [])).collect() == []
