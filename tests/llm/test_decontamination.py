"""Test suffix-array decontamination against brute-force n-gram matching."""

from collections import Counter, defaultdict
from itertools import product
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketheat.llm import decontamination
from marketheat.llm.arrays import lengths_to_offsets
from marketheat.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    longest_matches,
)
from marketheat.llm.suffix_array import ABSENT, SuffixArray
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_preserves_extra_columns,
    make_benchmark,
    make_corpus,
    random_words,
    extract_terms,
    with_conflicting_columns,
)
from tests.support import sorted_tuples


def brute_force(docs, items, window: int) -> Counter:
    items_by_ngram = defaultdict(set)
    expected = Counter()
    for item_id, words in (
        (item_id, extract_terms(text)) for item_id, text in items if item_id is not None
    ):
        for start in range(max(len(words) - window + 1, bool(words))):
            items_by_ngram[tuple(words[start : start + window])].add(item_id)
    sizes = set(map(len, items_by_ngram))
    for doc_id, words in ((doc_id, extract_terms(text)) for doc_id, text in docs):
        matched_positions, matched_items = set(), set()
        for start, size in product(range(len(words)), sizes):
            if (ngram := tuple(words[start : start + size])) in items_by_ngram:
                matched_positions.update(range(start, start + len(ngram)))
                matched_items |= items_by_ngram[ngram]
        expected[
            doc_id,
            len(words),
            tuple(sorted(matched_positions)),
            tuple(sorted(matched_items)),
        ] += 1
    return expected


def count_contamination_results(rows: list) -> Counter:
    counts = Counter()
    for row in rows:
        matched_positions = tuple(
            pos for start, length in row.spans for pos in range(start, start + length)
        )
        assert (row.n_hit, row.contaminated) == (
            len(matched_positions),
            bool(matched_positions),
        )
        counts[row.doc_id, row.n_words, matched_positions, tuple(row.item_ids)] += 1
    return counts


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=25), min_size=1, max_size=4),
    st.lists(st.integers(ABSENT, 3), max_size=8),
)
def test_suffix_array_finds_longest_matches_and_all_occurrences(texts, extra_tokens):
    texts = [*texts, texts[0]]
    suffix_array = SuffixArray(
        np.array(sum(texts, []), dtype=int),
        lengths_to_offsets(list(map(len, texts))),
        4,
    )
    suffixes = [
        texts[row][offset:]
        for row, offset in zip(*suffix_array.locate(np.arange(suffix_array.starts[-1])))
    ]
    assert suffixes == sorted(
        text[offset:] for text in texts for offset in range(len(text) + 1)
    )

    query = texts[0] + extra_tokens + texts[-2]
    starts = np.arange(len(query))
    matches = suffix_array.probe(np.array([*query, ABSENT])).longest_matches(
        starts, len(query) - starts
    )
    for start, length, low, high in zip(starts, *matches):
        prefix_lengths = np.array(
            [len(commonprefix([suffix, query[start:]])) for suffix in suffixes]
        )
        assert length == prefix_lengths.max()
        assert (
            list(range(low, high)) == np.flatnonzero(prefix_lengths == length).tolist()
        )


@pytest.fixture
def small_shards(monkeypatch):
    monkeypatch.setattr(decontamination, "_SHARD_BYTES", 900)
    monkeypatch.setattr(decontamination, "_OCCURRENCES_AT_ONCE", 5)


@pytest.mark.parametrize("pass_bytes", [600, 10**6])
def test_matches_brute_force_across_shards_and_passes(spark, small_shards, pass_bytes):
    docs = [
        (doc_id, random_words(doc_id % 110, doc_id % 55, 6)) for doc_id in range(150)
    ]
    items = [
        (item_id, random_words(-1000 - item_id, 3 + item_id, 6))
        for item_id in range(12)
    ]
    tables = make_corpus(spark, docs), make_benchmark(spark, items)
    actual = find_contamination(*tables, 4, pass_bytes).collect()
    assert count_contamination_results(actual) == brute_force(docs, items, 4)
    assert 20 < sum(row.contaminated for row in actual) < 130


def test_returns_first_occurrence_of_longest_match_across_shards(spark, small_shards):
    docs = [(doc_id, random_words(doc_id % 70, 40, 5)) for doc_id in range(100)]
    items = [
        (item_id, random_words(-1000 - item_id, 15, 6)) for item_id in range(5)
    ] + [(9, docs[75][1][3:30])]
    expected = []
    for item_id, words in items:
        for start in range(len(words)):
            neg_length, doc_id, offset = min(
                (-len(commonprefix([text[offset:], words[start:]])), doc_id, offset)
                for doc_id, text in docs
                for offset in range(len(text))
            )
            expected += [(item_id, start, -neg_length, doc_id, offset)] * bool(
                neg_length
            )
    edge_case_docs = [(None, items[0][1]), (200, None), (201, ""), docs[0]]
    actual = longest_matches(
        with_conflicting_columns(make_corpus(spark, docs + edge_case_docs)),
        make_benchmark(spark, items),
        400,
    )
    assert sorted_tuples(actual) == expected


def test_handles_edge_cases_and_conflicting_columns(spark):
    item_words = random_words(0, 14)
    long_text = random_words(1, 100_000)
    repeated_words = ["a"] * 50_000
    items = [
        (20, item_words),
        (20, item_words),
        (20, "Short, item!"),
        (3, item_words[2:]),
        (None, "one"),
        (4, None),
    ]
    items += [(5, ""), (6, "é"), (7, long_text[50_000:]), (8, repeated_words)]
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a SHORT-item"),
        (8, item_words[:9]),
        (9, item_words[9:]),
    ]
    docs += [
        (10, item_words[:10]),
        (10, item_words[:10]),
        (10, "short"),
        (11, "item"),
        (12, long_text),
    ]
    docs += [(13, ["b", *repeated_words, *item_words])]
    tables = with_conflicting_columns(
        make_corpus(spark, docs, 1)
    ), with_conflicting_columns(make_benchmark(spark, items))
    actual = find_contamination(*tables).collect()
    assert count_contamination_results(actual) == brute_force(docs, items, 10)
    assert_preserves_extra_columns(actual, "n_words", "spans", "item_ids", "n_hit")

    decontaminated = drop_contaminated(*tables).collect()
    expected_clean = [(row.doc_id, row.text) for row in actual if not row.contaminated]
    assert Counter((row.doc_id, row.text) for row in decontaminated) == Counter(
        expected_clean
    )
    assert_preserves_extra_columns(decontaminated)


def test_empty_tables(spark):
    docs = make_corpus(spark, [(1, "a b")])
    items = make_benchmark(spark, [(1, "a b")])
    assert count_contamination_results(
        find_contamination(docs, make_benchmark(spark, [])).collect()
    ) == {(1, 2, (), ()): 1}
    assert find_contamination(make_corpus(spark, []), items).collect() == []
    assert longest_matches(docs, make_benchmark(spark, [])).collect() == []
    assert longest_matches(make_corpus(spark, []), items).collect() == []
