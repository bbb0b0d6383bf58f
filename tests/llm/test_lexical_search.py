"""Test blocked BM25 search against brute-force scoring of every document."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketheat.llm import lexical_search
from marketheat.llm.arrays import lengths_to_offsets, offsets_to_row_indices
from marketheat.llm.blocked_lists import (
    BlockedInvertedIndex,
    TopKAccumulator,
    SparseRows,
)
from marketheat.llm.lexical_search import Bm25, rank_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_benchmark,
    make_corpus,
    random_words,
    extract_terms,
    with_conflicting_columns,
)
from tests.support import sorted_tuples


def brute_force(docs, items, k: int = 10, k1: int = 8, b: int = 90) -> list[tuple]:
    doc_term_freqs = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in docs
        if doc_id is not None
    ]
    doc_term_freqs = [
        (doc_id, term_freqs) for doc_id, term_freqs in doc_term_freqs if term_freqs
    ]
    total_terms = sum(term_freqs.total() for _, term_freqs in doc_term_freqs)
    doc_freqs = Counter(term for _, term_freqs in doc_term_freqs for term in term_freqs)
    query_terms = defaultdict(set)
    for item_id, text in items:
        query_terms[item_id].update(extract_terms(text) if item_id is not None else ())

    def score(term_freqs: Counter, terms: set) -> int:
        length_norm = (
            100 - b + b * term_freqs.total() * len(doc_term_freqs) // total_terms
        )
        return sum(
            math.floor(
                1000
                * math.log((2 * len(doc_term_freqs) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + k1 * length_norm))
            for term in terms & term_freqs.keys()
        )

    expected = []
    for item_id, terms in query_terms.items():
        top_k = sorted(
            (-score(term_freqs, terms), doc_id) for doc_id, term_freqs in doc_term_freqs
        )[:k]
        expected += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return sorted(expected)


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    return SparseRows(
        matrix.nonzero()[1],
        matrix[matrix > 0],
        lengths_to_offsets((matrix > 0).sum(axis=1)),
    )


def make_topic_vectors(seed: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate random term vectors and their topic labels.

    Each vector contains term 0 and about half of the 25 terms from one of 8 topics.
    """
    rng = np.random.default_rng(seed)
    topics = rng.integers(8, size=count)
    term_mask = (np.arange(-1, 200) // 25 == topics[:, None]) & (
        rng.random((count, 201)) < 0.5
    )
    term_mask[:, 0] = True
    return term_mask * rng.integers(1, 10**6, term_mask.shape), topics


def build_blocked_index(
    matrix: np.ndarray, block_size: int = 8
) -> BlockedInvertedIndex:
    weights = np.ones(matrix.shape[1], dtype=np.int64)
    return BlockedInvertedIndex(
        np.arange(len(matrix)), to_sparse_rows(matrix), weights, block_size
    )


def test_blocks_cluster_similar_documents_and_summaries_store_term_maxima():
    matrix, topics = make_topic_vectors(0, 600)
    index = build_blocked_index(matrix)
    block_members = np.split(index.members, index.blocks[1:-1])
    common_term_blocks = block_members[: index.first_blocks[1]]
    assert sorted(np.concatenate(common_term_blocks)) == list(range(600))
    assert (
        np.mean([len(set(topics[block])) == 1 for block in common_term_blocks]) > 0.85
    )
    for block_id, term in enumerate(offsets_to_row_indices(index.first_blocks)):
        block_max = matrix[block_members[block_id], : term + 1].max(axis=0) * (
            len(block_members[block_id]) > 1
        )
        summary = index.summaries[block_id : block_id + 1]
        assert summary.terms.tolist() == block_max.nonzero()[0].tolist()
        assert (
            summary.values == np.ceil(block_max[summary.terms] / index.level_size)
        ).all()


def test_upper_bounds_prune_most_matching_documents(monkeypatch):
    matrix = make_topic_vectors(1, 3000)[0]
    queries = make_topic_vectors(2, 20)[0] // 1000
    index = build_blocked_index(matrix, block_size=2)
    top_k = TopKAccumulator(20, 1)
    unbounded_top_k = TopKAccumulator(20, 1)
    num_scored = index.search(to_sparse_rows(queries), top_k)
    assert top_k.scores.tolist() == (queries @ matrix.T).max(axis=1).tolist()
    monkeypatch.setattr(index, "level_size", 10**9)
    assert num_scored < 0.8 * index.search(to_sparse_rows(queries), unbounded_top_k)
    assert num_scored < 0.1 * len(queries) * len(matrix)


@settings(deadline=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 6),
    st.integers(1, 5),
    st.sampled_from([2, 10**6]),
)
def test_block_pruning_preserves_top_k_including_ties(seed, block_size, k, max_value):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(1, max_value + 1, (60, 8)) * (rng.random((60, 8)) < 0.4)
    queries = rng.integers(3, size=(5, 8))
    top_k = TopKAccumulator(5, k)
    build_blocked_index(matrix, block_size).search(to_sparse_rows(queries), top_k)
    expected = [
        (query, row, scores[row])
        for query, scores in enumerate(queries @ matrix.T)
        for row in np.argsort(-scores, kind="stable")[:k]
        if scores[row]
    ]
    assert list(zip(top_k.queries, top_k.doc_ids, top_k.scores)) == expected


def test_matches_brute_force_with_multiple_shards_passes_and_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(lexical_search, "_SHARD_LOAD", 2**17)
    monkeypatch.setattr(lexical_search, "_QUERIES_AT_ONCE", 4)
    lengths = random.Random(0).choices(range(1, 90), k=600)
    docs = [
        (doc_id, ["the", *random_words(doc_id, length, 150)])
        for doc_id, length in enumerate(lengths)
    ]
    docs += [(-doc_id, docs[7][1]) for doc_id in range(1, 300)]
    items = [
        (item_id, ["The", *random_words(item_id, item_id % 9, 170)])
        for item_id in range(20)
    ]
    actual = rank_documents(
        make_corpus(spark, docs), make_benchmark(spark, items), 7, Bm25(12, 75), 4, 1000
    )
    assert sorted_tuples(actual) == brute_force(docs, items, 7, 12, 75)


def test_handles_edge_cases_and_conflicting_columns(spark):
    long_text = random_words(1, 100_000, 9000)
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "one"),
        (8, "Snake_case, one's 2nd"),
        (9, "twice one"),
    ]
    docs += [(9, "twice one"), (9, "é"), (10, long_text), (11, [*long_text, "end"])]
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "one"),
        (8, "CASE-2ND"),
        (8, "É"),
        (8, "É"),
        (9, long_text),
    ]
    items += [(10, "end end"), (11, "nowhere")]
    actual = rank_documents(
        with_conflicting_columns(make_corpus(spark, docs)),
        with_conflicting_columns(make_benchmark(spark, items)),
    )
    assert actual.dtypes[1:] == [
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert sorted_tuples(actual) == brute_force(docs, items)


def test_term_in_every_document_has_zero_weight_and_item_ids_can_be_strings(spark):
    docs = make_corpus(
        spark, [(doc_id, "all rare" if doc_id == 5 else "all") for doc_id in range(600)]
    )
    items = make_benchmark(spark, [(1, "all"), (2, "all rare")])
    string_id_items = items.withColumn("item_id", F.concat(F.lit("q"), "item_id"))
    assert sorted_tuples(
        rank_documents(docs, string_id_items), "item_id", "doc_id"
    ) == [("q2", 5)]


@pytest.mark.parametrize("docs, items", [([], ["a"]), (["a"], []), (["a"], [""])])
def test_empty_corpus_or_queries_return_no_rows(spark, docs, items):
    docs, items = enumerate(docs), enumerate(items)
    assert (
        rank_documents(make_corpus(spark, docs), make_benchmark(spark, items)).collect()
        == []
    )
