"""Tests for searching a persisted inverted index, checked against brute-force scoring."""

from unittest.mock import Mock

import pytest

from marketheat import paths
from marketheat.errors import MissingTableError
from marketheat.llm import postings
from marketheat.llm.postings import StoredPostings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_benchmark,
    make_corpus,
    random_words,
    with_conflicting_columns,
)
from tests.llm.test_lexical_search import brute_force
from tests.support import sorted_tuples


@pytest.fixture
def index(spark, tmp_path) -> StoredPostings:
    return StoredPostings(spark, str(tmp_path / "index"))


def test_scores_reflect_all_added_segments(spark, index, monkeypatch):
    monkeypatch.setattr(postings, "_SHARD_BYTES", 20_000)
    docs = [
        (doc_id, ["the", *random_words(doc_id % 500, doc_id % 90, 3000)])
        for doc_id in range(900)
    ]
    items = [
        (item_id, [" The", *random_words(item_id, item_id, 3100)])
        for item_id in range(12)
    ]
    for segment, end in enumerate([450, 900]):
        index.add(make_corpus(spark, docs[end - 450 : end]), f"day-{segment}")
        result_df = index.search(make_benchmark(spark, items), k=7)
        assert sorted_tuples(result_df) == brute_force(docs[:end], items, 7)


def test_handles_edge_case_rows_and_conflicting_columns(spark, index):
    long_doc = random_words(1, 100_000, 2000)
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "one"),
        (9, "twice one"),
        (9, "twice one"),
        (10, long_doc),
    ]
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "one"),
        (8, "É"),
        (8, "TWICE"),
        (9, long_doc),
        (10, "no"),
    ]
    index.add(with_conflicting_columns(make_corpus(spark, docs)), "odd")
    index.add(make_corpus(spark, [(11, "?!"), (12, "")]), "wordless")
    assert sorted_tuples(
        index.search(with_conflicting_columns(make_benchmark(spark, items)))
    ) == brute_force(docs, items)


def test_add_is_atomic_and_rejects_duplicate_or_invalid_segment_names(
    spark, index, monkeypatch
):
    docs_df = make_corpus(spark, [(1, "a"), (2, "b")])
    items_df = make_benchmark(spark, [(1, "a")])
    with pytest.raises(MissingTableError):
        index.search(items_df)
    index.add(make_corpus(spark, []), "empty")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(paths, "rename", Mock(side_effect=OSError("stopped")))
        index.add(docs_df, "first")
    assert index.search(items_df).collect() == []

    index.add(docs_df, "first")
    with pytest.raises(FileExistsError):
        index.add(docs_df, "first")
    with pytest.raises(ValueError):
        index.add(docs_df, "_hidden")
    assert sorted_tuples(index.search(items_df), "doc_id") == [(1,)]
