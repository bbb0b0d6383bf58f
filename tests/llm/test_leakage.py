"""Test per-item benchmark leakage metrics on a corpus containing known overlapping passages."""

from marketheat.llm.leakage import measure_item_leakage
from tests.llm.support import (
    make_benchmark,
    make_corpus,
    random_words,
    with_conflicting_columns,
)
from tests.support import sorted_tuples

NO_MATCH_RESULT = (0, 0, None, None, None)


def test_overlapping_matches_across_documents_count_each_word_once(spark):
    item_words = random_words(0, 40, 10**9)
    long_text = random_words(1, 60_000, 10**9)
    docs = [
        (5, ["x", *item_words[2:14]]),
        (4, item_words[8:20]),
        (3, item_words[30:39]),
        (None, item_words),
        (6, None),
    ]
    docs += [
        (7, ""),
        (9, "a SHORT-item"),
        (8, "short item"),
        (8, "short item"),
        (10, long_text),
    ]
    items = [
        (1, item_words),
        (1, item_words),
        (1, "a"),
        (2, "Short, item!"),
        (3, "short one"),
        (4, None),
    ]
    items += [(5, ""), (6, "unseen"), (None, "a"), (7, ["new", *long_text[30_000:]])]
    actual = measure_item_leakage(
        with_conflicting_columns(make_corpus(spark, docs)),
        with_conflicting_columns(make_benchmark(spark, items)),
    )
    assert sorted_tuples(actual) == [
        (1, 40, 18, 12, 2, 5, 1),
        (2, 2, 2, 2, 0, 8, 0),
        (3, 2, 0, 1, 0, 8, 0),
        (4, 0, *NO_MATCH_RESULT),
        (5, 0, *NO_MATCH_RESULT),
        (6, 1, *NO_MATCH_RESULT),
        (7, 30_001, 30_000, 30_000, 1, 10, 30_000),
    ]


def test_empty_tables(spark):
    docs = make_corpus(spark, [(1, "a b")])
    items = make_benchmark(spark, [(1, "a b")])
    assert sorted_tuples(measure_item_leakage(make_corpus(spark, []), items)) == [
        (1, 2, *NO_MATCH_RESULT)
    ]
    assert sorted_tuples(measure_item_leakage(docs, make_benchmark(spark, []))) == []
