"""Tests for the WordPiece automaton against a greedy longest-match reference."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketheat.llm.queries import WORD_PIECE_TOKENIZER, tokenizer_file
from marketheat.llm.wordpiece import PieceAutomaton, count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_preserves_extra_columns,
    make_corpus,
    with_conflicting_columns,
    split_words,
)

PIECES = st.sets(st.text("abé", min_size=1, max_size=5), max_size=14)


def count_greedy_pieces(
    word: str, initial_pieces: set[str], continuation_pieces: set[str]
) -> int:
    start = count = 0
    while start < len(word):
        matches = [
            piece
            for piece in (continuation_pieces if start else initial_pieces)
            if word.startswith(piece, start)
        ]
        if not matches:
            return 0
        start, count = start + max(map(len, matches)), count + 1
    return count


@settings(max_examples=500, deadline=None)
@given(PIECES, PIECES, st.booleans(), st.lists(st.text("abé", min_size=1, max_size=12)))
def test_counts_equal_greedy_longest_match(
    initial_pieces, continuation_pieces, add_letters, words
):
    if add_letters:
        initial_pieces, continuation_pieces = initial_pieces | set(
            "abé"
        ), continuation_pieces | set("ab")
    automaton = PieceAutomaton(initial_pieces, continuation_pieces)
    assert [automaton.count(word.encode()) for word in words] == [
        count_greedy_pieces(word, initial_pieces, continuation_pieces) for word in words
    ]


def test_loads_wordpiece_and_sentencepiece_vocabularies(tmp_path):
    (tmp_path / "pieces.txt").write_text("a\nabcdx\n##b\n##c\n##cdy\n##dz\n")
    assert PieceAutomaton.from_file(tmp_path / "pieces.txt").count(b"abcdz") == 4
    sentencepiece = PieceAutomaton.from_file(tokenizer_file(WORD_PIECE_TOKENIZER))
    assert [sentencepiece.count(word) for word in (b"house", b"house,", b"\xff")] == [
        1,
        2,
        0,
    ]


@pytest.fixture
def vocabulary():
    return {"on", "o", "x", "漢"}, {"ne", "e", "xx", "x", "字"}


def test_handles_edge_case_rows_and_conflicting_columns(spark, vocabulary):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "one ox\nten"),
        (9, "x xx"),
        (9, "x xx"),
    ]
    results = count_tokens(
        with_conflicting_columns(make_corpus(spark, rows)), PieceAutomaton(*vocabulary)
    ).collect()
    assert len(results) == len(rows)
    for row in results:
        counts = [
            count_greedy_pieces(word, *vocabulary) for word in split_words(row.text)
        ]
        expected = (len(counts), sum(counts) + counts.count(0), counts.count(0))
        assert (row.n_words, row.n_tokens, row.n_unknown) == expected
    assert_preserves_extra_columns(results, "n_words", "n_tokens")


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        count_tokens(make_corpus(spark, []), PieceAutomaton(*vocabulary)).collect()
        == []
    )
