"""Test lockstep token alignment against a reference that maps every byte to a token on each side."""

from collections import Counter, defaultdict
from functools import cache
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marketheat.llm import lockstep
from marketheat.llm.alignment import (
    align_documents,
    count_token_pairs,
    align_tokens,
    with_pair_support,
)
from marketheat.llm.bpe import Encoder
from marketheat.llm.queries import (
    PACKING_TOKENIZER,
    WORD_PIECE_TOKENIZER,
    tokenizer_file,
)
from marketheat.llm.vocabularies import read_vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_preserves_extra_columns,
    make_corpus,
    random_words,
    with_conflicting_columns,
)
from tests.llm.test_packing import FRAGMENTS
from tests.support import sorted_tuples

SUMMARY_COLUMNS = (
    "doc_id",
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "groups",
)
EDGE_CASE_ROWS = [
    *enumerate(text and text[:3000] for text in EDGE_CASE_TEXTS),
    (None, "no id"),
    (7, "a ▁ that one side spells as a space"),
    (8, "<s> <|endoftext|></s><0x41>\x00  "),
    (9, "twice"),
    (9, "twice"),
    (10, " ".join(random_words(0, 30_000))),
]


def tokenizer_paths() -> list[str]:
    return [tokenizer_file(name) for name in (PACKING_TOKENIZER, WORD_PIECE_TOKENIZER)]


@cache
def tokenizers() -> tuple[Tokenizer, SentencePieceProcessor]:
    tokenizer_a = Tokenizer.from_file(tokenizer_paths()[0])
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(model_file=tokenizer_paths()[1])


def reference_alignment(text: str | None) -> tuple[list[int], list[int], list[tuple]]:
    """Return both tokenizers' token IDs and their links, flagging each link that ends a group."""
    if not text or "▁" in text:
        return [], [], []
    tokenizer_a, tokenizer_b = tokenizers()
    a = tokenizer_a.encode(" " + text, add_special_tokens=False)
    b = tokenizer_b.encode(text)
    pieces = (
        tokenizer_b.id_to_piece(token_id).replace("▁", " ").encode() for token_id in b
    )
    b_sizes = [
        1 if tokenizer_b.is_byte(token_id) else len(piece)
        for token_id, piece in zip(b, pieces)
    ]
    byte_to_token = (
        np.repeat(range(len(sizes)), sizes)
        for sizes in (list(map(len, a.tokens)), b_sizes)
    )
    links = sorted(set(zip(*byte_to_token, strict=True)))
    adjacent_links = zip(links, [*links[1:], (len(a), len(b))])
    return (
        a.ids,
        b,
        [
            (*link, link[0] < next_link[0] and link[1] < next_link[1])
            for link, next_link in adjacent_links
        ],
    )


def summaries(rows) -> list[tuple]:
    documents = [(doc_id, *reference_alignment(text)) for doc_id, text in rows]
    pairs = [
        [(a[a_index], b[b_index]) for a_index, b_index, _ in links]
        for _, a, b, links in documents
    ]
    counts = Counter(pair for doc_pairs in pairs for pair in set(doc_pairs))
    max_counts = defaultdict(int)
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    expected = []
    for (doc_id, a, b, links), doc_pairs in zip(documents, pairs):
        boundaries = [
            (0, 0),
            *(
                (a_index + 1, b_index + 1)
                for a_index, b_index, ends_group in links
                if ends_group
            ),
        ]
        groups = [
            "|".join(
                ",".join(map(str, ids[start:end]))
                for ids, start, end in zip((a, b), *bounds)
            )
            for bounds in zip(boundaries, boundaries[1:])
        ]
        n_best = sum(counts[pair] == max_counts[pair[0]] for pair in doc_pairs)
        count_sum = sum(map(counts.get, doc_pairs))
        expected.append(
            (
                doc_id,
                len(a),
                len(b),
                len(groups),
                len(links),
                n_best,
                count_sum,
                ";".join(groups),
            )
        )
    return expected


@pytest.mark.parametrize("lane_tokens", [2, 256])
def test_merge_links_exactly_the_overlapping_tokens(monkeypatch, lane_tokens):
    monkeypatch.setattr(lockstep, "_LANE_TOKENS", lane_tokens)
    end_offsets = st.sets(st.integers(1, 59))

    @given(st.lists(st.integers(0, 60)), end_offsets, end_offsets)
    def check(text_ends, a_ends, b_ends):
        text_ends = sorted([0, *text_ends, 60])
        a, b = (
            np.array(sorted({*ends, *text_ends} - {0})) for ends in (a_ends, b_ends)
        )
        links = lockstep.merge_in_lockstep(
            a, b, a.searchsorted(text_ends, side="right")
        )
        byte_to_token = (
            ends.searchsorted(np.arange(60), side="right") for ends in (a, b)
        )
        assert list(zip(links.a, links.b)) == sorted(set(zip(*byte_to_token)))
        assert a[links.a[links.cuts]].tolist() == sorted({*a} & {*b})
        assert [a[links.a[end - 1]] if end else 0 for end in links.offsets] == text_ends

    check()


def test_fragment_encoding_matches_sentencepiece_on_full_text(spark):
    encoder = Encoder(spark, read_vocabulary(tokenizer_paths()[1]))

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.sampled_from(FRAGMENTS), min_size=1, max_size=30).map("".join))
    def check(text):
        assert encoder.encode(pa.array([" " + text]))[0].tolist() == tokenizers()[
            1
        ].encode(text)

    check()


def test_alignment_matches_reference_on_edge_cases(spark):
    actual = align_tokens(
        with_conflicting_columns(make_corpus(spark, EDGE_CASE_ROWS)), *tokenizer_paths()
    )
    expected = [(doc_id, *reference_alignment(text)) for doc_id, text in EDGE_CASE_ROWS]
    assert sorted_tuples(actual) == sorted(
        expected, key=lambda row: (row[0] is None, row[0])
    )


@pytest.mark.parametrize("common_pairs", [1, 1000, 10**6])
def test_pair_support_is_independent_of_which_pairs_are_shuffled(
    spark, no_broadcasts, common_pairs
):
    rows = EDGE_CASE_ROWS + [
        (20 + i, "the " + "é".join(random_words(i % 30, 9))) for i in range(45)
    ]
    aligned_df = with_conflicting_columns(
        align_documents(
            with_conflicting_columns(make_corpus(spark, rows)), *tokenizer_paths()
        )
    )
    actual = with_pair_support(aligned_df, common_pairs).collect()
    assert Counter(map(itemgetter(*SUMMARY_COLUMNS), actual)) == Counter(
        summaries(rows)
    )
    assert_preserves_extra_columns(actual, "n_best")


def test_pairs_are_counted_once_per_document_and_ties_are_all_marked_best(spark):
    [number_id], (space_id, first_digit_id, second_digit_id), _ = reference_alignment(
        "12"
    )
    counts = count_token_pairs(
        align_documents(
            make_corpus(spark, [(1, "12 12"), (2, "12")]), *tokenizer_paths()
        )
    )
    expected = [
        (number_id, piece_id, 2, True)
        for piece_id in (space_id, first_digit_id, second_digit_id)
    ]
    assert sorted_tuples(counts.drop("pair")) == sorted(expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "▁")]])
def test_handles_empty_corpus_and_documents_without_tokens(spark, rows):
    actual = with_pair_support(
        align_documents(make_corpus(spark, rows), *tokenizer_paths())
    )
    assert sorted_tuples(actual, *SUMMARY_COLUMNS) == [
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id, _ in rows
    ]
