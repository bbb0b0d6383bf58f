"""Tests that packing preserves token IDs, fills sequences and matches reference best-fit packing."""

import struct
import zlib
from collections import Counter, defaultdict
from math import comb
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketheat.llm.bpe import Encoder
from marketheat.llm.packing import OpenBins, pack_documents, build_training_sequences
from marketheat.llm.queries import PACKING_TOKENIZER, tokenizer_file
from marketheat.llm.vocabularies import read_vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    random_words,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"aZé漢1,.' \n\t\x1c\x85\xa0\u1680\u2003\u3000",
    "'s",
    "the",
    "  ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return tokenizer_file(PACKING_TOKENIZER)


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    encoder = Encoder(spark, read_vocabulary(tokenizer_file(name)))
    tokenizer = Tokenizer.from_file(tokenizer_file(name))

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
        )
    )
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = tokenizer.encode_batch(texts, add_special_tokens=False)
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
            e.ids for e in expected
        ]

    assert_ids_match()


@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
def test_open_bins_bitset_matches_list_based_best_fit(sizes, max_open_bins):
    bins, free_spaces, loads = OpenBins(20, max_open_bins), [], Counter()
    for size in sizes:
        best_fit_space = min(
            (space for space in free_spaces if space >= size), default=20
        )
        if best_fit_space < 20:
            free_spaces.remove(best_fit_space)
        elif len(free_spaces) == max_open_bins and size < 20:
            free_spaces.remove(min(free_spaces))
        free_spaces += [best_fit_space - size] * (best_fit_space > size)
        bin_id, offset = bins.place(size)
        assert offset == 20 - best_fit_space == loads[bin_id]
        loads[bin_id] += size


def test_sequences_preserve_all_document_tokens(spark, vocabulary):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (9, "twice"), (9, "twice")]
    rows += [(10 + size, " a" * size) for size in (62, 63, 64, 127)]
    packed_df = pack_documents(
        with_conflicting_columns(make_corpus(spark, rows)), vocabulary, capacity=64
    )
    sequences = {
        row.sequence_id: row.ids
        for row in build_training_sequences(packed_df).collect()
    }
    assert max(map(len, sequences.values())) == 64

    actual, next_offsets = Counter(), defaultdict(int)
    for piece in sorted(packed_df.collect(), key=lambda piece: piece.offset):
        assert piece.offset == next_offsets[piece.sequence_id]
        next_offsets[piece.sequence_id] += piece.length
        ids = sequences[piece.sequence_id][piece.offset : piece.offset + piece.length]
        assert piece.ids_crc32 == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        actual[piece.doc_id, piece.piece, piece.start, tuple(ids)] += 1

    tokenizer = Tokenizer.from_file(vocabulary)
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        boundaries = [0, *range(len(ids) % 64 or 64, len(ids) + 1, 64)]
        for piece_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            expected[doc_id, piece_index, start, tuple(ids[start:end])] += 1
    assert actual == expected


@pytest.mark.parametrize(
    "options, slack", [({}, 1.01), ({"open_bins": 8, "lookahead": 1}, 1.1)]
)
def test_packing_is_near_optimal_and_independent_of_row_order(
    spark, vocabulary, options, slack
):
    sizes = np.random.default_rng(0).exponential(40, 600).astype(int)
    rows = [(doc_id, random_words(doc_id, size)) for doc_id, size in enumerate(sizes)]
    pieces, reversed_input_pieces = (
        pack_documents(docs_df, vocabulary, capacity=256, **options)
        .drop("ids")
        .collect()
        for docs_df in (
            make_corpus(spark, rows),
            make_corpus(spark, rows[::-1], partitions=7),
        )
    )
    assert pieces == reversed_input_pieces
    min_sequences = sum(piece.length for piece in pieces) / 256
    assert len({piece.sequence_id for piece in pieces}) <= slack * min_sequences + 1


def test_duplicates_share_a_sequence_only_by_chance(spark, vocabulary):
    sizes = np.random.default_rng(1).exponential(25, 2000).astype(int)
    rows = [
        (doc_id, random_words(doc_id, size))
        for doc_id, size in enumerate(sizes)
        for _ in range(1 + doc_id % 3)
    ]
    pieces = (
        pack_documents(make_corpus(spark, rows), vocabulary, capacity=512)
        .drop("ids")
        .collect()
    )

    def count_matching_pairs(*columns: str) -> int:
        return sum(
            comb(size, 2)
            for size in Counter(map(attrgetter(*columns), pieces)).values()
        )

    collision_rate = count_matching_pairs("sequence_id") / comb(len(pieces), 2)
    expected = collision_rate * count_matching_pairs("doc_id", "piece")
    assert (
        count_matching_pairs("doc_id", "piece", "sequence_id")
        < expected + 4 * expected**0.5
    )
    min_sequences = sum(piece.length for piece in pieces) / 512
    assert len({piece.sequence_id for piece in pieces}) <= 1.01 * min_sequences


def test_few_long_documents_are_packed_across_multiple_tasks(spark, vocabulary):
    docs_df = spark.range(0, 60, 1, 6).selectExpr(
        "id doc_id", "repeat(' word', 50000 + int(id)) text"
    )
    pieces = pack_documents(docs_df, vocabulary).drop("ids").collect()
    sequence_ids = {piece.sequence_id for piece in pieces}
    assert len({sequence_id >> 32 for sequence_id in sequence_ids}) == 6
    assert len(sequence_ids) <= 1.01 * sum(piece.length for piece in pieces) / 2048


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert pack_documents(make_corpus(spark, []), vocabulary).collect() == []
