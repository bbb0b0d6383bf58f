"""Test the Kneser-Ney model against a dictionary-based implementation of the textbook formulas."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from marketheat import paths
from marketheat.llm import hash_arrays, ngram_counts
from marketheat.llm.hash_arrays import ShardedHashTable, fits_in_worker_memory
from marketheat.llm.kneser_ney import score_texts, train_language_model
from marketheat.llm.routed_lookups import serialize_payload, route_lookups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_preserves_extra_columns,
    make_corpus,
    with_conflicting_columns,
    split_words,
)

BEGIN, END = object(), object()


def zipf_text(seed: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"W{rank}" for rank in rng.zipf(1.5, rng.integers(150)))


def extract_ngrams(text: str | None, order: int) -> list[tuple]:
    tokens = [*[BEGIN] * (order - 1), *split_words(text, lower=True), END]
    return list(zip(*(tokens[offset:] for offset in range(order))))


def build_reference_model(texts, order: int):
    counts = {
        order: Counter(ngram for text in texts for ngram in extract_ngrams(text, order))
    }
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])
    discounted_counts = {}
    context_totals = Counter()
    backoff_mass = defaultdict(float)
    for order_counts in counts.values():
        n = Counter(order_counts.values())
        ratio = n[1] / (n[1] + 2 * n[2])
        discounts = {k: k - (k + 1) * ratio * n[k + 1] / n[k] for k in (1, 2, 3)}
        for ngram, count in order_counts.items():
            discounted_counts[ngram] = count - discounts[min(count, 3)]
            context_totals[ngram[:-1]] += count
            backoff_mass[ngram[:-1]] += discounts[min(count, 3)]

    def probability(ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(counts[1]) + 1)
        backoff_prob = probability(ngram[1:])
        total = context_totals[ngram[:-1]]
        return (
            (discounted_counts.get(ngram, 0) + backoff_mass[ngram[:-1]] * backoff_prob)
            / total
            if total
            else backoff_prob
        )

    return lambda text: sum(
        math.log10(probability(ngram)) for ngram in extract_ngrams(text, order)
    )


def uses_cogroup(df) -> bool:
    return "FlatMapCoGroupsInArrow" in df._jdf.queryExecution().sparkPlan().toString()


@pytest.mark.parametrize(
    "order, limit", [(1, None), (3, None), (4, None), (1, 0), (4, 0)]
)
def test_scores_match_reference_model_across_shards(spark, monkeypatch, order, limit):
    monkeypatch.setattr(ngram_counts, "_TEXT_BYTES_PER_SHARD", 30_000)
    monkeypatch.setattr(ngram_counts, "_ROWS_BEFORE_MERGING", 500)
    texts = [
        *map(zipf_text, range(300)),
        *EDGE_CASE_TEXTS,
        zipf_text(0),
        "again " * 5000,
    ]
    train_df = with_conflicting_columns(
        make_corpus(spark, [(None, text) for text in texts])
    )
    model = train_language_model(train_df, order, worker_bytes=limit)
    assert model.counts.vocabulary.shards > 3

    rows = list(
        enumerate([*texts[250:], *map(zipf_text, range(300, 340)), "é w1 unseen"])
    )
    rows.append(rows[0])
    scored = score_texts(
        with_conflicting_columns(make_corpus(spark, rows)), model, limit
    ).collect()
    reference_score = build_reference_model(texts, order)
    unigram_counts = Counter(
        token for text in texts for token in extract_ngrams(text, 1)
    )
    smoothed_total = unigram_counts.total() + 0.1 * (len(unigram_counts) + 1)
    assert (len(scored), model.tokens) == (len(rows), unigram_counts.total())
    for row in scored:
        counts = [unigram_counts[token] for token in extract_ngrams(row.text, 1)]
        assert (row.n_tokens, row.n_known) == (len(counts), np.count_nonzero(counts))
        assert row.base_score == pytest.approx(
            np.log10(np.add(counts, 0.1) / smoothed_total).sum()
        )
        assert row.score == pytest.approx(reference_score(row.text))
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
    assert_preserves_extra_columns(scored, "score", "n_tokens")


def test_tiny_model_with_empty_shards_scores_training_word_order_highest(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(ngram_counts, "_TEXT_BYTES_PER_SHARD", 1)
    model = train_language_model(
        make_corpus(spark, [(0, "a b c a b")]), folder=tmp_path / "with space"
    )
    docs = make_corpus(spark, enumerate(["a b", "b a", "x y"]))
    scores = [row.score for row in score_texts(docs, model).orderBy("doc_id").collect()]
    assert 0 > scores[0] > scores[1] > scores[2] > -math.inf


@pytest.mark.parametrize("limit", [None, 0])
def test_model_trained_on_empty_corpus_scores_zero(spark, limit):
    model = train_language_model(make_corpus(spark, []), worker_bytes=limit)
    [row] = score_texts(make_corpus(spark, [(0, "some words")]), model, limit).collect()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0, 0)
    [null_text_row] = score_texts(
        make_corpus(spark, [(0, None)]), model, limit
    ).collect()
    assert (null_text_row.n_tokens, null_text_row.score) == (1, 0)
    assert score_texts(make_corpus(spark, []), model, limit).collect() == []


def test_remote_model_matches_mounted_model_with_and_without_routed_lookups(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(ngram_counts, "_TEXT_BYTES_PER_SHARD", 30_000)
    monkeypatch.setattr(ngram_counts, "_CHUNK_BYTES", 4_000)
    docs = make_corpus(
        spark, enumerate([*map(zipf_text, range(120)), *EDGE_CASE_TEXTS])
    )
    train_df = docs.where("doc_id >= 20")
    mounted_model = train_language_model(train_df)
    expected = sorted(score_texts(docs, mounted_model).collect())

    # PyArrow accesses this scheme like remote storage: by URI and without memory mapping.
    with monkeypatch.context() as patch:
        patch.setattr(paths, "qualified", lambda _, path: path)
        remote_model = train_language_model(train_df, folder=f"local://{tmp_path}")
    vocabulary = remote_model.counts.vocabulary
    assert not vocabulary.is_mounted
    for limit, expect_routed in [
        (2**30, False),
        (vocabulary.stored_bytes(), True),
        (0, True),
    ]:
        monkeypatch.setattr(hash_arrays, "_FETCHED_BYTES", limit)
        scored = score_texts(docs, remote_model)
        assert (uses_cogroup(scored), sorted(scored.collect())) == (
            expect_routed,
            expected,
        )
    assert fits_in_worker_memory(mounted_model.counts.grams)
    assert not any(
        str(tmp_path) in file_uri for file_uri in spark.sparkContext.listFiles
    )


def test_routed_lookup_task_opens_one_shard_and_deduplicates_hot_keys(spark, tmp_path):
    class InstrumentedHashTable(ShardedHashTable):
        def lookup(self, hashes, shard_cache):
            rows = super().lookup(hashes, shard_cache).astype(np.int64)
            rows[:, 1:] = len(shard_cache), len(hashes)
            return rows

    table = InstrumentedHashTable(f"file:{tmp_path}", shard_bits=3, width=3)
    hashes = np.sort(
        np.random.default_rng(0).integers(2**64, size=800, dtype=np.uint64)
    )
    for shard in range(table.shards):
        indices = np.flatnonzero(table.shard_of(hashes) == shard)
        table.write(shard, hashes[indices], [indices + 1] * table.width)

    def build_output_batch(lookup_results, hash_indices):
        return pa.record_batch(
            [hash_indices, *next(lookup_results).T.astype(np.int64)], column_names
        )

    column_names = ["number", "value", "open_files", "asked"]
    hash_indices = np.concatenate([np.arange(800)[::-1], np.full(5000, 7)])
    payloads = spark.createDataFrame(
        pa.Table.from_batches([serialize_payload(hash_indices)])
    )
    schema = ", ".join(f"{name} long" for name in column_names)
    actual = route_lookups(
        payloads, [table], lambda indices: [hashes[indices]], build_output_batch, schema
    ).toPandas()
    assert sorted(actual["number"]) == sorted(hash_indices)
    assert (actual["value"] == actual["number"] + 1).all()
    assert set(actual["open_files"]) == {1} and actual["asked"].max() < 200


@pytest.mark.parametrize("key_bits", [32, 64])
def test_hash_table_round_trips_rows_with_zero_copy_reads(
    tmp_path, monkeypatch, key_bits
):
    rng = np.random.default_rng(0)
    hashes = np.sort(rng.integers(2**64, size=20_000, dtype=np.uint64))
    rows = rng.integers(1, [4, 2**40], size=(len(hashes), 2))
    rows[::2] = 0
    table = ShardedHashTable(
        f"file:{tmp_path}", shard_bits=2, width=2, key_bits=key_bits
    )
    shard_cache = {}
    for shard in (0, 1, 2, 3, 3):
        shard_mask = (table.shard_of(hashes) == shard) & rows.any(axis=1)
        table.write(shard, hashes[shard_mask], rows[shard_mask].T)
    order = rng.permutation(len(hashes))
    assert (table.lookup(hashes[order], shard_cache) == rows[order]).all()
    assert not any(
        array.flags.writeable for arrays in shard_cache.values() for array in arrays
    )
    assert len(list(tmp_path.iterdir())) == 4

    monkeypatch.setattr("marketheat.llm.hash_arrays._MOST_OPEN_MAPS", 2)
    shard_cache.clear()
    assert (table.lookup(hashes[order], shard_cache) == rows[order]).all()
    assert len(shard_cache) == 2
