"""Tests for the predefined corpus queries on the sample tables."""

import hashlib
import re
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest

from marketheat.llm import queries, queries_sql
from tests.llm.support import split_words
from tests.llm.test_alignment import summaries
from tests.llm.test_neighbours import brute_force, recall
from tests.support import assert_same_table, collect_by_key, sorted_tuples


@pytest.fixture(scope="module")
def documents(sample_folder) -> pd.DataFrame:
    return pd.read_parquet(f"{sample_folder}/documents.parquet")


def run_sql(statement: str, folder: str):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(statement).to_arrow_table()


def assign_folds(doc_ids, count: int) -> np.ndarray:
    return np.array([zlib.crc32(str(doc_id).encode()) % count for doc_id in doc_ids])


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.passage_removal, queries_sql.PASSAGE_REMOVAL_SQL),
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.ranked_search, queries_sql.BM25_TOP_K_SQL),
        (queries.benchmark_contamination, queries_sql.BENCHMARK_HITS_SQL),
    ],
    ids=["passages", "near duplicates", "search", "contamination"],
)
def test_query_matches_reference_sql(spark, sample_folder, query, statement):
    assert_same_table(query(spark, sample_folder), run_sql(statement, sample_folder))


def test_benchmark_leakage_matches_reference_sql(spark, tiny_folder):
    expected = run_sql(queries_sql.BENCHMARK_LEAKAGE_SQL, tiny_folder)
    assert_same_table(queries.benchmark_leakage(spark, tiny_folder), expected)
    assert any(expected["n_leaked"].to_pylist())


def test_tokenizer_alignment_matches_byte_level_reference(spark, tiny_folder):
    documents = pd.read_parquet(f"{tiny_folder}/documents.parquet")
    expected = [
        (*row[:-1], hashlib.sha256(row[-1].encode()).hexdigest())
        for row in summaries(list(zip(documents.doc_id, documents.text)))
    ]
    assert sorted_tuples(queries.tokenizer_alignment(spark, tiny_folder)) == sorted(
        expected
    )


@pytest.mark.parametrize(
    "query, rows",
    [
        (queries.source_mixture, 1000),
        (queries.url_verdicts, 250),
        (queries.document_fingerprints, 1000),
    ],
)
def test_query_plan_has_no_python_udfs_or_cross_joins(
    spark, sample_folder, query, rows
):
    result_df = query(spark, sample_folder)
    assert len(result_df.collect()) == pytest.approx(rows, rel=0.1)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)


def test_token_counts_cover_every_document(spark, sample_folder, documents):
    counts_df = queries.token_counts(spark, sample_folder).where("n_tokens >= n_words")
    expected = {
        row.doc_id: len(split_words(row.text)) for row in documents.itertuples()
    }
    assert collect_by_key(counts_df, "doc_id", "n_words") == expected


def test_sequences_are_nearly_full(spark, sample_folder, documents):
    pieces = queries.packed_pieces(spark, sample_folder).toPandas()
    assert set(pieces.doc_id) == set(documents.doc_id)
    assert 0.99 * 2048 < pieces.groupby("sequence_id").length.sum().mean() <= 2048


def test_nearest_embeddings_reaches_target_recall(spark, sample_folder):
    embeddings = pd.read_parquet(f"{sample_folder}/embeddings.parquet").sort_values(
        "vec_id"
    )
    vectors = np.stack(embeddings.embedding).astype(float)
    exact = brute_force(vectors, range(0, len(vectors), 20), 20)
    assert (
        recall(sorted_tuples(queries.nearest_embeddings(spark, sample_folder)), exact)
        >= 0.9
    )


def test_detects_toxicity_in_held_out_documents(spark, sample_folder, documents):
    scores = queries.toxicity_scores(spark, sample_folder).toPandas()
    assert len(scores) == len(documents)
    assert (scores.held_out == (assign_folds(scores.doc_id, 3) == 1)).all()
    test_set = scores[scores.held_out].merge(
        pd.read_parquet(f"{sample_folder}/labels.parquet")
    )
    positive_rates = test_set.groupby("toxic").predicted.mean()
    assert positive_rates[0] < 0.03 and positive_rates[1] >= 0.6


def test_trigram_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_folder
):
    scores = queries.language_model_scores(spark, sample_folder).toPandas()
    assert (scores.held_out == (assign_folds(scores.doc_id, 10) == 0)).all()
    train_set = scores[~scores.held_out]
    test_set = scores[scores.held_out]
    assert (
        set(scores.train_tokens)
        == {train_set.n_tokens.sum()}
        == {train_set.n_known.sum()}
    )
    assert test_set.score.sum() > test_set.base_score.sum()
