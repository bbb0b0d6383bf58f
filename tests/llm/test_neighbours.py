"""Tests for inverted multi-index search against a brute-force reference."""

import math

import numpy as np
import pytest

from marketheat.llm import neighbours
from marketheat.llm.multi_index import Codebooks
from marketheat.llm.neighbours import build_index, search
from marketheat.runtime import literal_table
from tests.llm.support import with_conflicting_columns
from tests.support import sorted_tuples


def table(spark, rows):
    return literal_table(
        spark, list(rows), "vec_id long, embedding array<double>"
    ).repartition(3)


def brute_force(vectors: np.ndarray, query_ids, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        nearest = [
            idx for idx in np.argsort(-scores, kind="stable") if idx != query_id
        ][:k]
        for rank, idx in enumerate(nearest, start=1):
            results.append((query_id, rank, idx, pytest.approx(scores[idx])))
    return results


def recall(actual: list[tuple], exact: list[tuple]) -> float:
    actual_pairs, exact_pairs = (
        {(row[0], row[2]) for row in rows} for rows in (actual, exact)
    )
    return len(actual_pairs & exact_pairs) / len(exact_pairs)


def test_traverse_visits_all_cells_in_descending_score_order():
    rng = np.random.default_rng(0)
    codebooks = Codebooks.fit(rng.normal(size=(200, 5)), 9)
    query = rng.normal(size=5)
    cell_scores = np.add.outer(
        codebooks.first @ query[:2], codebooks.second @ query[2:]
    )
    assert list(codebooks.traverse(query)) == np.argsort(-cell_scores.ravel()).tolist()


@pytest.mark.parametrize("noise, most_visited", [(0.15, 0.2), (3.0, 0.8)])
def test_reaches_target_recall_within_probe_limit(spark, noise, most_visited):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(30, 16))[rng.integers(30, size=3000)]
    vectors += rng.normal(0, noise, vectors.shape)
    vectors_df = table(spark, enumerate(vectors.tolist()))
    index = build_index(vectors_df)
    actual = sorted_tuples(search(index, vectors_df.filter("vec_id % 20 = 0")))
    assert index.cell_sizes.sum() == len(vectors)
    assert index.probes < most_visited * index.codebooks.cell_count
    assert recall(actual, brute_force(vectors, range(0, 3000, 20), 20)) >= 0.9


def test_shards_skewed_cell_and_breaks_ties_by_lowest_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_SHARD_BYTES", 40 * 7 * 8)
    monkeypatch.setattr(neighbours, "_QUERIES_PER_TILE", 25)
    vectors = np.random.default_rng(2).normal(size=(300, 7))
    vectors[::3] = 3 * vectors[0]
    vectors_df = table(spark, enumerate(vectors.tolist()))
    result_df = search(
        build_index(vectors_df, recall=1), vectors_df.filter("vec_id % 5 = 0"), k=6
    )
    assert sorted_tuples(result_df) == brute_force(vectors, range(0, 300, 5), 6)


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0],
    ]
    valid = [
        (0, [1.0, 0.0]),
        (1, [-2.0, 1.0]),
        (1, [-2.0, 1.0]),
        (2, [0.5, 3.0]),
        (2, [0.1, 0.0]),
    ]
    vectors_df = with_conflicting_columns(
        table(spark, [*valid, (None, [9.0, 9.0]), *enumerate(invalid, start=3)])
    )
    expected = brute_force(np.array([[1, 0], [-2, 1], [0.5, 3]]), range(3), 20)
    assert sorted_tuples(search(build_index(vectors_df), vectors_df)) == expected


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    assert search(build_index(table(spark, rows)), table(spark, rows)).collect() == []
