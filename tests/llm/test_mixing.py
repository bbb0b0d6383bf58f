"""Test that Poisson resampling matches the target weights, with deterministic, shuffled output."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketheat.llm.mixing import mix_sources, compute_sampling_rates
from marketheat.runtime import literal_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_preserves_extra_columns,
    make_corpus,
    with_conflicting_columns,
)
from tests.support import collect_by_key


@pytest.fixture
def docs(spark):
    source_expr = (
        "CASE WHEN id < 9000 THEN 'web' WHEN id < 9900 THEN 'books' END AS source"
    )
    return spark.range(10_000).selectExpr(
        "id AS doc_id", "'same text' AS text", source_expr
    )


def make_rates_df(spark, **rates_by_source):
    return literal_table(
        spark, list(rates_by_source.items()), "source string, rate double"
    )


def test_sampling_rates_scale_source_sizes_to_target_weights(docs):
    rates = compute_sampling_rates(docs, {"books": 3, None: 1, "absent": 50}, epochs=2)
    assert collect_by_key(rates, "source", "rate") == pytest.approx(
        {"web": 0, "books": 50 / 3, None: 50}
    )
    tempered_weights = collect_by_key(compute_sampling_rates(docs), "source", "weight")
    assert tempered_weights["books"] / tempered_weights[None] == pytest.approx(3)
    for invalid_weights in ({"web": -1}, {"absent": 1}):
        with pytest.raises(ValueError):
            compute_sampling_rates(docs, invalid_weights)


def test_copy_counts_match_inverse_poisson_cdf_of_seeded_hash(spark, docs):
    def poisson_quantile(rate: float, hash_value: int) -> int:
        uniform = (hash_value % 2**64 >> 11) / 2**53
        count = 0
        cdf = 0.0
        while (
            cdf := cdf + math.exp(-rate) * rate**count / math.factorial(count)
        ) <= uniform:
            count += 1
        return count

    rates = {"web": 0.4, "books": 6.5}
    mixed = mix_sources(docs, make_rates_df(spark, **rates), seed=3).collect()
    hashes = docs.select(
        "doc_id", "source", F.xxhash64(F.lit(3), "doc_id", "text")
    ).collect()
    assert sorted((row.doc_id, row.copy) for row in mixed) == [
        (doc_id, copy_index)
        for doc_id, source, hash_value in hashes
        for copy_index in range(poisson_quantile(rates.get(source, 0), hash_value))
    ]


def test_mixture_matches_weights_throughout_and_is_independent_of_partitioning(docs):
    balanced_rates = compute_sampling_rates(docs, {"web": 1, "books": 1, None: 1})
    mixed = mix_sources(docs, balanced_rates).collect()
    assert mixed == mix_sources(docs.repartition(5), balanced_rates).collect()
    assert [row.shuffle_key for row in mixed] == sorted(
        row.shuffle_key for row in mixed
    )
    for sample in (mixed[:3000], mixed[-3000:]):
        assert list(Counter(row.source for row in sample).values()) == pytest.approx(
            [1000] * 3, 0.1
        )


def test_large_rate_does_not_underflow_or_drop_copies(spark, docs):
    mixed = mix_sources(docs.filter("doc_id < 50"), make_rates_df(spark, web=2000.0))
    counts = np.array(
        mixed.groupBy("doc_id").agg(F.count("*"), F.max("copy")).collect()
    )
    assert (counts[:, 1] == counts[:, 2] + 1).all()
    assert counts[:, 1].mean() == pytest.approx(2000, abs=25)
    assert counts[:, 1].std() == pytest.approx(math.sqrt(2000), rel=0.3)


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (9, "twice"), (9, "twice")]
    docs = with_conflicting_columns(
        make_corpus(spark, rows).withColumn("source", F.lit(None).cast("string"))
    )
    mixed = mix_sources(docs, compute_sampling_rates(docs, epochs=30)).collect()
    assert {(row.doc_id, row.text) for row in mixed} == set(rows)
    assert set(Counter(row.copy for row in mixed if row.doc_id == 9).values()) == {2}
    assert_preserves_extra_columns(mixed, "copy", "shuffle_key")


def test_empty_corpus_returns_no_rows(docs):
    assert mix_sources(docs.limit(0)).collect() == []
