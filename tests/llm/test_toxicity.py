"""Tests for the toxicity model on held-out rows. All insults and group names are fictional."""

import random
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from marketheat.llm import toxicity
from marketheat.llm.arrays import lengths_to_offsets
from marketheat.llm.factorization import FactorizationMachine, FeatureRows
from marketheat.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from marketheat.runtime import literal_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_preserves_extra_columns,
    make_corpus,
    random_words,
    with_conflicting_columns,
)
from tests.support import collect_by_key


def label_table(spark, rows):
    return literal_table(spark, list(rows), "doc_id long, toxic int")


def make_labelled_comment(doc_id: int) -> tuple[list[str], int]:
    """Return (words, label). Each slur targets one group, so no single word predicts the label."""
    slur, group = (random.Random(f"{doc_id} {salt}").randrange(2) for salt in "ab")
    words = [
        ["Grubly", "snork"][slur],
        *random_words(doc_id, 12),
        ["zeds!", "quorns"][group],
    ]
    return words, int(slur == group)


def test_factorization_machine_sums_all_pairwise_interactions():
    sample_normal = np.random.default_rng(0).normal
    weights = sample_normal(size=6)
    factors = sample_normal(size=(6, 3))
    fm = FactorizationMachine(np.array([0.3]), weights, factors)
    feature_ids = [0, 2, 3, 5]
    margin = 0.3 + weights[feature_ids].sum()
    margin += sum(factors[i] @ factors[j] for i, j in combinations(feature_ids, 2))
    actual = fm.probabilities(
        FeatureRows(np.array(feature_ids), np.array([0, 0, 4, 4]), 6)
    )
    assert actual == pytest.approx(1 / (1 + np.exp([-0.3, -margin, -0.3])))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    feature_mask = rng.random((30, 6)) < 0.4
    rows = FeatureRows(
        feature_mask.nonzero()[1], lengths_to_offsets(feature_mask.sum(axis=1)), 6
    )
    examples = rows, rng.integers(2, size=30), rng.random(30)
    parameters = [rng.normal(size=shape) for shape in (1, 6, (6, 3))]
    fm = FactorizationMachine(*parameters)
    loss, gradients = fm.loss_and_gradients(*examples)
    for values, gradient in zip(parameters, gradients):
        for idx in np.ndindex(values.shape):
            values[idx] += 1e-7
            numerical_gradient = (fm.loss_and_gradients(*examples)[0] - loss) / 1e-7
            values[idx] -= 1e-7
            assert gradient[idx] == pytest.approx(numerical_gradient, abs=1e-4)


@pytest.mark.parametrize("length", [0, 250])
def test_learns_twenty_term_interactions_in_short_and_long_texts(spark, length):
    rows, labels, rng = [], [], random.Random(2)
    for doc_id in range(3000):
        slur = rng.randrange(20)
        is_toxic = rng.random() < 0.5
        group = slur if is_toxic else (slur + rng.randrange(1, 20)) % 20
        words = [*random_words(doc_id, length, 600), f"{slur}grub", f"{group}zeds"]
        rows.append((doc_id, rng.sample(words, len(words))))
        labels.append((doc_id, int(is_toxic)))
    model = fit_toxicity(make_corpus(spark, rows), label_table(spark, labels[:2500]))

    def compute_accuracy(fm: FactorizationMachine) -> float:
        scored_df = score_toxicity(
            make_corpus(spark, rows[2500:]), replace(model, machine=fm)
        )
        return np.mean(
            [(row.score >= 0.7) == labels[row.doc_id][1] for row in scored_df.collect()]
        )

    assert compute_accuracy(model.machine) > 0.9
    assert (
        compute_accuracy(replace(model.machine, factors=0 * model.machine.factors))
        < 0.6
    )


def test_learns_term_interaction_without_linear_signal(spark):
    docs_df = make_corpus(
        spark, [(doc_id, make_labelled_comment(doc_id)[0]) for doc_id in range(1200)]
    )
    model = fit_toxicity(
        docs_df,
        label_table(
            spark,
            ((doc_id, make_labelled_comment(doc_id)[1]) for doc_id in range(1000)),
        ),
    )
    scores = collect_by_key(
        score_toxicity(docs_df.filter("doc_id >= 1000"), model), "doc_id", "score"
    )
    assert (
        np.mean(
            [
                (score >= 0.7) == make_labelled_comment(doc_id)[1]
                for doc_id, score in scores.items()
            ]
        )
        > 0.95
    )


@pytest.fixture(scope="module")
def labelled(spark):
    insults = ["blargo", "blarga", "blargen"]
    rows = [
        (
            doc_id,
            random_words(doc_id, 30, 300) + [insults[doc_id % 3]] * (doc_id % 5 == 0),
        )
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    rows += [(None, "blargo"), (400, None), (401, ""), rows[0]]
    labels += [(None, 1), (1, None), (0, 0), (400, 0), (401, 0), (999, 1)]
    return with_conflicting_columns(make_corpus(spark, rows)), label_table(
        spark, labels
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, labelled):
    model = fit_toxicity(*labelled)
    long_doc = random_words(0, 100_000, 300)
    non_toxic_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "fine"),
        (9, "twice"),
        (9, "twice"),
        (10, long_doc),
    ]
    docs_df = with_conflicting_columns(
        make_corpus(
            spark, [*non_toxic_rows, (11, [*long_doc, "blargo"]), (12, '"BLARGISH!"')]
        )
    )
    scored_rows = score_toxicity(docs_df, model).collect()
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert {row.doc_id for row in scored_rows if row.score >= 0.7} == {11, 12}
    assert_preserves_extra_columns(scored_rows, "score")
    retained_rows = drop_toxic(docs_df, model).collect()
    assert len(retained_rows) == len(non_toxic_rows)
    assert_preserves_extra_columns(retained_rows)
    assert score_toxicity(make_corpus(spark, []), model).collect() == []


@pytest.mark.parametrize("most_documents, most_bytes", [(50, 10**9), (1000, 5000)])
def test_training_sample_respects_document_and_byte_limits(
    labelled, most_documents, most_bytes
):
    assert (
        15
        < toxicity._sample_training_docs(*labelled, most_documents, most_bytes).count()
        <= 50
    )


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = make_corpus(spark, enumerate(EDGE_CASE_TEXTS))
    model = fit_toxicity(docs_df, label_table(spark, []))
    assert {row.score for row in score_toxicity(docs_df, model).collect()} == {0.5}
