"""A factorization machine for binary classification; see Rendle, *Factorization Machines* (2010).

A text has hundreds of uninformative features, whose pairwise interactions overwhelm the few useful
ones during gradient descent. Training therefore uses forward feature selection. Each round tests
every feature, and feature pairs, for association with labels the model does not yet explain, then
trains the weights and factors of all features selected so far. It stops when a round adds none.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from marketheat.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    bounded_slices,
)

_ENTRIES_PER_BATCH = 2**20
_MAX_NEW_FEATURES_PER_ROW = 32
# A positive row counts as explained once its predicted probability reaches this threshold.
_EXPLAINED_THRESHOLD = 0.7
# Adam learning rates for the bias, weights and factors, and decay rates of its moment estimates.
_LEARNING_RATES = (0.2, 0.3, 0.03)
_ADAM_BETAS = (0.8, 0.9)
# Halve the learning rates when the objective plateaus over this many steps, down to this scale.
_STEPS_PER_REVIEW, _SLOWEST_PACE = 10, 0.2


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training and feature selection.

    The objective is the summed log loss, plus ``penalty`` times the L1 norm of the weights, plus
    half of ``weight_decay`` and ``factor_decay`` times the respective squared L2 norms. It is
    minimised until the relative improvement over ten steps falls below ``tolerance``. Each row is
    expanded into ``thinnings`` copies with feature dropout at rate ``hidden``, so that no
    prediction depends on all of its features being present.

    ``least_evidence`` is the minimum G statistic for a feature; about 1 in 1,000 features exceeds
    11 by chance. A pair must reach ``least_pair_evidence`` (1 in 20 million by default) and occur
    in ``least_pair_rows`` unexplained rows. A statistic below ``least_effect`` per row is treated
    as zero, because in a large sample even the most common words correlate weakly with the label.
    """

    rank: int = 8
    penalty: float = 0.1
    weight_decay: float = 0.05
    factor_decay: float = 1.0
    tolerance: float = 1e-3
    thinnings: int = 3
    hidden: float = 0.25
    least_evidence: float = 11.0
    least_pair_evidence: float = 30.0
    least_pair_rows: int = 10
    least_effect: float = 0.25

    def evidence(
        self, row_counts: np.ndarray, positives: np.ndarray, expected: np.ndarray
    ) -> np.ndarray:
        """Return the G statistic of observed versus expected positives, or 0 for a small effect."""

        def g_term(
            observed_count: np.ndarray, expected_count: np.ndarray
        ) -> np.ndarray:
            return observed_count * np.log(
                np.maximum(observed_count, 1) / np.maximum(expected_count, 1e-9)
            )

        statistic = 2 * (
            g_term(positives, expected)
            + g_term(row_counts - positives, row_counts - expected)
        )
        return statistic * (statistic >= self.least_effect * row_counts)


@dataclass(frozen=True)
class FeatureRows:
    """A sparse binary matrix in CSR format, with ``width`` columns and sorted feature indices."""

    features: np.ndarray
    offsets: np.ndarray
    width: int

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def transposed(self) -> "FeatureRows":
        """The transposed matrix, listing the row indices for each feature."""
        row_indices = offsets_to_row_indices(self.offsets)[
            np.argsort(self.features, kind="stable")
        ]
        offsets = lengths_to_offsets(np.bincount(self.features, minlength=self.width))
        return FeatureRows(row_indices, offsets, len(self))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-feature ``values`` for each row."""
        return row_sums(values.take(self.features, axis=0), self.offsets)

    def totals(self, *values: np.ndarray) -> np.ndarray:
        """Return each feature's row count and the sum of each ``values`` array over those rows."""
        totals = np.zeros((1 + len(values), self.width))
        for row_slice, features, lengths in self._in_slices():
            entry_weights = (
                np.repeat(row_values[row_slice], lengths) for row_values in values
            )
            for total, weights in zip(totals, [None, *entry_weights]):
                total += np.bincount(features, weights, self.width)
        return totals

    def take(self, row_indices: np.ndarray) -> "FeatureRows":
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        features = self.features[concat_ranges(self.offsets[row_indices], lengths)]
        return FeatureRows(features, lengths_to_offsets(lengths), self.width)

    def only(self, selected: np.ndarray) -> "FeatureRows":
        """Keep only the ``selected`` features, reindexed by their positions in that array."""
        index_map = np.full(self.width, -1, dtype=np.int32)
        index_map[selected] = np.arange(len(selected))
        parts = [(index_map[:0], index_map[:0])]
        for _, features, lengths in self._in_slices():
            remapped = index_map[features]
            parts.append(
                (
                    remapped[remapped >= 0],
                    row_sums(remapped >= 0, lengths_to_offsets(lengths)),
                )
            )
        features, lengths = map(np.concatenate, zip(*parts))
        return FeatureRows(features, lengths_to_offsets(lengths), len(selected))

    def thinned(self, dropout_rate: float, rng: np.random.Generator) -> "FeatureRows":
        keep_mask = rng.random(len(self.features)) >= dropout_rate
        return FeatureRows(
            self.features[keep_mask],
            lengths_to_offsets(keep_mask)[self.offsets],
            self.width,
        )

    def _in_slices(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        lengths = np.diff(self.offsets)
        for row_slice in bounded_slices(lengths, _ENTRIES_PER_BATCH):
            entry_slice = slice(
                self.offsets[row_slice.start], self.offsets[row_slice.stop]
            )
            yield row_slice, self.features[entry_slice].astype(np.intp), lengths[
                row_slice
            ]


@dataclass(frozen=True)
class FactorizationMachine:
    """Models log-odds as a bias, plus a weight per feature, plus a factor dot product per pair."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: FeatureRows) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        return _sigmoid(self._forward(rows)[0])

    def loss_and_gradients(
        self, rows: FeatureRows, labels: np.ndarray, sample_weights: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Return the weighted log loss and its gradients for the bias, weights and factors."""
        logits, factor_sums = self._forward(rows)
        errors = sample_weights * (_sigmoid(logits) - labels)
        weight_grads = rows.transposed.sums(errors)
        weighted_factor_sums = rows.transposed.sums(errors[:, None] * factor_sums)
        factor_grads = weighted_factor_sums - self.factors * weight_grads[:, None]
        loss = sample_weights @ (np.logaddexp(0, logits) - labels * logits)
        return loss, [errors.sum(keepdims=True), weight_grads, factor_grads]

    def _forward(self, rows: FeatureRows) -> tuple[np.ndarray, np.ndarray]:
        # Sum all pairwise interactions in linear time: (square of the sum - sum of squares) / 2.
        feature_terms = self.weights - np.vecdot(self.factors, self.factors) / 2
        factor_sums = rows.sums(self.factors)
        return (
            self.bias
            + rows.sums(feature_terms)
            + np.vecdot(factor_sums, factor_sums) / 2,
            factor_sums,
        )


def fit_factorization_machine(
    rows: FeatureRows, labels: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, FactorizationMachine]:
    """Return the features that are significant alone or in a pair, and a model fitted on them.

    With no training rows, the model always predicts 0.5.
    """
    rng = np.random.default_rng(0)
    active = np.zeros(0, dtype=np.int64)
    prior = np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)])
    model = FactorizationMachine(prior, np.zeros(0), np.zeros((0, config.rank)))
    predictions = np.repeat(_sigmoid(prior), len(rows))
    while True:
        new_features = _select_linear_features(
            rows, labels, predictions, active, config
        )
        if not len(new_features):
            new_features = np.setdiff1d(
                _select_interaction_features(rows, labels, predictions, config), active
            )
        if not len(new_features):
            return active, model
        active = np.concatenate([active, new_features])
        padding = (0, len(new_features))
        # All-zero factors have zero gradient, so add noise each round to break the symmetry.
        factors = np.pad(model.factors, [padding, (0, 0)])
        factors += rng.normal(0, 0.05, factors.shape)
        model = FactorizationMachine(
            model.bias, np.pad(model.weights, padding), factors
        )
        active_rows = rows.only(active)
        _minimise_loss(
            model, _downsample_examples(active_rows, labels, config, rng), config
        )
        predictions = model.probabilities(active_rows)


def _select_linear_features(
    rows: FeatureRows,
    labels: np.ndarray,
    predictions: np.ndarray,
    active: np.ndarray,
    config: TrainingConfig,
) -> np.ndarray:
    """Select inactive features whose rows' labels differ significantly from ``predictions``.

    Features outranked by many others in most of their rows, such as the words of a heavily
    duplicated text, are deferred to a later round: they rarely help once the others are fitted.
    """
    row_counts, positives, expected = rows.totals(labels, predictions)
    g_statistics = config.evidence(row_counts, positives, expected)
    g_statistics[active] = 0
    ranked = np.argsort(-g_statistics, kind="stable")[
        : (g_statistics >= config.least_evidence).sum()
    ]
    candidates = rows.only(ranked)
    sorted_entries = np.sort(
        offsets_to_row_indices(candidates.offsets) * len(ranked) + candidates.features
    )
    top_indices = concat_ranges(
        candidates.offsets[:-1],
        np.minimum(np.diff(candidates.offsets), _MAX_NEW_FEATURES_PER_ROW),
    )
    top_counts = np.bincount(
        sorted_entries[top_indices] % len(ranked), minlength=len(ranked)
    )
    return ranked[2 * top_counts >= row_counts[ranked]]


def _select_interaction_features(
    rows: FeatureRows,
    labels: np.ndarray,
    predictions: np.ndarray,
    config: TrainingConfig,
) -> np.ndarray:
    """Select features from pairs that are common in unexplained rows and have excess positives."""
    is_unexplained = (labels == 1) & (predictions < _EXPLAINED_THRESHOLD)
    eligible = np.flatnonzero(rows.totals(is_unexplained)[1] >= config.least_pair_rows)
    rows, selected = rows.only(eligible), set()
    entries = np.argsort(rows.features, kind="stable")
    for feature, positions in enumerate(
        np.split(entries, lengths_to_offsets(np.bincount(rows.features))[1:-1])
    ):
        row_indices = rows.offsets.searchsorted(positions, side="right") - 1
        tail_lengths = rows.offsets[row_indices + 1] - positions - 1
        cooccurring = FeatureRows(
            rows.features[concat_ranges(positions + 1, tail_lengths)],
            lengths_to_offsets(tail_lengths),
            rows.width,
        )
        candidates = np.flatnonzero(
            cooccurring.totals(is_unexplained[row_indices])[1] >= config.least_pair_rows
        )
        row_counts, positives, expected = cooccurring.only(candidates).totals(
            labels[row_indices], predictions[row_indices]
        )
        is_significant = (
            config.evidence(row_counts, positives, expected)
            >= config.least_pair_evidence
        )
        if len(accepted := candidates[is_significant & (positives > expected)]):
            selected |= {feature, *accepted}
    return eligible[list(selected)]


def _downsample_examples(
    rows: FeatureRows,
    labels: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> tuple[FeatureRows, np.ndarray, np.ndarray]:
    """Return rows with dropout, labels and sample weights. Empty rows collapse to one per label."""
    is_empty = np.diff(rows.offsets) == 0
    repeated_indices = np.tile(np.flatnonzero(~is_empty), config.thinnings)
    dropout_rows = rows.take(repeated_indices).thinned(config.hidden, rng)
    sample_weights = np.full(len(repeated_indices), 1 / config.thinnings)
    return (
        FeatureRows(
            dropout_rows.features,
            np.pad(dropout_rows.offsets, (0, 2), "edge"),
            rows.width,
        ),
        np.append(labels[repeated_indices], [0, 1]),
        np.append(sample_weights, np.bincount(labels[is_empty], minlength=2)),
    )


def _minimise_loss(
    model: FactorizationMachine, examples: tuple, config: TrainingConfig
) -> None:
    """Train ``model`` in place until the objective plateaus even at reduced learning rates."""
    l2_penalties = (0.0, config.weight_decay, config.factor_decay)
    parameters = (model.bias, model.weights, model.factors)
    l1_penalties = (0.0, config.penalty, 0.0)
    solvers = list(
        map(_ProximalAdam, parameters, _LEARNING_RATES, l1_penalties, l2_penalties)
    )
    lr_scale, best_objective = 1.0, np.inf
    while lr_scale >= _SLOWEST_PACE:
        for _ in range(_STEPS_PER_REVIEW):
            loss, gradients = model.loss_and_gradients(*examples)
            for solver, gradient in zip(solvers, gradients):
                solver.descend(gradient, lr_scale)
        objective = loss + sum(solver.cost() for solver in solvers)
        if not objective < best_objective * (1 - config.tolerance):
            lr_scale /= 2
        best_objective = min(best_objective, objective)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class _ProximalAdam:
    """Adam optimiser that updates one array in place, with proximal L1 and plain L2 penalties."""

    def __init__(
        self,
        parameters: np.ndarray,
        learning_rate: float,
        l1_penalty: float,
        l2_penalty: float,
    ):
        self._parameters = parameters
        self._step_size = learning_rate
        self._penalty = l1_penalty
        self._decay = l2_penalty
        self._mean = self._square = 0.0
        self._steps = 0

    def cost(self) -> float:
        magnitudes = np.abs(self._parameters)
        return (
            self._penalty * magnitudes.sum() + self._decay * (magnitudes**2).sum() / 2
        )

    def descend(self, gradient: np.ndarray, lr_scale: float) -> None:
        self._steps += 1
        gradient = gradient + self._decay * self._parameters
        mean_rate, square_rate = (
            (1 - beta) / (1 - beta**self._steps) for beta in _ADAM_BETAS
        )
        self._mean += mean_rate * (gradient - self._mean)
        self._square += square_rate * (gradient**2 - self._square)
        step = lr_scale * self._step_size / (np.sqrt(self._square) + 1e-9)
        updated = self._parameters - step * self._mean
        self._parameters[:] = np.sign(updated) * np.maximum(
            np.abs(updated) - step * self._penalty, 0
        )
