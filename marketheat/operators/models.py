"""Forecasting models, each fitted to a single monthly series inside a Spark task.

A model is any function ``(months, values, targets) -> Prediction``. ``months`` and ``targets`` are
month indexes (see ``month_index``); ``months`` is sorted ascending and may have gaps.
"""

from collections.abc import Callable
from itertools import pairwise
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pandas as pd

from marketheat.operators.conformal import calibrated_half_widths
from marketheat.runtime import register_module_by_value

register_module_by_value(__name__)

PREDICTION_COLUMNS = ("yhat", "yhat_lower", "yhat_upper")

# Point forecasts for the targets, optionally with lower and upper prediction interval bounds.
Prediction = np.ndarray | tuple[np.ndarray, np.ndarray, np.ndarray]
Model = Callable[[np.ndarray, np.ndarray, np.ndarray], Prediction]

# Changepoints are spaced evenly over this leading fraction of a series' observations.
MAX_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8

_OBSERVATIONS_PER_CHANGEPOINT = 4
# A fit has converged when no fitted value changes by more than this fraction of the series' largest
# value. The iteration limit is only for the rare series whose outlier weights oscillate.
_TOLERANCE, _MOST_REWEIGHTINGS = 1e-5, 300
_OUTLIER_DEVIATIONS = 4.0
_LEAST_NOISE_VARIANCE, _LEAST_CHANGE = 1e-8, 1e-6
_MOMENTUM, _MOST_PACE = 0.5, 2.0
# Residuals understate noise in short series, so the noise floor fades out between these lengths.
_NOISE_FLOOR_LENGTHS = (20, 30)

# Intervals are calibrated for these horizons (in months), on backtests spread over the history.
_CALIBRATION_HORIZONS = np.arange(1, 13)
_REPLAYS, _LEAST_REPLAYED = 32, 12

_HARMONICS = np.arange(1, 7)
_ANGLES = 2 * np.pi * np.outer(np.arange(12), _HARMONICS) / 12
# One row per calendar month. The sixth sine is zero at every month, which leaves eleven terms.
_FOURIER_TERMS = np.hstack([np.cos(_ANGLES), np.sin(_ANGLES)])[:, :11]
# Prior standard deviations for values scaled to at most 1. They favour smooth seasonality.
_SEASONALITY_PRIORS = np.tile(0.1 / _HARMONICS**2, 2)[:11]
_LINEAR_TREND_PRIORS = np.array([5.0, 5.0])


class _FitResult(NamedTuple):
    coefficients: np.ndarray
    covariance: np.ndarray
    scatter: np.ndarray
    noise: np.ndarray
    lasting_noise: np.ndarray
    weights: np.ndarray
    penalties: np.ndarray


def stackable(model: Model) -> Model:
    """Mark ``model`` as also accepting matrices with one series per row, which is much faster."""
    model.takes_stacks = True
    return model


def is_stackable(model: Model) -> bool:
    """Return whether ``model`` is marked as ``stackable``."""
    return getattr(model, "takes_stacks", False)


def from_pandas(forecaster: Callable[[pd.DataFrame, int], pd.DataFrame]) -> Model:
    """Adapt a pandas-based ``forecaster(history, periods)`` to the ``Model`` interface.

    It receives ``ds`` and ``y``, and returns ``ds`` and ``yhat``, optionally with ``yhat_lower``
    and ``yhat_upper``. A backtest needs only the future months; a forecast needs all months.
    """

    def model(
        months: np.ndarray, values: np.ndarray, targets: np.ndarray
    ) -> Prediction:
        history = pd.DataFrame({"ds": months.astype("datetime64[M]"), "y": values})
        forecast = forecaster(history, int(targets[-1] - months[-1]))
        forecast = forecast.set_index(pd.DatetimeIndex(forecast["ds"])).reindex(
            targets.astype("datetime64[M]")
        )
        return tuple(
            forecast.get(name, forecast["yhat"]).to_numpy()
            for name in PREDICTION_COLUMNS
        )

    return model


@stackable
def flat(months: np.ndarray, values: np.ndarray, targets: np.ndarray) -> Prediction:
    """Naive baseline: carry the last value forward."""
    return np.broadcast_to(values[..., [-1]], targets.shape)


@stackable
def drift(months: np.ndarray, values: np.ndarray, targets: np.ndarray) -> Prediction:
    """Drift baseline: repeat the last observed change every month."""
    last_value = values[..., [-1]]
    return last_value + (targets - months[..., [-1]]) * (last_value - values[..., [-2]])


BASELINES = {"flat": flat, "drift": drift}


def with_conformal_band(
    model: Model, coverage: float, least_history: int = _LEAST_REPLAYED
) -> Model:
    """Wrap ``model`` with a prediction interval calibrated to ``coverage`` on each series.

    The model is refitted at earlier cutoffs, with at least ``least_history`` observations and no
    lookahead. With too few backtest errors, and beyond twelve months, the interval grows like that
    of a random walk. In-sample months use the one-month-ahead width.
    """

    def predict_point(*args: np.ndarray) -> np.ndarray:
        prediction = model(*(arg.copy() for arg in args))
        return prediction[0] if isinstance(prediction, tuple) else prediction

    def predict_interval(
        months: np.ndarray, values: np.ndarray, targets: np.ndarray
    ) -> Prediction:
        train_sizes = _backtest_train_sizes(months.shape[-1], least_history)
        errors = np.full(
            (*values.shape[:-1], len(train_sizes), values.shape[-1]), np.nan
        )
        for fold, size in enumerate(train_sizes):
            holdout = slice(size, size + len(_CALIBRATION_HORIZONS))
            predicted = predict_point(
                months[..., :size], values[..., :size], months[..., holdout]
            )
            errors[..., fold, holdout] = values[..., holdout] - predicted
        step_variance = (np.diff(values) ** 2).mean(axis=-1, keepdims=True)
        step_half_width = _normal_half_width(step_variance, coverage)
        horizons = np.maximum(targets - months[..., -1:], 1)
        base_half_widths = step_half_width * np.sqrt(_CALIBRATION_HORIZONS)
        factors = _conformal_scale_factors(
            errors, months, train_sizes, base_half_widths, coverage, horizons
        )
        yhat = predict_point(months, values, targets)
        half_width = step_half_width * np.sqrt(horizons) * factors
        return yhat, yhat - half_width, yhat + half_width

    return stackable(predict_interval) if is_stackable(model) else predict_interval


def trend_and_season(
    months: np.ndarray,
    values: np.ndarray,
    targets: np.ndarray,
    *,
    changepoint_prior_scale: float,
    interval_width: float,
) -> Prediction:
    """Forecast with a piecewise-linear trend plus yearly seasonality (Taylor and Letham, 2018).

    In sample, the prediction interval is based on the residuals. For each of the next twelve months
    it is conformal: calibrated on the model's backtest errors at that horizon on the same series.
    For longer horizons, or series too short to calibrate, it is derived from the noise, parameter
    uncertainty and expected future trend changes.
    """
    length = months.shape[-1]
    scale = np.abs(values).max(axis=-1, keepdims=True)
    scale[scale == 0] = 1.0
    last_month = months[..., -1:]
    span = np.maximum(last_month - months[..., :1], 1)
    n_changepoints = min(MAX_CHANGEPOINTS, length // _OBSERVATIONS_PER_CHANGEPOINT)
    knots = np.linspace(0, (length - 1) * CHANGEPOINT_RANGE, n_changepoints + 1).astype(
        int
    )

    def build_design_matrix(t: np.ndarray) -> np.ndarray:
        """Build columns: intercept, base slope, one slope change per changepoint, seasonality."""
        slopes = (
            np.maximum(t[..., None] - months[..., None, knots], 0) / span[..., None]
        )
        terms = np.concatenate(
            [np.ones((*t.shape, 1)), slopes, _FOURIER_TERMS[t % 12]], axis=-1
        )
        return np.ascontiguousarray(terms)

    train_terms = build_design_matrix(months)
    values = values / scale
    delta_cols = slice(2, 2 + n_changepoints)
    fit = _fit_posterior_mode(train_terms, values, delta_cols, changepoint_prior_scale)

    def estimate_half_width(terms: np.ndarray, horizons: np.ndarray) -> np.ndarray:
        delta_variance = (fit.coefficients[..., delta_cols] ** 2).sum(
            axis=-1, keepdims=True
        )
        future_variance = (
            fit.noise
            + np.abs(np.vecdot(terms @ fit.covariance, terms))
            + fit.lasting_noise * horizons
            + delta_variance * (horizons / span) ** 3 / 3
        )
        return _normal_half_width(
            np.where(horizons > 0, future_variance, fit.scatter), interval_width
        )

    train_sizes = _backtest_train_sizes(length, _LEAST_REPLAYED)
    errors = _compute_backtest_errors(train_terms, values, fit, train_sizes, knots)
    base_half_widths = estimate_half_width(
        build_design_matrix(last_month + _CALIBRATION_HORIZONS), _CALIBRATION_HORIZONS
    )
    terms = build_design_matrix(targets)
    horizons = targets - last_month
    factors = _conformal_scale_factors(
        errors, months, train_sizes, base_half_widths, interval_width, horizons
    )
    yhat = scale * np.matvec(terms, fit.coefficients)
    half_width = (
        scale
        * estimate_half_width(terms, horizons)
        * np.where(horizons > 0, factors, 1)
    )
    return yhat, yhat - half_width, yhat + half_width


def _normal_half_width(variance: np.ndarray, coverage: float) -> np.ndarray:
    """Return the half-width of a normal interval with the given ``coverage``; always positive."""
    return NormalDist().inv_cdf(0.5 + coverage / 2) * np.sqrt(
        variance + np.finfo(float).tiny
    )


def _backtest_train_sizes(length: int, least: int) -> np.ndarray:
    """Return the training size of each backtest fold, from ``least`` to ``length - 1``."""
    sizes = least + np.arange(_REPLAYS) * max(length - 1 - least, 0) // (_REPLAYS - 1)
    return np.unique(sizes[sizes < length])


def _conformal_scale_factors(
    errors: np.ndarray,
    months: np.ndarray,
    train_sizes: np.ndarray,
    base_half_widths: np.ndarray,
    coverage: float,
    horizons: np.ndarray,
) -> np.ndarray:
    """Return the factor that calibrates ``base_half_widths`` to ``errors`` at each horizon."""
    backtest_horizons = months[..., None, :] - months[..., train_sizes - 1, None]
    factors = (
        calibrated_half_widths(errors, backtest_horizons, base_half_widths, coverage)
        / base_half_widths
    )
    return np.take_along_axis(
        factors, horizons.clip(1, len(_CALIBRATION_HORIZONS)) - 1, axis=-1
    )


def _compute_backtest_errors(
    terms: np.ndarray,
    values: np.ndarray,
    fit: _FitResult,
    train_sizes: np.ndarray,
    knots: np.ndarray,
) -> np.ndarray:
    """Refit on each of ``train_sizes`` and return the errors at every observation.

    Each refit reuses the weights and penalties of the full fit, so it needs a single solve. As in a
    real forecast, it has no changepoints in the last fifth of its training data.
    """
    coefficients = np.zeros((*values.shape[:-1], len(train_sizes), terms.shape[-1]))
    weighted = (terms * fit.weights[..., None]).mT
    gram = 0
    rhs = 0
    for fold, (start, size) in enumerate(pairwise([0, *train_sizes])):
        gram += weighted[..., start:size] @ terms[..., start:size, :]
        rhs += weighted[..., start:size] @ values[..., start:size, None]
        n_active_knots = np.count_nonzero(knots <= (size - 1) * CHANGEPOINT_RANGE)
        active = np.r_[: 1 + n_active_knots, 1 + len(knots) : terms.shape[-1]]
        penalised = _add_ridge_penalties(
            gram.take(active, -1).take(active, -2), fit.penalties[..., active]
        )
        solution = np.linalg.solve(penalised, rhs[..., active, :])
        coefficients[..., fold, active] = solution[..., 0]
    return values[..., None, :] - coefficients @ terms.mT


def _fit_posterior_mode(
    terms: np.ndarray, values: np.ndarray, delta_cols: slice, prior_scale: float
) -> _FitResult:
    """Find the posterior mode by iteratively reweighted ridge regression.

    Reweighting the penalties puts a Laplace prior on the slope changes (``delta_cols``), shrinking
    most to zero. Reweighting the observations limits outliers such as a $1 placeholder price.
    """
    delta_priors = np.full(delta_cols.stop - delta_cols.start, np.sqrt(2) * prior_scale)
    priors = np.concatenate([_LINEAR_TREND_PRIORS, delta_priors, _SEASONALITY_PRIORS])
    diagonal = (..., np.arange(len(priors)), np.arange(len(priors)))
    weights, penalties = _reweight_until_converged(
        terms, values, priors, delta_cols, prior_scale
    )
    gram, rhs = _normal_equations(terms, values, weights)
    inverse = np.linalg.inv(_add_ridge_penalties(gram, penalties))
    coefficients = (inverse @ rhs)[..., 0]
    residuals = np.sqrt(weights) * (values - np.matvec(terms, coefficients))
    shrinkage = np.vecdot(penalties, np.ascontiguousarray(inverse[diagonal]))
    dof = np.maximum(values.shape[-1] - len(priors) + shrinkage, 1)
    rss = np.vecdot(residuals, residuals)[..., None]
    mse = rss / values.shape[-1]
    noise = np.maximum(rss / dof[..., None], _noise_variance_floor(values))
    autocov = (np.vecdot(residuals[..., 1:], residuals[..., :-1]) / dof)[..., None]
    covariance = noise[..., None] * inverse
    return _FitResult(
        coefficients, covariance, mse, noise, np.maximum(autocov, 0), weights, penalties
    )


def _reweight_until_converged(
    terms: np.ndarray,
    values: np.ndarray,
    priors: np.ndarray,
    delta_cols: slice,
    prior_scale: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the observation weights and penalties at which each series' fit converges."""
    shape = values.shape
    terms = terms.reshape(-1, *terms.shape[-2:])
    values = values.reshape(-1, shape[-1])
    weights = np.ones_like(values)
    residuals = np.full_like(values, np.inf)
    penalties = _robust_variance(np.diff(values)) / 2 / priors**2
    gram, rhs = _normal_equations(terms, values, weights)
    active = np.arange(len(values))
    magnitudes = None
    noise_floor = _noise_variance_floor(values)
    for _ in range(_MOST_REWEIGHTINGS):
        coefficients = np.linalg.solve(
            _add_ridge_penalties(gram, penalties[active]), rhs
        )[..., 0]
        prev_residuals = residuals
        residuals = values - np.matvec(terms, coefficients)
        noise = np.maximum(_robust_variance(residuals), noise_floor[active])
        new_weights = 1 / np.maximum(residuals**2 / (_OUTLIER_DEVIATIONS**2 * noise), 1)
        # Most series have no outliers, so rebuild the normal equations only where weights changed.
        if (stale := (new_weights != weights[active]).any(axis=-1)).any():
            gram[stale], rhs[stale] = _normal_equations(
                terms[stale], values[stale], new_weights[stale]
            )
            weights[active] = new_weights
        magnitudes = _with_momentum(
            np.abs(coefficients[:, delta_cols]) + _LEAST_CHANGE, magnitudes
        )
        penalties[active] = noise / priors**2
        penalties[active, delta_cols] = noise / prior_scale / magnitudes[:, 0]
        unconverged = np.abs(residuals - prev_residuals).max(axis=-1) > _TOLERANCE
        if not unconverged.any():
            break
        if not unconverged.all():
            state = (active, terms, values, residuals, gram, rhs, magnitudes)
            active, terms, values, residuals, gram, rhs, magnitudes = (
                x[unconverged] for x in state
            )
    return weights.reshape(shape), penalties.reshape(*shape[:-1], -1)


def _noise_variance_floor(values: np.ndarray) -> np.ndarray:
    """Return a lower bound on a series' noise variance, independent of the fit.

    A short series has about as many terms as observations, so it could overfit and give a
    zero-width interval. The floor is estimated from first differences and decays with length.
    """
    diffs = np.diff(values)
    deviations = diffs - np.median(diffs, axis=-1, keepdims=True)
    variance = _robust_variance(deviations, least=0) / 2
    return variance * np.interp(values.shape[-1], _NOISE_FLOOR_LENGTHS, (1, 0))


def _with_momentum(current: np.ndarray, previous: np.ndarray | None) -> np.ndarray:
    """Return the slope change magnitudes for the next penalty update, and the previous ones.

    A slope change heading to zero shrinks by a slow, steady factor; momentum speeds this up.
    """
    if previous is None:
        return np.stack([current, current], axis=1)
    factor = (previous[:, 0] / previous[:, 1]).clip(
        1 / _MOST_PACE, _MOST_PACE
    ) ** _MOMENTUM
    return np.stack(
        [np.maximum(current * factor, _LEAST_CHANGE), previous[:, 0]], axis=1
    )


def _normal_equations(
    terms: np.ndarray, values: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    weighted = (terms * weights[..., None]).mT
    return weighted @ terms, weighted @ values[..., None]


def _add_ridge_penalties(gram: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    gram = gram.copy()
    np.einsum("...ii->...i", gram)[...] += penalties
    return gram


def _robust_variance(
    errors: np.ndarray, least: float = _LEAST_NOISE_VARIANCE
) -> np.ndarray:
    """Estimate the variance from the median absolute error, assuming normal errors."""
    abs_errors = np.sort(np.abs(errors))
    middle = errors.shape[-1] // 2
    median = (abs_errors[..., middle, None] + abs_errors[..., -1 - middle, None]) / 2
    return np.maximum((1.4826 * median) ** 2, least)
