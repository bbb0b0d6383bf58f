"""Conformal prediction intervals calibrated on each series' own past forecast errors.

Based on Lei et al., *Distribution-Free Predictive Inference for Regression* (2018), with one
calibration set per forecast horizon. Leading axes index series, which are calibrated independently.
"""

import numpy as np

from marketheat.runtime import register_module_by_value

register_module_by_value(__name__)


def calibrated_half_widths(
    errors: np.ndarray,
    error_horizons: np.ndarray,
    model_half_widths: np.ndarray,
    coverage: float,
) -> np.ndarray:
    """Return interval half-widths with the target ``coverage`` for horizons of 1, 2, ... months.

    ``errors`` has one row per past forecast, and ``error_horizons`` gives each error's horizon in
    months. A new error is equally likely to take any of the n + 1 ranks among n calibration
    errors, which determines the quantile to use.

    If a horizon has too few errors for that quantile, its model half-width is scaled by the factor
    of the last horizon that had enough, if any. Adjacent horizons are pooled where the width would
    decrease, since a narrower interval at a longer horizon is only sampling noise.
    """
    horizons = np.arange(1, model_half_widths.shape[-1] + 1)
    abs_errors = np.full((*errors.shape[:-1], len(horizons) + 2), np.nan)
    np.put_along_axis(
        abs_errors, error_horizons.clip(0, len(horizons) + 1), np.abs(errors), axis=-1
    )
    abs_errors = np.sort(np.insert(abs_errors[..., 1:-1].mT, 0, 0.0, axis=-1))
    counts = np.isfinite(abs_errors).sum(axis=-1, keepdims=True) - 1
    rank = np.minimum(coverage * (counts + 1), counts)
    adjacent_ranks = (round_fn(rank).astype(int) for round_fn in (np.floor, np.ceil))
    lower, upper = (
        np.take_along_axis(abs_errors, indices, axis=-1) for indices in adjacent_ranks
    )
    empirical_half_widths = (lower + rank % 1 * (upper - lower))[..., 0]

    scale = np.insert(empirical_half_widths / model_half_widths, 0, 1.0, axis=-1)
    has_enough_samples = (coverage * (counts + 1) <= counts)[..., 0]
    last_calibrated = np.maximum.accumulate(horizons * has_enough_samples, axis=-1)
    return _isotonic_regression(
        model_half_widths * np.take_along_axis(scale, last_calibrated, axis=-1)
    )


def _isotonic_regression(values: np.ndarray) -> np.ndarray:
    """Fit a non-decreasing sequence using the max-min formula over segment means."""
    indices = np.arange(values.shape[-1])
    lengths = indices - indices[:, None] + 1
    prefix_sums = values.cumsum(axis=-1)
    means = (
        prefix_sums[..., None, :] - (prefix_sums - values)[..., None]
    ) / np.maximum(lengths, 1)
    min_means = np.minimum.accumulate(means[..., ::-1], axis=-1)[..., ::-1]
    return min_means.max(axis=-2, where=lengths > 0, initial=0)
