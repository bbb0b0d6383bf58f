"""Distributed forecasting of monthly time series."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketheat.functions.dates import month_from_index, month_index
from marketheat.operators.models import (
    PREDICTION_COLUMNS,
    BASELINES,
    Model,
    is_stackable,
    stackable,
    trend_and_season,
    with_conformal_band,
)
from marketheat.runtime import register_module_by_value
from marketheat.settings import DEFAULTS, Settings

register_module_by_value(__name__)

_FIT_COLUMNS = (
    "model string, status string, error string, months array<int>, "
    "yhat array<double>, yhat_lower array<double>, yhat_upper array<double>"
)
# Limit each batch of series to this many observations so that model matrices fit in the CPU cache.
_OBSERVATIONS_PER_BATCH = 4096
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def build_trend_model(settings: Settings = DEFAULTS) -> Model:
    """Build the default model: a trend with changepoints plus yearly seasonality."""
    configured_model = partial(
        trend_and_season,
        changepoint_prior_scale=settings.changepoint_prior_scale,
        interval_width=settings.interval_width,
    )
    return stackable(configured_model)


def build_calibrated_baselines(settings: Settings = DEFAULTS) -> dict[str, Model]:
    """Build the flat and drift baselines, each with conformal intervals from its past errors."""
    return {
        name: with_conformal_band(model, settings.interval_width, least_history=2)
        for name, model in BASELINES.items()
    }


def forecast(
    series: DataFrame, settings: Settings = DEFAULTS, keys: Sequence[str] = ("zip",)
) -> DataFrame:
    """Return fitted values, forecasts and prediction intervals for series with enough history."""
    return explode_forecasts(fit_trends(series, settings, keys), keys)


def fit_trends(
    series: DataFrame, settings: Settings = DEFAULTS, keys: Sequence[str] = ("zip",)
) -> DataFrame:
    """Run ``fit_series`` with the default trend model."""
    return fit_series(
        series,
        {"trend": build_trend_model(settings)},
        settings.forecast_periods,
        keys=keys,
        min_observations=settings.forecast_min_observations,
    )


def fit_series(
    series: DataFrame,
    named_models: Mapping[str, Model],
    periods: int,
    *,
    keys: Sequence[str] = ("zip",),
    min_observations: int = 1,
    with_history: bool = True,
) -> DataFrame:
    """Fit each model to each series, returning one row per pair with predictions in array columns.

    ``status`` is 'ok', 'short' or 'failed', with details in ``error``. A short or failed series
    does not affect the others. Predictions cover the ``periods`` months after the last observation
    and, if ``with_history`` is set, the observed months too. Each series is packed into one row so
    that thousands share an Arrow batch, whereas a grouped map would call Python once per series.
    """
    spark = series.sparkSession
    # Fitting is CPU-heavy for its input size, so set a partition count to prevent AQE coalescing.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, int(spark.conf.get(_SHUFFLE_PARTITIONS))
    )
    packed = (
        series.select(
            *keys, month_index(F.col("ds")).alias("month"), F.col("y").cast("double")
        )
        .repartition(num_partitions, *keys)
        .groupBy(*keys)
        .agg(
            F.max("month").alias("last_month"),
            F.collect_list(F.struct("month", "y")).alias("at"),
        )
        .select(*keys, "last_month", "at.month", "at.y")
    )
    schema = StructType(
        [*packed.drop("month", "y").schema, *StructType.fromDDL(_FIT_COLUMNS)]
    )
    fitter = _SeriesFitter(dict(named_models), periods, min_observations, with_history)
    return packed.mapInArrow(fitter.fit_batches, schema)


def explode_forecasts(fits: DataFrame, keys: Sequence[str] = ("zip",)) -> DataFrame:
    """Explode the prediction arrays from ``fit_series`` into one row per series and month."""
    return fits.select(
        *keys, "last_month", F.inline(F.arrays_zip("months", *PREDICTION_COLUMNS))
    ).select(
        *keys,
        month_from_index(F.col("months")).alias("ds"),
        *PREDICTION_COLUMNS,
        (F.col("months") > F.col("last_month")).alias("is_forecast"),
    )


@dataclass(frozen=True)
class _SeriesFitter:
    """Executor-side logic of ``fit_series``. Fits batches of equal-length series, one per row."""

    named_models: Mapping[str, Model]
    periods: int
    min_observations: int
    with_history: bool

    def fit_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = [
                fit
                for sub_batch in _batch_by_length(batch)
                for fit in self._fit_stack(sub_batch)
            ]
            if fits:
                yield pa.concat_batches(fits)

    def _fit_stack(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        months, values = _sort_by_time(batch)
        future_months = months[:, -1:] + np.arange(
            1, self.periods + 1, dtype=months.dtype
        )
        target_months = (
            np.hstack([months, future_months]) if self.with_history else future_months
        )
        is_short = months.shape[1] < self.min_observations
        passthrough = batch.drop_columns(["month", "y"])
        for name, model in self.named_models.items():
            predictions = np.zeros((len(PREDICTION_COLUMNS), *target_months.shape))
            if is_short:
                errors = ["too few observations"] * len(batch)
            else:
                errors = _predict_into(
                    predictions, model, months, values, target_months
                )
            is_ok = np.array([error is None for error in errors])
            offsets = np.cumsum([0, *is_ok * target_months.shape[1]], dtype=np.int32)
            columns = dict(zip(passthrough.schema.names, passthrough.columns)) | {
                "model": [name] * len(batch),
                "status": np.where(is_ok, "ok", "short" if is_short else "failed"),
                "error": pa.array(errors, pa.string()),
            }
            for column, rows in zip(
                ["months", *PREDICTION_COLUMNS], [target_months, *predictions]
            ):
                columns[column] = pa.ListArray.from_arrays(offsets, rows[is_ok].ravel())
            yield pa.record_batch(columns)


def _batch_by_length(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield batches of equal-length series. With no padding, results do not depend on batching."""
    lengths = np.asarray(batch["month"].value_lengths())
    for length in np.unique(lengths):
        row_indices = np.flatnonzero(lengths == length)
        batch_size = max(1, _OBSERVATIONS_PER_BATCH // length)
        for start in range(0, len(row_indices), batch_size):
            yield batch.take(row_indices[start : start + batch_size])


def _sort_by_time(batch: pa.RecordBatch) -> list[np.ndarray]:
    arrays = [
        np.asarray(batch[name].flatten()).reshape(len(batch), -1)
        for name in ("month", "y")
    ]
    order = arrays[0].argsort(axis=1)
    return [np.take_along_axis(array, order, axis=1) for array in arrays]


def _predict_into(
    predictions: np.ndarray, model: Model, *model_args: np.ndarray
) -> list[str | None]:
    """Fill ``predictions`` in place and return each series' error message, or None on success."""

    def try_predict(rows: slice | int) -> str | None:
        try:
            # Pass copies so that a model cannot mutate the inputs of the next one.
            predictions[:, rows] = model(*(arg[rows].copy() for arg in model_args))
        except Exception as error:
            return repr(error)
        return (
            None
            if np.isfinite(predictions[:, rows]).all()
            else "the prediction is not finite"
        )

    num_series = predictions.shape[1]
    if is_stackable(model) and try_predict(slice(None)) is None:
        return [None] * num_series
    return [try_predict(row) for row in range(num_series)]
