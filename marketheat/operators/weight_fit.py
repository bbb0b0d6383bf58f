"""Fit the heat score weights to the price growth that followed past snapshots."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketheat.functions.dates import month_index
from marketheat.operators.heat import scale_features
from marketheat.operators.population import correlation
from marketheat.operators.series import MONTHS_PER_YEAR
from marketheat.operators.validation import compute_next_year_growth
from marketheat.runtime import literal_table, materialize
from marketheat.settings import DEFAULTS, Settings
from marketheat.sources.tables import double_columns_ddl

_MONTH_COLUMN = "data_through"


def fit_weights(
    history: DataFrame,
    series: DataFrame,
    settings: Settings = DEFAULTS,
    l2_penalty: float = 1.0,
) -> DataFrame:
    """Fit and evaluate weights per snapshot, training only on data available at that time.

    An example is a scored market with its scaled features and its price growth over the next year.
    Each snapshot fits a ridge regression on the ``trained`` examples whose growth was already
    known, and is omitted if there are none. Each month has its own intercept, so growth common to
    all markets does not affect the weights. Weight columns are named after their features.

    On the snapshot's own ``tested`` examples, growth is correlated with the fitted score
    (``fitted_corr``) and with the stored heat score (``default_corr``).
    """
    features = list(settings.listing_weights)
    scored = history.select(_MONTH_COLUMN, "zip", "heat_score", *features).dropna(
        subset="heat_score"
    )
    scaled = scale_features(scored, settings.listing_weights, by=[_MONTH_COLUMN])
    examples = materialize(
        scaled.join(compute_next_year_growth(series, settings), ["zip", _MONTH_COLUMN])
    )
    weights = F.broadcast(
        _solve_ridge(
            history.select(_MONTH_COLUMN).distinct(), examples, features, l2_penalty
        )
    )

    fitted_score = sum(examples[name] * weights[name] for name in features)
    metrics = (
        examples.join(weights, _MONTH_COLUMN)
        .select(_MONTH_COLUMN, "growth", "heat_score", fitted_score.alias("fitted"))
        .groupBy(_MONTH_COLUMN)
        .agg(
            F.count("*").alias("tested"),
            correlation("growth", "fitted").alias("fitted_corr"),
            correlation("growth", "heat_score").alias("default_corr"),
        )
    )
    return weights.join(metrics, _MONTH_COLUMN, "left").fillna({"tested": 0})


def _solve_ridge(
    months: DataFrame, examples: DataFrame, features: Sequence[str], l2_penalty: float
) -> DataFrame:
    """Solve each snapshot's ridge normal equations on the driver.

    Spark aggregates each month's centered cross-products once, and all later months reuse them.
    """
    columns = [*features, "growth"]
    products = F.array(
        *(F.covar_pop(a, b) * F.count("*") for a in features for b in columns)
    )
    sums = examples.groupBy(_MONTH_COLUMN).agg(
        F.count("*").alias("size"), products.alias("products")
    )
    by_month = months.join(sums, _MONTH_COLUMN, "left").withColumn(
        "at", month_index(F.col(_MONTH_COLUMN))
    )
    snapshots = sorted(by_month.collect())
    weight_rows = []
    for snapshot in snapshots:
        training = [
            row
            for row in snapshots
            if row.size and row.at <= snapshot.at - MONTHS_PER_YEAR
        ]
        if training:
            total = np.sum([row.products for row in training], axis=0).reshape(
                len(features), -1
            )
            weights = np.linalg.solve(
                total[:, :-1] + l2_penalty * np.eye(len(features)), total[:, -1]
            )
            weight_rows.append(
                (snapshot[_MONTH_COLUMN], sum(row.size for row in training), *weights)
            )
    schema = f"{_MONTH_COLUMN} date, trained bigint, {double_columns_ddl(features)}"
    return literal_table(examples.sparkSession, weight_rows, schema)
