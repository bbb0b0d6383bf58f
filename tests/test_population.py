"""Test distributed quantiles and rankings against NumPy and pandas reference results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketheat import runtime
from marketheat.operators import population
from marketheat.operators.population import (
    SMALL_GROUP_THRESHOLD,
    Quantile,
    exact_quantiles,
)
from marketheat.operators.ranking import top_n_by_value, rank_all
from marketheat.runtime import literal_table
from tests.support import collect_by_key, sorted_tuples

PROBABILITIES = (0.0, 0.01, 0.25, 0.5, 0.5001, 0.99, 1.0)
REQUESTED_QUANTILES = {
    f"q{index}": Quantile("x", prob) for index, prob in enumerate(PROBABILITIES)
}
LARGE_GROUP_SIZE = 3 * SMALL_GROUP_THRESHOLD


@pytest.fixture(scope="module")
def groups() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(1)
    return {
        "heavy tails": rng.standard_cauchy(LARGE_GROUP_SIZE),
        "ascending": np.arange(LARGE_GROUP_SIZE, dtype=float),
        "a third equal": np.where(
            rng.random(LARGE_GROUP_SIZE) < 1 / 3, 0.0, rng.normal(size=LARGE_GROUP_SIZE)
        ),
        "two values": np.repeat([1.0, 2.0], LARGE_GROUP_SIZE // 2),
        "mostly missing": np.where(
            rng.random(LARGE_GROUP_SIZE) < 0.999, np.nan, rng.random(LARGE_GROUP_SIZE)
        ),
        "barely bracketed": rng.normal(size=4000),
        "few": np.array([0.0, 5.0, 10.0]),
        "one": np.array([7.0]),
    }


@pytest.fixture(scope="module")
def values(spark, groups):
    pdf = pd.concat(pd.DataFrame({"group": name, "x": x}) for name, x in groups.items())
    df = spark.createDataFrame(pdf).replace(float("nan"), None)
    return runtime.materialize(df.repartition(7))


@pytest.mark.parametrize("broadcast_limit", [runtime.BROADCAST_LIMIT_BYTES, 0])
def test_grouped_exact_quantiles_match_numpy(
    values, groups, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    actual = exact_quantiles(values, REQUESTED_QUANTILES, ["group"]).collect()
    assert len(actual) == len(groups)
    for name, *quantiles in actual:
        assert quantiles == pytest.approx(
            np.nanquantile(groups[name], PROBABILITIES), rel=1e-12
        ), name


def test_global_exact_quantiles_match_numpy(values, groups):
    all_values = np.concatenate(list(groups.values()))
    actual = exact_quantiles(values, REQUESTED_QUANTILES).first()
    assert list(actual) == pytest.approx(
        np.nanquantile(all_values, PROBABILITIES), rel=1e-12
    )


def test_exact_quantiles_are_null_for_empty_input(values):
    assert set(exact_quantiles(values.limit(0), REQUESTED_QUANTILES).first()) == {None}


def test_approximate_quantiles_are_within_rank_error(values):
    ascending_df = values.where("group = 'ascending'")
    actual = population.approximate_quantiles(
        ascending_df, REQUESTED_QUANTILES, rank_error=0.001
    ).first()
    assert list(actual) == pytest.approx(
        np.multiply(PROBABILITIES, LARGE_GROUP_SIZE), abs=0.001 * LARGE_GROUP_SIZE + 1
    )


def test_correlation_is_null_for_constant_column_or_single_pair(spark):
    rows = [
        ("line", 1, 4),
        ("line", 2, 2),
        ("flat", 1, 0.1),
        ("flat", 2, 0.3 / 3),
        ("one", 1, 1),
    ]
    pairs_df = literal_table(spark, rows, "kind string, x double, y double")
    actual_df = pairs_df.groupBy("kind").agg(
        population.correlation("x", "y").alias("r")
    )
    assert collect_by_key(actual_df, "kind", "r") == {
        "line": -1.0,
        "flat": None,
        "one": None,
    }


def test_rank_all_ranks_group_spanning_multiple_partitions(spark):
    row_count = 200_000
    df = spark.range(row_count).select(
        "id",
        F.greatest(F.col("id") % 6, F.lit(3)).alias("group"),
        F.xxhash64("id").alias("x"),
    )
    ranked_df = rank_all(df, [F.desc("x"), "id"], by=["group"])
    pdf = ranked_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert len(pdf) == row_count
    assert pdf[pdf.group == 3].task.nunique() > 1
    expected = pdf.sort_values("x", ascending=False).groupby("group").cumcount() + 1
    assert (pdf.position == expected.sort_index()).all()


def test_top_n_ties_values_equal_to_six_decimals_and_excludes_nulls(spark):
    rows = [("b", 1.0000001), ("a", 1.0), ("c", 2.0), ("d", None)]
    top_df = top_n_by_value(
        literal_table(spark, rows, "zip string, x double"), F.col("x"), 10
    )
    assert sorted_tuples(top_df, "position", "zip") == [(1, "c"), (2, "a"), (3, "b")]
