"""Mix sources to target weights using Poisson resampling."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketheat.llm.columns import let, temp_column_name
from marketheat.runtime import (
    broadcast_if_small,
    literal_table,
    materialize,
    collect_scalar,
)

# Maximum copies of a document per run. Larger counts are split into runs and spread across tasks.
_COPIES_PER_RUN = 256


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return each source's ``size``, target ``weight`` and the sampling ``rate`` that achieves it.

    ``weights`` are fractions of the mixture's size, normalized over the sources present; omitted
    sources get weight 0. By default, a source's weight is its size raised to ``exponent``, which
    upsamples small sources. The mixture is ``epochs`` times the size of the corpus.

    ``size`` is the size of a document, by default its text length in bytes; null values and values
    below 1 count as 1. Documents with a null source form one source, keyed by None in ``weights``.
    """
    if epochs <= 0 or any(not weight >= 0 for weight in (weights or {}).values()):
        raise ValueError("epochs must be positive and weights must not be negative")
    size = F.greatest(F.octet_length("text") if size is None else size, F.lit(1))
    sources = materialize(docs.groupBy("source").agg(F.sum(size).alias("size")))
    if weights is None:
        sources = sources.withColumn("weight", F.pow("size", exponent))
    else:
        rows = [(name, float(weight)) for name, weight in weights.items()]
        weights_df = literal_table(
            docs.sparkSession, rows, "name string, weight double"
        )
        join_condition = F.col("source").eqNullSafe(F.col("name"))
        sources = sources.join(F.broadcast(weights_df), join_condition, "left").fillna(
            {"weight": 0.0}
        )
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    if total_size and not total_weight:
        raise ValueError("no source of the documents has a positive weight")
    weight = F.col("weight") / F.lit(total_weight)
    rate = weight * epochs * F.lit(total_size) / F.col("size")
    return sources.select("source", "size", weight.alias("weight"), rate.alias("rate"))


def mix_sources(
    docs: DataFrame, rates: DataFrame | None = None, seed: int = 0
) -> DataFrame:
    """Replicate each document a Poisson-distributed number of times and shuffle the copies.

    ``rates`` holds the Poisson mean per source and defaults to ``compute_sampling_rates(docs)``.
    Adds a zero-based ``copy`` index and a ``shuffle_key``, by which the result is ordered.

    Sampling uses a hash of the seed, id and text, so it is deterministic across task retries and
    repartitioning. Null ids and null or empty texts are sampled normally; rows with the same id and
    text get the same draw. Long texts are not truncated. Other columns are preserved unless they
    share a name with an output column. Empty input produces an empty result.
    """
    rates = compute_sampling_rates(docs) if rates is None else rates
    cdf_col, count_col, run_col = (
        temp_column_name(name) for name in ("table", "count", "run")
    )
    cdf_tables = broadcast_if_small(
        _build_poisson_cdf_tables(rates).select(F.struct("*").alias(cdf_col))
    )
    doc_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    runs = (
        docs.join(cdf_tables, F.col("source").eqNullSafe(F.col(cdf_col).source))
        .withColumn(
            count_col, _poisson_quantile(F.col(cdf_col), _hash_to_uniform(doc_hash))
        )
        .drop(cdf_col)
        .withColumn(run_col, F.explode(_copy_run_starts(F.col(count_col))))
    )
    if (collect_scalar(rates.agg(F.max("rate"))) or 0) > _COPIES_PER_RUN:
        runs = runs.repartition(
            docs.sparkSession.sparkContext.defaultParallelism, doc_hash, run_col
        )
    last_copy = F.least(F.col(run_col) + _COPIES_PER_RUN, F.col(count_col)) - 1
    return (
        runs.drop("copy")
        .withColumn("copy", F.explode(F.sequence(F.col(run_col), last_copy)))
        .withColumn("shuffle_key", F.xxhash64(doc_hash, "copy"))
        .drop(count_col, run_col)
        .orderBy("shuffle_key")
    )


def _build_poisson_cdf_tables(rates: DataFrame) -> DataFrame:
    """Build each source's Poisson CDF: ``cumulative`` probabilities for counts from ``lowest`` up.

    A table covers ten standard deviations on each side of the mean, enough for any 53-bit draw.
    Probabilities are derived from the ratio of consecutive terms, ``rate / count``, to avoid
    underflow at large rates.
    """
    rate, count = F.col("rate"), F.col("count")
    half_width = 10 * F.sqrt(rate) + 20
    min_count = F.greatest(F.floor(rate - half_width), F.lit(0))
    source_window = Window.partitionBy("source")
    running_window = source_window.orderBy("count")
    log_ratio = F.when(count > min_count, F.log(rate / count)).otherwise(0.0)
    return (
        rates.filter(rate > 0)
        .select(
            "source",
            rate,
            F.explode(F.sequence(min_count, F.ceil(rate + half_width))).alias("count"),
        )
        .withColumn("mass", F.exp(F.sum(log_ratio).over(running_window)))
        .withColumn(
            "share",
            F.sum("mass").over(running_window) / F.sum("mass").over(source_window),
        )
        .groupBy("source")
        .agg(F.min(count), F.sort_array(F.collect_list("share")))
        .toDF("source", "lowest", "cumulative")
    )


def _hash_to_uniform(hash_value: Column) -> Column:
    return F.shiftrightunsigned(hash_value, 11) / float(2**53)


def _poisson_quantile(cdf_table: Column, probability: Column) -> Column:
    def search_cdf(value: Column) -> Column:
        return F.size(F.filter(cdf_table.cumulative, lambda p: p <= value))

    return cdf_table.lowest + let(probability, search_cdf)


def _copy_run_starts(count: Column) -> Column:
    return F.when(count > 0, F.sequence(F.lit(0), count - 1, F.lit(_COPIES_PER_RUN)))
