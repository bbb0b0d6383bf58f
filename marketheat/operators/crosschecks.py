"""Cross-check listing scores against independent sources: closed sales, price index and census."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketheat.functions.cleaning import state_of
from marketheat.operators import population
from marketheat.operators.population import Quantile
from marketheat.operators.ranking import top_n_by_value
from marketheat.runtime import materialize

_DEMOGRAPHIC_COLUMNS = (
    "population",
    "median_household_income",
    "rent_burden_pct",
    "homeownership_rate",
)


def join_provider_scores(
    listing_scores: DataFrame, sale_scores: DataFrame
) -> DataFrame:
    """Inner-join both providers' scores on ZIP. Each score stays scaled to its own population."""
    label_columns = [
        name for name in ("zip_name", "cluster_label") if name in listing_scores.columns
    ]
    listings = listing_scores.select(
        "zip", *label_columns, F.col("heat_score").alias("listing_score")
    )
    sales = sale_scores.select("zip", F.col("heat_score").alias("sale_score"))
    return (
        listings.join(sales, "zip")
        .withColumn("score_diff", F.col("sale_score") - F.col("listing_score"))
        .filter(F.col("score_diff").isNotNull())
    )


def compute_provider_correlation(paired_scores: DataFrame) -> DataFrame:
    """Return one row with the number of paired markets and the correlation of their scores."""
    return paired_scores.agg(
        F.count("*").alias("markets"),
        population.correlation("listing_score", "sale_score").alias("correlation"),
    )


def get_largest_disagreements(paired_scores: DataFrame, count: int = 25) -> DataFrame:
    """Return the markets with the largest absolute difference between their two scores."""
    return top_n_by_value(paired_scores, F.abs("score_diff"), count).select(
        "zip", "position", "zip_name", "listing_score", "sale_score", "score_diff"
    )


def with_demographics(scores: DataFrame, census: DataFrame) -> DataFrame:
    """Join each market's heat score and price to the demographics from its latest census batch."""
    batch_averages = census.groupBy("zip", "batch_id").agg(
        *(F.avg(name).alias(name) for name in _DEMOGRAPHIC_COLUMNS)
    )
    latest_demographics = batch_averages.groupBy("zip").agg(
        *(F.max_by(name, "batch_id").alias(name) for name in _DEMOGRAPHIC_COLUMNS)
    )
    income = F.col("median_household_income")
    return (
        scores.select("zip", "heat_score", "median_listing_price")
        .join(latest_demographics, "zip", "left")
        .withColumn(
            "price_to_income",
            F.when(income > 0, F.col("median_listing_price") / income),
        )
    )


def price_signals_by_state(
    markets: DataFrame, sales: DataFrame, price_index: DataFrame
) -> DataFrame:
    """Return year-over-year listing, sale and repeat-sale price changes per state, as fractions."""
    yoy_changes = materialize(
        markets.withColumn("state", F.upper(state_of(F.col("zip_name"))))
        .filter(F.col("state").isNotNull())
        .join(sales, "zip", "left")
        .select("state", "median_listing_price_yy", "median_sale_price_yoy")
    )
    quantile_specs = {
        "listing_yoy": Quantile("median_listing_price_yy", 0.5),
        "sale_yoy": Quantile("median_sale_price_yoy", 0.5),
    }
    return (
        yoy_changes.groupBy("state")
        .agg(F.count("*").alias("markets"))
        .join(
            population.exact_quantiles(yoy_changes, quantile_specs, ["state"]), "state"
        )
        .join(_latest_index_change(price_index), "state", "left")
    )


def _latest_index_change(price_index: DataFrame) -> DataFrame:
    period = F.col("period")
    year_ago_hpi = F.max(
        F.when(period == F.add_months("hpi_period", -12), F.col("hpi"))
    )
    return (
        price_index.filter((F.col("level") == "state") & F.col("hpi").isNotNull())
        .groupBy(F.upper("place").alias("state"), period)
        .agg(F.avg("hpi").alias("hpi"))
        .withColumn("hpi_period", F.max(period).over(Window.partitionBy("state")))
        .groupBy("state", "hpi_period")
        .agg((F.try_divide(F.max_by("hpi", period), year_ago_hpi) - 1).alias("hpi_yoy"))
    )
