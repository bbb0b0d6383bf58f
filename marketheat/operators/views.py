"""Views of final scores: leaderboards, the published table, search and a plotting sample."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketheat.functions import formatting
from marketheat.functions.cleaning import state_of
from marketheat.operators.ranking import top_n_by_value, top_n_by_heat
from marketheat.runtime import materialize

# All metrics that these views display alongside a market's name and score.
DISPLAY_METRICS = (
    "median_listing_price",
    "median_listing_price_yy",
    "median_days_on_market",
    "pending_ratio",
    "price_reduced_share",
)

_SEARCH_COLUMNS = ("zip", "market", "heat", "price", "price_yoy", "cluster_label")


def market_leaders(scores: DataFrame, count: int = 25) -> DataFrame:
    """Return the top ZIPs by heat score, with display labels and key metrics."""
    label = formatting.market_label(F.col("zip"), F.coalesce("zip_name", F.lit("")))
    return top_n_by_heat(scores, count).select(
        "zip",
        "position",
        "zip_name",
        label.alias("label"),
        "heat_score",
        "median_listing_price",
        "median_listing_price_yy",
        "pending_ratio",
        "median_days_on_market",
    )


def county_leaders(scores: DataFrame, count: int = 25) -> DataFrame:
    """Return the top counties by heat score, labelled by name with the FIPS code as a fallback."""
    return top_n_by_heat(scores, count, "county_fips").select(
        "county_fips",
        "position",
        F.coalesce("county_name", "county_fips").alias("label"),
        "heat_score",
        "median_listing_price",
        "median_listing_price_yy",
        "median_days_on_market",
    )


def build_scores_table(
    scores: DataFrame, key: str, name_col: str, count: int = 500
) -> DataFrame:
    """Return the top ZIPs or counties by heat score, with raw metrics for browsing and sorting."""
    return top_n_by_heat(scores, count, key).select(
        key,
        "position",
        name_col,
        "heat_score",
        *_optional_tier_columns(scores),
        *DISPLAY_METRICS
    )


def _optional_tier_columns(scores: DataFrame) -> list[str]:
    return ["cluster_label"] if "cluster_label" in scores.columns else []


def filter_by_states(scores: DataFrame, states: Sequence[str]) -> DataFrame:
    """Add ``state`` and filter to ``states``; an empty sequence keeps every market."""
    with_state = scores.withColumn("state", state_of(F.col("zip_name")))
    return (
        with_state.filter(F.col("state").isin(list(states))) if states else with_state
    )


def heat_by_state(scores: DataFrame) -> DataFrame:
    """Return the scored market count and mean heat score per state, flagging the hottest state."""
    state_stats = materialize(
        filter_by_states(scores, ())
        .dropna(subset=["state", "heat_score"])
        .groupBy("state")
        .agg(F.count("*").alias("markets"), F.avg("heat_score").alias("avg_heat"))
    )
    top_state = top_n_by_value(state_stats, F.col("avg_heat"), 1, "state").select(
        "state"
    )
    return state_stats.withColumn("is_hottest", F.col("state") == top_state.scalar())


def _with_display_columns(scores: DataFrame) -> DataFrame:
    return scores.withColumns(
        {
            "market": formatting.or_dash(F.col("zip_name")),
            "heat": formatting.format_number(F.col("heat_score"), 1),
            "price": formatting.money_text(F.col("median_listing_price")),
            "price_yoy": formatting.change_text(F.col("median_listing_price_yy")),
            "days_on_market": F.col("median_days_on_market"),
        }
    )


def market_table(scores: DataFrame, count: int = 300) -> DataFrame:
    """Return the top markets by heat score, formatted for display, with their tier if available."""
    columns = [
        "market",
        "heat",
        "price",
        "price_yoy",
        "days_on_market",
        *_optional_tier_columns(scores),
    ]
    return _with_display_columns(top_n_by_heat(scores, count)).select(
        "zip", "position", *columns
    )


def search_markets(scores: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return one row per term and scored market with the term in a search column, ignoring case."""
    formatted = _with_display_columns(scores.filter(F.col("heat_score").isNotNull()))
    values = F.array(
        *(F.lower(name) for name in _SEARCH_COLUMNS if name in formatted.columns)
    )
    distinct_terms = F.lit(list(dict.fromkeys(terms))).cast("array<string>")
    return (
        formatted.withColumn("cells", values)
        .withColumn("term", F.explode(distinct_terms))
        .filter(F.exists("cells", lambda value: value.contains(F.lower("term"))))
        .select("term", "zip", "market", "price")
    )


def sample_markets(scores: DataFrame, seed: int, count: int = 2000) -> DataFrame:
    """Sample markets uniformly for plotting by lowest seeded hash, independent of row order."""
    return (
        scores.dropna(subset=["heat_score", "median_listing_price", "pending_ratio"])
        .orderBy(F.xxhash64(F.lit(seed), "zip"), "zip")
        .limit(count)
        .withColumn("price_k", F.col("median_listing_price") / 1000)
        .select("zip", "zip_name", "price_k", "pending_ratio", "heat_score")
    )
