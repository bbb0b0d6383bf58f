"""Row-level validation of listing feeds, flagging records that would distort market metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketheat.functions.cleaning import matches_pattern
from marketheat.functions.dates import month_index
from marketheat.runtime import materialize_as_parquet, broadcast_if_small, materialize
from marketheat.sources.layouts import PRICE
from marketheat.sources.panels import ListingFeed

REJECTION_REASONS = ("bad_code", "bad_month", "placeholder", "duplicate", "conflict")
ACCEPTED = "accepted"


def validate_rows(feed: ListingFeed, min_price: float) -> DataFrame:
    """Return every typed row with its raw code and month and the first matching ``verdict``.

    'bad_code' is a missing or non-numeric code, 'bad_month' an unparseable month, and
    'placeholder' a price below ``min_price``. Among the remaining rows, extra copies that are
    identical after casting are marked 'duplicate'. Rows that still share a market and month after
    deduplication are all marked 'conflict'.

    Most (market, month) keys are unique, so values are compared only for rows with repeated keys.
    """
    code, keys = F.col(feed.key), [feed.key, "period"]
    rejection_reason = (
        F.when(code.isNull() | ~matches_pattern(code, "[0-9]+"), "bad_code")
        .when(F.col("period").isNull(), "bad_month")
        .when(F.col(PRICE) < min_price, "placeholder")
    )
    rows = feed.panel_with_originals().withColumn("verdict", rejection_reason)
    valid_df = rows.filter(F.col("verdict").isNull()).drop("verdict")
    duplicate_keys = broadcast_if_small(
        valid_df.groupBy(keys).count().filter("count > 1").select(keys)
    )
    unique_df = valid_df.join(duplicate_keys, keys, "left_anti").withColumn(
        "verdict", F.lit(ACCEPTED)
    )
    flagged_df = _flag_duplicates_and_conflicts(
        valid_df.join(duplicate_keys, keys, "left_semi"),
        keys,
        [feed.name, *feed.measures],
    )
    return (
        rows.filter(F.col("verdict").isNotNull())
        .unionByName(unique_df)
        .unionByName(flagged_df)
    )


def summarize_quality_by_market(validated_df: DataFrame) -> DataFrame:
    """Return verdict counts and the accepted period range and gaps per ``panel`` and ``code``."""
    verdict = F.col("verdict")
    accepted_period = F.when(verdict == ACCEPTED, F.col("period"))
    expected_months = (
        month_index(F.col("last_period")) - month_index(F.col("first_period")) + 1
    )
    return (
        validated_df.groupBy("panel", F.coalesce("code", F.lit("")).alias("code"))
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.count_if(verdict == name).alias(name)
                for name in (*REJECTION_REASONS, ACCEPTED)
            ),
            F.min(accepted_period).alias("first_period"),
            F.max(accepted_period).alias("last_period"),
        )
        .withColumn("missing_months", expected_months - F.col(ACCEPTED))
    )


def _flag_duplicates_and_conflicts(
    rows: DataFrame, keys: list[str], value_cols: list[str]
) -> DataFrame:
    """Assign verdicts to rows with repeated keys, joining on a row ID to tolerate key skew."""
    indexed_df = materialize_as_parquet(
        rows.withColumn("row", F.monotonically_increasing_id()), "rival-rows"
    )
    min_row_id = F.min("row").alias("row")
    deduped_df = materialize(
        indexed_df.groupBy(*keys, *value_cols).agg(min_row_id).select(*keys, "row")
    )
    key_summary = deduped_df.groupBy(keys).agg(
        min_row_id, (F.count("*") == 1).alias("is_sole")
    )
    verdict = F.when(F.col("is_sole"), ACCEPTED).otherwise("conflict").alias("verdict")
    verdicts = (
        deduped_df.select("row").join(key_summary, "row", "left").select("row", verdict)
    )
    return (
        indexed_df.join(verdicts, "row", "left")
        .fillna({"verdict": "duplicate"})
        .drop("row")
    )
