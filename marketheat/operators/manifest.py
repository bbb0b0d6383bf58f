"""Source change detection: fetch planning, fetch outcomes and data freshness."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketheat.functions.dates import date_literal
from marketheat.runtime import materialize
from marketheat.sources.fetch_state import VALIDATORS

STATE_COLUMNS = (*VALIDATORS, "fetched_at")
PROBED_OUTCOMES = ("fetched", "unchanged", "rejected", "failed")

_MICROSECONDS_PER_DAY = 86_400_000_000


def _select_last_seen_state(state_df: DataFrame) -> DataFrame:
    return state_df.select("source_name", F.struct(*STATE_COLUMNS).alias("seen"))


def _decision_struct(decision: Column | str, reason: str) -> Column:
    return F.struct(F.lit(decision).alias("decision"), F.lit(reason).alias("reason"))


def plan_fetch(
    probes_df: DataFrame,
    state_df: DataFrame,
    force: bool = False,
    fetch_when_unverifiable: bool = True,
) -> DataFrame:
    """Return one row per probed or recorded source with its probe, ``seen`` state and ``decision``.

    The decision is 'changed', 'unchanged' or 'error', with a ``reason``, or null if the source was
    not probed. Only the strongest validator present on both sides is compared.
    """
    last_seen = F.col("seen")
    has_local = F.col("has_local")
    has_no_state = F.coalesce(
        *(last_seen[name].cast("string") for name in STATE_COLUMNS)
    ).isNull()
    decision = (
        F.when(F.lit(force), _decision_struct("changed", "forced"))
        .when(
            ~F.col("probe_ok") & has_local,
            _decision_struct("unchanged", "probe_failed"),
        )
        .when(~F.col("probe_ok"), _decision_struct("error", "probe_failed"))
        .when(~has_local, _decision_struct("changed", "no_local_copy"))
        .when(has_no_state, _decision_struct("changed", "no_state"))
    )
    for name in VALIDATORS:
        is_match = F.col(name) == last_seen[name]
        decision = decision.when(is_match, _decision_struct("unchanged", name))
        decision = decision.when(~is_match, _decision_struct("changed", name))
    decision = decision.otherwise(
        _decision_struct(
            "changed" if fetch_when_unverifiable else "unchanged", "unverifiable"
        )
    )
    return (
        probes_df.join(_select_last_seen_state(state_df), "source_name", "full")
        .withColumn("verdict", F.when(F.col("probed_at").isNotNull(), decision))
        .select(*probes_df.columns, "seen", "verdict.*")
    )


def build_manifest(plan_df: DataFrame, receipts_df: DataFrame) -> DataFrame:
    """Build the post-run manifest with each source's ``outcome``, ``reason`` and new state.

    ``receipts_df`` has one row per file that was due to be landed. Validators are updated only for
    fetched sources, so the next run retries failed and rejected ones.
    """
    joined_df = plan_df.join(
        receipts_df.select(
            "source_name", "is_valid", "missing_columns", "landing_error", "bytes"
        ),
        "source_name",
        "left",
    )
    decision = F.col("decision")
    is_valid = F.col("is_valid")
    download_failed = (decision == "changed") & is_valid.isNull()
    outcome = (
        F.when(decision.isNull(), "not_probed")
        .when(decision == "unchanged", "unchanged")
        .when(~is_valid, "rejected")
        .when(is_valid & F.col("landing_error").isNull(), "fetched")
        .otherwise("failed")
    )
    reason = (
        F.when(download_failed, "download_failed")
        .when(~is_valid, F.concat(F.lit("missing columns: "), "missing_columns"))
        .otherwise(F.coalesce("landing_error", "reason"))
    )
    was_fetched = F.col("outcome") == "fetched"
    probed_state = F.struct(*VALIDATORS, F.col("probed_at").alias("fetched_at"))
    return (
        joined_df.withColumns({"outcome": outcome, "reason": reason})
        .withColumns(
            {
                "state": F.when(was_fetched, probed_state).otherwise(F.col("seen")),
                "bytes_fetched": F.when(was_fetched, F.col("bytes"))
                .otherwise(0)
                .cast("bigint"),
            }
        )
        .select("source_name", "feed", "outcome", "reason", "state.*", "bytes_fetched")
    )


def totals_by_feed(manifest_df: DataFrame) -> DataFrame:
    """Count probed sources by outcome and sum the bytes fetched for each feed."""
    return (
        manifest_df.filter(F.col("outcome").isin(*PROBED_OUTCOMES))
        .groupBy("feed")
        .agg(
            F.count("*").alias("sources"),
            *(
                F.count_if(F.col("outcome") == name).alias(name)
                for name in PROBED_OUTCOMES
            ),
            F.sum("bytes_fetched").alias("bytes_fetched"),
        )
    )


def compute_freshness(
    state_df: DataFrame, now: datetime, data_through: date | None
) -> DataFrame:
    """Return each source's age at ``now`` in full 24-hour periods, and the latest fetch overall."""
    fetched_df = materialize(state_df.select("source_name", "fetched_at").dropna())
    elapsed = F.unix_micros(F.lit(now)) - F.unix_micros("fetched_at")
    whole_days = (
        elapsed - F.pmod(elapsed, _MICROSECONDS_PER_DAY)
    ) / _MICROSECONDS_PER_DAY
    age = F.col("age_days")
    return fetched_df.withColumn("age_days", whole_days.cast("bigint")).withColumns(
        {
            "age_label": F.when(age == 0, "today").otherwise(
                F.concat(age.cast("string"), F.lit("d ago"))
            ),
            "newest_fetch": fetched_df.agg(F.max("fetched_at")).scalar(),
            "data_through": date_literal(data_through),
        }
    )
