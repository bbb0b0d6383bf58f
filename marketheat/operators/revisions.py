"""Change detection for previously published months across a provider's releases."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketheat.runtime import broadcast_if_small
from marketheat.sources.layouts import ZIP_MEASURES

# Differences within this relative tolerance are treated as rounding error.
_TOLERANCE = 1e-9


def revision_log(
    releases: DataFrame, measures: Sequence[str] = ZIP_MEASURES
) -> DataFrame:
    """Return one row per release, ZIP, month and measure that changed since the previous version.

    A version of a month is a release that contains it for any ZIP. Rows with the same key are
    averaged. ``change`` is 'added' or 'dropped' if the ZIP appears in only one of the two versions,
    and 'revised' otherwise. A month's first version produces no changes.
    """
    rows = releases.dropna(subset=["zip", "period"])
    keys = ["published_at", "zip", "period"]
    release_window = Window.partitionBy("period").orderBy("published_at")
    versions = (
        rows.select("period", "published_at")
        .distinct()
        .withColumn("earlier", F.lag("published_at").over(release_window))
        .withColumn("later", F.lead("published_at").over(release_window))
    )
    measure_means = F.struct(*(F.avg(name).alias(name) for name in measures)).alias(
        "figures"
    )
    records = rows.groupBy(keys).agg(measure_means)
    records = records.join(broadcast_if_small(versions), ["period", "published_at"])

    # Emit each record twice: as the new side of its own version and the old side of the next.
    comparison_sides = F.array(
        F.struct(
            "published_at", F.col("earlier").alias("prev_published_at"), F.lit(True)
        ),
        F.struct(
            F.col("later").alias("published_at"),
            F.col("published_at").alias("prev_published_at"),
            F.lit(False),
        ),
    )
    comparison_df = (
        records.select("zip", "period", "figures", F.inline(comparison_sides))
        .toDF("zip", "period", "figures", "published_at", "prev_published_at", "is_new")
        .dropna(subset=["published_at", "prev_published_at"])
        .groupBy(*keys, "prev_published_at")
        .agg(
            F.bool_or("is_new").alias("has_new"),
            F.bool_or(~F.col("is_new")).alias("has_old"),
            *(
                F.expr(f"max(if(is_new, NULL, figures.{name})) AS old_{name}")
                for name in measures
            ),
            *(
                F.expr(f"max(if(is_new, figures.{name}, NULL)) AS new_{name}")
                for name in measures
            ),
        )
    )
    stack_args = ", ".join(f"'{name}', old_{name}, new_{name}" for name in measures)
    stack_expr = F.expr(
        f"stack({len(measures)}, {stack_args}) AS (measure, old_value, new_value)"
    )
    old, new = F.col("old_value"), F.col("new_value")
    is_restated = F.abs(new - old) > _TOLERANCE * F.greatest(F.abs(old), F.lit(1.0))
    change_type = F.when(~F.col("has_old"), "added").when(~F.col("has_new"), "dropped")
    return (
        comparison_df.select("*", stack_expr)
        .filter((old.isNull() != new.isNull()) | is_restated)
        .withColumns({"change": change_type.otherwise("revised"), "delta": new - old})
        .select(*keys, "measure", "prev_published_at", "change", old, new, "delta")
    )


def revisions_by_release(revisions: DataFrame) -> DataFrame:
    """Return counts by change type and mean signed and absolute deltas per release and measure."""
    change_types = ("added", "dropped", "revised")
    return revisions.groupBy("published_at", "measure").agg(
        *(
            F.count_if(F.col("change") == change).alias(change)
            for change in change_types
        ),
        F.avg("delta").alias("mean_delta"),
        F.avg(F.abs("delta")).alias("mean_abs_delta"),
    )
