"""Parse the JSON state files that record the last fetched version of each source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketheat.functions.cleaning import parse_iso_timestamp
from marketheat.functions.columns import pushdown_barrier
from marketheat.functions.text import parse_json_strict
from marketheat.sources.spreading import explode_and_repartition

# HTTP cache validators that identify a file's version, strongest first.
VALIDATORS = ("etag", "last_modified", "content_length")

_STATE_TYPE = (
    "map<string, struct<"
    "etag: string, last_modified: string, content_length: string, fetched_at: string>>"
)


def parse_latest_versions(state_files: DataFrame) -> DataFrame:
    """Return each source's last entry from the latest state file that contains it.

    Corrupt files are treated as empty. Partially parsing one could mark a source as up to date
    based on a run that never finished.
    """
    state = F.map_entries(parse_json_strict(F.col("file_text"), _STATE_TYPE))
    indexed_entries = F.transform(
        "entries",
        lambda entry, index: F.struct(index.alias("place"), entry.alias("entry")),
    )
    valid_states = (
        state_files.select("state_id", pushdown_barrier(state).alias("entries"))
        .filter(F.forall("entries", lambda entry: entry.value.isNotNull()))
        .withColumn("entries", indexed_entries)
    )
    entries = explode_and_repartition(
        valid_states, "state_id", "entries", headers=0
    ).select("state_id", "record.*")
    latest_entries = entries.groupBy(F.col("entry.key").alias("source_name")).agg(
        F.max(F.struct("state_id", "place", "entry.value")).alias("newest")
    )
    return latest_entries.select(
        "source_name",
        "newest.state_id",
        *(f"newest.value.{name}" for name in VALIDATORS),
        parse_iso_timestamp(F.col("newest.value.fetched_at")).alias("fetched_at"),
    )
