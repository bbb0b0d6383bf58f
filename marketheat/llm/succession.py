"""Compare the fingerprints of consecutive documents using only built-in Spark functions."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketheat.llm.syncmers import (
    fingerprint_documents,
    jaccard_similarity,
    matching_positions,
)
from marketheat.operators.ranking import rank_all
from marketheat.runtime import broadcast_if_small

_DOCUMENTS_PER_RUN = 128


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Compare each document with the next by descending id, wrapping from the last to the first.

    Returns ``doc_id``, ``text``, ``anchors`` and ``fingerprint``, plus the next document's
    ``next_id`` and ``next_text``. ``near_next`` is the Jaccard similarity of the pair, and
    ``next_matches`` lists the positions of their shared anchors in both documents.

    Texts are not truncated, and null text is treated as empty. Null ids sort last, and ties on id
    are broken by text hash, so every duplicate row gets a result. Other columns are ignored, and
    empty input produces empty output.
    """
    sort_cols = ["is_guest", "position"]
    run_window = Window.partitionBy("run").orderBy(sort_cols)
    lead_cols = {"next_id": "doc_id", "next_text": "text", "next_anchors": "anchors"}
    # Sort before computing anchors so that the anchor arrays do not pass through the sort.
    runs = (
        _split_into_overlapping_runs(docs)
        .repartition("run")
        .sortWithinPartitions("run", *sort_cols)
    )
    anchor_cols = F.col("anchors"), F.col("next_anchors")
    matches = F.when(
        F.col("near_next") > 0, matching_positions(*anchor_cols)
    ).otherwise(F.array())
    return (
        fingerprint_documents(runs)
        .withColumns(
            {
                name: F.lead(column).over(run_window)
                for name, column in lead_cols.items()
            }
        )
        .filter(F.col("is_guest") == 0)
        .withColumn("near_next", jaccard_similarity(*anchor_cols))
        .withColumn("next_matches", matches)
        .drop("run", *sort_cols, "next_anchors")
    )


def _split_into_overlapping_runs(docs: DataFrame) -> DataFrame:
    """Split the ordered documents into fixed-size runs that overlap by one document.

    Each run also gets a copy of the next run's first document, flagged by ``is_guest``. The last
    run wraps around to the first.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn(
        "key", F.struct("doc_id", F.xxhash64("text").alias("variant"))
    )
    positions = broadcast_if_small(
        rank_all(rows.select("key").distinct(), [F.desc("key")])
    )
    num_runs = max(math.ceil(positions.count() / _DOCUMENTS_PER_RUN), 1)
    run_id = F.expr(f"(position - 1) div {_DOCUMENTS_PER_RUN}")
    is_first = (F.col("position") - 1) % _DOCUMENTS_PER_RUN == 0
    run_ids = F.when(is_first, F.array(run_id, F.pmod(run_id - 1, num_runs))).otherwise(
        F.array(run_id)
    )
    ranked_docs = rows.join(positions, "key")
    return ranked_docs.select(
        "doc_id", "text", "position", F.posexplode(run_ids).alias("is_guest", "run")
    )
