"""Measure how much of each benchmark item has leaked into a training corpus."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketheat.llm.decontamination import WINDOW, longest_matches
from marketheat.llm.frames import with_text_results
from marketheat.llm.words import split_terms


def measure_item_leakage(
    docs: DataFrame, items: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Return each item's word count (``n_words``) and leaked word count (``n_leaked``).

    A word is leaked if it is part of an exact match of at least ``window`` words; shorter items
    must match in full. ``longest`` is the length of the longest match, which begins at word
    ``start`` of the item and at ``position`` in ``doc_id``. Ties are broken by the smallest
    ``start``, ``doc_id`` and ``position``. With no match, ``longest`` is 0 and those three are null.

    Texts are tokenized as in ``find_contamination``: null or empty texts have no words, and long
    texts are not truncated. Rows with a null id are dropped, items are deduplicated by id keeping
    the lexicographically greatest text, and duplicate documents do not affect the result. Other
    columns are ignored, and empty ``items`` gives an empty result.
    """
    if window < 1:
        raise ValueError("the window must be positive")
    valid_items = items.filter(F.col("item_id").isNotNull())
    items = valid_items.groupBy("item_id").agg(F.max("text").alias("text"))
    item_word_counts = with_text_results(
        items, "n_words long", lambda texts: [split_terms(texts).counts]
    )

    start, length = F.col("start"), F.col("length")
    end = F.when(length >= F.least("n_words", F.lit(window)), start + length)
    item_window = Window.partitionBy("item_id").orderBy(start)
    max_prev_end = F.max(end).over(
        item_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    match_sort_key = F.struct((-length).alias("order"), "start", "doc_id", "position")
    return (
        item_word_counts.select("item_id", "n_words")
        .join(longest_matches(docs, items), "item_id", "left")
        .withColumn("newly_covered", end - F.greatest(start, max_prev_end))
        .groupBy("item_id", "n_words")
        .agg(
            F.sum("newly_covered").alias("n_leaked"),
            F.max(length).alias("longest"),
            F.min(match_sort_key).alias("run"),
        )
        .fillna({"n_leaked": 0, "longest": 0})
        .select("*", "run.start", "run.doc_id", "run.position")
        .drop("run")
    )
