"""Explode document records into rows, repartitioning to avoid skew from large documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORDS_PER_BLOCK = 2048


def explode_and_repartition(
    documents_df: DataFrame, key: str, array_column: str, headers: int = 1
) -> DataFrame:
    """Explode ``array_column`` into one ``record`` per row, skipping ``headers`` leading elements.

    Records are shuffled in blocks, which is much cheaper than shuffling them individually.
    """
    first_index = F.lit(headers + 1)
    block_starts = F.sequence(
        first_index,
        F.greatest(F.size(array_column), first_index),
        F.lit(RECORDS_PER_BLOCK),
    )
    blocks = F.transform(
        block_starts, lambda start: F.slice(array_column, start, RECORDS_PER_BLOCK)
    )
    return (
        documents_df.select("*", F.posexplode(blocks).alias("_block_number", "_block"))
        .drop(array_column)
        .repartition(key, "_block_number")
        .withColumn("record", F.explode("_block"))
        .drop("_block_number", "_block")
    )
