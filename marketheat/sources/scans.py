"""Scan directories that contain many small files, possibly mixed with large ones."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark adds a 4 MB open cost per file, so by default a split holds at most 32 files.
# This many small-file splits combined are still no larger than one split of a large file.
_SMALL_FILE_BYTES, _SPLITS_PER_TASK = 2**17, 32


def coalesce_small_files(source_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` from a file source, coalescing to about 1,000 small files per task.

    Larger files keep their own splits, since coalescing by partition count would put them all in
    the first task.
    """
    is_small = F.col("_metadata.file_size") <= _SMALL_FILE_BYTES
    small_files_df, large_files_df = (
        source_df.filter(condition).select(*columns)
        for condition in (is_small, ~is_small)
    )
    num_partitions = max(
        source_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(small_files_df.rdd.getNumPartitions() / _SPLITS_PER_TASK),
    )
    return large_files_df.union(small_files_df.coalesce(num_partitions))
