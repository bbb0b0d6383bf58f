"""Approximate nearest neighbour search by inner product, using an inverted multi-index in Spark."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketheat.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
    splitmix64,
    to_list_array,
)
from marketheat.llm.multi_index import Codebooks
from marketheat.runtime import broadcast_if_small, materialize

_ROWS_PER_CELL, _SAMPLE_PER_CENTROID = 8, 16
_SHARD_BYTES = 8 * 2**20
_QUERIES_PER_TILE = 2048
_QUERIES_AT_ONCE = 64


@dataclass(frozen=True)
class VectorIndex:
    """Valid vectors with their ``cell``, the size of each cell, and the number of cells to probe."""

    entries: DataFrame
    codebooks: Codebooks
    cell_sizes: np.ndarray
    probes: int

    @property
    def dimension(self) -> int:
        return self.codebooks.first.shape[1] + self.codebooks.second.shape[1]


def build_index(
    vectors: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    sample_size: int = 20_000,
    trials: int = 400,
) -> VectorIndex:
    """Build an index over the ``vec_id`` and ``embedding`` columns.

    The codebooks are trained on a hash-based sample of about ``sample_size`` rows. The centroid
    count targets eight rows per cell but is capped at one per 16 of ``sample_size``, so tables
    above roughly twelve million rows need a larger sample to get finer cells.

    A brute-force search of the full table for ``trials`` rows then calibrates how many cells to
    probe to reach the target ``recall`` at ``k``. A recall of 1 probes every cell and is exact.

    Rows with a null id are dropped, as are vectors that are null, zero, contain null or non-finite
    components, or differ from the most common length. Duplicate ids keep the maximum vector.
    """
    valid_df = materialize(_select_valid_vectors(vectors))
    length_counts = valid_df.groupBy(F.size("vector").alias("length")).count()
    dimension, num_rows = length_counts.orderBy(F.desc("count"), "length").first() or (
        1,
        0,
    )
    valid_df = valid_df.filter(F.size("vector") == dimension)

    id_hash = F.xxhash64("vec_id")
    sampled = valid_df.filter(F.pmod(id_hash, F.lit(max(num_rows, 1))) < sample_size)
    table = (
        sampled.groupBy("vector")
        .agg(F.min(id_hash).alias("draw"))
        .toArrow()
        .sort_by("draw")
    )
    sample = (
        _to_matrix(table["vector"], dimension)
        if len(table)
        else np.zeros((1, dimension))
    )
    num_centroids = (
        min(math.isqrt(num_rows // _ROWS_PER_CELL), sample_size // _SAMPLE_PER_CENTROID)
        + 1
    )
    codebooks = Codebooks.fit(sample, num_centroids)

    @F.arrow_udf("long")
    def assign_cell(column: pa.Array) -> pa.Array:
        return pa.array(codebooks.cells(_to_matrix(column, dimension)))

    entries = materialize(valid_df.withColumn("cell", assign_cell("vector")))
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(codebooks.cell_count, dtype=np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    probes = codebooks.cell_count
    if recall < 1 and num_rows > k:
        trial_queries = entries.orderBy(id_hash).limit(trials).toArrow()
        depths = map(
            codebooks.depths,
            *_find_true_neighbour_cells(entries, trial_queries, dimension, k),
        )
        probes = int(np.quantile(list(depths), recall, method="higher"))
    return VectorIndex(entries, codebooks, cell_sizes, probes)


def search(index: VectorIndex, queries: DataFrame, k: int = 20) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

    The score is the double-precision inner product of the original vectors. Ranks start at 1 and
    ties go to the smaller id. A query's own id is excluded from its results. Extra cells are probed
    until there are ``k`` candidates or no cells remain. Queries are validated like indexed rows,
    and empty input returns no rows.

    Entries are ordered by cell and split into equal-sized shards, so an oversized cell spans
    several shards. Each task reranks one shard against one block of the queries that probe it.
    """
    codebooks = index.codebooks
    sizes = index.cell_sizes
    probes = index.probes
    dimension = index.dimension
    starts = lengths_to_offsets(index.cell_sizes)
    shard_rows = max(1, _SHARD_BYTES // (8 * dimension))

    @F.arrow_udf("long")
    def assign_shard(vec_ids: pa.Array, cell_column: pa.Array) -> pa.Array:
        cells = cell_column.to_numpy()
        offset_in_cell = splitmix64(vec_ids.to_numpy()).view(np.int64) % sizes[cells]
        return pa.array((starts[cells] + offset_in_cell) // shard_rows)

    def route_queries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _QUERIES_AT_ONCE):
                block = batch[offset : offset + _QUERIES_AT_ONCE]
                vectors = _to_matrix(block["vector"], dimension)
                probed_cells = [
                    _probe_cells(codebooks.traverse(v), sizes, probes, k + 1)
                    for v in vectors
                ]
                yield _route_queries_to_shards(block, probed_cells, starts, shard_rows)

    valid_queries = _select_valid_vectors(queries).filter(F.size("vector") == dimension)
    repartitioned = valid_queries.repartition(
        queries.sparkSession.sparkContext.defaultParallelism, "vec_id"
    )
    schema = f"{valid_queries.schema.toDDL()}, shard long, cells array<int>"
    routed_queries = materialize(repartitioned.mapInArrow(route_queries, schema))
    num_blocks = F.ceil(F.count("*") / _QUERIES_PER_TILE).alias("blocks")
    blocks_per_shard = broadcast_if_small(
        routed_queries.groupBy("shard").agg(num_blocks)
    )
    tile_queries = routed_queries.join(blocks_per_shard, "shard").select(
        F.xxhash64("shard", F.pmod(F.xxhash64("vec_id"), "blocks")).alias("tile"),
        *("vec_id", "vector", "cells"),
    )
    tile_entries = (
        index.entries.withColumn("shard", assign_shard("vec_id", "cell"))
        .join(blocks_per_shard, "shard")
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(F.xxhash64("shard", "block").alias("tile"), "vec_id", "vector", "cell")
    )
    candidates = (
        tile_queries.groupBy("tile")
        .cogroup(tile_entries.groupBy("tile"))
        .applyInArrow(
            lambda query_table, entries: _rerank(query_table, entries, dimension, k),
            "query_id long, vec_id long, score double",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _find_true_neighbour_cells(
    entries: DataFrame, queries: pa.Table, dimension: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query vectors and the cells of each query's exact ``k`` nearest neighbours."""
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = _to_matrix(queries["vector"], dimension)

    def find_partition_top_k(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scores, cells = np.full((len(query_vectors), k), -np.inf), np.zeros(
            (len(query_vectors), k), dtype=np.int64
        )
        for batch in batches:
            products = query_vectors @ _to_matrix(batch["vector"], dimension).T
            products[query_ids[:, None] == batch["vec_id"].to_numpy()] = -np.inf
            scores = np.hstack([scores, products])
            cells = np.hstack([cells, np.broadcast_to(batch["cell"], products.shape)])
            top_k = np.argpartition(scores, -k)[:, -k:]
            scores, cells = (
                np.take_along_axis(values, top_k, axis=1) for values in (scores, cells)
            )
        columns = [
            np.repeat(np.arange(len(query_vectors)), k),
            scores.ravel(),
            cells.ravel(),
        ]
        yield pa.record_batch(columns, ["query", "score", "cell"])

    candidates = entries.mapInArrow(
        find_partition_top_k, "query long, score double, cell long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "cell")
    )
    nearest = (
        candidates.withColumn("rank", rank)
        .filter(F.col("rank") <= k)
        .toArrow()
        .sort_by("query")
    )
    return query_vectors, nearest["cell"].to_numpy().reshape(-1, k)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    return from_list_array(vectors)[0].astype(float, copy=False).reshape(-1, dimension)


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep finite, non-zero vectors with a non-null id, deduplicated by id.

    Single-precision vectors are stored and shuffled as floats, and only upcast within a task.
    """
    [(_, input_type)] = vectors.select("embedding").dtypes
    vector = F.col("embedding").cast(
        input_type if input_type == "array<float>" else "array<double>"
    )
    df = vectors.select(F.col("vec_id").cast("long"), vector.alias("vector"))
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    return (
        df.filter(
            F.col("vec_id").isNotNull()
            & is_finite
            & F.exists("vector", lambda x: x != 0)
        )
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )


def _probe_cells(
    traversal: Iterator[int], sizes: np.ndarray, probes: int, least: int
) -> np.ndarray:
    """Return the non-empty cells among the first ``probes``, probing more to reach ``least`` rows."""
    cells = np.fromiter(islice(traversal, probes), np.int64)
    while sizes[cells].sum() < least and len(cells) < len(sizes):
        cells = np.append(cells, np.fromiter(islice(traversal, len(cells)), np.int64))
    return np.sort(cells[sizes[cells] > 0])


def _route_queries_to_shards(
    queries: pa.RecordBatch,
    probed_cells: list[np.ndarray],
    starts: np.ndarray,
    shard_rows: int,
) -> pa.RecordBatch:
    """Return one row per query for each shard that overlaps its probed cells."""
    cells = np.concatenate(probed_cells)
    first_shards = starts[cells] // shard_rows
    shard_counts = (starts[cells + 1] - 1) // shard_rows - first_shards + 1
    shards = concat_ranges(first_shards, shard_counts)
    query_indices = np.repeat(
        offsets_to_row_indices(lengths_to_offsets(list(map(len, probed_cells)))),
        shard_counts,
    )
    runs = run_offsets(shards * len(queries) + query_indices)
    return (
        queries.take(query_indices[runs[:-1]])
        .append_column("shard", pa.array(shards[runs[:-1]]))
        .append_column(
            "cells",
            to_list_array(np.repeat(cells, shard_counts).astype(np.int32), runs),
        )
    )


def _rerank(queries: pa.Table, entries: pa.Table, dimension: int, k: int) -> pa.Table:
    """Return each query's top ``k`` entries from its probed cells."""
    entries = entries.sort_by("cell")
    ids = entries["vec_id"].to_numpy()
    cells = entries["cell"].to_numpy()
    vectors = _to_matrix(entries["vector"], dimension)
    query_vectors = _to_matrix(queries["vector"], dimension)
    probed_cells, offsets = from_list_array(queries["cells"])
    results = {"query_id": [], "vec_id": [], "score": []}
    for i, query_id in enumerate(queries["vec_id"].to_pylist()):
        query_cells = probed_cells[offsets[i] : offsets[i + 1]]
        starts = np.searchsorted(cells, query_cells)
        rows = concat_ranges(
            starts, np.searchsorted(cells, query_cells, side="right") - starts
        )
        rows = rows[ids[rows] != query_id]
        # Unlike matmul, vecdot sums every pair in the same order, so equal vectors tie exactly.
        scores = np.vecdot(vectors[rows], query_vectors[i])
        if len(rows) > k:
            meets_cutoff = scores >= np.partition(scores, -k)[-k]
            rows = rows[meets_cutoff]
            scores = scores[meets_cutoff]
        top_k = np.lexsort((ids[rows], -scores))[:k]
        results["query_id"] += [query_id] * len(top_k)
        results["vec_id"] += ids[rows[top_k]].tolist()
        results["score"] += scores[top_k].tolist()
    return pa.table(
        results, pa.schema({"query_id": "int64", "vec_id": "int64", "score": "float64"})
    )
