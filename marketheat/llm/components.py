"""Connected components by alternating large-star and small-star steps.

Based on Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, *Connected Components in MapReduce
and Beyond* (2014). Each step is a partial aggregation and a join, so no task has to collect all of
a node's neighbours. Tasks first contract their local edges, which eliminates most iterations.
"""

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketheat.llm.frames import checkpoint_and_coalesce
from marketheat.runtime import broadcast_if_small, materialize

_EDGES_PER_TASK = 500_000
_BATCHES_PER_CHUNK = 100


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest id in its component; roots have no row.

    ``links`` has two id columns in either order. Duplicates, self-loops and null ids are ignored.
    """
    src, dst = links.columns
    edges = links.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges = edges.filter(F.col("node") > F.col("root"))
    while True:
        edges = materialize(
            checkpoint_and_coalesce(edges, _EDGES_PER_TASK).mapInArrow(
                _contract_edges, edges.schema
            )
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each bounded chunk of edges into a star forest with the same connectivity."""
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        nodes, endpoints = np.unique(
            np.array(pa.concat_batches(chunk).columns), return_inverse=True
        )
        roots = np.arange(len(nodes))
        while (roots[endpoints[0]] != roots[endpoints[1]]).any():
            np.minimum.at(
                roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0)
            )
            while (roots != roots[roots]).any():
                roots = roots[roots]
        is_leaf = nodes[roots] != nodes
        yield pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.stack(F.lit(2), "node", "root", "root", "node").alias("node", "root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    neighbours = _symmetrize_edges(edges).groupBy("node")
    node_stats = neighbours.agg(F.min("root").alias("least"), F.count("*").alias("n"))
    return (
        node_stats.filter((F.col("least") < F.col("node")) & (F.col("n") > 1)).count()
        == 0
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return broadcast_if_small(edges.groupBy("node").agg(F.min("root").alias("least")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = edges.join(
        _min_neighbours(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.select(node.alias("node"), F.col("least").alias("root")).distinct()
