"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

Documents with identical shingle sets form one *node*. Each node is indexed by its *keys*, the
coordinate-value pairs of its signature. Two nodes with enough collisions must share a key in their
*prefixes*, the rarest few keys of each, so only those posting lists are joined (prefix filtering).
To avoid quadratic cost on large clusters of near duplicates, the join runs in two passes:

1. Compare each node with its *hub*, the node with the highest total key frequency in any of its
   posting lists.
2. Nodes that matched the same hub are already connected, so compare only the unmatched nodes with
   each other, and different groups that share a posting list.

Each comparison block, a pair of node sets, is split into tiles of bounded size. No block is
truncated or skipped.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketheat.llm.arrays import row_sums, splitmix64, to_list_array
from marketheat.llm.columns import text_variant, temp_column_name
from marketheat.llm.components import connected_components
from marketheat.llm.frames import (
    checkpoint_and_coalesce,
    select_valid_texts,
    with_shuffle_cleanup,
    with_text_results,
)
from marketheat.llm.minhash import BlockJoin, SimilarityConfig
from marketheat.runtime import broadcast_if_small, materialize

# Target shingle count for one side of a tile, and the fixed overhead added for each node.
_BLOCK_SHINGLES, _NODE_SHINGLES = 1_000_000, 1_000
# For load balancing, each side is also split into six buckets, or into buckets the size of the
# other side if that is smaller. The target bucket size is at least 64 nodes.
_LEAST_BLOCK_NODES, _BALANCING_BLOCKS = 64, 6
_NODES_PER_TASK = 5_000
_SET_DIGEST_COLUMNS = ["digest_a", "digest_b"]


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    ``component_id`` is the smallest id in a connected component of near duplicates, and that
    document is the one kept. Null texts and texts without words have no shingles and never match.
    Rows that share an id are treated as one document that can match on any of its texts, and each
    gets an output row. Rows with a null id never match: they have a null component and are kept.
    Empty input produces an empty result. Long texts are not truncated. Other columns are ignored.
    """
    sketches = materialize(_compute_sketches(docs, config))
    roots = _find_duplicate_roots(docs, sketches, config).withColumnRenamed(
        "node", "doc_id"
    )
    return sketches.join(roots, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        F.col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Drop near duplicates and deduplicate on id and text, leaving the remaining rows unchanged."""
    sketches = materialize(_compute_sketches(docs, config))
    duplicate_ids = _find_duplicate_roots(docs, sketches, config).select(
        F.col("node").alias("doc_id")
    )
    retained_docs = docs.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")
    return _drop_exact_duplicates(retained_docs, sketches)


def _drop_exact_duplicates(docs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Deduplicate on id and text, shuffling only the texts of ids that have duplicates."""
    duplicates = (
        sketches.groupBy("doc_id", "variant").count().filter(F.col("count") > 1)
    )
    if duplicates.count() == 0:
        return docs
    id_col = temp_column_name("repeated")
    duplicate_ids = broadcast_if_small(
        duplicates.select(F.col("doc_id").alias(id_col)).distinct()
    )
    same_id = F.col("doc_id").eqNullSafe(F.col(id_col))
    deduplicated = docs.join(duplicate_ids, same_id, "left_semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return docs.join(duplicate_ids, same_id, "left_anti").union(deduplicated)


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each row's shingle count, 128-bit set digest, MinHash signature and ``row`` id."""

    def sketch_texts(texts: pa.Array) -> Iterable:
        shingles, offsets = config.shingle_sets(texts)
        digests = np.array(
            [row_sums(hashes, offsets) for hashes in (shingles, splitmix64(shingles))]
        )
        signatures = config.signatures(shingles, offsets).ravel()
        starts = np.arange(len(offsets)) * config.coordinates
        return (
            np.diff(offsets),
            *digests.view(np.int64),
            to_list_array(signatures, starts),
        )

    rows = docs.select(
        F.col("doc_id").cast("long"), text_variant().alias("variant"), "text"
    )
    schema = "n_shingles long, digest_a long, digest_b long, signature array<long>"
    sketches = with_text_results(rows, schema, sketch_texts).drop("text")
    return sketches.withColumn("row", F.monotonically_increasing_id())


def _find_duplicate_roots(
    docs: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Map each duplicate document (``node``) to the retained one in its component (``root``)."""
    sketches = sketches.filter((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    duplicate_sets = (
        sketches.groupBy(_SET_DIGEST_COLUMNS)
        .agg(F.min("row"), F.min("doc_id"), F.count("*"))
        .toDF(*_SET_DIGEST_COLUMNS, "first_row", "root", "copies")
        .filter(F.col("copies") > 1)
    )
    with_roots = sketches.join(
        broadcast_if_small(duplicate_sets), _SET_DIGEST_COLUMNS, "left"
    )
    exact_edges = with_roots.filter(F.col("root").isNotNull()).select("doc_id", "root")
    nodes = with_roots.filter(F.col("row") == F.coalesce("first_row", "row")).select(
        F.col("row").alias("node"), "doc_id", "variant", "n_shingles", "signature"
    )
    prefixes = checkpoint_and_coalesce(
        _compute_prefixes(nodes, config.least_collisions), _NODES_PER_TASK
    )
    candidates = checkpoint_and_coalesce(
        _with_hubs(prefixes).join(nodes, "node"), _NODES_PER_TASK
    )
    shingle_sets = checkpoint_and_coalesce(
        _compute_shingle_sets(docs, candidates, config), _NODES_PER_TASK
    )

    hub_edges = checkpoint_and_coalesce(
        _match_within_blocks(_build_hub_blocks(candidates), shingle_sets, config)
    )
    remaining_edges = _match_within_blocks(
        _build_remaining_blocks(candidates, hub_edges), shingle_sets, config
    )
    edges = hub_edges.union(remaining_edges).select("left_id", "right_id")
    return connected_components(edges.union(exact_edges))


def _compute_prefixes(nodes: DataFrame, min_collisions: int) -> DataFrame:
    """Return the ``prefix`` and total key frequency (``typical``) of nodes with enough shared keys.

    Keys unique to one node sort first in rarest-first order and do not need to be indexed.
    """
    postings = nodes.select("node", F.explode("signature").alias("key"))
    shared_keys = with_shuffle_cleanup(
        postings.groupBy("key").count().filter(F.col("count") > 1)
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "key"))).key
    num_extra_keys = F.size("keys") - min_collisions
    return (
        postings.join(broadcast_if_small(shared_keys), "key")
        .groupBy("node")
        .agg(rarest_first.alias("keys"), F.sum("count").alias("typical"))
        .filter(num_extra_keys >= 0)
        .select(
            "node", "typical", F.slice("keys", 1, num_extra_keys + 1).alias("prefix")
        )
    )


def _with_hubs(prefixes: DataFrame) -> DataFrame:
    """Assign each node a ``hub`` and filter its ``prefix`` to keys shared with another prefix."""
    postings = prefixes.select("node", "typical", F.explode("prefix").alias("key"))
    shared_keys = (
        postings.groupBy("key")
        .agg(F.max(F.struct("typical", "node")).alias("best"), F.count("*").alias("n"))
        .filter(F.col("n") > 1)
    )
    return (
        postings.join(broadcast_if_small(shared_keys), "key")
        .groupBy("node")
        .agg(F.max("best").node.alias("hub"), F.collect_list("key").alias("prefix"))
    )


def _compute_shingle_sets(
    docs: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def shingle_texts(texts: pa.Array) -> list[pa.Array]:
        hashes, offsets = config.shingle_sets(texts)
        return [to_list_array(hashes.view(np.int64), offsets)]

    candidate_ids = broadcast_if_small(candidates.select("doc_id", "variant", "node"))
    texts = (
        select_valid_texts(docs)
        .join(candidate_ids, ["doc_id", "variant"])
        .select("node", "text")
    )
    deduplicated = texts.dropDuplicates().join(
        candidates.select("node", "doc_id", "signature"), "node"
    )
    return with_text_results(deduplicated, "shingles array<long>", shingle_texts).drop(
        "text"
    )


def _build_hub_blocks(candidates: DataFrame) -> DataFrame:
    """Build one comparison block per hub, with the hub on side 0 and its nodes on side 1."""
    assigned_nodes = candidates.filter(F.col("node") != F.col("hub"))
    hubs = candidates.join(
        assigned_nodes.select(F.col("hub").alias("node")).distinct(), "node"
    )
    member_cols = [F.col("node").alias("family"), "node", "n_shingles"]
    left = hubs.select(
        F.col("node").alias("contest"), F.lit(0).alias("side"), *member_cols
    )
    return left.union(assigned_nodes.select("hub", F.lit(1), *member_cols))


def _build_remaining_blocks(candidates: DataFrame, hub_edges: DataFrame) -> DataFrame:
    """Build blocks that compare each group with all smaller groups it shares a posting list with.

    Each hub has two groups (the ``camp`` column): nodes that matched it, and unmatched nodes, which
    are also compared with each other. Only nodes in the shared lists are included, and a large
    group appears once no matter how many smaller groups it is compared with.
    """
    matched = hub_edges.select(
        F.col("right_node").alias("node"), F.lit(True).alias("matched")
    )
    is_unmatched = F.col("matched").isNull() & (F.col("node") != F.col("hub"))
    group_members = candidates.join(matched, "node", "left").select(
        (2 * F.col("hub") + is_unmatched.cast("long")).alias("camp"),
        F.when(is_unmatched, F.col("node")).otherwise(F.col("hub")).alias("family"),
        "node",
        "n_shingles",
        "prefix",
    )
    group_members = checkpoint_and_coalesce(group_members, _NODES_PER_TASK)
    postings = group_members.withColumn("key", F.explode("prefix")).drop("prefix")
    group_counts = postings.groupBy("key", "camp").count()
    group, other_group = F.col("camp"), F.col("rival")
    needs_self_join = (group == other_group) & (group % 2 == 1) & (F.col("count") > 1)
    is_larger = F.array("count", group) > F.array("rivals", other_group)
    block_assignments = (
        group_counts.join(group_counts.toDF("key", "rival", "rivals"), "key")
        .filter(is_larger | needs_self_join)
        .select(
            "key", group.alias("contest"), F.posexplode(F.array(group, other_group))
        )
        .toDF("key", "contest", "side", "camp")
        .groupBy("key", "camp")
        .agg(F.collect_set(F.struct("contest", "side")).alias("entries"))
    )
    # Most of a node's keys map to the same blocks, so deduplicate before exploding into rows.
    return (
        postings.join(broadcast_if_small(block_assignments), ["key", "camp"])
        .groupBy("family", "node", "n_shingles")
        .agg(F.array_distinct(F.flatten(F.collect_list("entries"))).alias("entries"))
        .select(F.inline("entries"), "family", "node", "n_shingles")
    )


def _match_within_blocks(
    members: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges connecting near duplicates across the two sides of each block (``contest``)."""

    def match_tile(tile: pa.Table) -> pa.Table:
        pairs = np.array(BlockJoin(tile, config).links(), dtype=np.int64).reshape(-1, 2)
        is_reversed = tile["side"].to_numpy()[pairs[:, :1]] == 1
        left, right = np.where(is_reversed, pairs[:, ::-1], pairs).T
        doc_ids = tile["doc_id"].to_numpy()
        nodes = tile["node"].to_numpy()
        columns = {
            "left_id": doc_ids[left],
            "right_id": doc_ids[right],
            "right_node": nodes[right],
        }
        return pa.table(columns)

    members = checkpoint_and_coalesce(members)
    side = F.col("side")
    num_buckets = F.col("blocks")
    load = F.col("n_shingles") + _NODE_SHINGLES

    def count_buckets(on_side: Column) -> Column:
        buckets_for_memory = F.sum(F.when(on_side, load)) / _BLOCK_SHINGLES
        side_size = F.count_if(on_side)
        other_size = F.count_if(~on_side)
        bucket_size = F.greatest(
            F.least(other_size, side_size / _BALANCING_BLOCKS),
            F.lit(_LEAST_BLOCK_NODES),
        )
        return F.ceil(F.greatest(buckets_for_memory, side_size / bucket_size))

    buckets_per_side = F.array(count_buckets(side == 0), count_buckets(side == 1))
    bucket_counts = members.groupBy("contest").agg(buckets_per_side.alias("blocks"))
    bucket = F.pmod(F.xxhash64("node"), num_buckets[side])
    other_bucket = F.col("other")
    tile_id = F.xxhash64(
        "contest",
        F.array(bucket, other_bucket)[side],
        F.array(other_bucket, bucket)[side],
    )
    tiles = (
        members.join(broadcast_if_small(bucket_counts), "contest")
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_buckets[1 - side] - 1)))
        .select(tile_id.alias("tile"), side, "family", "node")
    )
    grouped = tiles.join(shingle_sets, "node").groupBy("tile")
    return grouped.applyInArrow(
        match_tile, "left_id long, right_id long, right_node long"
    )
