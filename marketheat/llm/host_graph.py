"""Propagate trust and distrust over the web host link graph using personalised PageRank.

Based on Gyöngyi, Garcia-Molina and Pedersen, *Combating Web Spam with TrustRank* (2004), and
Krishnan and Raj, *Web Spam Detection with Anti-Trust Rank* (2006).
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketheat.llm.frames import checkpoint_and_coalesce
from marketheat.runtime import materialize

# Captures the host of an absolute or scheme-relative href. Other links stay on the same host.
_LINK_HOST_PATTERN = (
    r"""(?i)<a\s[^<>]*?(?<=\s)href\s*=\s*["']?\s*(?:https?:)?//([^/?#\s"'<>]+)"""
)
_RANK_TYPES = ["trust", "distrust"]
_STEPS_PER_CHECKPOINT = 4


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """Extract the lowercased host between the first ``://`` and ``/``, ``?`` or ``#``, or ""."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``, or "" if the URL is null or has no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract the ``source`` and ``target`` hosts of the links in each page's ``html``."""
    targets = F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK_HOST_PATTERN)))
    return pages.select(
        url_host(F.col("url")).alias("source"), F.explode(targets).alias("target")
    ).withColumn("target", lower_ascii(F.col("target")))


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` reachable from the seeds.

    ``seeds`` has the same three columns. Each host distributes a ``damping`` fraction of its trust
    evenly over its outgoing links, and of its distrust over its incoming links. Ranks are not
    normalised: a seed keeps its own weight, so thresholds are independent of graph size.
    Iteration stops when the relative growth of both totals is at most ``tolerance``.

    Links are deduplicated. Self-loops and null or empty hosts are ignored.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must lie in [0, 1) and tolerance must be positive")
    source, target = F.col("source"), F.col("target")
    cross_host_links = links.filter(
        (source != target) & (source != "") & (target != "")
    )
    edges = checkpoint_and_coalesce(cross_host_links.select(source, target).distinct())
    seed_ranks = checkpoint_and_coalesce(
        seeds.unpivot("host", _RANK_TYPES, "kind", "rank")
        .withColumn("rank", F.col("rank").cast("double"))
        .filter((F.col("rank") > 0) & (F.col("host") != ""))
    )
    ranks = (
        seed_ranks
        if edges.isEmpty()
        else _iterate_until_converged(
            seed_ranks, _compute_transition_weights(edges, damping), tolerance
        )
    )
    rank_aggs = (
        F.sum(F.when(F.col("kind") == kind, F.col("rank"))).alias(kind)
        for kind in _RANK_TYPES
    )
    return ranks.groupBy("host").agg(*rank_aggs).fillna(0)


def _iterate_until_converged(
    seed_ranks: DataFrame, transitions: DataFrame, tolerance: float
) -> DataFrame:
    ranks, totals = seed_ranks, _sum_ranks(seed_ranks)
    while True:
        for _ in range(_STEPS_PER_CHECKPOINT):
            ranks = _update_ranks(ranks, transitions, seed_ranks)
        ranks = checkpoint_and_coalesce(ranks)
        prev_totals, totals = totals, _sum_ranks(ranks)
        if all(
            total - prev_totals[kind] <= tolerance * total
            for kind, total in totals.items()
        ):
            return ranks


def _compute_transition_weights(edges: DataFrame, damping: float) -> DataFrame:
    """Compute the ``share`` of each ``kind`` of rank that a ``host`` passes to a ``receiver``."""
    source, target = F.col("source"), F.col("target")
    both_directions = F.stack(
        F.lit(2), F.lit("trust"), source, target, F.lit("distrust"), target, source
    )
    transitions = edges.select(both_directions.alias("kind", "host", "receiver"))
    weights = transitions.groupBy("kind", "host").agg(
        (damping / F.count("*")).alias("share")
    )
    # Materialize the weights so they get their own shuffle, letting Spark split skewed join keys.
    return checkpoint_and_coalesce(
        transitions.join(materialize(weights), ["kind", "host"])
    )


def _update_ranks(
    ranks: DataFrame, transitions: DataFrame, seed_ranks: DataFrame
) -> DataFrame:
    # Spark only splits skewed partitions if the ranks are reshuffled, so derive a new join key.
    keyed_ranks = ranks.select(F.concat_ws(" ", "kind", "host").alias("holder"), "rank")
    contributions = transitions.join(
        keyed_ranks, F.concat_ws(" ", "kind", "host") == F.col("holder")
    ).select(
        F.col("receiver").alias("host"),
        "kind",
        (F.col("rank") * F.col("share")).alias("rank"),
    )
    return (
        contributions.unionByName(seed_ranks)
        .groupBy("kind", "host")
        .agg(F.sum("rank").alias("rank"))
    )


def _sum_ranks(ranks: DataFrame) -> dict[str, float]:
    return dict(ranks.groupBy("kind").sum("rank").collect())
