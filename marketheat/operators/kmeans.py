"""k-means over points in the unit cube, with results independent of row order and partitioning.

MLlib's KMeans does not accept initial centers, initializes differently when the partitioning
changes, and would rescan the data for each restart. Here every random draw is a hash of the point,
and all restarts share each pass over the data. Two techniques reduce the number of passes:

- Initialization oversamples (Bahmani et al., *Scalable K-Means++*, 2012). Two passes sample many
  candidates, a third weights them by point count, and every restart is initialized from them.
- A point keeps its cluster while the centers move less than its *margin*, the gap between the
  distances to its two nearest centers (Hamerly, *Making k-means Even Faster*, 2010). Besides the
  cluster totals, a pass returns a bounded sample of low-margin points for further local iterations.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketheat.functions.columns import quoted
from marketheat.runtime import register_module_by_value

register_module_by_value(__name__)

MAX_ITERATIONS = 300
_SEEDING_PASSES, _CANDIDATES_PER_CENTER = 2, 24
# Maximum fraction and number of points that a pass returns as boundary points per set of centers.
_BORDER_SHARE, _MOST_BORDER_POINTS = 0.25, 2048
# Task results are merged with a shuffle before collecting if their total size could exceed this.
_MOST_COLLECTED_BYTES = 16 * 2**20
# A restart has converged once a center update reduces the cost by less than this fraction.
_TOLERANCE = 1e-7
# Relative tolerance for equality, so that summation order does not affect the result.
_CENTER_RTOL = 1e-11

# Keys with one row of statistics each, and a function that builds them from points and draws.
_KeyedRows = tuple[np.ndarray, np.ndarray]
_KeyFunction = Callable[[np.ndarray, np.ndarray], _KeyedRows]


class Clustering(NamedTuple):
    """The mean and size of each cluster after assigning the points to ``centers``.

    ``cost`` is the sum of squared distances to the centers. An empty cluster's mean is its center.
    """

    centers: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    cost: float

    @property
    def gain(self) -> float:
        """The cost reduction from moving the centers to their cluster means."""
        return self.sizes @ ((self.means - self.centers) ** 2).sum(axis=1)


class _PassResult(NamedTuple):
    """The clustering ``found`` by a full pass, plus sampled boundary points and their ``weights``.

    ``border`` holds every point whose margin is below ``reach``, and a weighted sample of the rest.
    """

    found: Clustering
    border: np.ndarray
    weights: np.ndarray
    reach: float


def squared_distances(feature_cols: Sequence[str], centers: np.ndarray) -> Column:
    """Return an array column of the squared distances from each row's point to every center."""

    def squared_distance(center: np.ndarray) -> Column:
        diffs = (
            f"({quoted(name)} - {x!r}D)"
            for name, x in zip(feature_cols, center.tolist())
        )
        return F.expr(" + ".join(f"{diff} * {diff}" for diff in diffs))

    return F.array(*map(squared_distance, centers))


def nearest_center(feature_cols: Sequence[str], centers: np.ndarray) -> Column:
    """Return the index of the center nearest to each row's point; ties go to the lowest index."""
    distances = squared_distances(feature_cols, centers)
    return F.array_position(distances, F.array_min(distances)) - 1


def fit_centers(
    points_df: DataFrame, counts: Sequence[int], starts: int, seed: int
) -> list[np.ndarray]:
    """Return the centers of the lowest-cost of ``starts`` restarts, for each k in ``counts``.

    Every column of ``points_df`` is a feature scaled to [0, 1]. Fewer centers are returned if there
    are fewer distinct points than clusters.
    """
    with _cache_with_random_draws(points_df, seed) as cached_df:
        candidates = _oversample(cached_df, _CANDIDATES_PER_CENTER * max(counts))
        if not len(candidates):
            return [candidates for _ in counts]
        coreset = _assign_points(cached_df, candidates)
        rng = np.random.default_rng(seed)
        inits = [
            _init_kmeans_plus_plus(coreset, max(counts), child)
            for child in rng.spawn(starts)
        ]
        center_sets = [
            _run_local_lloyd(coreset, init[:k]) for k in counts for init in inits
        ]
        border = int(min(_BORDER_SHARE * coreset.sizes.sum(), _MOST_BORDER_POINTS))
        converged = _run_distributed_lloyd(cached_df, center_sets, border)
    return [runs[_argmin_cost(runs)].means for runs in batched(converged, starts)]


def refine_centers(points_df: DataFrame, centers: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm from the given centers until the assignments stop changing.

    Apply ``nearest_center`` to the returned centers to get the final assignment.
    """
    with _cache_with_random_draws(points_df, seed=0) as cached_df:
        for _ in range(MAX_ITERATIONS):
            clustering = _assign_points(cached_df, centers)
            if np.allclose(clustering.means, centers, rtol=_CENTER_RTOL, atol=0):
                break
            centers = clustering.means
    return clustering.centers


@contextmanager
def _cache_with_random_draws(points_df: DataFrame, seed: int) -> Iterator[DataFrame]:
    # Hash in single precision, so the summation order of upstream means does not change the hash.
    point_hash = F.xxhash64(
        F.lit(seed), *(F.col(name).cast("float") for name in points_df.columns)
    )
    cached_df = points_df.select("*", point_hash.alias("draw")).persist()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


def _oversample(points_df: DataFrame, count: int) -> np.ndarray:
    """Sample ``count`` distinct points per pass, weighted by squared distance to earlier ones."""
    candidates = np.empty((0, len(points_df.columns) - 1))
    for i in range(_SEEDING_PASSES):
        [(_, stats)] = _gather(
            points_df,
            [partial(_key_for_weighted_sampling, candidates)],
            count,
            salt=i + 1,
        )
        candidates = np.vstack([candidates, stats[:, :-2] / stats[:, [-2]]])
    return candidates


def _init_kmeans_plus_plus(
    coreset: Clustering, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Run k-means++ (Arthur and Vassilvitskii, 2007) on the coreset's means, weighted by size."""
    centers, weights = [], coreset.sizes
    while len(centers) < count and weights.any():
        centers.append(rng.choice(coreset.means, p=weights / weights.sum()))
        weights = coreset.sizes * _distances(coreset.means, np.array(centers)).min(
            axis=0
        )
    return np.array(centers)


def _run_local_lloyd(coreset: Clustering, centers: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm on the driver, treating each coreset cluster as one weighted point."""
    initial = _build_clustering(
        centers, _sum_cluster_stats(coreset.means, coreset.sizes, centers, centers)
    )
    return _iterate_on_boundary_points(
        _PassResult(initial, coreset.means, coreset.sizes, np.inf)
    )[0].means


def _run_distributed_lloyd(
    points_df: DataFrame, center_sets: list[np.ndarray], border: int
) -> list[Clustering]:
    """Run Lloyd's algorithm for all sets of centers, sharing each pass over the data.

    Local iterations beyond a pass's ``reach`` rely on a sample, so the next pass evaluates their
    result alongside the standard Lloyd update, and the restart continues from the lower-cost one.
    """
    runs, pending = {}, {
        restart: [centers] for restart, centers in enumerate(center_sets)
    }
    for _ in range(MAX_ITERATIONS):
        results = iter(
            _run_pass(
                points_df,
                [centers for group in pending.values() for centers in group],
                border,
            )
        )
        evaluated, pending = {
            restart: [next(results) for _ in group]
            for restart, group in pending.items()
        }, {}
        for restart, group in evaluated.items():
            best = group[_argmin_cost([result.found for result in group])]
            refined, is_exact = _iterate_on_boundary_points(best)
            runs[restart] = refined if is_exact else best.found
            if not is_exact and not _has_converged(best.found):
                pending[restart] = [best.found.means, refined.means]
        if not pending:
            break
    return list(runs.values())


def _iterate_on_boundary_points(pass_result: _PassResult) -> tuple[Clustering, bool]:
    """Iterate by reassigning only boundary points; return the clustering and whether it is exact.

    It is exact if the centers converge within ``reach``, as no other point can then change cluster.
    """
    initial, boundary_points, weights, margin_threshold = pass_result
    totals = np.column_stack(
        [initial.means * initial.sizes[:, None], initial.sizes, 0 * initial.sizes]
    )
    totals[0, -1] = initial.cost
    prev_stats = _sum_cluster_stats(
        boundary_points, weights, initial.centers, initial.centers
    )
    interior_stats, run = totals - prev_stats, initial
    for _ in range(MAX_ITERATIONS):
        new_stats = _sum_cluster_stats(
            boundary_points, weights, run.means, initial.centers
        )
        if np.array_equal(new_stats, prev_stats):
            center_shifts = np.linalg.norm(run.means - initial.centers, axis=1)
            return run, np.sort(center_shifts)[-2:].sum() < margin_threshold
        if (interior_stats + new_stats)[:, -2].min() < 0.5:
            break
        run = _build_clustering(initial.centers, interior_stats + new_stats)
        prev_stats = new_stats
    return run, False


def _has_converged(run: Clustering) -> bool:
    return run.gain <= _TOLERANCE * run.cost or np.allclose(
        run.means, run.centers, _CENTER_RTOL, 0
    )


def _argmin_cost(runs: Sequence[Clustering]) -> int:
    """Return the index of the first run with the lowest within-cluster sum of squares."""
    min_cost = min(run.cost - run.gain for run in runs)
    return [
        run.cost - run.gain <= min_cost + _CENTER_RTOL * run.cost for run in runs
    ].index(True)


def _assign_points(points_df: DataFrame, centers: np.ndarray) -> Clustering:
    """Assign every point to its nearest center in one pass."""
    return _run_pass(points_df, [centers], border=0)[0].found


def _run_pass(
    points_df: DataFrame, center_sets: list[np.ndarray], border: int
) -> list[_PassResult]:
    """Evaluate every set of centers in one pass, sampling up to ``border`` boundary points each."""
    max_keys = max(map(len, center_sets)) + border + 1
    aggregates = _gather(
        points_df,
        [partial(_key_by_cluster_and_margin, centers) for centers in center_sets],
        max_keys,
    )
    results = []
    for centers, (keys, stats) in zip(center_sets, aggregates):
        totals = np.zeros((len(centers), stats.shape[1]))
        offset = keys.searchsorted(0)
        totals[keys[:offset].astype(int)] = stats[:offset]
        margin_threshold = (
            keys[offset + border] if len(keys) > offset + border else np.inf
        )
        sampled = stats[offset : offset + border]
        boundary_points = sampled[:, :-2] / sampled[:, [-2]]
        point_counts = sampled[:, -2]
        weights = point_counts * np.maximum(
            _compute_margins(_distances(boundary_points, centers)) / margin_threshold, 1
        )
        results.append(
            _PassResult(
                _build_clustering(centers, totals),
                boundary_points,
                weights,
                margin_threshold,
            )
        )
    return results


def _gather(
    points_df: DataFrame,
    key_funcs: Sequence[_KeyFunction],
    max_keys: int,
    salt: int = 0,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Collect each key function's ``max_keys`` smallest keys and their summed stats in one pass."""
    multiplier = np.random.default_rng(salt).integers(2**63, dtype=np.uint64) * 2 + 1
    width = len(points_df.columns) + 2
    schema = "keying long, rows array<double>"

    def key_points(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            *features, hashes = map(np.asarray, batch.columns)
            draws = ((hashes.view(np.uint64) * multiplier >> 12) + 0.5) / 2**52
            for func_id, key_func in enumerate(key_funcs):
                yield func_id, np.column_stack(key_func(np.array(features).T, draws))

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            for func_id, rows in zip(batch["keying"].to_pylist(), batch["rows"]):
                yield func_id, rows.values.to_numpy().reshape(-1, width)

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _reduce_smallest_keys(unpack(batches), max_keys)

    partials_df = points_df.mapInArrow(
        lambda batches: _reduce_smallest_keys(key_points(batches), max_keys), schema
    )
    if (
        points_df.rdd.getNumPartitions() * len(key_funcs) * max_keys * width * 8
        > _MOST_COLLECTED_BYTES
    ):
        partials_df = partials_df.repartition("keying").mapInArrow(merge, schema)
    merged = dict(unpack(merge(partials_df.toArrow().to_batches())))
    results = (
        merged.get(func_id, np.zeros((0, width))) for func_id in range(len(key_funcs))
    )
    return [(rows[:, 0], rows[:, 1:]) for rows in results]


def _reduce_smallest_keys(
    chunks: Iterable[tuple[int, np.ndarray]], max_keys: int
) -> Iterator[pa.RecordBatch]:
    """Sum each key function's rows by key (first column), keeping the ``max_keys`` smallest."""
    acc = {}
    for func_id, rows in chunks:
        rows = np.vstack([acc[func_id], rows]) if func_id in acc else rows
        keys, groups = np.unique(rows[:, 0], return_inverse=True)
        sums = (np.bincount(groups, column)[:max_keys] for column in rows.T[1:])
        acc[func_id] = np.column_stack([keys[:max_keys], *sums])
    if acc:
        yield pa.record_batch(
            {"keying": list(acc), "rows": list(map(np.ravel, acc.values()))}
        )


def _key_for_weighted_sampling(
    candidates: np.ndarray, points: np.ndarray, draws: np.ndarray
) -> _KeyedRows:
    """Key each point by an exponential draw divided by its cost; the smallest keys are sampled."""
    costs = (
        _distances(points, candidates).min(axis=0)
        if len(candidates)
        else np.ones(len(points))
    )
    points, draws, costs = (values[costs > 0] for values in (points, draws, costs))
    return -np.log(draws) / costs, _build_point_stats(points, costs)


def _key_by_cluster_and_margin(
    centers: np.ndarray, points: np.ndarray, draws: np.ndarray
) -> _KeyedRows:
    """Key each point twice: by its cluster as a negative index, and by its margin times a draw.

    The smallest keys then cover all clusters, plus a priority sample that favours small margins.
    """
    distances = _distances(points, centers)
    keys = [
        distances.argmin(axis=0) - len(centers),
        _compute_margins(distances) * draws,
    ]
    return np.concatenate(keys), np.tile(
        _build_point_stats(points, distances.min(axis=0)), (2, 1)
    )


def _sum_cluster_stats(
    points: np.ndarray,
    weights: np.ndarray,
    label_centers: np.ndarray,
    cost_centers: np.ndarray,
) -> np.ndarray:
    """Sum weighted stats per cluster of ``label_centers``, measuring cost to ``cost_centers``."""
    labels = _distances(points, label_centers).argmin(axis=0)
    stats = _build_point_stats(
        points, ((points - cost_centers[labels]) ** 2).sum(axis=1)
    )
    return (labels == np.arange(len(cost_centers))[:, None]) * weights @ stats


def _build_point_stats(points: np.ndarray, costs: np.ndarray) -> np.ndarray:
    return np.column_stack([points, np.ones(len(points)), costs])


def _build_clustering(centers: np.ndarray, totals: np.ndarray) -> Clustering:
    sums, sizes = totals[:, :-2], totals[:, [-2]]
    means = np.divide(sums, sizes, out=centers.astype(float), where=sizes > 0)
    return Clustering(centers, means, sizes[:, 0], totals[:, -1].sum())


def _distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return squared distances, one row per center, summed in ``squared_distances`` order."""
    return sum((x - c[:, None]) ** 2 for x, c in zip(points.T, centers.T))


def _compute_margins(distances: np.ndarray) -> np.ndarray:
    """Return each point's margin plus an epsilon, so points on a boundary keep distinct keys."""
    nearest = np.sqrt(np.sort(distances, axis=0)[:2])
    return nearest[-1] - nearest[0] + 1e-200
