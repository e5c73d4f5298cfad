"""Deterministic k-means that is independent of row order and partitioning.

MLlib's k-means initialization samples per partition, so rewriting a table changes its clusters.
This module initializes with k-means|| (Bahmani et al., VLDB 2012), randomized by hashing the row
key. Each sampling round and Lloyd iteration is one scan over all rows with a small result.
"""

import logging
from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    count_if,
    element_at,
    lit,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

from threadlens.functions.binding import evaluate_once
from threadlens.storage.shipping import ship_library

log = logging.getLogger(__name__)

# Minimum number of k-means|| sampling rounds, and rows sampled per cluster in each round.
SAMPLING_ROUNDS = 3
OVERSAMPLING = 40
# Number of k-means++ restarts on the sampled candidates, and iterations per restart.
INIT_RESTARTS = 10
INIT_ITERATIONS = 25
MAX_ITERATIONS = 300


def assign_clusters(
    points: DataFrame,
    key_col: str,
    feature_cols: Sequence[str],
    k: int,
    seed: int = 0,
    convergence_threshold: float = 0.995,
    max_passes: int = MAX_ITERATIONS,
) -> DataFrame:
    """Add a 1-based ``cluster_no`` and the ``distance`` to the mean of the row's cluster.

    Features must be finite. Stops once the fraction of unchanged assignments reaches
    ``convergence_threshold``, or with a warning after ``max_passes``. An empty cluster is reseeded
    at the row farthest from its nearest centroid, so there are fewer than ``k`` clusters only if
    there are fewer than ``k`` distinct points.
    """
    ship_library(points.sparkSession)
    centroids = _init_centroids(points, key_col, feature_cols, k, seed)
    means, sizes, _ = _run_lloyd_iteration(points, feature_cols, centroids)
    for _ in range(max_passes):
        if sizes.any() and not sizes.all():
            sq_dist = _nearest_centroid(feature_cols, means[sizes > 0]).gap
            means[sizes.argmin()] = (
                points.orderBy(sq_dist.desc(), key_col).select(*feature_cols).first()
            )
        next_means, next_sizes, num_unchanged = _run_lloyd_iteration(
            points, feature_cols, means, before=centroids
        )
        if not sizes.any() or (
            sizes.all() and num_unchanged >= convergence_threshold * sizes.sum()
        ):
            break
        centroids, means, sizes = means, next_means, next_sizes
    else:
        log.warning("k-means had not settled after %d passes", max_passes)
    diffs = [
        col(name) - element_at(lit(feature_means), col("cluster_no"))
        for name, feature_means in zip(feature_cols, means.T.tolist(), strict=True)
    ]
    cluster_no = evaluate_once(
        _nearest_centroid(feature_cols, centroids).number + 1, "cluster_no"
    )
    return points.select("*", cluster_no).withColumn(
        "distance", sqrt(sum(diff * diff for diff in diffs))
    )


def _partial_squared_distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the squared distance from each row to each centroid, minus the row's squared norm."""
    return np.square(centroids).sum(axis=1) - 2 * np.einsum(
        "rf,cf->rc", rows, centroids
    )


def _nearest_centroid(feature_cols: Sequence[str], centroids: np.ndarray) -> Column:
    """Return the nearest centroid's 0-based index (``number``) and squared distance (``gap``)."""

    @arrow_udf("struct<number: int, gap: double>")
    def find_nearest_centroid(vectors: pa.Array) -> pa.Array:
        rows = vectors.flatten().to_numpy().reshape(-1, centroids.shape[1])
        indices = (
            _partial_squared_distances(rows, centroids).argmin(axis=1).astype(np.int32)
        )
        sq_dists = np.square(rows - centroids[indices]).sum(axis=1)
        return pa.StructArray.from_arrays([indices, sq_dists], ["number", "gap"])

    return find_nearest_centroid(array(*feature_cols))


def _run_lloyd_iteration(
    points: DataFrame,
    feature_cols: Sequence[str],
    centroids: np.ndarray,
    before: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Assign each row to its nearest centroid and aggregate per cluster.

    Returns the cluster means, the cluster sizes, and the number of rows whose assignment is the
    same as under the previous centroids, ``before``.
    """
    assignment = _nearest_centroid(feature_cols, centroids).number
    prev_assignment = (
        assignment if before is None else _nearest_centroid(feature_cols, before).number
    )
    cluster_stats = (
        points.select(
            *feature_cols, assignment.alias("now"), prev_assignment.alias("earlier")
        )
        .groupBy("now")
        .agg(
            array(*[avg(name) for name in feature_cols]).alias("mean"),
            F.count("*").alias("size"),
            count_if(col("now") == col("earlier")).alias("stayed"),
        )
        .collect()
    )
    means = centroids.copy()
    sizes = np.zeros(len(centroids), np.int64)
    for row in cluster_stats:
        # Round away floating-point differences caused by the order of partial sums.
        means[row.now], sizes[row.now] = np.round(row.mean, 10), row.size
    return means, sizes, sum(row.stayed for row in cluster_stats)


def _init_centroids(
    points: DataFrame, key_col: str, feature_cols: Sequence[str], k: int, seed: int
) -> np.ndarray:
    """Sample candidates weighted by squared distance to earlier ones, then cluster them."""
    candidates = np.zeros((0, len(feature_cols)))
    for round_no in count(1):
        sq_dist = (
            _nearest_centroid(feature_cols, candidates).gap
            if len(candidates)
            else lit(1.0)
        )
        hash_bits = shiftrightunsigned(xxhash64(key_col, lit(seed), lit(round_no)), 12)
        priority = col("gap") / -F.log((hash_bits + 0.5) / 2.0**52)
        eligible = points.select("*", evaluate_once(sq_dist, "gap")).filter(
            col("gap") > 0
        )
        sampled = (
            eligible.orderBy(priority.desc(), key_col)
            .select(*feature_cols)
            .take(OVERSAMPLING * k)
        )
        candidates = np.unique(np.vstack([candidates, *sampled]), axis=0)
        if not sampled or (round_no >= SAMPLING_ROUNDS and len(candidates) >= k):
            break
    if not len(candidates):
        return np.zeros((1, len(feature_cols)))
    means, sizes, _ = _run_lloyd_iteration(points, feature_cols, candidates)
    return _merged(means[sizes > 0], sizes[sizes > 0], k, np.random.default_rng(seed))


def _merged(
    candidates: np.ndarray, sizes: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the best centroids of several k-means++ runs on candidates weighted by ``sizes``."""

    def find_nearest(centroids: np.ndarray) -> np.ndarray:
        return _partial_squared_distances(candidates, centroids).argmin(axis=1)

    def compute_costs(centroids: np.ndarray) -> np.ndarray:
        return sizes * np.square(candidates - centroids[find_nearest(centroids)]).sum(
            axis=1
        )

    def run_kmeans() -> np.ndarray:
        centroids = rng.choice(candidates, 1, p=sizes / sizes.sum())
        while len(centroids) < k and (costs := compute_costs(centroids)).any():
            centroids = np.vstack(
                [centroids, rng.choice(candidates, p=costs / costs.sum())]
            )
        for _ in range(INIT_ITERATIONS):
            weights = sizes * (
                find_nearest(centroids) == np.arange(len(centroids))[:, None]
            )
            non_empty = weights.any(axis=1)
            centroids[non_empty] = (
                weights[non_empty]
                @ candidates
                / weights[non_empty].sum(axis=1, keepdims=True)
            )
        return centroids

    return min(
        (run_kmeans() for _ in range(INIT_RESTARTS)),
        key=lambda centroids: compute_costs(centroids).sum(),
    )
