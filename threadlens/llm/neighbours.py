"""Exact top-k inner-product search with M-trees.

See Ciaccia, Patella and Zezula, "M-tree: An Efficient Access Method for Similarity Search in Metric
Spaces", VLDB 1997. The inner product is not a metric, so vectors are augmented with one coordinate
that equalizes their norms (Bachrach et al., RecSys 2014). The nearest neighbour then has the
highest score.

Vectors and queries are hash-partitioned into blocks of bounded size. Each task builds a tree from
one block of vectors and runs one block of queries against it. Results are then merged per query.
"""

import heapq
import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from threadlens.operators.ranking import top_per_group
from threadlens.storage.scratch import materialize_as_parquet
from threadlens.storage.shipping import ship_library

BLOCK_VECTORS = 8192
BLOCK_QUERIES = 8192
LEAF_ENTRIES = 256
ROUTING_ENTRIES = 16
# Bounds are relaxed by this fraction of the largest possible distance. That far exceeds the
# floating-point error in the distances, so rounding never prunes a true neighbour.
_PRUNING_TOLERANCE = 1e-6


def quantise(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``(vec_id, vector)``, mapping each component x of ``embedding`` to floor(scale * x).

    A row is dropped if its id or vector is null, or a component is null, not finite or too large
    for a long.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    is_valid = forall(scaled, lambda x: coalesce(F.abs(x) < 2.0**63, lit(False)))
    return embeddings.filter(col("vec_id").isNotNull() & is_valid).select(
        col("vec_id").cast("long").alias("vec_id"),
        transform(scaled, lambda x: floor(x)).alias("vector"),
    )


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    block_vectors: int = BLOCK_VECTORS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's ``k`` highest inner products.

    Both inputs use the output schema of ``quantise``, and scores must fit in a long. Ranks start at
    1, a query never matches its own id, and ties are broken by the smaller id. Shorter vectors are
    zero-padded, and duplicate rows count once. If there are fewer than ``k`` other vectors, all are
    returned. Other columns are ignored, and the result is empty if either input is empty.
    """
    ship_library(vectors.sparkSession)
    vectors, n_vector_blocks = _assign_blocks(vectors, "vector_block", block_vectors)
    queries, n_query_blocks = _assign_blocks(queries, "query_block", block_queries)

    def search_block(vector_table, query_table):
        results = [np.zeros((3, 0), np.int64)]
        if len(vector_table) and len(query_table):
            points = _to_matrix(
                pa.chunked_array(
                    vector_table["vector"].chunks + query_table["vector"].chunks
                )
            )
            tree = MTree(vector_table["vec_id"].to_numpy(), points[: len(vector_table)])
            for query_id, query in zip(
                query_table["vec_id"].to_pylist(), points[len(vector_table) :]
            ):
                ids, scores = tree.search(query, k, skip_id=query_id)
                results.append(np.stack([np.full(len(ids), query_id), ids, scores]))
        return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])

    block_keys = ("vector_block", "query_block")
    candidates = (
        vectors.withColumn("query_block", _explode_block_ids(n_query_blocks))
        .groupBy(*block_keys)
        .cogroup(
            queries.withColumn(
                "vector_block", _explode_block_ids(n_vector_blocks)
            ).groupBy(*block_keys)
        )
        .applyInArrow(search_block, "query_id long, vec_id long, score long")
    )
    top_k = top_per_group(
        candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _assign_blocks(
    df: DataFrame, block_col: str, block_size: int
) -> tuple[DataFrame, int]:
    df = materialize_as_parquet(df.select("vec_id", "vector").dropna().distinct())
    n_blocks = max(math.ceil(df.count() / block_size), 1)
    return (
        df.withColumn(block_col, pmod(xxhash64("vec_id", "vector"), lit(n_blocks))),
        n_blocks,
    )


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(n_blocks - 1)))


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


@dataclass(frozen=True)
class _Page:
    """An M-tree node, holding its entries and their distances to the parent routing entry.

    In an internal node, each entry also has a subtree that lies within its covering radius.
    """

    entries: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray | float = 0.0
    below: tuple["_Page", ...] = ()


class MTree:
    """A bulk-loaded M-tree over integer vectors. ``scored`` counts inner products in searches."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_entries: int = LEAF_ENTRIES
    ):
        self.ids = ids
        self.vectors = vectors
        self.leaf_entries = leaf_entries
        self.scored = 0
        squared_norms = np.square(vectors, dtype=np.float64).sum(axis=1)
        self.square_norm = squared_norms.max()
        self.points = np.column_stack(
            [vectors, np.sqrt(self.square_norm - squared_norms)]
        )
        # The root's parent is the origin, which is equidistant from all points.
        origin_distances = np.full(len(ids), math.sqrt(self.square_norm))
        self.root = self._load(
            np.argsort(ids), origin_distances, np.random.default_rng(0)
        )

    def _load(
        self,
        members: np.ndarray,
        parent_distances: np.ndarray,
        rng: np.random.Generator,
    ) -> _Page:
        """Build a subtree by sampling routing entries and assigning each member to the nearest."""
        if len(members) <= self.leaf_entries:
            return _Page(members, parent_distances)
        fanout = min(
            ROUTING_ENTRIES, len(members) // self.leaf_entries + 1, len(members)
        )
        pivots = rng.choice(len(members), fanout, replace=False)
        products = self.points[members] @ self.points[members[pivots]].T
        distances = np.sqrt(np.maximum(2 * (self.square_norm - products), 0))
        nearest = distances.argmin(axis=1)
        if np.bincount(nearest).max() > 0.9 * len(members):
            # Duplicate vectors cannot be separated by distance, so split them evenly across nodes.
            nearest[np.argsort(distances[:, 0])] = (
                np.arange(len(members)) * fanout // len(members)
            )
        non_empty = np.unique(nearest)
        partitions = [
            (members[nearest == i], distances[nearest == i, i]) for i in non_empty
        ]
        radii = np.array([dists.max() for _, dists in partitions])
        children = tuple(
            self._load(partition, dists, rng) for partition, dists in partitions
        )
        return _Page(
            members[pivots[non_empty]],
            parent_distances[pivots[non_empty]],
            radii,
            children,
        )

    def search(
        self, query: np.ndarray, k: int, skip_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors using best-first search."""
        query_norm_sq = np.square(query, dtype=np.float64).sum()
        tolerance = _PRUNING_TOLERANCE * (
            math.sqrt(query_norm_sq) + math.sqrt(self.square_norm)
        )
        ids = scores = np.zeros(0, np.int64)

        def to_distance(products):
            return np.sqrt(
                np.maximum(query_norm_sq + self.square_norm - 2.0 * products, 0)
            )

        search_radius, tiebreaker = math.inf, count(1)
        queue = [(0.0, 0, math.sqrt(query_norm_sq), self.root)]
        while queue and queue[0][0] <= search_radius:
            _, _, dist_to_parent, node = heapq.heappop(queue)
            # Prune entries with the triangle inequality, using only precomputed distances.
            is_candidate = (
                np.abs(dist_to_parent - node.parent_distances) - node.radii
                <= search_radius
            )
            entries = node.entries[is_candidate]
            self.scored += len(entries)
            if node.below:
                distances = to_distance(self.points[entries, :-1] @ query).tolist()
                for i, dist_to_pivot in zip(np.flatnonzero(is_candidate), distances):
                    lower_bound = dist_to_pivot - node.radii[i]
                    heapq.heappush(
                        queue,
                        (lower_bound, next(tiebreaker), dist_to_pivot, node.below[i]),
                    )
                continue
            products = self.vectors[entries] @ query
            is_eligible = self.ids[entries] != skip_id
            if len(ids) == k:
                is_eligible &= products >= scores[-1]
            if is_eligible.any():
                ids = np.concatenate([ids, self.ids[entries[is_eligible]]])
                scores = np.concatenate([scores, products[is_eligible]])
                top_k = np.lexsort((ids, ~scores))[:k]
                ids, scores = ids[top_k], scores[top_k]
                search_radius = (
                    to_distance(scores[-1]) + tolerance if len(ids) == k else math.inf
                )
        return ids, scores
