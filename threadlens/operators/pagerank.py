"""Weighted PageRank, solved to a given tolerance.

Dangling nodes (those with no outgoing edges) distribute their rank uniformly, like the teleport
term. Ranks are therefore proportional to the solution of ``x = 1 + A x``, where ``A`` propagates
``damping`` times a node's value along its edges. This form needs no global sum between hops, so
several hops run as one Spark query, and only node values are shuffled, not the edges.

Each iteration propagates the residual ``1 + A x - x`` over a few hops, then adds to ``x`` the
linear combination of those hops that minimizes the residual. This is restarted GMRES (Saad and
Schultz, 1986); on forum graphs it needs a third as many hops as fixed-point iteration. An iteration
falls back to the fixed-point update when that does better, so the residual always decreases.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    lit,
    posexplode,
    zeroifnull,
)

from threadlens.operators.sizing import may_broadcast
from threadlens.operators.skew import HotKeys, Salting
from threadlens.storage.scratch import cached, materialize

HOPS_PER_ITERATION = 8

_HOP_COLUMNS = [f"hop_{hop}" for hop in range(HOPS_PER_ITERATION + 1)]
_UNIFORM_WEIGHTS = [1.0] * HOPS_PER_ITERATION


def pagerank(
    edges_df: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    salting: Salting | None = None,
) -> DataFrame:
    """Return ``(node, weight_in, weight_out, rank)`` for edges ``(source, target, weight)``.

    Ranks sum to 1, and the relative error of each one is at most about ``2 * tolerance``.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "PageRank needs a damping from 0 to below 1, and a positive tolerance"
        )
    edges_df = materialize(
        edges_df.select(col("source").alias("node"), "target", "weight")
    )
    nodes_df = _compute_node_weights(edges_df)
    hubs = HotKeys.find(edges_df, "node", salting)
    transitions_df = materialize(_build_transitions(edges_df, nodes_df, hubs, damping))
    state_df = transitions_df.filter("share IS NULL").select("node", lit(0.0), lit(1.0))
    with _prepare_transition_join(transitions_df, hubs) as join_transitions:
        max_residual = 1.0
        while max_residual > tolerance:
            hops_df = state_df.toDF("node", "value", _HOP_COLUMNS[0])
            for hop in range(1, HOPS_PER_ITERATION + 1):
                hops_df = _propagate_hop(join_transitions(hops_df), hop)
            state_df, value_sum, max_residual = _update_ranks(materialize(hops_df))
    return nodes_df.join(
        state_df.select("node", (col("value") / value_sum).alias("rank")), "node"
    )


def _compute_node_weights(edges_df: DataFrame) -> DataFrame:
    endpoints_df = edges_df.select(
        "weight", posexplode(array("node", "target")).alias("is_target", "node")
    )
    return endpoints_df.groupBy("node").agg(
        F.sum(col("weight") * col("is_target")).alias("weight_in"),
        F.sum(col("weight") * (1 - col("is_target"))).alias("weight_out"),
    )


def _build_transitions(
    edges_df: DataFrame, nodes_df: DataFrame, hubs: HotKeys, damping: float
) -> DataFrame:
    """Return each edge with its damped transition probability, ``share``.

    Every node also gets a self-loop with a null ``share`` that carries its earlier hops forward.
    """
    weighted_edges_df = hubs.split(edges_df, "target").join(
        hubs.copy(nodes_df), hubs.join_keys
    )
    transition_prob = (damping * col("weight") / col("weight_out")).alias("share")
    self_loops_df = nodes_df.select("node", "node", lit(None))
    return weighted_edges_df.select("node", "target", transition_prob).union(
        self_loops_df
    )


@contextmanager
def _prepare_transition_join(
    routes: DataFrame, hubs: HotKeys
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins node values to the transition table ``routes``.

    A small table is broadcast. A large one is partitioned, sorted and cached once to avoid
    reshuffling it on every hop.
    """
    if may_broadcast(routes.count()):
        yield lambda values_df: values_df.join(broadcast(routes), "node")
        return
    join_keys = hubs.join_keys
    partitioned_df = (
        hubs.split(routes, "target")
        .repartition(*join_keys)
        .sortWithinPartitions(*join_keys)
    )
    with cached(partitioned_df):
        # Spark only uses a cache's partitioning and sort order once the cache is materialized.
        partitioned_df.count()
        yield lambda values_df: partitioned_df.join(hubs.copy(values_df), join_keys)


def _propagate_hop(joined_df: DataFrame, hop: int) -> DataFrame:
    """Sum each node's incoming contributions as the next hop, keeping its value and prior hops."""
    sum_exprs = [
        f"sum(if(share IS NULL, {name}, 0D)) AS {name}"
        for name in ["value", *_HOP_COLUMNS[:hop]]
    ]
    sum_exprs.append(
        f"coalesce(sum(share * {_HOP_COLUMNS[hop - 1]}), 0D) AS {_HOP_COLUMNS[hop]}"
    )
    return joined_df.groupBy(expr("target AS node")).agg(*map(expr, sum_exprs))


def _weighted_hop_sum(weights: list[float]) -> Column:
    return expr(
        " + ".join(
            f"({weight!r}D) * {hop_col}"
            for weight, hop_col in zip(weights, _HOP_COLUMNS)
        )
    )


def _solve_hop_weights(hops_df: DataFrame) -> list[float]:
    """Solve for the hop weights that minimize the squared residual."""
    upper_indices = np.triu_indices(len(_HOP_COLUMNS))
    # Adding hop k to the values subtracts (hop_k - hop_{k+1}) from the residual.
    vectors = [
        f"({hop_col} - {next_col})"
        for hop_col, next_col in zip(
            _HOP_COLUMNS, [*_HOP_COLUMNS[1:], "0"], strict=True
        )
    ]
    dot_products = [
        expr(f"sum({vectors[i]} * {vectors[j]})") for i, j in zip(*upper_indices)
    ]
    gram = np.zeros((len(vectors), len(vectors)))
    gram[upper_indices] = gram.T[upper_indices] = [
        product or 0.0 for product in hops_df.agg(*dot_products).first()
    ]
    norms = np.sqrt(np.diag(gram)[:-1])
    norms[norms == 0] = 1.0
    scaled_gram = gram[:-1, :-1] / np.outer(norms, norms)
    return (
        1 + np.linalg.lstsq(scaled_gram, gram[:-1, -1] / norms, rcond=1e-15)[0] / norms
    ).tolist()


def _update_ranks(hops_df: DataFrame) -> tuple[DataFrame, float, float]:
    """Return the next ``(node, value, residual)``, its value sum and its max absolute residual."""
    candidates = []
    for weights in (_solve_hop_weights(hops_df), _UNIFORM_WEIGHTS):
        residual_weights = [
            prev - curr
            for prev, curr in zip([1.0, *weights], [*weights, 0.0], strict=True)
        ]
        candidates.append(
            (
                col("value") + _weighted_hop_sum(weights),
                _weighted_hop_sum(residual_weights),
            )
        )
    metric_exprs = [
        array(
            *map(
                zeroifnull,
                (F.sum(F.abs(residual)), F.sum(value), F.max(F.abs(residual))),
            )
        )
        for value, residual in candidates
    ]
    candidate_metrics = list(hops_df.agg(*metric_exprs).first())
    _, value_sum, max_residual = best_metrics = min(candidate_metrics)
    value, residual = candidates[candidate_metrics.index(best_metrics)]
    return (
        hops_df.select("node", value.alias("value"), residual.alias("residual")),
        value_sum,
        max_residual,
    )
