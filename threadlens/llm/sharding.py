"""Co-locate linked documents in shards using balanced label propagation, in pure Spark SQL.

See Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs", WSDM 2013.
Linked documents start evenly distributed. In each iteration they propose moving to the shard with
most of their neighbours, and a quota per shard pair admits the highest-gain moves. Unlinked
documents can go anywhere at no cost, so they skip propagation and fill the remaining capacity.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from threadlens.functions.lookup import lookup
from threadlens.llm.texts import drop_null_ids, select_texts
from threadlens.operators.sieve import temp_column_name
from threadlens.operators.skew import HotKeys, salted_join
from threadlens.storage.scratch import materialize_as_parquet

# Rows are numbered in buckets of about this size, so that no task sorts a whole shard.
ROWS_PER_BUCKET = 100_000
MIN_BUCKETS = 256


def exact_duplicate_links(docs: DataFrame) -> DataFrame:
    """Link each duplicate ``doc_id`` to the lowest ``other_id`` with its text; null equals empty."""
    digest = unhex(sha2("text", 256)).alias("digest")
    digests = materialize_as_parquet(select_texts(docs).select("doc_id", digest))
    canonical_id = F.min("doc_id").alias("other_id")
    groups = digests.groupBy("digest").agg(canonical_id, F.count("*").alias("n"))
    groups = materialize_as_parquet(groups.filter(col("n") > 1))
    members = salted_join(
        digests, groups, "digest", row_id="doc_id", few_bound=groups.count()
    )
    return members.filter(col("doc_id") != col("other_id")).select("doc_id", "other_id")


def assign_shards(
    docs: DataFrame, links: DataFrame, num_shards: int, max_iterations: int = 6
) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row, replacing any existing columns with those names.

    Shard sizes differ by at most one row, and each shard's slots are contiguous from 0. ``links``
    holds ``(doc_id, other_id)`` pairs. Each iteration, up to ``max_iterations``, reduces the
    number of cross-shard links. A group larger than a shard is split.

    Links to unknown documents are ignored. Ties are broken by a hash of the ids, so the result is
    independent of input order and partitioning. If rows share a ``doc_id``, one is assigned by its
    links and the others are treated as unlinked.
    """
    if num_shards < 1:
        raise ValueError(f"there must be at least one shard, got {num_shards}")
    node_col = temp_column_name("node")
    occurrence_col = temp_column_name("repeat")
    keyed_docs = (
        drop_null_ids(docs)
        .withColumn(node_col, col("doc_id").cast("long"))
        .drop("shard", "slot")
    )
    keyed_docs = keyed_docs.withColumn(
        occurrence_col,
        row_number().over(Window.partitionBy(node_col).orderBy(node_col)),
    )
    nodes = materialize_as_parquet(
        keyed_docs.select(
            col(node_col).alias("node"), col(occurrence_col).alias("repeat")
        )
    )
    num_rows = nodes.count()
    capacity = [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]
    num_buckets = max(MIN_BUCKETS, num_rows // ROWS_PER_BUCKET)

    edges = materialize_as_parquet(_symmetric_edges(links, nodes))
    linked = _with_row_numbers(edges.select("node").distinct(), num_buckets, "place")
    labels = materialize_as_parquet(
        linked.select("node", (col("place") % num_shards).cast("int").alias("shard"))
    )
    labels, shard_sizes = _propagate_labels(
        edges, labels, capacity, num_buckets, max_iterations
    )

    labels = labels.withColumn("repeat", lit(1))
    unlinked = _with_row_numbers(
        nodes.join(labels, ["node", "repeat"], "left_anti"), num_buckets, "place"
    )
    assignments = _with_row_numbers(labels, num_buckets, "slot", ["shard"]).unionByName(
        _fill_free_slots(unlinked, capacity, shard_sizes)
    )
    assignments = assignments.withColumnsRenamed(
        {"node": node_col, "repeat": occurrence_col}
    )
    return keyed_docs.join(assignments, [node_col, occurrence_col]).drop(
        node_col, occurrence_col
    )


def _symmetric_edges(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``(node, neighbour)`` for both directions of each link between two known documents."""
    endpoints = [col(column).cast("long") for column in ("doc_id", "other_id")]
    pairs = links.select(
        least(*endpoints).alias("node"), greatest(*endpoints).alias("neighbour")
    )
    pairs = materialize_as_parquet(
        pairs.filter(col("node") != col("neighbour")).distinct()
    )
    for hot_keys in [HotKeys.find(pairs, column) for column in pairs.columns]:
        known_nodes = hot_keys.copy(nodes.select(col("node").alias(hot_keys.key)))
        other_col = "node" if hot_keys.key == "neighbour" else "neighbour"
        pairs = hot_keys.split(pairs, other_col).join(
            known_nodes, hot_keys.join_keys, "left_semi"
        )
        pairs = pairs.select("node", "neighbour")
    reverse_edge = struct(
        col("neighbour").alias("node"), col("node").alias("neighbour")
    )
    return pairs.select(inline(array(struct("node", "neighbour"), reverse_edge)))


def _propagate_labels(
    edges: DataFrame,
    labels: DataFrame,
    capacity: Sequence[int],
    num_buckets: int,
    max_iterations: int,
) -> tuple[DataFrame, Counter]:
    """Run label propagation; return the updated ``(node, shard)`` and the node count per shard."""
    hot_keys = HotKeys.find(edges, "neighbour")
    shard_sizes = Counter(dict(labels.groupBy("shard").count().collect()))
    for iteration in range(max_iterations):
        proposals = materialize_as_parquet(
            _propose_moves(edges, labels, hot_keys, iteration)
        )
        if proposals.isEmpty():
            break
        eligible_moves = materialize_as_parquet(
            _drop_conflicting_moves(proposals, edges, hot_keys)
        )
        move_counts = eligible_moves.groupBy("shard", "target").count().collect()
        free_slots = [
            limit - shard_sizes[shard] for shard, limit in enumerate(capacity)
        ]
        demand = {(source, target): count for source, target, count in move_counts}
        quotas = _compute_move_quotas(demand, free_slots)
        if not any(quotas.values()):
            break
        for (source, target), quota in quotas.items():
            shard_sizes.update({source: -quota, target: quota})
        accepted_moves = (
            eligible_moves
            if quotas == demand
            else _apply_move_quotas(eligible_moves, quotas, num_buckets)
        )
        with_targets = labels.join(
            accepted_moves.select("node", "target"), "node", "left"
        )
        labels = materialize_as_parquet(
            with_targets.select("node", coalesce("target", "shard").alias("shard"))
        )
    return labels, shard_sizes


def _join_neighbour_attributes(
    edges: DataFrame, node_attributes: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Join each edge to its neighbour's row in ``node_attributes``."""
    neighbour_attributes = hot_keys.copy(
        node_attributes.withColumnRenamed("node", "neighbour")
    )
    return hot_keys.split(edges, "node").join(neighbour_attributes, hot_keys.join_keys)


def _propose_moves(
    edges: DataFrame, labels: DataFrame, hot_keys: HotKeys, iteration: int
) -> DataFrame:
    """Return the nodes that have ``gain`` more neighbours in a ``target`` shard than in their own."""
    neighbour_labels = _join_neighbour_attributes(
        edges, labels.withColumnRenamed("shard", "target"), hot_keys
    )
    neighbour_counts = (
        neighbour_labels.groupBy("node", "target").count().join(labels, "node")
    )
    same_shard_count = F.sum(
        when(col("target") == col("shard"), col("count")).otherwise(0)
    )
    target_priority = struct("count", xxhash64("node", "target", lit(iteration)))
    best_targets = neighbour_counts.groupBy("node", "shard").agg(
        max_by("target", target_priority).alias("target"),
        (F.max("count") - same_shard_count).alias("gain"),
    )
    return best_targets.filter(col("gain") > 0).withColumn(
        "draw", xxhash64("node", lit(iteration))
    )


def _drop_conflicting_moves(
    proposals: DataFrame, edges: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Drop proposed moves whose gain could be reduced by a neighbour's higher-priority move.

    Without this, two neighbours would swap shards indefinitely.
    """
    priority = struct("gain", "draw", "node", "shard", "target")
    neighbour_moves = _join_neighbour_attributes(
        edges, proposals.select("node", priority.alias("rival")), hot_keys
    )
    by_shard_pair = neighbour_moves.groupBy("node", "rival.shard", "rival.target")
    top_neighbour_moves = by_shard_pair.agg(F.max("rival").alias("rival"))
    is_conflict = (col("rival.shard") == col("target")) | (
        col("rival.target") == col("shard")
    )
    move_pairs = proposals.join(top_neighbour_moves.select("node", "rival"), "node")
    rejected_nodes = move_pairs.filter(is_conflict & (col("rival") > priority)).select(
        "node"
    )
    return proposals.join(rejected_nodes, "node", "left_anti")


def _compute_move_quotas(
    demand: Mapping[tuple[int, int], int], free_slots: list[int]
) -> dict[tuple[int, int], int]:
    """Compute the move quota per shard pair: balanced swaps first, then as free capacity allows."""
    quotas = {
        shard_pair: min(count, demand.get(shard_pair[::-1], 0))
        for shard_pair, count in demand.items()
    }
    for source, target in sorted(demand):
        extra = min(demand[source, target] - quotas[source, target], free_slots[target])
        quotas[source, target] += extra
        free_slots[target] -= extra
        free_slots[source] += extra
    return quotas


def _apply_move_quotas(
    moves: DataFrame, quotas: Mapping[tuple[int, int], int], num_buckets: int
) -> DataFrame:
    """Keep the highest-gain moves for each shard pair, up to its quota."""
    moves = moves.withColumn("loss", -col("gain"))
    ranked = _with_row_numbers(
        moves, num_buckets, "place", ["shard", "target"], ["loss"]
    )
    quotas_by_key = {
        f"{source} {target}": quota for (source, target), quota in quotas.items()
    }
    quota = lookup(quotas_by_key, concat_ws(" ", "shard", "target"), "long")
    return ranked.filter(col("place") < quota)


def _fill_free_slots(
    unlinked: DataFrame, capacity: Sequence[int], shard_sizes: Counter
) -> DataFrame:
    """Assign numbered rows to the free slots in shard order."""
    upper_bounds = list(
        accumulate(limit - shard_sizes[shard] for shard, limit in enumerate(capacity))
    )
    slot_offsets = {
        str(shard): limit - end
        for shard, (limit, end) in enumerate(zip(capacity, upper_bounds))
    }

    def bisect_shards(low: int, high: int) -> Column:
        if low == high:
            return lit(low)
        mid = (low + high) // 2
        lower_half = when(col("place") < upper_bounds[mid], bisect_shards(low, mid))
        return lower_half.otherwise(bisect_shards(mid + 1, high))

    assigned = unlinked.withColumn("shard", bisect_shards(0, len(capacity) - 1))
    slot = col("place") + lookup(slot_offsets, col("shard").cast("string"), "long")
    return assigned.select("node", "repeat", "shard", slot.alias("slot"))


def _with_row_numbers(
    df: DataFrame,
    num_buckets: int,
    output_col: str,
    partition_cols: Sequence[str] = (),
    order_cols: Sequence[str] = (),
) -> DataFrame:
    """Number each group's rows from 0 by ``order_cols``, then in a deterministic pseudorandom order.

    Each hash bucket is numbered independently and offset by the total size of the preceding ones.
    """
    keys = [*partition_cols, *order_cols, "lot"]
    bucketed = df.withColumn("lot", pmod(xxhash64(*df.columns), lit(num_buckets)))
    running_count = F.sum("count").over(
        Window.partitionBy(*partition_cols).orderBy(*order_cols, "lot")
    )
    offsets = (
        bucketed.groupBy(*keys)
        .count()
        .select(*keys, (running_count - col("count")).alias("shift"))
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy(*keys).orderBy(*df.columns)) - 1
    )
    return bucketed.join(offsets, keys).select(
        *df.columns, (col("shift") + index_in_bucket).alias(output_col)
    )
