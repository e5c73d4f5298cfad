"""Tests for operators that split large groups, with thresholds lowered to trigger splitting."""

import random
import statistics
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from tests.support import tables
from tests.support.compare import assert_same_rows, collect_tuples
from threadlens.operators import sieve, sizing
from threadlens.operators.components import connected_components
from threadlens.operators.medians import compute_exact_medians
from threadlens.operators.pagerank import pagerank
from threadlens.operators.ranking import add_global_rank, top_per_group
from threadlens.operators.skew import Salting, salted_join
from threadlens.operators.tags import count_tag_pairs
from threadlens.plans.experts import expert_authority_rank

AGGRESSIVE_SALTING = Salting(rows_per_shard=20, sample_share=1.0, min_bytes=0)


@pytest.fixture
def many_partitions(settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    join_key = expr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN 500 ELSE nullif(id % 40, 2) END"
    )
    skewed_df = spark.range(900).select(col("id").alias("_Id"), join_key.alias("key"))
    lookup_df = spark.createDataFrame(
        [(7, "a"), (7, "b"), (5, "c"), (None, "d")], "key long, note string"
    )
    salted_df = salted_join(
        skewed_df, lookup_df, "key", how, salting=AGGRESSIVE_SALTING
    )
    assert_same_rows(
        collect_tuples(salted_df), collect_tuples(skewed_df.join(lookup_df, "key", how))
    )


@pytest.mark.parametrize(
    "row_id", ["id", "key"], ids=["different rows", "exact copies"]
)
def test_salting_spreads_hot_key_across_partitions(spark, many_partitions, row_id):
    keyed_df = spark.range(9000, numPartitions=200).withColumn(
        "key", expr("if(id % 3 = 0, 7, id)")
    )
    skewed_df = keyed_df.select(col(row_id).alias("_Id"), "key")
    lookup_df = spark.range(9000).toDF("key")

    def get_max_partition_rows(df):
        return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]

    assert get_max_partition_rows(skewed_df.join(lookup_df, "key")) > 3000
    assert (
        get_max_partition_rows(
            salted_join(skewed_df, lookup_df, "key", salting=AGGRESSIVE_SALTING)
        )
        < 1500
    )


def test_global_ranks_are_consecutive_across_partitions(spark, many_partitions):
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, 0, id * 7 % 101) AS score")
    ranked_rows = sorted(
        collect_tuples(add_global_rank(df, [desc("score"), "id"], "rank")),
        key=lambda row: (-row[1], row[0]),
    )
    assert [rank for *_, rank in ranked_rows] == list(range(1, 3001))


@pytest.mark.parametrize("limit", [3, 1500])
def test_returns_top_n_rows_per_group(spark, many_partitions, limit):
    rows = [(None if i < 2 else i % 2, i * 37 % 4001) for i in range(4000)]
    top_df = top_per_group(
        spark.createDataFrame(rows, "g int, v int"), ["g"], ["v"], limit, "rank"
    )
    expected = [
        (group, value, rank)
        for group in (None, 0, 1)
        for rank, value in enumerate(
            sorted(v for g, v in rows if g == group)[:limit], 1
        )
    ]
    assert_same_rows(collect_tuples(top_df), expected)


@pytest.mark.parametrize("max_sorted_rows", [0, 50, 10_000])
def test_medians_are_exact_for_groups_of_any_size(spark, max_sorted_rows):
    rng = random.Random(0)
    groups = {
        "wide": [rng.randint(-(10**15), 10**15) for _ in range(2001)],
        "crowded": [10**9 + rng.randint(0, 3000) for _ in range(3000)] + [0, 10**15],
        "two camps": [1] * 500 + [10**12] * 500,
        "constant": [5] * 100,
        "pair": [1, 4],
        "single": [9],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = spark.createDataFrame([*rows, ("empty", None)], "name string, wait long")
    medians = dict(
        collect_tuples(compute_exact_medians(df, "name", "wait", max_sorted_rows))
    )
    assert medians == {
        name: statistics.median(values) for name, values in groups.items()
    }


def test_counts_all_pairs_in_oversized_tag_lists(spark):
    rng = random.Random(0)
    tag_lists = [
        sorted(f"t{n}" for n in rng.sample(range(400), size))
        for size in [0, 1, 32, 33, 64, 150, 200] + [4] * 300
    ]
    pair_counts = Counter(pair for tags in tag_lists for pair in combinations(tags, 2))
    df = spark.createDataFrame(
        list(enumerate(tag_lists)), "_Id long, tags array<string>"
    )
    expected = [(*pair, count) for pair, count in pair_counts.items() if count >= 2]
    assert_same_rows(collect_tuples(count_tag_pairs(df, 2)), expected)


def test_connected_components_of_long_chains_stars_and_cycles(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(10_000), 700)
    chain = nodes[:400]
    star = nodes[400:600]
    cycle = nodes[600:]
    sorted_chain = list(range(10_000, 10_100))
    edges = [
        *zip(chain, chain[1:]),
        *zip(sorted_chain, sorted_chain[1:]),
        *[(max(star), leaf) for leaf in star],
    ]
    edges += [*zip(cycle, cycle[1:] + cycle[:1])] * 2
    components_df = connected_components(
        spark.createDataFrame(edges, "a int, b int"), "a", "b"
    )
    expected = [
        (node, min(component))
        for component in (chain, star, cycle, sorted_chain)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(collect_tuples(components_df), expected)


def reference_pagerank(weights):
    """Solve PageRank as a linear system and map each node to (in-weight, out-weight, rank)."""
    node_index = {
        node: i
        for i, node in enumerate({endpoint for edge in weights for endpoint in edge})
    }
    num_nodes = len(node_index)
    adjacency = np.zeros((num_nodes, num_nodes))
    for (source, target), weight in weights.items():
        adjacency[node_index[target], node_index[source]] = weight
    out_weights = adjacency.sum(axis=0)
    transition = np.where(
        out_weights > 0, adjacency / np.maximum(out_weights, 1), 1 / num_nodes
    )
    ranks = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition, np.full(num_nodes, 0.15 / num_nodes)
    )
    return {
        node: (adjacency[i].sum(), out_weights[i], ranks[i])
        for node, i in node_index.items()
    }


def assert_ranks(result_df, weights):
    actual = {node: tuple(values) for node, *values in collect_tuples(result_df)}
    expected = reference_pagerank(weights)
    assert actual == {
        node: pytest.approx(values, rel=2e-9, abs=0)
        for node, values in expected.items()
    }


def test_pagerank_with_hub_chain_and_cycles(spark, like_a_cluster):
    weights = Counter({(0, leaf): leaf % 3 + 1 for leaf in range(1, 200)})
    weights.update([(1, 2), (2, 1), (3, 4), (4, 5), (5, 3), (6, 0)])
    weights.update((node, node + 1) for node in range(199, 215))
    edges_df = spark.createDataFrame(
        [(*edge, weight) for edge, weight in weights.items()],
        "source int, target int, weight int",
    )
    assert_ranks(pagerank(edges_df, salting=AGGRESSIVE_SALTING), weights)


@pytest.mark.parametrize(
    "folder, may_broadcast",
    [("sample_dir", True), ("small_dir", True), ("messy_dir", False)],
)
def test_authority_matches_pagerank_of_asker_to_answerer_graph(
    spark, request, monkeypatch, folder, may_broadcast
):
    if not may_broadcast:
        monkeypatch.setattr("threadlens.operators.sizing.MAX_BROADCAST_ROWS", 0)
    folder = request.getfixturevalue(folder)
    posts = tables.read_table(folder, "forum_posts")
    askers = {
        post["_Id"]: post["_OwnerUserId"] for post in posts if post["_PostTypeId"] == 1
    }
    edges = [
        (askers.get(post["_ParentId"]), post["_OwnerUserId"])
        for post in posts
        if post["_PostTypeId"] == 2
    ]
    weights = Counter(edge for edge in edges if None not in edge and edge[0] != edge[1])
    assert_ranks(expert_authority_rank(spark, folder), weights)


@pytest.mark.parametrize("broadcast_rows, cells", [(1000, 1), (-1, 1), (-1, 64)])
def test_key_set_separates_matched_and_unmatched_rows(
    spark, monkeypatch, broadcast_rows, cells
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(sieve, "MAX_CELLS", cells)
    lookup_keys = [-(2**63), *range(0, 300, 7), 2**63 - 1]
    rows = [("x", key) for key in [None, *lookup_keys, *range(300)]]
    df = spark.createDataFrame(rows, "`a.b` string, key bigint")
    key_set = sieve.KeySet.of(
        spark.createDataFrame([(key,) for key in lookup_keys], "key bigint")
    )
    for matched_df in (key_set.keep(df), key_set.fetch(df)):
        assert_same_rows(
            collect_tuples(matched_df), [row for row in rows if row[1] in lookup_keys]
        )
    assert_same_rows(
        collect_tuples(key_set.drop(df)),
        [row for row in rows if row[1] not in lookup_keys],
    )


def test_key_set_fetch_pushes_down_filter_without_shuffling_table(spark, tmp_path):
    spark.range(10_000).selectExpr("id", "'x' AS payload").write.parquet(
        f"{tmp_path}/stored"
    )
    key_set = sieve.KeySet.of(spark.createDataFrame([(5,), (7,), (9000,)], "id bigint"))
    fetched_df = key_set.fetch(spark.read.parquet(f"{tmp_path}/stored"))
    plan = spark._jvm.PythonSQLUtils.explainString(
        fetched_df._jdf.queryExecution(), "formatted"
    )
    assert "LessThanOrEqual(id,7)" in plan and "hashpartitioning" not in plan
