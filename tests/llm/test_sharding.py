import random
from collections import defaultdict

from tests.llm.support import empty, make_docs_df, edge_case_rows, collect_sorted_rows
from threadlens.llm.sharding import (
    _compute_move_quotas,
    assign_shards,
    exact_duplicate_links,
)

LINKS_SCHEMA = "doc_id long, other_id long"


def validate_and_collect_shards(sharded_df, expected_ids, num_shards):
    """Assert all rows are present, shards balanced and slots contiguous; return shards by id."""
    rows = collect_sorted_rows(sharded_df, "doc_id", "shard", "slot")
    slots_by_shard = defaultdict(list)
    assert [row[0] for row in rows] == sorted(expected_ids)
    for _, shard, slot in rows:
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == len(expected_ids)
    return {doc_id: shard for doc_id, shard, _ in rows}


def cut(links, shard_by_id):
    return sum(shard_by_id[src] != shard_by_id[dst] for src, dst in links)


def test_duplicates_are_colocated_regardless_of_partitioning(spark):
    rows = [
        *edge_case_rows(),
        *[(n, f"text {n % 40 if n < 130 else n}") for n in range(301)],
    ]
    docs = make_docs_df(spark, rows)
    ids = [doc_id for doc_id, _ in rows]
    links = exact_duplicate_links(docs)
    assert collect_sorted_rows(links) == [
        *[(n, n % 40) for n in range(40, 130)],
        (9002, 9001),
    ]
    shard_by_id = validate_and_collect_shards(assign_shards(docs, links, 5), ids, 5)
    assert cut(collect_sorted_rows(links), shard_by_id) == 0
    assert (
        validate_and_collect_shards(
            assign_shards(docs.repartition(3), links, 5), ids, 5
        )
        == shard_by_id
    )


def test_oversized_duplicate_group_fills_shard_without_overflow(spark, like_a_cluster):
    docs = make_docs_df(
        spark, [(n, "copy" if n % 3 == 0 else f"text {n}") for n in range(240)]
    )
    shard_by_id = validate_and_collect_shards(
        assign_shards(docs, exact_duplicate_links(docs), 8), range(240), 8
    )
    assert sum(shard_by_id[n] == shard_by_id[0] for n in range(0, 240, 3)) == 30


def test_swaps_between_full_shards_reduce_edge_cut(spark):
    rng = random.Random(0)
    links = [
        (n, n // 10 * 10 + rng.randrange(10)) for n in range(400) for _ in range(5)
    ]
    dangling_links = [(1, 9999), (None, 2), (3, None)]
    docs = make_docs_df(spark, [(n, "") for n in range(400)])
    links_df = spark.createDataFrame(links + dangling_links, LINKS_SCHEMA)
    cut_before, cut_after = (
        cut(
            links,
            validate_and_collect_shards(
                assign_shards(docs, links_df, 4, passes), range(400), 4
            ),
        )
        for passes in (0, 6)
    )
    assert cut_after < 0.25 * cut_before


def test_fewer_rows_than_shards_and_empty_input(spark):
    docs = make_docs_df(spark, [(1, "same"), (2, "same")])
    validate_and_collect_shards(
        assign_shards(docs, exact_duplicate_links(docs), 24), [1, 2], 24
    )
    assert (
        assign_shards(empty(spark), exact_duplicate_links(empty(spark)), 24).collect()
        == []
    )


def test_move_quotas_allow_swaps_then_use_spare_capacity():
    requested_moves = {(0, 1): 7, (1, 0): 2, (2, 0): 9, (2, 1): 1}
    assert _compute_move_quotas(requested_moves, [0, 3, 0]) == {
        (0, 1): 5,
        (1, 0): 2,
        (2, 0): 3,
        (2, 1): 0,
    }
