from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    mutate_text,
    empty,
    make_docs_df,
    lower_ascii,
    edge_case_rows,
    prose,
    collect_sorted_rows,
    words,
)
from threadlens.llm import hyperminhash, near_dedup
from threadlens.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def shingles(text):
    tokens = words(lower_ascii(text))
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def brute_force(rows):
    shingles_by_id = {doc_id: shingles(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingles_by_id}
    for (left_id, left), (right_id, right) in combinations(shingles_by_id.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 75 * (len(left) + len(right) - overlap):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (
            doc_id,
            len(shingles_by_id[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id, _ in rows
    )


def make_corpus():
    base_text = prose("base", 150)
    chain_words = prose("track", 400).split()
    boundary_words = prose("edge", 104).split()
    return [
        *edge_case_rows(),
        # Many variants above and below the threshold, and a transitive chain with disjoint ends.
        *[(100 + n, mutate_text(base_text, 1 + n % 6, n)) for n in range(60)],
        *[(300 - n, " ".join(chain_words[10 * n : 10 * n + 100])) for n in range(25)],
        # Jaccard similarities of exactly 0.75 and just below it.
        (400, " ".join(boundary_words)),
        (401, " ".join(boundary_words[:79])),
        (402, " ".join(boundary_words[26:])),
        (403, "a b c d e f g"),
        (404, "A B\tC d e f g h"),
        *[
            (500 + n, prose("footer", 60) + " " + prose(n, 5 + 3 * n))
            for n in range(20)
        ],
        (600, mutate_text(prose("long", 30_000), 200, 0)),
        (601, " ".join(boundary_words[:79]).upper()),
    ]


def test_groups_match_brute_force(spark):
    expected = brute_force(make_corpus())
    assert (401, 75, 400, False) in expected and (402, 74, 402, True) in expected
    assert (
        collect_sorted_rows(
            find_near_duplicate_groups(make_docs_df(spark, make_corpus()))
        )
        == expected
    )


def test_leader_comparison_tiling_and_salting_preserve_results(spark, like_a_cluster):
    groups_df = find_near_duplicate_groups(
        make_docs_df(spark, make_corpus()), SimilarityConfig(tile_members=6)
    )
    assert collect_sorted_rows(groups_df) == brute_force(make_corpus())


@pytest.fixture
def seats(monkeypatch):
    """Record the number of tile rows passed to each ``_compare`` call."""
    row_counts = []
    original_compare = near_dedup._NearDuplicateSearch._compare

    def compare_spy(self, tiles):
        row_counts.append(tiles.count())
        return original_compare(self, tiles)

    monkeypatch.setattr(near_dedup._NearDuplicateSearch, "_compare", compare_spy)
    return row_counts


def test_many_near_duplicates_and_duplicate_rows_scale_linearly(spark, seats):
    rows = [(n, mutate_text(prose("flood", 200), 1, n)) for n in range(600)]
    groups_df = find_near_duplicate_groups(
        make_docs_df(spark, rows + rows[:2] * 300), SimilarityConfig(tile_members=16)
    )
    assert collect_sorted_rows(groups_df.select("component_id").distinct()) == [(0,)]
    assert sum(seats) < 2 * len(rows)


def test_docs_with_shared_footer_scale_linearly_without_missing_matches(spark, seats):
    footer = prose("footer", 104)
    pages = [(n, f"{prose(n, 18 + n % 40)} {footer}") for n in range(480)]
    near_duplicates = [(1000 + n, f"again {text}") for n, text in pages[::7]]
    # Document 2000 matches pages with at most 31 non-footer words through the footer alone.
    rows = [*pages, *near_duplicates, *pages[:3], (2000, f"nearly bare {footer}")]
    expected = brute_force(rows)
    assert (13, 131, 0, False) in expected and (15, 133, 15, True) in expected
    assert (
        collect_sorted_rows(
            find_near_duplicate_groups(
                make_docs_df(spark, rows), SimilarityConfig(tile_members=16)
            )
        )
        == expected
    )
    num_bands = hyperminhash.REGISTERS // SimilarityConfig().band_registers
    assert sum(seats) < num_bands * len(rows)


def test_dedup_keeps_lowest_id_row_per_group_unmodified(spark):
    text = prose("kept", 100)
    docs = make_docs_df(
        spark,
        [(3, text), (2, mutate_text(text, 1, 0)), (5, None), (6, None), (7, "other")],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id", "kept") == [
        (2, None),
        (5, None),
        (6, None),
        (7, None),
    ]


def test_lower_threshold_uses_narrower_lsh_bands():
    widths = [
        SimilarityConfig(percent=percent).band_registers
        for percent in (20, 50, 75, 100)
    ]
    assert widths == [1, 2, 4, hyperminhash.REGISTERS]


def test_empty_input(spark):
    assert find_near_duplicate_groups(empty(spark)).collect() == []


@pytest.mark.parametrize("union, common", [(4, 3), (40, 30), (4000, 3000), (4000, 0)])
def test_estimates_and_band_collision_rate_track_jaccard_similarity(union, common):
    rng = np.random.default_rng(union)
    num_exclusive = (union - common) // 2
    union_hashes = rng.integers(0, 2**64, (1500, union), np.uint64)
    hash_sets = [
        hash_set
        for hashes in union_hashes
        for hash_set in (hashes[: common + num_exclusive], hashes[num_exclusive:])
    ]
    serialized = hyperminhash.sketch_sets(hash_sets).to_pylist()
    sketches = hyperminhash.Sketches(
        serialized, np.array([len(hash_set) for hash_set in hash_sets])
    )
    pairs = [(i, np.array([i + 1])) for i in range(0, len(hash_sets), 2)]
    estimate = np.mean([sketches.jaccard(*pair)[0] for pair in pairs])
    # Without the collision correction, the estimate for disjoint sets would be 0.00017.
    assert estimate == pytest.approx(common / union, abs=0.01 if common else 0.0001)

    bands = [
        np.frombuffer(sketch[: 2 * hyperminhash.REGISTERS], np.uint64)
        for sketch in serialized
    ]
    band_matches = np.array(bands[0::2]) == np.array(bands[1::2])
    assert band_matches.mean() == pytest.approx((common / union) ** 4, abs=0.02)
    assert all(len(sketches.plausible(*pair, 0.75)) == bool(common) for pair in pairs)
