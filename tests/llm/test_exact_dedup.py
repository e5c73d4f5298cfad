from collections import defaultdict

import pytest

from tests.llm.support import (
    empty,
    make_docs_df,
    edge_case_rows,
    prose,
    collect_sorted_rows,
)
from threadlens.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from threadlens.operators import sieve

SHARED_PREFIX = prose("stem", 200)
ROWS = [
    *edge_case_rows(),
    *[(n, "a third of the rows") for n in range(100, 120)],
    *[(n, prose(n, 10)) for n in range(20)],
    (50, SHARED_PREFIX + " ending one"),
    (51, SHARED_PREFIX + " ending two"),
    (52, SHARED_PREFIX + " ending one"),
    (53, SHARED_PREFIX + " ending one "),
    (54, prose("long", 30_000)),
]


def brute_force(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    return sorted(
        (doc_id, max(ids), len(ids), rank == 0)
        for ids in ids_by_text.values()
        for rank, doc_id in enumerate(sorted(ids, reverse=True))
    )


def collect_duplicate_flags(docs, **options):
    return collect_sorted_rows(
        mark_exact_duplicates(docs, **options),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
    )


@pytest.mark.parametrize("prefix_bytes", [1, 256])
def test_duplicate_flags_match_brute_force(spark, prefix_bytes):
    assert collect_duplicate_flags(
        make_docs_df(spark, ROWS), prefix_bytes=prefix_bytes
    ) == brute_force(ROWS)


def test_salting_and_saturated_prefilter_preserve_results(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(sieve, "MAX_CELLS", 1)
    assert collect_duplicate_flags(make_docs_df(spark, ROWS)) == brute_force(ROWS)


def test_dedup_keeps_one_unmodified_row_per_text(spark):
    docs = make_docs_df(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected = [
        (doc_id, None) for doc_id, _, _, is_kept in brute_force(ROWS) if is_kept
    ]
    assert collect_sorted_rows(deduped_df, "doc_id", "kept") == expected


def test_empty_input(spark):
    assert collect_duplicate_flags(empty(spark)) == []
