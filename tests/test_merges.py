"""Tests for upserting an export into the stored tables."""

from collections import Counter
from datetime import UTC, datetime

import pytest

from tests.support import by_hand, tables
from tests.support.compare import assert_same_rows, collect_dicts, collect_tuples
from threadlens.plans import merges
from threadlens.plans.tags import top_tags_report
from threadlens.schemas import EXPORT_TABLES

MIN_TIMESTAMP = datetime.min.replace(tzinfo=UTC)
JOBS = {
    "Posts": (merges.posts_dump_merge, "forum_posts", "_LastActivityDate"),
    "Users": (merges.users_dump_merge, "forum_users", "_LastAccessDate"),
    "Comments": (merges.comments_dump_merge, "forum_comments", None),
}


@pytest.fixture(scope="module")
def ties_dir(tmp_path_factory):
    """Write all combinations of missing, undated, old and new rows across a table and two exports."""
    years = ["absent", None, 2020, 2021]
    cases = [
        (stored_year, first, second)
        for stored_year in years
        for first in years
        for second in years
    ]
    posts, users, comments, lines = [], [], [], []
    for row_id, (stored_year, *export_years) in enumerate(cases):
        if stored_year != "absent":
            timestamp = stored_year and datetime(stored_year, 1, 1, tzinfo=UTC)
            posts.append(
                {
                    "_Id": row_id,
                    "_LastActivityDate": timestamp,
                    "_Body": [None, "", "good"][row_id % 3],
                    "_Score": 1,
                }
            )
            users.append(
                {
                    "_Id": row_id,
                    "_LastAccessDate": timestamp,
                    "_Reputation": row_id % 5 or None,
                }
            )
            comments += [{"_Id": row_id, "_Text": "stored"}] * (row_id % 3 + 1)
        for folder, line_no, year in zip(
            ("b", "a", "b"), (1000, 2000, 0), [*export_years, export_years[0]]
        ):
            date_attrs = f'LastActivityDate="{year}-01-01T00:00:00" LastAccessDate="{year}-01-01T00:00:00"'
            body_attr = ["", 'Body=""', 'Body="good"', 'Body="bad"', ""][
                (row_id + line_no // 1000) % 5
            ]
            score_attrs = f'Reputation="{line_no}" Score="{line_no}"'
            text = f'<row Id="{row_id}" {date_attrs if year else ""} {body_attr} {score_attrs}/>'
            if year != "absent":
                lines += [
                    {
                        "file_name": f"{folder}/{table}.xml",
                        "line_no": line_no + row_id + 1,
                        "line_text": text,
                    }
                    for table in JOBS
                ]
    return tables.write_data_folder(
        tmp_path_factory.mktemp("ties"),
        forum_posts=posts,
        forum_users=users,
        forum_comments=comments,
        dump_lines=lines,
    )


@pytest.fixture(params=["sample_dir", "ties_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def reference_merge(folder, table):
    """Return (latest row, whether it came from the export, stored row or None) for each ID."""
    _, target_table, timestamp_column = JOBS[table]
    stored_by_id = {row["_Id"]: row for row in tables.read_table(folder, target_table)}
    export_rows, _ = by_hand.parse_export_records(
        tables.read_table(folder, "dump_lines"), table
    )

    def get_sort_key(row):
        return (
            row.get(timestamp_column) or MIN_TIMESTAMP,
            row.get("file_name", ""),
            row.get("line_no", 0),
        )

    latest_by_id = {
        row["_Id"]: row
        for row in sorted([*stored_by_id.values(), *export_rows], key=get_sort_key)
    }
    return [
        (
            {name: row[name] for name in EXPORT_TABLES[table].names},
            "line_no" in row,
            stored_by_id.get(row_id),
        )
        for row_id, row in latest_by_id.items()
    ]


def test_posts_merge_keeps_row_with_latest_activity(spark, folder):
    expected = [
        row
        | {
            "merge_action": (
                "inserted" if not stored_row else "replaced" if from_export else "kept"
            )
        }
        for row, from_export, stored_row in reference_merge(folder, "Posts")
    ]
    assert_same_rows(collect_dicts(merges.posts_dump_merge(spark, folder)), expected)


def test_users_merge_reports_reputation_change(spark, folder):
    expected = []
    for row, _, stored_row in reference_merge(folder, "Users"):
        reputations = row["_Reputation"], stored_row and stored_row["_Reputation"]
        change = None if None in reputations else reputations[0] - reputations[1]
        expected.append(
            row | {"is_new": stored_row is None, "reputation_change": change}
        )
    assert_same_rows(collect_dicts(merges.users_dump_merge(spark, folder)), expected)


def test_comments_merge_deduplicates_and_prefers_export(spark, folder):
    counts_by_id = Counter(
        row["_Id"] for row in tables.read_table(folder, "forum_comments")
    )
    expected = [
        row | {"stored_copies": counts_by_id[row["_Id"]]}
        for row, _, _ in reference_merge(folder, "Comments")
    ]
    assert_same_rows(collect_dicts(merges.comments_dump_merge(spark, folder)), expected)


@pytest.mark.parametrize("table", JOBS)
def test_merge_is_idempotent(spark, ties_dir, tmp_path, table):
    job, target_table, _ = JOBS[table]
    columns = EXPORT_TABLES[table].names
    merged_rows = collect_dicts(job(spark, ties_dir).select(columns))
    rerun_dir = tables.write_data_folder(
        tmp_path,
        dump_lines=tables.read_table(ties_dir, "dump_lines"),
        **{target_table: merged_rows},
    )
    assert_same_rows(collect_dicts(job(spark, rerun_dir).select(columns)), merged_rows)


def test_merges_into_data_folder_are_cumulative(spark, tmp_path):
    folder = tables.write_data_folder(
        tmp_path, forum_posts=[{"_Id": 1, "_Tags": "<a>"}]
    )
    for post_id in (2, 3):
        lines = tables.make_line_rows([f'<row Id="{post_id}" Tags="a" />'], "Posts.xml")
        tables.write_table(tmp_path / "dump_lines.parquet", "dump_lines", lines)
        merged_df = merges.posts_dump_merge(spark, folder, out_dir=folder)
    assert dict(collect_tuples(merged_df, "_Id", "merge_action")) == {
        1: "kept",
        2: "kept",
        3: "inserted",
    }
    assert collect_tuples(top_tags_report(spark, folder), "_Tags", "counts") == [
        ("a", 3)
    ]
    assert len(tables.read_table(folder, "forum_posts")) == 1


def test_refresh_scores_only_new_and_changed_bodies(spark, folder, tmp_path):
    word_lists = tables.read_word_lists(folder)
    expected = [
        (
            row["_Id"],
            *by_hand.scores(row["_Body"], *word_lists),
            not stored_row or stored_row["_Body"] != row["_Body"],
        )
        for row, _, stored_row in reference_merge(folder, "Posts")
    ]
    for _ in range(2):
        assert_same_rows(
            collect_tuples(merges.post_scores_refresh(spark, folder, tmp_path)),
            expected,
        )
    written_row_counts = [
        spark.read.parquet(str(increment_dir)).count()
        for increment_dir in sorted((tmp_path / "post_scores").iterdir())
    ]
    assert written_row_counts == [
        len(tables.read_table(folder, "forum_posts")),
        sum(row[-1] for row in expected),
        0,
    ]
