"""Tests for persisted scores and the export-to-report pipelines. All posts are synthetic."""

import logging

import pytest

from tests.support import by_hand, small_forum, tables
from tests.support.compare import assert_same_rows, collect_dicts, collect_tuples
from threadlens import catalog
from threadlens.operators import reports
from threadlens.plans import merges
from threadlens.plans.analysis_run import REPORT_KEYS
from threadlens.plans.update_runs import forum_refresh_run, raw_dump_analysis_run
from threadlens.schemas import EXPORT_TABLES
from threadlens.sentiment import Scorer
from threadlens.storage.versions import list_active_commits

JOBS = catalog.discover_jobs()
INCREMENTAL_EXPORT = {
    "Posts": [
        '<row Id="3" PostTypeId="1" Tags="&lt;rust&gt;" Body="great" />',
        '<row Id="17" PostTypeId="2" ParentId="3" OwnerUserId="4" Body="bad" />',
    ],
    "Comments": ['<row Id="108" PostId="17" Text="good" />'],
    "Users": ['<row Id="9" Reputation="7" UpVotes="1" DownVotes="2" />'],
}


def write_dump_lines(data_dir, export):
    lines = [
        line
        for name, rows in export.items()
        for line in tables.make_line_rows(rows, f"{name}.xml")
    ]
    tables.write_table(f"{data_dir}/dump_lines.parquet", "dump_lines", lines)


def collect_report_metrics(spark, data_dir):
    """Run the seven report jobs separately and return metrics keyed by (report, row key, column)."""
    return {
        (name, "|".join(str(row[column]) for column in key_columns), column): value
        for name, key_columns in REPORT_KEYS.items()
        for row in collect_dicts(JOBS[name](spark, data_dir))
        for column, value in row.items()
        if column not in (*key_columns, "_DisplayName")
    }


def test_score_refresh_handles_skipped_exports_lexicon_changes_and_deleted_posts(
    spark, tmp_path
):
    def refresh_scores(source_dir):
        return dict(
            collect_tuples(
                merges.post_scores_refresh(spark, source_dir, data_dir),
                "_Id",
                "compound",
            )
        )

    data_dir = tables.write_data_folder(
        tmp_path, forum_posts=[{"_Id": 1, "_Body": "good"}]
    )
    assert refresh_scores(data_dir) == {1: 0.4588}
    write_dump_lines(
        data_dir,
        {"Posts": ['<row Id="1" Body="bad" />', '<row Id="2" Body="great" />']},
    )
    merges.posts_dump_merge(spark, data_dir, data_dir)
    write_dump_lines(data_dir, {"Posts": ['<row Id="3" Body="good" />']})
    assert refresh_scores(data_dir) == {1: -0.4588, 2: 0.6124, 3: 0.4588}

    lexicon = tables.make_line_rows(["bad\t3"])
    tables.write_table(tmp_path / "lexicon_lines.parquet", "lexicon_lines", lexicon)
    assert refresh_scores(data_dir) == {1: 0.6124, 2: 0.0, 3: 0.0}
    subset = {"forum_posts": [{"_Id": 1, "_Body": "bad"}], "lexicon_lines": lexicon}
    assert refresh_scores(tables.write_data_folder(tmp_path / "fewer", **subset)) == {
        1: 0.6124
    }


def test_reports_reuse_persisted_scores_unless_stale(spark, tmp_path, monkeypatch):
    report_names = [
        "tag_sentiment_report",
        "tag_experts_report",
        "reputation_experts_report",
    ]
    data_dir = small_forum.write(tmp_path)
    expected = [collect_tuples(JOBS[name](spark, data_dir)) for name in report_names]
    merges.post_scores_refresh(spark, data_dir, data_dir)
    with monkeypatch.context() as patch:
        patch.delattr(Scorer, "add_sentiment")
        for name, rows in zip(report_names, expected):
            assert_same_rows(collect_tuples(JOBS[name](spark, data_dir)), rows)

    write_dump_lines(data_dir, INCREMENTAL_EXPORT)
    merges.posts_dump_merge(spark, data_dir, data_dir)
    overall_df = JOBS["overall_sentiment_report"](spark, data_dir)
    assert collect_tuples(
        overall_df, "total_positive", "total_negative", "total_count"
    ) == [(6, 5, 13)]


def test_interrupted_refresh_resumes_and_matches_full_recompute(
    spark, tmp_path, monkeypatch
):
    data_dir = small_forum.write(tmp_path / "data")
    out_dir = str(tmp_path / "out")
    write_dump_lines(data_dir, INCREMENTAL_EXPORT)
    calls, original_fn = [], reports.overall_sentiment

    def fail_on_second_call(*args):
        calls.append(args)
        if len(calls) == 2:
            raise InterruptedError
        return original_fn(*args)

    monkeypatch.setattr(reports, "overall_sentiment", fail_on_second_call)
    with pytest.raises(InterruptedError):
        forum_refresh_run(spark, data_dir, out_dir)
    assert [
        commit.version for commit in list_active_commits(spark, f"{out_dir}/reports")
    ] == [0]
    report_diff = {
        row[:3]: row[3:]
        for row in collect_tuples(forum_refresh_run(spark, data_dir, out_dir))
    }
    rescored_df = spark.read.parquet(f"{out_dir}/post_scores/*-changes")
    assert sorted(collect_tuples(rescored_df, "_Id")) == [(3,), (17,)]

    old_metrics = collect_report_metrics(spark, data_dir)
    for job in (
        merges.posts_dump_merge,
        merges.comments_dump_merge,
        merges.users_dump_merge,
    ):
        job(spark, data_dir, data_dir)
    new_metrics = collect_report_metrics(spark, data_dir)
    assert report_diff.keys() == old_metrics.keys() | new_metrics.keys()
    assert report_diff["top_tags_report", "rust", "counts"] == ("entered", None, 1.0)
    assert report_diff["top_tags_report", "c++", "counts"] == ("left", 1.0, None)
    assert report_diff["overall_sentiment_report", "", "total_count"] == (
        "stayed",
        12.0,
        13.0,
    )
    for key, (status, *values) in report_diff.items():
        assert values == pytest.approx([old_metrics.get(key), new_metrics.get(key)])
        assert (status == "stayed") == (key in old_metrics and key in new_metrics)


def test_raw_dump_run_requires_only_export_and_lexicon(spark, tmp_path, caplog):
    # Some of these records are deliberately corrupted.
    export = {
        "Posts": [
            '<row Id="1" PostTypeId="1" Tags="a" Body="not good" Score="1,204" '
            'LastActivityDate="2024-01-02T00:00:00" />',
            '<row Id="1" PostTypeId="1" Tags="older" LastActivityDate="2024-01-01T00:00:00" />',
            '<row Id="2" PostTypeId="2" ParentId="1" OwnerUserId="5" Body="very good" />',
            '<row Id="x" PostTypeId="1" Tags="a" OwnerUserId="0.5" />',
            '<row PostTypeId="two" Tags="a" />',
            '<row Id="4',
        ],
        "Users": [
            '<row Id="5" UpVotes="1" />',
            '<row Id="5" UpVotes="6" DownVotes="4" />',
        ],
    }
    (tmp_path / "export").mkdir()
    for name, rows in export.items():
        (tmp_path / "export" / f"{name}.xml").write_text("\n".join(rows))
    (tmp_path / "lexicon.txt").write_text("good\t2\n")
    with caplog.at_level(logging.WARNING):
        result_df = raw_dump_analysis_run(spark, str(tmp_path), str(tmp_path))
    metrics = {row[:3]: row[3] for row in collect_tuples(result_df)}
    assert metrics["top_tags_report", "a", "counts"] == 1
    assert metrics["tag_sentiment_report", "question|a", "average_compound"] == -0.357
    assert metrics["tag_experts_report", "a|5", "UpVotesToDownVotes"] == 1.5
    assert metrics["reputation_experts_report", "5", "average_compound"] == 0.5095
    assert metrics["overall_sentiment_report", "", "total_count"] == 2
    assert (
        "_Score is stored as string" in caplog.text and "Posts: 3 rows" in caplog.text
    )

    # Other jobs can also read the tables written with inferred schemas.
    assert spark.read.parquet(f"{tmp_path}/Posts.parquet").count() == 5
    answers_df = JOBS["top_tag_answers"](spark, str(tmp_path))
    assert sorted(collect_tuples(answers_df, "_Id", "_Tags", "_OwnerUserId")) == [
        (2, "a", 5),
        (2, "older", 5),
    ]


def test_raw_dump_run_matches_reports_from_reference_parser(spark, tiny_dir, tmp_path):
    def get_latest_records(table, timestamp_column):
        column_types = {
            field.name: field.dataType.simpleString() for field in EXPORT_TABLES[table]
        }
        versions = []
        for line in tables.read_table(tiny_dir, "dump_lines"):
            attrs = by_hand.parse_row_attributes(line["line_text"])
            if attrs and line["file_name"].endswith(f"/{table}.xml"):
                columns = [name for name in column_types if name[1:] in attrs]
                row = {
                    name: by_hand.parse_typed_value(attrs[name[1:]], column_types[name])
                    for name in columns
                }
                source_position = line["file_name"], line["line_no"]
                versions.append(
                    (str(row.get(timestamp_column) or ""), *source_position, row)
                )
        latest_by_id = {row.get("_Id"): row for *_, row in sorted(versions)}
        return [row for key, row in latest_by_id.items() if key is not None]

    data_dir = tables.write_data_folder(
        tmp_path,
        forum_posts=get_latest_records("Posts", "_LastActivityDate"),
        forum_comments=get_latest_records("Comments", None),
        forum_users=get_latest_records("Users", "_LastAccessDate"),
        lexicon_lines=tables.read_table(tiny_dir, "lexicon_lines"),
        modifier_words=None,
    )
    metrics = {
        row[:3]: row[3]
        for row in collect_tuples(raw_dump_analysis_run(spark, tiny_dir))
    }
    assert metrics == pytest.approx(collect_report_metrics(spark, data_dir))
