"""Tests for the five analysis questions and their output files, on a hand-checkable forum."""

import csv

import pytest

from tests.support import small_forum, tables
from tests.support.compare import assert_same_rows, collect_dicts, collect_tuples
from threadlens import catalog
from threadlens.operators import reports, threads
from threadlens.operators.tags import explode_tags
from threadlens.plans import audits, community, experts, scoring, tag_sentiment, tags
from threadlens.plans.analysis_run import CSV_QUESTION, REPORTS, forum_analysis_run
from threadlens.schemas import PostType
from threadlens.sources.folder import FORUM_TABLES, DataFolder
from threadlens.storage.sinks import read_csv_report


@pytest.fixture(scope="module")
def forum(spark, small_dir):
    return DataFolder(spark, small_dir)


def read_csv_rows(folder):
    (part_file,) = folder.glob("*.csv")
    with part_file.open(newline="", encoding="utf-8") as file:
        return list(csv.DictReader(file))


@pytest.mark.parametrize("limit, kept", [(2, 2), (3, 3), (20, 4), (0, 4), (None, 4)])
def test_top_tags_are_sorted_by_rank(spark, small_dir, limit, kept):
    ranking = [
        ("python", 1, 3, 3e-6),
        ("spark", 2, 2, 2e-6),
        ("c++", 3, 1, 1e-6),
        ("wiki", 4, 1, 1e-6),
    ]
    assert (
        collect_tuples(tags.top_tags_report(spark, small_dir, limit)) == ranking[:kept]
    )


def test_explode_tags_moves_tag_column_last(forum):
    assert explode_tags(forum.posts.select("_Tags", "_Id")).columns == ["_Id", "_Tags"]


def test_explode_posts_by_tag_applies_tag_filter_and_limit(forum):
    def collect_post_tags(post_type, selected_tags, limit=None):
        return sorted(
            collect_tuples(
                threads.explode_posts_by_tag(
                    forum.posts, post_type, selected_tags, limit
                ),
                "_Id",
                "_Tags",
            )
        )

    assert collect_post_tags(PostType.QUESTION, ["spark", "wiki"]) == [
        (1, "spark"),
        (5, "spark"),
    ]
    assert collect_post_tags(PostType.ANSWER, ["spark"], 0) == [
        (11, "spark"),
        (12, "spark"),
    ]
    assert collect_post_tags(PostType.ANSWER, None, 3) == [
        (11, "python"),
        (11, "spark"),
        (12, "python"),
    ]
    with pytest.raises(ValueError):
        collect_post_tags(5, None)
    with pytest.raises(ValueError):
        collect_post_tags(PostType.ANSWER, None, -1)


@pytest.mark.parametrize("limit", [20, None])
def test_polarity_series(spark, small_dir, limit):
    report_df = tag_sentiment.tag_sentiment_report(spark, small_dir, limit)
    assert collect_tuples(report_df, "post_kind", "polarity_rank") == [
        (kind, rank) for kind in ("question", "answer") for rank in (1, 2, 3)
    ]
    question_series, answer_series = (
        collect_tuples(reports.get_polarity_series(report_df, post_type))
        for post_type in PostType
    )
    assert question_series == [
        ("spark", pytest.approx(0.5356)),
        ("c++", 0),
        ("python", 0),
    ]
    assert answer_series == [
        ("c++", 0.4588),
        ("python", pytest.approx(0.14284)),
        ("spark", pytest.approx(0.1277)),
    ]


def test_row_limit_keeps_lowest_ids_and_zero_is_unlimited(spark, small_dir):
    def collect_post_counts(limit):
        capped_df = tag_sentiment.capped_tag_sentiment(spark, small_dir, limit)
        return sorted(collect_tuples(capped_df, "post_kind", "_Tags", "post_count"))

    assert collect_post_counts(3) == [
        (kind, *tag_count)
        for kind in ("answer", "question")
        for tag_count in (("python", 2), ("spark", 1))
    ]
    assert sum(count for *_, count in collect_post_counts(0)) == 14


def test_unknown_owner_is_dropped_after_ranking(spark, small_dir):
    report_df = experts.tag_experts_report(spark, small_dir, per_tag=1)
    actual = collect_tuples(
        report_df,
        "_Tags",
        "_Id",
        "total_accepted_answers",
        "average_compound",
        "UpVotesToDownVotes",
    )
    assert_same_rows(
        actual, [("python", 2, 2, 0.5356, 3.0), ("spark", 2, 1, 0.6124, 3.0)]
    )


@pytest.mark.parametrize("limit", [20, None])
def test_expert_averages_include_tags_without_experts(spark, small_dir, limit):
    report_df = experts.tag_expert_averages(spark, small_dir, limit)
    actual = collect_tuples(
        report_df,
        "_Tags",
        "expert_count",
        "avg_average_compound",
        "avg_UpVotesToDownVotes",
    )
    expected = [
        ("python", 2, 0.0893, 2.5),
        ("spark", 2, 0.1277, 2.5),
        ("c++", 0, None, None),
        ("wiki", 0, None, None),
    ]
    assert_same_rows(actual, expected)


def test_single_tag_answerers_groups_null_owners_into_one_row(spark, small_dir):
    report_df = experts.single_tag_answerers(spark, small_dir, "python")
    actual = collect_tuples(
        report_df, "_OwnerUserId", "answer_count", "total_accepted_answers"
    )
    assert_same_rows(actual, [(2, 2, 2), (3, 1, 1), (9, 1, 1), (None, 1, 0)])
    assert experts.single_tag_answerers(spark, small_dir, "Python").isEmpty()


def test_expert_csv_is_sorted_preserves_names_and_is_overwritten(
    spark, small_dir, tmp_path
):
    experts.reputation_experts_report(spark, small_dir, tmp_path)
    rows = read_csv_rows(tmp_path / "expert_sentiment.csv")
    assert [row["UserId"] for row in rows] == ["3", "2", "1"]
    assert (rows[2]["_DisplayName"], rows[2]["UpVotesToDownVotes"]) == (
        small_forum.USERS[0][1],
        "",
    )

    experts.reputation_experts_report(spark, small_dir, tmp_path, user_limit=3)
    rows = read_csv_rows(tmp_path / "expert_sentiment.csv")
    assert [(row["UserId"], row["post_count"]) for row in rows] == [
        ("2", "3"),
        ("1", "4"),
    ]


def test_overall_sentiment_csv_has_one_row(spark, small_dir, tmp_path):
    for _ in range(2):
        community.overall_sentiment_report(spark, small_dir, tmp_path)
    (row,) = read_csv_rows(tmp_path / "overall_sentiment.csv")
    expected = [0.416667, 0.309417, 0.190583, 0.072317, 5, 4, 12]
    assert [float(value) for value in row.values()] == pytest.approx(expected, abs=1e-6)


def test_accepted_answers_export_overwrites_previous_output(spark, small_dir, tmp_path):
    for limit, expected_ids in ((None, [(11,), (13,)]), (1, [(11,)])):
        scoring.accepted_answers_export(spark, small_dir, tmp_path, limit)
        assert (
            sorted(
                collect_tuples(
                    spark.read.parquet(f"{tmp_path}/PostsWithSentiment.parquet"), "_Id"
                )
            )
            == expected_ids
        )


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir", "empty_dir"])
def test_table_profile_matches_brute_force(spark, request, folder):
    folder = request.getfixturevalue(folder)
    expected = []
    for name, schema in FORUM_TABLES.items():
        rows = tables.read_table(folder, name)
        for position, field in enumerate(schema, 1):
            values = [row[field.name] for row in rows]
            counts = len(values), values.count(None), len(set(values))
            expected.append(
                (name, field.name, position, field.dataType.simpleString(), *counts)
            )
    assert_same_rows(
        collect_tuples(audits.forum_table_profile(spark, folder)), expected
    )


def test_tag_count_audit_reports_mismatches_with_posts(spark, tmp_path):
    declared_counts = [("a", 9), ("a", 2), ("b", 5), ("unused", 1), ("retired", 0)]
    rows = [
        f'<row Id="1" TagName="{tag}" Count="{count}" />'
        for tag, count in declared_counts
    ]
    lines = tables.make_line_rows([*rows, '<row Id="2" Count="3" />'], "Tags.xml")
    folder = tables.write_data_folder(
        tmp_path, dump_lines=lines, forum_posts=[{"_Id": 1, "_Tags": "<a><a><b><new>"}]
    )
    expected = [("b", 5, 1), ("unused", 1, 0), ("new", None, 1)]
    assert_same_rows(collect_tuples(audits.tag_count_audit(spark, folder)), expected)


@pytest.mark.parametrize("job", [audits.converted_posts_check, forum_analysis_run])
def test_error_message_names_missing_column(spark, forum, tmp_path, job):
    tables.write_data_folder(tmp_path, forum_posts=None)
    forum.posts.drop("_Body").write.parquet(f"{tmp_path}/Posts.parquet")
    with pytest.raises(ValueError, match="lacks the columns _Body"):
        job(spark, str(tmp_path))


def test_analysis_run_matches_standalone_jobs_and_resumes(spark, messy_dir, tmp_path):
    manifest = collect_tuples(forum_analysis_run(spark, messy_dir, out_dir=tmp_path))
    expected = [
        (name, 0, len(schema), len(tables.read_table(messy_dir, name)))
        for name, schema in FORUM_TABLES.items()
    ]

    # Simulate an interrupted run: only the report missing its _SUCCESS marker should be rewritten.
    (tmp_path / "tag_expert_averages" / "_SUCCESS").unlink()
    original_files = set(tmp_path.glob("[!_]*/part-*"))
    assert (
        collect_tuples(forum_analysis_run(spark, messy_dir, out_dir=tmp_path))
        == manifest
    )
    changed_files = original_files ^ set(tmp_path.glob("[!_]*/part-*"))
    assert {part_file.parent.name for part_file in changed_files} == {
        "tag_expert_averages"
    }

    for question, names in REPORTS.items():
        for name in names:
            standalone_df = catalog.discover_jobs()[name](spark, messy_dir)
            path = str(tmp_path / name)
            is_csv = question == CSV_QUESTION
            stored_df = (
                read_csv_report(spark, path, standalone_df.schema)
                if is_csv
                else spark.read.parquet(path)
            )
            assert stored_df.columns == standalone_df.columns
            assert_same_rows(collect_dicts(stored_df), collect_dicts(standalone_df))
            expected.append(
                (name, question, len(standalone_df.columns), stored_df.count())
            )
    assert_same_rows(manifest, expected)


@pytest.mark.parametrize(
    "question, row_counts", [(1, [2]), (2, [4]), (3, [5]), (4, [4, 2]), (5, [3, 1])]
)
def test_analysis_run_for_single_question_with_limit(
    spark, small_dir, tmp_path, question, row_counts
):
    manifest_df = forum_analysis_run(
        spark, small_dir, question, limit=2, out_dir=tmp_path
    )
    assert collect_tuples(
        manifest_df.filter("question > 0"), "dataset", "row_count"
    ) == list(zip(REPORTS[question], row_counts))
    assert {path.name for path in (tmp_path / "limit-2").iterdir()} == set(
        REPORTS[question]
    )


@pytest.mark.parametrize("question", [0, 6, -1])
def test_analysis_run_rejects_out_of_range_question(spark, small_dir, question):
    with pytest.raises(ValueError, match="1 to 5"):
        forum_analysis_run(spark, small_dir, question)
