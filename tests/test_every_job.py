"""Checks for all jobs: they handle low-quality data, and their query plans scale to a cluster."""

import math
import re

import pytest

from tests.support.compare import assert_same_rows, collect_tuples
from threadlens import catalog
from threadlens.operators import merge, sizing, threads
from threadlens.sources.folder import DataFolder

JOBS = catalog.discover_jobs()

# Expected row counts for jobs that return rows even when the input tables are empty.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_distinct_post_keys": 5,
    "converted_posts_check": 1,
    "dump_to_parquet": 50,
    "forum_analysis_run": 10,
    "forum_refresh_run": 7,
    "forum_table_profile": 39,
    "learned_forum_lexicon": 16,
    "lexicon_scan": 16,
    "overall_sentiment_report": 1,
    "raw_dump_analysis_run": 7,
}


def get_query_plan(df):
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_shuffled_columns(plan):
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return {name for columns in inputs for name in re.findall(r"(\w+)#", columns)}


@pytest.fixture
def as_if_large(settings, monkeypatch):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(sizing, "ROW_GROUP_BYTES", 0)


@pytest.fixture
def inner_plans(spark, monkeypatch):
    """Capture the plan of every DataFrame written, checkpointed or collected during a test."""
    plans, df_class = [], type(spark.range(0))

    def capture_plan(action):
        def wrapper(df, *args, **kwargs):
            plans.append(get_query_plan(df))
            return action(df, *args, **kwargs)

        return wrapper

    for name in ("checkpoint", "collect", "toArrow"):
        monkeypatch.setattr(df_class, name, capture_plan(getattr(df_class, name)))
    monkeypatch.setattr(df_class, "write", property(capture_plan(df_class.write.fget)))
    return plans


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_expected_row_count(spark, request, ahead, empty_dir, name):
    rows = ahead(request.node, lambda name: JOBS[name](spark, empty_dir).collect())
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("name", JOBS)
def test_handles_null_rows_without_row_wise_udfs_or_cross_joins(
    spark, request, ahead, bare_dir, inner_plans, name
):
    # The first test case runs every job, so it captures all of their plans.
    rows = ahead(request.node, lambda name: JOBS[name](spark, bare_dir).collect())
    assert not re.search("BatchEvalPython|Cartesian|NestedLoop", "\n".join(inner_plans))
    assert not any(
        isinstance(value, float) and math.isnan(value) for row in rows for value in row
    )


@pytest.mark.parametrize(
    "name",
    [
        "approx_tag_answerers",
        "bean_classifier",
        "bean_feature_preparation",
        "bean_scale_from_train",
        "bean_train_test_split",
        "dump_bad_records",
    ],
)
def test_rerun_overwrites_previous_output(
    spark, request, ahead, tiny_dir, tmp_path, name
):
    def run_twice(name):
        return [
            collect_tuples(JOBS[name](spark, tiny_dir, out_dir=tmp_path / name))
            for _ in range(2)
        ]

    first, second = ahead(request.node, run_twice)
    assert first
    assert_same_rows(second, first)


@pytest.mark.parametrize(
    "name",
    [
        "accepted_vs_other_answers",
        "approx_tag_sentiment_quantiles",
        "capped_tag_sentiment",
        "experts_vs_other_authors",
        "question_answer_tone",
        "reputation_band_sentiment",
        "sampled_tag_sentiment",
        "tag_comment_sentiment_report",
        "tag_experts_report",
        "tag_sentiment_report",
        "tag_sentiment_trend",
        "tag_sentiment_words",
        "thread_sentiment",
        "user_sentiment_profile",
    ],
)
def test_reports_do_not_shuffle_text(spark, small_dir, as_if_large, name):
    shuffled_columns = get_shuffled_columns(
        get_query_plan(JOBS[name](spark, small_dir))
    )
    assert shuffled_columns and not shuffled_columns & {"_Body", "_Text"}


@pytest.mark.parametrize(
    "name", ["posts_xml_to_parquet", "arff_scan", "accepted_answers_export"]
)
def test_conversion_and_export_neither_cache_nor_shuffle_text(
    spark, tiny_dir, as_if_large, inner_plans, name
):
    JOBS[name](spark, tiny_dir)
    assert inner_plans and not any("InMemoryRelation" in plan for plan in inner_plans)
    # Only the few invalid records are shuffled, to keep the number of quarantine files low.
    text_shuffle_plans = [
        plan
        for plan in inner_plans
        if get_shuffled_columns(plan) & {"_Body", "line_text"}
    ]
    assert all("IsNotNull(reason)" in plan for plan in text_shuffle_plans)


def count_shuffled_rows(df, column):
    """Run the query and count the shuffle records written by exchanges that include the column."""

    def count_in_subtree(node):
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        children = node.children()
        row_count = sum(
            count_in_subtree(children.apply(i)) for i in range(children.size())
        )
        if node.nodeName() == "Exchange" and column in node.schema().catalogString():
            row_count += node.metrics().apply("shuffleRecordsWritten").value()
        return row_count

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan().executedPlan())


def test_text_is_shuffled_only_for_candidate_rows(
    spark, sample_dir, as_if_large, monkeypatch
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", -1)
    data = DataFolder(spark, sample_dir)
    accepted_df = threads.get_accepted_answers(data.posts)
    assert (
        accepted_df.count()
        <= count_shuffled_rows(accepted_df, "_Body")
        < 1.2 * accepted_df.count()
    )
    merged_df = merge.upsert_without_timestamp(data.comments, data.exported("Comments"))
    assert 0 < count_shuffled_rows(merged_df, "_Text") < 0.2 * data.comments.count()
    deduplicated_df = merge.drop_exact_duplicates(data.comments)
    assert (
        0 < count_shuffled_rows(deduplicated_df, "_Text") < 0.1 * data.comments.count()
    )


def test_filtered_scoring_runs_once_without_shuffle(spark, small_dir, as_if_large):
    data = DataFolder(spark, small_dir)
    scored_df = data.scorer.add_sentiment(data.posts, "_Body")
    plan = get_query_plan(
        scored_df.filter("compound < 0 AND _PostTypeId = 2").select("_Id", "negative")
    )
    assert "Exchange" not in plan
    assert plan.count("read_sentiment(") == 1
    assert "EqualTo(_PostTypeId,2)" in plan
    assert "struct<_Id:bigint,_PostTypeId:bigint,_Body:string>" in plan


def test_top_tags_prunes_columns_and_avoids_global_sort(spark, small_dir):
    plan = get_query_plan(JOBS["top_tags_report"](spark, small_dir))
    assert (
        "ReadSchema: struct<_Tags:string>" in plan and "TakeOrderedAndProject" in plan
    )
