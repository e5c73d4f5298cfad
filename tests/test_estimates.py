"""Check that sketch and sample estimates are within their error bounds of the exact results."""

import math

import numpy as np
import pytest

from tests.support import tables
from tests.support.compare import assert_same_rows, collect_dicts, collect_tuples
from threadlens import definitions
from threadlens.plans import estimates


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a dataset whose ID and tag cardinality far exceeds the sketch capacity."""
    questions = [
        {
            "_Id": n,
            "_PostTypeId": 1,
            "_Tags": f"<rare{n}><every{(n & -n).bit_length()}>",
        }
        for n in range(1, 40_001)
    ]
    answers = [
        {
            "_Id": -n,
            "_PostTypeId": 2,
            "_ParentId": 1,
            "_OwnerUserId": n % 50_000,
            "_CreationDate": n * 10**9,
        }
        for n in range(1, 80_001)
    ]
    return tables.write_data_folder(
        tmp_path_factory.mktemp("crowded"), forum_posts=questions + answers
    )


@pytest.fixture(params=["sample_dir", "messy_dir", "crowded_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def exact(folder, sql, *view_names):
    connection = tables.connect_duckdb(folder)
    for name in view_names:
        connection.execute(f"CREATE VIEW {name} AS {definitions.build_query(name)}")
    return connection.execute(sql).fetchall()


def approx_count(expected):
    return pytest.approx(expected, rel=0.05, abs=2)


def test_approx_distinct_key_counts_are_within_tolerance(spark, folder):
    expected = []
    for column in estimates.POST_KEYS:
        ((non_null_count, distinct_count),) = exact(
            folder, f"SELECT count({column}), count(DISTINCT {column}) FROM forum_posts"
        )
        expected.append(
            (
                column,
                non_null_count,
                approx_count(distinct_count) if distinct_count else 0,
            )
        )
    assert (
        collect_tuples(estimates.approx_distinct_post_keys(spark, folder)) == expected
    )


def test_approx_frequent_tags_finds_heavy_hitters(spark, folder):
    counts = dict(
        exact(folder, "SELECT _Tags, count(*) FROM post_tags GROUP BY 1", "post_tags")
    )
    total = sum(counts.values())
    actual = collect_tuples(estimates.approx_frequent_tags(spark, folder))
    heavy_hitters = {tag for tag, count in counts.items() if count >= total / 100}
    assert heavy_hitters <= {tag for tag, *_ in actual}
    for tag, estimate, reported_total in actual:
        assert counts[tag] >= total / 200 and reported_total == total
        assert estimate == pytest.approx(counts[tag], abs=total / 1000)


def test_approx_answerer_counts_per_year_and_overall(spark, folder, tmp_path):
    sql = """
        SELECT _Tags, coalesce(year::VARCHAR, 'all'), count(*), count(DISTINCT _OwnerUserId)
        FROM (
            SELECT q._Tags, _OwnerUserId, year(make_timestamp(epoch_us(_CreationDate))) AS year
            FROM forum_posts JOIN question_tags q ON q._Id = _ParentId
            WHERE _PostTypeId = 2 AND _OwnerUserId IS NOT NULL AND _CreationDate IS NOT NULL
        )
        GROUP BY _Tags, ROLLUP (year)
    """
    expected = {
        (tag, year): (answer_count, approx_count(answerer_count))
        for tag, year, answer_count, answerer_count in exact(
            folder, sql, "question_tags"
        )
    }
    actual = collect_tuples(estimates.approx_tag_answerers(spark, folder, tmp_path))
    assert {row[:2]: row[2:] for row in actual} == expected

    merged_df = estimates.merge_yearly_summaries(
        spark.read.parquet(f"{tmp_path}/answerer_sketches.parquet")
    )
    overall_df = merged_df.selectExpr(
        "_Tags", "'all'", "answer_count", "hll_sketch_estimate(answerers)"
    )
    assert all(row[2:] == expected[row[:2]] for row in collect_tuples(overall_df))


@pytest.fixture(scope="module", params=["sample_dir", "messy_dir"])
def groups(request):
    folder = request.getfixturevalue(request.param)
    sql = """
        SELECT post_kind, _Tags, list(compound)
        FROM top_tag_posts JOIN post_sentiment_scores USING (_Id) GROUP BY ALL
    """
    rows = exact(folder, sql, "top_tag_posts", "post_sentiment_scores")
    return folder, {
        (post_kind, tag): np.array(scores) for post_kind, tag, scores in rows
    }


def test_approx_percentiles_match_nearest_rank(spark, groups):
    folder, scores_by_group = groups
    expected = []
    for key, scores in scores_by_group.items():
        indices = [
            math.ceil(percent * len(scores) / 100) - 1
            for percent in estimates.PERCENTILES
        ]
        expected.append((*key, len(scores), *np.sort(scores)[indices].tolist()))
    assert_same_rows(
        collect_tuples(estimates.approx_tag_sentiment_quantiles(spark, folder)),
        expected,
    )


def test_sampled_means_are_deterministic_and_within_tolerance(spark, settings, groups):
    folder, scores_by_group = groups
    actual = collect_dicts(estimates.sampled_tag_sentiment(spark, folder))
    assert (
        len(actual) == len(scores_by_group)
        and max(map(len, scores_by_group.values())) > 200
    )
    for row in actual:
        scores = scores_by_group[row["post_kind"], row["_Tags"]]
        tolerance = 5 * scores.std() / 200**0.5 if len(scores) > 200 else 1e-9
        assert (row["post_count"], row["sample_count"]) == (
            len(scores),
            min(len(scores), 200),
        )
        assert row["compound_estimate"] == pytest.approx(scores.mean(), abs=tolerance)
    settings("spark.sql.shuffle.partitions", 3)
    assert_same_rows(
        collect_dicts(estimates.sampled_tag_sentiment(spark, folder)), actual
    )
