"""Compare job output with hand-computed rows on synthetic data with nulls, ties and duplicates."""

import math
from datetime import date, datetime

import pytest

from tests.support import tables
from tests.support.compare import assert_same_rows, collect_tuples
from threadlens import catalog


def at(text):
    return text and datetime.fromisoformat(f"{text}+00:00")


POST_COLUMNS = "_Id _PostTypeId _ParentId _AcceptedAnswerId _OwnerUserId _Tags _Body _Score".split()
POSTS = [
    (1, 1, None, 11, 1, "<a><b>", "good", None, "2020-01-31 23:00"),
    (2, 1, None, 11, 2, "<a><a>", "bad", None, "2020-03-01 00:00"),
    (3, 1, None, 99, None, "<b><a>", "great", None, "2021-01-01 00:00"),
    (4, 1, None, 1, 9, "<c>", None, None, None),
    (11, 2, 1, None, 2, None, "great", 4, "2020-02-01 00:00"),
    (12, 2, 1, None, 1, None, "bad", None, "2020-01-31 22:00"),
    (13, 2, 2, None, None, None, "good", 1, "2020-03-01 00:10"),
    (14, 2, None, None, 1, None, "good", None, None),
    (15, 2, 11, None, 3, None, "bad", None, None),
    (20, 5, None, None, 1, "<c>", "plain text", None, "2021-06-01 00:00"),
]
USERS = [(1, "Ann", 500), (2, "Bo", 100), (3, "Cy", None), (4, "Di", 99)]
COMMENTS = [
    (101, 1, 2, "bad", "2020-02-01 23:50"),
    (101, 1, 2, "bad", "2020-02-01 23:50"),
    (102, 1, None, "bad", "2020-02-02 00:20"),
    (103, 1, 1, None, "2020-02-02 00:21"),
    (104, 13, 8, "great", "2020-03-01 01:00"),
    (105, None, 2, "good", None),
    (106, 88, 3, "bad", "2020-03-01 02:00"),
]
BEANS = [
    (1, "A", 0.0, 1.0),
    (2, "A", 10.0, 3.0),
    (3, "A", 10.0, math.nan),
    (4, "B", 20.0, math.inf),
    (5, "a", 5.0, 2.0),
    (6, None, 40.0, None),
]

# Compound scores: G for "good", -G for "bad" and R for "great".
G, R = 0.4588, 0.6124
JAN, FEB, MAR = (date(2020, month, 1) for month in (1, 2, 3))
NEXT_JAN = date(2021, 1, 1)

EXPECTED = {
    "converted_posts_check": [(22, 10, 4)],
    "forum_link_audit": [
        ("answer_parent", 14, None, "null_target"),
        ("answer_parent", 15, 11, "wrong_type"),
        ("accepted_answer", 2, 11, "other_question"),
        ("accepted_answer", 3, 99, "missing_target"),
        ("accepted_answer", 4, 1, "wrong_type"),
        ("post_owner", 4, 9, "missing_target"),
        ("comment_post", 105, None, "null_target"),
        ("comment_post", 106, 88, "missing_target"),
        ("comment_user", 104, 8, "missing_target"),
    ],
    "post_counter_audit": [
        (1, "_CommentCount", 1, 3),
        (2, "_AnswerCount", None, 1),
        (13, "_CommentCount", None, 1),
    ],
    "tag_monthly_volume": [
        ("a", JAN, 1, 0.5, 1),
        ("a", MAR, 2, 1.0, 3),
        ("a", NEXT_JAN, 1, 0.5, 4),
        ("b", JAN, 1, 0.5, 1),
        ("b", NEXT_JAN, 1, 0.5, 2),
        ("c", date(2021, 6, 1), 1, 1.0, 1),
    ],
    "rising_tags": [(2021, "c", 1, 1, 0, 1 / 3), (2021, "b", 2, 1, 1, 1 / 3 - 1 / 4)],
    "tag_pairs": [("a", "b", 2, 3, 2, 2 / 3)],
    "tag_clusters": [("a", 3, "a", 2), ("b", 2, "a", 2), ("c", 1, "c", 1)],
    "tag_answer_rates": [
        ("a", 3, 2, 1, 2100.0),
        ("b", 2, 1, 1, 3600.0),
        ("c", 1, 0, 0, None),
    ],
    "tag_comment_sentiment_report": [
        *[("question", tag, 4, 0.0, 0.75, 0.0, -3 * G / 4) for tag in "ab"],
        ("answer", "a", 2, 1.0, 0.0, 0.0, R),
    ],
    "top_tag_comments_scored": [
        *[("question", 101, 1, "bad", tag, 1.0, 0.0, 0.0, -G, 0, 1) for tag in "aabb"],
        *[("question", 102, 1, "bad", tag, 1.0, 0.0, 0.0, -G, 0, 1) for tag in "ab"],
        *[("question", 103, 1, None, tag, 0.0, 0.0, 0.0, 0.0, 0, 0) for tag in "ab"],
        *[("answer", 104, 13, "great", tag, 0.0, 1.0, 0.0, R, 1, 0) for tag in "aa"],
    ],
    "most_negative_comments": [
        *[(tag, 1, 101, 1, "question", "bad", -G) for tag in "ab"],
        *[(tag, 2, 102, 1, "question", "bad", -G) for tag in "ab"],
    ],
    "tag_sentiment_words": [
        *[(tag, "great", "positive", 1, 1, 3.0) for tag in "ab"],
        *[(tag, "good", "positive", 2, 1, 2.0) for tag in "ab"],
        ("a", "bad", "negative", 1, 2, -4.0),
    ],
    "tag_sentiment_trend": [
        *[("question", tag, JAN, 1, G, G) for tag in "ab"],
        ("question", "a", MAR, 2, -G, -G / 3),
        *[("question", tag, NEXT_JAN, 1, R, R) for tag in "ab"],
        *[("answer", tag, JAN, 1, -G, -G) for tag in "ab"],
        *[("answer", tag, FEB, 1, R, (R - G) / 2) for tag in "ab"],
        ("answer", "a", MAR, 2, G, (R + G) / 4),
    ],
    "accepted_vs_other_answers": [
        *[(tag, True, 1, 1.0, 0.0, 0.0, R, 4.0) for tag in "ab"],
        ("a", False, 3, 2 / 3, 1 / 3, 0.0, G / 3, 1.0),
        ("b", False, 1, 0.0, 1.0, 0.0, -G, None),
    ],
    "question_answer_tone": [
        (
            "a",
            4,
            0.0,
            0.2678,
            -0.382 / math.sqrt(R**2 + 3 * G**2 - 4 * 0.2678**2),
            -0.191 / G,
        ),
        ("b", 2, G, (R - G) / 2, None, None),
    ],
    "thread_sentiment": [
        (1, G, 2, (R - G) / 2, R, 3, -2 * G / 3),
        (2, -G, 1, G, None, 1, R),
        (3, R, 0, None, None, 0, None),
        (4, 0.0, 0, None, None, 0, None),
    ],
    "tag_experts_by_accepted": [(tag, 2, "Bo", 1, 1, 1, 1.0, R) for tag in "ab"],
    "tag_expert_concentration": [(tag, 2, 2, 1.0, 1) for tag in "ab"],
    "experts_vs_other_authors": [
        ("expert", "question", 1, G, 1.0),
        ("expert", "answer", 2, 0.0, 0.5),
        ("expert", "other", 1, 0.0, 0.0),
        ("expert", "all", 4, G / 4, 0.5),
        ("member", "question", 1, -G, 0.0),
        ("member", "answer", 2, (R - G) / 2, 0.5),
        ("member", "all", 3, (R - 2 * G) / 3, 1 / 3),
        ("unknown", "question", 2, R / 2, 0.5),
        ("unknown", "answer", 1, G, 1.0),
        ("unknown", "all", 3, (R + G) / 3, 2 / 3),
        ("all", "question", 4, R / 4, 0.5),
        ("all", "answer", 5, R / 5, 0.6),
        ("all", "other", 1, 0.0, 0.0),
        ("all", "all", 10, R / 5, 0.5),
    ],
    "reputation_band_sentiment": [
        (100, 2, 2, 6, R / 6, (G / 4 + (R - G) / 2) / 2),
        (10, 1, 0, 0, None, None),
        (0, 1, 1, 1, -G, -G),
    ],
    "user_sentiment_profile": [
        (1, 500, 1, 2, 1, G, 0.0, 0.0),
        (2, 100, 1, 1, 2, -G, R, 0.0),
        (3, None, 0, 1, 1, None, -G, -G),
        (4, 99, 0, 0, 0, None, None, None),
    ],
    "newcomer_retention": [
        (2020, "negative", 1, 1, 1.0),
        (2020, "positive", 1, 0, 0.0),
    ],
    "bean_class_counts": [
        ("A", 3, 0.6, 1),
        ("B", 1, 0.2, 2),
        ("a", 1, 0.2, 3),
        (None, 1, None, None),
    ],
    "bean_pair_bins": [
        ("A", "Area", "Perimeter", 1, 1, 1),
        ("A", "Area", "Perimeter", 6, 20, 1),
        ("a", "Area", "Perimeter", 3, 11, 1),
    ],
    "bean_feature_histograms": [
        ("A", "Area", 1, 0.0, 2.0, 1),
        ("A", "Area", 6, 10.0, 12.0, 2),
        ("B", "Area", 11, 20.0, 22.0, 1),
        ("a", "Area", 3, 4.0, 6.0, 1),
        ("A", "Perimeter", 1, 1.0, 1.1, 1),
        ("A", "Perimeter", 20, 2.9, 3.0, 1),
        ("a", "Perimeter", 11, 2.0, 2.1, 1),
    ],
    "bean_feature_correlations": [("A", 2, 1.0), ("B", 0, None), ("a", 1, None)],
    "stream_tag_counts": [
        ("a", 4, at("2020-01-31 23:00"), at("2021-01-01 00:00")),
        ("b", 2, at("2020-01-31 23:00"), at("2021-01-01 00:00")),
        ("c", 2, at("2021-06-01 00:00"), at("2021-06-01 00:00")),
    ],
    "stream_accepted_answers": [(1, 11, 2, 3600.0, R), (2, 11, 2, -29 * 86_400.0, R)],
    "stream_tag_leaders": [(tag, owner, owner, 1) for tag in "ab" for owner in (1, 2)],
    "stream_daily_comment_sentiment": [
        (FEB, 1, 0.0, 1.0, 0.0, -G, 0, 1),
        (date(2020, 2, 2), 2, 0.0, 0.5, 0.0, -G / 2, 0, 1),
        (MAR, 2, 0.5, 0.5, 0.0, (R - G) / 2, 1, 1),
    ],
    "stream_tag_comment_sentiment": [
        *[("question", tag, 3, 0.0, 2 / 3, 0.0, -2 * G / 3) for tag in "ab"],
        ("answer", "a", 2, 1.0, 0.0, 0.0, R),
    ],
    "stream_comment_bursts": [
        (1, at("2020-02-01 23:50"), at("2020-02-02 00:21"), 3, 2, -2 * G / 3, True)
    ],
}
JOB_OPTIONS = {"experts_vs_other_authors": {"user_limit": 1}}
RESULT_SELECTORS = {
    "converted_posts_check": lambda df: df.drop("column_names"),
    "experts_vs_other_authors": lambda df: df.select(
        "cohort", "post_kind", "post_count", "average_compound", "positive_share"
    ),
    "bean_feature_correlations": lambda df: df.filter(
        "feature_x = 'Area' AND feature_y = 'Perimeter' OR sample_count > 0"
    ).drop("feature_x", "feature_y"),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    def build_records(columns, rows):
        return [
            dict(zip(columns, row)) | {"_CreationDate": at(row[-1])} for row in rows
        ]

    posts = build_records(POST_COLUMNS, POSTS)
    posts[0] |= {"_AnswerCount": 2, "_CommentCount": 1}
    return tables.write_data_folder(
        tmp_path_factory.mktemp("worked"),
        forum_posts=posts,
        forum_users=[
            dict(zip(("_Id", "_DisplayName", "_Reputation"), row)) for row in USERS
        ],
        forum_comments=build_records(("_Id", "_PostId", "_UserId", "_Text"), COMMENTS),
        bean_samples=[
            dict(zip(("sample_id", "Class", "Area", "Perimeter"), row)) for row in BEANS
        ],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_hand_computed_rows(spark, request, ahead, folder, name):
    def run(name):
        result_df = catalog.discover_jobs()[name](
            spark, folder, **JOB_OPTIONS.get(name, {})
        )
        return collect_tuples(
            RESULT_SELECTORS[name](result_df) if name in RESULT_SELECTORS else result_df
        )

    assert_same_rows(ahead(request.node, run), EXPECTED[name])
