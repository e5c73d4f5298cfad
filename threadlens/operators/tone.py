"""Aggregate sentiment scores over groups of texts.

Means are represented as *totals*: a count and one sum per score. Totals are additive, so texts
can be pre-aggregated before joins. This avoids skew: a question with a third of all answers, or a
user with a third of all posts, is reduced to a single row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, size, try_divide, when

from threadlens.functions.tags import parse_tags
from threadlens.operators.sizing import broadcast_if_small
from threadlens.operators.threads import (
    Tags,
    is_post_type,
    per_tag,
    post_kind,
    tagged_questions,
)
from threadlens.schemas import PostType
from threadlens.sentiment import Scorer

AVERAGED_SCORES = ("positive", "negative", "neutral", "compound")
AVERAGE_COLUMNS = tuple(f"average_{score}" for score in AVERAGED_SCORES)
TOTAL_COLUMNS = (
    "text_count",
    *(f"sum_{score}" for score in AVERAGED_SCORES),
    "total_positive",
    "total_negative",
)


def total_aggregates() -> list[Column]:
    """Return aggregate expressions that compute ``TOTAL_COLUMNS`` from scored rows."""
    return [
        count("*").alias("text_count"),
        *[F.sum(score).alias(f"sum_{score}") for score in AVERAGED_SCORES],
        F.sum("overall_is_positive").alias("total_positive"),
        F.sum("overall_is_negative").alias("total_negative"),
    ]


def sum_aggregates(columns: Sequence[str] = TOTAL_COLUMNS) -> list[Column]:
    """Return aggregate expressions that sum partial totals."""
    return [F.sum(name).alias(name) for name in columns]


def mean_from_totals(score: str) -> Column:
    """Compute the mean of a score from totals, or null if there are no texts."""
    return try_divide(f"sum_{score}", "text_count")


def averages_from_totals() -> list[Column]:
    """Return expressions that compute ``AVERAGE_COLUMNS`` from totals."""
    return [
        mean_from_totals(score).alias(f"average_{score}") for score in AVERAGED_SCORES
    ]


def score_thread_posts(posts: DataFrame, tags: Tags, scorer: Scorer) -> DataFrame:
    """Score questions that have any of ``tags``, and all answers with a non-null ``_ParentId``.

    Filtering answers to those questions would shuffle their bodies. For a broad set of tags, that
    costs more than scoring the extra answers.
    """
    is_question = is_post_type(PostType.QUESTION) & (
        size(parse_tags(col("_Tags"), tags)) > 0
    )
    is_answer = is_post_type(PostType.ANSWER) & col("_ParentId").isNotNull()
    return scorer.ensure_sentiment(posts.filter(is_question | is_answer), "_Body")


def aggregate_posts_by_tag(
    scored_posts: DataFrame,
    posts: DataFrame,
    tags: Tags,
    by: Sequence[str] = (),
    more_totals: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate scored questions and answers into totals per ``post_kind``, ``_Tags`` and ``by``.

    A post counts once per occurrence of a matching tag on its question, which is looked up in
    ``posts``. The ``by`` columns should have low cardinality. ``more_totals`` holds additional
    sum or count expressions.
    """
    question_id = when(is_post_type(PostType.QUESTION), col("_Id")).otherwise(
        col("_ParentId")
    )
    group_keys = [question_id.alias("_Id"), post_kind(), *by]
    question_totals = scored_posts.groupBy(*group_keys).agg(
        *total_aggregates(), *more_totals
    )
    tagged_totals = question_totals.join(
        tagged_questions(posts, tags).select("_Id", "tag_list"), "_Id"
    )
    sum_exprs = sum_aggregates(question_totals.columns[len(group_keys) :])
    return per_tag(tagged_totals).groupBy("post_kind", "_Tags", *by).agg(*sum_exprs)


def aggregate_comments_by_tag(
    scored_comments: DataFrame, tagged_posts: DataFrame
) -> DataFrame:
    """Aggregate scored comments into totals by their post's ``post_kind`` and ``_Tags``.

    ``tagged_posts`` is the output of ``get_tagged_posts``.
    """
    post_totals = scored_comments.groupBy(col("_PostId").alias("_Id")).agg(
        *total_aggregates()
    )
    tagged_totals = post_totals.join(
        tagged_posts.select("_Id", "post_kind", "tag_list"), "_Id"
    )
    return per_tag(tagged_totals).groupBy("post_kind", "_Tags").agg(*sum_aggregates())


def aggregate_selected_posts(
    selection: DataFrame, max_rows: int | None, posts: DataFrame, scorer: Scorer
) -> DataFrame:
    """Score only the posts in ``selection`` and compute totals per ``post_kind`` and ``_Tags``.

    Posts are matched on ``_Id``. ``max_rows`` is an upper bound on the selected rows, if known.
    """
    post_tags = selection.groupBy("_Id", "post_kind").agg(
        collect_list("_Tags").alias("tag_list")
    )
    selected_posts = posts.join(broadcast_if_small(post_tags, max_rows), "_Id")
    scored_posts = scorer.ensure_sentiment(selected_posts, "_Body")
    return per_tag(scored_posts).groupBy("post_kind", "_Tags").agg(*total_aggregates())


def score_distinct_comments(
    comments: DataFrame, scorer: Scorer, *columns: str
) -> DataFrame:
    """Score comments and return deduplicated rows of ``_Id``, ``compound`` and ``columns``."""
    return (
        scorer.ensure_sentiment(comments, "_Text")
        .select("_Id", "compound", *columns)
        .distinct()
    )
