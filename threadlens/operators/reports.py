"""Report tables that answer five standard questions about a forum.

1. Which tags have the most posts?
2. What is the sentiment of questions, and of answers, in each top tag?
3. What is the sentiment of the comments on them?
4. Who are the top answerers in each top tag, and what is the sentiment of their answers?
5. How do posts by the highest-reputation users compare with all posts?

The first table for question 5 comes from ``experts.reputation_experts``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from threadlens.operators import experts, threads, tone
from threadlens.operators.ranking import add_global_rank
from threadlens.operators.tags import TOP_TAGS, get_top_tags
from threadlens.operators.threads import Tags
from threadlens.schemas import PostType
from threadlens.sentiment import Scorer
from threadlens.storage.scratch import materialize

POST_KINDS = ("question", "answer")


def compute_tag_volume(posts: DataFrame, limit: int | None = TOP_TAGS) -> DataFrame:
    """Return the top tags in rank order with post counts, raw and in millions, for a bar chart."""
    posts_millions = (col("counts") / 1_000_000).alias("posts_millions")
    return get_top_tags(posts, limit).select(
        "_Tags", "tag_rank", "counts", posts_millions
    )


def compute_tag_sentiment(
    posts: DataFrame, scorer: Scorer, tags: Tags, row_limit: int | None = None
) -> DataFrame:
    """Compute the post count and mean scores per tag, separately for questions and answers.

    ``row_limit`` caps the number of (post, tag) rows per post kind, taking the lowest ids first.
    """
    if row_limit:
        questions_df, answers_df = (
            threads.explode_posts_by_tag(posts, post_type, tags, row_limit).select(
                "_Id", "_Tags", threads.post_kind()
            )
            for post_type in PostType
        )
        totals_df = tone.aggregate_selected_posts(
            questions_df.union(answers_df), 2 * row_limit, posts, scorer
        )
    else:
        totals_df = tone.aggregate_posts_by_tag(
            tone.score_thread_posts(posts, tags, scorer), posts, tags
        )
    post_count = col("text_count").alias("post_count")
    return totals_df.select(
        "post_kind", "_Tags", post_count, *tone.averages_from_totals()
    )


def rank_tag_sentiment(
    posts: DataFrame, scorer: Scorer, tags: Tags, row_limit: int | None = None
) -> DataFrame:
    """Add ``polarity_rank`` to ``compute_tag_sentiment``, sorted most positive first per kind."""
    report_df = compute_tag_sentiment(posts, scorer, tags, row_limit)
    # Round so that floating-point summation order does not break ties between equal means.
    order_by = [F.round("average_compound", 9).desc(), "_Tags"]
    if tags is None:
        report_df = materialize(report_df)
        questions_df, answers_df = (
            add_global_rank(
                report_df.filter(col("post_kind") == kind), order_by, "polarity_rank"
            )
            for kind in POST_KINDS
        )
        ranked_df = questions_df.union(answers_df)
    else:
        window = Window.partitionBy("post_kind").orderBy(*order_by)
        ranked_df = report_df.withColumn("polarity_rank", row_number().over(window))
    return ranked_df.orderBy(desc("post_kind"), "polarity_rank")


def get_polarity_series(ranked_df: DataFrame, post_type: PostType) -> DataFrame:
    """Extract one ``(_Tags, average_compound)`` bar chart series from ``rank_tag_sentiment``."""
    filtered_df = ranked_df.filter(col("post_kind") == PostType(post_type).name.lower())
    return filtered_df.orderBy("polarity_rank").select("_Tags", "average_compound")


def compute_comment_averages(totals_df: DataFrame) -> DataFrame:
    """Convert comment totals per ``post_kind`` and ``_Tags`` into counts and mean scores."""
    comment_count = col("text_count").alias("comment_count")
    return totals_df.select(
        "post_kind", "_Tags", comment_count, *tone.averages_from_totals()
    )


def tag_comment_sentiment(
    comments: DataFrame, posts: DataFrame, scorer: Scorer, tags: Tags
) -> DataFrame:
    """Compute the comment count and mean scores per tag, separately for questions and answers."""
    scored_df = scorer.ensure_sentiment(comments, "_Text")
    return compute_comment_averages(
        tone.aggregate_comments_by_tag(scored_df, threads.get_tagged_posts(posts, tags))
    )


def get_top_answerers(
    users: DataFrame,
    posts: DataFrame,
    scorer: Scorer,
    tags: Tags,
    limit: int = experts.EXPERTS_PER_TAG,
) -> DataFrame:
    """Return each tag's experts. Despite its name, ``total_accepted_answers`` counts all answers."""
    return experts.find_tag_experts(users, posts, scorer, tags, limit).select(
        "_Tags",
        "_Id",
        "_DisplayName",
        col("answer_count").alias("total_accepted_answers"),
        *tone.AVERAGE_COLUMNS,
        "UpVotesToDownVotes",
    )


def overall_sentiment(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Aggregate all posts into one row of mean scores and positive, negative and total counts."""
    totals_df = scorer.ensure_sentiment(posts, "_Body").agg(*tone.total_aggregates())
    total_count = col("text_count").alias("total_count")
    return totals_df.select(
        *tone.averages_from_totals(), "total_positive", "total_negative", total_count
    )
