"""Jobs that analyze sentiment for the top tags."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lower,
    month,
    rint,
    sqrt,
    try_divide,
    when,
    year,
)

from threadlens.functions.dates import utc_month
from threadlens.functions.numbers import wide
from threadlens.operators import reports, threads, tone
from threadlens.operators.ranking import top_per_group
from threadlens.operators.sizing import broadcast_if_small
from threadlens.operators.tags import TOP_TAGS, get_top_tag_names
from threadlens.sentiment import FLAGS, SCORES
from threadlens.sources.folder import DataFolder
from threadlens.storage.scratch import materialize

# Compound scores have four decimal places, so this factor scales them to integers.
COMPOUND_STEPS = 10_000


def tag_sentiment_report(
    spark: SparkSession, data_dir: str, tag_limit: int | None = TOP_TAGS
) -> DataFrame:
    """Question 2: report mean sentiment per top tag, separately for questions and answers.

    Rows form two chart series, questions then answers, each sorted by ``polarity_rank``.
    """
    data = DataFolder(spark, data_dir)
    tags = get_top_tag_names(data.posts, tag_limit)
    return reports.rank_tag_sentiment(data.posts, data.scorer, tags)


def capped_tag_sentiment(
    spark: SparkSession,
    data_dir: str,
    row_limit: int | None = 1200,
    tag_limit: int | None = TOP_TAGS,
) -> DataFrame:
    """Preview question 2 on the first ``row_limit`` rows of each post kind; 0 means no limit."""
    data = DataFolder(spark, data_dir)
    tags = get_top_tag_names(data.posts, tag_limit)
    return reports.compute_tag_sentiment(data.posts, data.scorer, tags, row_limit)


def tag_comment_sentiment_report(
    spark: SparkSession, data_dir: str, tag_limit: int | None = TOP_TAGS
) -> DataFrame:
    """Question 3: report mean comment sentiment per top tag, separately for questions and answers."""
    data = DataFolder(spark, data_dir)
    tags = get_top_tag_names(data.posts, tag_limit)
    return reports.tag_comment_sentiment(data.comments, data.posts, data.scorer, tags)


def top_tag_comments_scored(
    spark: SparkSession, data_dir: str, tag_limit: int | None = TOP_TAGS
) -> DataFrame:
    """Score the comments on top-tag questions and their answers, with one row per matching tag."""
    data = DataFolder(spark, data_dir)
    tags = get_top_tag_names(data.posts, tag_limit)
    comments = threads.get_tagged_comments(data.comments, data.posts, tags)
    scored = threads.per_tag(data.scorer.add_sentiment(comments, "_Text"))
    return scored.select(
        "post_kind", "_Id", "_PostId", "_Text", "_Tags", *SCORES, *FLAGS
    )


def most_negative_comments(
    spark: SparkSession,
    data_dir: str,
    per_tag: int = 10,
    tag_limit: int | None = TOP_TAGS,
) -> DataFrame:
    """Return the most negative comments in each top tag for moderator review.

    Ranking uses only scores and IDs; the text is joined back for the selected comments afterwards.
    """
    data = DataFolder(spark, data_dir)
    tags = get_top_tag_names(data.posts, tag_limit)
    negative_comments = materialize(
        data.scorer.ensure_sentiment(data.comments, "_Text")
        .filter(col("overall_is_negative") == 1)
        .select("_Id", "_PostId", "compound")
        .distinct()
    )
    candidates = threads.per_tag(
        threads.get_tagged_comments(negative_comments, data.posts, tags), once=True
    )
    most_negative = top_per_group(
        candidates, ["_Tags"], ["compound", "_Id"], per_tag, "comment_rank"
    )
    max_rows = None if tags is None else len(tags) * per_tag
    return (
        data.comments.select("_Id", "_Text")
        .join(broadcast_if_small(most_negative, max_rows), "_Id")
        .select(
            "_Tags", "comment_rank", "_Id", "_PostId", "post_kind", "_Text", "compound"
        )
        .distinct()
    )


def tag_sentiment_words(
    spark: SparkSession,
    data_dir: str,
    per_direction: int = 10,
    tag_limit: int | None = TOP_TAGS,
) -> DataFrame:
    """Find the words with the most positive and negative total valence in each top tag's questions."""
    data = DataFolder(spark, data_dir)
    questions = threads.tagged_questions(
        data.posts, get_top_tag_names(data.posts, tag_limit)
    )
    total_valence = col("total")
    word_totals = (
        threads.per_tag(data.scorer.explain(questions, "_Body"))
        .groupBy("_Tags", lower("token").alias("word"))
        .agg(
            count("*").alias("occurrences"),
            F.sum(col("valence").cast("decimal(28, 12)")).alias("total"),
        )
        .filter(total_valence != 0)
        .withColumn(
            "direction", when(total_valence > 0, "positive").otherwise("negative")
        )
    )
    order_by = [F.abs(total_valence).desc(), "word"]
    return top_per_group(
        word_totals, ["_Tags", "direction"], order_by, per_direction, "word_rank"
    ).select(
        "_Tags",
        "word",
        "direction",
        "word_rank",
        "occurrences",
        total_valence.cast("double").alias("total_valence"),
    )


def tag_sentiment_trend(
    spark: SparkSession,
    data_dir: str,
    trailing_months: int = 3,
    tag_limit: int | None = TOP_TAGS,
) -> DataFrame:
    """Compute monthly sentiment per top tag and post kind, with a post-weighted trailing mean."""
    data = DataFolder(spark, data_dir)
    tags = get_top_tag_names(data.posts, tag_limit)
    dated_posts = data.posts.dropna(subset=["_CreationDate"])
    scored = tone.score_thread_posts(dated_posts, tags, data.scorer).withColumn(
        "month_start", utc_month(col("_CreationDate"))
    )
    trailing_window = (
        Window.partitionBy("post_kind", "_Tags")
        .orderBy(year("month_start") * 12 + month("month_start"))
        .rangeBetween(1 - trailing_months, 0)
    )
    trailing_mean = F.sum("sum_compound").over(trailing_window) / F.sum(
        "text_count"
    ).over(trailing_window)
    return tone.aggregate_posts_by_tag(
        scored, data.posts, tags, by=["month_start"]
    ).select(
        "post_kind",
        "_Tags",
        "month_start",
        col("text_count").alias("post_count"),
        tone.mean_from_totals("compound").alias("average_compound"),
        trailing_mean.alias("trailing_compound"),
    )


def accepted_vs_other_answers(
    spark: SparkSession, data_dir: str, tag_limit: int | None = TOP_TAGS
) -> DataFrame:
    """Compare the sentiment and votes of accepted and non-accepted answers in each top tag."""
    data = DataFolder(spark, data_dir)
    scored = data.scorer.ensure_sentiment(threads.answers(data.posts), "_Body")
    totals = tone.aggregate_posts_by_tag(
        threads.mark_accepted(scored, data.posts),
        data.posts,
        get_top_tag_names(data.posts, tag_limit),
        by=["is_accepted"],
        more_totals=[
            F.sum(col("_Score").cast("double")).alias("votes"),
            count("_Score").alias("voted_answers"),
        ],
    )
    return totals.select(
        "_Tags",
        "is_accepted",
        col("text_count").alias("answer_count"),
        *tone.averages_from_totals(),
        try_divide("votes", "voted_answers").alias("mean_votes"),
    )


def question_answer_tone(
    spark: SparkSession, data_dir: str, tag_limit: int | None = TOP_TAGS
) -> DataFrame:
    """Compute the correlation and regression slope of answer on question sentiment per top tag.

    Answers are pre-aggregated by question before the join. The sums use exact integer arithmetic,
    so a constant score has zero variance and yields null instead of floating-point noise.
    """
    data = DataFolder(spark, data_dir)
    scaled_score = rint(col("compound") * COMPOUND_STEPS).cast("bigint")
    questions = threads.tagged_questions(
        data.posts, get_top_tag_names(data.posts, tag_limit)
    )
    questions = data.scorer.ensure_sentiment(questions, "_Body").select(
        "_Id", "tag_list", scaled_score.alias("x")
    )
    answer_totals = (
        data.scorer.ensure_sentiment(threads.answers(data.posts), "_Body")
        .groupBy(col("_ParentId").alias("_Id"))
        .agg(
            count("*").alias("n"),
            F.sum(scaled_score).alias("y"),
            F.sum(wide(scaled_score * scaled_score)).alias("yy"),
        )
    )
    n = wide(col("n"))
    x = wide(col("x"))
    y = wide(col("y"))
    pair_count = F.sum(n)
    sum_x = F.sum(n * x)
    sum_y = F.sum(y)
    scaled_var_x = (pair_count * F.sum(n * x * x) - sum_x * sum_x).cast("double")
    scaled_var_y = (pair_count * F.sum("yy") - sum_y * sum_y).cast("double")
    scaled_cov = (pair_count * F.sum(x * y) - sum_x * sum_y).cast("double")
    return (
        threads.per_tag(questions.join(answer_totals, "_Id"))
        .groupBy("_Tags")
        .agg(
            F.sum("n").alias("pair_count"),
            (sum_x.cast("double") / F.sum("n") / COMPOUND_STEPS).alias(
                "question_compound"
            ),
            (sum_y.cast("double") / F.sum("n") / COMPOUND_STEPS).alias(
                "answer_compound"
            ),
            try_divide(scaled_cov, sqrt(scaled_var_x * scaled_var_y)).alias(
                "correlation"
            ),
            try_divide(scaled_cov, scaled_var_x).alias("slope"),
        )
    )
