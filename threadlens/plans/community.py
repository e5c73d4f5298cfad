"""Jobs that analyze community sentiment: overall, by reputation, by user and by thread."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    length,
    lit,
    rint,
    rpad,
    struct,
    when,
    zeroifnull,
)

from threadlens.functions.dates import MICROS_PER_SECOND, micros_between, utc_year
from threadlens.operators import reports, threads, tone
from threadlens.operators.experts import TOP_USERS, get_top_users
from threadlens.operators.sizing import broadcast_if_small
from threadlens.operators.skew import salted_join
from threadlens.plans.tag_sentiment import COMPOUND_STEPS
from threadlens.schemas import PostType
from threadlens.sources.folder import DataFolder
from threadlens.storage import files
from threadlens.storage.scratch import materialize, resolve_output_dir
from threadlens.storage.sinks import write_csv_report


def overall_sentiment_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute sentiment across all posts, the baseline for question 5.

    The single-row result is also written to ``overall_sentiment.csv``, overwriting any existing one.
    """
    data = DataFolder(spark, data_dir)
    report = materialize(reports.overall_sentiment(data.posts, data.scorer))
    output_dir = resolve_output_dir(spark, out_dir, "overall-sentiment")
    write_csv_report(report, files.join(output_dir, "overall_sentiment.csv"))
    return report


def experts_vs_other_authors(
    spark: SparkSession, data_dir: str, user_limit: int = TOP_USERS
) -> DataFrame:
    """Compare sentiment of top-reputation users, other members and unknown authors by post kind.

    Subtotal rows have the value ``all`` in ``cohort``, ``post_kind`` or both.
    """
    data = DataFolder(spark, data_dir)
    top_users = get_top_users(data.users, user_limit).select(
        "_Id", lit("expert").alias("cohort")
    )
    cohorts = (
        data.users.select("_Id")
        .join(broadcast_if_small(top_users, user_limit or None), "_Id", "left")
        .fillna("member", ["cohort"])
    )
    text_count = col("text_count")
    return (
        data.scorer.ensure_sentiment(data.posts, "_Body")
        .groupBy(col("_OwnerUserId").alias("_Id"), threads.post_kind())
        .agg(*tone.total_aggregates())
        .join(cohorts, "_Id", "left")
        .fillna("unknown", ["cohort"])
        .cube("cohort", "post_kind")
        .agg(*tone.sum_aggregates())
        .filter(text_count > 0)
        .fillna("all", ["cohort", "post_kind"])
        .select(
            "cohort",
            "post_kind",
            text_count.alias("post_count"),
            *tone.averages_from_totals(),
            (col("total_positive") / text_count).alias("positive_share"),
            (col("total_negative") / text_count).alias("negative_share"),
        )
    )


def reputation_band_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate post sentiment by author reputation, bucketed by powers of ten.

    Means are computed per post and per author; a prolific author cannot dominate the latter.
    """
    data = DataFolder(spark, data_dir)
    author_totals = (
        data.scorer.ensure_sentiment(data.posts, "_Body")
        .groupBy(col("_OwnerUserId").alias("_Id"))
        .agg(*tone.total_aggregates())
    )
    reputation = col("_Reputation")
    power_of_ten = rpad(lit("1"), length(reputation.cast("string")), "0").cast("bigint")
    return (
        data.users.join(author_totals, "_Id", "left")
        .groupBy(when(reputation >= 1, power_of_ten).otherwise(0).alias("band_floor"))
        .agg(
            count("*").alias("user_count"),
            count("text_count").alias("author_count"),
            zeroifnull(F.sum("text_count")).alias("post_count"),
            (F.sum("sum_compound") / F.sum("text_count")).alias("compound_per_post"),
            avg(tone.mean_from_totals("compound")).alias("compound_per_author"),
        )
    )


def user_sentiment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean sentiment of each user's questions, answers and comments."""
    data = DataFolder(spark, data_dir)
    roles = ("question", "answer", "comment")
    posts = data.posts.withColumn("role", threads.post_kind()).filter(
        col("role").isin(*roles)
    )
    post_scores = data.scorer.ensure_sentiment(posts, "_Body").select(
        "_OwnerUserId", "role", "compound"
    )
    comment_scores = tone.score_distinct_comments(
        data.comments, data.scorer, "_UserId"
    ).select("_UserId", lit("comment"), "compound")
    compound_by_role = {
        role: when(col("role") == role, col("compound")) for role in roles
    }
    activity = (
        post_scores.union(comment_scores)
        .groupBy(col("_OwnerUserId").alias("_Id"))
        .agg(
            *[count(compound_by_role[role]).alias(f"{role}_count") for role in roles],
            *[avg(compound_by_role[role]).alias(f"{role}_compound") for role in roles],
        )
    )
    profiles = data.users.select("_Id", "_Reputation").join(activity, "_Id", "left")
    return profiles.fillna(0, [f"{role}_count" for role in roles])


def thread_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-thread sentiment for the question, its answers and all comments on either."""
    data = DataFolder(spark, data_dir)
    comment_totals = (
        tone.score_distinct_comments(data.comments, data.scorer, "_PostId")
        .groupBy(col("_PostId").alias("_Id"))
        .agg(count("*").alias("comments"), F.sum("compound").alias("comment_sum"))
    )
    is_question, is_answer = (col("post_kind") == kind for kind in reports.POST_KINDS)
    thread_posts = data.posts.select("*", threads.post_kind()).withColumn(
        "thread_id", when(is_question, col("_Id")).when(is_answer, col("_ParentId"))
    )
    accepted_answers = threads.questions(data.posts).select(
        col("_AcceptedAnswerId").alias("_Id"),
        col("_Id").alias("thread_id"),
        lit(True).alias("is_chosen"),
    )
    compound = col("compound")
    return (
        data.scorer.ensure_sentiment(thread_posts.dropna(subset=["thread_id"]), "_Body")
        .join(comment_totals, "_Id", "left")
        .join(accepted_answers, ["_Id", "thread_id"], "left")
        .groupBy(col("thread_id").alias("_Id"))
        .agg(
            F.max(when(is_question, compound)).alias("question_compound"),
            count_if(is_answer).alias("answer_count"),
            avg(when(is_answer, compound)).alias("answer_compound"),
            F.max(when(is_answer & col("is_chosen"), compound)).alias(
                "accepted_compound"
            ),
            zeroifnull(F.sum("comments")).alias("comment_count"),
            (F.sum("comment_sum") / F.sum("comments")).alias("comment_compound"),
        )
        .dropna(subset=["question_compound"])
    )


def newcomer_retention(
    spark: SparkSession, data_dir: str, week_hours: int = 168
) -> DataFrame:
    """Compute retention of first-time askers by cohort year and reply sentiment.

    Replies are other users' answers and comments on the first question within its first week.
    ``reception`` is the polarity of their mean sentiment, or ``none`` if there are no replies.
    A newcomer counts as returned if they post after that week. Posts and comments without a
    creation date are ignored.
    """
    data = DataFolder(spark, data_dir)
    week_micros = week_hours * 3600 * MICROS_PER_SECOND
    created_at = col("_CreationDate")
    posts = data.posts.filter(created_at.isNotNull())
    comments = data.comments.filter(created_at.isNotNull())
    question = struct(created_at.alias("asked_at"), col("_Id").alias("question_id"))
    newcomers = materialize(
        posts.dropna(subset=["_OwnerUserId"])
        .groupBy(col("_OwnerUserId").alias("asker"))
        .agg(
            F.min(when(threads.is_post_type(PostType.QUESTION), question)).alias(
                "first"
            ),
            F.max(created_at).alias("last_at"),
        )
        .dropna(subset=["first"])
        .select("asker", "first.*", "last_at")
    )

    answer_scores = data.scorer.ensure_sentiment(
        threads.answers(posts), "_Body"
    ).select("_Id", "compound", "_ParentId", "_OwnerUserId", created_at)
    comment_scores = tone.score_distinct_comments(
        comments, data.scorer, "_PostId", "_UserId", "_CreationDate"
    )
    replies = materialize(
        answer_scores.union(comment_scores).toDF(
            "_Id", "compound", "question_id", "author", "replied_at"
        )
    )
    delay_micros = micros_between(col("asked_at"), col("replied_at"))
    scaled_compound = rint(col("compound") * COMPOUND_STEPS).cast("bigint")
    reply_totals = (
        salted_join(replies, newcomers, "question_id")
        .filter(
            (delay_micros >= 0)
            & (delay_micros < week_micros)
            & ~col("author").eqNullSafe(col("asker"))
        )
        .groupBy("question_id")
        .agg(F.sum(scaled_compound).alias("steps"), count("*").alias("replies"))
    )

    scaled_threshold = col("replies") * round(
        data.scorer.rules.polarity_threshold * COMPOUND_STEPS
    )
    reception = (
        when(scaled_threshold.isNull(), "none")
        .when(col("steps") > scaled_threshold, "positive")
        .when(col("steps") < -scaled_threshold, "negative")
        .otherwise("neutral")
    )
    cohort_year = utc_year(col("asked_at"))
    returned_count = count_if(
        micros_between(col("asked_at"), col("last_at")) >= week_micros
    )
    return (
        newcomers.join(reply_totals, "question_id", "left")
        .groupBy(cohort_year.alias("cohort_year"), reception.alias("reception"))
        .agg(
            count("*").alias("newcomer_count"),
            returned_count.alias("returned_count"),
            (returned_count / count("*")).alias("return_rate"),
        )
    )
