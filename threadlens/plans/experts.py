"""Jobs that find the forum's experts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, desc, greatest, least, lit, when

from threadlens.operators import experts, reports, threads, tone
from threadlens.operators.experts import EXPERTS_PER_TAG, TOP_USERS
from threadlens.operators.pagerank import pagerank
from threadlens.operators.sizing import estimate_narrow_row_count
from threadlens.operators.tags import TOP_TAGS, build_tag_table, get_top_tag_names
from threadlens.sources.folder import DataFolder
from threadlens.storage import files
from threadlens.storage.scratch import materialize, resolve_output_dir
from threadlens.storage.sinks import write_csv_report


def tag_experts_report(
    spark: SparkSession,
    data_dir: str,
    tag_limit: int | None = TOP_TAGS,
    per_tag: int = EXPERTS_PER_TAG,
) -> DataFrame:
    """Question 4: report each top tag's most active answerers, with sentiment and vote ratio."""
    data = DataFolder(spark, data_dir)
    tags = get_top_tag_names(data.posts, tag_limit)
    report = reports.get_top_answerers(
        data.users, data.posts, data.scorer, tags, per_tag
    )
    return report.orderBy("_Tags", desc("total_accepted_answers"), "_Id")


def tag_expert_averages(
    spark: SparkSession,
    data_dir: str,
    tag_limit: int | None = TOP_TAGS,
    per_tag: int = EXPERTS_PER_TAG,
) -> DataFrame:
    """Summarize question 4 as the mean activity, sentiment and vote ratio of each tag's experts."""
    data = DataFolder(spark, data_dir)
    tags = get_top_tag_names(data.posts, tag_limit)
    report = reports.get_top_answerers(
        data.users, data.posts, data.scorer, tags, per_tag
    )
    return experts.compute_cohort_averages(report, build_tag_table(data.posts, tags))


def tag_experts_by_accepted(
    spark: SparkSession,
    data_dir: str,
    tag_limit: int | None = TOP_TAGS,
    per_tag: int = EXPERTS_PER_TAG,
) -> DataFrame:
    """Rank each top tag's experts by accepted answers, with acceptance rate and sentiment."""
    data = DataFolder(spark, data_dir)
    tags = get_top_tag_names(data.posts, tag_limit)
    ranked = experts.find_tag_experts(
        data.users, data.posts, data.scorer, tags, per_tag, accepted_only=True
    )
    return ranked.select(
        "_Tags",
        "_Id",
        "_DisplayName",
        "expert_rank",
        col("counted").alias("accepted_count"),
        "answer_count",
        (col("counted") / col("answer_count")).alias("acceptance_rate"),
        "average_compound",
    )


def single_tag_answerers(
    spark: SparkSession, data_dir: str, tag: str = "zorvex"
) -> DataFrame:
    """Compute answer count and sentiment per user for one tag; null owners share one row.

    ``total_accepted_answers`` counts all answers with a non-null owner, accepted or not.
    """
    data = DataFolder(spark, data_dir)
    questions = threads.tagged_questions(data.posts, [tag]).select("_Id", "tag_list")
    # Most tags have few enough questions to broadcast, which avoids shuffling the answers.
    answers = threads.join_parent_question(
        threads.answers(data.posts),
        questions,
        "tag_list",
        asked_bound=estimate_narrow_row_count(questions),
    )
    scored = data.scorer.add_sentiment(answers, "_Body")
    answer_count = col("text_count")
    owned_answer_count = when(col("_OwnerUserId").isNotNull(), answer_count).otherwise(
        0
    )
    return (
        threads.per_tag(scored)
        .groupBy("_OwnerUserId")
        .agg(*tone.total_aggregates())
        .select(
            "_OwnerUserId",
            answer_count.alias("answer_count"),
            owned_answer_count.alias("total_accepted_answers"),
            *tone.averages_from_totals(),
        )
    )


def tag_expert_concentration(
    spark: SparkSession, data_dir: str, tag_limit: int | None = TOP_TAGS
) -> DataFrame:
    """Measure how concentrated each top tag's answers are among its most active answerers.

    Returns the top 50 answerers' share and the number of answerers needed to cover half the answers.
    Users are bucketed by answer count; n answers produce at most sqrt(2n) buckets.
    """
    posts = DataFolder(spark, data_dir).posts
    answers = threads.tagged_answers(posts, get_top_tag_names(posts, tag_limit))
    buckets = (
        threads.per_tag(answers.dropna(subset=["_OwnerUserId"]))
        .groupBy("_Tags", "_OwnerUserId")
        .agg(count("*").alias("each"))
        .groupBy("_Tags", "each")
        .agg(count("*").alias("owners"))
    )
    answers_per_user = col("each")
    user_count = col("owners")
    tag_window = Window.partitionBy("_Tags")
    cumulative_window = tag_window.orderBy(desc("each"))
    cumulative_buckets = buckets.withColumns(
        {
            "owners_above": F.sum(user_count).over(cumulative_window) - user_count,
            "answers_above": F.sum(user_count * answers_per_user).over(
                cumulative_window
            )
            - user_count * answers_per_user,
            "half": F.sum(user_count * answers_per_user).over(tag_window) / 2,
        }
    )

    def clamp_to_bucket_size(users_needed: Column) -> Column:
        return greatest(least(users_needed, user_count), lit(0))

    top_user_count = clamp_to_bucket_size(EXPERTS_PER_TAG - col("owners_above"))
    users_for_half = clamp_to_bucket_size(
        ceil((col("half") - col("answers_above")) / answers_per_user)
    )
    return cumulative_buckets.groupBy("_Tags").agg(
        F.sum(user_count * answers_per_user).alias("answer_count"),
        F.sum(user_count).alias("answerer_count"),
        (
            F.sum(top_user_count * answers_per_user)
            / F.sum(user_count * answers_per_user)
        ).alias("top_50_share"),
        F.sum(users_for_half).alias("answerers_for_half"),
    )


def reputation_experts_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    user_limit: int = TOP_USERS,
) -> DataFrame:
    """Question 5: report post sentiment for the users with the highest reputation.

    Also writes ``expert_sentiment.csv``, sorted most negative first, overwriting any previous report.
    A ``user_limit`` of 0 includes all users and writes multiple part files in the same sort order.
    """
    data = DataFolder(spark, data_dir)
    report = materialize(
        experts.reputation_experts(data.users, data.posts, data.scorer, user_limit)
    )
    output_dir = resolve_output_dir(spark, out_dir, "reputation-experts")
    path = files.join(output_dir, "expert_sentiment.csv")
    write_csv_report(
        report, path, experts.most_negative_first(), one_file=bool(user_limit)
    )
    return report


def expert_authority_rank(
    spark: SparkSession, data_dir: str, damping: float = 0.85
) -> DataFrame:
    """Compute user authority with PageRank over weighted edges from askers to their answerers."""
    posts = DataFolder(spark, data_dir).posts
    asker_id = col("_OwnerUserId").alias("source")
    edges = (
        threads.join_parent_question(
            threads.answers(posts), threads.questions(posts), asker_id
        )
        .filter(col("source") != col("_OwnerUserId"))
        .groupBy("source", col("_OwnerUserId").alias("target"))
        .agg(count("*").alias("weight"))
    )
    return pagerank(edges, damping).toDF(
        "UserId", "answers_given", "answers_received", "authority"
    )
