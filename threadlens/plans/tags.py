"""Tag jobs that need no sentiment scoring: volume, trends, co-occurrence and answer rates."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    size,
    struct,
    when,
    zeroifnull,
)

from threadlens.functions.dates import (
    MICROS_PER_SECOND,
    micros_between,
    utc_month,
    utc_year,
)
from threadlens.functions.numbers import wide
from threadlens.functions.tags import parse_tags
from threadlens.operators import reports, threads
from threadlens.operators.components import connected_components
from threadlens.operators.medians import compute_exact_medians
from threadlens.operators.ranking import top_per_group
from threadlens.operators.skew import salted_join
from threadlens.operators.tags import (
    TOP_TAGS,
    count_questions_per_tag,
    count_tag_pairs,
    explode_tags,
    build_tag_sets,
    get_top_tag_names,
)
from threadlens.schemas import PostType
from threadlens.sources.folder import DataFolder
from threadlens.storage.scratch import materialize


def post_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each post's tag string into one row per tag."""
    posts = DataFolder(spark, data_dir).posts
    return explode_tags(
        posts.select("_Id", "_PostTypeId", "_OwnerUserId", "_CreationDate", "_Tags")
    )


def top_tags_report(
    spark: SparkSession, data_dir: str, tag_limit: int | None = TOP_TAGS
) -> DataFrame:
    """Question 1: rank tags by post count. A ``tag_limit`` of None or 0 returns all tags."""
    return reports.compute_tag_volume(DataFolder(spark, data_dir).posts, tag_limit)


def top_tag_questions(
    spark: SparkSession, data_dir: str, tag_limit: int | None = TOP_TAGS
) -> DataFrame:
    """Return the questions in the top tags, with one row per top-tag occurrence."""
    posts = DataFolder(spark, data_dir).posts
    questions = threads.explode_posts_by_tag(
        posts, PostType.QUESTION, get_top_tag_names(posts, tag_limit)
    )
    return questions.select("_Id", "_Body", "_Tags")


def top_tag_answers(
    spark: SparkSession, data_dir: str, tag_limit: int | None = TOP_TAGS
) -> DataFrame:
    """Return all answers to top-tag questions, with one row per top tag of the parent question."""
    posts = DataFolder(spark, data_dir).posts
    answers = threads.explode_posts_by_tag(
        posts, PostType.ANSWER, get_top_tag_names(posts, tag_limit)
    )
    return answers.select("_Id", "_Body", "_Tags", "_OwnerUserId")


def tag_monthly_volume(
    spark: SparkSession, data_dir: str, tag_limit: int | None = TOP_TAGS
) -> DataFrame:
    """Compute each top tag's post count, share of tag occurrences and running total by UTC month."""
    posts = DataFolder(spark, data_dir).posts
    dated_posts = posts.dropna(subset=["_CreationDate"]).select(
        utc_month(col("_CreationDate")).alias("month_start"), "_Tags"
    )
    monthly_totals = dated_posts.groupBy("month_start").agg(
        F.sum(size(parse_tags(col("_Tags")))).alias("month_total")
    )
    top_tag = explode(parse_tags(col("_Tags"), get_top_tag_names(posts, tag_limit)))
    return (
        dated_posts.withColumn("_Tags", top_tag)
        .groupBy("_Tags", "month_start")
        .agg(count("*").alias("counts"))
        .join(broadcast(monthly_totals), "month_start")  # one row per calendar month
        .select(
            "_Tags",
            "month_start",
            "counts",
            (col("counts") / col("month_total")).alias("month_share"),
            F.sum("counts")
            .over(Window.partitionBy("_Tags").orderBy("month_start"))
            .alias("running_count"),
        )
    )


def rising_tags(spark: SparkSession, data_dir: str, per_year: int = 10) -> DataFrame:
    """Find the tags whose share of all tag occurrences grew most year over year (UTC)."""
    posts = DataFolder(spark, data_dir).posts.dropna(subset=["_CreationDate"])
    yearly_counts = materialize(
        explode_tags(
            posts.select(utc_year(col("_CreationDate")).alias("post_year"), "_Tags")
        )
        .groupBy("post_year", "_Tags")
        .agg(count("*").alias("counts"))
    )
    # Both totals tables have one row per calendar year, so they are small enough to broadcast.
    yearly_totals = yearly_counts.groupBy("post_year").agg(
        F.sum("counts").alias("total")
    )
    previous_totals = yearly_totals.select(
        (col("post_year") + 1).alias("post_year"), col("total").alias("previous_total")
    )
    previous_year_window = (
        Window.partitionBy("_Tags").orderBy("post_year").rangeBetween(-1, -1)
    )
    # Gains within a year share a denominator, so their integer numerators can be compared exactly.
    current_count = wide(col("counts"))
    previous_count = wide(col("previous_counts"))
    gains = (
        yearly_counts.withColumn(
            "previous_counts", zeroifnull(F.sum("counts").over(previous_year_window))
        )
        .join(broadcast(yearly_totals), "post_year")
        .join(broadcast(previous_totals), "post_year")
        .withColumn(
            "gain",
            current_count * col("previous_total") - previous_count * col("total"),
        )
        .filter(col("gain") > 0)
    )
    share_gain = col("gain").cast("double") / col("total") / col("previous_total")
    top_gains = top_per_group(
        gains, ["post_year"], [desc("gain"), "_Tags"], per_year, "gain_rank"
    )
    output_cols = ["post_year", "_Tags", "gain_rank", "counts", "previous_counts"]
    return top_gains.select(*output_cols, share_gain.alias("share_gain"))


def _count_pairs_with_tag_totals(
    tag_sets: DataFrame, question_counts: DataFrame, min_shared: int
) -> DataFrame:
    pairs = count_tag_pairs(tag_sets, min_shared)
    tag_count = question_counts.count()
    for side, other_side in ("ab", "ba"):
        side_counts = question_counts.toDF(f"tag_{side}", f"questions_{side}")
        pairs = salted_join(
            pairs,
            side_counts,
            f"tag_{side}",
            row_id=f"tag_{other_side}",
            few_bound=tag_count,
        )
    return pairs


def tag_pairs(spark: SparkSession, data_dir: str, min_shared: int = 2) -> DataFrame:
    """Find co-occurring tag pairs and the Jaccard similarity of their question sets."""
    tag_sets = build_tag_sets(threads.questions(DataFolder(spark, data_dir).posts))
    shared_count = col("shared")
    return _count_pairs_with_tag_totals(
        tag_sets, materialize(count_questions_per_tag(tag_sets)), min_shared
    ).select(
        "tag_a",
        "tag_b",
        shared_count.alias("shared_questions"),
        "questions_a",
        "questions_b",
        (shared_count / (col("questions_a") + col("questions_b") - shared_count)).alias(
            "jaccard"
        ),
    )


def tag_clusters(spark: SparkSession, data_dir: str, min_shared: int = 2) -> DataFrame:
    """Cluster related tags, labeling each cluster by its tag with the most questions.

    Two tags have an edge if they co-occur in more than half of the less frequent tag's questions.
    Each cluster is a connected component of that graph, with no limit on path length.
    """
    tag_sets = build_tag_sets(threads.questions(DataFolder(spark, data_dir).posts))
    question_counts = materialize(count_questions_per_tag(tag_sets))

    def build_node(count_col: str, tag_col: str) -> Column:
        return struct((-col(count_col)).alias("rarity"), col(tag_col).alias("tag"))

    edges = (
        _count_pairs_with_tag_totals(tag_sets, question_counts, min_shared)
        .filter(2 * col("shared") > least("questions_a", "questions_b"))
        .select(
            build_node("questions_a", "tag_a").alias("a"),
            build_node("questions_b", "tag_b").alias("b"),
        )
    )
    non_root_tags = connected_components(edges, "a", "b").select(
        col("node.tag").alias("_Tags"), col("root.tag").alias("cluster_tag")
    )
    members = question_counts.join(non_root_tags, "_Tags", "left").withColumn(
        "cluster_tag", coalesce("cluster_tag", "_Tags")
    )
    non_root_counts = non_root_tags.groupBy("cluster_tag").count()
    return salted_join(
        members, non_root_counts, "cluster_tag", "left", row_id="_Tags"
    ).select(
        "_Tags",
        "question_count",
        "cluster_tag",
        (zeroifnull("count") + 1).alias("cluster_size"),
    )


def tag_answer_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's question, answered and accepted counts, and exact median response time.

    Response time is the time to the first answer, ignoring answers dated before the question.
    """
    posts = DataFolder(spark, data_dir).posts
    questions = threads.tagged_questions(posts, None)
    wait_micros = micros_between(col("asked_at"), col("_CreationDate"))
    answer_stats = (
        threads.join_parent_question(
            threads.answers(posts),
            questions,
            col("_CreationDate").alias("asked_at"),
            col("_AcceptedAnswerId").alias("accepted_id"),
        )
        .groupBy("_ParentId")
        .agg(
            count("*").alias("answers"),
            F.min(when(wait_micros >= 0, wait_micros)).alias("wait"),
            bool_or(col("_Id") == col("accepted_id")).alias("has_accepted"),
        )
        .withColumnRenamed("_ParentId", "_Id")
    )
    question_stats = (
        questions.select("_Id", "tag_list")
        .join(answer_stats, "_Id", "left")
        .drop("_Id")
    )
    exploded_stats = threads.per_tag(materialize(question_stats), once=True)
    tag_counts = exploded_stats.groupBy("_Tags").agg(
        count("*").alias("question_count"),
        count("answers").alias("answered_count"),
        count_if("has_accepted").alias("accepted_count"),
    )
    median_seconds = (col("median") / MICROS_PER_SECOND).alias("median_wait_seconds")
    median_waits = compute_exact_medians(exploded_stats, "_Tags", "wait").select(
        "_Tags", median_seconds
    )
    return tag_counts.join(median_waits, "_Tags", "left")
