"""Data quality jobs for the stored tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from threadlens.operators.merge import SOURCE_POSITION_COLUMNS
from threadlens.operators.profile import profile_tables
from threadlens.operators.ranking import latest_per_key
from threadlens.operators.skew import salted_join
from threadlens.operators.tags import count_tags
from threadlens.operators.threads import answers, is_post_type
from threadlens.schemas import POSTS, PostType
from threadlens.sources.folder import FORUM_TABLES, DataFolder, require_columns


def converted_posts_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that the stored Posts table is readable and has all expected columns.

    The distinct count of accepted answer ids includes null as one value.
    """
    posts = DataFolder(spark, data_dir).as_stored("forum_posts")
    require_columns(posts, POSTS.names, "the Posts table")
    return (
        posts.groupBy("_AcceptedAnswerId")
        .count()
        .agg(
            lit(len(posts.columns)).alias("column_count"),
            lit(",".join(sorted(posts.columns))).alias("column_names"),
            zeroifnull(F.sum("count")).alias("row_count"),
            count("*").alias("distinct_accepted_ids"),
        )
    )


def forum_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type, null count and distinct count of each column in the three tables.

    Distinct counts include null as one value.
    """
    data = DataFolder(spark, data_dir)
    profile = profile_tables({name: data.as_stored(name) for name in FORUM_TABLES})
    has_null = (col("null_count") > 0).cast("int")
    return profile.withColumn("distinct_count", col("distinct_count") + has_null)


def _select_references(
    df: DataFrame, link_name: str, foreign_key: str, may_be_null: bool
) -> DataFrame:
    refs = df.select(
        lit(link_name).alias("link_name"),
        col("_Id").alias("source_id"),
        col(foreign_key).alias("target_id"),
    )
    return refs.dropna(subset=["target_id"]) if may_be_null else refs


def _post_reference_error() -> Column:
    """Return the error type of a reference joined to its target post, or null if it is valid."""
    is_parent_ref = col("link_name") == "answer_parent"
    is_accepted_ref = col("link_name") == "accepted_answer"
    post_type = col("_PostTypeId")
    return (
        when(col("_Id").isNull(), "missing_target")
        .when(
            is_parent_ref & ~post_type.eqNullSafe(PostType.QUESTION.value), "wrong_type"
        )
        .when(
            is_accepted_ref & ~post_type.eqNullSafe(PostType.ANSWER.value), "wrong_type"
        )
        .when(
            is_accepted_ref & ~col("_ParentId").eqNullSafe(col("source_id")),
            "other_question",
        )
    )


def forum_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List referential integrity violations that silently drop posts and comments from reports."""
    data = DataFolder(spark, data_dir)
    posts, comments = data.posts, data.comments
    post_refs = (
        _select_references(
            answers(posts), "answer_parent", "_ParentId", may_be_null=False
        )
        .union(
            _select_references(
                posts, "accepted_answer", "_AcceptedAnswerId", may_be_null=True
            )
        )
        .union(
            _select_references(comments, "comment_post", "_PostId", may_be_null=False)
        )
    )
    user_refs = _select_references(
        posts, "post_owner", "_OwnerUserId", may_be_null=True
    ).union(_select_references(comments, "comment_user", "_UserId", may_be_null=True))
    target_id = col("_Id").alias("target_id")
    is_null_ref = col("target_id").isNull()

    null_refs = post_refs.filter(is_null_ref).withColumn("problem", lit("null_target"))
    target_posts = posts.select(target_id, "_Id", "_PostTypeId", "_ParentId")
    joined_refs = salted_join(
        post_refs.filter(~is_null_ref),
        target_posts,
        "target_id",
        "left",
        row_id="source_id",
    )
    orphaned_user_refs = salted_join(
        user_refs,
        data.users.select(target_id),
        "target_id",
        "left_anti",
        row_id="source_id",
    )
    return (
        joined_refs.select(*post_refs.columns, _post_reference_error().alias("problem"))
        .dropna(subset=["problem"])
        .unionByName(null_refs)
        .unionByName(orphaned_user_refs.withColumn("problem", lit("missing_target")))
        .distinct()
    )


def post_counter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts whose stored answer or comment count differs from the actual row count."""
    data = DataFolder(spark, data_dir)
    answer_refs = answers(data.posts).select(
        col("_ParentId").alias("_Id"), lit(True).alias("is_answer")
    )
    comment_refs = (
        data.comments.select("_Id", "_PostId").distinct().select("_PostId", lit(False))
    )
    actual_counts = (
        answer_refs.union(comment_refs)
        .groupBy("_Id")
        .agg(
            count_if("is_answer").alias("answers"),
            count_if(~col("is_answer")).alias("comments"),
        )
    )

    def build_check(stored_column: str, actual_column: str, applies: Column) -> Column:
        return struct(
            lit(stored_column).alias("counter_name"),
            col(stored_column).alias("stored_count"),
            zeroifnull(actual_column).alias("actual_count"),
            applies.alias("applies"),
        )

    checks = array(
        build_check("_AnswerCount", "answers", is_post_type(PostType.QUESTION)),
        build_check("_CommentCount", "comments", lit(True)),
    )
    return (
        data.posts.join(actual_counts, "_Id", "left")
        .select("_Id", inline(checks))
        .filter(col("applies") & (zeroifnull("stored_count") != col("actual_count")))
        .drop("applies")
    )


def tag_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tags whose count in the export's Tags table differs from their occurrences on posts.

    ``listed_count`` is null for tags missing from the table. If a tag has duplicate records, the
    last in source order is used.
    """
    data = DataFolder(spark, data_dir)
    named_tags = data.exported("Tags").dropna(subset=["_TagName"])
    listed_counts = latest_per_key(
        named_tags, ["_TagName"], SOURCE_POSITION_COLUMNS
    ).select(col("_TagName").alias("_Tags"), col("_Count").alias("listed_count"))
    return (
        listed_counts.join(count_tags(data.posts), "_Tags", "full")
        .select("_Tags", "listed_count", zeroifnull("counts").alias("actual_count"))
        .filter(zeroifnull("listed_count") != col("actual_count"))
    )
