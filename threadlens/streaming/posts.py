"""Streaming jobs that process forum posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc
from pyspark.sql.types import StructType

from threadlens.functions.dates import seconds_between
from threadlens.operators import threads
from threadlens.operators.experts import EXPERTS_PER_TAG
from threadlens.operators.ranking import top_per_group
from threadlens.operators.sieve import KeySet
from threadlens.operators.skew import salted_join
from threadlens.operators.tags import TOP_TAGS, explode_tags, get_top_tag_names
from threadlens.schemas import POSTS
from threadlens.storage import files
from threadlens.storage.scratch import cached
from threadlens.storage.sinks import write_once
from threadlens.streaming.runner import Pace, StreamJob

_PENDING_SCHEMA = "question_id bigint, answer_id bigint, asked_at timestamp"
_ACCEPTED_SCHEMA = (
    "question_id bigint, answer_id bigint, _OwnerUserId bigint, wait_seconds double, "
    "compound double"
)
_ANSWER_COUNTS_SCHEMA = "_Tags string, _OwnerUserId bigint, answer_count bigint"
_LEADERBOARD_SCHEMA = (
    "_Tags string, _OwnerUserId bigint, leader_rank int, answer_count bigint"
)


def stream_tag_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace | None = None,
) -> DataFrame:
    """Upsert each tag's running count and first/last seen timestamps into ``tag_counts``."""
    job = StreamJob(spark, data_dir, out_dir, pace)
    counts_df = (
        explode_tags(job.source("forum_posts", POSTS))
        .groupBy("_Tags")
        .agg(
            count("*").alias("counts"),
            F.min("_CreationDate").alias("first_seen"),
            F.max("_CreationDate").alias("last_seen"),
        )
    )
    return job.keep_current("tag_counts", counts_df, ["_Tags"])


def stream_accepted_answers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace | None = None,
) -> DataFrame:
    """Join questions to their accepted answers and append matches to ``accepted_answers.parquet``.

    A question and its answer may arrive in either order, with unbounded delay. Answers are scored
    for sentiment on arrival and stored without their text in ``seen_answers``. A question stays in
    ``waiting_questions`` only until its accepted answer arrives. Writes are idempotent: each batch
    has its own ``batch_no`` output partition, which is not rewritten on replay.
    """
    job = StreamJob(spark, data_dir, out_dir, pace)
    seen_path = files.join(job.folder, "seen_answers")
    output_path = files.join(job.folder, "accepted_answers.parquet")
    pending_table = job.table("waiting_questions", StructType.fromDDL(_PENDING_SCHEMA))

    def write_partition(df: DataFrame, path: str, batch_id: int) -> None:
        write_once(spark, files.join(path, f"batch_no={batch_id}"), df.write.parquet)

    def process_batch(posts_df: DataFrame, batch_id: int) -> None:
        scored_df = job.data.scorer.add_sentiment(
            threads.answers(posts_df), "_Body"
        ).select(
            col("_Id").alias("answer_id"), "_OwnerUserId", "_CreationDate", "compound"
        )
        write_partition(
            scored_df.sortWithinPartitions("answer_id"), seen_path, batch_id
        )
        new_df = threads.questions(posts_df).select(
            "_Id", "_AcceptedAnswerId", "_CreationDate"
        )
        pending_df = (
            pending_table.read(before=batch_id)
            .union(new_df)
            .dropna(subset=["answer_id"])
        )
        join_keys = KeySet.among(pending_df, "answer_id")
        answers_df = join_keys.fetch(
            spark.read.schema(scored_df.schema).parquet(seen_path)
        ).drop("batch_no")
        joined_df = salted_join(
            pending_df,
            answers_df,
            "answer_id",
            "left",
            row_id="question_id",
            few_bound=join_keys.count,
        )
        with cached(joined_df):
            wait_seconds = seconds_between(col("asked_at"), col("_CreationDate"))
            matched_df = joined_df.dropna(subset=["compound"]).withColumn(
                "wait_seconds", wait_seconds
            )
            write_partition(
                matched_df.to(StructType.fromDDL(_ACCEPTED_SCHEMA)),
                output_path,
                batch_id,
            )
            pending_table.replace(joined_df.filter(col("compound").isNull()), batch_id)

    columns = [
        "_Id",
        "_PostTypeId",
        "_AcceptedAnswerId",
        "_OwnerUserId",
        "_CreationDate",
        "_Body",
    ]
    job.run_batches(
        job.source("forum_posts", POSTS).select(*columns), process_batch, pending_table
    )
    existing_paths = [output_path] if files.exists(spark, output_path) else []
    return spark.read.schema(_ACCEPTED_SCHEMA).parquet(*existing_paths).drop("batch_no")


def stream_tag_leaders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace | None = None,
    tag_limit: int | None = TOP_TAGS,
    leaders_per_tag: int = EXPERTS_PER_TAG,
) -> DataFrame:
    """Maintain a ``leaderboard`` of the users with the most answers in each top tag.

    The top tags and their questions are snapshotted on the first run. Counts are stored for all
    users, so anyone who re-enters the leaderboard retains their full answer count. Counts never
    decrease, so each batch ranks only the previous leaders and the users who answered in that batch.
    """
    job = StreamJob(spark, data_dir, out_dir, pace)

    def get_top_tag_questions() -> DataFrame:
        tags = get_top_tag_names(job.data.posts, tag_limit)
        return threads.tagged_questions(job.data.posts, tags).select("_Id", "tag_list")

    keys = ["_Tags", "_OwnerUserId"]
    questions_df = job.fix("questions.parquet", get_top_tag_questions)
    counts_table = job.table(
        "answer_counts",
        StructType.fromDDL(_ANSWER_COUNTS_SCHEMA),
        lambda df: df.groupBy(*keys).agg(F.sum("answer_count").alias("answer_count")),
    )
    leaderboard = job.table("leaderboard", StructType.fromDDL(_LEADERBOARD_SCHEMA))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            parents_df = KeySet.among(batch_df, "_ParentId", "_Id").fetch(questions_df)
            tagged_df = threads.per_tag(
                threads.join_parent_question(batch_df, parents_df, "tag_list")
            )
            counts_table.apply(
                tagged_df.groupBy(*keys).agg(count("*").alias("answer_count")), batch_id
            )
            active_df = counts_table.read(
                only=KeySet.among(batch_df, "_OwnerUserId").keep
            )
            candidates_df = active_df.unionByName(
                leaderboard.read(before=batch_id).drop("leader_rank")
            )
            candidates_df = candidates_df.groupBy(*keys).agg(
                F.max("answer_count").alias("answer_count")
            )
            order_by = [desc("answer_count"), "_OwnerUserId"]
            leaders_df = top_per_group(
                candidates_df, ["_Tags"], order_by, leaders_per_tag, "leader_rank"
            )
            leaderboard.replace(leaders_df, batch_id)

    answers_df = threads.answers(job.source("forum_posts", POSTS)).dropna(
        subset=["_OwnerUserId"]
    )
    job.run_batches(
        answers_df.select("_Id", "_ParentId", "_OwnerUserId"),
        process_batch,
        leaderboard,
    )
    return leaderboard.read()
