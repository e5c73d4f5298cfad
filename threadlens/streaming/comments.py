"""Streaming jobs over comments. Redelivered comments are deduplicated and counted once."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lag, unix_seconds
from pyspark.sql.types import StructType

from threadlens.functions.dates import MICROS_PER_SECOND, micros_between, utc_day
from threadlens.operators import reports, threads, tone
from threadlens.operators.sieve import KeySet
from threadlens.operators.tags import TOP_TAGS, get_top_tag_names
from threadlens.schemas import COMMENTS
from threadlens.sentiment import FLAGS, SCORES
from threadlens.storage import files
from threadlens.storage.scratch import cached
from threadlens.storage.versions import VERSION_COLUMN, VersionedTable
from threadlens.streaming.runner import Pace, StreamJob

_BURSTS_SCHEMA = (
    "_PostId bigint, burst_start timestamp, burst_end timestamp, comment_count bigint, "
    "total_negative bigint, average_compound double, is_heated boolean"
)


def _deduplicate_and_score_comments(job: StreamJob, *required_cols: str) -> DataFrame:
    """Score the first occurrence of each comment whose ``required_cols`` are non-null.

    Each Arrow batch is deduplicated and scored before the shuffle. The text is then dropped, so it
    never reaches the stateful deduplication by ID.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            yield batch.take(np.unique(batch["_Id"].to_numpy(), return_index=True)[1])

    comments = job.source("forum_comments", COMMENTS).select(
        "_Id", "_Text", *required_cols
    )
    comments = comments.dropna(subset=["_Id", *required_cols]).mapInArrow(
        deduplicate_batches, comments.schema
    )
    scored = job.data.scorer.add_sentiment(comments, "_Text").drop("_Text")
    return scored.dropDuplicates(["_Id"]).select(*required_cols, *SCORES, *FLAGS)


def stream_daily_comment_sentiment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace | None = None,
) -> DataFrame:
    """Maintain sentiment per UTC day in ``daily_sentiment``; late comments update their day."""
    job = StreamJob(spark, data_dir, out_dir, pace)
    daily_sentiment = (
        _deduplicate_and_score_comments(job, "_CreationDate")
        .groupBy(utc_day(col("_CreationDate")).alias("comment_day"))
        .agg(*tone.total_aggregates())
        .select(
            "comment_day",
            col("text_count").alias("comment_count"),
            *tone.averages_from_totals(),
            "total_positive",
            "total_negative",
        )
    )
    return job.keep_current("daily_sentiment", daily_sentiment, ["comment_day"])


def stream_tag_comment_sentiment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace | None = None,
    tag_limit: int | None = TOP_TAGS,
) -> DataFrame:
    """Publish comment sentiment by tag (question 3) to ``tag_comment_sentiment`` after each batch.

    The posts, and therefore the top tags, are snapshotted on the first run.
    """
    job = StreamJob(spark, data_dir, out_dir, pace)

    def get_top_tag_posts() -> DataFrame:
        tags = get_top_tag_names(job.data.posts, tag_limit)
        return threads.get_tagged_posts(job.data.posts, tags).select(
            "_Id", "post_kind", "tag_list"
        )

    tagged_posts = job.fix("posts.parquet", get_top_tag_posts)
    comments = _deduplicate_and_score_comments(job, "_PostId")
    schema = (
        tone.aggregate_comments_by_tag(comments, tagged_posts)
        .select("*", *tone.averages_from_totals())
        .schema
    )
    table = job.table("tag_comment_sentiment", schema)

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            commented_posts = KeySet.among(batch, "_PostId", "_Id").fetch(tagged_posts)
            batch_totals = tone.aggregate_comments_by_tag(batch, commented_posts)
            prior_totals = table.read(before=batch_id).select(*batch_totals.columns)
            totals = (
                batch_totals.union(prior_totals)
                .groupBy("post_kind", "_Tags")
                .agg(*tone.sum_aggregates())
            )
            table.replace(totals.select("*", *tone.averages_from_totals()), batch_id)

    job.run_batches(comments, publish_batch, table)
    return reports.compute_comment_averages(table.read())


def stream_comment_bursts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace | None = None,
    gap_minutes: int = 30,
    min_comments: int = 3,
) -> DataFrame:
    """Find bursts of comments on a post, and flag those in which most comments are negative.

    A burst ends at a gap longer than ``gap_minutes``. The stream stores totals per post and slot
    (a tumbling window of that length) in ``comment_slots``. A slot cannot contain such a gap, so
    bursts consist of whole slots, and a late comment that bridges two bursts updates only its own
    slot. Unlike a session window, this also distributes a hot post's state across many tasks.

    After each batch, all rows for the affected posts are rewritten in ``bursts``, which retracts
    bursts that have merged. ``read_bursts`` can read this table even while the stream is running.
    """
    job = StreamJob(spark, data_dir, out_dir, pace)
    slot_no = floor(unix_seconds("_CreationDate") / (gap_minutes * 60))
    slots = (
        _deduplicate_and_score_comments(job, "_PostId", "_CreationDate")
        .groupBy("_PostId", slot_no.alias("slot_no"))
        .agg(
            F.min("_CreationDate").alias("first_at"),
            F.max("_CreationDate").alias("last_at"),
            count("*").alias("comments"),
            F.sum("overall_is_negative").alias("negatives"),
            F.sum("compound").alias("sum_compound"),
        )
    )
    slot_table = job.keyed_table("comment_slots", slots.schema, ["_PostId", "slot_no"])
    burst_table = _open_burst_table(spark, job.folder)

    def publish_batch(updated_slots: DataFrame, batch_id: int) -> None:
        with cached(updated_slots):
            affected_post_ids = KeySet.among(updated_slots, "_PostId")
            slot_table.apply(updated_slots, batch_id)
            post_slots = slot_table.read(only=affected_post_ids.fetch)
            burst_table.apply(
                _merge_slots_into_bursts(post_slots, gap_minutes, min_comments),
                batch_id,
            )

    job.run_batches(slots, publish_batch, burst_table, "update")
    return burst_table.read()


def read_bursts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the bursts that ``stream_comment_bursts`` has published to ``out_dir`` so far."""
    return _open_burst_table(spark, out_dir).read()


def _open_burst_table(spark: SparkSession, out_dir: str) -> VersionedTable:
    def get_latest_per_post(df: DataFrame) -> DataFrame:
        # Bursts only grow, so a post with a burst has at least one in every later version.
        latest_version = F.max(VERSION_COLUMN).over(Window.partitionBy("_PostId"))
        return df.withColumn("latest", latest_version).filter(
            col(VERSION_COLUMN) == col("latest")
        )

    schema = StructType.fromDDL(_BURSTS_SCHEMA)
    return VersionedTable(
        spark, files.join(out_dir, "bursts"), schema, get_latest_per_post
    )


def _merge_slots_into_bursts(
    slots: DataFrame, gap_minutes: int, min_comments: int
) -> DataFrame:
    """Sessionize each post's time slots into bursts.

    Each window partition holds one post's slots, so its size is bounded: 48 per day by default.
    """
    post_window = Window.partitionBy("_PostId").orderBy("slot_no")
    gap_micros = micros_between(lag("last_at").over(post_window), col("first_at"))
    comment_count = F.sum("comments")
    negative_count = F.sum("negatives")
    return (
        slots.withColumn("is_break", gap_micros > gap_minutes * 60 * MICROS_PER_SECOND)
        .withColumn("burst_no", count_if("is_break").over(post_window))
        .groupBy("_PostId", "burst_no")
        .agg(
            F.min("first_at").alias("burst_start"),
            F.max("last_at").alias("burst_end"),
            comment_count.alias("comment_count"),
            negative_count.alias("total_negative"),
            (F.sum("sum_compound") / comment_count).alias("average_compound"),
            (2 * negative_count > comment_count).alias("is_heated"),
        )
        .filter(col("comment_count") >= min_comments)
        .drop("burst_no")
    )
