"""Jobs that upsert a newer XML export into the stored tables.

Each job writes a ``VersionedTable`` atomically without modifying its inputs, so an interrupted run
leaves either the old or the new version readable. When ``out_dir`` is the data directory,
subsequent jobs read the merged table and the next merge builds on it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_subtract

from threadlens.operators import merge
from threadlens.operators.score_table import ScoreTable
from threadlens.schemas import USERS
from threadlens.sources.folder import MERGED_TABLES, DataFolder
from threadlens.storage import files
from threadlens.storage.scratch import resolve_output_dir
from threadlens.storage.versions import VersionedTable


def _publish(merged: DataFrame, out_dir: str | None, table_name: str) -> DataFrame:
    spark = merged.sparkSession
    path = files.join(
        resolve_output_dir(spark, out_dir, "merge"), MERGED_TABLES[table_name]
    )
    table = VersionedTable(spark, path, merged.schema)
    table.replace(merged)
    return table.read()


def posts_dump_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the export into Posts, keeping each post's latest version by last activity date."""
    data = DataFolder(spark, data_dir)
    merged = merge.upsert(data.posts, data.exported("Posts"), "_LastActivityDate")
    return _publish(merged, out_dir, "forum_posts")


def users_dump_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the export into Users by last access date and record reputation changes."""
    data = DataFolder(spark, data_dir)
    merged = merge.upsert(
        data.users, data.exported("Users"), "_LastAccessDate", ["_Reputation"]
    )
    annotated_users = merged.select(
        *USERS.names,
        (col("merge_action") == "inserted").alias("is_new"),
        try_subtract("_Reputation", "stored_Reputation").alias("reputation_change"),
    )
    return _publish(annotated_users, out_dir, "forum_users")


def comments_dump_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the export into Comments and deduplicate redelivered records."""
    data = DataFolder(spark, data_dir)
    merged = merge.upsert_without_timestamp(data.comments, data.exported("Comments"))
    return _publish(merged, out_dir, "forum_comments")


def post_scores_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the ``post_scores`` table after an export.

    The first run in a directory scores the stored posts. Each run then compares all merged posts
    with the table, so it also picks up earlier merges and word list changes. ``rescored`` flags
    the posts scored by a refresh. If the export is already merged into the data directory and
    ``out_dir`` is that same directory, reports reuse these scores instead of recomputing them.
    """
    data = DataFolder(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir, "scores")
    score_table = ScoreTable(spark, output_dir, data.scorer, "_Body")
    score_table.create(data.posts)
    score_table.refresh(
        merge.upsert(data.posts, data.exported("Posts"), "_LastActivityDate")
    )
    if output_dir.rstrip("/") == str(data_dir).rstrip("/") and score_table.matches(
        data.posts
    ):
        score_table.certify(data.text_state("_Body"))
    return score_table.read()
