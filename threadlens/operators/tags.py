"""Tag operators: explode, count and rank tags, and compute tag co-occurrence."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
)

from threadlens.functions.binding import evaluate_once
from threadlens.functions.tags import parse_tags
from threadlens.operators.ranking import top_n_rows, add_global_rank

TOP_TAGS = 20

# Posts with more tags than this are spam and generate too many pairs for a single task.
MAX_TAGS_PER_TASK = 32


def explode_tags(df: DataFrame, column: str = "_Tags") -> DataFrame:
    """Explode a tag string into one row per tag. The column keeps its name and moves to the end."""
    other_columns = [name for name in df.columns if name != column]
    return df.select(*other_columns, explode(parse_tags(col(column))).alias(column))


def count_tags(posts: DataFrame) -> DataFrame:
    """Count tag occurrences across all post types, returning ``(_Tags, counts)``."""
    return (
        explode_tags(posts.select("_Tags"))
        .groupBy("_Tags")
        .agg(count("*").alias("counts"))
    )


def get_top_tags(posts: DataFrame, limit: int | None = TOP_TAGS) -> DataFrame:
    """Return the most frequent tags as ``(_Tags, counts, tag_rank)``, ordered by rank.

    Ties are broken by ascending tag name. Without a limit, all tags are returned.
    """
    order = [desc("counts"), "_Tags"]
    counts = top_n_rows(count_tags(posts), order, limit)
    if limit:
        return counts.withColumn("tag_rank", row_number().over(Window.orderBy(*order)))
    return add_global_rank(counts, order, "tag_rank").orderBy("tag_rank")


def get_top_tag_names(
    posts: DataFrame, limit: int | None = TOP_TAGS
) -> list[str] | None:
    """Return the ``limit`` most frequent tag names, or ``None`` (all tags) if there is no limit.

    Collecting them to a list lets callers filter posts map-side, avoiding a shuffle by tag.
    """
    if not limit:
        return None
    top_tags = top_n_rows(count_tags(posts), [desc("counts"), "_Tags"], limit)
    return [row["_Tags"] for row in top_tags.collect()]


def build_tag_table(posts: DataFrame, tags: Sequence[str] | None) -> DataFrame:
    """Build a single-column ``_Tags`` DataFrame from ``tags``, or all tags in use if ``None``."""
    if tags is None:
        return count_tags(posts).select("_Tags")
    tag_names = explode(lit(list(tags)).cast("array<string>"))
    return posts.sparkSession.range(1, numPartitions=1).select(tag_names.alias("_Tags"))


def build_tag_sets(questions: DataFrame) -> DataFrame:
    """Return ``(_Id, tags)`` with each question's tags as a sorted, deduplicated array."""
    tags = sort_array(array_distinct(parse_tags(col("_Tags"))))
    return questions.select("_Id", evaluate_once(tags, "tags"))


def count_questions_per_tag(tag_sets: DataFrame) -> DataFrame:
    """Return ``(_Tags, question_count)`` from the output of ``build_tag_sets``."""
    tags = tag_sets.select(explode("tags").alias("_Tags"))
    return tags.groupBy("_Tags").agg(count("*").alias("question_count"))


def count_tag_pairs(tag_sets: DataFrame, min_shared: int) -> DataFrame:
    """Return ``(tag_a, tag_b, shared)`` for tags that co-occur in at least ``min_shared`` tag sets.

    Pairs are generated within each question, so the cost of a hot tag is linear in its occurrences.
    Oversized tag lists are pruned of tags too rare to reach ``min_shared``, then split into chunks
    and repartitioned to spread pair generation across tasks.
    """
    tag_count = size("tags")
    regular_sets = tag_sets.filter(tag_count.between(2, MAX_TAGS_PER_TASK)).select(
        "tags", lit(0).alias("start")
    )
    oversized_tags = tag_sets.filter(tag_count > MAX_TAGS_PER_TASK).select(
        "_Id", explode("tags").alias("_Tags")
    )
    frequent_tags = count_questions_per_tag(tag_sets).filter(
        col("question_count") >= min_shared
    )
    chunk_offsets = sequence(lit(0), tag_count - 1, lit(MAX_TAGS_PER_TASK))
    chunked_sets = (
        oversized_tags.join(frequent_tags, "_Tags", "left_semi")
        .groupBy("_Id")
        .agg(sort_array(collect_list("_Tags")).alias("tags"))
        .select("_Id", "tags", explode(chunk_offsets).alias("start"))
        .repartition("_Id", "start")
        .drop("_Id")
    )
    left_tags = F.slice("tags", col("start") + 1, MAX_TAGS_PER_TASK)
    right_tags = F.slice("tags", col("start") + col("place") + 2, tag_count)
    return (
        regular_sets.unionByName(chunked_sets)
        .select("*", posexplode(left_tags).alias("place", "tag_a"))
        .select("tag_a", explode(right_tags).alias("tag_b"))
        .groupBy("tag_a", "tag_b")
        .agg(count("*").alias("shared"))
        .filter(col("shared") >= min_shared)
    )
