"""Approximate aggregation jobs that use sketches and sampling to reduce compute cost."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from threadlens.functions.dates import utc_year
from threadlens.operators import threads, tone
from threadlens.operators.ranking import top_per_group
from threadlens.operators.tags import TOP_TAGS, explode_tags, get_top_tag_names
from threadlens.sources.folder import DataFolder
from threadlens.storage import files
from threadlens.storage.scratch import resolve_output_dir
from threadlens.storage.sinks import write_table

POST_KEYS = (
    "_Id",
    "_ParentId",
    "_AcceptedAnswerId",
    "_OwnerUserId",
    "_LastEditorUserId",
)
PERCENTILES = (5, 25, 50, 75, 95)

# A HyperLogLog sketch with 2**14 buckets has a standard error of 0.8%.
SKETCH_PRECISION_BITS = 14
# With this many counters, a frequent-items sketch has a count error below 0.1% of all occurrences.
MAX_TRACKED_TAGS = 4096


def approx_distinct_post_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each ID column in Posts with a single scan."""

    def summarize_column(column_name: str) -> Column:
        return struct(
            lit(column_name).alias("column_name"),
            count(column_name).alias("filled_count"),
            hll_sketch_estimate(
                hll_sketch_agg(column_name, SKETCH_PRECISION_BITS)
            ).alias("distinct_estimate"),
        )

    summaries = array(*map(summarize_column, POST_KEYS)).alias("summaries")
    return DataFolder(spark, data_dir).posts.agg(summaries).select(inline("summaries"))


def approx_frequent_tags(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find every tag with at least ``min_share`` of all occurrences, using bounded memory.

    The result may include tags slightly below the threshold, but none below half of it.
    """
    top_k = int(2 / min_share)
    max_tracked = max(MAX_TRACKED_TAGS, 16 * top_k)
    frequent_tags = call_function(
        "approx_top_k", col("_Tags"), lit(top_k), lit(max_tracked)
    )
    return (
        explode_tags(DataFolder(spark, data_dir).posts.select("_Tags"))
        .agg(frequent_tags.alias("frequent"), count("*").alias("total_occurrences"))
        .select(
            inline("frequent").alias("_Tags", "count_estimate"), "total_occurrences"
        )
        .filter(col("count_estimate") >= 0.75 * min_share * col("total_occurrences"))
    )


def merge_yearly_summaries(summaries: DataFrame) -> DataFrame:
    """Merge stored yearly summaries, or any subset of them, into one summary per tag."""
    return summaries.groupBy("_Tags").agg(
        F.sum("answer_count").alias("answer_count"),
        hll_union_agg("answerers").alias("answerers"),
    )


def approx_tag_answerers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate each tag's distinct answerer count, per UTC year and across ``all`` years.

    Writes the yearly sketches to ``answerer_sketches.parquet`` for ``merge_yearly_summaries``.
    """
    posts = DataFolder(spark, data_dir).posts
    answers = threads.tagged_answers(posts, None).dropna(
        subset=["_OwnerUserId", "_CreationDate"]
    )
    yearly_summaries = (
        threads.per_tag(answers, once=True)
        .groupBy("_Tags", utc_year(col("_CreationDate")).alias("year"))
        .agg(
            count("*").alias("answer_count"),
            hll_sketch_agg("_OwnerUserId", SKETCH_PRECISION_BITS).alias("answerers"),
        )
    )
    output_dir = resolve_output_dir(spark, out_dir, "answerers")
    stored = write_table(
        yearly_summaries,
        files.join(output_dir, "answerer_sketches.parquet"),
        replace=True,
    )
    return stored.unionByName(
        merge_yearly_summaries(stored), allowMissingColumns=True
    ).select(
        "_Tags",
        coalesce(col("year").cast("string"), lit("all")).alias("year_label"),
        "answer_count",
        hll_sketch_estimate("answerers").alias("answerer_estimate"),
    )


def approx_tag_sentiment_quantiles(
    spark: SparkSession, data_dir: str, tag_limit: int | None = TOP_TAGS
) -> DataFrame:
    """Compute five percentiles of the ``compound`` score for each top tag and post kind.

    The score has 20,001 possible values, so its histogram is bounded in size and mergeable by
    summing counts. Percentiles computed from that histogram are exact.
    """
    data = DataFolder(spark, data_dir)
    tags = get_top_tag_names(data.posts, tag_limit)
    scored = tone.score_thread_posts(data.posts, tags, data.scorer)
    group_window = Window.partitionBy("post_kind", "_Tags")

    def build_percentile_expr(percent: int) -> Column:
        reaches_percentile = 100 * col("at_or_below") >= percent * col("post_count")
        return F.min(when(reaches_percentile, col("compound"))).alias(f"p{percent:02d}")

    return (
        tone.aggregate_posts_by_tag(scored, data.posts, tags, by=["compound"])
        .withColumn(
            "at_or_below", F.sum("text_count").over(group_window.orderBy("compound"))
        )
        .withColumn("post_count", F.sum("text_count").over(group_window))
        .groupBy("post_kind", "_Tags", "post_count")
        .agg(*map(build_percentile_expr, PERCENTILES))
    )


def sampled_tag_sentiment(
    spark: SparkSession,
    data_dir: str,
    sample_size: int = 200,
    seed: int = 0,
    tag_limit: int | None = TOP_TAGS,
) -> DataFrame:
    """Approximate question 2 by scoring a uniform sample per top tag and post kind.

    Sampling selects the rows with the lowest seeded hashes, so it is deterministic across runs.
    """
    data = DataFolder(spark, data_dir)
    tags = get_top_tag_names(data.posts, tag_limit)
    group_cols = ["post_kind", "_Tags"]
    tagged_posts = threads.get_tagged_posts(data.posts, tags).select(
        "_Id", "post_kind", posexplode("tag_list").alias("tag_no", "_Tags")
    )
    hashed = tagged_posts.withColumn("draw", xxhash64(lit(seed), "_Id", "tag_no"))
    sample = top_per_group(
        hashed, group_cols, ["draw", "_Id", "tag_no"], sample_size, "draw_no"
    )
    max_sample_rows = None if tags is None else 2 * len(tags) * sample_size
    return (
        tagged_posts.groupBy(*group_cols)
        .agg(count("*").alias("post_count"))
        .join(
            tone.aggregate_selected_posts(
                sample, max_sample_rows, data.posts, data.scorer
            ),
            group_cols,
        )
        .select(
            *group_cols,
            "post_count",
            col("text_count").alias("sample_count"),
            tone.mean_from_totals("compound").alias("compound_estimate"),
        )
    )
