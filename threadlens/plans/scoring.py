"""Jobs that score the sentiment of individual posts and comments."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from threadlens.functions.html import plain_text, without_code
from threadlens.operators.sizing import repartition_if_small
from threadlens.operators.threads import get_accepted_answers
from threadlens.sentiment import FLAGS, SCORES, IdiomRules, Scorer
from threadlens.sources.folder import DataFolder
from threadlens.storage import files
from threadlens.storage.scratch import resolve_output_dir
from threadlens.storage.sinks import write_table


def _polarity() -> Column:
    """Return 1, 0 or -1 for a row scored as positive, neutral or negative."""
    return col("overall_is_positive") - col("overall_is_negative")


def lexicon_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sentiment lexicon, with one valence per token."""
    return DataFolder(spark, data_dir).lexicon


def post_plain_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each post's HTML body to the plain text used for scoring."""
    posts = repartition_if_small(DataFolder(spark, data_dir).posts)
    return posts.select("_Id", plain_text(col("_Body")).alias("plain_text"))


def post_token_valences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each post's score by listing its sentiment tokens and context-adjusted valences."""
    data = DataFolder(spark, data_dir)
    return data.scorer.explain(data.posts, "_Body").select(
        "_Id", "token_no", "token", "valence"
    )


def post_sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four sentiment scores and two polarity flags for each post."""
    data = DataFolder(spark, data_dir)
    return data.scorer.add_sentiment(data.posts, "_Body").select("_Id", *SCORES, *FLAGS)


def comment_sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add scores and flags to each comment row, parsing its text as HTML like a post body."""
    data = DataFolder(spark, data_dir)
    return data.scorer.add_sentiment(
        data.comments.select("_Id", "_PostId", "_Text"), "_Text"
    )


def lexicon_only_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score forum and lounge posts with only the lexicon and the built-in English modifier words.

    The ``source`` column identifies each post's source table.
    """
    data = DataFolder(spark, data_dir)
    forum_posts, lounge_posts = (
        table.select(lit(name).alias("source"), "_Id", "_Body")
        for name, table in (
            ("forum_posts", data.posts),
            ("lounge_posts", data.lounge_posts),
        )
    )
    scored = Scorer.from_tables(data.lexicon).add_sentiment(
        forum_posts.union(lounge_posts), "_Body"
    )
    return scored.drop("_Body")


def idiom_aware_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each post with additional multi-word rules for idioms, hedges and "least".

    The output schema matches ``post_sentiment_scores``. See ``IdiomRules`` for the rules.
    """
    data = DataFolder(spark, data_dir)
    scorer = data.scorer.with_rules(IdiomRules())
    return scorer.add_sentiment(data.posts, "_Body").select("_Id", *SCORES, *FLAGS)


def prose_only_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score posts with and without code, where words like "error" or "kill" carry no sentiment."""
    data = DataFolder(spark, data_dir)
    full_body_scores = data.scorer.add_sentiment(data.posts, "_Body").select(
        "_Id",
        "_Body",
        without_code(col("_Body")).alias("prose"),
        col("compound").alias("whole_compound"),
        _polarity().alias("whole_polarity"),
    )
    # Skip rescoring bodies that contain no code.
    has_code = ~col("prose").eqNullSafe(col("_Body"))
    prose_compound = when(has_code, col("compound")).otherwise(col("whole_compound"))
    return data.scorer.add_sentiment(
        full_body_scores, when(has_code, col("prose"))
    ).select(
        "_Id",
        col("whole_compound").alias("compound"),
        prose_compound.alias("prose_compound"),
        (has_code & (_polarity() != col("whole_polarity"))).alias("polarity_changed"),
    )


def accepted_answers_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    row_limit: int | None = None,
) -> DataFrame:
    """Score every accepted answer and store it, whole, as ``PostsWithSentiment.parquet``.

    An earlier export is replaced. The result is the written table.
    """
    data = DataFolder(spark, data_dir)
    scored = data.scorer.add_sentiment(
        get_accepted_answers(data.posts, row_limit), "_Body"
    )
    output_dir = resolve_output_dir(spark, out_dir, "accepted-answers")
    return write_table(
        scored, files.join(output_dir, "PostsWithSentiment.parquet"), replace=True
    )
