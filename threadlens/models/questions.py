"""Tag prediction and topic modelling on question text."""

import math

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    element_at,
    explode,
    lit,
    log,
    lower,
    regexp_extract_all,
    rint,
    row_number,
    sort_array,
    struct,
    zeroifnull,
)

from threadlens.features.splitting import is_held_out
from threadlens.functions.binding import evaluate_once
from threadlens.functions.html import plain_text
from threadlens.models.topics import (
    NUM_ITERATIONS,
    NUM_HASH_BUCKETS,
    TopicModel,
    hash_words,
)
from threadlens.operators import threads, tone
from threadlens.operators.ranking import top_per_group
from threadlens.operators.sizing import repartition_if_small
from threadlens.operators.skew import salted_join
from threadlens.operators.tags import TOP_TAGS, count_questions_per_tag, build_tag_sets
from threadlens.sources.folder import DataFolder
from threadlens.storage.scratch import materialize, materialize_as_parquet

# Additive smoothing of naive Bayes word counts for a tag of average size. It scales with tag size
# so that rare words do not penalize large tags.
SMOOTHING = 1.0
# Log probabilities are summed as fixed-point integers with this scale, so that ties are exact.
_LOG_PROB_SCALE = 1e9
WORDS_PER_TOPIC = 8


def tokenize_question() -> Column:
    """Return the distinct lower-case words of a question's title and body."""
    text = lower(concat_ws(" ", "_Title", plain_text(col("_Body"))))
    return array_distinct(
        regexp_extract_all(text, lit(r"\p{L}\p{javaLetterOrDigit}+"), 0)
    )


def question_tag_prediction(
    spark: SparkSession, data_dir: str, candidates: int = TOP_TAGS
) -> DataFrame:
    """Predict one of the top tags from the title and body of held-out and untagged questions.

    The candidate tags and the naive Bayes model use only the training set. A question with several
    candidate tags is an example of each. The model is a table with one row per word and no
    vocabulary limit, and is applied by a join. Ties go to the more frequent tag.
    """
    questions = threads.questions(DataFolder(spark, data_dir).posts)
    is_train = (coalesce("_Tags", lit("")) != "") & ~is_held_out("_Id")
    tag_counts = count_questions_per_tag(build_tag_sets(questions.filter(is_train)))
    top_tag_rows = tag_counts.orderBy(desc("question_count"), "_Tags").take(candidates)
    tags = [row["_Tags"] for row in top_tag_rows]
    if not tags:
        return questions.filter(~is_train).select(
            "_Id", lit(None).cast("string").alias("predicted_tag")
        )

    tag_cols = [f"tag_{index}" for index in range(len(tags))]
    tag_flags = [
        array_contains("tag_list", tag).alias(name) for name, tag in zip(tag_cols, tags)
    ]
    word_counts = materialize_as_parquet(
        repartition_if_small(threads.tagged_questions(questions.filter(is_train), tags))
        .select("_Title", "_Body", *tag_flags)
        .select(explode(tokenize_question()).alias("word"), *tag_cols)
        .groupBy("word")
        .agg(*[count_if(name).alias(name) for name in tag_cols])
    )
    vocab_size, *totals = word_counts.agg(count("*"), *map(F.sum, tag_cols)).first()

    def to_fixed_point(log_prob: Column) -> Column:
        return rint(log_prob * _LOG_PROB_SCALE).cast("long")

    def compute_log_likelihood(name: str, total: int | None) -> Column:
        smoothing_term = SMOOTHING * len(tags) / (sum(filter(None, totals)) or 1)
        return to_fixed_point(log(col(name) / (total or 1) + smoothing_term)).alias(
            name
        )

    model = word_counts.select("word", *map(compute_log_likelihood, tag_cols, totals))
    tokens = repartition_if_small(questions.filter(~is_train)).select(
        "_Id", explode(tokenize_question()).alias("word")
    )
    log_likelihoods = salted_join(
        tokens, model, "word", few_bound=vocab_size * len(tags)
    ).groupBy("_Id")
    log_likelihoods = log_likelihoods.agg(
        *[F.sum(name).alias(name) for name in tag_cols]
    )
    log_priors = [
        to_fixed_point(lit(math.log(row["question_count"]))) for row in top_tag_rows
    ]
    scores = array(
        *[zeroifnull(name) + prior for name, prior in zip(tag_cols, log_priors)]
    )
    best_tag = element_at(
        lit(tags), array_position(scores, array_max(scores)).cast("int")
    )
    scored = (
        questions.filter(~is_train).select("_Id").join(log_likelihoods, "_Id", "left")
    )
    return scored.select("_Id", best_tag.alias("predicted_tag"))


def question_topics(
    spark: SparkSession,
    data_dir: str,
    topics: int = 12,
    min_questions: int = 2,
    max_share: float = 0.1,
    slots: int = NUM_HASH_BUCKETS,
    passes: int = NUM_ITERATIONS,
    seed: int = 0,
) -> DataFrame:
    """Fit a topic model on question text and report each topic's volume and sentiment.

    The model is fitted on all questions and ignores tags. The vocabulary is limited to words in at
    least ``min_questions`` and at most ``max_share`` of the questions, excluding stop words and
    sentiment words. Each question is assigned its most likely topic. Topics are numbered from 1 by
    descending size; questions with no vocabulary words form a topic with empty ``top_words``.
    """
    data = DataFolder(spark, data_dir)
    scored = data.scorer.add_sentiment(threads.questions(data.posts), "_Body")
    unused_cols = [name for name in data.posts.columns if name != "_Id"]
    questions = materialize_as_parquet(
        scored.withColumn("words", tokenize_question()).drop(*unused_cols)
    )
    total_questions = questions.count()

    tokens = questions.select("_Id", explode("words").alias("token"))
    sentiment_words = data.lexicon.select("token").union(
        data.modifier_words.select("word")
    )
    vocabulary = materialize_as_parquet(
        tokens.groupBy("token")
        .count()
        .filter(
            col("count").between(
                min_questions, max(min_questions, max_share * total_questions)
            )
        )
        .filter(~col("token").isin(StopWordsRemover.loadDefaultStopWords("english")))
        .join(sentiment_words, "token", "left_anti")
    )
    vocab_size = vocabulary.count()
    vocab_tokens = salted_join(
        tokens, vocabulary, "token", "left_semi", few_bound=vocab_size
    )
    vocab_tokens = vocab_tokens.groupBy("_Id").agg(
        sort_array(collect_list("token")).alias("words")
    )
    documents = materialize(
        repartition_if_small(questions.drop("words").join(vocab_tokens, "_Id", "left"))
        .withColumn("words", coalesce("words", array()))
        .withColumn("slots", hash_words("words", slots))
    )
    topic = TopicModel.fit(documents, topics, passes, seed).likeliest("slots")
    assigned = documents.select("*", evaluate_once(topic, "topic"))

    topic_tokens = assigned.select("topic", explode("words").alias("token"))
    topic_tokens = topic_tokens.groupBy("topic", "token").agg(count("*").alias("here"))
    question_count = col("text_count")
    return (
        assigned.groupBy("topic")
        .agg(*tone.total_aggregates())
        .join(_get_top_words(topic_tokens.join(vocabulary, "token")), "topic", "left")
        .select(
            row_number()
            .over(Window.orderBy(question_count.desc(), "topic"))
            .alias("topic_no"),
            coalesce("top_words", lit("")).alias("top_words"),
            question_count.alias("question_count"),
            (question_count / total_questions).alias("question_share"),
            *tone.averages_from_totals(),
            "total_positive",
            "total_negative",
        )
    )


def _get_top_words(word_counts: DataFrame) -> DataFrame:
    """Return, per topic, the words that are frequent in its questions and rare in the others."""
    order = [(col("here") / col("count") * col("here")).desc(), "token"]
    top_words = top_per_group(word_counts, ["topic"], order, WORDS_PER_TOPIC, "place")
    ranked_tokens = sort_array(collect_list(struct("place", "token")))["token"]
    return top_words.groupBy("topic").agg(
        array_join(ranked_tokens, " ").alias("top_words")
    )
