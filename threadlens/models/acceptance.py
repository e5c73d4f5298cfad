"""Predict which answers get accepted."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, greatest, length, lit, log1p

from threadlens.features.splitting import is_held_out
from threadlens.functions.dates import seconds_between
from threadlens.operators import threads
from threadlens.operators.skew import salted_join
from threadlens.sentiment import SCORES, Scorer
from threadlens.sources.folder import DataFolder
from threadlens.storage.scratch import materialize


def _log_scale(value: Column) -> Column:
    """Apply ``log1p`` to a long-tailed feature, mapping null and negative values to 0."""
    return log1p(greatest(value, lit(0)))


def build_answer_examples(
    posts: DataFrame, users: DataFrame, scorer: Scorer
) -> DataFrame:
    """Return ``(_Id, _ParentId, is_accepted, signals)`` for every answer to a known question.

    ``signals`` holds the features available when the answer is posted, so votes are excluded.
    """
    answers_with_question = threads.join_parent_question(
        threads.answers(posts),
        threads.questions(posts),
        col("_AcceptedAnswerId").alias("accepted_id"),
        col("_CreationDate").alias("asked_at"),
    )
    user_reputations = users.select(col("_Id").alias("_OwnerUserId"), "_Reputation")
    answers_with_reputation = salted_join(
        threads.answers(posts), user_reputations, "_OwnerUserId"
    )
    text_features = scorer.add_sentiment(threads.answers(posts), "_Body").select(
        "_Id", *SCORES, length("_Body").alias("length")
    )
    response_seconds = seconds_between(col("asked_at"), col("_CreationDate"))
    features = [
        *map(col, SCORES),
        _log_scale(col("length")),
        _log_scale(response_seconds),
        response_seconds.isNull() | (response_seconds < 0),
        _log_scale(col("_Reputation")),
        col("_Reputation").isNull(),
    ]
    return (
        answers_with_question.join(text_features, "_Id")
        .join(answers_with_reputation.select("_Id", "_Reputation"), "_Id", "left")
        .select(
            "_Id",
            "_ParentId",
            col("_Id").eqNullSafe(col("accepted_id")).alias("is_accepted"),
            array(*[feature.cast("double") for feature in features]).alias("signals"),
        )
    )


def accepted_answer_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict acceptance probability from sentiment, length, response time and author reputation.

    Fits a logistic regression on an 80/20 split by question and scores the held-out answers.
    If the training set is empty, every probability is 0.5.
    """
    data = DataFolder(spark, data_dir)
    examples = (
        materialize(build_answer_examples(data.posts, data.users, data.scorer))
        .withColumn("features", array_to_vector(col("signals")))
        .withColumn("label", col("is_accepted").cast("double"))
    )
    is_test = is_held_out("_ParentId")
    train = examples.filter(~is_test)
    test = examples.filter(is_test)
    if train.isEmpty():
        probability = lit(0.5)
    else:
        regression = LogisticRegression(
            family="binomial", regParam=1e-3, maxIter=30, tol=1e-5
        )
        test = regression.fit(train).transform(test)
        probability = vector_to_array(col("probability"))[1]
    return test.select(
        "_Id", "_ParentId", "is_accepted", probability.alias("probability")
    )
