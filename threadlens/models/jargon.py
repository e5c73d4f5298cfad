"""Learn the sentiment of forum jargon from its co-occurrence with lexicon words.

A word's *context sentiment* in a text is the mean valence of the text's other lexicon words. Its
deviation from the forum mean is modelled as ``shift(previous word) * valence(word)``. Each shift
coefficient (the ``pull`` column) is estimated from lexicon words: it is positive after "is" or
"very" and negative after "not". The same equation then gives the valence of every other word.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    count,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    zeroifnull,
)

from threadlens.functions.binding import let, expand_struct
from threadlens.functions.html import without_code
from threadlens.operators.merge import drop_exact_duplicates
from threadlens.operators.skew import salted_join
from threadlens.sentiment import Scorer
from threadlens.sources.folder import DataFolder
from threadlens.storage.scratch import materialize

MAX_VALENCE = 4.0

# Both estimates use ridge regression, which shrinks weakly supported values towards zero. These
# are the prior standard deviations of the context shift and the valence.
TYPICAL_CONTEXT_SHIFT = 0.1
TYPICAL_VALENCE = 2.0


def _aggregate_context_sentiment(texts: DataFrame, scorer: Scorer) -> DataFrame:
    """Aggregate context sentiment per ``(previous, word)`` bigram, excluding code."""

    def summarize_seeds(seeds: Column) -> Column:
        total = aggregate(seeds, lit(0.0), lambda acc, token: acc + token.listed)
        return struct(total.alias("seed_sum"), size(seeds).alias("seed_count"))

    def add_previous_word(token: Column, index: Column) -> Column:
        return token.withField(
            "previous", coalesce(get("words", index - 1).word, lit(""))
        )

    seeds = array_distinct(F.filter("words", lambda token: token.listed.isNotNull()))
    is_seed = col("listed").isNotNull().cast("int")
    sentiment = try_divide(
        col("seed_sum") - zeroifnull("listed"), col("seed_count") - is_seed
    )
    return (
        scorer.add_words(texts, without_code(col("text")))
        .select("words", expand_struct(let(seeds, summarize_seeds)))
        .select("seed_sum", "seed_count", inline(transform("words", add_previous_word)))
        .groupBy("previous", "word", "listed", "modifies")
        .agg(
            count("*").alias("uses"),
            count(sentiment).alias("contexts"),
            F.sum(sentiment).alias("tone_sum"),
            F.sum(sentiment * sentiment).alias("tone_squares"),
        )
    )


def learn_valences(
    texts: DataFrame,
    scorer: Scorer,
    min_lexicon_share: float = 0.3,
    min_z_score: float = 3.0,
    min_valence: float = 1.0,
) -> DataFrame:
    """Return ``(token, valence, contexts, z_score)`` for sentiment words missing from the lexicon.

    A word must occur in positions typical of sentiment words: on average, lexicon words follow its
    preceding words at least ``min_lexicon_share`` of the time. Its valence must also be at least
    ``min_z_score`` standard errors from zero and ``min_valence`` in magnitude. The scorer's degree
    words and negators are excluded, because a lexicon word cannot act as a modifier.
    """
    bigrams = materialize(_aggregate_context_sentiment(texts, scorer))
    frequency, contexts, seed_valence, shift = map(
        col, ("uses", "contexts", "listed", "pull")
    )
    mean = F.sum("tone_sum") / F.sum(contexts)
    global_mean, variance = bigrams.agg(
        mean, F.sum("tone_squares") / F.sum(contexts) - mean * mean
    ).first()
    variance = max(variance or 0.0, 1e-9)
    residual = col("tone_sum") - lit(global_mean) * contexts

    def fit_ridge_slope(x: Column, prior_stddev: float) -> Column:
        return F.sum(x * residual) / (
            F.sum(x * x * contexts) + variance / prior_stddev**2
        )

    previous_word_stats = bigrams.groupBy("previous").agg(
        fit_ridge_slope(seed_valence, TYPICAL_CONTEXT_SHIFT).alias("pull"),
        (
            F.sum(frequency * seed_valence.isNotNull().cast("int")) / F.sum(frequency)
        ).alias("slot_share"),
    )
    candidates = bigrams.filter(
        seed_valence.isNull() & ~col("modifies") & col("word").rlike(r"^\p{L}+\z")
    )
    standard_error = sqrt(variance * F.sum(shift * shift * contexts))
    clipped_valence = least(greatest("valence", lit(-MAX_VALENCE)), lit(MAX_VALENCE))
    return (
        salted_join(candidates, previous_word_stats, "previous", row_id="word")
        .groupBy(col("word").alias("token"))
        .agg(
            fit_ridge_slope(shift, TYPICAL_VALENCE).alias("valence"),
            F.sum(contexts).alias("contexts"),
            try_divide(F.sum(shift * residual), standard_error).alias("z_score"),
            (F.sum(frequency * col("slot_share")) / F.sum(frequency)).alias(
                "slot_share"
            ),
        )
        .filter(col("slot_share") >= min_lexicon_share)
        .filter((F.abs("z_score") >= min_z_score) & (F.abs("valence") >= min_valence))
        .select(
            "token", F.round(clipped_valence, 2).alias("valence"), "contexts", "z_score"
        )
    )


def learned_forum_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the general lexicon with jargon learned from posts (excluding code) and comments.

    ``source`` is ``general`` or ``learned``; learned entries include ``contexts`` and ``z_score``.
    The result can be passed directly to ``Scorer.from_tables``: it adds no built-in English or
    custom modifier words, and no case variants of existing lexicon words.
    """
    data = DataFolder(spark, data_dir)
    post_texts = data.posts.select(col("_Body").alias("text"))
    comment_texts = drop_exact_duplicates(data.comments.select("_Id", "_Text")).select(
        "_Text"
    )
    known_tokens = data.lexicon.select(lower("token")).union(
        data.modifier_words.select("word")
    )
    learned = learn_valences(
        post_texts.union(comment_texts), Scorer.from_tables(data.lexicon)
    )
    learned = learned.join(known_tokens.toDF("token"), "token", "left_anti")
    return data.lexicon.withColumn("source", lit("general")).unionByName(
        learned.withColumn("source", lit("learned")), allowMissingColumns=True
    )
