"""Add sentiment scores to any DataFrame that has a text column."""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, inline

from threadlens.functions.binding import evaluate_once, expand_struct
from threadlens.functions.html import plain_text
from threadlens.operators.sizing import repartition_if_small
from threadlens.operators.skew import salted_join
from threadlens.sentiment.english import MODIFIER_KINDS
from threadlens.sentiment.reading import TokenBatch
from threadlens.sentiment.rules import SCORES, VALENCE_SCALE, Rules
from threadlens.sentiment.word_lists import MAX_INLINE_WORDS, WordList
from threadlens.storage.shipping import ship_library

FLAGS = ("overall_is_positive", "overall_is_negative")

# Takes a scorer and a text column name; returns the stored ``_Id`` and ``SCORES``, or None.
StoredScoreLoader = Callable[["Scorer", str], DataFrame | None]


@dataclass(frozen=True, repr=False, eq=False)
class Scorer:
    """Scores HTML or plain text against a lexicon.

    Each row is scored independently within its partition, without a shuffle or a row key.
    Duplicate rows and streaming input therefore need no special handling, at any word list size.
    """

    lexicon: WordList
    modifiers: WordList
    rules: Rules
    stored: StoredScoreLoader | None = None

    @classmethod
    def from_tables(
        cls,
        lexicon: DataFrame,
        modifier_words: DataFrame | None = None,
        rules: Rules | None = None,
        max_inline_words: int = MAX_INLINE_WORDS,
    ) -> "Scorer":
        """Build a scorer from ``(token, valence)``, one row per token, and ``(word, kind)``.

        ``kind`` is booster, dampener or negator; ``modifier_words`` defaults to the built-in
        English words. Lists of over ``max_inline_words`` words are shipped to executors as files.
        """
        valences_df = lexicon.select("token", col("valence").cast("double"))
        if modifier_words is None:
            english_modifiers = {
                "word": list(MODIFIER_KINDS),
                "value": list(MODIFIER_KINDS.values()),
            }
            modifiers = WordList.in_memory(pa.table(english_modifiers))
        else:
            modifiers = WordList.of(
                modifier_words.select("word", "kind"), max_inline_words
            )
        return cls(
            WordList.of(valences_df, max_inline_words), modifiers, rules or Rules()
        )

    @property
    def fingerprint(self) -> str:
        """A hash of the scorer's word lists and rules."""
        parts = self.lexicon.fingerprint, self.modifiers.fingerprint, self.rules
        return hashlib.sha256(repr(parts).encode()).hexdigest()

    def with_rules(self, rules: Rules) -> "Scorer":
        """Return a copy of this scorer that uses ``rules``."""
        return replace(self, rules=rules)

    def with_stored(self, loader: StoredScoreLoader) -> "Scorer":
        """Return a copy whose ``ensure_sentiment`` checks ``loader`` for stored scores first."""
        return replace(self, stored=loader)

    def add_sentiment(self, df: DataFrame, text_col: Column | str) -> DataFrame:
        """Append ``SCORES`` and ``FLAGS`` to every row, replacing those columns if they exist.

        ``negative``, ``positive`` and ``neutral`` are proportions of the text and ``compound``
        ranges from -1 to 1. Markup is stripped first. Null or empty text gets 0 for all scores.
        """
        fields = ", ".join(f"{name}: double" for name in SCORES)
        scores = self._read(df, text_col, _scores, f"struct<{fields}>")
        return self._flagged(
            repartition_if_small(df)
            .drop(*SCORES, *FLAGS)
            .select("*", expand_struct(scores))
        )

    def ensure_sentiment(self, df: DataFrame, text_col: str) -> DataFrame:
        """Like ``add_sentiment``, but reuse existing columns or join stored scores on ``_Id``."""
        if {*SCORES, *FLAGS} <= set(df.columns):
            return df
        stored_df = self.stored(self, text_col) if self.stored else None
        if stored_df is None:
            return self.add_sentiment(df, text_col)
        return self._flagged(salted_join(df, stored_df.select("_Id", *SCORES), "_Id"))

    def explain(self, df: DataFrame, text_col: Column | str) -> DataFrame:
        """Return a row per sentiment word: 1-based ``token_no``, ``token``, final ``valence``."""
        return_type = "array<struct<token_no: int, token: string, valence: double>>"
        return repartition_if_small(df).select(
            "*", inline(self._read(df, text_col, _extract_sentiment_words, return_type))
        )

    def add_words(self, df: DataFrame, text_col: Column | str) -> DataFrame:
        """Append ``words``: each lowercased ``word``, ``listed`` valence and ``modifies`` flag."""
        return_type = "array<struct<word: string, listed: double, modifies: boolean>>"
        words = self._read(df, text_col, _extract_all_words, return_type)
        return repartition_if_small(df).select("*", evaluate_once(words, "words"))

    def _flagged(self, scored_df: DataFrame) -> DataFrame:
        compound = col("compound")
        threshold = self.rules.polarity_threshold
        flags = (compound > threshold).cast("int"), (compound < -threshold).cast("int")
        return scored_df.withColumns(dict(zip(FLAGS, flags)))

    def _read(
        self,
        df: DataFrame,
        text_col: Column | str,
        batch_func: Callable[[TokenBatch, Rules], pa.Array],
        return_type: str,
    ) -> Column:
        """Strip markup in the JVM, then apply ``batch_func`` to each batch in an Arrow UDF."""
        ship_library(df.sparkSession)
        lexicon = self.lexicon
        modifiers = self.modifiers
        rules = self.rules

        @arrow_udf(return_type)
        def read_sentiment(texts: pa.Array) -> pa.Array:
            return batch_func(TokenBatch(texts, lexicon, modifiers), rules)

        return read_sentiment(
            plain_text(col(text_col) if isinstance(text_col, str) else text_col)
        )


def _scores(reading: TokenBatch, rules: Rules) -> pa.Array:
    return pa.StructArray.from_arrays(rules.scores(reading), SCORES)


def _extract_sentiment_words(reading: TokenBatch, rules: Rules) -> pa.Array:
    positions, valences = rules.valences(reading)
    token_numbers = (positions - reading.bounds[reading.owners[positions]] + 1).astype(
        np.int32
    )
    words = pa.StructArray.from_arrays(
        [
            token_numbers,
            reading.tokens.take(reading.forms[positions]),
            valences / VALENCE_SCALE + 0.0,
        ],
        ["token_no", "token", "valence"],
    )
    return pa.ListArray.from_arrays(np.searchsorted(positions, reading.bounds), words)


def _extract_all_words(reading: TokenBatch, rules: Rules) -> pa.Array:
    lexicon_valences = pa.array(reading.listed, mask=np.isnan(reading.listed))
    is_modifier = (
        (reading.degree != 0) | reading.negates | reading.is_word(rules.contrast_word)
    )
    forms = pa.StructArray.from_arrays(
        [reading.words, lexicon_valences, is_modifier], ["word", "listed", "modifies"]
    )
    return pa.ListArray.from_arrays(reading.bounds, forms.take(reading.forms))
