import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    empty,
    make_docs_df,
    lower_ascii,
    edge_case_rows,
    prose,
    collect_sorted_rows,
    words,
)
from threadlens.llm.lm_scoring import Smoothing, score_texts

START, END = " start", " end"


class ReferenceLanguageModel:
    """N-gram model that computes the smoothing formula recursively, without an automaton."""

    def __init__(self, texts, smoothing):
        self.smoothing = smoothing
        self.ngrams = Counter()
        self.histories = Counter()
        for history, token in (event for text in texts for event in self.events(text)):
            for start in range(len(history) + 1):
                self.ngrams[history[start:], token] += 1
                self.histories[history[start:]] += 1
        self.vocabulary = [token for history, token in self.ngrams if not history]

    def events(self, text):
        tokens = (START, *words(lower_ascii(text)), END)
        context_size = self.smoothing.order - 1
        return [
            (tokens[max(i - context_size, 0) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def chance(self, history, token):
        ngram_count = self.ngrams[history, token]
        history_count = self.histories[history]
        if not history:
            return (ngram_count + 0.5) / (
                history_count + 0.5 * (len(self.vocabulary) + 1)
            )
        prior_mass = (
            self.smoothing.strength * max(history_count, 1) ** self.smoothing.growth
        )
        return (ngram_count + prior_mass * self.chance(history[1:], token)) / (
            history_count + prior_mass
        )

    def describe(self, text):
        events = self.events(text)
        return (
            len(events),
            sum(self.ngrams[(), token] > 0 for _, token in events),
            self.histories[()],
            pytest.approx(
                sum(math.log10(self.chance((), token)) for _, token in events), 1e-9
            ),
            pytest.approx(
                sum(math.log10(self.chance(*event)) for event in events), 1e-9
            ),
        )


def brute_force(rows, is_train, smoothing=Smoothing()):
    model = ReferenceLanguageModel(
        [text for doc_id, text in rows if is_train(doc_id)], smoothing
    )
    sorted_rows = sorted(rows, key=lambda row: row[0])
    return [
        (doc_id, is_train(doc_id), *model.describe(text))
        for doc_id, text in sorted_rows
    ]


ROWS = [*edge_case_rows(), *[(n, prose(n % 90, n % 50, "ab")) for n in range(120)]]


@pytest.mark.parametrize(
    "order, layout",
    [
        (1, {}),
        (2, {}),
        (3, {"block_bytes": 25_000, "fan_out": 3}),
        (4, {"block_bytes": 60_000}),
    ],
)
def test_automaton_scores_match_reference_model(spark, order, layout):
    scores = score_texts(
        make_docs_df(spark, ROWS), col("doc_id") % 3 != 0, Smoothing(order), **layout
    )
    assert collect_sorted_rows(scores) == brute_force(
        ROWS, lambda doc_id: doc_id % 3 != 0, Smoothing(order)
    )


@pytest.mark.parametrize(
    "history", [(START,), ("ab",), ("ab", "ba"), ("never", "seen")]
)
def test_reference_probabilities_sum_to_one(history):
    model = ReferenceLanguageModel(
        [prose(n, 40, "ab") for n in range(50)], Smoothing(3)
    )
    total = sum(
        model.chance(history, token) for token in [*model.vocabulary, "unknown"]
    )
    assert total == pytest.approx(1)


def test_word_order_affects_model_score_but_not_base_score(spark):
    rows = [(n, "the cat sat on the mat") for n in range(21)] + [
        (21, "mat the on sat cat the")
    ]
    scores = score_texts(make_docs_df(spark, rows), col("doc_id") < 20).filter(
        "not trained_on"
    )
    (_, fluent_base, fluent_score), (_, shuffled_base, shuffled_score) = (
        collect_sorted_rows(scores, "doc_id", "base_score", "score")
    )
    assert (
        fluent_base == pytest.approx(shuffled_base)
        and fluent_score > fluent_base > shuffled_score
    )


def test_empty_training_set_and_empty_input(spark):
    scores = score_texts(
        make_docs_df(spark, [(1, "a b"), (2, None)]), lit(None).cast("boolean")
    )
    assert collect_sorted_rows(scores) == [
        (1, False, 3, 0, 0, 0.0, 0.0),
        (2, False, 1, 0, 0, 0.0, 0.0),
    ]
    assert score_texts(empty(spark), lit(True)).collect() == []
