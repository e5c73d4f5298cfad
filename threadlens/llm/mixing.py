"""Resample a corpus to target domain proportions using soft domain assignments.

A classifier trained on a labelled table gives each document a posterior over the domains.
Projected gradient descent then fits a sampling rate (expected number of copies) per document,
minimising the squared error between each domain's expected and target token counts.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    explode,
    floor,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from threadlens.llm.learning import minimise_with_adam, sample
from threadlens.llm.texts import map_texts, select_texts, with_text_metric
from threadlens.llm.words import Words
from threadlens.operators.sieve import temp_column_name
from threadlens.storage.scratch import materialize_as_parquet
from threadlens.storage.shipping import ship_library

log = logging.getLogger(__name__)

# Features are byte trigram frequencies, hashed into 2 ** FEATURE_BITS buckets.
FEATURE_BITS = 10
MAX_EXAMPLES = 4_000
WEIGHT_DECAY = 0.1


@dataclass(frozen=True)
class DomainClassifier:
    """Softmax regression on byte trigrams. The last row of ``weights`` is the bias."""

    domains: tuple[str, ...]
    centre: np.ndarray
    weights: np.ndarray

    def posteriors(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's posterior probabilities over ``domains``."""
        return _posterior(_extract_features(texts) - self.centre, self.weights)

    def memberships(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, n_tokens, posterior)`` per row, with posteriors in ``domains`` order.

        Tokens are whitespace-separated words. Null or empty texts have no tokens, and long texts
        are not truncated. Rows with a null ``doc_id`` are dropped, and other columns are ignored.
        """

        def classify(batch):
            texts = batch["text"].to_pylist()
            posterior = self.posteriors(texts)
            n_tokens = Words(texts).counts
            return pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": n_tokens,
                    "posterior": _matrix_to_list_array(posterior),
                }
            )

        schema = "doc_id long, n_tokens long, posterior array<double>"
        return map_texts(
            select_texts(docs), classify, schema, row_bytes=2**FEATURE_BITS
        )


def train_domain_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DomainClassifier:
    """Train a classifier on up to ``max_examples`` rows of ``labels`` (``doc_id``, ``domain``).

    Null labels and unknown ids are ignored. If no labels remain, the classifier has no domains.
    """
    texts = select_texts(docs)
    labels = labels.select("doc_id", col("domain").cast("string")).dropna()
    sampled_labels = sample(
        labels.join(texts.select("doc_id"), "doc_id", "left_semi"), max_examples
    )

    def featurise(batch):
        features = _matrix_to_list_array(_extract_features(batch["text"].to_pylist()))
        return batch.select(["doc_id", "domain"]).append_column("features", features)

    schema = "doc_id long, domain string, features array<float>"
    examples = map_texts(
        texts.join(broadcast(sampled_labels), "doc_id"), featurise, schema
    )
    table = (
        examples.groupBy("doc_id", "domain")
        .agg(F.min("features").alias("features"))
        .toArrow()
    )
    if not len(table):
        return DomainClassifier(
            (), np.zeros(2**FEATURE_BITS), np.zeros((2**FEATURE_BITS + 1, 0))
        )
    table = table.sort_by([("doc_id", "ascending"), ("domain", "ascending")])
    domains, classes = np.unique(table["domain"].to_numpy(), return_inverse=True)
    features = _list_array_to_matrix(table["features"].combine_chunks())
    centre = features.mean(axis=0)
    features, one_hot = features - centre, classes[:, None] == np.arange(len(domains))

    def gradient(weights: np.ndarray) -> np.ndarray:
        errors = ((_posterior(features, weights) - one_hot) / len(one_hot)).astype(
            np.float32
        )
        l2_grad = WEIGHT_DECAY * weights[:-1] / len(one_hot)
        return np.vstack([features.T @ errors + l2_grad, errors.sum(axis=0)])

    weights = minimise_with_adam(
        gradient, np.zeros((2**FEATURE_BITS + 1, len(domains))), steps=120, rate=0.3
    )
    return DomainClassifier(tuple(domains), centre, weights)


def _extract_features(texts: Sequence[bytes]) -> np.ndarray:
    """Return the square roots of each text's hashed trigram frequencies."""
    counts = np.zeros((len(texts), 2**FEATURE_BITS), np.float32)
    for row, text in enumerate(texts):
        trigrams = (
            np.ndarray(len(text), "<u4", b" " + text.lower() + b"  ", strides=1) << 8
        )
        hashed = trigrams * np.uint32(0x9E3779B1) >> 32 - FEATURE_BITS
        counts[row] = np.bincount(hashed, minlength=2**FEATURE_BITS)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _posterior(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    logits = features @ weights[:-1] + weights[-1]
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _list_array_to_matrix(list_array: pa.Array) -> np.ndarray:
    values = list_array.flatten().to_numpy()
    return values.reshape(len(list_array), len(values) // len(list_array))


@dataclass(frozen=True)
class MixtureConfig:
    """Target mixture and optimiser settings.

    ``weights`` are relative token proportions. Unlisted domains have weight 0, and the weight of a
    domain unknown to the classifier is redistributed. ``max_rate`` caps each document's expected
    number of copies. The token budget ``tokens`` defaults to the corpus size, capped by what the
    scarcest domain can support. Fitting converges when a step changes no domain total by more than
    ``tolerance`` times the budget.
    """

    weights: Mapping[str, float]
    max_rate: float = 4.0
    tokens: float | None = None
    tolerance: float = 1e-4
    max_steps: int = 200
    seed: int = 0

    def __post_init__(self):
        if self.max_rate <= 0 or min(self.weights.values(), default=0) < 0:
            raise ValueError("max_rate must be positive, and weights not negative")


@dataclass(frozen=True)
class Mixture:
    """Fitted ``rate`` and sampled ``copies`` per row, and target and expected tokens per domain."""

    rates: DataFrame
    targets: dict[str, float]
    expected: dict[str, float]
    _descent: "_Descent"
    _seed: int

    def apply(self, docs: DataFrame, classifier: DomainClassifier) -> DataFrame:
        """Resample ``docs`` by emitting each row ``copies`` times, with its columns unchanged.

        A rate depends only on the text's posterior, so this needs no join or shuffle and also works
        on documents not seen during fitting.
        """
        descent = self._descent
        rate_col = temp_column_name("rate")

        def compute_rates(texts: Sequence[bytes]) -> np.ndarray:
            return descent.replay(classifier.posteriors(texts))[0]

        copies = explode(
            array_repeat(lit(0), _sample_copy_count(col(rate_col), self._seed))
        )
        with_rates = with_text_metric(
            docs, rate_col, compute_rates, row_bytes=2**FEATURE_BITS
        )
        return with_rates.withColumn(rate_col, copies).drop(rate_col)


def fit_mixture(
    memberships: DataFrame, domains: Sequence[str], config: MixtureConfig
) -> Mixture:
    """Fit sampling rates for rows of ``doc_id``, ``n_tokens`` and a ``posterior`` over ``domains``.

    ``copies`` is the rate stochastically rounded using a hash of ``doc_id``. Identical documents
    get the same rate; duplicate rows are each counted and get the same copy count. Documents with
    no tokens do not affect the totals. If no weighted domain has any tokens, every rate is
    ``min(1, max_rate)``. Rows with a null in those columns are dropped, and empty input returns no
    rates.

    Each step makes one pass over these narrow rows and collects one value per domain. Rates are
    never stored: tasks recompute them from the step history, so executor loss loses no state.
    """
    ship_library(memberships.sparkSession)
    memberships = materialize_as_parquet(
        memberships.select("doc_id", "n_tokens", "posterior").dropna()
    )
    domain_tokens = _expected_tokens(memberships, _Descent(1.0, 1.0), len(domains))
    weights = np.array([config.weights.get(domain, 0.0) for domain in domains]) * (
        domain_tokens > 0
    )
    if weights.any():
        weights = weights / weights.sum()
        max_tokens = (
            config.max_rate * domain_tokens[weights > 0] / weights[weights > 0]
        ).min()
        targets = weights * (
            min(domain_tokens.sum(), max_tokens)
            if config.tokens is None
            else config.tokens
        )
        descent = _optimise_rates(memberships, domain_tokens, targets, config)
    else:
        targets, descent = domain_tokens, _Descent(
            min(1.0, config.max_rate), config.max_rate
        )

    def add_rates(batches):
        for batch in filter(len, batches):
            rates, _ = descent.replay(_list_array_to_matrix(batch["posterior"]))
            yield batch.append_column("rate", pa.array(rates))

    with_rates = memberships.mapInArrow(
        add_rates, memberships.withColumn("rate", lit(0.0)).schema
    )
    expected = _expected_tokens(memberships, descent, len(domains))
    return Mixture(
        with_rates.withColumn("copies", _sample_copy_count(col("rate"), config.seed)),
        dict(zip(domains, targets.tolist())),
        dict(zip(domains, expected.tolist())),
        descent,
        config.seed,
    )


def _sample_copy_count(rate: Column, seed: int) -> Column:
    doc_hash = xxhash64(col("doc_id").cast("long"), lit(seed))
    rounds_up = shiftrightunsigned(doc_hash, 11) / 2.0**53 < rate % 1
    return (floor(rate) + rounds_up.cast("int")).cast("int")


@dataclass(frozen=True)
class _Descent:
    """Step history of accelerated projected gradient descent (Beck and Teboulle, 2009).

    The loss sums each domain's squared error divided by its token count in the corpus. A document's
    per-token gradient is then the dot product of its posterior and the relative errors, so a step
    size of 1 is stable.
    """

    start: float
    max_rate: float
    errors: tuple[np.ndarray, ...] = ()

    def replay(self, posterior: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the current rates and the lookahead point where the next gradient is evaluated."""
        rates = lookahead = np.full(len(posterior), self.start, float)
        for step, errors in enumerate(self.errors):
            prev_rates = rates
            rates = np.clip(lookahead - posterior @ errors, 0, self.max_rate)
            lookahead = rates + step / (step + 3) * (rates - prev_rates)
        return rates, lookahead


def _optimise_rates(
    memberships: DataFrame,
    domain_tokens: np.ndarray,
    targets: np.ndarray,
    config: MixtureConfig,
) -> _Descent:
    descent = _Descent(
        min(targets.sum() / domain_tokens.sum(), config.max_rate), config.max_rate
    )
    totals = descent.start * domain_tokens
    for _ in range(config.max_steps):
        errors = (totals - targets) / np.where(domain_tokens > 0, domain_tokens, 1)
        descent = _Descent(descent.start, descent.max_rate, (*descent.errors, errors))
        prev_totals = totals
        totals = _expected_tokens(memberships, descent, len(domain_tokens), ahead=True)
        if np.abs(totals - prev_totals).max() <= config.tolerance * targets.sum():
            return descent
    log.warning("the rates were still moving after %d steps", config.max_steps)
    return descent


def _expected_tokens(
    memberships: DataFrame, descent: _Descent, n_domains: int, ahead: bool = False
) -> np.ndarray:
    """Return expected tokens per domain at the current rates, or the lookahead if ``ahead``."""

    def sum_domain_tokens(batches):
        for batch in filter(len, batches):
            posterior = _list_array_to_matrix(batch["posterior"])
            totals = (
                descent.replay(posterior)[ahead]
                * batch["n_tokens"].to_numpy()
                @ posterior
            )
            yield pa.record_batch({"domain": np.arange(n_domains), "tokens": totals})

    subtotals = memberships.mapInArrow(sum_domain_tokens, "domain long, tokens double")
    totals = dict(subtotals.groupBy("domain").sum("tokens").collect())
    return np.array([totals.get(domain, 0.0) for domain in range(n_domains)])
