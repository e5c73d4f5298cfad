"""Train a toxicity classifier on confirmed toxic and unlabelled texts, with no negative examples.

See Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator", NeurIPS 2017. A
known fraction of the unlabelled texts, the class prior, is toxic. Subtracting the prior-weighted
loss on confirmed texts from the unlabelled loss estimates the loss on clean texts, and training
keeps this estimate non-negative.

The model is linear in the length-normalized counts of its features (``cues``): words and prefixes
significantly more frequent in confirmed texts than in unlabelled ones. No word list is built in.

A near-duplicate group counts as one example regardless of its size. Otherwise it would dominate the
samples, and its neutral words would be selected as features. However, a *flood*, a group with many
confirmed toxic members, is sampled first, and its rare words skip the significance threshold.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    desc,
    lit,
    log,
    when,
    xxhash64,
)

from threadlens.llm.learning import minimise_with_adam, sample
from threadlens.llm.near_dedup import find_near_duplicate_groups
from threadlens.llm.texts import map_texts, select_texts, with_text_metric
from threadlens.llm.words import Words, sizes_to_offsets
from threadlens.operators.sieve import temp_column_name
from threadlens.storage.scratch import materialize_as_parquet

# Candidate features per word: the whole word (None) and its prefixes of these byte lengths.
STEM_LENGTHS = (None, 4, 5, 6)

_PUNCTUATION = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Latin-1 symbols and general punctuation, such as curly quotes and dashes, in UTF-8.
_WIDE_PUNCTUATION = re.compile(rb"\xc2[\x80-\xbf]|\xe2\x80[\x80-\xbf]")


@dataclass(frozen=True)
class TrainingConfig:
    """Sample and model size limits, and training hyperparameters.

    A feature's G statistic must exceed its Bayesian information criterion (BIC) penalty, the log of
    the sample size, by ``min_evidence``. It must also be ``min_lift`` times as common in confirmed
    texts as in clean ones. ``decay`` is the L2 penalty on the weights, divided by the sample size.
    """

    max_confirmed: int = 8_000
    max_unlabelled: int = 24_000
    max_cues: int = 4_096
    min_evidence: float = 1.0
    min_lift: float = 3.0
    steps: int = 300
    rate: float = 0.2
    decay: float = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model: sorted feature fingerprints, their weights, and the bias in log odds."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def chances(self, texts: Sequence[bytes]) -> np.ndarray:
        """Predict the probability that each text is toxic."""
        rows, columns, values = _build_feature_matrix(texts, self.cues)
        return _sigmoid(
            self.bias + np.bincount(rows, values * self.weights[columns], len(texts))
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, score)`` for every row, scored from 0 to 1 using only its full text.

        Null or empty text has no features and gets the lowest score. Duplicate rows score the same.
        Rows with a null ``doc_id`` are dropped, other columns are ignored, and empty input returns no rows.
        """
        return with_text_metric(select_texts(docs), "score", self.chances).drop("text")

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Keep the rows that score below ``threshold``, with their columns unchanged."""
        score_col = temp_column_name("score")
        return (
            with_text_metric(docs, score_col, self.chances)
            .filter(col(score_col) < threshold)
            .drop(score_col)
        )


def find_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Return one ``(doc_id, component_id)`` row per document, grouping exact and near duplicates."""
    return materialize_as_parquet(
        find_near_duplicate_groups(docs).select("doc_id", "component_id").distinct()
    )


def estimate_toxic_prior(labels: DataFrame, groups: DataFrame) -> float | None:
    """Estimate the prior from 0/1 ``(doc_id, toxic)`` labels; return None if no group is labelled.

    Each group from ``find_duplicate_groups`` counts once, using the mean of its labels.
    """
    labelled = groups.join(labels.select("doc_id", "toxic"), "doc_id")
    group_means = labelled.groupBy("component_id").agg(avg("toxic").alias("toxic"))
    return group_means.agg(avg("toxic")).first()[0]


def train_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
    groups: DataFrame | None = None,
) -> ToxicityModel:
    """Train a model on ``docs``, given their toxic fraction ``prior`` and ``confirmed`` toxic ids.

    Each group of exact and near duplicates counts once, and must do so in ``prior`` too: see
    ``estimate_toxic_prior``. Pass ``groups`` to reuse the output of ``find_duplicate_groups``.

    Ids that are null or not in ``docs`` are ignored. If no confirmed texts remain, the model
    gives every text a score near 0.
    """
    if not 0 < prior < 1:
        raise ValueError(f"the prior must lie between 0 and 1, got {prior}")
    groups = find_duplicate_groups(docs) if groups is None else groups
    flood_ids = _find_oversized_toxic_groups(groups, confirmed, prior, config)
    examples = _sample_examples(
        select_texts(docs), confirmed, config, groups, flood_ids
    )
    count_exprs = count_if("confirmed"), count_if("unlabelled"), count("*")
    num_positive, num_unlabelled, num_examples = examples.agg(*count_exprs).first()
    if not num_positive:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -20.0)
    num_unconfirmed = num_examples - num_positive
    expected_clean = min((1 - prior) * num_unlabelled, num_unconfirmed)
    features = _select_features(
        examples, num_positive, num_unconfirmed, expected_clean, config
    )

    def extract_features(batch):
        rows, columns, values = _build_feature_matrix(
            batch["text"].to_pylist(), features
        )
        offsets = sizes_to_offsets(np.bincount(rows, minlength=len(batch)))
        feature_batch = batch.select(["digest", "confirmed", "unlabelled", "flood"])
        feature_batch = feature_batch.append_column(
            "cues", pa.ListArray.from_arrays(offsets, columns)
        )
        return feature_batch.append_column(
            "densities", pa.ListArray.from_arrays(offsets, values)
        )

    schema = (
        "digest long, confirmed boolean, unlabelled boolean, flood boolean, "
        "cues array<long>, densities array<double>"
    )
    table = map_texts(examples, extract_features, schema).toArrow().sort_by("digest")
    params = _minimise_risk(
        table, len(features), prior, config, table["flood"].to_numpy()
    )
    return ToxicityModel(features, params[:-1], float(params[-1]))


def _find_oversized_toxic_groups(
    groups: DataFrame, confirmed: DataFrame, prior: float, config: TrainingConfig
) -> list[int]:
    """Return one confirmed id per flood, most confirmations first, up to half of ``max_confirmed``.

    A group's toxic fraction is its confirmed fraction divided by the confirmation rate of toxic
    texts. It must be at least 0.5, so a few toxic variants of a clean text do not flag the group.
    """
    confirmed_ids = confirmed.select("doc_id").distinct().withColumn("known", lit(True))
    id_if_confirmed = when(col("known"), col("doc_id"))
    group_stats = (
        groups.join(confirmed_ids, "doc_id", "left")
        .groupBy("component_id")
        .agg(
            F.min(id_if_confirmed).alias("first"),
            count(id_if_confirmed).alias("known"),
            (count(id_if_confirmed) / count("*")).alias("share"),
        )
    )
    num_groups, mean_confirmed_fraction = group_stats.agg(
        count("*"), avg("share")
    ).first()
    if not mean_confirmed_fraction:
        return []
    top_groups = (
        group_stats.filter(col("known") >= math.log(num_groups) + config.min_evidence)
        .filter(col("share") * prior / mean_confirmed_fraction >= 0.5)
        .orderBy(desc("known"), "first")
        .take(config.max_confirmed // 2)
    )
    return [row.first for row in top_groups]


def _sample_examples(
    texts: DataFrame,
    confirmed: DataFrame,
    config: TrainingConfig,
    groups: DataFrame | None = None,
    flood_ids: Sequence[int] = (),
) -> DataFrame:
    """Return the distinct texts of the confirmed and unlabelled samples, with membership flags.

    Sampling is by group, not by row. In the confirmed sample each group is represented by a
    confirmed member, since the other members may lack the words that make it toxic.
    """

    def select_representatives(members: DataFrame) -> DataFrame:
        return (
            members.groupBy("component_id")
            .agg(F.min("doc_id").alias("doc_id"))
            .select("doc_id")
        )

    groups = find_duplicate_groups(texts) if groups is None else groups
    confirmed_ids = materialize_as_parquet(
        select_representatives(
            groups.join(confirmed.select("doc_id"), "doc_id", "left_semi")
        )
    )
    is_flood = col("doc_id").isin(list(flood_ids))
    sampled_ids = sample(
        confirmed_ids.filter(~is_flood), config.max_confirmed - len(flood_ids)
    )
    positive_ids = confirmed_ids.filter(is_flood).union(sampled_ids)
    example_ids = positive_ids.withColumn("confirmed", lit(True)).unionByName(
        sample(select_representatives(groups), config.max_unlabelled).withColumn(
            "confirmed", lit(False)
        )
    )
    by_digest = texts.join(broadcast(example_ids), "doc_id").groupBy(
        xxhash64("text").alias("digest")
    )
    return materialize_as_parquet(
        by_digest.agg(
            F.min("text").alias("text"),
            bool_or("confirmed").alias("confirmed"),
            bool_or(~col("confirmed")).alias("unlabelled"),
            bool_or(is_flood).alias("flood"),
        )
    )


def _select_features(
    examples: DataFrame,
    num_positive: int,
    num_unconfirmed: int,
    expected_clean: float,
    config: TrainingConfig,
) -> np.ndarray:
    """Return the sorted fingerprints of the words and stems that best distinguish confirmed texts.

    Only ``expected_clean`` unconfirmed texts are clean. The rest are assumed to use a word as often
    as confirmed texts and are subtracted first; otherwise lift could not exceed 1 / their fraction.
    """

    def count_doc_frequencies(batch):
        words, word_ids, forms = _word_forms(batch["text"].to_pylist())
        keys, form_indices = np.unique(forms, return_inverse=True)
        flat_indices = np.sort(
            (words.owners * len(keys) + form_indices[:, word_ids]).ravel()
        )
        rows, columns = np.divmod(
            flat_indices[np.diff(flat_indices, prepend=-1) > 0], max(len(keys), 1)
        )
        is_confirmed = batch["confirmed"].to_numpy(zero_copy_only=False)[rows]
        is_flood = batch["flood"].to_numpy(zero_copy_only=False)[rows]
        return pa.record_batch(
            {
                "key": keys.view(np.int64),
                "toxic": np.bincount(columns[is_confirmed], minlength=len(keys)),
                "other": np.bincount(columns[~is_confirmed], minlength=len(keys)),
                "floods": np.bincount(columns[is_flood], minlength=len(keys)),
            }
        )

    def g_statistic_term(observed: Column, num_texts: int) -> Column:
        expected = (
            (toxic_freq + unconfirmed_freq)
            * num_texts
            / (num_positive + num_unconfirmed)
        )
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(
            0.0
        )

    toxic_freq = col("toxic")
    unconfirmed_freq = col("other")
    clean_freq = (
        unconfirmed_freq
        - (num_unconfirmed - expected_clean) * toxic_freq / num_positive
    )
    evidence_threshold = math.log(num_positive + num_unconfirmed) + config.min_evidence
    top_features = (
        map_texts(
            examples,
            count_doc_frequencies,
            "key long, toxic long, other long, floods long",
        )
        .groupBy("key")
        .agg(*(F.sum(name).alias(name) for name in ("toxic", "other", "floods")))
        .filter(
            toxic_freq * expected_clean >= config.min_lift * clean_freq * num_positive
        )
        .withColumn(
            "evidence",
            g_statistic_term(toxic_freq, num_positive)
            + g_statistic_term(unconfirmed_freq, num_unconfirmed),
        )
        .filter((col("evidence") >= evidence_threshold) | (col("floods") > 0))
        .orderBy(desc("evidence"), "key")
        .take(config.max_cues)
    )
    return np.sort(
        np.array([row.key for row in top_features], np.int64).view(np.uint64)
    )


def _word_forms(texts: Sequence[bytes]) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return the words, their vocabulary ids, and each id's fingerprints for ``STEM_LENGTHS``."""
    lowercased = (text.decode(errors="replace").lower().encode() for text in texts)
    words = Words(
        [
            _WIDE_PUNCTUATION.sub(b" ", text).translate(_PUNCTUATION)
            for text in lowercased
        ]
    )
    encoded = pa.array(words.keys()).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    representatives = np.zeros(len(encoded.dictionary), np.int64)
    representatives[word_ids] = np.arange(len(words))
    forms = [
        words.keys(representatives, length) + np.uint64(length or 0)
        for length in STEM_LENGTHS
    ]
    return words, word_ids, np.stack(forms)


def _build_feature_matrix(
    texts: Sequence[bytes], features: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Build a sparse (COO) text-by-feature matrix of counts divided by ``sqrt(max(words / 100, 1))``.

    The square root keeps a toxic passage detectable in a long text but downweights isolated words.
    """
    words, word_ids, forms = _word_forms(texts)
    form_to_feature = np.where(
        np.isin(forms, features), np.searchsorted(features, forms), -1
    )
    matched_words = np.flatnonzero((form_to_feature >= 0).any(axis=0)[word_ids])
    feature_indices = form_to_feature[:, word_ids[matched_words]]
    flat_indices = (words.owners[matched_words] * len(features) + feature_indices)[
        feature_indices >= 0
    ]
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    rows, columns = np.divmod(flat_indices, max(len(features), 1))
    return rows, columns, counts / np.sqrt(np.maximum(words.counts[rows] / 100, 1))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _minimise_risk(
    examples: pa.Table,
    num_features: int,
    prior: float,
    config: TrainingConfig,
    is_flood: np.ndarray | bool = False,
) -> np.ndarray:
    """Minimise the non-negative risk under the sigmoid loss; return the weights, then the bias."""
    feature_lists = examples["cues"].combine_chunks()
    rows = feature_lists.value_parent_indices().to_numpy()
    columns = feature_lists.flatten().to_numpy()
    values = examples["densities"].combine_chunks().flatten().to_numpy()
    is_confirmed = examples["confirmed"].to_numpy()
    is_unlabelled = examples["unlabelled"].to_numpy()
    positive_weights = prior * is_confirmed / is_confirmed.sum()
    negative_weights = is_unlabelled / is_unlabelled.sum() - positive_weights
    # A flood is known to be toxic, so its copy in the unlabelled sample must not outweigh it.
    positive_weights = positive_weights + is_flood / is_unlabelled.sum()

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        logits = params[-1] + np.bincount(rows, values * params[columns], len(examples))
        probs = _sigmoid(logits)
        # A negative loss on clean texts indicates overfitting, so use gradient ascent on that term.
        loss_weights = (
            negative_weights - positive_weights
            if negative_weights @ probs >= 0
            else -negative_weights
        )
        logit_grads = loss_weights * probs * (1 - probs)
        weight_grads = np.bincount(columns, values * logit_grads[rows], num_features)
        return np.append(
            weight_grads + config.decay / len(examples) * params[:-1], logit_grads.sum()
        )

    initial_params = np.append(np.zeros(num_features), np.log(prior / (1 - prior)))
    lower_bounds = np.append(np.zeros(num_features), -np.inf)
    return minimise_with_adam(
        compute_gradient, initial_params, config.steps, config.rate, lower_bounds
    )
