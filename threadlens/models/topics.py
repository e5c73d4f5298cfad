"""A full-batch topic model that is independent of row order and partitioning.

The model is latent Dirichlet allocation (Blei, Ng and Jordan, 2003), fitted by variational EM.
Words are hashed into a fixed number of buckets, which bounds the model size without dropping any.
Expected counts are summed as fixed-point integers, so summation order cannot affect the result.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    explode,
    lit,
    pmod,
    size,
    transform,
    xxhash64,
)

from threadlens.storage.shipping import ship_library

NUM_HASH_BUCKETS = 2**18
NUM_ITERATIONS = 12
# EM can converge to a local optimum, so run several random initializations for the first few
# iterations and continue with the one that has the highest likelihood.
NUM_INITS = 3
INIT_ITERATIONS = 4
# Updates of each document's topic distribution per EM step, and documents processed per batch.
_INFERENCE_ITERATIONS = 12
_DOCUMENT_BATCH_SIZE = 512
_COUNT_SCALE = 2**16
_SMOOTHING = 0.05


def hash_words(words: Column | str, num_buckets: int = NUM_HASH_BUCKETS) -> Column:
    """Map each word in an array to its hash bucket."""
    return transform(words, lambda word: pmod(xxhash64(word), lit(num_buckets)))


@dataclass(frozen=True)
class TopicModel:
    """The sorted hash buckets in use (``slots``) and their probability per topic (``chances``)."""

    slots: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        num_topics: int,
        num_iterations: int = NUM_ITERATIONS,
        seed: int = 0,
    ) -> "TopicModel":
        """Fit the model on a ``slots`` column produced by ``hash_words``."""
        ship_library(documents.sparkSession)
        documents = documents.select("slots").filter(size("slots") > 0)
        distinct_buckets = (
            documents.select(explode("slots").alias("slot")).distinct().toArrow()
        )
        buckets = np.sort(distinct_buckets["slot"].to_numpy())
        init_counts = np.random.default_rng(seed).gamma(
            100.0, size=(NUM_INITS, len(buckets), num_topics)
        )
        models = [cls(buckets, counts / counts.sum(axis=0)) for counts in init_counts]
        for iteration in range(num_iterations if len(buckets) else 0):
            models = _run_em_step(
                documents, models if iteration < INIT_ITERATIONS else models[:1]
            )
        return models[0]

    def likeliest(self, buckets: Column | str) -> Column:
        """Return each document's dominant topic (1-based), or 0 for an empty document."""

        @arrow_udf("int")
        def predict_topic(documents: pa.Array) -> pa.Array:
            has_words = documents.value_lengths().to_numpy() > 0
            topics = np.zeros(len(documents), np.int32)
            topics[has_words] = (
                self.mixes(documents.filter(has_words)).argmax(axis=1) + 1
            )
            return pa.array(topics)

        return predict_topic(buckets)

    def mixes(self, documents: pa.Array) -> np.ndarray:
        """Infer the topic distribution of each document. Documents must be non-empty."""
        word_probs = self.chances[
            np.searchsorted(self.slots, documents.flatten().to_numpy())
        ]
        doc_lengths = documents.value_lengths().to_numpy()
        num_topics = word_probs.shape[1]
        weights = np.ones((len(documents), num_topics))
        for _ in range(_INFERENCE_ITERATIONS):
            posteriors = word_probs * np.repeat(weights, doc_lengths, axis=0)
            posteriors /= np.einsum("wt->w", posteriors)[:, None]
            counts = (
                np.add.reduceat(posteriors, np.cumsum(doc_lengths) - doc_lengths)
                + 1 / num_topics
            )
            # Approximates exp(digamma(counts)).
            weights = counts * counts / (counts + 0.5)
        return weights / weights.sum(axis=1, keepdims=True)


def _run_em_step(documents: DataFrame, models: list[TopicModel]) -> list[TopicModel]:
    """Run one EM step for all models in a single scan and return them by descending likelihood."""
    buckets = models[0].slots
    num_topics = models[0].chances.shape[1]
    stat_cols = ["surprise", *(f"topic_{index}" for index in range(num_topics))]

    def run_e_step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(models), len(stat_cols), len(buckets)), np.int64)
        for batch in batches:
            for offset in range(0, len(batch), _DOCUMENT_BATCH_SIZE):
                for model, model_totals in zip(models, totals):
                    _accumulate_expected_counts(
                        model,
                        batch["slots"].slice(offset, _DOCUMENT_BATCH_SIZE),
                        model_totals,
                    )
        model_indices, bucket_indices = np.nonzero(totals.any(axis=1))
        columns = [
            model_indices,
            bucket_indices,
            *totals[model_indices, :, bucket_indices].T,
        ]
        yield pa.record_batch(columns, ["rival", "number", *stat_cols])

    schema = ", ".join(f"{name} long" for name in ("rival", "number", *stat_cols))
    sums = (
        documents.mapInArrow(run_e_step, schema)
        .groupBy("rival", "number")
        .sum(*stat_cols)
        .toArrow()
    )
    sums = sums.sort_by([("rival", "ascending"), ("number", "ascending")])
    model_stats = np.column_stack(sums.columns[2:]).reshape(
        len(models), len(buckets), -1
    )
    ranked = sorted(model_stats / _COUNT_SCALE, key=lambda stats: stats[:, 0].sum())
    smoothed = (stats[:, 1:] + _SMOOTHING for stats in ranked)
    return [TopicModel(buckets, counts / counts.sum(axis=0)) for counts in smoothed]


def _accumulate_expected_counts(
    model: TopicModel, documents: pa.Array, totals: np.ndarray
) -> None:
    """Add each word's negative log-likelihood and expected topic counts to its bucket's totals."""
    bucket_indices = np.searchsorted(model.slots, documents.flatten().to_numpy())
    doc_lengths = documents.value_lengths().to_numpy()
    joint = model.chances[bucket_indices] * np.repeat(
        model.mixes(documents), doc_lengths, axis=0
    )
    likelihood = joint.sum(axis=1)
    for total, increments in zip(totals, [-np.log(likelihood), *joint.T / likelihood]):
        np.add.at(
            total, bucket_indices, np.rint(increments * _COUNT_SCALE).astype(np.int64)
        )
