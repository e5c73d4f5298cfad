"""Score texts with an n-gram model of the corpus, in the form of a weighted backoff automaton.

See Allauzen, Mohri and Roark, "Generalized Algorithms for Constructing Statistical Language
Models", ACL 2003. A state is a history seen in training, an arc is an n-gram seen in training, and
a failure arc leads to the history without its oldest word.

The model is not pruned, so it grows with the corpus and is never loaded onto a single machine. Each
block of texts contributes its training counts, looks up the corpus-wide counts of its own n-grams,
builds only the part of the automaton that it can reach, and traverses it to score its texts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from threadlens.llm.key_lookup import (
    FAN_OUT,
    REQUEST_SCHEMA,
    KeyLookup,
    add_up,
    read_responses,
)
from threadlens.llm.texts import Blocks, map_texts, select_texts
from threadlens.llm.words import HASH_MULTIPLIER, Words, sizes_to_offsets, mix64

BLOCK_BYTES = 6 * 2**20
# Fingerprint of the end-of-text token. As a history, it marks the start of a text.
END_TOKEN = np.uint64(0)
# Tokens per lane. The token stream is split into lanes so that traversal can be vectorized.
LANE = 128
# Arbitrary salt that keeps n-gram fingerprints distinct from word fingerprints.
_NGRAM_SALT = np.uint64(0x243F6A8885A308D3)

_SCORES_SCHEMA = (
    "doc_id long, trained_on boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


@dataclass(frozen=True)
class Smoothing:
    """Hierarchical Dirichlet smoothing (MacKay and Peto, 1995) of n-grams up to ``order`` tokens.

    P(w | h) = (c(h w) + m(h) P(w | h without its oldest word)) / (c(h) + m(h)). The prior mass
    m(h) = ``strength`` * c(h) ** ``growth`` scales with the expected number of distinct words
    following a history with that count. Unigrams use additive smoothing with a pseudocount of 0.5.
    """

    order: int = 2
    strength: float = 3.0
    growth: float = 0.85

    def __post_init__(self):
        if self.order < 1 or self.strength <= 0:
            raise ValueError("the order and the strength must be positive")

    def prior_mass(self, history_counts: np.ndarray) -> np.ndarray:
        """Return the prior mass m(h) for each history count."""
        return self.strength * np.maximum(history_counts, 1) ** self.growth


def score_texts(
    docs: DataFrame,
    train_on: Column,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Train a model on the rows where ``train_on`` is true, and score every row with it.

    Tokens are ASCII-lowercased words, identified by 64-bit fingerprints, plus one end token.
    Returns ``doc_id``, ``trained_on``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, and the text's log10 probability under the unigram model (``base_score``) and
    the full model (``score``).

    An empty or null text contains only the end token. Duplicate rows are counted and scored
    separately. With no training rows, every token maps to the unknown token and both scores are 0.

    Texts are never truncated. Rows with a null ``doc_id`` are dropped, extra columns are ignored,
    and empty input returns no rows.
    """
    texts_df = select_texts(docs, coalesce(train_on, lit(False)).alias("trained_on"))
    blocks = Blocks.of(texts_df, block_bytes)
    num_senders = blocks.count
    lookup = KeyLookup.among(blocks.count, fan_out)

    def count_tokens(batch):
        keys, counts = np.unique(_tokenize(batch)[0][1:], return_counts=True)
        # Derive the sender from the partition ID: unlike a batch, a partition has the same rows
        # when a task is retried.
        sender = (
            int(mix64(np.array([TaskContext.get().partitionId()], np.uint64))[0])
            % num_senders
        )
        return lookup.ask(sender, keys, counts).to_batches()[0]

    token_counts_df = map_texts(
        texts_df.filter("trained_on"), count_tokens, REQUEST_SCHEMA
    )
    vocab_size, train_tokens = lookup.census(token_counts_df)

    def count_ngrams(block):
        trie = _Trie(block, smoothing.order)
        keys, inverse = np.unique(trie.keys, return_inverse=True)
        return lookup.ask(
            block["block"][0].as_py(), keys, np.bincount(inverse, trie.counts)
        )

    def score_block(block, responses):
        trie = _Trie(block, smoothing.order)
        counts = read_responses(responses)[0][
            np.unique(trie.keys, return_inverse=True)[1]
        ]
        automaton = _Automaton(trie, counts, smoothing, train_tokens, vocab_size)
        tokens = trie.stream[1:]
        starts = sizes_to_offsets(trie.sizes)[:-1]
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "trained_on": block["trained_on"],
                "n_tokens": trie.sizes,
                "n_known": np.add.reduceat(counts[tokens] > 0, starts, dtype=np.int64),
                "train_tokens": np.full(len(block), train_tokens),
                "base_score": np.add.reduceat(automaton.arc_weights[tokens], starts),
                "score": np.add.reduceat(automaton.walk(trie.stream)[1:], starts),
            }
        )

    responses = lookup.replies(
        blocks.grouped().applyInArrow(count_ngrams, REQUEST_SCHEMA), add_up
    )
    return (
        blocks.grouped()
        .cogroup(responses.groupBy("sender"))
        .applyInArrow(score_block, _SCORES_SCHEMA)
    )


def _tokenize(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return all token fingerprints, prefixed with an end token, and each text's token count."""
    words = Words([text.lower() for text in rows["text"].to_pylist()])
    return np.insert(words.keys(), words.bounds, END_TOKEN), words.counts + 1


class _Trie:
    """Trie of a block's distinct n-grams, with IDs assigned in order of increasing length.

    A token's ID is its unigram's ID, and the end token has ID 0. Each n-gram has a fingerprint
    (``keys``), a training count in this block, a ``last`` token, and the IDs of the n-grams without
    the last token (``prefixes``) and without the first (``suffixes``). The empty n-gram has ID -1.
    """

    def __init__(self, block: pa.Table, order: int):
        fingerprints, self.sizes = _tokenize(block)
        self.keys, self.stream = np.unique(fingerprints, return_inverse=True)
        train_mask = np.append(
            False, np.repeat(block["trained_on"].to_numpy(), self.sizes)
        )
        self.width = num_unigrams = len(self.keys)
        self.levels = [slice(0, num_unigrams)]
        self.counts = np.bincount(self.stream[train_mask], minlength=num_unigrams)
        self.last = np.arange(num_unigrams)
        self.prefixes = self.suffixes = np.full(num_unigrams, -1)

        ngram_ids = self.stream
        end_positions = np.arange(1, len(self.stream))
        for _ in range(1, order):
            pairs = (
                ngram_ids[end_positions - 1] * num_unigrams + self.stream[end_positions]
            )
            pairs, inverse = np.unique(pairs, return_inverse=True)
            suffixes = np.empty_like(pairs)
            suffixes[inverse] = ngram_ids[end_positions]
            ngram_ids = np.full(len(self.stream), -1)
            ngram_ids[end_positions] = inverse + len(self.keys)
            counts = np.bincount(
                inverse[train_mask[end_positions]], minlength=len(pairs)
            )
            self._add_level(*np.divmod(pairs, num_unigrams), suffixes, counts)
            end_positions = end_positions[self.stream[end_positions] != 0] + 1

    def _add_level(self, prefixes, last_tokens, suffixes, counts) -> None:
        self.levels.append(slice(len(self.keys), len(self.keys) + len(last_tokens)))
        keys = mix64(
            self.keys[prefixes] * HASH_MULTIPLIER + self.keys[last_tokens] + _NGRAM_SALT
        )
        self.keys = np.append(self.keys, keys)
        self.counts = np.append(self.counts, counts)
        self.last = np.append(self.last, last_tokens)
        self.prefixes = np.append(self.prefixes, prefixes)
        self.suffixes = np.append(self.suffixes, suffixes)


class _Automaton:
    """The states and arcs reachable from a block's texts, both indexed by n-gram ID.

    State -1 is the empty history. It has an arc for every token, so backoff always ends there.
    """

    def __init__(
        self,
        trie: _Trie,
        counts: np.ndarray,
        smoothing: Smoothing,
        tokens: int,
        vocab_size: int,
    ):
        self.width = trie.width
        self.memory = smoothing.order - 1
        history_counts = counts[: trie.levels[-1].start]
        prior_mass = smoothing.prior_mass(history_counts)
        self.failure_weights = np.log10(prior_mass / (history_counts + prior_mass))
        self.failure_targets = trie.suffixes

        probs = (counts + 0.5) / (tokens + 0.5 * (vocab_size + 1))
        is_state = counts > 0
        is_state[len(history_counts) :] = False
        is_state[trie.width :] &= trie.last[trie.width :] != 0
        self.arc_targets = targets = np.where(is_state, np.arange(len(counts)), -1)
        for level in trie.levels[1:]:
            history_ids = trie.prefixes[level]
            backoff_ids = trie.suffixes[level]
            smoothed_counts = (
                counts[level] + prior_mass[history_ids] * probs[backoff_ids]
            )
            probs[level] = smoothed_counts / (
                counts[history_ids] + prior_mass[history_ids]
            )
            targets[level] = np.where(
                is_state[level], targets[level], targets[backoff_ids]
            )
        self.arc_weights = np.log10(probs)

        self.arcs = np.flatnonzero(counts[trie.width :]) + trie.width
        labels = trie.prefixes[self.arcs] * trie.width + trie.last[self.arcs]
        self.arc_labels = np.append(labels, np.iinfo(np.int64).max)

    def walk(self, stream: np.ndarray) -> np.ndarray:
        """Traverse the stream from left to right and return each token's log10 probability.

        The state depends only on the last ``memory`` tokens, so a lane that starts from the empty
        history that many tokens early is in the correct state when it reaches its own tokens.
        """
        padded = np.pad(stream, (self.memory, -len(stream) % LANE))
        lane_starts = np.arange(0, len(stream), LANE)
        states = np.full(len(lane_starts), -1)
        weights = np.empty((self.memory + LANE, len(lane_starts)))
        for step in range(self.memory + LANE):
            states, weights[step] = self._advance(states, padded[lane_starts + step])
        return weights[self.memory :].T.ravel()[: len(stream)]

    def _advance(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one token per lane, following failure arcs until a matching arc is found."""
        arc_ids = tokens.copy()
        backoff_weights = np.zeros(len(tokens))
        active_lanes = np.flatnonzero(states >= 0)
        states = states[active_lanes]
        while len(active_lanes):
            labels = states * self.width + tokens[active_lanes]
            label_indices = np.searchsorted(self.arc_labels, labels)
            has_arc = self.arc_labels[label_indices] == labels
            arc_ids[active_lanes[has_arc]] = self.arcs[label_indices[has_arc]]
            active_lanes = active_lanes[~has_arc]
            states = states[~has_arc]
            backoff_weights[active_lanes] += self.failure_weights[states]
            states = self.failure_targets[states]
            active_lanes = active_lanes[states >= 0]
            states = states[states >= 0]
        return self.arc_targets[arc_ids], backoff_weights + self.arc_weights[arc_ids]
