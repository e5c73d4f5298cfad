"""Count unigram tokens without materializing them, using Aho-Corasick and a count-only Viterbi.

See Kudo, "Subword Regularization", ACL 2018. The counts match the ``tokenizers`` library's
``Unigram`` model with byte fallback and the ``Metaspace`` pre-tokenizer: a word runs from one space
to the next, and a space is prepended to any text that does not start with one.
"""

import json
import math
import uuid
from collections.abc import Mapping
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from threadlens.llm.texts import map_texts, select_texts
from threadlens.llm.word_memo import get_worker_memo
from threadlens.llm.words import slice_bytes, sizes_to_offsets

# The vocabulary's space symbol, and how far an unknown character scores below the lowest piece score.
SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0


def read_unigram_json(path: str | Path) -> dict[str, float]:
    """Read the pieces and log probabilities from a ``tokenizers`` file with a ``Unigram`` model."""
    model = json.loads(Path(path).read_text(encoding="utf-8"))["model"]
    if model.get("type") != "Unigram":
        raise ValueError(f"{path} holds no unigram model")
    return dict(model["vocab"])


def read_sentencepiece(path: str | Path) -> dict[str, float]:
    """Read the non-special pieces and their log probabilities from a SentencePiece model.

    A BPE model stores integer ranks instead of log probabilities. Its pieces are assigned Zipf
    probabilities by rank, so the resulting token counts only approximate that model's own.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    normal_ids = [
        i
        for i in range(model.get_piece_size())
        if not any(check(i) for check in special_checks)
    ]
    scores = {model.id_to_piece(i): model.get_score(i) for i in normal_ids}
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {
        piece: -math.log(rank * harmonic_sum) for rank, piece in enumerate(scores, 1)
    }


def count_tokens(docs: DataFrame, vocabulary: Mapping[str, float]) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` for every row, given a piece-to-score vocabulary.

    Null or empty text has no tokens. An out-of-vocabulary character counts as one token per UTF-8
    byte. Duplicate rows are each counted. The vocabulary is broadcast, and no text is shuffled.

    Texts are never truncated. Rows with a null ``doc_id`` are dropped, other columns are
    ignored, and empty input returns no rows.
    """
    if not vocabulary:
        raise ValueError("the vocabulary is empty")
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(dict(vocabulary))
    cache_key = uuid.uuid4().hex

    def count_batch(batch):
        cached_counter = get_worker_memo(
            cache_key, lambda: PieceCounter(broadcast_vocab.value).count_all
        )
        texts = batch["text"].to_pylist()
        normalized = [text.replace(SPACE_MARKER.encode(), b" ") for text in texts]
        normalized = [text if text[:1] in b" " else b" " + text for text in normalized]
        data = b"".join(normalized)
        word_starts = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
        token_offsets = sizes_to_offsets(
            cached_counter(
                slice_bytes(data, np.append(word_starts, len(data)))
            ).to_numpy()
        )
        text_bounds = np.searchsorted(
            word_starts, sizes_to_offsets([len(text) for text in normalized])
        )
        byte_counts = pa.array([len(text) for text in texts], pa.int64())
        token_counts = np.diff(token_offsets[text_bounds])
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": byte_counts,
                "n_tokens": token_counts,
            }
        )

    return map_texts(
        select_texts(docs), count_batch, "doc_id long, n_bytes long, n_tokens long"
    )


class PieceCounter:
    """Counts the pieces in the best segmentation of a word."""

    def __init__(self, vocabulary: Mapping[str, float]):
        self.unknown_score = min(vocabulary.values()) - UNKNOWN_PENALTY
        self.letters = frozenset(piece for piece in vocabulary if len(piece) == 1)
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.items():
            self.automaton.add_word(piece, (len(piece) - 1, score, 1))
        self.automaton.make_automaton()

    def count_all(self, words: pa.Array) -> pa.Array:
        """Count the tokens in each UTF-8 word. Words use literal spaces, not ``SPACE_MARKER``."""
        decoded = (
            word.decode(errors="replace").replace(" ", SPACE_MARKER)
            for word in words.to_pylist()
        )
        return pa.array(map(self.count, decoded), pa.int32(), size=len(words))

    def count(self, word: str) -> int:
        """Run Viterbi without backpointers, tracking the best score and token count per position.

        Matches are ordered by end position, then longest first, and only a strictly higher score
        replaces the current best. Ties therefore go to the longer last piece, as in the tokenizer.
        """
        matches = self.automaton.iter(word)
        if not self.letters.issuperset(word):
            fallback_matches = [
                (position, (0, self.unknown_score, len(char.encode())))
                for position, char in enumerate(word)
                if char not in self.letters
            ]
            matches = sorted([*matches, *fallback_matches], key=lambda match: match[0])
        best_scores = [0.0] + [-math.inf] * len(word)
        counts = [0] * (len(word) + 1)
        for end, (lookback, score, num_tokens) in matches:
            score += best_scores[end - lookback]
            if score > best_scores[end + 1]:
                best_scores[end + 1] = score
                counts[end + 1] = counts[end - lookback] + num_tokens
        return counts[-1]
