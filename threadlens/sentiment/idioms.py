"""Multi-word special cases for sentiment scoring: idioms, hedges, "least" and "never so"."""

from dataclasses import dataclass

import numpy as np

from threadlens.sentiment.reading import TokenBatch
from threadlens.sentiment.rules import Rules, to_fixed_point

# Idioms, each with the valence that overrides the word-level valence.
IDIOMS = (
    ("the shit", 3.0),
    ("the bomb", 3.0),
    ("bad ass", 1.5),
    ("yeah right", -2.0),
    ("cut the mustard", 2.0),
    ("kiss of death", -1.5),
    ("hand to mouth", -2.0),
)
# Phrases that lower the valence of the following word.
HEDGES = ("just enough", "kind of", "sort of")

# Inclusive (start, end) offsets of a phrase relative to the sentiment word. The first match wins.
_IDIOM_SPANS = ((0, 2), (0, 1), (-1, 0), (-2, 0), (-2, -1), (-3, -1), (-3, -2))
_HEDGE_SPANS = ((-2, -1), (-3, -2))


def _matches_phrase(
    batch: TokenBatch, positions: np.ndarray, span: tuple[int, int], phrase: str
) -> np.ndarray:
    """Return a mask of the positions where the tokens in ``span`` match ``phrase``."""
    tokens = phrase.split()
    matches = np.full(len(positions), len(tokens) == span[1] - span[0] + 1)
    for offset, token in enumerate(tokens, span[0]):
        if matches.any():
            matches &= batch.is_token(token)[batch.at(positions, offset)]
    return matches


@dataclass(frozen=True)
class IdiomRules(Rules):
    """Extends ``Rules`` with multi-word special cases.

    - "kind" carries no sentiment in "kind of".
    - "never so good" and "never this good" intensify instead of negating, and so does a bare "so"
      or "this" right before the word.
    - An idiom at or just before a sentiment word replaces its valence; a hedge lowers it.
    - "least" negates the next word, except in "at least" and "very least".

    The original algorithm's quirks are preserved to keep scores comparable with earlier runs:
    phrase matching is case-sensitive; idioms, hedges and the bare "so" apply only if the third
    preceding token exists and is not in the lexicon; and a token repeated within a text is scored
    in the context of its first occurrence, though the "but" weighting uses its own position.
    """

    idioms: tuple[tuple[str, float], ...] = IDIOMS
    hedges: tuple[str, ...] = HEDGES
    never_so_near: float = 1.5
    never_so_far: float = 1.25

    def weigh(
        self, batch: TokenBatch, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        token_ids = batch.tokens.dictionary_encode().indices.to_numpy()[
            batch.at(positions)
        ]
        text_token_keys = batch.owners[positions] * len(batch.tokens) + token_ids
        _, first_idx, inverse_idx = np.unique(
            text_token_keys, return_index=True, return_inverse=True
        )
        first_positions = positions[first_idx][inverse_idx]
        is_kind = batch.is_word("kind")[batch.at(first_positions)]
        is_scored = ~(is_kind & batch.is_word("of")[batch.at(first_positions, 1)])
        return positions[is_scored], self.in_context(batch, first_positions[is_scored])

    def look_back(
        self,
        batch: TokenBatch,
        positions: np.ndarray,
        distance: int,
        valences: np.ndarray,
    ) -> np.ndarray:
        default_valences = super().look_back(batch, positions, distance, valences)
        is_so = batch.is_token("so", "this")
        is_never = batch.is_token("never")
        is_never_so = (
            is_never[batch.at(positions, -distance)]
            & is_so[batch.at(positions, 1 - distance)]
        )
        if distance == 2:
            return np.where(
                is_never_so, valences * self.never_so_near, default_valences
            )
        if distance == 3:
            is_intensified = is_never_so | is_so[batch.at(positions, -1)]
            return np.where(
                is_intensified, valences * self.never_so_far, default_valences
            )
        return default_valences

    def in_context(self, batch: TokenBatch, positions: np.ndarray) -> np.ndarray:
        valences = super().in_context(batch, positions)
        phrases_apply = batch.is_unlisted[batch.at(positions, -3)]
        for span in reversed(_IDIOM_SPANS):
            for phrase, idiom_valence in self.idioms:
                is_idiom = _matches_phrase(batch, positions, span, phrase)
                valences[phrases_apply & is_idiom] = to_fixed_point(idiom_valence)

        is_hedged = np.zeros(len(positions), bool)
        for span in _HEDGE_SPANS:
            for phrase in self.hedges:
                is_hedged |= _matches_phrase(batch, positions, span, phrase)
        valences[phrases_apply & is_hedged] -= to_fixed_point(self.degree_boost)

        follows_least = (batch.is_word("least") & batch.is_unlisted)[
            batch.at(positions, -1)
        ]
        is_exempt = batch.is_word("at", "very")[batch.at(positions, -2)]
        valences[follows_least & ~is_exempt] *= self.negation_factor
        return valences
