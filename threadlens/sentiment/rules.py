"""Rules that adjust word valences for context and aggregate them into four scores per text.

Valences are fixed-point values in steps of ``1 / VALENCE_SCALE``. Doubles represent the scaled
integers exactly, so opposite valences cancel to exactly zero and sums are order-independent.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc

from threadlens.sentiment.reading import TokenBatch

SCORES = ("negative", "positive", "neutral", "compound")
VALENCE_SCALE = 1e12

# Larger than the error of one floating-point division, smaller than any real difference.
_ROUNDING_EPSILON = 1e-12


def to_fixed_point(valence: np.typing.ArrayLike) -> np.ndarray:
    """Scale a valence by ``VALENCE_SCALE`` and round to the nearest integer."""
    return np.rint(np.multiply(valence, VALENCE_SCALE))


@dataclass(frozen=True)
class Rules:
    """Sentiment scoring rules, with the algorithm's published constants as defaults."""

    shouting_boost: float = 0.733
    degree_boost: float = 0.293
    distance_weights: tuple[float, ...] = (1.0, 0.95, 0.9)
    negation_factor: float = -0.74
    contrast_word: str = "but"
    before_contrast: float = 0.5
    after_contrast: float = 1.5
    # Emphasis indexed by punctuation mark count: 0, 1, 2, 3, and 4 or more.
    exclamation_emphasis: tuple[float, ...] = (0.0, 0.292, 0.584, 0.876, 1.168)
    question_emphasis: tuple[float, ...] = (0.0, 0.0, 0.36, 0.54, 0.96)
    compound_smoothing: float = 15.0
    polarity_threshold: float = 0.05

    def valences(self, batch: TokenBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the sentiment words and their final fixed-point valences.

        Degree modifiers never carry sentiment themselves.
        """
        has_sentiment = (np.abs(batch.listed) > 0) & (batch.degree == 0)
        positions, valences = self.weigh(
            batch, np.flatnonzero(has_sentiment[batch.forms])
        )
        return positions, np.rint(valences * self._contrast_weights(batch, positions))

    def weigh(
        self, batch: TokenBatch, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions to score and their valences before contrast weighting."""
        return positions, self.in_context(batch, positions)

    def in_context(self, batch: TokenBatch, positions: np.ndarray) -> np.ndarray:
        """Return valences adjusted for all caps, then for the preceding tokens, nearest first."""
        valences = to_fixed_point(batch.listed[batch.at(positions)])
        valences += (
            np.sign(valences)
            * batch.is_shouted(positions)
            * to_fixed_point(self.shouting_boost)
        )
        for distance in range(1, len(self.distance_weights) + 1):
            modified = np.rint(self.look_back(batch, positions, distance, valences))
            can_modify = batch.is_unlisted[batch.at(positions, -distance)]
            valences = np.where(can_modify, modified, valences)
        return valences

    def look_back(
        self,
        batch: TokenBatch,
        positions: np.ndarray,
        distance: int,
        valences: np.ndarray,
    ) -> np.ndarray:
        """Apply any modifier ``distance`` tokens back, assuming it is not in the lexicon."""
        preceding_forms = batch.at(positions, -distance)
        degree = batch.degree[preceding_forms]
        caps_boost = batch.is_shouted(positions, -distance) * to_fixed_point(
            self.shouting_boost
        )
        boost = degree * to_fixed_point(self.degree_boost) + caps_boost
        boosted = (
            valences + np.sign(valences) * boost * self.distance_weights[distance - 1]
        )
        negated = valences * self.negation_factor
        return np.select(
            [degree != 0, batch.negates[preceding_forms]], [boosted, negated], valences
        )

    def _contrast_weights(self, batch: TokenBatch, positions: np.ndarray) -> np.ndarray:
        contrast_positions = np.flatnonzero(
            batch.is_word(self.contrast_word)[batch.forms]
        )
        text_ids, first_idx = np.unique(
            batch.owners[contrast_positions], return_index=True
        )
        first_contrast_by_text = np.full(len(batch.texts), np.nan)
        first_contrast_by_text[text_ids] = contrast_positions[first_idx]
        first_contrast = first_contrast_by_text[batch.owners[positions]]
        weights = [self.before_contrast, self.after_contrast]
        return np.select(
            [positions < first_contrast, positions > first_contrast], weights, 1.0
        )

    def _emphasis(self, batch: TokenBatch) -> np.ndarray:
        def get_emphasis(mark: str, emphasis_by_count: tuple[float, ...]) -> np.ndarray:
            mark_counts = pc.count_substring(batch.texts, mark).to_numpy()
            return to_fixed_point(emphasis_by_count).take(mark_counts, mode="clip")

        return get_emphasis("!", self.exclamation_emphasis) + get_emphasis(
            "?", self.question_emphasis
        )

    def scores(self, batch: TokenBatch) -> list[np.ndarray]:
        """Compute the ``SCORES`` of each text."""
        positions, valences = self.valences(batch)

        def sum_by_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(batch.owners[positions], values, len(batch.texts))

        pos_sum, neg_sum = (
            sum_by_text((v > 0) * (v + VALENCE_SCALE)) for v in (valences, -valences)
        )
        neu_sum = (np.diff(batch.bounds) - sum_by_text(valences != 0)) * VALENCE_SCALE
        emphasis = self._emphasis(batch)
        net_valence = sum_by_text(valences)
        totals = (
            neg_sum + emphasis * (neg_sum > pos_sum),
            pos_sum + emphasis * (pos_sum > neg_sum),
            neu_sum,
        )
        net_valence = (net_valence + np.sign(net_valence) * emphasis) / VALENCE_SCALE
        compound = net_valence / np.sqrt(
            net_valence * net_valence + self.compound_smoothing
        )
        proportions = [
            _round_half_up(total / np.maximum(sum(totals), 1), 3) for total in totals
        ]
        return [*proportions, _round_half_up(compound, 4)]


def _round_half_up(ratios: np.ndarray, decimals: int) -> np.ndarray:
    """Round half up, even when floating-point error puts an exact tie just below the midpoint."""
    return np.floor(ratios * 10**decimals + (0.5 + _ROUNDING_EPSILON)) / 10**decimals
