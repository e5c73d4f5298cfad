"""Rule-based sentiment scoring of a text column, one Arrow batch at a time.

Implements the method from Hutto and Gilbert, "VADER: A Parsimonious Rule-based Model for Sentiment
Analysis of Social Media Text", ICWSM 2014. The lexicon is supplied by the caller.
"""

from threadlens.sentiment.idioms import IdiomRules
from threadlens.sentiment.rules import SCORES, Rules
from threadlens.sentiment.scorer import FLAGS, Scorer

__all__ = ["FLAGS", "SCORES", "IdiomRules", "Rules", "Scorer"]
