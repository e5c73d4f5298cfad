"""Tokenize a batch of plain texts and compute the token features used by the scoring rules."""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from threadlens.sentiment.word_lists import WordList

# Unicode whitespace characters outside the ASCII range.
_NON_ASCII_WHITESPACE = (
    r"[\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


class TokenBatch:
    """A tokenized batch of texts. A *position* is a token's index in the whole batch.

    Texts are split on Unicode whitespace. Leading and trailing ASCII punctuation is stripped
    unless fewer than two characters would remain, which preserves ":)". Single-character tokens
    are dropped.

    Tokens are dictionary-encoded: features are computed once per distinct raw token, or *form*,
    and the feature arrays are indexed by form ID. The last form is an empty sentinel for
    positions outside a text.
    """

    def __init__(self, texts: pa.Array, lexicon: WordList, modifiers: WordList):
        self.texts = texts
        raw_tokens = pc.ascii_split_whitespace(
            _apply_to_non_ascii(texts, texts, _normalize_whitespace)
        )
        encoded = raw_tokens.flatten().dictionary_encode()
        raw_forms = pa.concat_arrays([encoded.dictionary, pa.array([""], texts.type)])
        is_token = (pc.utf8_length(raw_forms).to_numpy() > 1)[
            encoded.indices.to_numpy()
        ]
        self.forms = encoded.indices.to_numpy()[is_token]
        self.owners = raw_tokens.value_parent_indices().to_numpy()[is_token]
        self.bounds = np.searchsorted(self.owners, np.arange(len(texts) + 1))

        stripped = pc.ascii_trim(raw_forms, string.punctuation)
        self.tokens = pc.if_else(
            pc.greater(pc.utf8_length(stripped), 1), stripped, raw_forms
        )
        self.words = _apply_to_non_ascii(
            self.tokens, pc.ascii_lower(self.tokens), _to_lowercase
        )
        is_upper = _apply_to_non_ascii(
            self.tokens, pc.ascii_is_upper(self.tokens), _is_upper
        )
        self._in_capitals = _to_numpy_mask(is_upper)
        all_caps_counts = np.bincount(
            self.owners[self._in_capitals[self.forms]], minlength=len(texts)
        )
        self._has_mixed_case = all_caps_counts < np.diff(self.bounds)

        self.listed = lexicon.values(self.words).to_numpy(zero_copy_only=False)
        self.is_unlisted = np.append(np.isnan(self.listed[:-1]), False)
        kinds = modifiers.values(self.words)
        self.degree = _is_in(kinds, "booster").astype(int) - _is_in(kinds, "dampener")
        self.negates = _is_in(kinds, "negator") | _to_numpy_mask(
            pc.match_substring(self.words, "n't")
        )

    def at(self, positions: np.ndarray, offset: int = 0) -> np.ndarray:
        """Return the form ID at ``offset`` from each position, or the sentinel outside its text."""
        text_ids = self.owners[positions]
        shifted = positions + offset
        in_bounds = (self.bounds[text_ids] <= shifted) & (
            shifted < self.bounds[text_ids + 1]
        )
        return np.where(
            in_bounds, self.forms.take(shifted, mode="clip"), len(self.tokens) - 1
        )

    def is_word(self, *words: str) -> np.ndarray:
        """Return a mask of the forms that match one of ``words`` when lowercased."""
        return _is_in(self.words, *words)

    def is_token(self, *tokens: str) -> np.ndarray:
        """Return a mask of the forms that match one of ``tokens`` case-sensitively."""
        return _is_in(self.tokens, *tokens)

    def is_shouted(self, positions: np.ndarray, offset: int = 0) -> np.ndarray:
        """Return whether each token is all caps while another token in its text is not."""
        return (
            self._in_capitals[self.at(positions, offset)]
            & self._has_mixed_case[self.owners[positions]]
        )


def _apply_to_non_ascii(
    strings: pa.Array, ascii_result: pa.Array, func: Callable
) -> pa.Array:
    """Apply the slower ``func`` to non-ASCII strings and use ``ascii_result`` for the rest."""
    is_non_ascii = pc.invert(pc.string_is_ascii(strings))
    return pc.replace_with_mask(
        ascii_result, is_non_ascii, func(strings.filter(is_non_ascii))
    )


def _normalize_whitespace(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, _NON_ASCII_WHITESPACE, " ")


def _to_lowercase(tokens: pa.Array) -> pa.Array:
    # Arrow lowercases per character, which mishandles the final sigma and the dotted capital I.
    return pa.array([token.lower() for token in tokens.to_pylist()], tokens.type)


def _is_upper(tokens: pa.Array) -> pa.Array:
    return pc.match_substring_regex(tokens, r"^\P{Ll}*\p{Lu}\P{Ll}*$")


def _is_in(strings: pa.Array, *values: str) -> np.ndarray:
    return _to_numpy_mask(pc.is_in(strings, pa.array(values)))


def _to_numpy_mask(mask: pa.Array) -> np.ndarray:
    return mask.to_numpy(zero_copy_only=False)
