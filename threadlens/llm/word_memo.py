"""Tokenize each distinct word once per Python worker instead of once per occurrence."""

import os
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc

# Soft limit on cache size. Frequent words are cached early; once full, misses are recomputed.
MEMO_BYTES = 32 * 2**20

_worker_cache: dict[str, "WordMemo"] = {}


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name)


class WordMemo:
    """Memoizes, per word, a function that maps an array of words to an array of values."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self.compute = compute
        self.words = pa.array([], pa.binary())
        self.values = compute(self.words)

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        # Build the hash table from the batch and probe with the cached words to keep it small.
        batch_indices = pc.index_in(self.words, encoded.dictionary)
        hit_indices = batch_indices.drop_null()
        is_new = pc.inverse_permutation(
            hit_indices, max_index=len(encoded.dictionary) - 1
        ).is_null()
        new_words = encoded.dictionary.filter(is_new)
        new_values = self.compute(new_words)

        values = pa.concat_arrays(
            [self.values.filter(batch_indices.is_valid()), new_values]
        )
        indices = pa.concat_arrays(
            [hit_indices, pc.indices_nonzero(is_new).cast(hit_indices.type)]
        )
        if self.words.nbytes + self.values.nbytes < MEMO_BYTES:
            self.words = pa.concat_arrays([self.words, new_words])
            self.values = pa.concat_arrays([self.values, new_values])
        return values.take(pc.inverse_permutation(indices).take(encoded.indices))


def get_worker_memo(
    name: str, factory: Callable[[], Callable[[pa.Array], pa.Array]]
) -> WordMemo:
    """Get or create the named memo, reused across tasks. Each worker keeps only its latest memo."""
    if name not in _worker_cache:
        _worker_cache.clear()
        _worker_cache[name] = WordMemo(factory())
    return _worker_cache[name]
