"""HyperMinHash sketches of sets of 64-bit fingerprints.

See Yu and Weber, "HyperMinHash: MinHash in LogLog Space", IEEE TKDE 2022. A fingerprint's high bits
select a bucket. A 16-bit register encodes the bucket's minimum fingerprint as a leading-zero count
followed by mantissa bits. To support LSH banding of small sets, densification fills each empty
bucket from a non-empty one (Shrivastava, "Optimal Densification for Fast and Accurate Minwise
Hashing", ICML 2017). A serialised sketch holds the registers, followed by a bitmap of the buckets
that were non-empty before densification.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, lit, substring, xxhash64

from threadlens.llm.words import slice_bytes, mix64

BUCKET_BITS = 7
REGISTERS = 2**BUCKET_BITS
MANTISSA_BITS = 10
# From the paper: the probability that different minima of equal-sized sets collide in a register.
COLLISION_RATE = 0.169919487159739 / 2**MANTISSA_BITS
# Prune a pair if its estimate falls this many standard errors below the threshold.
MARGIN = 5.0

# Number of fingerprint bits used for ranking; a double represents them exactly.
_RANKED_BITS = 52
# For each bucket, the order in which source buckets are probed during densification.
_DENSIFICATION_ORDER = np.argsort(
    mix64(np.arange(REGISTERS**2, dtype=np.uint64)).reshape(REGISTERS, -1)
)


def sketch_sets(sets: Sequence[np.ndarray]) -> pa.Array:
    """Return the serialised sketch of each set. An empty set's sketch is all zeros."""
    keys = np.concatenate(sets)
    row_offsets = np.repeat(
        np.arange(len(sets)) * REGISTERS, [len(members) for members in sets]
    )
    minima = np.full(len(sets) * REGISTERS, 2**_RANKED_BITS, np.uint64)
    buckets = (keys >> 64 - BUCKET_BITS).astype(np.int64)
    np.minimum.at(minima, row_offsets + buckets, keys & np.uint64(2**_RANKED_BITS - 1))

    filled = (minima < 2**_RANKED_BITS).reshape(-1, REGISTERS)
    fraction, bit_length = np.frexp(np.maximum(minima, 1).reshape(-1, REGISTERS))
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = ((_RANKED_BITS + 1 - bit_length) << MANTISSA_BITS | mantissa).astype(
        "<u2"
    )

    row, bucket = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
    for sources in _DENSIFICATION_ORDER.T:
        found = filled[row, sources[bucket]]
        registers[row[found], bucket[found]] = registers[
            row[found], sources[bucket[found]]
        ]
        row, bucket = row[~found], bucket[~found]
    stored = np.hstack([registers.view(np.uint8), np.packbits(filled, axis=1)])
    return slice_bytes(stored, np.arange(len(sets) + 1) * stored.shape[1])


def band_keys(sketch: Column, band_registers: int) -> Column:
    """Return an array column with one hash per LSH band of adjacent registers."""
    starts = range(1, 2 * (REGISTERS - band_registers + 1), 2 * band_registers)
    bands = (
        xxhash64(lit(pos), substring(sketch, pos, 2 * band_registers)) for pos in starts
    )
    return array(*bands)


class Sketches:
    """Deserialised sketches of non-empty sets, with their cardinalities, for comparison."""

    def __init__(self, stored: Sequence[bytes], sizes: np.ndarray):
        stored = np.frombuffer(b"".join(stored), np.uint8).reshape(len(stored), -1)
        filled = stored[:, 2 * REGISTERS :]
        self.registers = stored[:, : 2 * REGISTERS].view("<u2") * np.unpackbits(
            filled, axis=1
        )
        self.filled = filled.copy().view(np.uint64)
        self.sizes = sizes

    def jaccard(
        self, query: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return collision-corrected Jaccard estimates and the number of buckets used for each."""
        n_union = np.bitwise_count(self.filled[candidates] | self.filled[query]).sum(
            axis=1, dtype=int
        )
        n_shared = np.bitwise_count(self.filled[candidates] & self.filled[query]).sum(
            axis=1, dtype=int
        )
        match_mask = (self.registers[candidates] == self.registers[query]).view(
            np.uint64
        )
        n_matches = np.bitwise_count(match_mask).sum(axis=1, dtype=int) - (
            REGISTERS - n_union
        )
        size_ratio = self.sizes[candidates] / self.sizes[query]
        expected_collisions = (
            n_shared * COLLISION_RATE * 4 * size_ratio / (1 + size_ratio) ** 2
        )
        return (n_matches - expected_collisions) / n_union, n_union

    def plausible(
        self, query: int, candidates: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Keep candidates whose similarity to ``query`` may reach ``threshold``, within error."""
        estimate, n_buckets = self.jaccard(query, candidates)
        std_error = np.sqrt(threshold * (1 - threshold) / n_buckets)
        return candidates[estimate >= threshold - MARGIN * std_error - COLLISION_RATE]
