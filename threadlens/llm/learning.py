"""Shared classifier utilities: deterministic bounded sampling, fold assignment and an optimiser."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, lit, xxhash64


def assign_fold(n_folds: int = 5) -> Column:
    """Return each document's fold: the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``."""
    return crc32(col("doc_id").cast("string")) % n_folds


def sample(df: DataFrame, limit: int) -> DataFrame:
    """Deterministically sample up to ``limit`` distinct rows by hashing ``doc_id``.

    Intended for narrow rows. A hash cutoff pre-filters to about twice ``limit`` rows, which bounds
    the number that any task has to sort.
    """
    uniform = (
        xxhash64(col("doc_id").cast("long"), lit("training sample")) / 2.0**64 + 0.5
    )
    cutoff = (2 * limit + 100) / max(df.count(), 1)
    return (
        df.filter(uniform <= cutoff)
        .distinct()
        .orderBy(uniform, *df.columns)
        .limit(limit)
    )


def minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    rate: float,
    lower_bound: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Minimise with Adam (Kingma and Ba, 2015), clipping the parameters at ``lower_bound``.

    The learning rate decays linearly from ``rate``.
    """
    params = initial_params
    moment1 = 0.0
    moment2 = 0.0
    for step in range(1, steps + 1):
        grad = gradient_fn(params)
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.999 * moment2 + 0.001 * grad**2
        update = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.999**step)) + 1e-8)
        )
        params = np.maximum(
            params - rate * (1 - (step - 1) / steps) * update, lower_bound
        )
    return params
