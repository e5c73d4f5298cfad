"""Train/test splits that depend only on row keys, never on row order or partitioning."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, lit, shiftright, struct, when, xxhash64

from threadlens.operators.concurrency import map_concurrently
from threadlens.storage import files
from threadlens.storage.sinks import write_table

BITS_PER_PASS = 12
HOLDOUT_MODULUS = 5


def is_held_out(id_column: str) -> Column:
    """Flag every fifth id as the models' holdout set. Membership is stable as rows are added."""
    return col(id_column) % HOLDOUT_MODULUS == 0


def train_test_split(
    df: DataFrame,
    key: Sequence[str],
    test_fraction: float = 0.2,
    seed: int = 0,
    max_sorted_rows: int = 100_000,
) -> DataFrame:
    """Add ``split``: ``test`` for exactly ``ceil(test_fraction * n)`` rows, otherwise ``train``.

    The test set is the rows with the lowest seeded hashes of ``key``, which must be unique and
    non-null. Only the cutoff has to be found, which takes a few scans of the key columns; the
    table is neither sorted nor shuffled.
    """
    if not 0 <= test_fraction <= 1:
        raise ValueError(
            f"the test share must lie between 0 and 1, got {test_fraction}"
        )
    sort_key = [xxhash64(lit(seed), *key).alias("draw"), *key]
    keys_df = df.select(*sort_key)
    cutoff_row = _find_test_cutoff(
        keys_df, Fraction(str(test_fraction)), max_sorted_rows
    )
    if cutoff_row is None:
        return df.withColumn("split", lit("train"))
    cutoff = [
        lit(cutoff_row[f.name]).cast(f.dataType).alias(f.name) for f in keys_df.schema
    ]
    is_test = struct(*sort_key) <= struct(*cutoff)
    return df.withColumn("split", when(is_test, "test").otherwise("train"))


def _find_test_cutoff(
    keys_df: DataFrame, fraction: Fraction, max_sorted_rows: int
) -> Row | None:
    """Find the cutoff row by radix selection on the hash, sorting once few candidates remain."""
    rank = None
    for low_bits in range(64 - BITS_PER_PASS, -1, -BITS_PER_PASS):
        prefix = shiftright("draw", low_bits)
        histogram = sorted(keys_df.groupBy(prefix).count().collect())
        if rank is None:
            rank = math.ceil(fraction * sum(count for _, count in histogram))
        if rank == 0:
            return None
        for value, count in histogram:
            if rank <= count:
                keys_df = keys_df.filter(prefix == value)
                break
            rank -= count
        if count <= max_sorted_rows:
            break
    return keys_df.orderBy(*keys_df.columns).offset(rank - 1).first()


def split_features_and_labels(
    df: DataFrame, key: Sequence[str], label: str
) -> tuple[DataFrame, DataFrame]:
    """Return separate feature and label DataFrames, both with ``key`` as the join key."""
    return df.drop(label), df.select(*key, label)


def write_split(df: DataFrame, key: Sequence[str], label: str, out_dir: str) -> None:
    """Write separate ``features`` and ``labels`` tables, each partitioned by ``split``."""
    outputs = zip(
        ("features", "labels"), split_features_and_labels(df, [*key, "split"], label)
    )

    def write_output(output: tuple[str, DataFrame]) -> None:
        name, table = output
        write_table(
            table, files.join(out_dir, name), replace=True, partition_by=["split"]
        )

    map_concurrently(df.sparkSession, write_output, outputs)
