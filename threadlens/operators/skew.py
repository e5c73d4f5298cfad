"""Salted joins for skewed data, where one key, such as a popular question, may dominate."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from threadlens.functions.lookup import lookup
from threadlens.operators.sizing import may_broadcast, estimate_source_bytes

_SALT_COLUMN = "join_shard"


@dataclass(frozen=True)
class Salting:
    """Settings for detecting hot keys and choosing their shard counts."""

    rows_per_shard: int = 20_000
    max_shards: int = 20_000
    # A key outside the 1,000 most frequent has under 0.1% of the rows and is joined unsalted.
    max_keys: int = 1_000
    sample_share: float = 0.002
    # Smaller tables are not salted: no task can receive enough data for skew to matter.
    min_bytes: int = 16 * 2**20


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of a join key, as strings, with the number of shards each one needs."""

    key: str
    shards: Mapping[str, int]

    @classmethod
    def find(cls, df: DataFrame, key: str, salting: Salting | None = None) -> "HotKeys":
        """Detect hot keys by sampling the key column. This affects query plans, never results."""
        salting = salting or Salting()
        if estimate_source_bytes(df) < salting.min_bytes:
            return cls(key, {})
        samples_per_shard = salting.rows_per_shard * salting.sample_share
        hot_key_counts = (
            df.select(key)
            .dropna()
            .sample(salting.sample_share, seed=0)
            .groupBy(col(key).cast("string"))
            .count()
            .filter(col("count") > 2 * samples_per_shard)
            .orderBy(desc("count"))
            .take(salting.max_keys)
        )
        max_shards = salting.max_shards
        return cls(
            key,
            {
                value: min(math.ceil(count / samples_per_shard), max_shards)
                for value, count in hot_key_counts
            },
        )

    @property
    def join_keys(self) -> list[str]:
        """The columns on which the results of ``split`` and ``copy`` are joined."""
        return [self.key, _SALT_COLUMN] if self.shards else [self.key]

    def split(self, df: DataFrame, row_id: str) -> DataFrame:
        """Salt the rows of each hot key by hashing ``row_id`` and the input partition id.

        The partition id spreads even exact duplicates across shards and, unlike a random salt,
        stays the same when a task is retried.
        """
        if not self.shards:
            return df
        row_hash = xxhash64(row_id, spark_partition_id())
        return df.withColumn(_SALT_COLUMN, pmod(row_hash, self._count()).cast("int"))

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate the rows of each hot key across all of its shards."""
        if not self.shards:
            return df
        return df.withColumn(_SALT_COLUMN, explode(sequence(lit(0), self._count() - 1)))

    def _count(self) -> Column:
        return coalesce(
            lookup(self.shards, col(self.key).cast("string"), "int"), lit(1)
        )


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    how: str = "inner",
    *,
    row_id: str = "_Id",
    few_bound: int | None = None,
    salting: Salting | None = None,
) -> DataFrame:
    """Join on ``key``, salting each hot key in ``left_df`` to spread it across several tasks.

    ``few_bound`` is an upper bound on the row count of ``right_df``. If it is small enough,
    ``right_df`` is broadcast instead, which avoids the shuffle.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be salted")
    if may_broadcast(few_bound):
        return left_df.join(broadcast(right_df), key, how)
    hot_keys = HotKeys.find(left_df, key, salting)
    return (
        hot_keys.split(left_df, row_id)
        .join(hot_keys.copy(right_df), hot_keys.join_keys, how)
        .drop(_SALT_COLUMN)
    )
