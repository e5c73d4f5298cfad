"""Filter rows by a table of keys without shuffling the non-matching rows and their text."""

import uuid
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from threadlens.operators import sizing
from threadlens.operators.skew import salted_join
from threadlens.storage.scratch import materialize_as_parquet

# Maximum 64-bit cells per Bloom filter. This bounds the broadcast size regardless of key count.
MAX_CELLS = 2**22
KEYS_PER_CELL = 4
# Integer keys are summarized as this many range predicates, which are pushed down to Parquet scans.
KEY_RANGES = 32


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class Sieve:
    """A blocked Bloom filter stored as a small DataFrame. It has no false negatives.

    The false positive rate is under 1% for up to about 16 million keys. Beyond that the rate
    grows, which affects performance but never correctness.
    """

    cells: DataFrame
    size: int

    @classmethod
    def of(cls, keys: DataFrame, key: Column, key_count: int) -> "Sieve":
        """Build a Bloom filter sized for about ``key_count`` values of ``key``."""
        size = min(key_count // KEYS_PER_CELL + 1, MAX_CELLS)
        cell, mask = _hash_to_cell_and_mask(key, size)
        return cls(
            keys.groupBy(cell.alias("cell")).agg(bit_or(mask).alias("bits")), size
        )

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches.

        ``key`` must have the same type as the key used to build the filter.
        """
        cell_col = temp_column_name("cell")
        bits_col = temp_column_name("bits")
        cell, mask = _hash_to_cell_and_mask(key, self.size)
        cells_df = broadcast(self.cells.toDF(cell_col, bits_col))
        probed_df = df.join(cells_df, cell == col(cell_col), "left")
        might_contain = coalesce(bits_col, lit(0)).bitwiseAND(mask) == mask
        return tuple(
            probed_df.filter(condition).drop(cell_col, bits_col)
            for condition in (might_contain, ~might_contain)
        )


def _hash_to_cell_and_mask(key: Column, size: int) -> tuple[Column, Column]:
    """Hash a key to a cell index and a three-bit mask within that cell."""
    key_hash = xxhash64(key)
    one = lit(1).cast("long")
    first_bit, second_bit, third_bit = (
        call_function(
            "shiftleft", one, shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        )
        for shift in (0, 6, 12)
    )
    return shiftrightunsigned(key_hash, 18) % size, first_bit.bitwiseOR(
        second_bit
    ).bitwiseOR(third_bit)


@dataclass(frozen=True)
class KeySet:
    """A single-column set of keys. Small sets are broadcast; large ones use a Bloom filter."""

    keys: DataFrame
    count: int

    @classmethod
    def of(cls, keys: DataFrame) -> "KeySet":
        """Materialize a single-column DataFrame as a key set. Its column name is the join key."""
        materialized_df = materialize_as_parquet(keys)
        return cls(materialized_df, materialized_df.count())

    @classmethod
    def among(
        cls, df: DataFrame, source_col: str, join_key: str | None = None
    ) -> "KeySet":
        """Build a set of the distinct non-null ``source_col`` values, matched on ``join_key``.

        The keys are not materialized, so ``df`` should be cheap to read again.
        """
        keys = (
            df.select(col(source_col).alias(join_key or source_col)).dropna().distinct()
        )
        return cls(keys, keys.count())

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (a semi join)."""
        (join_key,) = self.keys.columns
        if sizing.may_broadcast(self.count):
            return df.join(broadcast(self.keys), join_key, "left_semi").select(
                *_quote_column_names(df)
            )
        candidates_df, _ = self._sift(df)
        return salted_join(
            candidates_df, self.keys, join_key, "left_semi", row_id=join_key
        ).select(*_quote_column_names(df))

    def fetch(self, stored: DataFrame) -> DataFrame:
        """Apply ``keep`` for integer keys, using range predicates to skip row groups."""
        (join_key,) = self.keys.columns
        key = col(join_key)
        min_key, max_key = self.keys.agg(F.min(key), F.max(key)).first()
        if min_key is None:
            return stored.limit(0)
        shift = ((max_key - min_key) // KEY_RANGES).bit_length()
        ranges = (
            self.keys.groupBy(shiftright(key, shift))
            .agg(F.min(key), F.max(key))
            .collect()
        )
        return self.keep(
            stored.filter(reduce(or_, (key.between(*bounds) for _, *bounds in ranges)))
        )

    def drop(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is null or not in the set (an anti join)."""
        (join_key,) = self.keys.columns
        if sizing.may_broadcast(self.count):
            return df.join(broadcast(self.keys), join_key, "left_anti").select(
                *_quote_column_names(df)
            )
        candidates_df, unmatched_df = self._sift(df)
        return unmatched_df.unionByName(
            salted_join(
                candidates_df, self.keys, join_key, "left_anti", row_id=join_key
            )
        )

    def _sift(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        (field,) = self.keys.schema
        key = col(field.name).cast(field.dataType)
        return Sieve.of(self.keys, key, self.count).split(df, key)


def _quote_column_names(df: DataFrame) -> list[str]:
    return ["`" + name.replace("`", "``") + "`" for name in df.columns]
