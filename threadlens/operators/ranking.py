"""Top-k and ranking operators that never collect a large group in a single task.

Every ``order_by`` must break all ties between distinct rows, or the result is nondeterministic.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from threadlens.functions.lookup import lookup
from threadlens.storage.scratch import materialize

SortOrder = Sequence[Column | str]

SHARDS_PER_GROUP = 1024


def top_n_rows(df: DataFrame, order_by: SortOrder, limit: int | None) -> DataFrame:
    """Return the first ``limit`` rows in sort order. ``None`` or 0 returns all rows, unsorted."""
    if limit is not None and limit < 0:
        raise ValueError(f"a limit cannot be negative, got {limit}")
    return df.orderBy(*order_by).limit(limit) if limit else df


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based rank in ``rank_col``.

    Each task emits only its local top rows. These are ranked within shards first, so the final
    stage sees a bounded number of rows per group regardless of the task count.
    """
    if limit < 1:
        raise ValueError(f"the number of rows per group must be positive, got {limit}")
    df = df.withColumn("rank_shard", spark_partition_id() % SHARDS_PER_GROUP)
    for partition_cols in ([*group_cols, "rank_shard"], group_cols):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        df = df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)
    return df.drop("rank_shard")


def add_global_rank(df: DataFrame, order_by: SortOrder, rank_col: str) -> DataFrame:
    """Add a 1-based global rank by sorting into range partitions and offsetting each partition."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"range_no": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("range_no")
        .agg(count("*").alias("size"), F.min("serial").alias("first"))
        .collect()
    )
    start_ranks = accumulate((row.size for row in partition_stats), initial=1)
    offsets = {
        str(row.range_no): start - row.first
        for row, start in zip(partition_stats, start_ranks)
    }
    offset = lookup(offsets, col("range_no").cast("string"), "bigint")
    return sorted_df.withColumn(rank_col, (col("serial") + offset).cast("int")).drop(
        "range_no", "serial"
    )


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``recency_cols`` values for each key. Nulls sort lowest.

    This uses an aggregate, so each task deduplicates its keys map-side before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = max_by(struct(*value_cols), struct(*recency_cols)).alias("latest")
    return (
        df.groupBy(*key_cols)
        .agg(latest)
        .select(*key_cols, "latest.*")
        .select(*df.columns)
    )
