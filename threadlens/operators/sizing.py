"""Estimate table sizes to decide when to broadcast or repartition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, octet_length, struct, to_json

from threadlens.storage import files

# Broadcast threshold for narrow rows (a few short columns).
MAX_BROADCAST_ROWS = 1_000_000
NARROW_ROW_BYTES = 64

# The size of a typical Parquet row group, the smallest file split that a task can read.
ROW_GROUP_BYTES = 128 * 2**20
# The minimum on-disk input size that justifies a separate task.
MIN_TASK_BYTES = 128 * 2**10


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the size of the largest source table of ``df`` without running a job.

    Returns a very large value if the size is unknown.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()

    def estimate_leaf_bytes(leaf) -> int:
        # Spark only estimates the size of a checkpoint, so measure its files instead.
        if (
            leaf.nodeName() == "LogicalRDD"
            and leaf.rdd().getCheckpointFile().isDefined()
        ):
            return files.total_bytes(
                df.sparkSession, leaf.rdd().getCheckpointFile().get()
            )
        return int(leaf.stats().sizeInBytes())

    return max(estimate_leaf_bytes(leaves.apply(i)) for i in range(leaves.size()))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input with fewer row groups than cores, ahead of expensive per-row work.

    An input that is large or has a file per core has enough parallelism and is not shuffled.
    """
    if df.isStreaming:
        return df
    size_bytes = estimate_source_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // MIN_TASK_BYTES)
    if (
        num_partitions <= 1
        or size_bytes >= num_cores * ROW_GROUP_BYTES
        or len(df.inputFiles()) >= num_partitions
    ):
        return df
    return df.repartition(num_partitions)


def estimate_narrow_row_count(df: DataFrame) -> int:
    """Estimate the size, in narrow rows, of a table with variable-length arrays or strings."""
    row_bytes = octet_length(to_json(struct("*")))
    return df.agg(F.sum(ceil(row_bytes / NARROW_ROW_BYTES))).first()[0] or 0


def may_broadcast(max_rows: int | None) -> bool:
    """Return whether a table of at most ``max_rows`` narrow rows is small enough to broadcast."""
    return max_rows is not None and max_rows <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, max_rows: int | None) -> DataFrame:
    """Broadcast a narrow ``df`` if it is known to be small; otherwise the join may shuffle."""
    return broadcast(df) if may_broadcast(max_rows) else df
