"""Pass texts to Python workers in chunks of bounded size."""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from threadlens.functions.binding import evaluate_once
from threadlens.operators.sizing import repartition_if_small
from threadlens.storage.shipping import ship_library

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20
# If the session configures larger batches, they are processed in chunks of this size.
CHUNK_BYTES = 6 * 2**20
# Estimated per-row overhead, so that empty texts also count towards the chunk size.
ROW_BYTES = 64
MIN_BLOCK_BYTES = 256 * 2**10


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the workers, and cap the Arrow batch size unless it is already set.

    Several copies of each batch are held outside the executor's heap, in the JVM and in Python.
    """
    ship_library(spark)
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, BATCH_BYTES)


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("binary"), lit(b""))


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``."""
    return docs.filter(col("doc_id").isNotNull())


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` as bytes and ``extra_cols``, dropping null ids."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return drop_null_ids(docs).select(doc_id, text_bytes().alias("text"), *extra_cols)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices whose total size is at most ``limit`` plus one item."""
    offsets = np.cumsum(sizes) - sizes
    starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def map_texts(
    texts: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    row_bytes: int = ROW_BYTES,
) -> DataFrame:
    """Apply ``batch_fn`` to the output of ``select_texts``, chunk by chunk within each partition."""
    prepare_workers(texts.sparkSession)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(
                _byte_lengths(batch["text"]) + row_bytes, CHUNK_BYTES
            ):
                yield batch_fn(batch[chunk])
                pa.default_memory_pool().release_unused()

    return repartition_if_small(texts).mapInArrow(process_batches, schema)


def with_text_metric(
    docs: DataFrame,
    output_col: str,
    metric_fn: Callable[[list[bytes]], np.ndarray],
    row_bytes: int = ROW_BYTES,
) -> DataFrame:
    """Add ``output_col`` by applying ``metric_fn`` to the texts, dropping rows with a null ``doc_id``."""
    prepare_workers(docs.sparkSession)

    @arrow_udf("double")
    def measure_texts(texts: pa.Array) -> pa.Array:
        chunks = slice_by_size(_byte_lengths(texts) + row_bytes, CHUNK_BYTES)
        return pa.array(
            np.concatenate([metric_fn(texts[chunk].to_pylist()) for chunk in chunks])
        )

    return repartition_if_small(drop_null_ids(docs)).select(
        "*", evaluate_once(measure_texts(text_bytes()), output_col)
    )


def _byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64)


@dataclass(frozen=True)
class Blocks:
    """Texts hash-partitioned by ``doc_id`` into ``count`` blocks of roughly equal, bounded size.

    Blocks are deterministic, so one task can send a request for its block and a later task can use
    the response. Spark shuffles the texts only once per query, however often the query reads them.
    """

    texts: DataFrame
    count: int
    total_bytes: int

    @classmethod
    def of(cls, texts: DataFrame, block_bytes: int) -> "Blocks":
        """Compute the total size of the ``select_texts`` output and choose the number of blocks."""
        prepare_workers(texts.sparkSession)
        total_bytes = texts.agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 1
        parallelism = texts.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(
            math.ceil(total_bytes / block_bytes),
            min(parallelism, total_bytes // MIN_BLOCK_BYTES),
        )
        return cls(texts, num_blocks, total_bytes)

    def home(self, id_col: str) -> Column:
        """Return the block index for the document id in ``id_col``."""
        return pmod(xxhash64(id_col), lit(self.count))

    def grouped(self) -> GroupedData:
        """Add a ``block`` column to the texts and group by it."""
        return self.texts.withColumn("block", self.home("doc_id")).groupBy("block")
