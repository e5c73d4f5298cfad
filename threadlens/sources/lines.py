"""Read text files as ``(file_name, line_no, line_text)`` rows, the input to every parser."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    regexp_count,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from threadlens.operators.sizing import broadcast_if_small
from threadlens.schemas import LINES
from threadlens.storage.scratch import materialize


def is_stored_table(path: str) -> bool:
    """Return whether ``path`` refers to a Parquet table of lines rather than raw files."""
    return str(path).rstrip("/").endswith(".parquet")


def read_lines(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Read lines from a Parquet table, a raw file, or a directory searched recursively.

    Raw files are filtered by name with the glob ``pattern``, and their lines are numbered from 1.
    """
    if is_stored_table(path):
        return spark.read.schema(LINES).parquet(str(path))
    lines_df = _scan(spark, path, pattern, None)
    numbered_df = _add_running_totals(
        lines_df.withColumn("line_no", col("serial")), {"line_no": lit(1)}
    )
    return numbered_df.select("file_name", "line_no", col("text").alias("line_text"))


def read_parts(
    spark: SparkSession, path: str, pattern: str, delimiter: str
) -> DataFrame:
    """Split raw files before each ``delimiter`` into ``(file_name, part_no, line_no, text)``."""

    def add_line_offsets(batches):
        line_offset = 0
        for batch in batches:
            newline_counts = (
                pc.count_substring(batch["text"], "\n").to_numpy().astype(np.int64)
            )
            yield batch.append_column(
                "line_no",
                pa.array(line_offset + np.cumsum(newline_counts) - newline_counts),
            )
            line_offset += newline_counts.sum()

    parts_df = _scan(spark, path, pattern, delimiter).withColumn(
        "part_no", col("serial")
    )
    parts_df = parts_df.mapInArrow(
        add_line_offsets, StructType([*parts_df.schema, LINES["line_no"]])
    )
    increments = {"part_no": lit(1), "line_no": regexp_count("text", lit("\n"))}
    text = concat(when(col("part_no") > 1, delimiter).otherwise(""), "text").alias(
        "text"
    )
    return _add_running_totals(parts_df, increments).select(
        "file_name", "part_no", "line_no", text
    )


def _scan(
    spark: SparkSession, path: str, pattern: str, delimiter: str | None
) -> DataFrame:
    """Scan text files. Large files span several splits; ``serial`` is consecutive within each."""
    options = {
        "recursiveFileLookup": True,
        "pathGlobFilter": pattern,
        "lineSep": delimiter,
    }
    return _with_fixed_partitions(
        spark.read.text(str(path), **options).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("piece_start"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("text"),
        )
    )


def _add_running_totals(df: DataFrame, increments: Mapping[str, Column]) -> DataFrame:
    """Convert per-split counters that advance by ``increments`` into 1-based per-file counters.

    A first pass aggregates each split to find its starting offset, to avoid shuffling the text.
    """
    split_keys = ["file_name", "piece_start"]
    preceding_splits = Window.partitionBy("file_name").orderBy("piece_start")
    preceding_splits = preceding_splits.rowsBetween(Window.unboundedPreceding, -1)
    totals_df = df.groupBy(*split_keys).agg(
        *[
            F.sum(increment).alias(f"{name}_total")
            for name, increment in increments.items()
        ],
        *[F.min(name).alias(name) for name in increments],
    )
    offset_cols = {
        f"{name}_shift": 1
        + zeroifnull(F.sum(f"{name}_total").over(preceding_splits))
        - col(name)
        for name in increments
    }
    offsets_df = materialize(
        totals_df.withColumns(offset_cols).select(*split_keys, *offset_cols)
    )
    joined_df = df.join(broadcast_if_small(offsets_df, offsets_df.count()), split_keys)
    return joined_df.withColumns(
        {name: col(name) + col(f"{name}_shift") for name in increments}
    )


def _with_fixed_partitions(scan_df: DataFrame) -> DataFrame:
    """Plan a file scan once so that all later queries use the same partitions.

    Spark sizes file splits by the number of cores available at planning time. If an executor were
    added or removed between the two passes, they would see different splits.
    """
    spark = scan_df.sparkSession
    planned_jdf = spark._jsparkSession.createDataFrame(
        scan_df._jdf.rdd(), scan_df._jdf.schema()
    )
    return DataFrame(planned_jdf, spark)
