"""Streaming jobs over XML export lines, which may arrive out of order."""

from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull
from pyspark.sql.types import StructType

from threadlens.operators.concurrency import map_concurrently
from threadlens.operators.conversion import table_path
from threadlens.operators.merge import SOURCE_POSITION_COLUMNS, get_latest_records
from threadlens.schemas import EXPORT_TABLES, LINES, POSTS
from threadlens.sources import xml
from threadlens.storage import files
from threadlens.storage.scratch import cached
from threadlens.storage.sinks import write_once
from threadlens.streaming.runner import Pace, StreamJob

_LINE_COUNT_COLUMNS = ("good_records", "bad_records", "other_lines")
_LEDGER_SCHEMA = (
    "file_name string, table_name string, good_records bigint, bad_records bigint, "
    "other_lines bigint, min_id bigint, max_id bigint"
)


def _aggregate_by_file(entries: DataFrame) -> DataFrame:
    """Aggregate line-level or batch-level ledger entries by file."""
    return entries.groupBy("file_name", xml.table_name()).agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in _LINE_COUNT_COLUMNS],
        F.min("min_id").alias("min_id"),
        F.max("max_id").alias("max_id"),
    )


def _build_ledger_entries(lines: DataFrame, parsed_dfs: list[DataFrame]) -> DataFrame:
    is_valid = col("reason").isNull()
    record_entries = [
        records.select(
            "file_name",
            is_valid.cast("int").alias("good_records"),
            (~is_valid).cast("int").alias("bad_records"),
            *[when(is_valid, col("_Id")).alias(name) for name in ("min_id", "max_id")],
        )
        for records in parsed_dfs
    ]
    other_entries = xml.other_lines(lines).select(
        "file_name", lit(1).alias("other_lines")
    )
    return reduce(DataFrame.union, record_entries).unionByName(
        other_entries, allowMissingColumns=True
    )


def stream_dump_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace | None = None,
) -> DataFrame:
    """Append each incoming record to ``<Name>.parquet`` or to ``quarantine``, exactly once.

    Each batch writes a ``batch_no`` partition of these tables; replays skip committed partitions.
    Return the ``ledger``, which counts valid, rejected and non-record lines per file.
    """
    job = StreamJob(spark, data_dir, out_dir, pace)
    ledger = job.table("ledger", StructType.fromDDL(_LEDGER_SCHEMA), _aggregate_by_file)

    def ingest_batch(lines: DataFrame, batch_id: int) -> None:
        def write_partition(output: tuple[str, DataFrame]) -> None:
            path, df = output
            write_once(
                spark, files.join(path, f"batch_no={batch_id}"), df.write.parquet
            )

        with ExitStack() as stack:
            outputs, parsed_dfs = {}, []
            for name, schema in EXPORT_TABLES.items():
                records = xml.parse_records(
                    xml.filter_table_lines(lines, [name]), schema
                )
                parsed_dfs.append(stack.enter_context(cached(records)))
                outputs[table_path(job.folder, name)] = xml.good_records(records).to(
                    schema
                )
            map_concurrently(spark, write_partition, outputs.items())
            rejected = reduce(DataFrame.union, map(xml.bad_records, parsed_dfs))
            write_partition(
                (files.join(job.folder, "quarantine"), rejected.hint("rebalance"))
            )
            ledger.apply(
                _aggregate_by_file(_build_ledger_entries(lines, parsed_dfs)), batch_id
            )

    job.run_batches(
        xml.filter_table_lines(job.source("dump_lines", LINES), EXPORT_TABLES),
        ingest_batch,
        ledger,
    )
    return ledger.read()


def stream_posts_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace | None = None,
) -> DataFrame:
    """Upsert the latest version of each exported post into ``current_posts``.

    The latest version is determined by the records themselves, not by arrival order, so a batch
    writes only its own posts. The table stores all 22 columns; only the main ones are returned.
    """
    job = StreamJob(spark, data_dir, out_dir, pace)

    def get_latest_posts(records: DataFrame) -> DataFrame:
        return get_latest_records(records, "_LastActivityDate")

    schema = StructType([*POSTS, *(LINES[name] for name in SOURCE_POSITION_COLUMNS)])
    table = job.table("current_posts", schema, get_latest_posts)

    def upsert_batch(lines: DataFrame, batch_id: int) -> None:
        table.apply(
            get_latest_posts(xml.good_records(xml.parse_records(lines, POSTS))),
            batch_id,
        )

    job.run_batches(
        xml.filter_table_lines(job.source("dump_lines", LINES), ["Posts"]),
        upsert_batch,
        table,
    )
    output_cols = [
        "_Id",
        "_PostTypeId",
        "_Score",
        "_Tags",
        "_Body",
        "_LastActivityDate",
    ]
    return table.read().select(*output_cols, *SOURCE_POSITION_COLUMNS)
