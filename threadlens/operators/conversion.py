"""Convert the lines of an XML export into typed Parquet tables, quarantining bad records."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from threadlens.functions.xml import contains_record_start
from threadlens.operators.concurrency import map_concurrently
from threadlens.operators.merge import SOURCE_POSITION_COLUMNS
from threadlens.schemas import EXPORT_TABLES, LINES
from threadlens.sources import xml
from threadlens.sources.folder import require_columns
from threadlens.storage import files
from threadlens.storage.scratch import materialize_as_parquet
from threadlens.storage.sinks import write_once

log = logging.getLogger(__name__)


def table_path(folder: str, table_name: str) -> str:
    """Return the path of a converted table in its data folder."""
    return files.join(folder, f"{table_name}.parquet")


def quarantine_path(folder: str, table_name: str) -> str:
    """Return the quarantine path for a converted table's bad records."""
    return files.join(folder, "quarantine", table_name)


def convert_table(
    lines_df: DataFrame,
    target_dir: str,
    quarantine_dir: str,
    schema: StructType | None = None,
    partition_by: Sequence[str] = (),
    max_columns: int = xml.MAX_INFERRED_COLUMNS,
) -> DataFrame:
    """Convert one table, inferring its schema if none is given, and return the written table.

    Neither ``target_dir`` nor ``quarantine_dir`` may exist. The table is read back with its stored
    schema and its columns are validated. Partitioning Posts by ``_PostTypeId`` enables partition
    pruning for jobs that read only questions or only answers.
    """
    spark = lines_df.sparkSession
    for path in (target_dir, quarantine_dir):
        if files.exists(spark, path):
            raise FileExistsError(f"{path} exists and is not overwritten")
    schema = schema or xml.infer_schema(lines_df, max_columns)
    _parse_and_write(lines_df, schema, target_dir, quarantine_dir, partition_by)
    written_df = spark.read.parquet(target_dir)
    require_columns(written_df, schema.names, target_dir)
    return written_df


def convert_export(
    spark: SparkSession,
    source: str,
    folder: str,
    schemas: Mapping[str, StructType | None] = EXPORT_TABLES,
    layout: str = "lines",
    verbatim: bool = False,
    max_columns: int = xml.MAX_INFERRED_COLUMNS,
) -> list[str]:
    """Convert each ``<Name>.xml`` to ``<Name>.parquet`` and return the converted table names.

    ``source`` is a folder of XML files or a table of their lines. A schema of ``None`` is inferred.
    Tables committed by an earlier run are skipped, so an interrupted run is safe to retry.
    With ``verbatim``, records without an id are also written, and every record includes its
    source file and line number.
    """

    def convert(table_name: str) -> None:
        lines_df = xml.read_export(spark, source, [table_name], layout)
        schema = schemas[table_name] or xml.infer_schema(lines_df, max_columns)
        paths = table_path(folder, table_name), quarantine_path(folder, table_name)
        _parse_and_write(lines_df, schema, *paths, verbatim=verbatim)

    pending_tables = [
        name
        for name in schemas
        if not files.is_committed(spark, table_path(folder, name))
    ]
    map_concurrently(spark, convert, pending_tables)
    return pending_tables


def _parse_and_write(
    lines_df: DataFrame,
    schema: StructType,
    target_dir: str,
    quarantine_dir: str,
    partition_by: Sequence[str] = (),
    verbatim: bool = False,
) -> None:
    """Parse the lines once, then write the quarantine and the table.

    Parsed records are staged in shared storage, so nothing is cached on the executors.
    The table is written last, so a committed table implies a committed quarantine.
    """
    spark = lines_df.sparkSession
    skipped_df = xml.other_lines(lines_df).filter(
        contains_record_start(col("line_text"))
    )
    parsed_df, first_skipped = map_concurrently(
        spark,
        lambda action: action(),
        [
            lambda: materialize_as_parquet(
                xml.parse_records(lines_df, schema, needs_id=not verbatim)
            ),
            skipped_df.first,
        ],
    )
    if first_skipped:
        log.warning(
            "%s has a <row inside line %d. Such records are skipped unless the layout is 'any'.",
            first_skipped.file_name,
            first_skipped.line_no,
        )
    write_once(
        spark,
        quarantine_dir,
        xml.bad_records(parsed_df).hint("rebalance").write.parquet,
    )
    position_fields = [LINES[name] for name in SOURCE_POSITION_COLUMNS if verbatim]
    valid_df = xml.good_records(parsed_df).to(StructType([*schema, *position_fields]))
    write_once(spark, target_dir, valid_df.write.partitionBy(*partition_by).parquet)
