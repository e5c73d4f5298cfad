"""Jobs that convert and validate an XML export."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from threadlens.functions.xml import is_row_element
from threadlens.operators.conversion import (
    convert_export,
    convert_table,
    quarantine_path,
    table_path,
)
from threadlens.operators.profile import profile_tables
from threadlens.operators.sizing import repartition_if_small
from threadlens.schemas import EXPORT_TABLES, POSTS
from threadlens.sources import xml
from threadlens.sources.folder import DataFolder
from threadlens.sources.xml_layout import find_records, read_xml_parts
from threadlens.storage import files
from threadlens.storage.scratch import resolve_output_dir, materialize_as_parquet
from threadlens.storage.sinks import write_table


def posts_xml_to_parquet(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    layout: str = "lines",
) -> DataFrame:
    """Convert the export's ``Posts.xml`` files to ``Posts.parquet``, which must not exist yet.

    Bad records go to ``quarantine/Posts``. The result is the written table.
    """
    lines = DataFolder(spark, data_dir).export_lines("Posts", layout=layout)
    output_dir = resolve_output_dir(spark, out_dir, "posts")
    return convert_table(
        lines,
        table_path(output_dir, "Posts"),
        quarantine_path(output_dir, "Posts"),
        POSTS,
    )


def untyped_xml_to_parquet(
    spark: SparkSession,
    data_dir: str,
    table: str = "Comments",
    out_dir: str | None = None,
    layout: str = "lines",
    max_columns: int = xml.MAX_INFERRED_COLUMNS,
) -> DataFrame:
    """Convert one export table to Parquet with an inferred schema, preserving all attributes.

    Types are inferred from all records, so only malformed XML and records without an id are
    quarantined. If attribute names differ only in case, the less frequent one gets a numeric
    suffix, such as ``_score_2``.
    """
    lines = DataFolder(spark, data_dir).export_lines(table, layout=layout)
    output_dir = resolve_output_dir(spark, out_dir, "untyped")
    paths = table_path(output_dir, table), quarantine_path(output_dir, table)
    return convert_table(lines, *paths, max_columns=max_columns)


def dump_to_parquet(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    layout: str = "lines",
) -> DataFrame:
    """Convert all five export tables to Parquet, skipping any completed by a previous run.

    Return a profile of the written tables, with one row per table and column.
    """
    output_dir = resolve_output_dir(spark, out_dir, "export")
    convert_export(
        spark,
        DataFolder(spark, data_dir).locate("dump_lines"),
        output_dir,
        layout=layout,
    )
    converted_tables = {
        name: spark.read.schema(schema).parquet(table_path(output_dir, name))
        for name, schema in EXPORT_TABLES.items()
    }
    quarantine_counts = (
        spark.read.schema("file_name string")
        .parquet(*[quarantine_path(output_dir, name) for name in EXPORT_TABLES])
        .groupBy(xml.table_name())
        .count()
    )
    return (
        profile_tables(converted_tables)
        .join(quarantine_counts, "table_name", "left")
        .select(
            "table_name",
            "column_name",
            "data_type",
            "row_count",
            zeroifnull("count").alias("bad_records"),
            (col("row_count") - col("null_count")).alias("filled_count"),
            "distinct_count",
        )
    )


def dump_bad_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the export and write invalid records to ``quarantine/all``.

    Each record includes its source location and rejection reason.
    """
    data = DataFolder(spark, data_dir)
    rejected_dfs = [
        xml.bad_records(xml.parse_records(data.export_lines(name), schema))
        for name, schema in EXPORT_TABLES.items()
    ]
    output_path = files.join(
        resolve_output_dir(spark, out_dir, "bad-records"), "quarantine", "all"
    )
    return write_table(
        reduce(DataFrame.union, rejected_dfs).hint("rebalance"),
        output_path,
        replace=True,
    )


def xml_any_layout_scan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    xml_path: str | None = None,
) -> DataFrame:
    """List every attribute of every record, including records that share a line or span several.

    Reads all ``.xml`` files in the export, or those at ``xml_path``. Records are numbered within
    their file. Malformed records do not fail the job and are also written, with their raw text,
    to ``quarantine/any_layout``.
    """
    source_path = xml_path or DataFolder(spark, data_dir).locate("dump_lines")
    parts = read_xml_parts(spark, source_path, "*.xml")
    records = materialize_as_parquet(
        find_records(parts.filter(col("file_name").endswith(".xml")))
    )
    rejected_df = (
        repartition_if_small(records)
        .filter(~is_row_element(col("line_text")))
        .hint("rebalance")
    )
    output_dir = resolve_output_dir(spark, out_dir, "any-layout")
    write_table(rejected_df, quarantine_path(output_dir, "any_layout"), replace=True)
    return xml.explode_attributes(records).withColumnRenamed("line_no", "start_line")


def xml_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each export table from all its records."""
    lines = DataFolder(spark, data_dir).export_lines(*EXPORT_TABLES)
    return xml.infer_columns(lines.select(xml.table_name(), "line_text"), "table_name")
