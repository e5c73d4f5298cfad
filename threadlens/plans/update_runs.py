"""End-to-end pipelines from an XML export to the seven reports: initial load and refresh."""

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, when
from pyspark.sql.types import NumericType

from threadlens.operators import merge
from threadlens.operators.concurrency import map_concurrently
from threadlens.operators.conversion import convert_export, table_path
from threadlens.operators.score_table import ScoreTable
from threadlens.plans import merges
from threadlens.plans.analysis_run import REPORT_KEYS, Forum, ReportFolder
from threadlens.schemas import EXPORT_TABLES
from threadlens.sentiment import Scorer
from threadlens.sources import xml
from threadlens.sources.folder import DataFolder
from threadlens.sources.lexicon import read_lexicon
from threadlens.storage import files
from threadlens.storage.scratch import resolve_output_dir
from threadlens.storage.sinks import write_once
from threadlens.storage.versions import list_active_commits, commit_path

log = logging.getLogger(__name__)

# Report input tables, mapped to the timestamp column that identifies a record's latest version.
_CHANGE_TIMESTAMP_COLUMNS = {
    "Posts": ["_LastActivityDate"],
    "Comments": [],
    "Users": ["_LastAccessDate"],
}
_CELL_KEY_COLUMNS = ["report_name", "row_key", "column_name"]


def raw_dump_analysis_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    xml_dir: str | None = None,
    lexicon_path: str | None = None,
) -> DataFrame:
    """Build the reports for all five questions using only an XML export and a lexicon file.

    Both inputs default to the data directory. Every well-formed record is stored with inferred
    types and its source position. The analysis treats values that don't match the expected schema
    as null and keeps the latest record per valid ID. Returns one row per numeric report value.
    """
    data = DataFolder(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir, "raw-analysis")
    source_path = xml_dir or data.locate("dump_lines")
    convert_export(
        spark, source_path, output_dir, dict.fromkeys(EXPORT_TABLES), verbatim=True
    )

    def read_latest_records(table_name: str) -> DataFrame:
        stored = spark.read.parquet(table_path(output_dir, table_name))
        typed = xml.conform_to_schema(
            stored,
            EXPORT_TABLES[table_name],
            table_name,
            *merge.SOURCE_POSITION_COLUMNS,
        )
        deduplicated = merge.deduplicate_by_id(
            typed.dropna(subset=["_Id"]),
            [*_CHANGE_TIMESTAMP_COLUMNS[table_name], *merge.SOURCE_POSITION_COLUMNS],
        )
        if dropped_count := stored.count() - deduplicated.count():
            log.warning(
                "%s: %d rows have no valid id or a newer version",
                table_name,
                dropped_count,
            )
        return deduplicated

    lexicon = read_lexicon(spark, lexicon_path) if lexicon_path else data.lexicon
    forum = Forum(
        *map_concurrently(spark, read_latest_records, _CHANGE_TIMESTAMP_COLUMNS),
        Scorer.from_tables(lexicon),
    )
    reports = ReportFolder(forum, files.join(output_dir, "reports"))
    reports.answer()
    return _unpivot_reports(reports.read_all(), "cell_value")


def forum_refresh_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest a newer export and refresh the tables, the stored scores and all seven reports.

    Only new and changed texts are scored, unless a word list change forces a full rescore. Each
    report version is a numbered directory under ``reports``, committed by its ``_SUCCESS`` marker,
    so an interrupted run never leaves mixed versions. Returns each numeric value alongside that
    of the previous version. The first run builds this baseline from the pre-merge tables.
    """
    data = DataFolder(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir, "refresh")
    score_tables = {
        text_col: ScoreTable(spark, output_dir, data.scorer, text_col)
        for text_col in ("_Body", "_Text")
    }
    reports_dir = files.join(output_dir, "reports")

    def publish_reports(
        version: int, posts: DataFrame, comments: DataFrame, users: DataFrame
    ) -> None:
        text_sources = {"_Body": posts, "_Text": comments}
        map_concurrently(
            spark,
            lambda text_col: score_tables[text_col].refresh(text_sources[text_col]),
            text_sources,
        )
        scorer = data.scorer.with_stored(
            lambda _, text_col: score_tables[text_col].read()
        )

        def write_reports(path: str) -> None:
            files.write_bytes(spark, files.join(path, "_STARTED"), b"")
            ReportFolder(Forum(posts, comments, users, scorer), path).answer()
            files.write_bytes(spark, files.join(path, "_SUCCESS"), b"")

        write_once(spark, commit_path(reports_dir, version), write_reports)

    if not list_active_commits(spark, reports_dir):
        publish_reports(0, data.posts, data.comments, data.users)
    (previous_commit,) = list_active_commits(spark, reports_dir)
    merge_jobs = (
        merges.posts_dump_merge,
        merges.comments_dump_merge,
        merges.users_dump_merge,
    )
    merged_tables = map_concurrently(
        spark, lambda job: job(spark, data_dir, output_dir), merge_jobs
    )
    publish_reports(previous_commit.version + 1, *merged_tables)
    for text_col, table in score_tables.items():
        table.certify(DataFolder(spark, output_dir).text_state(text_col))

    old_values, new_values = (
        _unpivot_reports(
            ReportFolder(data, commit_path(reports_dir, version)).read_all(),
            f"{side}_value",
        ).withColumn(f"is_{side}", lit(True))
        for version, side in enumerate(("old", "new"), previous_commit.version)
    )
    status = when(col("is_old").isNull(), "entered").when(
        col("is_new").isNull(), "left"
    )
    return old_values.join(new_values, _CELL_KEY_COLUMNS, "full").select(
        *_CELL_KEY_COLUMNS,
        status.otherwise("stayed").alias("row_status"),
        "old_value",
        "new_value",
    )


def _unpivot_reports(reports: Mapping[str, DataFrame], value_col: str) -> DataFrame:
    """Unpivot the reports into one row per report, row key and numeric non-key column."""

    def unpivot_report(name: str) -> DataFrame:
        report = reports[name]
        key_cols = REPORT_KEYS[name]
        numeric_cols = [
            field.name
            for field in report.schema
            if isinstance(field.dataType, NumericType)
        ]
        metric_cols = [
            col(column).cast("double")
            for column in numeric_cols
            if column not in key_cols
        ]
        row_key = concat_ws("|", *[col(column).cast("string") for column in key_cols])
        keyed_report = report.select(
            lit(name).alias("report_name"), row_key.alias("row_key"), *metric_cols
        )
        return keyed_report.unpivot(
            ["report_name", "row_key"], None, "column_name", value_col
        )

    return reduce(DataFrame.union, map(unpivot_report, reports))
