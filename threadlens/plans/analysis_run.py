"""Run one or all of the five predefined analysis questions and write the reports."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from threadlens.operators import experts, reports
from threadlens.operators.concurrency import map_concurrently
from threadlens.operators.tags import TOP_TAGS, build_tag_table, get_top_tag_names
from threadlens.sentiment import FLAGS, SCORES, Scorer
from threadlens.sources.folder import DataFolder, require_columns
from threadlens.storage import files
from threadlens.storage.scratch import resolve_output_dir
from threadlens.storage.sinks import read_csv_report, write_csv_report, write_once

log = logging.getLogger(__name__)

REPORTS = {
    1: ("top_tags_report",),
    2: ("tag_sentiment_report",),
    3: ("tag_comment_sentiment_report",),
    4: ("tag_experts_report", "tag_expert_averages"),
    5: ("reputation_experts_report", "overall_sentiment_report"),
}
# Primary key columns of each report.
REPORT_KEYS = {
    "top_tags_report": ("_Tags",),
    "tag_sentiment_report": ("post_kind", "_Tags"),
    "tag_comment_sentiment_report": ("post_kind", "_Tags"),
    "tag_experts_report": ("_Tags", "_Id"),
    "tag_expert_averages": ("_Tags",),
    "reputation_experts_report": ("UserId",),
    "overall_sentiment_report": (),
}
CSV_QUESTION = 5
# Column types for the CSV reports; unlisted columns are doubles.
_CSV_COLUMN_TYPES = {"_DisplayName": "string"} | dict.fromkeys(
    ("UserId", "total_positive", "total_negative", "total_count", "post_count"),
    "bigint",
)
POST_SCORING_QUESTIONS = {2, 4, 5}

_POST_LINK_COLUMNS = ["_Id", "_PostTypeId", "_ParentId", "_OwnerUserId", "_Tags"]
REQUIRED_COLUMNS = {
    "forum_users": ["_Id", "_DisplayName", "_Reputation", "_UpVotes", "_DownVotes"],
    "forum_posts": [*_POST_LINK_COLUMNS, "_Body"],
    "forum_comments": ["_Id", "_PostId", "_Text"],
}


def forum_analysis_run(
    spark: SparkSession,
    data_dir: str,
    question: int | None = None,
    limit: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Run one or all five questions, writing each report to its own subdirectory of ``out_dir``.

    ``limit`` overrides the default of 20 tags in questions 1 and 4 (0 means all tags) and caps the
    rows per post kind in question 2. With a limit, reports are written under ``limit-<limit>``.
    Completed reports are skipped, so rerunning resumes an interrupted run. Questions that need
    post scores share the ``scored_posts`` table in the same directory.

    Return the run manifest: row and column counts for the three inputs and each report.
    """
    if question is not None and question not in REPORTS:
        raise ValueError(f"the question must be a number from 1 to 5, got {question!r}")
    if limit is not None and limit < 0:
        raise ValueError(f"a limit cannot be negative, got {limit}")
    data = DataFolder(spark, data_dir)
    input_rows = map_concurrently(
        spark, lambda name: _describe_input(data, name), REQUIRED_COLUMNS
    )

    output_dir = resolve_output_dir(spark, out_dir, "analysis")
    output_dir = (
        output_dir if limit is None else files.join(output_dir, f"limit-{limit}")
    )
    report_folder = ReportFolder(data, output_dir, limit)
    questions = [question] if question else list(REPORTS)
    report_folder.answer(questions)

    question_by_report = {
        name: number for number in questions for name in REPORTS[number]
    }
    output_rows = map_concurrently(
        spark,
        lambda name: _build_manifest_row(
            name, question_by_report[name], report_folder.read(name)
        ),
        question_by_report,
    )
    return reduce(DataFrame.union, input_rows + output_rows)


def _build_manifest_row(name: str, question: int, df: DataFrame) -> DataFrame:
    row_count = df.count()
    log.info("%s has %d rows: %s", name, row_count, df.schema.simpleString())
    return df.sparkSession.range(1, numPartitions=1).select(
        lit(name).alias("dataset"),
        lit(question).alias("question"),
        lit(len(df.columns)).alias("column_count"),
        lit(row_count).cast("bigint").alias("row_count"),
    )


def _describe_input(data: DataFolder, name: str) -> DataFrame:
    df = data.as_stored(name)
    require_columns(df, REQUIRED_COLUMNS[name], name)
    return _build_manifest_row(name, 0, df)


@dataclass(frozen=True)
class Forum:
    """Report inputs supplied directly instead of loaded from a ``DataFolder``."""

    posts: DataFrame
    comments: DataFrame
    users: DataFrame
    scorer: Scorer


class ReportFolder:
    """Build and read the reports in a directory, sharing intermediate results across questions."""

    def __init__(
        self, data: DataFolder | Forum, folder: str, limit: int | None = None
    ) -> None:
        self.data = data
        self.folder = folder
        self.limit = limit
        self.spark = data.posts.sparkSession

    def is_answered(self, question: int) -> bool:
        """Return whether all reports for a question have been committed."""
        return all(
            files.is_committed(self.spark, self._path(name))
            for name in REPORTS[question]
        )

    def read(self, name: str) -> DataFrame:
        """Read a stored report."""
        if name not in REPORTS[CSV_QUESTION]:
            return self.spark.read.parquet(self._path(name))
        raw_df = read_csv_report(self.spark, self._path(name))
        typed_columns = [
            raw_df[column].cast(_CSV_COLUMN_TYPES.get(column, "double"))
            for column in raw_df.columns
        ]
        return raw_df.select(typed_columns)

    def read_all(self) -> dict[str, DataFrame]:
        """Read all seven stored reports, keyed by name."""
        return dict(
            zip(REPORT_KEYS, map_concurrently(self.spark, self.read, REPORT_KEYS))
        )

    def answer(self, questions: Iterable[int] = REPORTS) -> None:
        """Run pending questions concurrently, scoring posts once if several need the scores."""
        questions = [number for number in questions if not self.is_answered(number)]
        posts = self.data.posts
        if len(POST_SCORING_QUESTIONS.intersection(questions)) > 1:
            scored_posts = self.data.scorer.ensure_sentiment(posts, "_Body")
            posts = self._store(
                "scored_posts",
                scored_posts.select(*_POST_LINK_COLUMNS, *SCORES, *FLAGS),
            )
        tags = get_top_tag_names(posts) if {2, 3, 4}.intersection(questions) else None
        map_concurrently(
            self.spark, lambda number: self._answer(number, posts, tags), questions
        )

    def _answer(self, question: int, posts: DataFrame, tags: list[str] | None) -> None:
        data = self.data
        limit = self.limit
        report_names = REPORTS[question]
        if question == 1:
            self._store(
                report_names[0],
                reports.compute_tag_volume(posts, TOP_TAGS if limit is None else limit),
            )
        elif question == 2:
            self._store(
                report_names[0],
                reports.rank_tag_sentiment(posts, data.scorer, tags, limit),
            )
        elif question == 3:
            comment_sentiment = reports.tag_comment_sentiment(
                data.comments, posts, data.scorer, tags
            )
            self._store(report_names[0], comment_sentiment)
        elif question == 4:
            tags = tags if limit is None else get_top_tag_names(posts, limit)
            top_answerers = reports.get_top_answerers(
                data.users, posts, data.scorer, tags
            )
            stored_answerers = self._store(report_names[0], top_answerers)
            self._store(
                report_names[1],
                experts.compute_cohort_averages(
                    stored_answerers, build_tag_table(posts, tags)
                ),
            )
        else:
            top_experts = experts.reputation_experts(data.users, posts, data.scorer)
            self._store_csv(report_names[0], top_experts, experts.most_negative_first())
            self._store_csv(
                report_names[1], reports.overall_sentiment(posts, data.scorer), []
            )
        log.info("question %d is answered in %s", question, self.folder)

    def _path(self, name: str) -> str:
        return files.join(self.folder, name)

    def _store(self, name: str, df: DataFrame) -> DataFrame:
        write_once(self.spark, self._path(name), df.write.parquet)
        return self.spark.read.schema(df.schema).parquet(self._path(name))

    def _store_csv(self, name: str, df: DataFrame, order: list) -> None:
        write_once(
            self.spark, self._path(name), lambda path: write_csv_report(df, path, order)
        )
