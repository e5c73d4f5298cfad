"""Locate and load job inputs from a data folder."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from threadlens import schemas
from threadlens.operators.score_table import SCORE_TABLES, ScoreTable
from threadlens.sentiment import Scorer
from threadlens.sentiment.english import MODIFIER_KINDS
from threadlens.sources import xml
from threadlens.sources.lexicon import read_lexicon
from threadlens.sources.lines import read_lines
from threadlens.storage import files
from threadlens.storage.versions import VERSION_COLUMN, list_active_commits

# Candidate paths for each input, relative to the folder. The first one that exists is used.
INPUT_LOCATIONS = {
    "forum_posts": ("forum_posts.parquet", "Posts.parquet"),
    "forum_comments": ("forum_comments.parquet", "Comments.parquet"),
    "forum_users": ("forum_users.parquet", "Users.parquet"),
    "lounge_posts": ("lounge_posts.parquet",),
    "dump_lines": ("dump_lines.parquet", "export"),
    "lexicon_lines": ("lexicon_lines.parquet", "lexicon.txt"),
    "modifier_words": ("modifier_words.parquet", "modifier_words.csv"),
    "bean_samples": ("bean_samples.parquet",),
    "bean_arff_lines": ("bean_arff_lines.parquet", "arff"),
}

# Versioned tables written by merges. If present, they take precedence over the original inputs.
MERGED_TABLES = {
    "forum_posts": "merged_posts",
    "forum_comments": "merged_comments",
    "forum_users": "merged_users",
}
# Metadata columns that merges add to each row.
MERGE_METADATA_COLUMNS = (
    "merge_action",
    "is_new",
    "reputation_change",
    "stored_copies",
    VERSION_COLUMN,
)

# The source table of each scored text column.
TEXT_TABLES = {"_Body": "forum_posts", "_Text": "forum_comments"}

FORUM_TABLES = {
    "forum_posts": schemas.POSTS,
    "forum_comments": schemas.COMMENTS,
    "forum_users": schemas.USERS,
}


@dataclass
class DataFolder:
    """Loads each input lazily. Forum tables are cast to their declared schemas."""

    spark: SparkSession
    path: str

    def locate(self, name: str) -> str:
        """Return the path of an input in ``INPUT_LOCATIONS``, preferring its merged version."""
        if name in MERGED_TABLES:
            commits = list_active_commits(
                self.spark, files.join(self.path, MERGED_TABLES[name])
            )
            if commits:
                return commits[0].path
        return self.locate_original(name)

    def locate_original(self, name: str) -> str:
        """Return the path of the original input, ignoring any later merges."""
        for candidate in INPUT_LOCATIONS[name]:
            path = files.join(self.path, candidate)
            if files.exists(self.spark, path):
                return path
        raise FileNotFoundError(
            f"{self.path} holds no {' or '.join(INPUT_LOCATIONS[name])}"
        )

    def has(self, name: str) -> bool:
        """Return whether the original input exists in the folder."""
        return any(
            files.exists(self.spark, files.join(self.path, candidate))
            for candidate in INPUT_LOCATIONS[name]
        )

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with its stored schema, dropping the merge metadata columns."""
        return self.spark.read.parquet(self.locate(name)).drop(*MERGE_METADATA_COLUMNS)

    def text_state(self, text_col: str) -> str:
        """Return a fingerprint that changes with the files of the table containing ``text_col``."""
        path = self.locate(TEXT_TABLES[text_col])
        input_files = sorted(
            self.spark.read.schema("_Id bigint").parquet(path).inputFiles()
        )
        modified_at = files.modified_at(self.spark, path)
        return repr((input_files, files.total_bytes(self.spark, path), modified_at))

    def _forum_table(self, name: str) -> DataFrame:
        try:
            return xml.conform_to_schema(self.as_stored(name), FORUM_TABLES[name], name)
        except AnalysisException as exc:
            # Schema inference fails on an empty directory, so fall back to the declared schema.
            if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return self._table(name, FORUM_TABLES[name])

    def _table(self, name: str, schema: StructType) -> DataFrame:
        path = self.locate(name)
        reader = self.spark.read.schema(schema)
        return (
            reader.csv(path, header=True)
            if path.endswith(".csv")
            else reader.parquet(path)
        )

    @cached_property
    def posts(self) -> DataFrame:
        """Questions, answers and other posts."""
        return self._forum_table("forum_posts")

    @cached_property
    def comments(self) -> DataFrame:
        """Comments on posts; may contain duplicates."""
        return self._forum_table("forum_comments")

    @cached_property
    def users(self) -> DataFrame:
        """User accounts."""
        return self._forum_table("forum_users")

    @cached_property
    def lounge_posts(self) -> DataFrame:
        """Informal posts from the off-topic board, as ``(_Id, _Body)``."""
        return self._table("lounge_posts", schemas.LOUNGE_POSTS)

    def export_lines(self, *tables: str, layout: str = "lines") -> DataFrame:
        """Read the lines of the given tables from the forum's XML export."""
        return xml.read_export(self.spark, self.locate("dump_lines"), tables, layout)

    def exported(self, table: str) -> DataFrame:
        """Return the valid records of one export table, with ``file_name`` and ``line_no``."""
        records_df = xml.parse_records(
            self.export_lines(table), schemas.EXPORT_TABLES[table]
        )
        return xml.good_records(records_df)

    @cached_property
    def lexicon(self) -> DataFrame:
        """The sentiment lexicon, as ``(token, valence)``."""
        return read_lexicon(self.spark, self.locate("lexicon_lines"))

    @cached_property
    def modifier_words(self) -> DataFrame:
        """Modifiers, as ``(word, kind)``; the built-in English words if the table is missing."""
        if not self.has("modifier_words"):
            return self.spark.createDataFrame(
                list(MODIFIER_KINDS.items()), schemas.MODIFIER_WORDS
            )
        return self._table("modifier_words", schemas.MODIFIER_WORDS)

    @cached_property
    def scorer(self) -> Scorer:
        """A scorer that uses the folder's word lists and reuses its stored scores unless stale."""
        return Scorer.from_tables(self.lexicon, self.modifier_words).with_stored(
            self._scores
        )

    def _scores(self, scorer: Scorer, text_col: str) -> DataFrame | None:
        name = SCORE_TABLES.get(text_col)
        if name is None or not files.exists(self.spark, files.join(self.path, name)):
            return None
        table = ScoreTable(self.spark, self.path, scorer, text_col)
        return table.read() if table.is_certified(self.text_state(text_col)) else None

    @cached_property
    def beans(self) -> DataFrame:
        """Labelled bean measurements, keyed by ``sample_id``."""
        return self._table("bean_samples", schemas.BEAN_SAMPLES)

    @cached_property
    def arff_lines(self) -> DataFrame:
        """The lines of ARFF files with bean measurements."""
        return read_lines(self.spark, self.locate("bean_arff_lines"), "*.arff")


def require_columns(df: DataFrame, columns: list[str], description: str) -> None:
    """Raise a ``ValueError`` listing any required columns missing from ``df``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"{description} lacks the columns {', '.join(missing)}")
