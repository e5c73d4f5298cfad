"""A persisted score table that is refreshed incrementally, without rescoring unchanged text."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, count_if, lit, sha2, unhex
from pyspark.sql.types import StructType

from threadlens.operators.ranking import latest_per_key
from threadlens.operators.sieve import KeySet
from threadlens.sentiment import SCORES, Scorer
from threadlens.storage import files
from threadlens.storage.scratch import materialize_as_parquet
from threadlens.storage.versions import VERSION_COLUMN, VersionedTable

# The name of the score table for each text column.
SCORE_TABLES = {"_Body": "post_scores", "_Text": "comment_scores"}

_SCORE_TABLE_SCHEMA = (
    "_Id bigint, negative double, positive double, neutral double, compound double, "
    "rescored boolean, digest binary"
)


class ScoreTable:
    """Scores keyed by ``_Id``, each with a digest of the text, lexicons and rules that produced it.

    Rows that share an ``_Id`` must have the same text.
    """

    def __init__(
        self, spark: SparkSession, folder: str, scorer: Scorer, text: str
    ) -> None:
        self._spark = spark
        self._scorer = scorer
        self._text = text
        self._table = VersionedTable(
            spark,
            files.join(folder, SCORE_TABLES[text]),
            StructType.fromDDL(_SCORE_TABLE_SCHEMA),
            merge=lambda df: latest_per_key(df, ["_Id"], [VERSION_COLUMN]),
        )

    def create(self, df: DataFrame) -> None:
        """Score all rows and create the table, unless it already exists."""
        self._table.replace(self._score(df, rescored=False), version=0)

    def refresh(self, df: DataFrame) -> None:
        """Sync the table with ``df``, scoring only new or changed rows and removing deleted ones.

        Change detection compares ids and digests, so it does not shuffle any text.
        """
        if self._table.next_version() == 0:
            self.create(df)
            return
        changes_df = materialize_as_parquet(self._changes(df))
        is_deleted = col("wanted").isNull()
        changed_count, deleted_count = changes_df.agg(
            count("*"), count_if(is_deleted)
        ).first()
        changed_ids = KeySet(changes_df.select("_Id"), changed_count)
        rescored_df = self._score(changed_ids.keep(df), rescored=True)
        if deleted_count:
            self._table.replace(
                changed_ids.drop(self._table.read()).unionByName(rescored_df)
            )
        else:
            self._table.apply(rescored_df)

    def matches(self, df: DataFrame) -> bool:
        """Return whether refreshing with ``df`` would change nothing."""
        return self._changes(df).isEmpty()

    def read(self) -> DataFrame:
        """Return ``_Id``, the four scores and ``rescored`` (true if a refresh wrote the row)."""
        return self._table.read().select("_Id", *SCORES, "rescored")

    def certify(self, source_state: str) -> None:
        """Write a marker file recording that this version is up to date with ``source_state``."""
        if not self.is_certified(source_state):
            files.write_bytes(self._spark, self._certificate(source_state), b"")

    def is_certified(self, source_state: str) -> bool:
        """Return whether ``certify`` was called for this source state, scorer and table version."""
        return files.exists(self._spark, self._certificate(source_state))

    def _certificate(self, source_state: str) -> str:
        marker_key = repr(
            (self._table.next_version(), self._scorer.fingerprint, source_state)
        )
        marker_name = f"_current-{hashlib.sha256(marker_key.encode()).hexdigest()}"
        return files.join(self._table.path, marker_name)

    def _digest(self) -> Column:
        # concat_ws omits the separator for null text, so null and empty text hash differently.
        return unhex(
            sha2(concat_ws(" ", lit(self._scorer.fingerprint), self._text), 256)
        )

    def _changes(self, df: DataFrame) -> DataFrame:
        source_digests_df = df.select("_Id", self._digest().alias("wanted")).distinct()
        joined_df = source_digests_df.join(
            self._table.read().select("_Id", "digest"), "_Id", "full"
        )
        return joined_df.filter(~col("wanted").eqNullSafe(col("digest")))

    def _score(self, df: DataFrame, rescored: bool) -> DataFrame:
        scored_df = self._scorer.add_sentiment(df, self._text)
        metadata_cols = lit(rescored).alias("rescored"), self._digest().alias("digest")
        return scored_df.select("_Id", *SCORES, *metadata_cols).distinct()
