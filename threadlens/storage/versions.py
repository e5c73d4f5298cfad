"""A versioned Parquet table with atomic, numbered commits."""

import re
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StructField, StructType

from threadlens.storage import files
from threadlens.storage.sinks import write_once

VERSION_COLUMN = "table_version"

_COMMIT_DIR_PATTERN = re.compile(r"(?P<version>\d{10})-(?P<kind>full|changes)")


class Commit(NamedTuple):
    """A completed write to a versioned table."""

    version: int
    path: str


def commit_path(path: str, version: int, kind: str = "full") -> str:
    """Return the directory for one commit of the table at ``path``."""
    return files.join(path, f"{version:010d}-{kind}")


def list_active_commits(
    spark: SparkSession, path: str, before: int | None = None
) -> list[Commit]:
    """List the completed commits at ``path``, from the newest back to the latest full snapshot."""
    commits = []
    for name in files.children(spark, path):
        match = _COMMIT_DIR_PATTERN.fullmatch(name)
        if not match:
            continue
        commit = Commit(int(match["version"]), files.join(path, name))
        if (before is None or commit.version < before) and files.is_committed(
            spark, commit.path
        ):
            commits.append(commit)
            if match["kind"] == "full":
                break
    return commits


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table with a directory per commit: a ``full`` snapshot or only ``changes``.

    Data is never overwritten, and readers skip uncommitted directories. An interrupted write
    therefore leaves the previous version readable, and replaying a committed version is a no-op.

    ``merge`` combines rows from multiple commits, tagged with ``VERSION_COLUMN``, into the table's
    rows. After ``max_changes`` incremental commits, the next one compacts the table into a full
    snapshot, which bounds read cost. Commits older than the latest snapshot may then be expired.
    """

    spark: SparkSession
    path: str
    schema: StructType
    merge: Callable[[DataFrame], DataFrame] | None = None
    max_changes: int = 16

    def read(
        self,
        before: int | None = None,
        only: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the current table, or its state prior to version ``before``. Empty without commits.

        ``only`` filters rows by key before commits are merged, so excluded rows are not shuffled.
        """
        commits = list_active_commits(self.spark, self.path, before)
        df = only(self._scan(commits)) if only else self._scan(commits)
        return self._merged(df) if len(commits) > 1 else df.drop(VERSION_COLUMN)

    def next_version(self) -> int:
        """Return the next version number, or 0 if there are no commits."""
        commits = list_active_commits(self.spark, self.path)
        return commits[0].version + 1 if commits else 0

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Replace the table's contents by committing ``df`` as a full snapshot."""
        self._write(df, self.next_version() if version is None else version, "full")

    def apply(self, changes: DataFrame, version: int | None = None) -> None:
        """Merge ``changes`` into the table. ``merge`` must be a no-op on ``changes`` alone."""
        version = self.next_version() if version is None else version
        prior_commits = list_active_commits(self.spark, self.path, before=version)
        if len(prior_commits) <= self.max_changes:
            self._write(changes, version, "changes")
        else:
            df = self._scan(prior_commits).unionByName(self._stamped(changes, version))
            self._write(self._merged(df), version, "full")

    def _scan(self, commits: list[Commit]) -> DataFrame:
        schema = StructType([*self.schema, StructField(VERSION_COLUMN, LongType())])
        return self.spark.read.schema(schema).parquet(
            *[commit.path for commit in commits]
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        return (self.merge(df) if self.merge else df).select(*self.schema.names)

    def _stamped(self, df: DataFrame, version: int) -> DataFrame:
        return df.select(
            *self.schema.names, lit(version).cast("bigint").alias(VERSION_COLUMN)
        )

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        target = commit_path(self.path, version, kind)
        write_once(self.spark, target, self._stamped(df, version).write.parquet)
