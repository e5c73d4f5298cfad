"""A word-to-value lookup table of any size, available to every scoring task."""

import hashlib
import posixpath
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, when, xxhash64

from threadlens.storage.scratch import materialize_as_parquet

# A list within both limits (word count and bytes per word) is serialized into the task closure.
MAX_INLINE_WORDS = 500_000
MAX_INLINE_WORD_BYTES = 200


@dataclass(frozen=True, eq=False)
class WordList:
    """A ``(word, value)`` lookup table: in memory if small, else shipped to executors as files.

    ``fingerprint`` changes whenever the rows do.
    """

    inline: pa.Table
    file_names: tuple[str, ...]
    fingerprint: str

    @classmethod
    def in_memory(cls, entries: pa.Table) -> "WordList":
        """Build a word list from an in-memory Arrow table."""
        content = repr(entries.sort_by("word").to_pydict()).encode()
        return cls(entries.combine_chunks(), (), hashlib.sha256(content).hexdigest())

    @classmethod
    def of(cls, df: DataFrame, max_inline_words: int = MAX_INLINE_WORDS) -> "WordList":
        """Build a word list from a two-column DataFrame with one row per word."""
        df = df.toDF("word", "value").dropna()
        word_if_short = when(octet_length("word") <= MAX_INLINE_WORD_BYTES, col("word"))
        head = (
            df.withColumn("word", word_if_short).limit(max_inline_words + 1).toArrow()
        )
        if len(head) <= max_inline_words and not head["word"].null_count:
            return cls.in_memory(head)
        parquet_df = materialize_as_parquet(df)
        paths = parquet_df.inputFiles()
        for path in paths:
            df.sparkSession.sparkContext.addFile(path)
        checksum = parquet_df.agg(
            F.sum(xxhash64("word", "value").cast("decimal(20)"))
        ).first()[0]
        return cls(
            head.schema.empty_table(),
            tuple(map(posixpath.basename, paths)),
            str(checksum),
        )

    def values(self, words: pa.Array) -> pa.Array:
        """Look up the value of each word, or null if it is missing.

        Runs inside a task. Files are streamed in batches and filtered to ``words``.
        """
        tables = [self.inline]
        for name in self.file_names:
            for batch in pq.ParquetFile(SparkFiles.get(name)).iter_batches(
                MAX_INLINE_WORDS
            ):
                tables.append(pa.table(batch.filter(pc.is_in(batch["word"], words))))
        entries = pa.concat_tables(tables, promote_options="permissive")
        return (
            entries["value"].take(pc.index_in(words, entries["word"])).combine_chunks()
        )
