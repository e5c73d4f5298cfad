"""Find exact duplicate texts by progressive refinement: length, then prefix hash, then full hash.

Only rows that share both length and prefix with another row are fully hashed. Only these candidates
are shuffled with their other columns, once and by ``doc_id``. Duplicate groups are computed from
ids and digests alone, with pre-aggregation and with salting for large groups.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    row_number,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from threadlens.llm.texts import drop_null_ids, text_bytes
from threadlens.operators.sieve import Sieve, temp_column_name
from threadlens.operators.skew import salted_join
from threadlens.storage.scratch import materialize_as_parquet

PREFIX_BYTES = 256


def mark_exact_duplicates(
    docs: DataFrame, prefix_bytes: int = PREFIX_BYTES
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` columns, overwriting them if they exist.

    Texts are compared by the SHA-256 of their bytes, and null is treated as empty. Each duplicate
    group keeps the row with the largest ``doc_id``. Every occurrence of a repeated row counts
    towards ``group_size``, but at most one is kept.
    """
    marked, temp_names = _with_dedup_columns(docs, prefix_bytes)
    return marked.drop(*temp_names).withColumnsRenamed(
        {temp: name for name, temp in temp_names.items()}
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_bytes: int = PREFIX_BYTES
) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` keeps, with their columns unchanged."""
    marked, temp_names = _with_dedup_columns(docs, prefix_bytes)
    return marked.filter(col(temp_names["kept"])).drop(*temp_names.values())


def _with_dedup_columns(
    docs: DataFrame, prefix_bytes: int
) -> tuple[DataFrame, dict[str, str]]:
    """Add the three dedup columns under temporary names; return the result and the name mapping."""
    docs = drop_null_ids(docs)
    temp_names = {
        name: temp_column_name(name) for name in ("keep_id", "group_size", "kept")
    }
    keep_id, group_size, kept = temp_names.values()
    doc_id = col("doc_id").cast("long")
    digest = temp_column_name("digest")

    length = octet_length(text_bytes())
    prefix_hash = xxhash64(substring(text_bytes(), 1, prefix_bytes))
    candidates, unique_docs = _build_candidate_filter(docs, length, prefix_hash).split(
        docs, xxhash64(length, prefix_hash)
    )

    candidates = candidates.withColumn(digest, unhex(sha2(text_bytes(), 256)))
    duplicates = _find_duplicates(
        candidates.select(doc_id.alias("doc_id"), col(digest).alias("digest"))
    )
    is_first = (
        row_number().over(Window.partitionBy("doc_id", digest).orderBy("doc_id")) == 1
    )
    marked_candidates = candidates.join(
        duplicates.toDF("doc_id", digest, keep_id, group_size),
        ["doc_id", digest],
        "left",
    ).withColumn(kept, (doc_id == coalesce(keep_id, doc_id)) & is_first)

    defaults = {keep_id: doc_id, group_size: lit(1), kept: lit(True)}
    dedup_columns = {name: coalesce(name, value) for name, value in defaults.items()}
    all_docs = unique_docs.unionByName(
        marked_candidates.drop(digest), allowMissingColumns=True
    )
    return all_docs.withColumns(dedup_columns), temp_names


def _find_duplicates(digests: DataFrame) -> DataFrame:
    """Return ``(doc_id, digest, keep_id, group_size)`` for documents with a duplicate digest."""
    digests = materialize_as_parquet(digests)
    aggs = F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    groups = materialize_as_parquet(
        digests.groupBy("digest").agg(*aggs).filter(col("group_size") > 1)
    )
    members = salted_join(
        digests, groups, "digest", row_id="doc_id", few_bound=groups.count()
    )
    return members.select("doc_id", *groups.columns).dropDuplicates(
        ["doc_id", "digest"]
    )


def _build_candidate_filter(
    docs: DataFrame, length: Column, prefix_hash: Column
) -> Sieve:
    """Build a filter matching the (length, prefix hash) pairs shared by two or more rows."""
    signatures = materialize_as_parquet(
        docs.select(length.alias("length"), prefix_hash.alias("prefix"))
    )
    duplicate_lengths = materialize_as_parquet(
        _find_duplicate_keys(signatures, "length")
    )
    same_length, _ = Sieve.of(
        duplicate_lengths, col("length"), duplicate_lengths.count()
    ).split(signatures, col("length"))
    duplicate_keys = materialize_as_parquet(
        _find_duplicate_keys(same_length, "length", "prefix")
    )
    return Sieve.of(
        duplicate_keys, xxhash64("length", "prefix"), duplicate_keys.count()
    )


def _find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).count().filter(col("count") > 1).select(*keys)
