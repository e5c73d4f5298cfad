"""Deduplicate records from a later export and upsert them into an existing table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, max_by, struct

from threadlens.operators.ranking import latest_per_key
from threadlens.operators.sieve import KeySet
from threadlens.storage.scratch import materialize

SOURCE_POSITION_COLUMNS = ("file_name", "line_no")


def get_latest_records(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Return the latest record for each id. Ties go to the later file, then the later line."""
    return latest_per_key(df, ["_Id"], [timestamp_col, *SOURCE_POSITION_COLUMNS])


def _find_duplicate_ids(df: DataFrame) -> DataFrame:
    return df.groupBy("_Id").count().filter(col("count") > 1).select("_Id")


def deduplicate_by_id(df: DataFrame, recency_cols: Sequence[str]) -> DataFrame:
    """Keep the latest row per id by ``recency_cols``. Only rows with duplicate ids are shuffled."""
    duplicate_ids = KeySet.of(_find_duplicate_ids(df))
    return duplicate_ids.drop(df).unionByName(
        latest_per_key(duplicate_ids.keep(df), ["_Id"], recency_cols)
    )


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Keep one row per id, assuming that rows with the same id are identical."""
    return deduplicate_by_id(df, ["_Id"])


def get_records_to_upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    timestamp_col: str,
    tracked_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the latest source records that are new or at least as recent as their target row.

    Adds ``merge_action`` (``inserted`` or ``replaced``) and ``stored<name>`` with the pre-merge
    value of each column in ``tracked_cols``. Only the id, timestamp and tracked columns are read
    from the target.
    """
    existing_df = target_df.select(
        "_Id",
        lit("replaced").alias("merge_action"),
        col(timestamp_col).alias("stored_at"),
        *[col(name).alias(f"stored{name}") for name in tracked_cols],
    )
    return (
        get_latest_records(source_df, timestamp_col)
        .join(existing_df, "_Id", "left")
        .filter(col("stored_at").isNull() | (col(timestamp_col) >= col("stored_at")))
        .fillna("inserted", ["merge_action"])
        .drop("stored_at", *SOURCE_POSITION_COLUMNS)
    )


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    timestamp_col: str,
    tracked_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the rows from ``get_records_to_upsert`` plus the unchanged target rows.

    Target ids must be unique. Unchanged rows have a ``merge_action`` of ``kept`` and are not
    shuffled.
    """
    upserts_df = materialize(
        get_records_to_upsert(target_df, source_df, timestamp_col, tracked_cols)
    )
    replaced_ids_df = upserts_df.filter(col("merge_action") == "replaced").select("_Id")
    unchanged_df = KeySet(replaced_ids_df, replaced_ids_df.count()).drop(target_df)
    return unchanged_df.select(
        "*",
        lit("kept").alias("merge_action"),
        *[col(name).alias(f"stored{name}") for name in tracked_cols],
    ).unionByName(upserts_df)


def upsert_without_timestamp(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Upsert by id into a table with no change timestamp. Source records always take precedence.

    The result has one row per id; ``stored_copies`` counts the target rows that had that id.
    Duplicate and incoming ids are identified first so that no other rows are shuffled.
    """
    value_cols = [name for name in target_df.columns if name != "_Id"]
    source_df = materialize(source_df)
    affected_ids = KeySet.of(
        _find_duplicate_ids(target_df).union(source_df.select("_Id")).distinct()
    )
    merged_df = (
        affected_ids.keep(target_df)
        .unionByName(source_df, allowMissingColumns=True)
        .groupBy("_Id")
        .agg(
            max_by(struct(*value_cols), struct(*SOURCE_POSITION_COLUMNS)).alias(
                "winner"
            ),
            count_if(col("file_name").isNull()).alias("stored_copies"),
        )
        .select("_Id", "winner.*", "stored_copies")
    )
    unchanged_df = affected_ids.drop(target_df).withColumn(
        "stored_copies", lit(1).cast("bigint")
    )
    return merged_df.unionByName(unchanged_df)
