"""Compute row, null and exact distinct counts for every column of a table."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, get, lit, when
from pyspark.sql.types import BooleanType, IntegralType, StructField, TimestampType

# Longer text is replaced by its SHA-256 digest to avoid shuffling post bodies.
MAX_VERBATIM_BYTES = 63


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table and column, including empty tables. Each table is scanned once.

    The output columns are ``table_name``, ``column_name``, ``column_no`` (1-based), ``data_type``,
    ``row_count``, ``null_count`` and ``distinct_count``, which excludes nulls.
    """
    columns = [
        (table_name, position, field)
        for table_name, df in tables.items()
        for position, field in enumerate(df.schema)
    ]
    unpivoted_dfs, slot_offset = [], 0
    for df in tables.values():
        stack_args = [
            f"{slot}, {_comparable_value_sql(field)}"
            for slot, field in enumerate(df.schema, slot_offset)
        ]
        stack_expr = (
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (slot, number, text)"
        )
        unpivoted_dfs.append(df.selectExpr(stack_expr))
        slot_offset += len(df.columns)

    is_null = col("number").isNull() & col("text").isNull()
    value_counts_df = (
        reduce(DataFrame.union, unpivoted_dfs).groupBy("slot", "number", "text").count()
    )
    zero_counts_df = value_counts_df.sparkSession.range(
        len(columns), numPartitions=1
    ).select(col("id").cast("int").alias("slot"), lit(0).alias("count"))
    stats_df = (
        value_counts_df.unionByName(zero_counts_df, allowMissingColumns=True)
        .groupBy("slot")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_null, col("count")).otherwise(0)).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
        )
    )

    def lookup_by_slot(values: list) -> Column:
        return get(lit(values), "slot")

    return stats_df.select(
        lookup_by_slot([table_name for table_name, _, _ in columns]).alias(
            "table_name"
        ),
        lookup_by_slot([field.name for _, _, field in columns]).alias("column_name"),
        lookup_by_slot([position + 1 for _, position, _ in columns]).alias("column_no"),
        lookup_by_slot(
            [field.dataType.simpleString() for _, _, field in columns]
        ).alias("data_type"),
        "row_count",
        "null_count",
        "distinct_count",
    )


def _comparable_value_sql(field: StructField) -> str:
    """Build SQL encoding a value as ``(number, text)`` so all columns can share one aggregation."""
    quoted_name = f"`{field.name}`"
    if isinstance(field.dataType, TimestampType):
        return f"unix_micros({quoted_name}), string(NULL)"
    if isinstance(field.dataType, IntegralType | BooleanType):
        return f"bigint({quoted_name}), string(NULL)"
    text_expr = f"string({quoted_name})"
    is_too_long = f"octet_length({text_expr}) > {MAX_VERBATIM_BYTES}"
    return f"bigint(NULL), if({is_too_long}, sha2({text_expr}, 256), {text_expr})"
