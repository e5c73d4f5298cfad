"""Compute exact medians for groups of any size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    floor,
    median,
    posexplode,
)

from threadlens.operators.sizing import broadcast_if_small
from threadlens.storage.scratch import materialize

BINS_PER_PASS = 1024


def compute_exact_medians(
    df: DataFrame, group_col: str, value_col: str, max_sorted_rows: int = 200_000
) -> DataFrame:
    """Return ``(group_col, median)`` for an integer column, ignoring nulls.

    Spark's built-in ``median`` collects each group in a single task, so it is only used for groups
    of up to ``max_sorted_rows``. For larger groups, histogram passes narrow the range containing
    each of the two middle values, about a thousandfold per pass, until one value remains.
    ``df`` is scanned several times, so it should be cheap to read.
    """
    values_df = df.select(group_col, col(value_col).alias("value")).dropna()
    large_groups_df = materialize(
        values_df.groupBy(group_col)
        .agg(*_range_aggregates())
        .filter(col("size") > max_sorted_rows)
    )
    large_group_count = large_groups_df.count()
    if large_group_count:
        large_group_keys_df = broadcast_if_small(
            large_groups_df.select(group_col), large_group_count
        )
        small_group_values_df = values_df.join(
            large_group_keys_df, group_col, "left_anti"
        )
    else:
        small_group_values_df = values_df
    medians_df = small_group_values_df.groupBy(group_col).agg(
        median("value").alias("median")
    )
    if not large_group_count:
        return medians_df

    middle_ranks = array(floor((col("size") + 1) / 2), floor(col("size") / 2) + 1)
    ranges_df = large_groups_df.select(
        group_col, "low", "high", posexplode(middle_ranks).alias("middle", "place")
    )
    while not ranges_df.filter(col("low") < col("high")).isEmpty():
        ranges_df = materialize(
            _narrow_ranges(values_df, ranges_df, group_col, 2 * large_group_count)
        )
    return medians_df.unionByName(
        ranges_df.groupBy(group_col).agg(avg("low").alias("median"))
    )


def _range_aggregates() -> list[Column]:
    return [
        count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]


def _narrow_ranges(
    values_df: DataFrame, ranges_df: DataFrame, group_col: str, range_count: int
) -> DataFrame:
    """Narrow each search range to the histogram bin containing its ``place``-th value."""
    bin_width = expr(f"(high - low) div {BINS_PER_PASS} + 1")
    histogram_df = (
        values_df.join(broadcast_if_small(ranges_df, range_count), group_col)
        .filter(col("value").between(col("low"), col("high")))
        .withColumn("bin_no", floor((col("value") - col("low")) / bin_width))
        .groupBy(group_col, "middle", "place", "bin_no")
        .agg(*_range_aggregates())
    )
    cumulative_count = F.sum("size").over(
        Window.partitionBy(group_col, "middle").orderBy("bin_no")
    )
    return (
        histogram_df.withColumn(
            "place", col("place") - (cumulative_count - col("size"))
        )
        .filter(col("place").between(1, col("size")))
        .select(group_col, "low", "high", "middle", "place")
    )
