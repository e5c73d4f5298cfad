"""Aggregate data to a plottable size for count plots and pair plots."""

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    desc,
    exp,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
    zeroifnull,
)

from threadlens.functions.numbers import finite
from threadlens.operators.ranking import add_global_rank
from threadlens.operators.sizing import broadcast_if_small
from threadlens.storage.scratch import materialize

BINS = 20
CURVE_POINTS = 200

# All three are in bandwidths: how far a curve extends beyond the data, the distance at which a
# kernel becomes negligible (under 1e-17), and the width of the bins that pre-aggregate values.
CURVE_MARGIN = 3
KERNEL_CUTOFF = 9
KDE_BIN_WIDTH = 1 / 32


def class_labels(df: DataFrame, label: str) -> DataFrame:
    """Return the distinct labels, including null."""
    return df.select(label).distinct()


def class_counts(df: DataFrame, label: str) -> DataFrame:
    """Return ``sample_count``, ``class_share`` and ``class_rank`` for each label.

    The null label has a count but no share or rank.
    """
    counts = df.groupBy(label).agg(count("*").alias("sample_count"))
    is_labelled = col(label).isNotNull()
    ranked = add_global_rank(
        counts, [~is_labelled, desc("sample_count"), label], "class_rank"
    )
    labelled_count = ranked.filter(is_labelled).agg(F.sum("sample_count")).scalar()
    return ranked.select(
        label,
        "sample_count",
        when(is_labelled, col("sample_count") / labelled_count).alias("class_share"),
        when(is_labelled, col("class_rank")).alias("class_rank"),
    )


def _feature_name(features: Sequence[str], index_column: str) -> Column:
    return get(lit(list(features)), index_column)


def _explode_feature_pairs(
    df: DataFrame, label: str, features: Sequence[str]
) -> DataFrame:
    """Explode labelled rows into feature pairs, with their indices and values ``x`` and ``y``."""
    pairs = lit([list(pair) for pair in combinations(range(len(features)), 2)])
    x_no, y_no = col("pair")[0], col("pair")[1]
    return (
        df.dropna(subset=[label])
        .select(label, array(*features).alias("values"))
        .select("*", explode(pairs).alias("pair"))
        .select(
            label,
            x_no.alias("x_no"),
            y_no.alias("y_no"),
            get("values", x_no).alias("x"),
            get("values", y_no).alias("y"),
        )
    )


def _unpivot_features(df: DataFrame, label: str, features: Sequence[str]) -> DataFrame:
    """Unpivot features into ``feature_no`` and ``value``, dropping null labels and values."""
    values = posexplode(array(*features)).alias("feature_no", "value")
    return df.select(label, values).dropna()


def _select_finite_values(
    df: DataFrame, label: str, features: Sequence[str]
) -> DataFrame:
    return df.select(label, *[finite(col(name)).alias(name) for name in features])


def _bin_features(
    df: DataFrame, label: str, features: Sequence[str], bins: int
) -> tuple[DataFrame, list[float], list[float]]:
    """Replace values with 1-based bin numbers. Also return each feature's minimum and range."""
    values = _select_finite_values(df, label, features)
    lows, highs = values.agg(
        *[
            array(*[zeroifnull(agg_fn(name)) for name in features])
            for agg_fn in (F.min, F.max)
        ]
    ).first()
    spans = [high - low for low, high in zip(lows, highs, strict=True)]

    def assign_bin(name: str, low: float, span: float) -> Column:
        unclamped = floor(bins * (col(name) - low) / (span or 1.0)) + 1
        return when(unclamped > bins, bins).otherwise(unclamped).cast("int").alias(name)

    return values.select(label, *map(assign_bin, features, lows, spans)), lows, spans


def histograms(
    df: DataFrame, label: str, features: Sequence[str], bins: int = BINS
) -> DataFrame:
    """Compute a histogram per class and feature, with equal-width bins shared across classes."""
    binned, lows, spans = _bin_features(df, label, features, bins)
    low, span = (get(lit(stats), "feature_no") for stats in (lows, spans))
    bin_no = col("value")
    return (
        _unpivot_features(binned, label, features)
        .groupBy(label, "feature_no", "value")
        .count()
        .select(
            label,
            _feature_name(features, "feature_no").alias("feature"),
            bin_no.alias("bin_no"),
            (low + (bin_no - 1) * span / bins).alias("bin_low"),
            (low + bin_no * span / bins).alias("bin_high"),
            col("count").alias("sample_count"),
        )
    )


def pairwise_histograms(
    df: DataFrame, label: str, features: Sequence[str], bins: int = BINS
) -> DataFrame:
    """Compute a 2D histogram per class and feature pair, as an alternative to a scatter plot."""
    binned, _, _ = _bin_features(df, label, features, bins)
    return (
        _explode_feature_pairs(binned, label, features)
        .dropna()
        .groupBy(label, "x_no", "y_no", "x", "y")
        .count()
        .select(
            label,
            _feature_name(features, "x_no").alias("feature_x"),
            _feature_name(features, "y_no").alias("feature_y"),
            col("x").alias("bin_x"),
            col("y").alias("bin_y"),
            col("count").alias("sample_count"),
        )
    )


def correlations(df: DataFrame, label: str, features: Sequence[str]) -> DataFrame:
    """Compute Pearson's r per class and feature pair, over the rows that have both values.

    The correlation is null if either feature is constant.
    """
    features = sorted(features)
    x = when(col("y").isNotNull(), col("x"))
    y = when(col("x").isNotNull(), col("y"))
    # Rounding error can give a constant column nonzero variance, so compare min and max instead.
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return (
        _explode_feature_pairs(
            _select_finite_values(df, label, features), label, features
        )
        .groupBy(label, "x_no", "y_no")
        .agg(
            count(x).alias("sample_count"),
            when(both_vary, pearson).alias("correlation"),
        )
        .select(
            label,
            _feature_name(features, "x_no").alias("feature_x"),
            _feature_name(features, "y_no").alias("feature_y"),
            "sample_count",
            "correlation",
        )
    )


def densities(
    df: DataFrame, label: str, features: Sequence[str], points: int = CURVE_POINTS
) -> DataFrame:
    """Compute a Gaussian kernel density estimate (KDE) per class and feature.

    Each curve integrates to its class's share, and the bandwidth follows Scott's rule. Values are
    first binned and represented by the bin mean, so each row costs one aggregation and kernels are
    evaluated per bin. The resulting error is well below 0.1% of the curve's peak. A class in which
    the feature is constant has no curve.
    """
    curve_keys = [label, "feature_no"]
    values = _unpivot_features(
        _select_finite_values(df, label, features), label, features
    )
    bandwidth = col("bandwidth")
    start = col("start")
    step = col("step")
    curve_stats = materialize(
        values.groupBy(*curve_keys).agg(
            count("*").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            (stddev_samp("value") * F.pow(count("*"), -0.2)).alias("bandwidth"),
        )
    )
    feature_totals = (
        curve_stats.groupBy("feature_no").agg(F.sum("size"), count("*")).collect()
    )
    sample_counts = [0.0] * len(features)
    curve_count = 0
    for feature_no, sample_count, class_count in feature_totals:
        sample_counts[feature_no] = float(sample_count)
        curve_count += class_count
    extent = col("high") - col("low") + 2 * CURVE_MARGIN * bandwidth
    grids = curve_stats.filter((col("low") < col("high")) & (bandwidth > 0)).select(
        *curve_keys,
        "bandwidth",
        (col("low") - CURVE_MARGIN * bandwidth).alias("start"),
        (extent / (points - 1)).alias("step"),
    )

    bin_no = floor((col("value") - start) / (bandwidth * KDE_BIN_WIDTH))
    binned = (
        values.join(broadcast_if_small(grids, curve_count), curve_keys)
        .groupBy(*grids.columns, bin_no)
        .agg(count("*").alias("size"), avg(col("value") - start).alias("offset"))
    )
    first, last = (
        floor((col("offset") + sign * KERNEL_CUTOFF * bandwidth) / step)
        for sign in (-1, 1)
    )
    kernel_support = sequence(greatest(first, lit(0)), least(last, lit(points - 1)))
    distance = (col("point") * step - col("offset")) / bandwidth
    kernels = binned.withColumn("point", explode(kernel_support)).select(
        *grids.columns,
        "point",
        (col("size") * exp(-distance * distance / 2)).alias("mass"),
    )
    grid_points = grids.withColumn("point", explode(sequence(lit(0), lit(points - 1))))
    normalizer = (
        bandwidth * math.sqrt(2 * math.pi) * get(lit(sample_counts), "feature_no")
    )
    return (
        kernels.unionByName(grid_points.withColumn("mass", lit(0.0)))
        .groupBy(*grids.columns, "point")
        .agg(F.sum("mass").alias("mass"))
        .select(
            label,
            _feature_name(features, "feature_no").alias("feature"),
            (col("point") + 1).cast("int").alias("point_no"),
            (start + col("point") * step).alias("grid_value"),
            (col("mass") / normalizer).alias("density"),
        )
    )
