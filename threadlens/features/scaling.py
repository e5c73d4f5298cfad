"""Z-score scaling with the population standard deviation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    inline,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from threadlens.functions.numbers import finite
from threadlens.storage.sinks import write_table

SPLITS = ("train", "test")


@dataclass(frozen=True)
class Scaling:
    """A fitted scaler that holds each feature's mean and standard deviation.

    A constant feature is assigned a standard deviation of 1 and scales to 0. A feature with no
    values has no mean and scales to null, as do missing values.
    """

    moments: Mapping[str, tuple[float | None, float]]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Scaling":
        """Compute the mean and standard deviation of all features in one scan."""
        return cls._of(df.agg(*map(_moments, features)).first(), features)

    @classmethod
    def fit_each_split(
        cls, df: DataFrame, features: Sequence[str]
    ) -> dict[str, "Scaling"]:
        """Fit a scaler for each non-empty split in ``SPLITS`` in one scan."""
        by_split = df.filter(col("split").isin(*SPLITS)).groupBy("split")
        split_stats = by_split.agg(*map(_moments, features)).collect()
        return {row["split"]: cls._of(row, features) for row in split_stats}

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaling":
        """Load a scaler written by ``save``."""
        rows = spark.read.parquet(str(path)).collect()
        return cls({row["feature"]: (row["mean"], row["deviation"]) for row in rows})

    @classmethod
    def _of(cls, row: Row, features: Sequence[str]) -> "Scaling":
        return cls({name: tuple(row[name]) for name in features})

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the scaler as a Parquet table ``(feature, mean, deviation)``."""
        entries = [
            struct(
                lit(name).alias("feature"),
                lit(mean).cast("double").alias("mean"),
                lit(stddev).alias("deviation"),
            )
            for name, (mean, stddev) in self.moments.items()
        ]
        table = spark.range(1, numPartitions=1).select(inline(array(*entries)))
        write_table(table, path, replace=True)

    def z_score(self, feature: str) -> Column:
        """Return the z-score expression for a feature."""
        mean, stddev = self.moments[feature]
        return try_divide(finite(col(feature)) - lit(mean), lit(stddev))

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace each feature with its z-score."""
        return df.withColumns({name: self.z_score(name) for name in self.moments})


def _moments(feature: str) -> Column:
    value = finite(col(feature))
    # Rounding error can give a constant column nonzero variance, so compare min and max instead.
    varies = F.min(value) < F.max(value)
    stats = array(avg(value), stddev_pop(value))
    return when(varies, stats).otherwise(array(F.min(value), lit(1.0))).alias(feature)


def standardize_each_split(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Standardize the train and test splits separately, each with its own statistics."""
    scalers = Scaling.fit_each_split(df, features)

    def scale_feature(name: str) -> Column:
        split_scores = [
            when(col("split") == split, scaler.z_score(name))
            for split, scaler in scalers.items()
        ]
        return coalesce(*split_scores, lit(None).cast("double"))

    return df.withColumns({name: scale_feature(name) for name in features})
