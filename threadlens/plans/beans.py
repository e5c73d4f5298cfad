"""Jobs that load, explore and prepare the bean measurements for classification."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from threadlens.features import distributions
from threadlens.features.scaling import Scaling, standardize_each_split
from threadlens.features.splitting import is_held_out, train_test_split, write_split
from threadlens.schemas import BEAN_COLUMNS, BEAN_FEATURES, BEAN_LABEL, PLOTTED_FEATURES
from threadlens.sources import arff
from threadlens.sources.folder import DataFolder
from threadlens.storage import files
from threadlens.storage.scratch import resolve_output_dir, materialize_as_parquet
from threadlens.storage.sinks import write_table


def arff_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse each ARFF file using its own header and write the typed table ``beans.parquet``.

    Invalid data lines are written to ``arff_quarantine``. Return the written table.
    """
    output_dir = resolve_output_dir(spark, out_dir, "arff")
    parsed_df = materialize_as_parquet(
        arff.parse_arff(DataFolder(spark, data_dir).arff_lines, BEAN_COLUMNS)
    )
    valid_df = arff.get_valid_rows(parsed_df)
    rejected_df = arff.get_rejected_lines(parsed_df).hint("rebalance")
    write_table(rejected_df, files.join(output_dir, "arff_quarantine"), replace=True)
    return write_table(valid_df, files.join(output_dir, "beans.parquet"), replace=True)


def bean_feature_preparation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_share: float = 0.2,
    seed: int = 0,
) -> DataFrame:
    """Load the ARFF files, split into train and test, and standardize each with its own statistics.

    Features and labels are also written separately, keyed by ``file_name`` and ``line_no``.
    """
    output_dir = resolve_output_dir(spark, out_dir, "preparation")
    key_columns = ["file_name", "line_no"]
    split_df = train_test_split(
        arff_scan(spark, data_dir, output_dir), key_columns, test_share, seed
    )
    scaled_df = standardize_each_split(split_df, BEAN_FEATURES)
    write_split(scaled_df, key_columns, BEAN_LABEL, output_dir)
    return scaled_df.select(*key_columns, "split", *BEAN_COLUMNS.names)


def bean_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of each bean class for a count plot."""
    return distributions.class_counts(DataFolder(spark, data_dir).beans, BEAN_LABEL)


def bean_pair_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pair plot scatter panels: a 20x20 histogram per class and plotted feature pair."""
    return distributions.pairwise_histograms(
        DataFolder(spark, data_dir).beans, BEAN_LABEL, PLOTTED_FEATURES
    )


def bean_feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class histograms of each plotted feature, using 20 shared bins."""
    return distributions.histograms(
        DataFolder(spark, data_dir).beans, BEAN_LABEL, PLOTTED_FEATURES
    )


def bean_feature_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smooth density curve per class and plotted feature for a pair plot's diagonal."""
    return distributions.densities(
        DataFolder(spark, data_dir).beans, BEAN_LABEL, PLOTTED_FEATURES
    )


def bean_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the ten features within each class."""
    return distributions.correlations(
        DataFolder(spark, data_dir).beans, BEAN_LABEL, BEAN_FEATURES
    )


def bean_train_test_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_share: float = 0.2,
    seed: int = 0,
) -> DataFrame:
    """Create a deterministic, unstratified train/test split with exact sizes.

    Features and labels are also written separately, keyed by ``sample_id``.
    """
    split_df = train_test_split(
        DataFolder(spark, data_dir).beans, ["sample_id"], test_share, seed
    )
    write_split(
        split_df, ["sample_id"], BEAN_LABEL, resolve_output_dir(spark, out_dir, "split")
    )
    return split_df.select("sample_id", BEAN_LABEL, "split")


def bean_scale_from_train(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit z-score scaling on the training samples only and apply it to all samples.

    The fitted parameters are saved to ``scaling.parquet`` for use with ``Scaling.load``.
    """
    beans = DataFolder(spark, data_dir).beans
    is_test = is_held_out("sample_id")
    scaling = Scaling.fit(beans.filter(~is_test), BEAN_FEATURES)
    scaling.save(
        spark,
        files.join(resolve_output_dir(spark, out_dir, "scaling"), "scaling.parquet"),
    )
    split_column = when(is_test, "test").otherwise("train").alias("split")
    return scaling.apply(beans).select("sample_id", split_column, *BEAN_COLUMNS.names)
