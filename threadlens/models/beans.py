"""Jobs that classify and cluster the bean samples."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    zeroifnull,
)

from threadlens.features.scaling import Scaling
from threadlens.features.splitting import is_held_out
from threadlens.functions.numbers import finite
from threadlens.models.classifiers import (
    MAX_CLASSES,
    train_classifiers,
    training_labels,
)
from threadlens.models.kmeans import MAX_ITERATIONS, assign_clusters
from threadlens.schemas import BEAN_FEATURES, BEAN_LABEL
from threadlens.sources.folder import DataFolder
from threadlens.storage import files
from threadlens.storage.scratch import resolve_output_dir
from threadlens.storage.sinks import write_and_replace

_CONFUSION_MATRIX_SCHEMA = (
    "model_name string, actual_class string, predicted_class string, sample_count bigint, "
    "class_total bigint, accuracy double"
)


def _drop_incomplete_samples(beans: DataFrame) -> DataFrame:
    cleaned = beans.withColumns({name: finite(col(name)) for name in BEAN_FEATURES})
    return cleaned.dropna(subset=list(BEAN_FEATURES))


def bean_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_classes: int = MAX_CLASSES,
) -> DataFrame:
    """Train a variety classifier and predict the class of held-out and unlabelled beans.

    The model is saved as ``bean_model``; load it with ``PipelineModel.load`` to score new rows.
    If the training set is empty, no model is saved and the predictions are null.
    """
    beans = DataFolder(spark, data_dir).beans
    is_train = col(BEAN_LABEL).isNotNull() & ~is_held_out("sample_id")
    train = beans.filter(is_train)
    to_predict = beans.filter(~is_train)
    predictions = to_predict.withColumn("predicted_class", lit(None).cast("string"))
    if labels := training_labels(train, BEAN_LABEL, max_classes):
        model = train_classifiers(train, BEAN_FEATURES, BEAN_LABEL, labels, ["linear"])[
            "linear"
        ]
        model_dir = resolve_output_dir(spark, out_dir, "classifier")
        write_and_replace(spark, files.join(model_dir, "bean_model"), model.save)
        predictions = model.transform(to_predict)
    return predictions.select("sample_id", BEAN_LABEL, "predicted_class")


def bean_classifier_comparison(
    spark: SparkSession, data_dir: str, max_classes: int = MAX_CLASSES
) -> DataFrame:
    """Return confusion matrices for linear, tree and naive Bayes models on the same test set.

    Uses only labelled beans with all ten features. Cells with a zero count are included.
    """
    beans = _drop_incomplete_samples(DataFolder(spark, data_dir).beans).dropna(
        subset=[BEAN_LABEL]
    )
    train = beans.filter(~is_held_out("sample_id"))
    test = beans.filter(is_held_out("sample_id"))
    labels = training_labels(train, BEAN_LABEL, max_classes)
    if not labels:
        return spark.createDataFrame([], _CONFUSION_MATRIX_SCHEMA)
    predictions = [
        model.transform(test).select(
            lit(model_name).alias("model_name"),
            col(BEAN_LABEL).alias("actual_class"),
            "predicted_class",
        )
        for model_name, model in train_classifiers(
            train, BEAN_FEATURES, BEAN_LABEL, labels
        ).items()
    ]

    def get_cell_count(class_col: str) -> Column:
        return zeroifnull(try_element_at("cells", class_col))

    model_window = Window.partitionBy("model_name")
    correct_count = F.sum(get_cell_count("actual_class"))
    test_count = F.sum("class_total")
    return (
        reduce(DataFrame.union, predictions)
        .groupBy("model_name", "actual_class", "predicted_class")
        .count()
        .groupBy("model_name", "actual_class")
        .agg(
            map_from_entries(collect_list(struct("predicted_class", "count"))).alias(
                "cells"
            ),
            F.sum("count").alias("class_total"),
        )
        .withColumn(
            "accuracy", correct_count.over(model_window) / test_count.over(model_window)
        )
        .withColumn("predicted_class", explode(lit(labels)))
        .select(
            "model_name",
            "actual_class",
            "predicted_class",
            get_cell_count("predicted_class").alias("sample_count"),
            "class_total",
            "accuracy",
        )
    )


def bean_clusters(
    spark: SparkSession,
    data_dir: str,
    clusters: int = 7,
    seed: int = 0,
    max_passes: int = MAX_ITERATIONS,
) -> DataFrame:
    """Cluster complete samples on shape features only, to see how well the varieties separate."""
    beans = _drop_incomplete_samples(DataFolder(spark, data_dir).beans)
    points = Scaling.fit(beans, BEAN_FEATURES).apply(beans)
    clustered = assign_clusters(
        points, "sample_id", BEAN_FEATURES, clusters, seed, max_passes=max_passes
    )
    return clustered.select("sample_id", BEAN_LABEL, "cluster_no", "distance")
