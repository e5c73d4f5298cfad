"""Train MLlib classifiers on a labelled table of numeric features."""

from collections.abc import Callable, Sequence

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    NaiveBayes,
)
from pyspark.ml.feature import (
    IndexToString,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import DataFrame

from threadlens.features.distributions import class_labels
from threadlens.features.scaling import Scaling
from threadlens.operators.concurrency import map_concurrently
from threadlens.storage.scratch import cached

# More labels than this usually mean that the column is an id or a measurement, not a class.
MAX_CLASSES = 1_000

# Clip scaled features to this many standard deviations so that one outlier cannot dominate.
MAX_Z_SCORE = 6

ESTIMATORS: dict[str, Callable[[], Estimator]] = {
    "linear": lambda: LogisticRegression(
        family="multinomial", regParam=1e-4, maxIter=30, tol=1e-4
    ),
    "tree": lambda: DecisionTreeClassifier(
        maxDepth=7, maxBins=64, minInstancesPerNode=3, seed=0
    ),
    "bayes": lambda: NaiveBayes(modelType="gaussian"),
}


def training_labels(
    train: DataFrame, label_col: str, max_classes: int = MAX_CLASSES
) -> list[str]:
    """Return the sorted non-null labels, raising if there are more than ``max_classes``."""
    rows = (
        class_labels(train, label_col).dropna().orderBy(label_col).take(max_classes + 1)
    )
    if len(rows) > max_classes:
        raise ValueError(
            f"{label_col} has over {max_classes} values; raise max_classes to go on"
        )
    return [row[label_col] for row in rows]


def train_classifiers(
    train: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    labels: Sequence[str],
    model_names: Sequence[str] = tuple(ESTIMATORS),
) -> dict[str, PipelineModel]:
    """Fit the named classifiers concurrently on one cached copy of the labelled rows.

    Each pipeline adds ``predicted_class`` to raw rows and uses only built-in stages, so it can be
    saved and loaded anywhere. Missing features are imputed with the training mean.
    """
    feature_stages = [
        _scaling_stage(Scaling.fit(train, feature_cols)),
        VectorAssembler(
            inputCols=[f"scaled_{name}" for name in feature_cols], outputCol="features"
        ),
    ]
    indexer = StringIndexerModel.from_labels(
        list(labels), inputCol=label_col, outputCol="class_no"
    )
    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_class", labels=list(labels)
    )
    examples = PipelineModel([*feature_stages, indexer]).transform(train)
    with cached(examples.select("features", "class_no")) as cached_train:
        models = map_concurrently(
            train.sparkSession,
            lambda model_name: ESTIMATORS[model_name]()
            .setLabelCol("class_no")
            .fit(cached_train),
            model_names,
        )
    return {
        model_name: PipelineModel([*feature_stages, model, decoder])
        for model_name, model in zip(model_names, models, strict=True)
    }


def _scaling_stage(scaling: Scaling) -> SQLTransformer:
    columns = []
    for name, (mean, stddev) in scaling.moments.items():
        z_score = "0D" if mean is None else f"(`{name}` - ({mean!r}D)) / {stddev!r}D"
        clipped = f"greatest(least({z_score}, {MAX_Z_SCORE}), -{MAX_Z_SCORE})"
        columns.append(
            f"if(abs(`{name}`) < double('inf'), {clipped}, 0) AS `scaled_{name}`"
        )
    return SQLTransformer(statement=f"SELECT *, {', '.join(columns)} FROM __THIS__")
