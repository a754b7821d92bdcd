"""Train a classifier and predict labels with the saved model."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_EXAMPLES_PER_TASK = 25_000


def train_classifier(
    examples: DataFrame,
    key_columns: Sequence[str],
    feature_columns: Iterable[str],
    label_column: str,
    model_dir: str,
) -> PipelineModel | None:
    """Fit a random forest, save it under ``model_dir`` and return it reloaded, or None for empty input.

    The forest's sampling depends on partitioning and row order. Both are derived only from
    ``key_columns`` and the row count, so the same input gives the same model on any cluster.
    """
    count = examples.count()
    if not count:
        return None
    partitioned = examples.repartition(
        math.ceil(count / _EXAMPLES_PER_TASK), *key_columns
    )
    # Keeping a class for unseen labels lets the forest train even on a single label.
    label_indexer = StringIndexer(
        inputCol=label_column,
        outputCol="label",
        stringOrderType="alphabetAsc",
        handleInvalid="keep",
    ).fit(examples)
    stages = [
        VectorAssembler(inputCols=list(feature_columns), outputCol="features"),
        RandomForestClassifier(
            numTrees=24,
            maxDepth=8,
            minInstancesPerNode=2,
            featureSubsetStrategy="0.4",
            seed=1,
        ),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted",
            labels=label_indexer.labelsArray[0],
        ),
    ]
    model = Pipeline(stages=stages).fit(
        label_indexer.transform(partitioned.sortWithinPartitions(*key_columns))
    )
    path = f"{model_dir}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{model.uid}"
    model.save(path)
    return PipelineModel.load(path)


def classify(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add the ``predicted`` label and its probability as ``confidence``. Both are null without a model."""
    if model is None:
        null = F.lit(None)
        return df.withColumns(
            {"predicted": null.cast("string"), "confidence": null.cast("double")}
        )
    confidence = F.array_max(vector_to_array(F.col("probability"))).alias("confidence")
    return model.transform(df).select(*df.columns, "predicted", confidence)
