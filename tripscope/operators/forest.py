"""The demand model: a random-forest regressor in a Spark ML pipeline.

Training is distributed by Spark ML. Tree growth depends on how rows are split into
partitions, so the training rows are first hash-partitioned to a fixed count and sorted
within partitions: the same data then always gives the same forest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.functions.predicates import is_number
from tripscope.rules import DEMAND_FEATURES


class ModelNotFound(FileNotFoundError):
    """No saved model at the given path."""


def forest_pipeline(features: Sequence[str] = DEMAND_FEATURES, label: str = "total_amount",
                    num_trees: int = 10, seed: int = 42, max_depth: int = 10,
                    max_bins: int = 32) -> Pipeline:
    """Assembler and forest; every feature is a candidate at every split."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="error")
    forest = RandomForestRegressor(featuresCol="_features", labelCol=label, predictionCol="prediction",
                                   numTrees=num_trees, seed=seed, maxDepth=max_depth, maxBins=max_bins,
                                   featureSubsetStrategy="all")
    return Pipeline(stages=[assembler, forest])


def fit_forest(df: DataFrame, features: Sequence[str] = DEMAND_FEATURES, label: str = "total_amount",
               num_trees: int = 10, seed: int = 42, max_depth: int = 10,
               num_partitions: int | None = None) -> PipelineModel:
    """Fit the forest on rows with a usable label (not NULL, not NaN), in as many partitions as
    the session shuffles into unless ``num_partitions`` says otherwise."""
    num_partitions = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (df.select(*features, label).filter(is_number(label))
            .repartition(num_partitions, *features)
            .sortWithinPartitions(*features, label))
    return forest_pipeline(features, label, num_trees, seed, max_depth).fit(rows)


def save_model(model: PipelineModel, path: str) -> None:
    """Persist a fitted pipeline, replacing any model at ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a saved pipeline; a missing model raises :class:`ModelNotFound`."""
    try:
        return PipelineModel.load(path)
    except Exception as exc:
        # A missing folder surfaces from the JVM as a generic error naming the path.
        if any(mark in str(exc) for mark in ("does not exist", "FileNotFound", "PATH_NOT_FOUND")):
            raise ModelNotFound(f"no saved model at {path}") from exc
        raise


def predict_with(model: PipelineModel, df: DataFrame, output: str = "predicted_demand") -> DataFrame:
    """Append the model's prediction as ``output``; the internal vector is dropped."""
    return model.transform(df).withColumnRenamed("prediction", output).drop("_features")


def feature_importances(model: PipelineModel, features: Sequence[str] = DEMAND_FEATURES):
    """(feature, importance) pairs of the fitted forest."""
    forest = model.stages[-1]
    return list(zip(features, [float(v) for v in forest.featureImportances.toArray()]))
