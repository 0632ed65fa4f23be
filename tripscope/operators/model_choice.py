"""Choosing among candidate demand models by their error on a later month.

Every candidate is a fitted Spark ML pipeline, the constant one included, so whichever wins is saved, loaded
and applied like any other demand model.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.functions.predicates import is_number
from tripscope.operators.forest import fit_forest, predict_with
from tripscope.rules import DEMAND_FEATURES


def fit_candidates(rows: DataFrame, depths: Sequence[int] = (5, 10, 15), label: str = "total_amount",
                   features: Sequence[str] = DEMAND_FEATURES) -> dict[str, PipelineModel]:
    """The mean, least squares on the features as numbers, and a forest for each depth, in this order."""
    rows = rows.where(is_number(label))
    mean = rows.agg(F.avg(label)).first()[0]
    if mean is None:
        raise ValueError("no labelled rows to train on")
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features")
    linear = LinearRegression(featuresCol="_features", labelCol=label, regParam=0.0, solver="normal")
    return {
        "mean": PipelineModel([SQLTransformer(statement=f"SELECT *, {mean!r}D AS prediction FROM __THIS__")]),
        "linear": PipelineModel([assembler, linear.fit(assembler.transform(rows))]),
        **{f"forest_{depth}": fit_forest(rows, features, label, max_depth=depth) for depth in depths}}


def candidate_errors(rows: DataFrame, candidates: Mapping[str, PipelineModel], by: str = "file_month",
                     label: str = "total_amount") -> DataFrame:
    """Root mean squared error of every candidate in each group, in one pass: ``by``, candidate, rmse."""
    scored = rows.where(is_number(label))
    for name, model in candidates.items():
        scored = predict_with(model, scored, output=f"_{name}")
    errors = scored.groupBy(by).agg(*[F.sqrt(F.avg((F.col(f"_{name}") - F.col(label)) ** 2)).alias(name) for name in candidates])
    return errors.select(by, F.inline(F.array(*[F.struct(F.lit(name).alias("candidate"), F.col(name).alias("rmse"))
                                                for name in candidates])))
