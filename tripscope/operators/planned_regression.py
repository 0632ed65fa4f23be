"""Least squares on features prepared by a feature plan, as one saved pipeline.

The pipeline holds the preparation and the model, so it scores trips as they come: gaps are filled with
baseline means instead of dropping the row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.functions.predicates import complete_cases, is_number
from tripscope.operators.monitoring import regression_metrics
from tripscope.operators.preprocessing import PlanStep, plan_pipeline, propose_plan
from tripscope.rules import LINEAR_FEATURES, LINEAR_LABEL

PREPARED = "_prepared_"


def fit_planned_regression(baseline: DataFrame, features: Sequence[str] = LINEAR_FEATURES,
                           label: str = LINEAR_LABEL) -> PipelineModel:
    """Propose a plan for ``features``, fit it on all of ``baseline``, and a model on its labelled rows.

    Features that the plan drops (without a value, or with one value only) are not used; a ValueError says
    if none is left. The model has an intercept and no penalty.
    """
    plan = [step for step in propose_plan(baseline.select(*features, label), label) if step.action != "drop"]
    used = list(dict.fromkeys(step.feature for step in plan))
    if not used:
        raise ValueError(f"the plan drops every feature of {list(features)}")
    copies = ", ".join(f"CAST(`{name}` AS DOUBLE) AS `{PREPARED}{name}`" for name in used)
    steps = [PlanStep(PREPARED + step.feature, step.action, step.strategy) for step in plan]
    preparation = Pipeline(stages=[SQLTransformer(statement=f"SELECT *, {copies} FROM __THIS__"), plan_pipeline(steps)]
                           ).fit(baseline)
    rows = preparation.transform(baseline.where(is_number(label))).select("_scaled", F.col(label).cast("double").alias(label))
    # Same solver as LinearRegression, which would read all rows once more for a training summary.
    model = GeneralizedLinearRegression(family="gaussian", link="identity", featuresCol="_scaled", labelCol=label).fit(rows)
    scaled = [step.feature for step in steps if step.action == "scale"]
    deviations = preparation.stages[-1].stages[-1].std
    weights = {name: weight / std if std else 0.0 for name, weight, std in zip(scaled, model.coefficients, deviations)}
    return PipelineModel([preparation, _formula(weights, model.intercept)])


def _formula(weights: Mapping[str, float], intercept: float) -> SQLTransformer:
    """The linear model as a stage that adds ``prediction``.

    ``weights`` are per unit of the filled columns, the scaling included, so that scoring builds no vectors.
    """
    def number(value: float) -> str:
        return f"CAST('{float(value)!r}' AS DOUBLE)"

    terms = [number(intercept), *[f"`{name}` * {number(weight)}" for name, weight in weights.items()]]
    return SQLTransformer(statement=f"SELECT *, {' + '.join(terms)} AS prediction FROM __THIS__")


def predict_planned(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` with ``prediction``; columns of the preparation are dropped."""
    return model.transform(df).select(*df.columns, "prediction")


def evaluate_planned(model: PipelineModel, df: DataFrame, by: str = "file_month", features: Sequence[str] = LINEAR_FEATURES,
                     label: str = LINEAR_LABEL) -> DataFrame:
    """Per group of labelled rows: their number, how many had a gap filled, and the model's error.

    Rows whose ``by`` is NULL belong to no group.
    """
    labelled = df.where(is_number(label) & F.col(by).isNotNull()).select(by, *features, label)
    filled = {"n_filled": F.count_if(~complete_cases(features))}
    return (regression_metrics(predict_planned(model, labelled), label, by=[by], also=filled)
            .select(by, "n_rows", "n_filled", "rmse", "r2", "mae"))
