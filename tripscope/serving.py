"""Models in service: versions, which of them serves, and when it is replaced.

A store is a folder. Every model that enters service is saved as a version of its own, and a small log
says which version entered when; the last entry is the model in service. Nothing is overwritten, so
scoring jobs that have a version open keep it, and an earlier one can be loaded or put back. If a job dies
while saving, the log has no entry and the model before stays in service.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.operators import monitoring
from tripscope.operators.forest import ModelNotFound
from tripscope.operators.linear import LinearModel, fit_linear_model, model_rows, predict
from tripscope.rules import LINEAR_FEATURES, LINEAR_LABEL, HealthRule

LOG = "number int, version string"


@dataclass(frozen=True)
class ModelStore:
    """Versions of one model below ``path``, written by one job at a time and read by any number."""

    spark: SparkSession
    path: str

    def history(self) -> DataFrame:
        """Every version that entered service, numbered in order."""
        try:
            return self.spark.read.schema(LOG).json(f"{self.path}/service")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LOG)

    def _folder(self, number: int, version: str) -> str:
        return f"{self.path}/versions/{number:06d}-{version}"

    def put_in_service(self, version: str, save: Callable[[str], None]) -> str:
        """Let ``save`` write the model to the folder it is given, then put that version in service."""
        number = (self.history().agg(F.max("number")).first()[0] or 0) + 1
        save(self._folder(number, version))
        entry = self.spark.createDataFrame([(number, version)], LOG)
        entry.coalesce(1).write.mode("append").json(f"{self.path}/service")
        return self._folder(number, version)

    def in_service(self) -> str:
        """The folder of the model in service; raises :class:`ModelNotFound` if there never was one."""
        last = self.history().orderBy(F.desc("number")).first()
        if last is None:
            raise ModelNotFound(f"no model in service at {self.path}")
        return self._folder(last.number, last.version)


def retrain_when_degraded(df: DataFrame, store: ModelStore, min_r2: float = 0.50, by: str = "file_month",
                          features: Sequence[str] = LINEAR_FEATURES, label: str = LINEAR_LABEL) -> DataFrame:
    """Walk through the months with one model in service, and replace it when it is found degraded.

    The least-squares model of the first month enters service. Each later month is predicted by the model
    in service; if its R squared is below ``min_r2``, the month's own model takes over from the next month
    on. Every model that enters service is saved in ``store``, and the last one stays there for scoring.

    Returns one row per later month: ``by``, model_month, rmse, r2, mae, model_health_status and retrained.
    Only rows with all features and a label count; a month without any is left out. A month is read once
    to be judged, and once more if it trains a model.
    """
    spark, rows = df.sparkSession, model_rows(df, features, label).where(F.col(by).isNotNull())
    months = [month for month, in rows.select(by).distinct().orderBy(by).collect()]
    health = monitoring.health_status("r2", "rmse", HealthRule(min_r2))
    model, model_month, found = None, None, []

    def train(month: str) -> LinearModel:
        fitted = fit_linear_model(rows.where(F.col(by) == month), features, label)
        store.put_in_service(month, lambda path: fitted.save(spark, path))
        return fitted

    for month in months:
        if model is None:
            model, model_month = train(month), month
            continue
        scored = predict(rows.where(F.col(by) == month), model)
        verdict = monitoring.regression_metrics(scored, label).withColumns(health).first()
        found.append((month, model_month, verdict.rmse, verdict.r2, verdict.mae, verdict.model_health_status,
                      verdict.requires_retraining))
        if verdict.requires_retraining:
            model, model_month = train(month), month
    return spark.createDataFrame(found, f"{by} string, model_month string, rmse double, r2 double, mae double, "
                                 "model_health_status string, retrained boolean")
