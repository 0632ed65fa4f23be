"""Feature plans and the Spark ML stages that carry them out.

A plan is proposed from a table's schema and one aggregation of its statistics: drop
declared ids, all-NULL and constant columns; mean-impute and scale the other numeric
columns; index text columns; never touch the label. Each step maps to a Spark ML stage
(Imputer, StandardScaler, StringIndexer) fitted on a baseline period and reused on later ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DecimalType, DoubleType, FloatType, IntegerType, LongType, ShortType,
                               ByteType, StringType)

from tripscope.functions.predicates import nan_to_null
from tripscope.operators.lags import dense_positions

_NUMERIC = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType, DecimalType)


@dataclass(frozen=True)
class PlanStep:
    feature: str
    action: str          # drop, impute, scale or encode
    strategy: str | None  # mean, StandardScaler, StringIndexer; None for drop


def propose_plan(df: DataFrame, label: str, id_cols: Sequence[str] = ()) -> list[PlanStep]:
    """Propose plan steps from the schema and one pass of per-column statistics.

    A column is dropped when it is a declared id, entirely NULL, or holds a single distinct
    non-NULL value; otherwise numeric columns are imputed (mean) and scaled, and text columns
    are encoded. Other types (times) get no step. The statistics (non-NULL count, min and max
    per column) come back as one row.
    """
    cols = [f for f in df.schema.fields if f.name != label]
    exprs = []
    for i, f in enumerate(cols):
        exprs += [F.count(F.col(f.name)).alias(f"n{i}"),
                  (F.min(F.col(f.name)) == F.max(F.col(f.name))).alias(f"k{i}")]
    stats = df.agg(*exprs).first() if exprs else None
    ids = set(id_cols)
    steps: list[PlanStep] = []
    for i, f in enumerate(cols):
        if f.name in ids or stats[f"n{i}"] == 0 or bool(stats[f"k{i}"]):
            steps.append(PlanStep(f.name, "drop", None))
        elif isinstance(f.dataType, _NUMERIC):
            steps.append(PlanStep(f.name, "impute", "mean"))
            steps.append(PlanStep(f.name, "scale", "StandardScaler"))
        elif isinstance(f.dataType, StringType):
            steps.append(PlanStep(f.name, "encode", "StringIndexer"))
    return steps


def plan_table(spark: SparkSession, steps: Sequence[PlanStep]) -> DataFrame:
    """The plan as a table (feature, action, strategy)."""
    return spark.createDataFrame([(s.feature, s.action, s.strategy) for s in steps],
                                 "feature string, action string, strategy string")


def impute_mean(baseline: DataFrame, data: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill NULL and NaN in ``cols`` with each column's baseline mean, as double.

    Columns are cast to double first so integer columns are filled with the exact mean
    rather than a truncated one. A column without any baseline value keeps its gaps, as NULL.
    """
    values = {c: nan_to_null(F.col(c).cast("double")) for c in cols}
    means = baseline.agg(*[F.avg(value).alias(c) for c, value in values.items()]).first()
    return data.withColumns({c: F.coalesce(value, F.lit(means[c]).cast("double")) for c, value in values.items()})


def index_strings(baseline: DataFrame, data: DataFrame, col: str, output: str) -> DataFrame:
    """Index ``col`` by descending baseline frequency (ties by text); NULL and unseen values
    share one extra index. Values compare exactly (case and spaces matter).

    The dictionary of values stays a distributed table that is ranked in parallel and joined to the
    rows, so columns with many millions of values can be indexed too.
    """
    counts = baseline.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_count"))
    ranked = dense_positions(counts, [F.desc("_count"), F.col(col)], position="_rank").select(col, "_rank")
    unseen = F.lit(ranked.count())
    return (data.join(ranked, col, "left").withColumn(output, F.coalesce("_rank", unseen).cast("double"))
            .select(*data.columns, output))


def scale_by_std(baseline: DataFrame, data: DataFrame, cols: Sequence[str], suffix: str = "_scaled") -> DataFrame:
    """Divide each column by its baseline sample standard deviation, without centring; a
    column with zero deviation scales to 0.0."""
    stages = [VectorAssembler(inputCols=list(cols), outputCol="_raw", handleInvalid="error"),
              StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=False, withStd=True)]
    model = Pipeline(stages=stages).fit(baseline)
    out = model.transform(data).withColumn("_arr", vector_to_array("_scaled"))
    return out.withColumns({f"{c}{suffix}": F.col("_arr")[i] for i, c in enumerate(cols)}).drop("_raw", "_scaled", "_arr")


def plan_pipeline(steps: Sequence[PlanStep]) -> Pipeline:
    """Spark ML pipeline carrying out a plan: impute, index, assemble, scale."""
    impute = [s.feature for s in steps if s.action == "impute"]
    scale = [s.feature for s in steps if s.action == "scale"]
    encode = [s.feature for s in steps if s.action == "encode"]
    stages = []
    if impute:
        stages.append(Imputer(strategy="mean", inputCols=impute, outputCols=impute))
    for c in encode:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_index", handleInvalid="keep",
                                    stringOrderType="frequencyDesc"))
    if scale:
        stages.append(VectorAssembler(inputCols=scale, outputCol="_raw", handleInvalid="keep"))
        stages.append(StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=False, withStd=True))
    return Pipeline(stages=stages)


def apply_plan(baseline: DataFrame, data: DataFrame, steps: Sequence[PlanStep],
               keep: Sequence[str] = ()) -> tuple[PipelineModel, DataFrame]:
    """Fit the plan's stages on ``baseline`` and apply them to ``data``.

    Output: the ``keep`` columns, each scaled numeric feature as ``<name>_scaled`` and each
    encoded text feature as ``<name>_index``. Dropped columns are gone.
    """
    impute = [s.feature for s in steps if s.action == "impute"]
    scale = [s.feature for s in steps if s.action == "scale"]
    encode = [s.feature for s in steps if s.action == "encode"]
    cast = {c: F.col(c).cast("double") for c in impute}
    model = plan_pipeline(steps).fit(baseline.withColumns(cast))
    out = model.transform(data.withColumns(cast))
    cols = [F.col(k) for k in keep]
    if scale:
        arr = vector_to_array("_scaled")
        cols += [arr[i].alias(f"{c}_scaled") for i, c in enumerate(scale)]
    cols += [F.col(f"{c}_index") for c in encode]
    return model, out.select(*cols)
