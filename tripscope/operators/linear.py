"""Least-squares regression with intercept, fitted per group in one pass.

The fit needs only first and second moments: per group, one aggregation computes the means
and the population covariances of every (feature, feature) and (feature, label) pair, with
partial aggregation before the shuffle. The normal equations ``C w = c`` are then solved
inside the same query by Gaussian elimination written as Column expressions (the system is
k x k for k features), so fitting any number of groups is one scan and no Python runs per
row or group. A singular system (collinear features) gives NULL coefficients.

A fitted model is a small table ``(group..., term, coefficient)``; it can be saved as Parquet
and applied with :func:`predict` (one model) or :func:`predict_by` (one model per group).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions.predicates import complete_cases
from tripscope.operators.joins import join_small
from tripscope.rules import LINEAR_FEATURES, LINEAR_LABEL

# Pivots smaller than this share of their own feature's variance count as zero (a singular system).
SINGULAR_TOLERANCE = 1e-12


def model_rows(df: DataFrame, features: Sequence[str] = LINEAR_FEATURES,
               label: str = LINEAR_LABEL) -> DataFrame:
    """Rows whose features and label are all present and not NaN."""
    return df.filter(complete_cases([*features, label]))


def _solve(moments: DataFrame, k: int, keep: Sequence[str]) -> DataFrame:
    """Solve ``C w = r`` per row of ``moments`` (entries ``c_i_j`` for i <= j, and ``r_i``),
    appending ``w_0 .. w_{k-1}``; NULL when a pivot is (near) zero.

    Each elimination step is its own projection over named columns, so no expression grows
    with k (Spark does not collapse projections that would duplicate arithmetic).
    """
    def c(i: int, j: int) -> Column:
        return F.col(f"c_{min(i, j)}_{max(i, j)}")

    cols = {f"a_{i}_{j}": c(i, j) for i in range(k) for j in range(k)}
    cols.update({f"a_{i}_{k}": F.col(f"r_{i}") for i in range(k)})
    tolerances = [f"_tol_{i}" for i in range(k)]
    cols.update({f"_tol_{i}": F.lit(SINGULAR_TOLERANCE) * F.abs(c(i, i)) for i in range(k)})
    df = moments.select(*keep, *[e.alias(n) for n, e in cols.items()])
    names = [f"a_{i}_{j}" for i in range(k) for j in range(k + 1)]
    for p in range(k):
        pivot = F.when(F.abs(F.col(f"a_{p}_{p}")) > F.col(f"_tol_{p}"), F.col(f"a_{p}_{p}"))
        step = {n: F.col(n) for n in names}
        step[f"a_{p}_{p}"] = pivot
        for r in range(p + 1, k):
            factor = F.col(f"a_{r}_{p}") / pivot
            for j in range(p + 1, k + 1):
                step[f"a_{r}_{j}"] = F.col(f"a_{r}_{j}") - factor * F.col(f"a_{p}_{j}")
        df = df.select(*keep, *tolerances, *[e.alias(n) for n, e in step.items()])
    for p in reversed(range(k)):
        acc = F.col(f"a_{p}_{k}")
        for j in range(p + 1, k):
            acc = acc - F.col(f"a_{p}_{j}") * F.col(f"w_{j}")
        df = df.withColumn(f"w_{p}", acc / F.col(f"a_{p}_{p}"))
    return df


def fit_least_squares(df: DataFrame, features: Sequence[str] = LINEAR_FEATURES,
                      label: str = LINEAR_LABEL, by: Sequence[str] = (),
                      intercept_name: str = "intercept") -> DataFrame:
    """Ordinary least squares of ``label`` on ``features`` with intercept, per group.

    The input must already hold only complete rows (see :func:`model_rows`). Output: one row
    per group and term (each feature, then the intercept) with ``n_rows`` and
    ``coefficient``.
    """
    k = len(features)
    x = [F.col(f).cast("double") for f in features]
    y = F.col(label).cast("double")
    exprs = [F.count(F.lit(1)).alias("n_rows"), F.avg(y).alias("m_y")]
    exprs += [F.avg(x[i]).alias(f"m_{i}") for i in range(k)]
    exprs += [F.covar_pop(x[i], x[j]).alias(f"c_{i}_{j}") for i in range(k) for j in range(i, k)]
    exprs += [F.covar_pop(x[i], y).alias(f"r_{i}") for i in range(k)]
    moments = df.groupBy(*by).agg(*exprs) if by else df.agg(*exprs)
    keep = [*by, "n_rows", "m_y", *[f"m_{i}" for i in range(k)]]
    solved = _solve(moments, k, keep)
    b0 = F.col("m_y")
    for i in range(k):
        b0 = b0 - F.col(f"w_{i}") * F.col(f"m_{i}")
    terms = [F.struct(F.lit(f).alias("term"), F.col(f"w_{i}").alias("coefficient")) for i, f in enumerate(features)]
    terms.append(F.struct(F.lit(intercept_name).alias("term"), b0.alias("coefficient")))
    return solved.select(*by, "n_rows", F.inline(F.array(*terms)))


@dataclass(frozen=True)
class LinearModel:
    """Coefficients of one fitted least-squares model (a handful of numbers)."""

    features: tuple[str, ...]
    weights: tuple[float | None, ...]
    intercept: float | None

    @classmethod
    def from_table(cls, coefficients: DataFrame, features: Sequence[str] = LINEAR_FEATURES,
                   intercept_name: str = "intercept") -> "LinearModel":
        rows = {r["term"]: r["coefficient"] for r in coefficients.select("term", "coefficient").collect()}
        return cls(tuple(features), tuple(rows.get(f) for f in features), rows.get(intercept_name))

    def prediction(self) -> Column:
        """The model's prediction as a Column expression over its feature columns."""
        out = F.lit(self.intercept).cast("double")
        for f, w in zip(self.features, self.weights):
            out = out + F.lit(w).cast("double") * F.col(f).cast("double")
        return out

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [(f, w) for f, w in zip(self.features, self.weights)] + [("intercept", self.intercept)]
        return spark.createDataFrame(rows, "term string, coefficient double")

    def save(self, spark: SparkSession, path: str) -> None:
        self.to_table(spark).coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, features: Sequence[str] = LINEAR_FEATURES) -> "LinearModel":
        return cls.from_table(spark.read.parquet(path), features)


def assemble_features(df: DataFrame, features: Sequence[str] = LINEAR_FEATURES, output: str = "features") -> DataFrame:
    """Append the features as one ML vector column (for Spark ML estimators)."""
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=list(features), outputCol=output, handleInvalid="error").transform(df)


def fit_linear_model(df: DataFrame, features: Sequence[str] = LINEAR_FEATURES,
                     label: str = LINEAR_LABEL) -> LinearModel:
    """Fit one least-squares model on complete rows of ``df`` and bring its coefficients to
    the driver (k + 1 numbers)."""
    return LinearModel.from_table(fit_least_squares(model_rows(df, features, label), features, label),
                                  features)


def predict(df: DataFrame, model: LinearModel, output: str = "prediction") -> DataFrame:
    """Append the prediction of one model."""
    return df.withColumn(output, model.prediction())


def predict_by(df: DataFrame, coefficients: DataFrame, features: Sequence[str], key_left: Sequence[str],
               key_right: Sequence[str], output: str = "prediction") -> DataFrame:
    """Apply per-group models: row group ``key_left`` uses the model of group ``key_right``.

    The coefficient table has one row per group and term; it is pivoted to one row per group
    and joined on the key, broadcast once its size is proven small.
    """
    wide = (coefficients.groupBy(*key_right)
            .agg(*[F.max(F.when(F.col("term") == t, F.col("coefficient"))).alias(f"_w_{t}")
                   for t in [*features, "intercept"]]))
    wide = wide.select(*[F.col(r).alias(l) for l, r in zip(key_left, key_right)],
                       *[f"_w_{t}" for t in [*features, "intercept"]])
    pred = F.col("_w_intercept")
    for f in features:
        pred = pred + F.col(f"_w_{f}") * F.col(f).cast("double")
    return (join_small(df, wide, on=list(key_left))
            .withColumn(output, pred).drop(*[f"_w_{t}" for t in [*features, "intercept"]]))
