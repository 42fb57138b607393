"""Pooled models trained across the whole table with MLlib.

Feature columns are assembled into one vector after a NULL fill (MLlib trees reject missing
values), fits are distributed Spark jobs, and out-of-fold and fold-averaged predictions are
unions and averages of DataFrames. The Spark driver loops only over folds, steps and trials.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import SparkContext
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.sources.store import dataset_path, write_table

log = logging.getLogger("panelcast")


def assemble(df: DataFrame, features: list[str], out: str = "features", fill: float = 0.0) -> DataFrame:
    """Adds a dense feature vector; NULL and NaN inputs become ``fill``.

    The fill is applied to an array, since one expression per feature makes methods too long for Java to compile.
    """
    return df.withColumn(out, filled_vector(F.array(*[F.col(c).cast("double") for c in features]), fill))


def filled_vector(values: Column, fill: float = 0.0) -> Column:
    """A dense vector of an array of doubles; NULL and NaN become ``fill``."""
    return array_to_vector(F.transform(values, lambda x: F.coalesce(F.nanvl(x, F.lit(None).cast("double")), F.lit(fill))))


def compact(df: DataFrame, cols: list[str], rows_per_partition: int = 200_000) -> DataFrame:
    """A persisted training frame of ``cols`` with partitions sized to the data.

    Iterative MLlib fits run several jobs per round; tiny partitions only add task overhead, so
    the frame is coalesced to about ``rows_per_partition`` rows each (many partitions for big data).
    The rows are computed and kept in their own partitions first. Otherwise one task would run the joins
    and sorts of all partitions that it gathers, and hold their memory until it ends.
    """
    rows = df.select(*cols).persist()
    parts = max(1, -(-rows.count() // rows_per_partition))
    frame = rows.coalesce(parts).persist()
    frame.count()
    rows.unpersist()
    return frame


def gbt_regressor(loss: str = "absolute", max_iter: int = 30, depth: int = 4, rate: float = 0.1,
                  row_sample: float = 0.9, col_sample: str = "0.9", seed: int = 1,
                  label: str = "label", valid: str | None = None) -> GBTRegressor:
    """Boosted trees with absolute or squared loss; ``valid`` names a flag column for early stopping."""
    est = GBTRegressor(featuresCol="features", labelCol=label, predictionCol="prediction", lossType=loss,
                       maxIter=max_iter, maxDepth=depth, stepSize=rate, subsamplingRate=row_sample,
                       featureSubsetStrategy=col_sample, seed=seed)
    if valid:
        est = est.setValidationIndicatorCol(valid)
    return est


def linear_term(features: str, weights: list[float], intercept: float) -> Column:
    """``intercept`` plus the dot product of the vector column ``features`` with ``weights``."""
    x = vector_to_array(features)
    return F.aggregate(F.zip_with(x, F.array(*map(F.lit, weights)), lambda a, b: a * b), F.lit(intercept), lambda a, b: a + b)


def fit_tweedie(train: DataFrame, label: str, power: float, max_iter: int = 50, tol: float = 1e-9) -> tuple[list[float], float]:
    """Weights and intercept of a Tweedie regression with log link on the vector column ``features``, 1 < ``power`` < 2.

    The deviance is convex in the linear term. So each step solves the least squares problem that fits its curve, and is
    halved until the deviance falls: full steps can overshoot on heavy-tailed features, until every prediction vanishes.
    """
    y, old, new = F.col(label).cast("double"), F.col("_old"), F.col("_new")

    def loss(term: Column) -> Column:
        return y * F.exp((1 - power) * term) / (power - 1) + F.exp((2 - power) * term) / (2 - power)

    rows = train.select("features", y.alias(label))
    start = rows.agg(F.avg(label)).first()[0]
    weights, intercept = None, math.log(start) if start else 0.0
    solver = LinearRegression(labelCol="_target", weightCol="_weight", solver="normal", standardization=False, regParam=1e-6)
    for _ in range(max_iter):
        term = F.lit(intercept) if weights is None else linear_term("features", weights, intercept)
        at = rows.withColumn("_old", term)
        slope = F.exp((2 - power) * old) - y * F.exp((1 - power) * old)
        curve = (2 - power) * F.exp((2 - power) * old) + (power - 1) * y * F.exp((1 - power) * old)
        model = solver.fit(at.select("features", (old - slope / curve).alias("_target"), curve.alias("_weight")))
        aim, aim_intercept = [float(w) for w in model.coefficients], float(model.intercept)
        weights = weights or [0.0] * len(aim)
        steps = [0.5 ** i for i in range(30)]
        both = at.withColumn("_new", linear_term("features", aim, aim_intercept))
        now, *losses = both.agg(F.avg(loss(old)), *(F.avg(loss(old + s * (new - old))) for s in steps)).first()
        step, least = next(((s, v) for s, v in zip(steps, losses) if v < now), (0.0, now))
        weights = [a + step * (b - a) for a, b in zip(weights, aim)]
        intercept += step * (aim_intercept - intercept)
        if now - least <= tol * abs(now):
            break
    return weights, intercept


def predict(model: Model, df: DataFrame, out: str = "yhat") -> DataFrame:
    return model.transform(df).withColumnRenamed("prediction", out)


def probability_of_one(model: Model, df: DataFrame, out: str = "score") -> DataFrame:
    """Binary score from a classifier's probability vector."""
    p = model.transform(df)
    return p.withColumn(out, vector_to_array("probability")[1]).drop("probability", "rawPrediction", "prediction")


def cross_val_predict(estimator: Estimator, train: DataFrame, test: DataFrame | None, fold: str, k: int,
                      score: Callable[[Model, DataFrame], DataFrame], keep: list[str],
                      parallelism: int = 1) -> tuple[DataFrame, DataFrame | None, list[Model]]:
    """Out-of-fold predictions for every training row, and the fold-mean prediction for test rows.

    Each fold model trains on the other folds; fits may run as concurrent Spark jobs.
    Returns (oof rows with ``fold``, mean test predictions or None, the fitted models).
    """
    train = train.persist()

    def fit(i: int) -> Model:
        return estimator.fit(train.filter(F.col(fold) != i))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        models = list(pool.map(fit, range(k)))
    oof = None
    for i, m in enumerate(models):
        part = score(m, train.filter(F.col(fold) == i)).select(*keep, fold, "pred")
        oof = part if oof is None else oof.unionByName(part)
    mean_test = None
    if test is not None:
        parts = None
        for m in models:
            part = score(m, test).select(*keep, "pred")
            parts = part if parts is None else parts.unionByName(part)
        mean_test = parts.groupBy(*keep).agg(F.avg("pred").alias("pred"))
    return oof, mean_test, models


def report(spark: SparkSession, name: str, df: DataFrame, *inputs: object) -> DataFrame:
    """Store a small result table (scores, losses, trials) under the shared folder and log it."""
    path = write_table(df, dataset_path(spark, f"reports/{name}", *inputs))
    stored = spark.read.parquet(path)
    rows = stored.limit(50).collect()
    log.info("%s (%s): %s", name, path, [r.asDict() for r in rows])
    return stored


def importance_table(model: Model, features: list[str]) -> list[tuple[str, float]]:
    """Feature shares of total gain (MLlib normalises importances to sum to 1)."""
    imp = model.featureImportances.toArray()
    return [(f, float(v)) for f, v in zip(features, imp)]


def each_iteration_loss(model, df: DataFrame, loss: str) -> list[float]:
    """Validation loss after each boosting round."""
    return [float(x) for x in model.evaluateEachIteration(df, loss)]


def best_round(model: Model, valid: DataFrame, loss: str) -> int:
    """The earliest boosting round with the least validation loss; all rounds without validation rows."""
    if valid.isEmpty():
        return len(model.trees)
    losses = each_iteration_loss(model, valid, loss)
    return losses.index(min(losses)) + 1


def first_rounds(model: GBTRegressionModel, n: int) -> GBTRegressionModel:
    """The model after its first ``n`` boosting rounds: the one that a fit of so many rounds with the same seed gives."""
    gateway, old = SparkContext._gateway, model._java_obj
    trees = gateway.new_array(gateway.jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel, n)
    weights = gateway.new_array(gateway.jvm.double, n)
    for i in range(n):
        trees[i], weights[i] = old.trees()[i], old.treeWeights()[i]
    return model._copyValues(GBTRegressionModel(gateway.jvm.org.apache.spark.ml.regression.GBTRegressionModel(model.uid, trees, weights)))


def run_parallel(fns: Iterable[Callable[[], object]], parallelism: int = 4) -> list:
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(lambda f: f(), fns))
