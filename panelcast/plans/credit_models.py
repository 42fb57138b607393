"""Credit score regression: holdout model choice, a saved and reloaded model, and batch scoring."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import predict_batch_udf
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators import models as M
from panelcast.operators import splits as V
from panelcast.plans import credit as R
from panelcast.sources.files import write_csv
from panelcast.sources.store import dataset_path, input_signature, new_version
from panelcast.sources.tables import CREDIT_FEATURES


def _sig(spark: SparkSession, folder: str) -> tuple:
    return input_signature(spark, f"{folder.rstrip('/')}/credit_applicants.parquet")


CANDIDATES = {
    "linear": lambda: LinearRegression(featuresCol="features", labelCol=R.LABEL, regParam=0.01),
    "boosted": lambda: GBTRegressor(featuresCol="features", labelCol=R.LABEL, lossType="squared", maxIter=20,
                                    maxDepth=4, seed=1),
    "forest": lambda: RandomForestRegressor(featuresCol="features", labelCol=R.LABEL, numTrees=30, maxDepth=8, seed=1),
}


def credit_scores(spark: SparkSession, folder: str, every: int = 10) -> DataFrame:
    """Scores of unlabelled applicants from the candidate regressor with least holdout squared error.

    Positions 0, 10, 20, ... of labelled applicants in id order are the holdout; x017-x048 are
    standardised with the other training rows' statistics. The winning pipeline is saved, reloaded
    and used for scoring; holdout MAE, MSE and R² are reported and the scores written as CSV.
    """
    sig = _sig(spark, folder)
    raw = R.applicants(spark, folder)
    split = V.modulo_split(raw.filter(F.col(R.LABEL).isNotNull()).select(R.KEY), R.KEY, every)
    marked = raw.join(split.select(R.KEY, "holdout"), R.KEY, "left")
    train_flag = F.col(R.LABEL).isNotNull() & ~F.coalesce(F.col("holdout"), F.lit(False))
    std = R.standardized(marked, train=train_flag).join(split.select(R.KEY, "holdout"), R.KEY, "left")
    lab = std.filter(F.col(R.LABEL).isNotNull())
    train = M.compact(lab.filter(~F.col("holdout")), [*CREDIT_FEATURES, R.LABEL])
    hold = lab.filter("holdout")
    fitted = {}
    for name, make in CANDIDATES.items():
        pipe = Pipeline(stages=[VectorAssembler(inputCols=CREDIT_FEATURES, outputCol="features"), make()])
        fitted[name] = pipe.fit(train)
    metrics = []
    for name, model in fitted.items():
        p = model.transform(hold)
        err = F.col("prediction") - F.col(R.LABEL)
        m = p.agg(F.avg(F.abs(err)).alias("mae"), F.avg(err * err).alias("mse"),
                  F.var_pop(R.LABEL).alias("v")).first()
        r2 = 1 - m["mse"] / m["v"] if m["v"] else None
        metrics.append((name, m["mae"], m["mse"], r2))
    M.report(spark, "credit_holdout_metrics", spark.createDataFrame(metrics, "model string, mae double, mse double, r2 double"), sig)
    best = min(metrics, key=lambda r: (r[2], r[0]))[0]
    path = new_version(dataset_path(spark, "credit_model", sig))
    fitted[best].write().save(path)
    model = PipelineModel.load(path)
    scored = model.transform(std.filter(F.col(R.LABEL).isNull())).select(R.KEY, F.col("prediction").alias("score"))
    write_csv(scored, new_version(dataset_path(spark, "credit_scores_csv", sig)))
    return scored


def linear_predict_fn(weights: np.ndarray, intercept: float):
    """A batch predictor for ``predict_batch_udf`` from fixed linear weights."""
    def make():
        w = np.asarray(weights, dtype=np.float64)

        def predict(x: np.ndarray) -> np.ndarray:
            return x.reshape(-1, w.shape[0]) @ w + intercept
        return predict
    return make


def score_batches(spark: SparkSession, folder: str, batch_size: int = 256, make_predict_fn=None) -> DataFrame:
    """Run a trained credit model over every applicant in Arrow batches; one prediction per applicant.

    ``make_predict_fn`` supplies the model (a function returning a numpy batch predictor); by
    default a linear model is fitted on the standardised training rows and its weights used.
    Results do not depend on the batch size or partitioning, since each row is scored alone.
    """
    std = R.standardized(R.applicants(spark, folder))
    vec = std.select(R.KEY, F.array(*[F.col(c) for c in CREDIT_FEATURES]).alias("x"), R.LABEL)
    if make_predict_fn is None:
        data = VectorAssembler(inputCols=CREDIT_FEATURES, outputCol="features").transform(
            std.filter(F.col(R.LABEL).isNotNull()))
        lr = LinearRegression(featuresCol="features", labelCol=R.LABEL, regParam=0.01).fit(data)
        make_predict_fn = linear_predict_fn(lr.coefficients.toArray(), float(lr.intercept))
    udf = predict_batch_udf(make_predict_fn, return_type=T.DoubleType(), batch_size=batch_size,
                            input_tensor_shapes=[[len(CREDIT_FEATURES)]])
    return vec.select(R.KEY, udf(F.col("x")).alias("prediction"))
