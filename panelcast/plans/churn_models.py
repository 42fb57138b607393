"""Churn scoring: boosted classifiers over 5 folds, their average, a linear stack, a neural net, feature selection."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

import numpy as np
from pyspark.ml.classification import GBTClassifier, MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler
from pyspark.ml.regression import GBTRegressor, IsotonicRegression, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.numeric import clip
from panelcast.operators import metrics as K
from panelcast.operators import models as M
from panelcast.operators import splits as V
from panelcast.plans import churn as C
from panelcast.sources.store import complete_version, dataset_path, input_signature, materialize, new_version

MISSING = -1.0  # trees see missing features as this out-of-range value


def _sig(spark: SparkSession, folder: str) -> tuple:
    return input_signature(spark, f"{folder.rstrip('/')}/telecom_customers.parquet")


def _frames(spark: SparkSession, folder: str, k: int, seed: int):
    df = C.customers(spark, folder)
    feats = C.feature_names(df)
    folds = V.kfold(C.labelled(df).select(C.KEY), C.KEY, k, seed)
    # Vectors are made after the join: Spark takes them for far smaller than they are, and would send them whole to every task.
    train = M.compact(M.assemble(df.join(folds, C.KEY), feats, fill=MISSING), [C.KEY, "fold", C.LABEL, "features"])
    test = M.assemble(df.filter(F.col(C.LABEL).isNull()), feats, fill=MISSING).select(C.KEY, "features")
    return train, test


SETUPS = {
    "gbt_deep": lambda seed: GBTClassifier(labelCol="churned", maxDepth=5, stepSize=0.15, maxIter=15,
                                           subsamplingRate=0.75, featureSubsetStrategy="0.75", seed=seed),
    "gbt_shallow": lambda seed: GBTClassifier(labelCol="churned", maxDepth=3, stepSize=0.1, maxIter=20,
                                              subsamplingRate=0.8, seed=seed),
    "gbt_regress": lambda seed: GBTRegressor(labelCol="churned", maxDepth=4, stepSize=0.1, maxIter=15,
                                             lossType="squared", seed=seed),
}


def _scorer(name: str):
    if name == "gbt_regress":
        return lambda m, df: M.predict(m, df, "pred").withColumn("pred", clip(F.col("pred"), 0.0, 1.0))
    return lambda m, df: M.probability_of_one(m, df, "pred")


def all_scores(spark: SparkSession, folder: str, names: Iterable[str] = tuple(SETUPS), k: int = 5,
               seed: int = 0) -> dict[str, tuple[DataFrame, DataFrame]]:
    """(out-of-fold scores of labelled customers, fold-mean scores of unlabelled ones) by set-up; stored.

    Set-ups without stored scores fit as concurrent Spark jobs on one training frame, each running its folds concurrently too.
    """
    sig = _sig(spark, folder)
    paths = {n: [dataset_path(spark, f"{part}/{n}", sig, k, seed) for part in ("churn_oof", "churn_test")] for n in names}
    missing = [n for n in paths if not all(complete_version(spark, path) for path in paths[n])]
    if missing:
        train, test = _frames(spark, folder, k, seed)

        def fit(name: str) -> None:
            oof, mean_test, _ = M.cross_val_predict(SETUPS[name](seed + 1), train, test, "fold", k, _scorer(name), [C.KEY], parallelism=k)
            labelled = oof.join(train.select(C.KEY, C.LABEL), C.KEY)
            for path, scores in zip(paths[name], (labelled, mean_test)):
                materialize(spark, path, lambda: scores)

        M.run_parallel([lambda n=n: fit(n) for n in missing], len(missing))
        train.unpersist()
    return {n: tuple(spark.read.parquet(complete_version(spark, path)) for path in paths[n]) for n in paths}


def model_scores(spark: SparkSession, folder: str, name: str, k: int = 5, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """``all_scores`` of one set-up."""
    return all_scores(spark, folder, [name], k, seed)[name]


def _fold_auc(spark: SparkSession, folder: str, name: str, oof: DataFrame) -> DataFrame:
    auc = K.roc_auc(oof, C.LABEL, "pred", ["fold"])
    summary = K.fold_summary(auc, "auc", []).withColumn("model", F.lit(name))
    M.report(spark, f"churn_fold_auc_{name}", auc, _sig(spark, folder))
    M.report(spark, f"churn_fold_auc_summary_{name}", summary, _sig(spark, folder))
    return auc


def churn_fold_auc(spark: SparkSession, folder: str, k: int = 5, seed: int = 0) -> DataFrame:
    """Fold AUC of each boosted churn set-up, with the set-up's mean and population std over folds.

    Reads the stored out-of-fold scores (fitting them only when no complete version exists), so
    it costs one pass over the scores once ``churn_scores`` has run.
    """
    parts = None
    for name, (oof, _) in all_scores(spark, folder, k=k, seed=seed).items():
        auc = K.roc_auc(oof, C.LABEL, "pred", ["fold"]).withColumn("model", F.lit(name))
        parts = auc if parts is None else parts.unionByName(auc)
    summary = K.fold_summary(parts, "auc", ["model"]).drop("n_folds")
    return (parts.join(summary, "model")
            .select("model", F.col("fold").cast("int").alias("fold"), "auc", "mean_auc", "std_auc"))


def churn_oof_predictions(spark: SparkSession, folder: str, name: str = "gbt_deep", k: int = 5, seed: int = 0) -> DataFrame:
    """Out-of-fold scores for labelled customers and fold-mean scores for the rest, one boosted classifier."""
    oof, test = model_scores(spark, folder, name, k, seed)
    _fold_auc(spark, folder, name, oof)
    a = oof.select(C.KEY, F.lit(True).alias("is_oof"), F.col("fold").cast("int").alias("fold"), F.col("pred").alias("score"))
    b = test.select(C.KEY, F.lit(False).alias("is_oof"), F.lit(None).cast("int").alias("fold"), F.col("pred").alias("score"))
    return a.unionByName(b)


def churn_scores(spark: SparkSession, folder: str, k: int = 5, seed: int = 0) -> DataFrame:
    """Churn probability of unlabelled customers: equal mean of three boosted set-ups, each a 5-fold mean."""
    tests = None
    for name, (oof, test) in all_scores(spark, folder, k=k, seed=seed).items():
        _fold_auc(spark, folder, name, oof)
        t = test.select(C.KEY, F.col("pred").alias(name))
        tests = t if tests is None else tests.join(t, C.KEY)
    mean = sum((F.col(n) for n in SETUPS), F.lit(0.0)) / F.lit(float(len(SETUPS)))
    return tests.select(C.KEY, clip(mean, 0.0, 1.0).alias("churn_prob"))


def calibrate(scores: DataFrame, score: str, label: str, name: str) -> DataFrame:
    """Add ``name``, the never-falling function of ``score`` with the least squared error against the 0 or 1 ``label``.

    Rows without a label get the value between those of the labelled scores next to theirs, in proportion to the distance.
    Equal scores are counted before the fit, which then merges neighbours in all partitions at once.
    """
    known = scores.filter(F.col(label).isNotNull()).groupBy(score).agg(
        F.avg(F.col(label).cast("double")).alias("share"), F.count(F.lit(1)).cast("double").alias("size"))
    fit = IsotonicRegression(featuresCol=score, labelCol="share", weightCol="size", predictionCol=name).fit(known)
    return fit.transform(scores).withColumn(name, clip(F.col(name), 0.0, 1.0))


def calibrated_churn(spark: SparkSession, folder: str, k: int = 5, seed: int = 0) -> DataFrame:
    """Churn probabilities that match how often customers with such scores leave, so that expected losses can be added up.

    The score is the mean of the three boosted set-ups: out-of-fold for labelled customers, the folds' mean for all others.
    """
    fitted = all_scores(spark, folder, k=k, seed=seed)
    parts = reduce(DataFrame.unionByName, [part.select(C.KEY, "pred") for pair in fitted.values() for part in pair])
    mean = parts.groupBy(C.KEY).agg((F.aggregate(F.sort_array(F.collect_list("pred")), F.lit(0.0), lambda a, b: a + b) / len(SETUPS)).alias("score"))
    scores = C.customers(spark, folder).select(C.KEY, C.LABEL).join(mean, C.KEY)
    return calibrate(scores, "score", C.LABEL, "churn_prob").select(C.KEY, C.LABEL, "score", "churn_prob")


def churn_stacking(spark: SparkSession, folder: str, k: int = 5, seed: int = 0, fraction: float = 0.3) -> DataFrame:
    """Linear stack of the three models' out-of-fold scores, matched by customer id, clamped to [0, 1]."""
    oofs, tests = None, None
    for name, (oof, test) in all_scores(spark, folder, k=k, seed=seed).items():
        o = oof.select(C.KEY, C.LABEL, F.col("pred").alias(name))
        t = test.select(C.KEY, F.col("pred").alias(name))
        oofs = o if oofs is None else oofs.join(o.drop(C.LABEL), C.KEY)
        tests = t if tests is None else tests.join(t, C.KEY)
    split = V.holdout_split(oofs.select(C.KEY), C.KEY, fraction, True, seed)
    data = M.assemble(oofs.join(split, C.KEY), list(SETUPS))
    lr = LinearRegression(featuresCol="features", labelCol=C.LABEL, solver="normal")
    model = lr.fit(data.filter(~F.col("holdout")))
    hold = M.predict(model, data.filter("holdout")).withColumn("yhat", clip(F.col("yhat"), 0.0, 1.0))
    M.report(spark, "churn_stack_holdout_auc", K.roc_auc(hold, C.LABEL, "yhat", []), _sig(spark, folder))
    scored = M.predict(model, M.assemble(tests, list(SETUPS)))
    return scored.select(C.KEY, clip(F.col("yhat"), 0.0, 1.0).alias("churn_prob"))


def neural_churn(spark: SparkSession, folder: str, layers: tuple[int, ...] = (16, 8), max_iter: int = 100,
                 seed: int = 0, fraction: float = 0.3) -> DataFrame:
    """Feed-forward classifier on zero-filled standardised features; first 70% of labelled ids train."""
    df = C.customers(spark, folder)
    feats = C.feature_names(df)
    data = M.assemble(df, feats, out="raw")
    lab = V.holdout_split(C.labelled(df).select(C.KEY), C.KEY, fraction, shuffle=False)
    train_all = data.join(lab, C.KEY)
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(
        train_all.filter(~F.col("holdout")))
    mlp = MultilayerPerceptronClassifier(labelCol=C.LABEL, layers=[len(feats), *layers, 2], maxIter=max_iter, seed=seed)
    model = mlp.fit(scaler.transform(train_all.filter(~F.col("holdout"))))
    valid = M.probability_of_one(model, scaler.transform(train_all.filter("holdout")), "p")
    M.report(spark, "neural_churn_valid_auc", K.roc_auc(valid, C.LABEL, "p", []), _sig(spark, folder))
    test = M.probability_of_one(model, scaler.transform(data.filter(F.col(C.LABEL).isNull())), "churn_prob")
    return test.select(C.KEY, "churn_prob")


# ---------------------------------------------------------------- forward selection from fold Gram matrices

def fold_gram(df: DataFrame, feats: list[str], label: str, fold: str) -> dict[int, np.ndarray]:
    """Per fold, sums of outer products of [1, features, label], centred on their means: d x d numbers come back.

    Fits with an intercept don't depend on the centre, but without it large values would drown their changes.
    """
    cols = [*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in feats], F.col(label).cast("double")]
    means = df.agg(*[F.avg(c) for c in cols]).first()
    cols = [F.lit(1.0), *[c - F.lit(m or 0.0) for c, m in zip(cols, means)]]
    d = len(cols)
    sums = [F.sum(cols[i] * cols[j]).alias(f"g_{i}_{j}") for i in range(d) for j in range(i, d)]
    out = {}
    for row in df.groupBy(fold).agg(*sums).collect():
        g = np.zeros((d, d))
        for i in range(d):
            for j in range(i, d):
                g[i, j] = g[j, i] = row[f"g_{i}_{j}"]
        out[int(row[fold])] = g
    return out


def cv_r2(grams: dict[int, np.ndarray], chosen: list[int]) -> float:
    """Mean over folds of held-out R² of least squares with intercept on feature indices ``chosen``."""
    y = grams[next(iter(grams))].shape[0] - 1
    idx = [0, *[c + 1 for c in chosen]]
    total = sum(grams.values())
    scores = []
    for f, g in grams.items():
        tr = total - g
        beta = np.linalg.lstsq(tr[np.ix_(idx, idx)], tr[idx, y], rcond=None)[0]
        sse = g[y, y] - 2 * beta @ g[idx, y] + beta @ g[np.ix_(idx, idx)] @ beta
        n = g[0, 0]
        sst = g[y, y] - g[0, y] ** 2 / n if n > 0 else 0.0
        scores.append(1 - sse / sst if sst > 0 else np.nan)
    return float(np.nanmean(scores))


def forward_select(spark: SparkSession, folder: str, n: int = 55, k: int = 5, seed: int = 0) -> DataFrame:
    """Greedy forward selection of up to 55 churn features by 5-fold cross-validated R² of least squares."""
    df = C.labelled(C.customers(spark, folder))
    feats = sorted(C.feature_names(df))
    folds = V.kfold(df.select(C.KEY), C.KEY, k, seed)
    grams = fold_gram(df.join(folds, C.KEY), feats, C.LABEL, "fold")
    chosen, rows = [], []
    while len(chosen) < min(n, len(feats)):
        best = None
        for j, name in enumerate(feats):
            if j in chosen:
                continue
            s = cv_r2(grams, [*chosen, j])
            if best is None or s > best[0] + 1e-12:
                best = (s, j)
        chosen.append(best[1])
        rows.append((len(chosen), feats[best[1]], best[0]))
    return spark.createDataFrame(rows, "step int, feature string, cv_r2 double")
