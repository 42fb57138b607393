"""Telecom churn: profiling, folds, per-feature AUC and class counts.

``churned`` is 0 or 1 on training rows and NULL on the rows to score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import aggregates as A
from panelcast.operators import metrics as K
from panelcast.operators import splits as V
from panelcast.sources.tables import read_table

KEY, LABEL = "customer_id", "churned"
CODED = ["contract_type", "payment_code", "gender", "is_vip", "family_lines", "complaints", "arrears_months"]


def customers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "telecom_customers")


def feature_names(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in (KEY, LABEL)]


def labelled(df: DataFrame) -> DataFrame:
    return df.filter(F.col(LABEL).isNotNull())


def kfold_customers(spark: SparkSession, folder: str, k: int = 5, seed: int = 0) -> DataFrame:
    """Labelled customers in 5 equal shuffled folds, reproducible for a seed."""
    return V.kfold(labelled(customers(spark, folder)).select(KEY), KEY, k, seed).select(KEY, "fold")


def roc_auc_features(spark: SparkSession, folder: str, k: int = 5, seed: int = 0) -> DataFrame:
    """AUC of each numeric feature used as a score, per fold of the 5-fold split."""
    df = labelled(customers(spark, folder))
    feats = feature_names(df)
    folds = V.kfold(df.select(KEY), KEY, k, seed)
    longf = (df.join(folds, KEY)
             .select(KEY, "fold", LABEL, *[F.col(c).cast("double").alias(c) for c in feats])
             .unpivot([KEY, "fold", LABEL], feats, "feature", "value"))
    return K.roc_auc(longf, LABEL, "value", ["feature", "fold"]).select("feature", "fold", "auc")


def fold_summary(spark: SparkSession, folder: str, k: int = 5, seed: int = 0) -> DataFrame:
    """Mean and population std of the fold AUCs per feature."""
    return K.fold_summary(roc_auc_features(spark, folder, k, seed), "auc", ["feature"])


def churn_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per coded feature, value and churn class among labelled rows."""
    return A.class_counts(labelled(customers(spark, folder)), CODED, LABEL)


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing cells per column of the churn table and for the whole table."""
    return A.null_counts(customers(spark, folder))


def holdout_split(spark: SparkSession, folder: str, fraction: float = 0.3, shuffle: bool = True,
                  seed: int = 0) -> DataFrame:
    """Labelled customers split 70/30, shuffled by seed or the last 30% in id order."""
    return V.holdout_split(labelled(customers(spark, folder)).select(KEY), KEY, fraction, shuffle, seed).select(
        KEY, "holdout")


# ---------------------------------------------------------------- reference SQL (DuckDB), used by the tests

CHURN_CLASS_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {c}::VARCHAR AS value, churned, count(*) AS n FROM telecom_customers "
    f"WHERE churned IS NOT NULL GROUP BY {c}, churned" for c in CODED)

_CHURN_COLUMNS = ["customer_id", "churned", "tenure_months", "contract_type", "payment_code", "monthly_fee",
                  "total_fee", "local_calls", "long_calls", "data_mb", "sms_count", "complaints", "arrears_months",
                  "age", "gender", "is_vip", "family_lines"]
_FLOATS = {"monthly_fee", "total_fee", "local_calls", "long_calls", "data_mb", "sms_count"}


def _null_counts_sql() -> str:
    def missing(c):
        return f"({c} IS NULL OR lower({c}::VARCHAR) IN ('nan', '-nan'))" if c in _FLOATS else f"{c} IS NULL"
    parts = [f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {missing(c)}) AS nulls, count(*) AS rows "
             f"FROM telecom_customers" for c in _CHURN_COLUMNS]
    return f"""WITH per AS ({' UNION ALL '.join(parts)})
SELECT "column", nulls, rows, nulls / rows AS share FROM per
UNION ALL
SELECT '*', sum(nulls)::BIGINT, max(rows), sum(nulls) / (max(rows) * {len(_CHURN_COLUMNS)}) FROM per"""


NULL_COUNTS_SQL = _null_counts_sql()
