"""Credit scoring table: feature matrix, zero fill and standardisation, holdout and profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import aggregates as A
from panelcast.operators import splits as V
from panelcast.sources.tables import CREDIT_FEATURES, read_table

KEY, LABEL = "applicant_id", "score"
UNSCALED = CREDIT_FEATURES[:16]
SCALED = CREDIT_FEATURES[16:]


def applicants(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "credit_applicants")


def credit_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """One 48-element feature list (NULL as 0, column order) and the label per applicant."""
    df = applicants(spark, folder)
    feats = F.array(*[F.coalesce(F.col(c), F.lit(0.0)) for c in CREDIT_FEATURES])
    return df.select(KEY, feats.alias("features"), F.col(LABEL).alias("label"))


def standardized(df: DataFrame, train: F.Column | None = None) -> DataFrame:
    """Zero-fill all features and z-score x017..x048 with the mean and sample std of training rows.

    The 64 statistics come back to the driver as one row (model-sized) and are applied as literals,
    so scoring rows never join against them.
    """
    filled = df.na.fill(0.0, CREDIT_FEATURES)
    train = F.col(LABEL).isNotNull() if train is None else train
    stats = filled.filter(train).agg(*[F.avg(c).alias(f"m_{c}") for c in SCALED],
                                     *[F.stddev_samp(c).alias(f"s_{c}") for c in SCALED]).first()
    out = []
    for c in CREDIT_FEATURES:
        if c in SCALED:
            m, s = stats[f"m_{c}"], stats[f"s_{c}"]
            if m is None or s is None or s == 0:
                out.append(F.lit(0.0).alias(c))
            else:
                out.append(((F.col(c) - F.lit(m)) / F.lit(s)).alias(c))
        else:
            out.append(F.col(c))
    return filled.select(KEY, *out, LABEL)


def standardize_credit(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-filled features with x017..x048 standardised by training-row statistics."""
    return standardized(applicants(spark, folder))


def modulo_holdout(spark: SparkSession, folder: str, every: int = 10) -> DataFrame:
    """Every tenth labelled applicant in id order is held out."""
    lab = applicants(spark, folder).filter(F.col(LABEL).isNotNull()).select(KEY)
    return V.modulo_split(lab, KEY, every).select(KEY, "position", "holdout")


def describe_credit(spark: SparkSession, folder: str) -> DataFrame:
    """Type, count, mean, sample std, min, exact quartiles and max of every credit column."""
    df = applicants(spark, folder)
    return A.describe(df, [*CREDIT_FEATURES, LABEL])


# ---------------------------------------------------------------- reference SQL (DuckDB), used by the tests

CREDIT_FEATURE_MATRIX_SQL = (
    "SELECT applicant_id, [" + ", ".join(f"coalesce({c}, 0.0)" for c in CREDIT_FEATURES)
    + "] AS features, score AS label FROM credit_applicants")


def _standardize_sql() -> str:
    stats = ", ".join(f"avg(coalesce({c}, 0.0)) AS m_{c}, stddev_samp(coalesce({c}, 0.0)) AS s_{c}" for c in SCALED)
    cols = [f"coalesce({c}, 0.0) AS {c}" for c in UNSCALED]
    cols += [f"CASE WHEN s_{c} IS NULL OR s_{c} = 0 THEN 0.0 ELSE (coalesce({c}, 0.0) - m_{c}) / s_{c} END AS {c}"
             for c in SCALED]
    return f"""WITH st AS (SELECT {stats} FROM credit_applicants WHERE score IS NOT NULL)
SELECT applicant_id, {', '.join(cols)}, score FROM credit_applicants, st"""


STANDARDIZE_CREDIT_SQL = _standardize_sql()

MODULO_HOLDOUT_SQL = """
SELECT applicant_id, position, position % 10 = 0 AS holdout
FROM (SELECT applicant_id, (row_number() OVER (ORDER BY applicant_id) - 1)::BIGINT AS position
      FROM credit_applicants WHERE score IS NOT NULL)
"""

DESCRIBE_CREDIT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, 'double' AS dtype, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"min({c}) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, max({c}) AS max FROM credit_applicants" for c in [*CREDIT_FEATURES, LABEL])
