"""Checks before scoring: whether the rows to score look like those that the models learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.aggregates import distribution_shift
from panelcast.plans import churn, credit


def scoring_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Missing shares and distance between labelled rows and rows to score, for every churn and credit feature."""
    customers, applicants = churn.customers(spark, folder), credit.applicants(spark, folder)
    shifts = [("telecom_customers", distribution_shift(customers, churn.LABEL, churn.feature_names(customers))),
              ("credit_applicants", distribution_shift(applicants, credit.LABEL, credit.CREDIT_FEATURES))]
    first, second = (shift.select(F.lit(name).alias("source"), "feature", "labelled_nulls", "scoring_nulls", "distance") for name, shift in shifts)
    return first.unionByName(second)
