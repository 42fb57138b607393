"""Model scores as aggregates: ROC AUC with ties, fold summaries and reconstruction loss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.sources.store import cut_lineage


def roc_auc(df: DataFrame, label: str, score: str, by: list[str], partitions: int | None = None) -> DataFrame:
    """Area under the ROC curve per group: P(score of a positive > score of a negative) + half the ties.

    Rows are first reduced to class counts per distinct score (map-side combined). The Mann-Whitney
    count needs, for each score, the negatives below it in its group. Groups may be huge (or a
    single group may be the whole table), so the distinct scores are range-partitioned on
    (group, score) and checkpointed; a running sum runs inside each (range partition, group)
    slice, and the totals of earlier slices of the same group are added as an offset. No task
    holds more than one range partition. NULL when a class or every score is absent.
    """
    spark = df.sparkSession
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    s = df.filter(F.col(score).isNotNull() & F.col(label).isNotNull())
    per = s.groupBy(*by, score).agg(F.count_if(F.col(label) == 1).alias("_pos"),
                                    F.count_if(F.col(label) == 0).alias("_neg"))
    ranged = cut_lineage(per.repartitionByRange(n, *by, score).withColumn("_part", F.spark_partition_id()))
    slices = ranged.groupBy(*by, "_part").agg(F.sum("_neg").alias("_slice_neg"))
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(*by, "_part", F.coalesce(F.sum("_slice_neg").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_part", *by).orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    per = (ranged.withColumn("_below", F.coalesce(F.sum("_neg").over(inside), F.lit(0)))
           .join(offsets, [*by, "_part"])
           .withColumn("_below", F.col("_below") + F.col("_offset")))
    agg = per.groupBy(*by).agg(F.sum(F.col("_pos") * (F.col("_below") + 0.5 * F.col("_neg"))).alias("_u"),
                               F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n"))
    auc = F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_u") / (F.col("_p") * F.col("_n")))
    scored = agg.select(*by, auc.alias("auc"))
    return df.select(*by).distinct().join(scored, by, "left") if by else scored


def fold_summary(df: DataFrame, score: str, by: list[str]) -> DataFrame:
    """Count, mean and population std of fold scores per group."""
    return df.groupBy(*by).agg(F.count(score).alias("n_folds"), F.avg(score).alias(f"mean_{score}"),
                               F.stddev_pop(score).alias(f"std_{score}"))


def reconstruction_loss(x: Column, x_hat: Column, mu: Column, log_var: Column, eps: float = 1e-12) -> Column:
    """Summed binary cross-entropy of ``x_hat`` against ``x`` plus ``-1/2 sum(1 + log_var - mu^2 - exp(log_var))``."""
    bce = F.aggregate(
        F.zip_with(x, x_hat, lambda a, b: -(a * F.log(F.greatest(b, F.lit(eps)))
                                           + (1 - a) * F.log(F.greatest(1 - b, F.lit(eps))))),
        F.lit(0.0), lambda s, v: s + v)
    kld = -0.5 * F.aggregate(F.zip_with(mu, log_var, lambda m, lv: 1 + lv - m * m - F.exp(lv)),
                             F.lit(0.0), lambda s, v: s + v)
    return bce + kld
