"""Neural-network study scores computed as Spark aggregates over array columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.metrics import reconstruction_loss


def reconstruction_losses(df: DataFrame, key: str, x: str, x_hat: str, mu: str, log_var: str) -> DataFrame:
    """Per-row variational autoencoder loss (binary cross-entropy plus latent divergence), and a total row.

    The total row has a NULL key; it is one global aggregate, not a window over the table.
    """
    zero = F.array().cast("array<double>")
    per = df.select(key,
                    reconstruction_loss(F.col(x), F.col(x_hat), zero, zero).alias("bce"),
                    (reconstruction_loss(zero, zero, F.col(mu), F.col(log_var))).alias("kld"))
    per = per.withColumn("loss", F.col("bce") + F.col("kld"))
    total = per.agg(F.sum("bce").alias("bce"), F.sum("kld").alias("kld"), F.sum("loss").alias("loss")).select(
        F.lit(None).cast(df.schema[key].dataType).alias(key), "bce", "kld", "loss")
    return per.unionByName(total)
