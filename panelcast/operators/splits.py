"""Reproducible data splits: seeded hash orders instead of random number generators.

A row's place in a split is decided by ``xxhash64(key, seed)``, so reruns, row order and
partitioning never change it. Balanced splits rank rows in that hash order, positions come from
``row_index`` rather than a single-partition window.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.operators.indexing import row_index


def seeded_hash(keys: list[str], seed: int) -> Column:
    return F.xxhash64(*[F.col(k) for k in keys], F.lit(int(seed)))


def kfold(df: DataFrame, key: str, k: int = 5, seed: int = 0, name: str = "fold") -> DataFrame:
    """Shuffled folds of equal size (within one row): rank in seeded hash order, modulo ``k``."""
    ranked = row_index(df.withColumn("_h", seeded_hash([key], seed)), ["_h", key], "_r")
    return ranked.withColumn(name, F.pmod(F.col("_r"), F.lit(k)).cast("int")).drop("_h", "_r")


def holdout_split(df: DataFrame, key: str, fraction: float = 0.3, shuffle: bool = True, seed: int = 0,
                  name: str = "holdout") -> DataFrame:
    """Hold out ``ceil(fraction * n)`` rows: the last ones in seeded hash order, or in ``key`` order."""
    n = df.count()
    cut = n - math.ceil(fraction * n)
    order = ["_h", key] if shuffle else [key]
    base = df.withColumn("_h", seeded_hash([key], seed)) if shuffle else df
    ranked = row_index(base, order, "_r")
    return ranked.withColumn(name, F.col("_r") >= cut).drop("_r", *(["_h"] if shuffle else []))


def modulo_split(df: DataFrame, key: str, every: int = 10, name: str = "holdout") -> DataFrame:
    """Positions 0, every, 2*every, ... in ``key`` order are held out; adds ``position``."""
    ranked = row_index(df, [key], "position")
    return ranked.withColumn(name, F.pmod(F.col("position"), F.lit(every)) == 0)
