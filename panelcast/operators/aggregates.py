"""Aggregates that stay distributed when a single group is huge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.numeric import nan_to_null
from panelcast.sources.store import cut_lineage


def running_totals(counts: DataFrame, groups: list[str], value: str, columns: list[str]) -> DataFrame:
    """Add ``{c}_upto``, the sum of c over the group's values up to this one, and ``{c}_all`` for each c of ``columns``.

    ``counts`` has one row per (group, value); rows with a NULL group are left out. The rows are
    range-partitioned into slices. A running sum inside each slice is raised by the sums of the group's
    earlier slices, so a group of any size is spread over many tasks.
    """
    sliced = cut_lineage(counts.repartitionByRange(*groups, value).withColumn("_slice", F.spark_partition_id()))
    keys = [*groups, "_slice"]
    whole, upto = Window.partitionBy(*groups), Window.partitionBy(*groups).orderBy("_slice")
    sums = sliced.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in columns])
    slices = sums.select(*keys, *[F.sum(c).over(whole).alias(f"{c}_all") for c in columns],
                         *[(F.sum(c).over(upto) - F.col(c)).alias(f"{c}_before") for c in columns])
    inside = Window.partitionBy(*keys).orderBy(value)
    placed = sliced.withColumns({f"{c}_upto": F.sum(c).over(inside) for c in columns}).join(slices, keys)
    return placed.withColumns({f"{c}_upto": F.col(f"{c}_upto") + F.col(f"{c}_before") for c in columns}).drop(
        "_slice", *[f"{c}_before" for c in columns])


def exact_quantiles(df: DataFrame, groups: list[str], value: str, probs: list[float],
                    names: list[str] | None = None) -> DataFrame:
    """Exact linearly interpolated quantiles of ``value`` per group, one row per group with values.

    Spark's ``percentile`` keeps each group's values in the task that finishes the group, so one
    hot group would land on one executor. Here rows are first reduced to counts per (group, value),
    so a value that most rows share is one row. Running counts give the positions that a value fills, and the order
    statistics ``floor`` and ``ceil`` of ``p * (n - 1)`` are picked in one aggregation. Without groups, a
    table without values gives one row of NULLs.
    """
    names = names or [f"q{round(p * 100)}" for p in probs]
    counts = df.filter(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))
    placed = running_totals(counts, groups, value, ["_n"])

    def at(position: Column) -> Column:
        return F.max(F.when((position < F.col("_n_upto")) & (position >= F.col("_n_upto") - F.col("_n")), F.col(value)))

    def quantile(p: float) -> Column:
        exact = F.lit(float(p)) * (F.col("_n_all") - 1)
        low, high = at(F.floor(exact)), at(F.ceil(exact))
        return low + (high - low) * F.max(exact - F.floor(exact))

    return placed.groupBy(*groups).agg(*[quantile(p).alias(n) for p, n in zip(probs, names)])


def distribution_shift(df: DataFrame, label: str, features: list[str]) -> DataFrame:
    """Compare rows with a ``label`` and rows without one: (feature, labelled_nulls, scoring_nulls, distance).

    ``distance`` is the greatest difference between the two groups' shares of values up to any value (the
    Kolmogorov-Smirnov statistic), NULL when a group has no value. NaN counts as NULL.
    """
    cells = df.select(F.col(label).isNotNull().alias("_known"), *[nan_to_null(F.col(c).cast("double")).alias(c) for c in features])
    counts = cells.unpivot(["_known"], features, "feature", "value").groupBy("feature", "value").agg(
        F.count_if("_known").alias("labelled"), F.count_if(~F.col("_known")).alias("scoring"))
    counts = cut_lineage(counts)

    def null_share(c: str) -> Column:
        return F.try_divide(F.sum(F.when(F.col("value").isNull(), F.col(c)).otherwise(0)), F.sum(c))

    nulls = counts.groupBy("feature").agg(null_share("labelled").alias("labelled_nulls"), null_share("scoring").alias("scoring_nulls"))
    running = running_totals(counts.filter(F.col("value").isNotNull()), ["feature"], "value", ["labelled", "scoring"])
    known, new = (F.try_divide(F.col(f"{c}_upto"), F.col(f"{c}_all")) for c in ("labelled", "scoring"))
    return nulls.join(running.groupBy("feature").agg(F.max(F.abs(known - new)).alias("distance")), "feature", "left")


def null_counts(df: DataFrame) -> DataFrame:
    """Missing cells (NULL, or NaN in floating columns) per column and for the whole table ('*'), in one pass."""
    float_cols = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    def missing(c):
        m = F.col(c).isNull()
        return m | F.isnan(F.col(c)) if c in float_cols else m
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(missing(c)).alias(c) for c in df.columns])
    longf = agg.unpivot(["_rows"], df.columns, "column", "nulls")
    per = longf.select("column", F.col("nulls").cast("long").alias("nulls"), F.col("_rows").alias("rows"),
                       F.try_divide(F.col("nulls"), F.col("_rows")).alias("share"))
    total = longf.groupBy("_rows").agg(F.sum("nulls").alias("nulls")).select(
        F.lit("*").alias("column"), F.col("nulls").cast("long").alias("nulls"), F.col("_rows").alias("rows"),
        F.try_divide(F.col("nulls"), F.col("_rows") * F.lit(len(df.columns))).alias("share"))
    return per.unionByName(total)


def class_counts(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """Rows per (feature, value as text, class): the table behind count plots."""
    longf = df.select(label, *[F.col(c).cast("string").alias(c) for c in features]).unpivot(
        [label], features, "feature", "value")
    return longf.groupBy("feature", "value", label).agg(F.count(F.lit(1)).alias("n"))


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """Type, non-NULL count, mean, sample std, min, exact quartiles and max per column."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    longf = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot([], cols, "column", "v")
    basic = longf.groupBy("column").agg(F.count("v").alias("count"), F.avg("v").alias("mean"),
                                        F.stddev_samp("v").alias("std"), F.min("v").alias("min"),
                                        F.max("v").alias("max"))
    q = exact_quantiles(longf, ["column"], "v", [0.25, 0.5, 0.75], ["q25", "q50", "q75"])
    dtype = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(types[c]))])
    return (basic.join(q, "column", "left")
            .select("column", dtype[F.col("column")].alias("dtype"), "count", "mean", "std", "min", "q25", "q50",
                    "q75", "max"))
