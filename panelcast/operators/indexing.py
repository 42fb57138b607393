"""Global row positions without sorting the whole table into one partition.

Rows are range-partitioned on the order columns, the partitioned table is checkpointed so that
the range boundaries stay fixed, each partition is counted, and a row's position is its partition
offset plus its rank inside the sorted partition. Only one count per partition reaches the driver,
and no second shuffle is needed.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.sources.store import cut_lineage


def row_index(df: DataFrame, order_by: list[Column | str], name: str = "position",
              partitions: int | None = None) -> DataFrame:
    """Add ``name``: the row's 0-based position in ``order_by`` order (which must be total)."""
    spark = df.sparkSession
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranged = cut_lineage(
        df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_inpart", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
    )
    counts = dict(ranged.groupBy("_part").count().collect())
    parts = sorted(counts)
    starts = [0, *accumulate(counts[p] for p in parts)][:-1]
    offsets = spark.createDataFrame([(int(p), int(s)) for p, s in zip(parts, starts)], "_part int, _offset long")
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_inpart"))
            .drop("_part", "_offset", "_inpart"))
