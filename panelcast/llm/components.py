"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.sources.store import cut_lineage


def join_one(rows: DataFrame, named: DataFrame, key: str) -> DataFrame:
    """Join rows with the one row that ``named`` has for each key.

    ``named`` comes out of a grouping by the key. Dealing it out first lets Spark shuffle both sides for the
    join, and so split a key that very many rows have.
    """
    return rows.join(named.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))), key)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the least node that it is connected to.

    Every step first hangs the greater neighbours of a node on its least neighbour, then the smaller ones,
    until the links are stars around the least nodes. The number of steps grows with the logarithm
    of the longest path. Each step is checkpointed; only its size and a checksum reach the driver program.
    """
    pair = lambda a, b: (F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    links = cut_lineage(links.where("a != b").select(*pair(F.col("a"), F.col("b"))).distinct())
    seen = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = now
        both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
            links.select(F.col("b").alias("node"), F.col("a").alias("other")))
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        large = join_one(both, least, "node").where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        least = large.groupBy("node").agg(F.min("other").alias("least"))
        small = join_one(large, least, "node").select(F.explode(F.array(
            F.struct(F.col("node").alias("a"), F.col("least").alias("b")),
            F.struct(F.col("other").alias("a"), F.col("least").alias("b")))).alias("link")).select("link.*")
        links = cut_lineage(small.where("a != b").distinct())
