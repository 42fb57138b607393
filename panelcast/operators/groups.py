"""Join statistics of groups back to their rows, also where one group holds a large share of them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Group tables of at most this many rows are sent whole to every task.
SMALL = 200_000
#: Rows of one group that a single task should join at most.
PER_TASK = 2_000_000


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], spread: list[str], how: str = "left",
                small: int = SMALL, per_task: int = PER_TASK) -> DataFrame:
    """Join ``groups``, one row per group, to ``rows`` without gathering a large group in one task.

    The groups are counted first. Few of them are broadcast, so ``rows`` stay where they are. Otherwise both sides are
    shuffled, and groups of more than ``per_task`` rows are dealt over several tasks by a hash of the columns ``spread``,
    with a copy of the group's row for each. Rows with a NULL key have no group and are dealt in the same way.
    """
    if groups.select(*keys).limit(small + 1).count() <= small:
        return rows.join(F.broadcast(groups), keys, how)
    # At most one row per ``per_task`` input rows, and so always a small table.
    large = F.broadcast(rows.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / per_task).alias("_shares")).filter(F.col("_shares") > 1))
    no_group = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    shares = F.when(no_group, F.lit(1024)).otherwise(F.coalesce("_shares", F.lit(1)))
    dealt = rows.join(large, keys, "left").withColumn("_share", F.pmod(F.xxhash64(*spread), shares)).drop("_shares")
    copies = groups.join(large, keys, "left").withColumn("_share", F.explode(F.sequence(F.lit(0), F.coalesce("_shares", F.lit(1)) - 1))).drop("_shares")
    return dealt.join(copies, [*keys, "_share"], how).drop("_share")
