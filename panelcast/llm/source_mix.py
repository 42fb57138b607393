"""Mix sources to target weights: how often to take each document so that every source fills its budget.

Sources share a budget of words by weight, none above a multiple of its own size. A source
that needs r times its words takes every document floor(r) times and some documents once more: those
whose hash lies below a threshold. The threshold is found from histograms of words per
(source, hash bucket); only the bucket that the budget ends in is split further, until one hash
value is left. No rows are sorted, and a source of any size is spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.texts import WORD
from panelcast.sources.store import cut_lineage
from panelcast.sources.tables import read_table

#: The 60 hash bits are read in steps, so that a source has at most 1,024 sums in each.
STEP_BITS, STEPS = 10, 6


def word_count(text: Column) -> Column:
    """Words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Add ``target``, the words to take, to rows (source_key, source_size), one for each source.

    Weights repeat over the sources in key order. The budget is ``share`` times all words. A source
    that would get more than ``most`` times its size gets just that, and the others share the rest
    by weight. Ordered by the ratio of cap and weight, the capped sources come first, so one
    running sum finds the level of all others. The windows order one row per source.
    """
    cap = most * F.col("source_size")
    weighed = sizes.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (
        (F.row_number().over(Window.orderBy("source_key")) - 1) % len(weights) + 1).cast("int")))
    order = Window.orderBy("ratio", "source_key")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = lambda c: F.coalesce(F.sum(c).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (share * F.sum("source_size").over(whole) - before(cap)) / (F.sum("weight").over(whole) - before(F.col("weight")))
    leveled = weighed.withColumn("ratio", cap / F.col("weight")).withColumn("level", level)
    common = F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "level"))).over(whole)["level"]
    return leveled.select("source_key", "source_size", F.least(cap, F.coalesce(common * F.col("weight"), cap)).alias("target"))


def hash_thresholds(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source the hash below which its rows fill ``budget``.

    ``rows`` has (source_key, size, hash), ``budgets`` (source_key, budget, ...), whose other columns stay.
    Each step sums words by the next hash bits inside the bucket where the budget ends. The last
    bucket is a single hash value, taken if that brings the source nearer to its budget.
    """
    others = [c for c in budgets.columns if c not in ("source_key", "budget")]
    state = budgets.select("source_key", F.struct(*others).alias("kept"), F.col("budget").cast("double").alias("left"),
                           F.lit(0).cast("long").alias("bucket"), F.lit(0).cast("long").alias("words"))
    for step in range(1, STEPS + 1):
        shift = STEP_BITS * (STEPS - step)
        keyed = rows.select("source_key", "size", F.shiftright("hash", shift).alias("next"),
                            F.shiftright("hash", shift + STEP_BITS).alias("bucket"))
        sums = keyed.join(state.drop("words"), ["source_key", "bucket"]).groupBy("source_key", "kept", "left", "next").agg(F.sum("size").alias("words"))
        run = F.sum("words").over(Window.partitionBy("source_key").orderBy("next")) - F.col("words")
        state = (sums.withColumn("before", run).where(F.col("before") <= F.col("left"))
                 .groupBy("source_key", "kept").agg(F.max(F.struct("next", "words", F.expr("left - before").alias("left"))).alias("end"))
                 .select("source_key", "kept", "end.left", F.col("end.next").alias("bucket"), "end.words"))
    taken = (2 * F.col("left") >= F.col("words")).cast("long")
    return state.select("source_key", "kept.*", (F.col("bucket") + taken).alias("threshold"))


def mix_sources(rows: DataFrame, identity: str = "doc_id", weights: tuple[int, ...] = (5, 2, 1),
                share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add source_size, target and copies (how often the mix takes the row) to rows with source and size.

    ``size`` counts a row's words. Which rows are taken once more depends on the hash of
    ``identity``, so reruns agree; rows that share an identity are taken together. NULL is a source
    of its own, ordered last. Input columns with the names of the new ones are replaced.
    """
    new = ("source_size", "target", "copies")
    key = F.when(F.col("source").isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), "source"))
    digest = F.xxhash64(F.col(identity).cast("string")).bitwiseAND(F.lit((1 << STEP_BITS * STEPS) - 1))
    narrow = cut_lineage(rows.select(key.alias("source_key"), "size", digest.alias("hash")))
    sizes = narrow.groupBy("source_key").agg(F.sum("size").cast("double").alias("source_size"))
    times = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0.0)), F.lit(0.0))
    budgets = (source_targets(sizes, weights, share, most).withColumn("full", F.floor(times))
               .withColumn("budget", F.col("target") - F.col("full") * F.col("source_size")))
    plan = cut_lineage(hash_thresholds(narrow, budgets))
    row = F.struct(*(F.col(f"`{c}`") for c in rows.columns if c not in new)).alias("row")
    joined = rows.select(row, key.alias("source_key"), digest.alias("hash")).join(plan, "source_key")
    return joined.select("row.*", F.col("source_size").cast("long"), "target",
                         (F.col("full") + (F.col("hash") < F.col("threshold")).cast("long")).alias("copies"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of 150% of the corpus takes, with weights 5, 2 and 1."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
