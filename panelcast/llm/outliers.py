"""Reject documents whose statistics are far from those of their language and source.

Every document becomes a vector of transformed statistics. For each (language, source) the centre and
covariance of the core of its documents are estimated by minimum covariance determinant:
each step keeps the three quarters of a group with the least Mahalanobis distance and estimates again. One start
are the moments of the group, the other those of the whole table; the smaller determinant wins. A
document is rejected when its distance exceeds a chi-squared bound. A step sums moments by (group,
distance bucket) in one pass, so no task holds a whole group or sorts its distances.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.texts import WORD, words_of
from panelcast.sources.store import cut_lineage
from panelcast.sources.tables import read_table

SYMBOLS, WINDOW = "[#*$%&|<>]", 8


#: Typical spread of each transformed statistic in clean prose. It is added to every estimate, since most groups
#: have no symbols or repeats at all and would otherwise reject the first document with one. Symbols have the
#: least: prose has a few of them at most, table debris one for every two or three words.
SPREAD = {"length": 0.12, "symbols": 0.1, "duplicates": 0.3, "repeats": 0.3, "capitals": 0.3, "marks": 0.3}
CORE, STEPS = 0.75, 5
#: Makes the covariance of the nearest three quarters of normal data in six dimensions that of all.
CONSISTENCY = 1.36
#: Chi-squared with six degrees of freedom exceeds this once in ten thousand.
BOUND = 27.86
#: Documents of the whole table that each group is mixed with, so that small groups have an estimate too.
PRIOR = 50.0


def _next_to(hashes: str, step: int) -> Column:
    """Hash every element together with the one ``step`` behind it, which doubles the words it stands for."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))


def _repeated(ordered: str) -> Column:
    """Words in windows that occur twice or more: the union of [i, i + 8) over the repeated starts i."""
    same = lambda k, x: F.coalesce(F.get(ordered, k)["hash"] == x["hash"], F.lit(False))
    starts = F.sort_array(F.transform(F.filter(ordered, lambda x, k: same(k - 1, x) | same(k + 1, x)), lambda x: x["at"]))
    return F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda s, at: F.struct(
        (s["n"] + WINDOW - F.greatest(F.lit(0), s["end"] - at)).alias("n"), (at + WINDOW).alias("end")))["n"]


def add_statistics(docs: DataFrame, column: str = "text") -> DataFrame:
    """Add struct ``stats`` of word, symbol, line and repetition counts for each whole text.

    NULL counts as empty. Words are runs without ASCII white space. ``dup_lines`` counts lines with a word that
    equal an earlier line, ``repeat_words`` the words in 8-word windows found at least twice. Equal
    windows are found by 64-bit hashes; only texts that have some are sorted.
    """
    text = F.coalesce(F.col(f"`{column}`"), F.lit(""))
    count = lambda pattern: F.regexp_count("text", F.lit(pattern))
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "stats")).alias("row")
    split = docs.select(row, text.alias("text"), words_of(text).alias("words"),
                        F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD)).alias("lines"))
    counted = split.select("row", F.transform("words", lambda w: F.xxhash64(w)).alias("one"), F.struct(*(c.cast("long").alias(n) for n, c in {
        "words": F.size("words"), "word_chars": F.char_length(F.array_join("words", "")), "symbols": count(SYMBOLS),
        "lines": F.size("lines"), "dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "capitals": count(r"\p{Lu}"), "marks": count("[!?]")}.items())).alias("stats"))
    two = counted.select("row", "stats", _next_to("one", 1).alias("two"))
    four = two.select("row", "stats", _next_to("two", 2).alias("four"))
    eight = four.select("row", "stats", F.slice(_next_to("four", 4), F.lit(1), F.greatest(F.lit(0), F.size("four") - WINDOW + 1)).alias("eight"))
    ordered = eight.select("row", "stats", F.when(F.size(F.array_distinct("eight")) < F.size("eight"), F.sort_array(
        F.transform("eight", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))).alias("ordered"))
    repeated = F.when(F.col("ordered").isNotNull(), _repeated("ordered")).otherwise(0)
    return ordered.select("row.*", F.col("stats").withField("repeat_words", repeated.cast("long")).alias("stats"))


def vector(stats: Column) -> dict[str, Column]:
    """Transformed statistics. A few imagined typical words or lines keep very short texts near the middle."""
    x = lambda name: stats[name].cast("double")
    share = lambda part, whole, more: F.log1p(10 * part / (whole + more))
    return {"length": F.log((x("word_chars") + 250) / (x("words") + 50)), "symbols": share(x("symbols"), x("words"), 20),
            "duplicates": share(x("dup_lines"), x("lines"), 5), "repeats": share(x("repeat_words"), x("words"), 20),
            "capitals": share(x("capitals"), x("word_chars"), 100), "marks": share(x("marks"), x("words"), 20)}


_NAMES = list(SPREAD)
_PAIRS = [(i, j) for i in range(len(_NAMES)) for j in range(i + 1)]
_MOMENTS = ["n", *(f"s{i}" for i in range(len(_NAMES))), *(f"q{i}{j}" for i, j in _PAIRS)]


def _sum_moments() -> list[Column]:
    x = [F.col(n) for n in _NAMES]
    return [F.count("*").cast("double").alias("n"), *(F.sum(c).alias(f"s{i}") for i, c in enumerate(x)),
            *(F.sum(x[i] * x[j]).alias(f"q{i}{j}") for i, j in _PAIRS)]


def _estimate(moments: DataFrame) -> DataFrame:
    """Centre m and Cholesky factor l of the covariance for each (lang, source, start) with its moments.

    Each group is mixed with ``PRIOR`` average documents of all groups.
    """
    every = Window.partitionBy("start")
    mixed = moments.select("lang", "source", "start", *(
        (F.col(c) + PRIOR * F.sum(c).over(every) / F.sum("n").over(every)).alias(c) for c in _MOMENTS))
    state = mixed.select("lang", "source", "start", *((F.col(f"s{i}") / F.col("n")).alias(f"m{i}") for i in range(len(_NAMES))), *(
        (CONSISTENCY * (F.col(f"q{i}{j}") / F.col("n") - F.col(f"s{i}") * F.col(f"s{j}") / F.col("n") ** 2)
         + (SPREAD[_NAMES[i]] ** 2 if i == j else 0.0)).alias(f"c{i}{j}") for i, j in _PAIRS))
    for j in range(len(_NAMES)):  # one column of the factor after the other
        rest = lambda i: F.col(f"c{i}{j}") - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
        state = state.withColumn(f"l{j}{j}", F.sqrt(rest(j)))
        state = state.withColumns({f"l{i}{j}": rest(i) / F.col(f"l{j}{j}") for i in range(j + 1, len(_NAMES))})
    return state.select("lang", "source", "start", *(f"m{i}" for i in range(len(_NAMES))), *(f"l{i}{j}" for i, j in _PAIRS))


def _with_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Join rows with their group's estimates and add the squared Mahalanobis ``distance``."""
    near = rows.join(estimates, (rows["lang"].eqNullSafe(estimates["lang"])) & (rows["source"].eqNullSafe(estimates["source"])))
    near = near.drop(estimates["lang"]).drop(estimates["source"])
    for i, name in enumerate(_NAMES):
        before = sum((F.col(f"l{i}{k}") * F.col(f"z{k}") for k in range(i)), F.lit(0.0))
        near = near.withColumn(f"z{i}", (F.col(name) - F.col(f"m{i}") - before) / F.col(f"l{i}{i}"))
    return near.withColumn("distance", sum((F.col(f"z{i}") ** 2 for i in range(1, len(_NAMES))), F.col("z0") ** 2))


def core_estimates(rows: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimates for each (lang, source) of ``rows`` with the vector's columns."""
    sums = rows.groupBy("lang", "source").agg(*_sum_moments())
    whole = Window.partitionBy(F.lit(0))  # one row per group
    pooled = sums.select("lang", "source", F.lit(1).alias("start"), *(F.sum(c).over(whole).alias(c) for c in _MOMENTS))
    estimates = cut_lineage(_estimate(sums.withColumn("start", F.lit(0)).unionByName(pooled)))
    for _ in range(STEPS):
        bucket = F.floor(8 * F.log2(F.col("distance") + 0.01))
        buckets = _with_distance(rows, estimates).groupBy("lang", "source", "start", bucket.alias("bucket")).agg(*_sum_moments())
        group = Window.partitionBy("lang", "source", "start")
        nearer = F.sum("n").over(group.orderBy("bucket")) - F.col("n")
        core = buckets.withColumn("nearer", nearer).withColumn("all", F.sum("n").over(group)).where(F.col("nearer") < CORE * F.col("all"))
        estimates = cut_lineage(_estimate(core.groupBy("lang", "source", "start").agg(*(F.sum(c).alias(c) for c in _MOMENTS))))
    spread = sum((F.log(F.col(f"l{i}{i}")) for i in range(1, len(_NAMES))), F.log("l00"))
    best = estimates.groupBy("lang", "source").agg(F.min_by(F.struct(*estimates.columns[2:]), F.struct(spread, "start")).alias("x"))
    return best.select("lang", "source", "x.*")


def judge_documents(docs: DataFrame) -> DataFrame:
    """Add base_failed, distance and kept to rows with lang, source and ``stats``.

    Texts under 20 words, or with over 30% of their words in repeated windows, fail outright and are left out
    of the estimates. NULL languages and sources are groups of their own.
    """
    n = F.col("stats.words")
    failed = (n < 20) | (100 * F.col("stats.repeat_words") > 30 * n)
    kept = [c for c in docs.columns if c not in ("lang", "source", "base_failed", "distance", "kept")]
    rows = cut_lineage(docs.select("lang", "source", F.struct(*kept).alias("row"), failed.alias("base_failed"),
                                   *(c.alias(k) for k, c in vector(F.col("stats")).items())))
    estimates = cut_lineage(core_estimates(rows.where("not base_failed")))
    lone = rows.join(estimates.select("lang", "source"), (rows["lang"].eqNullSafe(estimates["lang"])) & (rows["source"].eqNullSafe(estimates["source"])), "left_anti")
    judged = _with_distance(rows, estimates).select("row.*", "lang", "source", "base_failed", "distance")
    alone = lone.select("row.*", "lang", "source", "base_failed", F.lit(None).cast("double").alias("distance"))
    return judged.unionByName(alone).withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= BOUND))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = add_statistics(read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")).drop("text")
    return judge_documents(docs).select(
        "doc_id", F.col("stats.words").alias("n_words"), "stats.word_chars", F.col("stats.symbols").alias("n_symbols"),
        F.col("stats.dup_lines").alias("n_dup_lines"), F.col("stats.repeat_words").alias("n_repeat_words"), "base_failed", "kept", "distance")
