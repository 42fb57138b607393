"""Daily e-commerce item sales: ingest, calendar, weekly roll-ups, scaling, quantiles and correlation.

An item is identified by its title with surrounding white space removed; ``ts`` holds the day as
``y/M/d`` text followed by a time. Forecasts start on 2021-12-28 and cover one week.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.numeric import nan_to_null
from panelcast.functions.text import trim_unicode
from panelcast.functions.timefmt import calendar_columns, iso_year, parse_day_of_timestamp, week_start
from panelcast.operators import windows as W
from panelcast.operators.aggregates import exact_quantiles
from panelcast.operators.indexing import row_index
from panelcast.panel import Panel
from panelcast.sources.files import read_csv_dir
from panelcast.sources.store import dataset_path, input_signature, materialize
from panelcast.sources.tables import SCHEMAS, read_table

DAILY = Panel.of("item_id", "day")
WEEKLY = Panel.of("item_id", "week_start")
MEASURES = ["sales", "views", "conversion_rate", "videos", "streams", "video_sales", "stream_sales",
            "video_hosts", "stream_hosts"]
COVARIATES = MEASURES[1:]
FIRST_DAY = "2021-07-08"
FORECAST_START = "2021-12-28"
FORECAST_END = "2022-01-03"
LAST_FULL_WEEK = ("2021-12-20", "2021-12-26")
WEEK_50 = ("2021-12-13", "2021-12-19")
WEEK_51 = ("2021-12-20", "2021-12-26")


def _path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _d(text: str) -> Column:
    return F.lit(text).cast("date")


# ---------------------------------------------------------------- ingest

def clean_item_days(raw: DataFrame, *also: str) -> tuple[DataFrame, DataFrame]:
    """(one row per item and day, rows whose timestamp text does not parse).

    Titles are trimmed of white space of any script, NaN becomes NULL, and rows equal after
    trimming collapse; should two different rows share an item and day, the larger measures win.
    Of the columns ``also``, the least value per item and day is kept.
    """
    t = raw.select(trim_unicode("item_id").alias("item_id"), "ts", parse_day_of_timestamp("ts").alias("day"),
                   *[nan_to_null(F.col(m)).alias(m) for m in MEASURES], *also)
    quarantine = t.filter(F.col("day").isNull() | F.col("item_id").isNull())
    good = t.filter(F.col("day").isNotNull() & F.col("item_id").isNotNull())
    one = good.groupBy("item_id", "day").agg(F.max(F.struct(*MEASURES)).alias("w"), *[F.min(c).alias(c) for c in also])
    return one.select("item_id", "day", *[F.col(f"w.{m}").alias(m) for m in MEASURES], *also), quarantine


def item_sales_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Clean item-day table with normalised titles and days; unparseable rows are quarantined; stored."""
    sig = input_signature(spark, _path(folder, "item_sales"))
    clean, quarantine = clean_item_days(read_table(spark, folder, "item_sales"))
    materialize(spark, dataset_path(spark, "item_quarantine", sig), lambda: quarantine)
    return materialize(spark, dataset_path(spark, "item_clean", sig), lambda: clean)


def ingest_series_files(spark: SparkSession, folder: str) -> DataFrame:
    """Clean item-day table from a folder with one CSV file of daily sales per item; ``source`` names the file.

    Cleaned as in ``item_sales_ingest``. Both the clean table and the rows without a usable day are stored.
    """
    clean, quarantine = clean_item_days(read_csv_dir(spark, folder, SCHEMAS["item_sales"]), "source")
    sig = input_signature(spark, folder)
    materialize(spark, dataset_path(spark, "series_files_quarantine", sig), lambda: quarantine)
    return materialize(spark, dataset_path(spark, "series_files_clean", sig), lambda: clean)


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Year, quarter, month, ISO week, day, Monday-zero weekday, day of year and day index of each item day."""
    c = item_sales_ingest(spark, folder)
    cols = calendar_columns(F.col("day"), origin=FIRST_DAY)
    return c.select("item_id", "day", *[v.alias(k) for k, v in cols.items()])


# ---------------------------------------------------------------- weekly roll-up

def weekly_means_of(days: DataFrame) -> DataFrame:
    """ISO-week means of the nine measures per item; weeks keyed by their Monday."""
    wk = days.withColumn("week_start", week_start(F.col("day")))
    return (wk.groupBy("item_id", "week_start")
            .agg(F.count(F.lit(1)).alias("n_days"), *[F.avg(m).alias(m) for m in MEASURES])
            .select("item_id", "week_start", iso_year(F.col("week_start")).alias("iso_year"),
                    F.weekofyear("week_start").cast("int").alias("iso_week"), "n_days", *MEASURES))


def weekly_item_means(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly means of the nine measures per item and ISO week."""
    return weekly_means_of(item_sales_ingest(spark, folder))


def history_filter(spark: SparkSession, folder: str, min_weeks: int = 20) -> DataFrame:
    """Weeks with positive mean sales per item, flagging items with more than 20 for the pooled model."""
    wk = weekly_item_means(spark, folder)
    return (wk.groupBy("item_id").agg(F.count_if(F.col("sales") > 0).alias("positive_weeks"))
            .withColumn("long_history", F.col("positive_weeks") > min_weeks))


def weekly_sales_features_of(weekly: DataFrame) -> DataFrame:
    cols = {f"lag_{k}": F.lag("sales", k).over(WEEKLY.ordered) for k in range(1, 5)}
    for a, b in ((1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (3, 4)):
        cols[f"band_{a}_{b}"] = W.band_stat(WEEKLY, "sales", a, b, "mean")
    for m in COVARIATES:
        cols[f"{m}_lag_1"] = F.lag(m, 1).over(WEEKLY.ordered)
    f = weekly.select("*", *[c.alias(n) for n, c in cols.items()])
    return f.withColumns({
        "trend_1_2": F.col("lag_1") - F.col("lag_2"),
        "trend_1_3": F.col("lag_1") - F.col("lag_3"),
        "ratio_12_34": F.try_divide(F.col("band_1_2"), F.col("band_3_4")),
        "ratio_1_24": F.try_divide(F.col("lag_1"), F.col("band_2_4")),
    })


WEEKLY_FEATURES = ["lag_1", "lag_2", "lag_3", "lag_4", "band_1_2", "band_1_3", "band_1_4", "band_2_3", "band_2_4",
                   "band_3_4", "trend_1_2", "trend_1_3", "ratio_12_34", "ratio_1_24", *[f"{m}_lag_1" for m in COVARIATES]]


def weekly_sales_features(spark: SparkSession, folder: str) -> DataFrame:
    """Lags 1-4 of weekly sales, band means, trends and lag 1 of the other measures per item and week."""
    f = weekly_sales_features_of(weekly_item_means(spark, folder))
    return f.select("item_id", "week_start", *WEEKLY_FEATURES)


# ---------------------------------------------------------------- dense daily panel

#: Filled days that one task should work on at most.
DAYS_PER_TASK = 50_000


def extend_days(days: DataFrame, start: str = FORECAST_START, end: str = FORECAST_END) -> DataFrame:
    """Dense daily series per item from its first day to ``end``; future days get sales 0.

    The skeleton of (item, day) rows is generated from each item's bounds with ``sequence`` and
    joined to the observed rows, so gaps become rows with NULL measures. Spark sizes its tasks by the few bounds,
    so large panels are dealt by item over as many tasks as their filled days need.
    """
    bounds = days.groupBy("item_id").agg(F.min("day").alias("_first"))
    skel = bounds.select("item_id", F.explode(F.sequence("_first", _d(end), F.expr("interval 1 day"))).alias("day"))
    j = skel.join(days.withColumn("_seen", F.lit(True)), ["item_id", "day"], "left")
    future = (F.col("day") >= _d(start)) & F.col("_seen").isNull()
    out = j.withColumn("is_future", future).withColumn(
        "sales", F.when(future, F.lit(0.0)).otherwise(F.col("sales")))
    filled = bounds.agg(F.sum(F.greatest(F.datediff(_d(end), "_first") + 1, F.lit(0)))).first()[0] or 0
    tasks = -(-filled // DAYS_PER_TASK)
    return out.drop("_seen").repartition(tasks, "item_id") if tasks > 1 else out.drop("_seen")


def extend_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Dense daily series per item, gaps filled with NULL measures and 7 future days with sales 0."""
    return extend_days(item_sales_ingest(spark, folder)).select("item_id", "day", "is_future", "sales", "views")


DAILY_BANDS = ((1, 4), (4, 7), (1, 7), (8, 14), (1, 14))
DAILY_DIFFS = (2, 3, 8, 15)


def _mean_nonnull(arr: Column) -> Column:
    vals = F.filter(arr, lambda x: x.isNotNull())
    return F.when(F.size(vals) > 0, F.aggregate(vals, F.lit(0.0), lambda s, x: s + x) / F.size(vals))


DAILY_FEATURES = [*(f"lag_{k}" for k in range(1, 16)), *(f"band_{a}_{b}" for a, b in DAILY_BANDS),
                  *(f"diff_{k}" for k in DAILY_DIFFS)]


def features_ahead(dense: DataFrame, value: str = "sales", horizons: int = 7) -> DataFrame:
    """Add an array column ``ahead_h`` for each day ahead h: the ``DAILY_FEATURES`` of ``value`` as known h days before.

    They are the next day's features h - 1 rows back. So lags, means and differences are worked out once per
    day instead of once per day and h. The array is NULL where the series has no such row.
    """
    d = dense.withColumn("_lags", F.array(*W.lag_columns(DAILY, value, range(1, 16)).values()))
    bands = [_mean_nonnull(F.slice("_lags", a, b - a + 1)) for a, b in DAILY_BANDS]
    diffs = [F.get("_lags", 0) - F.get("_lags", k - 1) for k in DAILY_DIFFS]
    d = d.withColumn("ahead_1", F.concat("_lags", F.array(*bands, *diffs))).drop("_lags")
    return d.withColumns({f"ahead_{h}": F.lag("ahead_1", h - 1).over(DAILY.ordered) for h in range(2, horizons + 1)})


def daily_direct_features(dense: DataFrame, value: str = "sales", horizons: int = 7) -> DataFrame:
    """Per item, day and day ahead h: ``lag_k`` is ``value`` k + h - 1 rows back, with band means and differences."""
    ahead = F.posexplode(F.array(*[f"ahead_{h}" for h in range(1, horizons + 1)])).alias("_h", "_known")
    return features_ahead(dense, value, horizons).select(*dense.columns, ahead).select(
        *dense.columns, (F.col("_h") + 1).alias("h"), *[F.get("_known", i).alias(c) for i, c in enumerate(DAILY_FEATURES)])


def daily_sales_features(spark: SparkSession, folder: str) -> DataFrame:
    """Daily direct-model features per item, day and day ahead 1-7 over the dense panel."""
    dense = extend_days(item_sales_ingest(spark, folder))
    return daily_direct_features(dense).select("item_id", "day", "h", *DAILY_FEATURES)


# ---------------------------------------------------------------- simple forecasts and cohorts

def last_week_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next-week daily sales as the mean of the last full ISO week; 0 for items that never sold."""
    return last_week_of(item_sales_ingest(spark, folder), LAST_FULL_WEEK[0])


def last_week_of(days: DataFrame, monday: str) -> DataFrame:
    """Mean sales per item in the week from ``monday``; 0 without any, or if the item never sold."""
    inweek = F.col("day").between(_d(monday), F.date_add(_d(monday), 6))
    agg = days.groupBy("item_id").agg(F.avg(F.when(inweek, F.col("sales"))).alias("_m"),
                                   F.max("sales").alias("_max"))
    f = F.when((F.col("_max") > 0) & F.col("_m").isNotNull(), F.col("_m")).otherwise(F.lit(0.0))
    return agg.select("item_id", f.alias("forecast"))


def week_over_week_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily sales of ISO week 51 over week 50 of 2021, for items selling in week 50."""
    c = item_sales_ingest(spark, folder)
    w50 = F.col("day").between(_d(WEEK_50[0]), _d(WEEK_50[1]))
    w51 = F.col("day").between(_d(WEEK_51[0]), _d(WEEK_51[1]))
    agg = c.groupBy("item_id").agg(F.avg(F.when(w50, F.col("sales"))).alias("base"),
                                   F.avg(F.when(w51, F.col("sales"))).alias("current"))
    return agg.filter(F.col("base") > 0).withColumn("ratio", F.try_divide(F.col("current"), F.col("base")))


def week50_cohort(spark: SparkSession, folder: str, anti: bool = False) -> DataFrame:
    """Item days of items that sold in ISO week 50 of 2021 (or, with ``anti``, of items that did not)."""
    c = item_sales_ingest(spark, folder)
    cohort = (c.filter(F.col("day").between(_d(WEEK_50[0]), _d(WEEK_50[1])) & (F.col("sales") > 0))
              .select("item_id").distinct())
    return c.join(cohort, "item_id", "left_anti" if anti else "left_semi").select("item_id", "day", "sales")


# ---------------------------------------------------------------- scaling and quantiles

def iqr_scale_items(spark: SparkSession, folder: str) -> DataFrame:
    """Sales scaled by the item's interquartile range, centred on Q1, quartiles over days selling above 1."""
    c = item_sales_ingest(spark, folder)
    q = exact_quantiles(c.filter(F.col("sales") > 1), ["item_id"], "sales", [0.25, 0.75], ["q1", "q3"])
    j = c.join(q, "item_id", "left")
    return j.select("item_id", "day", "q1", "q3",
                    F.try_divide(F.col("sales") - F.col("q1"), F.col("q3") - F.col("q1")).alias("scaled"))


def mean_scaled(days: DataFrame) -> DataFrame:
    """Adds ``base`` (mean of log2(1+sales) over days selling above 1) and ``scaled`` sales."""
    v = F.log2(F.col("sales") + 1)
    base = days.groupBy("item_id").agg(F.avg(F.when(F.col("sales") > 1, v)).alias("base"))
    j = days.join(base, "item_id", "left")
    zero = F.col("sales").isNull() | (F.col("sales") == 0)
    return j.withColumn("scaled", F.when(zero, F.lit(0.0)).otherwise(F.try_divide(v, F.col("base"))))


def mean_scale_items(spark: SparkSession, folder: str) -> DataFrame:
    """Daily log sales divided by the item's mean log sales over days selling above 1."""
    return mean_scaled(item_sales_ingest(spark, folder)).select("item_id", "day", "base", "scaled")


def item_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact per-item quartiles of daily sales, with the exact median of all item days on every row.

    Both use the range-partitioned quantile operator, so an item holding a large share of rows
    is spread over many tasks; the global median is a single number carried as a literal.
    """
    c = item_sales_ingest(spark, folder)
    med = exact_quantiles(c, [], "sales", [0.5], ["m"]).first()
    q = exact_quantiles(c, ["item_id"], "sales", [0.25, 0.5, 0.75], ["q25", "q50", "q75"])
    return q.withColumn("global_median", F.lit(med["m"] if med else None).cast("double"))


def approx_item_quartiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Per-item quartiles from a bounded-memory sketch; each value is a real sales value within 1/accuracy rank error."""
    c = item_sales_ingest(spark, folder)
    q = c.groupBy("item_id").agg(
        F.percentile_approx("sales", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy).alias("_q"))
    return (q.filter(F.col("_q").isNotNull())
            .select("item_id", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")))


def pivot_blocks(days: DataFrame, block_size: int = 256) -> DataFrame:
    """Day-by-item matrix of sales in blocks of items: (day, block, items, sales).

    Items are numbered in ascending order and cut into blocks of ``block_size``. A row holds one day of one
    block: ``sales`` has a value for each entry of ``items``, NULL where the item has none that day. So
    the matrix has any number of items, and no array grows with the table. Days without any
    row in a block are left out.
    """
    order = row_index(days.select("item_id").distinct(), ["item_id"], "position").select(
        "item_id", F.floor(F.col("position") / block_size).cast("int").alias("block"), (F.col("position") % block_size).cast("int").alias("slot"))
    blocks = order.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("slot", "item_id")))["item_id"].alias("items"))
    cells = days.select("item_id", "day", "sales").join(order, "item_id").groupBy("day", "block").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "sales"))).alias("by_slot"))
    return cells.join(blocks, "block").select(
        "day", "block", "items", F.transform("items", lambda _, slot: F.try_element_at("by_slot", slot)).alias("sales"))


def item_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Day-by-item matrix of daily sales, in blocks of 256 items."""
    return pivot_blocks(item_sales_ingest(spark, folder))


# ---------------------------------------------------------------- correlated items

def correlated_pairs(days: DataFrame, key: str, t: str, y: str, threshold: float = 0.6,
                     block_size: int = 256, per_group: int = 16) -> DataFrame:
    """Pairs of series whose pairwise-complete Pearson |r| exceeds ``threshold``, itself included.

    Series become dense vectors over the time axis and are hashed into groups of about ``per_group`` blocks. Each
    group is sent once per partner group, not each block once per partner block, which keeps the shuffle small. A pair of
    groups is one task. It multiplies the matrices of two blocks at a time (sums, squares, cross products and overlap
    counts over common days) and emits only the passing pairs, so its memory doesn't grow with the group's pairs. No pair
    of rows is ever materialised per day.
    """
    spark = days.sparkSession
    obs = days.filter(F.col(y).isNotNull())
    origin = obs.agg(F.min(t), F.max(t), F.countDistinct(key)).first()
    if origin[0] is None:
        return spark.createDataFrame([], f"{key} string, peer string")
    t0, t1, n_items = origin
    length = (t1 - t0).days + 1
    n_blocks = max(1, -(-int(n_items) // block_size))
    n_groups = min(n_blocks, max(8, -(-n_blocks // per_group)))  # few items are still spread over tasks
    idx = F.datediff(F.col(t), F.lit(t0))
    vec = (obs.groupBy(key).agg(F.collect_list(F.struct(idx.alias("i"), F.col(y).alias("v"))).alias("obs"))
           .select(key, F.col("obs.i").alias("days"), F.col("obs.v").alias("values"))
           .withColumn("group", F.pmod(F.xxhash64(key), F.lit(n_groups)).cast("int")))
    partner = F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))).alias("other")
    rep = vec.select("*", partner).select(
        key, "days", "values", "group", F.least("group", "other").alias("g1"), F.greatest("group", "other").alias("g2"))

    def dense(part: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        X = np.zeros((len(part), length))
        M = np.zeros((len(part), length))
        for r, (days, values) in enumerate(zip(part["days"], part["values"])):
            moved = values - values[0]  # exactly 0 for a constant series
            X[r, days] = moved - moved.mean()
            M[r, days] = 1.0
        return part[key].to_numpy(), X, M

    def passing(left: tuple, right: tuple) -> tuple[np.ndarray, np.ndarray]:
        (ka, XA, MA), (kb, XB, MB) = left, right
        n = MA @ MB.T
        sa = XA @ MB.T
        sb = MA @ XB.T
        saa = (XA * XA) @ MB.T
        sbb = MA @ (XB * XB).T
        sab = XA @ XB.T
        with np.errstate(divide="ignore", invalid="ignore"):
            va = saa - sa * sa / n
            vb = sbb - sb * sb / n
            cov = sab - sa * sb / n
            ok = (n >= 2) & (va > saa * 1e-12) & (vb > sbb * 1e-12)
            r = np.where(ok, cov / np.sqrt(np.where(ok, va * vb, 1.0)), 0.0)
        ia, ib = np.nonzero(ok & (np.abs(r) > threshold))
        return ka[ia], kb[ib]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(batches)
        g1, g2 = int(pdf["g1"].iloc[0]), int(pdf["g2"].iloc[0])
        first, second = ([dense(part.iloc[i:i + block_size]) for i in range(0, len(part), block_size)]
                         for part in (pdf[pdf["group"] == g1], pdf[pdf["group"] == g2]))
        for i, left in enumerate(first):
            for j, right in enumerate(second):
                if g1 == g2 and j < i:
                    continue
                a, b = passing(left, right)
                yield pd.DataFrame({key: a, "peer": b})
                if g1 != g2 or i != j:
                    yield pd.DataFrame({key: b, "peer": a})

    return rep.groupBy("g1", "g2").applyInPandas(run, f"{key} string, peer string")


def correlated_items(spark: SparkSession, folder: str, threshold: float = 0.6) -> DataFrame:
    """For each item, the ascending list of items whose daily sales correlate above 0.6 in absolute value."""
    c = item_sales_ingest(spark, folder)
    pairs = correlated_pairs(c, "item_id", "day", "sales", threshold)
    peers = pairs.groupBy("item_id").agg(F.sort_array(F.collect_list("peer")).alias("peers"))
    items = c.select("item_id").distinct()
    return (items.join(peers, "item_id", "left")
            .select("item_id", F.coalesce(F.col("peers"), F.array().cast("array<string>")).alias("peers")))


# ---------------------------------------------------------------- simple exponential smoothing

def _ses_sse(y: np.ndarray, alphas: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least SSE over the start level for each alpha, and that start level (closed form per alpha)."""
    n = len(y)
    G = len(alphas)
    A = np.zeros(G)             # level part that does not depend on the start level
    c = np.ones(G)              # weight of the start level in the current level
    num = np.zeros(G)
    den = np.zeros(G)
    resid_base = np.zeros((n, G))
    coefs = np.zeros((n, G))
    for t in range(n):
        resid_base[t] = y[t] - A
        coefs[t] = c
        num += c * (y[t] - A)
        den += c * c
        A = alphas * y[t] + (1 - alphas) * A
        c = (1 - alphas) * c
    l0 = np.where(den > 0, num / np.where(den > 0, den, 1.0), 0.0)
    sse = np.sum((resid_base - coefs * l0) ** 2, axis=0)
    return sse, l0


def _ses_level(y: np.ndarray, alpha: float, l0: float) -> float:
    level = l0
    for v in y:
        level = alpha * v + (1 - alpha) * level
    return level


def fit_ses(y: np.ndarray) -> tuple[float, float]:
    """(alpha, final level) minimising one-step squared error over alpha in [0, 1] and the start level.

    The start level has a closed form for each alpha, so only alpha is searched: a coarse grid,
    then two vectorised refinements around the five best coarse points.
    """
    if len(y) == 1:
        return 1.0, float(y[0])
    grid = np.linspace(0.0, 1.0, 401)
    sse, _ = _ses_sse(y, grid)
    step = grid[1] - grid[0]
    centres = grid[np.argsort(sse)[:5]]
    for width, points in ((step, 2001), (step / 1000, 201)):
        cand = np.clip((centres[:, None] + np.linspace(-width, width, points)[None, :]).ravel(), 0.0, 1.0)
        cand = np.concatenate([cand, grid])
        s_c, _ = _ses_sse(y, cand)
        order = np.argsort(s_c)
        centres = cand[order[:5]]
        grid = cand[order[:1]]
    best_a = float(centres[0])
    l0 = float(_ses_sse(y, np.array([best_a]))[1][0])
    return best_a, _ses_level(y, best_a, l0)


def ses_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next-week mean by simple exponential smoothing of weekly means, alpha and start level fitted per item."""
    return ses_of(weekly_item_means(spark, folder))


def ses_of(weekly: DataFrame) -> DataFrame:
    """The smoothed level after the last of each item's weekly means."""
    from panelcast.operators.forecast_local import series_arrays
    arrays = series_arrays(weekly, ["item_id"], "week_start", "sales").select("item_id", "vals")

    def run(batches):
        for pdf in batches:
            fc, al = [], []
            for v in pdf["vals"]:
                a, level = fit_ses(np.asarray(v, dtype=float))
                fc.append(max(level, 0.0))
                al.append(a)
            yield pd.DataFrame({"item_id": pdf["item_id"], "forecast": fc, "alpha": al})

    return arrays.mapInPandas(run, "item_id string, forecast double, alpha double")


# ---------------------------------------------------------------- reference SQL (DuckDB), used by the tests

_TRIM = r"'^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$'"
# NaN read from Parquet is detected by its text form; this DuckDB build misses it with isnan().
_NAN_FREE = ", ".join(f"CASE WHEN lower({m}::VARCHAR) IN ('nan', '-nan') THEN NULL ELSE {m} END AS {m}"
                      for m in MEASURES)

ITEM_CLEAN_SQL = rf"""
WITH t AS (
  SELECT regexp_replace(item_id, {_TRIM}, '', 'g') AS item_id,
         regexp_replace(ts, {_TRIM}, '', 'g') AS ts, {_NAN_FREE}
  FROM item_sales),
p AS (
  SELECT *, CASE WHEN regexp_matches(ts, '^\d{{1,4}}/\d{{1,2}}/\d{{1,2}}\s+\d{{1,2}}:\d{{2}}(:\d{{2}})?$')
                 THEN try_strptime(regexp_extract(ts, '^(\d{{1,4}}/\d{{1,2}}/\d{{1,2}})', 1), '%Y/%m/%d')::DATE END AS day
  FROM t)
SELECT item_id, day, {", ".join(MEASURES)}
FROM p WHERE day IS NOT NULL AND item_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY item_id, day
        ORDER BY {", ".join(f"{m} DESC NULLS LAST" for m in MEASURES)}) = 1
"""

_CLEAN = f"WITH clean AS ({ITEM_CLEAN_SQL})"

CALENDAR_FEATURES_SQL = f"""{_CLEAN}
SELECT item_id, day, year(day)::INTEGER AS year, quarter(day)::INTEGER AS quarter, month(day)::INTEGER AS month,
       week(day)::INTEGER AS iso_week, day(day)::INTEGER AS day_of_month, (isodow(day) - 1)::INTEGER AS weekday,
       dayofyear(day)::INTEGER AS day_of_year, (day - DATE '{FIRST_DAY}')::INTEGER AS day_index
FROM clean
"""

WEEKLY_ITEM_MEANS_SQL = f"""{_CLEAN}
SELECT item_id, date_trunc('week', day)::DATE AS week_start, isoyear(date_trunc('week', day))::INTEGER AS iso_year,
       week(date_trunc('week', day))::INTEGER AS iso_week, count(*) AS n_days,
       {", ".join(f"avg({m}) AS {m}" for m in MEASURES)}
FROM clean GROUP BY item_id, date_trunc('week', day)
"""

HISTORY_FILTER_SQL = f"""WITH wk AS ({WEEKLY_ITEM_MEANS_SQL})
SELECT item_id, count(*) FILTER (WHERE sales > 0) AS positive_weeks, count(*) FILTER (WHERE sales > 0) > 20 AS long_history
FROM wk GROUP BY item_id
"""


def _weekly_features_sql() -> str:
    w = "(PARTITION BY item_id ORDER BY week_start)"
    cols = [f"lag(sales, {k}) OVER {w} AS lag_{k}" for k in range(1, 5)]
    for a, b in ((1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (3, 4)):
        cols.append(f"avg(sales) OVER (PARTITION BY item_id ORDER BY week_start ROWS BETWEEN {b} PRECEDING "
                    f"AND {a} PRECEDING) AS band_{a}_{b}")
    cols += [f"lag({m}) OVER {w} AS {m}_lag_1" for m in COVARIATES]
    return f"""WITH wk AS ({WEEKLY_ITEM_MEANS_SQL}), f AS (SELECT item_id, week_start, {', '.join(cols)} FROM wk)
SELECT *, lag_1 - lag_2 AS trend_1_2, lag_1 - lag_3 AS trend_1_3,
       CASE WHEN band_3_4 <> 0 THEN band_1_2 / band_3_4 END AS ratio_12_34,
       CASE WHEN band_2_4 <> 0 THEN lag_1 / band_2_4 END AS ratio_1_24
FROM f"""


WEEKLY_SALES_FEATURES_SQL = _weekly_features_sql()

_DENSE = f"""{_CLEAN},
skel AS (SELECT item_id, unnest(generate_series(min(day), DATE '{FORECAST_END}', INTERVAL 1 DAY))::DATE AS day
         FROM clean GROUP BY item_id),
dense AS (SELECT s.item_id, s.day, (s.day >= DATE '{FORECAST_START}' AND c.item_id IS NULL) AS is_future,
                 CASE WHEN s.day >= DATE '{FORECAST_START}' AND c.item_id IS NULL THEN 0.0 ELSE c.sales END AS sales,
                 c.views
          FROM skel s LEFT JOIN clean c ON c.item_id = s.item_id AND c.day = s.day)"""

EXTEND_PANEL_SQL = f"""{_DENSE}
SELECT item_id, day, is_future, sales, views FROM dense
"""


def _daily_features_sql() -> str:
    parts = []
    for h in range(1, 8):
        w = "(PARTITION BY item_id ORDER BY day)"
        cols = [f"lag(sales, {k + h - 1}) OVER {w} AS lag_{k}" for k in range(1, 16)]
        for a, b in DAILY_BANDS:
            cols.append(f"avg(sales) OVER (PARTITION BY item_id ORDER BY day ROWS BETWEEN {b + h - 1} PRECEDING "
                        f"AND {a + h - 1} PRECEDING) AS band_{a}_{b}")
        parts.append(f"SELECT item_id, day, {h} AS h, {', '.join(cols)} FROM dense")
    diffs = ", ".join(f"lag_1 - lag_{k} AS diff_{k}" for k in DAILY_DIFFS)
    return f"""{_DENSE}, f AS ({' UNION ALL '.join(parts)})
SELECT *, {diffs} FROM f"""


DAILY_SALES_FEATURES_SQL = _daily_features_sql()

LAST_WEEK_FORECAST_SQL = f"""{_CLEAN}
SELECT item_id,
       CASE WHEN max(sales) > 0 AND avg(sales) FILTER (WHERE day BETWEEN DATE '{LAST_FULL_WEEK[0]}' AND DATE '{LAST_FULL_WEEK[1]}') IS NOT NULL
            THEN avg(sales) FILTER (WHERE day BETWEEN DATE '{LAST_FULL_WEEK[0]}' AND DATE '{LAST_FULL_WEEK[1]}')
            ELSE 0.0 END AS forecast
FROM clean GROUP BY item_id
"""

WEEK_OVER_WEEK_RATIO_SQL = f"""{_CLEAN},
a AS (SELECT item_id,
             avg(sales) FILTER (WHERE day BETWEEN DATE '{WEEK_50[0]}' AND DATE '{WEEK_50[1]}') AS base,
             avg(sales) FILTER (WHERE day BETWEEN DATE '{WEEK_51[0]}' AND DATE '{WEEK_51[1]}') AS current
      FROM clean GROUP BY item_id)
SELECT item_id, base, current, current / base AS ratio FROM a WHERE base > 0
"""

WEEK50_COHORT_SQL = f"""{_CLEAN}
SELECT item_id, day, sales FROM clean
WHERE item_id IN (SELECT item_id FROM clean WHERE day BETWEEN DATE '{WEEK_50[0]}' AND DATE '{WEEK_50[1]}' AND sales > 0)
"""

IQR_SCALE_ITEMS_SQL = f"""{_CLEAN},
q AS (SELECT item_id, quantile_cont(sales, 0.25) FILTER (WHERE sales > 1) AS q1,
             quantile_cont(sales, 0.75) FILTER (WHERE sales > 1) AS q3 FROM clean GROUP BY item_id)
SELECT c.item_id, c.day, q.q1, q.q3, CASE WHEN q.q3 <> q.q1 THEN (c.sales - q.q1) / (q.q3 - q.q1) END AS scaled
FROM clean c LEFT JOIN q USING (item_id)
"""

MEAN_SCALE_ITEMS_SQL = f"""{_CLEAN},
b AS (SELECT item_id, avg(log2(sales + 1)) FILTER (WHERE sales > 1) AS base FROM clean GROUP BY item_id)
SELECT c.item_id, c.day, b.base,
       CASE WHEN c.sales IS NULL OR c.sales = 0 THEN 0.0 WHEN b.base <> 0 THEN log2(c.sales + 1) / b.base END AS scaled
FROM clean c LEFT JOIN b USING (item_id)
"""

ITEM_QUARTILES_SQL = f"""{_CLEAN}
SELECT item_id, quantile_cont(sales, 0.25) AS q25, quantile_cont(sales, 0.5) AS q50, quantile_cont(sales, 0.75) AS q75,
       (SELECT quantile_cont(sales, 0.5) FROM clean) AS global_median
FROM clean WHERE sales IS NOT NULL GROUP BY item_id
"""

CORRELATED_ITEMS_SQL = f"""{_CLEAN},
d AS (SELECT item_id, day, sales FROM clean WHERE sales IS NOT NULL),
pairs AS (SELECT a.item_id AS i, b.item_id AS j, count(*) AS n,
                 var_samp(a.sales) AS va, var_samp(b.sales) AS vb, corr(a.sales, b.sales) AS r
          FROM d a JOIN d b ON a.day = b.day GROUP BY a.item_id, b.item_id),
hits AS (SELECT i, list(j ORDER BY j) AS peers FROM pairs
         WHERE n >= 2 AND va > 0 AND vb > 0 AND abs(r) > 0.6 GROUP BY i)
SELECT it.item_id, coalesce(h.peers, []::VARCHAR[]) AS peers
FROM (SELECT DISTINCT item_id FROM clean) it LEFT JOIN hits h ON h.i = it.item_id
"""
