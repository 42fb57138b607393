"""Monthly demand per product: ingest of daily deliveries, the product-by-month panel and its features.

The raw table holds re-deliveries and corrections of (product, store, day) cells; the latest
delivery wins. The panel sums clean daily labels per product and month (month 1 is January 2018)
and joins the monthly covariates. Everything downstream reads the stored panel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.text import trim_unicode
from panelcast.functions.timefmt import month_number, month_of_number, parse_day, parse_month_label
from panelcast.operators import windows as W
from panelcast.operators.groups import join_groups
from panelcast.operators.indexing import row_index
from panelcast.panel import Panel
from panelcast.sources.store import dataset_path, input_signature, is_folder, materialize
from panelcast.sources.tables import read_table

MONTHLY = Panel.of("product_id", "month_no")
FIRST_MONTH, LAST_MONTH = 1, 42
FESTIVAL_MONTHS = (2, 14, 26, 38)  # Spring Festival months of 2018-2021 in month numbers


def _path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


# ---------------------------------------------------------------- ingest

def parse_deliveries(raw: DataFrame) -> DataFrame:
    """Raw deliveries with ``day`` parsed from ISO or unpadded ``y/M/d`` text and a validity flag."""
    return (raw.withColumn("day", parse_day("date"))
            .withColumn("_valid", F.col("day").isNotNull() & F.col("product_id").isNotNull()
                        & F.col("store_id").isNotNull()))


def latest_per_cell(parsed: DataFrame) -> DataFrame:
    """One row per (product, store, day) holding the delivery with the greatest ``loaded_at``.

    Rows are dealt by cell first and sorted once. Few cells have a second delivery, so combining rows
    before the shuffle would sort them all for nothing. A product holding a large share of rows is spread by store
    and day. Ties on ``loaded_at`` (exact repeats) collapse; remaining ties resolve deterministically by the larger
    non-NULL label, then sale flag.
    """
    cell = ["product_id", "store_id", "day"]
    best = (parsed.select(*cell, "loaded_at", "label", "is_sale_day").repartition(*cell).groupBy(*cell)
            .agg(F.max(F.struct("loaded_at", "label", "is_sale_day")).alias("w")))
    return best.select(
        "product_id", "store_id", "day", month_number(F.col("day")).alias("month_no"),
        F.col("w.is_sale_day").alias("is_sale_day"), F.col("w.label").alias("label"),
        F.col("w.loaded_at").alias("loaded_at"),
    )


def clean_daily_demand(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean table, quarantined raw rows whose date or keys are unusable)."""
    parsed = parse_deliveries(raw)
    quarantine = parsed.filter(~F.col("_valid")).drop("_valid", "day")
    clean = latest_per_cell(parsed.filter(F.col("_valid")).drop("_valid"))
    return clean, quarantine


def demand_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Validate raw daily demand, quarantine bad rows, keep the latest delivery per cell, store the clean table.

    The clean table is stored keyed by the input's signature, so a rerun on the same input returns
    the same stored table without recomputing it.
    """
    src = _path(folder, "demand_daily")
    sig = input_signature(spark, src)
    clean, quarantine = clean_daily_demand(read_table(spark, folder, "demand_daily"))
    materialize(spark, dataset_path(spark, "demand_quarantine", sig), lambda: quarantine)
    return materialize(spark, dataset_path(spark, "demand_clean", sig), lambda: clean)


# ---------------------------------------------------------------- monthly panel

def monthly_covariates(orders: DataFrame) -> DataFrame:
    """One covariate row per (product, year, month): type trimmed, the row with the greatest end stock wins."""
    o = orders.withColumn("type", trim_unicode("type"))
    best = (o.groupBy("product_id", "year", "month")
            .agg(F.max(F.struct(F.col("end_stock").isNotNull().alias("_has_end"), "end_stock", "type",
                                "order", "start_stock")).alias("w")))
    return best.select("product_id", "year", "month", "w.type", "w.order", "w.start_stock", "w.end_stock")


def monthly_panel(clean: DataFrame, orders: DataFrame, first: int = FIRST_MONTH, last: int = LAST_MONTH) -> DataFrame:
    """Product-by-month panel of summed clean labels (NULL when no labelled day) with covariates."""
    agg = (clean.filter(F.col("month_no").between(first, last))
           .groupBy("product_id", "month_no")
           .agg(F.sum("label").alias("demand"), F.count_if(F.col("is_sale_day") == 1).alias("sale_days")))
    year, month = month_of_number(F.col("month_no"))
    agg = agg.withColumns({"year": year, "month": month})
    return (agg.join(monthly_covariates(orders), ["product_id", "year", "month"], "left")
            .select("product_id", "month_no", "year", "month", "demand", "sale_days", "type", "order",
                    "start_stock", "end_stock"))


def monthly_panel_materialized(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product-by-month panel once, store it with a commit marker, and reuse it while complete."""
    sig = input_signature(spark, _path(folder, "demand_daily"), _path(folder, "monthly_orders"))

    def build() -> DataFrame:
        clean = demand_ingest(spark, folder)
        return monthly_panel(clean, read_table(spark, folder, "monthly_orders"))

    return materialize(spark, dataset_path(spark, "monthly_panel", sig), build)


def load_panel(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_panel_materialized(spark, folder)


# ---------------------------------------------------------------- per-series statistics

def series_volatility_of(panel: DataFrame) -> DataFrame:
    lab = panel.filter(F.col("demand").isNotNull())
    return (lab.groupBy("product_id")
            .agg(F.count("demand").alias("n_months"), F.sum("demand").alias("total"),
                 F.avg("demand").alias("mean"), F.stddev_samp("demand").alias("std"))
            .withColumn("cv", F.try_divide(F.col("std"), F.col("mean")))
            .select("product_id", "n_months", "total", "mean", "std", "cv"))


def series_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: count, sum, mean, sample std and coefficient of variation of labelled monthly demand."""
    return series_volatility_of(load_panel(spark, folder))


def series_activity_of(panel: DataFrame, y: str = "demand", t: str = "month_no", key: str = "product_id") -> DataFrame:
    """First period with ``y > 0``, labelled periods from then on (zeros count), and positive periods."""
    fa = panel.groupBy(key).agg(F.min(F.when(F.col(y) > 0, F.col(t))).alias("first_active"),
                                F.count_if(F.col(y) > 0).alias("positive_months"))
    active = (panel.join(fa, key)
              .groupBy(key, "first_active", "positive_months")
              .agg(F.count_if(F.col(y).isNotNull() & (F.col(t) >= F.col("first_active"))).alias("active_months")))
    return active.select(key, F.col("first_active").cast("int").alias("first_active"), "active_months",
                         "positive_months")


def series_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: first positive month, labelled months since then, and number of positive months."""
    return series_activity_of(load_panel(spark, folder))


def _with_activity(panel: DataFrame, cut: int | None = None) -> DataFrame:
    """Panel rows with first_active, active_months and the product's labelled total as window aggregates.

    With ``cut``, only months up to it count.
    """
    g = MONTHLY.group
    known = F.col("demand") if cut is None else F.when(F.col("month_no") <= cut, F.col("demand"))
    p = panel.withColumn("first_active", F.min(F.when(known > 0, F.col("month_no"))).over(g))
    return p.withColumns({
        "active_months": F.count_if(known.isNotNull() & (F.col("month_no") >= F.col("first_active"))).over(g),
        "labelled_total": F.sum(known).over(g),
    })


def trim_prelaunch(spark: SparkSession, folder: str) -> DataFrame:
    """Drop each product's months before its first positive month; never-selling products vanish."""
    p = load_panel(spark, folder).withColumn("first_active", W.first_active(MONTHLY, "demand"))
    return p.filter(F.col("month_no") >= F.col("first_active")).select("product_id", "month_no", "demand")


def age_since_launch(spark: SparkSession, folder: str) -> DataFrame:
    """Months since the first positive month, that month counting as 1; 0 before launch or if never sold."""
    p = load_panel(spark, folder)
    return p.select("product_id", "month_no", W.age_since_launch(MONTHLY, "demand").alias("age"))


def active_mean_scaled(panel: DataFrame, cut: int | None = None) -> DataFrame:
    """Adds ``factor`` = labelled total / active months and ``scaled`` = demand / factor (0 when undefined).

    With ``cut``, the factor rests on months up to it only, so later months can be forecast without seeing them.
    """
    p = _with_activity(panel, cut)
    factor = F.try_divide(F.col("labelled_total"), F.col("active_months").cast("double"))
    p = p.withColumn("factor", F.when(F.col("active_months") > 0, factor))
    scaled = F.coalesce(F.try_divide(F.col("demand"), F.col("factor")), F.lit(0.0))
    return p.withColumn("scaled", scaled).drop("labelled_total")


def active_mean_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Scale monthly demand by the product's mean over labelled months since launch; factor multiplies back."""
    return active_mean_scaled(load_panel(spark, folder)).select("product_id", "month_no", "factor", "scaled")


def monthly_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's share of its month's total demand.

    Month totals are joined back, as a window would put every month into one task.
    """
    p = load_panel(spark, folder)
    totals = p.groupBy("month_no").agg(F.sum("demand").alias("_total"))
    return (join_groups(p, totals, ["month_no"], ["product_id"])
            .select("product_id", "month_no", F.try_divide(F.col("demand"), F.col("_total")).alias("share")))


def peer_lag_mean_of(panel: DataFrame, col: str = "demand", lag: int = 1) -> DataFrame:
    p = panel.withColumn("_lag", F.lag(col, lag).over(MONTHLY.ordered))
    peers = (p.filter(F.col("type").isNotNull()).groupBy("type", "month_no")
             .agg(F.avg("_lag").alias("peer_lag_mean")))
    return join_groups(p, peers, ["type", "month_no"], ["product_id"]).select("product_id", "month_no", "type", "peer_lag_mean")


def peer_lag_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of last month's demand across all products of the same type in the same month."""
    return peer_lag_mean_of(load_panel(spark, folder))


def type_month_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Each type's monthly demand sum, mean, sample std, labelled count and row count, on every row of it."""
    p = load_panel(spark, folder).filter(F.col("type").isNotNull())
    stats = (p.groupBy("type", "month_no")
             .agg(F.sum("demand").alias("type_sum"), F.avg("demand").alias("type_mean"),
                  F.stddev_samp("demand").alias("type_std"), F.count("demand").alias("type_count"),
                  F.count(F.lit(1)).alias("type_size")))
    return join_groups(p, stats, ["type", "month_no"], ["product_id"], "inner").select(
        "product_id", "month_no", "type_sum", "type_mean", "type_std", "type_count", "type_size")


def event_flags_of(panel: DataFrame, calendar: DataFrame) -> DataFrame:
    shop = (calendar.filter(F.col("kind") == "shopping")
            .groupBy(F.year("holiday_date").alias("year"), F.month("holiday_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("shopping_days")))
    return (panel.join(shop, ["year", "month"], "left")
            .select("product_id", "month_no",
                    F.col("month_no").isin(*FESTIVAL_MONTHS).cast("int").alias("festival"),
                    F.coalesce(F.col("shopping_days"), F.lit(0)).cast("long").alias("shopping_days")))


def event_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Spring Festival month flag and count of shopping-festival days per panel month."""
    return event_flags_of(load_panel(spark, folder), read_table(spark, folder, "holiday_calendar"))


def factorize_products(spark: SparkSession, folder: str) -> DataFrame:
    """Codes from 0 in order of each product's first appearance in the (month, product)-ordered panel."""
    firsts = load_panel(spark, folder).groupBy("product_id").agg(F.min("month_no").alias("_first"))
    return row_index(firsts, ["_first", "product_id"], "code").select("product_id", "code")


def label_encode(df: DataFrame, col: str, code: str = "code") -> DataFrame:
    """Codes from 0 in ascending order of distinct values (strings by code point); one row per value."""
    values = df.select(col).filter(F.col(col).isNotNull()).distinct()
    return row_index(values, [col], code).select(col, F.col(code).cast("int").alias(code))


def label_encode_types(spark: SparkSession, folder: str) -> DataFrame:
    """Code the trimmed product types from 0 in sorted order."""
    orders = read_table(spark, folder, "monthly_orders").select(trim_unicode("type").alias("type"))
    return label_encode(orders, "type")


def target_encoding(panel: DataFrame, cut: int = 39, scale_cut: int | None = None) -> DataFrame:
    """Mean and sample std of scaled demand per product and per type, fitted on labelled months up to ``cut``.

    ``scale_cut`` is the last month that the scale factor may see; all months by default.
    """
    p = active_mean_scaled(panel, scale_cut)
    train = p.filter((F.col("month_no") <= cut) & F.col("demand").isNotNull())
    by_product = train.groupBy("product_id").agg(F.avg("scaled").alias("product_mean"),
                                                  F.stddev_samp("scaled").alias("product_std"))
    by_type = train.filter(F.col("type").isNotNull()).groupBy("type").agg(
        F.avg("scaled").alias("type_mean"), F.stddev_samp("scaled").alias("type_std"))
    return (p.join(by_product, "product_id", "left").join(by_type, "type", "left"))


def target_encode(spark: SparkSession, folder: str, cut: int = 39) -> DataFrame:
    """Target mean and std of scaled demand per product and per type, from training months only."""
    return target_encoding(load_panel(spark, folder), cut).select(
        "product_id", "month_no", "product_mean", "product_std", "type_mean", "type_std")


def rolling_columns(col: str = "demand", sizes=range(2, 7), stats=("min", "max", "median", "std", "mean"),
                    shift_by_size: bool = True, shift: int = 1) -> dict[str, Column]:
    out = {}
    for n in sizes:
        s = n if shift_by_size else shift
        for st in stats:
            out[f"{st}_{n}"] = W.rolling_stat(MONTHLY, col, n, s, st)
    return out


def monthly_rolling_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Full-window rolling min, max, median, std and mean of demand, sizes 2 to 6, each shifted by its size."""
    p = load_panel(spark, folder)
    return p.select("product_id", "month_no", *[c.alias(n) for n, c in rolling_columns().items()])


def monthly_ewm(spark: SparkSession, folder: str, alpha: float = 0.9) -> DataFrame:
    """Adjusted exponential means of demand with ``alpha``, shifted back by 1, 2 and 3 months."""
    p = load_panel(spark, folder)
    return p.select("product_id", "month_no",
                    *[W.ewm_mean(MONTHLY, "demand", alpha, s).alias(f"ewm_{s}") for s in (1, 2, 3)])


def baseline_feature_names() -> list[str]:
    names = [f"demand_lag_{k}" for k in range(4, 11)]
    names += [f"{n}_lead_{k}" for n in ("order", "start", "end") for k in range(1, 4)]
    names += [f"band_{st}_{a}_{b}" for a, b in ((4, 6), (4, 9)) for st in ("mean", "std", "median")]
    return names


def baseline_feature_columns() -> dict[str, Column]:
    cols = {}
    cols.update(W.lag_columns(MONTHLY, "demand", range(4, 11)))
    for src, name in (("order", "order"), ("start_stock", "start"), ("end_stock", "end")):
        cols.update(W.lead_columns(MONTHLY, src, range(1, 4), name=name))
    for a, b in ((4, 6), (4, 9)):
        for st in ("mean", "std", "median"):
            cols[f"band_{st}_{a}_{b}"] = W.band_stat(MONTHLY, "demand", a, b, st)
    return cols


def monthly_feature_table_of(panel: DataFrame) -> DataFrame:
    cols = baseline_feature_columns()
    return panel.select("product_id", "month_no", "demand", *[c.alias(n) for n, c in cols.items()])


def monthly_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline features: demand lags 4-10, covariate leads 1-3, band mean/std/median over lags 4-6 and 4-9."""
    return monthly_feature_table_of(load_panel(spark, folder))


def weighted_accuracy_of(df: DataFrame, y: str, yhat: str, period: str) -> DataFrame:
    """Per period ``sum(y - |y - yhat|) over y != 0 / sum(y)``, plus period 0 with the mean over periods."""
    lab = df.filter(F.col(y).isNotNull())
    per = (lab.groupBy(period)
           .agg(F.try_divide(F.sum(F.when(F.col(y) != 0, F.col(y) - F.abs(F.col(y) - F.col(yhat)))),
                             F.sum(y)).alias("accuracy")))
    overall = per.agg(F.avg("accuracy").alias("accuracy")).select(F.lit(0).alias(period), "accuracy")
    return per.select(F.col(period).cast("int").alias(period), "accuracy").unionByName(
        overall.select(F.col(period).cast("int").alias(period), "accuracy"))


def weighted_accuracy(spark: SparkSession, folder: str, months=(37, 38, 39), lag: int = 3) -> DataFrame:
    """Volume-weighted accuracy of a lag-3 naive forecast on months 37 to 39, and their mean."""
    p = load_panel(spark, folder).withColumn("f", F.coalesce(F.lag("demand", lag).over(MONTHLY.ordered), F.lit(0.0)))
    p = p.filter(F.col("month_no").isin(*months))
    return weighted_accuracy_of(p, "demand", "f", "month_no")


def stratified_folds_of(df: DataFrame, strata: list[str], keys: list[str], k: int = 3, seed: int = 0) -> DataFrame:
    """Folds balanced within each stratum: rank rows of a stratum in seeded hash order, then modulo ``k``."""
    h = F.xxhash64(*[F.col(c) for c in keys], F.lit(seed))
    w = Window.partitionBy(*strata).orderBy(h, *keys)
    return df.withColumn("fold", (F.pmod(F.row_number().over(w) - 1, F.lit(k))).cast("int"))


def stratified_folds(spark: SparkSession, folder: str, k: int = 3, seed: int = 0) -> DataFrame:
    """Labelled product months in 3 folds whose sizes differ by at most one within each product."""
    lab = load_panel(spark, folder).filter(F.col("demand").isNotNull()).select("product_id", "month_no")
    return stratified_folds_of(lab, ["product_id"], ["product_id", "month_no"], k, seed).select(
        "product_id", "month_no", "fold")


def rolling_origin_folds_of(df: DataFrame, t: str, last: int, k: int = 5) -> DataFrame:
    """Fold i validates on ``last - i`` and trains on every earlier period; later rows are left out."""
    exploded = df.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    valid_t = F.lit(last) - F.col("fold")
    return (exploded.filter(F.col(t) <= valid_t)
            .withColumn("role", F.when(F.col(t) == valid_t, F.lit("valid")).otherwise(F.lit("train"))))


def rolling_origin_folds(spark: SparkSession, folder: str, last: int = 39, k: int = 5) -> DataFrame:
    """Five rolling-origin folds over labelled panel rows."""
    lab = load_panel(spark, folder).filter(F.col("demand").isNotNull()).select("product_id", "month_no")
    return rolling_origin_folds_of(lab, "month_no", last, k).select(
        F.col("fold").cast("int").alias("fold"), "product_id", "month_no", "role")


def requests_of(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct request rows with their month number."""
    req = read_table(spark, folder, "demand_requests").select("month", "product_id").distinct()
    return req.withColumn("month_no", parse_month_label(F.col("month")))


def cold_start_of(panel: DataFrame, requests: DataFrame, min_active: int = 6, last_n: int = 3) -> DataFrame:
    """Forecasts for products too new for a model: 0 if never sold, else the mean of the last labelled months."""
    act = series_activity_of(panel)
    lab = panel.filter(F.col("demand").isNotNull())
    w = Window.partitionBy("product_id").orderBy(F.col("month_no").desc())
    recent = (lab.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= last_n)
              .groupBy("product_id").agg(F.avg("demand").alias("_recent")))
    r = requests.join(act, "product_id", "left").join(recent, "product_id", "left")
    never = F.col("first_active").isNull()
    short = F.col("active_months") < min_active
    return (r.filter(never | short)
            .select("month", "product_id",
                    F.when(never, F.lit(0.0)).otherwise(F.coalesce(F.col("_recent"), F.lit(0.0))).alias("label")))


def cold_start_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Months 40-42 for never-sold (0) and short-history products (mean of the last 3 labelled months)."""
    return cold_start_of(load_panel(spark, folder), requests_of(spark, folder))


# ---------------------------------------------------------------- reference SQL (DuckDB), used by the tests

CLEAN_DAILY_DEMAND_SQL = r"""
WITH parsed AS (
  SELECT product_id, store_id,
         coalesce(try_strptime(trim(date), '%Y-%m-%d'), try_strptime(trim(date), '%Y/%m/%d'))::DATE AS day,
         is_sale_day, label, loaded_at
  FROM demand_daily
)
SELECT product_id, store_id, day, ((year(day) - 2018) * 12 + month(day))::INTEGER AS month_no,
       is_sale_day, label, loaded_at
FROM parsed
WHERE day IS NOT NULL AND product_id IS NOT NULL AND store_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id, store_id, day
                           ORDER BY loaded_at DESC, label DESC NULLS LAST, is_sale_day DESC NULLS LAST) = 1
"""

MONTHLY_PANEL_SQL = rf"""
WITH clean AS ({CLEAN_DAILY_DEMAND_SQL}),
agg AS (
  SELECT product_id, month_no, sum(label) AS demand, count(*) FILTER (WHERE is_sale_day = 1) AS sale_days
  FROM clean WHERE month_no BETWEEN 1 AND 42 GROUP BY product_id, month_no
),
cov AS (
  SELECT product_id, year, month, type, "order", start_stock, end_stock
  FROM (SELECT product_id, year, month,
               regexp_replace(type, '^[\s\p{{Z}}\x{{FEFF}}]+|[\s\p{{Z}}\x{{FEFF}}]+$', '', 'g') AS type,
               "order", start_stock, end_stock FROM monthly_orders)
  QUALIFY row_number() OVER (PARTITION BY product_id, year, month
          ORDER BY end_stock DESC NULLS LAST, type DESC NULLS LAST, "order" DESC NULLS LAST,
                   start_stock DESC NULLS LAST) = 1
)
SELECT a.product_id, a.month_no, (2018 + (a.month_no - 1) // 12)::INTEGER AS year,
       ((a.month_no - 1) % 12 + 1)::INTEGER AS month, a.demand, a.sale_days, c.type, c."order",
       c.start_stock, c.end_stock
FROM agg a LEFT JOIN cov c
  ON c.product_id = a.product_id AND c.year = 2018 + (a.month_no - 1) // 12 AND c.month = (a.month_no - 1) % 12 + 1
"""

_PANEL = f"WITH panel AS ({MONTHLY_PANEL_SQL})"
_ACTIVE = f"""{_PANEL},
act AS (SELECT *, min(CASE WHEN demand > 0 THEN month_no END) OVER (PARTITION BY product_id) AS fa FROM panel)"""

SERIES_VOLATILITY_SQL = f"""{_PANEL}
SELECT product_id, count(demand) AS n_months, sum(demand) AS total, avg(demand) AS mean,
       stddev_samp(demand) AS std,
       CASE WHEN avg(demand) <> 0 THEN stddev_samp(demand) / avg(demand) END AS cv
FROM panel WHERE demand IS NOT NULL GROUP BY product_id
"""

SERIES_ACTIVITY_SQL = f"""{_ACTIVE}
SELECT product_id, fa::INTEGER AS first_active,
       count(*) FILTER (WHERE demand IS NOT NULL AND month_no >= fa) AS active_months,
       count(*) FILTER (WHERE demand > 0) AS positive_months
FROM act GROUP BY product_id, fa
"""

TRIM_PRELAUNCH_SQL = f"""{_ACTIVE}
SELECT product_id, month_no, demand FROM act WHERE month_no >= fa
"""

AGE_SINCE_LAUNCH_SQL = f"""{_ACTIVE}
SELECT product_id, month_no, coalesce(greatest(month_no - fa + 1, 0), 0)::INTEGER AS age FROM act
"""

ACTIVE_MEAN_SCALE_SQL = f"""{_ACTIVE},
f AS (SELECT *, count(*) FILTER (WHERE demand IS NOT NULL AND month_no >= fa) OVER (PARTITION BY product_id) AS am,
             sum(demand) OVER (PARTITION BY product_id) AS total FROM act)
SELECT product_id, month_no, CASE WHEN am > 0 THEN total / am END AS factor,
       coalesce(CASE WHEN am > 0 AND total <> 0 THEN demand / (total / am) END, 0.0) AS scaled
FROM f
"""

MONTHLY_SHARE_SQL = f"""{_PANEL}
SELECT product_id, month_no,
       CASE WHEN sum(demand) OVER (PARTITION BY month_no) <> 0
            THEN demand / sum(demand) OVER (PARTITION BY month_no) END AS share
FROM panel
"""

PEER_LAG_MEAN_SQL = f"""{_PANEL},
l AS (SELECT *, lag(demand) OVER (PARTITION BY product_id ORDER BY month_no) AS lag1 FROM panel)
SELECT product_id, month_no, type,
       CASE WHEN type IS NOT NULL THEN avg(lag1) OVER (PARTITION BY type, month_no) END AS peer_lag_mean
FROM l
"""

TYPE_MONTH_STATS_SQL = f"""{_PANEL}
SELECT product_id, month_no,
       sum(demand) OVER g AS type_sum, avg(demand) OVER g AS type_mean, stddev_samp(demand) OVER g AS type_std,
       count(demand) OVER g AS type_count, count(*) OVER g AS type_size
FROM panel WHERE type IS NOT NULL
WINDOW g AS (PARTITION BY type, month_no)
"""

EVENT_FLAGS_SQL = f"""{_PANEL},
shop AS (SELECT year(holiday_date) AS y, month(holiday_date) AS m, count(*) AS n
         FROM holiday_calendar WHERE kind = 'shopping' GROUP BY 1, 2)
SELECT p.product_id, p.month_no, (p.month_no IN (2, 14, 26, 38))::INTEGER AS festival,
       coalesce(s.n, 0)::BIGINT AS shopping_days
FROM panel p LEFT JOIN shop s ON s.y = p.year AND s.m = p.month
"""

FACTORIZE_PRODUCTS_SQL = f"""{_PANEL}
SELECT product_id, (row_number() OVER (ORDER BY first, product_id) - 1)::BIGINT AS code
FROM (SELECT product_id, min(month_no) AS first FROM panel GROUP BY product_id)
"""

LABEL_ENCODE_TYPES_SQL = r"""
SELECT type, (row_number() OVER (ORDER BY type) - 1)::INTEGER AS code
FROM (SELECT DISTINCT regexp_replace(type, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS type
      FROM monthly_orders WHERE type IS NOT NULL)
"""

TARGET_ENCODE_SQL = f"""{_ACTIVE},
f AS (SELECT *, count(*) FILTER (WHERE demand IS NOT NULL AND month_no >= fa) OVER (PARTITION BY product_id) AS am,
             sum(demand) OVER (PARTITION BY product_id) AS total FROM act),
s AS (SELECT *, coalesce(CASE WHEN am > 0 AND total <> 0 THEN demand / (total / am) END, 0.0) AS scaled FROM f),
tr AS (SELECT * FROM s WHERE month_no <= 39 AND demand IS NOT NULL),
bp AS (SELECT product_id, avg(scaled) AS product_mean, stddev_samp(scaled) AS product_std FROM tr GROUP BY 1),
bt AS (SELECT type, avg(scaled) AS type_mean, stddev_samp(scaled) AS type_std FROM tr WHERE type IS NOT NULL GROUP BY 1)
SELECT s.product_id, s.month_no, bp.product_mean, bp.product_std, bt.type_mean, bt.type_std
FROM s LEFT JOIN bp ON bp.product_id = s.product_id LEFT JOIN bt ON bt.type = s.type
"""


def _rolling_sql() -> str:
    cols = []
    for n in range(2, 7):
        frame = f"(PARTITION BY product_id ORDER BY month_no ROWS BETWEEN {2 * n - 1} PRECEDING AND {n} PRECEDING)"
        full = f"count(demand) OVER {frame} = {n}"
        for stat, fn in (("min", "min(demand)"), ("max", "max(demand)"), ("median", "quantile_cont(demand, 0.5)"),
                         ("std", "stddev_samp(demand)"), ("mean", "avg(demand)")):
            cols.append(f"CASE WHEN {full} THEN {fn} OVER {frame} END AS {stat}_{n}")
    return f"{_PANEL}\nSELECT product_id, month_no, {', '.join(cols)} FROM panel"


MONTHLY_ROLLING_STATS_SQL = _rolling_sql()


def _ewm_sql(alpha: float = 0.9) -> str:
    w = "PARTITION BY product_id ORDER BY month_no"
    newest = ", ".join(f"max(CASE WHEN demand IS NOT NULL THEN i END) OVER ({w} ROWS BETWEEN UNBOUNDED PRECEDING AND {s} PRECEDING) AS n{s}" for s in (1, 2, 3))
    mean = lambda s: (f"sum(b.demand * pow({1 - alpha!r}, a.n{s} - b.i)) FILTER (b.i <= a.n{s}) / "
                      f"sum(pow({1 - alpha!r}, a.n{s} - b.i)) FILTER (b.i <= a.n{s} AND b.demand IS NOT NULL) AS ewm_{s}")
    return f"""{_PANEL},
placed AS (SELECT product_id, month_no, demand, row_number() OVER ({w}) AS i FROM panel),
ends AS (SELECT *, {newest} FROM placed)
SELECT a.product_id, a.month_no, {", ".join(map(mean, (1, 2, 3)))}
FROM ends a JOIN placed b ON a.product_id = b.product_id GROUP BY a.product_id, a.month_no"""


MONTHLY_EWM_SQL = _ewm_sql()


def _feature_table_sql() -> str:
    w = "(PARTITION BY product_id ORDER BY month_no)"
    cols = [f"lag(demand, {k}) OVER {w} AS demand_lag_{k}" for k in range(4, 11)]
    for src, name in (('"order"', "order"), ("start_stock", "start"), ("end_stock", "end")):
        cols += [f"lead({src}, {k}) OVER {w} AS {name}_lead_{k}" for k in range(1, 4)]
    for a, b in ((4, 6), (4, 9)):
        fr = f"(PARTITION BY product_id ORDER BY month_no ROWS BETWEEN {b} PRECEDING AND {a} PRECEDING)"
        cols += [f"avg(demand) OVER {fr} AS band_mean_{a}_{b}", f"stddev_samp(demand) OVER {fr} AS band_std_{a}_{b}",
                 f"quantile_cont(demand, 0.5) OVER {fr} AS band_median_{a}_{b}"]
    return f"{_PANEL}\nSELECT product_id, month_no, demand, {', '.join(cols)} FROM panel"


MONTHLY_FEATURE_TABLE_SQL = _feature_table_sql()

WEIGHTED_ACCURACY_SQL = f"""{_PANEL},
f AS (SELECT month_no, demand AS y,
             coalesce(lag(demand, 3) OVER (PARTITION BY product_id ORDER BY month_no), 0) AS f FROM panel),
per AS (SELECT month_no, CASE WHEN sum(y) <> 0 THEN sum(CASE WHEN y <> 0 THEN y - abs(y - f) END) / sum(y) END AS accuracy
        FROM f WHERE y IS NOT NULL AND month_no IN (37, 38, 39) GROUP BY month_no)
SELECT month_no::INTEGER AS month_no, accuracy FROM per
UNION ALL SELECT 0, avg(accuracy) FROM per
"""

ROLLING_ORIGIN_FOLDS_SQL = f"""{_PANEL},
folds AS (SELECT unnest(range(0, 5)) AS fold)
SELECT fold::INTEGER AS fold, product_id, month_no, CASE WHEN month_no = 39 - fold THEN 'valid' ELSE 'train' END AS role
FROM panel JOIN folds ON month_no <= 39 - fold
WHERE demand IS NOT NULL
"""

COLD_START_FORECAST_SQL = f"""{_ACTIVE},
act2 AS (SELECT product_id, min(fa) AS fa,
                count(*) FILTER (WHERE demand IS NOT NULL AND month_no >= fa) AS am FROM act GROUP BY product_id),
recent AS (SELECT product_id, avg(demand) AS r FROM (
             SELECT product_id, demand, row_number() OVER (PARTITION BY product_id ORDER BY month_no DESC) AS rn
             FROM panel WHERE demand IS NOT NULL) WHERE rn <= 3 GROUP BY product_id),
req AS (SELECT DISTINCT month, product_id FROM demand_requests)
SELECT q.month, q.product_id, CASE WHEN a.fa IS NULL THEN 0.0 ELSE coalesce(r.r, 0.0) END AS label
FROM req q LEFT JOIN act2 a ON a.product_id = q.product_id LEFT JOIN recent r ON r.product_id = q.product_id
WHERE a.fa IS NULL OR a.am < 6
"""


def demand_cells_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the daily deliveries into a kept table where the latest delivery per cell wins.

    The stream's checkpoint and the kept table live in the shared folder. For a folder of part files they are keyed
    by its path, so a rerun reads only files that have arrived since. The table may also be one file; its size and
    time are then part of the key, so a rewritten file is read again.
    """
    from panelcast.streaming.upsert import read_kept, run_upsert
    path = _path(folder, "demand_daily")
    parts = is_folder(spark, path)
    root = dataset_path(spark, "demand_cells", path if parts else input_signature(spark, path))
    source, pattern = (path, "*.parquet") if parts else (folder, "demand_daily.parquet")
    run_upsert(spark, source, pattern, f"{root}/kept", f"{root}/checkpoint", files_per_trigger=100)
    return read_kept(spark, f"{root}/kept")


DEMAND_CELLS_SQL = f"""SELECT product_id, store_id, day, is_sale_day, label, loaded_at FROM ({CLEAN_DAILY_DEMAND_SQL})"""
