"""Sensor sessions: temperature readings on a countdown axis, forecast 12 readings ahead.

``rank`` counts down: ranks 13 and up are observed, 12 to 1 are forecast. Inside the library
time ascends as ``t = -rank``. A backtest hides ranks 13 to 24 and forecasts them from ranks 25
and up, so every live forecaster has a scored twin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.operators import forecast_local as L
from panelcast.operators import windows as W
from panelcast.operators.models import report
from panelcast.operators.stretches import trend_stretches
from panelcast.panel import Panel
from panelcast.sources.store import dataset_path, input_signature, materialize
from panelcast.sources.tables import read_table

SESSIONS = Panel.of("session_id", "t")
HORIZON = 12
LIVE_ORIGIN = 13      # lowest observed rank live
BACKTEST_ORIGIN = 25  # lowest observed rank in the backtest; ranks 13-24 are hidden
DEFAULT_AR_ORDER = 12
MODELS = ("ar", "holt", "ma", "momentum")


def _path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


# ---------------------------------------------------------------- ingest and transforms

def clean_sessions(raw: DataFrame) -> DataFrame:
    """One row per (session, rank), repeats dropped, with ascending time and history counts."""
    one = raw.groupBy("session_id", "rank").agg(F.max("pm").alias("pm"))
    g = Window.partitionBy("session_id")
    return one.select(
        "session_id", "rank", (-F.col("rank")).cast("int").alias("t"),
        (F.col("rank") <= HORIZON).alias("is_target"), "pm",
        F.count(F.when(F.col("rank") >= LIVE_ORIGIN, F.col("pm"))).over(g).alias("n_history"),
    )


def sensor_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Clean session table: repeats dropped, ``t = -rank``, target flags and history counts; stored."""
    sig = input_signature(spark, _path(folder, "sensor_readings"))
    return materialize(spark, dataset_path(spark, "sensor_clean", sig),
                       lambda: clean_sessions(read_table(spark, folder, "sensor_readings")))


def history_rows(spark: SparkSession, folder: str) -> DataFrame:
    return sensor_ingest(spark, folder).filter(F.col("rank") >= LIVE_ORIGIN)


def zscore_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Per-session z-scores with the mean and sample std kept for turning forecasts back."""
    h = history_rows(spark, folder)
    g = SESSIONS.group
    h = h.withColumns({"mean": F.avg("pm").over(g), "std": F.stddev_samp("pm").over(g)})
    return h.select("session_id", "rank", "mean", "std",
                    F.try_divide(F.col("pm") - F.col("mean"), F.col("std")).alias("z"))


def sensor_change_points(spark: SparkSession, folder: str, penalty: float = 3.0) -> DataFrame:
    """Each session's history cut where its trend changes, so that forecasters can learn from the latest stretch only."""
    found = trend_stretches(history_rows(spark, folder), "session_id", "t", "pm", penalty)
    return found.select("session_id", "segment", (-F.col("start")).alias("first_rank"), (-F.col("stop")).alias("last_rank"),
                        "readings", (F.round("slope", 6) + 0.0).alias("slope"))


def minmax_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Per-session scaling to [0, 1] by the session's least and greatest reading."""
    h = history_rows(spark, folder)
    g = SESSIONS.group
    h = h.withColumns({"lo": F.min("pm").over(g), "hi": F.max("pm").over(g)})
    return h.select("session_id", "rank", "lo", "hi",
                    F.try_divide(F.col("pm") - F.col("lo"), F.col("hi") - F.col("lo")).alias("scaled"))


def sensor_running_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative sum of readings in time order; holes stay missing and the sum resumes after them."""
    h = history_rows(spark, folder)
    return h.select("session_id", "rank", W.running_sum(SESSIONS, "pm").alias("running"))


def sensor_local_line(spark: SparkSession, folder: str) -> DataFrame:
    """Local slope from the previous reading, its intercept on the rank axis, and the next point."""
    h = history_rows(spark, folder)
    k = W.difference(SESSIONS, "pm")
    return (h.withColumn("k", k)
            .select("session_id", "rank", "k", (F.col("pm") + F.col("k") * F.col("rank")).alias("intercept"),
                    (F.col("pm") + F.col("k")).alias("next_point")))


DIFF_LAGS = range(0, 13)
DIFF_BANDS = ((0, 2), (3, 5))


def difference_feature_columns(d: str = "d") -> dict[str, Column]:
    """The 21 features of a differenced series: lags 0-12, band sum/mean/std over 0-2 and 3-5, gap, relative gap."""
    cols = W.lag_columns(SESSIONS, d, DIFF_LAGS)
    for a, b in DIFF_BANDS:
        cols[f"sum_{a}_{b}"] = W.band_stat(SESSIONS, d, a, b, "sum")
        cols[f"mean_{a}_{b}"] = W.band_stat(SESSIONS, d, a, b, "mean")
        cols[f"std_{a}_{b}"] = W.band_stat(SESSIONS, d, a, b, "std")
    return cols


DIFF_FEATURES = [*(f"d_lag_{k}" for k in DIFF_LAGS),
                 *(f"{s}_{a}_{b}" for a, b in DIFF_BANDS for s in ("sum", "mean", "std")), "gap", "rel_gap"]


def difference_features(rows: DataFrame) -> DataFrame:
    """Rows (session_id, t, rank, pm) with the 21 difference features and the next difference as target."""
    d = rows.withColumn("d", W.difference(SESSIONS, "pm"))
    feats = d.select("*", *[c.alias(n) for n, c in difference_feature_columns().items()],
                     F.lead("d", 1).over(SESSIONS.ordered).alias("target"))
    return feats.withColumns({
        "gap": F.col("mean_0_2") - F.col("mean_3_5"),
    }).withColumn("rel_gap", F.try_divide(F.col("gap"), F.col("mean_0_2")))


def sensor_difference_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 21 difference features and next-difference target per history row."""
    f = difference_features(history_rows(spark, folder).select("session_id", "t", "rank", "pm"))
    return f.select("session_id", "rank", *DIFF_FEATURES, "target")


# ---------------------------------------------------------------- per-session forecasters

def session_arrays(spark: SparkSession, folder: str, origin: int) -> DataFrame:
    """Per session: non-NULL readings at ranks >= origin, oldest first, and the autoregression order."""
    clean = sensor_ingest(spark, folder).filter(F.col("rank") >= origin)
    arrays = L.series_arrays(clean, ["session_id"], "t", "pm")
    routes = read_table(spark, folder, "session_routes").select("session_id", "ar_order", "route")
    return (arrays.join(routes, "session_id", "left")
            .withColumn("ar_order", F.coalesce(F.col("ar_order"), F.lit(DEFAULT_AR_ORDER))))


def local_forecasts(spark: SparkSession, folder: str, origin: int = LIVE_ORIGIN, ma_n: int = 3,
                    alpha: float = 0.2, holt_alpha: float = 0.8, holt_beta: float = 0.2) -> DataFrame:
    """All four per-session forecasts in one pass: (session_id, route, rank, ma, momentum, holt, ar, status).

    ``rank = origin - h`` for step h = 1..12, so the live origin 13 gives ranks 12..1 and the
    backtest origin 25 gives ranks 24..13.
    """
    a = session_arrays(spark, folder, origin).withColumns({
        "ma": L.moving_average_expr("vals", ma_n, HORIZON),
        "momentum": L.momentum_expr("vals", alpha, 13, HORIZON),
        "holt": L.holt_expr("vals", holt_alpha, holt_beta, HORIZON),
    })
    a = L.autoregressive_forecast(a, "vals", "ar_order", HORIZON, out="ar", status="status")
    z = a.select("session_id", "route", "status",
                 F.posexplode(F.arrays_zip("ma", "momentum", "holt", "ar")).alias("_pos", "_f"))
    return z.select("session_id", "route", (F.lit(origin) - 1 - F.col("_pos")).cast("int").alias("rank"),
                    F.col("_f.ma").alias("ma"), F.col("_f.momentum").alias("momentum"),
                    F.col("_f.holt").alias("holt"), F.col("_f.ar").alias("ar"), "status")


def moving_average_forecast(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Ranks 12 to 1 as the recursive mean of the last ``n`` readings, earlier forecasts included."""
    a = session_arrays(spark, folder, LIVE_ORIGIN).withColumn("fc", L.moving_average_expr("vals", n, HORIZON))
    return _live_rows(a, "fc")


def momentum_forecast(spark: SparkSession, folder: str, alpha: float = 0.2) -> DataFrame:
    """Ranks 12 to 1 by the momentum rule over the last 13 readings."""
    a = session_arrays(spark, folder, LIVE_ORIGIN).withColumn("fc", L.momentum_expr("vals", alpha, 13, HORIZON))
    return _live_rows(a, "fc")


def holt_forecast(spark: SparkSession, folder: str, alpha: float = 0.8, beta: float = 0.2) -> DataFrame:
    """Ranks 12 to 1 by Holt's linear trend on z-scores, alpha 0.8 and beta 0.2."""
    a = session_arrays(spark, folder, LIVE_ORIGIN).withColumn("fc", L.holt_expr("vals", alpha, beta, HORIZON))
    return _live_rows(a, "fc")


def autoregressive_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks 12 to 1 by least-squares autoregression on z-scores of the session's order, recursively."""
    a = L.autoregressive_forecast(session_arrays(spark, folder, LIVE_ORIGIN), "vals", "ar_order", HORIZON,
                                  out="fc", status="status")
    return _live_rows(a, "fc", extra=["status"])


def holt_and_autoregression(spark: SparkSession, folder: str, alpha: float = 0.8, beta: float = 0.2) -> DataFrame:
    """Ranks 12 to 1 by Holt's trend from its best start (``holt``) and by autoregression (``ar``), side by side."""
    a = session_arrays(spark, folder, LIVE_ORIGIN).withColumn("holt", L.fitted_holt_expr("vals", alpha, beta, HORIZON))
    a = L.autoregressive_forecast(a, "vals", "ar_order", HORIZON, out="ar", status="status")
    return _live_rows(a.withColumn("both", F.arrays_zip("holt", "ar")), "both").select("session_id", "rank", "pm.holt", "pm.ar")


def _live_rows(a: DataFrame, fc: str, origin: int = LIVE_ORIGIN, extra: list[str] | None = None) -> DataFrame:
    extra = extra or []
    z = a.select("session_id", *extra, F.posexplode(fc).alias("_pos", "pm"))
    return z.select("session_id", (F.lit(origin) - 1 - F.col("_pos")).cast("int").alias("rank"), "pm", *extra)


# ---------------------------------------------------------------- backtests and metrics

def backtest_truth(spark: SparkSession, folder: str) -> DataFrame:
    clean = sensor_ingest(spark, folder)
    return (clean.filter(F.col("rank").between(LIVE_ORIGIN, BACKTEST_ORIGIN - 1) & F.col("pm").isNotNull())
            .select("session_id", "rank", F.col("pm").alias("y")))


def backtest_cells(spark: SparkSession, folder: str, ma_n: int = 6) -> DataFrame:
    """Hidden cells with truth ``y`` and the four backtest forecasts."""
    f = local_forecasts(spark, folder, BACKTEST_ORIGIN, ma_n=ma_n)
    return f.join(backtest_truth(spark, folder), ["session_id", "rank"])


def backtest_mae(forecast: DataFrame, truth: DataFrame) -> DataFrame:
    """Per session: hidden cells with a truth ``n`` and the MAE of forecast ``pm`` against truth ``y``."""
    cells = forecast.select("session_id", "rank", "pm").join(truth, ["session_id", "rank"])
    return (cells.groupBy("session_id")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(F.col("y") - F.col("pm"))).alias("mae")))


def sensor_backtest(spark: SparkSession, folder: str, n: int = 6) -> DataFrame:
    """Hide ranks 13-24, forecast them with an ``n``-reading moving average, and score MAE per session; overall MAE is reported."""
    a = session_arrays(spark, folder, BACKTEST_ORIGIN).withColumn("fc", L.moving_average_expr("vals", n, HORIZON))
    scores = backtest_mae(_live_rows(a, "fc", BACKTEST_ORIGIN), backtest_truth(spark, folder))
    overall = F.try_divide(F.sum(F.col("n") * F.col("mae")), F.sum("n"))
    report(spark, "sensor_backtest_mae", scores.agg(overall.alias("mae")), input_signature(spark, _path(folder, "sensor_readings")), n)
    return scores


def regression_metrics_of(cells: DataFrame, y: str, f: str, by: str) -> DataFrame:
    """n, MAE, MSE, RMSE, R² and MAPE (over y != 0) per ``by`` value and overall (``by`` = 0)."""
    def agg(df: DataFrame, key: Column) -> DataFrame:
        err = F.col(y) - F.col(f)
        return (df.withColumn("_k", key).groupBy("_k").agg(
            F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"), F.avg(err * err).alias("mse"),
            F.sum(err * err).alias("_sse"), F.var_pop(y).alias("_var"),
            F.avg(F.when(F.col(y) != 0, F.abs(err) / F.abs(F.col(y)))).alias("mape")))
    both = agg(cells, F.col(by)).unionByName(agg(cells, F.lit(0)))
    return both.select(F.col("_k").cast("int").alias(by), "n", "mae", "mse", F.sqrt("mse").alias("rmse"),
                       F.when(F.col("_var") > 0, 1 - F.col("_sse") / (F.col("_var") * F.col("n"))).alias("r2"),
                       "mape")


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """MAE, MSE, RMSE, R² and MAPE of the 6-reading moving-average backtest per step ahead and overall."""
    a = session_arrays(spark, folder, BACKTEST_ORIGIN).withColumn("fc", L.moving_average_expr("vals", 6, HORIZON))
    cells = (_live_rows(a, "fc", BACKTEST_ORIGIN).join(backtest_truth(spark, folder), ["session_id", "rank"])
             .withColumn("h", (BACKTEST_ORIGIN - F.col("rank")).cast("int")))
    return regression_metrics_of(cells, "y", "pm", "h")


def _long(cells: DataFrame, models=MODELS) -> DataFrame:
    return cells.unpivot(["session_id", "rank", "y"], list(models), "model", "f")


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest MAE per session and model, with the best model flagged (ties to the first name)."""
    cells = _long(backtest_cells(spark, folder))
    mae = cells.groupBy("session_id", "model").agg(F.avg(F.abs(F.col("y") - F.col("f"))).alias("mae"))
    w = Window.partitionBy("session_id").orderBy(F.round("mae", 9), "model")
    return mae.withColumn("best", F.row_number().over(w) == 1)


def align_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Moving average, momentum, Holt and autoregressive live forecasts side by side per session and rank."""
    return local_forecasts(spark, folder).select("session_id", "rank", "ma", "momentum", "holt", "ar")


def blend_expr(weights: dict[str, float | dict]) -> Column:
    """Weighted sum of model columns; a weight may map to a nested blend. NULL if any input is NULL."""
    out = None
    for name, wt in weights.items():
        if isinstance(wt, tuple):
            part = F.lit(float(wt[0])) * blend_expr(wt[1])
        else:
            part = F.lit(float(wt)) * F.col(name)
        out = part if out is None else out + part
    return out


def blend_fixed(spark: SparkSession, folder: str, weights: dict | None = None) -> DataFrame:
    """Fixed-weight blend of live forecasts, 0.6 Holt + 0.4 autoregression by default."""
    weights = weights or {"holt": 0.6, "ar": 0.4}
    return align_forecasts(spark, folder).select("session_id", "rank", blend_expr(weights).alias("pm"))


def blend_by_disagreement(spark: SparkSession, folder: str, threshold: float = 0.2) -> DataFrame:
    """Average three forecasts where momentum and autoregression disagree by more than 0.2, else Holt and AR."""
    a = align_forecasts(spark, folder)
    a = a.withColumn("gap", F.avg(F.abs(F.col("momentum") - F.col("ar"))).over(Window.partitionBy("session_id")))
    high = F.col("gap") > threshold
    pm = F.when(high, (F.col("momentum") + F.col("holt") + F.col("ar")) / 3).otherwise((F.col("holt") + F.col("ar")) / 2)
    return a.select("session_id", "rank", "gap", high.alias("high"), pm.alias("pm"))


def route_by_backtest(spark: SparkSession, folder: str, default: str = "ar") -> DataFrame:
    """Each session takes the live forecast of its backtest winner, ``ar`` when it has none."""
    winners = compare_models(spark, folder).filter("best").select("session_id", F.col("model").alias("_win"))
    a = align_forecasts(spark, folder).join(winners, "session_id", "left")
    model = F.coalesce(F.col("_win"), F.lit(default))
    pick = F.coalesce(*[F.when(model == m, F.col(m)) for m in MODELS])
    return a.select("session_id", "rank", model.alias("model"), pick.alias("pm"))


def write_back(spark: SparkSession, folder: str) -> DataFrame:
    """Autoregressive forecasts written into target cells; other cells keep their values."""
    clean = sensor_ingest(spark, folder)
    fc = autoregressive_forecast(spark, folder).select("session_id", "rank", F.col("pm").alias("_f"))
    j = clean.join(fc, ["session_id", "rank"], "left")
    filled = F.col("is_target") & F.col("_f").isNotNull()
    return j.select("session_id", "rank", filled.alias("filled"),
                    F.when(filled, F.col("_f")).otherwise(F.col("pm")).alias("pm"))


# ---------------------------------------------------------------- tuned and stacked blends

def weight_grid(totals=(0.8, 0.9, 1.0, 1.1), step: float = 0.05) -> list[tuple[int, int]]:
    """Candidate (total, w1) pairs in integer steps, so no float accumulates: w1 and total - w1 in [0, 1]."""
    per = round(1 / step)
    out = []
    for total in totals:
        tt = round(total * per)
        for i in range(0, per + 1):
            if 0 <= tt - i <= per:
                out.append((tt, i))
    return out


def search_blend_weights(cells: DataFrame, a: str, b: str, y: str = "y", step: float = 0.05,
                         totals=(0.8, 0.9, 1.0, 1.1)) -> DataFrame:
    """Per session the (w1, w2) with least MAE of ``w1*a + w2*b``; ties to the lowest total, then lowest w1.

    A session's few cells are gathered into one array, on which every candidate of the fixed list is scored in place.
    The winner is the least (rounded MAE, total, w1).
    """
    per = round(1 / step)
    grid = F.array(*[F.struct(F.lit(t).alias("tt"), F.lit(i).alias("i")) for t, i in weight_grid(totals, step)])
    known = F.col(a).isNotNull() & F.col(b).isNotNull() & F.col(y).isNotNull()
    cell = F.struct(F.col(a).alias("a"), F.col(b).alias("b"), F.col(y).alias("y"))
    sessions = cells.groupBy("session_id").agg(F.collect_list(F.when(known, cell)).alias("cells"))

    def score(c: Column) -> Column:
        w1, w2 = c["i"] / F.lit(float(per)), (c["tt"] - c["i"]) / F.lit(float(per))
        total = F.aggregate("cells", F.lit(0.0), lambda s, x: s + F.abs(w1 * x["a"] + w2 * x["b"] - x["y"]))
        mae = F.try_divide(total, F.size("cells"))
        return F.struct(F.round(mae, 9).alias("r"), c["tt"].alias("tt"), c["i"].alias("i"), mae.alias("mae"))

    best = sessions.select("session_id", F.array_min(F.transform(grid, score)).alias("m"))
    return best.select("session_id", (F.col("m.i") / F.lit(float(per))).alias("w1"),
                       ((F.col("m.tt") - F.col("m.i")) / F.lit(float(per))).alias("w2"), F.col("m.mae").alias("mae"))


def sensor_blend_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Per-session Holt and autoregression weights tuned on the backtest, stored as one JSON line per session."""
    cells = backtest_cells(spark, folder)
    weights = search_blend_weights(cells, "holt", "ar")
    sig = input_signature(spark, _path(folder, "sensor_readings"), _path(folder, "session_routes"))
    from panelcast.sources.files import read_keyed_json, write_keyed_json
    from panelcast.sources.store import complete_version, new_version
    root = dataset_path(spark, "sensor_blend_weights", sig)
    done = complete_version(spark, root)
    if done is None:
        done = write_keyed_json(weights, new_version(root), "session_id", ["w1", "w2", "mae"])
    return read_keyed_json(spark, done, "session_id", ["w1", "w2", "mae"])


def apply_blend_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Each session's stored weights applied to its live Holt and AR forecasts; unweighted sessions get 0."""
    w = sensor_blend_weights(spark, folder).select("session_id", "w1", "w2")
    a = align_forecasts(spark, folder).join(w, "session_id", "left")
    weighted = F.col("w1").isNotNull()
    pm = F.coalesce(F.col("w1"), F.lit(0.0)) * F.col("holt") + F.coalesce(F.col("w2"), F.lit(0.0)) * F.col("ar")
    return a.select("session_id", "rank", weighted.alias("weighted"), pm.alias("pm"))


def nnls(X, y):
    """Non-negative least squares without intercept by trying every active set (few columns only)."""
    import itertools

    import numpy as np
    k = X.shape[1]
    best = (np.inf, np.zeros(k))
    for r in range(0, k + 1):
        for subset in itertools.combinations(range(k), r):
            coef = np.zeros(k)
            if subset:
                sol, *_ = np.linalg.lstsq(X[:, subset], y, rcond=None)
                if np.any(sol < -1e-12):
                    continue
                coef[list(subset)] = np.maximum(sol, 0.0)
            sse = float(np.sum((y - X @ coef) ** 2))
            if sse < best[0] - 1e-12:
                best = (sse, coef)
    return best[1], best[0]


def stack_coefficients(cells: DataFrame, models=MODELS, min_cells: int = 4) -> DataFrame:
    """Per session: non-negative coefficients of truth on the model forecasts and in-sample R²."""
    import numpy as np
    import pandas as pd

    cols = list(models)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        sid = pdf["session_id"].iloc[0]
        y = pdf["y"].to_numpy(float)
        X = pdf[cols].to_numpy(float)
        sst = float(np.sum((y - y.mean()) ** 2))
        if len(y) < min_cells or sst <= 0 or not np.all(np.isfinite(X)):
            return pd.DataFrame({"session_id": [sid], "coef": [[0.0] * len(cols)], "r2": [None]})
        coef, sse = nnls(X, y)
        return pd.DataFrame({"session_id": [sid], "coef": [list(map(float, coef))], "r2": [1 - sse / sst]})

    return (cells.select("session_id", "y", *cols).groupBy("session_id")
            .applyInPandas(fit, "session_id bigint, coef array<double>, r2 double"))


def stack_per_series(spark: SparkSession, folder: str, min_r2: float = 0.9) -> DataFrame:
    """Per-session non-negative stacking of the four forecasters, used live only when R² >= 0.9."""
    coefs = stack_coefficients(backtest_cells(spark, folder))
    a = align_forecasts(spark, folder).join(coefs, "session_id", "left")
    stacked = F.coalesce(F.col("r2") >= min_r2, F.lit(False))
    combo = None
    for i, m in enumerate(MODELS):
        part = F.col("coef")[i] * F.col(m)
        combo = part if combo is None else combo + part
    return a.select("session_id", "rank", stacked.alias("stacked"), "r2",
                    F.when(stacked, combo).otherwise(F.col("ar")).alias("pm"))


# ---------------------------------------------------------------- reference SQL (DuckDB), used by the tests

SENSOR_CLEAN_SQL = """
SELECT session_id, rank, (-rank)::INTEGER AS t, rank <= 12 AS is_target, pm,
       count(CASE WHEN rank >= 13 THEN pm END) OVER (PARTITION BY session_id) AS n_history
FROM (SELECT session_id, rank, max(pm) AS pm FROM sensor_readings GROUP BY session_id, rank)
"""

_HIST = f"WITH clean AS ({SENSOR_CLEAN_SQL}), hist AS (SELECT * FROM clean WHERE rank >= 13)"

ZSCORE_SESSIONS_SQL = f"""{_HIST},
s AS (SELECT *, avg(pm) OVER (PARTITION BY session_id) AS mean,
             stddev_samp(pm) OVER (PARTITION BY session_id) AS std FROM hist)
SELECT session_id, rank, mean, std, CASE WHEN std <> 0 THEN (pm - mean) / std END AS z FROM s
"""

MINMAX_SESSIONS_SQL = f"""{_HIST},
s AS (SELECT *, min(pm) OVER (PARTITION BY session_id) AS lo, max(pm) OVER (PARTITION BY session_id) AS hi FROM hist)
SELECT session_id, rank, lo, hi, CASE WHEN hi <> lo THEN (pm - lo) / (hi - lo) END AS scaled FROM s
"""

SENSOR_RUNNING_SUM_SQL = f"""{_HIST}
SELECT session_id, rank,
       CASE WHEN pm IS NOT NULL THEN sum(pm) OVER (PARTITION BY session_id ORDER BY rank DESC
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS running
FROM hist
"""

SENSOR_LOCAL_LINE_SQL = f"""{_HIST},
k AS (SELECT *, pm - lag(pm) OVER (PARTITION BY session_id ORDER BY rank DESC) AS k FROM hist)
SELECT session_id, rank, k, pm + k * rank AS intercept, pm + k AS next_point FROM k
"""


def _difference_features_sql() -> str:
    w = "(PARTITION BY session_id ORDER BY rank DESC)"
    cols = [f"lag(d, {k}) OVER {w} AS d_lag_{k}" if k else "d AS d_lag_0" for k in range(13)]
    for a, b in DIFF_BANDS:
        fr = f"(PARTITION BY session_id ORDER BY rank DESC ROWS BETWEEN {b} PRECEDING AND {a} PRECEDING)"
        if a == 0:
            fr = f"(PARTITION BY session_id ORDER BY rank DESC ROWS BETWEEN {b} PRECEDING AND CURRENT ROW)"
        cols += [f"coalesce(sum(d) OVER {fr}, 0) AS sum_{a}_{b}", f"avg(d) OVER {fr} AS mean_{a}_{b}",
                 f"stddev_samp(d) OVER {fr} AS std_{a}_{b}"]
    cols.append(f"lead(d) OVER {w} AS target")
    return f"""{_HIST},
d AS (SELECT *, pm - lag(pm) OVER {w} AS d FROM hist),
f AS (SELECT session_id, rank, {', '.join(cols)} FROM d)
SELECT *, mean_0_2 - mean_3_5 AS gap,
       CASE WHEN mean_0_2 <> 0 THEN (mean_0_2 - mean_3_5) / mean_0_2 END AS rel_gap FROM f
"""


SENSOR_DIFFERENCE_FEATURES_SQL = _difference_features_sql()


def _arrays_sql(origin: int) -> str:
    return f"""WITH RECURSIVE clean AS ({SENSOR_CLEAN_SQL}),
h AS (SELECT session_id, list(pm ORDER BY rank DESC) AS vals, avg(pm) AS mean, stddev_samp(pm) AS std
      FROM clean WHERE rank >= {origin} AND pm IS NOT NULL GROUP BY session_id)"""


def _moving_average_sql(origin: int, n: int) -> str:
    return f"""{_arrays_sql(origin)},
r AS (SELECT session_id, 0 AS step, list_slice(vals, greatest(len(vals) - {n} + 1, 1), len(vals)) AS buf,
             NULL::DOUBLE AS f FROM h
      UNION ALL
      SELECT session_id, step + 1,
             list_slice(list_append(buf, list_avg(buf)), greatest(len(buf) + 2 - {n}, 1), len(buf) + 1),
             list_avg(buf)
      FROM r WHERE step < {HORIZON})
SELECT session_id, ({origin} - step)::INTEGER AS rank, f AS pm FROM r WHERE step >= 1"""


MOVING_AVERAGE_FORECAST_SQL = _moving_average_sql(LIVE_ORIGIN, 3)

MOMENTUM_FORECAST_SQL = f"""{_arrays_sql(LIVE_ORIGIN)},
w AS (SELECT session_id, list_slice(vals, greatest(len(vals) - 12, 1), len(vals)) AS w FROM h),
r AS (SELECT session_id, 0 AS step, w[1] AS first, w[greatest(len(w) - 1, 1)] AS prev, w[len(w)] AS last,
             len(w) AS n, NULL::DOUBLE AS f FROM w
      UNION ALL
      SELECT session_id, step + 1, first, last,
             CASE WHEN n < 2 THEN last ELSE last + 0.2 * (last - prev) + 0.8 * (last - first) / (n - 1) END,
             n + 1,
             CASE WHEN n < 2 THEN last ELSE last + 0.2 * (last - prev) + 0.8 * (last - first) / (n - 1) END
      FROM r WHERE step < {HORIZON})
SELECT session_id, (13 - step)::INTEGER AS rank, f AS pm FROM r WHERE step >= 1
"""

HOLT_FORECAST_SQL = f"""{_arrays_sql(LIVE_ORIGIN)},
pos AS (SELECT session_id, pm, row_number() OVER (PARTITION BY session_id ORDER BY rank DESC) - 1 AS i
        FROM clean WHERE rank >= 13 AND pm IS NOT NULL),
line AS (SELECT session_id, regr_slope(pm, i) AS s, regr_intercept(pm, i) AS a FROM pos WHERE i < 10 GROUP BY 1),
init AS (SELECT h.*, (line.a - mean) / std AS za, line.s / std AS zs FROM h JOIN line USING (session_id)
         WHERE len(vals) >= 2 AND std IS NOT NULL AND std <> 0),
r AS (SELECT session_id, 0 AS i, za - zs AS l, zs AS b FROM init
      UNION ALL
      SELECT r.session_id, r.i + 1,
             0.8 * ((init.vals[r.i + 1] - init.mean) / init.std) + 0.2 * (r.l + r.b),
             0.2 * (0.8 * ((init.vals[r.i + 1] - init.mean) / init.std) + 0.2 * (r.l + r.b) - r.l) + 0.8 * r.b
      FROM r JOIN init USING (session_id) WHERE r.i < len(init.vals)),
fin AS (SELECT r.session_id, r.l, r.b, init.mean, init.std FROM r JOIN init USING (session_id)
        WHERE r.i = len(init.vals)),
steps AS (SELECT unnest(range(1, 13)) AS h)
SELECT session_id, (13 - h)::INTEGER AS rank, (l + h * b) * std + mean AS pm FROM fin, steps
UNION ALL
SELECT session_id, (13 - h)::INTEGER AS rank, vals[len(vals)] AS pm FROM h, steps
WHERE NOT (len(vals) >= 2 AND std IS NOT NULL AND std <> 0)
"""

_BACKTEST_CELLS = f"""{_moving_average_sql(BACKTEST_ORIGIN, 6)}"""

SENSOR_BACKTEST_SQL = f"""WITH cells AS (
  SELECT f.session_id, f.rank, f.pm AS f, c.pm AS y
  FROM ({_BACKTEST_CELLS}) f
  JOIN ({SENSOR_CLEAN_SQL}) c ON c.session_id = f.session_id AND c.rank = f.rank
  WHERE c.pm IS NOT NULL)
SELECT session_id, count(*) AS n, avg(abs(y - f)) AS mae FROM cells GROUP BY session_id
"""

REGRESSION_METRICS_SQL = f"""WITH cells AS (
  SELECT (25 - f.rank)::INTEGER AS h, f.pm AS f, c.pm AS y
  FROM ({_BACKTEST_CELLS}) f
  JOIN ({SENSOR_CLEAN_SQL}) c ON c.session_id = f.session_id AND c.rank = f.rank
  WHERE c.pm IS NOT NULL),
both_ AS (SELECT h, f, y FROM cells UNION ALL SELECT 0 AS h, f, y FROM cells)
SELECT h, count(*) AS n, avg(abs(y - f)) AS mae, avg((y - f) * (y - f)) AS mse,
       sqrt(avg((y - f) * (y - f))) AS rmse,
       CASE WHEN var_pop(y) > 0 THEN 1 - sum((y - f) * (y - f)) / (var_pop(y) * count(*)) END AS r2,
       avg(CASE WHEN y <> 0 THEN abs(y - f) / abs(y) END) AS mape
FROM both_ GROUP BY h
"""


def holt_winters_forecast(spark: SparkSession, folder: str, period: int = 12,
                          origin: int = LIVE_ORIGIN) -> DataFrame:
    """Next 12 readings by multiplicative trend and season (period 12), parameters refitted after every step."""
    a = session_arrays(spark, folder, origin).select("session_id", "vals")
    a = L.holt_winters_forecast(a, "vals", period, HORIZON)
    return _live_rows(a, "fc", origin, extra=["status"])


def holt_winters_backtest(spark: SparkSession, folder: str, period: int = 12) -> DataFrame:
    """Per-session MAE of Holt-Winters on the hidden ranks 13-24, fitted on ranks 25 and up.

    Puts the seasonal forecaster on the same footing as the four local forecasters of
    ``compare_models``. Sessions whose history is shorter than two seasons (or not positive)
    repeat their last reading, as the live forecaster does.
    """
    fc = holt_winters_forecast(spark, folder, period, BACKTEST_ORIGIN).filter(F.col("pm").isNotNull())
    return backtest_mae(fc, backtest_truth(spark, folder))
