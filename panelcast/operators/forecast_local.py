"""Per-series forecasters, each one Spark job over all series.

A series' history is gathered once into an ordered array (one row per series, bounded by the
series length). Recurrences with a fixed state (moving average, momentum, Holt) run as built-in
``aggregate`` expressions inside the JVM; fits that need linear algebra (autoregression,
Holt-Winters, non-negative stacking) run in ``mapInPandas`` over those per-series rows, so no
extra shuffle is needed and each batch crosses to Python once through Arrow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def series_arrays(df: DataFrame, keys: list[str], t: str, y: str, name: str = "vals",
                  start_points: int = 10) -> DataFrame:
    """One row per series: non-NULL ``y`` values in ascending ``t`` order, plus their statistics.

    Adds ``mean`` and ``std`` (sample) and the least-squares line ``start_icpt + start_slope * i``
    through the first ``start_points`` values at ``i = 0, 1, ...``. They are computed as plain
    aggregates in the same pass, so array lambdas downstream only read finished columns.
    """
    w = Window.partitionBy(*keys).orderBy(t)
    present = df.filter(F.col(y).isNotNull()).withColumn("_i", F.row_number().over(w) - 1)
    head = F.col("_i") < start_points
    pairs = F.sort_array(F.collect_list(F.struct(F.col(t).alias("t"), F.col(y).alias("y"))))
    return (present.groupBy(*keys).agg(
        F.transform(pairs, lambda s: s["y"]).alias(name),
        F.avg(y).alias("mean"), F.stddev_samp(y).alias("std"),
        F.regr_slope(F.when(head, F.col(y)), F.when(head, F.col("_i").cast("double"))).alias("start_slope"),
        F.regr_intercept(F.when(head, F.col(y)), F.when(head, F.col("_i").cast("double"))).alias("start_icpt"),
    ))


def moving_average_expr(vals: str, n: int, horizon: int) -> Column:
    """Recursive mean of the last ``n`` values, forecasts included (all values while fewer than ``n``)."""
    mean_buf = "aggregate(acc.buf, 0D, (s, x) -> s + x) / size(acc.buf)"
    return F.expr(f"""
      aggregate(sequence(1, {horizon}),
        named_struct('buf', slice({vals}, greatest(size({vals}) - {n} + 1, 1), {n}),
                     'out', cast(array() as array<double>)),
        (acc, i) -> named_struct(
          'buf', slice(concat(acc.buf, array({mean_buf})), greatest(size(acc.buf) + 2 - {n}, 1), {n}),
          'out', concat(acc.out, array({mean_buf}))),
        acc -> acc.out)""")


def momentum_expr(vals: str, alpha: float, history: int, horizon: int) -> Column:
    """``y[n+1] = y[n] + a(y[n] - y[n-1]) + (1-a)(y[n] - y[1])/(n-1)`` from the last ``history`` values."""
    a = float(alpha)
    w = f"slice({vals}, greatest(size({vals}) - {history - 1}, 1), {history})"
    step = (f"CASE WHEN acc.n < 2 THEN acc.last ELSE acc.last + {a} * (acc.last - acc.prev) "
            f"+ {1 - a} * (acc.last - acc.first) / (acc.n - 1) END")
    return F.expr(f"""
      aggregate(sequence(1, {horizon}),
        named_struct('first', element_at({w}, 1),
                     'prev', element_at({w}, greatest(size({w}) - 1, 1)),
                     'last', element_at({w}, -1),
                     'n', size({w}),
                     'out', cast(array() as array<double>)),
        (acc, i) -> named_struct('first', acc.first, 'prev', acc.last, 'last', {step},
                                 'n', acc.n + 1, 'out', concat(acc.out, array({step}))),
        acc -> acc.out)""")


def holt_expr(vals: str, alpha: float, beta: float, horizon: int) -> Column:
    """Holt's linear trend on z-scores, started from the least-squares line of ``series_arrays``.

    The start line ``a + s*i`` gives level ``a - s`` and trend ``s`` (on the z scale). For each
    value ``l' = alpha*y + (1-alpha)(l+b)`` and ``b' = beta(l'-l) + (1-beta)b``; forecasts
    ``l + h*b`` are unscaled. Series with one value or zero or NULL spread get their last value.
    """
    al, be = float(alpha), float(beta)
    zs = "(start_slope / std)"
    zi = "((start_icpt - mean) / std)"
    y = "((x - mean) / std)"
    lvl = f"({al} * {y} + {1 - al} * (acc.l + acc.b))"
    fc = f"""aggregate({vals}, named_struct('l', {zi} - {zs}, 'b', {zs}),
               (acc, x) -> named_struct('l', {lvl}, 'b', {be} * ({lvl} - acc.l) + {1 - be} * acc.b),
               acc -> transform(sequence(1, {horizon}), h -> (acc.l + h * acc.b) * std + mean))"""
    last = f"array_repeat(element_at({vals}, -1), {horizon})"
    usable = f"size({vals}) >= 2 AND std IS NOT NULL AND std <> 0"
    return F.expr(f"CASE WHEN {usable} THEN {fc} ELSE {last} END")


def fitted_holt_expr(vals: str, alpha: float, beta: float, horizon: int) -> Column:
    """Holt's linear trend from the start level and trend with the least sum of squared one-step errors.

    Level, trend and errors stay linear in the unknown start, so one pass carries their weights on it next to
    their constants and adds up the normal equations of the two unknowns. An exact line is thus continued exactly.
    A single value is repeated.
    """
    al, ab = float(alpha), float(alpha) * float(beta)
    # Constant part and weights on the start level (p) and trend (q), of the level and of the trend.
    ahead = {"": "(acc.l + acc.b)", "p": "(acc.lp + acc.bp)", "q": "(acc.lq + acc.bq)"}
    error = {"": "(x - acc.l - acc.b)", "p": "(-acc.lp - acc.bp)", "q": "(-acc.lq - acc.bq)"}
    fields = {f"l{k}": f"{ahead[k]} + {al} * {error[k]}" for k in ahead} | {f"b{k}": f"acc.b{k} + {ab} * {error[k]}" for k in ahead}
    fields |= {name: f"acc.{name} + {error[i]} * {error[j]}" for name, i, j in
               (("pp", "p", "p"), ("pq", "p", "q"), ("qq", "q", "q"), ("p1", "p", ""), ("q1", "q", ""))}
    start = ", ".join(f"'{f}', {1.0 if f in ('lp', 'bq') else 0.0}D" for f in fields)
    step = ", ".join(f"'{f}', {e}" for f, e in fields.items())
    level, trend = "(acc.pq * acc.q1 - acc.qq * acc.p1) / det", "(acc.pq * acc.p1 - acc.pp * acc.q1) / det"
    fit = f"""aggregate({vals}, named_struct({start}), (acc, x) -> named_struct({step}), acc -> aggregate(
                array(acc.pp * acc.qq - acc.pq * acc.pq), array(0D), (none, det) -> transform(sequence(1, {horizon}), h ->
                  acc.l + h * acc.b + (acc.lp + h * acc.bp) * {level} + (acc.lq + h * acc.bq) * {trend})))"""
    return F.expr(f"CASE WHEN size({vals}) > 1 THEN {fit} ELSE array_repeat(element_at({vals}, 1), {horizon}) END")


def _ar_one(vals: np.ndarray, p: int, horizon: int) -> tuple[list[float], str]:
    n = len(vals)
    std = float(np.std(vals, ddof=1)) if n > 1 else float("nan")
    if n < p + 3 or not np.isfinite(std) or vals.min() == vals.max():
        return [float(vals[-1])] * horizon, "fallback"
    mean = float(np.mean(vals))
    z = (vals - mean) / std
    rows = n - p - 1
    X = np.ones((rows, p + 2))
    for j in range(p + 1):
        X[:, j + 1] = z[p - j: p - j + rows]
    target = z[p + 1: p + 1 + rows]
    coef, *_ = np.linalg.lstsq(X, target, rcond=None)
    buf = list(z)
    out = []
    for _ in range(horizon):
        x = np.array([1.0] + [buf[-1 - j] for j in range(p + 1)])
        nxt = float(x @ coef)
        buf.append(nxt)
        out.append(nxt * std + mean)
    return out, "ok"


def autoregressive_forecast(arrays: DataFrame, vals: str, order: str, horizon: int,
                            out: str = "ar", status: str = "ar_status") -> DataFrame:
    """Least-squares autoregression with intercept on z-scores, lags 0..p, applied recursively.

    Each input row is one series and passes through with ``out`` (the forecast array) and
    ``status`` added. Rank-deficient designs take the least-norm solution. Series with fewer than
    ``p + 3`` values or zero spread return their last value with status ``fallback``.
    """
    schema = arrays.schema.simpleString()[len("struct<"):-1].replace(":", " ")
    schema = f"{schema}, {out} array<double>, {status} string"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            fcs, flags = [], []
            for v, p in zip(pdf[vals], pdf[order]):
                f, s = _ar_one(np.asarray(v, dtype=float), int(p), horizon)
                fcs.append(f)
                flags.append(s)
            yield pdf.assign(**{out: fcs, status: flags})

    return arrays.mapInPandas(run, schema)


def steps(df: DataFrame, fc: str, step: str = "h") -> DataFrame:
    """Explode a forecast array into one row per step, steps numbered from 1."""
    cols = [c for c in df.columns if c != fc]
    return df.select(*cols, F.posexplode(fc).alias("_pos", "yhat")).withColumn(step, (F.col("_pos") + 1).cast("int")).drop("_pos")


HW_GRID = np.array([0.1, 0.3, 0.5, 0.7, 0.9])


def _hw_sse(y: np.ndarray, period: int, a: np.ndarray, b: np.ndarray, g: np.ndarray):
    """One-step squared error of multiplicative-trend, multiplicative-season smoothing for many parameter sets.

    Start: level = mean of the first season, trend = (second season mean / first) ** (1 / period),
    seasonal indices = first season / level. Returns (sse, level, trend, last season) per set.
    """
    m = period
    level0 = y[:m].mean()
    trend0 = (y[m:2 * m].mean() / level0) ** (1.0 / m)
    k = a.shape[0]
    lvl = np.full(k, level0)
    tr = np.full(k, trend0)
    season = np.tile(y[:m] / level0, (k, 1))
    sse = np.zeros(k)
    for t in range(m, len(y)):
        s_old = season[:, t % m]
        fc = lvl * tr * s_old
        sse += (y[t] - fc) ** 2
        new_lvl = a * y[t] / s_old + (1 - a) * lvl * tr
        tr = b * (new_lvl / lvl) + (1 - b) * tr
        season[:, t % m] = g * y[t] / new_lvl + (1 - g) * s_old
        lvl = new_lvl
    return sse, lvl, tr, season


def holt_winters_refit(y: np.ndarray, period: int = 12, horizon: int = 12) -> tuple[list[float], str]:
    """Forecasts one step at a time, refitting the smoothing parameters on a grid after each step."""
    if len(y) < 2 * period or np.any(~np.isfinite(y)) or np.any(y <= 0):
        return [float(y[-1])] * horizon, "fallback"
    A, B, G = np.meshgrid(HW_GRID, HW_GRID, HW_GRID, indexing="ij")
    a, b, g = A.ravel(), B.ravel(), G.ravel()
    series = list(map(float, y))
    out = []
    for _ in range(horizon):
        arr = np.asarray(series)
        sse, lvl, tr, season = _hw_sse(arr, period, a, b, g)
        sse = np.where(np.isfinite(sse), sse, np.inf)
        best = int(np.argmin(sse))
        nxt = float(lvl[best] * tr[best] * season[best, len(arr) % period])
        if not np.isfinite(nxt) or nxt <= 0:
            nxt = series[-1]
        out.append(nxt)
        series.append(nxt)
    return out, "ok"


def holt_winters_forecast(arrays: DataFrame, vals: str, period: int, horizon: int, out: str = "fc",
                          status: str = "status") -> DataFrame:
    """Multiplicative Holt-Winters per series row; needs positive values and two full seasons."""
    schema = arrays.schema.simpleString()[len("struct<"):-1].replace(":", " ")
    schema = f"{schema}, {out} array<double>, {status} string"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            res = [holt_winters_refit(np.asarray(v, dtype=float), period, horizon) for v in pdf[vals]]
            yield pdf.assign(**{out: [r[0] for r in res], status: [r[1] for r in res]})

    return arrays.mapInPandas(run, schema)
