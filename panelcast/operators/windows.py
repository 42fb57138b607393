"""Ordered per-series window features.

All frames are row frames over ``Panel.ordered``: a lag counts rows, not calendar time. Every
feature of one call is emitted in a single ``select``, so Spark plans one exchange and one sort
for the whole feature set instead of one per column.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from panelcast.panel import Panel


def lag_columns(panel: Panel, col: str, lags: Iterable[int], gap: int = 0, name: str | None = None) -> dict[str, Column]:
    """``{name}_lag_k`` is the value ``k + gap`` rows back; lag 0 is the row itself."""
    name = name or col
    w = panel.ordered
    return {f"{name}_lag_{k}": (F.col(col) if k + gap == 0 else F.lag(col, k + gap).over(w)) for k in lags}


def lead_columns(panel: Panel, col: str, leads: Iterable[int], name: str | None = None) -> dict[str, Column]:
    name = name or col
    return {f"{name}_lead_{k}": F.lead(col, k).over(panel.ordered) for k in leads}


def difference(panel: Panel, col: str, k: int = 1) -> Column:
    """``x[t] - x[t-k]``."""
    return F.col(col) - F.lag(col, k).over(panel.ordered)


def band_stat(panel: Panel, col: str, a: int, b: int, stat: str, gap: int = 0) -> Column:
    """Statistic over the non-NULL values among lags ``a..b`` (shifted by ``gap``), without lag columns.

    ``sum`` of an all-NULL band is 0; mean, std (sample), min, max and median are NULL then.
    """
    frame = panel.rows(-(b + gap), -(a + gap))
    c = F.col(col)
    if stat == "mean":
        return F.avg(c).over(frame)
    if stat == "sum":
        return F.coalesce(F.sum(c).over(frame), F.lit(0.0))
    if stat == "std":
        return F.stddev_samp(c).over(frame)
    if stat == "min":
        return F.min(c).over(frame)
    if stat == "max":
        return F.max(c).over(frame)
    if stat == "median":
        return F.percentile(c, 0.5).over(frame)
    if stat == "count":
        return F.count(c).over(frame)
    raise ValueError(f"unknown statistic {stat!r}")


def rolling_stat(panel: Panel, col: str, n: int, shift: int, stat: str) -> Column:
    """Statistic of the full window of ``n`` rows ending ``shift`` rows back; NULL unless all ``n`` are non-NULL."""
    frame = panel.rows(-(shift + n - 1), -shift)
    full = F.count(col).over(frame) == n
    return F.when(full, band_stat(panel, col, shift, shift + n - 1, stat))


def ewm_mean(panel: Panel, col: str, alpha: float, shift: int) -> Column:
    """Adjusted exponential mean ``sum (1-alpha)^j x[t-shift-j] / sum (1-alpha)^j`` over non-NULL terms.

    Missing rows age the weights of older values. Weights are kept relative to the newest value, so
    a gap of any length leaves the mean as it is instead of letting all weights vanish.
    """
    values = F.collect_list(F.struct(F.col(col).cast("double").alias("x"))).over(panel.rows(Window.unboundedPreceding, -shift))
    state = lambda total, weight, gap: F.struct(total.alias("total"), weight.alias("weight"), gap.alias("gap"))
    start = state(F.lit(0.0), F.lit(0.0), F.lit(0))

    def step(a: Column, v: Column) -> Column:
        aged = F.pow(F.lit(1.0 - alpha), a["gap"] + 1)
        return F.when(v["x"].isNull(), state(a["total"], a["weight"], a["gap"] + 1)).otherwise(
            state(a["total"] * aged + v["x"], a["weight"] * aged + 1.0, F.lit(0)))

    return F.aggregate(values, start, step, lambda a: F.when(a["weight"] > 0, a["total"] / a["weight"]))


def running_sum(panel: Panel, col: str) -> Column:
    """Cumulative sum of non-NULL values; a NULL row stays NULL and the sum resumes after it."""
    total = F.sum(col).over(panel.rows(Window.unboundedPreceding, 0))
    return F.when(F.col(col).isNotNull(), total)


def first_active(panel: Panel, y: str, t: str | None = None) -> Column:
    """The series' least time with ``y > 0``, NULL when it never has one."""
    t = t or panel.time
    return F.min(F.when(F.col(y) > 0, F.col(t))).over(panel.group)


def age_since_launch(panel: Panel, y: str) -> Column:
    """``max(t - first_active + 1, 0)``; 0 for every row of a never-active series."""
    fa = first_active(panel, y)
    return F.coalesce(F.greatest(F.col(panel.time) - fa + 1, F.lit(0)), F.lit(0)).cast("int")
