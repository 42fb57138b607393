"""Cut series where their trend changes: stretches with a line each, at the least squared error plus a price per stretch."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Totals that differ by less count as equal.
TIE = 1e-9


def lines_from(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared error and slope of the least-squares lines through the first 1, 2, ... points; one point has slope NaN."""
    x, y = (x - x[0]).astype(np.longdouble), (y - y[0]).astype(np.longdouble)
    n = np.arange(1, len(x) + 1)
    sx, sy = np.cumsum(x), np.cumsum(y)
    xx, xy, yy = np.cumsum(x * x) - sx * sx / n, np.cumsum(x * y) - sx * sy / n, np.cumsum(y * y) - sy * sy / n
    slope = np.divide(xy, xx, out=np.full(len(x), np.nan, np.longdouble), where=n > 1)
    error = np.where(n > 2, np.maximum(yy - np.nan_to_num(slope) * xy, 0), 0)
    return error.astype(float), slope.astype(float)


def best_stretches(x: np.ndarray, y: np.ndarray, penalty: float, least: int) -> list[int]:
    """Ends of the stretches, first to last, of at least ``least`` points each; shorter series than two of them stay whole.

    Among equal totals the fewest stretches win, then the longest first one, then the longest second one, and so on.
    """
    n = len(x)
    if n < 2 * least:
        return [n]
    total, count, end = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    total[n] = 0
    for i in range(n - least, -1, -1):
        error, _ = lines_from(x[i:], y[i:])
        ends = np.arange(i + least, n + 1)
        totals = error[least - 1:] + penalty + total[ends]
        total[i] = totals.min()
        ends = ends[totals <= total[i] + TIE]
        end[i] = ends[count[ends] == count[ends].min()].max()
        count[i] = count[end[i]] + 1
    cuts = [int(end[0])]
    while cuts[-1] < n:
        cuts.append(int(end[cuts[-1]]))
    return cuts


def trend_stretches(df: DataFrame, key: str, t: str, y: str, penalty: float = 3.0, least: int = 3) -> DataFrame:
    """(key, segment, start, stop, readings, slope): the stretches of each series, counted from 1 at the newest.

    ``start`` and ``stop`` are the times of the oldest and newest reading, and ``slope`` is the line's rise per step of ``t``,
    NULL for a single reading. NULL readings are left out. Each series is gathered into one row, bounded by its length.
    """
    series = df.filter(F.col(y).isNotNull()).groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(F.col(t).cast("double").alias("t"), F.col(y).cast("double").alias("y"))), asc=False).alias("points"))
    kind = df.schema[t].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for i, name in enumerate(batch.column(key).to_pylist()):
                points = batch.column("points")[i].values
                x, values = (points.field(c).to_numpy(zero_copy_only=False) for c in ("t", "y"))
                first = 0
                for segment, last in enumerate(best_stretches(x, values, penalty, least), 1):
                    slope = float(lines_from(x[first:last], values[first:last])[1][-1]) if last - first > 1 else None
                    out.append((name, segment, x[last - 1], x[first], last - first, slope))
                    first = last
            types = (batch.schema.field(key).type, pa.int32(), pa.float64(), pa.float64(), pa.int64(), pa.float64())
            names = (key, "segment", "start", "stop", "readings", "slope")
            yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in out], t) for c, t in enumerate(types)], names=list(names))

    found = series.mapInArrow(cut, f"`{key}` {df.schema[key].dataType.simpleString()}, segment int, start double, stop double, readings long, slope double")
    return found.withColumns({c: F.col(c).cast(kind) for c in ("start", "stop")})
