"""Direct sensor forecasts: one pooled model per step ahead for the change since the newest reading.

No forecast feeds another, so errors don't add up over the steps as in the recursive model.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import models as M
from panelcast.operators import windows as W
from panelcast.plans import sensors as S
from panelcast.plans.sensor_models import observed
from panelcast.sources.store import cut_lineage, input_signature

LAGS = range(12)
RECENT = ("sum", "mean", "std", "max", "min")
STEP_FEATURES = [*(f"d_lag_{j}" for j in LAGS), *(f"recent_{s}" for s in RECENT)]
#: Trees need a value in every cell; this one lies far below all changes, so they can tell missing ones apart.
MISSING = -1e6


def step_features(obs: DataFrame, h: int) -> DataFrame:
    """Readings (session_id, t, pm) with their last 12 changes over ``h`` readings and the next such change as target."""
    changes = obs.withColumn("d", W.difference(S.SESSIONS, "pm", h))
    known = F.count("d").over(S.SESSIONS.rows(-2, 0)) > 0
    recent = {f"recent_{s}": F.when(known, W.band_stat(S.SESSIONS, "d", 0, 2, s)) for s in RECENT}
    ordered = S.SESSIONS.ordered
    return changes.select("session_id", "t", "pm", *[c.alias(n) for n, c in (W.lag_columns(S.SESSIONS, "d", LAGS) | recent).items()],
                          (F.lead("pm", h).over(ordered) - F.col("pm")).alias("target"), F.lead("t", 1).over(ordered).isNull().alias("newest"))


def direct_forecast(obs: DataFrame, origin: int, max_iter: int = 10, depth: int = 4, seed: int = 1, parallelism: int = 6) -> DataFrame:
    """(session_id, rank, pm) for the 12 ranks below ``origin``.

    Sessions with one reading repeat it, and so do all sessions for steps that no session is long enough to learn.
    """
    def step(h: int) -> DataFrame:
        rows = M.assemble(step_features(obs, h), STEP_FEATURES, fill=MISSING)
        train, newest = M.compact(rows.filter(F.col("target").isNotNull()), ["features", "target"]), rows.filter("newest")
        if train.isEmpty():
            changed = newest.withColumn("change", F.lit(0.0))
        else:
            changed = M.predict(M.gbt_regressor("squared", max_iter, depth, seed=seed, label="target").fit(train), newest, "change")
        train.unpersist()
        change = F.when(F.col("t") > 1, F.col("change")).otherwise(0.0)
        return changed.select("session_id", F.lit(origin - h).cast("int").alias("rank"), (F.col("pm") + change).alias("pm"))

    steps = M.run_parallel([lambda h=h: step(h) for h in range(1, S.HORIZON + 1)], parallelism)
    return cut_lineage(reduce(DataFrame.unionByName, steps))


def sensor_direct_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks 12 to 1 of every session; the backtest on ranks 24 to 13 reports its error per step ahead and overall."""
    hidden = direct_forecast(observed(spark, folder, S.BACKTEST_ORIGIN), S.BACKTEST_ORIGIN)
    cells = hidden.join(S.backtest_truth(spark, folder), ["session_id", "rank"]).withColumn("h", S.BACKTEST_ORIGIN - F.col("rank"))
    M.report(spark, "sensor_direct_backtest", S.regression_metrics_of(cells, "y", "pm", "h").select("h", "n", "mae"),
             input_signature(spark, f"{folder.rstrip('/')}/sensor_readings.parquet"))
    return direct_forecast(observed(spark, folder, S.LIVE_ORIGIN), S.LIVE_ORIGIN)
