"""Pooled sensor models: one boosted model of the next first difference, used recursively 12 steps.

Training rows are every history reading with its 21 difference features. Forecasting keeps only
each session's last 14 readings (enough for lag 12 of the differences), predicts the next
difference for all sessions at once and appends the new reading, step by step within one row per session.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.operators import models as M
from panelcast.plans import sensors as S
from panelcast.sources.files import write_csv, write_keyed_json
from panelcast.sources.store import cut_lineage, dataset_path, input_signature, materialize, new_version
from panelcast.sources.tables import read_table

TAIL = 14


def _sig(spark: SparkSession, folder: str) -> tuple:
    return input_signature(spark, f"{folder.rstrip('/')}/sensor_readings.parquet",
                           f"{folder.rstrip('/')}/session_routes.parquet")


def observed(spark: SparkSession, folder: str, origin: int) -> DataFrame:
    """Non-NULL readings at ranks >= origin, renumbered so time counts readings (holes closed)."""
    clean = S.sensor_ingest(spark, folder).filter((F.col("rank") >= origin) & F.col("pm").isNotNull())
    return clean.select("session_id", "rank", "pm",
                        F.row_number().over(Window.partitionBy("session_id").orderBy(F.desc("rank"))).alias("t"))


def training_rows(obs: DataFrame) -> DataFrame:
    return M.assemble(S.difference_features(obs), S.DIFF_FEATURES)


def latest_features(readings: str) -> dict[str, Column]:
    """The difference features of a series' newest reading, but for the gaps, from the array of its last readings, oldest first."""
    back = lambda k: F.get(readings, F.size(readings) - 1 - k)
    diffs = [back(k) - back(k + 1) for k in S.DIFF_LAGS]
    cols = {f"d_lag_{k}": d for k, d in zip(S.DIFF_LAGS, diffs)}
    for a, b in S.DIFF_BANDS:
        known = F.array_compact(F.array(*diffs[a:b + 1]))
        total, n = F.aggregate(known, F.lit(0.0), lambda s, x: s + x), F.size(known)
        spread = F.aggregate(known, F.lit(0.0), lambda s, x: s + (x - total / n) * (x - total / n))
        cols |= {f"sum_{a}_{b}": total, f"mean_{a}_{b}": F.try_divide(total, n), f"std_{a}_{b}": F.when(n > 1, F.sqrt(spread / (n - 1)))}
    return cols


def recursive_forecast(spark: SparkSession, obs: DataFrame, models: dict, segment_of: DataFrame | None,
                       origin: int, steps: int = S.HORIZON) -> DataFrame:
    """12 recursive steps for all sessions: (session_id, rank, pm), rank = origin - step.

    ``models`` maps a segment value (``None`` for the default) to a fitted model; ``segment_of``
    gives each session's segment. Sessions with a single reading repeat it. Each session is one row whose last readings
    are an array, so all steps after the grouping are column expressions without a shuffle.
    """
    tail = F.transform(F.slice(F.sort_array(F.collect_list(F.struct("t", "pm")), asc=False), 1, TAIL), lambda r: r["pm"])
    last = obs.groupBy("session_id").agg(F.reverse(tail).alias("x")).withColumns({
        "single": F.size("x") == 1, "made": F.expr("cast(array() as array<double>)")})
    last = cut_lineage(last if segment_of is None else last.join(segment_of, "session_id", "left"))
    state, parts = ["session_id", "single", "made", "x"], []
    # Column expressions are made once for all steps; building and planning them takes longer than running them.
    latest = latest_features("x")
    gaps = {"gap": F.col("mean_0_2") - F.col("mean_3_5")}
    gaps["rel_gap"] = F.try_divide(gaps["gap"], F.col("mean_0_2"))
    filled = [F.coalesce(c, F.lit(0.0)).alias(c) for c in S.DIFF_FEATURES]
    vector = VectorAssembler(inputCols=S.DIFF_FEATURES, outputCol="features")
    pm = F.element_at("x", -1) + F.when(F.col("single"), 0.0).otherwise(F.col("dhat"))
    made = F.concat("made", F.array("pm")).alias("made")
    moved = F.slice(F.concat("x", F.array("pm")), F.greatest(F.size("x") + 2 - TAIL, F.lit(1)), TAIL).alias("x")
    for seg, model in models.items():
        rows = last if len(models) == 1 else last.filter(F.col("segment").eqNullSafe(seg))
        for _ in range(steps):
            features = rows.withColumns(latest).withColumns(gaps).select(*state, *filled)
            rows = M.predict(model, vector.transform(features), "dhat").select(*state, pm.alias("pm")).select("session_id", "single", made, moved)
        parts.append(rows.select("session_id", F.posexplode("made").alias("step", "pm")))
    return cut_lineage(reduce(DataFrame.unionByName, parts).select("session_id", (F.lit(origin - 1) - F.col("step")).cast("int").alias("rank"), "pm"))


def fit_pooled(rows: DataFrame, loss: str = "absolute", seed: int = 1, max_iter: int = 10, depth: int = 4):
    lab = M.compact(rows.filter(F.col("target").isNotNull()), ["features", "target"])
    model = M.gbt_regressor(loss, max_iter, depth, seed=seed, label="target").fit(lab)
    lab.unpersist()
    return model


def pooled_forecast(spark: SparkSession, folder: str, origin: int = S.LIVE_ORIGIN) -> DataFrame:
    obs = observed(spark, folder, origin).persist()
    forecast = recursive_forecast(spark, obs, {None: fit_pooled(training_rows(obs))}, None, origin)
    obs.unpersist()
    return forecast


def pooled_live_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The pooled difference model fitted on all history, forecasting ranks 12-1; stored and shared."""
    return materialize(spark, dataset_path(spark, "sensor_pooled_forecast", _sig(spark, folder)),
                       lambda: pooled_forecast(spark, folder))


def pooled_backtest_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The pooled difference model refitted on ranks 25 and up, forecasting the hidden ranks 24-13; stored."""
    return materialize(spark, dataset_path(spark, "sensor_pooled_backtest", _sig(spark, folder)),
                       lambda: pooled_forecast(spark, folder, S.BACKTEST_ORIGIN))


def pooled_sensor_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Per-session backtest MAE of the pooled difference model on the hidden ranks 13-24.

    The same stored backtest forecast feeds the weight search of ``sensor_ensemble``.
    """
    return S.backtest_mae(pooled_backtest_forecast(spark, folder), S.backtest_truth(spark, folder))


def sensor_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """12 target readings per session: the pooled difference model, or per-session AR where routed linear.

    Both branches are stored as tables and reused on rerun while complete; the routed result is
    written as CSV of (session_id, rank, pm).
    """
    sig = _sig(spark, folder)
    pooled = pooled_live_forecast(spark, folder)
    linear = materialize(spark, dataset_path(spark, "sensor_linear_forecast", sig),
                         lambda: S.autoregressive_forecast(spark, folder).select("session_id", "rank", "pm"))
    routes = read_table(spark, folder, "session_routes").select("session_id", "route")
    j = (pooled.withColumnRenamed("pm", "_pooled").join(linear.withColumnRenamed("pm", "_linear"),
                                                         ["session_id", "rank"], "left")
         .join(routes, "session_id", "left"))
    pm = F.when((F.col("route") == "linear") & F.col("_linear").isNotNull(), F.col("_linear")).otherwise(F.col("_pooled"))
    out = j.select("session_id", "rank", pm.alias("pm"))
    write_csv(out, new_version(dataset_path(spark, "sensor_forecast_csv", sig)))
    return out


def forecast_by_segment(spark: SparkSession, folder: str, max_iter: int = 10) -> DataFrame:
    """A separate pooled model per route group (sessions without a route form their own group)."""
    obs = observed(spark, folder, S.LIVE_ORIGIN).persist()
    segment_of = read_table(spark, folder, "session_routes").select("session_id", F.col("route").alias("segment"))
    rows = training_rows(obs).join(segment_of, "session_id", "left")
    segments = [r[0] for r in obs.join(segment_of, "session_id", "left").select("segment").distinct().collect()]
    models = {}
    for seg in segments:
        part = rows.filter(F.col("segment").isNull() if seg is None else F.col("segment") == seg)
        models[seg] = fit_pooled(part, max_iter=max_iter)
    fc = recursive_forecast(spark, obs, models, segment_of, S.LIVE_ORIGIN)
    return fc.join(segment_of, "session_id", "left").select("session_id", "rank", "segment", "pm")


def forecast_variants(spark: SparkSession, folder: str, max_iter: int = 20, depth: int = 4) -> DataFrame:
    """The pooled forecast for seeds 1 and 2, stopped by mean absolute error (mae) or root mean squared error (rmse); stored.

    All trees are grown with absolute loss. The metric only decides how many of them are kept: those up to the
    round with the least error on the newest change of each session (rank 14), which no tree learns from.
    """
    settings = [(f"s{seed}_{metric}", seed, loss, depth) for seed in (1, 2) for metric, loss in (("mae", "absolute"), ("rmse", "squared"))]
    return materialize(spark, dataset_path(spark, "sensor_variants", _sig(spark, folder), max_iter, depth),
                       lambda: stopped_forecasts(spark, folder, settings, max_iter))


def stopped_forecasts(spark: SparkSession, folder: str, settings: list[tuple[str, int, str, int]], max_iter: int) -> DataFrame:
    """One pooled forecast per (model, seed, stopping loss, depth); settings that differ only in the loss share their longest fit."""
    obs = observed(spark, folder, S.LIVE_ORIGIN).persist()
    rows = training_rows(obs).filter(F.col("target").isNotNull())
    newest = F.col("rank") == S.LIVE_ORIGIN + 1
    train, valid = (M.compact(rows.filter(c), ["features", "target"]) for c in (~newest, newest))
    longest, parts = {}, []
    for name, seed, loss, depth in settings:
        if (seed, depth) not in longest:
            longest[seed, depth] = M.gbt_regressor("absolute", max_iter, depth, seed=seed, label="target").fit(train)
        model = M.first_rounds(longest[seed, depth], M.best_round(longest[seed, depth], valid, loss))
        forecast = recursive_forecast(spark, obs, {None: model}, None, S.LIVE_ORIGIN)
        parts.append(forecast.select(F.lit(name).alias("model"), "session_id", "rank", "pm"))
    for frame in (obs, train, valid):
        frame.unpersist()
    return reduce(DataFrame.unionByName, parts)


def sensor_random_forest(spark: SparkSession, folder: str, depth: int = 10, min_rows: int = 2,
                         trees: int = 20, seed: int = 1) -> DataFrame:
    """Regression forest of the next difference; trains on ranks above 14, validates on rank 14."""
    rows = S.difference_features(S.history_rows(spark, folder).select("session_id", "t", "rank", "pm"))
    rows = M.assemble(rows, S.DIFF_FEATURES)
    train = M.compact(rows.filter((F.col("rank") > 14) & F.col("target").isNotNull()), ["features", "target"])
    rf = RandomForestRegressor(featuresCol="features", labelCol="target", maxDepth=depth, minInstancesPerNode=min_rows,
                               numTrees=trees, seed=seed)
    model = rf.fit(train)
    valid = M.predict(model, rows.filter((F.col("rank") == 14) & F.col("target").isNotNull()))
    mae = valid.agg(F.avg(F.abs(F.col("yhat") - F.col("target")))).first()[0]
    pred = M.predict(model, rows.filter(F.col("rank") == 13))
    return pred.select("session_id", "yhat", F.lit(mae).cast("double").alias("valid_mae"))


FORECASTERS = ("ma", "momentum", "holt", "ar", "pooled")


def best_pairs(cells: DataFrame, models: tuple[str, ...] = FORECASTERS) -> DataFrame:
    """(session_id, first, second): the two forecasters with the least mean absolute error; ties by name."""
    errors = [F.struct(F.coalesce(F.avg(F.abs(F.col(m) - F.col("y"))), F.lit(float("inf"))).alias("mae"), F.lit(m).alias("model")) for m in models]
    ranked = cells.groupBy("session_id").agg(F.sort_array(F.array(*errors)).alias("ranked"))
    return ranked.select("session_id", F.col("ranked")[0]["model"].alias("first"), F.col("ranked")[1]["model"].alias("second"))


def sensor_ensemble(spark: SparkSession, folder: str) -> DataFrame:
    """Final 12-step forecast: each session blends the two of five forecasters that did best on its backtest.

    The backtest hides ranks 13-24. Each session's weights are searched there and applied to the live
    forecasts; sessions without weights keep the pooled forecast. Weights are written keyed by session, and the
    backtest MAE of every forecaster and of the blend is reported.
    """
    sig = _sig(spark, folder)

    def side_by_side(pooled: DataFrame, origin: int) -> DataFrame:
        local = S.local_forecasts(spark, folder, origin).drop("route", "status")
        return pooled.withColumnRenamed("pm", "pooled").join(local, ["session_id", "rank"], "left")

    def chosen(name: str) -> Column:
        return F.coalesce(*(F.when(F.col(name) == m, F.col(m)) for m in FORECASTERS))

    hidden = cut_lineage(side_by_side(pooled_backtest_forecast(spark, folder), S.BACKTEST_ORIGIN)
                         .join(S.backtest_truth(spark, folder), ["session_id", "rank"]))
    pairs = best_pairs(hidden)
    cells = hidden.join(pairs, "session_id").withColumns({"a": chosen("first"), "b": chosen("second")})
    weights = cut_lineage(S.search_blend_weights(cells, "a", "b").join(pairs, "session_id"))
    write_keyed_json(weights, new_version(dataset_path(spark, "sensor_ensemble_weights", sig)), "session_id", ["w1", "w2", "mae"])
    blend = F.col("w1") * chosen("first") + F.col("w2") * chosen("second")
    M.report(spark, "sensor_ensemble_backtest_mae", hidden.join(weights, "session_id").agg(
        *(F.avg(F.abs(F.col(m) - F.col("y"))).alias(m) for m in FORECASTERS), F.avg(F.abs(blend - F.col("y"))).alias("blend")), sig)
    live = side_by_side(pooled_live_forecast(spark, folder), S.LIVE_ORIGIN).join(weights, "session_id", "left")
    return live.select("session_id", "rank", F.coalesce(blend, F.col("pooled")).alias("pm"))


BOOSTED = ("s1_mae", "s1_rmse", "s2_mae", "s2_rmse", "deep")


def blend_all(forecasts: DataFrame) -> DataFrame:
    """Two fixed blends of the seven forecasters' columns: ``pm`` leans on the four shallow models, ``pm_mixed`` on the deep one too."""
    shallow = (F.col("s1_mae") + F.col("s1_rmse") + F.col("s2_mae") + F.col("s2_rmse")) / 4
    local = 0.6 * F.col("holt") + 0.4 * F.col("ar")
    mixed = 0.3 * F.col("s2_mae") + 0.2 * F.col("s2_rmse") + 0.2 * F.col("deep") + 0.15 * F.col("holt") + 0.15 * F.col("ar")
    return forecasts.withColumns({"pm": 0.785 * shallow + 0.215 * local, "pm_mixed": mixed})


def sensor_final_blend(spark: SparkSession, folder: str, max_iter: int = 20, deep: int = 10) -> DataFrame:
    """The final 12-step forecast: five pooled boosted models, Holt from its best start, and autoregression, blended.

    The fifth model has the features of the four variants and trees of depth ``deep``. Every forecaster's table
    is stored and matched by session and rank; the blend ``pm`` is also written as CSV.
    """
    sig, keys = _sig(spark, folder), ["session_id", "rank"]
    deep_one = materialize(spark, dataset_path(spark, "sensor_deep", sig, max_iter, deep),
                           lambda: stopped_forecasts(spark, folder, [("deep", 1, "absolute", deep)], max_iter))
    local = materialize(spark, dataset_path(spark, "sensor_holt_ar", sig), lambda: S.holt_and_autoregression(spark, folder))
    boosted = forecast_variants(spark, folder).unionByName(deep_one).groupBy(*keys).pivot("model", list(BOOSTED)).agg(F.first("pm"))
    blended = blend_all(boosted.join(local, keys)).select(*keys, *BOOSTED, "holt", "ar", "pm", "pm_mixed")
    out = materialize(spark, dataset_path(spark, "sensor_final_blend", sig, max_iter, deep), lambda: blended)
    write_csv(out.select(*keys, "pm"), new_version(dataset_path(spark, "sensor_final_blend_csv", sig)))
    return out
