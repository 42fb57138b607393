"""Whole jobs on the smallest scale: shapes, keys and the properties their results promise."""

import math
import os

import pytest
from pyspark.sql import functions as F

from panelcast.plans import churn, credit, demand, items, sensor_models, sensors


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def _unique(df, keys):
    return df.count() == df.select(*keys).distinct().count()


def test_stratified_folds_balanced_per_product(spark, folder):
    f = demand.stratified_folds(spark, folder).toPandas()
    per = f.groupby(["product_id", "fold"]).size().unstack(fill_value=0)
    assert ((per.max(axis=1) - per.min(axis=1)) <= 1).all()


def test_kfold_customers_sizes(spark, folder):
    f = churn.kfold_customers(spark, folder).toPandas()
    n = len(f)
    counts = f["fold"].value_counts()
    assert set(counts.index) <= set(range(5))
    assert counts.max() <= 1.05 * n / 5 + 10 and counts.min() >= 0.95 * n / 5 - 10


def test_holdout_split_shares(spark, folder):
    for shuffle in (True, False):
        h = churn.holdout_split(spark, folder, shuffle=shuffle).toPandas()
        assert h["holdout"].sum() == math.ceil(0.3 * len(h))
    ordered = churn.holdout_split(spark, folder, shuffle=False).toPandas().sort_values("customer_id")
    assert ordered["holdout"].tolist() == sorted(ordered["holdout"].tolist())


def test_local_forecasts_cover_twelve_ranks(spark, folder):
    for fn in (sensors.moving_average_forecast, sensors.momentum_forecast, sensors.holt_forecast,
               sensors.autoregressive_forecast, sensors.holt_winters_forecast):
        df = fn(spark, folder)
        assert _unique(df, ["session_id", "rank"])
        assert df.filter(~F.col("rank").between(1, 12)).count() == 0
        assert df.filter(F.col("pm").isNull() | F.isnan("pm")).count() == 0


def test_forecast_leaves_history_unchanged_in_the_future(spark, folder):
    wb = sensors.write_back(spark, folder)
    clean = sensors.sensor_ingest(spark, folder)
    j = wb.join(clean.select("session_id", "rank", F.col("pm").alias("old")), ["session_id", "rank"])
    assert j.filter((F.col("rank") >= 13) & ~F.col("pm").eqNullSafe(F.col("old"))).count() == 0


def test_compare_models_one_best_per_session(spark, folder):
    cm = sensors.compare_models(spark, folder).toPandas()
    assert (cm.groupby("session_id")["best"].sum() == 1).all()
    best = cm[cm["best"]].set_index("session_id")["mae"]
    assert (cm.groupby("session_id")["mae"].min() - best).abs().max() < 1e-9


def test_blend_weights_round_trip_and_grid(spark, folder):
    w = sensors.sensor_blend_weights(spark, folder).toPandas()
    totals = (w["w1"] + w["w2"]).round(6)
    assert set(totals) <= {0.8, 0.9, 1.0, 1.1}
    again = sensors.sensor_blend_weights(spark, folder).toPandas()
    assert w.sort_values("session_id").reset_index(drop=True).equals(again.sort_values("session_id").reset_index(drop=True))


def test_stack_uses_ar_when_not_stacked(spark, folder):
    st = sensors.stack_per_series(spark, folder).join(sensors.align_forecasts(spark, folder), ["session_id", "rank"])
    assert st.filter(~F.col("stacked") & (F.abs(F.col("pm") - F.col("ar")) > 1e-12)).count() == 0


def test_streaming_upsert_equals_batch_ingest(spark, folder):
    stream = demand.demand_cells_upsert(spark, folder)
    batch = demand.demand_ingest(spark, folder).drop("month_no")
    assert stream.count() == batch.count()
    assert stream.exceptAll(batch.select(*stream.columns)).count() == 0
    again = demand.demand_cells_upsert(spark, folder)
    assert again.count() == batch.count()


def test_ses_and_approx_quartiles(spark, folder):
    ses = items.ses_forecast(spark, folder)
    assert ses.filter((F.col("forecast") < 0) | ~F.col("alpha").between(0, 1)).count() == 0
    exact = items.item_quartiles(spark, folder).select("item_id", F.col("q50").alias("e"))
    approx = items.approx_item_quartiles(spark, folder)
    assert approx.join(exact, "item_id").count() == exact.count()


def test_credit_tables(spark, folder):
    m = credit.credit_feature_matrix(spark, folder)
    assert m.filter(F.size("features") != 48).count() == 0
    sb = credit.standardize_credit(spark, folder)
    assert _unique(sb, ["applicant_id"])


def test_holt_winters_backtest_matches_scoring_by_hand(spark, folder):
    from panelcast.operators.forecast_local import holt_winters_refit
    clean = sensors.sensor_ingest(spark, folder).toPandas()
    got = {r["session_id"]: (r["n"], r["mae"]) for r in sensors.holt_winters_backtest(spark, folder).collect()}
    want = {}
    for sid, g in clean.groupby("session_id"):
        hist = g[(g["rank"] >= 25) & g["pm"].notna()].sort_values("rank", ascending=False)["pm"].to_numpy(float)
        truth = g[g["rank"].between(13, 24) & g["pm"].notna()]
        if len(hist) == 0 or len(truth) == 0:
            continue
        fc, _ = holt_winters_refit(hist, 12, 12)
        err = [abs(fc[24 - r] - y) for r, y in zip(truth["rank"], truth["pm"])]
        want[sid] = (len(err), sum(err) / len(err))
    assert got.keys() == want.keys()
    for sid, (n, mae) in want.items():
        assert got[sid][0] == n and math.isclose(got[sid][1], mae, rel_tol=1e-9, abs_tol=1e-12)


def test_backtest_scores_of_models(spark, folder):
    from panelcast.plans import churn_models
    pooled = sensor_models.pooled_sensor_backtest(spark, folder).toPandas()
    assert pooled["session_id"].is_unique
    assert pooled["n"].between(1, 12).all() and (pooled["mae"] >= 0).all()
    table = churn_models.churn_fold_auc(spark, folder).toPandas()
    assert set(table["model"]) == set(churn_models.SETUPS) and len(table) == 5 * len(churn_models.SETUPS)
    for name, g in table.groupby("model"):
        assert math.isclose(g["auc"].mean(), g["mean_auc"].iloc[0])
        assert math.isclose(g["auc"].std(ddof=0), g["std_auc"].iloc[0], abs_tol=1e-12)
    oof, _ = churn_models.model_scores(spark, folder, "gbt_shallow")
    o = oof.toPandas()
    for fold, g in o.groupby("fold"):
        pos, neg = g[g["churned"] == 1]["pred"].to_numpy(), g[g["churned"] == 0]["pred"].to_numpy()
        want = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
        got = table[(table["model"] == "gbt_shallow") & (table["fold"] == fold)]["auc"].iloc[0]
        assert math.isclose(got, want)


def test_churn_scores_average_the_three_setups(spark, folder):
    from panelcast.plans import churn_models
    got = churn_models.churn_scores(spark, folder).toPandas().set_index("customer_id")["churn_prob"]
    unlabelled = churn.customers(spark, folder).filter(F.col("churned").isNull()).count()
    assert len(got) == unlabelled and got.between(0.0, 1.0).all()
    parts = [churn_models.model_scores(spark, folder, n)[1].toPandas().set_index("customer_id")["pred"]
             for n in churn_models.SETUPS]
    want = (sum(parts) / len(parts)).clip(0.0, 1.0)
    assert ((got - want.loc[got.index]).abs() < 1e-9).all()


def test_sensor_ensemble_covers_every_forecast_cell(spark, folder):
    ens = sensor_models.sensor_ensemble(spark, folder).toPandas()
    live = sensor_models.pooled_live_forecast(spark, folder).toPandas()
    assert not ens.duplicated(["session_id", "rank"]).any() and ens["pm"].notna().all()
    assert set(zip(ens["session_id"], ens["rank"])) == set(zip(live["session_id"], live["rank"]))
    assert set(ens["rank"]) <= set(range(1, 13))


def test_upsert_reads_a_folder_of_part_files(spark, tiny, tmp_path):
    from panelcast.plans import demand

    spark.read.parquet(f"{tiny}/demand_daily.parquet").repartition(4).write.parquet(f"{tmp_path}/demand_daily.parquet")
    assert demand.demand_cells_upsert(spark, str(tmp_path)).count() == demand.demand_ingest(spark, tiny).count()


def test_upsert_adds_a_later_delivery(spark, tmp_path):
    """Made-up deliveries: a correction that arrives in a second run replaces the value, an older one does not."""
    schema = "product_id long, store_id long, date string, is_sale_day int, label double, loaded_at timestamp"
    def deliver(*rows):
        spark.createDataFrame([(1, s, "2019-03-07", 0, y, None) for s, y, _ in rows], schema).drop("loaded_at").join(
            spark.createDataFrame([(s, t) for s, _, t in rows], "store_id long, at string"), "store_id").selectExpr(
            "product_id", "store_id", "date", "is_sale_day", "label", "timestamp(at) loaded_at").write.mode("append").parquet(f"{tmp_path}/demand_daily.parquet")
        return {r["store_id"]: r["label"] for r in demand.demand_cells_upsert(spark, str(tmp_path)).collect()}
    assert deliver((1, 5.0, "2019-04-02"), (2, 6.0, "2019-04-02")) == {1: 5.0, 2: 6.0}
    assert deliver((1, 7.0, "2019-04-03"), (2, 8.0, "2019-04-01"), (3, 9.0, "2019-04-03")) == {1: 7.0, 2: 6.0, 3: 9.0}


def test_upsert_reads_a_rewritten_file_again(spark, tmp_path):
    """Made-up deliveries: one file is written anew in place."""
    import pyarrow.parquet as pq

    for labels in ([5.0], [5.0, 7.0]):
        rows = [(1, s, "2019-03-07", 0, y) for s, y in enumerate(labels)]
        table = spark.createDataFrame(rows, "product_id long, store_id long, date string, is_sale_day int, label double").selectExpr("*", "timestamp('2019-04-02') loaded_at")
        pq.write_table(table.toArrow(), f"{tmp_path}/demand_daily.parquet")
        assert sorted(r["label"] for r in demand.demand_cells_upsert(spark, str(tmp_path)).collect()) == labels


def test_single_readings_repeat(spark, tiny):
    from panelcast.plans import sensor_models

    obs = spark.createDataFrame([(1, t, 200 - t, float(t % 5)) for t in range(40)] + [(2, 1, 13, 16.4)], "session_id long, t int, rank int, pm double")
    model = sensor_models.fit_pooled(sensor_models.training_rows(obs), max_iter=2)
    out = sensor_models.recursive_forecast(spark, obs, {None: model}, None, 13, steps=3).where("session_id = 2").collect()
    assert [r["pm"] for r in out] == [16.4] * 3


def test_item_pivot_holds_every_cell_in_blocks(spark):
    import datetime

    rows = [(f"i{k:02d}", datetime.date(2021, 8, 1 + d), None if k == d else float(k * d)) for k in range(11) for d in range(4) if (k + d) % 3]
    found = items.pivot_blocks(spark.createDataFrame(rows, "item_id string, day date, sales double"), block_size=4).collect()
    assert max(len(r["items"]) for r in found) == 4 and all(len(r["items"]) == len(r["sales"]) for r in found)
    cells = {(i, r["day"]): s for r in found for i, s in zip(r["items"], r["sales"]) if s is not None}
    assert cells == {(i, d): s for i, d, s in rows if s is not None}


def test_each_session_blends_its_two_best_forecasters(spark):
    cells = spark.createDataFrame([(1, r, 1.0 * r, r + 3.0, r + 9.0, r + 0.5, r - 0.5, r + 5.0) for r in range(12)],
                                  "session_id long, rank int, y double, ma double, momentum double, holt double, ar double, pooled double")
    assert tuple(sensor_models.best_pairs(cells).first()) == (1, "ar", "holt")
    best = sensors.search_blend_weights(cells, "ar", "holt").first()
    assert (best["w1"], best["w2"]) == (0.5, 0.5) and best["mae"] < 1e-9


def test_direct_steps_continue_an_even_rise(spark):
    from panelcast.plans import sensor_direct

    obs = spark.createDataFrame([(s, t, 10.0 * s + 0.5 * t) for s in range(3) for t in range(1, 30)] + [(9, 1, 7.0)], "session_id long, t int, pm double")
    found = {(r["session_id"], r["rank"]): r["pm"] for r in sensor_direct.direct_forecast(obs, 13, max_iter=2).collect()}
    assert len(found) == 48
    assert all(math.isclose(pm, 7.0 if s == 9 else 10.0 * s + 0.5 * (29 + 13 - rank)) for (s, rank), pm in found.items())


def test_final_blends_weigh_the_forecasters(spark):
    """Both blends of equal forecasts equal them, and each forecaster moves them by its weight."""
    names = [*sensor_models.BOOSTED, "holt", "ar"]
    rows = spark.createDataFrame([tuple(10.0 + (i == j) for j in range(7)) for i in range(-1, 7)], names)
    found = [(round(r["pm"] - 10, 6), round(r["pm_mixed"] - 10, 6)) for r in sensor_models.blend_all(rows).collect()]
    assert found == [(0, 0), (0.19625, 0), (0.19625, 0), (0.19625, 0.3), (0.19625, 0.2), (0, 0.2), (0.129, 0.15), (0.086, 0.15)]
