"""Operators checked on small hand-built rows against brute-force versions and planted signals."""

import datetime
import math

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators import forecast_local as L
from panelcast.operators import metrics as K
from panelcast.operators import models as M
from panelcast.operators import splits as V
from panelcast.operators import windows as W
from panelcast.operators.aggregates import exact_quantiles
from panelcast.operators.indexing import row_index
from panelcast.panel import Panel
from panelcast.plans import demand as D
from panelcast.plans import items as I
from panelcast.plans import sensors as S

P = Panel.of("k", "t")


def series(spark, values, key=1):
    return spark.createDataFrame([(key, i, v) for i, v in enumerate(values)], "k long, t int, y double")


def test_running_sum_resumes_after_hole(spark):
    df = series(spark, [1.0, 4.0, None, 2.0])
    rows = df.select("t", W.running_sum(P, "y").alias("r")).orderBy("t").collect()
    assert [r["r"] for r in rows] == [1.0, 5.0, None, 7.0]


def test_rolling_mean_needs_full_window(spark):
    df = series(spark, [1.0, 4.0, None, 2.0])
    rows = df.select("t", W.rolling_stat(P, "y", 2, 0, "mean").alias("m")).orderBy("t").collect()
    assert [r["m"] for r in rows] == [None, 2.5, None, None]


def test_age_since_launch_and_scaling(spark):
    df = spark.createDataFrame([(1, m, float(v)) for m, v in zip(range(1, 6), [0, 0, 4, 0, 8])],
                               "product_id long, month_no int, demand double")
    ages = df.select("month_no", W.age_since_launch(D.MONTHLY, "demand").alias("a")).orderBy("month_no").collect()
    assert [r["a"] for r in ages] == [0, 0, 1, 2, 3]
    scaled = D.active_mean_scaled(df).orderBy("month_no").collect()
    assert [r["scaled"] for r in scaled] == [0.0, 0.0, 1.0, 0.0, 2.0]


def test_ewm_matches_pandas(spark):
    vals = [3.0, None, 5.0, 1.0, None, None, 2.0, 8.0, 4.0, None, 6.0]
    df = series(spark, vals)
    got = [r["e"] for r in df.select("t", W.ewm_mean(P, "y", 0.9, 1).alias("e")).orderBy("t").collect()]
    want = pd.Series(vals, dtype=float).ewm(alpha=0.9, adjust=True, ignore_na=False).mean().shift(1)
    want = [None if (i == 0 or all(v is None for v in vals[:i])) else want[i] for i in range(len(vals))]
    for g, w in zip(got, want):
        assert (g is None and w is None) or math.isclose(g, w, rel_tol=1e-9)


def test_ewm_keeps_its_value_over_a_long_gap(spark):
    df = series(spark, [10.0, 20.0] + [None] * 20)
    last = df.select("t", W.ewm_mean(P, "y", 0.9, 1).alias("e")).orderBy("t").collect()[-1]["e"]
    assert math.isclose(last, (20 + 0.1 * 10) / 1.1, rel_tol=1e-9)


def test_constant_series_fall_back(spark):
    rows = spark.createDataFrame([(1, [17.3] * 40, 6)], "k long, vals array<double>, p int")
    assert L.autoregressive_forecast(rows, "vals", "p", 3).first()["ar_status"] == "fallback"


def test_auc_keeps_groups_without_scores(spark):
    df = spark.createDataFrame([("a", 1, 0.5), ("a", 0, 0.1), ("b", 1, None)], "g string, y int, s double")
    assert {r["g"]: r["auc"] for r in K.roc_auc(df, "y", "s", ["g"]).collect()} == {"a": 1.0, "b": None}


def _forecasts(spark, values, expr):
    arr = spark.createDataFrame([(1, values)], "k long, vals array<double>")
    return arr.select(expr.alias("fc")).first()["fc"]


def test_moving_average_and_momentum_examples(spark):
    assert _forecasts(spark, [3.0, 6.0, 9.0], L.moving_average_expr("vals", 3, 2)) == [6.0, 7.0]
    assert math.isclose(_forecasts(spark, [1.0, 2.0, 4.0], L.momentum_expr("vals", 0.2, 13, 1))[0], 5.6)
    assert _forecasts(spark, [5.0], L.momentum_expr("vals", 0.2, 13, 3)) == [5.0, 5.0, 5.0]


def test_holt_continues_a_line(spark):
    df = series(spark, [2.0 + 0.5 * i for i in range(30)])
    arr = L.series_arrays(df, ["k"], "t", "y").withColumn("fc", L.holt_expr("vals", 0.8, 0.2, 3))
    fc = arr.first()["fc"]
    assert np.allclose(fc, [2.0 + 0.5 * i for i in range(30, 33)], atol=1e-9)


def test_autoregression_recovers_planted_coefficients():
    rng = np.random.default_rng(0)
    y = [0.0, 0.5]
    for _ in range(300):
        y.append(0.2 + 0.6 * y[-1] - 0.3 * y[-2] + rng.normal(0, 0.01))
    y = np.array(y)
    fc, status = L._ar_one(y, 1, 5)
    assert status == "ok"
    z = list(y)
    for f in fc:
        z.append(0.2 + 0.6 * z[-1] - 0.3 * z[-2])
        assert abs(f - z[-1]) < 0.02


def test_autoregression_falls_back_on_short_or_flat_series():
    assert L._ar_one(np.array([1.0, 2.0, 3.0]), 12, 2) == ([3.0, 3.0], "fallback")
    assert L._ar_one(np.array([4.0] * 30), 2, 2) == ([4.0, 4.0], "fallback")


def test_holt_winters_continues_seasonal_geometric_series():
    season = np.array([1.0, 1.2, 0.9, 1.1, 1.3, 0.8, 1.0, 1.05, 0.95, 1.15, 0.85, 1.0])
    y = np.array([10 * 1.01 ** t * season[t % 12] for t in range(48)])
    fc, status = L.holt_winters_refit(y, 12, 12)
    want = [10 * 1.01 ** t * season[t % 12] for t in range(48, 60)]
    assert status == "ok"
    assert np.allclose(fc, want, rtol=0.03)


def test_ses_fit_is_optimal():
    rng = np.random.default_rng(3)
    for _ in range(5):
        y = np.cumsum(rng.normal(0, 1, 20)) + 10
        alpha, _ = I.fit_ses(y)
        best = I._ses_sse(y, np.array([alpha]))[0][0]
        brute = I._ses_sse(y, np.linspace(0, 1, 20001))[0].min()
        assert best <= brute * (1 + 1e-6) + 1e-9


def test_nnls_meets_optimality_conditions():
    rng = np.random.default_rng(1)
    X = rng.normal(size=(12, 4))
    y = X @ np.array([0.5, -1.0, 0.0, 2.0]) + rng.normal(0, 0.1, 12)
    coef, _ = S.nnls(X, y)
    grad = X.T @ (X @ coef - y)
    assert np.all(coef >= 0)
    assert np.all(grad >= -1e-8)
    assert np.allclose(coef * grad, 0, atol=1e-8)


def test_blend_weight_ties_go_to_lowest_total_then_w1(spark):
    cells = spark.createDataFrame([(1, 5.0, 5.0, 5.0), (1, 6.0, 6.0, 6.0)], "session_id long, y double, a double, b double")
    w = S.search_blend_weights(cells, "a", "b").first()
    assert (w["w1"], w["w2"]) == (0.0, 1.0)


def test_roc_auc_counts_ties_half(spark):
    df = spark.createDataFrame([(0, 0.1), (1, 0.5), (0, 0.5), (1, 0.9)], "y int, s double").withColumn("g", F.lit(1))
    assert K.roc_auc(df, "y", "s", ["g"]).first()["auc"] == 0.875


def test_roc_auc_matches_pair_count_across_range_partitions(spark):
    rng = np.random.default_rng(11)
    g = rng.integers(0, 3, 600)
    y = rng.integers(0, 2, 600)
    s = rng.integers(0, 40, 600).astype(float)
    rows = [(int(a), int(b), float(c)) for a, b, c in zip(g, y, s)] + [(3, 1, 1.0), (3, 1, None)]
    df = spark.createDataFrame(rows, "g int, y int, s double")
    got = {r["g"]: r["auc"] for r in K.roc_auc(df, "y", "s", ["g"], partitions=5).collect()}
    for grp in range(3):
        pos, neg = s[(g == grp) & (y == 1)], s[(g == grp) & (y == 0)]
        want = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
        assert math.isclose(got[grp], want)
    assert got[3] is None
    whole = K.roc_auc(df.filter("g < 3"), "y", "s", [], partitions=5).first()["auc"]
    pos, neg = s[(g < 3) & (y == 1)], s[(g < 3) & (y == 0)]
    want = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert math.isclose(whole, want)


def test_weighted_accuracy_ignores_zero_actuals(spark):
    df = spark.createDataFrame([(1, 10.0, 8.0), (1, 30.0, 33.0), (1, 0.0, 99.0)], "m int, y double, f double")
    rows = {r["m"]: r["accuracy"] for r in D.weighted_accuracy_of(df, "y", "f", "m").collect()}
    assert math.isclose(rows[1], 0.875) and math.isclose(rows[0], 0.875)


def test_row_index_is_sorted_position(spark):
    rng = np.random.default_rng(5)
    vals = rng.permutation(500)
    df = spark.createDataFrame([(int(v),) for v in vals], "v long").repartition(7)
    got = {r["v"]: r["p"] for r in row_index(df, ["v"], "p", partitions=4).collect()}
    assert got == {v: v for v in range(500)}


def test_kfold_is_balanced_and_stable_under_repartition(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 1001)], "id long")
    a = {r["id"]: r["fold"] for r in V.kfold(df, "id", 5, seed=3).collect()}
    b = {r["id"]: r["fold"] for r in V.kfold(df.repartition(3), "id", 5, seed=3).collect()}
    assert a == b
    counts = pd.Series(list(a.values())).value_counts()
    assert counts.max() - counts.min() <= 1


def test_stratified_folds_balance_within_each_stratum(spark):
    rows = [(p, m) for p in range(5) for m in range(1, 4 + 3 * p)]
    df = spark.createDataFrame(rows, "product_id long, month_no int")
    got = D.stratified_folds_of(df, ["product_id"], ["product_id", "month_no"], 3, 0).toPandas()
    per = got.groupby(["product_id", "fold"]).size().unstack(fill_value=0)
    assert ((per.max(axis=1) - per.min(axis=1)) <= 1).all()


def test_exact_quantiles_match_numpy_with_a_hot_group(spark):
    rng = np.random.default_rng(2)
    rows = [("hot", float(v)) for v in rng.normal(size=3000)] + [("a", float(v)) for v in rng.normal(size=7)]
    rows += [("one", 4.0), ("none", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75], ["a", "b", "c"]).collect()}
    for g in ("hot", "a", "one"):
        vals = np.array([v for k, v in rows if k == g])
        assert np.allclose([got[g]["a"], got[g]["b"], got[g]["c"]], np.quantile(vals, [0.25, 0.5, 0.75]))
    assert "none" not in got


def test_correlated_pairs_match_brute_force(spark):
    rng = np.random.default_rng(4)
    days = pd.date_range("2021-01-01", periods=30).date
    base = rng.normal(size=30)
    data = {"a": base, "b": base * 2 + rng.normal(0, 0.1, 30), "c": -base + rng.normal(0, 0.2, 30),
            "d": rng.normal(size=30), "flat": np.full(30, 3.0)}
    rows = []
    for name, vals in data.items():
        for i, (day, v) in enumerate(zip(days, vals)):
            rows.append((name, day, None if (i % 7 == 3 and name == "b") else float(v)))
    df = spark.createDataFrame(rows, "item_id string, day date, sales double")
    got = {(r["item_id"], r["peer"]) for r in I.correlated_pairs(df, "item_id", "day", "sales", 0.6, block_size=2).collect()}
    pdf = pd.DataFrame(rows, columns=["item", "day", "sales"]).pivot(index="day", columns="item", values="sales")
    want = set()
    for i in pdf.columns:
        for j in pdf.columns:
            both = pd.DataFrame({"x": pdf[i], "y": pdf[j]}).dropna()
            if len(both) >= 2 and both["x"].std() > 0 and both["y"].std() > 0:
                if abs(np.corrcoef(both["x"], both["y"])[0, 1]) > 0.6:
                    want.add((i, j))
    assert got == want


def test_reconstruction_loss_matches_formula(spark):
    from panelcast.plans.study import reconstruction_losses
    df = spark.createDataFrame([(1, [0.2, 0.9], [0.3, 0.8], [0.5], [0.1])],
                               "k long, x array<double>, xh array<double>, mu array<double>, lv array<double>")
    rows = reconstruction_losses(df, "k", "x", "xh", "mu", "lv").collect()
    per = [r for r in rows if r["k"] == 1][0]
    bce = -sum(a * math.log(b) + (1 - a) * math.log(1 - b) for a, b in [(0.2, 0.3), (0.9, 0.8)])
    kld = -0.5 * (1 + 0.1 - 0.25 - math.exp(0.1))
    assert math.isclose(per["loss"], bce + kld, rel_tol=1e-9)
    assert math.isclose([r for r in rows if r["k"] is None][0]["loss"], bce + kld, rel_tol=1e-9)


def test_trim_unicode_strips_ideographic_space(spark):
    from panelcast.functions.text import trim_unicode
    # made-up titles for the test
    df = spark.createDataFrame([(" 保温杯  500ml　",), ("plain",)], "s string")
    assert [r[0] for r in df.select(trim_unicode("s")).collect()] == ["保温杯  500ml", "plain"]


def test_exact_quantiles_of_a_value_that_most_rows_share(spark):
    values = [0.0] * 900 + [float(v) for v in range(1, 101)]
    df = spark.createDataFrame([("a", v) for v in values], "g string, v double")
    probs = [0.5, 0.9, 0.905, 1.0]
    for groups in (["g"], []):
        row = exact_quantiles(df, groups, "v", probs, ["a", "b", "c", "d"]).first()
        assert np.allclose([row[n] for n in "abcd"], np.quantile(values, probs))


def test_distribution_shift_of_known_shares(spark):
    from panelcast.operators.aggregates import distribution_shift

    rows = [(1, v, None) for v in (1.0, 2.0, 2.0, 5.0)] + [(None, v, 1.0) for v in (2.0, 5.0, 5.0, 9.0, None)]
    found = {r["feature"]: tuple(r)[1:] for r in distribution_shift(spark.createDataFrame(rows, "label int, a double, b double"), "label", ["a", "b"]).collect()}
    assert found == {"a": (0.0, 0.2, 0.5), "b": (1.0, 0.0, None)}


def test_csv_files_match_columns_by_name(spark, tmp_path):
    from panelcast.sources.files import read_csv_dir

    # Made-up files: another column order, a missing column, a header alone, and a title with quotes and a line break.
    for name, text in {"a.csv": '\ufeffitem,n\r\n"x, ""y""\n z ",1.5\r\n', "b/c.csv": "n,item\n2,w\n,v\n", "d.csv": "item\nu\n", "e.csv": "item,n\n"}.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    found = read_csv_dir(spark, str(tmp_path), T.StructType().add("item", "string").add("n", "double")).collect()
    assert {tuple(r) for r in found} == {('x, "y"\n z ', 1.5, "a.csv"), ("w", 2.0, "b/c.csv"), ("v", None, "b/c.csv"), ("u", None, "d.csv")}


def test_fitted_holt_start_has_the_least_squared_error(spark):
    """Against least squares on errors simulated from unit starts; an exact line goes on as it is."""
    rng = np.random.default_rng(3)
    series = {1: [5.0 + 0.25 * i for i in range(9)], 2: (20 + rng.normal(size=40)).tolist(), 3: [4.0, 7.0], 4: [2.5]}

    def run(vals, level, trend):
        errors = []
        for x in vals:
            errors.append(x - level - trend)
            level, trend = level + trend + 0.8 * errors[-1], trend + 0.16 * errors[-1]
        return np.array(errors), level, trend

    df = spark.createDataFrame(list(series.items()), "id int, vals array<double>")
    found = {r["id"]: r["f"] for r in df.select("id", L.fitted_holt_expr("vals", 0.8, 0.2, 3).alias("f")).collect()}
    for i, vals in series.items():
        if len(vals) == 1:
            assert found[i] == vals * 3
            continue
        base = run(vals, 0, 0)[0]
        start = np.linalg.lstsq(np.stack([base - run(vals, 1, 0)[0], base - run(vals, 0, 1)[0]], 1), base, rcond=None)[0]
        _, level, trend = run(vals, *start)
        assert np.allclose(found[i], [level + h * trend for h in (1, 2, 3)], atol=1e-9)
    assert np.allclose(found[1], [7.25, 7.5, 7.75], atol=1e-12)


def test_first_boosting_rounds_equal_a_shorter_fit(spark):
    a, b = F.col("id") % 17, F.sin("id")
    rows = M.assemble(spark.range(300).select(a.alias("a"), b.alias("b"), (a + b).alias("y")), ["a", "b"])
    fit = lambda n: M.gbt_regressor(max_iter=n, depth=2, label="y").fit(rows)
    cut, short = (M.predict(m, rows).select("yhat").toPandas()["yhat"] for m in (M.first_rounds(fit(6), 3), fit(3)))
    assert np.allclose(cut, short, atol=1e-12)


@pytest.mark.parametrize("level", [0.0, 1e7])
def test_correlated_pairs_equal_brute_force_at_any_level(spark, level):
    """Two linked items, one independent, one constant and one seen on few days, far above 0 or not."""
    rng = np.random.default_rng(5)
    a, days = rng.normal(size=60), pd.date_range("2021-07-08", periods=60)
    series = {"a": a, "b": -2 * a + 0.1 * rng.normal(size=60), "c": rng.normal(size=60), "d": np.zeros(60), "e": np.where(np.arange(60) < 20, a, np.nan)}
    wide = pd.DataFrame({k: v + level for k, v in series.items()}, index=days)
    rows = [(k, d.date(), float(v)) for k in wide for d, v in wide[k].dropna().items()]
    found = I.correlated_pairs(spark.createDataFrame(rows, "item string, day date, y double"), "item", "day", "y", block_size=2).collect()
    r = pd.DataFrame(series).corr(min_periods=2)
    assert {(x["item"], x["peer"]) for x in found} == {(i, j) for i in r for j in r if abs(r.loc[i, j]) > 0.6}


def test_correlated_pairs_are_found_once_however_items_are_grouped(spark):
    """Forty items in two kinds that move against each other: in one group or in several, every pair is found once."""
    rng = np.random.default_rng(6)
    a, days = rng.normal(size=20), pd.date_range("2021-07-08", periods=20)
    rows = [(f"i{k:02}", d.date(), float(v * (-1) ** k)) for k in range(40) for d, v in zip(days, a)]
    df = spark.createDataFrame(rows, "item string, day date, y double")
    for per_group in (1, 3, 16):
        found = I.correlated_pairs(df, "item", "day", "y", block_size=4, per_group=per_group)
        pairs = [(r["item"], r["peer"]) for r in found.collect()]
        assert len(pairs) == len(set(pairs)) == 1600


def test_compact_frames_are_computed_in_their_own_partitions(spark):
    task = F.udf(lambda _: TaskContext.get().taskAttemptId(), "long")
    frame = M.compact(spark.range(0, 80, 1, 8).withColumn("task", task("id")), ["id", "task"])
    rows = frame.collect()
    assert frame.rdd.getNumPartitions() == 1
    assert [r.id for r in rows] == list(range(80))
    assert len({r.task for r in rows}) == 8
    frame.unpersist()


def test_tweedie_fit_finds_the_least_deviance_on_heavy_tailed_features(spark):
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.standard_t(1.2, 600), rng.normal(size=600)])
    y = np.where(rng.random(600) < 0.5, 0.0, np.exp(3 + np.clip(x[:, 0], -3, 3) + 0.5 * x[:, 1]))
    rows = spark.createDataFrame(pd.DataFrame({"a": x[:, 0], "b": x[:, 1], "y": y}))
    weights, intercept = M.fit_tweedie(M.assemble(rows, ["a", "b"]), "y", 1.5)
    mean = np.exp(x @ weights + intercept)
    slope = np.column_stack([np.ones(600), x]).T @ (np.sqrt(mean) - y / np.sqrt(mean)) / 600
    assert np.abs(slope).max() < 1e-3 * np.sqrt(y.mean())


def test_large_item_panels_are_dealt_by_item_over_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(I, "DAYS_PER_TASK", 10)
    days = spark.createDataFrame([(item, datetime.date(2021, 12, d), float(d)) for item in "abcdef" for d in (1, 5)], "item_id string, day date, sales double")
    dense = I.extend_days(days.coalesce(1), "2021-12-09", "2021-12-10").withColumn("task", F.spark_partition_id())
    assert dense.rdd.getNumPartitions() == 6
    rows = dense.collect()
    assert len(rows) == len({(r.item_id, r.day) for r in rows}) == 60
    assert len({(r.item_id, r.task) for r in rows}) == 6
    assert sum(r.sales for r in rows if r.sales is not None) == 36.0 and sum(r.is_future for r in rows) == 12


def test_item_features_are_worked_out_once_per_day(spark):
    first = datetime.date(2021, 12, 1)
    days = spark.createDataFrame([("a", first + datetime.timedelta(i), float(i * i)) for i in range(20)], "item_id string, day date, sales double")
    rows = I.features_ahead(days).orderBy("day").collect()
    assert len(rows) == 20
    known = dict(zip(I.DAILY_FEATURES, rows[19]["ahead_3"]))
    assert (known["lag_1"], known["band_1_4"], known["diff_2"]) == (16.0 ** 2, (16 ** 2 + 15 ** 2 + 14 ** 2 + 13 ** 2) / 4, 31.0)
    assert rows[1]["ahead_3"] is None


def test_latest_deliveries_are_sorted_once(spark):
    from panelcast.functions.timefmt import parse_day
    raw = spark.createDataFrame([(1, 2, "2021-01-02", 0, 1.0, datetime.datetime(2021, 1, 3)), (1, 2, "2021/1/2", 0, 3.0, datetime.datetime(2021, 1, 4))],
                                "product_id long, store_id long, date string, is_sale_day int, label double, loaded_at timestamp")
    latest = D.latest_per_cell(D.parse_deliveries(raw))
    assert [r["label"] for r in latest.collect()] == [3.0]
    assert latest._jdf.queryExecution().sparkPlan().toString().count("Exchange") == 1
    assert latest._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].count("Sort [") == 1
    texts = ["2021-01-02", "2021-01-2 ", "2021-02-30", " 2021/1/2", "2021-1-2"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_day("t").alias("d")).collect()
    assert [r["d"] for r in found] == [datetime.date(2021, 1, 2), None, None, datetime.date(2021, 1, 2), None]
