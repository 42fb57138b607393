"""Forecasts per store, forecast ranges and calibrated scores on small tables, against plain computations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.plans.churn_models import calibrate
from panelcast.plans.demand_plans import split_over_stores, with_ranges


def test_store_shares_follow_recent_sales(spark):
    clean = spark.createDataFrame(
        [(1, 1, 36, 99.0), (1, 1, 37, 4.0), (1, 1, 39, 2.0), (1, 2, 38, 2.0), (1, 3, 38, -5.0), (1, 4, 39, 50.0), (2, 1, 38, None)]
        + [(p, s, m, None) for p, s, m in [(1, 1, 40), (1, 1, 40), (1, 2, 40), (1, 3, 40), (1, 3, 41), (2, 1, 40), (2, 2, 40), (3, 1, 40)]],
        "product_id long, store_id long, month_no int, label double")
    forecasts = spark.createDataFrame([(1, 40, 80.0), (1, 41, 7.0), (1, 42, 3.0), (2, 40, 10.0), (9, 40, 1.0)], "product_id long, month_no int, label double")
    got = {tuple(r)[:3]: (r["share"], r["label"]) for r in split_over_stores(clean, forecasts, 40).collect()}
    # Store 4 has no days in month 40, and store 3 alone stocks product 1 in month 41.
    assert got == {(1, 1, 40): (0.75, 60.0), (1, 2, 40): (0.25, 20.0), (1, 3, 40): (0.0, 0.0), (1, 3, 41): (1.0, 7.0),
                   (2, 1, 40): (0.5, 5.0), (2, 2, 40): (0.5, 5.0)}


def test_ranges_hold_for_most_past_forecasts(spark):
    rng = np.random.default_rng(5)
    label, ratio = rng.uniform(1, 9, 60), rng.normal(1, 0.8, 60)
    rows = [(i, 37, 1, float(a * b), float(a)) for i, (a, b) in enumerate(zip(label, ratio))] + [(99, 37, 1, 5.0, 0.0), (98, 38, 2, 5.0, 0.0)]
    schema = "product_id long, month_no int, step int, y double, label double"
    got = with_ranges(spark.createDataFrame(rows, schema), spark.createDataFrame([(7, 40, 1, None, 10.0), (7, 41, 2, None, 10.0)], schema)).toPandas()
    low, high = np.quantile(ratio, [0.1, 0.9])
    new = got[got["month_no"] == 40].iloc[0]
    assert new["low"] == pytest.approx(max(low, 0) * 10) and new["high"] == pytest.approx(high * 10)
    past = got[(got["month_no"] == 37) & (got["label"] > 0)]
    assert len(past) == 60 and (past["y"].clip(lower=0).between(past["low"] - 1e-9, past["high"] + 1e-9)).mean() >= 0.8
    assert got[got["step"] == 2][["low", "high"]].isna().all(axis=None)


def test_calibrated_scores_never_fall_and_match_the_labels(spark):
    rng = np.random.default_rng(3)
    score = np.round(rng.uniform(0, 1, 400), 2)
    left = (rng.uniform(0, 1, 400) < score ** 2).astype(int)
    rows = [(float(s), int(y)) for s, y in zip(score, left)] + [(-1.0, None), (2.0, None), (0.505, None), (0.5, None)]
    df = spark.createDataFrame(rows, "score double, left int")
    got = calibrate(df, "score", "left", "p").toPandas()
    known = got.dropna().sort_values("score")
    assert (known["p"].diff().dropna() >= -1e-12).all() and known["p"].mean() == pytest.approx(known["left"].mean())
    for p, rows in known.groupby(known["p"].round(9)):
        assert rows["left"].mean() == pytest.approx(p)
    # The least-squares value is the greatest of all least means, over groups of neighbouring scores around each row.
    y, s = known["left"].to_numpy(), known["score"].to_numpy()
    starts, ends = np.searchsorted(s, np.unique(s)), np.searchsorted(s, np.unique(s), "right")
    for i in range(0, 400, 37):
        want = max(min(y[a:b].mean() for b in ends if b > i) for a in starts if a <= i)
        assert known["p"].iloc[i] == pytest.approx(want)
    at = known.groupby("score")["p"].first()
    new = got[got["left"].isna()].set_index("score")["p"]
    assert new[-1.0] == at.iloc[0] and new[2.0] == at.iloc[-1] and new[0.5] == at[0.5]
    assert new[0.505] == pytest.approx((at[0.5] + at[0.51]) / 2)
    changed = calibrate(df.withColumn("score", F.exp(F.col("score") * 3)), "score", "left", "p").toPandas()
    assert np.allclose(changed["p"][:400], got["p"][:400])
