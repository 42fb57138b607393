"""Stretches of series against a search through all ways to cut them."""

from itertools import combinations

import numpy as np
import pytest

from panelcast.operators.stretches import best_stretches, trend_stretches
from panelcast.plans import sensors


def _error(x, y):
    line = np.polyfit(x - x.mean(), y, 1) if len(x) > 1 else [0, y[0]]
    return ((np.polyval(line, x - x.mean()) - y) ** 2).sum()


def _search(x, y, penalty, least):
    n, ways = len(x), []
    for k in range(n // least):
        for cuts in combinations(range(least, n), k):
            ends = [0, *cuts, n]
            if min(np.diff(ends)) >= least:
                total = sum(_error(x[a:b], y[a:b]) + penalty for a, b in zip(ends, ends[1:]))
                ways.append((round(total, 7), k, [-e for e in ends[1:]]))
    return [-e for e in min(ways)[2]]


@pytest.mark.parametrize("seed", range(12))
def test_cuts_equal_a_full_search_and_ignore_an_added_line(seed):
    rng = np.random.default_rng(seed)
    x = -np.sort(rng.choice(30, 13, replace=False)).astype(float)
    y = np.where(x > -12, 3 * x, -2 * x) + rng.integers(0, 3, 13) * (seed % 3)
    cuts = best_stretches(x, y, 3, 3)
    assert cuts == _search(x, y, 3, 3) == best_stretches(x, y + 40 * x - 1000, 3, 3)


def test_equal_totals_take_the_longest_newest_stretch():
    y = np.array([0, 0, 0, 0, 0, 0, 9, 9, 9, 9], float)
    assert best_stretches(-np.arange(10.0), y, 3, 3) == [6, 10]
    assert best_stretches(-np.arange(10.0), np.zeros(10), 0, 3) == [10]


def test_short_series_stay_whole_and_missing_values_are_left_out(spark):
    rows = [(1, -3, 2.0), (2, -9, 1.0), (2, -8, None), (2, -6, 4.0), (3, -1, None)]
    got = {r["k"]: r for r in trend_stretches(spark.createDataFrame(rows, "k long, t int, y double"), "k", "t", "y").collect()}
    assert set(got) == {1, 2} and got[1]["slope"] is None and (got[1]["start"], got[1]["readings"]) == (-3, 1)
    assert got[2]["slope"] == pytest.approx(1) and (got[2]["start"], got[2]["stop"], got[2]["readings"]) == (-9, -6, 2)


def test_stretches_cover_every_reading_once(spark, tiny):
    found = sensors.sensor_change_points(spark, tiny).toPandas()
    known = sensors.history_rows(spark, tiny).filter("pm is not null").groupBy("session_id").count().toPandas().set_index("session_id")["count"]
    assert found.groupby("session_id")["readings"].sum().equals(known.sort_index().rename("readings"))
    assert (found["first_rank"] >= found["last_rank"]).all() and (found["last_rank"] >= 13).all()
