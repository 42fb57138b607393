"""Sensor jobs against their reference SQL on the smallest scale and on the table copy with odd rows."""

import os

import pytest

from panelcast.plans import sensors as S
from sqlcheck import assert_same

CASES = [
    ("sensor_ingest", S.sensor_ingest, S.SENSOR_CLEAN_SQL, ["session_id", "rank"]),
    ("zscore_sessions", S.zscore_sessions, S.ZSCORE_SESSIONS_SQL, ["session_id", "rank"]),
    ("minmax_sessions", S.minmax_sessions, S.MINMAX_SESSIONS_SQL, ["session_id", "rank"]),
    ("sensor_running_sum", S.sensor_running_sum, S.SENSOR_RUNNING_SUM_SQL, ["session_id", "rank"]),
    ("sensor_local_line", S.sensor_local_line, S.SENSOR_LOCAL_LINE_SQL, ["session_id", "rank"]),
    ("sensor_difference_features", S.sensor_difference_features, S.SENSOR_DIFFERENCE_FEATURES_SQL,
     ["session_id", "rank"]),
    ("moving_average_forecast", S.moving_average_forecast, S.MOVING_AVERAGE_FORECAST_SQL, ["session_id", "rank"]),
    ("momentum_forecast", S.momentum_forecast, S.MOMENTUM_FORECAST_SQL, ["session_id", "rank"]),
    ("holt_forecast", S.holt_forecast, S.HOLT_FORECAST_SQL, ["session_id", "rank"]),
    ("sensor_backtest", S.sensor_backtest, S.SENSOR_BACKTEST_SQL, ["session_id"]),
    ("regression_metrics", S.regression_metrics, S.REGRESSION_METRICS_SQL, ["h"]),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,fn,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, name, fn, sql, key):
    folder = os.path.join(data_root, scale)
    assert_same(fn(spark, folder), folder, sql, key)
