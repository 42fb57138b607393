"""Demand jobs against their reference SQL on the smallest scale and on the table copy with odd rows."""

import os

import pytest

from panelcast.plans import demand as D
from sqlcheck import assert_same

CASES = [
    ("demand_ingest", D.demand_ingest, D.CLEAN_DAILY_DEMAND_SQL, ["product_id", "store_id", "day"]),
    ("monthly_panel_materialized", D.monthly_panel_materialized, D.MONTHLY_PANEL_SQL, ["product_id", "month_no"]),
    ("series_volatility", D.series_volatility, D.SERIES_VOLATILITY_SQL, ["product_id"]),
    ("series_activity", D.series_activity, D.SERIES_ACTIVITY_SQL, ["product_id"]),
    ("trim_prelaunch", D.trim_prelaunch, D.TRIM_PRELAUNCH_SQL, ["product_id", "month_no"]),
    ("age_since_launch", D.age_since_launch, D.AGE_SINCE_LAUNCH_SQL, ["product_id", "month_no"]),
    ("active_mean_scale", D.active_mean_scale, D.ACTIVE_MEAN_SCALE_SQL, ["product_id", "month_no"]),
    ("monthly_share", D.monthly_share, D.MONTHLY_SHARE_SQL, ["product_id", "month_no"]),
    ("peer_lag_mean", D.peer_lag_mean, D.PEER_LAG_MEAN_SQL, ["product_id", "month_no"]),
    ("type_month_stats", D.type_month_stats, D.TYPE_MONTH_STATS_SQL, ["product_id", "month_no"]),
    ("event_flags", D.event_flags, D.EVENT_FLAGS_SQL, ["product_id", "month_no"]),
    ("factorize_products", D.factorize_products, D.FACTORIZE_PRODUCTS_SQL, ["product_id"]),
    ("label_encode_types", D.label_encode_types, D.LABEL_ENCODE_TYPES_SQL, ["type"]),
    ("target_encode", D.target_encode, D.TARGET_ENCODE_SQL, ["product_id", "month_no"]),
    ("monthly_rolling_stats", D.monthly_rolling_stats, D.MONTHLY_ROLLING_STATS_SQL, ["product_id", "month_no"]),
    ("monthly_ewm", D.monthly_ewm, D.MONTHLY_EWM_SQL, ["product_id", "month_no"]),
    ("monthly_feature_table", D.monthly_feature_table, D.MONTHLY_FEATURE_TABLE_SQL, ["product_id", "month_no"]),
    ("weighted_accuracy", D.weighted_accuracy, D.WEIGHTED_ACCURACY_SQL, ["month_no"]),
    ("rolling_origin_folds", D.rolling_origin_folds, D.ROLLING_ORIGIN_FOLDS_SQL, ["fold", "product_id", "month_no"]),
    ("cold_start_forecast", D.cold_start_forecast, D.COLD_START_FORECAST_SQL, ["month", "product_id"]),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,fn,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, name, fn, sql, key):
    folder = os.path.join(data_root, scale)
    assert_same(fn(spark, folder), folder, sql, key)
