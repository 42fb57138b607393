"""Item, churn and credit jobs against their reference SQL on the smallest scale and on odd rows."""

import os

import pytest

from panelcast.plans import churn as C
from panelcast.plans import credit as R
from panelcast.plans import items as I
from sqlcheck import assert_same

CASES = [
    ("item_sales_ingest", I.item_sales_ingest, I.ITEM_CLEAN_SQL, ["item_id", "day"]),
    ("calendar_features", I.calendar_features, I.CALENDAR_FEATURES_SQL, ["item_id", "day"]),
    ("weekly_item_means", I.weekly_item_means, I.WEEKLY_ITEM_MEANS_SQL, ["item_id", "week_start"]),
    ("history_filter", I.history_filter, I.HISTORY_FILTER_SQL, ["item_id"]),
    ("weekly_sales_features", I.weekly_sales_features, I.WEEKLY_SALES_FEATURES_SQL, ["item_id", "week_start"]),
    ("extend_panel", I.extend_panel, I.EXTEND_PANEL_SQL, ["item_id", "day"]),
    ("daily_sales_features", I.daily_sales_features, I.DAILY_SALES_FEATURES_SQL, ["item_id", "day", "h"]),
    ("last_week_forecast", I.last_week_forecast, I.LAST_WEEK_FORECAST_SQL, ["item_id"]),
    ("week_over_week_ratio", I.week_over_week_ratio, I.WEEK_OVER_WEEK_RATIO_SQL, ["item_id"]),
    ("week50_cohort", I.week50_cohort, I.WEEK50_COHORT_SQL, ["item_id", "day"]),
    ("iqr_scale_items", I.iqr_scale_items, I.IQR_SCALE_ITEMS_SQL, ["item_id", "day"]),
    ("mean_scale_items", I.mean_scale_items, I.MEAN_SCALE_ITEMS_SQL, ["item_id", "day"]),
    ("item_quartiles", I.item_quartiles, I.ITEM_QUARTILES_SQL, ["item_id"]),
    ("correlated_items", I.correlated_items, I.CORRELATED_ITEMS_SQL, ["item_id"]),
    ("churn_class_counts", C.churn_class_counts, C.CHURN_CLASS_COUNTS_SQL, ["feature", "value", "churned"]),
    ("null_counts", C.null_counts, C.NULL_COUNTS_SQL, ["column"]),
    ("credit_feature_matrix", R.credit_feature_matrix, R.CREDIT_FEATURE_MATRIX_SQL, ["applicant_id"]),
    ("standardize_credit", R.standardize_credit, R.STANDARDIZE_CREDIT_SQL, ["applicant_id"]),
    ("modulo_holdout", R.modulo_holdout, R.MODULO_HOLDOUT_SQL, ["applicant_id"]),
    ("describe_credit", R.describe_credit, R.DESCRIBE_CREDIT_SQL, ["column"]),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,fn,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, name, fn, sql, key):
    folder = os.path.join(data_root, scale)
    assert_same(fn(spark, folder), folder, sql, key)
