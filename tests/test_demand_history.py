"""Demand as known at the time and promotion uplift against their reference SQL."""

import os

import pytest

from panelcast.plans import demand_history as H
from sqlcheck import assert_same


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,key", [(H.demand_as_known, H.DEMAND_AS_KNOWN_SQL, ["product_id", "month_no", "known_month"]),
                                         (H.promotion_uplift, H.PROMOTION_UPLIFT_SQL, ["product_id"])])
def test_matches_reference_sql(spark, data_root, scale, job, sql, key):
    folder = os.path.join(data_root, scale)
    assert_same(job(spark, folder), folder, sql, key)


def test_the_last_known_state_is_the_monthly_panel(spark, tiny):
    states = {}
    for r in H.demand_as_known(spark, tiny).orderBy("known_month").collect():
        states[r["product_id"], r["month_no"]] = r["demand"]
    panel = H.D.load_panel(spark, tiny).collect()
    for r in panel:
        assert states[r["product_id"], r["month_no"]] == pytest.approx(r["demand"])
