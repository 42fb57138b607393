"""Joins of group statistics: the same rows whether groups are broadcast, shuffled or split."""

import pytest
from pyspark.sql import functions as F

from panelcast.operators.groups import join_groups
from panelcast.sources import store


@pytest.mark.parametrize("how", ["left", "inner"])
def test_split_groups_join_like_a_plain_join(spark, how):
    kind = F.when(F.col("id") % 3 == 0, "large").when(F.col("id") % 7 == 0, None).otherwise(F.concat(F.lit("k"), F.col("id") % 50))
    rows = spark.range(2000).select("id", kind.alias("kind"), (F.col("id") % 2).alias("month"))
    groups = rows.filter("kind <> 'k5'").groupBy("kind", "month").agg(F.sum("id").alias("total"))
    want = sorted(map(str, rows.join(groups, ["kind", "month"], how).collect()))
    for small, per_task in ((1000, 100), (3, 100), (3, 10_000)):
        joined = join_groups(rows, groups, ["kind", "month"], ["id"], how, small, per_task)
        assert sorted(map(str, joined.collect())) == want
        assert joined.columns == ["kind", "month", "id", "total"]


def test_changed_code_gets_new_stages(spark, monkeypatch):
    before = store.dataset_path(spark, "stage", 1)
    assert store.dataset_path(spark, "stage", 1) == before
    monkeypatch.setattr(store, "code_fingerprint", lambda: "other code")
    assert store.dataset_path(spark, "stage", 1) != before
