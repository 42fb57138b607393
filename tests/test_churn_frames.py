"""Training frames of the churn models on hand-built customers."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from panelcast.plans import churn_models
from panelcast.sources.tables import SCHEMAS


def write_customers(spark, folder, n):
    rng = np.random.default_rng(3)
    columns = {f.name: rng.integers(0, 1_000_000, n) / (7.0 if f.dataType.typeName() == "double" else 1) for f in SCHEMAS["telecom_customers"]}
    table = spark.createDataFrame(pd.DataFrame(columns | {"customer_id": np.arange(n), "churned": np.arange(n) % 2}))
    typed = table.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS["telecom_customers"]])
    typed.coalesce(1).write.parquet(f"{folder}/telecom_customers.parquet")


def test_customers_above_the_broadcast_limit_are_not_sent_whole_to_every_task(spark, tmp_path, capsys):
    write_customers(spark, tmp_path, 4000)
    size = sum(f.stat().st_size for f in (tmp_path / "telecom_customers.parquet").glob("*.parquet"))
    limits = {"spark.sql.autoBroadcastJoinThreshold": str(size // 2), "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name, None) for name in limits}
    for name, limit in limits.items():
        spark.conf.set(name, limit)
    try:
        train, _ = churn_models._frames(spark, str(tmp_path), 5, 0)
        train.explain()
    finally:
        for name, limit in before.items():
            spark.conf.unset(name) if limit is None else spark.conf.set(name, limit)
    plan = capsys.readouterr().out
    assert train.count() == 4000
    assert "SortMergeJoin [customer_id" in plan and "BroadcastHashJoin [customer_id" not in plan
    train.unpersist()


def test_set_ups_share_one_training_frame(spark, tmp_path, monkeypatch):
    write_customers(spark, tmp_path, 200)
    built, frames = [], churn_models._frames
    monkeypatch.setattr(churn_models, "_frames", lambda *args: built.append(args) or frames(*args))
    monkeypatch.setattr(churn_models, "SETUPS", {n: lambda seed, make=make: make(seed).setMaxIter(1) for n, make in churn_models.SETUPS.items()})
    assert churn_models.calibrated_churn(spark, str(tmp_path)).count() == 200
    assert len(built) == 1
