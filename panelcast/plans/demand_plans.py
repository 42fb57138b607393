"""Monthly demand forecasts turned into what planners need: shares per store, and ranges that held in the past."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.timefmt import parse_month_label
from panelcast.operators import models as M
from panelcast.operators.aggregates import exact_quantiles
from panelcast.plans import demand as D
from panelcast.plans import demand_models as DM
from panelcast.sources.store import cut_lineage, input_signature

#: Months before the first forecast one whose sales say how a product's demand spreads over stores.
RECENT = 3


def product_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """(product_id, month_no, label): one row per requested product and month."""
    made = DM.monthly_demand_forecast(spark, folder)
    return made.groupBy("product_id", parse_month_label(F.col("month")).alias("month_no")).agg(F.max("label").alias("label"))


def split_over_stores(clean: DataFrame, forecasts: DataFrame, first: int) -> DataFrame:
    """Forecasts of months from ``first`` on, split over the stores that stock the product in the month.

    A store's share follows its sales in the months just before ``first``; returns beyond sales count as 0. Without any
    such sales, all stores have equal shares. Cells are summed per store first, so that a product with very many days is
    small before rows meet by product.
    """
    recent = F.col("month_no").between(first - RECENT, first - 1)
    stores = clean.filter(F.col("month_no") >= first - RECENT).groupBy("product_id", "store_id").agg(
        F.greatest(F.coalesce(F.sum(F.when(recent, F.col("label"))), F.lit(0.0)), F.lit(0.0)).alias("recent"),
        F.collect_set(F.when(~recent, F.col("month_no"))).alias("months"))
    stocked = stores.select("product_id", "store_id", "recent", F.explode("months").alias("month_no"))
    keys = ["product_id", "month_no"]
    totals = stocked.groupBy(*keys).agg(F.sum("recent").alias("total"), F.count(F.lit(1)).alias("stores"))
    share = F.when(F.col("total") > 0, F.col("recent") / F.col("total")).otherwise(1 / F.col("stores"))
    return (stocked.join(forecasts.join(totals, keys), keys).withColumn("share", share)
            .select("product_id", "store_id", "month_no", "share", (F.col("label") * F.col("share")).alias("label")))


def store_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly demand per product and store for months 40 to 42, adding up to the product forecasts."""
    return split_over_stores(D.demand_ingest(spark, folder), product_forecasts(spark, folder), DM.LAST_LABELLED + 1)


def with_ranges(past: DataFrame, future: DataFrame, probs: tuple[float, float] = (0.1, 0.9)) -> DataFrame:
    """Both tables' forecasts with the range ``low`` to ``high``, set by how far past truths lay from their forecasts.

    Rows are (product_id, month_no, step, y, label). The ratios of truth to forecast are taken apart for each ``step`` ahead.
    A step without past forecasts above 0 has no range.
    """
    ratios = past.filter(F.col("label") > 0).select("step", (F.col("y") / F.col("label")).alias("ratio"))
    spread = exact_quantiles(ratios, ["step"], "ratio", list(probs), ["least", "most"])
    rows = past.unionByName(future).join(F.broadcast(spread), "step", "left")  # one row per step ahead

    def bound(ratio: str):
        return F.when(F.col(ratio).isNotNull(), F.greatest(F.col("label") * F.col(ratio), F.lit(0.0)))

    return rows.withColumns({"low": bound("least"), "high": bound("most")}).drop("least", "most")


def demand_forecast_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly demand forecasts with the range that held for 80% of past ones, so that good and bad months can be planned.

    Months 37 to 39 come from the backtest, with their true demand ``y``. The share of them within their range is reported per step.
    """
    last, held_back = DM.LAST_LABELLED, DM.LAST_LABELLED - DM.HORIZON
    past = DM.demand_model_backtest(spark, folder).select(
        "product_id", "month_no", (F.col("month_no") - held_back).alias("step"), "y", F.col("direct").alias("label"))
    future = product_forecasts(spark, folder).select(
        "product_id", "month_no", (F.col("month_no") - last).alias("step"), F.lit(None).cast("double").alias("y"), "label")
    rows = cut_lineage(with_ranges(past, future))
    inside = rows.filter(F.col("y").isNotNull() & (F.col("label") > 0)).groupBy("step").agg(
        F.avg(F.col("y").between(F.col("low"), F.col("high")).cast("double")).alias("inside"), F.count(F.lit(1)).alias("forecasts"))
    M.report(spark, "demand_range_coverage", inside, input_signature(spark, f"{folder.rstrip('/')}/demand_daily.parquet"))
    return rows.select("product_id", "month_no", "y", "label", "low", "high")
