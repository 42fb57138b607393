"""What daily deliveries say about the past: monthly demand as it was known at the time, and sales on promotion days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.timefmt import month_number
from panelcast.plans import demand as D
from panelcast.sources.tables import read_table


def known_demand(deliveries: DataFrame) -> DataFrame:
    """Monthly demand per product after each month in which deliveries for it came in.

    Each cell keeps one row per month of loading, the latest delivery of that month. A correction then adds the
    difference to the cell's value before it, so a running sum over the months of loading gives every state
    without building the cells anew for each of them.
    """
    loaded = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))  # in UTC, whatever the session's zone
    cells = (D.parse_deliveries(deliveries).filter("_valid").groupBy("product_id", "store_id", "day", month_number(loaded).alias("known_month"))
             .agg(F.max(F.struct("loaded_at", "label", "is_sale_day")).getField("label").alias("label")))
    before = F.lag("label").over(Window.partitionBy("product_id", "store_id", "day").orderBy("known_month"))
    changes = cells.select("product_id", month_number(F.col("day")).alias("month_no"), "known_month", "label", before.alias("before"))
    months = changes.groupBy("product_id", "month_no", "known_month").agg(
        F.sum(F.coalesce("label", F.lit(0.0)) - F.coalesce("before", F.lit(0.0))).alias("demand"),
        (F.count("label") - F.count("before")).alias("cells"))
    upto = Window.partitionBy("product_id", "month_no").orderBy("known_month")
    months = months.withColumns({c: F.sum(c).over(upto) for c in ("demand", "cells")})
    return months.select("product_id", "month_no", "known_month", F.when(F.col("cells") > 0, F.col("demand")).alias("demand"), "cells")


def demand_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly demand as known at the end of each month, so that backtests never learn from later corrections."""
    return known_demand(read_table(spark, folder, "demand_daily"))


def uplift_of(clean: DataFrame) -> DataFrame:
    """Demand on promotion days against the mean of ordinary days of the same store, month and weekday, per product.

    All days of one store, month and weekday share their usual demand, so sums and counts of these groups are enough.
    """
    promo, ordinary = F.col("is_sale_day") == 1, F.col("is_sale_day") == 0
    alike = (clean.filter(F.col("label").isNotNull()).groupBy("product_id", "store_id", "month_no", F.weekday("day").alias("weekday"))
             .agg(F.count_if(promo).alias("days"), F.sum(F.when(promo, F.col("label"))).alias("sold"),
                  F.avg(F.when(ordinary, F.col("label"))).alias("usual")))
    found = alike.filter((F.col("days") > 0) & F.col("usual").isNotNull()).groupBy("product_id").agg(
        F.sum("days").alias("promo_days"), F.sum("sold").alias("sold"), F.sum(F.col("days") * F.col("usual")).alias("usual"))
    return found.withColumn("uplift", F.when(F.col("usual") > 0, F.col("sold") / F.col("usual")))


def promotion_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """How many times its usual demand each product sells on promotion days."""
    return uplift_of(D.demand_ingest(spark, folder))


# ---------------------------------------------------------------- reference SQL (DuckDB), used by the tests

DEMAND_AS_KNOWN_SQL = r"""
WITH parsed AS (
  SELECT *, coalesce(try_strptime(trim(date), '%Y-%m-%d'), try_strptime(trim(date), '%Y/%m/%d'))::DATE AS day,
         (year(loaded_at) - 2018) * 12 + month(loaded_at) AS loaded_month
  FROM demand_daily
),
valid AS (
  SELECT *, (year(day) - 2018) * 12 + month(day) AS month_no FROM parsed
  WHERE day IS NOT NULL AND product_id IS NOT NULL AND store_id IS NOT NULL
),
states AS (SELECT DISTINCT product_id, month_no, loaded_month AS known_month FROM valid),
cells AS (
  SELECT s.product_id, s.month_no, s.known_month, v.label
  FROM states s JOIN valid v ON v.product_id = s.product_id AND v.month_no = s.month_no AND v.loaded_month <= s.known_month
  QUALIFY row_number() OVER (PARTITION BY s.product_id, s.month_no, s.known_month, v.store_id, v.day
                             ORDER BY v.loaded_at DESC, v.label DESC NULLS LAST) = 1
)
SELECT product_id, month_no::INTEGER AS month_no, known_month::INTEGER AS known_month, sum(label) AS demand, count(label) AS cells
FROM cells GROUP BY ALL
"""

PROMOTION_UPLIFT_SQL = f"""
WITH clean AS (SELECT *, dayofweek(day) AS weekday FROM ({D.CLEAN_DAILY_DEMAND_SQL}) WHERE label IS NOT NULL),
ordinary AS (
  SELECT product_id, store_id, month_no, weekday, avg(label) AS usual FROM clean WHERE is_sale_day = 0 GROUP BY ALL
)
SELECT product_id, count(*) AS promo_days, sum(label) AS sold, sum(usual) AS usual,
       CASE WHEN sum(usual) > 0 THEN sum(label) / sum(usual) END AS uplift
FROM clean JOIN ordinary USING (product_id, store_id, month_no, weekday)
WHERE is_sale_day = 1 GROUP BY product_id
"""
