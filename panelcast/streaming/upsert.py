"""Latest-delivery-wins merge of daily demand deliveries as they arrive.

Deliveries are read as a file stream. Each micro-batch is reduced to the greatest ``(loaded_at, label,
is_sale_day)`` per (product, store, day) cell and appended as one committed folder. Reading the kept
table takes the greatest of a cell over all batches, so an older delivery never replaces a newer one and
exact repeats collapse whatever the arrival order or batch split. The stream itself keeps no state that
grows with the number of cells. A restart resumes from the checkpoint: a replayed batch writes the same
rows again into a fresh attempt folder, and only one complete attempt per batch is read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.plans.demand import parse_deliveries
from panelcast.sources.store import _fs, complete_version
from panelcast.sources.tables import SCHEMAS

CELL = ["product_id", "store_id", "day"]


def _latest(rows: DataFrame) -> DataFrame:
    best = rows.groupBy(*CELL).agg(F.max(F.struct("loaded_at", "label", "is_sale_day")).alias("w"))
    return best.select(*CELL, "w.is_sale_day", "w.label", "w.loaded_at")


def _write_batch(kept: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        _latest(batch).write.mode("errorifexists").parquet(f"{kept}/batch={batch_id:010d}/{uuid.uuid4().hex}")
    return write


def run_upsert(spark: SparkSession, source_dir: str, pattern: str, kept: str, checkpoint: str,
               files_per_trigger: int = 1) -> None:
    """Process every delivery file available under ``source_dir`` matching ``pattern``, then stop."""
    stream = (spark.readStream.schema(SCHEMAS["demand_daily"]).option("pathGlobFilter", pattern)
              .option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir))
    valid = parse_deliveries(stream).filter(F.col("_valid"))
    query = (valid.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
             .foreachBatch(_write_batch(kept)).trigger(availableNow=True).start())
    query.awaitTermination()


def read_kept(spark: SparkSession, kept: str) -> DataFrame:
    """The kept table: per cell, the greatest state over one complete attempt of every batch."""
    fs, hpath = _fs(spark, kept)
    paths = []
    if fs.exists(hpath):
        for status in fs.listStatus(hpath):
            if status.isDirectory():
                done = complete_version(spark, status.getPath().toString())
                if done:
                    paths.append(done)
    if not paths:
        return spark.createDataFrame([], "product_id bigint, store_id bigint, day date, is_sale_day int, "
                                         "label double, loaded_at timestamp")
    return _latest(spark.read.parquet(*paths))
