"""Windowed counts kept up to date while lines stream in.

The aggregation runs in update mode without a watermark, so a line that
arrives hours late still updates its window: the state holds one row per
window (minutes or hours), not per line. Each micro-batch writes the
windows it changed to a folder named by its batch id (overwritten if the
batch is replayed after a failure), and the current table is, per window,
the row of the latest batch. A restart resumes from the checkpoint without
double counting.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window, functions as F


def start_windowed(stream: DataFrame, aggregate, out_dir: str, checkpoint: str,
                   trigger: dict | None = None, query_name: str | None = None):
    """Start ``aggregate(stream)`` in update mode, one folder per micro-batch."""
    result = aggregate(stream)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch_id={batch_id}"))

    writer = (result.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def alert_hours(preds: DataFrame, hours: int = 24, parts: int = 8) -> DataFrame:
    """Alerts and the newest prediction time per UTC hour, as keyed state of the stream.

    The watermark follows the newest prediction line by ``hours``. State of
    older hours is dropped, and so are lines that arrive too late for the
    feed. An hour is dealt over ``parts`` keys, so none holds all its alerts.
    """
    alert = F.when(F.col("prediction") == 1, F.struct(
        "event_id", "ts", F.col("input_id").alias("MachineID"), F.col("probability").alias("RiskScore")))
    return (preds.withWatermark("ts", f"{hours} hours")
            .groupBy(F.window("ts", "1 hour"), F.pmod(F.xxhash64("event_id"), F.lit(parts)).alias("part"))
            .agg(F.max("ts").alias("last_ts"), F.collect_list(alert).alias("alerts"))
            .select(F.col("window.start").alias("window_start"), "part", "last_ts", "alerts"))


def current_alerts(hourly: DataFrame, hours: int = 24) -> DataFrame:
    """The feed: alerts of the ``hours`` before the newest prediction line."""
    newest = hourly.select(F.max("last_ts")).scalar()
    return hourly.select(F.inline("alerts")).where(F.col("ts") > newest - F.make_interval(hours=F.lit(hours)))


def current_windows(spark: SparkSession, out_dir: str, key: list | None = None) -> DataFrame:
    """Latest value of every window across the micro-batch folders."""
    key = key or ["window_start"]
    updates = spark.read.parquet(out_dir)
    latest = Window.partitionBy(*key).orderBy(F.desc("batch_id"))
    return (updates.withColumn("_rank", F.row_number().over(latest)).where(F.col("_rank") == 1)
            .drop("_rank", "batch_id"))


def run_to_end(stream: DataFrame, aggregate, work_dir: str, key: list | None = None,
               trigger: dict | None = None) -> DataFrame:
    """Consume everything available, then return the current windows."""
    out_dir = os.path.join(work_dir, "windows")
    query = start_windowed(stream, aggregate, out_dir, os.path.join(work_dir, "checkpoint"), trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return current_windows(stream.sparkSession, out_dir, key)
