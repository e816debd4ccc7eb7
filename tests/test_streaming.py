"""Streaming jobs: micro-batches and a restart give the batch result exactly."""

from __future__ import annotations

import os

from pyspark.sql import Window, functions as F

from sensor_risk.operators import logs as L
from sensor_risk.schemas import HANDLER_LOGS
from sensor_risk.sources.tables import read_table
from sensor_risk.streaming import aggregates as SA


def test_restart_with_late_lines_matches_batch(spark, sf001, tmp_dir):
    logs = read_table(spark, sf001, "handler_logs")
    # three arrival slices in ingestion order; the last arrives after a restart
    ordered = logs.withColumn("_part", F.ntile(3).over(Window.orderBy("ingestion_time")))
    src = os.path.join(tmp_dir, "src")
    for part in (1, 2):
        ordered.where(F.col("_part") == part).drop("_part").write.mode("append").parquet(src)
    work = os.path.join(tmp_dir, "work")

    def stream():
        return spark.readStream.schema(HANDLER_LOGS).option("maxFilesPerTrigger", 1).parquet(src)

    SA.run_to_end(stream(), L.throughput, work)
    ordered.where(F.col("_part") == 3).drop("_part").write.mode("append").parquet(src)
    got = SA.run_to_end(stream(), L.throughput, work)
    want = L.throughput(logs)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_alert_feed_after_late_lines_and_a_restart(spark, sf001, tmp_dir):
    from sensor_risk.streaming.aggregates import alert_hours, current_alerts
    logs = read_table(spark, sf001, "handler_logs").where(F.col("message").contains("PREDICTION"))
    ordered = logs.withColumn("_part", F.ntile(6).over(Window.orderBy("ingestion_time"))).persist()
    src, work = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "work")

    def feed():
        stream = spark.readStream.schema(HANDLER_LOGS).option("maxFilesPerTrigger", 1).parquet(src)
        return current_alerts(SA.run_to_end(stream, lambda s: alert_hours(L.parse_prediction_log(s)), work, ["window_start", "part"]))

    for stop in (3, 4, 6):  # each run resumes where the one before it stopped
        for part in range(1, 7):
            if {3: 1, 4: 4, 6: 5}[stop] <= part <= stop:
                ordered.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(src)
        got = sorted(map(tuple, feed().collect()))
        seen = ordered.where(F.col("_part") <= stop).drop("_part")
        assert got and got == sorted(map(tuple, L.recent_alerts(L.parse_prediction_log(seen)).collect()))
    ordered.unpersist()
