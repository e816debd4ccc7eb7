"""Scoring delivered stream events with Structured Streaming.

The record stream is read from the latest position with a per-trigger
limit. Scoring is stateless, so every micro-batch is one shuffle-free plan.
Each micro-batch writes its predictions, log lines, keyed output messages,
quarantine rows and processed counts into folders named by its batch id;
a replayed batch overwrites its own folders, so a restart never doubles
output. Any failed write fails the micro-batch, which is retried from the
checkpoint. The dated JSON archive is a separate file-sink query, which is
exactly-once through its metadata log.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from sensor_risk.operators import records as R
from sensor_risk.schemas import RECORD_BATCHES
from sensor_risk.sources.sinks import PREDICTION_FIELDS
from sensor_risk.sources.tables import stream_source_path

OUTPUTS = ("predictions", "log_lines", "messages", "quarantine", "counts")


def record_stream(spark: SparkSession, path: str | None = None, kafka: dict | None = None,
                  max_per_trigger: int = 10) -> DataFrame:
    """Delivered events as a stream.

    From a folder of event files (``path``), at most ``max_per_trigger``
    files per trigger; or from Kafka (``kafka`` options; needs the Kafka
    connector on the classpath), from the latest offsets with at most
    ``max_per_trigger`` records per trigger.
    """
    if kafka is not None:
        reader = (spark.readStream.format("kafka").options(**kafka)
                  .option("startingOffsets", kafka.get("startingOffsets", "latest"))
                  .option("maxOffsetsPerTrigger", max_per_trigger))
        raw = reader.load()
        return raw.select(F.from_json(F.col("value").cast("string"), RECORD_BATCHES).alias("e")).select("e.*")
    return (spark.readStream.schema(RECORD_BATCHES).option("maxFilesPerTrigger", max_per_trigger)
            .parquet(stream_source_path(path)))


def scoring_batch_writer(out_dir: str, model, model_version: str = "Production"):
    """The foreachBatch function: all outputs of one micro-batch, idempotent by batch id."""
    keep = ["request_id", "sequence_number", "invoked_at"]

    def write(batch: DataFrame, batch_id: int) -> None:
        # decode once per micro-batch; every output below reads the stored rows
        routed = R.routed_records(batch, keep=["invoked_at"]).persist()
        try:
            preds = R.predictions_from_routed(routed, model, keep, model_version).persist()
            folder = f"batch_id={batch_id}"
            preds.write.mode("overwrite").parquet(os.path.join(out_dir, "predictions", folder))
            R.prediction_message(preds, keep).write.mode("overwrite").parquet(
                os.path.join(out_dir, "log_lines", folder))
            R.keyed_messages(preds).write.mode("overwrite").parquet(os.path.join(out_dir, "messages", folder))
            R.rejects_from_routed(routed).write.mode("overwrite").parquet(
                os.path.join(out_dir, "quarantine", folder))
            R.counts_from_routed(routed).write.mode("overwrite").parquet(os.path.join(out_dir, "counts", folder))
            preds.unpersist()
        finally:
            routed.unpersist()

    return write


def start_scoring(stream: DataFrame, model, out_dir: str, checkpoint: str, trigger: dict | None = None,
                  model_version: str = "Production"):
    writer = (stream.writeStream.foreachBatch(scoring_batch_writer(out_dir, model, model_version))
              .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})))
    return writer.start()


def start_archive(stream: DataFrame, model, archive_dir: str, checkpoint: str,
                  trigger: dict | None = None, model_version: str = "Production"):
    """JSON lines under year=/month=/day= of invocation time, flushed at least every 60 s."""
    preds = R.score_batches(stream, model, keep=["request_id", "sequence_number", "invoked_at"],
                            model_version=model_version)
    dated = preds.select(*PREDICTION_FIELDS, F.date_format("invoked_at", "yyyy").alias("year"),
                         F.date_format("invoked_at", "MM").alias("month"),
                         F.date_format("invoked_at", "dd").alias("day"))
    writer = (dated.writeStream.format("json").outputMode("append").partitionBy("year", "month", "day")
              .option("path", archive_dir).option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"processingTime": "60 seconds"})))
    return writer.start()


def await_done(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
