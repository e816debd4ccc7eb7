"""Sinks: the metric history, the prediction archive and quarantines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from sensor_risk.schemas import METRIC_POINTS

PREDICTION_FIELDS = ["input_id", "prediction", "probability", "status", "model_version"]
ARCHIVE_SCHEMA = ("input_id string, prediction int, probability double, status string, "
                  "model_version string, year string, month string, day string")


def metric_point(spark: SparkSession, value, ts, namespace: str = "MachineHealth",
                 metric_name: str = "DriftScore", unit: str = "Count", resolution: int = 60) -> DataFrame:
    """One metric point; ``value`` and ``ts`` may be Python values or columns of a one-row frame."""
    if isinstance(ts, (dt.datetime, str)):
        ts = F.lit(ts).cast("timestamp")
    if not hasattr(value, "alias"):
        value = F.lit(float(value))
    base = spark.range(1)
    return base.select(
        F.lit(namespace).alias("namespace"), F.lit(metric_name).alias("metric_name"),
        F.lit(None).cast("string").alias("dimension_name"),
        F.lit(None).cast("string").alias("dimension_value"),
        F.date_trunc("minute", ts).alias("ts"), value.cast("double").alias("value"),
        F.lit(unit).alias("unit"), F.lit(resolution).cast("int").alias("storage_resolution"))


def append_metric(points: DataFrame, path: str) -> None:
    """Append points to the metric history; earlier files are never rewritten."""
    points.select(*METRIC_POINTS.fieldNames()).write.mode("append").parquet(path)


def archive_predictions(predictions: DataFrame, path: str, time_col: str = "invoked_at") -> None:
    """JSON lines under year=yyyy/month=MM/day=dd of ``time_col`` in UTC (appended)."""
    dated = predictions.select(
        *PREDICTION_FIELDS,
        F.date_format(time_col, "yyyy").alias("year"),
        F.date_format(time_col, "MM").alias("month"),
        F.date_format(time_col, "dd").alias("day"))
    dated.write.mode("append").partitionBy("year", "month", "day").json(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ARCHIVE_SCHEMA).json(path)


def write_quarantine(rejected: DataFrame, path: str) -> None:
    rejected.write.mode("append").parquet(path)
