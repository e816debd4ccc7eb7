"""Streaming jobs run to completion over the available input, then read back."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from sensor_risk.functions.model import standard_scorecard
from sensor_risk.operators import logs as L
from sensor_risk.operators import prepare as P
from sensor_risk.operators import records as R
from sensor_risk.operators.scoring import score
from sensor_risk.plans import sqlparts as S
from sensor_risk.plans.readings import readings
from sensor_risk.plans.selection import MODEL_NAME, production_model
from sensor_risk.plans.serving import lag_by_window
from sensor_risk.session import run_folder
from sensor_risk.sources.sinks import read_archive
from sensor_risk.sources.tables import stream_table, table_path
from sensor_risk.streaming import aggregates as SA
from sensor_risk.streaming import scoring as SS


def score_record_stream(spark: SparkSession, data_dir: str, model=None, work_dir: str | None = None) -> DataFrame:
    """Score every delivered record as a stream; returns the predictions written."""
    work = work_dir or run_folder(spark, "scoring")
    stream = SS.record_stream(spark, table_path(data_dir, "record_batches"))
    query = SS.start_scoring(stream, model or standard_scorecard(), os.path.join(work, "out"),
                             os.path.join(work, "checkpoint"))
    SS.await_done(query)
    preds = spark.read.parquet(os.path.join(work, "out", "predictions"))
    return preds.select("request_id", "sequence_number", "input_id", "prediction", "probability",
                        "status", "model_version")


def serve_production_model(spark: SparkSession, data_dir: str, versions: DataFrame, name: str = MODEL_NAME,
                           work_dir: str | None = None) -> DataFrame:
    """Score the stream with the registered Production model, loaded once before the first micro-batch.

    Without a Production version of ``name`` nothing starts.
    """
    return score_record_stream(spark, data_dir, production_model(spark, versions, name), work_dir)


def archive_predictions(spark: SparkSession, data_dir: str, model=None, work_dir: str | None = None) -> DataFrame:
    """Archive predictions as dated JSON lines; returns the archive read back."""
    work = work_dir or run_folder(spark, "archive")
    stream = SS.record_stream(spark, table_path(data_dir, "record_batches"))
    query = SS.start_archive(stream, model or standard_scorecard(), os.path.join(work, "archive"),
                             os.path.join(work, "checkpoint"), trigger={"availableNow": True})
    SS.await_done(query)
    back = read_archive(spark, os.path.join(work, "archive"))
    return back.select("year", "month", "day", "input_id", "prediction", "probability", "status",
                       "model_version")


def _log_stream(spark, data_dir):
    return stream_table(spark, data_dir, "handler_logs")


def streaming_danger_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    work = work_dir or run_folder(spark, "danger")
    agg = lambda s: L.danger_counts(L.parse_prediction_log(s))
    return SA.run_to_end(_log_stream(spark, data_dir), agg, work).select("window_start", "failures")


def streaming_throughput(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    work = work_dir or run_folder(spark, "throughput")
    return SA.run_to_end(_log_stream(spark, data_dir), L.throughput, work).select("window_start", "predictions")


def streaming_error_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    work = work_dir or run_folder(spark, "errors")
    return SA.run_to_end(_log_stream(spark, data_dir), L.error_counts, work).select("window_start", "errors")


def streaming_consumer_lag(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    work = work_dir or run_folder(spark, "lag")
    stream = stream_table(spark, data_dir, "record_batches")
    agg = lambda s: lag_by_window(R.record_lag(s))
    out = SA.run_to_end(stream, agg, work)
    return out.select("window_start", "max_lag_ms", "records", "too_slow")


def streaming_alerts(spark: SparkSession, data_dir: str, work_dir: str | None = None, hours: int = 24) -> DataFrame:
    """Predicted failures of the last day, kept current while log lines stream in."""
    work = work_dir or run_folder(spark, "alerts")
    hourly = SA.run_to_end(_log_stream(spark, data_dir), lambda s: SA.alert_hours(L.parse_prediction_log(s), hours),
                           work, key=["window_start", "part"])
    return SA.current_alerts(hourly, hours)


def encode_sensor_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keyed JSON sensor messages for the stream split, published to a message
    folder (key, value) and read back into typed fields."""
    stream_rows = P.readings_in_split(readings(spark, data_dir), "stream")
    fields = P.to_sensor_messages(stream_rows)
    value = F.to_json(F.struct(*fields.columns), {"ignoreNullFields": "false"})
    messages = fields.select(F.col("UDI").cast("string").alias("key"), value.alias("value"))
    path = out_dir or os.path.join(run_folder(spark, "messages"), "sensor_messages")
    messages.write.mode("overwrite").parquet(path)
    back = spark.read.parquet(path)
    schema = ("UDI bigint, Air_temperature_K double, Process_temperature_K double, "
              "Rotational_speed_rpm int, Torque_Nm double, Tool_wear_min int, Type_encoded int")
    return back.select("key", F.from_json("value", schema).alias("m")).select("key", "m.*")


def hourly_failure_forecast(spark: SparkSession, data_dir: str, model=None) -> DataFrame:
    """Stream-split readings predicted to fail, per UTC hour of their time."""
    raw = P.readings_in_split(readings(spark, data_dir), "stream")
    prepared = raw.where(P.accepted_condition()).select(*P.prepared_columns(), "ts")
    scored = score(prepared, model or standard_scorecard())
    fails = scored.where(F.col("probability") > 0.5)
    return (fails.groupBy(F.date_trunc("hour", "ts").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("failures")))


HOURLY_FAILURE_FORECAST_SQL = f"""WITH {S.PREPARED}
SELECT date_trunc('hour', timezone('UTC', ts)), count(*) FROM prepared
WHERE split = 'stream' AND {S.probability()} > 0.5 GROUP BY 1"""
