"""Dashboard jobs over the scoring function's log lines and metric points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sensor_risk.operators import logs as L
from sensor_risk.plans.sqlparts import PREDICTION_LINES
from sensor_risk.sources.tables import read_table


def handler_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "handler_logs")


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.parse_prediction_log(handler_logs(spark, data_dir))


def parse_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions(spark, data_dir)


def latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.latest_status(predictions(spark, data_dir))


def latest_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.latest_probability(predictions(spark, data_dir))


def recent_alerts(spark: SparkSession, data_dir: str, as_of=None, hours: int = 24) -> DataFrame:
    return L.recent_alerts(predictions(spark, data_dir), as_of, hours)


def probability_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.probability_trend(predictions(spark, data_dir))


def risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.risk_trend(predictions(spark, data_dir))


def danger_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.danger_counts(predictions(spark, data_dir))


def throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.throughput(handler_logs(spark, data_dir))


def error_counts(spark: SparkSession, data_dir: str, pattern: str = L.ERROR_PATTERN) -> DataFrame:
    return L.error_counts(handler_logs(spark, data_dir), pattern)


def iterator_age_panel(spark: SparkSession, data_dir: str, limit_ms: float = 10000.0) -> DataFrame:
    """Largest iterator age per function and UTC minute; duplicates change nothing."""
    points = read_table(spark, data_dir, "metric_points")
    ages = points.where((F.col("namespace") == "AWS/Lambda") & (F.col("metric_name") == "IteratorAge")
                        & (F.col("dimension_name") == "FunctionName")
                        & F.col("value").isNotNull() & ~F.isnan("value"))
    panel = ages.groupBy(F.col("dimension_value").alias("function_name"),
                         L.window_start(F.col("ts"), "1 minute").alias("window_start")
                         ).agg(F.max("value").alias("max_age_ms"))
    return panel.withColumn("too_slow", F.col("max_age_ms") > F.lit(limit_ms))


# Reference SQL (DuckDB) for the dashboard jobs.
PARSE_PREDICTION_LOG_SQL = f"""WITH {PREDICTION_LINES}
SELECT event_id, ts, input_id, prediction, probability, status, model_version FROM preds"""

LATEST_STATUS_SQL = f"""WITH {PREDICTION_LINES}
SELECT ts, input_id, status FROM preds ORDER BY ts DESC, input_id DESC, event_id DESC LIMIT 1"""

LATEST_PROBABILITY_SQL = f"""WITH {PREDICTION_LINES}
SELECT ts, input_id, probability,
       CASE WHEN probability >= 0.75 THEN 'red' WHEN probability >= 0.5 THEN 'yellow' ELSE 'green' END
FROM preds ORDER BY ts DESC, input_id DESC, event_id DESC LIMIT 1"""

RECENT_ALERTS_SQL = f"""WITH {PREDICTION_LINES}
SELECT event_id, ts, input_id AS MachineID, probability AS RiskScore FROM preds
WHERE prediction = 1 AND ts > (SELECT max(ts) FROM preds) - INTERVAL 24 HOUR
  AND ts <= (SELECT max(ts) FROM preds)
ORDER BY ts DESC, event_id"""

PROBABILITY_TREND_SQL = f"""WITH {PREDICTION_LINES}
SELECT date_trunc('minute', ts) AS window_start, avg(probability) FROM preds GROUP BY 1"""

RISK_TREND_SQL = f"""WITH {PREDICTION_LINES}
SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, avg(probability) FROM preds GROUP BY 1"""

DANGER_COUNTS_SQL = f"""WITH {PREDICTION_LINES}
SELECT date_trunc('hour', ts) AS window_start, count(*) FROM preds WHERE prediction = 1 GROUP BY 1"""

THROUGHPUT_SQL = """SELECT date_trunc('minute', timezone('UTC', ts)), count(*) FROM handler_logs
WHERE strpos(message, 'PREDICTION:') > 0 GROUP BY 1"""

ERROR_COUNTS_SQL = """SELECT time_bucket(INTERVAL 5 MINUTE, timezone('UTC', ts)), count(*) FROM handler_logs
WHERE strpos(message, 'ERROR') > 0 OR strpos(message, 'Exception') > 0
   OR strpos(message, 'Task timed out') > 0
GROUP BY 1"""

ITERATOR_AGE_PANEL_SQL = """SELECT dimension_value, date_trunc('minute', timezone('UTC', ts)),
       max(value), max(value) > 10000
FROM metric_points
WHERE namespace = 'AWS/Lambda' AND metric_name = 'IteratorAge' AND dimension_name = 'FunctionName'
  AND value IS NOT NULL AND NOT isnan(value)
GROUP BY 1, 2"""
