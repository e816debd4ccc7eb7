"""Dashboard queries over the scoring function's log lines.

Each query takes a DataFrame of log lines (``ts``, ``message``, ...), batch
or streaming; tumbling windows are UTC and empty windows give no row. The
cheap ``contains`` filter runs before any JSON parsing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from sensor_risk.functions.payload import one_json_value

PREDICTION_MARK = "PREDICTION:"
PREDICTION_PREFIX = "PREDICTION: "
PREDICTION_SCHEMA = ("input_id string, prediction int, probability double, "
                     "status string, model_version string")
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowUnquotedFieldNames": "false"}

# Lines counted as errors: any of these texts, case-sensitive.
ERROR_PATTERN = "ERROR|Exception|Task timed out"


def prediction_payload(message: Column) -> Column:
    """Text after the first 'PREDICTION: ' (null when absent)."""
    at = F.instr(message, PREDICTION_PREFIX)
    return F.when(at > 0, F.expr(f"substr(message, instr(message, '{PREDICTION_PREFIX}') + "
                                 f"{len(PREDICTION_PREFIX)})"))


def is_prediction_line(message: Column) -> Column:
    return message.contains(PREDICTION_MARK)


def parse_prediction_log(logs: DataFrame, keep: list | None = None) -> DataFrame:
    """One row per prediction line whose payload is a JSON object."""
    keep = keep if keep is not None else ["event_id", "ts"]
    lines = logs.where(is_prediction_line(F.col("message")))
    with_payload = lines.select(*keep, prediction_payload(F.col("message")).alias("_payload"))
    whole = F.json_object_keys("_payload").isNotNull() & one_json_value(F.col("_payload")).isNotNull()
    parsed = with_payload.where(whole).select(
        *keep, F.from_json("_payload", PREDICTION_SCHEMA, JSON_OPTIONS).alias("_p"))
    return parsed.select(*keep, "_p.input_id", "_p.prediction", "_p.probability",
                         "_p.status", "_p.model_version")


def latest_prediction(preds: DataFrame) -> DataFrame:
    """The newest prediction; ties by input_id then event_id, both descending (a top-1)."""
    return preds.orderBy(F.desc("ts"), F.desc_nulls_last("input_id"), F.desc("event_id")).limit(1)


def latest_status(preds: DataFrame) -> DataFrame:
    return latest_prediction(preds).select("ts", "input_id", "status")


def probability_band(prob: Column, yellow: float = 0.5, red: float = 0.75) -> Column:
    return (F.when(prob >= red, F.lit("red")).when(prob >= yellow, F.lit("yellow"))
            .otherwise(F.lit("green")))


def latest_probability(preds: DataFrame) -> DataFrame:
    return latest_prediction(preds).select("ts", "input_id", "probability",
                                           probability_band(F.col("probability")).alias("band"))


def recent_alerts(preds: DataFrame, as_of=None, hours: int = 24) -> DataFrame:
    """Predicted failures in (as_of - hours, as_of], newest first.

    ``as_of`` defaults to the newest prediction time, taken as a scalar
    subquery so the filter stays a single distributed pass.
    """
    end = F.lit(as_of).cast("timestamp") if as_of is not None else preds.agg(F.max("ts")).scalar()
    start = end - F.make_interval(hours=F.lit(hours))
    alerts = preds.where((F.col("prediction") == 1) & (F.col("ts") > start) & (F.col("ts") <= end))
    return (alerts.select("event_id", "ts", F.col("input_id").alias("MachineID"),
                          F.col("probability").alias("RiskScore"))
            .orderBy(F.desc("ts"), F.asc("event_id")))


def window_start(ts: Column, duration: str) -> Column:
    return F.window(ts, duration).start


def mean_probability(preds: DataFrame, duration: str) -> DataFrame:
    return (preds.groupBy(window_start(F.col("ts"), duration).alias("window_start"))
            .agg(F.avg("probability").alias("avg_probability")))


def probability_trend(preds: DataFrame) -> DataFrame:
    return mean_probability(preds, "1 minute")


def risk_trend(preds: DataFrame) -> DataFrame:
    return mean_probability(preds, "5 minutes")


def danger_counts(preds: DataFrame) -> DataFrame:
    return (preds.where(F.col("prediction") == 1)
            .groupBy(window_start(F.col("ts"), "1 hour").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("failures")))


def throughput(logs: DataFrame) -> DataFrame:
    """Lines marked as predictions per minute, parsed or not."""
    return (logs.where(is_prediction_line(F.col("message")))
            .groupBy(window_start(F.col("ts"), "1 minute").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("predictions")))


def error_counts(logs: DataFrame, pattern: str = ERROR_PATTERN) -> DataFrame:
    """Lines matching the (case-sensitive) pattern per five minutes."""
    return (logs.where(F.col("message").rlike(pattern))
            .groupBy(window_start(F.col("ts"), "5 minutes").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("errors")))
