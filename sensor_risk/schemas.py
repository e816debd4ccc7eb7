"""Explicit schemas of the tables the jobs read.

Reading with a fixed schema avoids schema inference on large folders and
makes type drift in new files fail loudly instead of silently widening.
"""

from pyspark.sql import types as T

READINGS = T.StructType([
    T.StructField("udi", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("air_temperature_k", T.DoubleType()),
    T.StructField("process_temperature_k", T.DoubleType()),
    T.StructField("rotational_speed_rpm", T.IntegerType()),
    T.StructField("torque_nm", T.DoubleType()),
    T.StructField("tool_wear_min", T.IntegerType()),
    T.StructField("machine_failure", T.IntegerType()),
    T.StructField("twf", T.IntegerType()),
    T.StructField("hdf", T.IntegerType()),
    T.StructField("pwf", T.IntegerType()),
    T.StructField("osf", T.IntegerType()),
    T.StructField("rnf", T.IntegerType()),
    T.StructField("ts", T.TimestampType()),
])

KINESIS = T.StructType([
    T.StructField("partitionKey", T.StringType()),
    T.StructField("sequenceNumber", T.StringType()),
    T.StructField("approximateArrivalTimestamp", T.TimestampType()),
    T.StructField("data", T.StringType()),
])

STREAM_RECORD = T.StructType([
    T.StructField("eventSource", T.StringType()),
    T.StructField("eventID", T.StringType()),
    T.StructField("kinesis", KINESIS),
])

RECORD_BATCHES = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("invoked_at", T.TimestampType()),
    T.StructField("Records", T.ArrayType(STREAM_RECORD)),
])

HANDLER_LOGS = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("ingestion_time", T.TimestampType()),
    T.StructField("log_group", T.StringType()),
    T.StructField("log_stream", T.StringType()),
    T.StructField("message", T.StringType()),
])

METRIC_POINTS = T.StructType([
    T.StructField("namespace", T.StringType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("dimension_name", T.StringType()),
    T.StructField("dimension_value", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("unit", T.StringType()),
    T.StructField("storage_resolution", T.IntegerType()),
])

PARAM = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

TUNING_RUNS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("experiment_id", T.StringType()),
    T.StructField("run_name", T.StringType()),
    T.StructField("model_family", T.StringType()),
    T.StructField("nested", T.BooleanType()),
    T.StructField("status", T.StringType()),
    T.StructField("lifecycle_stage", T.StringType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("params", T.ArrayType(PARAM)),
    T.StructField("test_recall", T.DoubleType()),
    T.StructField("test_roc_auc", T.DoubleType()),
    T.StructField("test_f1_score", T.DoubleType()),
    T.StructField("test_accuracy", T.DoubleType()),
])

MODEL_VERSIONS = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("current_stage", T.StringType()),
    T.StructField("creation_time", T.TimestampType()),
    T.StructField("last_updated_time", T.TimestampType()),
    T.StructField("description", T.StringType()),
])

TABLES = {
    "readings": READINGS,
    "record_batches": RECORD_BATCHES,
    "handler_logs": HANDLER_LOGS,
    "metric_points": METRIC_POINTS,
    "tuning_runs": TUNING_RUNS,
    "model_versions": MODEL_VERSIONS,
}

# The six model features in the order every model sees them.
FEATURES = [
    "Air_temperature_K",
    "Process_temperature_K",
    "Rotational_speed_rpm",
    "Torque_Nm",
    "Tool_wear_min",
    "Type_encoded",
]
LABEL = "Machine_failure"

# Raw sensor column behind each prepared feature name.
RAW_SENSORS = {
    "Air_temperature_K": "air_temperature_k",
    "Process_temperature_K": "process_temperature_k",
    "Rotational_speed_rpm": "rotational_speed_rpm",
    "Torque_Nm": "torque_nm",
    "Tool_wear_min": "tool_wear_min",
}
INT_FEATURES = {"Rotational_speed_rpm", "Tool_wear_min", "Type_encoded"}

FAILURE_FLAGS = ["twf", "hdf", "pwf", "osf", "rnf"]
