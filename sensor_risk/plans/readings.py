"""Jobs over the raw sensor table: split, prepare, encode and profile."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from sensor_risk.operators import prepare as P
from sensor_risk.operators import profile as A
from sensor_risk.plans import sqlparts as S
from sensor_risk.schemas import READINGS
from sensor_risk.session import run_folder
from sensor_risk.sources.files import read_csv, write_csv, write_parquet
from sensor_risk.sources.tables import read_table, table_path


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def write_split_sets(split: DataFrame, out_dir: str) -> dict:
    """Train and test as Parquet, stream as CSV with a header; replaces earlier output."""
    paths = {name: os.path.join(out_dir, name) for name in P.SPLIT_NAMES}
    for name in ("train", "test"):
        write_parquet(split.where(F.col("split") == name).drop("split"), paths[name])
    write_csv(split.where(F.col("split") == "stream").drop("split"), paths["stream"])
    return paths


def read_split_sets(spark: SparkSession, paths: dict) -> DataFrame:
    sets = [spark.read.schema(READINGS).parquet(paths["train"]).withColumn("split", F.lit("train")),
            spark.read.schema(READINGS).parquet(paths["test"]).withColumn("split", F.lit("test")),
            read_csv(spark, paths["stream"], READINGS).withColumn("split", F.lit("stream"))]
    return sets[0].unionByName(sets[1]).unionByName(sets[2])


def split_sensor_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split readings 70/15/15 by a seeded hash of udi, write the three sets and
    return them as read back (raw columns plus ``split``)."""
    split = P.assign_split(readings(spark, data_dir))
    paths = write_split_sets(split, out_dir or run_folder(spark, "split"))
    return read_split_sets(spark, paths)


def prepare_training_data(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Accepted rows; rejected ones are written to a quarantine with udi and reason."""
    raw = readings(spark, data_dir)
    write_parquet(P.quarantine(raw), quarantine_dir or run_folder(spark, "quarantine"))
    return P.prepare_training_data(raw)


def prepared_split(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """Prepared rows of one split."""
    return P.prepare_training_data(P.readings_in_split(readings(spark, data_dir), split))


def encode_type_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.encode_type_ordinal(readings(spark, data_dir)).select("udi", "type", "Type_encoded")


def encode_type_default(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.encode_type_with_default(readings(spark, data_dir)).select("udi", "type", "Type_encoded")


def label_encode_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.label_encode(readings(spark, data_dir).select("udi", "type"))


def drop_leaky_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.drop_columns(readings(spark, data_dir))


def sanitize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.sanitize_columns(readings(spark, data_dir))


def split_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.split_label(P.prepare_training_data(readings(spark, data_dir)))


def cast_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.cast_categorical(readings(spark, data_dir))


def to_sensor_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.to_sensor_messages(readings(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return A.preview(readings(spark, data_dir), "udi", n)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.row_count(readings(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.null_counts(readings(spark, data_dir))


def column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Types as the table's own files state them."""
    return A.column_types(spark, spark.read.parquet(table_path(data_dir, "readings")))


def value_counts(spark: SparkSession, data_dir: str, column: str = "machine_failure") -> DataFrame:
    return A.value_counts(readings(spark, data_dir), column)


def class_weights(spark: SparkSession, data_dir: str, positive_weight: float = 27.5) -> DataFrame:
    return A.class_weights(prepared_split(spark, data_dir, "train"), positive_weight=positive_weight)


# Reference SQL (DuckDB) for the jobs over the raw table.
SPLIT_SENSOR_DATASET_SQL = f"SELECT *, {S.SPLIT_LABEL} AS split FROM readings"

PREPARE_TRAINING_DATA_SQL = f"""WITH {S.PREPARED}
SELECT UDI, Air_temperature_K, Process_temperature_K, Rotational_speed_rpm, Torque_Nm, Tool_wear_min,
       Type_encoded, Machine_failure FROM prepared"""

ENCODE_TYPE_DEFAULT_SQL = """SELECT udi, type,
       CASE type WHEN 'L' THEN 0 WHEN 'M' THEN 1 WHEN 'H' THEN 2 ELSE 0 END FROM readings"""

DROP_LEAKY_COLUMNS_SQL = """SELECT air_temperature_k, process_temperature_k, rotational_speed_rpm, torque_nm,
       tool_wear_min, machine_failure, ts FROM readings"""

ROW_COUNT_SQL = "SELECT count(*) FROM readings"

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}', count(*) FILTER (WHERE {f.name} IS NULL"
    + (f" OR isnan({f.name})" if f.dataType.simpleString() == "double" else "") + ") FROM readings"
    for f in READINGS.fields)

VALUE_COUNTS_SQL = """SELECT CAST(machine_failure AS VARCHAR) AS value, count(*) AS n FROM readings
WHERE machine_failure IS NOT NULL GROUP BY 1 ORDER BY n DESC, value"""

PREVIEW_ROWS_SQL = "SELECT * FROM readings ORDER BY " + ", ".join(
    f"{f.name} ASC NULLS FIRST" for f in READINGS.fields) + " LIMIT 5"

CLASS_WEIGHTS_SQL = f"""WITH {S.PREPARED},
counts AS (SELECT Machine_failure AS label, count(*) AS n FROM prepared WHERE split = 'train' GROUP BY 1)
SELECT label, n, (SELECT sum(n) FROM counts) / (2.0 * n),
       CASE WHEN label = 1 THEN 27.5 ELSE 1.0 END FROM counts"""
