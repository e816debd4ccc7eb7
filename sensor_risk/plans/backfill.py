"""Scheduled batch inference for readings that the stream never predicted."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from sensor_risk.functions.columns import above_threshold
from sensor_risk.functions.model import standard_scorecard
from sensor_risk.operators import prepare as P
from sensor_risk.operators import registry as G
from sensor_risk.operators.scoring import score
from sensor_risk.plans.dashboards import predictions
from sensor_risk.plans.selection import MODEL_NAME
from sensor_risk.plans.sqlparts import PREDICTION_LINES, probability
from sensor_risk.session import run_folder
from sensor_risk.sources.tables import read_table

STORED = "UDI long, prediction int, probability double, status string, version int, scored_at timestamp"


def stored_predictions(spark: SparkSession, store: str) -> DataFrame:
    """What earlier runs stored, if there were any."""
    try:
        return spark.read.schema(STORED).parquet(f"{store}/predictions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], STORED)


def backfill_predictions(spark: SparkSession, data_dir: str, model=None, store: str | None = None,
                         name: str = MODEL_NAME) -> DataFrame:
    """Score every reading without a logged or stored prediction, and return all stored ones.

    ``model`` is what ``selection.production_model`` loads for the registered
    Production version; without it the standard scorecard stands in. Without
    a Production version the job fails and stores nothing. Readings that
    cannot be scored go to the store's quarantine with a reason. A run adds
    its rows in one step, and later runs pass over them, so a repeated run
    adds nothing.
    """
    version = G.production_version(read_table(spark, data_dir, "model_versions"), name).first()
    if version is None:
        raise LookupError(f"registered model {name!r} has no Production version")
    store = store or run_folder(spark, "backfill")
    logged = predictions(spark, data_dir).select("input_id")
    done = stored_predictions(spark, store).select(F.col("UDI").cast("string").alias("input_id"))
    readings = read_table(spark, data_dir, "readings").withColumn("input_id", F.col("udi").cast("string"))
    missing = readings.join(logged.union(done).distinct(), "input_id", "left_anti").drop("input_id")
    reason = P.reject_reason(label_col=None)
    rejected = missing.where(reason.isNotNull()).select("udi", reason.alias("reason"))
    rejected.write.mode("overwrite").parquet(os.path.join(store, "quarantine"))
    scored = score(missing.where(P.accepted_condition(label_col=None)).select(*P.prepared_columns(None)), model or standard_scorecard())
    prediction = above_threshold(F.col("probability"), 0.5)
    scored.select("UDI", prediction.alias("prediction"), F.round("probability", 4).alias("probability"),
                  F.when(prediction == 1, "Danger").otherwise("Normal").alias("status"),
                  F.lit(version["version"]).alias("version"), F.current_timestamp().alias("scored_at"),
                  ).write.mode("append").parquet(f"{store}/predictions")
    return stored_predictions(spark, store).drop("scored_at")


BACKFILL_PREDICTIONS_SQL = f"""WITH {PREDICTION_LINES},
prepared AS (
  SELECT udi, air_temperature_k AS Air_temperature_K, process_temperature_k AS Process_temperature_K,
         rotational_speed_rpm AS Rotational_speed_rpm, torque_nm AS Torque_Nm, tool_wear_min AS Tool_wear_min,
         CASE type WHEN 'L' THEN 0 WHEN 'M' THEN 1 WHEN 'H' THEN 2 END AS Type_encoded
  FROM readings WHERE type IN ('L', 'M', 'H') AND isfinite(air_temperature_k + process_temperature_k + torque_nm)
    AND rotational_speed_rpm IS NOT NULL AND tool_wear_min IS NOT NULL
    AND CAST(udi AS VARCHAR) NOT IN (SELECT input_id FROM preds WHERE input_id IS NOT NULL)),
scored AS (SELECT udi, {probability()} AS p FROM prepared)
SELECT udi, CAST(p > 0.5 AS INTEGER), round(p, 4), CASE WHEN p > 0.5 THEN 'Danger' ELSE 'Normal' END,
       (SELECT max(version) FROM model_versions WHERE name = 'sensor-risk-model' AND current_stage = 'Production')
FROM scored"""
