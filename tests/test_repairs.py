"""Edge cases of decoding, logging, drift, the registry and files."""

from __future__ import annotations

import base64

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensor_risk.functions import payload as J
from sensor_risk.operators import logs as L
from sensor_risk.operators import registry as G
from sensor_risk.plans import readings, training
from sensor_risk.schemas import TUNING_RUNS
from sensor_risk.sources.files import read_csv, write_csv


def test_object_after_line_break_keeps_its_fields(spark):
    row = spark.createDataFrame([('\r\n {"Torque_Nm": 40.5}',)], "t string").select(J.object_map(F.col("t")).alias("m")).first()
    assert row.m == {"Torque_Nm": "40.5"}


def test_log_lines_that_do_not_parse_are_left_out(spark):
    good = '{"input_id": 1, "prediction": 0, "probability": 0.1, "status": "Normal", "model_version": "Production"}'
    lines = [good, good + " trailing", good.replace('"', "'")]
    logs = spark.createDataFrame([(str(i), f"PREDICTION: {x}") for i, x in enumerate(lines)], "event_id string, message string")
    assert [r.event_id for r in L.parse_prediction_log(logs, ["event_id"]).collect()] == ["0"]


def test_best_trial_belongs_to_the_next_final_run(spark):
    rows = [("t1", True, 1, 0.7), ("t2", True, 2, 0.9), ("f1", False, 3, None), ("t3", True, 4, 0.8), ("f2", False, 5, None)]
    runs = spark.createDataFrame([(i, "1", "LogReg", n, "FINISHED", s, a, []) for i, n, s, a in rows],
                                 "run_id string, experiment_id string, model_family string, nested boolean, status string, "
                                 "start_time int, test_roc_auc double, params array<struct<key:string,value:string>>")
    assert {r.final_run_id: r.trial_run_id for r in G.best_trials(runs).collect()} == {"f1": "t2", "f2": "t3"}


def test_incumbent_that_cannot_be_loaded_stops_the_job(spark, tmp_dir):
    runs = spark.createDataFrame([], TUNING_RUNS)
    with pytest.raises(RuntimeError, match="missing-model"):
        training.incumbent_model(spark, {"source": f"{tmp_dir}/missing-model", "run_id": "r1"}, runs, None, None)


def test_csv_keeps_empty_texts_nulls_and_line_breaks(spark, tmp_dir):
    rows = [(1, ""), (2, None), (3, "two\nlines"), (4, 'a "quoted", one'), (5, " x ")]
    df = spark.createDataFrame(rows, "k int, v string")
    write_csv(df, f"{tmp_dir}/csv")
    assert sorted(tuple(r) for r in read_csv(spark, f"{tmp_dir}/csv", df.schema).collect()) == rows


def test_column_types_come_from_the_file(spark, tmp_dir):
    spark.createDataFrame([("x",)], "only string").write.parquet(f"{tmp_dir}/readings.parquet")
    assert [tuple(r) for r in readings.column_types(spark, tmp_dir).collect()] == [("only", 1, "string")]


def test_rejected_readings_are_written_to_quarantine(spark, sf0001, tmp_dir):
    kept = readings.prepare_training_data(spark, sf0001, f"{tmp_dir}/q").count()
    assert kept + spark.read.parquet(f"{tmp_dir}/q").count() == readings.row_count(spark, sf0001).first()[0]
