"""Preparation and encoding operators on small frames built here, odd rows included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sensor_risk.functions.columns import sanitize_name
from sensor_risk.operators import prepare as P
from sensor_risk.plans import readings as RD


def test_sanitize_name_rules():
    assert sanitize_name("Air temperature [K]") == "Air_temperature_K"
    assert sanitize_name("a <b> [c]") == "a_b>_c"
    assert sanitize_name("udi") == "udi"


def test_encode_type_ordinal_fails_naming_the_value(spark):
    df = spark.createDataFrame([(1, "L"), (2, "X")], "udi bigint, type string")
    with pytest.raises(Exception, match="X"):
        P.encode_type_ordinal(df).collect()
    ok = spark.createDataFrame([(1, "L"), (2, "M"), (3, "H")], "udi bigint, type string")
    assert [r.Type_encoded for r in P.encode_type_ordinal(ok).orderBy("udi").collect()] == [0, 1, 2]


def test_encode_type_default_gives_zero_to_anything_else(spark):
    df = spark.createDataFrame([(1, "L"), (2, "M"), (3, "H"), (4, "l"), (5, " M"), (6, "X"), (7, None)],
                               "udi bigint, type string")
    got = [r.Type_encoded for r in P.encode_type_with_default(df).orderBy("udi").collect()]
    assert got == [0, 1, 2, 0, 0, 0, 0]


def test_label_encode_sorted_codes_and_null(spark):
    df = spark.createDataFrame([(1, "M"), (2, "H"), (3, "L"), (4, None), (5, "L")], "udi bigint, type string")
    got = {r.udi: r.Type_code for r in P.label_encode(df).collect()}
    assert got == {1: 2, 2: 0, 3: 1, 4: None, 5: 1}


def test_split_label_duplicate_and_missing_label(spark):
    row = (7, 300.0, 310.0, 1500, 40.0, 100, 1)
    cols = ["UDI", "Air_temperature_K", "Process_temperature_K", "Rotational_speed_rpm", "Torque_Nm",
            "Tool_wear_min", "Type_encoded"]
    df = spark.createDataFrame([row + (1, 0)], cols + ["Machine_failure", "Machine_failure"])
    out = P.split_label(df).collect()[0]
    assert out.label == 1 and out.features == [300.0, 310.0, 1500.0, 40.0, 100.0, 1.0]
    unlabelled = P.split_label(spark.createDataFrame([row], cols)).collect()[0]
    assert unlabelled.label is None and unlabelled.features == out.features


def test_cast_categorical_marks_six_columns(spark, sf001):
    df = RD.cast_categorical(spark, sf001)
    marked = {f.name for f in df.schema.fields if f.metadata.get("ml_attr", {}).get("type") == "nominal"}
    assert marked == {"machine_failure", "twf", "hdf", "pwf", "osf", "rnf"}
    assert df.count() == RD.readings(spark, sf001).count()


def test_split_is_a_partition_of_the_input(spark, sf001):
    raw = RD.readings(spark, sf001)
    split = P.assign_split(raw)
    assert split.count() == raw.count()
    per_udi = split.groupBy("udi").agg(F.countDistinct("split").alias("n"))
    assert per_udi.where("n > 1").count() == 0
    again = P.assign_split(raw.repartition(3))
    assert split.exceptAll(again).count() == 0


def test_prepare_quarantines_bad_rows(spark):
    schema = RD.READINGS
    base = [1, "L1", "L", 300.0, 310.0, 1500, 40.0, 100, 0, 0, 0, 0, 0, 0, None]
    rows = [list(base) for _ in range(5)]
    rows[1][2] = " M"
    rows[2][6] = float("nan")
    rows[3][8] = None
    rows[4][2] = None
    for i, r in enumerate(rows):
        r[0] = i + 1
    df = spark.createDataFrame([tuple(r) for r in rows], schema)
    assert [r.UDI for r in P.prepare_training_data(df).collect()] == [1]
    reasons = {r.udi: r.reason for r in P.quarantine(df).collect()}
    assert reasons == {2: "bad_type", 3: "bad_sensor", 4: "missing_label", 5: "bad_type"}


def test_prediction_records_threshold_uses_unrounded_value(spark):
    df = spark.createDataFrame([(1, 0.50004), (2, 0.5), (None, 0.9)], "UDI bigint, probability double")
    out = P.prediction_records(P.apply_threshold(df)).collect()
    assert [(r.input_id, r.prediction, r.probability, r.status) for r in out] == [
        ("1", 1, 0.5, "Danger"), ("2", 0, 0.5, "Normal"), ("Unknown", 1, 0.9, "Danger")]
