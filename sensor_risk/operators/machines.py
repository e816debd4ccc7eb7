"""Predictions per real machine: warnings before failures, incidents and current risk.

Everything that looks along a machine's timeline uses running sums over ranges
of (machine, time). A machine with a large share of all rows is spread over
many tasks, and no alert is ever paired with a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sensor_risk.operators.logs import probability_band
from sensor_risk.operators.ordered import running_sums
from sensor_risk.sources.files import written


def predictions_by_machine(predictions: DataFrame, readings: DataFrame) -> DataFrame:
    """Predictions with each product_id found on the readings they were made for; others are left out."""
    owners = readings.where("product_id is not null").select(F.col("udi").cast("string").alias("input_id"), "product_id").distinct()
    return predictions.join(owners, "input_id")


def failure_warnings(readings: DataFrame, alerts: DataFrame, hours: int = 24) -> DataFrame:
    """(product_id, failure_ts, alerts, first_alert_ts): alerts in the ``hours`` before each failure.

    The alerts before a moment are a running count, so those of a span are a
    difference of two, and its first alert is the one that this count names.
    """
    span = F.make_interval(hours=F.lit(hours))
    failures = written(readings.where("machine_failure = 1 and product_id is not null").select("product_id", "ts").distinct(), "failures")
    moments = failures.union(failures.select("product_id", F.col("ts") - span)).withColumn("n", F.lit(0))
    events = moments.union(alerts.select("product_id", "ts", F.lit(1))).groupBy("product_id", "ts").agg(F.sum("n").alias("n"))
    counted = written(running_sums(events, ["product_id"], "ts", ["n"]).select(
        "product_id", "ts", "n", (F.col("cum_n") - F.col("n")).alias("before")), "alerts-before")
    ends = counted.select("product_id", "ts", F.col("before").alias("until"))
    starts = counted.select("product_id", (F.col("ts") + span).alias("ts"), F.col("before").alias("since"))
    firsts = counted.where("n > 0").select("product_id", F.col("before").alias("since"), F.col("ts").alias("first"))
    found = (failures.join(ends, ["product_id", "ts"]).join(starts, ["product_id", "ts"])
             .withColumn("alerts", F.col("until") - F.col("since")).join(firsts, ["product_id", "since"], "left"))
    return found.select("product_id", F.col("ts").alias("failure_ts"), F.col("alerts").cast("long").alias("alerts"),
                        F.when(F.col("alerts") > 0, F.col("first")).alias("first_alert_ts"))


def alert_incidents(alerts: DataFrame, hours: int = 24) -> DataFrame:
    """One row per machine and series of alerts that follow each other within ``hours``.

    The alerts of one moment are summed up first. An incident's number is the
    running count of gaps before it.
    """
    sound = F.when(~F.isnan("probability"), F.col("probability"))
    moments = alerts.groupBy("product_id", "ts").agg(F.count("*").alias("n"), F.max(sound).alias("highest"))
    gaps = running_sums(moments, ["product_id"], "ts", [])
    late = F.col("prev_order") + F.make_interval(hours=F.lit(hours)) < F.col("ts")
    marked = gaps.select("product_id", "ts", "n", "highest", F.coalesce(late, F.lit(True)).cast("int").alias("opens"))
    numbered = written(running_sums(marked, ["product_id"], "ts", ["opens"]).select(
        "product_id", "ts", "n", "highest", F.col("cum_opens").alias("incident")), "incidents")
    key = ["product_id", "incident"]
    inputs = (alerts.select("product_id", "ts", "input_id").join(numbered, ["product_id", "ts"])
              .select(*key, "input_id").distinct().groupBy(*key).agg(F.count("input_id").alias("readings")))
    return numbered.groupBy(*key).agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.sum("n").alias("alerts"), F.max("highest").alias("max_probability")
    ).join(inputs, key).select("product_id", "started_at", "ended_at", "alerts", "readings", "max_probability")


def machine_risk(predictions: DataFrame) -> DataFrame:
    """Predictions, predicted failures and the newest risk score of every machine."""
    newest = F.max_by(F.struct("ts", "probability"), F.struct("ts", "event_id"))
    found = predictions.groupBy("product_id").agg(
        F.count("*").alias("predictions"), F.count_if(F.col("prediction") == 1).alias("failures"), newest.alias("last"))
    band = F.when(F.col("last.probability").isNotNull(), probability_band(F.col("last.probability")))
    return found.select("product_id", "predictions", "failures", F.col("last.ts").alias("last_ts"),
                        F.col("last.probability").alias("last_probability"), band.alias("band"))
