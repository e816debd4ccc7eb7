"""Machine-level jobs: the log's predictions joined to the machines that the readings name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensor_risk.operators import machines as M
from sensor_risk.plans.dashboards import predictions
from sensor_risk.plans.readings import readings
from sensor_risk.plans.sqlparts import PREDICTION_LINES


def machine_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.predictions_by_machine(predictions(spark, data_dir), readings(spark, data_dir))


def machine_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.predictions_by_machine(predictions(spark, data_dir).where("prediction = 1"), readings(spark, data_dir))


def failure_warnings(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """For every real failure, the alerts its machine had in the hours before, to judge how useful alerts are."""
    return M.failure_warnings(readings(spark, data_dir), machine_alerts(spark, data_dir), hours)


def alert_incidents(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """Each machine's alerts grouped into incidents, so that an operator sees one entry for each."""
    return M.alert_incidents(machine_alerts(spark, data_dir), hours)


def machine_risk_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current risk of every machine, for the dashboard."""
    return M.machine_risk(machine_predictions(spark, data_dir))


OWNED = f"""{PREDICTION_LINES},
owners AS (SELECT DISTINCT CAST(udi AS VARCHAR) AS input_id, product_id FROM readings WHERE product_id IS NOT NULL),
owned AS (SELECT * FROM preds JOIN owners USING (input_id)),
alerts AS (SELECT * FROM owned WHERE prediction = 1)"""

FAILURE_WARNINGS_SQL = f"""WITH {OWNED},
failures AS (SELECT DISTINCT product_id, timezone('UTC', ts) AS at FROM readings
             WHERE machine_failure = 1 AND product_id IS NOT NULL)
SELECT f.product_id, f.at, count(a.ts), min(a.ts)
FROM failures f LEFT JOIN alerts a
  ON a.product_id = f.product_id AND a.ts < f.at AND a.ts >= f.at - INTERVAL 24 HOURS
GROUP BY ALL"""

ALERT_INCIDENTS_SQL = f"""WITH {OWNED},
gaps AS (SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 24 HOURS, true) AS opens FROM alerts
         WINDOW w AS (PARTITION BY product_id ORDER BY ts)),
numbered AS (SELECT *, count_if(opens) OVER (PARTITION BY product_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS incident FROM gaps)
SELECT product_id, min(ts), max(ts), count(*), count(DISTINCT input_id), max(CASE WHEN NOT isnan(probability) THEN probability END)
FROM numbered GROUP BY product_id, incident"""

MACHINE_RISK_OVERVIEW_SQL = f"""WITH {OWNED}
SELECT product_id, count(*), count_if(prediction = 1), max(ts), last.p,
       CASE WHEN last.p >= 0.75 THEN 'red' WHEN last.p >= 0.5 THEN 'yellow' WHEN last.p IS NOT NULL THEN 'green' END
FROM (SELECT *, first_value({{'p': probability}}) OVER (PARTITION BY product_id ORDER BY ts DESC, event_id DESC) AS last FROM owned)
GROUP BY product_id, last"""
