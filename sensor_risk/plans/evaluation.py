"""Scoring and evaluation jobs on the held-out test readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sensor_risk.functions.model import RiskFormula, standard_scorecard
from sensor_risk.operators import metrics as E
from sensor_risk.operators import prepare as P
from sensor_risk.operators.scoring import score_readings as _score_readings
from sensor_risk.plans.readings import prepared_split, readings
from sensor_risk.plans import sqlparts as S
from sensor_risk.schemas import FEATURES

DEFAULT_SHIFTS = (-1.0, -0.5, 0.0, 0.5, 1.0)


def score_readings(spark: SparkSession, data_dir: str, model=None) -> DataFrame:
    """UDI, probability and label for every prepared reading (all splits)."""
    prepared = P.prepare_training_data(readings(spark, data_dir))
    return _score_readings(prepared, model or standard_scorecard())


def scored_test(spark: SparkSession, data_dir: str, model=None) -> DataFrame:
    return _score_readings(prepared_split(spark, data_dir, "test"), model or standard_scorecard())


def apply_threshold(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    return P.apply_threshold(score_readings(spark, data_dir), threshold).select(
        "UDI", "probability", "prediction")


def prediction_records(spark: SparkSession, data_dir: str, model_version: str = "Production") -> DataFrame:
    thresholded = P.apply_threshold(score_readings(spark, data_dir))
    return P.prediction_records(thresholded, model_version=model_version)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.confusion_matrix(scored_test(spark, data_dir))


def recall_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.recall(scored_test(spark, data_dir))


def f1_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.f1(scored_test(spark, data_dir))


def accuracy_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.accuracy(scored_test(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.roc_auc(scored_test(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.roc_curve(scored_test(spark, data_dir))


def curve_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.curve_auc(E.roc_curve(scored_test(spark, data_dir)))


def hard_label_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.hard_label_auc(scored_test(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.approx_roc_auc(scored_test(spark, data_dir))


def candidate_scores(prepared: DataFrame, base: RiskFormula, candidates: dict,
                     label_type: str = "string") -> DataFrame:
    """Score every row under each candidate (a name -> intercept shift) in one scan.

    Each row is repeated once per candidate by ``inline`` (a generator, not
    a join); the candidate's probability is one column expression.
    """
    entries = [F.struct(F.lit(k).cast(label_type).alias("candidate"), F.lit(float(v)).alias("_shift"))
               for k, v in candidates.items()]
    expanded = prepared.select("*", F.inline(F.array(*entries)))
    z = None
    for name in FEATURES:
        term = F.lit(float(base.weights[name])) * F.col(name)
        z = term if z is None else z + term
    z = z + (F.lit(float(base.intercept)) + F.col("_shift"))
    if base.z_places is not None:
        z = F.round(z, base.z_places)
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
    return expanded.select("candidate", prob.alias("probability"), F.col("Machine_failure").alias("label"))


def shifted_candidates(prepared: DataFrame, base: RiskFormula, shifts) -> DataFrame:
    scored = candidate_scores(prepared, base, {float(s): s for s in shifts}, "double")
    return scored.withColumnRenamed("candidate", "shift")


def evaluate_candidates(spark: SparkSession, data_dir: str, shifts=DEFAULT_SHIFTS) -> DataFrame:
    """Counts, recall, F1, accuracy and ROC AUC for each shifted candidate."""
    scored = shifted_candidates(prepared_split(spark, data_dir, "test"), standard_scorecard(), shifts)
    return E.evaluation_table(scored, ["shift"]).select(
        "shift", "tn", "fp", "fn", "tp", "recall", "f1", "accuracy", "roc_auc")


# Reference SQL (DuckDB) for the scoring and evaluation jobs.
SCORE_READINGS_SQL = f"""WITH {S.PREPARED}
SELECT UDI, {S.probability()} AS probability, Machine_failure AS label FROM prepared"""

APPLY_THRESHOLD_SQL = f"""WITH {S.PREPARED}, scored AS (SELECT UDI, {S.probability()} AS probability FROM prepared)
SELECT UDI, probability, CASE WHEN probability > 0.5 THEN 1 ELSE 0 END FROM scored"""

CONFUSION_MATRIX_SQL = f"""WITH {S.SCORED_TEST}, {S.COUNTS}
SELECT 'Normal', 'Normal', tn FROM counts UNION ALL SELECT 'Normal', 'Fail', fp FROM counts
UNION ALL SELECT 'Fail', 'Normal', fn FROM counts UNION ALL SELECT 'Fail', 'Fail', tp FROM counts"""

RECALL_SCORE_SQL = f"""WITH {S.SCORED_TEST}, {S.COUNTS}
SELECT coalesce(tp / nullif(tp + fn, 0), 0.0) FROM counts"""

F1_SCORE_SQL = f"""WITH {S.SCORED_TEST}, {S.COUNTS}
SELECT coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0.0) FROM counts"""

ACCURACY_SCORE_SQL = f"""WITH {S.SCORED_TEST}, {S.COUNTS}
SELECT (tp + tn) / nullif(n, 0) FROM counts"""

HARD_LABEL_AUC_SQL = f"""WITH {S.SCORED_TEST}, {S.COUNTS}
SELECT (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 FROM counts"""

# Brute force over all (positive, negative) pairs.
ROC_AUC_SQL = f"""WITH {S.SCORED_TEST}
SELECT avg(CASE WHEN p.probability > n.probability THEN 1.0
                WHEN p.probability = n.probability THEN 0.5 ELSE 0.0 END)
FROM scored p JOIN scored n ON p.label = 1 AND n.label = 0"""

EVALUATE_CANDIDATES_SQL = f"""WITH {S.PREPARED},
shifts AS (SELECT * FROM (VALUES (-1.0), (-0.5), (0.0), (0.5), (1.0)) t(shift)),
scored AS (SELECT shift, {S.probability('shift')} AS probability, Machine_failure AS label
           FROM prepared, shifts WHERE split = 'test'),
counts AS (
  SELECT shift,
         count(*) FILTER (WHERE label = 0 AND probability <= 0.5) AS tn,
         count(*) FILTER (WHERE label = 0 AND probability > 0.5) AS fp,
         count(*) FILTER (WHERE label = 1 AND probability <= 0.5) AS fn,
         count(*) FILTER (WHERE label = 1 AND probability > 0.5) AS tp,
         count(*) AS n
  FROM scored GROUP BY shift),
auc AS (
  SELECT p.shift, avg(CASE WHEN p.probability > q.probability THEN 1.0
                           WHEN p.probability = q.probability THEN 0.5 ELSE 0.0 END) AS roc_auc
  FROM scored p JOIN scored q ON p.shift = q.shift AND p.label = 1 AND q.label = 0 GROUP BY p.shift)
SELECT c.shift, tn, fp, fn, tp, coalesce(tp / nullif(tp + fn, 0), 0.0),
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0.0), coalesce((tp + tn) / nullif(n, 0), 0.0), roc_auc
FROM counts c LEFT JOIN auc a ON c.shift = a.shift"""
