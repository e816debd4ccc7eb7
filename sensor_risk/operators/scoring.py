"""Scoring prepared readings with a scorecard or a fitted MLlib model."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from sensor_risk.functions.model import RiskFormula
from sensor_risk.operators.trees import TreeModel
from sensor_risk.schemas import FEATURES


def score(df: DataFrame, model, out: str = "probability") -> DataFrame:
    """Add the probability of failure (class 1) for every row.

    ``model`` is a ``RiskFormula`` (a column expression, no model transfer),
    a ``TreeModel`` (evaluated in Arrow batches) or a fitted MLlib model/pipeline that reads the six feature columns (or
    a ``features`` vector) and writes a ``probability`` vector; a model
    without probabilities falls back to its 0/1 prediction.
    """
    if isinstance(model, (RiskFormula, TreeModel)):
        return df.withColumn(out, model.probability())
    original = df.columns
    scored = model.transform(df)
    if "probability" in scored.columns:
        prob = vector_to_array(F.col("probability")).getItem(1)
    else:
        prob = F.col("prediction").cast("double")
    keep = [c for c in original if c != out]
    return scored.select(*[F.col(c) for c in keep], prob.alias(out))


def score_readings(prepared: DataFrame, model, id_col: str = "UDI",
                   label_col: str = "Machine_failure") -> DataFrame:
    """UDI, unrounded probability and label for each prepared reading."""
    scored = score(prepared, model)
    label = F.col(label_col).cast("int") if label_col in prepared.columns else F.lit(None).cast("int")
    return scored.select(F.col(id_col), F.col("probability"), label.alias("label"))


def feature_columns() -> list:
    return list(FEATURES)
