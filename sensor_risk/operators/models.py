"""Saving fitted models of any family and loading them in another session."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from sensor_risk.functions.model import RiskFormula
from sensor_risk.operators import trees
from sensor_risk.schemas import FEATURES

INTERCEPT = "intercept"


def save_model(spark: SparkSession, model, path: str) -> None:
    """Write a fitted model to a new folder, with the names of its features."""
    if isinstance(model, trees.TreeModel):
        trees.save(spark, model, f"{path}/trees")
    elif isinstance(model, RiskFormula):
        rows = [(name, float(model.weights[name]), model.z_places) for name in FEATURES]
        spark.createDataFrame(rows + [(INTERCEPT, float(model.intercept), model.z_places)],
                              "term string, weight double, places int").coalesce(1).write.parquet(f"{path}/formula")
    else:
        model.write().session(spark).save(f"{path}/pipeline")


def load_model(spark: SparkSession, path: str):
    """Read a model that ``save_model`` wrote, whatever its family."""
    for kind, read in (("trees", trees.load), ("formula", _load_formula)):
        try:
            spark.read.parquet(f"{path}/{kind}")
        except AnalysisException:
            continue
        return read(spark, f"{path}/{kind}")
    return PipelineModel.read().session(spark).load(f"{path}/pipeline")


def _load_formula(spark: SparkSession, path: str) -> RiskFormula:
    rows = spark.read.parquet(path).collect()
    weights = {r["term"]: r["weight"] for r in rows}
    return RiskFormula({name: weights[name] for name in FEATURES}, weights[INTERCEPT], rows[0]["places"])
