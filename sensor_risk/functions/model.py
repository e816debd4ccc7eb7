"""A fixed logistic scorecard usable wherever a fitted model is accepted.

Dashboards, evaluation and the serving path take a model as a parameter.
Besides fitted MLlib pipelines they accept a ``RiskFormula``: a linear score
over the six features, rounded to a fixed number of places (so equal inputs
tie exactly), passed through the logistic function. It is a plain column
expression, so scoring with it stays inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, functions as F

from sensor_risk.schemas import FEATURES

# The standard failure-risk scorecard: weight per feature and the intercept.
SCORECARD_WEIGHTS = {
    "Air_temperature_K": 0.92,
    "Process_temperature_K": -0.93,
    "Rotational_speed_rpm": -0.014,
    "Torque_Nm": 0.04,
    "Tool_wear_min": 0.0165,
    "Type_encoded": -0.15,
}
SCORECARD_INTERCEPT = 27.8


@dataclass(frozen=True)
class RiskFormula:
    weights: dict = field(default_factory=lambda: dict(SCORECARD_WEIGHTS))
    intercept: float = SCORECARD_INTERCEPT
    z_places: int | None = 4

    def shifted(self, shift: float) -> "RiskFormula":
        """The same scorecard with the intercept moved by ``shift``."""
        return replace(self, intercept=self.intercept + shift)

    def logit(self, cols: dict | None = None) -> Column:
        cols = cols or {}
        z = None
        for name in FEATURES:
            term = F.lit(float(self.weights[name])) * cols.get(name, F.col(name))
            z = term if z is None else z + term
        z = z + F.lit(float(self.intercept))
        return F.round(z, self.z_places) if self.z_places is not None else z

    def probability(self, cols: dict | None = None) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.logit(cols)))


def standard_scorecard() -> RiskFormula:
    return RiskFormula()
