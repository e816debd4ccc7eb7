"""Balanced logistic regressions for many settings or time spans at once.

Newton's method needs only the gradient and the matrix of second derivatives
of each model. Every round sums those of all models in one pass over the
rows; a few numbers per model reach the driver, which takes the step.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sensor_risk.schemas import FEATURES, LABEL


def fit_many(rows: DataFrame, penalties: list, rounds: int = 60, tolerance: float = 1e-10) -> np.ndarray:
    """Coefficients and intercept of one model per penalty ``C``; NaN where a model's rows lack a class.

    ``rows`` holds the features, the label and ``since``: the number of the
    first model that learns from the row, as do all later ones. Each model
    minimises 0.5|w|^2 + C sum(weight * log loss), with classes weighted to
    equal totals; its intercept is not penalised.
    """
    models, width = len(penalties), len(FEATURES) + 1
    columns = [F.col(f).cast("double").alias(f) for f in FEATURES]
    rows = rows.select(F.col("since").cast("int").alias("since"), F.col(LABEL).cast("int").alias("label"), *columns)
    found = rows.groupBy("since", "label").agg(F.count("*").alias("n"), *[F.sum(f).alias(f) for f in FEATURES]).collect()
    counts, middle = np.zeros((models, 2)), np.zeros(len(FEATURES))
    for row in found:
        if row["since"] < models:
            counts[row["since"]:, row["label"]] += row["n"]
        middle += [row[f] for f in FEATURES]
    # Shifted features leave the coefficients as they are and keep the sums well conditioned.
    middle /= max(sum(r["n"] for r in found), 1)
    usable = (counts > 0).all(1)
    weights = counts.sum(1, keepdims=True) / np.maximum(2 * counts, 1)
    penalty = np.eye(width)
    penalty[-1, -1] = 0

    def sums(beta: np.ndarray, open_models: list) -> dict:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(open_models), 1 + width + width * width))
            for batch in batches:
                x = np.stack([batch[f].to_numpy() for f in FEATURES] + [np.zeros(len(batch))], 1) - np.append(middle, -1)
                y, since = batch["label"].to_numpy(), batch["since"].to_numpy()
                for i, model in enumerate(open_models):
                    own = since <= model
                    xs, ys = x[own], y[own]
                    weight, margin = weights[model][ys], xs @ beta[model]
                    p = 1 / (1 + np.exp(-margin))
                    total[i, 0] += (weight * np.logaddexp(0, np.where(ys == 1, -margin, margin))).sum()
                    total[i, 1:1 + width] += (weight * (p - ys)) @ xs
                    total[i, 1 + width:] += ((xs.T * (weight * p * (1 - p))) @ xs).ravel()
            yield pa.RecordBatch.from_arrays([pa.array(open_models, pa.int32()), pa.array(total.tolist(), pa.list_(pa.float64()))],
                                             ["model", "total"])

        parts = rows.mapInArrow(add, "model int, total array<double>")
        each = [F.sum(F.col("total")[i]).alias(f"t{i}") for i in range(1 + width + width * width)]
        return {r["model"]: np.array(r[1:]) for r in parts.groupBy("model").agg(*each).collect()}

    beta, step = np.zeros((models, width)), np.zeros((models, width))
    base, lowest = beta.copy(), np.full(models, np.inf)
    open_models = np.flatnonzero(usable).tolist()
    for _ in range(rounds):
        if not open_models:
            break
        for model, total in sums(beta, open_models).items():
            c, w = penalties[model], beta[model]
            loss = c * total[0] + 0.5 * (w[:-1] ** 2).sum()
            if loss > lowest[model] * (1 + 1e-12):
                # Too far: go back half of the way.
                step[model] /= 2
            else:
                lowest[model], base[model] = loss, w
                gradient = c * total[1:1 + width] + penalty @ w
                step[model] = -np.linalg.solve(c * total[1 + width:].reshape(width, width) + penalty, gradient)
            beta[model] = base[model] + step[model]
            if np.abs(step[model]).max() < tolerance:
                open_models.remove(model)
    beta[:, -1] -= beta[:, :-1] @ middle
    beta[~usable] = np.nan
    return beta
