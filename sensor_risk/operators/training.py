"""Training of the three model families: single fits, a seeded search and metrics.

Logistic regressions learn from all rows. Trees learn from a bounded sample
(``operators/trees.py``), so that all trials of a search run side by side.
"""

from __future__ import annotations

import math
import random

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, functions as F

from sensor_risk.functions.model import RiskFormula
from sensor_risk.operators import metrics as E
from sensor_risk.operators import trees as T
from sensor_risk.operators.logistic import fit_many
from sensor_risk.operators.profile import with_balanced_weight
from sensor_risk.operators.scoring import score
from sensor_risk.schemas import FEATURES, LABEL
from sensor_risk.session import run_folder

POSITIVE_WEIGHT = 27.5


def assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="error")


def logistic_estimator(C: float, total_weight: float, max_iter: int = 1000, tol: float = 1e-10):
    """Weighted L2 logistic regression minimising 0.5|w|^2 + C sum(s * logloss).

    MLlib minimises mean weighted loss + regParam/2 |w|^2, so the same
    minimiser has regParam = 1 / (C * sum of weights); features are not
    standardised and the intercept is not penalised.
    """
    return LogisticRegression(featuresCol="features", labelCol=LABEL, weightCol="weight",
                              regParam=1.0 / (C * total_weight), elasticNetParam=0.0,
                              standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol,
                              family="binomial")


def train_logistic(train: DataFrame, C: float = 1.0) -> PipelineModel:
    weighted = with_balanced_weight(train)
    total = weighted.agg(F.sum("weight")).first()[0]
    return Pipeline(stages=[assembler(), logistic_estimator(C, total)]).fit(weighted)


def logistic_terms(model: PipelineModel) -> list:
    lr = model.stages[-1]
    return [(n, float(c)) for n, c in zip(FEATURES, lr.coefficients.toArray())] + [
        ("intercept", float(lr.intercept))]


def coefficient_importance(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """|coefficient| per raw feature, rank 1 for the largest (ties by name)."""
    rows = [(n, abs(c)) for n, c in logistic_terms(model) if n != "intercept"]
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame([(n, v, i + 1) for i, (n, v) in enumerate(ordered)],
                                 "feature string, importance double, rank int")


def _importances(spark: SparkSession, shares, skip_zero: bool) -> DataFrame:
    values = [(n, float(v)) for n, v in zip(FEATURES, shares) if not (skip_zero and v == 0)]
    ordered = sorted(values, key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame([(n, v, i + 1) for i, (n, v) in enumerate(ordered)],
                                 "feature string, importance double, rank int")


def gain_importance(spark: SparkSession, model: T.TreeModel) -> DataFrame:
    """Normalised split-gain importance of a boosted model; empty without splits."""
    return _importances(spark, model.importances(), skip_zero=True)


def impurity_importance(spark: SparkSession, model: T.TreeModel) -> DataFrame:
    return _importances(spark, model.importances(), skip_zero=False)


def train_boosted_trees(train: DataFrame, valid: DataFrame | None = None, params: dict | None = None,
                        max_iter: int = 100, patience: int = 10, positive_weight: float = POSITIVE_WEIGHT) -> T.TreeModel:
    """Logistic boosting with positives weighted 27.5, ended early once ``valid`` gains nothing."""
    return train_trees(train, valid, True, params or {}, positive_weight=positive_weight, rounds=max_iter, patience=patience)


def train_random_forest(train: DataFrame, params: dict | None = None) -> T.TreeModel:
    """Class-balanced forest with seed 42; the same rows give the same trees, however they are dealt."""
    return train_trees(train, None, False, params or {})


def train_trees(train: DataFrame, valid: DataFrame | None, boosted: bool, params: dict, **options) -> T.TreeModel:
    learned = T.binned(*T.sample_rows(train))
    held = T.binned(*T.sample_rows(valid), learned.edges) if valid is not None else None
    return T.from_rows(T.fit_trees(train.sparkSession, [(0, boosted, checked_params(boosted, params))], learned, held, **options), boosted)


KNOWN_PARAMS = {
    True: {"max_depth", "learning_rate", "reg_alpha", "reg_lambda", "min_child_weight", "seed", "objective", "scale_pos_weight"},
    False: {"n_estimators", "max_depth", "min_samples_split", "min_samples_leaf", "criterion"},
}


def checked_params(boosted: bool, params: dict) -> dict:
    """``params``, unless one of them or its value would have to be ignored."""
    unknown = set(params) - KNOWN_PARAMS[boosted]
    if unknown:
        raise ValueError(f"parameters {sorted(unknown)} are not supported")
    if params.get("objective", "binary:logistic") != "binary:logistic":
        raise ValueError(f"objective {params['objective']!r} is not supported")
    if float(params.get("scale_pos_weight", POSITIVE_WEIGHT)) != POSITIVE_WEIGHT:
        raise ValueError(f"scale_pos_weight must be {POSITIVE_WEIGHT}")
    if params.get("criterion", "gini") not in ("gini", "entropy"):
        raise ValueError(f"criterion {params['criterion']!r} is not supported")
    return params


def sample_params(family: str, rng: random.Random) -> dict:
    """One draw from the family's search space (log-uniform bounds are natural logs)."""
    def loguniform(lo, hi):
        return math.exp(rng.uniform(lo, hi))
    if family == "LogReg":
        return {"C": loguniform(-4, 2), "solver": rng.choice(["liblinear", "lbfgs"])}
    if family == "XGBoost":
        return {"max_depth": rng.randint(4, 20), "learning_rate": loguniform(-3, 0), "reg_alpha": loguniform(-5, -1),
                "reg_lambda": loguniform(-6, -1), "min_child_weight": loguniform(-1, 3), "seed": 42}
    if family == "RandomForest":
        return {"n_estimators": rng.randrange(50, 501, 10), "max_depth": rng.randint(5, 50),
                "min_samples_split": rng.randint(2, 20), "min_samples_leaf": rng.randint(1, 10),
                "criterion": rng.choice(["gini", "entropy"])}
    raise ValueError(f"unknown model family {family!r}")


def fit_family(family: str, train: DataFrame, valid: DataFrame, params: dict):
    if family == "LogReg":
        return train_logistic(train, float(params["C"]))
    if family == "XGBoost":
        return train_boosted_trees(train, valid, params)
    if family == "RandomForest":
        return train_random_forest(train, params)
    raise ValueError(f"unknown model family {family!r}")


def holdout_metrics(model, holdout: DataFrame) -> dict:
    """recall, roc_auc, f1 and accuracy of a model on held-out prepared rows."""
    scored = score(holdout, model).select(F.col(LABEL).alias("label"), "probability")
    table = E.evaluation_table(scored, []).first()
    return {"recall": table["recall"], "roc_auc": table["roc_auc"], "f1": table["f1"],
            "accuracy": table["accuracy"]}


def trial_plan(family: str, n_trials: int = 10, seed: int = 42) -> list:
    """The seeded parameter draws of a family's search, in trial order."""
    rng = random.Random(f"{family}:{seed}")
    return [(family, i, sample_params(family, rng)) for i in range(n_trials)]


def search(train: DataFrame, valid: DataFrame, families: list, n_trials: int = 10, seed: int = 42) -> tuple:
    """Seeded random search over every family, all trials at once.

    Gives the trials, with their parameters and four metrics on ``valid``, and
    a function that returns a trial's fitted model. Logistic models learn from
    all rows and are measured on all of ``valid``; trees use samples of both,
    where these exceed ``trees.SAMPLE_ROWS``.
    """
    spark = train.sparkSession
    plan = [t for family in families for t in trial_plan(family, n_trials, seed)]
    logistic = [i for i, (family, *_) in enumerate(plan) if family == "LogReg"]
    trees = [(i, family == "XGBoost", params) for i, (family, _, params) in enumerate(plan) if family != "LogReg"]
    formulas = {}
    scored = []
    if trees:
        learned = T.binned(*T.sample_rows(train))
        rows, labels = T.sample_rows(valid)
        path = run_folder(spark, "trial-trees")
        T.fit_trees(spark, trees, learned, T.binned(rows, labels, learned.edges), POSITIVE_WEIGHT).write.parquet(path)
        fitted = spark.read.parquet(path)
        scored.append(T.held_out_scores(fitted, trees, labels))
    if logistic:
        terms = fit_many(train.withColumn("since", F.lit(0)), [float(plan[i][2]["C"]) for i in logistic])
        formulas = {i: RiskFormula(dict(zip(FEATURES, row[:-1].tolist())), float(row[-1]), None) for i, row in zip(logistic, terms)}
        each = F.array(*[F.struct(F.lit(i).alias("trial"), f.probability().alias("probability")) for i, f in formulas.items()])
        scored.append(valid.select(F.col(LABEL).cast("int").alias("label"), F.inline(each)).select("trial", "label", "probability"))
    table = E.evaluation_table(scored[0] if len(scored) == 1 else scored[0].unionByName(scored[1]), ["trial"])
    measured = {r["trial"]: r for r in table.collect()}
    trials = [{"family": family, "trial": number, "params": params, "number": i,
               **{m: measured[i][m] if i in measured else None for m in ("recall", "roc_auc", "f1", "accuracy")}}
              for i, (family, number, params) in enumerate(plan)]

    def model(trial: dict):
        i = trial["number"]
        return formulas[i] if i in formulas else T.from_rows(fitted.where(F.col("trial") == i), trial["family"] == "XGBoost")

    return trials, model


def trials_frame(spark: SparkSession, trials: list) -> DataFrame:
    rows = [(t["family"], t["trial"], {k: str(v) for k, v in t["params"].items()},
             t["recall"], t["roc_auc"], t["f1"], t["accuracy"]) for t in trials]
    return spark.createDataFrame(rows, "model_family string, trial int, params map<string,string>, "
                                       "test_recall double, test_roc_auc double, test_f1_score double, "
                                       "test_accuracy double")


def best_trial(trials: list, family: str) -> dict:
    """The family's trial with the highest holdout ROC AUC (ties: earlier trial)."""
    own = [t for t in trials if t["family"] == family]
    return max(own, key=lambda t: (t["roc_auc"] if t["roc_auc"] is not None else -1.0, -t["trial"]))
