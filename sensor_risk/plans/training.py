"""Training jobs: fit, tune, refit, select and promote, on the prepared splits."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sensor_risk.operators import metrics as E
from sensor_risk.operators import prepare as P
from sensor_risk.operators import registry as G
from sensor_risk.operators import training as TR
from sensor_risk.operators.logistic import fit_many
from sensor_risk.operators.models import load_model, save_model
from sensor_risk.operators.scoring import score
from sensor_risk.plans.readings import prepared_split
from sensor_risk.plans.selection import FAMILY_PRIORITY, MODEL_NAME, champion
from sensor_risk.schemas import FEATURES, LABEL
from sensor_risk.session import run_folder
from sensor_risk.sources.files import write_parquet, written
from sensor_risk.sources.tables import read_table

INCUMBENT = "incumbent"
# 1970-01-05 08:00 UTC, a Monday, and a week, in microseconds.
FIRST_MONDAY = (4 * 24 + 8) * 3_600_000_000
WEEK = 7 * 24 * 3_600_000_000
FAMILIES = ["XGBoost", "LogReg", "RandomForest"]
DEFAULT_BOOSTING = {"max_depth": 6, "learning_rate": 0.1, "seed": 42}
DEFAULT_FOREST = {"n_estimators": 100, "max_depth": 10, "min_samples_split": 2,
                  "min_samples_leaf": 1, "criterion": "gini"}


def splits(spark: SparkSession, data_dir: str):
    """Prepared train and test sets, written once for all fits of a run."""
    folder = run_folder(spark, "prepared")
    for name in ("train", "test"):
        write_parquet(prepared_split(spark, data_dir, name), f"{folder}/{name}")
    return spark.read.parquet(f"{folder}/train"), spark.read.parquet(f"{folder}/test")


def train_logistic(spark: SparkSession, data_dir: str, C: float = 1.0) -> DataFrame:
    """Coefficients of the class-balanced L2 logistic regression, one row per term."""
    train, _ = splits(spark, data_dir)
    model = TR.train_logistic(train, C)
    return spark.createDataFrame(TR.logistic_terms(model), "term string, coefficient double")


def coefficient_importance(spark: SparkSession, data_dir: str, C: float = 1.0) -> DataFrame:
    train, _ = splits(spark, data_dir)
    return TR.coefficient_importance(spark, TR.train_logistic(train, C))


def _holdout_row(spark, family, model, test, extra=None) -> DataFrame:
    metrics = TR.holdout_metrics(model, test)
    row = {"model_family": family, **metrics, **(extra or {})}
    return spark.createDataFrame([row])


def train_boosted_trees(spark: SparkSession, data_dir: str, params: dict | None = None) -> DataFrame:
    """Fit boosting with early stopping on the test split; rounds kept and holdout metrics."""
    train, test = splits(spark, data_dir)
    model = TR.train_boosted_trees(train, test, params or DEFAULT_BOOSTING)
    return _holdout_row(spark, "XGBoost", model, test, {"rounds": len(model.roots)})


def train_random_forest(spark: SparkSession, data_dir: str, params: dict | None = None) -> DataFrame:
    train, test = splits(spark, data_dir)
    model = TR.train_random_forest(train, params or DEFAULT_FOREST)
    return _holdout_row(spark, "RandomForest", model, test, {"trees": len(model.roots)})


def gain_importance(spark: SparkSession, data_dir: str, params: dict | None = None) -> DataFrame:
    train, test = splits(spark, data_dir)
    return TR.gain_importance(spark, TR.train_boosted_trees(train, test, params or DEFAULT_BOOSTING))


def impurity_importance(spark: SparkSession, data_dir: str, params: dict | None = None) -> DataFrame:
    train, _ = splits(spark, data_dir)
    return TR.impurity_importance(spark, TR.train_random_forest(train, params or DEFAULT_FOREST))


def tune_hyperparameters(spark: SparkSession, data_dir: str, n_trials: int = 10, seed: int = 42) -> DataFrame:
    """Ten seeded trials per family with params and four holdout metrics each."""
    trials, _ = TR.search(*splits(spark, data_dir), FAMILIES, n_trials, seed)
    return TR.trials_frame(spark, trials)


def latest_params(best: DataFrame) -> dict:
    """Params of each family's newest final run that has a best trial; one row per family reaches the driver."""
    newest = (best.where(F.col("trial_run_id").isNotNull()).groupBy("model_family")
              .agg(F.max_by("params", F.struct("start_time", "final_run_id")).alias("params")))
    return {row["model_family"]: {p["key"]: p["value"] for p in row["params"]} for row in newest.collect()}


def refit_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit each family with the params of its best recorded trial (by test ROC AUC)
    and report test recall of the refit."""
    train, test = splits(spark, data_dir)
    best = G.best_trials(read_table(spark, data_dir, "tuning_runs"))
    finals = read_table(spark, data_dir, "tuning_runs").select(F.col("run_id").alias("final_run_id"), "start_time")
    chosen = latest_params(best.join(finals, "final_run_id"))
    rows = []
    for family in FAMILIES:
        params = chosen.get(family)
        if params is None:
            continue
        model = TR.fit_family(family, train, test, params)
        rows.append((family, TR.holdout_metrics(model, test)["recall"]))
    return spark.createDataFrame(rows, "model_family string, test_recall double")


def incumbent_model(spark: SparkSession, version, runs: DataFrame, train: DataFrame, test: DataFrame):
    """The model in production: loaded from its source or, where that cannot be
    read, fitted again with the parameters of its recorded run. With neither,
    the job stops: a challenger must not win because its rival is out of reach."""
    try:
        return load_model(spark, version["source"])
    except Exception as error:
        run = runs.where(F.col("run_id") == version["run_id"]).select("model_family", "params").first()
        if run is None or not run["params"]:
            raise RuntimeError(f"the production model at {version['source']!r} cannot be loaded, "
                               f"and run {version['run_id']!r} has no parameters to fit it again") from error
        return TR.fit_family(run["model_family"], train, test, {p["key"]: p["value"] for p in run["params"]})


def train_and_promote(spark: SparkSession, data_dir: str, n_trials: int = 10, seed: int = 42,
                      model_dir: str | None = None, registry_dir: str | None = None) -> DataFrame:
    """Weekly job: tune the three families, take the best trial's model of
    each, pick the champion by test recall (ties: boosting, forest, logistic),
    save it, and promote it only when it beats the incumbent's recall on the
    same test rows. Trials are fitted on the whole training set, so the best
    one needs no second fit. Returns the decision row; the registry with the
    new version is written to ``registry_dir``."""
    train, test = splits(spark, data_dir)
    versions = read_table(spark, data_dir, "model_versions")
    incumbent = G.production_version(versions, MODEL_NAME).first()
    rivals = {}
    if incumbent:
        rivals[INCUMBENT] = incumbent_model(spark, incumbent, read_table(spark, data_dir, "tuning_runs"), train, test)
    trials, fitted = TR.search(train, test, FAMILIES, n_trials, seed)
    rivals |= {family: fitted(TR.best_trial(trials, family)) for family in FAMILIES}
    scored = None
    for family, model in rivals.items():
        part = score(test, model).select(F.lit(family).alias("family"), F.col("Machine_failure").alias("label"), "probability")
        scored = part if scored is None else scored.unionByName(part)
    # Four numbers reach the driver.
    recalls = {r["family"]: r["recall"] for r in E.recall(scored, ["family"]).collect()}
    challengers = spark.createDataFrame([(f, recalls.get(f, 0.0)) for f in FAMILIES], "family string, recall double")
    best = champion(challengers, FAMILY_PRIORITY).first()
    folder = run_folder(spark, "promotion")
    source = os.path.join(model_dir or f"{folder}/model", best["family"])
    save_model(spark, rivals[best["family"]], source)
    measured = spark.createDataFrame([(best["recall"], recalls.get(INCUMBENT))], "challenger_recall double, incumbent_recall double")
    # The decision is stored first, so the registry and the answer agree.
    write_parquet(G.promotion_decision(measured, versions, MODEL_NAME), f"{folder}/decision")
    decision = spark.read.parquet(f"{folder}/decision")
    write_parquet(G.registry_after(versions, decision, os.path.basename(folder), source), registry_dir or f"{folder}/registry")
    return decision.withColumn("family", F.lit(best["family"])).withColumn("source", F.lit(source))


def weekly_retrain_backtest(spark: SparkSession, data_dir: str, C: float = 1.0) -> DataFrame:
    """Would each Monday's new model have found more of the next week's failures than the previous one?

    Weeks start on Mondays at 08:00 UTC. The model of a week learns from all
    readings before it; the models of all weeks are fitted together.
    """
    raw = read_table(spark, data_dir, "readings")
    week = F.floor((F.unix_micros("ts") - F.lit(FIRST_MONDAY)) / F.lit(WEEK)).alias("week")
    rows = written(raw.where(P.accepted_condition()).select(*P.prepared_columns(), week), "weekly-rows")
    weeks = [r["week"] for r in rows.select("week").distinct().collect()]
    # Every week with readings needs its own model and the one before.
    starts = sorted({w - back for w in weeks for back in (0, 1)})
    since = F.size(F.filter(F.array(*[F.lit(w) for w in starts]), lambda w: w <= F.col("week")))
    terms = fit_many(rows.withColumn("since", since), [C] * len(starts))
    fitted = [(w, t.tolist()) for w, t in zip(starts, terms) if not np.isnan(t).any()]
    models = written(spark.createDataFrame(fitted, "week long, terms array<double>"), "weekly-models")
    scored = (rows.join(models.withColumnRenamed("terms", "own"), "week")
              .join(models.select((F.col("week") + 1).alias("week"), F.col("terms").alias("previous")), "week", "left"))

    def recall(terms: str):
        margin = sum((F.col(terms)[i] * F.col(name) for i, name in enumerate(FEATURES)), F.col(terms)[len(FEATURES)])
        found = F.count_if((F.col(LABEL) == 1) & (margin > 0))
        return F.when(F.count(terms) > 0, F.coalesce(F.try_divide(found.cast("double"), F.count_if(F.col(LABEL) == 1)), F.lit(0.0)))

    tested = scored.groupBy("week").agg(F.count("*").alias("test_rows"), F.count_if(F.col(LABEL) == 1).alias("failures"),
                                        recall("own").alias("recall"), recall("previous").alias("previous_recall"))
    sizes = rows.groupBy("week").agg(F.count("*").alias("n"))
    earlier = Window.orderBy("week").rowsBetween(Window.unboundedPreceding, -1)  # one row per week
    trained = sizes.select("week", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("train_rows"))
    return tested.join(trained, "week").select(
        F.timestamp_micros(F.col("week") * WEEK + FIRST_MONDAY).alias("retrained_at"), "train_rows", "test_rows", "failures",
        "recall", "previous_recall")


def model_roundtrip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Scores of a fitted logistic model before saving and after loading it in a new session."""
    train, test = splits(spark, data_dir)
    model = TR.train_logistic(train)
    path = path or run_folder(spark, "roundtrip")
    save_model(spark, model, path)
    loaded = load_model(spark.newSession(), path)
    before = score(test, model).withColumnRenamed("probability", "p_saved")
    both = score(before, loaded)
    return both.select("UDI", "p_saved", F.col("probability").alias("p_loaded"))
