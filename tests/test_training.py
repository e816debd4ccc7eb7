"""Fitted models against numpy solutions and exhaustive trees; saving, loading and serving them."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensor_risk.functions.model import RiskFormula
from sensor_risk.operators import prepare as P, training as TR, trees
from sensor_risk.operators.logistic import fit_many
from sensor_risk.operators.models import load_model, save_model
from sensor_risk.operators.scoring import score
from sensor_risk.plans import backfill, training
from sensor_risk.plans.readings import prepared_split
from sensor_risk.schemas import FEATURES, LABEL
from sensor_risk.sources.tables import read_table


def newton_logistic(X, y, s, C):
    """Minimise 0.5|w|^2 + C sum s*logloss, intercept unpenalised."""
    Xb = np.hstack([X, np.ones((len(X), 1))])
    beta = np.zeros(Xb.shape[1])
    pen = np.eye(Xb.shape[1])
    pen[-1, -1] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-Xb @ beta))
        grad = pen @ beta + C * Xb.T @ (s * (p - y))
        hess = pen + C * (Xb.T * (s * p * (1 - p))) @ Xb
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.max(np.abs(step)) < 1e-13:
            break
    return beta


def test_logistic_matches_newton_solution(spark, sf0001):
    train = prepared_split(spark, sf0001, "train")
    rows = train.collect()
    X = np.array([[float(r[f]) for f in FEATURES] for r in rows])
    y = np.array([float(r.Machine_failure) for r in rows])
    n = len(y)
    s = np.where(y == 1, n / (2 * y.sum()), n / (2 * (n - y.sum())))
    want = newton_logistic(X, y, s, 1.0)
    got = np.array([c for _, c in TR.logistic_terms(TR.train_logistic(train.repartition(3), 1.0))])
    assert np.allclose(got, want, rtol=1e-4, atol=1e-6)


def test_many_logistic_models_match_newton_solutions(spark, sf0001):
    rows = prepared_split(spark, sf0001, "train").orderBy("UDI").limit(400).persist()
    since = F.when(F.col("UDI") % 3 == 0, 2).when(F.col("UDI") % 3 == 1, 1).otherwise(0)
    got = fit_many(rows.withColumn("since", since).repartition(3), [1.0, 0.05, 7.0])
    table = rows.collect()
    for model, C in enumerate([1.0, 0.05, 7.0]):
        own = [r for r in table if {0: 2, 1: 1}.get(r.UDI % 3, 0) <= model]
        X, y = np.array([[float(r[f]) for f in FEATURES] for r in own]), np.array([float(r.Machine_failure) for r in own])
        s = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (len(y) - y.sum())))
        assert np.allclose(got[model], newton_logistic(X, y, s, C), rtol=1e-5, atol=1e-7)


def test_logistic_model_without_a_class_has_no_terms(spark):
    rows = spark.createDataFrame([(0, 0, *[float(i)] * 6) for i in range(5)], ["since", LABEL, *FEATURES])
    assert np.isnan(fit_many(rows, [1.0])).all()


def test_backtest_equals_separate_fits(spark, sf0001, tmp_dir):
    got = {r.retrained_at: tuple(r)[1:] for r in training.weekly_retrain_backtest(spark, sf0001).collect()}
    rows = [r for r in read_table(spark, sf0001, "readings").where(P.accepted_condition()).select(*P.prepared_columns(), "ts").collect()]
    week = dt.timedelta(days=7)

    def recall(at, tested):
        own = [r for r in rows if r.ts < at]
        y = np.array([float(r.Machine_failure) for r in own])
        if not 0 < y.sum() < len(y):
            return None
        X = np.array([[float(r[f]) for f in FEATURES] for r in own])
        X = X - (middle := X.mean(0))
        terms = newton_logistic(X, y, np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (len(y) - y.sum()))), 1.0)
        found = [np.dot([r[f] for f in FEATURES] - middle, terms[:-1]) + terms[-1] > 0 for r in tested if r.Machine_failure == 1]
        return sum(found) / len(found) if found else 0.0

    at = dt.datetime(2025, 1, 6, 8)
    want = {}
    while at < dt.datetime(2025, 6, 1):
        tested = [r for r in rows if at <= r.ts < at + week]
        if tested and recall(at, tested) is not None:
            want[at] = (sum(r.ts < at for r in rows), len(tested), sum(r.Machine_failure for r in tested), recall(at, tested), recall(at - week, tested))
        at += week
    assert len(got) >= 3 and got == want


def test_backfill_runs_again_without_adding_rows(spark, sf0001, tmp_dir):
    first = backfill.backfill_predictions(spark, sf0001, store=f"{tmp_dir}/store").count()
    assert first > 0 and backfill.backfill_predictions(spark, sf0001, store=f"{tmp_dir}/store").count() == first
    with pytest.raises(LookupError, match="no Production version"):
        backfill.backfill_predictions(spark, sf0001, store=f"{tmp_dir}/other", name="unknown")
    assert not os.path.exists(f"{tmp_dir}/other")


def exhaustive_tree(rows, labels, depth):
    """Gini tree by trying every value of every feature; nested (feature, value, left, right) or a share of ones."""
    def impurity(y):
        return len(y) * (1 - np.mean(y) ** 2 - (1 - np.mean(y)) ** 2) if len(y) else 0.0

    options = [(impurity(labels[rows[:, f] <= v]) + impurity(labels[rows[:, f] > v]), f, v)
               for f in range(rows.shape[1]) for v in np.unique(rows[:, f])[:-1]] if depth else []
    if not options or impurity(labels) - min(options)[0] < 1e-9:
        return np.mean(labels)
    _, f, v = min(options, key=lambda o: (round(o[0], 9), o[1], o[2]))
    left = rows[:, f] <= v
    return f, v, exhaustive_tree(rows[left], labels[left], depth - 1), exhaustive_tree(rows[~left], labels[~left], depth - 1)


def test_tree_equals_an_exhaustive_one():
    draw = np.random.default_rng(3)
    for _ in range(20):
        rows = draw.integers(0, 12, (60, 3)).astype(float)
        labels = ((rows[:, 0] > 5) ^ (draw.random(60) < 0.2)).astype(int)
        sample = trees.binned(rows, labels)
        sums = np.stack([labels, 1 - labels, np.ones(60)], 1).astype(float)
        feature, cut, below, _, totals, at = trees.grow(
            sample.bins, sums, lambda s: (s[..., 0] ** 2 + s[..., 1] ** 2) / np.maximum(s[..., 2], 1e-300), lambda s: s[..., 2] > 0, 4)

        def nested(node):
            if feature[node] < 0:
                return totals[node, 0] / totals[node, 2]
            return int(feature[node]), sample.edges[feature[node]][cut[node]], nested(below[node]), nested(below[node] + 1)

        assert nested(0) == pytest.approx(exhaustive_tree(rows, labels, 4)) if feature[0] < 0 else nested(0) == exhaustive_tree(rows, labels, 4)
        assert np.allclose(np.bincount(at, minlength=len(feature))[feature < 0], totals[feature < 0, 2])


def test_boosting_stops_once_held_out_rows_gain_nothing():
    draw = np.random.default_rng(1)
    rows, noise = draw.random((300, 6)), draw.integers(0, 2, 300)
    sample = trees.binned(rows, noise)
    held = trees.binned(draw.random((200, 6)), draw.integers(0, 2, 200), sample.edges)
    kept, margins = trees.boost(sample, held, {"max_depth": 6, "learning_rate": 0.5}, 1.0, 100, 10)
    assert 1 <= len(kept) < 20 and len(margins) == 200
    strong = {"max_depth": 3, "reg_alpha": 1e6}
    assert (trees.boost(sample, held, strong, 1.0, 100, 10)[0][0][0] == -1).all()


def test_trees_do_not_depend_on_partitions_and_load_elsewhere(spark, sf0001, tmp_dir):
    train, test = (prepared_split(spark, sf0001, name) for name in ("train", "test"))
    params = {"n_estimators": 25, "max_depth": 40, "min_samples_split": 5}
    model = TR.train_random_forest(train, params)
    assert sum(r.importance for r in TR.impurity_importance(spark, model).collect()) == pytest.approx(1.0)
    again = TR.train_random_forest(train.repartition(7), params)
    for i, other in enumerate([again, TR.train_boosted_trees(train, test, {"max_depth": 3}), TR.train_logistic(train), RiskFormula()]):
        save_model(spark, other, f"{tmp_dir}/{i}")
        loaded = load_model(spark.newSession(), f"{tmp_dir}/{i}")
        want = [r.probability for r in score(test, model if i == 0 else other).orderBy("UDI", "probability").collect()]
        assert [r.probability for r in score(test, loaded).orderBy("UDI", "probability").collect()] == want


def test_parameters_that_would_be_ignored_are_refused():
    with pytest.raises(ValueError, match="subsample"):
        TR.checked_params(True, {"subsample": 0.5})
    with pytest.raises(ValueError, match="log_loss"):
        TR.checked_params(False, {"criterion": "log_loss"})


def test_latest_params_come_from_the_newest_final_run(spark):
    rows = [("f1", "LogReg", "t1", 1, [("C", "1")]), ("f2", "LogReg", "t2", 3, [("C", "2")]),
            ("f3", "LogReg", None, 9, None), ("f4", "XGBoost", "t4", 2, [("max_depth", "5")])]
    best = spark.createDataFrame(rows, "final_run_id string, model_family string, trial_run_id string, start_time long, "
                                       "params array<struct<key string, value string>>")
    assert training.latest_params(best) == {"LogReg": {"C": "2"}, "XGBoost": {"max_depth": "5"}}
