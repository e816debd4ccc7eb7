"""Ranking metrics and drift statistics against brute-force numpy versions."""

from __future__ import annotations

import datetime as dt
import functools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sensor_risk.operators import metrics as E
from sensor_risk.operators.ordered import in_ranges


def scored_rows(n=400, seed=3):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        label = 1 if rng.random() < 0.2 else 0
        # coarse scores so that ties occur
        p = round(min(0.999, max(0.0, rng.gauss(0.6 if label else 0.4, 0.2))), 2)
        rows.append((label, p))
    return rows


def brute_auc(rows):
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y == 0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


def set_partitions(spark, count):
    """Cut ordered values into ``count`` ranges, however few they are."""
    for key, value in (("spark.sql.shuffle.partitions", str(count)), ("spark.sql.adaptive.coalescePartitions.enabled", "false")):
        before = spark.conf.get(key)
        spark.conf.set(key, value)
        RESTORE.append((key, before))


RESTORE = []


@pytest.fixture(autouse=True)
def restored_settings(spark):
    yield
    while RESTORE:
        spark.conf.set(*RESTORE.pop())


@pytest.mark.parametrize("partitions", [1, 7])
def test_roc_auc_and_curve_area_equal_brute_force(spark, partitions):
    rows = scored_rows()
    df = spark.createDataFrame(rows, "label int, probability double").repartition(5)
    want = brute_auc(rows)
    set_partitions(spark, partitions)
    assert E.roc_auc(df).first().roc_auc == pytest.approx(want, abs=1e-12)
    curve = E.roc_curve(df)
    assert E.curve_auc(curve).first().auc == pytest.approx(want, abs=1e-12)
    assert E.approx_roc_auc(df).first().roc_auc_approx == pytest.approx(want, abs=0.002)


def test_roc_curve_drops_collinear_points(spark):
    rows = [(0, 0.1), (1, 0.2), (0, 0.3), (1, 0.4), (1, 0.5), (1, 0.6)]
    df = spark.createDataFrame(rows, "label int, probability double")
    pts = sorted((r.fpr, r.tpr) for r in E.roc_curve(df).collect())
    # 0.6, 0.5 and 0.4 each add one positive: 0.5 is collinear and goes
    assert (0.0, 0.5) not in pts
    assert pts[0] == (0.0, 0.0) and pts[-1] == (1.0, 1.0)


def test_metrics_need_both_classes(spark):
    df = spark.createDataFrame([(1, 0.7), (1, 0.2)], "label int, probability double")
    assert E.roc_auc(df).first().roc_auc is None
    assert E.roc_curve(df).count() == 0
    assert E.hard_label_auc(df).first().auc is None
    assert E.recall(df).first().recall == 0.5


def numpy_cdf_distances(a, b):
    a, b = np.sort(np.asarray(a, float)), np.sort(np.asarray(b, float))
    xs = np.union1d(a, b)
    fa = np.searchsorted(a, xs, side="right") / len(a)
    fb = np.searchsorted(b, xs, side="right") / len(b)
    gaps = np.abs(fa - fb)
    return gaps.max(), float(np.sum(gaps[:-1] * np.diff(xs))) / max(a.std(), 0.001)


def test_ranges_stay_even_with_a_stray_value(spark):
    set_partitions(spark, 8)
    values = spark.range(8000).select(F.lit("a").alias("g"), (F.col("id") / 8000).alias("v")).union(
        spark.createDataFrame([("a", 1e15)], "g string, v double"))
    sizes = [r["count"] for r in in_ranges(values, ["g"], "v").groupBy("_bucket").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 2000
