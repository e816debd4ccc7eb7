"""Boosted trees and random forests, grown for many parameter sets at once.

A tree learns from a sample of at most ``SAMPLE_ROWS`` rows, cut into bins of
one byte, so every task can hold it. Spark deals out the work: one task per
boosted model, and one per few trees of a forest. Each tree grows level by
level from one histogram for all nodes of a level.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sensor_risk.schemas import FEATURES, LABEL

SAMPLE_ROWS = 100_000
BINS = 64
TREES_PER_TASK = 10
NODES = "feature array<int>, cut array<double>, below array<int>, value array<double>, gain array<double>"
NODE_COLUMNS = ["feature", "cut", "below", "value", "gain"]


@dataclass(frozen=True)
class TreeModel:
    """Nodes of all trees in flat arrays. A row goes to node ``below`` where its
    feature is at most ``cut``, else to the one after it; leaves have feature -1."""

    boosted: bool
    roots: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    below: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for rows of features."""
        total, each = np.zeros(len(rows)), np.arange(len(rows))
        for root in self.roots:
            at = np.full(len(rows), root)
            while True:
                feature = self.feature[at]
                inner = feature >= 0
                if not inner.any():
                    break
                at = np.where(inner, self.below[at] + (rows[each, feature] > self.cut[at]), at)
            total += self.value[at]
        return 1 / (1 + np.exp(-total)) if self.boosted else total / max(len(self.roots), 1)

    def probability(self) -> Column:
        """``predict`` as a column over the feature columns, in Arrow batches."""
        @F.arrow_udf("double")
        def scored(*columns: pa.Array) -> pa.Array:
            rows = np.stack([c.to_numpy(zero_copy_only=False).astype(float) for c in columns], 1)
            return pa.array(self.predict(rows))

        return scored(*[F.col(name).cast("double") for name in FEATURES])

    def importances(self) -> np.ndarray:
        """Share of each feature in the gain of all splits: of the whole model if
        boosted, else the mean of the trees' shares; zeros without a split."""
        inner = self.feature >= 0
        tree = np.searchsorted(self.roots, np.arange(len(self.feature)), "right") - 1
        gains = np.zeros((len(self.roots), len(FEATURES)))
        np.add.at(gains, (tree[inner], self.feature[inner]), self.gain[inner])
        if not self.boosted:
            gains = gains / np.maximum(gains.sum(1, keepdims=True), 1e-300)
        return gains.sum(0) / max(gains.sum(), 1e-300)


def from_rows(rows: DataFrame, boosted: bool) -> TreeModel:
    """The model whose trees are the rows (tree, feature, cut, below, value, gain)."""
    trees = rows.select("tree", *NODE_COLUMNS).orderBy("tree").collect()
    sizes = [len(t["feature"]) for t in trees]
    roots = np.cumsum([0] + sizes[:-1]) if trees else np.zeros(0, np.int64)
    flat = {name: np.array([x for t in trees for x in t[name]]) for name in NODE_COLUMNS}
    return TreeModel(boosted, roots, flat["feature"].astype(np.int64), flat["cut"].astype(float),
                     flat["below"].astype(np.int64) + np.repeat(roots, sizes), flat["value"].astype(float), flat["gain"].astype(float))


def save(spark: SparkSession, model: TreeModel, path: str) -> None:
    ends = np.append(model.roots[1:], len(model.feature))
    rows = [(model.boosted, i, *(getattr(model, n)[a:b].tolist() if n != "below" else (model.below[a:b] - a).tolist() for n in NODE_COLUMNS))
            for i, (a, b) in enumerate(zip(model.roots.tolist(), ends.tolist()))]
    spark.createDataFrame(rows, f"boosted boolean, tree int, {NODES}").write.parquet(path)


def load(spark: SparkSession, path: str) -> TreeModel:
    rows = spark.read.parquet(path)
    return from_rows(rows, rows.select("boosted").first()[0])


@dataclass(frozen=True)
class Sample:
    """Rows to learn from: bins, labels and the upper edges of all bins but the last."""

    bins: np.ndarray
    labels: np.ndarray
    edges: list


def sample_rows(df: DataFrame, most: int = SAMPLE_ROWS) -> tuple:
    """Features and labels of all rows, or of about ``most`` of them chosen by a hash of their id."""
    count = df.count()
    if count > most:
        df = df.where(F.pmod(F.xxhash64("UDI"), F.lit(1_000_000)) < int(1_000_000 * most / count))
    table = df.select("UDI", *[F.col(f).cast("double").alias(f) for f in FEATURES], F.col(LABEL).cast("int").alias(LABEL)).toArrow()
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    return np.stack([table[f].to_numpy() for f in FEATURES], 1).reshape(-1, len(FEATURES)), table[LABEL].to_numpy()


def binned(rows: np.ndarray, labels: np.ndarray, edges: list | None = None) -> Sample:
    """``rows`` in bins; new edges are quantiles of each feature, or all its values where they are few."""
    if edges is None:
        edges = []
        for column in rows.T:
            values = np.unique(column)
            cuts = values if len(values) <= BINS else np.unique(np.quantile(column, np.arange(1, BINS) / BINS, method="lower"))
            edges.append(cuts[:-1] if len(cuts) and cuts[-1] == values[-1] else cuts)
    bins = np.stack([np.searchsorted(e, column) for e, column in zip(edges, rows.T)], 1)
    return Sample(bins.astype(np.uint8), labels, edges)


def grow(bins: np.ndarray, sums: np.ndarray, score, allowed, depth: int, pick=None, least: int = 2) -> tuple:
    """One tree, level by level, and the node at which every row ends.

    ``sums`` holds what is added up per row. A split is the one that raises
    the total of ``score`` over its two sides most, if both are ``allowed``
    and the node's last sum, its rows, is ``least`` or more. ``pick(nodes)``
    names the features that each node may use.
    """
    feature, cut, below, gain, totals = [-1], [0], [0], [0.0], [sums.sum(0)]
    at, active, slot, level = np.zeros(len(bins), np.int64), np.arange(len(bins)), np.zeros(len(bins), np.int64), [0]
    for _ in range(depth):
        count = len(level)
        choices = pick(count) if pick else np.tile(np.arange(bins.shape[1]), (count, 1))
        best, best_feature, best_cut = np.full(count, 1e-9), np.full(count, -1), np.zeros(count, np.int64)
        best_left = np.zeros((count, sums.shape[1]))
        own = np.array([totals[node] for node in level])
        for choice in choices.T:
            key = slot * BINS + bins[active, choice[slot]]
            parts = [np.bincount(key, sums[active, i], count * BINS).reshape(count, BINS) for i in range(sums.shape[1])]
            left = np.stack([p.cumsum(1)[:, :-1] for p in parts], -1)
            right = own[:, None] - left
            gains = np.where(allowed(left) & allowed(right), score(left) + score(right) - score(own)[:, None], -np.inf)
            where = gains.argmax(1)
            top = gains[np.arange(count), where]
            better = top > best
            best[better], best_feature[better], best_cut[better] = top[better], choice[better], where[better]
            best_left[better] = left[np.arange(count), where][better]
        split = np.flatnonzero((best_feature >= 0) & (own[:, -1] >= least))
        if not len(split):
            break
        child = np.full(count, -1)
        child[split] = len(feature) + 2 * np.arange(len(split))
        for i in split:
            node = level[i]
            feature[node], cut[node], below[node], gain[node] = best_feature[i], best_cut[i], child[i], best[i]
            totals += [best_left[i], own[i] - best_left[i]]
        new = 2 * len(split)
        feature += [-1] * new
        cut += [0] * new
        below += [0] * new
        gain += [0.0] * new
        going = child[slot] >= 0
        active, slot = active[going], slot[going]
        at[active] = child[slot] + (bins[active, best_feature[slot]] > best_cut[slot])
        slot = at[active] - child[split[0]]
        level = list(range(child[split[0]], child[split[0]] + new))
    return np.array(feature), np.array(cut), np.array(below), np.array(gain), np.array(totals), at


def _walk(bins: np.ndarray, feature: np.ndarray, cut: np.ndarray, below: np.ndarray) -> np.ndarray:
    at, each = np.zeros(len(bins), np.int64), np.arange(len(bins))
    while (inner := feature[at] >= 0).any():
        at = np.where(inner, below[at] + (bins[each, feature[at]] > cut[at]), at)
    return at


def _threshold(feature: np.ndarray, cut: np.ndarray, edges: list) -> np.ndarray:
    return np.array([edges[f][c] if f >= 0 else 0.0 for f, c in zip(feature, cut)])


def boost(train: Sample, valid: Sample | None, params: dict, positive_weight: float, rounds: int, patience: int) -> tuple:
    """Trees of a logistic boosting model, and its margins on ``valid``.

    Growing ends once the log loss on ``valid`` has not fallen for
    ``patience`` rounds; the trees up to the best round are kept.
    """
    rate, depth = float(params.get("learning_rate", 0.1)), int(params.get("max_depth", 6))
    alpha, ridge = float(params.get("reg_alpha", 0.0)), float(params.get("reg_lambda", 1.0))
    least = float(params.get("min_child_weight", 1.0))
    weight = np.where(train.labels == 1, positive_weight, 1.0)

    def shrunk(gradient: np.ndarray) -> np.ndarray:
        return np.sign(gradient) * np.maximum(np.abs(gradient) - alpha, 0)

    def score(s: np.ndarray) -> np.ndarray:
        return shrunk(s[..., 0]) ** 2 / np.maximum(s[..., 1] + ridge, 1e-12)

    def allowed(s: np.ndarray) -> np.ndarray:
        return (s[..., 1] >= least) & (s[..., 2] > 0)

    margin = np.zeros(len(train.labels))
    held = np.zeros(len(valid.labels)) if valid else None
    best, best_held, kept, trees = np.inf, held, 0, []
    for turn in range(rounds):
        p = 1 / (1 + np.exp(-margin))
        sums = np.stack([weight * (p - train.labels), weight * p * (1 - p), np.ones(len(p))], 1)
        feature, cut, below, gain, totals, at = grow(train.bins, sums, score, allowed, depth)
        value = -rate * shrunk(totals[:, 0]) / np.maximum(totals[:, 1] + ridge, 1e-12)
        trees.append((feature, _threshold(feature, cut, train.edges), below, np.where(feature < 0, value, 0.0), gain))
        margin = margin + value[at]
        if valid:
            held = held + value[_walk(valid.bins, feature, cut, below)]
            loss = np.mean(np.logaddexp(0, np.where(valid.labels == 1, -held, held))) if len(held) else 0.0
            if loss < best:
                best, best_held, kept = loss, held, turn + 1
            elif turn + 1 - kept >= patience:
                break
    return (trees[:kept], best_held) if valid else (trees, None)


def forest_trees(train: Sample, valid: Sample | None, params: dict, numbers: range, seed: int) -> tuple:
    """Some trees of a class-balanced forest, and the sum of their votes on ``valid``.

    Every tree draws its rows and features from a generator of its own number.
    """
    entropy = params.get("criterion", "gini") == "entropy"
    depth, leaf, least = int(params.get("max_depth", 10)), int(params.get("min_samples_leaf", 1)), int(params.get("min_samples_split", 2))
    n, ones = len(train.labels), max(int(train.labels.sum()), 1)
    weight = np.where(train.labels == 1, n / (2 * ones), n / (2 * max(n - ones, 1)))

    def score(s: np.ndarray) -> np.ndarray:
        a, b = s[..., 0], s[..., 1]
        if entropy:
            return sum(x * np.log(np.maximum(x, 1e-300)) for x in (a, b)) - (a + b) * np.log(np.maximum(a + b, 1e-300))
        return (a * a + b * b) / np.maximum(a + b, 1e-300)

    votes, trees = np.zeros(len(valid.labels)) if valid else None, []
    for number in numbers:
        draw = np.random.default_rng([seed, number])
        times = np.bincount(draw.integers(0, n, n), minlength=n) if n else np.zeros(0, int)
        rows = np.flatnonzero(times)
        mass = (weight * times)[rows]
        sums = np.stack([mass * (train.labels[rows] == 1), mass * (train.labels[rows] == 0), times[rows]], 1)
        width = max(1, int(np.sqrt(train.bins.shape[1])))

        def pick(nodes: int) -> np.ndarray:
            return np.argsort(draw.random((nodes, train.bins.shape[1])), axis=1)[:, :width]

        feature, cut, below, gain, totals, _ = grow(train.bins[rows], sums, score, lambda s: s[..., 2] >= leaf, depth, pick, least)
        value = totals[:, 0] / np.maximum(totals[:, 0] + totals[:, 1], 1e-300)
        trees.append((feature, _threshold(feature, cut, train.edges), below, np.where(feature < 0, value, 0.0), gain))
        if valid:
            votes += value[_walk(valid.bins, feature, cut, below)]
    return trees, votes


def fit_trees(spark: SparkSession, trials: list, train: Sample, valid: Sample | None, positive_weight: float = 27.5,
              rounds: int = 100, patience: int = 10, seed: int = 42) -> DataFrame:
    """(trial, tree, <nodes>, votes) of every (number, boosted, params) trial, all fitted at once.

    ``votes`` stands in one row per task: the margins or summed votes of its trees on ``valid``.
    """
    work = []
    for number, boosted, params in trials:
        count = 1 if boosted else int(params.get("n_estimators", 100))
        step = 1 if boosted else TREES_PER_TASK
        # Deep, long jobs first, so that none is left over at the end.
        work += [(-int(params.get("max_depth", 10)) * (50 if boosted else 1), number, boosted, params, range(a, min(a + step, count)))
                 for a in range(0, count, step)]
    work.sort(key=lambda w: w[0])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item in batch["id"].to_pylist():
                _, number, boosted, params, numbers = work[item]
                trees, votes = (boost(train, valid, params, positive_weight, rounds, patience) if boosted
                                else forest_trees(train, valid, params, numbers, seed))
                rows = [{"trial": number, "tree": numbers.start + i, **{n: c.tolist() for n, c in zip(NODE_COLUMNS, tree)},
                         "votes": votes.tolist() if votes is not None and i == 0 else None} for i, tree in enumerate(trees)]
                yield pa.RecordBatch.from_pylist(rows, kind)

    nodes = [("feature", pa.int32()), ("cut", pa.float64()), ("below", pa.int32()), ("value", pa.float64()), ("gain", pa.float64())]
    kind = pa.schema([("trial", pa.int32()), ("tree", pa.int32()), *((n, pa.list_(t)) for n, t in nodes), ("votes", pa.list_(pa.float64()))])
    return spark.range(0, len(work), 1, max(len(work), 1)).mapInArrow(fit, f"trial int, tree int, {NODES}, votes array<double>")


def held_out_scores(fitted: DataFrame, trials: list, labels: np.ndarray) -> DataFrame:
    """(trial, label, probability) of every held-out row under every trial, from the votes of its tasks."""
    shape = {number: None if boosted else int(params.get("n_estimators", 100)) for number, boosted, params in trials}

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, trial = np.zeros(len(labels)), None
        for batch in batches:
            for trial, votes in zip(batch["trial"].to_pylist(), batch["votes"]):
                total += votes.values.to_numpy()
        p = total / shape[trial] if shape[trial] else 1 / (1 + np.exp(-total))
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(p), trial), pa.int32()), pa.array(labels, pa.int32()), pa.array(p)],
                                         ["trial", "label", "probability"])

    return fitted.where("votes is not null").select("trial", "votes").groupBy("trial").applyInArrow(
        add, "trial int, label int, probability double")
