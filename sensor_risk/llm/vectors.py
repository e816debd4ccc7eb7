"""Near-duplicate vectors by a forest of random-projection trees with spill.

Each tree splits the vectors of a label again and again along random
directions. Vectors close to a split go to both sides, so two similar vectors
seldom part, and never in all trees. Vectors that meet in a leaf are compared
exactly; links are counted and joined without ever listing all pairs.
"""

from __future__ import annotations

import math
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from sensor_risk.llm.components import components
from sensor_risk.llm.storage import stored

TREES = 4
LEVELS = 24
LEAF = 512
CUTS = [i / 20 for i in range(2, 19)]
# Share of a node that may lie in the spill of a split; denser nodes are leaves.
MOST_SPILL = 0.4


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(lists), -1)


def unit_rows(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _usable(vector: str) -> Column:
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col("label").isNotNull() & F.col(vector).isNotNull() & ~odd & F.exists(vector, lambda x: x != 0)


def grow_forest(vectors: DataFrame, threshold: float, seed: int = 5) -> DataFrame:
    """(id, leaf) for distinct (id, label, embedding) vectors; a vector is in one leaf or more of every tree.

    The half width of the spill is that of a typical projected distance of two
    vectors at the threshold. Splits are chosen from quantiles of all vectors
    of a node: the one nearest to the middle that leaves few enough in the spill.
    """
    distance = math.sqrt(2 - 2 * threshold)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch["embedding"]])
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                ways = np.random.RandomState(seed).standard_normal((int(size), TREES * LEVELS))
                ways /= np.linalg.norm(ways, axis=0)
                # In units of the spill: one is a typical projected distance.
                places = unit_rows(_matrix(part["embedding"])) @ ways * (math.sqrt(size) / max(distance, 1e-9))
                for tree in range(TREES):
                    own = np.ascontiguousarray(places[:, tree * LEVELS:(tree + 1) * LEVELS]).ravel()
                    yield pa.RecordBatch.from_arrays(
                        [part["id"], pa.array([f"{tree}:{label}:{size}:" for label in part["label"].to_pylist()]),
                         pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1) * LEVELS, pa.int32()), pa.array(own))],
                        ["id", "node", "places"])

    rows = stored(vectors.select("id", "label", "embedding").mapInArrow(
        project, "id long, node string, places array<double>"), "projections")
    leaves = []
    for level in range(LEVELS):
        place = F.element_at("places", level + 1)
        nodes = rows.groupBy("node").agg(F.count("*").alias("count"), F.percentile_approx(place, CUTS, 1000).alias("cuts"))
        options = F.transform("cuts", lambda cut, i: F.struct(
            F.aggregate("cuts", F.lit(0.0), lambda n, other: n + F.when(F.abs(other - cut) <= 1, 1.0).otherwise(0.0)).alias("spill"),
            F.abs(i - len(CUTS) // 2).alias("uneven"), cut.alias("cut")))
        # The most even split that the spill allows; no split where all spill too much.
        allowed = F.filter(options, lambda o: o["spill"] <= MOST_SPILL * len(CUTS))
        best = F.array_min(F.transform(allowed, lambda o: F.struct(o["uneven"], o["spill"], o["cut"])))
        splits = (nodes.where(F.col("count") > LEAF).select(F.col("node").alias("parent"), best.alias("best"))
                  .where("best is not null").select("parent", F.col("best.cut").alias("cut")))
        at = stored(rows.join(splits, rows["node"] == splits["parent"], "left").drop("parent"), "level")
        leaves.append(at.where("cut is null").select("id", "node"))
        side = F.array_compact(F.array(F.when(place <= F.col("cut") + 0.5, F.lit("0")),
                                       F.when(place > F.col("cut") - 0.5, F.lit("1"))))
        rows = at.where("cut is not null").select("id", "places", "node", F.explode(side).alias("side")).select(
            "id", F.concat("node", "side").alias("node"), "places")
        if rows.isEmpty():
            break
    else:
        leaves.append(rows.select("id", "node"))
    found = leaves[0]
    for more in leaves[1:]:
        found = found.union(more)
    return found.select("id", F.xxhash64("node").alias("leaf"))


def _compare(table: pa.Table, threshold: float) -> pa.Table:
    """Links among the vectors of one leaf, or between two blocks of a large leaf.

    Gives each linked vector its number of links that no earlier common leaf
    has counted, and the smallest vector that these links reach in here.
    """
    table = table.sort_by("id").combine_chunks()
    ids, copies, block = (table[c].to_numpy() for c in ("id", "copies", "block"))
    rows = unit_rows(_matrix(table["embedding"].combine_chunks()))
    near = rows @ rows.T >= threshold
    np.fill_diagonal(near, False)
    if table["low"][0].as_py() != table["high"][0].as_py():
        near &= block[:, None] != block[None, :]
    leaf = table["leaf"][0].as_py()
    lists = table["leaves"].combine_chunks()
    other, owner = lists.flatten().to_numpy(), np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
    earlier, code = np.unique(other[other < leaf], return_inverse=True)
    member = np.zeros((len(ids), len(earlier)), np.float32)
    member[owner[other < leaf], code] = 1
    fresh = near & (member @ member.T == 0)
    reach = np.arange(len(ids))
    while True:
        step = np.minimum(reach, np.where(near, reach[None, :], len(ids)).min(1))
        if (step == reach).all():
            break
        reach = step
    linked = near.any(1)
    return pa.table({"a": ids[linked], "b": ids[reach[linked]], "links": (fresh @ copies)[linked]})


def near_duplicates(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every (vec_id, embedding, label) row.

    Two vectors link when their labels and lengths are equal and their cosine
    is at least ``threshold``. Null labels and vectors that are null, empty,
    zero or hold a null, NaN or infinity link with nothing. Equal vectors are
    compared as one and linked with each other; a leaf too dense to split is
    compared in blocks.
    """
    named = vectors.select("vec_id", "label", "embedding", _usable("embedding").alias("usable"),
                           F.xxhash64("label", "embedding").alias("h1"),
                           F.xxhash64("embedding", F.lit(1), "label").alias("h2"))
    groups = stored(named.where("usable").groupBy("h1", "h2").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.any_value("label").alias("label"),
        F.any_value("embedding").alias("embedding")), "vectors")
    leaves = stored(grow_forest(groups, threshold), "leaves")
    sizes = leaves.groupBy("leaf").agg(F.ceil(F.count("*") / (2 * LEAF)).alias("blocks"), F.count("*").alias("count")).where("count > 1")
    own = leaves.groupBy("id").agg(F.collect_set("leaf").alias("leaves"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    placed = (groups.select("id", "copies", "embedding").join(own, "id").withColumn("leaf", F.explode("leaves"))
              .join(sizes, "leaf").withColumn("block", block)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("leaf", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                      "block", "id", "copies", "embedding", "leaves"))

    def compare(table: pa.Table) -> pa.Table:
        return _compare(table, threshold)

    found = stored(placed.groupBy("leaf", "low", "high").applyInArrow(compare, "a long, b long, links long"), "found")
    near = components(found.select("a", "b"))
    links = found.groupBy("a").agg(F.sum("links").alias("links"))
    result = (groups.select("h1", "h2", "id", "copies").join(links, F.col("id") == F.col("a"), "left")
              .join(near, F.col("id") == F.col("node"), "left")
              .select("h1", "h2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
                      F.coalesce("component", "id").alias("component"), F.lit(True).alias("usable")))
    component = F.coalesce("component", "vec_id")
    return named.join(result, ["h1", "h2", "usable"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.cast("long").alias("component_id"), (F.col("vec_id") == component).alias("kept"))
