"""Clusters and product codes of vectors, against brute force in Python integers."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from sensor_risk.llm.clusters import clusters
from sensor_risk.llm.codes import codes


def best(row, entries):
    return min((sum((a - b) ** 2 for a, b in zip(row, e)), i) for i, e in enumerate(entries))


def settle(rows, entries, rounds):
    """Lloyd's rounds with floored means and ties to the smaller number."""
    for _ in range(rounds):
        groups = {}
        for row in rows:
            groups.setdefault(best(row, entries)[1], []).append(row)
        entries = [[sum(c) // len(groups[i]) for c in zip(*groups[i])] if i in groups else e for i, e in enumerate(entries)]
    return entries


def vectors(spark, size, count=150):
    """Made-up vectors around a few centres, with copies and every kind of unusable one."""
    draw = random.Random(size)
    centres = [[draw.gauss(0, 1) for _ in range(size)] for _ in range(5)]
    rows = [(i * 7 % 1000, [x + draw.gauss(0, 0.2) for x in draw.choice(centres)], draw.choice([1, 2, None])) for i in range(count)]
    rows += [(2000 + i, rows[3][1], 1) for i in range(20)] + [(2100, [0.0] * size, 1), (2101, [-0.00001] * size, 2)]
    odd = [(-9, None, 1), (-8, [math.nan] * size, 1), (-7, [None] * size, 1), (-6, [math.inf] * size, 1), (-5, [], 1), (-4, [1.0] * (size + 1), 1)]
    return rows, spark.createDataFrame([(a, b, c, "x") for a, b, c in rows + odd], "vec_id long, embedding array<float>, label int, code string")


def floors(rows, spark_rows, scale):
    stored = {r.vec_id: r.embedding for r in spark_rows.collect()}
    return {i: [math.floor(x * scale) for x in stored[i]] for i, *_ in rows}


def test_clusters_equal_brute_force(spark):
    rows, df = vectors(spark, 64)
    whole = floors(rows, df, 1024)
    start = sorted(whole, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:8]
    centroids = settle(list(whole.values()), [whole[i] for i in start], 10)
    want = {i: best(row, centroids) for i, row in whole.items()}
    got = {r.vec_id: r for r in clusters(df.repartition(4)).collect()}
    assert {i: (r.distance, r.cluster) for i, r in got.items()} == want
    total = sum(d for d, _ in want.values())
    for row in got.values():
        assert row.centroid == centroids[row.cluster] and row.inertia == total
        assert row.cluster_inertia == sum(d for d, c in want.values() if c == row.cluster)


@pytest.mark.parametrize("count", [150, 5])
def test_codes_equal_brute_force(spark, count):
    rows, df = vectors(spark, 16, count)
    if count == 5:
        rows = rows[:5]
        df = df.where(df.vec_id.isin([r[0] for r in rows]))
    whole = floors(rows, df, 4096)
    books = []
    for part in range(0, 16, 2):
        own = [row[part:part + 2] for row in whole.values()]
        books.append(settle(own, [whole[i][part:part + 2] for i in sorted(whole)[:16]], 6))
    found, got_books = codes(df.repartition(4))
    assert got_books.tolist() == books
    want = {i: [best(row[2 * p:2 * p + 2], book) for p, book in enumerate(books)] for i, row in whole.items()}
    assert {r.vec_id: (r.code, r.error) for r in found.collect()} == {i: ([c for _, c in w], sum(d for d, _ in w)) for i, w in want.items()}


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert clusters(empty).collect() == []
    found, books = codes(empty)
    assert found.collect() == [] and books.size == 0
