"""Exact nearest entries among integer vectors, with lower bounds from fixed pivots."""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

# Squared distances of up to 64 components within this fit a long.
LARGEST = 1 << 28
# Far above the rounding errors of the bounds, far below what they tell apart.
SLACK = 1e-12


def whole_vectors(vectors: DataFrame, scale: int, *others: Column) -> DataFrame:
    """``others`` and ``whole``: floor(scale * component) of every vector without null, NaN or infinite components."""
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return vectors.where(F.col("embedding").isNotNull() & ~odd).select(*others, whole.alias("whole"))


def matrix(lists: pa.Array, kind=np.int64) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(lists), -1)


def checked(rows: np.ndarray) -> np.ndarray:
    if ((rows > LARGEST) | (rows < -LARGEST)).any():
        raise ValueError(f"scaled vector components must lie within {LARGEST}")
    return rows


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of the rows of ``a`` from those of ``b``, as exact integers."""
    return np.stack([((a - row) ** 2).sum(1) for row in b], 1)


def spread_pivots(entries: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` different entries that lie far apart, the first entry first."""
    chosen = [0]
    while len(chosen) < most:
        away = squares(entries, entries[chosen]).min(1)
        if not away.max():
            break
        chosen.append(int(away.argmax()))
    return entries[chosen]


def nearest(rows: np.ndarray, entries: np.ndarray, bounds: np.ndarray) -> tuple:
    """Number and squared distance of every row's nearest entry; the smaller number wins a tie.

    ``bounds`` never exceed the squared distances. Entries are evaluated in
    the order of their bounds, and only while a bound does not rule them out.
    """
    order = np.argsort(bounds, axis=1)
    best = np.full(len(rows), np.iinfo(np.int64).max)
    number = np.full(len(rows), len(entries))
    active = np.arange(len(rows))
    for turn in range(len(entries)):
        entry = order[active, turn]
        near = bounds[active, entry] <= best[active]
        active, entry = active[near], entry[near]
        if not len(active):
            break
        found = ((rows[active] - entries[entry]) ** 2).sum(1)
        better = (found < best[active]) | ((found == best[active]) & (entry < number[active]))
        best[active[better]], number[active[better]] = found[better], entry[better]
    return number, best


def sums(number: np.ndarray, rows: np.ndarray, count: int) -> tuple:
    """Rows per entry, and their sum."""
    total = np.zeros((count, rows.shape[1]), np.int64)
    np.add.at(total, number, rows)
    return np.bincount(number, minlength=count), total


def moved(entries: np.ndarray, totals: DataFrame) -> np.ndarray:
    """The entries at the floored means of ``totals`` (entry, count, total); entries without rows stay.

    One row per entry reaches the driver.
    """
    width = entries.shape[1]
    rows = totals.groupBy("entry").agg(F.sum("count").alias("count"), *[F.sum(F.col("total")[i]).alias(f"t{i}") for i in range(width)])
    out = entries.copy()
    for row in rows.collect():
        out[row["entry"]] = np.array(row[2:]) // row["count"]
    return out


def total_rows(batches: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """(entry, count, total) of one task from its (counts, totals) arrays."""
    counts = total = None
    for more_counts, more in batches:
        counts, total = (more_counts, more) if counts is None else (counts + more_counts, total + more)
    if counts is not None:
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), pa.array(total[used].tolist(), pa.list_(pa.int64()))],
                                         ["entry", "count", "total"])


TOTALS = "entry long, count long, total array<long>"
