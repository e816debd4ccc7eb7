"""Product codes of vectors, with codebooks learned by pivot-filtered assignment.

A vector is cut into equal parts and each part replaced by the number of its
nearest codebook entry. The distances of all parts from a few fixed pivots are
stored once. The difference between a part's and an entry's distance from a
pivot bounds their own distance from below (LAESA), which orders the entries
and rules most of them out before any exact evaluation.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sensor_risk.llm import nearest as N
from sensor_risk.llm.storage import stored

PIVOTS = 4


def difference_bounds(cached: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Lower bounds of squared distances, from the parts' distances to the pivots; rounded down."""
    own = np.sqrt(N.squares(entries, pivots).astype(float))
    bounds = np.zeros((len(cached), len(entries)))
    for p in range(len(pivots)):
        one, two = cached[:, [p]], own[:, p]
        np.maximum(bounds, np.abs(one - two) - N.SLACK * (one + two), out=bounds)
    return bounds ** 2 * (1 - N.SLACK)


def codes(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple:
    """Codes of (vec_id, label, embedding) vectors, and the codebooks they refer to.

    Gives a DataFrame (vec_id, label, code array<int>, error) and an array
    [part, entry, component]. Components become floor(scale * x); the
    codebooks start with the vectors of the smallest ids. Left out are vectors
    that are null or hold a null, NaN or infinity, and those of another length
    than the first vector that can be cut into ``parts``. With no vector left,
    the codebooks are empty; fewer than ``entries`` vectors give fewer entries.
    """
    whole = N.whole_vectors(vectors, scale, F.col("vec_id").cast("long").alias("vec_id"), F.col("label"))
    sized = whole.where((F.size("whole") > 0) & (F.size("whole") % parts == 0))
    smallest = [F.col("vec_id").asc_nulls_last(), F.col("whole")]
    head = sized.orderBy(*smallest).select(F.size("whole").alias("size")).first()
    if head is None:
        return sized.select("vec_id", "label", F.col("whole").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64)
    whole = sized.where(F.size("whole") == head["size"])
    start = np.array([r["whole"] for r in whole.orderBy(*smallest).limit(entries).collect()], np.int64)
    books = np.stack(np.split(start, parts, axis=1))
    pivots = [N.spread_pivots(book, PIVOTS) for book in books]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = np.split(N.checked(N.matrix(batch["whole"])), parts, axis=1)
            away = np.sqrt(np.hstack([N.squares(part, pivot) for part, pivot in zip(cut, pivots)]).astype(float))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("vec_id", "label", "whole")), pa.array(away.tolist(), pa.list_(pa.float64()))],
                                             ["vec_id", "label", "whole", "away"])

    kind = whole.schema["label"].dataType.simpleString()
    rows = stored(whole.mapInArrow(measure, f"vec_id long, label {kind}, whole array<long>, away array<double>"), "pivot-distances")
    ends = np.cumsum([len(pivot) for pivot in pivots])[:-1]

    def assigned(batch: pa.RecordBatch, books: np.ndarray) -> list:
        cut = np.split(N.matrix(batch["whole"]), parts, axis=1)
        away = np.split(N.matrix(batch["away"], float), ends, axis=1)
        return [(part, *N.nearest(part, book, difference_bounds(known, book, pivot)))
                for part, known, book, pivot in zip(cut, away, books, pivots)]

    def totals(books: np.ndarray) -> DataFrame:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            def both() -> Iterator[tuple]:
                for batch in batches:
                    if len(batch):
                        found = [N.sums(number, part, books.shape[1]) for part, number, _ in assigned(batch, books)]
                        yield np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

            return N.total_rows(both())

        return rows.select("whole", "away").mapInArrow(add, N.TOTALS)

    for _ in range(rounds):
        books = N.moved(books.reshape(-1, books.shape[2]), totals(books)).reshape(books.shape)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = assigned(batch, books)
                code = np.stack([number for _, number, _ in found], 1)
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], pa.array(code.tolist(), pa.list_(pa.int32())),
                                                  pa.array(sum(distance for *_, distance in found))], ["vec_id", "label", "code", "error"])

    return stored(rows.mapInArrow(encode, f"vec_id long, label {kind}, code array<int>, error long"), "codes"), books
