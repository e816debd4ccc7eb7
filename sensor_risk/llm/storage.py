"""Intermediate tables and totals shared by the corpus operators."""

from __future__ import annotations

import os
import weakref
import zlib
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sensor_risk.session import run_folder


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_written: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def stored(df: DataFrame, name: str, codec: str = "zstd") -> DataFrame:
    """Write ``df`` to the folder all executors share and read it back.

    This cuts the lineage, so a later step never repeats the work and a lost
    executor costs only the tasks that were running on it. What the step
    shuffled is deleted as soon as the table is written.
    """
    path = os.path.join(run_folder(df.sparkSession, name), "table")
    conf = df.sparkSession.conf
    before = conf.get(CLEANUP)
    conf.set(CLEANUP, "true")
    try:
        df.write.option("compression", codec).parquet(path)
    finally:
        conf.set(CLEANUP, before)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _written[table] = path
    return table


def drop(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` gave in this process, once no later step reads them."""
    for table in tables:
        spark = table.sparkSession
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_written.pop(table))
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


BLOCK = 1 << 14


def counter_blocks(counts: np.ndarray) -> pa.RecordBatch:
    """A fixed-size array of counters as (block, counters) rows, to be added up by Spark."""
    parts = counts.astype(np.int64).reshape(-1, BLOCK)
    return pa.RecordBatch.from_arrays(
        [pa.array(range(len(parts)), pa.int32()), pa.array([zlib.compress(p.tobytes(), 1) for p in parts], pa.binary())],
        ["block", "counters"])


def sum_blocks(blocks: DataFrame, size: int) -> np.ndarray:
    """Add the counters of all tasks block by block; ``size`` values reach the driver."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, block = np.zeros(BLOCK, np.int64), None
        for batch in batches:
            for number, counters in zip(batch["block"], batch["counters"]):
                block = number.as_py()
                total += np.frombuffer(zlib.decompress(counters.as_py()), np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array([block], pa.int32()), pa.array([zlib.compress(total.tobytes(), 1)], pa.binary())], ["block", "counters"])

    out = np.zeros(size, np.int64)
    for row in blocks.groupBy("block").applyInArrow(add, "block int, counters binary").collect():
        out[row["block"] * BLOCK:(row["block"] + 1) * BLOCK] = np.frombuffer(zlib.decompress(row["counters"]), np.int64)
    return out


def id_remainder(column: str, divisor: int):
    """crc32 of an id's decimal text modulo ``divisor``: a split that never depends on the machine."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor
