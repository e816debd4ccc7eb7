"""Read the project tables from a data folder with their explicit schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sensor_risk.schemas import TABLES
from sensor_risk.session import ensure_utc


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table; filters and projections reach the scan."""
    ensure_utc(spark)
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def stream_source_path(path: str) -> str:
    """The file stream source reads folders; a single file becomes a glob matching only it."""
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one table's files (new files are picked up)."""
    ensure_utc(spark)
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(table_path(data_dir, name)))
