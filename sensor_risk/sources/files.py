"""File sources and sinks for sensor tables: Parquet and CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sensor_risk.session import run_folder

# CSV options that keep values exact: white space is data, timestamps keep
# microseconds and an empty string stays distinct from null.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "nanValue": "NaN",
    "escape": '"',
}
# A null is written as nothing and an empty text as a pair of quotes. For
# reading, nulls get a name that no text has, or both would look alike. A
# quoted text may run over several lines.
WRITE_OPTIONS = {**CSV_OPTIONS, "nullValue": "", "emptyValue": '""'}
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\x00null", "emptyValue": "", "multiLine": "true"}


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """CSV with a header; an explicit schema unless none is given (then inferred)."""
    reader = spark.read.options(**READ_OPTIONS)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", "true").csv(path)


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_sensor_file(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Pick the reader by suffix (.csv or .parquet); anything else is an error."""
    lowered = path.rstrip("/").lower()
    if lowered.endswith(".csv"):
        return read_csv(spark, path, schema)
    if lowered.endswith(".parquet"):
        return read_parquet(spark, path, schema)
    raise ValueError(f"unsupported file type for {path!r}: expected .csv or .parquet")


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace the output of an earlier run."""
    df.write.mode("overwrite").parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header and no index column, replacing an earlier run."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder that all executors share and read back, for steps that use it more than once."""
    path = run_folder(df.sparkSession, name)
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
