"""Profiling aggregations over the raw sensor table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql import types as T


def preview(df: DataFrame, key: str = "udi", n: int = 5) -> DataFrame:
    """First ``n`` rows by key, then every other column; nulls first, NaN last.

    Planned as a top-k (no full sort of the table).
    """
    others = [c for c in df.columns if c != key]
    order = [F.col(key).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in others]
    return df.orderBy(*order).limit(n)


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"))


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column (null, or NaN for floating columns), in one pass."""
    aggs = []
    for field in df.schema.fields:
        c = F.col(field.name)
        missing = c.isNull()
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).cast("bigint").alias(field.name))
    wide = df.agg(*aggs)
    return wide.unpivot([], [f.name for f in df.schema.fields], "column_name", "missing")


def column_types(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Name, 1-based position and SQL type name of every column."""
    rows = [(f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "column_name string, position int, data_type string")


def value_counts(df: DataFrame, col: str = "machine_failure") -> DataFrame:
    """Rows per distinct non-null value, largest first, ties by value text."""
    counts = (df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_v")).count()
              .select(F.col("_v").cast("string").alias("value"), F.col("count")))
    return counts.orderBy(F.desc("count"), F.asc("value"))


def class_weights(df: DataFrame, label: str = "Machine_failure",
                  positive_weight: float = 27.5) -> DataFrame:
    """Balanced weight N / (2 n) per class and the fixed boosting weight."""
    counts = df.groupBy(F.col(label).cast("int").alias("label")).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(
        "label", "n",
        (total / (F.lit(2.0) * F.col("n"))).alias("balanced_weight"),
        F.when(F.col("label") == 1, F.lit(float(positive_weight))).otherwise(F.lit(1.0))
        .alias("boosting_weight"),
    )


def with_balanced_weight(df: DataFrame, label: str = "Machine_failure",
                         out: str = "weight") -> DataFrame:
    """Attach the balanced class weight to every row.

    The per-class counts are a two-row aggregate, broadcast to the rows.
    """
    weights = class_weights(df, label).select(F.col("label").alias("_lbl"),
                                              F.col("balanced_weight").alias(out))
    return (df.join(F.broadcast(weights), F.col(label).cast("int") == F.col("_lbl"), "left")
            .drop("_lbl"))
