"""Running sums along a sorted column, without a single-task global window.

A window ordered over a whole group runs in one task per group. For
histograms with many distinct values (ids, probabilities) that task would
hold the whole group. Instead the rows are dealt by ranges of (group, order
column), which Spark cuts from a sample of the data, so that each holds about
as many rows however the values are spread. Running sums are taken inside
each (group, range) window, totals of the ranges are summed in a small window
and the offsets are joined back. The table of offsets has at most ``partitions
+ groups`` rows, so the optimizer can broadcast it once it has measured it.

Rows must be unique on (group columns, order column), as they are after
aggregating by value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from sensor_risk.session import run_folder


def in_ranges(df: DataFrame, group_cols: list, order_col: str, name: str = "_bucket") -> DataFrame:
    """``df`` with the number of the range of (group, order) that each row lies in.

    The rows are written once, so every later step sees the same ranges.
    """
    path = run_folder(df.sparkSession, "ranges")
    dealt = df.repartitionByRange(*group_cols, order_col).withColumn(name, F.spark_partition_id())
    dealt.write.parquet(path)
    return df.sparkSession.read.schema(dealt.schema).parquet(path)


def running_sums(df: DataFrame, group_cols: list, order_col: str, sum_cols: list,
                 lag_cols: list | None = None) -> DataFrame:
    """Add, per group and in ascending ``order_col`` order:

    ``cum_<c>``   inclusive running sum of each column in ``sum_cols``;
    ``prev_<c>``  the previous row's value of each column in ``lag_cols``;
    ``prev_order`` and ``next_order``: neighbouring values of ``order_col``
    (null at the ends).
    """
    lag_cols = list(lag_cols or [])
    groups = list(group_cols)
    frame = df
    if not groups:
        frame = frame.withColumn("_grp", F.lit(0))
        groups = ["_grp"]

    b = in_ranges(frame, groups, order_col)
    part = groups + ["_bucket"]
    w_order = Window.partitionBy(*part).orderBy(order_col)
    w_run = w_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = b
    for c in sum_cols:
        local = local.withColumn(f"_loc_{c}", F.sum(c).over(w_run))
    for c in lag_cols:
        local = local.withColumn(f"_lag_{c}", F.lag(c).over(w_order))
    local = (local.withColumn("_lag_order", F.lag(order_col).over(w_order))
             .withColumn("_lead_order", F.lead(order_col).over(w_order)))

    aggs = [F.sum(c).alias(f"_tot_{c}") for c in sum_cols]
    aggs += [F.min(order_col).alias("_first"), F.max(order_col).alias("_last")]
    aggs += [F.max_by(c, order_col).alias(f"_last_{c}") for c in lag_cols]
    per_bucket = b.groupBy(*part).agg(*aggs)
    w_b = Window.partitionBy(*groups).orderBy("_bucket")
    w_before = w_b.rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket
    for c in sum_cols:
        offsets = offsets.withColumn(f"_off_{c}", F.coalesce(F.sum(f"_tot_{c}").over(w_before), F.lit(0)))
    for c in lag_cols:
        offsets = offsets.withColumn(f"_plast_{c}", F.lag(f"_last_{c}").over(w_b))
    offsets = (offsets.withColumn("_next_first", F.lead("_first").over(w_b))
               .withColumn("_prev_last", F.lag("_last").over(w_b)))
    keep = part + [f"_off_{c}" for c in sum_cols] + [f"_plast_{c}" for c in lag_cols] + [
        "_next_first", "_prev_last"]
    offsets = offsets.select(*keep)

    out = local.join(offsets, part)
    for c in sum_cols:
        out = out.withColumn(f"cum_{c}", F.col(f"_loc_{c}") + F.col(f"_off_{c}"))
    first_in_bucket = F.col("_lag_order").isNull()
    for c in lag_cols:
        out = out.withColumn(f"prev_{c}", F.when(first_in_bucket, F.col(f"_plast_{c}"))
                             .otherwise(F.col(f"_lag_{c}")))
    out = (out.withColumn("prev_order", F.coalesce(F.col("_lag_order"), F.col("_prev_last")))
           .withColumn("next_order", F.coalesce(F.col("_lead_order"), F.col("_next_first"))))
    drop = [c for c in out.columns if c.startswith("_") and c not in df.columns]
    return out.drop(*drop)
