"""Evaluation of scored rows ``(label, probability)``.

Every operator takes optional ``by`` columns so one pass evaluates many
models or runs. Threshold metrics share one aggregate; ranking metrics use
a per-score histogram and running sums by ranges, so no task ever holds a
whole scored set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from sensor_risk.functions.columns import above_threshold
from sensor_risk.operators.ordered import running_sums


def _by(by) -> list:
    return list(by or [])


def confusion_counts(scored: DataFrame, by=None, label: str = "label",
                     prob: str = "probability", threshold: float = 0.5) -> DataFrame:
    """tn, fp, fn, tp and n per group, from one aggregate."""
    pred = above_threshold(F.col(prob), threshold)
    y = F.col(label)
    return scored.groupBy(*_by(by)).agg(
        F.count_if((y == 0) & (pred == 0)).cast("bigint").alias("tn"),
        F.count_if((y == 0) & (pred == 1)).cast("bigint").alias("fp"),
        F.count_if((y == 1) & (pred == 0)).cast("bigint").alias("fn"),
        F.count_if((y == 1) & (pred == 1)).cast("bigint").alias("tp"),
        F.count(F.lit(1)).cast("bigint").alias("n"),
    )


def _ratio(num: Column, den: Column, undefined=0.0) -> Column:
    value = F.try_divide(num.cast("double"), den.cast("double"))
    return F.coalesce(value, F.lit(undefined)) if undefined is not None else value


def recall_col() -> Column:
    return _ratio(F.col("tp"), F.col("tp") + F.col("fn"))


def f1_col() -> Column:
    return _ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn"))


def accuracy_col(undefined=0.0) -> Column:
    return _ratio(F.col("tp") + F.col("tn"), F.col("n"), undefined)


def confusion_matrix(scored: DataFrame, by=None, **kw) -> DataFrame:
    """Four rows per group: actual x predicted, 'Normal' / 'Fail', zeros kept."""
    counts = confusion_counts(scored, by, **kw)
    stacked = F.expr("stack(4, 'Normal', 'Normal', tn, 'Normal', 'Fail', fp, "
                     "'Fail', 'Normal', fn, 'Fail', 'Fail', tp) as (actual, predicted, count)")
    return counts.select(*_by(by), stacked)


def recall(scored: DataFrame, by=None, **kw) -> DataFrame:
    return confusion_counts(scored, by, **kw).select(*_by(by), recall_col().alias("recall"))


def f1(scored: DataFrame, by=None, **kw) -> DataFrame:
    return confusion_counts(scored, by, **kw).select(*_by(by), f1_col().alias("f1"))


def accuracy(scored: DataFrame, by=None, **kw) -> DataFrame:
    """(tp + tn) / n; null for an empty group set."""
    counts = confusion_counts(scored, by, **kw)
    return counts.select(*_by(by), accuracy_col(None).alias("accuracy"))


def hard_label_auc(scored: DataFrame, by=None, **kw) -> DataFrame:
    """ROC area of the 0/1 prediction: (tpr + tnr) / 2; null if a class is absent."""
    counts = confusion_counts(scored, by, **kw)
    tpr = _ratio(F.col("tp"), F.col("tp") + F.col("fn"), None)
    tnr = _ratio(F.col("tn"), F.col("tn") + F.col("fp"), None)
    return counts.select(*_by(by), ((tpr + tnr) / 2).alias("auc"))


def score_histogram(scored: DataFrame, by=None, label: str = "label",
                    prob: str = "probability") -> DataFrame:
    """Positives and negatives per distinct score (partial aggregation map-side)."""
    y = F.col(label)
    return (scored.where(y.isNotNull() & F.col(prob).isNotNull())
            .groupBy(*_by(by), F.col(prob).alias("score"))
            .agg(F.count_if(y == 1).cast("bigint").alias("pos"),
                 F.count_if(y == 0).cast("bigint").alias("neg")))


def _with_totals(hist: DataFrame, by) -> DataFrame:
    by = _by(by)
    totals = hist.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    if not by:
        return hist.withColumn("_k", F.lit(0)).join(totals.withColumn("_k", F.lit(0)), "_k").drop("_k")
    return hist.join(totals, by)


def roc_auc(scored: DataFrame, by=None, label: str = "label", prob: str = "probability") -> DataFrame:
    """Exact ROC area: share of (positive, negative) pairs ranked right, ties half."""
    by = _by(by)
    hist = score_histogram(scored, by, label, prob)
    run = _with_totals(running_sums(hist, by, "score", ["pos"]), by)
    # negatives at score s beat positives above s and tie with positives at s
    wins = F.col("neg") * (F.col("P") - F.col("cum_pos") + F.col("pos") * 0.5)
    out = run.groupBy(*by).agg(F.sum(wins).alias("_w"), F.first("P").alias("P"), F.first("N").alias("N"))
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0),
                 F.col("_w") / (F.col("P").cast("double") * F.col("N").cast("double")))
    return out.select(*by, auc.alias("roc_auc"))


def roc_curve(scored: DataFrame, by=None, label: str = "label", prob: str = "probability") -> DataFrame:
    """(threshold, fpr, tpr) per distinct score, descending, from (inf, 0, 0).

    An interior point is dropped when the counts rising into it equal those
    rising out of it (collinear); the extreme points are kept.
    """
    by = _by(by)
    hist = score_histogram(scored, by, label, prob)
    run = running_sums(hist, by, "score", ["pos", "neg"], lag_cols=["pos", "neg"])
    run = _with_totals(run, by).where((F.col("P") > 0) & (F.col("N") > 0))
    tp = F.col("P") - F.col("cum_pos") + F.col("pos")
    fp = F.col("N") - F.col("cum_neg") + F.col("neg")
    interior = F.col("prev_order").isNotNull() & F.col("next_order").isNotNull()
    collinear = interior & (F.col("pos") == F.col("prev_pos")) & (F.col("neg") == F.col("prev_neg"))
    points = run.where(~collinear).select(
        *by, F.col("score").cast("double").alias("threshold"),
        (fp / F.col("N")).alias("fpr"), (tp / F.col("P")).alias("tpr"))
    origin = (run.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 0)
              .select(*by, F.lit(float("inf")).alias("threshold"),
                      F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")))
    return points.unionByName(origin)


def curve_auc(curve: DataFrame, by=None) -> DataFrame:
    """Trapezoid area over ROC points ordered by (fpr, tpr)."""
    by = _by(by)
    keyed = curve.withColumn("_key", F.col("fpr") + F.col("tpr")).withColumnRenamed("_key", "curve_pos")
    run = running_sums(keyed, by, "curve_pos", [], lag_cols=["fpr", "tpr"])
    area = (F.col("fpr") - F.col("prev_fpr")) * (F.col("tpr") + F.col("prev_tpr")) / 2
    return run.groupBy(*by).agg(F.coalesce(F.sum(area), F.lit(0.0)).alias("auc"))


def approx_roc_auc(scored: DataFrame, by=None, label: str = "label", prob: str = "probability",
                   resolution: float = 1e-3) -> DataFrame:
    """ROC area over scores binned on the logit scale (bins of ``resolution``).

    The histogram is bounded by the logit range over the resolution, not by
    the data size; only pairs in the same bin are counted as ties.
    """
    by = _by(by)
    p = F.least(F.greatest(F.col(prob), F.lit(1e-15)), F.lit(1 - 1e-15))
    binned = scored.withColumn("_bin", F.floor(F.log(p / (F.lit(1.0) - p)) / F.lit(resolution)))
    auc = roc_auc(binned, by, label, "_bin")
    bins = binned.groupBy(*by).agg(F.count_distinct("_bin").cast("bigint").alias("bins"))
    joined = auc.join(bins, by) if by else auc.withColumn("_k", F.lit(0)).join(
        bins.withColumn("_k", F.lit(0)), "_k").drop("_k")
    return joined.select(*by, F.col("roc_auc").alias("roc_auc_approx"), "bins")


def evaluation_table(scored: DataFrame, by, **kw) -> DataFrame:
    """Counts, recall, F1, accuracy and ROC AUC per group, in one result."""
    by = _by(by)
    keys = by or ["_all"]
    frame = scored if by else scored.withColumn("_all", F.lit(0))
    counts = confusion_counts(frame, keys, **kw).select(
        *keys, "tn", "fp", "fn", "tp", recall_col().alias("recall"), f1_col().alias("f1"),
        accuracy_col().alias("accuracy"))
    auc = roc_auc(frame, keys)
    out = counts.join(auc, keys, "left")
    return out if by else out.drop("_all")
