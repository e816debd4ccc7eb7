"""Tracked runs and registered model versions: leaderboards, best trials,
the serving model and the promotion decision."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def leaderboard(runs: DataFrame, experiment_id: str = "1", k: int = 5) -> DataFrame:
    """Top ``k`` active runs by test recall (ties by run_id), with their rank.

    Planned as a top-k; only the k kept rows are ranked.
    """
    active = runs.where((F.col("experiment_id") == experiment_id) & (F.col("lifecycle_stage") == "active")
                        & F.col("test_recall").isNotNull())
    top = active.orderBy(F.desc("test_recall"), F.asc("run_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("test_recall"), F.asc("run_id"))).cast("int")
    return top.select(rank.alias("rank"), "run_id", "model_family", "test_recall")


def best_trials(runs: DataFrame) -> DataFrame:
    """For each final refit run (nested = false), its best search trial.

    A trial belongs to the next final of its experiment and family in start
    order; the best has the highest test ROC AUC among finished trials,
    ties by earlier start, then run_id.
    """
    family = ["experiment_id", "model_family"]
    # From the newest run back, so that the frame only ever grows.
    newest_first = Window.partitionBy(*family).orderBy(
        F.desc("start_time"), F.desc(F.col("nested").cast("int")), F.desc("run_id"))
    following = newest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    final_id = F.when(~F.col("nested"), F.col("run_id"))
    owned = runs.withColumn("_final", F.last(final_id, ignorenulls=True).over(following))
    trials = owned.where(F.col("nested") & (F.col("status") == "FINISHED")
                         & F.col("test_roc_auc").isNotNull() & F.col("_final").isNotNull())
    pick = Window.partitionBy("_final").orderBy(F.desc("test_roc_auc"), F.asc("start_time"), F.asc("run_id"))
    best = (trials.withColumn("_rank", F.row_number().over(pick)).where(F.col("_rank") == 1)
            .select(F.col("_final").alias("final_run_id"), F.col("run_id").alias("trial_run_id"),
                    F.col("test_roc_auc").alias("trial_roc_auc"), "params"))
    finals = runs.where(~F.col("nested")).select(F.col("run_id").alias("final_run_id"), "model_family")
    return finals.join(best, "final_run_id", "left").select(
        "final_run_id", "model_family", "trial_run_id", "trial_roc_auc", "params")


def production_version(versions: DataFrame, name: str = "sensor-risk-model") -> DataFrame:
    """The newest Production version of exactly ``name`` (no row when none)."""
    prod = versions.where((F.col("name") == name) & (F.col("current_stage") == "Production"))
    return prod.orderBy(F.desc("version"), F.asc("run_id")).limit(1).select("name", "version", "run_id", "source")


def promotion_decision(recalls: DataFrame, versions: DataFrame, name: str) -> DataFrame:
    """Production only when the challenger's recall is strictly above the
    incumbent's (0 without one); equal or lower recall archives.

    ``recalls`` has one row with ``challenger_recall`` and ``incumbent_recall``
    measured on the same rows. The next version number and whether the name
    has a Production version are scalar subqueries on the registry.
    """
    named = versions.where(F.col("name") == name)
    version = named.select((F.coalesce(F.max("version"), F.lit(0)) + 1).cast("int")).scalar()
    has_incumbent = named.where(F.col("current_stage") == "Production").select(F.count(F.lit(1))).scalar() > 0
    incumbent = F.when(has_incumbent, F.col("incumbent_recall"))
    stage = (F.when(F.col("challenger_recall") > F.coalesce(incumbent, F.lit(0.0)), F.lit("Production"))
             .otherwise(F.lit("Archived")))
    return recalls.select(F.lit(name).alias("name"), version.alias("version"), "challenger_recall",
                          incumbent.alias("incumbent_recall"), stage.alias("stage"))


def registry_after(versions: DataFrame, decision: DataFrame, run_id: str, source: str) -> DataFrame:
    """The registry with the new version appended; a promotion archives the
    former Production version of the name, a rejection changes nothing else."""
    promoted = decision.select(F.col("name").alias("_n"), (F.col("stage") == "Production").alias("_promote"))
    updated = versions.join(promoted, versions["name"] == promoted["_n"], "left")
    stage = F.when(F.coalesce(F.col("_promote"), F.lit(False)) & (F.col("current_stage") == "Production"),
                   F.lit("Archived")).otherwise(F.col("current_stage"))
    touched = F.coalesce(F.col("_promote"), F.lit(False)) & (F.col("current_stage") == "Production")
    old = updated.select(
        "name", "version", "run_id", "source", stage.alias("current_stage"), "creation_time",
        F.when(touched, F.current_timestamp()).otherwise(F.col("last_updated_time")).alias("last_updated_time"),
        "description")
    new = decision.select("name", "version", F.lit(run_id).alias("run_id"), F.lit(source).alias("source"),
                          F.col("stage").alias("current_stage"), F.current_timestamp().alias("creation_time"),
                          F.current_timestamp().alias("last_updated_time"),
                          F.lit(None).cast("string").alias("description"))
    return old.unionByName(new)
