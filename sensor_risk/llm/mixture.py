"""Mix sources to target weights by Pareto order sampling of whole documents.

A source's target asks for a number of copies per document. The whole part
is taken of every document. The rest is a sample in which longer documents
have better chances, as they hold more connected text: documents are ranked by
random odds divided by their inclusion odds and taken in that order until the
source's words are reached. The ranking is cut with histograms, so no task
ever holds a source.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from sensor_risk.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
STEPS = 4096


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Targets of (source, source_size) rows: ``share`` of all sizes, split by weight.

    Weights go to the sources by code point, null last, and repeat. A target
    stops at ``most`` times its source's size; what it leaves is shared again
    by weight among the others until none is above. Each turn of this loop
    reads three totals.
    """
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    sources = stored(sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place + 1).cast("double")),
                     "sources")
    limit = F.col("source_size") * F.lit(float(most))
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    unit, full = 0.0, -1
    while True:
        capped = F.col("weight") * F.lit(unit) >= limit
        count, taken, free = sources.agg(F.count_if(capped), F.sum(F.when(capped, limit)),
                                         F.sum(F.when(~capped, F.col("weight")))).first()
        if count == full or not free:
            break
        full, unit = count, max(0.0, total - (taken or 0.0)) / free
    target = F.least(limit, F.col("weight") * F.lit(unit)) if free else limit
    return sources.select("source", "source_size", target.alias("target"))


def pareto_rank(draw: Column, inclusion: Column) -> Column:
    """Random odds over inclusion odds, mapped from (0, inf) into (0, 1)."""
    odds = draw / (1 - draw) * (1 - inclusion) / inclusion
    return F.when(inclusion > 0, odds / (1 + odds)).otherwise(F.lit(1.0))


def _chance_weight() -> Column:
    return F.sqrt(F.col("size") + 1.0)


def _inclusion() -> Column:
    """A document's chance of one more copy: in proportion to its weight, certain from one on."""
    return F.least(F.lit(1.0), F.col("unit") * _chance_weight())


def sized_documents(docs: DataFrame, seed: int, *keep: Column) -> DataFrame:
    """Documents as (keep.., doc_id, source, size, draw); those without an id draw by their text."""
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text", F.lit(seed))).otherwise(F.xxhash64("doc_id", F.lit(seed)))
    draw = (F.pmod(key, F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return docs.select(*keep, "doc_id", "source", word_count("text").alias("size"), draw.alias("draw"))


def chance_units(sized: DataFrame, wanted: DataFrame) -> DataFrame:
    """(source, unit): the factor at which the chances of a source's documents add up to its ``wanted`` words.

    Documents are summed up by size first. Going down from the longest, those
    whose chance would exceed one are certain; the others share what is left.
    """
    sizes = sized.groupBy("source", "size").agg((F.count("*") * F.col("size")).alias("words"))
    longer = Window.partitionBy("source").orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.partitionBy("source").orderBy("size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shared = (sizes.withColumn("certain_words", F.coalesce(F.sum("words").over(longer), F.lit(0)))
              .withColumn("mass", F.sum(F.col("words") * _chance_weight()).over(rest)))
    wanted = wanted.withColumnRenamed("source", "s")
    unit = F.greatest(F.lit(0.0), F.try_divide(F.col("wanted") - F.col("certain_words"), F.col("mass")))
    return (shared.join(wanted, F.col("source").eqNullSafe(F.col("s"))).withColumn("unit", unit)
            .where(F.col("unit") * _chance_weight() <= 1).groupBy(F.col("source").alias("s")).agg(F.max_by("unit", "size").alias("unit")))


def _copies() -> Column:
    """Copies that the target asks for: the whole part is certain, the rest is the chance of one more."""
    return F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))


def mixing_rules(sized: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """One row per source: its size, target, certain copies, and the last place in the order that gets one more.

    ``sized`` is a stored table of ``sized_documents``; it is read several times.
    """
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    wanted = F.col("target") - F.col("certain") * F.col("source_size")
    whole = stored(targets.withColumn("certain", F.floor(_copies()).cast("int")), "whole-copies")
    units = chance_units(sized, whole.select("source", wanted.alias("wanted")))
    rules = stored(whole.join(units, F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
                   .withColumn("unit", F.coalesce("unit", F.lit(0.0))), "targets")
    ranked = (_with_rules(sized, rules).withColumn("rank", pareto_rank(F.col("draw"), _inclusion()))
              .withColumn("step", F.floor(F.col("rank") * STEPS)))

    # Words before each step of the order; the step in which the wanted words are reached is looked at row by row.
    earlier = Window.partitionBy("source").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    steps = (ranked.groupBy("source", "step").agg(F.sum("size").alias("words"), F.first(wanted).alias("wanted"))
             .withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0))))
    last = stored(steps.where("before <= wanted").groupBy("source")
                  .agg(F.max_by(F.struct("step", "before", "wanted"), "step").alias("last")), "steps")
    key = F.struct("rank", "doc_id", "size")
    rows = (ranked.select("source", "step", "rank", "doc_id", "size").alias("r")
            .join(last.alias("l"), F.col("r.source").eqNullSafe(F.col("l.source"))
                  & (F.col("r.step") == F.col("l.last.step"))).select("r.*", "last"))
    so_far = Window.partitionBy("source").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    cut = (rows.withColumn("before", F.col("last.before") + F.coalesce(F.sum("size").over(so_far), F.lit(0)))
           # A document belongs to the sample if the total is nearer to the target with it.
           .where(F.col("before") + F.col("size") / 2 <= F.col("last.wanted"))
           .groupBy("source").agg(F.max(key).alias("cut")))
    ends = last.join(cut.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")), "left").select(
        F.col("source").alias("s"), F.col("last.step").alias("last_step"), "cut")
    return stored(rules.join(ends, F.col("source").eqNullSafe(F.col("s")), "left").drop("s"), "rules")


def _with_rules(docs: DataFrame, rules: DataFrame) -> DataFrame:
    rules = rules.withColumnRenamed("source", "rule_source")
    return docs.join(rules, docs["source"].eqNullSafe(rules["rule_source"]), "left").drop("rule_source")


def with_copies(sized: DataFrame, rules: DataFrame) -> DataFrame:
    """Add source_size, target and ``copies``, the times each row of ``sized_documents`` is taken.

    The answer depends on the row and its source's rule only, so reruns agree
    and repeated rows are treated alike. Documents without words count as
    size 0 and have the smallest chance of their source.
    """
    rank = pareto_rank(F.col("draw"), _inclusion())
    step = F.floor(rank * STEPS)
    more = (step < F.col("last_step")) | ((step == F.col("last_step"))
                                          & (F.struct(rank.alias("rank"), "doc_id", "size") <= F.col("cut")))
    copies = F.col("certain") + F.when((F.col("unit") > 0) & more, 1).otherwise(0)
    return (_with_rules(sized, rules).withColumn("copies", copies)
            .drop("certain", "unit", "draw", "last_step", "cut"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
        seed: int = 1) -> DataFrame:
    """The mixture itself: every document's row as often as it is taken, columns unchanged."""
    rules = mixing_rules(stored(sized_documents(docs, seed), "sizes"), weights, share, most)
    row = sized_documents(docs, seed, F.struct("*").alias("row"))
    return (with_copies(row, rules).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))
