"""Chat formatting by prefix-target expansion.

Every assistant turn becomes a training example: all turns before it are
context and only the reply is trainable. A conversation is formatted once;
an example refers to its context as the formatted text up to its reply, so
the output grows with the conversation and not with its square.
"""

from __future__ import annotations

import hashlib
from typing import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

# [TURN]role[/TURN]text</s>. Inside roles and texts a backslash follows every
# "<" and "[" and doubles itself, so no control string can occur there.
OPEN, MIDDLE, CLOSE = "[TURN]", "[/TURN]", "</s>"


def escaped(text: Column) -> Column:
    for plain, safe in (("\\", "\\\\"), ("<", "<\\"), ("[", "[\\")):
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescape(text: str) -> str:
    return text.replace("<\\", "<").replace("[\\", "[").replace("\\\\", "\\")


def format_turns(turns: DataFrame) -> DataFrame:
    """One row per (conv_id, turn, role, text) row, sorted by conversation and turn within partitions.

    ``formatted`` is the turn's part of the conversation and ``start`` its
    place there, which no two rows share; for an assistant turn ``loss_start``
    and ``loss_end`` span its reply in ``formatted``, else they are null. Null
    roles and texts are empty. Turns without a number come first; those of the
    same number are ordered by role, then text. Other columns are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit(OPEN), escaped(role), F.lit(MIDDLE))
    reply = role == "assistant"
    earlier = (Window.partitionBy("conv_id").orderBy("turn", "role", "text")
               .rowsBetween(Window.unboundedPreceding, -1))
    return (turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .withColumn("formatted", F.concat(head, escaped(F.col("text")), F.lit(CLOSE)))
            .select("conv_id", "turn", F.coalesce(F.sum(F.length("formatted")).over(earlier), F.lit(0)).alias("start"),
                    "formatted",
                    F.when(reply, F.length(head)).alias("loss_start"),
                    F.when(reply, F.length(head) + F.length(escaped(F.col("text")))).alias("loss_end")))


def examples(formatted: DataFrame) -> DataFrame:
    """One row per assistant turn: the conversation's text runs from 0 to ``target_end``,
    of which everything before ``target_start`` is context.
    """
    number = F.row_number().over(Window.partitionBy("conv_id").orderBy("start")) - 1
    return formatted.where("loss_start is not null").select(
        "conv_id", number.cast("long").alias("example"), (F.col("start") + F.col("loss_start")).alias("target_start"),
        (F.col("start") + F.col("loss_end")).alias("target_end"))


def example_texts(formatted: DataFrame) -> DataFrame:
    """Write the examples out in full: context and reply of each, both still escaped.

    The size is the square of a conversation's length; use it for
    conversations that fit a model's window.
    """
    own = formatted.where("loss_start is not null").select(
        "conv_id", F.col("turn").alias("target"), F.col("start").alias("own_start"),
        F.substring("formatted", F.lit(1), F.col("loss_start")).alias("head"),
        F.expr("substring(formatted, loss_start + 1, loss_end - loss_start)").alias("reply"))
    before = formatted.select(F.col("conv_id").alias("conv"), "start", "formatted")
    return (own.join(before, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("start") < F.col("own_start")), "left")
            .groupBy("conv_id", "own_start", "target", "head", "reply")
            .agg(F.array_sort(F.collect_list(F.struct("start", "formatted"))).alias("turns"))
            .select("conv_id", "target", F.concat(F.array_join("turns.formatted", ""), "head").alias("context"), "reply"))


SUMMARY = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long")
SUMMARY_ARROW = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                           ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def read_back(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations again and give digests of their turns and of their examples' targets.

    Turns stream through, so a conversation of any length takes little memory.
    """
    # Sorted by place, a target comes right after the turn that it lies in.
    both = formatted.select("conv_id", "start", "formatted", F.lit(None).cast("long").alias("end")).unionByName(
        examples(formatted).select("conv_id", F.col("target_start").alias("start"),
                                   F.lit(None).cast("string").alias("formatted"), F.col("target_end").alias("end")))
    target = F.lead(F.when(F.col("end").isNotNull(), F.struct("start", "end"))).over(
        Window.partitionBy("conv_id").orderBy("start"))
    turns = both.withColumn("target", target).where("formatted is not null").select(
        "conv_id", "formatted", (F.col("target.start") - F.col("start")).alias("target_start"),
        (F.col("target.end") - F.col("start")).alias("target_end"))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []

        def finish() -> None:
            done.append({"conv_id": current[0], "n_turns": current[1], "turns_sha256": current[2].hexdigest(),
                         "loss_chars": current[3], "loss_sha256": current[4].hexdigest(), "formatted_chars": current[5]})

        for batch in batches:
            for conv, text, start, end in zip(*(batch[c].to_pylist() for c in
                                                ("conv_id", "formatted", "target_start", "target_end"))):
                if current is None or conv != current[0]:
                    if current is not None:
                        finish()
                    current = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, _, body = text[len(OPEN):-len(CLOSE)].partition(MIDDLE)
                current[1] += 1
                current[2].update(f"{unescape(role)}\n{unescape(body)}\n".encode())
                if start is not None:
                    reply = unescape(text[start:end])
                    current[3] += len(reply)
                    current[4].update(reply.encode())
                current[5] += len(text)
            yield pa.RecordBatch.from_pylist(done, SUMMARY_ARROW)
            done = []
        if current is not None:
            finish()
            yield pa.RecordBatch.from_pylist(done, SUMMARY_ARROW)

    return turns.mapInArrow(summarise, SUMMARY)
