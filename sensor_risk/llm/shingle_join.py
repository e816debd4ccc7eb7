"""Exact similarity join of documents on their word shingles, by parts that similar sets have in common.

All shingles are dealt to a fixed number of parts by their hash. Two similar
sets differ in few shingles, and each difference spoils one part, so they
agree on some whole parts. A part that holds several shingles of a text is
rarely the same in texts that only share a passage; so few documents meet, in
a corpus of any size, and only those are compared.
"""

from __future__ import annotations

import functools
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from sensor_risk.llm.components import components
from sensor_risk.llm.storage import drop, stored
from sensor_risk.llm.words import LOWER, mixed, span_hashes, split_words, text_chunks, windows

SHINGLE_WORDS = 5
LEAST_PARTS = 64
MARKS = 1 << 27
KNOWN_SETS = 200_000


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's word shingles, A-Z in lower case.

    A text of fewer words is one shingle; a text without words has none.
    """
    for chunk in text_chunks(texts):
        data = LOWER[chunk.data]
        words = split_words(chunk)
        hashes = span_hashes(data, words.start, words.end)
        grams, at = windows(hashes, words.text, SHINGLE_WORDS)
        grams = mixed(grams)
        first = np.searchsorted(at, words.first)
        for row, (a, b) in enumerate(zip(first[:-1], first[1:])):
            begin, end = words.first[row:row + 2]
            if begin < end < begin + SHINGLE_WORDS:
                yield mixed(windows(hashes[begin:end], np.zeros(end - begin, np.int8), int(end - begin))[0], int(end - begin))
            else:
                yield np.unique(grams[a:b])


def set_id(members: np.ndarray) -> int:
    """A 64-bit name of the set; equal sets have equal names."""
    with np.errstate(over="ignore"):
        return int(mixed(np.array([mixed(members, 11).sum(dtype=np.uint64) + np.uint64(len(members))]))[0].view(np.int64))


@functools.cache
def _parts(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each of 2**bits parts of the hashes starts, but the first, and a random name of each."""
    numbers = np.arange(1 << bits, dtype=np.uint64)
    return numbers[1:] << np.uint64(64 - bits), mixed(numbers, bits)


def shared_parts(members: np.ndarray, percent: int) -> np.ndarray:
    """Names of whole parts of a sorted set, one of which every similar set names too.

    Sets of n members differ from similar ones in at most n * (1 / t - 1)
    members, so one part more than that is enough if all sets choose in the
    same order: parts with most members first, then by a hash. The number of
    parts grows in steps with the size; a set near the next step names parts of
    both.
    """
    differ = len(members) * (100 - percent) // percent
    sums = np.zeros(len(members) + 1, np.uint64)
    np.cumsum(members, out=sums[1:])
    names, bits = [], LEAST_PARTS.bit_length() - 1

    def holds(size: int) -> bool:
        # Enough parts have members then, even if all that may differ are spoiled.
        return size * (100 - percent) * 8 < percent * 7 << bits

    while not holds(len(members)):
        bits += 2
    while True:
        starts, salts = _parts(bits)
        ends = np.zeros(len(salts) + 1, np.int64)
        ends[1:-1], ends[-1] = np.searchsorted(members, starts), len(members)
        count = np.minimum(ends[1:] - ends[:-1], 63).astype(np.uint64)
        total = sums[ends]
        name = total[1:] - total[:-1] + salts
        order = (np.uint64(63) - count) << np.uint64(58) | name >> np.uint64(6)
        names.append(name[np.argpartition(order, differ)[:differ + 1]])
        if holds(len(members) * 100 // percent):
            return np.concatenate(names)
        bits += 2


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64), pa.int64())


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), _signed(np.concatenate([*values, np.zeros(0, np.uint64)])))


def _mark(column: str) -> Column:
    return F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(MARKS))


def _marked(chosen: DataFrame, column: str):
    """A test for arrays of marks: whether ``chosen`` has that number. A few others pass by chance.

    Choices reach the tasks as a bitmap of fixed size, so large rows need not be shuffled to select them.
    """
    words = chosen.select(_mark(column).alias("mark")).groupBy(F.shiftright("mark", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(mark & 63 as int))")).alias("bits")).toArrow()
    bitmap = np.zeros(MARKS // 64, np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    bitmap = chosen.sparkSession.sparkContext.broadcast(bitmap)

    def test(marks: pa.Array) -> pa.Array:
        at = marks.to_numpy()
        return pa.array((bitmap.value[at >> 6] >> (at & 63) & 1).astype(bool))

    return test


def sets_of(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """(set, members) of the documents whose doc_id is chosen, and a few others."""
    test = _marked(chosen, "doc_id")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [m for m in shingle_sets(batch.filter(test(batch["mark"]))["text"]) if len(m)]
            yield pa.RecordBatch.from_arrays([pa.array(map(set_id, sets), pa.int64()), _lists(sets)], ["set", "members"])

    return docs.select(_mark("doc_id").alias("mark"), "text").mapInArrow(read, "set long, members array<long>")


def only(sets: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``sets`` whose set is chosen, and a few others."""
    test = _marked(chosen, "set")

    @F.arrow_udf("boolean")
    def wanted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(test, batches)

    return sets.where(wanted(_mark("set")))


def _held_by_several(rows: DataFrame, owner: str, *more: Column) -> DataFrame:
    """The rows whose ``member`` more than one ``owner`` has, and ``more`` columns; rows are shuffled once."""
    same = Window.partitionBy("member")
    return (rows.select("*", F.min(owner).over(same).alias("least"), F.max(owner).over(same).alias("last"), *more)
            .where("least < last").drop("least", "last"))


def members_of_two_parts(sets: DataFrame) -> DataFrame:
    """(set, part, member, sets) for the members that sets of more than one part hold, with the number of those sets."""
    rows = sets.select("set", "part", F.explode("members").alias("member"))
    return _held_by_several(rows, "part", F.count("*").over(Window.partitionBy("member")).alias("sets"))


def pairs_between_parts(sets: DataFrame, percent: int) -> DataFrame:
    """(a, b) candidates among (set, part, size, members) rows: all similar pairs of different parts are there.

    Members that only one part has cannot be shared with another, so they
    come first in every set's order and the others follow, rare ones first.
    A set similar to one at least as large shares one of its first
    n - ceil(2 * t / (1 + t) * n) + 1 members with it. From their first shared
    member on, both must still have as many members as they need in common.
    Copies that were changed in different places have used that up by their own
    changes, so a large group of them gives few pairs or none.
    """
    ordered = (members_of_two_parts(sets).groupBy("set", "part")
               .agg(F.sort_array(F.collect_set(F.struct("sets", "member")))["member"].alias("common"))
               .join(sets.select("set", "size"), "set")
               .withColumn("most", F.size("common")).where(F.col("most") * 100 >= F.col("size") * percent))
    ordered = stored(ordered, "ordered")

    def first_members(name: str, share) -> DataFrame:
        count = F.col("most") - F.ceil(F.col("size") * share[0] / share[1]) + 1
        return ordered.where(count > 0).select(
            F.posexplode(F.slice("common", 1, count.cast("int"))).alias("at", "member"),
            *(F.col(c).alias(f"{name}_{c}") for c in ("set", "part", "size", "most"))
        ).withColumn(f"{name}_left", F.col(f"{name}_most") - F.col("at")).drop("at", f"{name}_most")

    small, large = first_members("a", (2 * percent, 100 + percent)), first_members("b", (percent, 100))
    enough = F.least("a_left", "b_left") * (100 + percent) >= (F.col("a_size") + F.col("b_size")) * percent
    pairs = small.join(large, "member").where((F.col("a_part") != F.col("b_part")) & (F.col("a_size") <= F.col("b_size")) & enough)
    pairs = stored(pairs.select(F.greatest("a_set", "b_set").alias("a"), F.least("a_set", "b_set").alias("b")).distinct(), "pairs")
    drop(ordered)
    return pairs


def similar_components(docs: DataFrame, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each (doc_id, text) row.

    Documents link when 100 * shared shingles >= ``percent`` * all shingles of
    both; a component is named after its smallest doc_id. A document without
    words links with nothing and is its own component. Rows of equal texts
    are in one component.

    Documents of equal sets are handled as one set. Each shared part of sets
    first offers one of its sets to all its others; sets that this does not
    bring together are then compared with one another, so that large groups of
    near copies cost about as many comparisons as they have documents and no
    link between two components is missed.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = set()
        for batch in batches:
            names, sizes, parts = [], [], []
            if len(known) > KNOWN_SETS:
                known.clear()
            for members in shingle_sets(batch["text"]):
                name = set_id(members) if len(members) else None
                # Copies met before in this task have named their parts already.
                parts.append(members[:0] if name is None or name in known else shared_parts(members, percent))
                known.add(name)
                names.append(name)
                sizes.append(len(members))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names, pa.int64()), pa.array(sizes, pa.int64()), _lists(parts)],
                ["doc_id", "set", "size", "parts"])

    named = stored(docs.select(F.col("doc_id").cast("long"), "text")
                   .mapInArrow(index, "doc_id long, set long, size long, parts array<long>"), "parts")
    indexed = stored(named.drop("parts"), "documents")
    rows = _held_by_several(named.select("set", F.explode("parts").alias("member")), "set")
    sizes = indexed.where("set is not null").groupBy("set").agg(F.first("size").alias("size"), F.min("doc_id").alias("doc_id"))
    shared = stored(rows.distinct().join(sizes, "set"), "shared")
    drop(named)
    # The head of a shared part is its set with the most shared parts: copies
    # that were changed in different places resemble their original most.
    degree = shared.groupBy("set").agg(F.count("*").alias("degree"))
    heads = shared.select("set", "member").join(degree, "set").groupBy("member").agg(
        F.max(F.struct("degree", "set"))["set"].alias("head"))
    headless, shared = shared, stored(shared.join(heads, "member"), "heads")
    drop(headless)
    sets = stored(sets_of(docs, shared.select("set", "doc_id").distinct()), "sets")

    def sized(left: str, right: str):
        return ((F.col(left) * 100 >= F.col(right) * percent) & (F.col(right) * 100 >= F.col(left) * percent))

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs that pass the exact comparison."""
        some = only(sets, pairs.select(F.col("a").alias("set")).union(pairs.select("b")))
        a, b = (some.select(F.col("set").alias(name), F.col("members").alias(f"{name}_members")) for name in "ab")
        common = F.size(F.array_intersect("a_members", "b_members"))
        both = F.size("a_members") + F.size("b_members") - common
        found = stored(pairs.join(a, "a").join(b, "b").where(common * 100 >= both * percent).select("a", "b"), "links")
        drop(pairs)
        return found

    head_size = shared.where("set = head").select("member", F.col("size").alias("head_size"))
    offers = shared.where("set <> head").join(head_size, "member").where(sized("size", "head_size"))
    links = linked(stored(offers.select(F.col("head").alias("a"), F.col("set").alias("b")).distinct(), "pairs"))
    near = components(links)

    part = F.coalesce("component", "set")
    members = stored(shared.join(near.withColumnRenamed("node", "set"), "set", "left")
                     .select("member", "head", "set", "size", part.alias("part")), "members")
    heads = members.where("set = head").select("member", F.col("part").alias("head_part"))
    others = members.where("set <> head").join(heads, "member")
    # Only where a set is apart from the head can two others still need a comparison.
    unsettled = others.groupBy("member").agg(
        F.min("part").alias("least"), F.max("part").alias("last"), F.max(F.col("part") != F.col("head_part")).alias("apart")
    ).where("apart and least < last").select("member")
    open_sets = stored(others.join(unsettled, "member").select("set", "size", "part").distinct(), "open")
    drop(shared, members)
    more = linked(pairs_between_parts(
        open_sets.join(only(sets, open_sets), "set").select("set", "part", "size", "members"), percent))
    drop(open_sets, sets)
    near = components(links.union(more))

    group = F.coalesce("component", "set")
    found = indexed.join(near.withColumnRenamed("node", "set"), "set", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), group.alias("group"))
    names = found.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("least"))
    return found.join(names, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Keep the row of the smallest doc_id of each component, columns unchanged.

    Rows are told apart by numbers of their own, so different texts of one
    doc_id all stay, and of near copies without a doc_id one does. A row
    without a doc_id stays only where no row of its component has one.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "rows")
    found = similar_components(rows.select(F.col("row").alias("doc_id"), F.col("doc.text").alias("text")), percent)
    first = F.min(F.struct(F.col("id").isNull(), "id", "row"))["row"]
    kept = (found.select(F.col("doc_id").alias("row"), "component_id")
            .join(rows.select("row", F.col("doc.doc_id").alias("id")), "row")
            .groupBy("component_id").agg(first.alias("row")))
    return rows.join(kept, "row", "left_semi").select("doc.*")
