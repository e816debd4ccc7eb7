"""Removal of byte strings that an earlier document holds already, by suffix arrays.

Strings of 50 bytes are dealt to bins by the least hash of the 16-byte grams in
them, so equal strings meet wherever they stand, and neighbours mostly go to
one bin as one piece of text. A bin sorts its pieces in shards of bounded
size, each with a suffix array of its own, and looks up the strings of one
shard in the others by binary search.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sensor_risk.llm.storage import stored
from sensor_risk.llm.suffixes import common_prefixes, suffix_array, words

GRAM = 16
BLOCK = 4 << 20        # bytes of text cut into pieces at a time
BIN = 16 << 20         # bytes of pieces that a bin is planned for
SHARD = 2 << 20        # bytes of pieces per suffix array
HEAVY = 200_000        # pieces of one gram from which on its strings are dealt one by one
SAMPLE = 64            # one document in so many is looked at to find such grams
PIECES = "bin long, text binary, pieces binary, known binary"
RUN = np.dtype([("doc", "<i8"), ("first", "<i8"), ("count", "<i4")])
PIECE = np.dtype([("doc", "<i8"), ("first", "<i8"), ("count", "<u2"), ("at", "<u2"), ("again", "u1")])


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    value = (a ^ (b >> np.uint64(31)) ^ (b << np.uint64(33))) * np.uint64(0x9E3779B97F4A7C15)
    value ^= value >> np.uint64(32)
    value *= np.uint64(0xD6E8FEB86659FD93)
    return value ^ (value >> np.uint64(29))


def _grams(text: np.ndarray) -> np.ndarray:
    eight = np.concatenate([words(text), np.zeros(8, np.uint64)])
    return _mix(eight[:-8], eight[8:])


def _least_gram(grams: np.ndarray, width: int) -> np.ndarray:
    """Place of the least of the ``width`` grams from every place on, the first among equals."""
    low = np.uint64((1 << 24) - 1)
    best = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    step = 1
    while 2 * step <= width:
        best[:-step] = np.minimum(best[:-step], best[step:])
        step *= 2
    if width > step and len(best) > width - step:
        best[:step - width] = np.minimum(best[:step - width], best[width - step:])
    return (best & low).astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple]:
    """Texts in blocks of bounded size; a longer text goes on in the next block."""
    docs, firsts, parts, size = [], [], [], 0
    for batch in batches:
        for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            data = memoryview(text.as_buffer())
            for first in range(0, max(len(data) - length + 1, 0), BLOCK):
                part = data[first:first + BLOCK + length - 1]
                docs.append(doc), firsts.append(first), parts.append(part)
                size += len(part)
                if size >= BLOCK:
                    yield np.array(docs), np.array(firsts), parts
                    docs, firsts, parts, size = [], [], [], 0
    if parts:
        yield np.array(docs), np.array(firsts), parts


def _runs(parts: list, length: int, heavy: np.ndarray):
    """The text of ``parts`` and its runs of strings with a common least gram.

    Gives the text and per run its part, first string, number of strings,
    place of the gram and the hash it is dealt by.
    """
    text = np.frombuffer(b"".join(parts), np.uint8)
    sizes = np.array([len(p) for p in parts])
    ends = np.cumsum(sizes)
    part = np.repeat(np.arange(len(parts)), sizes - length + 1)
    skipped = (length - 1) * np.arange(len(parts))
    string = np.arange(len(part)) + skipped[part]
    grams = _grams(text)
    at = _least_gram(grams, length - GRAM + 1)[string]
    alone = np.isin(grams[at], heavy) if len(heavy) else np.zeros(len(at), bool)
    new = np.concatenate([[True], (at[1:] != at[:-1]) | (part[1:] != part[:-1]) | alone[1:]])
    run = np.flatnonzero(new)
    deal = np.where(alone[run], _mix(grams[string[run]], grams[string[run] + length - GRAM]), grams[at[run]])
    first = string[run]
    return text, part[run], first, np.diff(np.append(run, len(part))), at[run], deal, ends - sizes


def _packed(rows: np.ndarray) -> bytes:
    """Records column by column and byte by byte, which compresses well."""
    return b"".join(np.ascontiguousarray(rows[name]).view(np.uint8).reshape(len(rows), rows.dtype[name].itemsize).T.tobytes()
                    for name in rows.dtype.names)


def _unpacked(data: bytes, kind: np.dtype) -> np.ndarray:
    rows = np.empty(len(data) // kind.itemsize, kind)
    place = 0
    for name in kind.names:
        width = kind[name].itemsize
        column = np.frombuffer(data, np.uint8, width * len(rows), place).reshape(width, len(rows)).T
        rows[name] = np.ascontiguousarray(column).view(kind[name]).ravel()
        place += width * len(rows)
    return rows


def _compressed(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _restored(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def _dealt(batches: Iterator[pa.RecordBatch], bins: int, length: int, heavy: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Pieces for every bin. Where texts of a block share a whole piece, only the least document's goes out;
    the strings of the others are known to be repeats."""
    for docs, firsts, parts in _blocks(batches, length):
        text, part, first, count, at, deal, starts = _runs(parts, length, heavy)
        data = text.tobytes()
        code, _ = pd.factorize(np.array([data[a:b] for a, b in zip(first.tolist(), (first + count + length - 1).tolist())], object))
        doc = docs[part]
        least = np.full(code.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, code, doc)
        place = first - starts[part] + firsts[part]
        late = doc > least[code]
        known = np.zeros(late.sum(), RUN)
        known["doc"], known["first"], known["count"] = doc[late], place[late], count[late]
        known = _joined(known)
        target = (deal % np.uint64(bins)).astype(np.int64)
        own = np.flatnonzero(~late)
        own = own[np.lexsort((code[own], target[own]))]
        rows = np.zeros(len(own), PIECE)
        rows["doc"], rows["first"], rows["count"], rows["at"] = doc[own], place[own], count[own], (at - first)[own]
        rows["again"][1:] = code[own][1:] == code[own][:-1]
        home = np.sort(known["doc"] % bins) if len(known) else np.zeros(0, np.int64)
        known = known[np.argsort(known["doc"] % bins, kind="stable")]
        numbers = np.union1d(target[own], home)
        out = []
        for number, a, b, c, d in zip(numbers.tolist(), np.searchsorted(target[own], numbers), np.searchsorted(target[own], numbers, "right"),
                                      np.searchsorted(home, numbers), np.searchsorted(home, numbers, "right")):
            taken = own[a:b][rows["again"][a:b] == 0]
            piece = b"".join([data[i:j] for i, j in zip(first[taken].tolist(), (first + count + length - 1)[taken].tolist())])
            out.append((number, _compressed(piece), _compressed(_packed(rows[a:b])), _compressed(_packed(known[c:d]))))
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*out), (pa.int64(), pa.binary(), pa.binary(), pa.binary()))],
            ["bin", "text", "pieces", "known"])


def _joined(runs: np.ndarray) -> np.ndarray:
    """Runs of one document that follow each other without a gap, as one."""
    if not len(runs):
        return runs
    runs = runs[np.lexsort((runs["first"], runs["doc"]))]
    new = np.flatnonzero(np.concatenate([[True], (runs["doc"][1:] != runs["doc"][:-1])
                                         | (runs["first"][1:] != (runs["first"] + runs["count"])[:-1])]))
    joined = runs[new]
    joined["count"] = np.add.reduceat(runs["count"], new)
    return joined


def _shard_strings(text: np.ndarray, string: np.ndarray, doc: np.ndarray, length: int):
    """Distinct strings of one shard in order, the least document of each, and the number of the one at every place."""
    order = suffix_array(text)
    number = np.full(len(text), -1)
    number[string] = np.arange(len(string))
    # Strings that run over the end of a piece are none; their neighbours still share what both share with them.
    group = np.cumsum(common_prefixes(text, order) < length)
    mine = number[order] >= 0
    group, which = group[mine], number[order][mine]
    heads = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    least = np.minimum.reduceat(doc[which], heads)
    of = np.empty(len(string), np.int64)
    of[which] = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(which))))
    return string[which[heads]], least, of


def earlier_strings(pieces: list, docs: np.ndarray, length: int) -> list:
    """For every piece of text, which of its strings also stand in a piece of a smaller document."""
    sizes = np.array([len(p) for p in pieces])
    shard = (np.cumsum(sizes) - 1) // SHARD
    tables = []
    for each in np.unique(shard):
        inside = np.flatnonzero(shard == each)
        text = np.frombuffer(b"".join([pieces[i] for i in inside]), np.uint8)
        counts = sizes[inside] - length + 1
        owner = np.repeat(np.arange(len(inside)), counts)
        string = np.arange(len(owner)) + (length - 1) * owner
        doc = docs[inside][owner]
        head, least, of = _shard_strings(text, string, doc, length)
        keys = None
        if shard[-1] > 0:
            keys = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(text, length)[head]).view(f"S{length}").ravel()
        tables.append((keys, least, of, doc, np.cumsum(counts)[:-1]))
    found = []
    for keys, least, of, doc, cuts in tables:
        total = least.copy()
        for other, others_least, *_ in tables:
            if other is not keys:
                place = np.minimum(np.searchsorted(other, keys), len(other) - 1)
                total = np.where(other[place] == keys, np.minimum(total, others_least[place]), total)
        found += np.split(total[of] < doc, cuts)
    return found


def _repeats(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Runs of repeated strings among the pieces of one bin."""
    out, texts, tables, size = [], [], [], 0
    for batch in batches:
        for text, pieces, known in zip(*(batch[c].to_pylist() for c in ("text", "pieces", "known"))):
            texts.append(_restored(text)), tables.append(_unpacked(_restored(pieces), PIECE))
            out.append(_unpacked(_restored(known), RUN))
    rows, data = np.concatenate(tables), b"".join(texts)
    fresh = np.flatnonzero(rows["again"] == 0)
    if len(fresh):
        text_of = np.cumsum(rows["again"] == 0) - 1
        ends = np.cumsum(rows["count"][fresh].astype(np.int64) + length - 1)
        starts = np.concatenate([[0], ends[:-1]])
        at = starts + rows["at"][fresh]
        whole = np.frombuffer(data, np.uint8)
        grams = _mix(words(whole, places=at), words(whole, places=at + 8))
        # Only texts whose gram more than one document holds can repeat anything.
        _, gram = np.unique(grams, return_inverse=True)
        low, high = np.full(gram.max() + 1, np.iinfo(np.int64).max), np.full(gram.max() + 1, np.iinfo(np.int64).min)
        np.minimum.at(low, gram, rows["doc"][fresh]), np.maximum.at(high, gram, rows["doc"][fresh])
        shared = np.flatnonzero((low < high)[gram])
        code, distinct = pd.factorize(np.array([data[a:b] for a, b in zip(starts[shared].tolist(), ends[shared].tolist())], object))
        code_of = np.full(len(fresh), -1)
        code_of[shared] = code
        rows, code = rows[code_of[text_of] >= 0], code_of[text_of][code_of[text_of] >= 0]
        least = np.full(len(distinct), np.iinfo(np.int64).max)
        np.minimum.at(least, code, rows["doc"])
        late = rows["doc"] > least[code]
        found = np.zeros(late.sum(), RUN)
        for name in RUN.names:
            found[name] = rows[name][late]
        out.append(found)
        rows, code = rows[~late], code[~late]
        if len(distinct):
            flags = earlier_strings(distinct.tolist(), least, length)
            flat = np.concatenate(flags)
            piece = np.repeat(np.arange(len(flags)), [len(f) for f in flags])
            before = np.concatenate([[0], np.cumsum([len(f) for f in flags])[:-1]])
            opens = np.flatnonzero(flat & np.concatenate([[True], ~flat[:-1] | (piece[1:] != piece[:-1])]))
            closes = np.flatnonzero(flat & np.concatenate([~flat[1:] | (piece[1:] != piece[:-1]), [True]]))
            # Every place of a text in its least document has the runs of that text.
            many = np.bincount(piece[opens], minlength=len(flags))
            first_run = np.cumsum(many) - many
            row = np.repeat(np.arange(len(rows)), many[code])
            turn = np.arange(len(row)) - np.repeat(np.cumsum(many[code]) - many[code], many[code])
            which = first_run[code[row]] + turn
            found = np.zeros(len(row), RUN)
            found["doc"], found["count"] = rows["doc"][row], (closes - opens + 1)[which]
            found["first"] = rows["first"][row] + (opens - before[piece[opens]])[which]
            out.append(found)
    runs = _joined(np.concatenate(out))
    yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(runs[n])) for n in RUN.names], ["doc_id", "first", "count"])


def _heavy_grams(texts: DataFrame, length: int, heavy: int) -> np.ndarray:
    """Grams that very many documents hold, by a sample. They only change how work is dealt, never what is found."""
    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, _, parts in _blocks(batches, length):
            _, part, _, _, _, deal, _ = _runs(parts, length, np.zeros(0, np.uint64))
            pairs = pd.DataFrame({"doc": docs[part], "gram": deal.view(np.int64)}).drop_duplicates()
            counts = pairs["gram"].value_counts()
            yield pa.RecordBatch.from_arrays([pa.array(counts.index), pa.array(counts.to_numpy())], ["gram", "n"])

    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE)) == 0)
    rows = (sample.mapInArrow(grams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
            .where(F.col("n") * SAMPLE > heavy).select("gram").collect())
    return np.array([r["gram"] for r in rows], np.int64).view(np.uint64)


def repeated_strings(texts: DataFrame, length: int = 50, heavy: int = HEAVY) -> DataFrame:
    """(doc_id, first, count): strings of ``length`` bytes from ``first`` on that also start in a smaller document.

    ``texts`` has one row per doc_id, with a text in ``text`` (binary).
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bins = int(size * 3.5 // BIN) + 1
    grams = _heavy_grams(texts, length, heavy)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _dealt(batches, bins, length, grams)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _repeats(batches, length)

    return texts.mapInArrow(deal, PIECES).groupBy("bin").applyInArrow(find, "doc_id long, first long, count int")


def _cut(length: int):
    @F.arrow_udf("struct<n_removed: long, n_spans: long, kept: binary>")
    def cut(text: pa.Array, runs: pa.Array) -> pa.Array:
        out = []
        for data, spans in zip(text.to_pylist(), runs.to_pylist()):
            if spans is None:
                out.append(None)
                continue
            kept, end, n_spans = [], 0, 0
            for first, count in sorted((s["first"], s["count"]) for s in spans):
                if first > end or not n_spans:
                    n_spans += 1
                    kept.append(data[end:first])
                end = max(end, first + count + length - 1)
            kept = b"".join(kept) + data[end:]
            out.append({"n_removed": len(data) - len(kept), "n_spans": n_spans, "kept": kept})
        return pa.array(out, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    return cut


def without_repeats(docs: DataFrame, length: int = 50, heavy: int = HEAVY) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) of every document.

    ``kept`` is the text's UTF-8 without the bytes of any string of ``length``
    bytes that also starts in a document with a smaller doc_id. A null text
    counts as empty. Rows without doc_id, and rows of different texts that
    share one, stay whole and remove nothing; equal rows are treated alike.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    hashed = texts.select("doc_id", F.xxhash64("text").alias("hash"))
    repeated = stored(hashed.groupBy("doc_id").agg(F.count("*").alias("rows"), F.min("hash").alias("low"), F.max("hash").alias("high"))
                      .where("rows > 1 or doc_id is null"), "repeated-ids")
    named = texts.where("doc_id is not null")
    unique = named.join(repeated.select("doc_id"), "doc_id", "left_anti")
    # Of equal rows one takes part.
    one = (named.join(repeated.where("low = high and doc_id is not null").select("doc_id"), "doc_id", "left_semi")
           .groupBy("doc_id").agg(F.any_value("text").alias("text")))
    runs = stored(repeated_strings(unique.union(one), length, heavy), "repeats")
    spans = runs.groupBy("doc_id").agg(F.collect_list(F.struct("first", "count")).alias("runs"))
    joined = texts.join(stored(spans, "spans"), "doc_id", "left")
    cut = joined.select("doc_id", "text", _cut(length)(F.when(F.col("runs").isNotNull(), F.col("text")), "runs").alias("cut"))
    return cut.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                      F.coalesce("cut.n_removed", F.lit(0)).cast("long").alias("n_removed"),
                      F.coalesce("cut.n_spans", F.lit(0)).cast("long").alias("n_spans"),
                      F.coalesce("cut.kept", "text").alias("kept"))
