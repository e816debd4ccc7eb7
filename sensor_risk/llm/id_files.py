"""Token-id files: frequency-ranked ids in byte-aligned variable-length coding.

Ids are replaced by their rank, the most frequent id first, and each rank
takes one to four bytes. The byte counts of four ranks share one control
byte; control bytes and data bytes are kept apart, so both directions are
table lookups over whole blocks. A folder holds ``blocks`` (Parquet, in
ascending document order) and ``ranks`` (the id of every rank).
"""

from __future__ import annotations

import functools
import os
import re
from typing import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from sensor_risk.llm.recent import Recent
from sensor_risk.llm.storage import BLOCK, counter_blocks, sum_blocks
from sensor_risk.llm.words import slices

SLICE_BYTES = 8 << 20
BLOCK_IDS = 1 << 20
JOINED = 1000
STOPS = ".,;:!?*#$%&|()\"<>-"
NOTHING = pa.scalar(b"", pa.large_binary())
MARKED = rf"(?s)^.*[^{re.escape(STOPS)}]"
BLOCKS = ("shard int, position long, doc_ids array<long>, lengths array<int>, control binary, data binary")

# For each control byte: which of the 4 x 4 bytes of its ranks are stored.
STORED = (np.arange(4) <= (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3)[:, :, None]).reshape(256, 16)


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of non-negative ranks below 2**32."""
    values = np.zeros(-(-len(ranks) // 4) * 4, "<u4")
    values[:len(ranks)] = ranks
    extra = ((values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)).reshape(-1, 4)
    control = extra[:, 0] | extra[:, 1] << 2 | extra[:, 2] << 4 | extra[:, 3] << 6
    return control.tobytes(), values.view(np.uint8)[STORED[control].ravel()].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    held = STORED[np.frombuffer(control, np.uint8)].ravel()
    values = np.zeros(len(held), np.uint8)
    values[held] = np.frombuffer(data, np.uint8)
    return values.view("<u4")[:count]


class WordEncoder:
    """The tokenizers library behind a memory of words.

    The vocabulary must ignore white space and A-Z case and keep letters apart
    from other characters. So a plain word is looked up in lower case without
    the marks that follow it, and many new ones are encoded as one text.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.library = Tokenizer.from_file(path)
        if self._ids("Ab c.,") != [*self._ids("ab"), *self._ids("c"), *self._ids(".,")]:
            raise ValueError("this tokenizer does not encode words independently")
        suffix = self.library.model.end_of_word_suffix
        size = self.library.get_vocab_size()
        # Without a suffix no id is known to end a word, so each word is encoded alone.
        self.last = np.array([bool(suffix) and (self.library.id_to_token(i) or "").endswith(suffix) for i in range(size)])
        self.known = Recent(400_000)

    def _ids(self, text: str) -> list[int]:
        return self.library.encode(text, add_special_tokens=False).ids

    def _encoded(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: Iterable[bytes]) -> None:
        """Encode words that are new; words of letters only form texts, split again after each id that ends a word."""
        fresh = self.known.absent(words)
        plain = [w for w in fresh if w.decode().isalpha()]
        for at in range(0, len(plain), JOINED):
            some = plain[at:at + JOINED]
            ids = self._encoded([b" ".join(some).decode()])[0]
            ends = np.r_[0, np.flatnonzero(self.last[ids]) + 1].tolist()
            if len(ends) == len(some) + 1:
                raw = ids.tobytes()
                self.known.update((w, raw[4 * a:4 * b]) for w, a, b in zip(some, ends, ends[1:]))
                fresh.difference_update(some)
        other = list(fresh)
        self.known.update(zip(other, (ids.tobytes() for ids in self._encoded([w.decode() for w in other]))))

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Ids of distinct words, each put together from those of its letters and of the marks that follow them."""
        stems = pc.utf8_rtrim(words, characters=STOPS)
        plain = pc.utf8_is_alpha(stems)
        marks = pc.if_else(plain, pc.replace_substring_regex(words, MARKED, ""), "")
        parts = pa.concat_arrays([pc.if_else(plain, pc.ascii_lower(stems), words), marks]).dictionary_encode()
        names = parts.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
        self._learn(names)
        ids = pa.array(list(map(self.known.__getitem__, names)), pa.large_binary()).take(parts.indices)
        return pc.binary_join_element_wise(ids[:len(words)], ids[len(words):], NOTHING)

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """Ids of each whole text as little-endian unsigned 32-bit integers; a word of many texts is looked up once."""
        words = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()).fill_null(""))
        coded = words.flatten().dictionary_encode()
        ids = self._word_ids(coded.dictionary).take(coded.indices)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), NOTHING).to_pylist()


@functools.cache
def encoder(path: str) -> WordEncoder:
    """One encoder for each tokenizer and Python process."""
    return WordEncoder(path)


def encode_words(text: str | Column, tokenizer_path: str, end_id: int) -> Column:
    """Ids of each whole text and then ``end_id``, as binary of unsigned 32-bit integers.

    Null and empty texts have the end id only.
    """
    @F.arrow_udf("binary")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        end = np.array([end_id], "<u4").tobytes()
        for texts in batches:
            yield pa.array([own + end for part in slices(texts, SLICE_BYTES)
                            for own in encoder(tokenizer_path).encode(part.to_pylist())], pa.binary())

    return ids.asNondeterministic()(text)


def _id_ranks(ids: DataFrame, id_space: int) -> np.ndarray:
    """Rank of every id by its frequency in the whole corpus; ties by id."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(-(-id_space // BLOCK) * BLOCK, np.int64)
        for batch in batches:
            for part in slices(batch["ids"]):
                ids = np.frombuffer(b"".join(part.drop_null().to_pylist()), "<u4")
                total += np.bincount(ids, minlength=len(total))
        yield counter_blocks(total)

    counts = sum_blocks(ids.select("ids").mapInArrow(count, "block int, counters binary"), -(-id_space // BLOCK) * BLOCK)
    ranks = np.empty(id_space, np.uint32)
    ranks[np.argsort(-counts[:id_space], kind="stable")] = np.arange(id_space, dtype=np.uint32)
    return ranks


def write_id_files(ids: DataFrame, folder: str, id_space: int) -> None:
    """Write (doc_id, ids) in ascending doc_id order to a new ``folder``.

    ``ids`` is read more than once and should be a stored table; every id is
    below ``id_space``. A null list is written as an empty one; documents
    with a null id come first; repeated ids keep a row each.
    """
    ranks = _id_ranks(ids, id_space)
    spark = ids.sparkSession
    order = np.argsort(ranks).tolist()
    spark.createDataFrame(list(enumerate(order)), "rank int, id int").coalesce(1).write.parquet(f"{folder}/ranks")

    def block(position: int, docs: list, lists: list) -> pa.RecordBatch:
        control, data = pack(ranks[np.frombuffer(b"".join(lists), "<u4")])
        return pa.RecordBatch.from_arrays(
            [pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([position], pa.int64()),
             pa.array([docs], pa.list_(pa.int64())), pa.array([[len(i) // 4 for i in lists]], pa.list_(pa.int32())),
             pa.array([control], pa.binary()), pa.array([data], pa.binary())],
            ["shard", "position", "doc_ids", "lengths", "control", "data"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        position, size, docs, lists = 0, 0, [], []
        for batch in batches:
            for doc, value in zip(batch["doc_id"].to_pylist(), batch["ids"]):
                docs.append(doc)
                lists.append(value.as_py() or b"")
                size += len(lists[-1]) // 4
                if size >= BLOCK_IDS:
                    yield block(position, docs, lists)
                    position, size, docs, lists = position + size, 0, [], []
        if docs:
            yield block(position, docs, lists)

    (ids.select("doc_id", "ids").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(write, BLOCKS).write.option("compression", "zstd").parquet(f"{folder}/blocks"))


def read_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it) and ids as written."""
    table = np.array([r["id"] for r in spark.read.parquet(f"{folder}/ranks").orderBy("rank").collect()], "<u4")
    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                shard, position, docs, lengths, control, data = (batch[i][row].as_py() for i in range(6))
                ends = np.cumsum([0, *lengths])
                ids = table[unpack(control, data, int(ends[-1]))].tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard] * len(docs), pa.int32()), pa.array(docs, pa.int64()),
                     pa.array(position + ends[:-1], pa.int64()),
                     pa.array([ids[4 * a:4 * b] for a, b in zip(ends[:-1], ends[1:])], pa.binary())],
                    ["shard", "doc_id", "local", "ids"])

    # One row per written shard.
    sizes = blocks.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    return (blocks.mapInArrow(read, "shard int, doc_id long, local long, ids binary").join(offsets, "shard")
            .select("doc_id", (F.col("offset") + F.col("local")).alias("start"), "ids"))
