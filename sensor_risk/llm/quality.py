"""A quality classifier: boosted trees over statistics of the whole text."""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.pandas.types import from_arrow_type

from sensor_risk.llm.boosting import Trees, fit_trees, score_rows
from sensor_risk.llm.recent import make_room
from sensor_risk.llm.repetition import SYMBOL, repeats
from sensor_risk.llm.words import LOWER, SMALL_CHUNK_BYTES, Chunk, per_text, span_hashes, split_words, text_chunks

STATISTICS = ["words", "word_length", "word_length_spread", "symbol", "upper", "digit", "punctuation", "exclamation",
              "bar", "non_ascii", "lines", "repeated_next", "distinct_words", "longest_word", "worst_part"]

_bytes = np.arange(256)
UPPER = (_bytes >= 65) & (_bytes <= 90)
DIGIT = (_bytes >= 48) & (_bytes <= 57)
PUNCTUATION = np.isin(_bytes, np.frombuffer(b".,;:?'\"()-", np.uint8))
PART_WORDS = 32


def text_statistics(chunk: Chunk) -> np.ndarray:
    """One row of STATISTICS for every text of the chunk; a text without words gives zeros."""
    offsets, data = chunk
    texts = len(offsets) - 1
    words = split_words(chunk)
    count = np.diff(words.first)
    length = words.end - words.start
    some, size = np.maximum(count, 1), np.maximum(per_text(length, words.first), 1)
    mean = per_text(length, words.first) / some
    spread = np.sqrt(np.maximum(per_text(length * length, words.first) / some - mean ** 2, 0))

    def share(mask: np.ndarray) -> np.ndarray:
        return per_text(mask[data], offsets) / size

    hashes = span_hashes(LOWER[data], words.start, words.end)
    same = np.zeros(len(hashes), np.int8)
    same[1:] = (hashes[1:] == hashes[:-1]) & (words.text[1:] == words.text[:-1])
    order, start, _ = repeats(hashes, words.text)
    distinct = np.bincount(words.text[order[start]], minlength=texts)
    longest = np.zeros(texts)
    filled = count > 0
    if filled.any():
        longest[filled] = np.maximum.reduceat(length, words.first[:-1][filled])
    # The share of odd words (symbols, capitals, repeats) in the worst run of a
    # few dozen words: a text can be sound in most of its length only.
    marks = np.r_[0, np.cumsum(SYMBOL[data] | UPPER[data] | (data == 33), dtype=np.int64)]
    odd = ((marks[words.end] - marks[words.start]) * 2 > length) | (same > 0)
    sums = np.r_[0, np.cumsum(odd)]
    begin = np.arange(len(odd))
    stop = np.minimum(begin + PART_WORDS, words.first[words.text + 1])
    worst = np.zeros(texts)
    if filled.any():
        worst[filled] = np.maximum.reduceat((sums[stop] - sums[begin]) / PART_WORDS, words.first[:-1][filled])
    return np.stack([np.log1p(count), mean, spread, share(SYMBOL), share(UPPER), share(DIGIT), share(PUNCTUATION),
                     share(_bytes == 33), share(_bytes == 124), share(_bytes > 127),
                     per_text(data == 10, offsets) / some, per_text(same, words.first) / some,
                     distinct / some, longest, worst], 1)


def _rows(texts: pa.Array) -> np.ndarray:
    parts = [text_statistics(chunk) for chunk in text_chunks(texts, SMALL_CHUNK_BYTES)]
    return np.concatenate(parts) if parts else np.zeros((0, len(STATISTICS)))


@F.arrow_udf(from_arrow_type(pa.list_(pa.float64())))
def _statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    make_room()
    for texts in batches:
        rows = _rows(texts)
        yield pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * len(STATISTICS), pa.int32()), rows.ravel())


def fit_quality(docs: DataFrame, labels: DataFrame, sample_size: int = 20_000) -> Trees:
    """Learn ``labels.quality`` from the statistics of labelled texts.

    At most about ``sample_size`` labelled documents are used, chosen by a
    hash of their id, so the sample reaches the driver whatever the corpus
    holds. Labels without an id or a quality are left out; of several labels
    of one id the lowest counts. Without labels every text scores 0.5.
    """
    known = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    share = min(1.0, sample_size / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    # The sample is bounded by its size parameter, so every task can hold it.
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "quality", _statistics("text").alias("row")).toArrow().sort_by("doc_id"))
    matrix = rows["row"].combine_chunks().flatten().to_numpy() if len(rows) else np.zeros(0)
    return fit_trees(matrix.reshape(-1, len(STATISTICS)), (rows["quality"].to_numpy() > 0).astype(float))


def quality_score(text: str | Column, trees: Trees) -> Column:
    """Probability, from 0 to 1, that a text is of good quality.

    The whole text is read; null and empty texts get the score of a text
    without words. Rows are scored alone.
    """
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        make_room()
        for texts in batches:
            yield pa.array(score_rows(trees, _rows(texts)), pa.float64())

    return score.asNondeterministic()(text)
