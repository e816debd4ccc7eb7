"""Repetition rules: how much of a text lies inside repeated lines and word n-grams.

Every text is judged whole. Rolling hashes of the word n-grams of several
lengths are sorted once per length for many texts together; equal neighbours
within a text are repeats.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F
from pyspark.sql.pandas.types import from_arrow_type

from sensor_risk.llm.recent import make_room
from sensor_risk.llm.words import SMALL_CHUNK_BYTES, Chunk, mixed, per_text, span_hashes, split_words, text_chunks, windows

# Largest share of a text's word characters that may lie inside repeats, by
# n-gram length: all copies of the most frequent n-gram, and all n-grams that
# occur twice or more. A short sound text often repeats one line, which covers
# up to a seventh of it, so the limits for short n-grams stay above that. Long
# ones have lower limits, for which one line that occurs twice does not count.
TOP_NGRAM_SHARE = {2: 0.20, 3: 0.18, 4: 0.16}
REPEATED_NGRAM_SHARE = {5: 0.20, 7: 0.13, 10: 0.10}
SPARED_LINE_FROM = 7
SPARED_LINE_WORDS = 30
REPEATED_LINE_CHAR_SHARE = 0.20

SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))

FIELDS = {
    "n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(), "top_ngram_share": pa.float64(), "repeated_ngram_share": pa.float64(),
    "repeated_line_share": pa.float64(), "repeated_line_char_share": pa.float64(),
    "base_failed": pa.bool_(), "kept": pa.bool_(),
}

def repeats(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group equal hashes of one owner: item order, start of each group in it, group sizes."""
    keys = hashes ^ mixed(np.arange(owner[-1] + 1 if len(owner) else 0, dtype=np.uint64), 7)[owner]
    order = np.argsort(keys)
    ordered = keys[order]
    start = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return order, start, np.diff(np.r_[start, len(keys)])


def covered(at: np.ndarray, n: int, count: int) -> np.ndarray:
    """Which of ``count`` words lie in a window of ``n`` words that begins at one of ``at``."""
    marks = np.zeros(count + 1, np.int8)
    marks[at] += 1
    marks[at + n] -= 1
    return np.cumsum(marks[:-1], dtype=np.int32) > 0


def _words_of(words: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of the words that begin at ``words`` lie in one of the lines, of those with at most SPARED_LINE_WORDS."""
    first, last = np.searchsorted(words, start), np.searchsorted(words, end)
    short = last - first <= SPARED_LINE_WORDS
    marks = np.zeros(len(words) + 1, np.int64)
    np.add.at(marks, first[short], 1)
    np.add.at(marks, last[short], -1)
    return np.cumsum(marks[:-1]) > 0


def _shares(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def repetition_of(chunk: Chunk) -> dict[str, np.ndarray]:
    """The measures and verdicts of all texts of a chunk."""
    offsets, data = chunk
    texts = len(offsets) - 1
    words = split_words(chunk)
    n_words = np.diff(words.first)
    lead = (data & 0xC0) != 0x80
    points = np.zeros(len(data) + 1, np.int64)
    np.cumsum(lead, out=points[1:])
    chars = points[words.end] - points[words.start]
    word_chars = per_text(chars, words.first)
    hashes = span_hashes(data, words.start, words.end)

    breaks = np.flatnonzero(data == 10)
    line_start = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    line_end = np.sort(np.concatenate([offsets[1:], breaks]), kind="stable")
    with_word = np.searchsorted(words.start, line_start) < np.searchsorted(words.start, line_end)
    line_start, line_end = line_start[with_word], line_end[with_word]
    line_text = np.searchsorted(offsets, line_start, "right") - 1
    order, start, size = repeats(span_hashes(data, line_start, line_end), line_text)
    again = np.ones(len(order), bool)
    again[start] = False
    again = order[again]
    n_dup_lines = np.bincount(line_text[again], minlength=texts)
    twice = order[np.repeat(size == 2, size)]
    twice = twice[n_dup_lines[line_text[twice]] == 1]
    spared = _words_of(words.start, line_start[twice], line_end[twice])
    dup_line_chars = np.bincount(line_text[again], points[line_end[again]] - points[line_start[again]], texts)
    n_lines = np.bincount(line_text, minlength=texts)
    line_chars = np.bincount(line_text, points[line_end] - points[line_start], texts)

    top, failed = np.zeros(texts), np.zeros(texts, bool)
    char_sums = np.r_[0, np.cumsum(chars)]
    for n, limit in TOP_NGRAM_SHARE.items():
        grams, at = windows(hashes, words.text, n)
        order, start, size = repeats(grams, words.text[at])
        start, size = start[size > 1], size[size > 1]
        place = at[order[start]]
        best = np.zeros(texts)
        np.maximum.at(best, words.text[place], size * (char_sums[place + n] - char_sums[place]))
        share = _shares(best, word_chars)
        failed |= share > limit
        top = np.maximum(top, share)

    n_repeat_words = np.zeros(texts, np.int64)
    inside = np.zeros(texts)
    keep = None
    for n, limit in REPEATED_NGRAM_SHARE.items():
        grams, at = windows(hashes, words.text, n)
        if keep is not None:  # a longer run repeats only where its first words do
            chosen = keep[at]
            grams, at = grams[chosen], at[chosen]
        order, start, size = repeats(grams, words.text[at])
        found = at[order[np.repeat(size > 1, size)]]
        keep = np.zeros(len(hashes), bool)
        keep[found] = True
        cover = covered(found, n, len(hashes))
        if n == 5:
            n_repeat_words = per_text(cover, words.first)
        share = _shares(per_text(chars * cover, words.first), word_chars)
        inside = np.maximum(inside, share)
        if n >= SPARED_LINE_FROM:
            share = _shares(per_text(chars * (cover & ~spared), words.first), word_chars)
        failed |= share > limit

    line_share, line_char_share = _shares(n_dup_lines, n_lines), _shares(dup_line_chars, line_chars)
    failed |= line_char_share > REPEATED_LINE_CHAR_SHARE
    base_failed = (n_words < 10) | (100 * n_repeat_words > 20 * n_words)
    return {"n_words": n_words, "word_chars": word_chars, "n_symbols": per_text(SYMBOL[data], offsets),
            "n_dup_lines": n_dup_lines, "n_repeat_words": n_repeat_words, "top_ngram_share": top,
            "repeated_ngram_share": inside, "repeated_line_share": line_share,
            "repeated_line_char_share": line_char_share, "base_failed": base_failed, "kept": ~(base_failed | failed)}


@F.arrow_udf(from_arrow_type(pa.struct(FIELDS)))
def _repetition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    make_room()
    for texts in batches:
        parts = [repetition_of(chunk) for chunk in text_chunks(texts, SMALL_CHUNK_BYTES)]
        yield pa.StructArray.from_arrays(
            [pa.array(np.concatenate([p[name] for p in parts]) if parts else [], kind) for name, kind in FIELDS.items()],
            list(FIELDS))


def repetition(text: str | Column) -> Column:
    """A struct of repetition measures for each whole text, with two verdicts.

    ``base_failed`` marks texts of under ten words or with over a fifth of
    their words inside repeated five-word runs. ``kept`` also asks that no
    n-gram or line limit of this module is passed. Null and empty texts have
    no words and fail. Rows are judged alone, so repeated rows, ties and
    other columns do not matter.
    """
    return _repetition.asNondeterministic()(text)
