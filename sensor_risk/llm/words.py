"""Words of whole Arrow columns as numpy arrays: positions, 64-bit hashes and n-grams.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Texts are worked on as UTF-8 bytes, many at a time;
no Python object is made per word.
"""

from __future__ import annotations

from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20
# For work that holds dozens of numbers per word or byte at a time.
SMALL_CHUNK_BYTES = 1 << 20
SPAN = 1 << 18

SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_rng = np.random.RandomState(20)
VALUES = (_rng.randint(1, 1 << 31, 256).astype(np.uint64) << np.uint64(32)) | _rng.randint(1, 1 << 31, 256).astype(np.uint64)
BASE = 0x9E3779B97F4A7C15
POWERS = np.cumprod(np.r_[np.uint64(1), np.full(SPAN - 1, BASE, np.uint64)], dtype=np.uint64)
INVERSE = np.cumprod(np.r_[np.uint64(1), np.full(SPAN - 1, pow(BASE, -1, 1 << 64), np.uint64)], dtype=np.uint64)


class Chunk(NamedTuple):
    """Consecutive texts: ``data`` holds their bytes, text i is data[offsets[i]:offsets[i + 1]]."""

    offsets: np.ndarray
    data: np.ndarray


class Words(NamedTuple):
    """Word k is data[start[k]:end[k]] of text text[k]; text i has words first[i] to first[i + 1]."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    first: np.ndarray


def text_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a string column into runs of whole texts; a null is an empty text.

    A chunk exceeds ``max_bytes`` only when a single text does.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield Chunk(offsets[row:stop + 1] - offsets[row], raw[offsets[row]:offsets[stop]])
        row = stop


def slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Cut a string or binary column into consecutive slices of about ``max_bytes``; a value is never cut."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    starts = np.flatnonzero(np.diff(np.cumsum(sizes.astype(np.int64)) // max_bytes, prepend=-1)).tolist()
    for a, b in zip(starts, [*starts[1:], len(texts)]):
        yield texts.slice(a, b - a)


def split_words(chunk: Chunk) -> Words:
    offsets, data = chunk
    inside = ~SPACE[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    first = np.searchsorted(start, offsets)
    return Words(start, end, np.repeat(np.arange(len(offsets) - 1), np.diff(first)), first)


def mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits; one-to-one for each seed."""
    with np.errstate(over="ignore"):
        x = values ^ np.uint64(seed * 0x632BE59BD9B4E019 % (1 << 64))
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def _long_span(data: np.ndarray) -> np.uint64:
    total, scale = 0, 1
    for at in range(0, len(data), SPAN):
        part = VALUES[data[at:at + SPAN]]
        total = (total + int((part * POWERS[:len(part)]).sum(dtype=np.uint64)) * scale) % (1 << 64)
        scale = scale * pow(BASE, SPAN, 1 << 64) % (1 << 64)
    return np.uint64(total)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans data[start:end], which are in order and do not overlap.

    They come from running sums of a polynomial in the byte values, over at
    most ``SPAN`` bytes at a time, so memory does not grow with the text.
    """
    out = np.zeros(len(start), np.uint64)
    at = 0
    while at < len(start):
        low = start[at]
        stop = int(np.searchsorted(end, low + SPAN - 1, "right"))
        if stop <= at:
            out[at] = _long_span(data[low:end[at]])
            at += 1
            continue
        part = VALUES[data[low:end[stop - 1]]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * POWERS[:len(part)], out=sums[1:])
        out[at:stop] = (sums[end[at:stop] - low] - sums[start[at:stop] - low]) * INVERSE[start[at:stop] - low]
        at = stop
    return mixed(out)


def windows(hashes: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` items and the positions where a run stays within one owner."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = total * np.uint64(BASE) + hashes[k:k + count]
    at = np.flatnonzero(owner[:count] == owner[n - 1:])
    return total[at], at


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum ``values`` over each text's range first[i]:first[i + 1]."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[first[1:]] - sums[first[:-1]]
