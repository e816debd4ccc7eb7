"""Suffix arrays in numpy, their common prefixes, and repeated strings among them."""

from __future__ import annotations

import numpy as np

PREFIX = 7


def words(text: np.ndarray, order: str = "<u8", places=slice(None)) -> np.ndarray:
    """The eight bytes that start at every place of ``text``, as one number; zeros follow the end."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    return np.ndarray((len(text),), order, padded, strides=(1,))[places].astype(np.uint64)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in the order of their bytes.

    Larsson and Sadakane's refinement: suffixes are sorted by a short prefix;
    then groups that still tie are sorted by the rank of what follows that
    prefix, which doubles the length compared. Settled suffixes are left alone.
    """
    n = len(text)
    # Seven bytes and how many of them exist, so that an end sorts before a zero byte.
    left = np.minimum(np.arange(n, 0, -1), PREFIX).astype(np.uint64)
    key = (words(text, ">u8") & np.uint64(0xFFFFFFFFFFFFFF00)) | left
    order = np.argsort(key)
    key = key[order]
    fresh = np.concatenate([[True], key[1:] != key[:-1]])
    rank = np.zeros(n + 1, np.int64)  # the last entry is that of the empty suffix
    heads = np.flatnonzero(fresh)
    sizes = np.diff(np.append(heads, n))
    rank[order] = np.repeat(heads, sizes) + 1
    open_places = np.flatnonzero(np.repeat(sizes > 1, sizes))
    length = PREFIX
    while len(open_places):
        suffixes = order[open_places]
        group = rank[suffixes]
        both = (group << 32) | rank[np.minimum(suffixes + length, n)]
        move = np.argsort(both)
        both, suffixes = both[move], suffixes[move]
        order[open_places] = suffixes
        heads = np.flatnonzero(np.concatenate([[True], both[1:] != both[:-1]]))
        sizes = np.diff(np.append(heads, len(both)))
        rank[suffixes] = np.repeat(open_places[heads], sizes) + 1
        open_places = open_places[np.repeat(sizes > 1, sizes)]
        length *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Bytes that each suffix shares with the one before it in ``order``.

    Kasai's law: moving one byte on from a suffix and its neighbour costs one
    byte of their common prefix, if the bytes before them are equal. So only
    the other suffixes are compared, all at once, eight bytes a turn.
    """
    n = len(text)
    before = np.empty(n, np.int64)
    before[order[1:]] = order[:-1]
    before[order[0]] = -1
    place = np.arange(n)
    follows = np.zeros(n, bool)
    inner = (place > 0) & (before > 0)
    follows[inner] = text[place[inner] - 1] == text[before[inner] - 1]
    shared = np.zeros(n, np.int64)
    open_places = np.flatnonzero(~follows & (before >= 0))
    eight = np.append(words(text), np.uint64(0))
    while len(open_places):
        a, b = (np.minimum(p[open_places] + shared[open_places], n) for p in (place, before))
        differ = eight[a] ^ eight[b]
        low = differ & (~differ + np.uint64(1))
        same = np.where(differ == 0, 8, np.log2(np.maximum(low, 1).astype(float)).astype(np.int64) // 8)
        same = np.minimum(same, n - np.maximum(a, b))
        shared[open_places] += same
        open_places = open_places[same == 8]
    last = np.maximum.accumulate(np.where(follows, 0, place))
    return (shared[last] - (place - last))[order]
