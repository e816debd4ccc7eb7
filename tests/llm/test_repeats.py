"""Suffix arrays and the removal of repeated strings, against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from sensor_risk.llm import repeats
from sensor_risk.llm.suffixes import common_prefixes, suffix_array


def test_suffix_arrays_and_common_prefixes():
    draw = random.Random(1)
    for turn in range(200):
        letters = [0, 1, 97, 255][:draw.randint(1, 4)]
        text = bytes(draw.choice(letters) for _ in range(draw.randint(1, 50))) * (3 if turn % 5 == 0 else 1)
        want = sorted(range(len(text)), key=lambda i: text[i:])
        got = suffix_array(np.frombuffer(text, np.uint8))
        assert got.tolist() == want

        def common(a, b):
            return next((i for i, (x, y) in enumerate(zip(text[a:], text[b:])) if x != y), len(text) - max(a, b))

        assert common_prefixes(np.frombuffer(text, np.uint8), got).tolist() == [0] + [common(a, b) for a, b in zip(want, want[1:])]


def brute_force(rows, length=50):
    """(n_bytes, n_removed, n_spans, kept) by doc_id, from a dictionary of all strings."""
    first = {}
    for doc, text in rows.items():
        for i in range(len(text) - length + 1):
            first[text[i:i + length]] = min(doc, first.get(text[i:i + length], doc))
    found = {}
    for doc, text in rows.items():
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - length + 1):
            gone[i:i + length] |= first[text[i:i + length]] < doc
        kept = bytes(b for b, g in zip(text, gone) if not g)
        found[doc] = (len(text), int(gone.sum()), int((gone[:-1] & ~np.roll(gone, 1)[:-1]).sum()), kept)
    return found


def odd_texts():
    """Made-up texts that share passages, periods, whole copies and strings just long or short enough."""
    draw = random.Random(4)

    def words(n):
        return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randint(1, 7))) for _ in range(n))

    passage = words(60)
    texts = [passage, "x" + passage[:50], passage[:49], words(20) + passage[20:90] + words(20), "", None, "a" * 400, "b" + "a" * 70,
             "a" * 49 + "b" * 60, "ab" * 90, "ba" * 40, "é" * 40, "xé" + "é" * 30, passage, passage[::-1], "\x00" * 60, "\x00" * 55 + "z"]
    for _ in range(40):
        source = draw.choice([t for t in texts if t and len(t) > 100])
        a, b = sorted(draw.randrange(len(source)) for _ in range(2))
        texts.append(words(draw.randint(0, 9)) + source[a:b] + words(draw.randint(0, 9)) + source[a // 2:b // 2])
    draw.shuffle(texts)
    return texts


@pytest.mark.parametrize("small", [False, True])
def test_removal_equals_brute_force(spark, monkeypatch, small):
    texts = odd_texts()
    # Pieces, bins and shards as small as can be, and every common gram dealt string by string.
    heavy = 0 if small else repeats.HEAVY
    if small:
        for name, value in (("BLOCK", 300), ("SHARD", 100), ("BIN", 4000), ("SAMPLE", 1)):
            monkeypatch.setattr(repeats, name, value)
    rows = {i * 3 - 20: (t or "").encode() for i, t in enumerate(texts)}
    # Equal rows count once; different texts of one id, and texts without an id, stay whole.
    twice = [(1000, texts[0] or "q", "r"), (1000, texts[0] or "q", "s"), (2000, "k" * 80, "r"), (2000, "a" * 80, "r"), (None, "a" * 90, "r")]
    docs = spark.createDataFrame([(i * 3 - 20, t, "r") for i, t in enumerate(texts)] + twice, "doc_id long, text string, kept string")
    got = sorted(((r[0], tuple(map(lambda v: bytes(v) if isinstance(v, bytearray) else v, r[1:])))
                  for r in repeats.without_repeats(docs.repartition(5), heavy=heavy).collect()), key=repr)
    want = brute_force(rows | {1000: (texts[0] or "q").encode()})
    want = list(want.items()) + [(1000, want[1000])] + [(i, (len(t), 0, 0, t.encode())) for i, t, _ in twice[2:]]
    assert got == sorted(want, key=repr)


def test_removal_of_nothing(spark):
    assert repeats.without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
