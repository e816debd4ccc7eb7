"""Token counts under a unigram vocabulary, without making the tokens.

The distinct words of many texts are put in a trie. The best segmentation of
a prefix does not depend on what follows, so each trie node is scored once
for all words that share it; a node where a word ends stores its count.
"""

from __future__ import annotations

import functools
import math
from typing import Iterator

import pyarrow as pa
from pyspark.sql import Column, functions as F

from sensor_risk.llm.pieces import BLANK, CUTS, PieceCodec
from sensor_risk.llm.recent import Recent

GROUP_CHARS = 2_000_000
UNKNOWN_PENALTY = 10.0


def ranked_scores(model_path: str) -> dict[str, float]:
    """Log probabilities for the pieces of a model file by Zipf's law over their order in the file."""
    pieces = PieceCodec(model_path).ids
    total = math.log(sum(1 / (rank + 1) for rank in range(len(pieces))))
    return {piece: -math.log(rank + 1) - total for rank, piece in enumerate(sorted(pieces, key=pieces.get))}


class PrefixCounter:
    """Number of tokens in each word's best segmentation.

    A character that is no piece counts as its UTF-8 bytes and scores below
    every piece. Of equally good segmentations the one whose last piece is
    longest counts.
    """

    def __init__(self, scores: dict[str, float]):
        if any(BLANK in p.lstrip(BLANK) or "\n" in p for p in scores):
            raise ValueError("a piece crosses a word or line boundary")
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        # Every ending of a piece; those that are no piece themselves score nothing.
        self.endings = {p[at:]: -math.inf for p in scores for at in range(len(p))} | scores
        self.unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY

    def count(self, words: list[str]) -> dict[str, int]:
        trie: dict = {}
        for word in words:
            node = trie
            for char in word:
                node = node.setdefault(char, {})
            node[""] = word
        counts = {}
        best, tokens = [0.0], [0]  # of the prefix of each length on the current path
        stack = [(child, 1, char) for char, child in trie.items() if char]
        score_of, longest = self.endings.get, self.longest
        if "" in trie:
            counts[""] = 0
        while stack:
            node, depth, tail = stack.pop()
            del best[depth:], tokens[depth:]
            top, number = -math.inf, 0
            for size in range(1, len(tail) + 1):
                score = score_of(tail[-size:])
                if score is None:
                    break
                if (score := score + best[-size]) >= top and score > -math.inf:
                    top, number = score, tokens[-size] + 1
            if tail[-1] not in self.scores and (score := self.unknown + best[-1]) > top:
                top, number = score, tokens[-1] + len(tail[-1].encode())
            best.append(top)
            tokens.append(number)
            for char, child in node.items():
                if char:
                    stack.append((child, depth + 1, (tail + char)[-longest:]))
                else:
                    counts[child] = number
        return counts


@functools.cache
def _counter(model_path: str) -> tuple[PrefixCounter, Recent]:
    return PrefixCounter(ranked_scores(model_path)), Recent(450_000)


def count_texts(texts: list[str | None], counter: PrefixCounter, known: Recent) -> list[int]:
    """Tokens of each text; a null or empty text has none."""
    out, row = [], 0
    while row < len(texts):
        cuts, size = [], 0
        while row < len(texts) and (size < GROUP_CHARS or not cuts):
            text = texts[row] or ""
            cuts.append(CUTS.findall(" " + text.replace(BLANK, " ")) if text else [])
            size += len(text)
            row += 1
        fresh = list(known.absent(set().union(*cuts)))
        counts = counter.count([cut.replace(" ", BLANK) for cut in fresh])
        known.update((cut, counts[cut.replace(" ", BLANK)]) for cut in fresh)
        out.extend(sum(map(known.__getitem__, own)) for own in cuts)
    return out


def token_count(text: str | Column, model_path: str) -> Column:
    """Number of tokens of each whole text; null and empty texts have 0. Rows are counted alone."""
    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(count_texts(texts.to_pylist(), *_counter(model_path)), pa.int64())

    return count.asNondeterministic()(text)
