"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

Text is cut at places no piece crosses, and each distinct cut is merged once
per worker by an agenda of adjacent symbol pairs. New cuts are compared with
the sentencepiece library, batch by batch.
"""

from __future__ import annotations

import functools
import heapq
import os
import re
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from sensor_risk.llm.recent import Recent

BLANK = "▁"
# Spaces lead a word; a line feed stands alone, as no piece holds one.
CUTS = re.compile(r" *[^ \n]+|\n| +")
LONG_CUT = 64
SLICE = 4 << 20
NEVER = float("inf")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceCodec:
    """Encode and decode with one sentencepiece BPE model that has byte fallback."""

    def __init__(self, model_path: str):
        from sentencepiece import SentencePieceProcessor
        self.library = SentencePieceProcessor(model_file=model_path)
        size = self.library.get_piece_size()
        pieces = [self.library.id_to_piece(i) for i in range(size)]
        special = [self.library.is_control(i) or self.library.is_unknown(i) for i in range(size)]
        is_byte = [self.library.is_byte(i) for i in range(size)]
        self.ids = {p: i for i, p in enumerate(pieces) if not (special[i] or is_byte[i])}
        if any(BLANK in p.lstrip(BLANK) or "\n" in p for p in self.ids):
            raise ValueError("a piece crosses a word or line boundary; this vocabulary needs whole-text merging")
        self.rank = {p: -self.library.get_score(i) for p, i in self.ids.items()}
        self.inner = {p[i:i + 2] for p in self.ids for i in range(len(p) - 1)}
        self.byte_ids = {int(p[3:5], 16): i for i, p in enumerate(pieces) if is_byte[i]}
        if len(self.byte_ids) != 256:
            raise ValueError("the vocabulary has no byte fallback")
        # Unknown pieces decode to the library's replacement text, control pieces to nothing.
        self.surface = [bytes([int(p[3:5], 16)]) if is_byte[i] else b"" if self.library.is_control(i)
                        else " ⁇ ".encode() if special[i] else p.replace(BLANK, " ").encode()
                        for i, p in enumerate(pieces)]
        self.known = Recent(700_000)

    def merge(self, text: str) -> list[str]:
        """Join adjacent symbols, best-scored pair first and leftmost among equals, until none is a piece."""
        symbols = list(text)
        if len(symbols) <= LONG_CUT:
            return self._merge_short(symbols)
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        agenda = []

        def propose(left: int, right: int) -> None:
            if left >= 0 and right < len(symbols):
                joined = symbols[left] + symbols[right]
                if joined in self.rank:
                    heapq.heappush(agenda, (self.rank[joined], left, joined))

        for left in range(len(symbols) - 1):
            propose(left, left + 1)
        while agenda:
            _, left, joined = heapq.heappop(agenda)
            right = after[left]
            if not symbols[left] or right >= len(symbols) or symbols[left] + symbols[right] != joined:
                continue  # one of the two was merged elsewhere meanwhile
            symbols[left], symbols[right] = joined, ""
            after[left] = after[right]
            if after[left] < len(symbols):
                before[after[left]] = left
            propose(before[left], left)
            propose(left, after[left])
        return [s for s in symbols if s]

    def _merge_short(self, symbols: list[str]) -> list[str]:
        """The same order of merges; the agenda is a plain list of the pairs' ranks in text order."""
        rank = self.rank.get
        agenda = [rank(a + b, NEVER) for a, b in zip(symbols, symbols[1:])]
        while agenda and (best := min(agenda)) != NEVER:
            left = agenda.index(best)
            symbols[left] += symbols.pop(left + 1)
            del agenda[left]
            if left:
                agenda[left - 1] = rank(symbols[left - 1] + symbols[left], NEVER)
            if left < len(agenda):
                agenda[left] = rank(symbols[left] + symbols[left + 1], NEVER)
        return symbols

    def _encode_cut(self, cut: str) -> list[int]:
        if len(cut) > 2 and cut[-2:].replace(" ", BLANK) not in self.inner:  # no piece joins the last two characters
            return self._encode_word(cut[:-1]) + self._encode_word(cut[-1])
        return self._encode_word(cut)

    def _encode_word(self, cut: str) -> list[int]:
        if (done := self.known.get(cut)) is not None:
            return np.frombuffer(done, np.int32).tolist()
        ids = []
        for piece in self.merge(cut.replace(" ", BLANK)):
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids.extend(self.byte_ids[b] for b in piece.encode())
        return ids

    def learn(self, cuts: list[str]) -> None:
        """Encode new cuts by the agenda; the library has to give the same ids."""
        cuts = list(self.known.absent(cuts))
        # A leading line feed keeps the library from adding its own space to the cut.
        for cut, checked in zip(cuts, self.library.encode(["\n" + c for c in cuts], num_threads=1)):
            ids = self._encode_cut(cut)
            if ids != checked[2:]:
                raise ValueError(f"{cut!r} is encoded as {ids}, but by the library as {checked[2:]}")
            self.known[cut] = np.array(ids, np.int32).tobytes()

    def encode_batch(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        for text in texts:
            cuts = CUTS.findall(" " + text.replace(BLANK, " ")) if text else []
            try:
                ids = b"".join(map(self.known.__getitem__, cuts))
            except KeyError:
                self.learn(cuts)
                ids = b"".join([self.known[c] for c in cuts])
            yield np.frombuffer(ids, np.int32)

    def decode(self, ids) -> str:
        """Text of the ids, without the space that encoding puts before a text."""
        text = b"".join([self.surface[i] for i in ids])
        return (text[1:] if text[:1] == b" " else text).decode("utf-8", "replace")


@functools.cache
def codec(model_path: str) -> PieceCodec:
    """One codec for each model and Python process."""
    return PieceCodec(model_path)


def encoded_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` with ``ids``, those of each whole text, and ``decoded``, the text that they give back.

    Ids are as the library gives them, without begin or end ids. Null and
    empty texts have no ids. Control strings inside a text are ordinary text.
    One pass encodes and decodes, a few megabytes of text at a time.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = codec(model_path)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
            slices = np.flatnonzero(np.diff(np.cumsum(sizes.astype(np.int64)) // SLICE, prepend=-1))
            for a, b in zip(slices.tolist(), [*slices[1:].tolist(), len(batch)]):
                part = batch.slice(a, b - a)
                rows = list(model.encode_batch(part["text"].to_pylist()))
                ids = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()), pa.array(np.concatenate(rows)))
                decoded = pa.array([model.decode(row.tolist()) for row in rows], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, ids, decoded], [*part.schema.names, "ids", "decoded"])

    schema = StructType([*docs.schema, StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType())])
    return docs.mapInArrow(encode, schema)
