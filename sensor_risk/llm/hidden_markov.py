"""A hidden Markov language model over whole corpora.

Latent states follow one another and emit word classes; a class emits its
words by their corpus counts. Frequent words are classes of their own, other
words are grouped by their ending. So the states stay small while every
training word counts, and the likelihood of a text is exact.
"""

from __future__ import annotations

import math
from typing import Iterator, NamedTuple, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sensor_risk.llm.storage import BLOCK, counter_blocks, drop, stored, sum_blocks
from sensor_risk.llm.words import LOWER, Chunk, Words, mixed, per_text, span_hashes, split_words, text_chunks

OWN_CLASSES = 4095
ENDINGS = 4096
END = OWN_CLASSES
CLASSES = OWN_CLASSES + 1 + ENDINGS
TABLE_WORDS = 200_000
PIECE = 256
FIXED = float(1 << 20)


class Vocabulary(NamedTuple):
    """At most TABLE_WORDS frequent words with exact counts, and totals of all words by class."""

    words: np.ndarray
    counts: np.ndarray
    own: np.ndarray
    ending_mass: np.ndarray
    tokens: int
    distinct: int
    texts: int
    least: int


class Model(NamedTuple):
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def hashed_words(chunk: Chunk) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words of the chunk with A-Z in lower case: positions, 64-bit names, and classes by their last bytes."""
    data = LOWER[chunk.data]
    words = split_words(chunk)
    last = np.zeros(len(words.end), np.uint64)
    for back in range(1, 4):
        at = words.end - back
        last = last * np.uint64(257) + np.where(at >= words.start, data[np.maximum(at, 0)], 0).astype(np.uint64)
    return words, span_hashes(data, words.start, words.end).view(np.int64), (mixed(last) % np.uint64(ENDINGS)).astype(np.int64)


def count_words(texts: DataFrame) -> DataFrame:
    """(word, ending, count) of all words in all texts, stored."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch["text"]):
                _, names, endings = hashed_words(chunk)
                word, first, number = np.unique(names, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(endings[first]), pa.array(number)],
                                                 ["word", "ending", "count"])

    return stored(texts.select("text").mapInArrow(count, "word long, ending long, count long")
                  .groupBy("word", "ending").agg(F.sum("count").alias("count")), "words")


def vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    steps = counts.groupBy(F.floor(F.log2("count")).alias("step")).count().orderBy(F.desc("step")).collect()
    least, held = 0, 0
    for row in steps:
        held += row["count"]
        if held > TABLE_WORDS:
            least = 2 ** (row["step"] + 1)
            break
    table = counts.where(F.col("count") >= least).toArrow().sort_by("word")
    words, number, ending = (table[c].to_numpy() for c in ("word", "count", "ending"))
    top = np.lexsort((words, -number))[:OWN_CLASSES]
    own = np.full(len(words), -1)
    own[top] = np.arange(len(top))
    # What the ending classes emit: all words but those with a class of their own, and one unseen word each.
    mass = np.ones(ENDINGS)
    tokens, distinct = texts, int(texts > 0)
    for row in counts.groupBy("ending").agg(F.sum("count").alias("n"), F.count("*").alias("v")).collect():
        mass[row["ending"]] += row["n"] + row["v"]
        tokens += row["n"]
        distinct += row["v"]
    np.subtract.at(mass, ending[top], number[top] + 1)
    return Vocabulary(words, number, own, mass, tokens, distinct, texts, least)


def look_up(names: np.ndarray, known: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Place of each word in the table and whether it is there."""
    if not len(known.words):
        return np.zeros(len(names), np.int64), np.zeros(len(names), bool)
    at = np.minimum(np.searchsorted(known.words, names), len(known.words) - 1)
    return at, known.words[at] == names


def class_sequences(words: Words, at: np.ndarray, found: np.ndarray, endings: np.ndarray,
                    known: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Classes of all texts one after another, each closed by END, and where each text starts."""
    own = np.where(found, known.own[at], -1) if len(known.own) else np.full(len(at), -1)
    start = words.first + np.arange(len(words.first))
    classes = np.full(start[-1], END)
    classes[np.arange(len(at)) + words.text] = np.where(own >= 0, own, OWN_CLASSES + 1 + endings)
    return classes, start


def _steps(start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequences from the longest to the shortest, and how many are still running at each step."""
    length = np.diff(start)
    order = np.argsort(-length, kind="stable")
    return order, len(length) - np.searchsorted(length[order][::-1], np.arange(length.max(initial=0)), "right")


def log_likelihood(model: Model, classes: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Natural log probability of every sequence by the scaled forward recursion."""
    order, running = _steps(start)
    total = np.zeros(len(order))
    first = start[:-1][order]
    state = None
    for step, count in enumerate(running):
        state = np.broadcast_to(model.start, (count, len(model.start))) if state is None else state[:count] @ model.move
        state = state * model.emit[classes[first[:count] + step]]
        scale = state.sum(1)
        state /= scale[:, None]
        total[:count] += np.log(scale)
    out = np.zeros(len(order))
    out[order] = total
    return out


def expected_counts(model: Model, classes: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Baum-Welch counts of starts, moves and emissions, flattened.

    Texts are cut every PIECE tokens. Only a text's first piece counts as a
    start; the others begin in the states that the model is in on average.
    """
    cuts = [np.arange(a, b, PIECE) for a, b in zip(start[:-1], start[1:])]
    opens = np.isin(np.concatenate(cuts), start[:-1]) if cuts else np.zeros(0, bool)
    start = np.append(np.concatenate(cuts), start[-1]) if cuts else start
    usual = np.linalg.matrix_power(model.move, 64)[0]
    order, running = _steps(start)
    first, states = start[:-1][order], len(model.start)
    opens = opens[order]
    forward, scales, codes = [], [], []
    for step, count in enumerate(running):
        state = np.where(opens[:count, None], model.start, usual) if not step else forward[-1][:count] @ model.move
        codes.append(classes[first[:count] + step])
        state = state * model.emit[codes[-1]]
        scales.append(state.sum(1, keepdims=True))
        forward.append(state / scales[-1])
    moves, share = np.zeros((states, states)), []
    later = None
    for step in range(len(running) - 1, -1, -1):
        back = np.ones((running[step], states))
        if later is not None:
            moves += forward[step][:len(later)].T @ later
            back[:len(later)] = later @ model.move.T
        share.append(forward[step] * back)
        later = model.emit[codes[step]] * back / scales[step]
    starts = share[-1][opens].sum(0) if share else np.zeros(states)
    code, weight = np.concatenate([*codes[::-1], np.zeros(0, np.int64)]), np.concatenate([*share, np.zeros((0, states))])
    emitted = np.stack([np.bincount(code, weight[:, s], CLASSES) for s in range(states)], 1)
    return np.concatenate([starts, (moves * model.move).ravel(), emitted.ravel()])


def next_model(counts: np.ndarray, states: int) -> Model:
    """Probabilities from counts; every state keeps a little of the overall class frequencies."""
    start, move, emit = np.split(counts, [states, states + states * states])
    move, emit = move.reshape(states, states) + 0.1, emit.reshape(CLASSES, states)
    overall = emit.sum(1) + 0.5
    emit = emit + 50 * (overall / overall.sum())[:, None]
    return Model((start + 1) / (start + 1).sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))


def _sequences(texts: pa.Array, known: Vocabulary) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for chunk in text_chunks(texts, 1 << 20):
        words, names, endings = hashed_words(chunk)
        yield class_sequences(words, *look_up(names, known), endings, known)


def train(docs: DataFrame, states: int = 8, schedule: Sequence[tuple[float, int]] = ((1 / 64, 16), (1 / 8, 4), (1, 2)),
          least_texts: int = 1000, seed: int = 3) -> tuple[Model, Vocabulary, DataFrame]:
    """Learn from all (doc_id, text) rows by Baum-Welch rounds whose counts Spark adds up.

    ``schedule`` lists (share, rounds): states are told apart on shares of the
    texts, chosen by a hash of their id, that grow with the corpus, and
    settled on all of them. Where a share has fewer than ``least_texts``
    texts, so many are taken. Only counts reach the driver.
    """
    counts = count_words(docs)
    known = vocabulary(counts, docs.count())
    shared = docs.sparkSession.sparkContext.broadcast(known)
    size = states + states * states + CLASSES * states
    room = -(-size // BLOCK) * BLOCK
    frequency = np.zeros(CLASSES)
    frequency[:min(OWN_CLASSES, len(known.counts))] = np.sort(known.counts)[::-1][:OWN_CLASSES]
    frequency[END], frequency[END + 1:] = known.texts, known.ending_mass
    sticky = np.eye(states) * 50 + 1
    noise = np.random.RandomState(seed).uniform(0.5, 1.5, (CLASSES, states))
    model = next_model(np.concatenate([np.ones(states), sticky.ravel(), (frequency[:, None] * noise).ravel()]), states)
    texts = docs.select("doc_id", "text")
    for share, rounds in schedule if known.texts else ():
        share = min(1.0, max(share, least_texts / known.texts))
        place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
        part = stored(texts.where(place < int(share * (1 << 20))).select("text"), "training-share") if share < 1 else texts.select("text")
        for _ in range(rounds):
            def expect(batches: Iterator[pa.RecordBatch], model: Model = model) -> Iterator[pa.RecordBatch]:
                total = np.zeros(room)
                for batch in batches:
                    for sequences in _sequences(batch["text"], shared.value):
                        total[:size] += expected_counts(model, *sequences)
                yield counter_blocks(np.rint(total * FIXED))

            summed = sum_blocks(part.mapInArrow(expect, "block int, counters binary"), room)
            model = next_model(summed[:size] / FIXED, states)
        if share < 1:
            drop(part)
    return model, known, counts


def score_texts(docs: DataFrame, model: Model, known: Vocabulary, counts: DataFrame) -> DataFrame:
    """Add to each (doc_id, text) row n_tokens, n_known, train_tokens, base_score and score.

    Both scores are log10 probabilities of the whole text and its end;
    ``base_score`` is that of independent words with one added to every
    count. Null and empty texts have the end only. ``text`` is left out.

    Words outside the table of frequent words get their counts by a join.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model, known))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = shared.value
        value = np.log10(known.counts + 1.0)
        within = np.log10(known.ending_mass)
        for batch in batches:
            row = 0
            for chunk in text_chunks(batch["text"]):
                words, names, endings = hashed_words(chunk)
                at, found = look_up(names, known)
                classes, start = class_sequences(words, at, found, endings, known)
                texts = len(start) - 1
                worth = np.where(found, value[at], 0.0) if len(value) else np.zeros(len(at))
                grouped = classes[np.arange(len(at)) + words.text] > END
                inside = np.where(grouped, worth - within[endings], 0.0)
                rare = names[~found]
                ends = np.r_[0, np.cumsum(~found)][words.first]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, texts), pa.array(np.diff(start)),
                     pa.array(per_text(found, words.first) + int(known.texts > 0)),
                     pa.array(np.bincount(words.text, worth, texts) + math.log10(known.texts + 1)),
                     pa.array(np.bincount(words.text, inside, texts) + log_likelihood(model, classes, start) / math.log(10)),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rare))],
                    ["doc_id", "n_tokens", "known", "base", "model", "rare"])
                row += texts

    scored = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, n_tokens long, known long, base double, model double, rare array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = (scored.select("row", F.explode("rare").alias("word"))
            .join(counts.where(F.col("count") < max(known.least, 1)).select("word", "count"), "word")
            .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("count") + 1)).alias("worth")))
    worth, space = F.coalesce("worth", F.lit(0.0)), math.log10(known.tokens + known.distinct + 1)
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + worth - F.col("n_tokens") * space).alias("base_score"), (F.col("model") + worth).alias("score"))
