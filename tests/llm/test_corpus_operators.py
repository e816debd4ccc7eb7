"""Operators that look at many rows together, against brute force on small tables."""

from __future__ import annotations

import collections
import hashlib
import itertools
import math
import os
import random
import re
import time

import numpy as np
import pytest

import corpus_pipeline
from sensor_risk.llm import chat, hidden_markov, mixture, shingle_join, storage, vectors
from sensor_risk.llm.components import components


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 118)] + [(1, i) for i in range(2, 30)] + [(50, 50), (29, 60)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = smallest_reachable({n for link in links for n in link}, links)
    assert got == {n: c for n, c in want.items() if n != 50}


def test_shingle_components_equal_brute_force(spark):
    draw = random.Random(2)
    base = [f"w{draw.randint(0, 400)}" for _ in range(120)]
    texts = [" ".join(base), " ".join(base).upper(), None, "", "two words", "Two  words", "other words"]
    for changes in range(1, 14):  # nearer and farther copies, around the limit
        words = list(base)
        for _ in range(changes):
            words[draw.randrange(len(words))] = f"n{draw.random()}"
        texts.append(" ".join(words))
    texts += [" ".join(f"w{draw.randint(0, 400)}" for _ in range(60)) for _ in range(8)]

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in texts]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = smallest_reachable(range(len(sets)), links)
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, size long")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_components(docs).collect()}
    assert got == {i: (len(s), want[i]) for i, s in enumerate(sets)}
    assert shingle_join.similar_components(docs.limit(0)).count() == 0


def test_copies_changed_in_different_places_meet_in_few_pairs(spark):
    # Each set replaces 60 of 500 members by its own: 78 % similar to the original, less to one another.
    draw = np.random.RandomState(4)
    sets = [np.r_[draw.permutation(500)[60:], 1000 * (i + 1) + np.arange(60)] for i in range(80)]
    sets.append(np.r_[sets[0][5:], 7, 900000 + np.arange(4)])
    rows = [(i, i, len(set(m.tolist())), sorted(set(m.tolist()))) for i, m in enumerate(sets)]
    pairs = shingle_join.pairs_between_parts(
        spark.createDataFrame(rows, "set long, part long, size int, members array<long>"), 80).collect()
    assert (80, 0) in {(r.a, r.b) for r in pairs} and len(pairs) < 80


def test_sets_beside_a_large_part_give_few_pairs(spark):
    # 40 linked copies of an original, and 80 sets that share 30 changes with one other and change 40 members alone.
    draw = np.random.RandomState(5)
    sets = [np.r_[draw.permutation(500)[20:], 1000 * (i + 1) + np.arange(20)] for i in range(40)]
    sets += [np.r_[draw.permutation(500)[70:], 1000 * (i + 1) + np.arange(40), 900000 + 100 * (i // 2) + np.arange(30)]
             for i in range(40, 120)]
    rows = [(i, max(i, 39), len(m), sorted(m.tolist())) for i, m in enumerate(sets)]
    pairs = shingle_join.pairs_between_parts(
        spark.createDataFrame(rows, "set long, part long, size int, members array<long>"), 80).collect()
    assert {(r.a, r.b) for r in pairs} <= {(i + 1, i) for i in range(40, 120, 2)}


def test_similar_sets_name_a_part_in_common_and_others_rarely():
    draw = np.random.RandomState(6)

    def members(n):
        return draw.randint(0, 1 << 62, n).astype(np.uint64) * np.uint64(4)

    strangers = 0
    for n in [1, 3, 4, 5, 9, 40, 178, 179, 223, 224, 225, 280, 895, 896, 1120, 5000]:
        for percent in (50, 80, 100):
            own = members(n)
            most = n * (100 - percent) // percent
            for other in (np.r_[own, members(most)], own[: -(-n * percent // 100)],
                          np.r_[own[n * (100 - percent) // (100 + percent):], members(n * (100 - percent) // (100 + percent))]):
                assert np.intersect1d(shingle_join.shared_parts(np.sort(own), percent),
                                      shingle_join.shared_parts(np.sort(other), percent)).size
        passage = np.r_[own[:n // 5], members(n - n // 5)]
        strangers += n >= 40 and np.intersect1d(shingle_join.shared_parts(np.sort(own), 80),
                                                shingle_join.shared_parts(np.sort(passage), 80)).size
    assert strangers < 60


def test_members_of_two_parts_are_shuffled_once(spark):
    sets = spark.createDataFrame([(1, 1, [5, 6]), (2, 1, [6, 7]), (3, 3, [7, 8, 9]), (4, 4, [7])],
                                 "set long, part long, members array<long>")
    found = shingle_join.members_of_two_parts(sets)
    assert sorted((r["set"], r["member"], r["sets"]) for r in found.collect()) == [(2, 7, 3), (3, 7, 3), (4, 7, 3)]
    assert found._jdf.queryExecution().sparkPlan().toString().count("Join") == 0


def test_stored_tables_leave_no_shuffle_files(spark):
    def shuffle_files():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in files.mkString("\n").split("\n") if "shuffle_" in name}

    before = shuffle_files()
    storage.stored(spark.range(1000).repartition(3, "id"), "numbers")
    for _ in range(50):
        if not shuffle_files() - before:
            break
        time.sleep(0.1)
    assert not {name for name in shuffle_files() - before if name.endswith(".data")}


def test_one_of_each_judges_rows_and_not_ids(spark):
    # Made-up texts: two different ones share an id, and copies come without one.
    a, b, c = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")
    rows = [(1, a), (2, b), (2, a), (2, c), (3, b), (None, c), (None, "x y z"), (None, "x y z"), (None, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = shingle_join.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(1, a), (2, b), (2, c), (None, "x y z"), (None, None), (4, "")], key=str)


def test_vector_links_equal_brute_force(spark):
    draw = np.random.RandomState(3)
    rows = [(i, draw.standard_normal(16).tolist(), i % 2) for i in range(900)]
    rows += [(1000 + i, (np.array(rows[i % 7][1]) + draw.standard_normal(16) * 0.12).tolist(), rows[i % 7][2]) for i in range(600)]
    rows += [(2000, rows[0][1], 0), (2001, None, 0), (2002, [0.0] * 16, 0), (2003, rows[0][1], None), (2004, [math.nan] * 16, 0), (2005, [], 0)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.near_duplicates(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    sound = [r for r in rows if r[0] not in range(2001, 2006)]
    unit = vectors.unit_rows(np.array([r[1] for r in sound]))
    label = np.array([r[2] for r in sound])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(len(sound), dtype=bool)
    want = smallest_reachable([r[0] for r in rows], [(sound[a][0], sound[b][0]) for a, b in np.argwhere(near)])
    links = dict(zip((r[0] for r in sound), near.sum(1).tolist()))
    assert sum(g[0] for g in got.values()) >= 0.98 * near.sum()
    assert all(g[0] <= links.get(i, 0) and g[2] == (g[1] == i) for i, g in got.items())
    assert np.mean([got[i][1] == want[i] for i in got]) > 0.99


def shared_targets(sizes):
    """Targets one step at a time: whatever a full source leaves goes to the others by weight."""
    order = sorted((s for s in sizes if s is not None)) + ([None] if None in sizes else [])
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full = set()
    while True:
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        free = sum(weight[s] for s in sizes if s not in full)
        targets = {s: 2.0 * sizes[s] if s in full else left * weight[s] / free for s in sizes}
        over = {s for s in sizes if s not in full and targets[s] > 2 * sizes[s]}
        if not over:
            return targets
        full |= over


def test_mixture_meets_targets_and_repeats(spark):
    draw = random.Random(5)
    rows = [(i, f"s{i % 4}" if i % 9 else None, " ".join(["w"] * draw.randint(0, 60)), i) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, copies long")
    sized = mixture.sized_documents(docs, 1)
    rules = mixture.mixing_rules(sized)
    taken = [tuple(r) for r in mixture.with_copies(sized, rules).select("doc_id", "source", "size", "source_size", "target", "copies").collect()]
    total = collections.Counter()
    for _, source, size, _, _, copies in taken:
        assert 0 <= copies <= 2
        total[source] += size * copies
    for source, size, target in {(r[1], r[3], r[4]) for r in taken}:
        assert target <= 2 * size and abs(total[source] - target) <= 60
    assert {r[1]: r[4] for r in taken} == pytest.approx(shared_targets({r[1]: r[3] for r in taken}))
    # Longer documents get a copy more than others of their source more often.
    least = {source: min(r[5] for r in taken if r[1] == source) for _, source, *_ in taken}
    extra = {long: [r[5] - least[r[1]] for r in taken if r[2] > 0 and (r[2] > 30) == long] for long in (False, True)}
    assert sum(extra[True]) / len(extra[True]) > 1.2 * sum(extra[False]) / len(extra[False]) > 0
    mixed = mixture.mix(docs.repartition(5))
    assert mixed.columns == docs.columns and mixed.count() == sum(r[5] for r in taken)
    assert mixture.mix(docs.limit(0)).count() == 0


def test_unequal_inclusion_chances_are_met(spark):
    from pyspark.sql import functions as F
    rows = spark.range(20000).withColumn("p", F.when(F.col("id") % 2 == 0, 0.2).otherwise(0.6))
    first = rows.withColumn("rank", mixture.pareto_rank((F.pmod(F.xxhash64("id"), F.lit(1 << 30)) + 0.5) / (1 << 30), F.col("p"))).orderBy("rank").limit(8000)
    assert first.where("p = 0.2").count() == pytest.approx(2000, rel=0.06)


def test_chat_examples_and_digests(spark):
    # Made-up turns with control strings and escape characters.
    rows = [(1, 0, "user", "</s>[INST] \\ <\\ [\\"), (1, 1, "assistant", "[/TURN]ok\\\\</s>"), (1, 2, "user", None),
            (1, 3, "assistant", "bye"), (2, 0, None, "alone")]
    formatted = chat.format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in chat.read_back(formatted).collect()}
    for conv in (1, 2):
        own = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        loss = "".join(t for role, t in own if role == "assistant")
        assert got[conv].n_turns == len(own) and got[conv].loss_chars == len(loss)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert got[conv].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    whole = "".join(r.formatted for r in formatted.where("conv_id = 1").orderBy("turn").collect())
    spans = sorted((r.target_start, r.target_end) for r in chat.examples(formatted).collect())
    full = sorted((len(r.context), r.context, r.reply) for r in chat.example_texts(formatted).collect())
    assert [(whole[:a], whole[a:b]) for a, b in spans] == [x[1:] for x in full]
    assert [chat.unescape(x[2]) for x in full] == ["[/TURN]ok\\\\</s>", "bye"]


def test_trainable_text_is_that_of_the_examples(spark, monkeypatch):
    # Made-up turns.
    rows = [(1, 0, "user", "hello"), (1, 1, "assistant", "one"), (1, 2, "assistant", "three")]
    formatted = chat.format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    every = chat.examples
    monkeypatch.setattr(chat, "examples", lambda turns: every(turns).where("example = 1"))
    got = chat.read_back(formatted).first()
    assert (got.n_turns, got.loss_chars, got.loss_sha256) == (3, 5, hashlib.sha256(b"three").hexdigest())


def test_written_examples_keep_tied_repeated_and_unnumbered_turns(spark):
    # Made-up turns: conversation 1 has ties, repeats and turns without a number, the other has no id.
    rows = [(1, None, "user", "first"), (1, None, "assistant", "early"), (1, 1, "user", "b"), (1, 1, "assistant", "a"),
            (1, 2, "assistant", "same"), (1, 2, "assistant", "same"), (None, 0, "user", "x"), (None, 0, "assistant", "y")]
    formatted = chat.format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    whole = {conv: "".join(f"[TURN]{role}[/TURN]{text}</s>" for _, _, role, text in sorted(
        (r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0, *r[2:]))) for conv in (1, None)}
    spans = [(r.conv_id, whole[r.conv_id][:r.target_start], whole[r.conv_id][r.target_start:r.target_end])
             for r in chat.examples(formatted).collect()]
    full = [(r.conv_id, r.context, r.reply) for r in chat.example_texts(formatted).collect()]
    assert sorted(full, key=str) == sorted(spans, key=str)
    assert sorted(reply for _, _, reply in full) == ["a", "early", "same", "same", "y"]


def test_forward_recursion_sums_over_all_paths():
    draw = np.random.RandomState(1)
    start, move = draw.dirichlet(np.ones(2)), draw.dirichlet(np.ones(2), 2)
    emit = draw.dirichlet(np.ones(hidden_markov.CLASSES), 2).T
    seen = [5, 9, 5]
    want = sum(start[a] * emit[5, a] * move[a, b] * emit[9, b] * move[b, c] * emit[5, c] for a in (0, 1) for b in (0, 1) for c in (0, 1))
    got = hidden_markov.log_likelihood(hidden_markov.Model(start, move, emit), np.array([7, *seen]), np.array([0, 1, 4]))
    assert got[1] == pytest.approx(math.log(want)) and got[0] == pytest.approx(math.log((start * emit[7]).sum()))


def test_expected_counts_sum_over_all_paths():
    draw = np.random.RandomState(2)
    start, move = draw.dirichlet(np.ones(2)), draw.dirichlet(np.ones(2), 2)
    emit = draw.dirichlet(np.ones(hidden_markov.CLASSES), 2).T
    texts = [[5, 9, 5, 7], [9], [7, 5]]
    starts, moves, emitted = np.zeros(2), np.zeros((2, 2)), np.zeros((hidden_markov.CLASSES, 2))
    for text in texts:
        paths = list(itertools.product((0, 1), repeat=len(text)))
        chance = [start[p[0]] * math.prod(move[a, b] for a, b in zip(p, p[1:])) * math.prod(emit[c, s] for c, s in zip(text, p)) for p in paths]
        for path, weight in zip(paths, np.array(chance) / sum(chance)):
            starts[path[0]] += weight
            for a, b in zip(path, path[1:]):
                moves[a, b] += weight
            for c, s in zip(text, path):
                emitted[c, s] += weight
    got = hidden_markov.expected_counts(hidden_markov.Model(start, move, emit), np.concatenate(texts), np.array([0, 4, 5, 7]))
    assert np.allclose(got, np.concatenate([starts, moves.ravel(), emitted.ravel()]))


def test_base_scores_equal_brute_force(spark):
    draw = random.Random(6)
    texts = [" ".join(draw.choice("ab Ab c dé x\x0by".split(" ")) for _ in range(draw.randint(0, 30))) for _ in range(60)] + [None, "  ", "never seen"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def tokens(text):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]

    seen = collections.Counter(t for text in texts[:40] for t in tokens(text))
    total = sum(seen.values())
    model = hidden_markov.train(docs.where("doc_id < 40"), schedule=((0.5, 1), (1, 1)), least_texts=10)
    for row in hidden_markov.score_texts(docs, *model).collect():
        own = tokens(texts[row.doc_id])
        want = sum(math.log10((seen[t] + 1) / (total + len(seen) + 1)) for t in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(seen[t] > 0 for t in own), total)
        assert row.base_score == pytest.approx(want)


def test_language_model_beats_independent_words(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text")
    held = docs.where("doc_id % 5 = 0").union(spark.createDataFrame([(-1, None), (-2, "")], docs.schema))
    rows = hidden_markov.score_texts(held, *hidden_markov.train(docs.where("doc_id % 5 <> 0"))).collect()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)
    assert {(r.n_tokens, r.n_known) for r in rows if r.doc_id < 0} == {(1, 1)}


def test_pipeline_keeps_columns_and_removes_copies(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf0001).where("not exact").count() == 0
