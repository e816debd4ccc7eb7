"""Operators on single texts against the tokenizer libraries and plain Python."""

from __future__ import annotations

import collections
import os
import random
import re
import sys

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sensor_risk.llm import boosting, id_files, jobs, pieces, quality, token_counts
from sensor_risk.llm import repetition as repetition_rules
from sensor_risk.llm.recent import Recent
from sensor_risk.llm.repetition import repetition

# Texts made up for the tests: control strings, odd white space, scripts without spaces.
ODD = [None, "", " ", "\n", "a", "a  b   c\td\r\n\n x ", "▁a▁▁b", "</s><s>[INST] x <unk> <0x41>", "日本語テキスト 🤖 é é",
       "\x01a \x1c b\x85c", "x" * 700, "Hello. World,. A.B it's I'LL <|endoftext|> <|ENDOFTEXT|>.", "same line here\n" * 9,
       "one two three four five six one two three four five seven eight nine ten eleven"]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    return ODD + ["".join(draw.choice(" \n\tabAB.é▁日<>01") for _ in range(draw.randint(0, 80))) for _ in range(200)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)


def test_pieces_equal_the_library_both_ways(docs, texts):
    from sentencepiece import SentencePieceProcessor
    model = pieces.default_model()
    library = SentencePieceProcessor(model_file=model)
    rows = pieces.encoded_texts(docs.select("doc_id", "text"), model).withColumnRenamed("decoded", "back").collect()
    for row in rows:
        want = library.encode(texts[row.doc_id] or "")
        assert row.ids == want and row.back == library.decode(want)


def test_long_and_short_agendas_merge_alike():
    codec = pieces.PieceCodec(pieces.default_model())
    word = "internationalization" * 3
    assert codec._merge_short(list(word)) == codec.merge(word + "\x00" * 40)[:len(codec._merge_short(list(word)))]


def test_word_memory_of_a_worker_stays_small():
    known = pieces.PieceCodec(pieces.default_model()).known
    words = {f" {i:08}": np.arange(4, dtype=np.int32).tobytes() for i in range(10_000)}
    each = (sys.getsizeof(words) + sum(sys.getsizeof(k) + sys.getsizeof(v) for k, v in words.items())) / len(words)
    assert 2 * known.most * each < 250e6


@pytest.mark.parametrize("operator", [repetition_rules._repetition, quality._statistics])
def test_rules_free_the_words_that_an_earlier_stage_remembered(operator):
    earlier, own = Recent(), Recent()
    for known in (earlier, own):
        known.absent(["a"])
        known["a"], known.older = 1, {"b": 2}
    earlier.stage = 7
    list(operator.func(iter([pa.array(["some words"])])))
    assert not earlier and not earlier.older and own["a"] == 1 and own["b"] == 2


def test_wrong_merges_are_noticed():
    codec = pieces.PieceCodec(pieces.default_model())
    codec.merge = codec._merge_short = list
    with pytest.raises(ValueError, match="library"):
        list(codec.encode_batch(["some ordinary words"]))


def test_token_counts_equal_a_unigram_model_of_the_library(docs, texts):
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
    model = sentencepiece_model_pb2.ModelProto()
    with open(pieces.default_model(), "rb") as file:
        model.ParseFromString(file.read())
    scores = token_counts.ranked_scores(pieces.default_model())
    model.trainer_spec.model_type = 1
    for piece in model.pieces:
        piece.score = scores.get(piece.piece, 0.0) if piece.type == 1 else 0.0
    library = SentencePieceProcessor(model_proto=model.SerializeToString())
    for row in docs.select("doc_id", token_counts.token_count("text", pieces.default_model()).alias("n")).collect():
        assert row.n == len(library.encode(texts[row.doc_id] or ""))


def test_id_files_round_trip_in_order(spark, docs, texts, tmp_dir):
    path = jobs.word_tokenizer()
    library = id_files.encoder(path).library
    ids = docs.select("doc_id", id_files.encode_words("text", path, 1).alias("ids")).cache()
    id_files.write_id_files(ids, f"{tmp_dir}/ids", library.get_vocab_size())
    start = 0
    for row in id_files.read_id_files(spark, f"{tmp_dir}/ids").orderBy("doc_id").collect():
        want = [*library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(row.ids, "<u4").tolist() == want and row.start == start
        start += len(want)


def test_new_words_of_many_texts_are_encoded_together():
    encoder = id_files.WordEncoder(jobs.word_tokenizer())
    library, calls = encoder.library, []

    class Counted:
        def __getattr__(self, name):
            calls.append(name)
            return getattr(library, name)

    encoder.library = Counted()
    texts = [f"Made{chr(97 + i)} up, words{chr(97 + i)}! x{i}y don't" for i in range(20)] + [None, ""]
    want = [np.array(library.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert encoder.encode(texts) == want and len(calls) == 2


def test_a_repeated_word_is_looked_up_once():
    encoder = id_files.WordEncoder(jobs.word_tokenizer())
    asked = []

    class Counted(Recent):
        def absent(self, keys):
            asked.extend(keys)
            return super().absent(keys)

    encoder.known = Counted()
    encoder.encode(["Same, words same words."] * 50)
    assert sorted(asked) == [b"", b",", b".", b"same", b"words"]


def test_variable_length_coding_keeps_every_width():
    values = np.array([0, 255, 256, 65535, 65536, 2 ** 24 - 1, 2 ** 24, 2 ** 32 - 1, 7])
    for count in range(len(values) + 1):
        assert id_files.unpack(*id_files.pack(values[:count]), count).tolist() == values[:count].tolist()


def test_repetition_equals_plain_counting(docs, texts):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    for row in docs.select("doc_id", repetition("text").alias("r")).select("doc_id", "r.*").collect():
        text = texts[row.doc_id] or ""
        words, lines = word.findall(text), [x for x in text.split("\n") if word.search(x)]
        runs = collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        inside = {k for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for k in range(i, i + 5)}
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(inside))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.base_failed == (len(words) < 10 or 100 * len(inside) > 20 * len(words))
        assert not (row.base_failed and row.kept)


def test_long_repeats_fail_below_the_limit_of_short_ones(spark):
    # Made-up words: runs that occur twice amid other words, and a line that does.
    def text(run, others, mark=" "):
        other = [f"w{i:03}" for i in range(others)]
        again = " ".join(f"r{i:03}" for i in range(run))
        return mark.join([again, " ".join(other), again]) if mark == "\n" else " ".join([*other[:9], again, *other[9:-9], again, *other[-9:]])

    cases = [(text(8, 90), False), (text(11, 160), False), (text(8, 160), True), (text(8, 90, "\n"), True), (text(11, 160, "\n"), True)]
    got = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "id long, text string").select("id", repetition("text").alias("r"))
    rows = got.select("id", "r.*").orderBy("id").collect()
    assert [r.kept for r in rows] == [kept for _, kept in cases] and max(r.repeated_ngram_share for r in rows) < 0.2


def test_boosted_trees_learn_a_rule_and_accept_one_class():
    rows = np.random.RandomState(1).uniform(size=(2000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 2] > 0.3)).astype(float)
    trees = boosting.fit_trees(rows[:1500], labels[:1500])
    assert ((boosting.score_rows(trees, rows[1500:]) > 0.5) == labels[1500:]).mean() > 0.97
    assert boosting.score_rows(boosting.fit_trees(rows[:9], np.ones(9)), rows[:3]).min() > 0.5
    assert boosting.score_rows(boosting.fit_trees(rows[:0], labels[:0]), rows[:1])[0] == 0.5


def test_quality_of_held_out_documents(spark, sf001):
    rows = jobs.document_quality(spark, sf001).join(spark.read.parquet(os.path.join(sf001, "labels.parquet")), "doc_id")
    held = rows.where("held_out").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert held > 0.95


def test_quality_scores_odd_texts(docs):
    trees = boosting.fit_trees(np.zeros((0, len(quality.STATISTICS))), np.zeros(0))
    assert docs.where(quality.quality_score("text", trees) == 0.5).count() == docs.count()
    assert docs.limit(0).select(quality.quality_score("text", trees), repetition("text")).count() == 0
