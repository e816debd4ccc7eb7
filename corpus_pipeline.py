"""Prepare training text: filter, deduplicate, mix and tokenize a document table.

Each stage takes (spark, docs, data_dir) and works on what the stage before it
kept; ``run`` writes every stage's result as Parquet before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sensor_risk.llm import mixture, pieces, quality, shingle_join
from sensor_risk.llm.jobs import QUALITY_LIMIT, fit_document_quality
from sensor_risk.llm.repetition import repetition
from sensor_risk.llm.storage import read, stored


def drop_poor_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that the quality classifier accepts."""
    trees = fit_document_quality(docs, read(spark, data_dir, "labels"))
    return docs.where(quality.quality_score("text", trees) >= QUALITY_LIMIT)


def drop_repetitive(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that pass the repetition rules."""
    return docs.where(repetition("text")["kept"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return shingle_join.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as its source's weight asks for."""
    return mixture.mix(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    encoded = pieces.encoded_texts(docs.select("doc_id", "lang", "source", "text"), pieces.default_model())
    return encoded.select(
        "doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"))


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("quality rules", drop_repetitive),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources", mix_sources),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
