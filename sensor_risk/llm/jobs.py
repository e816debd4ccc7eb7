"""Corpus jobs over the text tables: each takes a session and a data folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from sensor_risk.llm import (clusters, codes, hidden_markov, id_files, mixture, pieces, quality, repeats, shingle_join,
                             token_counts, vectors)
from sensor_risk.llm.repetition import repetition
from sensor_risk.llm.storage import id_remainder, read, stored
from sensor_risk.session import run_folder

QUALITY_LIMIT = 0.3
END_OF_TEXT = 1


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_token_counts(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Number of unigram tokens of every document, to plan token budgets."""
    count = token_counts.token_count("text", model_path or pieces.default_model())
    return read(spark, data_dir, "documents").select("doc_id", count.alias("n_tokens"))


def document_pieces(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Encode every document, decode it again and give digests of both, to compare tokenized corpora."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return pieces.encoded_texts(docs, model_path or pieces.default_model()).select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def duplicate_vectors(spark: SparkSession, data_dir: str, threshold: float = 0.98) -> DataFrame:
    """Links, component and verdict of every embedding, to drop near copies."""
    return vectors.near_duplicates(read(spark, data_dir, "embeddings"), threshold)


def document_mixture(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Words that a mix of the sources takes of every document."""
    sized = stored(mixture.sized_documents(read(spark, data_dir, "documents"), seed), "sizes")
    return mixture.with_copies(sized, mixture.mixing_rules(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a language model of six sevenths of them."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = id_remainder("doc_id", 7) == 2
    scored = hidden_markov.score_texts(docs, *hidden_markov.train(docs.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    return read(spark, data_dir, "documents").select("doc_id", repetition("text").alias("r")).select("doc_id", "r.*")


def fit_document_quality(docs: DataFrame, labels: DataFrame) -> quality.Trees:
    """Learn from four fifths of the labels; the others stay held out."""
    return quality.fit_quality(docs, labels.where(id_remainder("doc_id", 5) != 0))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, with a fifth held out from learning."""
    docs = read(spark, data_dir, "documents")
    trees = fit_document_quality(docs, read(spark, data_dir, "labels"))
    return (docs.select("doc_id", quality.quality_score("text", trees).alias("score"))
            .select("doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), "score",
                    (F.col("score") >= QUALITY_LIMIT).cast("int").alias("predicted")))


def document_id_files(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the corpus as token-id files and give position, length and checksum of every document read back."""
    path = tokenizer_path or word_tokenizer()
    ids = stored(read(spark, data_dir, "documents").select(
        F.col("doc_id").cast("long"), id_files.encode_words("text", path, END_OF_TEXT).alias("ids")), "ids")
    folder = run_folder(spark, "id-files")
    id_files.write_id_files(ids, folder, id_files.encoder(path).library.get_vocab_size())
    return id_files.read_id_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def similar_documents(spark: SparkSession, data_dir: str, percent: int = 80) -> DataFrame:
    """Component of every document among those whose five-word shingles are mostly the same."""
    return shingle_join.similar_components(read(spark, data_dir, "documents"), percent)


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight-byte code of every embedding, with its error, its label's, and a digest of the codebooks."""
    found, books = codes.codes(read(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    code = F.lower(F.array_join(F.transform("code", lambda i: F.lpad(F.hex(i), 2, "0")), ""))
    by_label = found.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return found.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def documents_without_repeats(spark: SparkSession, data_dir: str, length: int = 50) -> DataFrame:
    """What is left of every document once strings that an earlier one holds are cut out."""
    return repeats.without_repeats(read(spark, data_dir, "documents"), length).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding, with its distance, the inertia and a digest of the centroid."""
    centroid = F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary")
    return clusters.clusters(read(spark, data_dir, "embeddings")).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(centroid, 256).alias("centroid_sha256"))
