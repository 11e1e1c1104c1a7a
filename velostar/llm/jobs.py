"""Runnable corpus jobs: ``job(spark, folder) -> DataFrame`` over ``documents.parquet`` or ``embeddings.parquet``.

Each job applies one operator to every whole document or vector.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.llm import bpe, mixing, packing, quality, repeats, simhash, toxicity, whitening
from velostar.llm.common import read_documents, read_labels, read_table
from velostar.llm.exact import exact_duplicates
from velostar.llm.near_vectors import near_duplicate_vectors
from velostar.llm.ranking import rank_documents
from velostar.llm.shards import balanced_shards

SHARDS = 40
VOCABULARY = "word_bpe_49k.json"


def vocabulary_file(folder: str | None = None) -> str:
    """The tokenizer file's content; its folder defaults to the TOKENIZER_DIR variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], VOCABULARY).read_text(encoding="utf-8")


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents are exact copies, and which one of each group stays."""
    return exact_duplicates(read_documents(spark, sf_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deal all documents into shards of near-equal bytes, equal texts together."""
    return balanced_shards(read_documents(spark, sf_dir), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    return bpe.encode_documents(read_documents(spark, sf_dir), vocabulary_file()).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place every document's tokens in as few sequences as possible."""
    return packing.pack_documents(read_documents(spark, sf_dir), vocabulary_file()).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprints of every document and the near-duplicate group each belongs to."""
    return simhash.near_duplicates(read_documents(spark, sf_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur elsewhere too."""
    return repeats.without_repeats(read_documents(spark, sf_dir)).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def _held_out(folds: int, fold: int):
    """True for documents whose id falls in the fold that no model may learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def score_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The chance that each document is good text; a quarter of the labels is held out."""
    docs, held_out = read_documents(spark, sf_dir), _held_out(4, 2)
    model = quality.train(docs, read_labels(spark, sf_dir).where(~held_out))
    return quality.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The chance that each document is toxic; a fifth of the labels is held out."""
    docs, held_out = read_documents(spark, sf_dir), _held_out(5, 0)
    model = toxicity.train(docs, read_labels(spark, sf_dir).where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def score_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How probable each document is to a model learnt from four fifths of them, and its bits per byte."""
    docs, held_out = read_documents(spark, sf_dir), _held_out(5, 1)
    return mixing.score_texts(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def whiten_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The uncorrelated components of every embedding, one row per component."""
    vectors = read_table(spark, sf_dir, "embeddings")
    model = whitening.fit(vectors)
    return whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.lit(model.explained).cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"))


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which embeddings of one label are nearly equal, and the one of each group that stays."""
    return near_duplicate_vectors(read_table(spark, sf_dir, "embeddings"))


def search_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that share most with each benchmark item."""
    return rank_documents(read_documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark"))
