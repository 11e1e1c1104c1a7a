"""From raw documents to packed training sequences, in five stages.

Every stage takes ``(spark, docs, sf_dir)``, works on all documents that the
stage before it kept and returns the documents it keeps, in the same
columns; the last one returns token sequences.  Between stages the documents
are written to the shared work folder, so a lost executor costs at most the
stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velostar.llm import exact, packing, repeats, simhash, toxicity
from velostar.llm.common import read_documents, read_labels
from velostar.llm.jobs import vocabulary_file
from velostar.session import work_dir

# About fifty short words: the shortest passage that is cut when it occurs more than once.
PASSAGE_BYTES = 200


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that a model of the labelled ones finds toxic."""
    return toxicity.drop_toxic(docs, toxicity.train(read_documents(spark, sf_dir), read_labels(spark, sf_dir)))


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all documents with equal text."""
    return exact.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of documents with nearly equal fingerprints."""
    return simhash.drop_near_duplicates(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts."""
    return repeats.drop_repeats(docs, PASSAGE_BYTES)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack_documents(docs, vocabulary_file())


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in ``sf_dir``."""
    docs, folder = read_documents(spark, sf_dir), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
