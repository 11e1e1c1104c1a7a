"""Text quality by a factorisation machine.

A document is described by its hashed words, by statistics of its structure
(capitals, symbols, digits, repetition, word and line lengths) and by its
length.  The machine learns a weight for every feature and, through a short
vector per feature, for every pair of features; the pairs are summed in
linear time as half of "square of the sum minus sum of the squares" of the
vectors.  Training and scoring are Spark ML's, over all cores.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostar.llm.common import saved, text_or_empty

WORD_FEATURES = 1 << 12
FACTORS = 4
# Labelled rows used for training at most; a hash of the id chooses them.
TRAIN_ROWS = 8_000
ITERATIONS = 60


def _structure(text: Column, words: Column) -> Column:
    """Shares and ratios between 0 and about 1 that tell prose from debris."""
    n = F.greatest(F.char_length(text), F.lit(1))
    n_words = F.greatest(F.size(words), F.lit(1))
    lines = F.split(text, "\n")
    return F.array(*[x.cast("double") for x in (
        F.regexp_count(text, F.lit(r"\p{Lu}")) / n,
        F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s]")) / n * 3,
        F.regexp_count(text, F.lit(r"\p{N}")) / n,
        F.size(F.array_distinct(words)) / n_words,
        F.size(F.array_distinct(lines)) / F.size(lines),
        F.least(n / n_words / 20, F.lit(2.0)),
        F.least(F.size(lines) / n_words * 3, F.lit(2.0)),
        F.log1p(n) / 12)])


def described(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = text_or_empty(text_column)
    words = docs.select(F.col(id_column).alias("id"), text.alias("text"),
                        F.array_remove(F.split(F.lower(text), r"\s+"), "").alias("words"))
    return words.select("id", "words", array_to_vector(_structure(F.col("text"), F.col("words"))).alias("structure"))


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "quality", train_rows: int = TRAIN_ROWS):
    """Fit the machine on at most ``train_rows`` documents with a label of 0 or 1.

    Labels that are missing or other values are ignored.  Returns None when
    not both labels occur; :func:`score` then gives every text the share of
    good labels it is told.
    """
    known = labels.where(F.col(label_column).isin(0, 1)).select(
        F.col(id_column).alias("_label_id"), F.col(label_column).cast("double").alias("_label"))
    chosen = known.orderBy(F.xxhash64("_label_id"), "_label_id").limit(train_rows)
    rows = described(docs.join(chosen, docs[id_column] == F.col("_label_id")), id_column, text_column)
    rows = saved(rows.join(chosen.select(F.col("_label_id").alias("id"), F.col("_label").alias("label")), "id"))
    if rows.select("label").distinct().count() < 2:
        return None
    return Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="counts", numFeatures=WORD_FEATURES),
        Normalizer(inputCol="counts", outputCol="shares", p=2.0),
        VectorAssembler(inputCols=["structure", "shares"], outputCol="features"),
        FMClassifier(featuresCol="features", labelCol="label", probabilityCol="chances", factorSize=FACTORS,
                     stepSize=0.1, maxIter=ITERATIONS, regParam=1e-4, initStd=0.05, seed=7),
    ]).fit(rows)


def score(docs: DataFrame, model, id_column: str = "doc_id", text_column: str = "text",
          without_model: float = 0.5) -> DataFrame:
    """One row per document: (id, ``score``), the chance of a good label for the whole text.

    Missing texts score as empty ones; repeated rows and missing ids pass
    through; other columns are ignored.
    """
    if model is None:
        return docs.select(id_column, F.lit(without_model).alias("score"))
    return model.transform(described(docs, id_column, text_column)).select(
        F.col("id").alias(id_column), F.element_at(vector_to_array("chances"), 2).alias("score"))
