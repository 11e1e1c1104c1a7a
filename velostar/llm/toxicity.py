"""Toxicity by a classifier that is told to ignore who is mentioned.

A logistic model over words and word beginnings learns from labelled texts.
A plain model also learns that groups which are often insulted are insults
themselves.  To prevent that, every labelled sentence that names a group is
paired with a copy that names another one, and training is penalised for any
difference between the two scores.

The model is fitted on a bounded sample of labelled texts; texts are scored
whole, in parallel.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostar.llm.common import giving_back, slices, text_or_empty

# Labelled rows used for training at most.
TRAIN_ROWS = 8_000
BUCKETS = 1 << 18
BEGINNINGS = (4, 5, 6)
REMEMBERED_WORDS = 200_000
# Features seen less often than this in training cannot be told from chance.
RARE = 8
# Words that name groups of people, by language; words of one set take each other's place.
IDENTITY_TERMS = (
    ("women", "men", "muslims", "jews", "christians", "hindus", "immigrants", "refugees", "gays", "lesbians",
     "blacks", "whites", "asians", "africans", "foreigners"),
    ("muslim", "jewish", "christian", "hindu", "gay", "lesbian", "black", "white", "asian", "african", "disabled"),
    ("mujeres", "hombres", "musulmanes", "judíos", "cristianos", "inmigrantes", "refugiados", "extranjeros"),
    ("frauen", "männer", "muslime", "juden", "christen", "einwanderer", "flüchtlinge", "ausländer"),
    ("femmes", "hommes", "musulmans", "juifs", "chrétiens", "immigrés", "réfugiés", "étrangers"),
)
_SENTENCE = re.compile(r"(?<=[.!?\n])\s*")
_EDGES = ".,;:!?\"'()[]{}<>*#$%&|-_/"


def words_of(text: str) -> set[str]:
    """The distinct lower-cased words of a text, without punctuation around them."""
    return {w.strip(_EDGES) for w in set(text.lower().split())} - {""}


def features(word: str) -> list[int]:
    """Hash buckets of the word and of its beginnings."""
    raw = [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) >= n)]
    return [zlib.crc32(r.encode("utf-8", "replace")) % BUCKETS for r in raw]


def counterfactuals(text: str, terms=IDENTITY_TERMS) -> list[tuple[set[str], set[str]]]:
    """For each sentence that names groups: the words it loses and gains when the next
    group of the set is named instead."""
    swap = {t: s[(i + 1) % len(s)] for s in terms for i, t in enumerate(s)}
    out = []
    for sentence in _SENTENCE.split(text) if not swap.keys().isdisjoint(words_of(text)) else ():
        words = words_of(sentence)
        if named := words & swap.keys():
            swapped = (words - named) | {swap[w] for w in named}
            out.append((words - swapped, swapped - words))
    return out


@dataclass
class ToxicityModel:
    bias: float
    weights: np.ndarray

    def word_score(self, word: str) -> float:
        return float(self.weights[features(word)].sum())


class _Rows:
    """Sparse rows of feature counts with the two products that training needs."""

    def __init__(self, rows: list[list[int]], signs: list[list[int]] | None = None):
        self.n = len(rows)
        self.row = np.repeat(np.arange(self.n, dtype=np.int32), [len(r) for r in rows])
        self.col = np.fromiter((f for r in rows for f in r), np.int32)
        self.sign = None if signs is None else np.fromiter((s for r in signs for s in r), np.float32)

    def drop_rare(self, least: int) -> None:
        """Forget features that occur fewer than ``least`` times in all rows together."""
        stays = np.bincount(self.col, minlength=BUCKETS)[self.col] >= least
        self.row, self.col = self.row[stays], self.col[stays]

    def times(self, weights):
        values = weights[self.col] if self.sign is None else weights[self.col] * self.sign
        return np.bincount(self.row, values, self.n)

    def back(self, errors):
        values = errors[self.row] if self.sign is None else errors[self.row] * self.sign
        return np.bincount(self.col, values, BUCKETS)


def fit(texts: list[str], toxic: list[int], fairness: float = 1.0, shrink: float = 5e-4,
        steps: int = 80, rate: float = 0.05, terms=IDENTITY_TERMS) -> ToxicityModel:
    """Minimise log loss + ``fairness`` * mean squared counterfactual score change
    + ``shrink`` * total weight size, by Adam over all rows."""
    known = lru_cache(REMEMBERED_WORDS)(features)
    rows = _Rows([[f for w in words_of(t) for f in known(w)] for t in texts])
    rows.drop_rare(RARE)
    pairs = [p for t in texts for p in counterfactuals(t, terms)]
    swaps = _Rows([[f for side in p for w in sorted(side) for f in features(w)] for p in pairs],
                  [[s for side, s in zip(p, (1, -1)) for w in sorted(side) for _ in features(w)] for p in pairs])
    y = np.asarray(toxic, float)
    share = min(max(y.mean(), 1e-3), 1 - 1e-3)
    balance = np.where(y == 1, 0.5 / share, 0.5 / (1 - share)) ** 0.5
    w, b = np.zeros(BUCKETS), float(np.log(share / (1 - share)))
    mean, square = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    for step in range(1, steps + 1):
        error = (1 / (1 + np.exp(-np.clip(rows.times(w) + b, -30, 30))) - y) * balance / len(y)
        slope = np.r_[rows.back(error) + shrink * np.sign(w), error.sum()]
        if swaps.n:
            slope[:-1] += swaps.back(2 * fairness * swaps.times(w) / swaps.n)
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        move = rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        w, b = w - move[:-1], b - move[-1]
    w[np.abs(w) < rate] = 0
    return ToxicityModel(b, w.astype(np.float32))


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "toxic", train_rows: int = TRAIN_ROWS) -> ToxicityModel:
    """Fit on at most ``train_rows`` documents labelled 0 or 1, chosen by a hash of their id.

    Missing and other labels are ignored; without any, every text scores 0.
    """
    chosen = (labels.where(F.col(label_column).isin(0, 1))
              .select(F.col(id_column).alias("_label_id"), F.col(label_column).cast("int").alias("_label"))
              .orderBy(F.xxhash64("_label_id"), "_label_id").limit(train_rows))
    # Distinct words are all that training uses, so only they travel.
    rows = docs.join(chosen, docs[id_column] == F.col("_label_id")).select(
        text_or_empty(text_column).alias("text"), "_label")
    texts, toxic = [], []
    for text, label in rows.toLocalIterator():
        texts.append(text)
        toxic.append(label)
    if not texts:
        return ToxicityModel(-30.0, np.zeros(BUCKETS, np.float32))
    return fit(texts, toxic)


def _chances(model: ToxicityModel) -> Callable[[pa.Array], pa.Array]:
    """A function from texts to the chances that they are toxic, which remembers words."""
    known = {}

    def of(texts):
        sums = []
        for text in texts.to_pylist():
            total = model.bias
            for word in words_of(text):
                value = known.get(word)
                if value is None:
                    if len(known) >= REMEMBERED_WORDS:
                        known.clear()
                    value = known[word] = model.word_score(word)
                total += value
            sums.append(total)
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(sums, float), -30, 30))))

    return of


def score(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id",
          text_column: str = "text") -> DataFrame:
    """One row per document: (id, ``score``), the chance that the whole text is toxic.

    Missing texts score as empty ones; repeated rows and missing ids pass
    through; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches):
        chances = _chances(shared.value)
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([part.column(0), chances(part.column(1))], names=[id_column, "score"])

    return docs.select(F.col(id_column).cast("long"), text_or_empty(text_column).alias("text")).mapInArrow(
        giving_back(scored), f"`{id_column}` long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, id_column: str = "doc_id",
               text_column: str = "text") -> DataFrame:
    """``docs`` without the texts that score ``threshold`` or more; columns stay as they are.

    Each row is judged by its own text, whatever its id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches):
        chances = _chances(shared.value)
        for texts in batches:
            parts = slices(pa.RecordBatch.from_arrays([texts], names=["text"]))
            yield pa.concat_arrays([pa.array([], pa.float64()), *(chances(part.column(0)) for part in parts)])

    @F.arrow_udf("double")
    def chance(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return giving_back(scored)(batches)

    return docs.where(chance(text_or_empty(text_column)) < threshold)
