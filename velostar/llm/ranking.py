"""Ranked lexical search of all documents for a set of texts, by norm buckets.

Every document is an *impact vector*: for each term of the searched texts,
how much the term's occurrences in the document are worth.  A score is the
product of this vector with a searched text's, so the search needs no index
of pairs.  Documents are ordered by the length of their vectors and taken
bucket by bucket:

* by the Cauchy-Schwarz inequality a bucket cannot hold a result for texts
  whose length times the bucket's greatest length is below the score that
  is needed by now;
* inside a bucket the text's heaviest coordinates are multiplied out and the
  inequality bounds the rest, which leaves few documents;
* those are scored exactly, in whole numbers.

Each task keeps its best results per text, so what is merged in the end does
not grow with the documents a term occurs in.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velostar.llm.common import slices
from velostar.sources.tables import written_once

TOP = 20
# Text of the searches that one pass over the documents answers; more are answered in further passes.
PASS_BYTES = 1 << 20
BUCKET = 256
# Coordinates that are multiplied out before a document is scored.
HEAVIEST = 8
_CHUNK = 1 << 20
# Terms are runs of ASCII letters and digits and of everything beyond ASCII; only A-Z is lower-cased.
_TERMS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def terms(text: bytes):
    """Lists of the UTF-8 text's terms, for a stretch of the text at a time."""
    at = 0
    while at < len(text):
        end = at + _CHUNK
        while end < len(text) and _TERMS[text[end]] != 32:
            end += 1
        yield text[at:end].translate(_TERMS).split()
        at = end


@dataclass
class Searches:
    """The searched texts as vectors over their common terms."""

    ids: list
    terms: dict[bytes, int]
    counts: np.ndarray

    @classmethod
    def of(cls, rows) -> Searches:
        found = [Counter(t for part in terms((r.text or "").encode("utf-8")) for t in part) for r in rows]
        known = {t: i for i, t in enumerate(sorted(set().union(*found)))}
        counts = np.zeros((len(rows), len(known)), np.int64)
        for row, terms_of in enumerate(found):
            for term, times in terms_of.items():
                counts[row, known[term]] = times
        return cls([r.id for r in rows], known, counts)


class BestResults:
    """Searches impact vectors for the documents with the highest scores per text."""

    def __init__(self, counts: np.ndarray, weights: np.ndarray, top: int):
        self.top, self.exact, self.root = top, counts * weights, np.sqrt(weights)
        across = counts * self.root
        self.length = np.linalg.norm(across, axis=1)
        self.heavy = np.argsort(-across, axis=1, kind="stable")[:, :HEAVIEST]
        self.heavy_values = np.take_along_axis(across, self.heavy, axis=1)
        self.light_length = np.sqrt(np.maximum(self.length ** 2 - (self.heavy_values ** 2).sum(axis=1), 0))
        self.needed = np.ones(len(counts), np.int64)
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in counts]

    def search(self, documents: np.ndarray, row: np.ndarray, term: np.ndarray, impact: np.ndarray) -> None:
        """Take in documents whose impacts are given as (row, term, impact), by row."""
        weighted = impact * self.root[term]
        length = np.sqrt(np.bincount(row, weighted ** 2, len(documents)))
        order = np.argsort(-length, kind="stable")
        ends = np.searchsorted(row, np.arange(len(documents) + 1))
        for at in range(0, len(order), BUCKET):
            members = order[at:at + BUCKET]
            # A hair of slack keeps rounding from hiding a result.
            asked = np.flatnonzero(self.length * length[members[0]] * (1 + 1e-9) >= self.needed)
            if not len(asked):
                return
            size = ends[members + 1] - ends[members]
            inside = np.repeat(ends[members], size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            held = np.zeros((len(members), len(self.root)), np.int64)
            held[np.repeat(np.arange(len(members)), size), term[inside]] = impact[inside]
            for text in asked.tolist():
                heavy = self.heavy[text]
                values = held[:, heavy] * self.root[heavy]
                light = np.sqrt(np.maximum(length[members] ** 2 - (values ** 2).sum(axis=1), 0))
                bound = values @ self.heavy_values[text] + self.light_length[text] * light
                near = np.flatnonzero(bound * (1 + 1e-9) + 1e-3 >= self.needed[text])
                if len(near):
                    used = np.flatnonzero(self.exact[text])
                    self._keep(text, documents[members[near]], held[np.ix_(near, used)] @ self.exact[text, used])

    def _keep(self, text: int, documents: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.needed[text]
        if good.any():
            documents = np.r_[self.best[text][0], documents[good]]
            scores = np.r_[self.best[text][1], scores[good]]
            order = np.lexsort((documents, -scores))[:self.top]
            self.best[text] = documents[order], scores[order]
            if len(order) == self.top:
                self.needed[text] = scores[order[-1]]


def rank_documents(docs: DataFrame, searches: DataFrame, top: int = TOP, id_column: str = "doc_id",
                   text_column: str = "text", search_id: str = "item_id", search_text: str = "text") -> DataFrame:
    """The ``top`` best documents for each search: (search id, ``rank``, id, ``score``).

    The score rewards frequent occurrences of rare terms, in short documents
    above all.  Documents without any of a search's terms aren't listed; equal
    scores are ordered by id.  Missing texts have no terms.  Repeated document
    rows are ranked one by one, those without an id first among equal scores;
    equal search rows count once and searches that share an id are answered
    one by one.  Other columns are ignored; an empty table on either side
    gives no rows.
    """
    texts = searches.select(F.col(search_id).alias("id"), F.col(search_text).alias("text")).distinct()
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes, out = 1 + size // PASS_BYTES, None
    for number in range(passes):
        rows = texts.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == number).collect()
        found = _one_pass(docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text")),
                          Searches.of(rows), top)
        found = found.select(F.lit(number).alias("pass"), "*")
        out = found if out is None else out.union(found)
    best = Window.partitionBy("pass", "search").orderBy(F.desc("score"), "doc")
    return (out.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select(F.col("id").alias(search_id), "rank", F.col("doc").alias(id_column), "score"))


def _one_pass(docs: DataFrame, searches: Searches, top: int) -> DataFrame:
    """(search, id, doc, score): each task's best documents for each search."""
    spark = docs.sparkSession
    known = spark.sparkContext.broadcast(searches)

    def count(batches):
        number = known.value.terms.get
        for batch in batches:
            for part in slices(batch):
                lengths, held, times = [], [], []
                for text in part.column(1):
                    length, counts = 0, Counter()
                    for some in terms(text.as_py() or b""):
                        length += len(some)
                        counts.update(map(number, some))
                    counts.pop(None, None)
                    lengths.append(length)
                    held.append(list(counts))
                    times.append(list(counts.values()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(lengths, pa.int64()), pa.array(held, pa.list_(pa.int32())),
                     pa.array(times, pa.list_(pa.int64()))], names=["doc", "length", "terms", "times"])

    counted = written_once(docs.select("doc", F.col("text").cast("binary")).mapInArrow(
        count, "doc long, length long, terms array<int>, times array<long>"), "ranking")
    filled, total = counted.agg(F.count_if(F.col("length") > 0), F.sum("length")).first()
    holders = np.zeros(len(searches.terms), np.int64)
    for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[r["term"]] = r["count"]
    weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)

    def search(batches):
        results = BestResults(known.value.counts, weights, top)
        for batch in batches:
            doc, length, held, times = batch.columns
            row = np.repeat(np.arange(len(doc)), held.value_lengths().to_numpy())
            norm = 75 + 25 * length.to_numpy() * filled // max(total, 1)
            times = times.flatten().to_numpy()
            impact = 1_000_000_000 * times // (1000 * times + 12 * norm[row])
            # Rows without an id are told apart from others by the least number there is.
            results.search(doc.fill_null(-1 << 63).to_numpy(), row, held.flatten().to_numpy(), impact)
        found = [(text, known.value.ids[text], int(d) if d != -1 << 63 else None, int(s))
                 for text, (docs_of, scores) in enumerate(results.best) for d, s in zip(docs_of, scores)]
        if found:
            text, ids, doc, score = zip(*found)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (text, ids, doc, score)],
                                             names=["search", "id", "doc", "score"])

    return counted.where(F.size("terms") > 0).mapInArrow(search, "search long, id long, doc long, score long")
