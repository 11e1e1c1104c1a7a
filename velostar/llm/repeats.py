"""Removing passages that occur more than once anywhere in a corpus.

The repeated windows of ``threshold`` bytes are found as a depth-limited
radix sort of all suffixes finds them: passes order the suffixes by ever
more of their leading bytes, only up to the threshold, and what is equal in
the end is a repeated window.  The digits, most significant first, are

1. the window's anchor block (see :mod:`velostar.llm.windows`), which all
   window starts of a *run* share, so that a run is sorted as one item;
2. the run's whole content: equal runs settle all their windows at once;
3. the single window, for runs that share an anchor but differ otherwise,
   as they do at the edges of a repeated passage.

Digits are compared by hash: 64 bits for the anchor, which only preselects,
and 128 bits for contents and windows.  Items that are equal within a piece
of a task's input are settled on the spot and only one of them takes part in
the sort, so a passage that a third of all documents share does not pile up
in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velostar.llm.common import giving_back, saved, slices
from velostar.llm.windows import PIECE_BYTES, Hashes, Powers, runs

THRESHOLD = 400
_ITEM = "key long, start long, count long, digit long, rest long, rest2 long, copies int"
# Values of ``copies``: none seen yet, some in the same piece of input, and being one of those.
_ALONE, _LEADING, _SETTLED = 0, 1, 2


def _items(key, start, count, digit, rest, rest2) -> pa.RecordBatch:
    """Rows to sort.  Of equal ones the row with the least key keeps its digit; the others
    are settled, and dealt out evenly instead."""
    order = np.lexsort((start, key))
    key, start, count, digit, rest, rest2 = (c[order] for c in (key, start, count, digit, rest, rest2))
    _, first, times = np.unique(np.stack([digit, rest, rest2], axis=1).view("V24").ravel(),
                                return_index=True, return_counts=True)
    copies = np.full(len(digit), _SETTLED, np.int32)
    copies[first] = np.where(times > 1, _LEADING, _ALONE)
    spread = (key ^ (start * 0x9E3779B97F4A7C1)) * 0x5851F42D4C957F2D
    return pa.RecordBatch.from_arrays(
        [pa.array(c) for c in (key, start, count, np.where(copies == _SETTLED, spread, digit), rest, rest2, copies)],
        names=[f.split()[0] for f in _ITEM.split(", ")])


def _sorted(items: DataFrame, spare_one: bool) -> tuple[DataFrame, Column, Column]:
    """Items beside their neighbours in sorted order; whether one is to go, as it equals
    another (with ``spare_one``: another before it); whether it is the first of several
    different ones under its digit."""
    order = Window.partitionBy("digit").orderBy("rest", "rest2", "key", "start")
    group = Window.partitionBy("digit")
    placed = items.select(
        "*", *[f(c).over(order).alias(f"{name}_{c}") for name, f in (("last", F.lag), ("next", F.lead))
               for c in ("rest", "rest2")],
        (F.min("rest").over(group) != F.max("rest").over(group)).alias("mixed"))
    as_last = F.col("last_rest").eqNullSafe(F.col("rest")) & F.col("last_rest2").eqNullSafe(F.col("rest2"))
    as_next = F.col("next_rest").eqNullSafe(F.col("rest")) & F.col("next_rest2").eqNullSafe(F.col("rest2"))
    goes = (F.col("copies") == _SETTLED) | as_last
    return placed, goes if spare_one else goes | (F.col("copies") == _LEADING) | as_next, F.col("mixed") & ~as_last


def _pieces(keys, texts, threshold):
    """Texts in lists of about PIECE_BYTES, long ones cut so that every window lies in one part."""
    held, size = [], 0
    for key, text in zip(keys, texts):
        for at in range(0, max(1, len(text) - threshold + 1), PIECE_BYTES):
            part = text[at:at + PIECE_BYTES + threshold - 1]
            held.append((key, at, part))
            size += len(part)
            if size >= PIECE_BYTES:
                yield held
                held, size = [], 0
    if held:
        yield held


def without_repeats(docs: DataFrame, threshold: int = THRESHOLD, id_column: str = "doc_id",
                    text_column: str = "text", spare_one: bool = False) -> DataFrame:
    """One row per document: (id, ``n_bytes``, ``kept``, ``removed``).

    Every byte is removed that lies in a string of ``threshold`` bytes which
    also starts elsewhere in the corpus, in the same document or another,
    overlaps included; with ``spare_one`` one occurrence of each string stays,
    always in the document that comes first in a fixed random order.  ``kept`` holds the other bytes in order and
    ``removed`` the maximal removed stretches (start, length).  A missing
    text counts as empty; shorter texts than the threshold stay as they are.
    Repeated rows are repeated texts and lose their windows.  Other columns
    are ignored; an empty table gives no rows.
    """
    reach = max(1, threshold // 4)
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"),
        F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text")).withColumn(
        "key", F.xxhash64("id", "text"))
    by_key = texts.repartition("key")

    def scan(batches):
        powers = Powers()
        for batch in batches:
            for held in _pieces(batch.column(0).to_pylist(), (t.as_py() for t in batch.column(1)), threshold):
                found = runs([text for _, _, text in held], threshold, reach, powers)
                keys, at = (np.array([h[i] for h in held], np.int64)[found["piece"]] for i in (0, 1))
                if len(keys):
                    yield _items(keys, found["start"] + at, found["count"],
                                 found["anchor"], found["content"], found["content2"])

    def single_windows(batches):
        powers = Powers()
        for batch in batches:
            for part in slices(batch, PIECE_BYTES):
                stretches = [(key, s["start"], s["count"], text[s["start"]:s["start"] + s["count"] + threshold - 1])
                             for _, key, text, open_runs in zip(*(c.to_pylist() for c in part.columns))
                             for s in open_runs]
                for i in range(0, len(stretches), 2000):
                    keys, starts, counts, parts = zip(*stretches[i:i + 2000])
                    data = np.frombuffer(b"".join(parts), np.uint8)
                    which = np.repeat(np.arange(len(parts)), counts)
                    within = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
                    ends = np.cumsum([len(p) for p in parts])
                    at = np.r_[0, ends[:-1]][which] + within
                    first, second = (Hashes(data, seed, powers).of(at, threshold).view(np.int64) for seed in (1, 2))
                    yield _items(np.array(keys, np.int64)[which], np.array(starts, np.int64)[which] + within,
                                 np.ones(len(at), np.int64), first, second, second)

    placed, repeated, opened = _sorted(texts.where(F.octet_length("text") >= threshold)
                                       .select("key", "text").mapInArrow(giving_back(scan), _ITEM), spare_one)
    decided = saved(placed.select("key", "start", "count", repeated.alias("repeated"), opened.alias("opened"))
                    .where("repeated or opened"))
    open_runs = decided.where("opened").groupBy("key").agg(F.collect_list(F.struct("start", "count")).alias("runs"))
    # The id goes along unused, so that this join and the last one share one shuffle of the texts.
    windows, repeated, _ = _sorted(by_key.join(open_runs, "key").select("id", "key", "text", "runs")
                                   .mapInArrow(giving_back(single_windows), _ITEM), spare_one)
    spans = (decided.where("repeated").select("key", "start", "count")
             .union(windows.where(repeated).select("key", "start", "count"))
             .groupBy("key").agg(F.collect_list(F.struct("start", "count")).alias("runs")))

    def cut(batches):
        for batch in batches:
            for part in slices(batch):
                kept, removed = [], []
                for text, found in zip(part.column(1).to_pylist(), part.column(2)):
                    stretches = _merged(found.values, threshold) if found.is_valid else []
                    at, rest = 0, []
                    for start, length in stretches:
                        rest.append(text[at:start])
                        at = start + length
                    kept.append(b"".join(rest) + text[at:])
                    removed.append([{"start": s, "length": n} for s, n in stretches])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(t.as_py()) for t in part.column(1)], pa.int64()),
                     pa.array(kept, pa.binary()),
                     pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))],
                    names=[id_column, "n_bytes", "kept", "removed"])

    return by_key.join(spans, "key", "left").select("id", "text", "runs").mapInArrow(
        giving_back(cut), f"`{id_column}` long, n_bytes long, kept binary, removed array<struct<start: long, length: long>>")


def _merged(found: pa.StructArray, threshold: int) -> list[tuple[int, int]]:
    """Maximal stretches covered by runs of windows."""
    start = found.field("start").to_numpy()
    order = np.argsort(start, kind="stable")
    start = start[order]
    reach = np.maximum.accumulate(start + found.field("count").to_numpy()[order] + threshold - 1)
    first = np.r_[True, start[1:] > reach[:-1]]
    last = np.r_[first[1:], True]
    return list(zip(start[first].tolist(), (reach[last] - start[first]).tolist()))


def drop_repeats(docs: DataFrame, threshold: int = THRESHOLD, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``docs`` with all but one occurrence of repeated passages cut out of their texts.

    Characters of which a cut leaves only some bytes go with it; documents of
    which nothing is left are dropped, those that were empty before stay.
    Each row is cut by its own text, whatever its id.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                       F.xxhash64(id_column, text_column).alias("key"))
    long = F.coalesce(F.octet_length("text"), F.lit(0)) >= threshold
    if not rows.where(long).groupBy("key").count().where("count > 1").isEmpty():
        # All of a repeated row's passages occur in the row before it, so nothing of it would be left.
        rows = rows.where(long).dropDuplicates(["id", "text"]).union(rows.where(~long))
    cut = (without_repeats(rows.select("key", "text"), threshold, "key", "text", spare_one=True)
           .where(F.size("removed") > 0).groupBy(F.col("key").alias("cut_key")).agg(F.first("kept").alias("kept")))
    text = F.col("kept").cast("string")
    whole = F.coalesce(F.try_validate_utf8(text), F.replace(F.make_valid_utf8(text), F.lit("\ufffd"), F.lit("")))
    shortened = F.when(F.col("kept").isNull(), F.col("row")[text_column]).otherwise(whole)
    return (rows.join(cut, F.col("key") == F.col("cut_key"), "left").where("kept is null or octet_length(kept) > 0")
            .select(*[(shortened if c == text_column else F.col("row")[c]).alias(c) for c in docs.columns]))
