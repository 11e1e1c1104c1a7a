"""Shards of near-equal size whose groups of equal texts stay together.

Documents are laid out in the order of a hash of their text, cut into a
fixed number of *cells*; equal texts always share a cell, so a cell is an
atomic group.  The smallest shard capacity that fits the ordered cells into
the wanted number of shards is found by binary search, each capacity being
checked by filling shards greedily from the left; the cuts of the smallest
feasible capacity are the shard bounds.  A cell larger than the mean shard would
raise that capacity for all, so it gets a shard of its own beforehand.

Only the cell sizes (``CELLS`` numbers, whatever the size of the corpus)
reach the driver.  Rows are numbered inside a shard by dealing them over
lanes by id and adding each lane's offset, so no shard is sorted in one task.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velostar.llm.common import saved, text_or_empty

CELLS = 1 << 16
SLOT_LANES = 512
ROW_OVERHEAD = 16


def _filled(ends: list[int], capacity: int, shards: int) -> list[int] | None:
    """Fill shards greedily up to ``capacity``; the first cell after each shard,
    or None when more than ``shards`` shards would be needed."""
    cuts, start, base = [], 0, 0
    while start < len(ends):
        stop = bisect_right(ends, base + capacity, lo=start)
        if stop == start or len(cuts) == shards:
            return None
        cuts.append(stop)
        start, base = stop, ends[stop - 1]
    return cuts


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """Cut ordered ``sizes`` into at most ``shards`` contiguous runs whose greatest
    total is as small as possible; returns the index after each run's last size."""
    ends = list(accumulate(sizes))
    if not ends:
        return []
    low, high = max(max(sizes), -(-ends[-1] // shards)), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if _filled(ends, middle, shards) is None:
            low = middle + 1
        else:
            high = middle
    return _filled(ends, low, shards)


def own_shards(sizes: list[int], shards: int) -> list[int]:
    """The cells that need a shard of their own: each is larger than the mean shard of
    the cells that are no larger than it."""
    left, own = sum(sizes), []
    for cell in sorted(range(len(sizes)), key=lambda c: -sizes[c]):
        if sizes[cell] * (shards - len(own)) <= left:
            break
        own.append(cell)
        left -= sizes[cell]
    return own


def balanced_shards(docs: DataFrame, shards: int, id_column: str = "doc_id",
                    text_column: str = "text", cells: int = CELLS) -> DataFrame:
    """One row per document: (id, ``size``, ``text_crc32``, ``shard``, ``slot``).

    ``size`` is the UTF-8 length of the text plus a fixed overhead; slots run
    gapless from 0 within a shard.  A missing text counts as empty.  Repeated
    rows and rows without an id each get their own slot.  A group of equal
    texts larger than the mean shard gets a shard of its own, numbered before
    the others, which share the rest evenly.  Other columns are ignored; an
    empty table gives no rows.
    """
    text = text_or_empty(text_column)
    rows = saved(docs.select(
        F.col(id_column).alias("id"), (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(cells)).cast("int").alias("cell"),
        F.pmod(F.xxhash64(id_column), F.lit(SLOT_LANES)).cast("int").alias("lane")))
    sizes = [0] * cells
    for cell, size in rows.groupBy("cell").agg(F.sum("size")).toLocalIterator():
        sizes[cell] = size
    own = own_shards(sizes, shards)
    for cell in own:
        sizes[cell] = 0
    cuts = minimax_cuts(sizes, shards - len(own))
    shard = sum((F.when(F.col("cell") >= cut, 1).otherwise(0) for cut in cuts[:-1]), F.lit(len(own)))
    for number, cell in enumerate(own):
        shard = F.when(F.col("cell") == cell, number).otherwise(shard)
    placed = rows.withColumn("shard", shard.cast("int"))
    # One row per shard and lane: bounded by shards * SLOT_LANES, however large the corpus.
    lanes = placed.groupBy("shard", "lane").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    offsets = lanes.select("shard", "lane", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    in_lane = F.row_number().over(Window.partitionBy("shard", "lane").orderBy("id", "cell"))
    return (placed.withColumn("place", in_lane).join(F.broadcast(offsets), ["shard", "lane"])
            .select(F.col("id").alias(id_column), "size", "text_crc32", "shard",
                    (F.col("offset") + F.col("place") - 1).cast("long").alias("slot")))
