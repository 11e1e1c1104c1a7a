"""Near duplicates by SimHash, found with vantage-point trees.

A text's 64-bit fingerprint has a bit set where more than half of its
three-word shingles' hashes have it set.  Two texts are near duplicates when
their fingerprints differ in at most a few bits; groups are everything that
such links connect.

Equal fingerprints are merged first.  If two fingerprints differ in at most
``bits`` bits, then one of their 32-bit halves differs in at most half as
many.  For each half a vantage-point tree cuts the fingerprints into shards:
every inner node compares the distance to its vantage point with a radius,
and by the triangle inequality only fingerprints in a thin ring at the
radius have to go to both sides.  So every linked pair meets in some shard.
The trees' nodes come from a bounded sample; a shard that is still large is
cut further in its task, by whole fingerprints.  A shard returns links that
connect what belongs together in it, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostar.llm.common import giving_back, saved, slices, text_or_empty
from velostar.operators.graph import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
SHARD_SIZE = 1000
# Fingerprints sampled to choose vantage points; bounds what the driver sees.
SAMPLE = 20_000
LANES = 64
# Leaves are numbered by their path modulo this prime; two that share a number are searched together.
LEAVES = (1 << 61) - 1
_LOW = np.uint64(0xFFFFFFFF)


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text, A-Z lower-cased; 0 for a text without words."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    shingles = zip(*(tokens[i:] for i in range(words))) if len(tokens) > words else [tokens]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(s), 42) for s in shingles], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _vantage(points: np.ndarray, half: np.ndarray) -> tuple[np.uint64, int]:
    """The vantage point, out of a few, whose distances spread most; and their median."""
    tries = half[:: max(1, len(half) // 8)][:8]
    away = np.bitwise_count(half[None, :] ^ tries[:, None])
    best = int(np.argmax(away.std(axis=1)))
    return tries[best], int(np.median(away[best]))


def _sides(away: np.ndarray, radius: int, slack: int) -> tuple[np.ndarray, np.ndarray]:
    """Who goes inside and outside so that any two within ``slack`` bits share a side."""
    return away <= radius, away > radius - slack


def shard_tree(half: np.ndarray, size: float, slack: int):
    """A vantage-point tree over sampled halves with leaves of about ``size`` points:
    (vantage point, radius, inside, outside), or None for a leaf."""
    if len(half) <= size:
        return None
    point, radius = _vantage(half, half)
    inside, outside = _sides(np.bitwise_count(half ^ point), radius, slack)
    if max(inside.sum(), outside.sum()) > 0.95 * len(half):
        return None
    return point, radius, shard_tree(half[inside], size, slack), shard_tree(half[outside], size, slack)


def route(tree, half: np.ndarray, rows: np.ndarray, slack: int, path: int = 1):
    """Yield (leaf, rows) for every leaf that the rows' halves reach."""
    if not len(rows):
        return
    if tree is None:
        yield path, rows
        return
    point, radius, near, far = tree
    inside, outside = _sides(np.bitwise_count(half[rows] ^ point), radius, slack)
    yield from route(near, half, rows[inside], slack, 2 * path)
    yield from route(far, half, rows[outside], slack, 2 * path + 1)


def links(points: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Links of at most ``bits`` bits that connect all of ``points`` that such links connect."""
    if len(points) > 2 * SHARD_SIZE:
        point, radius = _vantage(points, points)
        inside, outside = _sides(np.bitwise_count(points ^ point), radius, bits)
        if max(inside.sum(), outside.sum()) <= 0.9 * len(points):
            return links(points[inside], bits) + links(points[outside], bits)
    found, left = [], points
    while len(left) > 1:
        # A block of points against all that are left; those without a partner are done with.
        block = left[:256]
        near = np.bitwise_count(block[:, None] ^ left[None, :]) <= bits
        alone = near.sum(axis=1) == 1
        rest = left[len(block):]
        queue = block[~alone]
        seen = queue[:0]
        while len(queue):
            start, queue = queue[:1], queue[1:]
            while len(start):
                one, start = start[0], start[1:]
                hit, here = np.bitwise_count(rest ^ one) <= bits, np.bitwise_count(queue ^ one) <= bits
                new = np.concatenate([rest[hit], queue[here]])
                rest, queue = rest[~hit], queue[~here]
                found += [(int(one), int(x)) for x in new]
                start = np.concatenate([start, new])
        left = rest
    return found


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, bits: int = MAX_BITS,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: (id, ``fingerprint``, ``component_id``).

    ``fingerprint`` is a signed 64-bit integer; ``component_id`` is the least
    id that links of at most ``bits`` differing bits reach.  Texts without
    words (and missing texts) have fingerprint 0 and are linked like others.
    Repeated rows each get a row; rows without an id join groups but never
    name them.  Other columns are ignored; an empty table gives no rows.
    """
    return _grouped(docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary")),
                    "id long", words, bits).select(
        F.col("id").alias(id_column), F.col("print").alias("fingerprint"), "component_id")


def _grouped(texts: DataFrame, carried: str, words: int, bits: int) -> DataFrame:
    """The ``carried`` columns of ``texts`` (``id`` among them; the text comes last) with each
    text's ``print``, its ``component`` and the least id in there, ``component_id``."""
    names = [column.split()[0] for column in carried.split(", ")]

    def hashed(batches):
        for batch in batches:
            for part in slices(batch):
                *columns, text = part.columns
                prints = np.array([fingerprint(t or b"", words) for t in text.to_pylist()], np.uint64)
                yield pa.RecordBatch.from_arrays([*columns, pa.array(prints.view(np.int64))], names=[*names, "print"])

    rows = saved(texts.mapInArrow(giving_back(hashed), f"{carried}, print long")
                 .withColumn("lane", F.pmod(F.xxhash64("id"), F.lit(LANES))))
    per_lane = rows.groupBy("print", "lane").agg(F.min("id").alias("id"))
    prints = saved(per_lane.groupBy("print").agg(F.min("id").alias("id")))
    found = prints.join(connected_components(_links_of(prints, bits)).withColumnRenamed("node", "print"),
                        "print", "left").withColumn("component", F.coalesce("component", "print"))
    least = found.groupBy("component").agg(F.min("id").alias("component_id"))
    named = found.select("print", "component").join(least, "component").select("print", "component", "component_id")
    # A hot fingerprint meets its documents lane by lane, not in one task.
    return (rows.join(per_lane.select("print", "lane").join(named, "print"), ["print", "lane"])
            .select(*names, "print", "component", "component_id"))


def _links_of(prints: DataFrame, bits: int) -> DataFrame:
    """(src, dst) links between distinct fingerprints, enough to connect every group."""
    total, slack = prints.count(), bits // 2
    sampled = prints.select("print").orderBy(F.xxhash64("print"), "print").limit(SAMPLE).collect()
    sample = np.array([r[0] for r in sampled], np.int64).view(np.uint64)
    size = max(1.0, SHARD_SIZE * len(sample) / max(total, 1))
    trees = [shard_tree(sample & _LOW, size, slack), shard_tree(sample >> np.uint64(32), size, slack)]

    def dealt(batches):
        for batch in batches:
            points = batch.column(0).to_numpy().view(np.uint64)
            for side, half in enumerate((points & _LOW, points >> np.uint64(32))):
                for leaf, at in route(trees[side], half, np.arange(len(points)), slack):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), (2 * leaf + side) % LEAVES)), pa.array(points[at].view(np.int64))],
                        names=["shard", "print"])

    def linked(table):
        points = np.unique(table["print"].to_numpy()).view(np.uint64)
        pairs = np.array(links(points, bits), np.uint64).reshape(-1, 2).view(np.int64)
        return pa.table({"src": pairs[:, 0], "dst": pairs[:, 1]})

    return (prints.select("print").mapInArrow(dealt, "shard long, print long")
            .groupBy("shard").applyInArrow(linked, "src long, dst long"))


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, bits: int = MAX_BITS,
                         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the least id.

    Of several texts under that id, or without any id in the group, one stays.
    """
    digest = F.unhex(F.md5(text_or_empty(text_column).cast("binary")))
    found = _grouped(docs.select(F.col(id_column).cast("long").alias("id"), digest.alias("digest"),
                                 F.col(text_column).cast("binary")), "id long, digest binary", words, bits)
    first = saved(found.where(F.col("id").eqNullSafe(F.col("component_id")))
                  .groupBy("component", "id", "digest").agg(F.count(F.lit(1)).alias("rows")))
    keep = first.groupBy("component", F.col("id").alias("keep_id")).agg(F.min("digest").alias("keep_digest"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), digest.alias("digest"))
    if not first.where("rows > 1").isEmpty():
        rows = rows.dropDuplicates(["id", "digest"])
    same = F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("digest") == F.col("keep_digest"))
    return rows.join(keep.drop("component"), same).select("row.*")
