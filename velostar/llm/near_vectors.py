"""Near-duplicate embeddings through an inverted multi-index.

Each half of a vector has its own small codebook, and the two codes name a
cell of their product grid.  Every vector is stored in its own cell and
looks for partners in the nearest cells: both halves' codes are taken in
order of distance and walked as two sequences side by side, until the share
of partners given by ``recall`` lies within reach.  How far that is gets
measured on vectors turned away by exactly the greatest angle that still
links.  What meets in a cell is verified by cosine in double precision.

Equal vectors are one entry with a number of copies.  A cell with many
vectors is compared block by block, so its size limits no task; a block
returns how many partners each vector has and what connects them, never the
pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostar.llm.common import saved, slices
from velostar.operators.graph import connected_components
from velostar.operators.relational import broadcast_if_small
from velostar.sources.tables import written_once

SIMILARITY = 0.98
RECALL = 0.999
# Entries of the sampled vectors from which codebooks are learnt; bounds what the driver sees.
SAMPLE_ENTRIES = 2_000_000
# Codes per half: the fourth root of the number of vectors over this, so that growth makes
# both more and fuller cells; more cells alone would make every search visit ever more of them.
VECTORS_PER_CODE = 16
# Stored and searching vectors that are compared in one go at most.
STORED, SEARCHING = 4096, 16_384
LANES = 64
_BATCH_BYTES = 1 << 20


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, in double precision."""
    rows = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _squared(points: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return np.maximum((points ** 2).sum(1)[:, None] - 2 * points @ codes.T + (codes ** 2).sum(1), 0)


@dataclass
class Codebook:
    """The codes of one half of the vectors."""

    codes: np.ndarray
    apart: np.ndarray

    @classmethod
    def learnt(cls, points: np.ndarray, count: int, steps: int = 10) -> Codebook:
        """Codes by k-means, from a fixed random start."""
        codes = points[np.random.default_rng(0).choice(len(points), min(count, len(points)), replace=False)]
        for _ in range(steps):
            own = _squared(points, codes).argmin(axis=1)
            sums = np.zeros_like(codes)
            np.add.at(sums, own, points)
            held = np.bincount(own, minlength=len(codes))
            codes = np.where(held[:, None] > 0, sums / np.maximum(held, 1)[:, None], codes)
        return cls(codes, np.sqrt(np.maximum(_squared(codes, codes), 1e-300)))

    def ways(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's own code, and its squared distance to the border of every code's region."""
        away = _squared(points, self.codes)
        own = away.argmin(axis=1)
        least = away[np.arange(len(points)), own]
        border = (away - least[:, None]) / (2 * self.apart[own])
        border[np.arange(len(points)), own] = 0
        return own, border ** 2


@dataclass
class MultiIndex:
    """Two codebooks and how far a search goes."""

    first: Codebook
    second: Codebook
    stop: float

    @classmethod
    def learnt(cls, sample: np.ndarray, total: int, similarity: float, recall: float) -> MultiIndex:
        """Codebooks for ``total`` vectors and the stop that reaches ``recall`` of all partners."""
        half = sample.shape[1] // 2
        count = int(np.ceil((total / VECTORS_PER_CODE) ** 0.25))
        index = cls(Codebook.learnt(sample[:, :half], count), Codebook.learnt(sample[:, half:], count), 0.0)
        turned = np.random.default_rng(1).standard_normal(sample.shape)
        turned -= (turned * sample).sum(1, keepdims=True) * sample
        length = np.linalg.norm(turned, axis=1, keepdims=True)
        partners = similarity * sample + np.sqrt(1 - similarity ** 2) * turned / np.maximum(length, 1e-300)
        (_, to_first), (_, to_second) = index._ways(sample)
        (first, _), (second, _) = index._ways(partners)
        at = np.arange(len(sample))
        index.stop = float(np.quantile(to_first[at, first] + to_second[at, second], recall))
        return index

    def _ways(self, vectors: np.ndarray):
        half = vectors.shape[1] // 2
        return self.first.ways(vectors[:, :half]), self.second.ways(vectors[:, half:])

    def visits(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each vector's own cell, and (row, cell) for every cell it searches."""
        (own_first, to_first), (own_second, to_second) = self._ways(vectors)
        codes = to_second.shape[1]
        order_first, order_second = to_first.argsort(axis=1), to_second.argsort(axis=1)
        to_first, to_second = np.sort(to_first, axis=1), np.sort(to_second, axis=1)
        rows, cells = [], []
        for step in range(to_first.shape[1]):
            left = self.stop - to_first[:, step]
            going = np.flatnonzero(left >= 0)
            if not len(going):
                break
            reach = (to_second[going] <= left[going, None]).sum(axis=1)
            row = np.repeat(going, reach)
            other = np.arange(len(row)) - np.repeat(np.cumsum(reach) - reach, reach)
            rows.append(row)
            cells.append(order_first[row, step] * codes + order_second[row, other])
        return own_first * codes + own_second, np.concatenate(rows), np.concatenate(cells)


def partners(searching: np.ndarray, nodes: np.ndarray, stored: np.ndarray, stored_nodes: np.ndarray,
             copies: np.ndarray, similarity: float) -> list[tuple[int, int, int]]:
    """(node, partners, root) for every vector with a partner among the ``stored`` ones.

    Partners are counted with their copies, by the searching vectors only; all
    vectors that links connect share a root.
    """
    near = np.empty((len(searching), len(stored)), bool)
    for at in range(0, len(searching), 1024):
        near[at:at + 1024] = searching[at:at + 1024] @ stored.T >= similarity
    near &= nodes[:, None] != stored_nodes
    count = near @ copies
    busy, held = np.flatnonzero(count), np.flatnonzero(near.any(axis=0))
    near = near[np.ix_(busy, held)]
    found, open_rows = [], np.ones(len(busy), bool)
    while open_rows.any():
        start = int(open_rows.argmax())
        root, rows, columns = int(nodes[busy[start]]), np.array([start]), np.zeros(len(held), bool)
        while len(rows):
            open_rows[rows] = False
            found += [(int(nodes[busy[r]]), int(count[busy[r]]), root) for r in rows]
            new = near[rows].any(axis=0) & ~columns
            columns |= new
            rows = np.flatnonzero(near[:, new].any(axis=1) & open_rows)
        found += [(int(node), 0, root) for node in stored_nodes[held[columns]]]
    return found


def _usable(vector: str, label: str) -> Column:
    """True for labelled vectors that have a direction: all entries finite and not all zero."""
    sound = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce(sound & F.exists(vector, lambda c: c != 0), F.lit(False)) & F.col(label).isNotNull()


def near_duplicate_vectors(embeddings: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL,
                           id_column: str = "vec_id", vector_column: str = "embedding",
                           label_column: str = "label") -> DataFrame:
    """One row per vector: (id, ``n_links``, ``component_id``, ``kept``).

    Vectors link when their labels are equal and their cosine is at least
    ``similarity``.  ``n_links`` counts the other rows a row links with,
    copies included; ``component_id`` is the least id that links reach and
    ``kept`` marks the row that has it.  Vectors that are missing, all zero or
    hold a missing or non-finite entry, that lack a label or differ in length
    from most others link with nothing.  Repeated rows count as copies; rows
    without an id join groups but never name them, and are kept where nothing
    of the group has an id.  Other columns are ignored; an empty table gives
    no rows.
    """
    entries = embeddings.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"),
        F.when(_usable(vector_column, label_column), F.col(vector_column)).alias("vector"))
    entries = entries.withColumns({
        "key": F.when(F.col("vector").isNotNull(), F.xxhash64("label", "vector")),
        "key2": F.when(F.col("vector").isNotNull(), F.xxhash64(F.lit(1), "vector", "label")),
        "lane": F.pmod(F.xxhash64("id"), F.lit(LANES))})
    rows = saved(entries.drop("vector", "label"))
    distinct = written_once(
        entries.where("vector is not null").groupBy("key", "key2")
        .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"),
             F.first("label").alias("label"), F.first("vector").alias("vector"))
        .withColumn("node", F.monotonically_increasing_id()), "near_vectors")
    found = _partners_of(distinct, similarity, recall)
    if found is None:
        return rows.select(F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"), F.lit(True).alias("kept"))

    linked = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("node").alias("src"), F.col("root").alias("dst")))
    named = (distinct.select("node", "key", "key2", "id", "copies").join(linked, "node", "left")
             .join(components, "node", "left").withColumn("component", F.coalesce("component", "node")))
    least = named.groupBy("component").agg(F.min("id").alias("component_id"))
    result = named.join(least, "component").select(
        "key", "key2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    # The copies of one vector meet their result lane by lane, not in one task.
    per_lane = rows.where("key is not null").select("key", "key2", "lane").distinct().join(result, ["key", "key2"])
    joined = rows.where("key is not null").join(per_lane, ["key", "key2", "lane"])
    alone = rows.where("key is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return joined.select("id", "n_links", "component_id").union(alone).select(
        F.col("id").alias(id_column), "n_links", "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def _partners_of(distinct: DataFrame, similarity: float, recall: float) -> DataFrame | None:
    """(node, links, root) of all vectors with a partner; None when there are no vectors."""
    widths = distinct.groupBy(F.size("vector").alias("width")).agg(F.count(F.lit(1)).alias("n"))
    common = widths.orderBy(F.desc("n"), F.desc("width")).first()
    if common is None:
        return None
    width = common.width
    vectors = distinct.where(F.size("vector") == width).select("node", "label", "copies", "vector")
    sample = (vectors.select("vector").orderBy(F.xxhash64("node"), "node")
              .limit(max(1, SAMPLE_ENTRIES // width)).toArrow())
    index = MultiIndex.learnt(unit_rows(_matrix(sample.column(0).combine_chunks(), width)), common.n, similarity, recall)
    types = dict(vectors.dtypes)

    def dealt(batches):
        for batch in batches:
            for part in slices(batch, _BATCH_BYTES):
                own, row, cell = index.visits(unit_rows(_matrix(part.column(3), width)))
                row, cell = np.r_[np.arange(len(own)), row], np.r_[own, cell]
                stored = np.arange(len(row)) < len(own)
                yield pa.RecordBatch.from_arrays(
                    [*(c.take(pa.array(row)) for c in part.columns), pa.array(cell), pa.array(stored)],
                    names=[*part.schema.names, "cell", "stored"])

    visits = vectors.mapInArrow(dealt, ", ".join(f"{n} {t}" for n, t in types.items()) + ", cell long, stored boolean")
    # Cells with more vectors than one comparison takes are cut into blocks on both sides.
    large = saved(visits.groupBy("label", "cell").agg(F.count_if("stored").alias("held"), F.count_if(~F.col("stored")).alias("asked"))
             .where((F.col("held") > STORED) | (F.col("asked") > SEARCHING))
             .select("label", "cell", F.ceil(F.col("held") / STORED).alias("blocks"),
                     F.ceil(F.col("asked") / SEARCHING).alias("parts")))
    blocks, parts = (F.greatest(F.coalesce(c, F.lit(1)), F.lit(1)) for c in ("blocks", "parts"))
    spread = visits.join(broadcast_if_small(large), ["label", "cell"], "left").select(
        "*", F.pmod(F.xxhash64("node"), F.when(F.col("stored"), blocks).otherwise(parts)).alias("mine"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.when(F.col("stored"), parts).otherwise(blocks) - 1)).alias("other"))
    groups = spread.withColumns({
        "block": F.when(F.col("stored"), F.col("mine")).otherwise(F.col("other")),
        "part": F.when(F.col("stored"), F.col("other")).otherwise(F.col("mine"))})

    def matched(table):
        stored = table["stored"].to_numpy()
        nodes, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        points = unit_rows(_matrix(table["vector"].combine_chunks(), width))
        found = partners(points[~stored], nodes[~stored], points[stored], nodes[stored], copies[stored], similarity)
        found = np.array(found, np.int64).reshape(-1, 3)
        return pa.table({"node": found[:, 0], "links": found[:, 1], "root": found[:, 2]})

    # Dealt out by block, as the join may have put all blocks of a cell together.
    return saved(groups.select("label", "cell", "block", "part", "stored", "node", "copies", "vector")
                 .repartition("label", "cell", "block", "part").groupBy("label", "cell", "block", "part").applyInArrow(matched, "node long, links long, root long"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
