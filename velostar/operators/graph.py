"""Graph algorithms as iterated joins and aggregates over edge DataFrames.

Both algorithms keep one row per node and one row per edge and run each
step as a join plus a grouped aggregate.  Results are written with
``checkpoint()`` to the session's checkpoint folder, which cuts the
lineage so a long iteration neither re-plans an ever-growing query nor
recomputes from the start after a lost executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostar.session import shared_root


def _checkpointed(df: DataFrame) -> DataFrame:
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def weighted_pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-9,
                      steps_per_checkpoint: int = 3) -> DataFrame:
    """PageRank over weighted directed edges ``(src, dst, weight)``.

    Returns ``(node, score)`` with scores summing to 1: the fixed point of
    ``p(t) = (1-d)/N + d * (sum_s p(s) w(s,t) / out(s) + sum_dangling p(s) / N)``,
    where dangling nodes have no outgoing weight.

    Spreading dangling mass uniformly, like the teleport, gives the same
    ranks as iterating ``x = (1-d)/N + d * sum_s x(s) w(s,t) / out(s)`` and
    normalizing at the end, so no step needs a sum over all nodes: each step
    reads the previous ranks once (one join and one grouped sum).  Steps are
    chained lazily and checkpointed every ``steps_per_checkpoint``; the
    iteration stops when no rank moved by more than ``tol`` relative over
    the last chain of steps.
    """
    nodes = (edges.select(F.col("src").alias("node"))
             .union(edges.select(F.col("dst").alias("node"))).distinct())
    out_w = edges.groupBy(F.col("src").alias("out_node")).agg(F.sum("weight").alias("out_w"))
    links = _checkpointed(
        edges.join(out_w, edges["src"] == out_w["out_node"])
        .select("src", "dst", (F.col("weight") / F.col("out_w")).alias("share")))
    nodes = _checkpointed(nodes)
    n = nodes.count()
    base = (1.0 - damping) / n
    ranks = _checkpointed(nodes.select("node", F.lit(1.0 / n).alias("x")))
    while True:
        previous = ranks
        for _ in range(steps_per_checkpoint):
            contrib = (links.join(ranks.select(F.col("node").alias("src"), "x"), "src")
                       .groupBy(F.col("dst").alias("node"))
                       .agg(F.sum(F.col("x") * F.col("share")).alias("c")))
            ranks = nodes.join(contrib, "node", "left").select(
                "node", (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("x"))
        ranks = _checkpointed(ranks)
        moved = (ranks.join(previous.select("node", F.col("x").alias("x_prev")), "node")
                 .agg(F.max(F.abs(F.col("x") - F.col("x_prev")) / F.col("x"))).first()[0])
        if moved is None or moved <= tol:
            break
    total = ranks.agg(F.sum("x")).first()[0]
    return ranks.select("node", (F.col("x") / F.lit(total)).alias("score"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of the undirected graph of ``(src, dst)`` edges.

    Returns ``(node, component)`` where the component id is the smallest
    node id in it.  Rounds alternate two rewirings until nothing changes:
    first every node hands its larger neighbours to the smallest node it
    knows, then its smaller ones.  Each round shortens every path by a large
    factor, so long chains take few rounds; there is no limit on them.
    """
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst"))).distinct()
    # Stored links point from the larger node ``a`` to the smaller node ``b``.
    links = _checkpointed(edges.where("src <> dst").select(
        F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).distinct())
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = (larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                   .union(least.select("a", "m")))
        links = _checkpointed(smaller.distinct())
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")),
                        F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return nodes.join(links, F.col("node") == F.col("a"), "left").select(
        "node", F.coalesce("b", "node").alias("component"))
