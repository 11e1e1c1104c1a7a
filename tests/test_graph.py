"""Station network algorithms against direct computations on small made-up graphs."""

from __future__ import annotations

import numpy as np

from velostar.operators.graph import connected_components, weighted_pagerank


def numpy_pagerank(edges, d=0.85):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    ix = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, c in edges:
        w[ix[a], ix[b]] += c
    out = w.sum(1)
    p = np.full(n, 1 / n)
    for _ in range(2000):
        nxt = (1 - d) / n + d * ((p[out > 0] / out[out > 0]) @ w[out > 0] + p[out == 0].sum() / n)
        if np.abs(nxt - p).max() < 1e-16:
            break
        p = nxt
    return {v: p[ix[v]] for v in nodes}


def test_weighted_pagerank_matches_direct_power_iteration(spark):
    # Node 4 only receives rides (dangling); node 1 has a self-loop.
    edges = [(1, 2, 3.0), (2, 1, 1.0), (1, 1, 2.0), (2, 3, 5.0), (3, 1, 1.0), (3, 4, 2.0)]
    df = spark.createDataFrame(edges, "src long, dst long, weight double")
    got = {r.node: r.score for r in weighted_pagerank(df).collect()}
    want = numpy_pagerank(edges)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1) < 1e-9
    for k, v in want.items():
        assert abs(got[k] - v) / v < 1e-6


def test_components_take_the_smallest_id(spark):
    edges = [(5, 6, 1.0), (6, 7, 1.0), (9, 8, 1.0), (3, 3, 1.0), (7, 5, 1.0)]
    df = spark.createDataFrame(edges, "src long, dst long, weight double")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == {5: 5, 6: 5, 7: 5, 8: 8, 9: 8, 3: 3}


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(1500).selectExpr("(id * 7919) % 1501 as src", "((id + 1) * 7919) % 1501 as dst")
    assert [r.component for r in connected_components(chain).select("component").distinct().collect()] == [0]
