"""Operators on embeddings and searches against brute force, on small made-up rows."""

from __future__ import annotations

import collections
import math
import re

import numpy as np
import pytest

from velostar.llm import near_vectors, ranking, whitening

VECTORS = "vec_id long, embedding array<float>, label int, x string, id string"


def made_up_vectors() -> list[tuple]:
    """Groups of near copies, a chain, equal rows, opposite and scaled vectors, and odd rows."""
    draw = np.random.default_rng(4)
    base = draw.normal(size=(30, 12))
    rows = [(i, v, i % 3) for i, v in enumerate(base)]
    rows += [(100 + i, base[i % 4] + draw.normal(size=12) * 0.05, i % 4 % 3) for i in range(60)]
    turn = np.linspace(0, 1.2, 9)
    rows += [(200 + i, np.r_[np.cos(t), np.sin(t), np.zeros(10)], 1) for i, t in enumerate(turn)]
    rows += [(300, base[5], 2), (301, base[5] * 7, 2), (302, -base[5], 2), (303, base[5], 0), (304, base[5], None)]
    rows = [(i, [float(x) for x in np.float32(v)], label, "x", None) for i, v, label in rows]
    odd = [None, [], [0.0] * 12, [None, *[1.0] * 11], [float("nan"), *[1.0] * 11], [float("inf"), *[1.0] * 11], [1.0] * 5]
    rows += [(400 + i, v, 1, None, None) for i, v in enumerate(odd)]
    return [*rows, rows[0], rows[0], (None, rows[7][1], 1, None, None)]


ROWS = made_up_vectors()


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame(ROWS, VECTORS).repartition(3).cache()


def linked_groups(rows, similarity=0.98):
    """Links and least reachable id of each row, from all pairs."""
    usable = [i for i, r in enumerate(rows) if r[2] is not None and r[1] is not None and len(r[1]) == 12
              and all(x is not None and math.isfinite(x) for x in r[1]) and any(r[1])]
    unit = np.array([rows[i][1] for i in usable])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([rows[i][2] for i in usable])
    near = (unit @ unit.T >= similarity) & (label[:, None] == label)
    group = np.array([rows[i][0] if rows[i][0] is not None else 1 << 40 for i in usable])
    for _ in usable:
        group = np.array([group[n].min() for n in near])
    out = {i: (0, r[0]) for i, r in enumerate(rows)}
    return out | {i: (int(near[k].sum()) - 1, int(group[k])) for k, i in enumerate(usable)}


@pytest.mark.parametrize("stored, searching", [(4096, 16_384), (5, 7)])
def test_near_vectors_match_all_pairs(vectors, monkeypatch, stored, searching):
    monkeypatch.setattr(near_vectors, "STORED", stored)
    monkeypatch.setattr(near_vectors, "SEARCHING", searching)
    want = linked_groups(ROWS)
    got = near_vectors.near_duplicate_vectors(vectors, recall=1.0).collect()
    assert collections.Counter((r.vec_id, r.n_links, r.component_id) for r in got) == collections.Counter(
        (ROWS[i][0], n, c) for i, (n, c) in want.items())
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_the_index_finds_partners_at_the_threshold():
    draw = np.random.default_rng(0)
    points = near_vectors.unit_rows(draw.normal(size=(3000, 32)))
    turned = draw.normal(size=points.shape)
    turned -= (turned * points).sum(1, keepdims=True) * points
    partners = 0.98 * points + math.sqrt(1 - 0.98 ** 2) * near_vectors.unit_rows(turned)
    index = near_vectors.MultiIndex.learnt(points[:1500], 1_000_000, 0.98, 0.99)
    home, _, _ = index.visits(partners)
    _, row, cell = index.visits(points)
    found = np.isin(np.arange(3000) * 10_000 + home, row * 10_000 + cell).mean()
    assert found > 0.97 and len(row) < 0.5 * len(points) * len(index.first.codes) ** 2


def test_no_vectors_give_no_rows(vectors):
    nothing = vectors.where("false")
    assert near_vectors.near_duplicate_vectors(nothing).count() == 0
    equal = vectors.where("vec_id = 0")
    assert all(whitening.whiten(v, whitening.fit(v)).count() == 0 for v in (nothing, equal))
    assert near_vectors.near_duplicate_vectors(vectors.where("label is null")).collect()[0].kept


def test_whitening_matches_direct_statistics(vectors):
    usable = {i: r for i, r in enumerate(ROWS) if r[1] is not None and len(r[1]) == 12
              and all(x is not None and math.isfinite(x) for x in r[1])}
    x = {i: tuple(math.floor(64 * c) + 1_000_000 for c in r[1]) for i, r in usable.items()}
    distinct = sorted(set(x.values()))
    n, sums = len(distinct), [sum(c) for c in zip(*distinct)]
    deviation = sorted((str(usable[i][0]), sum((n * c - s) ** 2 for c, s in zip(v, sums))) for i, v in x.items())
    model = whitening.fit(vectors, components=5)
    got = whitening.whiten(vectors, model).collect()
    assert sorted((str(r.vec_id), r.deviation) for r in got) == deviation

    centred = np.array(distinct) - np.array(sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    want = centred @ axes[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    place = {v: k for k, v in enumerate(distinct)}
    by_id = {r.vec_id: r.whitened for r in got}
    mine = np.array([by_id[usable[i][0]] for i in x if usable[i][0] is not None])
    theirs = np.array([want[place[v]] for i, v in x.items() if usable[i][0] is not None])
    assert np.allclose(np.abs(mine), np.abs(theirs), atol=1e-8) and model.identity_error < 1e-8
    assert np.allclose(model.explained, values[::-1][:5] / values.sum())


def test_whitening_stays_exact_for_huge_entries(spark):
    rows = [(i, [float(v), float(i)]) for i, v in enumerate([1e30, -1e30, 3e14, 5.0])]
    model = whitening.fit(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), model)
    assert [r.deviation for r in got.collect()] == [None] * 4


def test_ranking_matches_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(ranking, "BUCKET", 16)
    monkeypatch.setattr(ranking, "_CHUNK", 50)
    draw = np.random.default_rng(8)
    pool = [f"w{i}" for i in range(60)] + ["é", "Äb", "日本"]
    odds = 1 / np.arange(1, len(pool) + 1)
    docs = [(i, " ".join(draw.choice(pool, draw.integers(1, 80), p=odds / odds.sum()))) for i in range(300)]
    docs += [(900, None), (901, ""), (902, "-- !"), (903, "W1_w1\x1fw2"), docs[5], docs[5], (None, docs[6][1])]
    searches = [(i, " ".join(draw.choice(pool, 9))) for i in range(12)] + [(50, None), (51, "nowhere"), (52, "w1 W1 w40")]

    def terms(text):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)

    held = [(d, terms(t)) for d, t in docs]
    filled, total = sum(bool(t) for _, t in held), sum(len(t) for _, t in held)
    holders = collections.Counter(t for _, ts in held for t in set(ts))
    want = []
    for item, text in searches:
        scores = []
        for doc, ts in held:
            counts, norm = collections.Counter(ts), 75 + 25 * len(ts) * filled // total
            score = sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * holders[t] + 1)))
                        * (1_000_000_000 * counts[t] // (1000 * counts[t] + 12 * norm)) for t in terms(text))
            if score > 0:
                scores.append((-score, -1 if doc is None else doc))
        want += [(item, rank, None if doc < 0 else doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:20], 1)]
    table = spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id long, text string, score string").repartition(4)
    items = spark.createDataFrame([*searches, searches[0]], "item_id long, text string")
    for size in (1 << 20, 150):
        monkeypatch.setattr(ranking, "PASS_BYTES", size)
        got = [tuple(r) for r in ranking.rank_documents(table, items).collect()]
        assert sorted(got, key=lambda r: r[:2]) == want
    assert ranking.rank_documents(table.where("false"), items).count() == 0
    assert ranking.rank_documents(table, items.where("false")).count() == 0
