"""Corpus operators against brute force, on small made-up texts with odd rows among them."""

from __future__ import annotations

import collections
import math
import os
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from velostar.llm import bpe, exact, followers, mixing, packing, quality, repeats, shards, simhash, sketches, toxicity

SCHEMA = "doc_id long, text string, group string, digest string"


def made_up_texts() -> list[tuple]:
    """Invented prose: copies, near copies, ties, repeated, empty, missing and long texts."""
    draw = random.Random(3)
    pool = ["".join(draw.choice("abdeinorst") for _ in range(draw.randint(2, 8))) for _ in range(400)]
    texts = [" ".join(draw.choices(pool, k=draw.randint(1, 90))) for _ in range(60)]
    texts += [texts[0], texts[0].upper(), texts[1] + " end", "", None, " \n ", "é" * 50, " ".join(draw.choices(pool, k=9000))]
    rows = [(i, t, None, "x") for i, t in enumerate(texts)]
    return [*rows, rows[3], (None, "no id", None, None)]


ROWS = made_up_texts()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


@pytest.fixture
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, nothing):
    groups = collections.defaultdict(list)
    fold = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for doc, text, *_ in ROWS:
        groups[(text or "").translate(fold)].append(doc)
    want = sorted((str(d), str(max((m for m in g if m is not None), default=None)), len(g)) for g in groups.values() for d in g)
    got = exact.exact_duplicates(docs).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in got) == want
    assert exact.drop_exact_duplicates(docs).count() == len(groups)
    assert exact.exact_duplicates(nothing).count() == 0


def test_minimax_cuts_match_all_ways_to_cut():
    def best(sizes, n):
        if n == 1 or len(sizes) <= 1:
            return sum(sizes)
        return min(max(sum(sizes[:i]), best(sizes[i:], n - 1)) for i in range(1, len(sizes) + 1))
    for seed in range(40):
        draw = random.Random(seed)
        sizes = [draw.randint(0, 9) for _ in range(draw.randint(1, 8))]
        cuts = [0, *shards.minimax_cuts(sizes, 3)]
        assert cuts[-1] == len(sizes) and len(cuts) <= 4
        assert max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:])) == best(sizes, 3)


def test_shards_have_gapless_slots_and_keep_equal_texts_together(docs, nothing):
    got = shards.balanced_shards(docs, 4).toPandas()
    assert len(got) == len(ROWS)
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard").slot)
    assert got[got.doc_id.isin([0, 60])]["shard"].nunique() == 1
    assert shards.balanced_shards(nothing, 4).count() == 0


@pytest.mark.parametrize("copies", [60, 300])
def test_a_large_group_of_equal_texts_leaves_the_other_shards_even(spark, copies):
    # Made-up texts, all of the same length.
    texts = [f"text {i:05d}" for i in range(600)] + ["equal text"] * copies
    got = shards.balanced_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 20).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    group = got[got.doc_id >= 600]["shard"].unique()
    assert len(group) == 1 and sorted(sizes.index) == list(range(20))
    others = sizes.drop(group[0])
    assert others.max() < 1.2 * others.mean()


def test_sketches_estimate_containment_and_merge(docs):
    long, part = " ".join(f"w{i}" for i in range(4000)), " ".join(f"w{i}" for i in range(400))
    a, b = (sketches.text_sketch(F.lit(t)) for t in (long, part))
    row = docs.limit(1).select(sketches.containment(a, b).alias("c"), (sketches.merged_sketch(a, b) == a).alias("m")).first()
    assert row.c == 1.0 and row.m
    assert docs.select(sketches.text_sketch(F.col("text")).alias("s")).where("s is null").count() == 0


def test_prefix_encoding_equals_the_library(vocabulary):
    library, own = Tokenizer.from_str(vocabulary), bpe.PrefixEncoder(vocabulary)
    draw = random.Random(1)
    texts = [t or "" for _, t, *_ in ROWS] + ["don't<|endoftext|>Stop", "ΑΣ a\x1fb İß é", "日本 😀"] + [
        "".join(draw.choices("aeinorst'. 09éß-", k=40)) for _ in range(500)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids
        assert own.decode(own.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_packing_is_gapless_and_near_the_bound(docs, nothing, vocabulary):
    got = packing.pack_documents(docs, vocabulary, capacity=64).toPandas()
    for _, s in got.sort_values("offset").groupby("sequence_id"):
        assert (s.offset == s.length.cumsum() - s.length).all() and s.length.sum() <= 64
    assert got.sequence_id.nunique() <= 1.02 * got.length.sum() / 64 + 2
    assert packing.pack_documents(nothing, vocabulary).count() == 0


@pytest.mark.parametrize("threshold", [7, 40])
def test_repeated_strings_go_everywhere(docs, nothing, threshold):
    texts = [(d, (t or "").encode()) for d, t, *_ in ROWS]
    seen = collections.Counter(t[i:i + threshold] for _, t in texts for i in range(len(t) - threshold + 1))
    want = []
    for doc, text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - threshold + 1):
            if seen[text[i:i + threshold]] > 1:
                gone[i:i + threshold] = b"\1" * threshold
        want.append((str(doc), bytes(b for b, g in zip(text, gone) if not g)))
    got = repeats.without_repeats(docs, threshold).collect()
    assert sorted((str(r.doc_id), bytes(r.kept)) for r in got) == sorted(want)
    assert repeats.without_repeats(nothing).count() == 0


def test_filters_judge_each_row_whatever_its_id(spark):
    # Made-up texts: "zogg" is toxic; ids are missing, shared by different texts, or repeated with their row.
    draw = random.Random(5)
    plain = [" ".join("".join(draw.choices("abdeinorst", k=6)) for _ in range(40)) for _ in range(12)]
    shared = " ".join("".join(draw.choices("abdeinorst", k=6)) for _ in range(30))
    ids = [None, None, None, None, 7, 7, 7, 8, 8, 9, 10, 11]

    def table(rows):
        return spark.createDataFrame(rows, "doc_id long, text string").repartition(3)

    def texts(df):
        return sorted(r.text for r in df.collect())

    rows = list(zip(ids, plain))
    copies = [*rows, rows[0], rows[4], (None, plain[5]), (3, plain[9])]
    assert texts(exact.drop_exact_duplicates(table(copies))) == sorted(plain)
    assert texts(simhash.drop_near_duplicates(table(copies))) == sorted(plain)
    model = toxicity.fit(["zogg river"] * 40 + ["green river"] * 120, [1] * 40 + [0] * 120)
    toxic = [(None, "zogg zogg"), (7, "zogg")]
    assert texts(toxicity.drop_toxic(table([*rows, *toxic]), model)) == sorted(plain)

    # A capital of its own before the shared passage keeps each text's end from being repeated with it.
    passages = [(i, f"{t}{chr(65 + n)}{shared}") for n, (i, t) in enumerate(rows)]
    got = texts(repeats.drop_repeats(table([*passages, passages[0], passages[4], (None, "short"), (None, "short")]), 100))
    assert len(got) == len(plain) + 2 and sum(shared in t for t in got) == 1
    assert all(sum(t in g for g in got) == 1 for t in plain)


def test_filters_keep_columns_of_any_name(spark):
    names = ["_digest", "_row", "_kept", "_keep_id", "_keep_digest", "_rows", "_cut_row", "row", "id", "key", "digest",
             "kept", "rows", "keep_id", "component", "Text_", "chance"]
    shared = "a passage that two of the texts have in common "
    texts = ["first of all " * 3 + shared, "second to none " * 4 + shared, "third in line", "third in line", None]
    table = spark.createDataFrame([(i, t, *[f"{n} {i}" for n in names]) for i, t in enumerate(texts)],
                                  ", ".join(["doc_id long", "text string", *[f"`{n}` string" for n in names]]))
    model = toxicity.fit(["zogg river"] * 40 + ["green river"] * 120, [1] * 40 + [0] * 120)
    filters = [exact.drop_exact_duplicates, simhash.drop_near_duplicates, lambda d: repeats.drop_repeats(d, 30),
               lambda d: toxicity.drop_toxic(d, model)]
    for keep in filters:
        got = keep(table)
        assert got.columns == table.columns and got.count() >= 4
        assert all(r[n] == f"{n} {r.doc_id}" for r in got.collect() for n in names)


def test_simhash_groups_match_all_pairs(docs, nothing):
    prints = {r.doc_id: r for r in simhash.near_duplicates(docs).collect() if r.doc_id is not None}
    ids = sorted(prints)
    bits = np.array([prints[i].fingerprint for i in ids]).view(np.uint64)
    near, group = np.bitwise_count(bits[:, None] ^ bits) <= 3, np.arange(len(ids))
    for _ in ids:
        group = np.array([group[n].min() for n in near])
    assert [prints[i].component_id for i in ids] == [ids[g] for g in group]
    assert simhash.near_duplicates(nothing).count() == 0


def test_links_connect_a_dense_ball_without_all_pairs():
    ball = np.unique(np.random.default_rng(0).integers(0, 1 << 12, 3000, dtype=np.uint64))
    found = simhash.links(ball, 3)
    assert len({x for pair in found for x in pair}) == len(ball) and len(found) < 20 * len(ball)


def test_naming_a_group_does_not_make_a_text_toxic():
    # Made-up sentences: the insult is "zogg"; one group is mentioned mostly in insults.
    texts = [f"the muslims are zogg {i}" for i in range(60)] + [f"the women went home {i}" for i in range(60)]
    labels = [1] * 60 + [0] * 60
    gap = [abs(m.word_score("muslims") - m.word_score("jews"))
           for m in (toxicity.fit(texts, labels, fairness=f) for f in (0.0, 20.0))]
    assert gap[1] < 0.5 * gap[0]


def test_quality_and_toxicity_on_held_out_rows(spark):
    # Made-up texts: shouting with marks is bad, "zogg" is toxic.
    draw = random.Random(2)
    rows = []
    for i in range(240):
        words = [draw.choice(["river", "stone", "walks", "light", "green", "slowly"]) for _ in range(30)]
        bad, toxic = i % 3 == 0, i % 4 == 0
        text = " ".join(words[:15] + ["zogg"] * toxic + words[15:])
        rows.append((i, "!! ".join(text.upper().split()) if bad else text, int(not bad), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    texts, labels = table.select("doc_id", "text"), table.select("doc_id", "quality", "toxic").where("doc_id < 160")
    good = quality.score(texts, quality.train(texts, labels)).join(table, "doc_id").where("doc_id >= 160")
    assert good.where("(score >= 0.5) <> (quality = 1)").count() <= 2
    rude = toxicity.score(texts, toxicity.train(texts, labels)).join(table, "doc_id").where("doc_id >= 160")
    assert rude.where("(score >= 0.5) <> (toxic = 1)").count() <= 2


def test_language_scores(docs, nothing):
    got = mixing.score_texts(docs, F.col("doc_id") % 5 != 1).toPandas()
    assert len(got) == len(ROWS) and (got.score < 0).all() and got.score.sum() > got.base_score.sum()
    assert mixing.score_texts(nothing, F.lit(True)).count() == 0
    counts = collections.Counter(t for i, text, *_ in ROWS if i is not None and i % 5 != 1 for t in mixing.words(text))
    total = sum(counts.values())
    # Text 0 comes twice, text 4 once.
    bits = got.set_index("doc_id").bits_per_byte
    assert bits[0] < 0.5 * bits[4]
    for i, text, *_ in ROWS:
        tokens = mixing.words(text)
        row = got[got.doc_id.isna() if i is None else got.doc_id == i].iloc[0]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(t in counts for t in tokens), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in tokens))


def test_uncommon_tokens_score_the_same_wherever_their_counts_are(docs):
    """Counts that travel to the tasks and counts that a join finds give one result."""
    some, every = (mixing.score_texts(docs, F.lit(True), modelled=20, listed=n).toPandas().sort_values(["doc_id", "score"])
                   for n in (60, 100_000))
    np.testing.assert_allclose(some[["base_score", "score"]], every[["base_score", "score"]], rtol=1e-6)


def test_mixing_weights_learn_from_every_text(spark, monkeypatch):
    """Each binary decision of each training text is a lesson, in whatever task it lies."""
    draw, taken, joined = random.Random(4), [], mixing.Lessons.joined
    texts = [" ".join(draw.choices("abcdefgh", k=3)) for _ in range(2_000)]  # invented
    monkeypatch.setattr(mixing.Lessons, "joined", lambda sums: taken.append(sums[-mixing.BINS:].sum()) or joined(sums))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = mixing.score_texts(docs, F.col("doc_id") > 9).toPandas()
    assert got.score.sum() > got.base_score.sum()
    counts = collections.Counter(t for text in texts[10:] for t in mixing.words(text))
    times = [n for _, n in sorted(counts.items(), key=lambda c: (-c[1], c[0]))]
    assert taken == [sum(n * size for n, size in zip(times, mixing.Codes.of([*times, 1]).length))]


def test_mixing_works_out_equal_contexts_once(monkeypatch):
    draw, codes, bits = np.random.default_rng(5), mixing.Codes.of([5, 1, 9, 3, 3]), 8
    mixer = mixing.Mixer(draw.normal(size=(3, 256)).astype(np.float32), draw.integers(0, 8, (3, 256)).astype(np.uint8),
                         draw.normal(size=(64, 3)).astype(np.float32), draw.normal(size=37).astype(np.float32))
    symbol = draw.integers(0, 5, 3000)
    which, node, turn = codes.decisions(symbol)
    each = np.bincount(which, mixer.log_chance(mixing.slots(symbol, which, node, bits), turn)) / np.log(10)
    asked, log_chance = [], mixing.Mixer.log_chance
    monkeypatch.setattr(mixing.Mixer, "log_chance", lambda self, at, turn: asked.append(len(turn)) or log_chance(self, at, turn))
    assert (mixing._coded(mixing._triples(symbol, 4), codes, mixer, 4, bits) == each).all()
    assert sum(asked) <= (5**3 + 2) * codes.length.max() < len(turn)


def test_chances_of_all_next_tokens_sum_to_one():
    draw = np.random.default_rng(5)
    codes, bits = mixing.Codes.of([5, 1, 9, 3, 3]), 8
    mixer = mixing.Mixer(draw.normal(size=(3, 256)).astype(np.float32), draw.integers(0, 8, (3, 256)).astype(np.uint8),
                         np.full((64, 3), 0.4, np.float32), np.linspace(-12, 12, 37, dtype=np.float32))
    chances = []
    for last in range(5):
        symbol = np.array([2, 4, last])
        which, node, turn = codes.decisions(symbol)
        chances.append(np.exp(mixer.log_chance(mixing.slots(symbol, which, node, bits), turn)[which == 2].sum()))
    assert sum(chances) == pytest.approx(1, abs=1e-5)
    # Three contexts: seen seven times, once and only in texts that teach nothing.
    pairs = np.array([c << followers.TOKEN_BITS | t for c, t in ((1, 2), (1, 5), (2, 2), (3, 1))], np.uint64)
    times = np.array([6, 1, 1, 0])
    totals, shares = followers.counted(pairs, times)
    hit, rest = followers.chances(times, totals, shares)
    unseen_hit, unseen_rest = followers.chances(times, totals, shares, 1)
    np.testing.assert_allclose([hit[:2].sum() + rest[0], hit[2] + rest[2], hit[3], rest[3]], [1, 1, 0, 1])
    assert hit[0] == pytest.approx(6 * hit[1])
    assert (unseen_hit > 0).tolist() == [True, False, False, False] and unseen_rest[2] == 1


def test_contexts_stay_within_their_text():
    a, b = b"a b c d".split(), b"x b c d".split()
    both = followers.pairs_of(a + b, np.array([4, 4]))
    assert (both == np.r_[followers.pairs_of(a, np.array([4])), followers.pairs_of(b, np.array([4]))]).all()
    assert both[3] != both[7] and len(set(both.tolist())) == 8
