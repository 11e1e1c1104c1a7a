"""Scoring texts with a language model that mixes hashed-context predictors.

Every token is written as a path of binary decisions (a Huffman code over
the common tokens, with one leaf for all others).  Three predictors estimate
each decision from counts under the decision alone, under the token before
it and under the two tokens before it; contexts are hashed into tables of
fixed size.  A logistic mixer adds up the predictors' log odds with weights
that depend on how much the longer contexts have been seen (the gate), and
an adaptive map corrects what is still too sure or too timid.  Mixer and map
learn online from all training texts, spread over the cluster, with each
decision left out of its own counts.  The product of its decisions' chances is a token's chance.

Tables of fixed size serve short contexts and common tokens.  What a growing
corpus adds goes into two tables that are spread over the cluster: exact
counts of all tokens, and the tokens that follow each longer context
(:mod:`velostar.llm.followers`).  The latter is trusted as far as its
contexts have proved right; the mixer's chance makes up the rest, so the
chances of all tokens still add up to one.

All counts and weights come from all training texts.  Those of the commonest tokens
travel to the tasks, and every other token finds its count in a join.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostar.llm import followers
from velostar.llm.common import saved, slices, text_or_empty

END = b""                   # no word is empty
MODELLED = 1 << 14          # tokens with a code of their own
LISTED = 150_000            # at most so many tokens' exact counts travel to the tasks
TABLE_BITS = 20             # hashed slots per predictor
BLOCK = 1 << 14
ORDERS = 3
GATES = 64
BINS = 37                   # of the final map
LESSON_BYTES = 1 << 17      # text whose decisions are at hand together in learning
LESSON = 1 << 15            # decisions after which the mixing weights are updated
SLICE_BYTES = 1 << 19
LOOKUP_BYTES = 4 << 20      # text whose tokens are looked up together
HELD = 2_000_000            # tokens whose turns are counted together
TOGETHER = 1 << 16          # tokens whose decisions are at hand together
BLOCK_BYTES = 2 << 20       # text that asks for its contexts together
_PART = ("id long, row long, token binary, n_tokens long, n_known long, n_bytes long, "
         "base double, mixed double, unseen double, hit float, unseen_hit float")


def words(text: str | None) -> list[bytes]:
    """The tokens of a text: its words, A-Z lower-cased, and one end."""
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    tokens.append(END)
    return tokens


@dataclass
class Codes:
    """The binary decisions of each modelled token: inner nodes passed and turns taken."""

    first: np.ndarray
    length: np.ndarray
    node: np.ndarray
    turn: np.ndarray

    @staticmethod
    def of(counts: list[int]) -> Codes:
        """Huffman codes for tokens 0, 1, ... with these counts."""
        heap = [(c, i, i) for i, c in enumerate(counts)]
        heapq.heapify(heap)
        above, node = {}, 0
        while len(heap) > 1:
            (a, _, left), (b, _, right) = heapq.heappop(heap), heapq.heappop(heap)
            above[left], above[right] = (~node, 0), (~node, 1)
            heapq.heappush(heap, (a + b, len(counts) + node, ~node))
            node += 1
        paths = []
        for at in range(len(counts)):
            path = []
            while at in above:
                at, turn = above[at]
                path.append((~at, turn))
            paths.append(path[::-1])
        length = np.array([len(p) for p in paths], np.int64)
        return Codes(np.cumsum(length) - length, length,
                     np.array([n for p in paths for n, _ in p], np.uint32),
                     np.array([t for p in paths for _, t in p], bool))

    def decisions(self, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For a sequence of tokens: each decision's token position, node and turn."""
        length = self.length[symbol]
        which = np.repeat(np.arange(len(symbol), dtype=np.int32), length)
        at = np.arange(len(which)) + np.repeat(self.first[symbol] - (np.cumsum(length) - length), length)
        return which, self.node[at], self.turn[at]


def _before(symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One and two tokens before each of a sequence, counted from 1 (0: none)."""
    before = np.r_[np.uint32(0), symbol[:-1].astype(np.uint32) + np.uint32(1)]
    return before, np.r_[np.uint32(0), before[:-1]]


def _slot(order: int, before: np.ndarray, earlier: np.ndarray, which: np.ndarray, node: np.ndarray, bits: int) -> np.ndarray:
    """The hashed slot of each decision under the ``order`` tokens before it."""
    decision, shift = node * np.uint32(0x27D4EB2F), np.uint32(32 - bits)
    if order == 0:
        return (decision * np.uint32(0x165667B1)) >> shift
    context = before * np.uint32(0x9E3779B1)
    if order == 2:
        context = (context ^ (earlier * np.uint32(0x85EBCA77))) * np.uint32(0xC2B2AE3D) + np.uint32(1)
    h = context[which] ^ decision
    h ^= h >> np.uint32(15)
    return (h * np.uint32(0x2C1B3C6D)) >> shift


def slots(symbol: np.ndarray, which: np.ndarray, node: np.ndarray, bits: int) -> list[np.ndarray]:
    """The hashed slot of each decision under no, one and two tokens before it."""
    before, earlier = _before(symbol)
    return [_slot(order, before, earlier, which, node, bits) for order in range(ORDERS)]


def _triples(symbol: np.ndarray, modelled: int) -> np.ndarray:
    """Each token of a sequence and the two before it as one number; what the predictors say depends on that alone."""
    before, earlier = (b.astype(np.int64) for b in _before(symbol))
    return (earlier * (modelled + 2) + before) * (modelled + 2) + symbol


def _parted(triples: np.ndarray, modelled: int) -> list[np.ndarray]:
    """The token, the one before and the one before that."""
    rest, symbol = np.divmod(triples, modelled + 2)
    return [symbol, *(c.astype(np.uint32) for c in np.divmod(rest, modelled + 2)[::-1])]


def _at(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """``values`` at ``places``, all of which exist: without the check for them this takes half the time."""
    return np.take(values, places, mode="clip")


@dataclass
class Mixer:
    """Predictor tables as log odds, the gate of each slot, mixing weights and the final map."""

    odds: np.ndarray
    seen: np.ndarray
    weights: np.ndarray
    final: np.ndarray

    @staticmethod
    def gate(seen_one, seen_two):
        return seen_one.astype(np.int32) * 8 + seen_two

    def mixed(self, inputs, gate):
        return np.clip(sum(x * _at(self.weights[:, i], gate) for i, x in enumerate(inputs)), -12, 12)

    @staticmethod
    def bins(logit):
        return ((logit + 12) * 1.5 + 0.5).astype(np.int32)

    def log_chance(self, at: list[np.ndarray], turn: np.ndarray) -> np.ndarray:
        """The natural log probability of each decision's turn."""
        logit = self.mixed([_at(self.odds[k], s) for k, s in enumerate(at)],
                           self.gate(_at(self.seen[1], at[1]), _at(self.seen[2], at[2])))
        logit = (logit + _at(self.final, self.bins(logit))) / 2
        # The log odds are at most 12, so nothing overflows.
        return -np.log(1 + np.exp(logit * (np.float32(1) - np.float32(2) * turn)))


def _log_odds(no, yes):
    return np.log((yes + 0.4) / (no + 0.4)).astype(np.float32)


def _seen(total):
    return np.minimum(7, np.ceil(np.log2(total + 1.0))).astype(np.uint8)


def _without_own(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What ``counts`` (predictor, slot, turn) say to a decision that is part of them, with itself
    left out: the log odds by slot and turn, and how often one and two tokens before have been seen."""
    no, yes = counts[:, :, 0], counts[:, :, 1]
    odds = np.stack([_log_odds(np.maximum(no - 1, 0), yes), _log_odds(no, np.maximum(yes - 1, 0))], axis=2)
    return odds.reshape(ORDERS, -1), _seen(np.maximum(counts[1:].sum(axis=2) - 1, 0))


class Lessons:
    """Mixing weights learnt online by Newton steps, and the sums that join what several tasks have learnt."""

    def __init__(self):
        self.weights = np.full((GATES, ORDERS), 0.4)
        self.bend = np.tile(20 * np.eye(ORDERS), (GATES, 1, 1))
        self.tally = np.zeros((2, BINS))

    def learn(self, x: np.ndarray, gate: np.ndarray, turn: np.ndarray) -> None:
        """Take in decisions by the log odds of their predictors (predictor, decision), gates and turns."""
        gate = gate.astype(np.int64)    # or each sum below would convert it
        logit = np.clip(sum(row * _at(w, gate) for row, w in zip(x, self.weights.T)), -12, 12)
        chance = 1 / (1 + np.exp(-logit))
        spot, spread, error = Mixer.bins(logit), chance * (1 - chance), turn - chance
        self.tally += np.bincount(spot, turn, BINS), np.bincount(spot, minlength=BINS)
        for i in range(ORDERS):
            part = spread * x[i]
            for j in range(i + 1):
                self.bend[:, i, j] += (more := np.bincount(gate, part * x[j], GATES))
                if i != j:
                    self.bend[:, j, i] += more
        slope = np.stack([np.bincount(gate, error * row, GATES) for row in x], axis=1)
        self.weights += np.linalg.solve(self.bend, slope[:, :, None])[:, :, 0]

    def sums(self) -> np.ndarray:
        return np.concatenate([self.bend.ravel(), (self.bend @ self.weights[:, :, None]).ravel(), self.tally.ravel()])

    @staticmethod
    def joined(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The weights, each task's as far as its texts have settled them, and the final map."""
        bend, pull, tally = np.split(sums, np.cumsum([GATES * ORDERS**2, GATES * ORDERS]))
        weights = np.linalg.solve(bend.reshape(GATES, ORDERS, ORDERS), pull.reshape(GATES, ORDERS, 1))[:, :, 0]
        start = np.linspace(-12, 12, BINS)
        hits, tries = tally.reshape(2, BINS) + (20 / (1 + np.exp(-start)), np.full(BINS, 20.0))
        return weights.astype(np.float32), np.log((hits + 1e-3) / (tries - hits + 1e-3)).astype(np.float32)


def learn_mixer(texts: DataFrame, listed, codes: Codes, modelled: int, counts: np.ndarray, bits: int) -> Mixer:
    """Learn weights and map from every text; ``counts`` (predictor, slot, turn) are those of the same texts."""
    known = texts.sparkSession.sparkContext.broadcast((codes, *_without_own(counts)))

    def learn(batches):
        codes, odds, seen = known.value
        lessons = Lessons()
        for batch in batches:
            for symbol in _runs(batch, LESSON_BYTES, listed.value, modelled):
                which, node, turn = codes.decisions(symbol)
                at = slots(symbol, which, node, bits)
                for i in range(0, len(turn), LESSON):
                    t, here = turn[i:i + LESSON], [s[i:i + LESSON] for s in at]
                    lessons.learn(np.stack([_at(odds[k], s * np.uint32(2) + t) for k, s in enumerate(here)]),
                                  Mixer.gate(_at(seen[0], here[1]), _at(seen[1], here[2])), t)
        yield pa.RecordBatch.from_arrays([pa.array([lessons.sums()])], names=["sums"])

    learnt = texts.mapInArrow(learn, "sums array<double>").select(F.posexplode("sums").alias("place", "value"))
    sums = learnt.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").toPandas()["value"].to_numpy()
    known.unpersist()
    weights, final = Lessons.joined(sums if len(sums) else Lessons().sums())
    return Mixer(_log_odds(counts[:, :, 0], counts[:, :, 1]), _seen(counts.sum(axis=2)), weights, final)


def _runs(batch: pa.RecordBatch, run_bytes: int, listed: pa.Array, modelled: int):
    """The symbols of a batch's texts in runs of about ``run_bytes``; several runs are looked up at once."""
    runs, together = list(slices(batch, run_bytes)), max(1, LOOKUP_BYTES // run_bytes)
    for i in range(0, len(runs), together):
        tokens = [_array([t for text in run.column(0).to_pylist() for t in words(text)]) for run in runs[i:i + together]]
        _, symbol = _symbols(pa.concat_arrays(tokens), listed, modelled)
        yield from np.split(symbol, np.cumsum([len(run) for run in tokens])[:-1])


def _count_tokens(batches):
    """Token counts of a task's texts, handed on whenever many different ones have gathered."""
    def summed():
        sums = pa.concat_tables(held).group_by("token").aggregate([("n", "sum")])
        return pa.table({"token": sums["token"], "n": sums["n_sum"]})

    held: list[pa.Table] = []
    for batch in batches:
        for part in slices(batch, BLOCK_BYTES):
            found = _array([t for text in part.column(0).to_pylist() for t in words(text)]).value_counts()
            held.append(pa.table({"token": found.field("values"), "n": found.field("counts")}))
            if sum(map(len, held)) > 1_000_000:
                held = [summed()]
                if len(held[0]) > 500_000:
                    yield from held.pop().to_batches()
    if held:
        yield from summed().to_batches()


def _commonest(counts: DataFrame, most: int) -> pa.Table:
    """The tokens above the lowest count that at most ``most`` tokens reach, commonest first."""
    levels, at_least, reached = counts.groupBy("n").agg(F.count(F.lit(1)).alias("tokens")).collect(), None, 0
    for n, tokens in sorted(levels, reverse=True):
        reached += tokens
        if reached > most:
            break
        at_least = n
    found = counts.where(F.col("n") >= F.lit(at_least)).toArrow()
    return found.sort_by([("n", "descending"), ("token", "ascending")])


def _array(tokens: list[bytes]) -> pa.Array:
    return pa.array(tokens, pa.binary())


def _symbols(tokens: pa.Array, listed: pa.Array, modelled: int) -> tuple[np.ndarray, np.ndarray]:
    """Each token's place in the list (-1: none) and its symbol; the last symbol stands for all without a code.

    Arrow prepares the whole list at each call, so this is meant for many tokens at once.
    """
    place = pc.index_in(tokens, listed).fill_null(-1).to_numpy().astype(np.int64)
    return place, np.where((place >= 0) & (place < modelled), place, modelled)


def _tables(texts: DataFrame, listed, codes: Codes, modelled: int, bits: int) -> np.ndarray:
    """Counts of turns (predictor, slot, turn) over all texts."""
    blocks = max(1, (1 << bits) // BLOCK)

    def add_up(counts, held):
        """Count turns once for each different token with what stands before it."""
        triples = np.concatenate(held)
        for k in range(ORDERS):
            found, times = np.unique(triples % (modelled + 2)**(k + 1), return_counts=True)
            for i in range(0, len(found), TOGETHER):
                symbol, before, earlier = _parted(found[i:i + TOGETHER], modelled)
                which, node, turn = codes.decisions(symbol)
                s = _slot(k, before, earlier, which, node, bits)
                np.add.at(counts[k].reshape(-1), s * np.uint32(2) + turn, times[i:i + TOGETHER].astype(np.uint32)[which])

    def fill(batches):
        counts, held = np.zeros((ORDERS, 1 << bits, 2), np.uint32), []
        for batch in batches:
            for symbol in _runs(batch, SLICE_BYTES, listed.value, modelled):
                held.append(_triples(symbol, modelled))
                if sum(map(len, held)) > HELD:
                    add_up(counts, held)
                    held = []
        if held:
            add_up(counts, held)
        for k, table in enumerate(counts):
            for b, block in enumerate(np.split(table, blocks)):
                if block.any():
                    yield pa.RecordBatch.from_arrays([pa.array([k * blocks + b], pa.int32()), pa.array([followers.packed(block.reshape(-1))])],
                                                     names=["block", "counts"])

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts = followers.unpacked(counts, np.uint32, 2 * (1 << bits) // blocks).astype(np.int64)
                sums[block] = sums[block] + counts if block in sums else counts
        for block, counts in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([counts.tobytes()])],
                                             names=["block", "counts"])

    schema = "block int, counts binary"
    total = np.zeros((ORDERS * blocks, (1 << bits) // blocks, 2), np.int64)
    for block, counts in texts.mapInArrow(fill, schema).repartition("block").mapInArrow(add, schema).toLocalIterator():
        total[block] = np.frombuffer(counts, np.int64).reshape(-1, 2)
    return total.reshape(ORDERS, 1 << bits, 2)


def score_texts(docs: DataFrame, learn: Column, id_column: str = "doc_id", text_column: str = "text",
                modelled: int = MODELLED, listed: int = LISTED, bits: int = TABLE_BITS) -> DataFrame:
    """One row per document: (id, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``,
    ``score``, ``bits_per_byte``).

    The model learns from the rows for which ``learn`` holds and scores all.
    ``score`` is its log10 probability of the whole text with its end,
    ``base_score`` that of counting single tokens.  ``bits_per_byte`` is the
    cost of the text when what its own tokens taught about longer contexts is
    left out, so that training texts don't look easy for having been learnt.
    It is low for texts that the corpus repeats.  A missing text counts as
    empty.  Repeated rows each get a row and missing ids pass through; other
    columns are ignored.  Without any training text all tokens are unknown.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("id"), text_or_empty(text_column).alias("text"),
                        F.coalesce(learn, F.lit(False)).alias("learn"))
    taught = texts.where("learn").select("text")
    counts = saved(taught.mapInArrow(_count_tokens, "token binary, n long").groupBy("token").agg(F.sum("n").alias("n")))
    total, distinct = (x or 0 for x in counts.agg(F.sum("n"), F.count(F.lit(1))).first())
    top = _commonest(counts, listed)
    tokens, times = top["token"].combine_chunks().cast(pa.binary()), top["n"].to_numpy()
    modelled = min(modelled, len(tokens))
    common = times[:modelled].tolist()
    rest, kinds = total - sum(common), distinct - modelled
    codes = Codes.of([*common, max(1, rest)])
    places = spark.sparkContext.broadcast(tokens)
    table = _tables(taught, places, codes, modelled, bits)
    mixer = learn_mixer(taught, places, codes, modelled, table, bits)
    log_count = np.log10(np.r_[times, 0.0] + 0.5)
    hashes = np.r_[followers.hashed(tokens.to_pylist()), np.uint64(0)]
    model = spark.sparkContext.broadcast((codes, mixer, log_count, hashes))
    log_all, log_rest = np.log10(total + 0.5 * (distinct + 1)), np.log10(rest + 0.5 * (kinds + 1))

    n_bytes = texts.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    parts = n_bytes // followers.PART_BYTES + 1

    def pack(batches):
        for batch in batches:
            for part in slices(batch, BLOCK_BYTES):
                body = pa.BufferOutputStream()
                with pa.ipc.new_stream(body, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_batch(part)
                yield pa.RecordBatch.from_arrays([part["row"][:1], pa.array([body.getvalue().to_pybytes()], pa.binary())],
                                                 names=["block", "texts"])

    dealt = texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(pack, "block long, texts binary")

    def scored(table, answered):
        codes, mixer, log_count, hashes = model.value
        tokens, sizes, learn = _read(table)
        tokens = _array(tokens)
        place, symbol = _symbols(tokens, places.value, modelled)
        word, other = hashes[place], np.flatnonzero(place < 0)
        word[other] = followers.hashed(tokens.take(pa.array(other)).to_pylist())
        chances = followers.looked_up(word, sizes, learn, answered, parts)
        parted, done, start = [], 0, 0
        for batch in _texts(table).to_batches():
            for part in slices(batch, SLICE_BYTES):
                size = sizes[done:done + part.num_rows]
                parted.append((part, size, slice(start, start + size.sum())))
                done, start = done + part.num_rows, parted[-1][2].stop
        coded = _coded(np.concatenate([_triples(symbol[here], modelled) for _, _, here in parted]), codes, mixer, modelled, bits)
        return pa.Table.from_batches(
            row for part, size, here in parted
            for row in _scored(part, tokens[here], place[here], symbol[here], size, chances[:, here], coded[here],
                               log_count, modelled, log_all, log_rest))

    # Tokens outside the list come as rows of their own and find their exact counts in the join.
    scores = dealt.groupBy("block").cogroup(followers.answers(dealt, parts, _read).groupBy("block")).applyInArrow(scored, _PART)
    times, rare = F.coalesce("n", F.lit(0)) + 0.5, F.col("n_tokens") == 0
    sums = scores.join(counts, "token", "left").groupBy("row").agg(
        F.max("id").alias("id"), F.sum("n_tokens").alias("n_tokens"), F.sum("n_bytes").alias("n_bytes"),
        F.sum(F.col("n_known") + F.when(rare & (F.col("n") > 0), 1).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + F.when(rare, F.log10(times)).otherwise(0)).alias("base_score"),
        F.sum(F.col("mixed") + F.when(rare, F.log10(F.col("hit") + times)).otherwise(0)).alias("score"),
        F.sum(F.col("unseen") + F.when(rare, F.log10(F.col("unseen_hit") + times)).otherwise(0)).alias("unseen"))
    return sums.select(F.col("id").alias(id_column), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                       "base_score", "score",
                       # The end of the text counts as a byte.
                       (-F.col("unseen") / F.log10(F.lit(2.0)) / (F.col("n_bytes") + 1)).alias("bits_per_byte"))


def _texts(table: pa.Table) -> pa.Table:
    """The texts packed in a block."""
    return pa.concat_tables(pa.ipc.open_stream(t).read_all() for t in table["texts"].to_pylist())


def _read(table: pa.Table) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The tokens of a block, each text's number of them, and whether to learn from it."""
    table = _texts(table)
    texts = [words(t) for t in table["text"].to_pylist()]
    return [t for text in texts for t in text], np.array([len(t) for t in texts]), table["learn"].to_numpy()


def _coded(triples: np.ndarray, codes: Codes, mixer: Mixer, modelled: int, bits: int) -> np.ndarray:
    """The mixer's log10 probability of each token after the two before it, worked out once for equal triples."""
    found, at = np.unique(triples, return_inverse=True)
    out = np.empty(len(found))
    for i in range(0, len(found), TOGETHER):
        symbol, before, earlier = _parted(found[i:i + TOGETHER], modelled)
        which, node, turn = codes.decisions(symbol)
        chance = mixer.log_chance([_slot(k, before, earlier, which, node, bits) for k in range(ORDERS)], turn)
        out[i:i + TOGETHER] = np.bincount(which, chance, len(symbol)) / np.log(10)
    return out[at]


def _scored(part, tokens, place, symbol, size, chances, coded, log_count, modelled, log_all, log_rest):
    """A row for each text, and one for each token whose count is not at hand."""
    ids, rows, n = part["id"], part["row"], part.num_rows
    start, of = np.cumsum(size) - size, np.repeat(np.arange(n), size)
    listed = place >= 0
    exact = np.where(listed, log_count[place], 0)
    other = 10 ** (coded + (symbol == modelled) * (exact - log_rest))
    hit, left, unseen_hit, unseen_left = chances[0], chances[1] * other, chances[2], chances[3] * other
    # log(hit + left * count) = log(left) + log(hit / left + count): only the last part waits for the count.
    mixed, unseen = (np.add.reduceat(np.log10(np.where(listed, h + x, x)), start)
                     for h, x in ((hit, left), (unseen_hit, unseen_left)))
    no, none = np.flatnonzero(~listed), np.zeros(n, np.float32)
    at, zeros = pa.array(of[no]), np.zeros(len(no))
    # A text's own row has a key that no token can equal, and that spreads such rows in the join.
    keys = [b" %d" % r for r in rows.to_pylist()]
    n_bytes = [len(t.encode("utf-8", "replace")) for t in part["text"].to_pylist()]
    names = [f.split()[0] for f in _PART.split(", ")]
    for columns in (
            [ids, rows, pa.array(keys, pa.binary()), pa.array(size), np.add.reduceat(listed.astype(np.int64), start),
             pa.array(n_bytes, pa.int64()), np.add.reduceat(exact, start) - size * log_all, mixed, unseen, none, none],
            [pa.nulls(len(no), pa.int64()), rows.take(at), tokens.take(pa.array(no)),
             *[zeros.astype(np.int64)] * 3, zeros, zeros, zeros,
             *((h[no] / x[no]).astype(np.float32) for h, x in ((hit, left), (unseen_hit, unseen_left)))]):
        yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=names)
