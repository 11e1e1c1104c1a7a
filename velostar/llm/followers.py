"""Which token follows which context, in a table that is spread over the cluster.

A context is the hash of the last few tokens of a text.  The table counts,
for every context of the training texts, every token that follows it, so it
grows with the corpus; it is cut into parts by context hash and never held
in one place.  Texts ask for what they need in blocks: a block sends each
part the distinct (context, token) pairs that occur in it, with how often
its training texts hold them, and gets one answer for each pair.  Those same
messages make up the table, so one shuffle both counts and asks, and a
passage found everywhere takes one entry a block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame


CONTEXT = 3                 # tokens
PART_BYTES = 12 << 20       # text for each part of the table
TOKEN_BITS = 14             # of a pair's bits; the others are the context's
PAIR_BITS = 46              # within a part; fewer if the number of the part needs more of 64
_ASKED = "part long, block long, pairs binary, times binary"
_ANSWERED = "block long, part long, times binary, totals binary, shares binary"


def hashed(tokens: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def pairs_of(tokens: list[bytes], sizes: np.ndarray, parts: int = 1) -> np.ndarray:
    """The (context, token) pair at each token of consecutive texts with ``sizes`` tokens;
    its part of the table stands in the highest bits."""
    return _paired(hashed(tokens), sizes, parts)


def _paired(word: np.ndarray, sizes: np.ndarray, parts: int) -> np.ndarray:
    """:func:`pairs_of` hashed tokens."""
    place = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    context = np.zeros(len(word), np.uint64)
    for back in range(1, CONTEXT + 1):
        before = np.r_[np.zeros(min(back, len(word)), np.uint64), word[:-back]]
        before[place < back] = 0
        context = (context ^ before) * np.uint64(0x9E3779B97F4A7C15)
        context ^= context >> np.uint64(29)
    bits = pair_bits(parts)
    part = (context >> np.uint64(32)) % np.uint64(parts)
    within = (context * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - bits + TOKEN_BITS)
    return part << np.uint64(bits) | within << np.uint64(TOKEN_BITS) | word >> np.uint64(64 - TOKEN_BITS)


def pair_bits(parts: int) -> int:
    return min(PAIR_BITS, 64 - parts.bit_length())


def _cuts(pairs: np.ndarray, parts: int) -> np.ndarray:
    """Where each part begins in sorted pairs, and the end."""
    return np.r_[np.searchsorted(pairs, np.arange(parts, dtype=np.uint64) << np.uint64(pair_bits(parts))), len(pairs)]


def counted(pairs: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted distinct pairs and their counts: the count of each pair's context, and how
    far to trust contexts by how often they were seen.

    Trust in a context seen m times is learnt from those seen m + 1 times: it is the
    share of their tokens that follow the same context elsewhere too.
    """
    context = pairs >> np.uint64(TOKEN_BITS)
    new = np.r_[True, context[1:] != context[:-1]]
    totals = np.add.reduceat(times, np.flatnonzero(new))[np.cumsum(new) - 1]
    known = totals > 1
    level = _level(totals[known] - 1)
    told, missed = np.bincount(level, times[known], 32), np.bincount(level, times[known] == 1, 32)
    return totals, (told - missed + 0.2) / (told + 1)


def _level(seen: np.ndarray) -> np.ndarray:
    return np.minimum(31, 2 * np.log2(np.maximum(seen, 1))).astype(np.int64)


def chances(times: np.ndarray, totals: np.ndarray, shares: np.ndarray, left_out=0) -> tuple[np.ndarray, np.ndarray]:
    """The chance that the table gives each token after its context, and the chance it leaves
    to other predictors; with ``left_out`` occurrences of the pair not counted."""
    times, totals = np.maximum(times - left_out, 0), np.maximum(totals - left_out, 0)
    trusted = np.where(totals > 0, shares[_level(totals)], 0)
    return trusted * times / np.maximum(totals, 1), 1 - trusted


def packed(values: np.ndarray) -> bytes:
    """Compressed numbers, their lowest bytes first, then the next ones and so on."""
    return pa.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, kind: type, n: int) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(np.frombuffer(pa.decompress(data, n * size, "zstd", asbytes=True), np.uint8).reshape(size, n).T.tobytes(), kind)


def answers(blocks: DataFrame, parts: int, read) -> DataFrame:
    """What the table says to each block of texts, a row for each part that it asked.

    ``read`` gives for a block's Arrow table the tokens, the number of tokens of each
    text and whether the model learns from it.
    """
    def ask(table):
        tokens, sizes, learn = read(table)
        pairs, at = np.unique(pairs_of(tokens, sizes, parts), return_inverse=True)
        times = np.bincount(at, np.repeat(learn, sizes), len(pairs)).astype(np.uint32)
        cuts = _cuts(pairs, parts)
        asked = np.flatnonzero(np.diff(cuts))
        runs = [slice(cuts[p], cuts[p + 1]) for p in asked]
        # Sorted pairs are sent as their differences, which are short; the first holds the number of the part.
        return pa.table({"part": pa.array(asked, pa.int64()), "block": pa.array([table["block"][0].as_py()] * len(asked), pa.int64()),
                         "pairs": pa.array([packed(np.diff(pairs[r], prepend=np.uint64(0))) for r in runs], pa.binary()),
                         "times": pa.array([len(times[r]).to_bytes(8, "little") + packed(times[r]) for r in runs], pa.binary())})

    def answer(table):
        sent = table["times"].to_pylist()
        sizes = [int.from_bytes(t[:8], "little") for t in sent]
        times = np.concatenate([unpacked(t[8:], np.uint32, n) for t, n in zip(sent, sizes)])
        asked = [np.cumsum(unpacked(p, np.uint64, n), dtype=np.uint64) for p, n in zip(table["pairs"].to_pylist(), sizes)]
        pairs, at = np.unique(np.concatenate(asked), return_inverse=True)
        times = np.bincount(at, times, len(pairs)).astype(np.int64)
        totals, shares = counted(pairs, times)
        runs = np.split(at, np.cumsum(sizes)[:-1])
        return pa.table({"block": table["block"], "part": table["part"],
                         "times": pa.array([packed(times[a]) for a in runs], pa.binary()),
                         "totals": pa.array([packed(totals[a]) for a in runs], pa.binary()),
                         "shares": pa.array([shares.tobytes()] * len(runs), pa.binary())})

    return blocks.groupBy("block").applyInArrow(ask, _ASKED).groupBy("part").applyInArrow(answer, _ANSWERED)


def looked_up(word: np.ndarray, sizes: np.ndarray, learn: np.ndarray, answered: pa.Table, parts: int) -> np.ndarray:
    """For each :func:`hashed` token of a block its :func:`chances`, then those with each token that the
    model learns from left out."""
    pairs, at = np.unique(_paired(word, sizes, parts), return_inverse=True)
    cuts, out = _cuts(pairs, parts), np.empty((4, len(pairs)))
    for part, times, totals, shares in zip(*(answered[c].to_pylist() for c in ("part", "times", "totals", "shares"))):
        here = slice(cuts[part], cuts[part + 1])
        counts = [unpacked(c, np.int64, here.stop - here.start) for c in (times, totals)]
        out[:, here] = [*chances(*counts, np.frombuffer(shares)), *chances(*counts, np.frombuffer(shares), 1)]
    out = out[:, at]
    out[2:] = np.where(np.repeat(learn, sizes), out[2:], out[:2])
    return out
