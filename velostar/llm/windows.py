"""Rolling hashes of byte windows and the content-defined anchors that group them.

A window's anchor is the least-hashed block of ``threshold - reach + 1`` bytes
among the ``reach`` blocks inside it (the first one, if equal).  It depends on
the window's bytes alone, so equal windows have equal anchors at equal places.
Windows next to each other mostly share their anchor; a *run* is a stretch of
window starts that do.
"""

from __future__ import annotations

import numpy as np

PIECE_BYTES = 1 << 20
_PLACE = np.uint64((1 << 22) - 1)
_U = np.uint64


class Powers:
    """Powers of odd bases and of their inverses, modulo 2**64.

    A task keeps one for all its hashes and drops it at its end, as reused
    Python workers would hold on to the tables.
    """

    def __init__(self):
        self._tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def of(self, base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
        if base not in self._tables or len(self._tables[base][0]) < count:
            up, down = np.full(count, base, _U), np.full(count, pow(base, -1, 1 << 64), _U)
            up[0] = down[0] = 1
            self._tables[base] = np.cumprod(up, dtype=_U), np.cumprod(down, dtype=_U)
        return self._tables[base]


class Hashes:
    """Hashes of any stretch of ``data``, from sums over its beginning."""

    def __init__(self, data: np.ndarray, seed: int, powers: Powers):
        draw = np.random.default_rng(seed)
        values = draw.integers(0, 1 << 64, 256, dtype=_U)
        base = int(draw.integers(0, 1 << 62)) * 4 + 3
        size = 1 << max(20, len(data).bit_length())
        up, self.down = powers.of(base, size)
        self.sums = np.zeros(len(data) + 1, _U)
        np.cumsum(values[data] * up[:len(data)], out=self.sums[1:])

    def of(self, start, length) -> np.ndarray:
        h = (self.sums[start + length] - self.sums[start]) * self.down[start]
        h ^= h >> _U(32)
        h *= _U(0x9E3779B97F4A7C15)
        return h ^ (h >> _U(29))

    def all_of(self, length: int) -> np.ndarray:
        """The hashes of all stretches of one length."""
        h = self.sums[length:] - self.sums[:-length]
        h *= self.down[:len(h)]
        h ^= h >> _U(32)
        h *= _U(0x9E3779B97F4A7C15)
        h ^= h >> _U(29)
        return h


def runs(pieces: list[bytes], threshold: int, reach: int, powers: Powers) -> dict[str, np.ndarray]:
    """The runs of all windows of ``threshold`` bytes inside the ``pieces``:
    piece, start, count (of window starts), anchor and the run's whole content (two hashes)."""
    data = np.frombuffer(b"".join(pieces), np.uint8)
    ends = np.cumsum([len(p) for p in pieces])
    block = threshold - reach + 1
    if len(data) < threshold:
        none = np.zeros(0, np.int64)
        return dict.fromkeys(("piece", "start", "count", "anchor", "content", "content2"), none)
    first, second = Hashes(data, 1, powers), Hashes(data, 2, powers)
    hashes = first.all_of(block)
    least, span = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=_U), 1
    while 2 * span <= reach:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < reach:
        least = np.minimum(least[:span - reach], least[reach - span:])
    place = least & _PLACE
    inside = np.zeros(len(place) + 2, bool)
    for start, end in zip(np.r_[0, ends[:-1]].tolist(), ends.tolist()):
        inside[start + 1:max(start, end - threshold + 1) + 1] = True
    change = np.r_[True, place[1:] != place[:-1], True]
    start = np.flatnonzero(inside[1:-1] & (change[:-1] | ~inside[:-2]))
    last = np.flatnonzero(inside[1:-1] & (change[1:] | ~inside[2:]))
    count = last - start + 1
    piece = np.searchsorted(ends, start, "right")
    length = count + threshold - 1
    return {"piece": piece, "start": start - np.r_[0, ends][piece], "count": count,
            "anchor": hashes[place[start].astype(np.int64)].view(np.int64),
            "content": first.of(start, length).view(np.int64),
            "content2": second.of(start, length).view(np.int64)}
