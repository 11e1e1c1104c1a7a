"""Threshold-scaled text sketches for containment between very unequal documents.

A text's sketch holds every distinct hash of its five-word shingles that
falls below a fixed fraction of the hash range.  The cut does not depend on
the text's length, so sketches of a note and of a book sample the same
shingles: the share of the smaller sketch found in the larger estimates how
much of the one text the other contains, and the union of two sketches is
the sketch of both texts together.  A text with no hash below the cut keeps
its smallest one, so that short texts have an identity too.

Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
FRACTION = 0.25


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it in ``body``."""
    return F.element_at(F.transform(F.array(value), body), 1)


def text_sketch(text: Column, fraction: float = FRACTION, words: int = SHINGLE_WORDS) -> Column:
    """The sorted array of retained shingle hashes of the whole text.

    Case and the kind and amount of white space do not matter.  A text with
    fewer than ``words`` words counts as one shingle; a missing or blank text
    has an empty sketch.
    """
    cut = F.lit(int(-(1 << 63) + fraction * (1 << 64)))
    tokens = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), "")

    def hashes(ws: Column) -> Column:
        # Positions past the end give NULL, which the hash skips; those tails are cut off.
        every = F.transform(ws, lambda w, i: F.xxhash64(w, *[F.get(ws, i + k) for k in range(1, words)]))
        return F.slice(every, 1, F.greatest(F.size(ws) - (words - 1), F.least(F.size(ws), F.lit(1))))

    def retained(hs: Column) -> Column:
        below = F.filter(hs, lambda h: h < cut)
        smallest = F.filter(F.array(F.array_min(hs)), lambda h: h.isNotNull())
        return F.array_sort(F.array_distinct(F.when(F.size(below) > 0, below).otherwise(smallest)))

    return _let(_let(tokens, hashes), retained)


def merged_sketch(a: Column, b: Column, fraction: float = FRACTION) -> Column:
    """The sketch of two texts taken together (shingles across their border aside)."""
    cut = F.lit(int(-(1 << 63) + fraction * (1 << 64)))

    def retained(hs: Column) -> Column:
        below = F.filter(hs, lambda h: h < cut)
        return F.when(F.size(below) > 0, below).otherwise(F.slice(hs, 1, 1))

    return _let(F.array_sort(F.array_union(a, b)), retained)


def containment(a: Column, b: Column) -> Column:
    """The estimated share of the shorter text's shingles that the other text holds
    (0 to 1).  Two empty sketches are alike; an empty and a filled one are not."""
    smaller = F.least(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return F.when(smaller > 0, shared / smaller).otherwise(
        F.when(F.size(a) == F.size(b), 1.0).otherwise(0.0)).cast("double")


def sketch_text(sketch: Column) -> Column:
    """The sketch as text: 16 hexadecimal digits per retained hash, in order."""
    return F.lower(F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), ""))
