"""Type-2 slowly changing dimension: merge one full export into a version history.

History rows carry ``valid_from`` and ``valid_to`` (NULL while open).  A
merge compares each key's open version with the export on the tracked
columns, NULL-safely:

* a new key opens a version from the export time;
* a tracked change closes the open version at the export time and opens a
  new one from it;
* an unchanged key, or one changed only in untracked columns, keeps its
  open version and stored values;
* a key absent from the export keeps its open version.

The merge is one full outer join of the open versions with the export on
the key (one row per key on each side, so no key is hot); closed versions
pass through untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostar.functions.clean import literal
from velostar.operators.relational import null_safe_changed

VALID_FROM = "valid_from"
VALID_TO = "valid_to"


def open_versions(history: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Versions open now, or at ``as_of`` when given."""
    if as_of is None:
        return history.where(F.col(VALID_TO).isNull())
    return history.where((F.col(VALID_FROM) <= as_of) &
                         (F.col(VALID_TO).isNull() | (as_of < F.col(VALID_TO))))


def first_versions(current: DataFrame, as_of) -> DataFrame:
    """The history of a first run: every key of the export opens a version."""
    return current.select("*", literal(as_of).alias(VALID_FROM),
                          F.lit(None).cast("timestamp_ntz").alias(VALID_TO))


class SnapshotKeyError(ValueError):
    """An export holds a NULL key or the same key twice with different values."""


def check_keys(current: DataFrame, key: str) -> None:
    """Refuse an export whose key is NULL or repeated: a merge needs one row per key."""
    bad = (current.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
           .where(F.col(key).isNull() | (F.col("n") > 1)).limit(1).collect())
    if bad:
        raise SnapshotKeyError(f"export has a NULL or repeated {key}: {bad[0][key]!r}")


def merge_snapshot(history: DataFrame, current: DataFrame, key: str,
                   tracked: list[str], as_of) -> DataFrame:
    """The history after merging ``current`` (one row per ``key``) at time ``as_of``."""
    columns = current.columns
    stamp = literal(as_of)
    closed = history.where(F.col(VALID_TO).isNotNull())
    o = open_versions(history).alias("o")
    c = current.alias("c")
    joined = o.join(c, F.col(f"o.{key}") == F.col(f"c.{key}"), "full_outer")

    has_open = F.col(f"o.{key}").isNotNull()
    has_cur = F.col(f"c.{key}").isNotNull()
    changed = has_open & has_cur & null_safe_changed(
        [F.col(f"o.{t}") for t in tracked], [F.col(f"c.{t}") for t in tracked])

    # The open side after the merge: closed at as_of when it changed.
    kept = joined.where(has_open).select(
        *[F.col(f"o.{n}").alias(n) for n in columns],
        F.col(f"o.{VALID_FROM}").alias(VALID_FROM),
        F.when(changed, stamp).otherwise(F.col(f"o.{VALID_TO}")).alias(VALID_TO),
    )
    # New versions: new keys and changed keys.
    opened = joined.where(has_cur & (~has_open | changed)).select(
        *[F.col(f"c.{n}").alias(n) for n in columns],
        stamp.alias(VALID_FROM),
        F.lit(None).cast("timestamp_ntz").alias(VALID_TO),
    )
    return closed.unionByName(kept).unionByName(opened)
