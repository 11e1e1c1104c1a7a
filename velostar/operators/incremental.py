"""High-water-mark loads and keyed merges.

A high-water-mark load appends the rows whose cursor is strictly above the
greatest cursor already in the target (all rows on a first load, or when
the target is empty).  Rows at or below the mark are never loaded.

When several deliveries have arrived since the last run, :func:`per_delivery`
applies them in arrival order exactly as one run per delivery would: the
mark a delivery sees is the target's stored mark raised by the greatest
cursor of every earlier delivery.  That running maximum is computed over
one row per delivery, so a backlog of any size is one Spark job rather
than one job per delivery.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velostar.functions.clean import literal


def high_water_mark(target: DataFrame, cursor: str):
    """The greatest ``cursor`` in ``target``; None when it is empty or all NULL."""
    return target.agg(F.max(cursor)).first()[0]


def newer_than(df: DataFrame, cursor: str, mark) -> DataFrame:
    """Rows strictly above ``mark``; every row when there is no mark yet."""
    if mark is None:
        return df
    return df.where(F.col(cursor) > literal(mark))


def delivery_marks(rows: DataFrame, arrival: str, cursor: str, start_mark=None) -> DataFrame:
    """(arrival, mark): the mark each delivery sees when deliveries run one by one.

    The running maximum is a single-partition window over one row per
    delivery; its size is bounded by the number of deliveries, not rows.
    """
    batches = rows.groupBy(arrival).agg(F.max(cursor).alias("batch_max"))
    earlier = F.max("batch_max").over(
        Window.orderBy(arrival).rowsBetween(Window.unboundedPreceding, -1))
    mark = earlier if start_mark is None else F.greatest(earlier, literal(start_mark))
    return batches.select(F.col(arrival).alias("mark_arrival"), mark.alias("mark"))


def per_delivery(rows: DataFrame, arrival: str, cursor: str, start_mark=None,
                 lookback: dt.timedelta | None = None) -> DataFrame:
    """Rows a one-run-per-delivery replay would load, starting from ``start_mark``.

    With ``lookback`` a row passes when its cursor is above the mark minus
    the lookback.  Rows keep their columns; ``mark`` is added.
    """
    # One row per delivery: adaptive execution broadcasts it once its size is known.
    marks = delivery_marks(rows, arrival, cursor, start_mark)
    joined = rows.join(marks, F.col(arrival) == F.col("mark_arrival"), "inner").drop("mark_arrival")
    floor: Column = F.col("mark")
    if lookback is not None:
        floor = floor - F.expr(f"INTERVAL {int(lookback.total_seconds())} SECONDS")
    return joined.where(F.col("mark").isNull() | (F.col(cursor) > floor))


def latest_per_key(rows: DataFrame, key: str, order: str, columns: list[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``.

    Adds ``tie_conflict``: true when rows sharing the greatest ``order``
    differ in ``columns``.  Everything is one grouped aggregate, so the
    copies of a hot key are collapsed map-side before the shuffle.
    """
    # A hash skips NULLs, so which columns are NULL is hashed as well.
    h = F.xxhash64(*[F.col(c) for c in columns], *[F.col(c).isNull() for c in columns])
    row = F.struct(*[F.col(c) for c in columns])
    agg = rows.groupBy(key).agg(
        F.max(F.struct(F.col(order).alias("o"), h.alias("h"), row.alias("r"))).alias("top"),
        F.max(F.struct(F.col(order).alias("o"), F.bitwise_not(h).alias("nh"))).alias("low"),
    )
    return agg.select(
        *[F.col(f"top.r.{c}").alias(c) for c in columns],
        (F.col("top.h") != F.bitwise_not(F.col("low.nh"))).alias("tie_conflict"),
    )


class MergeConflict(RuntimeError):
    """Rows of one key share the latest delivery but differ."""
