"""Lookups, sentinel filters, size-checked broadcasts and latest-snapshot filters."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Lookup tables (bike types, weather, calendar, stations, zones, promotions)
# are broadcast only when they hold at most this many rows; larger ones fall
# back to a shuffle join that adaptive execution may still convert.
BROADCAST_MAX_ROWS = 200_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the answer is no.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       known_small: bool | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only when its size is known to be bounded.

    ``known_small`` carries a check already made on the table ``df`` is
    derived from (a distinct projection of a table is never larger than the
    table); without it ``df`` itself is counted.
    """
    small = fits_broadcast(df, max_rows) if known_small is None else known_small
    return F.broadcast(df) if small else df


def project(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Select and rename: one output column per ``name -> expression``."""
    return df.select(*[expr.alias(name) for name, expr in columns.items()])


def distinct_lookup(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """The distinct tuples of normalized columns (partial aggregation before the shuffle)."""
    return project(df, columns).distinct()


def sequential_key(df: DataFrame, name: str, order_by: list[Column]) -> DataFrame:
    """Number rows 1..n in ``order_by`` order.

    The window has no partition, so it runs in one task: use it only on
    lookup tables whose size is bounded, never on facts.
    """
    return df.select(F.row_number().over(Window.orderBy(*order_by)).cast("long").alias(name), "*")


def exclude_sentinel(df: DataFrame, column: str, sentinel: str) -> DataFrame:
    """Keep rows whose upper-cased ``column`` differs from ``sentinel``; NULL drops out."""
    return df.where(F.upper(F.col(column)) != F.lit(sentinel))


def latest_snapshot(df: DataFrame, stamp: str = "extracted_at") -> DataFrame:
    """Rows of the newest full export: ``stamp`` equal to its greatest value.

    The greatest value is a scalar subquery that Spark runs once; the
    equality is then pushed into the Parquet scan.
    """
    return df.where(F.col(stamp) == df.select(F.max(stamp)).scalar())


def null_safe_changed(left: list[Column], right: list[Column]) -> Column:
    """True when any pair differs, treating two NULLs as equal."""
    cond = F.lit(False)
    for a, b in zip(left, right):
        cond = cond | ~a.eqNullSafe(b)
    return cond
