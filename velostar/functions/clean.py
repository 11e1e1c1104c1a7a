"""Cleaning expressions: each maps one raw text column to a typed column.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Casts run in ANSI mode: text that is not a number or a date
fails the job instead of turning into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# The source files write "yes" as "sí" with a precomposed í (U+00ED); any
# other text, NULL included, reads as false.
YES = "sí"
# The promotion code the source files use for "no promotion".
NO_PROMOTION = "NINGUNA"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_text(c: str | Column) -> Column:
    """Full-Unicode upper case with no trimming ('mañana' -> 'MAÑANA')."""
    return F.upper(_col(c))


def lower_text(c: str | Column) -> Column:
    """Full-Unicode lower case with no trimming (used for e-mail addresses)."""
    return F.lower(_col(c))


def flag(c: str | Column, yes: str = YES) -> Column:
    """True exactly when the lower-cased text equals ``yes``; never NULL."""
    return F.coalesce(F.lower(_col(c)) == F.lit(yes), F.lit(False))


def null_if_sentinel(c: str | Column, sentinel: str = NO_PROMOTION) -> Column:
    """Upper-case a code and turn the sentinel into NULL."""
    return F.nullif(F.upper(_col(c)), F.lit(sentinel))


def mask_card(c: str | Column) -> Column:
    """Drop every '-' and keep the last four characters; spaces are kept."""
    return F.right(F.replace(_col(c), F.lit("-"), F.lit("")), F.lit(4))


def amount(c: str | Column, scale: int = 2) -> Column:
    """Read text as an exact decimal rounded to ``scale`` places, halves away from zero.

    ``scale=0`` reproduces a cast to a bare NUMBER, which drops the cents.
    """
    return _col(c).cast(DecimalType(18, scale))


def integer(c: str | Column) -> Column:
    """Read text (or a number) as a whole number, rounding halves away from zero.

    A plain cast to bigint would truncate 12.5 to 12 and reject the text
    '12.5'; going through decimal(38,0) rounds it to 13 instead.
    """
    return _col(c).cast(DecimalType(38, 0)).cast("long")


def as_double(c: str | Column) -> Column:
    """Read text as a 64-bit floating point number (coordinates)."""
    return _col(c).cast("double")


def as_date(c: str | Column) -> Column:
    """Read 'YYYY-MM-DD' text (a time part is dropped) as a date."""
    return _col(c).cast("date")


def as_timestamp(c: str | Column) -> Column:
    """Read 'YYYY-MM-DD HH:MM:SS' text as a timestamp without time zone."""
    return _col(c).cast("timestamp_ntz")


def literal(value) -> Column:
    """A literal that keeps wall-clock values exact: datetimes become
    timestamp_ntz and dates become date, whatever the driver's time zone."""
    import datetime as _dt

    if isinstance(value, _dt.datetime):
        return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
    if isinstance(value, _dt.date):
        return F.lit(value.isoformat()).cast("date")
    return F.lit(value)


def hour_start(c: str | Column) -> Column:
    """A timestamp_ntz truncated to its hour, on the wall clock (no time-zone round trip)."""
    col = _col(c)
    return col.cast("date").cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(col))


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Microseconds from ``start`` to ``end`` (timestamp_ntz) on the wall clock.

    Subtracting two timestamp_ntz values gives an exact day-time interval;
    read as seconds it never passes through the session time zone, so
    daylight-saving changes do not shift it.
    """
    seconds = (_col(end) - _col(start)).cast("interval second").cast("decimal(38,6)")
    return (seconds * F.lit(1_000_000)).cast("long")


def epoch_micros(c: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a timestamp_ntz, on the wall clock."""
    return micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)
