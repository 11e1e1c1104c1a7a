"""Comparing tables as multisets: rows in any order, repeats counted, NULL equal to NULL.

A row is represented by a 128-bit hash of all its columns, so that wide rows
are compared without being shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_hashes(columns: list[str]) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of the row; a hash skips NULLs, so which columns are NULL is hashed too."""
    values = [F.col(f"`{c}`") for c in columns]
    nulls = [v.isNull() for v in values]
    return F.xxhash64(*values, *nulls), F.xxhash64(F.lit(1), *nulls, *values)


def digest_by(df: DataFrame, key: Column, name: str) -> DataFrame:
    """(``name``, row_count, digest): per key, a fingerprint of its rows that ignores their order.

    Sums of hashes count repeats and are added up before the shuffle, so a key
    with most of the rows is one row per task by then.
    """
    first, second = row_hashes(df.columns)
    wide = "decimal(38,0)"
    return df.select(key.alias(name), first.cast(wide).alias("h"), second.cast(wide).alias("g")).groupBy(name).agg(
        F.count(F.lit(1)).alias("row_count"), F.struct(F.sum("h"), F.sum("g")).cast("string").alias("digest"))


def same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Whether both hold the same rows, by their number and fingerprint; no row is shuffled."""
    def found(df: DataFrame) -> list:
        return digest_by(df.select(*left.columns), F.lit(0), "all").collect()

    return found(left) == found(right)


def rows_only_in_one(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row: (left_rows, right_rows, only_in_left, only_in_right).

    Rows of one side count up, those of the other count down; what is left over
    per distinct row is held by one side only.  Three equal rows against one
    leave two.
    """
    def signed(df: DataFrame, left_rows: int) -> DataFrame:
        first, second = row_hashes(left.columns)
        return df.select(first.alias("h"), second.alias("g"), F.lit(left_rows).alias("in_left"))

    net = signed(left, 1).unionAll(signed(right, 0)).groupBy("h", "g").agg(
        F.sum("in_left").alias("in_left"), F.count(F.lit(1)).alias("n"))
    right_rows = F.col("n") - F.col("in_left")
    over = F.col("in_left") - right_rows

    def total(c: Column, name: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(name)

    return net.agg(total(F.col("in_left"), "left_rows"), total(right_rows, "right_rows"),
                   total(F.greatest(over, F.lit(0)), "only_in_left"), total(F.greatest(-over, F.lit(0)), "only_in_right"))
