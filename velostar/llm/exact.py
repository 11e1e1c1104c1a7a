"""Exact duplicates by a tree of merges over sorted digest runs.

Each document is reduced to the SHA-256 digest of its normalised text.
Rows are dealt over *lanes* by document id, so even a text that makes up a
third of the corpus is spread evenly.  Every lane is first reduced to a run
with one entry per digest; rounds then merge ``FAN_IN`` lanes at a time
until one entry per digest is left.  An entry carries the surviving id, the
number of copies and the least and greatest text length, so each merge also
verifies that the texts under one digest can be equal.  The result travels
back down the same lanes, which keeps hot texts spread out on the way to
their documents as well.

Every step is a grouped aggregate or a join of short rows; texts are read
once and never shuffled.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostar.llm.common import saved, text_or_empty

LANES = 512
FAN_IN = 8


def normalised(column: str = "text") -> Column:
    """The text with A-Z lower-cased; every other character stays as it is."""
    return F.translate(text_or_empty(column), string.ascii_uppercase, string.ascii_lowercase)


def _merged(runs: DataFrame, lane: Column) -> DataFrame:
    return runs.groupBy("digest", lane.alias("lane")).agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"),
        F.min("shortest").alias("shortest"), F.max("longest").alias("longest"))


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     lanes: int = LANES, fan_in: int = FAN_IN) -> DataFrame:
    """One row per document: (id, ``digest``, ``keep_id``, ``group_size``, ``kept``).

    Texts are equal when they are identical after lower-casing A-Z; of equal
    texts the one with the greatest id is kept.  A missing text counts as
    empty.  Rows without an id are counted and kept only if no row of their
    group has an id.  Repeated rows each get a result row.  Other columns are
    ignored.  An empty table gives an empty result.
    """
    text = normalised(text_column)
    rows = saved(docs.select(
        F.col(id_column).alias("id"), F.unhex(F.sha2(text, 256)).alias("digest"),
        F.octet_length(text).alias("length"),
        F.pmod(F.xxhash64(id_column), F.lit(lanes)).cast("int").alias("lane"))
        .sortWithinPartitions("digest"))
    runs = rows.groupBy("digest", "lane").agg(
        F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"),
        F.min("length").alias("shortest"), F.max("length").alias("longest"))
    top, width = runs, lanes
    while width > 1:
        width = -(-width // fan_in)
        top = _merged(top, F.pmod("lane", F.lit(width)) if width > 1 else F.lit(0))
    verified = top.select(
        "digest", "keep_id",
        F.when(F.col("shortest") == F.col("longest"), F.col("group_size"))
        .otherwise(F.raise_error(F.lit("texts of different length share a digest"))).alias("group_size"))
    per_lane = runs.select("digest", "lane").join(verified, "digest")
    return rows.join(per_lane, ["digest", "lane"]).select(
        F.col("id").alias(id_column), F.lower(F.hex("digest")).alias("digest"), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"))


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """``docs`` without the copies :func:`exact_duplicates` finds; columns stay as they are.

    One row stays of each text, also where ids are missing or shared by different texts.
    """
    found = exact_duplicates(docs, id_column, text_column)
    keep = (found.where("kept").groupBy(F.col(id_column).alias("keep_id"), F.col("digest").alias("keep_digest"))
            .agg(F.count(F.lit(1)).alias("rows")))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"),
                       F.sha2(normalised(text_column), 256).alias("digest"))
    if not keep.where("rows > 1").isEmpty():
        rows = rows.dropDuplicates(["id", "digest"])
    same = F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("digest") == F.col("keep_digest"))
    return rows.join(keep, same).select("row.*")
