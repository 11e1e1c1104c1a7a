"""Numbering rows within groups without putting a whole group in one task.

A window partitioned by the group key sends every row of a group to one
task, so a group holding a large share of the data becomes one straggler.
Here the rows are instead range-partitioned on (group, order), which lets
the sampler split a large group across many tasks, and sorted.  Each row
gets a global position (its partition's offset plus its place in the
partition); a group's numbers are positions minus the group's first
position, found by a grouped minimum that map-side aggregation keeps small;
the previous row is the row at position - 1, found by an equi-join on a
unique key.  The positioned rows are checkpointed once, so every branch
reads the same positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velostar.session import shared_root

_LOCAL_BITS = 33


def sequence_within(df: DataFrame, group: str, order: list[str], previous_of: str,
                    number: str = "row_number", previous: str = "previous") -> DataFrame:
    """Add ``number`` (1, 2, ... within ``group`` in ``order``) and ``previous``
    (``previous_of`` of the row before in the same group, NULL for the first).

    Rows equal in ``group`` and ``order`` must be equal in every column, so
    their relative order does not matter.
    """
    shared_root(df.sparkSession)
    keys = [group, *order]
    mid = F.monotonically_increasing_id()
    placed = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
              .withColumn("_mid", mid)
              .withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
              .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
              .drop("_mid")
              .checkpoint(eager=True))
    # One row per partition: a bounded table, so its running sum is one small task.
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    positioned = placed.join(F.broadcast(offsets), "_part").withColumn(
        "_pos", F.col("_off") + F.col("_local")).drop("_part", "_local", "_off")
    firsts = positioned.groupBy(F.col(group).alias("_g")).agg(F.min("_pos").alias("_first"))
    numbered = positioned.join(firsts, F.col(group) == F.col("_g")).withColumn(
        number, (F.col("_pos") - F.col("_first") + 1).cast("long")).drop("_g", "_first")
    before = positioned.select((F.col("_pos") + 1).alias("_next_pos"),
                               F.col(group).alias("_prev_group"),
                               F.col(previous_of).alias("_prev_value"))
    joined = numbered.join(before, F.col("_pos") == F.col("_next_pos"), "left")
    return joined.withColumn(
        previous, F.when(F.col("_prev_group") == F.col(group), F.col("_prev_value"))
    ).drop("_pos", "_next_pos", "_prev_group", "_prev_value")
