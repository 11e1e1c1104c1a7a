"""A table with one row per key, kept up to date by merges.

A merge joins the stored rows with the updates, keeps the latest row per key
and replaces the table as a whole through :class:`CommittedTable`.  Readers
see the old table until the new one is committed, so a merge that is stopped
at any point loses nothing, and running it again finishes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velostar.operators.incremental import MergeConflict, latest_per_key
from velostar.session import shared_root
from velostar.sources.tables import CommittedTable


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, key: str):
        self.spark = spark
        self.key = key
        self.table = CommittedTable(spark, path)

    def exists(self) -> bool:
        return self.table.exists()

    def read(self) -> DataFrame:
        return self.table.read()

    def merge(self, updates: DataFrame, order: str, columns: list[str]) -> None:
        """Upsert ``updates``: per key the row with the greatest ``order`` wins.

        Raises :class:`MergeConflict` when rows sharing a key's greatest
        ``order`` differ, and leaves the table as it was.
        """
        shared_root(self.spark)
        rows = updates.select(*columns)
        if self.exists():
            rows = self.read().select(*columns).unionByName(rows)
        merged = latest_per_key(rows, self.key, order, columns).checkpoint(eager=True)
        if not merged.where("tie_conflict").limit(1).isEmpty():
            raise MergeConflict(f"rows of one {self.key} share the latest {order} but differ")
        self.table.replace(merged.drop("tie_conflict"))
