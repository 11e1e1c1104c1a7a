"""What the corpus operators share: reading documents and cutting lineage."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.session import shared_root


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents")


def read_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "labels")


def text_or_empty(column: str = "text") -> Column:
    """The whole text; a missing text counts as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and go on from there,
    so that later steps neither repeat its work nor depend on lost executors."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def giving_back(step: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``step`` over Arrow batches, after which the task returns freed memory to the system.

    Python workers are reused, so what the allocators keep would be missing in later stages.
    """
    def run(batches):
        yield from step(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim is not None:
            trim(0)
    return run


def slices(batch: pa.RecordBatch, most_bytes: int = 8 << 20):
    """Cut an Arrow batch into runs of rows of about ``most_bytes``, so that what a
    task derives from its rows stays small even when texts are long."""
    rows = max(1, min(batch.num_rows, batch.num_rows * most_bytes // max(batch.nbytes, 1)))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)
