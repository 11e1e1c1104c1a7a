"""First arrival of each key in a stream of deliveries.

A delivery stream can carry the same record more than once: exact repeats,
re-deliveries and case variants of the id.  Each micro-batch is reduced to
the row with the least arrival stamp per key; of rows that tie, the greatest
counts, compared column by column.  Both are one ``max`` over a struct led
by the negated stamp.  That row is appended to a committed log table under the batch id, so a
batch replayed after a restart is written once.  The deduplicated table is
the first arrival per key over that log, which does not depend on how
deliveries are cut into micro-batches.  The stream itself keeps no state.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from velostar.functions.clean import epoch_micros
from velostar.sources.tables import CommittedTable

ARRIVAL = "first_loaded_at"


def read_deliveries(spark: SparkSession, path: str, schema: StructType,
                    files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``path`` (a folder, file or glob) as they land."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def keyed_arrivals(stream: DataFrame, key: Column, arrival: Column,
                   values: Mapping[str, Column]) -> DataFrame:
    """Each delivered row as its key and a struct that is greater the earlier the row arrived."""
    row = F.struct((-epoch_micros(arrival)).alias("earliness"), arrival.alias(ARRIVAL), *[v.alias(n) for n, v in values.items()])
    return stream.select(key.alias("key"), row.alias("first"))


def first_per_key(rows: DataFrame) -> DataFrame:
    """Per key, the row that arrived first; the greatest one, if several did."""
    return rows.groupBy("key").agg(F.max("first").alias("first"))


def log_sink(log: CommittedTable):
    """A foreachBatch function appending each micro-batch's first arrivals once, by batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        log.append_once(first_per_key(batch), f"b{batch_id:012d}")
    return write


def run_until_caught_up(arrivals: DataFrame, log: CommittedTable, checkpoint: str,
                        name: str | None = None) -> StreamingQuery:
    """Run the stream over everything available now, then stop."""
    writer = (arrivals.writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(log_sink(log))
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    return query


def current_first_arrivals(log: DataFrame, columns: list[str]) -> DataFrame:
    """The deduplicated table: per key, the first arrival over every logged update."""
    return first_per_key(log).select(*[F.col(f"first.{c}").alias(c) for c in columns],
                       F.col(f"first.{ARRIVAL}").alias(ARRIVAL))
