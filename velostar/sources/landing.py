"""Landing delivered source files as raw tables.

Source files are CSV with a header row.  Landing keeps every value as the
file holds it, as text, and stamps each row with its arrival: ``loaded_at``
for rides and payments, ``extracted_at`` (the export a row belongs to) for
riders and memberships.  Stamped tables grow by committed appends, one per
delivery; the lookup tables (stations, calendar, weather, bikes) are
replaced in full by each delivery.  :class:`LandedTables` feeds the landed
tables to every job that builds from raw tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from velostar.functions.clean import literal
from velostar.sources.raw import ARRIVAL_COLUMN, RAW_COLUMNS, RawTables, raw_schema
from velostar.sources.tables import CommittedTable


def file_schema(table: str) -> StructType:
    """The columns a source file of ``table`` carries, all as text."""
    arrival = ARRIVAL_COLUMN.get(table)
    return StructType([StructField(c, StringType()) for c in RAW_COLUMNS[table] if c != arrival])


# Quotes are doubled inside quoted values, which may hold line breaks.  An empty
# field is NULL and a quoted empty one is empty text: the value that stands for
# NULL must be one that no file holds.
FILE_FORMAT = {"header": True, "encoding": "UTF-8", "escape": '"', "multiLine": True,
               "nullValue": "\0", "mode": "FAILFAST", "enforceSchema": False}


def read_delivery(spark: SparkSession, files: str, table: str) -> DataFrame:
    """Read one delivery of ``table`` (a CSV file, folder or glob) without parsing values."""
    return spark.read.schema(file_schema(table)).options(**FILE_FORMAT).csv(files)


def land_delivery(spark: SparkSession, files: str, table: str, target: str,
                  arrived_at: dt.datetime | None = None) -> DataFrame:
    """Land one delivery of ``table`` into the raw table at ``target``.

    Stamped tables get the delivery's arrival time (now when not given) and
    are appended to; lookup tables are replaced.  Returns the raw table.
    """
    rows = read_delivery(spark, files, table)
    raw = CommittedTable(spark, target)
    arrival = ARRIVAL_COLUMN.get(table)
    if arrival is None:
        raw.replace(rows)
    else:
        stamp = literal(arrived_at) if arrived_at is not None else F.localtimestamp()
        raw.append(rows.withColumn(arrival, stamp.cast("timestamp_ntz")))
    return raw.read()


def land_backlog(spark: SparkSession, files: str, table: str, target: str) -> DataFrame:
    """Land many deliveries of a stamped ``table`` at once, each from its folder
    ``<files>/arrived_at=<stamp>``.

    Deliveries whose stamp has landed before are skipped, so a repeated call
    adds nothing.  Returns the raw table.
    """
    arrival = ARRIVAL_COLUMN[table]
    schema = file_schema(table).add("arrived_at", TimestampNTZType())
    rows = (spark.read.schema(schema).options(**FILE_FORMAT).csv(files)
            .withColumnRenamed("arrived_at", arrival))
    raw = CommittedTable(spark, target)
    if raw.exists():
        landed = raw.read().select(F.col(arrival).alias("_landed")).distinct()
        rows = rows.join(landed, F.col(arrival).eqNullSafe(F.col("_landed")), "left_anti")
        if rows.isEmpty():
            return raw.read()
    raw.append(rows)
    return raw.read()


class LandedTables(RawTables):
    """The eight raw tables as landed under ``<raw_dir>/<table>``, ids as integers again."""

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            landed = CommittedTable(self.spark, f"{self.raw_dir.rstrip('/')}/{name}").read()
            self._frames[name] = landed.select(
                *[F.col(f.name).cast(f.dataType) for f in raw_schema(name).fields])
        return self._frames[name]
