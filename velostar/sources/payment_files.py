"""Landing payment files line by line, so that a damaged line doesn't stop a delivery.

Files arrive as rows of (``file_id``, ``file_name``, ``delivered_at``,
``lines``).  One table takes in everything about them in a single commit,
stored in three parts: the landed rows, the rejected lines with their text
and the reason, and one row per file.  The last tells which files have
landed, also those without a usable line.

Commas separate fields.  A field that begins with a double quote runs to its
closing quote, with ``""`` for a quote inside; other quotes are text.  An
empty field is NULL, a quoted empty one is empty text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType, TimestampNTZType

from velostar.sources.raw import RAW_COLUMNS, raw_path
from velostar.sources.tables import CommittedTable, Parts

FILES_SCHEMA = StructType([StructField("file_id", LongType()), StructField("file_name", StringType()),
                           StructField("delivered_at", TimestampNTZType()), StructField("lines", ArrayType(StringType()))])
VALUES = [c for c in RAW_COLUMNS["payments"] if c != "loaded_at"]
LANDED, REJECTED, FILE = "landed", "rejected", "file"
# One field after its comma: quoted up to a closing quote that ends the field, or plain text.
_FIELD = r'\G,("(?:[^"]++|"")*+"|(?!")[^,]*+)(?=,|\z)'


def payment_table(spark: SparkSession, path: str) -> CommittedTable:
    """The table at ``path`` that payment files land in."""
    return CommittedTable(spark, path, Parts("outcome", F.col("outcome")))


def raw_fields(line: Column) -> Column:
    """The fields of a line as written, quotes included; NULL when its quotes are damaged."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    return F.when(F.array_join(fields, ",") == line, fields)


def field_value(field: Column) -> Column:
    """What a field says, without the quotes around it."""
    inside = F.replace(F.substring(field, F.lit(2), F.char_length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), inside).when(field != "", field)


def parsed_lines(files: DataFrame) -> DataFrame:
    """One row per line that isn't empty, and one per file, as the landing table holds them.

    Files with equal ``file_id`` count once.  Line 1 names the columns, in any
    order; without each payment column exactly once in it, no line of the file
    can be read.  Columns: file_id, file_name, line_number, outcome, reason,
    text (of rejected lines), the payment columns and loaded_at.
    """
    names = F.transform(raw_fields(F.get("lines", F.lit(0))), field_value)
    places = F.array(*[F.array_position("names", F.lit(c)) for c in VALUES])
    once = F.forall(F.array(*[F.lit(c) for c in VALUES]),
                    lambda c: F.size(F.filter("names", lambda n: n.eqNullSafe(c))) == 1)
    headed = (files.dropDuplicates(["file_id"]).withColumn("names", names)
              .withColumn("places", F.when(once, places)).withColumn("width", F.size("names")))
    numbered = F.transform(F.coalesce("lines", F.array().cast("array<string>")),
                           lambda line, at: F.struct((at + 1).cast("long").alias("line_number"), line.alias("text")))
    own = F.array(F.struct(F.lit(0).cast("long").alias("line_number"), F.lit(None).cast("string").alias("text")))
    rows = headed.select("file_id", "file_name", "delivered_at", "places", "width", F.inline(F.concat(own, numbered)))
    is_file, readable = F.col("line_number") == 0, F.col("places").isNotNull()
    rows = (rows.where(is_file | (F.col("text") != "")).where(is_file | (F.col("line_number") > 1) | ~readable)
            .withColumn("fields", F.when(readable, raw_fields(F.col("text")))))
    reason = (F.when(is_file, None).when(~readable, "header").when(F.col("fields").isNull(), "quotes")
              .when(F.size("fields") != F.col("width"), "fields"))
    outcome = F.when(is_file, FILE).when(F.col("reason").isNull(), LANDED).otherwise(REJECTED)
    landed = F.col("outcome") == LANDED
    return rows.withColumn("reason", reason).withColumn("outcome", outcome).select(
        "file_id", "file_name", "line_number", "outcome", "reason", F.when(F.col("outcome") == REJECTED, F.col("text")).alias("text"),
        *[F.when(landed, field_value(F.get("fields", F.get("places", F.lit(i)).cast("int") - 1))).alias(c)
          for i, c in enumerate(VALUES)], F.col("delivered_at").alias("loaded_at"))


def land_payment_files(files: DataFrame, table: CommittedTable) -> None:
    """Take in ``files``; those that landed before are skipped."""
    if table.exists():
        before = table.read_parts([FILE]).select(F.col("file_id").alias("landed_id"))
        files = files.join(before, F.col("file_id").eqNullSafe(F.col("landed_id")), "left_anti")
        if files.isEmpty():
            return
    table.append(parsed_lines(files))


def read_payment_files(spark: SparkSession, raw_dir: str) -> DataFrame:
    return spark.read.schema(FILES_SCHEMA).parquet(raw_path(raw_dir, "payment_files"))
