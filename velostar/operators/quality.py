"""Declarative data checks run as a few batched Spark aggregates per table.

Four kinds of check, each counting failures:

* ``not_null``: rows where the column is NULL;
* ``unique``: distinct non-NULL values that occur more than once;
* ``accepted_values``: distinct non-NULL values outside a list, compared
  exactly as text (case and accents matter);
* ``relationships``: non-NULL child rows with no exactly equal parent value.

A check passes at zero failures; otherwise its status is ``warn`` or
``fail`` by severity.  All not-null checks of a table share one aggregate.
For the others each checked column becomes a (column, value) row, so map-side
partial aggregation collapses hot values before any shuffle.  Unique checks
and relationships of a table share one scan and one shuffle of such rows:
values counted more than once are repeats, and one join with the keys
of all parents tells the orphans of every relationship.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from velostar.sources.tables import written_once

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"
RELATIONSHIPS = "relationships"

REPORT_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("column_name", StringType()),
    StructField("check_name", StringType()),
    StructField("severity", StringType()),
    StructField("failures", LongType()),
    StructField("status", StringType()),
])


@dataclass(frozen=True)
class Check:
    table: str
    column: str
    kind: str
    severity: str = "error"
    values: tuple[str, ...] = field(default=())
    parent: str | None = None
    parent_column: str | None = None


def not_null(table: str, *columns: str) -> list[Check]:
    return [Check(table, c, NOT_NULL) for c in columns]


def unique(table: str, *columns: str) -> list[Check]:
    return [Check(table, c, UNIQUE) for c in columns]


def accepted_values(table: str, column: str, values: Sequence[str]) -> list[Check]:
    return [Check(table, column, ACCEPTED_VALUES, values=tuple(values))]


def relationship(table: str, column: str, parent: str, parent_column: str,
                 severity: str = "error") -> list[Check]:
    return [Check(table, column, RELATIONSHIPS, severity, parent=parent,
                  parent_column=parent_column)]


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _lit(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


# Each pass below is written as SQL expression text for ``selectExpr``: the
# same built-in expressions as the column API, built in one call per pass
# instead of one call per function, which keeps planning cheap when a table
# carries dozens of checks.

def _report(table: str, kind: str, counts: DataFrame) -> DataFrame:
    """Normalize a (column_name, failures) frame to the report's key columns."""
    return counts.selectExpr(f"{_lit(table)} AS table_name", "column_name",
                             f"{_lit(kind)} AS check_name", "CAST(failures AS BIGINT) AS failures")


def _null_counts(table: str, df: DataFrame, columns: list[str]) -> DataFrame:
    counts = df.selectExpr(*[f"count_if({_q(c)} IS NULL) AS {_q(c)}" for c in columns])
    pairs = ", ".join(f"{_lit(c)}, {_q(c)}" for c in columns)
    return _report(table, NOT_NULL, counts.selectExpr(
        f"stack({len(columns)}, {pairs}) AS (column_name, failures)"))


def _pairs(df: DataFrame, values: dict[str, str]) -> DataFrame:
    """One (column_name, value) row per checked column and input row, as text."""
    structs = ", ".join(f"named_struct('column_name', {_lit(c)}, 'value', {v})"
                        for c, v in values.items())
    return df.selectExpr(f"inline(array({structs}))").where("value IS NOT NULL")


def _value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, n): how many rows hold each value of each column."""
    pairs = _pairs(df, {c: f"CAST({_q(c)} AS STRING)" for c in columns})
    return pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def _duplicate_counts(table: str, counted: DataFrame) -> DataFrame:
    # Counting under a condition instead of filtering keeps the counted values the same for
    # both kinds of check, so that Spark shuffles them once.  Columns that aren't checked drop out of the report.
    return _report(table, UNIQUE, counted.groupBy("column_name").agg(F.count_if(F.col("n") > 1).alias("failures")))


def _outside_counts(table: str, df: DataFrame, checks: list[Check]) -> DataFrame:
    values = {}
    for chk in checks:
        text = f"CAST({_q(chk.column)} AS STRING)"
        allowed = ", ".join(_lit(v) for v in chk.values)
        values[chk.column] = f"CASE WHEN {text} NOT IN ({allowed}) THEN {text} END"
    counts = _pairs(df, values).groupBy("column_name").agg(
        F.countDistinct("value").alias("failures"))
    return _report(table, ACCEPTED_VALUES, counts)


def _orphan_counts(table: str, counted: DataFrame, checks: list[Check], tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per column whose value no parent has; each parent table is scanned once, too."""
    keys = None
    for parent in dict.fromkeys(c.parent for c in checks):
        found = _pairs(tables[parent], {c.column: f"CAST({_q(c.parent_column)} AS STRING)"
                                        for c in checks if c.parent == parent})
        keys = found if keys is None else keys.union(found)
    # Parent keys grow with the data (rides, riders), so the join strategy is left to adaptive execution.
    # An anti-join would be moved below the counting and need a scan of its own.
    known = counted.join(keys.distinct().withColumn("known", F.lit(True)), ["column_name", "value"], "left")
    orphans = F.sum(F.when(F.col("known").isNull(), F.col("n")))
    return _report(table, RELATIONSHIPS, known.groupBy("column_name").agg(orphans.alias("failures")))


def _value_hash(table: str) -> Column:
    return F.xxhash64(F.lit(table), "column_name", "value").alias("_hash")


FAILING_COLUMNS = ["table_name", "column_name", "check_name", "severity", "row_key", "value", "failing_rows"]


def failing_rows(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """The rows behind every failing check, counted by the table's first column and the checked value.

    Not-null and accepted-values checks of a table share one scan, its unique
    checks another; relationships are anti-joins, as in :func:`run_checks`.
    Values that may occur more than once are found by their hashes first, so
    that only their rows are shuffled whole.
    """
    parts: list[DataFrame] = []
    hashes = None
    for table in dict.fromkeys(c.table for c in checks if c.kind == UNIQUE):
        columns = dict.fromkeys(c.column for c in checks if c.table == table and c.kind == UNIQUE)
        found_here = _pairs(tables[table], {c: f"CAST({_q(c)} AS STRING)" for c in columns}).select(_value_hash(table))
        hashes = found_here if hashes is None else hashes.union(found_here)
    if hashes is not None:
        hashes = written_once(hashes.groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_hash"),
                              "repeated_values")
    for table in dict.fromkeys(c.table for c in checks):
        df, here = tables[table], [c for c in checks if c.table == table]
        row_key = f"CAST({_q(df.columns[0])} AS STRING)"

        def found(chk: Check, fails: str) -> str:
            return (f"CASE WHEN {fails} THEN named_struct('column_name', {_lit(chk.column)}, "
                    f"'check_name', {_lit(chk.kind)}, 'severity', {_lit(chk.severity)}, "
                    f"'row_key', {row_key}, 'value', CAST({_q(chk.column)} AS STRING)) END")

        def listed(structs: list[str], rows: DataFrame = df) -> DataFrame:
            return rows.selectExpr(f"inline(array_compact(array({', '.join(structs)})))")

        def counted(rows: DataFrame) -> DataFrame:
            return (rows.groupBy("column_name", "check_name", "severity", "row_key", "value")
                    .agg(F.count(F.lit(1)).alias("failing_rows"))
                    .select(F.lit(table).alias("table_name"), *FAILING_COLUMNS[1:]))

        alone = [found(c, f"{_q(c.column)} IS NULL") for c in here if c.kind == NOT_NULL]
        alone += [found(c, f"CAST({_q(c.column)} AS STRING) NOT IN ({', '.join(map(_lit, c.values))})")
                  for c in here if c.kind == ACCEPTED_VALUES]
        if alone:
            parts.append(counted(listed(alone)))
        keys = [found(c, f"{_q(c.column)} IS NOT NULL") for c in here if c.kind == UNIQUE]
        if keys:
            rows = counted(listed(keys).withColumn("_key", _value_hash(table)).join(
                hashes, F.col("_key") == F.col("_hash"), "left_semi"))
            repeated = (rows.groupBy("column_name", "value").agg(F.sum("failing_rows").alias("n"))
                        .where("n > 1").drop("n"))
            parts.append(rows.join(repeated, ["column_name", "value"]).select(*FAILING_COLUMNS))
        for chk in here:
            if chk.kind == RELATIONSHIPS:
                parents = tables[chk.parent].select(F.col(chk.parent_column).alias("_parent")).distinct()
                orphans = df.join(parents, F.col(chk.column) == F.col("_parent"), "left_anti")
                parts.append(counted(listed([found(chk, f"{_q(chk.column)} IS NOT NULL")], orphans)))
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def run_checks(spark: SparkSession, tables: Mapping[str, DataFrame],
               checks: Sequence[Check]) -> DataFrame:
    """Run ``checks`` over ``tables`` and report every check, passing or not."""
    parts: list[DataFrame] = []
    by_table: dict[str, list[Check]] = {}
    for chk in checks:
        by_table.setdefault(chk.table, []).append(chk)
    for table, table_checks in by_table.items():
        df = tables[table]
        nn = [c.column for c in table_checks if c.kind == NOT_NULL]
        if nn:
            parts.append(_null_counts(table, df, nn))
        uq = [c.column for c in table_checks if c.kind == UNIQUE]
        related = [c for c in table_checks if c.kind == RELATIONSHIPS]
        if uq or related:
            counted = _value_counts(df, list(dict.fromkeys(uq + [c.column for c in related])))
            if uq:
                parts.append(_duplicate_counts(table, counted))
            if related:
                parts.append(_orphan_counts(table, counted, related, tables))
        av = [c for c in table_checks if c.kind == ACCEPTED_VALUES]
        if av:
            parts.append(_outside_counts(table, df, av))
    found = parts[0].union(parts[1]) if len(parts) > 1 else parts[0]
    for p in parts[2:]:
        found = found.union(p)

    declared = spark.createDataFrame(
        [(c.table, c.column, c.kind, c.severity) for c in checks],
        "table_name string, column_name string, check_name string, severity string")
    report = declared.join(found, ["table_name", "column_name", "check_name"], "left").select(
        "table_name", "column_name", "check_name", "severity",
        F.coalesce("failures", F.lit(0)).cast("long").alias("failures"))
    status = (F.when(F.col("failures") == 0, F.lit("pass"))
              .when(F.col("severity") == "warn", F.lit("warn")).otherwise(F.lit("fail")))
    return report.withColumn("status", status)
