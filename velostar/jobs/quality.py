"""Data-quality suites for the raw, staging and mart layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velostar.jobs import models as sql_models
from velostar.jobs.refresh import GOLD_MODELS, SILVER_MODELS, Warehouse, refresh
from velostar.operators.quality import (
    ACCEPTED_VALUES,
    NOT_NULL,
    UNIQUE,
    Check,
    failing_rows,
    run_checks,
)
from velostar.operators.relational import latest_snapshot
from velostar.plans.checks import bronze_checks, gold_checks, silver_checks
from velostar.session import work_dir
from velostar.sources.raw import RAW_TABLES, RawTables


def bronze_tables(raw: RawTables) -> dict[str, DataFrame]:
    """Raw tables as the raw-layer checks see them: riders and memberships of the latest export."""
    tables = {name: raw.table(name) for name in RAW_TABLES}
    tables["users"] = latest_snapshot(tables["users"])
    tables["memberships"] = latest_snapshot(tables["memberships"])
    return tables


def quality_bronze(spark: SparkSession, raw_dir: str) -> DataFrame:
    return run_checks(spark, bronze_tables(RawTables(spark, raw_dir)), bronze_checks())


def silver_report(wh: Warehouse) -> DataFrame:
    return run_checks(wh.spark, {m: wh.read(m) for m in SILVER_MODELS}, silver_checks())


def gold_report(wh: Warehouse) -> DataFrame:
    tables = {m: wh.read(m) for m in GOLD_MODELS + ["stg_users"]}
    return run_checks(wh.spark, tables, gold_checks())


def quality_silver(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver checks on the staging tables a full refresh leaves (only silver is rebuilt)."""
    return silver_report(refresh(spark, raw_dir, work_dir(spark, "warehouse"), layers=("silver",)))


def quality_gold(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gold checks on the dimensions and facts a full refresh leaves.

    The member history has no declared checks, so it is not rebuilt here.
    """
    return gold_report(refresh(spark, raw_dir, work_dir(spark, "warehouse"), history=False))


def standing_failures(wh: Warehouse, raw: RawTables, table: str | None = None) -> DataFrame:
    """The rows behind failing checks in tables as they stand; of one ``table`` only, if given."""
    tables = bronze_tables(raw) | {m: wh.read(m) for m in SILVER_MODELS + GOLD_MODELS}
    checks = [c for c in bronze_checks() + silver_checks() + gold_checks() if table in (None, c.table)]
    return failing_rows(tables, checks)


def failing_check_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build an environment once, then list the rows behind every failing check of all three suites."""
    wh = refresh(spark, raw_dir, work_dir(spark, "warehouse"), history=False)
    return standing_failures(wh, RawTables(spark, raw_dir))


def checks_sql(checks: list[Check], tables: dict[str, str], prefix: str = "t_") -> str:
    """The same checks as one SQL statement; ``tables`` maps each table to a SELECT."""
    used = sorted({c.table for c in checks} | {c.parent for c in checks if c.parent})
    ctes = ",\n".join(f"{prefix}{t} AS ({tables[t]})" for t in used)
    parts = []
    for c in checks:
        t = prefix + c.table
        if c.kind == NOT_NULL:
            q = f"SELECT count(*) FROM {t} WHERE {c.column} IS NULL"
        elif c.kind == UNIQUE:
            q = (f"SELECT count(*) FROM (SELECT {c.column} FROM {t} "
                 f"WHERE {c.column} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)")
        elif c.kind == ACCEPTED_VALUES:
            vals = ", ".join("'" + v.replace("'", "''") + "'" for v in c.values)
            q = (f"SELECT count(DISTINCT CAST({c.column} AS VARCHAR)) FROM {t} "
                 f"WHERE {c.column} IS NOT NULL AND CAST({c.column} AS VARCHAR) NOT IN ({vals})")
        else:
            q = (f"SELECT count(*) FROM {t} WHERE {c.column} IS NOT NULL AND {c.column} NOT IN "
                 f"(SELECT {c.parent_column} FROM {prefix}{c.parent} "
                 f"WHERE {c.parent_column} IS NOT NULL)")
        parts.append(
            f"SELECT '{c.table}' AS table_name, '{c.column}' AS column_name, "
            f"'{c.kind}' AS check_name, '{c.severity}' AS severity, "
            f"CAST(({q}) AS BIGINT) AS failures")
    union = "\nUNION ALL\n".join(parts)
    return (f"WITH {ctes},\nchecked AS ({union})\nSELECT *, CASE WHEN failures = 0 THEN 'pass' "
            f"WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status FROM checked")


_BRONZE_TABLES = {
    **{name: f"SELECT * FROM {name}" for name in RAW_TABLES},
    "users": "SELECT * FROM users WHERE extracted_at = (SELECT max(extracted_at) FROM users)",
    "memberships": ("SELECT * FROM memberships WHERE extracted_at = "
                    "(SELECT max(extracted_at) FROM memberships)"),
}
_SILVER_TABLES = {m: getattr(sql_models, m.upper() + "_SQL") for m in SILVER_MODELS}
_GOLD_TABLES = {
    "stg_users": sql_models.STG_USERS_SQL,
    **{m: getattr(sql_models, m.upper() + "_SQL") for m in GOLD_MODELS},
}

# The same reports stated as SQL over the raw tables, for checking on another
# engine, generated from the same declared checks.
QUALITY_BRONZE_SQL = checks_sql(bronze_checks(), _BRONZE_TABLES)
QUALITY_SILVER_SQL = checks_sql(silver_checks(), _SILVER_TABLES)
QUALITY_GOLD_SQL = checks_sql(gold_checks(), _GOLD_TABLES)
