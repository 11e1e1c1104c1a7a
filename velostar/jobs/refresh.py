"""Layered refresh: rebuild the silver and gold tables of one environment.

Silver tables are written first and gold tables are built from the written
silver tables, so no gold model recomputes a staging join.  Every table is
replaced in full through a committed batch; the member history is merged
export by export (a rerun of an export adds nothing).  Tables land under
``<root>/<ENV>_SILVER/<table>`` and ``<root>/<ENV>_GOLD/<table>``.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.jobs import models as sql_models
from velostar.jobs.history import DIM_USER_SQL, apply_export, exports_of
from velostar.plans import marts, staging
from velostar.session import work_dir
from velostar.sources.raw import RawTables
from velostar.sources.tables import CommittedTable, month_of, publish_view

SILVER_MODELS = ["stg_bikes", "stg_dates", "stg_weather", "stg_zones", "stg_stations",
                 "stg_promotions", "stg_memberships", "stg_users", "stg_rides", "stg_payments"]
GOLD_MODELS = ["dim_bike", "dim_date", "dim_weather", "dim_promotion", "dim_station",
               "fct_rides", "fct_payments"]
HISTORY_MODEL = "dim_user"
# The facts are stored by month of these dates, so that single months can be replaced.
FACT_DATES = {"fct_rides": "start_date", "fct_payments": "payment_date"}

# Which models each model reads (raw tables are not listed).
UPSTREAM = {
    "stg_stations": ["stg_zones"],
    "dim_bike": ["stg_bikes"], "dim_date": ["stg_dates"], "dim_weather": ["stg_weather"],
    "dim_promotion": ["stg_promotions"], "dim_station": ["stg_stations", "stg_zones"],
    "fct_rides": ["stg_rides"], "fct_payments": ["stg_payments"],
    "dim_user": ["stg_users", "stg_memberships"],
}


def layer_of(model: str) -> str:
    return "silver" if model.startswith("stg_") else "gold"


@dataclass
class Warehouse:
    """Where one environment's tables live."""

    spark: SparkSession
    root: str
    env: str = "DEV"

    def path(self, model: str) -> str:
        return f"{self.root.rstrip('/')}/{self.env.strip().upper()}_{layer_of(model).upper()}/{model}"

    def table(self, model: str) -> CommittedTable:
        parts = month_of(FACT_DATES[model]) if model in FACT_DATES else None
        return CommittedTable(self.spark, self.path(model), parts)

    def read(self, model: str) -> DataFrame:
        return self.table(model).read()


def silver_plan(raw: RawTables, model: str, wh: Warehouse) -> DataFrame:
    if model == "stg_stations":
        return staging.stg_stations(raw.stations, wh.read("stg_zones"))
    if model == "stg_payments":
        return staging.stg_payments(raw.payments, raw.rides)
    source = {
        "stg_bikes": "bikes", "stg_dates": "dates", "stg_weather": "weather",
        "stg_zones": "stations", "stg_promotions": "rides", "stg_memberships": "memberships",
        "stg_users": "users", "stg_rides": "rides",
    }[model]
    return getattr(staging, model)(raw.table(source))


def gold_plan(model: str, wh: Warehouse) -> DataFrame:
    if model == "dim_station":
        return marts.dim_station(wh.read("stg_stations"), wh.read("stg_zones"))
    return getattr(marts, model)(wh.read(UPSTREAM[model][0]))


def run_together(tasks: list[Callable[[], None]], workers: int = 8) -> None:
    """Run independent table writes as concurrent Spark jobs.

    Small tables leave most of the cluster idle when written one after
    another; submitting them together lets the scheduler overlap them.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        for future in [pool.submit(task) for task in tasks]:
            future.result()


def build_silver(raw: RawTables, wh: Warehouse, models: list[str] = SILVER_MODELS) -> None:
    """Write the staging tables; the station table waits for the zone lookup it reads."""
    def write(model: str) -> Callable[[], None]:
        return lambda: wh.table(model).replace(silver_plan(raw, model, wh))
    first = [m for m in models if not any(up in models for up in UPSTREAM.get(m, []))]
    run_together([write(m) for m in first])
    run_together([write(m) for m in models if m not in first])


def build_gold(wh: Warehouse, models: list[str] = GOLD_MODELS) -> None:
    run_together([lambda m=m: wh.table(m).replace(gold_plan(m, wh)) for m in models])


def build_history(raw: RawTables, wh: Warehouse) -> None:
    table = wh.table(HISTORY_MODEL)
    users, memberships = raw.users, raw.memberships
    for export in exports_of(users):
        apply_export(wh.spark, table, users, memberships, export)


def refresh(spark: SparkSession, raw_dir: str | RawTables, root: str, env: str = "DEV",
            layers: tuple[str, ...] = ("silver", "gold"), history: bool = True) -> Warehouse:
    """Rebuild the silver and/or gold tables of ``env`` from the raw tables under ``raw_dir``
    (or from the given tables, for example landed ones).

    Refreshing only gold reads the silver tables the last silver refresh left.
    ``history=False`` leaves the member history out of a gold refresh.
    """
    raw = raw_dir if isinstance(raw_dir, RawTables) else RawTables(spark, raw_dir)
    wh = Warehouse(spark, root, env)

    def layered() -> None:
        if "silver" in layers:
            build_silver(raw, wh)
        if "gold" in layers:
            build_gold(wh)

    # The member history reads the raw rider and membership exports, not the
    # silver tables, so it runs alongside the layered build from the start.
    tasks = [layered]
    if "gold" in layers and history:
        tasks.append(lambda: build_history(raw, wh))
    run_together(tasks, workers=2)
    return wh


def publish_views(wh: Warehouse, models: list[str] | None = None) -> list[str]:
    """Register each committed table of ``wh`` as a temporary view named after its model."""
    names = []
    for model in models or SILVER_MODELS + GOLD_MODELS + [HISTORY_MODEL]:
        if wh.table(model).exists():
            publish_view(wh.read(model), model)
            names.append(model)
    return names


def row_counts(wh: Warehouse, models: list[str]) -> DataFrame:
    """(table_name, layer, row_count) for the given tables, in one action."""
    parts = [wh.read(m).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(m).alias("table_name"), F.lit(layer_of(m)).alias("layer"), "row_count")
        for m in models]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def control_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count, null_values, text_chars) per table: its rows, and the
    NULLs and characters in its text columns, to compare a copy with its original."""
    out = None
    for name, df in tables.items():
        texts = [F.col(c) for c, kind in df.dtypes if kind == "string"]
        nulls = sum((c.isNull().cast("long") for c in texts), F.lit(0))
        chars = sum((F.coalesce(F.char_length(c), F.lit(0)).cast("long") for c in texts), F.lit(0))
        part = df.agg(F.count(F.lit(1)).alias("row_count"),
                      F.coalesce(F.sum(nulls), F.lit(0)).cast("long").alias("null_values"),
                      F.coalesce(F.sum(chars), F.lit(0)).cast("long").alias("text_chars"))
        part = part.select(F.lit(name).alias("table_name"), "*")
        out = part if out is None else out.union(part)
    return out


def full_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild every table from the raw tables in one run and report each row count."""
    wh = refresh(spark, raw_dir, work_dir(spark, "warehouse"))
    return row_counts(wh, SILVER_MODELS + GOLD_MODELS + [HISTORY_MODEL])


def _count_sql(model: str, sql: str) -> str:
    return f"SELECT '{model}' AS table_name, '{layer_of(model)}' AS layer, count(*) AS row_count FROM ({sql})"


# The same result stated as SQL over the raw tables, for checking on another
# engine: the row count of every rebuilt table.
FULL_REFRESH_SQL = "\nUNION ALL\n".join(
    [_count_sql(m, getattr(sql_models, m.upper() + "_SQL")) for m in SILVER_MODELS + GOLD_MODELS]
    + [_count_sql(HISTORY_MODEL, DIM_USER_SQL)])


def month_partitioned(fact: DataFrame, date_column: str = "start_date") -> DataFrame:
    """The fact with a ``month`` column (first day of ``date_column``'s month),
    range-partitioned on it so each write task covers a few whole months and
    a busy month is split across tasks instead of landing in one."""
    with_month = fact.withColumn("month", F.trunc(F.col(date_column), "month"))
    return with_month.repartitionByRange(F.col("month"), F.col("started_at"))


def write_fact_by_month(spark: SparkSession, fact: DataFrame, path: str) -> CommittedTable:
    """Write the ride fact as one folder per start month (NULL dates in one NULL folder)."""
    table = CommittedTable(spark, path)
    table.replace(month_partitioned(fact), partition_by=["month"])
    return table


def fct_rides_monthly_partitions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows per month folder of the ride fact written partitioned by start month."""
    fact = staging.stg_rides(RawTables(spark, raw_dir).rides)
    table = write_fact_by_month(spark, fact, work_dir(spark, "fct_rides_by_month"))
    return table.read().groupBy("month").agg(F.count(F.lit(1)).alias("rows"))


FCT_RIDES_MONTHLY_PARTITIONS_SQL = f"""
SELECT CAST(date_trunc('month', start_date) AS DATE) AS month, count(*) AS rows
FROM ({sql_models.STG_RIDES_SQL}) GROUP BY 1
"""
