"""Incremental loads, keyed merges and their replay over recorded deliveries.

Raw rides and payments carry ``loaded_at``, the arrival of each file row.
A replay runs the loads at a series of cut-off instants; each run sees the
raw rows that had arrived by its cut-off and reads its high-water mark from
the target it appends to.  Within a run, a backlog of deliveries is applied
delivery by delivery (see :mod:`velostar.operators.incremental`), so the
result equals one run per delivery whatever the cut-offs are.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.functions.clean import literal
from velostar.operators.compare import same_rows
from velostar.operators.incremental import MergeConflict, newer_than
from velostar.plans import loads as plans
from velostar.jobs.models import STG_RIDES_SQL
from velostar.jobs.refresh import (
    GOLD_MODELS,
    SILVER_MODELS,
    Warehouse,
    build_gold,
    build_history,
    build_silver,
    row_counts,
    run_together,
)
from velostar.plans.staging import STG_RIDES_COLUMNS, stg_rides_with_arrival
from velostar.session import work_dir
from velostar.sources.raw import RawTables
from velostar.sources.keyed import KeyedTable
from velostar.sources.tables import CommittedTable

LATE_LOOKBACK = dt.timedelta(days=3)


def run_cutoffs(raw: RawTables) -> list[dt.datetime]:
    """One cut-off per calendar year of arrivals, the last at the final arrival.

    The list is a handful of instants; they only decide how many runs the
    replay makes, not what it loads.
    """
    arrivals = (raw.rides.select("loaded_at")
                .unionByName(raw.payments.select("loaded_at")))
    row = arrivals.agg(F.min("loaded_at").alias("lo"), F.max("loaded_at").alias("hi")).first()
    if row["hi"] is None:
        return []
    cuts = [dt.datetime(y + 1, 1, 1) - dt.timedelta(microseconds=1)
            for y in range(row["lo"].year, row["hi"].year)]
    return cuts + [row["hi"]]


def visible(df: DataFrame, cutoff: dt.datetime) -> DataFrame:
    return df.where(F.col("loaded_at") <= literal(cutoff))


def _mark(table: CommittedTable, cursor: str):
    """The target's high-water mark, from the marks its batches recorded."""
    return table.greatest(cursor)


@dataclass
class FactLoad:
    """The staging table and the fact table of one incremental load."""

    staging: CommittedTable
    fact: CommittedTable
    cursor: str

    def promote(self) -> None:
        """Append to the fact the staging rows above the fact's own mark."""
        mark = _mark(self.fact, self.cursor)
        if mark is not None and _mark(self.staging, self.cursor) <= mark:
            return
        self.fact.append(newer_than(self.staging.read(), self.cursor, mark), track=(self.cursor,))


def load_rides(raw_rides: DataFrame, load: FactLoad, by_delivery: bool = True) -> None:
    """One run of the ride load: staging then fact, each against its own mark."""
    mark = _mark(load.staging, "started_at")
    load.staging.append(plans.rides_increment(raw_rides, mark, by_delivery), track=("started_at",))
    load.promote()


def load_payments(raw_payments: DataFrame, raw_rides: DataFrame, load: FactLoad,
                  by_delivery: bool = True) -> None:
    """One run of the payment load: staging then fact, each against its own mark."""
    mark = _mark(load.staging, "payment_date")
    load.staging.append(plans.payments_increment(raw_payments, raw_rides, mark, by_delivery),
                        track=("payment_date",))
    load.promote()


@dataclass
class Loads:
    rides: FactLoad
    payments: FactLoad

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> Loads:
        def table(name: str) -> CommittedTable:
            return CommittedTable(spark, f"{root}/{name}")
        return cls(FactLoad(table("stg_rides"), table("fct_rides"), "started_at"),
                   FactLoad(table("stg_payments"), table("fct_payments"), "payment_date"))

    @classmethod
    def of(cls, wh: Warehouse) -> Loads:
        """The loads into one environment's own silver and gold tables."""
        return cls(FactLoad(wh.table("stg_rides"), wh.table("fct_rides"), "started_at"),
                   FactLoad(wh.table("stg_payments"), wh.table("fct_payments"), "payment_date"))


def update(spark: SparkSession, raw: RawTables, root: str, env: str = "DEV") -> Warehouse:
    """The everyday run of a standing environment: new rides and payments are appended.

    Rides that started, and payments dated, after the newest stored one go to
    the silver and then to the gold table; older rows are not read again.  The
    small lookup and rider tables are replaced and new rider exports join the
    member history.  An environment without tables gets its first full load.
    Without new rows no table of rides or payments changes.
    """
    wh = Warehouse(spark, root, env)
    loads = Loads.of(wh)

    def lookups() -> None:
        build_silver(raw, wh, [m for m in SILVER_MODELS if m not in ("stg_rides", "stg_payments")])
        build_gold(wh, [m for m in GOLD_MODELS if m not in ("fct_rides", "fct_payments")])

    run_together([lookups, lambda: build_history(raw, wh),
                  lambda: load_rides(raw.rides, loads.rides, by_delivery=False),
                  lambda: load_payments(raw.payments, raw.rides, loads.payments, by_delivery=False)])
    return wh


def environment_update(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What the latest deliveries add to an environment built before they arrived.

    The environment is built from the rides and payments of all years but the
    last and then updated with everything: per table, its rows before and after.
    """
    raw, earlier = RawTables(spark, raw_dir), RawTables(spark, raw_dir)
    cutoffs = run_cutoffs(raw)
    if len(cutoffs) > 1:
        earlier = earlier.replaced(rides=visible(raw.rides, cutoffs[-2]), payments=visible(raw.payments, cutoffs[-2]))
    root = work_dir(spark, "environment")
    facts = ["stg_rides", "stg_payments", "fct_rides", "fct_payments"]
    before = row_counts(update(spark, earlier, root), facts)
    after = row_counts(update(spark, raw, root), facts)
    return before.withColumnRenamed("row_count", "rows_before").join(
        after.select("table_name", F.col("row_count").alias("rows_after")), "table_name")


def run_once(raw: RawTables, loads: Loads, cutoff: dt.datetime,
             rides: bool = True, payments: bool = True) -> None:
    """One scheduled run at ``cutoff``.  The payment load reads raw rides, not the
    ride tables, so the two loads are independent and run as concurrent jobs."""
    seen_rides = visible(raw.rides, cutoff)
    tasks = []
    if rides:
        tasks.append(lambda: load_rides(seen_rides, loads.rides))
    if payments:
        tasks.append(lambda: load_payments(visible(raw.payments, cutoff), seen_rides, loads.payments))
    run_together(tasks, workers=2)


def replay(spark: SparkSession, raw_dir: str, root: str,
           cutoffs: list[dt.datetime] | None = None,
           rides: bool = True, payments: bool = True) -> Loads:
    """Run the ride and/or payment loads at every cut-off (yearly by default), in order."""
    raw = RawTables(spark, raw_dir)
    loads = Loads.under(spark, root)
    for cutoff in (run_cutoffs(raw) if cutoffs is None else cutoffs):
        run_once(raw, loads, cutoff, rides, payments)
    return loads


def incremental_rides_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The ride fact after replaying every delivery through the high-water-mark load."""
    return replay(spark, raw_dir, work_dir(spark, "incremental"), payments=False).rides.fact.read()


def incremental_payments_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The payment fact after replaying every delivery through the high-water-date load."""
    return replay(spark, raw_dir, work_dir(spark, "incremental"), rides=False).payments.fact.read()


def late_rides_lost(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rides the high-water-mark load never stores, with their first arrival."""
    raw = RawTables(spark, raw_dir)
    fact = replay(spark, raw_dir, work_dir(spark, "incremental"), payments=False).rides.fact.read()
    stored = fact.select(F.col("ride_id").alias("stored_id")).distinct()
    rides = stg_rides_with_arrival(raw.rides)
    per_key = rides.groupBy("ride_id").agg(
        F.min("started_at").alias("started_at"), F.min("loaded_at").alias("first_loaded_at"))
    return per_key.join(stored, F.col("ride_id") == F.col("stored_id"), "left_anti")


def resume_after_stop(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Recovery drill: stop the loads part-way, restart them, and check the result.

    The drill stops once between runs, once between the staging and the fact
    append, and once in the middle of a write (files written, batch never
    committed).  Restarting runs the whole replay again on the same tables.
    The resumed facts must equal an uninterrupted replay as multisets.
    """
    raw = RawTables(spark, raw_dir)
    cutoffs = run_cutoffs(raw)
    clean = replay(spark, raw_dir, work_dir(spark, "uninterrupted"))

    loads = Loads.under(spark, work_dir(spark, "interrupted"))
    if cutoffs:
        run_once(raw, loads, cutoffs[0])
    if len(cutoffs) > 1:
        rides = visible(raw.rides, cutoffs[1])
        # Stop after the staging append, before the fact catches up; the
        # batch commits but its marks file is never written.
        mark = _mark(loads.rides.staging, "started_at")
        loads.rides.staging.append(plans.rides_increment(rides, mark))
        # Stop in the middle of the payment write: files land, the batch never commits.
        pmark = _mark(loads.payments.staging, "payment_date")
        inc = plans.payments_increment(visible(raw.payments, cutoffs[1]), rides, pmark)
        loads.payments.staging.write_uncommitted(inc)
    for cutoff in cutoffs:
        run_once(raw, loads, cutoff)

    out = []
    for name, got, want in [("fct_rides", loads.rides.fact.read(), clean.rides.fact.read()),
                            ("fct_payments", loads.payments.fact.read(), clean.payments.fact.read())]:
        if not same_rows(got, want):
            raise RuntimeError(f"{name} after restart differs from the uninterrupted load")
        out.append(got.agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(name).alias("table_name"), "row_count"))
    return out[0].unionByName(out[1])


def rides_late_tolerant_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ride load with a three-day lookback: late rides are admitted, no ride id twice."""
    raw = RawTables(spark, raw_dir)
    table = CommittedTable(spark, work_dir(spark, "late_tolerant"))
    for cutoff in run_cutoffs(raw):
        stored = None
        mark = None
        if table.exists():
            mark = table.greatest("started_at")
            stored = table.read().select(F.col("ride_id").alias("stored_id")).distinct()
        table.append(plans.late_tolerant_increment(
            visible(raw.rides, cutoff), stored, mark, LATE_LOOKBACK), track=("started_at",))
    return table.read()


def _merge_replay(spark: SparkSession, rows: DataFrame, key: str, columns: list[str],
                  raw: RawTables, job: str) -> DataFrame:
    """Merge deliveries run by run into a keyed table: the latest delivery of a key wins."""
    table = KeyedTable(spark, work_dir(spark, job), key)
    previous = None
    for cutoff in run_cutoffs(raw):
        arrived = rows.where(F.col("loaded_at") <= literal(cutoff))
        if previous is not None:
            arrived = arrived.where(F.col("loaded_at") > literal(previous))
        table.merge(arrived, "loaded_at", columns)
        previous = cutoff
    return table.read().select(*columns)


def rides_merge_by_id(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Upsert ride deliveries into a table keyed by ride id; later deliveries win."""
    raw = RawTables(spark, raw_dir)
    rows = stg_rides_with_arrival(raw.rides)
    return _merge_replay(spark, rows, "ride_id", STG_RIDES_COLUMNS + ["loaded_at"], raw,
                         "rides_by_id")


def payments_merge_by_id(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Upsert payment deliveries into a table keyed by payment id; later deliveries win."""
    raw = RawTables(spark, raw_dir)
    rows = plans.keyed_payments(raw.payments)
    return _merge_replay(spark, rows, "payment_id", rows.columns, raw, "payments_by_id")


# The same results stated as SQL over the raw tables, for checking on another
# engine.  A delivery sees the mark raised by every earlier delivery; a payment
# becomes loadable when both it and its ride have arrived.
_RIDE_COLS = ", ".join(STG_RIDES_COLUMNS)
_STG_RIDES_ARRIVAL = (STG_RIDES_SQL.replace("FROM rides", ", loaded_at FROM rides"))

INCREMENTAL_RIDES_LOAD_SQL = f"""
WITH r AS ({_STG_RIDES_ARRIVAL}),
b AS (SELECT loaded_at, max(started_at) AS bmax FROM r GROUP BY loaded_at),
m AS (SELECT loaded_at, max(bmax) OVER (ORDER BY loaded_at
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM b)
SELECT {_RIDE_COLS} FROM r JOIN m USING (loaded_at) WHERE mark IS NULL OR started_at > mark
"""

INCREMENTAL_PAYMENTS_LOAD_SQL = """
WITH p AS (SELECT upper(payment_id) AS payment_id, upper(ride_id) AS ride_id,
                  upper(payment_method) AS payment_method, upper(payment_status) AS payment_status,
                  CAST(fecha_pago AS DATE) AS payment_date, loaded_at AS pay_at FROM payments),
pr AS (SELECT upper(ride_id) AS ride_key, upper(user_id) AS user_id, loaded_at AS ride_at,
              CAST(precio_bruto_usd AS DECIMAL(18,2)) AS gross_price_usd,
              CAST(descuento_promo_usd AS DECIMAL(18,2)) AS promo_discount_usd,
              CAST(descuento_plan_usd AS DECIMAL(18,2)) AS plan_discount_usd,
              CAST(descuento_total_usd AS DECIMAL(18,2)) AS total_discount_usd,
              CAST(precio_neto_usd AS DECIMAL(18,2)) AS net_price_usd FROM rides),
fr AS (SELECT ride_key, min(ride_at) AS first_at FROM pr GROUP BY ride_key),
ready AS (SELECT p.*, greatest(p.pay_at, fr.first_at) AS ready_at
          FROM p JOIN fr ON p.ride_id = fr.ride_key),
b AS (SELECT ready_at, max(payment_date) AS bmax FROM ready GROUP BY ready_at),
m AS (SELECT ready_at, max(bmax) OVER (ORDER BY ready_at
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM b),
kept AS (SELECT ready.* FROM ready JOIN m USING (ready_at)
         WHERE mark IS NULL OR payment_date > mark)
SELECT k.payment_id, k.ride_id, pr.user_id, k.payment_method, k.payment_status, k.payment_date,
       pr.gross_price_usd, pr.promo_discount_usd, pr.plan_discount_usd, pr.total_discount_usd,
       pr.net_price_usd
FROM kept k JOIN pr ON k.ride_id = pr.ride_key AND pr.ride_at <= k.ready_at
"""

LATE_RIDES_LOST_SQL = f"""
WITH r AS ({_STG_RIDES_ARRIVAL}), f AS ({INCREMENTAL_RIDES_LOAD_SQL})
SELECT ride_id, min(started_at) AS started_at, min(loaded_at) AS first_loaded_at FROM r
WHERE ride_id NOT IN (SELECT ride_id FROM f WHERE ride_id IS NOT NULL)
GROUP BY ride_id
"""

# The first load holds the payments whose rides had arrived; the update adds what lies above the newest stored row.
ENVIRONMENT_UPDATE_SQL = f"""
WITH cut AS (SELECT CASE WHEN year(min(t)) = year(max(t)) THEN max(t)
                         ELSE date_trunc('year', max(t)) - INTERVAL 1 MICROSECOND END AS seen_until
             FROM (SELECT loaded_at AS t FROM rides UNION ALL SELECT loaded_at FROM payments)),
r AS ({_STG_RIDES_ARRIVAL}),
pairs AS (SELECT CAST(p.fecha_pago AS DATE) AS payment_date, greatest(p.loaded_at, r.loaded_at) AS ready_at
          FROM payments p JOIN rides r ON upper(p.ride_id) = upper(r.ride_id)),
ride_rows AS (SELECT count(*) FILTER (WHERE loaded_at <= seen_until) AS old,
                     max(started_at) FILTER (WHERE loaded_at <= seen_until) AS mark
              FROM r, cut),
pay_rows AS (SELECT count(*) FILTER (WHERE ready_at <= seen_until) AS old,
                    max(payment_date) FILTER (WHERE ready_at <= seen_until) AS mark
             FROM pairs, cut),
totals AS (SELECT 'rides' AS what, old, old + (SELECT count(*) FROM r WHERE started_at > mark) AS new FROM ride_rows
           UNION ALL
           SELECT 'payments', old, old + (SELECT count(*) FROM pairs WHERE payment_date > mark) FROM pay_rows)
SELECT prefix || what AS table_name, layer, old AS rows_before, new AS rows_after
FROM totals, (VALUES ('stg_', 'silver'), ('fct_', 'gold')) AS t(prefix, layer)
"""

RESUME_AFTER_STOP_SQL = f"""
SELECT 'fct_rides' AS table_name, count(*) AS row_count FROM ({INCREMENTAL_RIDES_LOAD_SQL})
UNION ALL
SELECT 'fct_payments', count(*) FROM ({INCREMENTAL_PAYMENTS_LOAD_SQL})
"""

RIDES_LATE_TOLERANT_LOAD_SQL = f"""
WITH r AS ({_STG_RIDES_ARRIVAL}),
b AS (SELECT loaded_at, max(started_at) AS bmax FROM r GROUP BY loaded_at),
m AS (SELECT loaded_at, max(bmax) OVER (ORDER BY loaded_at
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM b),
fa AS (SELECT ride_id, min(loaded_at) AS first_at FROM r GROUP BY ride_id),
firsts AS (SELECT r.* FROM r JOIN fa ON r.ride_id = fa.ride_id AND r.loaded_at = fa.first_at)
SELECT DISTINCT {_RIDE_COLS} FROM firsts JOIN m USING (loaded_at)
WHERE mark IS NULL OR started_at > mark - INTERVAL 3 DAY
"""

RIDES_MERGE_BY_ID_SQL = f"""
WITH r AS ({_STG_RIDES_ARRIVAL})
SELECT DISTINCT {_RIDE_COLS}, loaded_at FROM r
WHERE (ride_id, loaded_at) IN (SELECT ride_id, max(loaded_at) FROM r GROUP BY ride_id)
"""

PAYMENTS_MERGE_BY_ID_SQL = """
WITH p AS (SELECT upper(payment_id) AS payment_id, upper(ride_id) AS ride_id,
                  upper(payment_method) AS payment_method, upper(payment_status) AS payment_status,
                  CAST(fecha_pago AS DATE) AS payment_date,
                  CAST(importe_usd AS DECIMAL(18,2)) AS amount_usd, loaded_at FROM payments)
SELECT DISTINCT * FROM p
WHERE (payment_id, loaded_at) IN (SELECT payment_id, max(loaded_at) FROM p GROUP BY payment_id)
"""
