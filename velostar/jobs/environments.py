"""Standing environments: everyday runs, repair of what they lose, and comparison before a release.

An environment that is kept up to date by appending loses rides and payments
that arrive late, as its loads take only what is newer than the newest stored
row.  :func:`repair_months` finds the months that lack rows and replaces only
those; :func:`compare` shows what two environments hold apart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.functions.clean import literal
from velostar.jobs.loads import update, visible
from velostar.jobs.refresh import GOLD_MODELS, HISTORY_MODEL, SILVER_MODELS, Warehouse, refresh, row_counts
from velostar.operators.compare import digest_by, rows_only_in_one
from velostar.plans import marts, staging
from velostar.session import work_dir
from velostar.sources.raw import RawTables
from velostar.sources.tables import CommittedTable, written_once

ALL_MODELS = SILVER_MODELS + GOLD_MODELS + [HISTORY_MODEL]


def run_times(raw: RawTables) -> list[dt.datetime]:
    """When the everyday run happens: at each rider or membership export, and once after the last delivery.

    There is one time per full export, so this is a short list.
    """
    exports = raw.users.select("extracted_at").union(raw.memberships.select("extracted_at")).distinct()
    times = sorted(r[0] for r in exports.where("extracted_at is not null").collect())
    last = raw.rides.select("loaded_at").union(raw.payments.select("loaded_at")).agg(F.max("loaded_at")).first()[0]
    return times + [last] * (last is not None and (not times or last > times[-1]))


def seen_at(raw: RawTables, at: dt.datetime) -> RawTables:
    """The raw tables as they were at ``at``; the small lookup tables are always complete."""
    exported = F.col("extracted_at") <= literal(at)
    return raw.replaced(rides=visible(raw.rides, at), payments=visible(raw.payments, at),
                        users=raw.users.where(exported), memberships=raw.memberships.where(exported))


def standing_environment(spark: SparkSession, raw_dir: str, root: str, env: str = "DEV") -> Warehouse:
    """An environment as its everyday runs leave it after the last one."""
    raw = RawTables(spark, raw_dir)
    for at in run_times(raw):
        update(spark, seen_at(raw, at), root, env)
    return Warehouse(spark, root, env)


def incremental_environment_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The size of every table after each everyday run of one environment."""
    raw, root, sizes = RawTables(spark, raw_dir), work_dir(spark, "environment"), None
    for at in run_times(raw):
        # Committed batches never change, so these counts keep showing this run's tables.
        counts = row_counts(update(spark, seen_at(raw, at), root), ALL_MODELS).select(literal(at).alias("run_at"), "*")
        sizes = counts if sizes is None else sizes.union(counts)
    if sizes is None:
        return spark.createDataFrame([], "run_at timestamp_ntz, table_name string, layer string, row_count long")
    return sizes


def replace_changed_months(table: CommittedTable, built: DataFrame, name: str) -> DataFrame:
    """Bring a fact stored by month to the rows of ``built``; lists the months that differed.

    Months are compared by their number of rows and an order-free fingerprint,
    so only those that differ are written, and the files of all others stay.
    """
    month = table.parts.key
    stored, full = digest_by(table.read(), month, "month"), digest_by(built, month, "full_month")
    pairs = stored.withColumnsRenamed({"row_count": "rows_before", "digest": "stored_digest"}).join(
        full, F.col("month").eqNullSafe(F.col("full_month")), "full_outer")
    differ = written_once(pairs.where(~F.col("stored_digest").eqNullSafe(F.col("digest"))).select(
        F.lit(name).alias("table_name"), F.coalesce("month", "full_month").alias("month"),
        F.coalesce("rows_before", F.lit(0)).cast("long").alias("rows_before"),
        F.coalesce("row_count", F.lit(0)).cast("long").alias("rows_after")), "changed_months")
    months = [r["month"] for r in differ.select("month").collect()]
    if months:
        wanted = month.isin([literal(m) for m in months if m is not None])
        table.replace_parts(built.where(F.coalesce(wanted, F.lit(None in months))), months)
    return differ


def repair_months(wh: Warehouse, raw: RawTables) -> DataFrame:
    """Replace the months of both facts that differ from a full build, and list them.

    Repairing again finds nothing.
    """
    # Payments take a join of both raw tables: it is made once, to compare the months and to replace some.
    payments = written_once(marts.fct_payments(staging.stg_payments(raw.payments, raw.rides)), "all_payments")
    found = []
    for model, built in (("fct_rides", marts.fct_rides(staging.stg_rides(raw.rides))), ("fct_payments", payments)):
        found.append(replace_changed_months(wh.table(model), built, model))
    return found[0].union(found[1])


def repair_fact_months(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The months that everyday runs left incomplete, with their rows before and after the repair."""
    wh = standing_environment(spark, raw_dir, work_dir(spark, "environment"))
    return repair_months(wh, RawTables(spark, raw_dir))


def compare(left: Warehouse, right: Warehouse, models: list[str] | None = None) -> DataFrame:
    """Per table, the rows of both environments and how many only one of them holds."""
    out = None
    for model in models or ALL_MODELS:
        one = rows_only_in_one(left.read(model), right.read(model)).select(F.lit(model).alias("table_name"), "*")
        out = one if out is None else out.union(one)
    return out


def compare_environments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """A freshly built DEV against a PRO kept up to date by everyday runs."""
    root = work_dir(spark, "environments")
    dev, pro = refresh(spark, raw_dir, root, "DEV"), standing_environment(spark, raw_dir, root, "PRO")
    return compare(dev, pro).withColumnsRenamed({
        "left_rows": "dev_rows", "right_rows": "pro_rows", "only_in_left": "only_in_dev", "only_in_right": "only_in_pro"})
