"""Payments delivered as files by partners: landing them, and loading them into payment tables of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velostar.plans.staging import STG_PAYMENTS_COLUMNS, clean_payments, ride_prices
from velostar.session import work_dir
from velostar.sources import payment_files
from velostar.sources.payment_files import FILE, LANDED, REJECTED, VALUES
from velostar.sources.raw import RawTables
from velostar.sources.tables import CommittedTable, publish_table

LINE = ["file_id", "line_number"]


def land_payment_files(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Land all payment files: each line's values, or why it was set aside."""
    table = payment_files.payment_table(spark, work_dir(spark, "payment_files"))
    payment_files.land_payment_files(payment_files.read_payment_files(spark, raw_dir), table)
    return table.read_parts([LANDED, REJECTED]).select(*LINE, "reason", *VALUES, "loaded_at")


def current_files(landed: CommittedTable) -> DataFrame:
    """The ids of the files that count: of files with one name the latest delivery."""
    latest = Window.partitionBy("file_name").orderBy(F.desc_nulls_last("loaded_at"), F.desc("file_id"))
    return (landed.read_parts([FILE]).withColumn("place", F.row_number().over(latest))
            .where("place = 1").select(F.col("file_id").alias("current_id")))


def is_date(column: str):
    """True for an existing date written YYYY-MM-DD."""
    written = F.col(column).rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    return F.coalesce(written & F.expr(f"try_cast({column} AS date)").isNotNull(), F.lit(False))


def load_landed_files(spark: SparkSession, landed: CommittedTable, rides: DataFrame, root: str) -> DataFrame:
    """Build the silver and gold tables of file payments from what has landed.

    Rows of files that a later delivery replaced are left out, so they are
    withdrawn from both tables; rows without a proper date are listed in a
    table of their own.  The order in which files landed doesn't matter.
    """
    rows = landed.read_parts([LANDED]).join(current_files(landed), F.col("file_id") == F.col("current_id"), "left_semi")
    publish_table(spark, rows.where(~is_date("fecha_pago")).select(*LINE, *VALUES), f"{root}/undated_file_payments")
    dated = clean_payments(rows.where(is_date("fecha_pago")), keep=tuple(LINE))
    prices = ride_prices(rides)
    paired = dated.join(prices, dated["ride_id"] == prices["ride_key"], "inner").select(*LINE, *STG_PAYMENTS_COLUMNS)
    silver = publish_table(spark, paired, f"{root}/stg_file_payments")
    return publish_table(spark, silver, f"{root}/fct_file_payments")


def load_payment_files(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The payment fact of all delivered files, each re-sent file in place of its earlier versions."""
    root = work_dir(spark, "file_payments")
    landed = payment_files.payment_table(spark, f"{root}/landed")
    payment_files.land_payment_files(payment_files.read_payment_files(spark, raw_dir), landed)
    return load_landed_files(spark, landed, RawTables(spark, raw_dir).rides, root)
