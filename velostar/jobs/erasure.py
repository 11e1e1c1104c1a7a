"""Erasing the personal data of riders who have left the service.

A rider has left when the latest export no longer lists them.  Their names,
addresses and card numbers are emptied in the environment's rider exports and
in every version of the member history, while their rides and revenue stay
countable.  Only the buckets that hold such riders are written anew, and the
older copies of those buckets are deleted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.functions.clean import upper_text
from velostar.jobs.history import DIM_USER_SQL, apply_export, exports_of, rider_buckets
from velostar.operators.relational import latest_snapshot
from velostar.session import work_dir
from velostar.sources.raw import RawTables
from velostar.sources.tables import CommittedTable

PERSONAL_RAW = ["nombre_cliente", "email_cliente", "numero_tarjeta"]
PERSONAL = ["customer_name", "customer_email", "card_last4"]


@dataclass
class RiderTables:
    """The tables of an environment that hold personal data: all rider exports and the member history."""

    exports: CommittedTable
    history: CommittedTable

    @classmethod
    def under(cls, spark: SparkSession, root: str, env: str = "DEV") -> RiderTables:
        return cls(CommittedTable(spark, f"{root}/{env}_BRONZE/users"), CommittedTable(spark, f"{root}/{env}_GOLD/dim_user"))

    def build(self, raw: RawTables) -> None:
        """Land the rider exports and replay them into the history."""
        self.exports.parts = rider_buckets(self.exports, raw.users.count)
        self.exports.replace(raw.users)
        users = self.exports.read()
        for export in exports_of(users):
            apply_export(users.sparkSession, self.history, users, raw.memberships, export)


def departed_riders(users: DataFrame) -> DataFrame:
    """The upper-cased ids of riders whom some export lists, but not the latest."""
    staying = latest_snapshot(users).select(upper_text("user_id").alias("stays")).distinct()
    ids = users.select(upper_text("user_id").alias("left_id")).where("left_id is not null").distinct()
    return ids.join(staying, F.col("left_id") == F.col("stays"), "left_anti")


def _empty(table: CommittedTable, departed: DataFrame, columns: list[str]) -> list[str]:
    """NULL the columns of departed riders; returns the old folders that this process may not delete."""
    table.parts = rider_buckets(table, table.read().count)
    rows = table.read()
    filled = F.coalesce(*[F.col(c).cast("string") for c in columns]).isNotNull()
    buckets = [r[0] for r in rows.where(filled).join(departed, F.upper("user_id") == F.col("left_id"), "left_semi")
               .select(table.parts.key).distinct().collect()]
    if buckets:
        def kept(name: str) -> Column:
            return F.when(F.col("left_id").isNull(), F.col(name)).alias(name) if name in columns else F.col(name)
        joined = table.read_parts(buckets).join(departed, F.upper("user_id") == F.col("left_id"), "left")
        table.replace_parts(joined.select(*[kept(c) for c in rows.columns]), buckets)
    return table.purge()


def erase_departed(tables: RiderTables) -> list[str]:
    """Erase departed riders from both tables; erasing again changes nothing.

    Returns folders with older copies that another process wrote and that its
    owner has to delete.
    """
    departed = departed_riders(tables.exports.read()).persist()
    try:
        # The exports go last: a stopped run still finds in them who has left.
        return _empty(tables.history, departed, PERSONAL) + _empty(tables.exports, departed, PERSONAL_RAW)
    finally:
        departed.unpersist()


def erase_departed_riders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The member history of an environment after its departed riders were erased."""
    tables = RiderTables.under(spark, work_dir(spark, "environment"))
    tables.build(RawTables(spark, raw_dir))
    erase_departed(tables)
    return tables.history.read()


# The same result stated as SQL over the raw tables, for checking on another engine.
ERASE_DEPARTED_RIDERS_SQL = f"""
WITH gone AS (SELECT upper(user_id) AS id FROM users WHERE user_id IS NOT NULL
              EXCEPT SELECT upper(user_id) FROM users WHERE extracted_at = (SELECT max(extracted_at) FROM users))
SELECT * REPLACE ({", ".join(f"CASE WHEN user_id IN (SELECT id FROM gone) THEN NULL ELSE {c} END AS {c}" for c in PERSONAL)})
FROM ({DIM_USER_SQL})
"""
