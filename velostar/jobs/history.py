"""Jobs over the member history (type-2 dimension of riders with a membership)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.functions.clean import literal
from velostar.jobs.models import STAR_CTES, STG_USERS_SQL, star
from velostar.operators.scd2 import (
    VALID_FROM,
    VALID_TO,
    check_keys,
    first_versions,
    merge_snapshot,
)
from velostar.plans import history as plans
from velostar.session import work_dir
from velostar.sources.raw import RawTables
from velostar.sources.tables import CommittedTable, Parts

# The instant dim_user_as_of reports on.
AS_OF = dt.datetime(2024, 5, 15, 0, 0, 0)
# The history is stored in buckets of about this many riders; an export rewrites those with changes.
RIDERS_PER_BUCKET = 100_000
MOST_BUCKETS = 4096


def exports_of(users: DataFrame) -> list[dt.datetime]:
    """The distinct export stamps, ascending (a handful: one per full export)."""
    return [r[0] for r in users.select("extracted_at").distinct().orderBy("extracted_at").collect()]


def rider_buckets(table: CommittedTable, riders: Callable[[], int], key: str = "user_id") -> Parts:
    """The buckets a table of riders is stored in; ``riders`` is asked only before the first write."""
    stored = [f.rsplit("/", 1)[1] for f in table.data_folders()]
    numbers = [int(n.split("=")[0].removeprefix("_bucket")) for n in stored if n.startswith("_bucket")]
    count = numbers[0] if numbers else min(MOST_BUCKETS, 1 + riders() // RIDERS_PER_BUCKET)
    return Parts(f"bucket{count}", F.pmod(F.xxhash64(F.upper(key)), F.lit(count)))


def apply_export(spark: SparkSession, table: CommittedTable, users: DataFrame,
                 memberships: DataFrame, export: dt.datetime, how: str = "inner",
                 strict: bool = False) -> bool:
    """Merge one export into the history table; returns False when it was already applied.

    An export at or before the latest stamp already in the history is a
    rerun and changes nothing.  ``strict`` first refuses an export with a
    NULL or repeated rider id.  Only the buckets of riders whose versions open
    or close are written; the others keep their files.
    """
    state = plans.member_state(users, memberships, export, how)
    if strict:
        check_keys(state, "user_id")
    columns = [*plans.DIM_USER_COLUMNS, VALID_FROM, VALID_TO]
    table.parts = rider_buckets(table, lambda: users.where(F.col("extracted_at") == literal(export)).count())
    if not table.exists():
        table.replace(first_versions(state, export).select(*columns))
        return True
    history = table.read()
    latest = history.select(F.greatest(F.max(VALID_FROM), F.max(VALID_TO))).first()[0]
    if latest is not None and export <= latest:
        return False
    merged = merge_snapshot(history, state, "user_id", plans.TRACKED_COLUMNS, export)
    if len(table.data_folders()) == 1:
        # A single bucket is written as a whole, whatever changed.
        table.replace(merged.select(*columns))
        return True
    changed = merged.where((F.col(VALID_FROM) == literal(export)) | (F.col(VALID_TO) == literal(export))).persist()
    try:
        buckets = [r[0] for r in changed.select(table.parts.key).distinct().collect()]
        if buckets:
            closed = changed.where(F.col(VALID_TO).isNotNull()).select("user_id", VALID_FROM)
            rest = table.read_parts(buckets).join(closed, ["user_id", VALID_FROM], "left_anti")
            table.replace_parts(rest.select(*columns).unionByName(changed.select(*columns)), buckets)
    finally:
        changed.unpersist()
    return True


def build_member_history(spark: SparkSession, raw_dir: str | RawTables, path: str | None = None) -> CommittedTable:
    """Replay every rider export in order into a committed history table."""
    raw = raw_dir if isinstance(raw_dir, RawTables) else RawTables(spark, raw_dir)
    table = CommittedTable(spark, path or work_dir(spark, "dim_user"))
    users, memberships = raw.users, raw.memberships
    for export in exports_of(users):
        apply_export(spark, table, users, memberships, export)
    return table


def dim_user(spark: SparkSession, raw_dir: str) -> DataFrame:
    return build_member_history(spark, raw_dir).read()


def dim_user_current(spark: SparkSession, raw_dir: str) -> DataFrame:
    return plans.current_members(build_member_history(spark, raw_dir).read())


def dim_user_as_of(spark: SparkSession, raw_dir: str) -> DataFrame:
    return plans.members_as_of(build_member_history(spark, raw_dir).read(), AS_OF)


def snapshot_change_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    history = build_member_history(spark, raw_dir).read()
    return plans.snapshot_change_counts(history, raw.users, raw.memberships)


def casual_users_missing_from_dim_user(spark: SparkSession, raw_dir: str) -> DataFrame:
    history = build_member_history(spark, raw_dir).read()
    return plans.users_missing_from_members(star(spark, raw_dir).stg_users, history)


def revenue_by_plan_at_ride_time(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star(spark, raw_dir)
    history = build_member_history(spark, raw_dir).read()
    return plans.revenue_by_plan_at_ride_time(s.rides, s.completed_payments, history)


def card_number_leak(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Verify that neither the staging rider table nor the member history holds a card number."""
    s = star(spark, raw_dir)
    history = build_member_history(spark, raw_dir).read()
    return plans.card_number_leaks({"stg_users": s.stg_users, "dim_user": history})


# The same results stated as SQL over the raw tables, for checking on another
# engine.  A version opens at each export where a member is present and its
# tracked columns differ from its previous present state; it closes when the
# member's next version opens.
_TRACKED = ["membership_id", "customer_email", "customer_gender", "registration_city",
            "customer_country", "member_type", "card_last4", "card_type", "plan_type",
            "monthly_price_usd", "discount_pct"]
_DIM_USER_COLS = ", ".join(plans.DIM_USER_COLUMNS)

MEMBER_STATES_SQL = """
WITH u AS (
  SELECT DISTINCT upper(user_id) AS user_id, upper(membership_id) AS membership_id,
         nombre_cliente AS customer_name, lower(email_cliente) AS customer_email,
         CAST(CAST(edad_cliente AS DECIMAL(38,0)) AS BIGINT) AS customer_age,
         upper(segmento_edad) AS age_segment, upper(genero_cliente) AS customer_gender,
         upper(ciudad_registro) AS registration_city, upper(pais_cliente) AS customer_country,
         CAST(fecha_registro AS DATE) AS registration_date, upper(member_type) AS member_type,
         right(replace(numero_tarjeta, '-', ''), 4) AS card_last4,
         upper(tipo_tarjeta) AS card_type, extracted_at
  FROM users),
m AS (
  SELECT DISTINCT upper(membership_id) AS m_id, upper(tipo_plan) AS plan_type,
         CAST(precio_mensual_usd AS DECIMAL(18,2)) AS monthly_price_usd,
         CAST(CAST(descuento_pct AS DECIMAL(38,0)) AS BIGINT) AS discount_pct, extracted_at
  FROM memberships)
SELECT u.*, m.plan_type, m.monthly_price_usd, m.discount_pct
FROM u JOIN m ON u.membership_id = m.m_id AND u.extracted_at = m.extracted_at
"""

DIM_USER_SQL = f"""
WITH s AS ({MEMBER_STATES_SQL}),
c AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY extracted_at) AS pos,
             {", ".join(f"lag({t}) OVER (PARTITION BY user_id ORDER BY extracted_at) AS prev_{t}"
                        for t in _TRACKED)}
      FROM s),
v AS (SELECT * FROM c WHERE pos = 1 OR {" OR ".join(f"{t} IS DISTINCT FROM prev_{t}" for t in _TRACKED)})
SELECT {_DIM_USER_COLS}, extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY user_id ORDER BY extracted_at) AS valid_to
FROM v
"""

DIM_USER_CURRENT_SQL = f"SELECT {_DIM_USER_COLS} FROM ({DIM_USER_SQL}) WHERE valid_to IS NULL"

DIM_USER_AS_OF_SQL = f"""
SELECT {_DIM_USER_COLS} FROM ({DIM_USER_SQL})
WHERE valid_from <= TIMESTAMP '2024-05-15 00:00:00'
  AND (valid_to IS NULL OR TIMESTAMP '2024-05-15 00:00:00' < valid_to)
"""

SNAPSHOT_CHANGE_COUNTS_SQL = f"""
WITH h AS ({DIM_USER_SQL}), s AS ({MEMBER_STATES_SQL}),
e AS (SELECT DISTINCT extracted_at FROM users)
SELECT e.extracted_at,
       (SELECT count(*) FROM h WHERE h.valid_from = e.extracted_at) AS opened,
       (SELECT count(*) FROM h WHERE h.valid_to = e.extracted_at) AS closed,
       (SELECT count(DISTINCT user_id) FROM s WHERE s.extracted_at = e.extracted_at) AS current_members
FROM e
"""

CASUAL_USERS_MISSING_FROM_DIM_USER_SQL = f"""
WITH h AS ({DIM_USER_SQL}), su AS ({STG_USERS_SQL})
SELECT DISTINCT user_id, member_type, membership_id FROM su
WHERE user_id NOT IN (SELECT user_id FROM h WHERE valid_to IS NULL)
"""

REVENUE_BY_PLAN_AT_RIDE_TIME_SQL = f"""
WITH {STAR_CTES}, h AS ({DIM_USER_SQL}),
rev AS (SELECT ride_id, sum(net_price_usd) AS ride_net FROM paid GROUP BY ride_id),
firsts AS (SELECT user_id, min(valid_from) AS first_from FROM h GROUP BY user_id),
rp AS (
  SELECT r.ride_id, r.user_id, r.started_at,
         coalesce(
           (SELECT any_value(h.plan_type) FROM h WHERE h.user_id = r.user_id
              AND h.valid_from <= r.started_at AND (h.valid_to IS NULL OR r.started_at < h.valid_to)),
           (SELECT any_value(h.plan_type) FROM h JOIN firsts f ON h.user_id = f.user_id
              AND h.valid_from = f.first_from WHERE h.user_id = r.user_id
              AND r.started_at < f.first_from)) AS plan_type
  FROM rides_d r)
SELECT rp.plan_type, count(*) AS rides, count(DISTINCT rp.user_id) AS riders,
       CAST(coalesce(sum(rev.ride_net), 0) AS DECIMAL(28,2)) AS net_revenue
FROM rp LEFT JOIN rev ON rp.ride_id = rev.ride_id GROUP BY rp.plan_type
"""
