"""The member dimension: a type-2 history of riders with a membership.

Each full rider export is cleaned like the staging rider table, joined to
the same export's cleaned memberships (inner: casual riders without a
membership are not members), and merged into the history at the export's
``extracted_at``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velostar.functions.clean import literal, upper_text
from velostar.operators.scd2 import VALID_FROM, VALID_TO, open_versions
from velostar.plans.reports import MONEY
from velostar.plans.staging import STG_USERS_COLUMNS, clean_memberships, clean_users

# Columns of the member dimension, then its validity interval.
DIM_USER_COLUMNS = STG_USERS_COLUMNS + ["plan_type", "monthly_price_usd", "discount_pct"]
# A change in any of these opens a new version; the others (name, age, age
# segment, registration date) keep their stored values until one of these changes.
TRACKED_COLUMNS = [
    "membership_id", "customer_email", "customer_gender", "registration_city",
    "customer_country", "member_type", "card_last4", "card_type", "plan_type",
    "monthly_price_usd", "discount_pct",
]


def member_state(users: DataFrame, memberships: DataFrame, export, how: str = "inner") -> DataFrame:
    """Members as one export states them: cleaned riders joined to their membership.

    ``how="inner"`` keeps riders with a membership only (the member
    dimension); ``how="left"`` keeps casual riders too, with NULL plans.
    """
    stamp = literal(export)
    u = clean_users(users.where(F.col("extracted_at") == stamp)).distinct()
    m = (clean_memberships(memberships.where(F.col("extracted_at") == stamp)).distinct()
         .select(F.col("membership_id").alias("m_membership_id"),
                 "plan_type", "monthly_price_usd", "discount_pct"))
    return u.join(m, F.col("membership_id") == F.col("m_membership_id"), how).select(
        *DIM_USER_COLUMNS)


def current_members(history: DataFrame) -> DataFrame:
    return open_versions(history).select(*DIM_USER_COLUMNS)


def members_as_of(history: DataFrame, as_of) -> DataFrame:
    return open_versions(history, literal(as_of)).select(*DIM_USER_COLUMNS)


def snapshot_change_counts(history: DataFrame, users: DataFrame,
                           memberships: DataFrame) -> DataFrame:
    """Per export: versions opened, versions closed and members current in it."""
    opened = history.groupBy(F.col(VALID_FROM).alias("extracted_at")).agg(
        F.count(F.lit(1)).alias("opened"))
    closed = (history.where(F.col(VALID_TO).isNotNull())
              .groupBy(F.col(VALID_TO).alias("extracted_at")).agg(F.count(F.lit(1)).alias("closed")))
    u = users.select(upper_text("user_id").alias("user_id"),
                     upper_text("membership_id").alias("membership_id"), "extracted_at")
    m = memberships.select(upper_text("membership_id").alias("m_id"),
                           F.col("extracted_at").alias("m_at"))
    state = (u.join(m, (F.col("membership_id") == F.col("m_id")) &
                    (F.col("extracted_at") == F.col("m_at")), "inner")
             .groupBy("extracted_at").agg(F.countDistinct("user_id").alias("current_members")))
    exports = users.select("extracted_at").distinct()
    return (exports.join(opened, "extracted_at", "left")
            .join(closed, "extracted_at", "left")
            .join(state, "extracted_at", "left")
            .select("extracted_at",
                    F.coalesce("opened", F.lit(0)).cast("long").alias("opened"),
                    F.coalesce("closed", F.lit(0)).cast("long").alias("closed"),
                    F.coalesce("current_members", F.lit(0)).cast("long").alias("current_members")))


def users_missing_from_members(stg_users: DataFrame, history: DataFrame) -> DataFrame:
    """Riders of the latest export with no open member version (mostly casual riders)."""
    open_ids = open_versions(history).select(F.col("user_id").alias("o_id")).distinct()
    return (stg_users.select("user_id", "member_type", "membership_id").distinct()
            .join(open_ids, F.col("user_id") == F.col("o_id"), "left_anti"))


def version_at(versions: Column, at: Column) -> Column:
    """From an array of versions sorted by ``valid_from``, the one in force at ``at``.

    That is the last version opened at or before ``at``; an instant before
    the first version takes the first version.
    """
    before = F.filter(versions, lambda v: v[VALID_FROM] <= at)
    return F.when(F.size(before) > 0, F.element_at(before, -1)).otherwise(
        F.element_at(versions, 1))


def revenue_by_plan_at_ride_time(rides: DataFrame, completed_payments: DataFrame,
                                 history: DataFrame) -> DataFrame:
    """Completed net revenue by the plan each rider held when the ride started.

    A rider's versions are gathered into one sorted array (one row per
    rider, bounded by the number of exports), so the as-of lookup is an
    equi-join on ``user_id`` plus an array expression, with no range join.
    """
    versions = history.groupBy(F.col("user_id").alias("v_user")).agg(
        F.array_sort(F.collect_list(F.struct(
            F.col(VALID_FROM).alias(VALID_FROM), F.col("plan_type").alias("plan_type"))))
        .alias("versions"))
    rev = completed_payments.groupBy("ride_id").agg(F.sum("net_price_usd").alias("ride_net"))
    r = rides.select("ride_id", "user_id", "started_at").join(rev, "ride_id", "left")
    joined = r.join(versions, F.col("user_id") == F.col("v_user"), "left")
    plan = F.when(F.col("versions").isNotNull(),
                  version_at(F.col("versions"), F.col("started_at"))["plan_type"])
    return joined.groupBy(plan.alias("plan_type")).agg(
        F.count(F.lit(1)).alias("rides"),
        F.countDistinct("user_id").alias("riders"),
        F.coalesce(F.sum("ride_net"), F.lit(0)).cast(MONEY).alias("net_revenue"),
    )


def card_number_leaks(tables: dict[str, DataFrame], min_digits: int = 12) -> DataFrame:
    """Per (table, string column): rows holding a run of ``min_digits`` digits
    once '-' and spaces are removed.  One aggregate pass per table."""
    pattern = f"[0-9]{{{min_digits}}}"
    parts = []
    for name, df in tables.items():
        cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        if not cols:
            continue
        counts = df.agg(*[
            F.count(F.when(F.regexp_replace(F.col(c), "[- ]", "").rlike(pattern), 1)).alias(c)
            for c in cols])
        stacked = counts.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(c).cast("long").alias("leaking_rows")) for c in cols])))
        parts.append(stacked)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("leaking_rows") > 0)


def export_order(users: DataFrame) -> DataFrame:
    """Each distinct export with the one before it (bounded by the number of exports)."""
    return (users.select("extracted_at").distinct()
            .withColumn("previous", F.lag("extracted_at").over(Window.orderBy("extracted_at"))))
