"""Analytical reports over the star schema.

Every report takes the distinct fact rows and the dimensions it needs and
returns one aggregated DataFrame.  The plans follow three rules that keep
them fast at any scale:

* aggregate before joining where the grain allows it, so a hot rider or
  station is collapsed by map-side partial aggregation before any shuffle;
* join lookup dimensions by broadcast only after a size check;
* revenue joins to rides on ``ride_id`` only after payments are summed per
  ride, so the join is one row per ride on each side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velostar.functions.clean import micros_between
from velostar.operators.relational import broadcast_if_small
from velostar.operators.sequence import sequence_within

MONEY = "decimal(28,2)"


def month_of(c: str | Column) -> Column:
    """The first day of the month of a date or timestamp, as a date."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trunc(col.cast("date"), "month")


def revenue_per_ride(completed_payments: DataFrame) -> DataFrame:
    """Completed net revenue and promotion discount summed per ride id."""
    return completed_payments.groupBy("ride_id").agg(
        F.sum("net_price_usd").alias("ride_net"),
        F.sum("promo_discount_usd").alias("ride_promo"),
    )


def station_zone(dim_station: DataFrame, small: bool | None = None) -> DataFrame:
    """One zone name per station (a station under two quadrants has one name)."""
    return broadcast_if_small(
        dim_station.select(F.col("station_id").alias("zone_station_id"), "zone_name").distinct(),
        known_small=small)


def station_names(dim_station: DataFrame, small: bool | None = None) -> DataFrame:
    return broadcast_if_small(
        dim_station.select(F.col("station_id").alias("name_station_id"), "station_name").distinct(),
        known_small=small)


def _with_revenue(rides: DataFrame, completed_payments: DataFrame) -> DataFrame:
    rev = revenue_per_ride(completed_payments)
    return rides.join(rev, "ride_id", "left")


def revenue_by_zone_bike(rides: DataFrame, completed_payments: DataFrame,
                         dim_station: DataFrame, small: bool | None = None) -> DataFrame:
    """Completed net revenue and ride count by start zone and bike type."""
    zones = station_zone(dim_station, small)
    per_ride = (_with_revenue(rides.select("ride_id", "start_station_id", "bike_type_id"),
                              completed_payments)
                .join(zones, F.col("start_station_id") == F.col("zone_station_id"), "left"))
    return per_ride.groupBy("zone_name", "bike_type_id").agg(
        F.count(F.lit(1)).alias("rides"),
        F.coalesce(F.sum("ride_net"), F.lit(0)).cast(MONEY).alias("net_revenue"),
    )


def net_revenue_by_month_method(completed_payments: DataFrame) -> DataFrame:
    return completed_payments.groupBy(
        month_of("payment_date").alias("month"), "payment_method").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("net_price_usd").cast(MONEY).alias("net_revenue"),
    )


def payment_status_rates(payments: DataFrame) -> DataFrame:
    status = F.col("payment_status")
    return payments.groupBy(month_of("payment_date").alias("month")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(status == "COMPLETED", 1)).alias("completed"),
        F.count(F.when(status == "PENDING", 1)).alias("pending"),
        F.count(F.when(status == "FAILED", 1)).alias("failed"),
    ).withColumn("failed_share", F.col("failed") / F.col("attempts"))


def promo_effectiveness(rides: DataFrame, completed_payments: DataFrame) -> DataFrame:
    per_ride = _with_revenue(rides.select("ride_id", "promo_code", "ride_length_mins"),
                             completed_payments)
    return per_ride.groupBy("promo_code").agg(
        F.count(F.lit(1)).alias("rides"),
        F.avg("ride_length_mins").alias("avg_ride_mins"),
        F.coalesce(F.sum("ride_net"), F.lit(0)).cast(MONEY).alias("net_revenue"),
        F.coalesce(F.sum("ride_promo"), F.lit(0)).cast(MONEY).alias("promo_discount"),
    )


def member_vs_casual_usage(rides: DataFrame, stg_users: DataFrame) -> DataFrame:
    """Rides, riders, average length and distance per member type.

    Rides are summed per rider first, so a very active rider is one row
    before the join with the rider table.
    """
    per_user = rides.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("ride_length_mins").alias("len_sum"),
        F.count("ride_length_mins").alias("len_n"),
        F.sum("distance_km").alias("km"),
    )
    types = stg_users.select(F.col("user_id").alias("u_id"), "member_type").distinct()
    joined = per_user.join(types, F.col("user_id") == F.col("u_id"), "left")
    return joined.groupBy("member_type").agg(
        F.sum("n").alias("rides"),
        F.count("user_id").alias("riders"),
        (F.sum("len_sum") / F.sum("len_n")).cast("double").alias("avg_ride_mins"),
        F.sum("km").cast(MONEY).alias("total_km"),
    )


def user_lifetime_value(rides: DataFrame, completed_payments: DataFrame) -> DataFrame:
    per_ride = _with_revenue(
        rides.where(F.col("user_id").isNotNull())
        .select("ride_id", "user_id", "started_at", "ride_length_mins"),
        completed_payments)
    return per_ride.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rides"),
        F.min("started_at").alias("first_ride_at"),
        F.max("started_at").alias("last_ride_at"),
        F.sum("ride_length_mins").alias("total_mins"),
        F.coalesce(F.sum("ride_net"), F.lit(0)).cast(MONEY).alias("net_revenue"),
    )


def discount_breakdown_by_month(completed_payments: DataFrame) -> DataFrame:
    return completed_payments.groupBy(month_of("payment_date").alias("month")).agg(
        F.sum("gross_price_usd").cast(MONEY).alias("gross"),
        F.sum("promo_discount_usd").cast(MONEY).alias("promo_discount"),
        F.sum("plan_discount_usd").cast(MONEY).alias("plan_discount"),
        F.sum("total_discount_usd").cast(MONEY).alias("total_discount"),
        F.sum("net_price_usd").cast(MONEY).alias("net"),
    )


def weekend_weekday_usage(rides: DataFrame, dim_date: DataFrame, small: bool | None = None) -> DataFrame:
    cal = broadcast_if_small(dim_date.select("date_id", "is_weekend"), known_small=small)
    joined = rides.select("start_date", "ride_length_mins").join(
        cal, F.col("start_date") == F.col("date_id"), "left")
    return joined.groupBy("is_weekend").agg(
        F.count(F.lit(1)).alias("rides"),
        F.countDistinct("start_date").alias("days"),
        F.avg("ride_length_mins").alias("avg_ride_mins"),
    )


def daily_ride_summary(rides: DataFrame) -> DataFrame:
    return rides.groupBy("start_date").agg(
        F.count(F.lit(1)).alias("rides"),
        F.countDistinct("user_id").alias("riders"),
        F.sum("ride_length_mins").alias("total_mins"),
        F.avg("ride_length_mins").alias("avg_ride_mins"),
    )


def hourly_demand_by_station(rides: DataFrame) -> DataFrame:
    return rides.groupBy("start_station_id", "start_hour").agg(F.count(F.lit(1)).alias("rides"))


def station_flow_matrix(rides: DataFrame) -> DataFrame:
    return (rides.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
            .groupBy("start_station_id", "end_station_id")
            .agg(F.count(F.lit(1)).alias("rides"),
                 F.avg("ride_length_mins").alias("avg_ride_mins")))


def top_start_stations(rides: DataFrame, dim_station: DataFrame, k: int = 20,
                       small: bool | None = None) -> DataFrame:
    """The ``k`` stations where most rides start; ties go to the smaller id.

    The ordered limit runs as a per-partition top-k followed by one merge,
    so no task ever sorts more than the per-station counts.
    """
    counts = (rides.where(F.col("start_station_id").isNotNull())
              .groupBy(F.col("start_station_id").alias("station_id"))
              .agg(F.count(F.lit(1)).alias("rides")))
    top = counts.orderBy(F.desc("rides"), F.asc("station_id")).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("rides"), F.asc("station_id"))).cast("long"))
    names = station_names(dim_station, small)
    return ranked.join(names, F.col("station_id") == F.col("name_station_id"), "left").select(
        "rank", "station_id", "station_name", "rides")


def rides_by_weather(rides: DataFrame, dim_weather: DataFrame, small: bool | None = None) -> DataFrame:
    w = broadcast_if_small(dim_weather.select(F.col("weather_id").alias("w_id"), "temp_category"),
                           known_small=small)
    joined = rides.select("weather_id", "ride_length_mins").join(
        w, F.col("weather_id") == F.col("w_id"), "left")
    return joined.groupBy("temp_category").agg(
        F.count(F.lit(1)).alias("rides"),
        F.avg("ride_length_mins").alias("avg_ride_mins"),
    )


def round_trip_share_by_station(rides: DataFrame) -> DataFrame:
    return (rides.where(F.col("start_station_id").isNotNull())
            .groupBy("start_station_id")
            .agg(F.count(F.lit(1)).alias("rides"),
                 F.count(F.when(F.col("is_round_trip"), 1)).alias("round_trips"))
            .withColumn("share", F.col("round_trips") / F.col("rides")))


def monthly_active_riders(rides: DataFrame) -> DataFrame:
    return rides.groupBy(month_of("started_at").alias("month")).agg(
        F.countDistinct("user_id").alias("riders"),
        F.count(F.lit(1)).alias("rides"),
    )


def rider_cohort_retention(rides: DataFrame) -> DataFrame:
    """Riders active each month, by the month of their first ride.

    Rides collapse to distinct (rider, month) pairs first, so even the most
    active rider contributes at most one row per month to the later steps.
    """
    active = (rides.where(F.col("user_id").isNotNull())
              .select("user_id", month_of("started_at").alias("month")).distinct())
    cohorts = active.groupBy(F.col("user_id").alias("c_user")).agg(
        F.min("month").alias("cohort_month"))
    joined = active.join(cohorts, F.col("user_id") == F.col("c_user"))
    return joined.groupBy(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("long").alias("months_since"),
    ).agg(F.count(F.lit(1)).alias("riders"))


def station_net_flow_daily(rides: DataFrame) -> DataFrame:
    """Departures and arrivals per station and day, from one union and one aggregate."""
    dep = rides.where(F.col("start_station_id").isNotNull()).select(
        F.col("start_station_id").alias("station_id"), F.col("start_date").alias("day"),
        F.lit(1).alias("dep"), F.lit(0).alias("arr"))
    arr = rides.where(F.col("end_station_id").isNotNull() & F.col("ended_at").isNotNull()).select(
        F.col("end_station_id").alias("station_id"), F.col("ended_at").cast("date").alias("day"),
        F.lit(0).alias("dep"), F.lit(1).alias("arr"))
    return dep.unionByName(arr).groupBy("station_id", "day").agg(
        F.sum("dep").cast("long").alias("departures"),
        F.sum("arr").cast("long").alias("arrivals"),
    ).withColumn("net_flow", F.col("arrivals") - F.col("departures"))


def rolling_7day_rides_by_zone(rides: DataFrame, dim_station: DataFrame,
                               small: bool | None = None) -> DataFrame:
    """Daily rides per start zone with the total of the seven days ending that day.

    The trailing window runs over (zone, day) counts, a table bounded by
    zones times days, not over rides.
    """
    zones = station_zone(dim_station, small)
    daily = (rides.where(F.col("start_date").isNotNull())
             .join(zones, F.col("start_station_id") == F.col("zone_station_id"), "left")
             .groupBy("zone_name", "start_date").agg(F.count(F.lit(1)).alias("rides")))
    w = (Window.partitionBy("zone_name").orderBy(F.unix_date("start_date"))
         .rangeBetween(-6, 0))
    return daily.withColumn("rides_7d", F.sum("rides").over(w).cast("long"))


def busiest_hour_per_station(rides: DataFrame) -> DataFrame:
    """Hour of day with most starts per station (ties to the smaller hour)."""
    per_hour = (rides.where(F.col("start_station_id").isNotNull() & F.col("start_hour").isNotNull())
                .groupBy("start_station_id", "start_hour")
                .agg(F.count(F.lit(1)).alias("n")))
    best = F.max(F.struct(F.col("n"), (-F.col("start_hour")).alias("neg_hour")))
    return per_hour.groupBy("start_station_id").agg(
        best.alias("best"), F.sum("n").cast("long").alias("rides_total")).select(
        "start_station_id",
        (-F.col("best.neg_hour")).alias("busiest_hour"),
        F.col("best.n").alias("rides_in_hour"),
        "rides_total",
    )


def rider_ride_sequence(rides: DataFrame) -> DataFrame:
    """Each rider's rides numbered in time order with the minutes since the previous one.

    The numbering splits a very active rider across tasks instead of giving
    one task all of that rider's rides (see ``operators.sequence``).
    """
    seq = sequence_within(
        rides.where(F.col("user_id").isNotNull()).select("user_id", "ride_id", "started_at"),
        "user_id", ["started_at", "ride_id"], "started_at", number="ride_number", previous="prev")
    # Wall-clock difference of two timestamp_ntz values, whatever the session time zone.
    gap_micros = micros_between("prev", "started_at")
    return seq.select("user_id", "ride_id", "started_at", "ride_number",
                      F.floor(gap_micros / F.lit(60_000_000)).cast("long").alias("mins_since_previous"))


def rides_outside_calendar(stg_rides: DataFrame, stg_dates: DataFrame,
                           small: bool | None = None) -> DataFrame:
    cal = broadcast_if_small(stg_dates.select("date_id"), known_small=small)
    return (stg_rides.where(F.col("start_date").isNotNull())
            .join(cal, F.col("start_date") == F.col("date_id"), "left_anti")
            .groupBy("start_date").agg(F.count(F.lit(1)).alias("rides")))


def price_breakdown_consistency(stg_payments: DataFrame) -> DataFrame:
    """Counts of each (rule, difference) over the rounded price parts, in one scan."""
    net = (F.col("gross_price_usd") - F.col("total_discount_usd") - F.col("net_price_usd"))
    disc = (F.col("promo_discount_usd") + F.col("plan_discount_usd") - F.col("total_discount_usd"))
    rules = F.array(
        F.struct(F.lit("net").alias("rule"), net.cast("decimal(18,2)").alias("difference")),
        F.struct(F.lit("discount").alias("rule"), disc.cast("decimal(18,2)").alias("difference")),
    )
    return (stg_payments.select(F.inline(rules))
            .groupBy("rule", "difference").agg(F.count(F.lit(1)).alias("rows")))


def ride_length_median_by_bike(rides: DataFrame) -> DataFrame:
    """Exact lower median (rank ceil(n/2)) of ride length per bike type.

    Rides collapse to (bike type, length) counts; a running sum over those
    counts finds the median rank, so no group is ever sorted row by row.
    """
    counts = (rides.where(F.col("ride_length_mins").isNotNull())
              .groupBy("bike_type_id", "ride_length_mins").agg(F.count(F.lit(1)).alias("c")))
    w = Window.partitionBy("bike_type_id").orderBy("ride_length_mins")
    wall = Window.partitionBy("bike_type_id")
    ranked = (counts.withColumn("cum", F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("n", F.sum("c").over(wall)))
    target = F.ceil(F.col("n") / 2)
    return ranked.groupBy("bike_type_id").agg(
        F.first("n").cast("long").alias("rides"),
        F.min(F.when(F.col("cum") >= target, F.col("ride_length_mins"))).alias("median_mins"),
        F.min("ride_length_mins").alias("min_mins"),
        F.max("ride_length_mins").alias("max_mins"),
    )


def approx_ride_length_quantiles(rides: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 and p90 of ride length per start station (mergeable sketches)."""
    q = F.percentile_approx("ride_length_mins", [0.5, 0.9], accuracy)
    return (rides.where(F.col("start_station_id").isNotNull() & F.col("ride_length_mins").isNotNull())
            .groupBy("start_station_id")
            .agg(q.alias("q"), F.count(F.lit(1)).alias("rides"))
            .select("start_station_id", F.col("q")[0].cast("long").alias("p50"),
                    F.col("q")[1].cast("long").alias("p90"), "rides"))


def approx_distinct_riders_by_day(rides: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct riders per start date."""
    return (rides.where(F.col("start_date").isNotNull())
            .groupBy("start_date")
            .agg(F.approx_count_distinct("user_id", rsd).cast("long").alias("riders_approx")))


def stratified_ride_sample(rides: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Keep each ride independently with probability ``fraction`` in every bike-type stratum.

    The coin is a hash of the ride's columns and the seed, so a fixed seed
    gives the same sample whatever the partitioning.
    """
    cols = ["ride_id", "bike_type_id", "started_at"]
    coin = F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(1_000_000_000)) / F.lit(1e9)
    return rides.select(*cols).distinct().where(coin < F.lit(fraction))


def station_rebalancing_need(rides: DataFrame) -> DataFrame:
    """Average net bikes leaving each station per hour of day, over the days it was active.

    Positive values mean the station empties at that hour and needs bikes
    brought in beforehand; negative values mean it fills up.  Departures
    and arrivals are one union and one aggregate; the per-day average
    divides by the station's active days, so idle days count as zero.
    """
    dep = rides.where(F.col("start_station_id").isNotNull() & F.col("start_hour").isNotNull()).select(
        F.col("start_station_id").alias("station_id"), F.col("start_hour").alias("hour"),
        F.col("start_date").alias("day"), F.lit(1).alias("dep"), F.lit(0).alias("arr"))
    arr = rides.where(F.col("end_station_id").isNotNull() & F.col("ended_at").isNotNull()).select(
        F.col("end_station_id").alias("station_id"), F.hour("ended_at").cast("long").alias("hour"),
        F.col("ended_at").cast("date").alias("day"), F.lit(0).alias("dep"), F.lit(1).alias("arr"))
    moves = dep.unionByName(arr)
    days = moves.groupBy("station_id").agg(F.countDistinct("day").alias("active_days"))
    per_hour = moves.groupBy("station_id", "hour").agg(
        F.sum("dep").cast("long").alias("departures"), F.sum("arr").cast("long").alias("arrivals"))
    return per_hour.join(days, "station_id").select(
        "station_id", "hour", "departures", "arrivals", "active_days",
        ((F.col("departures") - F.col("arrivals")) / F.col("active_days")).alias("net_outflow_per_day"))


def payment_retry_chains(payments: DataFrame) -> DataFrame:
    """Per ride with a failed payment attempt: how many attempts failed and how it ended.

    Attempts are the distinct payment rows of the ride (any payment id);
    ``final_status`` is the status of the latest attempt by payment date,
    completed winning a tie, and ``paid_date`` the first completed date.
    """
    status = F.col("payment_status")
    rank = (F.when(status == "COMPLETED", 3).when(status == "PENDING", 2)
            .when(status == "FAILED", 1).otherwise(0))
    per_ride = payments.groupBy("ride_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(status == "FAILED", 1)).alias("failed_attempts"),
        F.min("payment_date").alias("first_attempt_date"),
        F.min(F.when(status == "COMPLETED", F.col("payment_date"))).alias("paid_date"),
        F.max(F.struct(F.col("payment_date"), rank.alias("r"), status.alias("s"))).alias("last"))
    return per_ride.where(F.col("failed_attempts") > 0).select(
        "ride_id", "attempts", "failed_attempts", "first_attempt_date", "paid_date",
        F.col("last.s").alias("final_status"))


def enriched_rides_wide(rides: DataFrame, dim_bike: DataFrame, dim_station: DataFrame,
                        dim_weather: DataFrame, dim_date: DataFrame, stg_users: DataFrame,
                        small: dict[str, bool] | None = None) -> DataFrame:
    """Each ride with its bike, station, zone, weather, calendar and rider attributes.

    Every lookup is a left join on a key that is unique in the lookup, so
    the result keeps exactly one row per ride.  The fixed-size lookups are
    broadcast after their size check; riders grow with the data, so that
    join is left to adaptive execution, which splits a very active rider.
    """
    small = small or {}
    bikes = broadcast_if_small(dim_bike.select(F.col("bike_type_id").alias("b_id"), "bike_type_name",
                                               "is_electric"), known_small=small.get("bikes"))
    names = dim_station.select("station_id", "station_name", "zone_name").distinct()
    start = broadcast_if_small(names.select(F.col("station_id").alias("s_id"),
                                            F.col("station_name").alias("start_station_name"),
                                            F.col("zone_name").alias("start_zone_name")),
                               known_small=small.get("stations"))
    end = broadcast_if_small(names.select(F.col("station_id").alias("e_id"),
                                          F.col("station_name").alias("end_station_name")),
                             known_small=small.get("stations"))
    weather = broadcast_if_small(dim_weather.select(F.col("weather_id").alias("w_id"), "temp_category"),
                                 known_small=small.get("weather"))
    cal = broadcast_if_small(dim_date.select(F.col("date_id").alias("d_id"), "is_weekend"),
                             known_small=small.get("dates"))
    members = stg_users.select(F.col("user_id").alias("u_id"), "member_type").distinct()
    return (rides
            .join(bikes, F.col("bike_type_id") == F.col("b_id"), "left")
            .join(start, F.col("start_station_id") == F.col("s_id"), "left")
            .join(end, F.col("end_station_id") == F.col("e_id"), "left")
            .join(weather, F.col("weather_id") == F.col("w_id"), "left")
            .join(cal, F.col("start_date") == F.col("d_id"), "left")
            .join(members, F.col("user_id") == F.col("u_id"), "left")
            .select("ride_id", "started_at", "ride_length_mins", "bike_type_name", "is_electric",
                    "start_station_name", "start_zone_name", "end_station_name", "temp_category",
                    "is_weekend", "member_type"))


def promo_uplift_by_zone(rides: DataFrame, completed_payments: DataFrame, dim_station: DataFrame,
                         small: bool | None = None) -> DataFrame:
    """Per start zone and month: rides and completed net revenue with and without a promotion.

    Shows where promotions bring extra rides rather than discounting rides
    that would have happened anyway.  Payments are summed per ride before
    the join, so each side of it holds one row per ride.
    """
    zones = station_zone(dim_station, small)
    per_ride = (_with_revenue(rides.select("ride_id", "start_station_id", "start_date", "promo_code"),
                              completed_payments)
                .join(zones, F.col("start_station_id") == F.col("zone_station_id"), "left"))
    promo = F.col("promo_code").isNotNull()
    revenue = F.coalesce(F.col("ride_net"), F.lit(0))
    return (per_ride.where(F.col("start_date").isNotNull())
            .groupBy("zone_name", month_of("start_date").alias("month"))
            .agg(F.count(F.when(promo, 1)).alias("promo_rides"),
                 F.count(F.when(~promo, 1)).alias("plain_rides"),
                 F.sum(F.when(promo, revenue).otherwise(0)).cast(MONEY).alias("promo_net_revenue"),
                 F.sum(F.when(~promo, revenue).otherwise(0)).cast(MONEY).alias("plain_net_revenue"))
            .withColumn("promo_share", F.col("promo_rides") / (F.col("promo_rides") + F.col("plain_rides"))))


def peak_bikes_in_use(rides: DataFrame) -> DataFrame:
    """Per day and bike type, the most rides under way at one moment and when that first was.

    Rides are cut at midnight and their starts and ends summed up per second,
    so each window sorts at most one row per second of one day, however many
    rides there are.
    """
    day_start = F.col("ride_date").cast("timestamp_ntz")
    next_day = F.date_add("ride_date", 1).cast("timestamp_ntz")
    last_moment = F.col("ended_at") - F.expr("INTERVAL 1 MICROSECOND")
    cut = (rides.where("ended_at > started_at")
           .select("bike_type_id", "started_at", "ended_at", F.explode(F.sequence(
               F.to_date("started_at"), F.to_date(last_moment))).alias("ride_date"))
           .select("bike_type_id", "ride_date", F.inline(F.array(
               F.struct(F.greatest("started_at", day_start).alias("moment"), F.lit(1).alias("change")),
               F.struct(F.least("ended_at", next_day).alias("moment"), F.lit(-1).alias("change"))))))
    changes = cut.groupBy("bike_type_id", "ride_date", "moment").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("bike_type_id", "ride_date").orderBy("moment")
    return (changes.withColumn("in_use", F.sum("change").over(so_far))
            .groupBy("ride_date", "bike_type_id")
            .agg(F.max("in_use").alias("peak_bikes"), F.min_by("moment", F.struct(-F.col("in_use"), "moment")).alias("peak_at")))
