"""Ride sequences stay right when one rider holds a large share of all rides."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from velostar.plans.reports import rider_ride_sequence


def test_sequence_with_a_hot_rider_matches_a_window(spark):
    # Made-up rides: rider U0 has a third of them, with ties on start time.
    n = 6000
    rides = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("U0"))
        .otherwise(F.concat(F.lit("U"), (F.col("id") % 50 + 1).cast("string"))).alias("user_id"),
        F.concat(F.lit("R"), F.lpad(F.col("id").cast("string"), 6, "0")).alias("ride_id"),
        (F.lit(dt.datetime(2023, 1, 1)).cast("timestamp_ntz")
         + F.make_dt_interval(mins=(F.col("id") / 2).cast("int") * 7)).alias("started_at"),
    ).repartition(16)
    got = rider_ride_sequence(rides).collect()
    w = Window.partitionBy("user_id").orderBy("started_at", "ride_id")
    want = (rides.withColumn("n", F.row_number().over(w))
            .withColumn("p", F.lag("started_at").over(w)).collect())
    want_map = {r.ride_id: (r.n, None if r.p is None else int((r.started_at - r.p).total_seconds() // 60))
                for r in want}
    assert len(got) == n
    for r in got:
        assert (r.ride_number, r.mins_since_previous) == want_map[r.ride_id]


def test_minute_gaps_ignore_daylight_saving_shifts(spark):
    from velostar.streaming.jobs import late_ride_flags
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rides = spark.createDataFrame(
            [("U1", "A", dt.datetime(2023, 3, 12, 1, 30)), ("U1", "B", dt.datetime(2023, 3, 12, 3, 30))],
            "user_id string, ride_id string, started_at timestamp_ntz")
        got = {r.ride_id: r.mins_since_previous for r in rider_ride_sequence(rides).collect()}
        assert got == {"A": None, "B": 120}
        flags = late_ride_flags(rides.withColumn("first_loaded_at", F.lit("2023-03-13 01:30:00")
                                                 .cast("timestamp_ntz"))).collect()
        assert {r.ride_id: r.lateness_hours for r in flags} == {"A": 24.0, "B": 22.0}
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
