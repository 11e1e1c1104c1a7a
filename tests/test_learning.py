"""Models recover signals planted in rows built here, on held-out data.

All rows are made up for the tests; each carries one planted effect the
model must find to beat a plain baseline on the later, unseen period.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from velostar.plans import learning


def auc(labels, scores):
    y = np.asarray(labels, dtype=int)
    s = np.asarray(scores, dtype=float)
    order = s.argsort()
    ranks = np.empty(len(s))
    ranks[order] = np.arange(1, len(s) + 1)
    n1 = y.sum()
    n0 = len(y) - n1
    return (ranks[y == 1].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def planted_rides(spark, n=4000):
    # Electric bikes ride 15 minutes longer; everything else is noise.
    return spark.range(n).select(
        F.concat(F.lit("R"), F.col("id").cast("string")).alias("ride_id"),
        (F.lit(dt.datetime(2023, 1, 1)).cast("timestamp_ntz")
         + F.make_dt_interval(hours=F.col("id") % 5000)).alias("started_at"),
        (F.col("id") % 7).alias("start_station_id"),
        F.when(F.col("id") % 3 == 0, "ELECTRIC_BIKE").otherwise("CLASSIC_BIKE").alias("bike_type_id"),
        (F.col("id") % 24).alias("start_hour"),
        (F.col("id") % 11 + 1).alias("weather_id"),
        (F.lit(10) + F.when(F.col("id") % 3 == 0, 15).otherwise(0)
         + (F.hash("id") % 3)).cast("long").alias("ride_length_mins"),
        (F.col("id") % 7 + 1).alias("end_station_id"),
        F.lit(None).cast("string").alias("user_id"),
        F.lit(None).cast("string").alias("promo_code"),
    ).withColumn("start_date", F.col("started_at").cast("date"))


def test_duration_model_beats_the_mean_on_later_rides(spark):
    rides = planted_rides(spark)
    weather = spark.createDataFrame([(i, "TEMPLADO", 15) for i in range(1, 12)],
                                    "weather_id long, temp_category string, avg_temp_c long")
    got = learning.ride_duration_predictions(rides, weather).toPandas()
    assert got.started_at.min() >= rides.toPandas().started_at.quantile(0.75)
    rmse = ((got.predicted_mins - got.ride_length_mins) ** 2).mean() ** 0.5
    base = ((got.ride_length_mins.mean() - got.ride_length_mins) ** 2).mean() ** 0.5
    assert rmse < 0.5 * base


def test_payment_failure_model_finds_the_failing_method(spark):
    # PayPal attempts fail two times in three; other methods never fail.
    pays = spark.range(3000).select(
        F.concat(F.lit("P"), F.col("id").cast("string")).alias("payment_id"),
        F.concat(F.lit("R"), F.col("id").cast("string")).alias("ride_id"),
        F.when(F.col("id") % 4 == 0, "paypal").otherwise("credit_card").alias("payment_method"),
        F.when((F.col("id") % 4 == 0) & (F.col("id") % 3 != 0), "failed").otherwise("completed")
        .alias("payment_status"),
        F.date_format(F.date_add(F.lit(dt.date(2023, 1, 1)), (F.col("id") / 10).cast("int")),
                      "yyyy-MM-dd").alias("fecha_pago"),
        F.lit("3.00").alias("importe_usd"))
    rides = planted_rides(spark, 3000)
    users = spark.createDataFrame([("U1", "MEMBER")], "user_id string, member_type string")
    got = learning.payment_failure_predictions(pays, rides, users).toPandas()
    assert len(got) > 0 and auc(got.failed, got.failure_probability) > 0.9


def test_churn_model_ranks_idle_riders_first(spark):
    # Riders with no ride in the last months before an export leave at the next one.
    exports = [dt.datetime(2024, 1, 1), dt.datetime(2024, 4, 1), dt.datetime(2024, 7, 1)]
    users, rides = [], []
    for e_i, e in enumerate(exports):
        for u in range(400):
            idle = (u + e_i) % 4 == 0
            gone_before = e_i > 0 and (u + e_i - 1) % 4 == 0
            if gone_before:
                continue
            users.append((f"u{u}", None, "casual", "30", "2021-01-01", e))
            if not idle:
                rides.append((f"R{u}-{e_i}", f"U{u}", e - dt.timedelta(days=10), 12))
    u_df = spark.createDataFrame(users, "user_id string, membership_id string, member_type string, "
                                        "edad_cliente string, fecha_registro string, extracted_at timestamp_ntz")
    r_df = spark.createDataFrame(rides, "ride_id string, user_id string, started_at timestamp_ntz, "
                                        "ride_length_mins long")
    m_df = spark.createDataFrame([], "membership_id string, tipo_plan string, extracted_at timestamp_ntz")
    got = learning.churn_predictions(u_df, r_df, m_df).toPandas()
    assert got.churned.any() and auc(got.churned, got.churn_probability) > 0.9


def test_demand_forecast_follows_the_weekly_pattern(spark):
    # Station 1 gets two rides at 08:00 every Monday and nothing else.
    days = [dt.date(2024, 1, 1) + dt.timedelta(weeks=w) for w in range(12)]
    rows = [(f"R{d}{k}", 1, d, 8) for d in days for k in range(2)]
    rides = spark.createDataFrame(rows, "ride_id string, start_station_id long, start_date date, start_hour long")
    cal = spark.createDataFrame([], "date_id date, is_weekend boolean")
    bt = learning.demand_backtest(rides, cal, dt.date(2024, 3, 18), days=7).toPandas()
    assert (bt.predicted_rides - bt.actual_rides).abs().max() < 1e-9
    fc = learning.demand_forecast(rides, cal, dt.date(2024, 3, 25)).collect()
    assert len(fc) == 7 * 24
    busy = [(r.hour_start.weekday(), r.hour_start.hour, round(r.predicted_rides, 9)) for r in fc if r.predicted_rides]
    assert busy == [(0, 8, 2.0)]


def test_demand_forecast_keeps_stations_with_only_old_rides_and_days_beyond_the_calendar(spark):
    rides = spark.createDataFrame([("A", 1, dt.date(2022, 1, 3), 8), ("B", 2, dt.date(2024, 3, 18), 9)],
                                  "ride_id string, start_station_id long, start_date date, start_hour long")
    cal = spark.createDataFrame([(dt.date(2022, 1, 1), True)], "date_id date, is_weekend boolean")
    fc = learning.demand_forecast(rides, cal, dt.date(2024, 3, 25)).collect()
    assert {r.station_id for r in fc if r.predicted_rides > 0} == {1, 2}
    assert all(r.is_weekend == (r.hour_start.weekday() >= 5) for r in fc)


def test_clustering_separates_distant_station_groups(spark):
    stations = spark.createDataFrame(
        [(i, 41.0 + (0.5 if i >= 10 else 0.0) + i * 0.001, -87.0) for i in range(20)],
        "station_id long, latitude double, longitude double")
    rides = spark.createDataFrame([(i, i, 8) for i in range(20)],
                                  "start_station_id long, end_station_id long, start_hour long")
    got = {r.station_id: r.cluster for r in learning.station_clusters(rides, stations, k=2).collect()}
    assert len({got[i] for i in range(10)}) == 1 and len({got[i] for i in range(10, 20)}) == 1
    assert got[0] != got[10]


def test_station_clusters_read_the_rides_once_for_each_side(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for rows in batches:
            read.add(len(rows))
            yield rows

    schema = "start_station_id long, end_station_id long, start_hour long"
    rides = spark.createDataFrame([(i % 8, i % 7, i % 24) for i in range(60)], schema).mapInPandas(counted, schema)
    stations = spark.createDataFrame([(i, float(i), float(-i)) for i in range(8)], "station_id long, latitude double, longitude double")
    assert learning.station_clusters(rides, stations, k=2).count() == 8
    assert read.value == 120
