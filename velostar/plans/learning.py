"""Predictive models over the star schema, trained and scored on Spark.

Features are built with joins and grouped aggregates; models are Spark ML
estimators, so training is distributed like the rest of the work.  Each
model is fitted on an earlier period and scored on a later one, never on
rows it has seen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velostar.functions.clean import epoch_micros, literal
from velostar.operators.relational import broadcast_if_small
from velostar.sources.tables import written_once


def time_cut(df: DataFrame, column: str, share: float = 0.8) -> dt.datetime:
    """The instant before which ``share`` of the rows fall (one approximate quantile)."""
    micros = df.select(epoch_micros(column).alias("t")).approxQuantile("t", [share], 0.001)[0]
    return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=int(micros))


def _categorical(column: str) -> list:
    return [StringIndexer(inputCol=column, outputCol=f"{column}_ix", handleInvalid="keep"),
            OneHotEncoder(inputCols=[f"{column}_ix"], outputCols=[f"{column}_vec"],
                          handleInvalid="keep")]


def target_mean(train: DataFrame, key: str, target: str, name: str) -> DataFrame:
    """Mean of ``target`` per ``key`` over training rows (a target encoding)."""
    return train.groupBy(key).agg(F.avg(target).alias(name))


# Ride duration ---------------------------------------------------------------

def ride_features(rides: DataFrame, dim_weather: DataFrame, small_weather: bool | None = None) -> DataFrame:
    w = broadcast_if_small(dim_weather.select(F.col("weather_id").alias("w_id"), "temp_category",
                                              F.col("avg_temp_c").cast("double").alias("temp_c")),
                           known_small=small_weather)
    return (rides.where(F.col("ride_length_mins").isNotNull())
            .join(w, F.col("weather_id") == F.col("w_id"), "left")
            .select("ride_id", "started_at", "start_station_id", "bike_type_id",
                    F.coalesce("start_hour", F.lit(24)).cast("string").alias("hour"),
                    F.dayofweek("started_at").cast("string").alias("weekday"),
                    F.coalesce("temp_category", F.lit("UNKNOWN")).alias("temp_category"),
                    F.coalesce(F.col("bike_type_id"), F.lit("UNKNOWN")).alias("bike"),
                    F.col("temp_c"),
                    F.col("ride_length_mins").cast("double").alias("label")))


def ride_duration_predictions(rides: DataFrame, dim_weather: DataFrame,
                              small_weather: bool | None = None) -> DataFrame:
    """Fit on the earliest 80% of rides by start time; predict the rest.

    Start station enters as its mean training length (a target encoding),
    so the model stays small however many stations there are.
    """
    feats = written_once(ride_features(rides, dim_weather, small_weather), "ride_features")
    cut = time_cut(feats, "started_at")
    train = feats.where(F.col("started_at") < literal(cut))
    test = feats.where(F.col("started_at") >= literal(cut))
    overall = train.agg(F.avg("label")).first()[0]
    station_mean = target_mean(train, "start_station_id", "label", "station_mean")

    def encode(df: DataFrame) -> DataFrame:
        return (df.join(station_mean, "start_station_id", "left")
                .withColumn("station_mean", F.coalesce("station_mean", F.lit(overall)))
                .withColumn("temp_c", F.coalesce("temp_c", F.lit(0.0))))

    stages = (_categorical("hour") + _categorical("weekday") + _categorical("temp_category")
              + _categorical("bike")
              + [VectorAssembler(inputCols=["hour_vec", "weekday_vec", "temp_category_vec",
                                            "bike_vec", "station_mean", "temp_c"],
                                 outputCol="features"),
                 LinearRegression(featuresCol="features", labelCol="label", regParam=0.01)])
    model = Pipeline(stages=stages).fit(encode(train))
    return model.transform(encode(test)).select(
        "ride_id", "started_at", F.col("label").cast("long").alias("ride_length_mins"),
        F.col("prediction").alias("predicted_mins"))


# Member churn ------------------------------------------------------------------

def churn_examples(users: DataFrame, rides: DataFrame, memberships: DataFrame) -> DataFrame:
    """One row per rider of each export that has a next export: features as of
    the export and whether the rider is missing from the next one."""
    present = users.select(F.upper("user_id").alias("user_id"), "extracted_at",
                           F.upper("member_type").alias("member_type"),
                           F.upper("membership_id").alias("membership_id"),
                           F.col("edad_cliente").cast("decimal(38,0)").cast("double").alias("age"),
                           F.col("fecha_registro").cast("date").alias("registered")).distinct()
    order = (users.select("extracted_at").distinct()
             .withColumn("next_export", F.lead("extracted_at").over(Window.orderBy("extracted_at"))))
    order = broadcast_if_small(order)
    base = present.join(order, "extracted_at").where(F.col("next_export").isNotNull())
    nxt = present.select(F.col("user_id").alias("n_user"), F.col("extracted_at").alias("n_at")).distinct()
    labelled = base.join(nxt, (F.col("user_id") == F.col("n_user")) &
                         (F.col("next_export") == F.col("n_at")), "left").withColumn(
        "label", F.col("n_user").isNull().cast("double"))
    plans = memberships.select(F.upper("membership_id").alias("m_id"),
                               F.col("extracted_at").alias("m_at"),
                               F.upper("tipo_plan").alias("plan_type")).distinct()
    labelled = labelled.join(plans, (F.col("membership_id") == F.col("m_id")) &
                             (F.col("extracted_at") == F.col("m_at")), "left")
    # Ride history up to each export: rides are summed per (rider, day) first, and the
    # exports take their place among the rider's days.
    day = F.unix_date(F.col("extracted_at").cast("date"))
    points = labelled.select("user_id", day.alias("day"), F.struct(*labelled.columns).alias("example"))
    daily = (rides.where(F.col("user_id").isNotNull())
             .groupBy("user_id", F.unix_date(F.col("started_at").cast("date")).alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum("ride_length_mins").alias("mins")))
    days = Window.partitionBy("user_id").orderBy("day")
    before, recent = days.rangeBetween(Window.unboundedPreceding, -1), days.rangeBetween(-90, -1)
    out = (points.unionByName(daily, allowMissingColumns=True)
           .select("example", F.sum("n").over(before).alias("rides"), F.sum("mins").over(before).alias("mins"),
                   F.sum("n").over(recent).alias("rides_90d"),
                   F.max(F.when(F.col("n") > 0, F.col("day"))).over(before).alias("last_day"))
           .where("example is not null")
           .select("example.*", "rides", "mins", "rides_90d", F.date_from_unix_date("last_day").alias("last_day")))
    export_day = F.col("extracted_at").cast("date")
    return out.select(
        "user_id", "extracted_at", "label",
        F.coalesce("member_type", F.lit("UNKNOWN")).alias("member_type"),
        F.coalesce("plan_type", F.lit("NONE")).alias("plan_type"),
        F.coalesce("age", F.lit(0.0)).alias("age"),
        F.coalesce(F.datediff(export_day, "registered"), F.lit(0)).cast("double").alias("tenure_days"),
        F.coalesce("rides", F.lit(0)).cast("double").alias("rides"),
        F.coalesce("mins", F.lit(0)).cast("double").alias("mins"),
        F.coalesce("rides_90d", F.lit(0)).cast("double").alias("rides_90d"),
        F.coalesce(F.datediff(export_day, "last_day"), F.lit(9999)).cast("double")
        .alias("days_since_ride"),
    )


def churn_predictions(users: DataFrame, rides: DataFrame, memberships: DataFrame) -> DataFrame:
    """Fit on every export pair but the last; score the riders of the last pair."""
    ex = written_once(churn_examples(users, rides, memberships), "churn_examples")
    last = ex.agg(F.max("extracted_at")).first()[0]
    train = ex.where(F.col("extracted_at") < literal(last))
    test = ex.where(F.col("extracted_at") == literal(last))
    stages = (_categorical("member_type") + _categorical("plan_type")
              + [VectorAssembler(inputCols=["member_type_vec", "plan_type_vec", "age", "tenure_days",
                                            "rides", "mins", "rides_90d", "days_since_ride"],
                                 outputCol="raw_features"),
                 StandardScaler(inputCol="raw_features", outputCol="features"),
                 LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01)])
    model = Pipeline(stages=stages).fit(train)
    return model.transform(test).select(
        "user_id", "extracted_at", F.col("label").cast("boolean").alias("churned"),
        _positive_probability().alias("churn_probability"))


def _positive_probability():
    return vector_to_array(F.col("probability"))[1]


# Payment failure -----------------------------------------------------------------

def payment_examples(payments: DataFrame, rides: DataFrame, users: DataFrame) -> DataFrame:
    """Each payment attempt with its method, amount, ride and rider attributes.

    Attempts without a status have no known outcome and are left out.
    """
    known = payments.where(F.col("payment_status").isNotNull())
    pay = known.select(F.upper("payment_id").alias("payment_id"),
                          F.upper("ride_id").alias("ride_key"),
                          F.upper("payment_method").alias("method"),
                          F.col("fecha_pago").cast("date").alias("payment_date"),
                          F.col("importe_usd").cast("decimal(18,2)").cast("double").alias("amount"),
                          (F.upper("payment_status") == "FAILED").cast("double").alias("label"))
    ride = (rides.select(F.col("ride_id").alias("r_id"), "user_id", "bike_type_id", "ride_length_mins",
                         "start_hour", "promo_code")
            .groupBy("r_id").agg(F.first("user_id").alias("user_id"),
                                 F.first("bike_type_id").alias("bike_type_id"),
                                 F.avg("ride_length_mins").alias("ride_mins"),
                                 F.first("start_hour").alias("start_hour"),
                                 F.first("promo_code").alias("promo_code")))
    member = users.select(F.col("user_id").alias("u_id"), "member_type").distinct() \
        .groupBy("u_id").agg(F.first("member_type").alias("member_type"))
    return (pay.join(ride, F.col("ride_key") == F.col("r_id"), "left")
            .join(member, F.col("user_id") == F.col("u_id"), "left")
            .select("payment_id", "payment_date", "label",
                    F.coalesce("method", F.lit("UNKNOWN")).alias("method"),
                    F.coalesce("amount", F.lit(0.0)).alias("amount"),
                    F.coalesce("bike_type_id", F.lit("UNKNOWN")).alias("bike"),
                    F.coalesce("ride_mins", F.lit(0.0)).alias("ride_mins"),
                    F.coalesce(F.col("start_hour").cast("string"), F.lit("NA")).alias("hour"),
                    F.col("promo_code").isNotNull().cast("double").alias("has_promo"),
                    F.coalesce("member_type", F.lit("UNKNOWN")).alias("member_type"),
                    F.col("r_id").isNull().cast("double").alias("no_ride")))


def payment_failure_predictions(payments: DataFrame, rides: DataFrame, users: DataFrame) -> DataFrame:
    """Fit on the earliest 80% of attempts by payment date; score the rest."""
    ex = written_once(payment_examples(payments, rides, users), "payment_examples")
    cut = time_cut(ex.withColumn("t", F.col("payment_date").cast("timestamp_ntz")), "t")
    train = ex.where(F.col("payment_date") < literal(cut.date()))
    test = ex.where(F.col("payment_date") >= literal(cut.date()))
    stages = (_categorical("method") + _categorical("bike") + _categorical("hour")
              + _categorical("member_type")
              + [VectorAssembler(inputCols=["method_vec", "bike_vec", "hour_vec", "member_type_vec",
                                            "amount", "ride_mins", "has_promo", "no_ride"],
                                 outputCol="raw_features"),
                 StandardScaler(inputCol="raw_features", outputCol="features"),
                 LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01)])
    model = Pipeline(stages=stages).fit(train)
    return model.transform(test).select(
        "payment_id", "payment_date", F.col("label").cast("boolean").alias("failed"),
        _positive_probability().alias("failure_probability"))


# Station demand ----------------------------------------------------------------

def hourly_profile(rides: DataFrame, until: dt.date, half_life_weeks: float = 8.0) -> DataFrame:
    """Mean ride starts per (station, weekday, hour) over all weeks before ``until``.

    Recent weeks count more: a week's weight halves every ``half_life_weeks``.
    Weeks without rides count as zero, since each sum is divided by the weight
    of all weeks since the first ride.
    """
    past = rides.where((F.col("start_date") < literal(until))
                       & F.col("start_station_id").isNotNull() & F.col("start_hour").isNotNull())
    first = past.agg(F.min("start_date")).first()[0]
    weeks = -(-(until - first).days // 7) if first else 1
    fade = 0.5 ** (1 / half_life_weeks)
    age = F.floor((F.datediff(literal(until), "start_date") - 1) / 7)
    return (past.groupBy("start_station_id", F.dayofweek("start_date").alias("weekday"), "start_hour")
            .agg((F.sum(F.pow(F.lit(fade), age)) / F.lit(sum(fade**k for k in range(weeks)))).alias("mean_rides")))


def demand_forecast(rides: DataFrame, dim_date: DataFrame, until: dt.date, days: int = 7) -> DataFrame:
    """Ride starts for every station that has had any, in every hour of ``days`` days from ``until``.

    The forecast is the recency-weighted mean for the station, weekday and
    hour.  Days without a calendar row take their weekend flag from the weekday.
    """
    profile = hourly_profile(rides, until)
    hours = (profile.select("start_station_id").distinct()
             .select("start_station_id", F.explode(F.sequence(
                 literal(until), literal(until + dt.timedelta(days=days - 1)))).alias("day"))
             .select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(23).cast("long"))).alias("start_hour"))
             .withColumn("weekday", F.dayofweek("day")))
    calendar = dim_date.where(F.col("date_id") >= literal(until)).select(F.col("date_id").alias("day"), "is_weekend")
    return (hours.join(profile, ["start_station_id", "weekday", "start_hour"], "left").join(calendar, "day", "left")
            .select(F.col("start_station_id").alias("station_id"),
                    (F.col("day").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("start_hour")))
                    .alias("hour_start"),
                    F.coalesce("is_weekend", F.col("weekday").isin(1, 7)).alias("is_weekend"),
                    F.coalesce("mean_rides", F.lit(0.0)).alias("predicted_rides")))


def demand_backtest(rides: DataFrame, dim_date: DataFrame, until: dt.date, days: int = 7) -> DataFrame:
    """Forecast from ``until`` against what happened: per station and hour with
    rides forecast or seen, the forecast and the actual count."""
    fc = demand_forecast(rides, dim_date, until, days)
    end = until + dt.timedelta(days=days)
    actual = (rides.where((F.col("start_date") >= literal(until)) & (F.col("start_date") < literal(end))
                          & F.col("start_station_id").isNotNull() & F.col("start_hour").isNotNull())
              .groupBy(F.col("start_station_id").alias("station_id"),
                       (F.col("start_date").cast("timestamp_ntz")
                        + F.make_dt_interval(hours=F.col("start_hour"))).alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("actual_rides")))
    return (fc.join(actual, ["station_id", "hour_start"], "full_outer")
            .select("station_id", "hour_start",
                    F.coalesce("predicted_rides", F.lit(0.0)).alias("predicted_rides"),
                    F.coalesce("actual_rides", F.lit(0)).alias("actual_rides")))


# Station clustering --------------------------------------------------------------

def station_profiles(rides: DataFrame, dim_station: DataFrame) -> DataFrame:
    """Per station: location, departures by part of day, and the share of arrivals."""
    dep = (rides.where(F.col("start_station_id").isNotNull())
           .groupBy(F.col("start_station_id").alias("station_id"))
           .agg(F.count(F.lit(1)).alias("departures"),
                *[F.avg(((F.col("start_hour") >= lo) & (F.col("start_hour") < lo + 6)).cast("double"))
                  .alias(f"dep_{lo:02d}") for lo in (0, 6, 12, 18)]))
    arr = (rides.where(F.col("end_station_id").isNotNull())
           .groupBy(F.col("end_station_id").alias("station_id")).agg(F.count(F.lit(1)).alias("arrivals")))
    loc = dim_station.groupBy("station_id").agg(F.first("latitude").alias("latitude"),
                                                F.first("longitude").alias("longitude"))
    return (loc.join(dep, "station_id", "left").join(arr, "station_id", "left")
            .na.fill(0, ["departures", "arrivals", "dep_00", "dep_06", "dep_12", "dep_18"])
            .withColumn("arrival_share", F.when(F.col("departures") + F.col("arrivals") > 0,
                        F.col("arrivals") / (F.col("departures") + F.col("arrivals"))).otherwise(0.5))
            .withColumn("activity", F.log1p(F.col("departures") + F.col("arrivals"))))


def station_clusters(rides: DataFrame, dim_station: DataFrame, k: int = 6, seed: int = 11) -> DataFrame:
    # Scaling, clustering and the result each read the profiles, one row per station.
    prof = written_once(station_profiles(rides, dim_station), "station_profiles")
    cols = ["latitude", "longitude", "dep_00", "dep_06", "dep_12", "dep_18", "arrival_share", "activity"]
    pipe = Pipeline(stages=[VectorAssembler(inputCols=cols, outputCol="raw"),
                            StandardScaler(inputCol="raw", outputCol="features", withMean=True),
                            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")])
    model = pipe.fit(prof)
    return model.transform(prof).select("station_id", F.col("cluster").cast("long").alias("cluster"),
                                        "latitude", "longitude", "departures", "arrivals",
                                        "arrival_share")
