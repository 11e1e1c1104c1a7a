"""Predictive jobs: ride duration, member churn, payment failure, station demand and station groups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.jobs.models import star
from velostar.plans import learning


def ride_duration_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Predicted against actual ride length for the latest 20% of rides."""
    s = star(spark, raw_dir)
    return learning.ride_duration_predictions(s.rides, s.dim_weather, s.fits("weather"))


def member_churn_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Churn probability of each rider of the second-to-last export, with the outcome."""
    s = star(spark, raw_dir)
    return learning.churn_predictions(s.raw.users, s.rides, s.raw.memberships)


def payment_failure_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Failure probability of the latest 20% of payment attempts, with the outcome."""
    s = star(spark, raw_dir)
    return learning.payment_failure_predictions(s.raw.payments, s.rides, s.stg_users)


def station_demand_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Hourly ride starts per station for the seven days after the last ride date."""
    s = star(spark, raw_dir)
    last = s.rides.agg(F.max("start_date")).first()[0]
    return learning.demand_forecast(s.rides, s.dim_date, last + dt.timedelta(days=1))


def station_clustering(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star(spark, raw_dir)
    return learning.station_clusters(s.rides, s.dim_station)
