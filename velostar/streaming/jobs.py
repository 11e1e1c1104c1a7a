"""Streaming jobs over the ride and payment deliveries.

Each job streams a raw table's files, keeps the first arrival of every
ride or payment id (case ignored), and reports from the deduplicated
stream.  Checkpoints and the first-arrival logs live under the session's
shared folder; rerunning a job on the same folders resumes from its
checkpoint and adds nothing twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.functions.clean import amount, as_date, hour_start, micros_between, upper_text
from velostar.plans.staging import STG_RIDES_COLUMNS, ride_columns
from velostar.session import work_dir
from velostar.sources.raw import raw_glob, raw_schema
from velostar.sources.tables import CommittedTable
from velostar.streaming.arrivals import (
    ARRIVAL,
    current_first_arrivals,
    keyed_arrivals,
    read_deliveries,
    run_until_caught_up,
)

# A ride whose first delivery came more than this many hours after it started is late.
LATE_AFTER_HOURS = 36
PAYMENT_FIELDS = ["payment_id", "payment_status", "payment_date", "amount_usd"]


@dataclass
class StreamFolders:
    """Checkpoint and first-arrival log of one streaming job."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def log(self, spark: SparkSession) -> CommittedTable:
        return CommittedTable(spark, f"{self.root}/first_arrivals")


def dedup_rides(spark: SparkSession, source: str, folders: StreamFolders,
                files_per_trigger: int | None = None) -> DataFrame:
    """Stream ride deliveries from ``source`` and return the first arrival per ride id."""
    stream = read_deliveries(spark, source, raw_schema("rides"), files_per_trigger)
    cleaned = ride_columns()
    arrivals = keyed_arrivals(stream, cleaned["ride_id"], F.col("loaded_at"), cleaned)
    log = folders.log(spark)
    run_until_caught_up(arrivals, log, folders.checkpoint)
    return current_first_arrivals(log.read(), STG_RIDES_COLUMNS)


def dedup_payments(spark: SparkSession, source: str, folders: StreamFolders,
                   files_per_trigger: int | None = None) -> DataFrame:
    """Stream payment deliveries from ``source`` and return the first arrival per payment id."""
    stream = read_deliveries(spark, source, raw_schema("payments"), files_per_trigger)
    values = {
        "payment_id": upper_text("payment_id"),
        "payment_status": upper_text("payment_status"),
        "payment_date": as_date("fecha_pago"),
        "amount_usd": amount("importe_usd"),
    }
    arrivals = keyed_arrivals(stream, values["payment_id"], F.col("loaded_at"), values)
    log = folders.log(spark)
    run_until_caught_up(arrivals, log, folders.checkpoint)
    return current_first_arrivals(log.read(), PAYMENT_FIELDS)


def station_hourly_counts(rides: DataFrame) -> DataFrame:
    """Ride starts per station in hourly tumbling windows of event time."""
    return (rides.where(F.col("started_at").isNotNull() & F.col("start_station_id").isNotNull())
            .groupBy(hour_start("started_at").alias("window_start"),
                     "start_station_id")
            .agg(F.count(F.lit(1)).alias("rides")))


def late_ride_flags(rides: DataFrame, late_after_hours: float = LATE_AFTER_HOURS) -> DataFrame:
    # Wall-clock difference of two timestamp_ntz values, whatever the session time zone.
    micros = micros_between("started_at", ARRIVAL)
    hours = (micros / F.lit(3_600_000_000.0)).alias("lateness_hours")
    return rides.select("ride_id", "started_at", ARRIVAL, hours).withColumn(
        "is_late", F.col("lateness_hours") > F.lit(float(late_after_hours)))


def daily_payment_totals(payments: DataFrame) -> DataFrame:
    return (payments.where(F.col("payment_status") == "COMPLETED")
            .groupBy("payment_date")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.sum("amount_usd").cast("decimal(28,2)").alias("amount_usd")))


def stream_rides_dedup(spark: SparkSession, raw_dir: str) -> DataFrame:
    folders = StreamFolders(work_dir(spark, "stream_rides"))
    return dedup_rides(spark, raw_glob(raw_dir, "rides"), folders)


def stream_station_hourly_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return station_hourly_counts(stream_rides_dedup(spark, raw_dir))


def stream_late_ride_flags(spark: SparkSession, raw_dir: str) -> DataFrame:
    return late_ride_flags(stream_rides_dedup(spark, raw_dir))


def stream_daily_payment_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    folders = StreamFolders(work_dir(spark, "stream_payments"))
    return daily_payment_totals(dedup_payments(spark, raw_glob(raw_dir, "payments"), folders))


# The same results stated as SQL over the raw tables, for checking on another
# engine: the first arrival of each id, and of those that tie the greatest row.
_GREATEST = ", ".join(f"{c} DESC NULLS LAST" for c in STG_RIDES_COLUMNS)
_FIRST_RIDES = f"""
WITH r AS (SELECT upper(ride_id) AS ride_id, upper(user_id) AS user_id,
       upper(rideable_type) AS bike_type_id,
       CAST(start_station_id AS BIGINT) AS start_station_id,
       CAST(end_station_id AS BIGINT) AS end_station_id,
       CAST(fecha_inicio AS DATE) AS start_date, CAST(weather_id AS BIGINT) AS weather_id,
       upper(payment_id) AS payment_id, nullif(upper(codigo_promo), 'NINGUNA') AS promo_code,
       CAST(started_at AS TIMESTAMP) AS started_at, CAST(ended_at AS TIMESTAMP) AS ended_at,
       CAST(CAST(hora_inicio AS DECIMAL(38,0)) AS BIGINT) AS start_hour,
       CAST(CAST(hora_fin AS DECIMAL(38,0)) AS BIGINT) AS end_hour,
       CAST(CAST(ride_length_mins AS DECIMAL(38,0)) AS BIGINT) AS ride_length_mins,
       CAST(distancia_km AS DECIMAL(18,2)) AS distance_km,
       CAST(velocidad_kmh AS DECIMAL(18,2)) AS speed_kmh,
       upper(segmento_viaje) AS trip_segment, upper(categoria_duracion) AS duration_category,
       coalesce(lower(es_ida_vuelta) = 'sí', false) AS is_round_trip,
       coalesce(lower(is_trayecto_rentable) = 'sí', false) AS is_profitable,
       loaded_at AS first_loaded_at FROM rides)
SELECT * FROM r
QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY first_loaded_at, {_GREATEST}) = 1
"""

STREAM_RIDES_DEDUP_SQL = _FIRST_RIDES

STREAM_STATION_HOURLY_COUNTS_SQL = f"""
SELECT date_trunc('hour', started_at) AS window_start, start_station_id, count(*) AS rides
FROM ({_FIRST_RIDES}) WHERE started_at IS NOT NULL AND start_station_id IS NOT NULL
GROUP BY ALL
"""

STREAM_LATE_RIDE_FLAGS_SQL = f"""
SELECT ride_id, started_at, first_loaded_at,
       (epoch_us(first_loaded_at) - epoch_us(started_at)) / 3600000000.0 AS lateness_hours,
       (epoch_us(first_loaded_at) - epoch_us(started_at)) / 3600000000.0 > 36 AS is_late
FROM ({_FIRST_RIDES})
"""

STREAM_DAILY_PAYMENT_TOTALS_SQL = """
WITH p AS (SELECT upper(payment_id) AS payment_id, upper(payment_status) AS payment_status,
                  CAST(fecha_pago AS DATE) AS payment_date,
                  CAST(importe_usd AS DECIMAL(18,2)) AS amount_usd, loaded_at FROM payments),
f AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY payment_id
      ORDER BY loaded_at, payment_status DESC NULLS LAST, payment_date DESC NULLS LAST, amount_usd DESC NULLS LAST) = 1)
SELECT payment_date, count(*) AS payments, CAST(sum(amount_usd) AS DECIMAL(28,2)) AS amount_usd
FROM f WHERE payment_status = 'COMPLETED' GROUP BY payment_date
"""
