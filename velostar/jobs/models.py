"""Jobs that build and publish the silver and gold models (full build)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velostar.plans.star import StarSchema
from velostar.session import work_dir
from velostar.sources.raw import RawTables
from velostar.sources.tables import CommittedTable, publish_table


def star(spark: SparkSession, raw_dir: str) -> StarSchema:
    return StarSchema(RawTables(spark, raw_dir))


def stg_bikes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star(spark, raw_dir).stg_bikes


def stg_dates(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star(spark, raw_dir).stg_dates


def stg_weather(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star(spark, raw_dir).stg_weather


def stg_zones(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star(spark, raw_dir).stg_zones


def stg_stations(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star(spark, raw_dir).stg_stations


def stg_promotions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star(spark, raw_dir).stg_promotions


def stg_memberships(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Latest membership export, cleaned and written as a table replaced in full."""
    return publish_table(spark, star(spark, raw_dir).stg_memberships,
                         work_dir(spark, "stg_memberships"))


def stg_users(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Latest rider export, cleaned (card numbers masked) and written replaced in full."""
    return publish_table(spark, star(spark, raw_dir).stg_users, work_dir(spark, "stg_users"))


def stg_rides(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star(spark, raw_dir).stg_rides


def stg_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star(spark, raw_dir).stg_payments


def dim_bike(spark: SparkSession, raw_dir: str) -> DataFrame:
    return publish_table(spark, star(spark, raw_dir).dim_bike, work_dir(spark, "dim_bike"))


def dim_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    return publish_table(spark, star(spark, raw_dir).dim_date, work_dir(spark, "dim_date"))


def dim_weather(spark: SparkSession, raw_dir: str) -> DataFrame:
    return publish_table(spark, star(spark, raw_dir).dim_weather, work_dir(spark, "dim_weather"))


def dim_promotion(spark: SparkSession, raw_dir: str) -> DataFrame:
    return publish_table(spark, star(spark, raw_dir).dim_promotion,
                         work_dir(spark, "dim_promotion"))


def dim_station(spark: SparkSession, raw_dir: str) -> DataFrame:
    return publish_table(spark, star(spark, raw_dir).dim_station, work_dir(spark, "dim_station"))


def _first_load(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    table = CommittedTable(spark, work_dir(spark, job))
    table.append(df)
    return table.read()


def fct_rides(spark: SparkSession, raw_dir: str) -> DataFrame:
    """First load of the ride fact: every staging ride row appended to an empty fact."""
    return _first_load(spark, star(spark, raw_dir).fct_rides, "fct_rides")


def fct_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """First load of the payment fact: every staging payment row appended to an empty fact."""
    return _first_load(spark, star(spark, raw_dir).fct_payments, "fct_payments")


# Each model of the full build stated as SQL over the raw tables, for checking
# on another engine.
STG_BIKES_SQL = """
SELECT upper(rideable_type) AS bike_type_id,
       upper(nombre_tipo_bici) AS bike_type_name,
       coalesce(lower(bici_es_electrica) = 'sí', false) AS is_electric,
       coalesce(lower(bici_tiene_muelle) = 'sí', false) AS has_dock,
       CAST(precio_desbloqueo_usd AS DECIMAL(18,2)) AS unlock_price_usd,
       CAST(precio_por_minuto_usd AS DECIMAL(18,2)) AS price_per_min_usd
FROM bikes
"""

STG_DATES_SQL = """
SELECT CAST(fecha AS DATE) AS date_id,
       CAST(CAST(anio AS DECIMAL(38,0)) AS BIGINT) AS year,
       CAST(CAST(mes_numero AS DECIMAL(38,0)) AS BIGINT) AS month_number,
       upper(nombre_mes) AS month_name,
       CAST(CAST(trimestre AS DECIMAL(38,0)) AS BIGINT) AS quarter,
       CAST(CAST(dia_semana_numero AS DECIMAL(38,0)) AS BIGINT) AS weekday_number,
       upper(nombre_dia) AS weekday_name,
       coalesce(lower(es_fin_semana) = 'sí', false) AS is_weekend,
       CAST(CAST(hora AS DECIMAL(38,0)) AS BIGINT) AS hour,
       upper(franja_horaria) AS time_slot,
       upper(turno) AS shift,
       coalesce(lower(es_hora_pico) = 'sí', false) AS is_peak_hour
FROM dates
"""

STG_WEATHER_SQL = """
SELECT CAST(weather_id AS BIGINT) AS weather_id,
       upper(estacion_anio) AS season_year,
       upper(categoria_temp) AS temp_category,
       CAST(CAST(temp_media_c AS DECIMAL(38,0)) AS BIGINT) AS avg_temp_c
FROM weather
"""

STG_ZONES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY zone_name ASC NULLS LAST, quadrant ASC NULLS LAST) AS BIGINT)
         AS zone_id, zone_name, quadrant
FROM (SELECT DISTINCT upper(zona) AS zone_name, upper(cuadrante) AS quadrant FROM stations) z
"""

STG_STATIONS_SQL = f"""
SELECT CAST(s.station_id AS BIGINT) AS station_id,
       upper(s.station_name) AS station_name,
       CAST(s.lat AS DOUBLE) AS latitude,
       CAST(s.lng AS DOUBLE) AS longitude,
       z.zone_id
FROM stations s JOIN ({STG_ZONES_SQL}) z ON upper(s.zona) = z.zone_name
"""

STG_PROMOTIONS_SQL = """
SELECT DISTINCT upper(codigo_promo) AS promo_code,
       CAST(CAST(descuento_promo_pct AS DECIMAL(38,0)) AS BIGINT) AS promo_discount_pct
FROM rides WHERE upper(codigo_promo) <> 'NINGUNA'
"""

STG_MEMBERSHIPS_SQL = """
SELECT upper(membership_id) AS membership_id, upper(user_id) AS user_id,
       upper(tipo_plan) AS plan_type,
       CAST(precio_mensual_usd AS DECIMAL(18,2)) AS monthly_price_usd,
       CAST(CAST(descuento_pct AS DECIMAL(38,0)) AS BIGINT) AS discount_pct
FROM memberships WHERE extracted_at = (SELECT max(extracted_at) FROM memberships)
"""

STG_USERS_SQL = """
SELECT upper(user_id) AS user_id, upper(membership_id) AS membership_id,
       nombre_cliente AS customer_name, lower(email_cliente) AS customer_email,
       CAST(CAST(edad_cliente AS DECIMAL(38,0)) AS BIGINT) AS customer_age,
       upper(segmento_edad) AS age_segment, upper(genero_cliente) AS customer_gender,
       upper(ciudad_registro) AS registration_city, upper(pais_cliente) AS customer_country,
       CAST(fecha_registro AS DATE) AS registration_date, upper(member_type) AS member_type,
       right(replace(numero_tarjeta, '-', ''), 4) AS card_last4, upper(tipo_tarjeta) AS card_type
FROM users WHERE extracted_at = (SELECT max(extracted_at) FROM users)
"""

STG_RIDES_SQL = """
SELECT upper(ride_id) AS ride_id, upper(user_id) AS user_id,
       upper(rideable_type) AS bike_type_id,
       CAST(start_station_id AS BIGINT) AS start_station_id,
       CAST(end_station_id AS BIGINT) AS end_station_id,
       CAST(fecha_inicio AS DATE) AS start_date,
       CAST(weather_id AS BIGINT) AS weather_id,
       upper(payment_id) AS payment_id,
       nullif(upper(codigo_promo), 'NINGUNA') AS promo_code,
       CAST(started_at AS TIMESTAMP) AS started_at,
       CAST(ended_at AS TIMESTAMP) AS ended_at,
       CAST(CAST(hora_inicio AS DECIMAL(38,0)) AS BIGINT) AS start_hour,
       CAST(CAST(hora_fin AS DECIMAL(38,0)) AS BIGINT) AS end_hour,
       CAST(CAST(ride_length_mins AS DECIMAL(38,0)) AS BIGINT) AS ride_length_mins,
       CAST(distancia_km AS DECIMAL(18,2)) AS distance_km,
       CAST(velocidad_kmh AS DECIMAL(18,2)) AS speed_kmh,
       upper(segmento_viaje) AS trip_segment,
       upper(categoria_duracion) AS duration_category,
       coalesce(lower(es_ida_vuelta) = 'sí', false) AS is_round_trip,
       coalesce(lower(is_trayecto_rentable) = 'sí', false) AS is_profitable
FROM rides
"""

STG_PAYMENTS_SQL = """
SELECT upper(p.payment_id) AS payment_id, upper(p.ride_id) AS ride_id,
       upper(r.user_id) AS user_id, upper(p.payment_method) AS payment_method,
       upper(p.payment_status) AS payment_status, CAST(p.fecha_pago AS DATE) AS payment_date,
       CAST(r.precio_bruto_usd AS DECIMAL(18,2)) AS gross_price_usd,
       CAST(r.descuento_promo_usd AS DECIMAL(18,2)) AS promo_discount_usd,
       CAST(r.descuento_plan_usd AS DECIMAL(18,2)) AS plan_discount_usd,
       CAST(r.descuento_total_usd AS DECIMAL(18,2)) AS total_discount_usd,
       CAST(r.precio_neto_usd AS DECIMAL(18,2)) AS net_price_usd
FROM payments p JOIN rides r ON upper(p.ride_id) = upper(r.ride_id)
"""

DIM_STATION_SQL = f"""
SELECT s.station_id, s.station_name, s.latitude, s.longitude, s.zone_id, z.zone_name, z.quadrant
FROM ({STG_STATIONS_SQL}) s JOIN ({STG_ZONES_SQL}) z ON s.zone_id = z.zone_id
"""

# Dimensions and facts of a full build hold exactly their staging rows.
DIM_BIKE_SQL = STG_BIKES_SQL
DIM_DATE_SQL = STG_DATES_SQL
DIM_WEATHER_SQL = STG_WEATHER_SQL
DIM_PROMOTION_SQL = STG_PROMOTIONS_SQL
FCT_RIDES_SQL = STG_RIDES_SQL
FCT_PAYMENTS_SQL = STG_PAYMENTS_SQL

# Shared CTEs for reports: distinct fact rows and completed payments.
STAR_CTES = f"""
fct_rides AS ({STG_RIDES_SQL}),
fct_payments AS ({STG_PAYMENTS_SQL}),
rides_d AS (SELECT DISTINCT * FROM fct_rides),
payments_d AS (SELECT DISTINCT * FROM fct_payments),
paid AS (SELECT DISTINCT * FROM fct_payments WHERE payment_status = 'COMPLETED'),
dim_station AS ({DIM_STATION_SQL}),
dim_date AS ({STG_DATES_SQL}),
dim_weather AS ({STG_WEATHER_SQL}),
stg_users AS ({STG_USERS_SQL})
"""
