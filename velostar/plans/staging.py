"""Silver layer: one cleaned, typed, English-named table per raw table.

Each model is a pure function of raw DataFrames.  Labels and keys are
upper-cased, flags become booleans, amounts become decimal(18,2), integers
are rounded from exact text, and text that does not parse fails the job.
Durations, prices and calendar parts arrive precomputed and are passed
through, never recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostar.functions.clean import (
    NO_PROMOTION,
    amount,
    as_date,
    as_double,
    as_timestamp,
    flag,
    integer,
    lower_text,
    mask_card,
    null_if_sentinel,
    upper_text,
)
from velostar.operators.relational import (
    broadcast_if_small,
    distinct_lookup,
    exclude_sentinel,
    latest_snapshot,
    project,
    sequential_key,
)

STG_RIDES_COLUMNS = [
    "ride_id", "user_id", "bike_type_id", "start_station_id", "end_station_id",
    "start_date", "weather_id", "payment_id", "promo_code", "started_at", "ended_at",
    "start_hour", "end_hour", "ride_length_mins", "distance_km", "speed_kmh",
    "trip_segment", "duration_category", "is_round_trip", "is_profitable",
]
STG_PAYMENTS_COLUMNS = [
    "payment_id", "ride_id", "user_id", "payment_method", "payment_status",
    "payment_date", "gross_price_usd", "promo_discount_usd", "plan_discount_usd",
    "total_discount_usd", "net_price_usd",
]
STG_USERS_COLUMNS = [
    "user_id", "membership_id", "customer_name", "customer_email", "customer_age",
    "age_segment", "customer_gender", "registration_city", "customer_country",
    "registration_date", "member_type", "card_last4", "card_type",
]
STG_MEMBERSHIPS_COLUMNS = [
    "membership_id", "user_id", "plan_type", "monthly_price_usd", "discount_pct",
]


def stg_bikes(bikes: DataFrame, scale: int = 2) -> DataFrame:
    return project(bikes, {
        "bike_type_id": upper_text("rideable_type"),
        "bike_type_name": upper_text("nombre_tipo_bici"),
        "is_electric": flag("bici_es_electrica"),
        "has_dock": flag("bici_tiene_muelle"),
        "unlock_price_usd": amount("precio_desbloqueo_usd", scale),
        "price_per_min_usd": amount("precio_por_minuto_usd", scale),
    })


def stg_dates(dates: DataFrame) -> DataFrame:
    return project(dates, {
        "date_id": as_date("fecha"),
        "year": integer("anio"),
        "month_number": integer("mes_numero"),
        "month_name": upper_text("nombre_mes"),
        "quarter": integer("trimestre"),
        "weekday_number": integer("dia_semana_numero"),
        "weekday_name": upper_text("nombre_dia"),
        "is_weekend": flag("es_fin_semana"),
        "hour": integer("hora"),
        "time_slot": upper_text("franja_horaria"),
        "shift": upper_text("turno"),
        "is_peak_hour": flag("es_hora_pico"),
    })


def stg_weather(weather: DataFrame) -> DataFrame:
    return project(weather, {
        "weather_id": integer("weather_id"),
        "season_year": upper_text("estacion_anio"),
        "temp_category": upper_text("categoria_temp"),
        "avg_temp_c": integer("temp_media_c"),
    })


def stg_zones(stations: DataFrame) -> DataFrame:
    """Distinct (zone, quadrant) pairs numbered by name, ties by quadrant, NULLs last.

    A zone listed under two quadrants gets two rows and two ids.  The
    numbering is a single-task window, which is fine because the distinct
    pairs are bounded by the station count.
    """
    pairs = distinct_lookup(stations, {
        "zone_name": upper_text("zona"),
        "quadrant": upper_text("cuadrante"),
    })
    return sequential_key(pairs, "zone_id", [
        F.asc_nulls_last("zone_name"), F.asc_nulls_last("quadrant"),
    ]).select("zone_id", "zone_name", "quadrant")


def stg_stations(stations: DataFrame, zones: DataFrame, small: bool | None = None) -> DataFrame:
    """Stations with their zone text swapped for ``zone_id`` (matched on zone name only)."""
    typed = stations.select(
        integer("station_id").alias("station_id"),
        upper_text("station_name").alias("station_name"),
        as_double("lat").alias("latitude"),
        as_double("lng").alias("longitude"),
        upper_text("zona").alias("zone_name"),
    )
    lookup = broadcast_if_small(zones.select("zone_id", "zone_name"), known_small=small)
    return typed.join(lookup, "zone_name", "inner").select(
        "station_id", "station_name", "latitude", "longitude", "zone_id")


def stg_promotions(rides: DataFrame) -> DataFrame:
    """Distinct (code, percentage) pairs, without the no-promotion sentinel or NULL codes."""
    return distinct_lookup(exclude_sentinel(rides, "codigo_promo", NO_PROMOTION), {
        "promo_code": upper_text("codigo_promo"),
        "promo_discount_pct": integer("descuento_promo_pct"),
    })


def clean_memberships(memberships: DataFrame, scale: int = 2) -> DataFrame:
    """The membership cleaning applied to any set of export rows."""
    return project(memberships, {
        "membership_id": upper_text("membership_id"),
        "user_id": upper_text("user_id"),
        "plan_type": upper_text("tipo_plan"),
        "monthly_price_usd": amount("precio_mensual_usd", scale),
        "discount_pct": integer("descuento_pct"),
    })


def stg_memberships(memberships: DataFrame, scale: int = 2) -> DataFrame:
    """Cleaned rows of the latest membership export, repeats kept."""
    return clean_memberships(latest_snapshot(memberships), scale)


def clean_users(users: DataFrame) -> DataFrame:
    """The rider cleaning applied to any set of export rows; no full card number survives."""
    return project(users, {
        "user_id": upper_text("user_id"),
        "membership_id": upper_text("membership_id"),
        "customer_name": F.col("nombre_cliente"),
        "customer_email": lower_text("email_cliente"),
        "customer_age": integer("edad_cliente"),
        "age_segment": upper_text("segmento_edad"),
        "customer_gender": upper_text("genero_cliente"),
        "registration_city": upper_text("ciudad_registro"),
        "customer_country": upper_text("pais_cliente"),
        "registration_date": as_date("fecha_registro"),
        "member_type": upper_text("member_type"),
        "card_last4": mask_card("numero_tarjeta"),
        "card_type": upper_text("tipo_tarjeta"),
    })


def stg_users(users: DataFrame) -> DataFrame:
    """Cleaned rows of the latest rider export, repeats kept."""
    return clean_users(latest_snapshot(users))


def ride_columns(scale: int = 2) -> dict:
    """The cleaning of one raw rides row, as ``name -> expression``."""
    return {
        "ride_id": upper_text("ride_id"),
        "user_id": upper_text("user_id"),
        "bike_type_id": upper_text("rideable_type"),
        "start_station_id": integer("start_station_id"),
        "end_station_id": integer("end_station_id"),
        "start_date": as_date("fecha_inicio"),
        "weather_id": integer("weather_id"),
        "payment_id": upper_text("payment_id"),
        "promo_code": null_if_sentinel("codigo_promo"),
        "started_at": as_timestamp("started_at"),
        "ended_at": as_timestamp("ended_at"),
        "start_hour": integer("hora_inicio"),
        "end_hour": integer("hora_fin"),
        "ride_length_mins": integer("ride_length_mins"),
        "distance_km": amount("distancia_km", scale),
        "speed_kmh": amount("velocidad_kmh", scale),
        "trip_segment": upper_text("segmento_viaje"),
        "duration_category": upper_text("categoria_duracion"),
        "is_round_trip": flag("es_ida_vuelta"),
        "is_profitable": flag("is_trayecto_rentable"),
    }


def stg_rides(rides: DataFrame, scale: int = 2) -> DataFrame:
    """One cleaned row per raw rides row: no filter, no deduplication."""
    return project(rides, ride_columns(scale))


def stg_rides_with_arrival(rides: DataFrame, scale: int = 2) -> DataFrame:
    """Cleaned rides plus their ``loaded_at``, for loads that replay deliveries."""
    return project(rides, {**ride_columns(scale), "loaded_at": F.col("loaded_at")})


def clean_payments(payments: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The payment's own columns, cleaned, plus any raw columns in ``keep``."""
    return payments.select(
        upper_text("payment_id").alias("payment_id"),
        upper_text("ride_id").alias("ride_id"),
        upper_text("payment_method").alias("payment_method"),
        upper_text("payment_status").alias("payment_status"),
        as_date("fecha_pago").alias("payment_date"),
        *keep,
    )


def ride_prices(rides: DataFrame, scale: int = 2, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per raw ride row: its upper-cased id, rider, the five rounded price parts
    and any raw columns in ``keep``."""
    return rides.select(
        upper_text("ride_id").alias("ride_key"),
        upper_text("user_id").alias("user_id"),
        amount("precio_bruto_usd", scale).alias("gross_price_usd"),
        amount("descuento_promo_usd", scale).alias("promo_discount_usd"),
        amount("descuento_plan_usd", scale).alias("plan_discount_usd"),
        amount("descuento_total_usd", scale).alias("total_discount_usd"),
        amount("precio_neto_usd", scale).alias("net_price_usd"),
        *keep,
    )


def stg_payments(payments: DataFrame, rides: DataFrame, scale: int = 2) -> DataFrame:
    """Payments paired with every raw ride of the same upper-cased ride id.

    A payment without a ride drops out; one matching k ride rows gives k
    rows.  Amounts come from the ride, whatever the payment status.  Both
    sides are large, so this is a shuffle join on the ride key; adaptive
    execution splits a hot key.
    """
    pay = clean_payments(payments)
    prices = ride_prices(rides, scale)
    return pay.join(prices, pay["ride_id"] == prices["ride_key"], "inner").select(
        *STG_PAYMENTS_COLUMNS)
