"""The data checks the project declares for each layer.

Bronze checks run on the raw tables (riders and memberships restricted to
their latest export), silver checks on the ten staging tables and gold
checks on the dimensions and facts.  Every check is an error except the
two date relationships, which only warn: rides dated after the calendar
are expected.
"""

from __future__ import annotations

from velostar.operators.quality import (
    Check,
    accepted_values,
    not_null,
    relationship,
    unique,
)
from velostar.plans.marts import DIM_STATION_COLUMNS
from velostar.plans.staging import (
    STG_MEMBERSHIPS_COLUMNS,
    STG_PAYMENTS_COLUMNS,
    STG_RIDES_COLUMNS,
    STG_USERS_COLUMNS,
)

# Accepted values, exactly as the source files and staging tables spell them.
YES_NO = ("sí", "no")
QUARTERS = ("1", "2", "3", "4")
RAW_PAYMENT_METHODS = ("credit_card", "debit_card", "paypal", "apple_pay", "google_pay", "wallet_app")
RAW_PAYMENT_STATUSES = ("completed", "pending", "failed")
RAW_TRIP_SEGMENTS = ("micro (<5 min)", "corto (5-15 min)", "medio (15-30 min)",
                     "largo (30-60 min)", "muy largo (>60 min)")
RAW_MEMBER_TYPES = ("member", "casual")
PAYMENT_METHODS = ("CREDIT_CARD", "DEBIT_CARD", "PAYPAL", "APPLE_PAY", "GOOGLE_PAY", "WALLET_APP")
PAYMENT_STATUSES = ("COMPLETED", "PENDING", "FAILED")
PLAN_TYPES = ("BASIC", "PRO", "PREMIUM")
MEMBER_TYPES = ("MEMBER", "CASUAL")

STG_BIKES_COLUMNS = ["bike_type_id", "bike_type_name", "is_electric", "has_dock",
                     "unlock_price_usd", "price_per_min_usd"]
STG_WEATHER_COLUMNS = ["weather_id", "season_year", "temp_category", "avg_temp_c"]
STG_DATES_COLUMNS = ["date_id", "year", "month_number", "month_name", "quarter",
                     "weekday_number", "weekday_name", "is_weekend", "hour", "time_slot",
                     "shift", "is_peak_hour"]
STG_ZONES_COLUMNS = ["zone_id", "zone_name", "quadrant"]
STG_STATIONS_COLUMNS = ["station_id", "station_name", "latitude", "longitude", "zone_id"]
STG_PROMOTIONS_COLUMNS = ["promo_code", "promo_discount_pct"]


def _but(columns: list[str], *skip: str) -> list[str]:
    return [c for c in columns if c not in skip]


def bronze_checks() -> list[Check]:
    return [
        *not_null("bikes", "rideable_type", "nombre_tipo_bici", "bici_es_electrica",
                  "bici_tiene_muelle", "precio_desbloqueo_usd", "precio_por_minuto_usd"),
        *unique("bikes", "rideable_type"),
        *accepted_values("bikes", "bici_es_electrica", YES_NO),
        *accepted_values("bikes", "bici_tiene_muelle", YES_NO),

        *not_null("dates", "fecha", "anio", "mes_numero", "nombre_mes", "trimestre",
                  "dia_semana_numero", "nombre_dia", "es_fin_semana", "hora",
                  "franja_horaria", "turno", "es_hora_pico"),
        *unique("dates", "fecha"),
        *accepted_values("dates", "trimestre", QUARTERS),
        *accepted_values("dates", "es_fin_semana", YES_NO),
        *accepted_values("dates", "es_hora_pico", YES_NO),

        *not_null("memberships", "membership_id", "user_id", "tipo_plan",
                  "precio_mensual_usd", "descuento_pct"),
        *unique("memberships", "membership_id"),
        *relationship("memberships", "user_id", "users", "user_id"),

        *not_null("payments", "payment_id", "ride_id", "payment_method", "payment_status",
                  "fecha_pago", "importe_usd"),
        *unique("payments", "payment_id"),
        *relationship("payments", "ride_id", "rides", "ride_id"),
        *accepted_values("payments", "payment_method", RAW_PAYMENT_METHODS),
        *accepted_values("payments", "payment_status", RAW_PAYMENT_STATUSES),

        *not_null("rides", "ride_id", "user_id", "rideable_type", "start_station_id",
                  "end_station_id", "fecha_inicio", "weather_id", "payment_id", "started_at",
                  "ended_at", "ride_length_mins", "distancia_km", "segmento_viaje",
                  "es_ida_vuelta", "codigo_promo", "descuento_promo_pct",
                  "descuento_promo_usd", "precio_bruto_usd", "descuento_plan_usd",
                  "descuento_total_usd", "precio_neto_usd"),
        *unique("rides", "ride_id"),
        *relationship("rides", "user_id", "users", "user_id"),
        *relationship("rides", "rideable_type", "bikes", "rideable_type"),
        *accepted_values("rides", "segmento_viaje", RAW_TRIP_SEGMENTS),
        *accepted_values("rides", "es_ida_vuelta", YES_NO),

        *not_null("stations", "station_id", "station_name", "lat", "lng", "barrio",
                  "cuadrante", "zona"),
        *unique("stations", "station_id"),

        *not_null("users", "user_id", "nombre_cliente", "email_cliente", "edad_cliente",
                  "genero_cliente", "ciudad_registro", "pais_cliente", "fecha_registro",
                  "member_type", "numero_tarjeta", "tipo_tarjeta"),
        *unique("users", "user_id", "email_cliente"),
        *relationship("users", "membership_id", "memberships", "membership_id"),
        *accepted_values("users", "member_type", RAW_MEMBER_TYPES),

        *not_null("weather", "weather_id", "estacion_anio", "categoria_temp", "temp_media_c"),
        *unique("weather", "weather_id"),
    ]


def silver_checks() -> list[Check]:
    return [
        *not_null("stg_bikes", *STG_BIKES_COLUMNS),
        *unique("stg_bikes", "bike_type_id"),
        *not_null("stg_weather", *STG_WEATHER_COLUMNS),
        *unique("stg_weather", "weather_id"),
        *not_null("stg_dates", *STG_DATES_COLUMNS),
        *unique("stg_dates", "date_id"),
        *accepted_values("stg_dates", "quarter", QUARTERS),
        *not_null("stg_zones", *STG_ZONES_COLUMNS),
        *unique("stg_zones", "zone_id", "zone_name"),
        *not_null("stg_stations", *STG_STATIONS_COLUMNS),
        *unique("stg_stations", "station_id"),
        *relationship("stg_stations", "zone_id", "stg_zones", "zone_id"),
        *not_null("stg_promotions", *STG_PROMOTIONS_COLUMNS),
        *unique("stg_promotions", "promo_code"),
        *not_null("stg_memberships", *_but(STG_MEMBERSHIPS_COLUMNS, "membership_id")),
        *accepted_values("stg_memberships", "plan_type", PLAN_TYPES),
        *relationship("stg_memberships", "user_id", "stg_users", "user_id"),
        *not_null("stg_users", *_but(STG_USERS_COLUMNS, "membership_id")),
        *unique("stg_users", "user_id", "customer_email"),
        *accepted_values("stg_users", "member_type", MEMBER_TYPES),
        *relationship("stg_users", "membership_id", "stg_memberships", "membership_id"),
        *not_null("stg_payments", *STG_PAYMENTS_COLUMNS),
        *unique("stg_payments", "payment_id"),
        *accepted_values("stg_payments", "payment_method", PAYMENT_METHODS),
        *accepted_values("stg_payments", "payment_status", PAYMENT_STATUSES),
        *relationship("stg_payments", "ride_id", "stg_rides", "ride_id"),
        *relationship("stg_payments", "user_id", "stg_users", "user_id"),
        *not_null("stg_rides", *_but(STG_RIDES_COLUMNS, "promo_code")),
        *unique("stg_rides", "ride_id"),
        *relationship("stg_rides", "user_id", "stg_users", "user_id"),
        *relationship("stg_rides", "bike_type_id", "stg_bikes", "bike_type_id"),
        *relationship("stg_rides", "start_station_id", "stg_stations", "station_id"),
        *relationship("stg_rides", "end_station_id", "stg_stations", "station_id"),
        *relationship("stg_rides", "start_date", "stg_dates", "date_id", severity="warn"),
        *relationship("stg_rides", "weather_id", "stg_weather", "weather_id"),
        *relationship("stg_rides", "payment_id", "stg_payments", "payment_id"),
        *relationship("stg_rides", "promo_code", "stg_promotions", "promo_code"),
    ]


def gold_checks() -> list[Check]:
    return [
        *not_null("dim_bike", *STG_BIKES_COLUMNS),
        *unique("dim_bike", "bike_type_id"),
        *not_null("dim_weather", *STG_WEATHER_COLUMNS),
        *unique("dim_weather", "weather_id"),
        *not_null("dim_date", *STG_DATES_COLUMNS),
        *unique("dim_date", "date_id"),
        *accepted_values("dim_date", "quarter", QUARTERS),
        *not_null("dim_station", *DIM_STATION_COLUMNS),
        *unique("dim_station", "station_id"),
        *not_null("dim_promotion", *STG_PROMOTIONS_COLUMNS),
        *unique("dim_promotion", "promo_code"),
        *not_null("fct_rides", *_but(STG_RIDES_COLUMNS, "promo_code")),
        *unique("fct_rides", "ride_id"),
        *relationship("fct_rides", "user_id", "stg_users", "user_id"),
        *relationship("fct_rides", "bike_type_id", "dim_bike", "bike_type_id"),
        *relationship("fct_rides", "start_station_id", "dim_station", "station_id"),
        *relationship("fct_rides", "end_station_id", "dim_station", "station_id"),
        *relationship("fct_rides", "start_date", "dim_date", "date_id", severity="warn"),
        *relationship("fct_rides", "weather_id", "dim_weather", "weather_id"),
        *relationship("fct_rides", "payment_id", "fct_payments", "payment_id"),
        *relationship("fct_rides", "promo_code", "dim_promotion", "promo_code"),
        *not_null("fct_payments", *STG_PAYMENTS_COLUMNS),
        *unique("fct_payments", "payment_id"),
        *accepted_values("fct_payments", "payment_method", PAYMENT_METHODS),
        *accepted_values("fct_payments", "payment_status", PAYMENT_STATUSES),
        *relationship("fct_payments", "ride_id", "fct_rides", "ride_id"),
        *relationship("fct_payments", "user_id", "stg_users", "user_id"),
    ]
