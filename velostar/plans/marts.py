"""Gold layer: dimensions and facts of the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame

from velostar.operators.relational import broadcast_if_small
from velostar.plans.staging import STG_PAYMENTS_COLUMNS, STG_RIDES_COLUMNS

DIM_STATION_COLUMNS = [
    "station_id", "station_name", "latitude", "longitude", "zone_id", "zone_name", "quadrant",
]


def dim_bike(stg_bikes: DataFrame) -> DataFrame:
    return stg_bikes.select("bike_type_id", "bike_type_name", "is_electric", "has_dock",
                            "unlock_price_usd", "price_per_min_usd")


def dim_date(stg_dates: DataFrame) -> DataFrame:
    return stg_dates.select("date_id", "year", "month_number", "month_name", "quarter",
                            "weekday_number", "weekday_name", "is_weekend", "hour",
                            "time_slot", "shift", "is_peak_hour")


def dim_weather(stg_weather: DataFrame) -> DataFrame:
    return stg_weather.select("weather_id", "season_year", "temp_category", "avg_temp_c")


def dim_promotion(stg_promotions: DataFrame) -> DataFrame:
    return stg_promotions.select("promo_code", "promo_discount_pct")


def dim_station(stg_stations: DataFrame, stg_zones: DataFrame, small: bool | None = None) -> DataFrame:
    """Stations with zone name and quadrant folded back in from the zone lookup."""
    zones = broadcast_if_small(stg_zones, known_small=small)
    return stg_stations.join(zones, "zone_id", "inner").select(
        *DIM_STATION_COLUMNS)


def fct_rides(stg_rides: DataFrame) -> DataFrame:
    return stg_rides.select(*STG_RIDES_COLUMNS)


def fct_payments(stg_payments: DataFrame) -> DataFrame:
    return stg_payments.select(*STG_PAYMENTS_COLUMNS)
