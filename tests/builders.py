"""Small raw tables built row by row for scenario tests.

Every value here is made up for the tests; ids, names and card numbers
only look like real ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from velostar.sources.raw import RAW_COLUMNS, raw_schema

RIDE_DEFAULTS = {
    "user_id": "u1", "rideable_type": "classic_bike", "start_station_id": 1,
    "end_station_id": 2, "weather_id": 1, "payment_id": None, "ended_at": None,
    "ride_length_mins": "10", "distancia_km": "2.500", "segmento_viaje": "corto (5-15 min)",
    "es_ida_vuelta": "no", "codigo_promo": "NINGUNA", "descuento_promo_pct": "0",
    "descuento_promo_usd": "0.0000", "precio_bruto_usd": "3.00", "descuento_plan_usd": "0.0000",
    "descuento_total_usd": "0.0000", "precio_neto_usd": "3.0000", "hora_inicio": "8",
    "hora_fin": "8", "velocidad_kmh": "15.00", "categoria_duracion": "corta",
    "is_trayecto_rentable": "no",
}


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def ride(ride_id: str, started_at: str, loaded_at: str, **kw) -> dict:
    row = {**RIDE_DEFAULTS, "ride_id": ride_id, "started_at": started_at,
           "fecha_inicio": started_at[:10], "loaded_at": ts(loaded_at)}
    row.update(kw)
    return row


def payment(payment_id: str, ride_id: str, fecha_pago: str, loaded_at: str, **kw) -> dict:
    row = {"payment_id": payment_id, "ride_id": ride_id, "payment_method": "paypal",
           "payment_status": "completed", "fecha_pago": fecha_pago, "importe_usd": "3.00",
           "loaded_at": ts(loaded_at)}
    row.update(kw)
    return row


def raw_frame(spark: SparkSession, table: str, rows: list[dict]):
    cols = RAW_COLUMNS[table]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], raw_schema(table))


def write_raw(spark: SparkSession, raw_dir: str, tables: dict[str, list[dict]]) -> str:
    """Write each table's rows as ``<raw_dir>/<table>.parquet``; missing tables are empty."""
    for table in RAW_COLUMNS:
        raw_frame(spark, table, tables.get(table, [])).coalesce(1).write.parquet(
            f"{raw_dir}/{table}.parquet")
    return raw_dir
