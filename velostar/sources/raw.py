"""The eight raw (bronze) tables of the bike-share service.

Raw tables hold the source files as delivered: integer ids are bigint, every
other value is unparsed text, and landing adds ``loaded_at`` (rides,
payments) or ``extracted_at`` (users, memberships).  Readers select the
declared columns by name, so a missing column fails fast and Parquet reads
only what a job projects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Column names of each raw table, in file order.  Integer ids are bigint and
# the arrival stamps are timestamps; all other columns are text.
RAW_COLUMNS: dict[str, list[str]] = {
    "rides": [
        "ride_id", "user_id", "rideable_type", "start_station_id", "end_station_id",
        "fecha_inicio", "weather_id", "payment_id", "started_at", "ended_at",
        "ride_length_mins", "distancia_km", "segmento_viaje", "es_ida_vuelta",
        "codigo_promo", "descuento_promo_pct", "descuento_promo_usd", "precio_bruto_usd",
        "descuento_plan_usd", "descuento_total_usd", "precio_neto_usd", "hora_inicio",
        "hora_fin", "velocidad_kmh", "categoria_duracion", "is_trayecto_rentable",
        "loaded_at",
    ],
    "payments": [
        "payment_id", "ride_id", "payment_method", "payment_status", "fecha_pago",
        "importe_usd", "loaded_at",
    ],
    "users": [
        "user_id", "membership_id", "nombre_cliente", "email_cliente", "edad_cliente",
        "genero_cliente", "ciudad_registro", "pais_cliente", "fecha_registro",
        "member_type", "numero_tarjeta", "tipo_tarjeta", "segmento_edad", "extracted_at",
    ],
    "memberships": [
        "membership_id", "user_id", "tipo_plan", "precio_mensual_usd", "descuento_pct",
        "extracted_at",
    ],
    "stations": ["station_id", "station_name", "lat", "lng", "barrio", "cuadrante", "zona"],
    "dates": [
        "fecha", "anio", "mes_numero", "nombre_mes", "trimestre", "dia_semana_numero",
        "nombre_dia", "es_fin_semana", "hora", "franja_horaria", "turno", "es_hora_pico",
    ],
    "weather": ["weather_id", "estacion_anio", "categoria_temp", "temp_media_c"],
    "bikes": [
        "rideable_type", "nombre_tipo_bici", "bici_es_electrica", "bici_tiene_muelle",
        "precio_desbloqueo_usd", "precio_por_minuto_usd",
    ],
}

RAW_TABLES = tuple(RAW_COLUMNS)

# Columns that arrive as integers rather than text.
_BIGINT_COLUMNS = {"start_station_id", "end_station_id", "weather_id", "station_id"}
# The arrival stamp landing adds to each table, if any.
ARRIVAL_COLUMN = {
    "rides": "loaded_at",
    "payments": "loaded_at",
    "users": "extracted_at",
    "memberships": "extracted_at",
}


def raw_schema(name: str, with_arrival: bool = True) -> StructType:
    """The raw schema of one table; ``with_arrival=False`` gives the file's own columns."""
    fields = []
    for column in RAW_COLUMNS[name]:
        if column == ARRIVAL_COLUMN.get(name):
            if with_arrival:
                fields.append(StructField(column, TimestampNTZType()))
        elif column in _BIGINT_COLUMNS:
            fields.append(StructField(column, LongType()))
        else:
            fields.append(StructField(column, StringType()))
    return StructType(fields)


def raw_path(raw_dir: str, name: str) -> str:
    return f"{raw_dir.rstrip('/')}/{name}.parquet"


def raw_glob(raw_dir: str, name: str) -> str:
    """A glob matching one raw table's file or folder, for sources that need a pattern."""
    return f"{raw_dir.rstrip('/')}/{name}.parque[t]"


def read_raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``<raw_dir>/<name>.parquet`` with its declared schema.

    Giving the schema skips schema inference (a footer read per file) and
    fails fast when a file's column types drift.
    """
    return spark.read.schema(raw_schema(name)).parquet(raw_path(raw_dir, name))


class RawTables:
    """The eight raw tables under one folder, each read once per instance."""

    def __init__(self, spark: SparkSession, raw_dir: str):
        self.spark = spark
        self.raw_dir = raw_dir
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_COLUMNS:
            return self.table(name)
        raise AttributeError(name)

    def replaced(self, **frames: DataFrame) -> RawTables:
        """The same tables with some of them given as DataFrames."""
        other = RawTables(self.spark, self.raw_dir)
        other._frames = {**self._frames, **frames}
        return other

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_raw(self.spark, self.raw_dir, name)
        return self._frames[name]
