"""Delivered CSV files land unchanged and build the same tables as the rows they came from."""

from __future__ import annotations

from pyspark.sql import functions as F

from velostar.jobs.refresh import control_totals
from velostar.sources.landing import LandedTables, land_backlog, land_delivery


def test_values_survive_landing_and_a_repeated_backlog_adds_nothing(spark, tmp_path):
    # Made-up riders with the characters that CSV files tend to lose.
    header = "user_id,membership_id,nombre_cliente,email_cliente,edad_cliente,genero_cliente,ciudad_registro," \
             "pais_cliente,fecha_registro,member_type,numero_tarjeta,tipo_tarjeta,segmento_edad\n"
    for stamp, row in (("2024-01-01 00:00:00", 'u1,,"Ana ""Nita""\nRuiz", a@x.org ,30,"",,,,,"1\\",,\n'),
                       ("2024-04-01 00:00:00", "u1,m1,Ana,,31,f,,,,,,,\n")):
        folder = tmp_path / "files" / f"arrived_at={stamp.replace(':', '%3A')}"
        folder.mkdir(parents=True)
        (folder / "part.csv").write_text(header + row, encoding="utf-8")
    for _ in range(2):
        land_backlog(spark, str(tmp_path / "files"), "users", str(tmp_path / "raw" / "users"))
    first, second = LandedTables(spark, str(tmp_path / "raw")).users.orderBy("extracted_at").collect()
    assert (first.nombre_cliente, first.email_cliente, first.numero_tarjeta) == ('Ana "Nita"\nRuiz', " a@x.org ", "1\\")
    assert first.genero_cliente == "" and first.membership_id is None and str(second.extracted_at) == "2024-04-01 00:00:00"


def test_landed_ids_are_integers_again(spark, tmp_path):
    (tmp_path / "weather.csv").write_text("weather_id,estacion_anio,categoria_temp,temp_media_c\n3,verano,cálido,25.0\n")
    land_delivery(spark, str(tmp_path / "weather.csv"), "weather", str(tmp_path / "raw" / "weather"))
    weather = LandedTables(spark, str(tmp_path / "raw")).weather
    assert weather.where(F.col("weather_id") == 3).count() == 1
    assert control_totals({"weather": weather}).first().text_chars == 16
