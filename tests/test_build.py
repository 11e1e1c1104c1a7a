"""Gated builds skip what depends on a failure; landing keeps delivered text exactly."""

from __future__ import annotations

import datetime as dt

from velostar.jobs import gated
from velostar.sources.landing import file_schema, land_delivery


def test_gated_build_skips_downstream_of_a_failing_model(spark, small_dir):
    rows = {r.table_name: r for r in gated.gated_build(spark, small_dir).collect()}
    assert len(rows) == 18
    # A zone listed under two quadrants breaks the declared unique zone name,
    # so the station models built from the zone lookup are skipped.
    assert rows["stg_zones"].status == "fail"
    assert rows["stg_stations"].status == "skipped" and rows["dim_station"].status == "skipped"
    assert rows["stg_stations"].row_count is None
    assert rows["stg_bikes"].status == "pass" and rows["dim_bike"].status == "pass"
    for name, row in rows.items():
        if row.status != "skipped":
            assert row.row_count is not None and row.row_count >= 0, name


def test_landing_keeps_text_and_stamps_arrival(spark, scratch):
    # A made-up delivery of two payments, one with a value that looks numeric.
    cols = [f.name for f in file_schema("payments").fields]
    lines = [",".join(cols),
             "PAY-1,R1,paypal,completed,2022-01-01,007.50",
             "PAY-2,R2,tarjeta crédito,falló,2022-01-02,"]
    path = f"{scratch}/delivery.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    when = dt.datetime(2024, 7, 1, 6, 0)
    landed = land_delivery(spark, path, "payments", f"{scratch}/raw/payments", when)
    rows = {r.payment_id: r for r in landed.collect()}
    assert rows["PAY-1"].importe_usd == "007.50"
    assert rows["PAY-2"].payment_method == "tarjeta crédito" and rows["PAY-2"].importe_usd is None
    assert {r.loaded_at for r in rows.values()} == {when}
    assert all(f.dataType.simpleString() == "string" for f in landed.schema.fields if f.name != "loaded_at")
    again = land_delivery(spark, path, "payments", f"{scratch}/raw/payments", when)
    assert again.count() == 4
