"""Standing environments on small built tables; every rider, name and card number is made up."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from tests.builders import payment, raw_frame, ride, ts, write_raw
from velostar.jobs import environments, erasure, history, selective
from velostar.jobs.refresh import Warehouse, refresh
from velostar.operators.compare import rows_only_in_one, same_rows
from velostar.plans import staging
from velostar.sources.raw import RawTables
from velostar.sources.tables import CommittedTable, month_of


def files(folder: str) -> set[str]:
    return {str(p) for p in Path(folder.removeprefix("file:")).rglob("*.parquet")}


def user(user_id: str, export: str, **kw) -> dict:
    return {"user_id": user_id, "membership_id": f"m{user_id}", "nombre_cliente": f"Name of {user_id}",
            "email_cliente": f"{user_id}@example.org", "edad_cliente": "30", "genero_cliente": "x",
            "ciudad_registro": "a", "pais_cliente": "b", "fecha_registro": "2023-01-01", "member_type": "member",
            "numero_tarjeta": f"0000-{user_id}-9", "tipo_tarjeta": "débito", "segmento_edad": "adulto",
            "extracted_at": ts(export)} | kw


def membership(user_id: str, export: str, plan: str = "pro") -> dict:
    return {"membership_id": f"m{user_id}", "user_id": user_id, "tipo_plan": plan, "precio_mensual_usd": "5.00",
            "descuento_pct": "10", "extracted_at": ts(export)}


EXPORTS = ["2024-01-01", "2024-04-01"]


def test_single_months_are_replaced_and_the_others_keep_their_files(spark, scratch):
    def rows(*pairs):
        return spark.createDataFrame([(dt.date(2024, m, 2) if m else None, v) for m, v in pairs], "day date, v int")

    table = CommittedTable(spark, f"{scratch}/t", month_of("day"))
    table.replace(rows((1, 1), (1, 2), (2, 3), (None, 4)))
    table.append(rows((2, 5), (3, 6)))
    before = files(scratch)
    table.replace_parts(rows((2, 7), (4, 8)), [dt.date(2024, 2, 1), dt.date(2024, 4, 1), None])
    assert sorted(r.v for r in table.read().collect()) == [1, 2, 6, 7, 8]
    assert before < files(scratch) and table.read().columns == ["day", "v"]
    assert [r.v for r in table.read_parts([dt.date(2024, 2, 1)]).collect()] == [7]
    assert table.purge() == [] and sorted(r.v for r in table.read().collect()) == [1, 2, 6, 7, 8]
    assert len(files(scratch)) < len(before)
    table.replace_parts(rows(), [dt.date(2024, m, 1) for m in (1, 2, 3, 4)])
    table.purge()
    assert table.read(rows().schema).count() == 0


def test_a_table_not_yet_in_parts_is_stored_anew_first(spark, scratch):
    rows = spark.createDataFrame([(dt.date(2024, m, 2), m) for m in (1, 2)], "day date, v int")
    CommittedTable(spark, f"{scratch}/t").replace(rows)
    table = CommittedTable(spark, f"{scratch}/t", month_of("day"))
    table.replace_parts(rows.where("v = 2").selectExpr("day", "v + 7 as v"), [dt.date(2024, 2, 1)])
    assert sorted(r.v for r in table.read().collect()) == [1, 9]


def test_rows_of_one_side_count_with_their_repeats(spark):
    schema = "a string, b int"
    left = spark.createDataFrame([("x", 1)] * 3 + [(None, 1), ("y", None)], schema)
    right = spark.createDataFrame([("x", 1), ("y", None), ("1", None)], schema)
    assert tuple(rows_only_in_one(left, right).first()) == (5, 3, 3, 1)
    assert tuple(rows_only_in_one(left, left).first()) == (5, 5, 0, 0)
    assert tuple(rows_only_in_one(left.limit(0), left.limit(0)).first()) == (0, 0, 0, 0)


@pytest.fixture(scope="module")
def late_rides(spark, tmp_path_factory):
    """Two exports and a later delivery; R3 starts before R2 but arrives after it, twice."""
    rides = [ride("R1", "2023-12-05 08:00:00", "2023-12-06 01:00:00"), ride("R2", "2024-02-10 08:00:00", "2024-02-11 01:00:00"),
             *[ride("R3", "2024-02-01 08:00:00", "2024-05-01 01:00:00")] * 2,
             ride("R4", "2024-05-02 08:00:00", "2024-05-03 01:00:00")]
    payments = [payment(f"P{i}", f"r{i}", d, a) for i, d, a in (
        (1, "2023-12-05", "2023-12-06 01:00:00"), (2, "2024-02-10", "2024-02-11 01:00:00"),
        (3, "2024-02-01", "2024-05-01 01:00:00"), (4, "2024-05-02", "2024-05-03 01:00:00"))]
    riders = [(u, e) for u, e in (("u1", 0), ("u1", 1), ("u2", 0), ("u3", 1))]
    return write_raw(spark, str(tmp_path_factory.mktemp("raw")), {
        "rides": rides, "payments": payments, "users": [user(u, EXPORTS[e]) for u, e in riders],
        "memberships": [membership(u, EXPORTS[e]) for u, e in riders]})


def test_repair_replaces_only_the_months_that_lack_rows(spark, late_rides, scratch):
    raw = RawTables(spark, late_rides)
    assert environments.run_times(raw) == [ts(EXPORTS[0]), ts(EXPORTS[1]), ts("2024-05-03 01:00:00")]
    wh = environments.standing_environment(spark, late_rides, scratch)
    before = files(wh.path("fct_rides"))
    assert wh.read("fct_rides").count() == 3
    february = dt.date(2024, 2, 1)
    assert sorted(map(tuple, environments.repair_months(wh, raw).collect())) == [
        ("fct_payments", february, 1, 3), ("fct_rides", february, 1, 3)]
    kept = {f for f in before if "2024-02" not in f}
    live = set().union(*[files(f) for f in wh.table("fct_rides").data_folders()])
    assert kept < live and not (before - kept) & live
    for model, full in (("fct_rides", staging.stg_rides(raw.rides)),
                        ("fct_payments", staging.stg_payments(raw.payments, raw.rides))):
        assert tuple(rows_only_in_one(wh.read(model), full).first())[2:] == (0, 0)
    assert environments.repair_months(wh, raw).count() == 0


def test_everyday_runs_report_sizes_and_differ_from_a_fresh_build(spark, late_rides):
    sizes = {(r.run_at, r.table_name): r.row_count
             for r in environments.incremental_environment_refresh(spark, late_rides).collect()}
    assert len(sizes) == 3 * 18
    assert [sizes[at, "fct_rides"] for at in sorted({a for a, _ in sizes})] == [1, 2, 3]
    assert [sizes[at, "dim_user"] for at in sorted({a for a, _ in sizes})] == [2, 3, 3]
    got = {r.table_name: tuple(r)[1:] for r in environments.compare_environments(spark, late_rides).collect()}
    assert len(got) == 18 and got["fct_rides"] == (5, 3, 2, 0) and got["stg_payments"] == (5, 3, 2, 0)
    assert all(v[2:] == (0, 0) for t, v in got.items() if t[4:] not in ("rides", "payments"))


def test_an_export_rewrites_only_the_buckets_of_changed_riders(spark, scratch, monkeypatch):
    monkeypatch.setattr(history, "RIDERS_PER_BUCKET", 5)
    riders = [f"u{i}" for i in range(100)]
    users = raw_frame(spark, "users", [user(u, e) for e in EXPORTS for u in riders])
    memberships = raw_frame(spark, "memberships", [
        membership(u, e, "basic" if (u, e) == ("u7", EXPORTS[1]) else "pro") for e in EXPORTS for u in riders])
    table = CommittedTable(spark, f"{scratch}/history")
    history.apply_export(spark, table, users, memberships, ts(EXPORTS[0]))
    folders = set(table.data_folders())
    assert len(folders) > 10
    history.apply_export(spark, table, users, memberships, ts(EXPORTS[1]))
    assert len(folders - set(table.data_folders())) == 1
    versions = table.read().collect()
    assert len(versions) == 101
    assert sorted((r.plan_type, r.valid_to) for r in versions if r.user_id == "U7") == [
        ("BASIC", None), ("PRO", ts(EXPORTS[1]))]
    assert not history.apply_export(spark, table, users, memberships, ts(EXPORTS[1]))


def test_no_file_keeps_the_data_of_departed_riders(spark, late_rides, scratch):
    raw = RawTables(spark, late_rides)
    tables = erasure.RiderTables.under(spark, scratch)
    tables.build(raw)
    versions = tables.history.read().count()
    assert erasure.erase_departed(tables) == []
    rows = {r.user_id: r for r in tables.history.read().collect()}
    assert tables.history.read().count() == versions
    assert rows["U2"].customer_name is None and rows["U2"].card_last4 is None and rows["U2"].plan_type == "PRO"
    assert rows["U1"].customer_name == "Name of u1" and rows["U3"].customer_email == "u3@example.org"
    for file in files(scratch):
        text = str(spark.read.parquet(file).collect())
        assert "Name of u2" not in text and "u2@example" not in text and "0000-u2" not in text
    assert sum(r.user_id == "u2" for r in tables.exports.read().collect()) == 1
    left = files(scratch)
    erasure.erase_departed(tables)
    assert files(scratch) == left


def test_a_refresh_rebuilds_only_what_changed_inputs_reach(spark, late_rides, scratch):
    raw, wh = RawTables(spark, late_rides), Warehouse(spark, scratch)
    first = selective.selective_update(raw, wh)
    assert all(rebuilt for rebuilt, _ in first.values()) and len(first) == 18
    before = files(scratch)
    assert not any(rebuilt for rebuilt, _ in selective.selective_update(raw, wh).values())
    assert files(scratch) == before

    # A new station in no zone of its own: the zones are rebuilt with equal rows, so nothing else follows from them.
    station = {"station_id": 5, "station_name": "a", "lat": "1.0", "lng": "2.0", "barrio": "b", "cuadrante": "sur", "zona": "z"}
    one = raw.replaced(stations=raw_frame(spark, "stations", [station]))
    selective.selective_update(one, wh)
    two = raw.replaced(stations=raw_frame(spark, "stations", [station, station | {"station_id": 6}]),
                       bikes=raw.bikes.union(raw.bikes))
    done = selective.selective_update(two, wh)
    assert {m for m, (rebuilt, _) in done.items() if rebuilt} == {"stg_zones", "stg_stations", "dim_station"}
    fresh = refresh(spark, two, scratch, "FRESH")
    assert all(r.only_in_left == r.only_in_right == 0 for r in environments.compare(wh, fresh).collect())


def test_a_refresh_keeps_the_files_of_months_that_did_not_change(spark, scratch):
    rides = [ride(i, f"2024-0{m}-05 10:00:00", f"2024-0{m}-06 00:00:00") for i, m in (("a", 1), ("b", 2))]
    raw, wh = RawTables(spark, write_raw(spark, f"{scratch}/raw", {
        "rides": rides, "users": [user("u1", EXPORTS[0])], "memberships": [membership("u1", EXPORTS[0])]})), Warehouse(spark, scratch)
    selective.selective_update(raw, wh)
    fact = wh.table("fct_rides")
    before = set(fact.data_folders())
    more = raw.replaced(rides=raw_frame(spark, "rides", [*rides, ride("c", "2024-02-06 10:00:00", "2024-02-07 00:00:00")]))
    assert selective.selective_update(more, wh)["fct_rides"] == (True, 3)
    assert {f.rsplit("=", 1)[1] for f in before & set(fact.data_folders())} == {"2024-01-01"}


def test_tables_with_the_same_rows(spark):
    def rows(*values):
        return spark.createDataFrame([(v, None) for v in values], "x int, y string")

    assert same_rows(rows(1, 2, 2), rows(2, 1, 2)) and same_rows(rows(), rows())
    assert not same_rows(rows(1, 2, 2), rows(1, 1, 2)) and not same_rows(rows(1), rows())


def test_parts_are_written_by_the_tasks_that_hold_their_rows(spark, scratch):
    table = CommittedTable(spark, f"{scratch}/dealt", month_of("day"))
    table.replace(spark.range(0, 90, 1, 3).selectExpr("DATE'2024-01-02' AS day", "id"))
    assert len(files(table.path)) == 3 and table.read().count() == 90
