"""Streaming first arrivals: deliveries land as files, the stream stops and restarts.

The rides and payments are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tests.builders import payment, raw_frame, ride
from velostar.streaming import jobs
from velostar.streaming.arrivals import log_sink
from velostar.sources.tables import CommittedTable

DELIVERIES = [
    [ride("A1", "2022-01-01 08:00:00", "2022-01-02 03:00:00"),
     ride("A1", "2022-01-01 08:00:00", "2022-01-02 03:00:00")],
    [ride("a1", "2022-01-01 08:00:00", "2022-01-03 03:00:00", user_id="u9"),
     ride("A2", "2022-01-01 09:30:00", "2022-01-03 03:00:00")],
    [ride("A3", "2021-12-30 09:00:00", "2022-01-04 03:00:00", start_station_id=None)],
    [ride("A2", "2022-01-01 09:30:00", "2022-01-05 03:00:00")],
]


def land(spark, folder, rows, n):
    raw_frame(spark, "rides", rows).coalesce(1).write.parquet(f"{folder}/delivery={n:04d}")


def test_restarted_stream_keeps_first_arrivals_without_duplicates(spark, scratch):
    source = f"{scratch}/landing"
    folders = jobs.StreamFolders(f"{scratch}/stream")
    for n, rows in enumerate(DELIVERIES[:2]):
        land(spark, source, rows, n)
    first = jobs.dedup_rides(spark, f"{source}/*", folders, files_per_trigger=1)
    assert sorted(r.ride_id for r in first.collect()) == ["A1", "A2"]
    for n, rows in enumerate(DELIVERIES[2:], start=2):
        land(spark, source, rows, n)
    done = jobs.dedup_rides(spark, f"{source}/*", folders, files_per_trigger=1)
    again = jobs.dedup_rides(spark, f"{source}/*", folders, files_per_trigger=1)
    rows = {r.ride_id: r for r in done.collect()}
    assert sorted(rows) == ["A1", "A2", "A3"]
    assert rows["A1"].user_id == "U1"
    assert rows["A1"].first_loaded_at == dt.datetime(2022, 1, 2, 3, 0)
    assert rows["A2"].first_loaded_at == dt.datetime(2022, 1, 3, 3, 0)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, done.collect()))


def test_one_batch_holding_several_deliveries_still_keeps_the_first(spark, scratch):
    source = f"{scratch}/landing"
    land(spark, source, [r for d in reversed(DELIVERIES) for r in d], 0)
    rows = {r.ride_id: r for r in jobs.dedup_rides(
        spark, f"{source}/*", jobs.StreamFolders(f"{scratch}/s")).collect()}
    assert rows["A1"].first_loaded_at == dt.datetime(2022, 1, 2, 3, 0)
    counts = jobs.station_hourly_counts(jobs.current_first_arrivals(
        jobs.StreamFolders(f"{scratch}/s").log(spark).read(), jobs.STG_RIDES_COLUMNS)).collect()
    assert sorted((r.window_start.hour, r.rides) for r in counts) == [(8, 1), (9, 1)]


@pytest.mark.parametrize("batches", [1, 2])
def test_of_rows_that_tie_the_greatest_is_the_first_arrival(spark, scratch, batches):
    at = "2022-01-02 03:00:00"
    tied = [ride("A1", "2022-01-01 08:00:00", at, user_id="u3", start_station_id=None),
            ride("a1", "2022-01-01 08:00:00", at, user_id="u3", start_station_id=4),
            ride("A1", "2022-01-01 08:00:00", at, user_id=None, start_station_id=9),
            ride("A1", "2022-01-01 08:00:00", "2022-01-03 03:00:00", user_id="u9")]
    for n in range(batches):
        land(spark, f"{scratch}/landing", tied[n::batches], n)
    got = jobs.dedup_rides(spark, f"{scratch}/landing/*", jobs.StreamFolders(f"{scratch}/s"), files_per_trigger=1).collect()
    assert [(r.user_id, r.start_station_id) for r in got] == [("U3", 4)]


def test_replayed_micro_batch_is_written_once(spark, scratch):
    log = CommittedTable(spark, f"{scratch}/log")
    sink = log_sink(log)
    batch = spark.createDataFrame([("K", (1,)), ("K", (2,))], "key string, first struct<at: int>")
    sink(batch, 7)
    sink(batch, 7)
    assert log.read().count() == 1


def test_late_flags_and_payment_totals(spark, scratch):
    source = f"{scratch}/pay"
    rows = [payment("p1", "R1", "2022-01-01", "2022-01-02 04:00:00", importe_usd="2.005"),
            payment("P1", "R1", "2022-01-01", "2022-01-03 04:00:00", importe_usd="2.005"),
            payment("P2", "R2", "2022-01-01", "2022-01-02 04:00:00", payment_status="FAILED"),
            payment("P3", "R3", "2022-01-02", "2022-01-02 04:00:00", importe_usd="1.10")]
    raw_frame(spark, "payments", rows).coalesce(1).write.parquet(f"{source}/d=0")
    got = jobs.daily_payment_totals(jobs.dedup_payments(
        spark, f"{source}/*", jobs.StreamFolders(f"{scratch}/ps"))).collect()
    assert sorted((r.payment_date.day, r.payments, str(r.amount_usd)) for r in got) == [
        (1, 1, "2.01"), (2, 1, "1.10")]
    ride_rows = spark.createDataFrame(
        [("X", dt.datetime(2022, 1, 1, 0, 0), dt.datetime(2022, 1, 2, 12, 0)),
         ("Y", dt.datetime(2022, 1, 1, 0, 0), dt.datetime(2022, 1, 2, 12, 0, 1))],
        "ride_id string, started_at timestamp_ntz, first_loaded_at timestamp_ntz")
    flags = {r.ride_id: r.is_late for r in jobs.late_ride_flags(ride_rows).collect()}
    assert flags == {"X": False, "Y": True}
