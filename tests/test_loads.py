"""High-water-mark loads against a plain-Python replay, one run per delivery.

The raw rows are made up for the test: late rides, rides tied with the
mark, exact repeats, a lower-case copy, a payment that arrives before its
ride, an orphan payment and a late payment for an already loaded day.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.builders import payment, ride, ts, write_raw
from tests.support import same_rows
from velostar.jobs import loads
from velostar.plans.staging import STG_PAYMENTS_COLUMNS
from velostar.sources.raw import RawTables

RIDES = [
    ride("R1", "2022-01-01 08:00:00", "2022-01-02 03:00:00"),
    ride("R2", "2022-01-01 09:00:00", "2022-01-02 03:00:00"),
    ride("R2", "2022-01-01 09:00:00", "2022-01-02 03:00:00"),          # exact repeat
    ride("R3", "2022-01-02 10:00:00", "2022-01-03 03:00:00"),
    ride("R4", "2022-01-01 07:00:00", "2022-01-03 03:00:00"),          # late: below the mark
    ride("R5", "2022-01-02 10:00:00", "2022-01-04 03:00:00"),          # tied with the mark
    ride("r6", "2022-01-03 07:00:00", "2022-01-04 03:00:00", user_id=None),
    ride("R6", "2022-01-03 07:00:00", "2022-01-05 03:00:00"),          # re-delivered, other case
    ride("R7", "2022-12-31 23:00:00", "2023-01-01 05:00:00"),
    ride("R8", "2023-01-05 10:00:00", "2023-01-06 03:00:00"),
    ride("R9", "2023-01-02 10:00:00", "2023-01-07 03:00:00"),          # late across the year
    ride("RX", "2023-01-06 10:00:00", "2023-01-08 03:00:00"),
]
PAYMENTS = [
    payment("P1", "R1", "2022-01-01", "2022-01-02 04:00:00"),
    payment("P2", "r2", "2022-01-01", "2022-01-02 04:00:00"),         # pairs with both R2 rows
    payment("P3", "R3", "2022-01-02", "2022-01-02 05:00:00"),         # before its ride arrives
    payment("P4", "R4", "2022-01-01", "2022-01-03 04:00:00"),         # late for a loaded day
    payment("P6", "R6", "2022-01-03", "2022-01-04 04:00:00"),         # pairs with r6 now, R6 later
    payment("PZ", "NOPE", "2022-01-05", "2022-01-04 04:00:00"),       # orphan
    payment("P7", "R7", "2022-12-31", "2023-01-01 06:00:00"),
    payment("P8", "R8", "2023-01-05", "2023-01-06 04:00:00", payment_status="failed"),
    payment("P9", "R9", "2023-01-02", "2023-01-07 04:00:00"),         # lost: below the date mark
    payment("PX", "RX", "2023-01-06", "2023-01-08 04:00:00"),
]


def _runs():
    return sorted({r["loaded_at"] for r in RIDES} | {p["loaded_at"] for p in PAYMENTS})


def brute_rides():
    stored = []
    for t in _runs():
        seen = [r for r in RIDES if r["loaded_at"] <= t]
        mark = max((ts(r["started_at"]) for r in stored), default=None)
        stored += [r for r in seen if mark is None or ts(r["started_at"]) > mark]
    return [(r["ride_id"].upper(), ts(r["started_at"])) for r in stored]


def brute_payments():
    stored = []
    for t in _runs():
        seen_p = [p for p in PAYMENTS if p["loaded_at"] <= t]
        seen_r = [r for r in RIDES if r["loaded_at"] <= t]
        mark = max((dt.date.fromisoformat(p["fecha_pago"]) for p, _ in stored), default=None)
        for p in seen_p:
            if mark is not None and dt.date.fromisoformat(p["fecha_pago"]) <= mark:
                continue
            stored += [(p, r) for r in seen_r if r["ride_id"].upper() == p["ride_id"].upper()]
    return [(p["payment_id"], p["ride_id"].upper(), (r["user_id"] or "").upper() or None)
            for p, r in stored]


@pytest.fixture(scope="module")
def raw_dir(spark, tmp_path_factory):
    return write_raw(spark, str(tmp_path_factory.mktemp("raw")),
                     {"rides": RIDES, "payments": PAYMENTS})


@pytest.mark.parametrize("cuts", ["yearly", "every_delivery", "once"])
def test_replay_equals_one_run_per_delivery(spark, raw_dir, scratch, cuts):
    cutoffs = {"yearly": None, "every_delivery": _runs(), "once": [_runs()[-1]]}[cuts]
    result = loads.replay(spark, raw_dir, scratch, cutoffs)
    rides = [tuple(r) for r in result.rides.fact.read().select("ride_id", "started_at").collect()]
    ok, why = same_rows(rides, brute_rides())
    assert ok, why
    pays = [tuple(r) for r in result.payments.fact.read()
            .select("payment_id", "ride_id", "user_id").collect()]
    ok, why = same_rows(pays, brute_payments())
    assert ok, why
    # staging and fact end equal
    assert result.rides.staging.read().exceptAll(result.rides.fact.read()).isEmpty()
    assert result.payments.fact.read().columns == STG_PAYMENTS_COLUMNS


def test_rerun_without_new_deliveries_appends_nothing(spark, raw_dir, scratch):
    first = loads.replay(spark, raw_dir, scratch)
    before = (first.rides.fact.read().count(), first.payments.fact.read().count())
    again = loads.replay(spark, raw_dir, scratch)
    assert (again.rides.fact.read().count(), again.payments.fact.read().count()) == before


def test_empty_target_counts_as_first_load(spark, raw_dir, scratch):
    from velostar.sources.tables import CommittedTable
    from velostar.plans.staging import stg_rides
    raw = RawTables(spark, raw_dir)
    CommittedTable(spark, f"{scratch}/stg_rides").append(stg_rides(raw.rides).limit(0))
    result = loads.replay(spark, raw_dir, scratch, [_runs()[-1]])
    assert result.rides.staging.read().count() > 0


def test_late_rides_lost_lists_rides_at_or_below_the_mark(spark, raw_dir):
    lost = {r.ride_id for r in loads.late_rides_lost(spark, raw_dir).collect()}
    assert lost == {"R4", "R5", "R9"}


def brute_late_tolerant(lookback=dt.timedelta(days=3)):
    stored = {}
    for t in _runs():
        seen = [r for r in RIDES if r["loaded_at"] <= t]
        mark = max((ts(r["started_at"]) for r in stored.values()), default=None)
        for r in seen:
            key = r["ride_id"].upper()
            if key in stored:
                continue
            if mark is None or ts(r["started_at"]) > mark - lookback:
                stored[key] = r
    return sorted(stored)


def test_late_tolerant_load_admits_recent_late_rides_once(spark, raw_dir):
    rows = loads.rides_late_tolerant_load(spark, raw_dir).collect()
    ids = [r.ride_id for r in rows]
    assert sorted(ids) == brute_late_tolerant()
    assert "R4" in ids and "R9" not in ids


def test_resume_after_stop_reaches_the_uninterrupted_result(spark, raw_dir):
    counts = {r.table_name: r.row_count for r in loads.resume_after_stop(spark, raw_dir).collect()}
    assert counts == {"fct_rides": len(brute_rides()), "fct_payments": len(brute_payments())}


def test_merge_keeps_latest_delivery_per_key(spark, raw_dir):
    rows = {r.ride_id: r.loaded_at for r in loads.rides_merge_by_id(spark, raw_dir).collect()}
    assert rows["R6"] == ts("2022-01-05 03:00:00")
    assert len(rows) == len({r["ride_id"].upper() for r in RIDES})


def test_merge_fails_when_latest_copies_differ(spark, scratch):
    raw_dir = write_raw(spark, scratch, {"rides": [
        ride("Q1", "2022-01-01 08:00:00", "2022-01-02 03:00:00", user_id="u1"),
        ride("Q1", "2022-01-01 08:00:00", "2022-01-02 03:00:00", user_id="u2"),
    ]})
    with pytest.raises(loads.MergeConflict):
        loads.rides_merge_by_id(spark, raw_dir)


def test_payment_merge_refuses_nothing_on_identical_ties(spark, raw_dir):
    got = loads.payments_merge_by_id(spark, raw_dir)
    assert got.groupBy("payment_id").count().where(F.col("count") > 1).isEmpty()


def test_environment_update_appends_only_newer_rows(spark, raw_dir, scratch):
    raw = RawTables(spark, raw_dir)
    cutoff = ts("2022-01-04 12:00:00")
    early = raw.replaced(rides=loads.visible(raw.rides, cutoff), payments=loads.visible(raw.payments, cutoff))

    def fact_state(wh):
        return {m: (wh.read(m).count(), len(wh.table(m).live_batches()))
                for m in ("stg_rides", "fct_rides", "stg_payments", "fct_payments")}

    first = fact_state(loads.update(spark, early, scratch))
    # Seven rides have arrived; P2 pairs with both copies of its ride, and one payment has no ride.
    assert first == {"stg_rides": (7, 1), "fct_rides": (7, 1), "stg_payments": (6, 1), "fct_payments": (6, 1)}
    # Four rides started later than all stored ones; R6 ties with the newest and is not newer.
    second = fact_state(loads.update(spark, raw, scratch))
    assert second == {"stg_rides": (11, 2), "fct_rides": (11, 2), "stg_payments": (10, 2), "fct_payments": (10, 2)}
    assert fact_state(loads.update(spark, raw, scratch)) == second
