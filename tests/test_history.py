"""Type-2 member history: each change case of a merge, built from made-up riders."""

from __future__ import annotations


import pytest

from tests.builders import ts, write_raw
from velostar.jobs import history

E1, E2, E3 = "2024-01-01 00:00:00", "2024-04-01 00:00:00", "2024-07-01 00:00:00"


def user(uid, export, membership="m", email=None, age="30", card="crédito", member_type="member"):
    mid = f"{membership}{uid[1:]}" if membership else None
    return {"user_id": uid, "membership_id": mid, "nombre_cliente": f"Name {uid}",
            "email_cliente": email or f"{uid}@example.org", "edad_cliente": age,
            "genero_cliente": "f", "ciudad_registro": "Novi", "pais_cliente": "Kabafe",
            "fecha_registro": "2021-05-24", "member_type": member_type,
            "numero_tarjeta": "0000-0000-0000-1234", "tipo_tarjeta": card,
            "segmento_edad": "adulto", "extracted_at": ts(export)}


def membership(uid, export, plan="basic"):
    return {"membership_id": f"m{uid[1:]}", "user_id": uid, "tipo_plan": plan,
            "precio_mensual_usd": "9.99", "descuento_pct": "5", "extracted_at": ts(export)}


USERS = [
    user("u1", E1), user("u1", E2, email="new@example.org"),            # tracked change
    user("u2", E1), user("u2", E2, age="31"),                            # untracked change only
    user("u3", E1),                                                      # leaves after E1
    user("u4", E1), user("u4", E2, card=None),                           # change to NULL
    user("u5", E1, membership=None, member_type="casual"),               # casual, not a member
    user("u5", E2),                                                      # gains a membership
    user("u6", E1), user("u6", E1),                                      # exact repeat
    user("u1", E3, email="new@example.org"), user("u6", E3),
]
MEMBERSHIPS = [
    membership("u1", E1), membership("u1", E2), membership("u1", E3),
    membership("u2", E1), membership("u2", E2), membership("u3", E1),
    membership("u4", E1), membership("u4", E2), membership("u5", E2),
    membership("u6", E1), membership("u6", E3, plan="pro"),              # plan change
]


@pytest.fixture(scope="module")
def raw_dir(spark, tmp_path_factory):
    return write_raw(spark, str(tmp_path_factory.mktemp("raw")),
                     {"users": USERS, "memberships": MEMBERSHIPS})


def versions(spark, raw_dir):
    rows = history.dim_user(spark, raw_dir).collect()
    return sorted((r.user_id, r.valid_from, r.valid_to) for r in rows)


def test_every_change_case(spark, raw_dir):
    e1, e2, e3 = ts(E1), ts(E2), ts(E3)
    assert versions(spark, raw_dir) == [
        ("U1", e1, e2), ("U1", e2, None),
        ("U2", e1, None),
        ("U3", e1, None),
        ("U4", e1, e2), ("U4", e2, None),
        ("U5", e2, None),
        ("U6", e1, e3), ("U6", e3, None),
    ]


def test_untracked_change_keeps_stored_values(spark, raw_dir):
    row = [r for r in history.dim_user_current(spark, raw_dir).collect() if r.user_id == "U2"][0]
    assert row.customer_age == 30


def test_one_open_version_per_member_and_no_overlaps(spark, raw_dir):
    rows = history.dim_user(spark, raw_dir).collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r.user_id, []).append((r.valid_from, r.valid_to))
    for spans in by_user.values():
        spans.sort()
        assert sum(1 for _, end in spans if end is None) == 1
        for (a_from, a_to), (b_from, _) in zip(spans, spans[1:]):
            assert a_to == b_from


def test_rerun_of_an_export_adds_nothing(spark, raw_dir, scratch):
    table = history.build_member_history(spark, raw_dir, f"{scratch}/dim_user")
    before = sorted(map(str, table.read().collect()))
    from velostar.sources.raw import RawTables
    raw = RawTables(spark, raw_dir)
    assert history.apply_export(spark, table, raw.users, raw.memberships, ts(E3)) is False
    assert history.apply_export(spark, table, raw.users, raw.memberships, ts(E2)) is False
    assert sorted(map(str, table.read().collect())) == before


def test_as_of_and_change_counts(spark, raw_dir):
    as_of = {r.user_id for r in history.dim_user_as_of(spark, raw_dir).collect()}
    assert as_of == {"U1", "U2", "U3", "U4", "U5", "U6"}
    counts = {r.extracted_at: (r.opened, r.closed, r.current_members)
              for r in history.snapshot_change_counts(spark, raw_dir).collect()}
    assert counts == {ts(E1): (5, 0, 5), ts(E2): (3, 2, 4), ts(E3): (1, 1, 2)}


def test_no_card_number_reaches_the_history(spark, raw_dir):
    assert history.card_number_leak(spark, raw_dir).count() == 0


def test_card_number_leak_finds_a_planted_number(spark):
    from velostar.plans.history import card_number_leaks
    # A made-up card number planted in a copy of the table.
    df = spark.createDataFrame([("U1", "4111 1111-1111 1111"), ("U2", "1234")], "user_id string, note string")
    rows = card_number_leaks({"t": df}).collect()
    assert [(r.table_name, r.column_name, r.leaking_rows) for r in rows] == [("t", "note", 1)]


def test_left_join_keeps_casual_riders(spark, raw_dir):
    from velostar.plans.history import member_state
    from velostar.sources.raw import RawTables
    raw = RawTables(spark, raw_dir)
    inner = {r.user_id for r in member_state(raw.users, raw.memberships, ts(E1)).collect()}
    left = {r.user_id: r.plan_type for r in member_state(raw.users, raw.memberships, ts(E1), "left").collect()}
    assert "U5" not in inner and left["U5"] is None


def test_strict_merge_refuses_repeated_keys(spark, scratch):
    import pytest as _pytest
    from velostar.operators.scd2 import SnapshotKeyError, check_keys
    df = spark.createDataFrame([("U1", "a"), ("U1", "b")], "user_id string, x string")
    with _pytest.raises(SnapshotKeyError):
        check_keys(df, "user_id")
    check_keys(df.limit(1), "user_id")
