"""Payment files against a character-by-character reader, and re-sent files; all lines here are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.builders import raw_frame, ride
from velostar.jobs import partner_payments
from velostar.sources import payment_files
from velostar.sources.payment_files import FILES_SCHEMA, VALUES

HEADER = ",".join(VALUES)
PAY = "P{0},{1},paypal,completed,{2},1.00"


def fields_of(line: str) -> list[str | None] | None:
    """The values of a line, or None for damaged quotes."""
    out, at = [], 0
    while True:
        if line[at:at + 1] == '"':
            value, at = "", at + 1
            while True:
                if at >= len(line):
                    return None
                if line[at] == '"' and line[at + 1:at + 2] == '"':
                    value, at = value + '"', at + 2
                elif line[at] == '"':
                    break
                else:
                    value, at = value + line[at], at + 1
            at += 1
            if at < len(line) and line[at] != ",":
                return None
        else:
            end = line.find(",", at)
            end = len(line) if end < 0 else end
            value, at = line[at:end] or None, end
        out.append(value)
        if at >= len(line):
            return out
        at += 1


def expected(file_id: int, lines: list[str | None] | None) -> list[tuple]:
    lines = lines or [None]
    names = fields_of(lines[0] or "")
    good, out = names is not None and all(names.count(c) == 1 for c in VALUES), []
    for number, line in enumerate(lines, 1):
        if not line or (good and number == 1):
            continue
        values = fields_of(line)
        reason = "header" if not good else "quotes" if values is None else "fields" if len(values) != len(names) else None
        taken = [None] * len(VALUES) if reason else [values[names.index(c)] for c in VALUES]
        out.append((file_id, number, reason, *taken))
    return out


LINES = [HEADER, None, "", 'P1,R1,a,b,c,"1,5"', '"P""1",R1,,"",c,1', 'P1,R1,"a,b,c,1', 'P1,R1,"a"x,b,c,1', 'P1,R1,a"x",b,c,1',
         "P1,R1,a,b,c", "P1,R1,a,b,c,1,", ",,,,,", '"",R1,a,b,c,""""', 'P1,R1,a,b,c,"1""', " P1 ,R1,a,b,c,\t", "ñ,R1,á,b,c,日本",
         "," * 20_000, '"' + '""' * 20_000 + '",R1,a,b,c,1']
FILES = [LINES, [f'nota,"importe_usd",{",".join(VALUES[:5])}', "x,1,P1,R1,a,b,c", ",1,P1,R1,a,b,c,d"], [HEADER + ",ride_id", "P1,R1,a,b,c,1,R2"],
         ["P1,R1,a,b,c,1", "", "P2,R1,a,b,c,1"], [None, "P1,R1,a,b,c,1"], ['"' + HEADER, "P1"], [], None, [HEADER]]


def delivered(spark, files):
    return spark.createDataFrame(files, FILES_SCHEMA)


def test_lines_are_read_like_character_by_character(spark, scratch):
    at = dt.datetime(2024, 1, 1)
    rows = [(i, f"f{i}", at, lines) for i, lines in enumerate(FILES)]
    table = payment_files.payment_table(spark, f"{scratch}/t")
    payment_files.land_payment_files(delivered(spark, [*rows[:5], rows[0]]), table)
    payment_files.land_payment_files(delivered(spark, rows), table)
    before = table.live_batches()
    payment_files.land_payment_files(delivered(spark, rows), table)
    assert table.live_batches() == before
    got = table.read_parts(["landed", "rejected"])
    want = [row for i, lines in enumerate(FILES) for row in expected(i, lines)]
    assert sorted(map(str, got.select("file_id", "line_number", "reason", *VALUES).collect())) == sorted(
        str(r) for r in spark.createDataFrame(want, got.select("file_id", "line_number", "reason", *VALUES).schema).collect())
    assert got.where("(reason is null) <> (text is null)").count() == 0


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_delivered_files_are_read_like_character_by_character(spark, folder, request):
    raw_dir = request.getfixturevalue(folder)
    files = {r.file_id: r.lines for r in payment_files.read_payment_files(spark, raw_dir).collect()}
    got = partner_payments.land_payment_files(spark, raw_dir).drop("loaded_at").collect()
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == [row for i in sorted(files) for row in expected(i, files[i])]


def test_a_file_sent_again_takes_the_place_of_its_earlier_versions(spark, scratch):
    rides = raw_frame(spark, "rides", [ride("R1", "2024-01-01 08:00:00", "2024-01-02 01:00:00", precio_neto_usd="3.005"),
                                       ride("r1", "2024-01-01 08:00:00", "2024-01-02 01:00:00", precio_neto_usd="4.00")])
    first = (1, "a.csv", dt.datetime(2024, 1, 1), [HEADER, PAY.format(1, "r1", "2024-01-01"), PAY.format(2, "R1", "2024-01-01")])
    other = (2, "b.csv", dt.datetime(2024, 1, 1), [HEADER, PAY.format(3, "R1", "2024-02-30"), PAY.format(4, "R9", "2024-01-01"),
                                                   PAY.format(5, "R1", "01/02/2024"), PAY.format(6, "R1", "2024-01-03")])
    again = (3, "a.csv", dt.datetime(2024, 1, 5), [HEADER, PAY.format(1, "R1", "2024-01-02")])
    empty = (4, "b.csv", dt.datetime(2024, 1, 5), [])
    steps = [([first, other], {(1, 2): 2, (1, 3): 2, (2, 5): 2}), ([again], {(3, 2): 2, (2, 5): 2}), ([empty, first], {(3, 2): 2})]
    landed = payment_files.payment_table(spark, f"{scratch}/landed")
    for files, want in steps:
        payment_files.land_payment_files(delivered(spark, files), landed)
        got = partner_payments.load_landed_files(spark, landed, rides, scratch).collect()
        assert {k: sum((r.file_id, r.line_number) == k for r in got) for k in want} == want
        assert len(got) == sum(want.values())
    late = payment_files.payment_table(spark, f"{scratch}/late")
    payment_files.land_payment_files(delivered(spark, [empty, again, other, first]), late)
    assert sorted(map(str, partner_payments.load_landed_files(spark, late, rides, f"{scratch}/x").collect())) == sorted(map(str, got))
    assert {str(r.net_price_usd) for r in got} == {"3.01", "4.00"}
