"""Checks must fail when the data is wrong, not only pass when it is right.

The small tables here are made up for the test.
"""

from __future__ import annotations

from velostar.jobs import quality
from velostar.operators.quality import accepted_values, failing_rows, not_null, relationship, run_checks, unique


def test_each_kind_of_check_counts_its_failures(spark):
    child = spark.createDataFrame(
        [("a", "x", "sí"), ("a", None, "no"), ("b", "y", "SÍ"), (None, "z", "si"), ("c", "q", None)],
        "id string, parent_id string, flag string")
    parent = spark.createDataFrame([("x",), ("y",), ("z",)], "id string")
    checks = (not_null("child", "id", "parent_id") + unique("child", "id")
              + accepted_values("child", "flag", ["sí", "no"])
              + relationship("child", "parent_id", "parent", "id")
              + relationship("child", "id", "parent", "id", severity="warn"))
    report = {(r.column_name, r.check_name): (r.failures, r.status)
              for r in run_checks(spark, {"child": child, "parent": parent}, checks).collect()}
    assert report == {
        ("id", "not_null"): (1, "fail"),
        ("parent_id", "not_null"): (1, "fail"),
        ("id", "unique"): (1, "fail"),
        ("flag", "accepted_values"): (2, "fail"),
        ("parent_id", "relationships"): (1, "fail"),
        ("id", "relationships"): (4, "warn"),
    }


def test_passing_checks_are_reported(spark):
    df = spark.createDataFrame([(1,), (2,)], "k long")
    rows = run_checks(spark, {"t": df}, not_null("t", "k") + unique("t", "k")).collect()
    assert sorted((r.check_name, r.failures, r.status) for r in rows) == [
        ("not_null", 0, "pass"), ("unique", 0, "pass")]


def test_layer_suites_report_every_declared_check(spark, small_dir):
    from velostar.jobs import quality
    bronze = quality.quality_bronze(spark, small_dir)
    assert bronze.count() == 96
    statuses = {r.status for r in bronze.collect()}
    assert statuses <= {"pass", "warn", "fail"}


def test_date_relationship_only_warns(spark, small_dir):
    from velostar.jobs import quality
    rows = quality.quality_gold(spark, small_dir).where(
        "table_name = 'fct_rides' AND column_name = 'start_date' AND check_name = 'relationships'"
    ).collect()
    assert len(rows) == 1 and rows[0].severity == "warn" and rows[0].status in ("warn", "pass")


def test_rows_behind_failing_checks(spark):
    child = spark.createDataFrame([("a", "x"), ("a", None), ("b", "q"), ("c", "y"), ("c", "y")], "id string, ref string")
    parent = spark.createDataFrame([("x",), ("y",)], "id string")
    checks = (not_null("child", "ref") + unique("child", "id") + accepted_values("child", "ref", ["x", "q"])
              + relationship("child", "ref", "parent", "id", severity="warn"))
    got = {tuple(r)[1:] for r in failing_rows({"child": child, "parent": parent}, checks).collect()}
    assert got == {
        ("ref", "not_null", "error", "a", None, 1),
        ("id", "unique", "error", "a", "a", 2), ("id", "unique", "error", "c", "c", 2),
        ("ref", "accepted_values", "error", "c", "y", 2),
        ("ref", "relationships", "warn", "b", "q", 1),
    }


def test_failing_rows_add_up_to_the_suites_failures(spark, small_dir):
    rows = quality.failing_check_rows(spark, small_dir).toPandas()
    by_check = rows.groupby(["table_name", "column_name", "check_name"])
    got = {k: g.failing_rows.sum() if k[2] in ("not_null", "relationships") else g.value.nunique() for k, g in by_check}
    want = {}
    for suite in (quality.quality_bronze, quality.quality_silver, quality.quality_gold):
        want |= {(r.table_name, r.column_name, r.check_name): r.failures
                 for r in suite(spark, small_dir).where("failures > 0").collect()}
    assert got == want


def test_unique_and_relationship_checks_share_one_scan_of_the_table(spark, scratch):
    tables = {}
    for name, columns in (("child", ["a", "b", "c"]), ("one", ["x", "y"]), ("two", ["z"])):
        spark.range(40).selectExpr(*[f"id % {7 + i} AS {c}" for i, c in enumerate(columns)]).write.parquet(f"{scratch}/{name}")
        tables[name] = spark.read.parquet(f"{scratch}/{name}")
    checks = (unique("child", "a") + relationship("child", "a", "one", "x") + relationship("child", "b", "one", "y")
              + relationship("child", "c", "two", "z"))
    report = run_checks(spark, tables, checks)
    assert {(r.column_name, r.check_name): r.failures for r in report.collect()} == {
        ("a", "unique"): 7, ("a", "relationships"): 0, ("b", "relationships"): 0, ("c", "relationships"): 8}
    run = report._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert [run.count(f"{scratch}/{name}") for name in tables] == [1, 1, 1]
