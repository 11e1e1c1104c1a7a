"""Committed tables: a batch that never committed is never read."""

from __future__ import annotations

from velostar.sources.tables import CommittedTable


def test_replace_append_and_uncommitted(spark, scratch):
    t = CommittedTable(spark, f"{scratch}/t")
    assert not t.exists()
    t.append(spark.createDataFrame([(1,)], "x int"))
    t.append(spark.createDataFrame([(2,)], "x int"))
    t.write_uncommitted(spark.createDataFrame([(99,)], "x int"))
    assert sorted(r.x for r in t.read().collect()) == [1, 2]
    t.replace(spark.createDataFrame([(5,)], "x int"))
    t.append(spark.createDataFrame([(6,)], "x int"))
    assert sorted(r.x for r in t.read().collect()) == [5, 6]


def test_absent_table_reads_empty_with_a_schema(spark, scratch):
    from pyspark.sql.types import IntegerType, StructField, StructType
    t = CommittedTable(spark, f"{scratch}/none")
    assert t.read(StructType([StructField("x", IntegerType())])).count() == 0


def test_single_layer_refresh_and_views(spark, small_dir, scratch):
    from velostar.jobs import refresh
    wh = refresh.refresh(spark, small_dir, scratch, env="test", layers=("silver",))
    assert wh.table("stg_rides").exists() and not wh.table("fct_rides").exists()
    assert wh.path("stg_rides").endswith("/TEST_SILVER/stg_rides")
    refresh.refresh(spark, small_dir, scratch, env="test", layers=("gold",))
    names = refresh.publish_views(wh)
    assert "dim_station" in names
    assert spark.sql("SELECT count(*) AS n FROM dim_station").first().n == wh.read("dim_station").count()


def test_greatest_reads_marks_and_scans_batches_without_them(spark, scratch):
    import datetime as dt
    t = CommittedTable(spark, f"{scratch}/marks")
    assert t.greatest("d") is None
    schema = "d date, n int"
    t.append(spark.createDataFrame([(dt.date(2022, 1, 5), 1)], schema), track=("d",))
    t.append(spark.createDataFrame([(dt.date(2022, 3, 1), 2)], schema))
    t.append(spark.createDataFrame([(dt.date(2022, 2, 1), 3)], schema), track=("d",))
    t.write_uncommitted(spark.createDataFrame([(dt.date(2030, 1, 1), 4)], schema))
    assert t.greatest("d") == dt.date(2022, 3, 1)
    assert t.greatest("n") == 3


def test_keyed_merge_keeps_the_latest_row_per_key(spark, scratch):
    import pytest as _pytest
    from velostar.operators.incremental import MergeConflict
    from velostar.sources.keyed import KeyedTable
    t = KeyedTable(spark, f"{scratch}/keyed", "k")
    cols = ["k", "v", "at"]
    schema = "k string, v string, at int"
    t.merge(spark.createDataFrame([(f"k{i}", "a", 1) for i in range(40)], schema), "at", cols)
    before = {r.k: r.v for r in t.read().collect()}
    assert len(before) == 40
    update = spark.createDataFrame([("k3", "b", 2), ("k3", "b", 2), ("new", "c", 2)], schema)
    # A merge stopped while writing leaves the table as it was; running it again finishes it.
    t.table.write_uncommitted(update)
    assert {r.k: r.v for r in t.read().collect()} == before
    t.merge(update, "at", cols)
    after = {r.k: r.v for r in t.read().collect()}
    assert after["k3"] == "b" and after["new"] == "c" and len(after) == 41
    assert all(after[k] == v for k, v in before.items() if k != "k3")
    t.merge(spark.createDataFrame([("k3", "b", 2)], schema), "at", cols)
    assert {r.k: r.v for r in t.read().collect()} == after
    with _pytest.raises(MergeConflict):
        t.merge(spark.createDataFrame([("k5", "x", 9), ("k5", "y", 9)], schema), "at", cols)
    assert {r.k: r.v for r in t.read().collect()} == after


def test_copies_that_differ_by_swapped_nulls_conflict(spark, scratch):
    import pytest as _pytest
    from velostar.operators.incremental import MergeConflict
    from velostar.sources.keyed import KeyedTable
    rows = spark.createDataFrame([("a", 5, None, 1), ("a", None, 5, 1)], "k string, x int, y int, at int")
    with _pytest.raises(MergeConflict):
        KeyedTable(spark, f"{scratch}/swapped", "k").merge(rows, "at", ["k", "x", "y", "at"])


def test_monthly_partitions_read_back_to_the_fact(spark, small_dir, scratch):
    from velostar.jobs import refresh
    from velostar.plans.staging import stg_rides
    from velostar.sources.raw import RawTables
    fact = stg_rides(RawTables(spark, small_dir).rides)
    table = refresh.write_fact_by_month(spark, fact, f"{scratch}/by_month")
    back = table.read().drop("month").select(*fact.columns)
    assert back.exceptAll(fact).isEmpty() and fact.exceptAll(back).isEmpty()
    folders = [name for name in __import__("os").listdir(table.live_batches()[0].replace("file:", ""))
               if name.startswith("month=")]
    assert "month=2022-01-01" in folders
