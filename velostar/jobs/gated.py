"""Gated build: build each model, run its checks, and skip what depends on a failure.

Models are built in dependency order.  After a model is written its
checks run as soon as every table they reference exists (a relationship
to a model built later waits for it).  A model with a failing
error-severity check is marked failed, and every model downstream of it
is skipped: not built, not published.  Warnings never stop the build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velostar.jobs.refresh import (
    GOLD_MODELS,
    HISTORY_MODEL,
    SILVER_MODELS,
    UPSTREAM,
    Warehouse,
    build_history,
    gold_plan,
    layer_of,
    silver_plan,
)
from velostar.operators.quality import Check, run_checks
from velostar.plans.checks import gold_checks, silver_checks
from velostar.session import work_dir
from velostar.sources.raw import RawTables

REPORT_COLUMNS = ("table_name string, layer string, status string, failed_checks bigint, "
                  "warned_checks bigint, row_count bigint")


def gated_build(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    wh = Warehouse(spark, work_dir(spark, "gated"))
    checks = silver_checks() + gold_checks()
    pending: list[Check] = list(checks)
    built: set[str] = set()
    failed: set[str] = set()
    skipped: set[str] = set()
    counts: dict[str, list[int]] = {}

    def blocked(model: str) -> bool:
        return any(up in failed or up in skipped for up in UPSTREAM.get(model, []))

    def run_ready() -> None:
        ready = [c for c in pending if c.table in built and (c.parent is None or c.parent in built)]
        if not ready:
            return
        for c in ready:
            pending.remove(c)
        tables = {t: wh.read(t) for t in {c.table for c in ready} | {c.parent for c in ready if c.parent}}
        for r in run_checks(spark, tables, ready).collect():
            tally = counts.setdefault(r.table_name, [0, 0])
            if r.status == "fail":
                tally[0] += 1
                failed.add(r.table_name)
            elif r.status == "warn":
                tally[1] += 1

    for model in SILVER_MODELS + GOLD_MODELS + [HISTORY_MODEL]:
        if blocked(model):
            skipped.add(model)
            continue
        if model == HISTORY_MODEL:
            build_history(raw, wh)
        elif layer_of(model) == "silver":
            wh.table(model).replace(silver_plan(raw, model, wh))
        else:
            wh.table(model).replace(gold_plan(model, wh))
        built.add(model)
        run_ready()

    rows = []
    for model in SILVER_MODELS + GOLD_MODELS + [HISTORY_MODEL]:
        failed_n, warned_n = counts.get(model, [0, 0])
        if model in skipped:
            rows.append((model, layer_of(model), "skipped", None, None, None))
            continue
        status = "fail" if model in failed else ("warn" if warned_n else "pass")
        n = wh.read(model).count()
        rows.append((model, layer_of(model), status, failed_n, warned_n, n))
    return spark.createDataFrame(rows, REPORT_COLUMNS)
