"""Refreshing an environment by rebuilding only what its changed inputs reach.

Every table has a fingerprint of its rows, repeats counted and order ignored.
A table is rebuilt when something it reads has another fingerprint than at
its last build, so a table that is rebuilt with equal rows causes no further
work.  What each table was built from is kept beside the environment's tables.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.jobs.environments import ALL_MODELS, replace_changed_months, run_times, seen_at
from velostar.jobs.history import build_member_history
from velostar.jobs.refresh import (
    GOLD_MODELS,
    HISTORY_MODEL,
    SILVER_MODELS,
    UPSTREAM,
    Warehouse,
    gold_plan,
    layer_of,
    run_together,
    silver_plan,
)
from velostar.operators.compare import digest_by
from velostar.session import work_dir
from velostar.sources.raw import RAW_TABLES, RawTables
from velostar.sources.tables import read_text, write_text

# Raw tables that a model reads; every other staging table reads the raw table it is named after.
RAW_INPUTS = {"stg_zones": ["stations"], "stg_promotions": ["rides"], "stg_payments": ["payments", "rides"],
              HISTORY_MODEL: ["users", "memberships"]}
# Models in the order of their builds; those of one step do not read each other.
STEPS = [[m for m in SILVER_MODELS if m != "stg_stations"] + [HISTORY_MODEL], ["stg_stations"], GOLD_MODELS]


def inputs_of(model: str) -> list[str]:
    """The tables that ``model`` reads."""
    if model in RAW_INPUTS:
        return RAW_INPUTS[model]
    return UPSTREAM.get(model, []) + ([model.removeprefix("stg_")] if model.startswith("stg_") else [])


def fingerprints(tables: dict[str, DataFrame]) -> dict[str, tuple[int, str]]:
    """Rows and fingerprint of each table, in one job."""
    if not tables:
        return {}
    parts = [digest_by(df, F.lit(name), "table_name") for name, df in tables.items()]
    both = parts[0]
    for part in parts[1:]:
        both = both.union(part)
    found = {r["table_name"]: (r["row_count"], r["digest"]) for r in both.collect()}
    return {name: found.get(name, (0, "")) for name in tables}


def _build(model: str, raw: RawTables, wh: Warehouse) -> None:
    if model == HISTORY_MODEL:
        # Replayed from the first export on, as any of them may have changed.
        rows = build_member_history(wh.spark, raw).read()
    else:
        rows = silver_plan(raw, model, wh) if model in SILVER_MODELS else gold_plan(model, wh)
    table = wh.table(model)
    if table.parts and table.exists() and not rows.isEmpty():
        replace_changed_months(table, rows, model)
    else:
        table.replace(rows)


def selective_update(raw: RawTables, wh: Warehouse) -> dict[str, tuple[bool, int]]:
    """Bring ``wh`` up to date with ``raw``; per table, whether it was rebuilt and its rows."""
    path = f"{wh.path('inputs')}.json"
    built = json.loads(read_text(wh.spark, path) or "{}")
    now = {name: found[1] for name, found in fingerprints({t: raw.table(t) for t in RAW_TABLES}).items()}
    out = {}
    for step in STEPS:
        due = [m for m in step if m not in built or built[m]["inputs"] != {t: now[t] for t in inputs_of(m)}]
        run_together([lambda m=m: _build(m, raw, wh) for m in due])
        for model, (rows, digest) in fingerprints({m: wh.read(m) for m in due}).items():
            built[model] = {"inputs": {t: now[t] for t in inputs_of(model)}, "rows": rows, "digest": digest}
        if due:
            write_text(wh.spark, path, json.dumps(built))
        now |= {m: built[m]["digest"] for m in step}
        out |= {m: (m in due, built[m]["rows"]) for m in step}
    return out


def selective_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Which tables each everyday run of one environment had to rebuild, and their rows."""
    raw, wh, rows = RawTables(spark, raw_dir), Warehouse(spark, work_dir(spark, "environment")), []
    for at in run_times(raw):
        found = selective_update(seen_at(raw, at), wh)
        rows += [(at.isoformat(" "), m, layer_of(m), *found[m]) for m in ALL_MODELS]
    report = spark.createDataFrame(rows, "run_at string, table_name string, layer string, rebuilt boolean, row_count long")
    return report.withColumn("run_at", F.col("run_at").cast("timestamp_ntz"))
