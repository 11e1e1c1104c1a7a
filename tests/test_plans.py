"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import inspect
import re

import pytest

from velostar.jobs import models, reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    mode = df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


REPORT_JOBS = [fn for name, fn in inspect.getmembers(reports, inspect.isfunction)
               if fn.__module__ == reports.__name__ and not name.startswith("_")]


@pytest.mark.parametrize("job", REPORT_JOBS, ids=lambda f: f.__name__)
def test_reports_never_pair_every_row_with_every_row(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text


def test_scans_read_only_the_columns_a_report_uses(spark, small_dir):
    text = formatted(reports.revenue_by_zone_bike(spark, small_dir))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    payments = [s for s in schemas if "payment_status" in s]
    assert payments and all("importe_usd" not in s and "loaded_at" not in s for s in payments)
    assert all("loaded_at" not in s for s in schemas)


def test_latest_export_filter_reaches_the_scan(spark, small_dir):
    text = formatted(models.star(spark, small_dir).stg_users)
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(extracted_at,ScalarSubquery", text)


def test_rider_sequence_has_no_window_per_rider(spark, small_dir):
    text = plan_text(reports.rider_ride_sequence(spark, small_dir))
    for spec in re.findall(r"windowspecdefinition\(([^)]*)\)", text):
        assert "user_id" not in spec
