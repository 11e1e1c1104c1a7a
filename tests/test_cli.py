"""The command line finds every job."""

from __future__ import annotations

from velostar.__main__ import job_table, main


def test_job_table_lists_the_jobs():
    jobs = job_table()
    assert {"revenue_by_zone_bike", "full_refresh", "dim_user", "stream_rides_dedup",
            "station_pagerank", "quality_gold", "enriched_rides_wide", "repair_fact_months",
            "load_payment_files"} <= set(jobs)
    assert "star" not in jobs and len(jobs) >= 80


def test_list_prints_names(capsys):
    assert main(["--list"]) == 0
    assert "incremental_rides_load" in capsys.readouterr().out.split()
