"""Approximate reports stay within their stated error; the sample is stratified and reproducible."""

from __future__ import annotations

import math
from collections import defaultdict

from velostar.jobs import reports
from velostar.jobs.models import star


def test_quantiles_within_rank_error(spark, mid_dir):
    rides = star(spark, mid_dir).rides.where("start_station_id IS NOT NULL AND ride_length_mins IS NOT NULL")
    values = defaultdict(list)
    for r in rides.select("start_station_id", "ride_length_mins").collect():
        values[r.start_station_id].append(r.ride_length_mins)
    for r in reports.approx_ride_length_quantiles(spark, mid_dir).collect():
        vals = sorted(values[r.start_station_id])
        n = len(vals)
        assert r.rides == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            slack = max(1, 0.01 * n)
            assert any(abs(k - target) <= slack for k in ranks)


def test_distinct_riders_within_five_percent(spark, mid_dir):
    exact = {r.start_date: r.riders for r in reports.daily_ride_summary(spark, mid_dir).collect()}
    for r in reports.approx_distinct_riders_by_day(spark, mid_dir).collect():
        e = exact[r.start_date]
        if e < 100:
            assert abs(r.riders_approx - e) <= 5
        else:
            assert abs(r.riders_approx - e) <= 0.05 * e


def test_sample_is_stratified_and_reproducible(spark, mid_dir):
    rides = star(spark, mid_dir).rides.select("ride_id", "bike_type_id", "started_at").distinct()
    sizes = {r.bike_type_id: r["count"] for r in rides.groupBy("bike_type_id").count().collect()}
    first = reports.stratified_ride_sample(spark, mid_dir).collect()
    second = reports.stratified_ride_sample(spark, mid_dir).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    assert len(first) == len(set(map(tuple, first)))
    kept = defaultdict(int)
    for r in first:
        kept[r.bike_type_id] += 1
    for stratum, n in sizes.items():
        assert abs(kept[stratum] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
