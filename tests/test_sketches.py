"""Sketch-based queries checked against exact answers within their allowed error."""

from __future__ import annotations

import bisect
from collections import defaultdict

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from tripmart.plans import source_jobs as jobs
from tripmart.plans.marts import fact_frame


@pytest.fixture(scope="module")
def costs(spark):
    by_agency = defaultdict(list)
    for r in fact_frame(spark, data_dir("sf0.01")).select("agency", "net_cost").collect():
        by_agency[r.agency].append(r.net_cost)
    return {a: sorted(v) for a, v in by_agency.items()}


def _rank_range(values: list[float], v: float) -> tuple[int, int]:
    return bisect.bisect_left(values, v), bisect.bisect_right(values, v) - 1


def test_approx_travelers(spark):
    fact = fact_frame(spark, data_dir("sf0.01"))
    counted = fact.groupBy("agency").agg(F.count_distinct("traveler_id").alias("n"), F.count(F.lit(1)).alias("trips"))
    exact = {r.agency: (r.n, r.trips) for r in counted.collect()}
    got = jobs.approx_travelers_per_agency(spark, data_dir("sf0.01")).collect()
    assert len(got) == len(exact)
    for r in got:
        n, trips = exact[r.agency]
        assert r.trips == trips
        assert abs(r.travelers_est - n) <= 0.05 * n


def test_quantiles(spark, costs):
    got = jobs.spend_quantiles_by_agency(spark, data_dir("sf0.01")).collect()
    assert {r.agency for r in got} == set(costs)
    for r in got:
        values = costs[r.agency]
        n = len(values)
        assert r.trips == n and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = _rank_range(values, v)
            assert lo <= hi, "returned value is not an actual cost"
            target = q * n
            assert lo <= target + 0.01 * n + 1 and hi >= target - 0.01 * n - 1


def test_percentile_outliers(spark, costs):
    got = jobs.percentile_outliers(spark, data_dir("sf0.01")).collect()
    p99 = {}
    for r in got:
        assert p99.setdefault(r.agency, r.p99) == r.p99
        assert r.net_cost > r.p99
    for agency, v in p99.items():
        values = costs[agency]
        lo, hi = _rank_range(values, v)
        n = len(values)
        assert lo <= hi and lo <= 0.995 * n and hi + 1 >= 0.985 * n
        expected = sum(1 for c in values if c > v)
        assert expected == sum(1 for r in got if r.agency == agency)
