"""Interval–point join against a brute-force join, including a hot key."""

from __future__ import annotations

import random

from tripmart.operators.range_join import interval_point_join


def test_matches_brute_force(spark):
    rnd = random.Random(7)
    intervals, points = [], []
    for i in range(400):
        key = "hot" if i % 3 == 0 else f"k{rnd.randint(0, 20)}"
        lo = rnd.randint(0, 3000)
        hi = lo + rnd.choice([0, 1, 2, 5, 9, 30, 400, 2500, -3])
        intervals.append((key, i, lo, hi))
    intervals.append(("k1", 9999, None, 5))
    for j in range(600):
        key = "hot" if j % 2 == 0 else f"k{rnd.randint(0, 20)}"
        points.append((key, j, rnd.randint(0, 6000)))
    points.append(("k1", 99999, None))
    iv = spark.createDataFrame(intervals, "key string, iid int, lo long, hi long")
    pt = spark.createDataFrame(points, "key string, pid int, pos long")
    got = sorted((r.iid, r.pid) for r in interval_point_join(iv, pt, ["key"], "lo", "hi", "pos").collect())
    want = sorted(
        (i, j)
        for (k, i, lo, hi) in intervals
        for (k2, j, p) in points
        if k == k2 and lo is not None and p is not None and lo <= p <= hi
    )
    assert got == want


def test_explicit_levels(spark):
    iv = spark.createDataFrame([("a", 1, 0, 7), ("a", 2, 3, 3)], "key string, iid int, lo long, hi long")
    pt = spark.createDataFrame([("a", 10, 3), ("a", 11, 8)], "key string, pid int, pos long")
    got = sorted((r.iid, r.pid) for r in interval_point_join(iv, pt, ["key"], "lo", "hi", "pos", levels=23).collect())
    assert got == [(1, 10), (2, 10)]
