"""Transitive merging of points within a kilometre, against a brute-force union-find."""

from __future__ import annotations

import math

import pytest

from nordvaer.operators.spatial import merge_nearby
from nordvaer.sources.tables import read_station_points


def _km(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    h = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2)
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def brute_force(points, km=1.0):
    ok = [(i, la, lo) for i, la, lo in points
          if la is not None and lo is not None and not math.isnan(la) and not math.isnan(lo)
          and -90 <= la <= 90 and -180 <= lo <= 180]
    parent = {i: i for i, _, _ in ok}

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for a in range(len(ok)):
        for b in range(a + 1, len(ok)):
            if _km(ok[a][1:], ok[b][1:]) <= km:
                ra, rb = find(ok[a][0]), find(ok[b][0])
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for i, _, _ in ok:
        groups.setdefault(find(i), []).append(i)
    return {i: (min(g), len(g)) for g in groups.values() for i in g}


@pytest.fixture(params=["tables", "odd"])
def source(request, tables_dir, odd_dir):
    return tables_dir if request.param == "tables" else odd_dir


def test_groups_match_brute_force(spark, source):
    pts = read_station_points(spark, source)
    got = {r.point_id: (r.group_id, r.members) for r in merge_nearby(pts).collect()}
    want = brute_force([(r.point_id, r.lat, r.lon) for r in pts.select("point_id", "lat", "lon").collect()])
    assert got == want


def test_a_long_chain_is_one_group(spark):
    # Made-up points 0.9 km apart along a meridian, plus one 5 km beyond the end.
    step = 0.9 / 6371.0 * 180 / math.pi
    rows = [(i + 1, 60.0 + i * step, 10.0) for i in range(40)]
    rows.append((100, 60.0 + 39 * step + 5 * step / 0.9, 10.0))
    pts = spark.createDataFrame(rows, "point_id long, lat double, lon double")
    got = {r.point_id: (r.group_id, r.members) for r in merge_nearby(pts).collect()}
    assert got == brute_force(rows)
    assert got[40] == (1, 40) and got[100] == (100, 1)
