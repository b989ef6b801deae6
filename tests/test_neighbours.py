"""Nearest points and groups of points where many lie close together, against plain loops."""

from __future__ import annotations

import random

from nordvaer.operators.spatial import distinct_locations, merge_nearby, nearest_points, starting_cell
from test_merge_points import _km, brute_force


def crowded(spark):
    """Made-up points: 300 within about 1.5 km, 40 spread over a country."""
    rng = random.Random(5)
    rows = [(i, 60 + rng.random() * 0.013, 10 + rng.random() * 0.026) for i in range(300)]
    rows += [(300 + i, 58 + rng.random() * 12, 5 + rng.random() * 25) for i in range(40)]
    return rows, spark.createDataFrame(rows, "point_id long, lat double, lon double")


def test_nearest_in_a_crowd(spark):
    rows, points = crowded(spark)
    assert starting_cell(distinct_locations(points)) < starting_cell(distinct_locations(points.filter("point_id >= 300")))
    got = {r.point_id: r.neighbour_id for r in nearest_points(points).collect()}
    assert got == {i: min((_km((la, lo), q[1:]), q[0]) for q in rows if q[0] != i)[1] for i, la, lo in rows}


def test_groups_in_a_crowd(spark):
    rows, points = crowded(spark)
    for km in (0.05, 0.1, 1.0):
        got = {r.point_id: (r.group_id, r.members) for r in merge_nearby(points, km).collect()}
        assert got == brute_force(rows, km)
