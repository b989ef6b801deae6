"""Station names, merged points and neighbours on a few rows, against plain loops."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from nordvaer.operators import spatial, stations
from nordvaer.plans import stations as plans
from nordvaer.sources.tables import read_observations, read_station_csv, read_station_points
from test_merge_points import _km

DAY = dt.date(2025, 7, 1)


def test_every_spelling_leads_to_one_name(spark):
    # Made-up spellings: Unicode white space, case, composed and decomposed letters.
    spellings = ["Tromsø"] * 3 + ["TROMSØ", " tromsø ", "Tromso", "Ås", "\xc5s", "\xe5s", "", " \t", "Lillestrøm  vest", "Lillestrøm\xa0vest",
                 "a\x1cb", "a b", None]
    found = {r.name: (r.station_name, r.readings) for r in
             stations.name_registry(spark.createDataFrame([(s,) for s in spellings], "name string")).collect()}
    assert found == {"Tromsø": ("Tromsø", 3), "TROMSØ": ("Tromsø", 1), " tromsø ": ("Tromsø", 1), "Tromso": ("Tromso", 1),
                     "Ås": ("Ås", 1), "\xc5s": ("Ås", 1), "\xe5s": ("Ås", 1), "": ("", 1), " \t": ("", 1),
                     "Lillestrøm  vest": ("Lillestrøm  vest", 1), "Lillestrøm\xa0vest": ("Lillestrøm  vest", 1),
                     "a\x1cb": ("a\x1cb", 1), "a b": ("a b", 1)}


def test_a_reading_counts_once_in_the_group_of_its_point(spark, tables_dir):
    points, observations = read_station_points(spark, tables_dir), read_observations(spark, tables_dir)
    group = {r.point_id: r.group_id for r in spatial.merge_nearby(points).collect()}
    at = {(p.lat, p.lon): group[p.point_id] for p in points.collect() if p.point_id in group}
    expected = defaultdict(list)
    for r in observations.collect():
        if (r.lat_provided, r.lon_provided) in at and r.Date_LTC and r.Hour_LTC is not None:
            expected[at[r.lat_provided, r.lon_provided], r.Date_LTC, r.Hour_LTC].append(r)
    rows = plans.nearby_points_hourly_means(spark, tables_dir).collect()
    assert len(rows) == len(expected) and len({r.group_id for r in rows}) < len(at)
    for r in rows:
        held = expected[r.group_id, r.Date_LTC, r.Hour_LTC]
        assert (r.readings, r.points) == (len(held), len({(h.lat_provided, h.lon_provided) for h in held}))
        for c in stations.POINT_MEASURES:
            values = [h[c] for h in held if h[c] is not None and h[c] == h[c]]
            assert (r[c] is None) == (not values) and (not values or abs(r[c] - sum(values) / len(values)) < 1e-6)


def test_the_cleaned_list_stays_as_it_is(spark, tables_dir, scratch_dir):
    nan = float("nan")
    rows = [(5, 60.0, 10.0), (3, 10.001, 60.0), (9, 61.0, None), (8, nan, 10.0), (7, 95.0, 10.0), (2, -30.0, 100.0), (4, 60.0, 10.0), (1, 62.0, 11.0)]
    points = spark.createDataFrame(rows, "point_id long, lat double, lon double")
    cleaned = stations.clean_station_list(points)
    assert {tuple(r) for r in cleaned.collect()} == {
        (5, 60.0, 10.0, False, 3), (3, 60.0, 10.001, True, 3), (9, 61.0, None, False, None), (8, None, 10.0, False, None),
        (7, 95.0, 10.0, False, None), (2, -30.0, 100.0, False, 2), (4, 60.0, 10.0, False, 3), (1, 62.0, 11.0, False, 1)}
    whole = plans.station_list_cleanup(spark, tables_dir, scratch_dir)
    polled = read_station_csv(spark, f"{scratch_dir}/stations")
    assert whole.count() == read_station_points(spark, tables_dir).count() > polled.count() > 0
    again = stations.clean_station_list(polled)
    assert again.filter("swapped or not poll_point_id <=> point_id").count() == 0


def test_neighbours_across_cells_and_the_date_line(spark):
    # Made-up stations: a ring of four around 179.9 degrees east, one far away, one too warm.
    rows = [("a", 60.0, 179.9, 280.0), ("b", 60.5, -179.9, 281.0), ("c", 61.0, 179.0, 283.0), ("d", 60.2, -179.2, 300.0), ("e", 10.0, 10.0, 300.0)]
    hourly = spark.createDataFrame([(n, DAY, 5, t, la, lo) for n, la, lo, t in rows],
                                   "name string, Date_LTC date, Hour_LTC int, Temperature double, lat_api double, lon_api double")
    found = {r.name: (r.neighbours, r.neighbour_median, r.suspect) for r in stations.check_against_neighbours(hourly).collect()}
    assert found == {"a": (3, 283.0, False), "b": (3, 283.0, False), "c": (3, 281.0, False), "d": (3, 281.0, True)}
    assert stations.check_against_neighbours(hourly, least=4).count() == 0


def test_neighbours_are_compared_without_rows_for_pairs(spark):
    # Made-up temperatures of 300 stations in two hours, some of them far from all others.
    rng = np.random.default_rng(3)
    rows = [(f"s{i}", dt.date(2025, 6, 1), i % 2, float(rng.normal(285, 5)), float(lat), float(lon))
            for i, (lat, lon) in enumerate(zip(rng.uniform(50, 75, 300), rng.uniform(0, 40, 300)))]
    hourly = spark.createDataFrame(rows, "name string, Date_LTC date, Hour_LTC int, Temperature double, lat_api double, lon_api double")
    checked = stations.check_against_neighbours(hourly)
    assert "Join" not in checked._jdf.queryExecution().toString()
    expected = {}
    for name, _, hour, temperature, *place in rows:
        near = [r[3] for r in rows if r[2] == hour and r[0] != name and _km(place, r[4:]) <= 200]
        if len(near) >= 3:
            expected[name] = (len(near), pytest.approx(np.median(near)), abs(temperature - np.median(near)) > 8)
    assert {r.name: (r.neighbours, r.neighbour_median, r.suspect) for r in checked.collect()} == expected
    assert 100 < len(expected) < 300
