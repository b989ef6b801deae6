"""Rules of triage, the raw layer and upkeep on small bodies made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from nordvaer.operators.maintenance import fingerprint
from nordvaer.plans import ingest, maintenance
from nordvaer.schemas import RESPONSES_SCHEMA

GOOD = '"weather":[{"description":"rain"}]'


def responses(spark, bodies, day=1):
    at = dt.datetime(2025, 7, day, 12, tzinfo=dt.timezone.utc)
    rows = [{"response_id": i, "point_id": i, "polled_at": at, "status": 200, "body": b} for i, b in enumerate(bodies)]
    return spark.createDataFrame([tuple(r.get(c) for c in RESPONSES_SCHEMA.fieldNames()) for r in rows], RESPONSES_SCHEMA)


@pytest.mark.parametrize("body, reason", [
    ("{%s}" % GOOD, None), ('{"a":1,"a":2,%s}' % GOOD, None), ("\n {%s}\n" % GOOD, None), ('{"a":1} {%s}' % GOOD, "bad_json"), ("{%s} junk}" % GOOD, "bad_json"),
    ("{%s},{%s}" % (GOOD, GOOD), "bad_json"), ("{%s}] [{}" % GOOD, "bad_json"), ("[{%s}]" % GOOD, "bad_json"), ("", "bad_json"),
    ("null", "bad_json"), ('"{}"', "bad_json"), ("{%s" % GOOD, "bad_json"), ("{}", "no_condition"), ('{"weather":[]}', "no_condition")])
def test_exactly_one_object_is_accepted(spark, body, reason):
    assert ingest.P.with_triage(responses(spark, [body])).first()["reason"] == reason


def test_only_numbers_are_measures(spark):
    body = json.dumps({"weather": [{}], "main": {"temp": True, "pressure": "1013", "humidity": 80}, "dt": "5"})
    row = ingest.P.curate(ingest.P.with_triage(responses(spark, [body]))).first()
    assert (row.Temperature, row.Pressure, row.Humidity, row.dt) == (None, None, 80.0, None)


def test_batches_with_changing_members_stay_readable(spark, scratch_dir):
    path = f"{scratch_dir}/raw"
    changing = [{"x": None, "name": "null", "tags": [1, "a"]}, {"x": 5}, {"x": "five"}, {"x": {"y": 1}}, {"name": "a", "Name": "b", "NAME": "c"}, {"x_y": 2, "x": {"y": 3}}]
    for i, extra in enumerate(changing):
        staged = ingest.P.with_triage(responses(spark, [json.dumps({"weather": [{"id": 1}], **extra})], day=i + 1))
        assert ingest.write_raw(staged, path)
    rows = {r.ingest_date.day: r.asDict() for r in ingest.read_raw_layer(spark, path).collect()}
    assert (rows[1]["x"], rows[2]["x"], rows[3]["x_text"], rows[4]["x_y"], rows[5]["name"]) == (None, 5.0, "five", 1.0, "a")
    assert (rows[1]["name"], rows[1]["tags"]) == ("null", '[1,"a"]')
    assert {"b", "c"} <= set(rows[5].values()) and {2.0, 3.0} <= set(rows[6].values())


def test_fields_recorded_day_by_day_as_all_at_once(spark, scratch_dir):
    first = [{"a": 1, "b": {"c": "x", "d": [1]}}, {"a": "2", "b": 5, "e": None}]
    second = [{"a": 1.5, "b": {"c": True}, "A": "x"}]
    days = [ingest.P.with_triage(responses(spark, [json.dumps({"weather": [{"id": 1}, {"id": "2", "z": 1}], **b}) for b in batch], day))
            for day, batch in enumerate((first, second), 1)]
    for day in [*days, days[1]]:
        ingest.record_fields(day, f"{scratch_dir}/each")
    ingest.record_fields(days[0].unionByName(days[1]), f"{scratch_dir}/all")
    each, at_once = (sorted(map(tuple, ingest.P.field_registry(spark.read.parquet(f"{scratch_dir}/{f}")).collect())) for f in ("each", "all"))
    one, two = dt.date(2025, 7, 1), dt.date(2025, 7, 2)
    assert each == at_once == [("A", "text", two, two, 1, 0), ("a", "number", one, two, 3, 1), ("b", "number", one, one, 1, 0),
                               ("b.c", "text", one, two, 2, 1), ("weather.id", "number", one, two, 3, 0)]


def test_new_fields_keep_their_name_and_stay_numbers(spark, scratch_dir):
    path = f"{scratch_dir}/raw"
    bodies = [{"main": {"dew_point": 1}, "uvIndex": 2}, {"main": {"dew_point": 1.5}, "uvIndex": 3}]
    late = [{"main": {"dew_point": "n/a", "pressure": "high"}, "uvindex": 7}, {"main": {"dew_point": 2}, "uvIndex": {"now": 4}}]
    for day, batch in enumerate((bodies, late), 1):
        assert ingest.write_raw(ingest.P.with_triage(responses(spark, [json.dumps({"weather": [{}], **b}) for b in batch], day)), path)
    spark.conf.set("spark.sql.caseSensitive", "true")  # to tell the made-up names apart
    try:
        first = ingest.read_raw_layer(spark, path, ["2025-07-01"])
        assert dict(first.dtypes)["main_dew_point"] == dict(first.dtypes)["uvIndex"] == "double"
        assert sorted((r.main_dew_point, r.uvIndex) for r in first.collect()) == [(1.0, 2.0), (1.5, 3.0)]
        second = {r.main_dew_point: r.asDict() for r in ingest.read_raw_layer(spark, path, [dt.date(2025, 7, 2)]).collect()}
        assert (second[None]["main_dew_point_text"], second[None]["main_pressure_text"]) == ("n/a", "high")
        assert 7.0 in second[None].values() and second[None]["uvIndex"] is None and second[2.0]["uvIndex_now"] == 4.0
    finally:
        spark.conf.unset("spark.sql.caseSensitive")


def test_checksum_tells_nulls_apart(spark):
    rows = lambda *r: spark.createDataFrame(r, "a long, b long")
    assert fingerprint(rows((1, None))) != fingerprint(rows((None, 1)))
    assert fingerprint(rows((1, None), (2, 3))) == fingerprint(rows((2, 3), (1, None)))


def test_rows_that_reach_a_finished_day_are_rebuilt(spark, scratch_dir):
    day = dt.date(2025, 7, 1)
    raw = spark.createDataFrame([("a", 1751371200, day), ("late", 1751371300, day)], "name string, dt long, ingest_date date")
    assert maintenance.recurate_from_raw(spark, raw.filter("name = 'a'"), scratch_dir).count() == 1
    assert maintenance.recurate_from_raw(spark, raw, scratch_dir).count() == 2


def test_poll_time_does_not_depend_on_the_session_zone(spark, tables_dir, scratch_dir):
    before = dt.datetime.now(dt.timezone.utc).timestamp()
    sent = ingest.fetch_observations(spark, tables_dir, out_dir=scratch_dir, transport=lambda url: (200, "{}", None))
    seconds = sent.agg(F.min(F.unix_seconds("polled_at"))).first()[0]
    assert 0 <= seconds - int(before) < 600
