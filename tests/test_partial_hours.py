"""Partial sums of several streams: replays, late rows and stopped compactions count every reading once."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from nordvaer.sources.tables import curated_projection
from nordvaer.streaming import partials

DAY = dt.date(2025, 7, 1)


def readings(spark, *temperatures, name="a", hour=1):
    rows = [(name, DAY, hour, t, f"sky {t}") for t in temperatures]
    return curated_projection(spark.createDataFrame(rows, "name string, Date_LTC date, Hour_LTC int, Temperature double, Weather_description string"))


def test_every_reading_counts_once(spark, scratch_dir, monkeypatch):
    store = f"{scratch_dir}/hours"

    def hours():
        table = partials.hourly_from_partials(partials.stored_partial_hours(spark, store), ("old", "new"))
        return {(r.name, r.Hour_LTC): (r.Temperature, r.Weather_description, r.old_readings, r.new_readings) for r in table.collect()}

    assert hours() == {}
    partials.store_partial_hours(readings(spark, 1.0, 3.0, None), store, "old", 0)
    partials.store_partial_hours(readings(spark, 5.0, float("nan")), store, "old", 1)
    partials.store_partial_hours(readings(spark, 5.0, float("nan")), store, "old", 1)  # a replay
    expected = {("a", 1): (3.0, "sky 1.0", 5, 0)}
    assert hours() == expected
    with monkeypatch.context() as stopped:  # after the merged rows are written, before they are recorded
        stopped.setattr(type(spark), "createDataFrame", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            partials.compact_partial_hours(spark, store)
    assert hours() == expected
    partials.compact_partial_hours(spark, store)
    assert hours() == expected and {r.source[:7] for r in partials.stored_partial_hours(spark, store).collect()} == {"merged-"}
    partials.store_partial_hours(readings(spark, 5.0, float("nan")), store, "old", 1)  # a replay after the compaction
    partials.store_partial_hours(readings(spark, 7.0), store, "new", 0)  # a new stream counts its batches from 0
    partials.store_partial_hours(readings(spark, 2.0, name=None, hour=2), store, "new", 1)
    expected = {("a", 1): (4.0, "sky 1.0", 5, 1), (None, 2): (2.0, "sky 2.0", 0, 1)}
    assert hours() == expected
    partials.compact_partial_hours(spark, store)
    assert hours() == expected


def test_the_hours_of_a_batch_are_written_by_several_tasks(spark, scratch_dir):
    rows = spark.range(4000).selectExpr("concat('s', id) name", "date'2025-07-01' Date_LTC", "1 Hour_LTC", "1.0 Temperature")
    for batch_id in range(2):
        partials.store_partial_hours(curated_projection(rows), scratch_dir, "first", batch_id)
    assert len(spark.read.parquet(scratch_dir).inputFiles()) > 2
    partials.compact_partial_hours(spark, scratch_dir)
    merged = partials.stored_partial_hours(spark, scratch_dir)
    assert merged.select(F.input_file_name()).distinct().count() > 1 and merged.count() == 4000
