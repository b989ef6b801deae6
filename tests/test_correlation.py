"""Correlation of series that hardly vary, which sums alone cannot tell from constant ones."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from nordvaer.operators.correlation import pairwise_correlation


def test_only_constant_series_have_no_correlation(spark):
    # Made-up hourly values; "still" is constant in the hours that "late" shares with it.
    hours = [(dt.date(2025, 6, 1 + h // 24), h % 24) for h in range(96)]
    wave = [np.sin(h / 5) for h in range(96)]
    series = {
        "wave": wave,
        "faint": [280 + (50 if h < 10 else 0) + 1e-7 * wave[h] for h in range(96)],
        "still": [281.0 if h >= 40 else 270.0 + h for h in range(96)],
        "flat": [0.1] * 96,
        "late": [None] * 40 + [x * 2 + h % 3 for h, x in enumerate(wave[40:])],
    }
    rows = [(name, *hours[h], v if v is None else float(v)) for name, values in series.items() for h, v in enumerate(values)]
    table = spark.createDataFrame(rows, "name string, Date_LTC date, Hour_LTC int, v double")
    got = {(r.name_a, r.name_b): r.r for r in pairwise_correlation(table, "v").collect()}
    assert len(got) == 10
    assert {pair for pair, r in got.items() if r is None} == {
        ("faint", "flat"), ("flat", "late"), ("flat", "still"), ("flat", "wave"), ("late", "still")}
    assert got["faint", "late"] == pytest.approx(np.corrcoef(series["faint"][40:], series["late"][40:])[0, 1], abs=1e-5)
    assert got["still", "wave"] == pytest.approx(np.corrcoef(series["still"], wave)[0, 1], abs=1e-9)


def test_stored_data_does_not_grow_with_the_pairs(spark):
    # Made-up hourly values of 400 stations, of which every two share 48 hours; names beyond them have too few.
    table = spark.range(600 * 48).select(
        F.format_string("s%03d", F.floor(F.col("id") / 48)).alias("name"), F.lit(dt.date(2025, 6, 1)).alias("day"), (F.col("id") % 48).cast("int").alias("h"),
        (F.pmod(F.hash("id"), F.lit(100)) / 4).alias("v")).filter("name < 's400' or h < 47").selectExpr(
            "name", "date_add(day, cast(h div 24 as int)) as Date_LTC", "h % 24 as Hour_LTC", "v")
    before = _stored_bytes(spark)
    got = pairwise_correlation(table, "v", stations_per_block=150)
    assert got.agg(F.count("r"), F.count_distinct("name_a", "name_b"), F.min("common_hours")).first() == (79800, 79800, 48)
    assert _stored_bytes(spark) - before < 1_000_000


def _stored_bytes(spark):
    return sum(f.stat().st_size for f in Path(spark.conf.get("spark.checkpoint.dir")).rglob("*") if f.is_file())
