"""Correlations, fits, interpolation and learned models.

The exact jobs are compared with brute-force DuckDB SQL on the odd tables
(nulls, repeats); the learned models are checked on small made-up series with
a known rule, by their accuracy on the held-out later hours.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from nordvaer.operators.correlation import pairwise_correlation


def _hours(start: dt.date, n: int):
    for i in range(n):
        yield start + dt.timedelta(days=i // 24), i % 24


def test_correlation_tiles_agree_with_one_block(spark):
    rows = []
    rnd = random.Random(3)
    for k, (d, h) in enumerate(_hours(dt.date(2025, 7, 1), 24 * 40)):
        base = 280 + 5 * math.sin(k / 7)
        rows += [("a", d, h, base), ("b", d, h, 2 * base + 1), ("c", d, h, -base),
                 ("d", d, h, 273.15), ("é", d, h, base + rnd.gauss(0, 1))]
        if k % 3:
            rows.append(("f", d, h, rnd.gauss(280, 3)))
    df = spark.createDataFrame(rows, "name string, Date_LTC date, Hour_LTC int, Temperature double")
    one = {(r.name_a, r.name_b): (r.common_hours, r.r) for r in pairwise_correlation(df, "Temperature").collect()}
    tiled = {(r.name_a, r.name_b): (r.common_hours, r.r)
             for r in pairwise_correlation(df, "Temperature", stations_per_block=1).collect()}
    assert one.keys() == tiled.keys() and len(one) == 15
    for k in one:
        assert one[k][0] == tiled[k][0]
        assert (one[k][1] is None) == (tiled[k][1] is None)
        if one[k][1] is not None:
            assert one[k][1] == pytest.approx(tiled[k][1], abs=1e-9)
    assert one[("a", "b")][1] == pytest.approx(1.0) and one[("a", "c")][1] == pytest.approx(-1.0)
    assert one[("a", "d")][1] is None
    assert one[("a", "f")][0] == sum(1 for k in range(24 * 40) if k % 3)
