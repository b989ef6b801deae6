"""An hourly run with made-up answers: asked again only where needed, also after a stop."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from nordvaer.plans.ingest import read_raw_layer, request_plan
from nordvaer.plans.retries import finish_run, run_journal
from nordvaer.schemas import RESPONSES_SCHEMA

GOOD = '{"weather": [{"description": "rain"}], "dt": 1751364000, "name": "x"}'


def test_a_stopped_run_asks_only_what_is_open(spark, scratch_dir):
    plan = request_plan(spark.createDataFrame([(i, 60.0 + i, 10.0) for i in range(12)], "point_id long, lat double, lon double"))
    asked: Counter = Counter()

    def ask(requests, path):
        # Point i answers at its (i % 4 + 1)-th attempt; before that a made-up error holds a key.
        asked.update((r.point_id, r.attempt) for r in requests.collect())
        good = F.col("attempt") > F.col("point_id") % 4
        (requests.select(F.xxhash64("point_id", "attempt").alias("response_id"), "point_id", "lat_provided", "lon_provided",
                         F.timestamp_seconds(F.lit(1751364000)).alias("polled_at"), F.when(good, 200).cast("int").alias("status"),
                         F.when(good, GOOD).alias("body"), F.when(~good, "failed: http://x?appid=made-up-key").alias("error"))
         .select(*RESPONSES_SCHEMA.fieldNames()).write.parquet(path))
        if stop_after and sum(asked.values()) >= stop_after:
            raise KeyboardInterrupt
        return spark.read.schema(RESPONSES_SCHEMA).parquet(path)

    stop_after = 8
    with pytest.raises(KeyboardInterrupt):
        finish_run(spark, plan, ask, scratch_dir, "run", parts=3)
    kept = {(r.point_id, r.attempt) for r in run_journal(spark, scratch_dir, "run").collect()}
    stop_after = 0
    rows = finish_run(spark, plan, ask, scratch_dir, "run", parts=3).collect()
    expected = {(i, n): n > i % 4 for i in range(12) for n in range(1, min(i % 4 + 1, 3) + 1)}
    assert {(r.point_id, r.attempt): r.accepted for r in rows} == expected and len(rows) == len(expected)
    assert kept and all(asked[k] == 1 for k in kept)
    before = sum(asked.values())
    finish_run(spark, plan, ask, scratch_dir, "run", parts=3)
    assert sum(asked.values()) == before
    assert read_raw_layer(spark, f"{scratch_dir}/raw").count() == spark.read.parquet(f"{scratch_dir}/observations").count() == 9
    given_up = spark.read.parquet(f"{scratch_dir}/quarantine").collect()
    assert {r.point_id for r in given_up} == {3, 7, 11} and all("made-up-key" not in r.error for r in given_up)
