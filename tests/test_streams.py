"""Streaming jobs: after a stop, a restart and a replayed batch they equal the batch jobs."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from helpers import duck_over
from helpers import assert_same_rows
from nordvaer.operators.climate import daily_station_summary
from nordvaer.operators.hourly import hourly_means
from nordvaer.plans import ingest, streams
from nordvaer.sources.tables import read_observations, read_responses
from nordvaer.streaming.batches import append_batch, open_row_store, upsert_touched_dates


def land(df, landing, part, parts=2, files=2):
    """Land the ``part``-th of ``parts`` slices of ``df`` (in row order) as ``files`` files."""
    seq = df.withColumn("_seq", F.monotonically_increasing_id())
    cuts = [None] + seq.approxQuantile("_seq", [i / parts for i in range(1, parts)], 0.0) + [None]
    lo, hi = cuts[part], cuts[part + 1]
    rows = seq
    if lo is not None:
        rows = rows.filter(F.col("_seq") >= lo)
    if hi is not None:
        rows = rows.filter(F.col("_seq") < hi)
    rows.repartitionByRange(files, "_seq").drop("_seq").write.mode("append").parquet(landing)


def forget_last_commit(out_dir):
    """Make the last batch look uncommitted, as after a crash between its writes and its commit."""
    commits = sorted(glob.glob(f"{out_dir}/_checkpoint/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def run_twice(spark, df, job, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/job"
    land(df, landing, 0)
    job(spark, landing, out)
    forget_last_commit(out)
    land(df, landing, 1)
    return job(spark, landing, out)


@pytest.fixture(params=["tables", "odd"])
def source(request, tables_dir, odd_dir):
    return tables_dir if request.param == "tables" else odd_dir


def test_hourly_means_stream(spark, odd_dir, scratch_dir):
    source = odd_dir
    obs = read_observations(spark, source)
    got = run_twice(spark, obs, streams.hourly_means_stream, scratch_dir)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in hourly_means(obs).collect()])


def test_daily_summary_stream(spark, odd_dir, scratch_dir):
    source = odd_dir
    obs = read_observations(spark, source)
    got = run_twice(spark, obs, streams.daily_summary_stream, scratch_dir)
    want = daily_station_summary(obs)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_coverage_stream(spark, odd_dir, scratch_dir):
    source = odd_dir
    got = run_twice(spark, read_observations(spark, source), streams.coverage_stream, scratch_dir)
    want = duck_over(source).execute(
        "SELECT Date_LTC, Hour_LTC, count(DISTINCT name) FROM observations "
        "WHERE Date_LTC IS NOT NULL AND Hour_LTC IS NOT NULL GROUP BY 1, 2").fetchall()
    assert_same_rows([tuple(r) for r in got.collect()], want)


def test_ingest_stream_feeds_all_sinks_once(spark, source, scratch_dir):
    responses = read_responses(spark, source)
    curated = run_twice(spark, responses, streams.ingest_stream, scratch_dir)
    batch_out = f"{scratch_dir}/batch"
    want = ingest.curated_ingest(spark, source, out_dir=f"{batch_out}/curated")
    assert_same_rows([tuple(r) for r in curated.collect()], [tuple(r) for r in want.collect()])
    raw = streams.streamed_raw(spark, f"{scratch_dir}/job")
    want_raw = ingest.raw_layer_ingest(spark, source, out_dir=f"{batch_out}/raw")
    assert raw.count() == want_raw.count()
    cols = sorted(set(raw.columns) & set(want_raw.columns))
    assert raw.select(*cols).exceptAll(want_raw.select(*cols)).count() == 0
    quarantine = streams.streamed_quarantine(spark, f"{scratch_dir}/job")
    rejected = ingest.response_triage(spark, source, out_dir=f"{batch_out}/triage").filter(~F.col("accepted"))
    assert_same_rows([tuple(r) for r in quarantine.collect()],
                     [tuple(r) for r in rejected.select("response_id", "reason").collect()])


def test_triage_stream_quarantines_each_reject_once(spark, odd_dir, scratch_dir):
    source = odd_dir
    got = run_twice(spark, read_responses(spark, source), streams.triage_stream, scratch_dir)
    ids = [r.response_id for r in got.collect()]
    assert len(ids) == len(set(ids))
    rejected = ingest.response_triage(spark, source, out_dir=f"{scratch_dir}/batch").filter(~F.col("accepted"))
    assert_same_rows([tuple(r) for r in got.collect()],
                     [tuple(r) for r in rejected.select("response_id", "reason").collect()])


def test_continuous_trigger_picks_up_new_files(spark, odd_dir, scratch_dir):
    obs = read_observations(spark, odd_dir)
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/job"
    land(obs, landing, 0)
    query = streams.run_date_upsert_stream(spark, landing, out, "coverage", streams.coverage,
                                           files_per_batch=10, processing_time="1 second")
    try:
        query.processAllAvailable()
        land(obs, landing, 1)
        query.processAllAvailable()
    finally:
        query.stop()
    got = streams.streamed_table(spark, f"{out}/coverage", streams.COVERAGE_SCHEMA)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in streams.coverage(obs).collect()])


READINGS = "name string, Date_LTC date, Hour_LTC int, Temperature double, Pressure double, Humidity double, Wind_speed double, " \
    "Wind_Deg double, Wind_Gust double, Rain_1h double, lat_api double, lon_api double, Weather_description string"


def made_up_readings(spark, names, days):
    """Made up for the tests: one reading an hour for some stations, and one without a date."""
    rows = [(name, dt.date(2025, 3, 31) + dt.timedelta(days=day), hour, float(hour + day), *[1.0] * 8, "clear")
            for name in names for day in days for hour in range(24)]
    return spark.createDataFrame([*rows, ("undated", None, None, *[None] * 10)], READINGS)


@pytest.mark.parametrize("compute", [hourly_means, daily_station_summary, streams.coverage])
def test_rebuilding_dates_does_not_shuffle_the_history(spark, scratch_dir, compute):
    plans = []

    def watched(rows):
        rebuilt = compute(rows)
        plans.append(rebuilt._jdf.queryExecution().executedPlan().toString())
        return rebuilt

    batches = [made_up_readings(spark, ["a", "b", None], range(3)), made_up_readings(spark, ["b", "c"], range(1, 5))]
    for number, batch in [(0, batches[0]), (1, batches[1]), (1, batches[1])]:  # the last one is a replay
        upsert_touched_dates(batch, number, f"{scratch_dir}/rows", f"{scratch_dir}/table", watched)
    assert len(plans) == 3 and not any("Exchange" in plan for plan in plans)
    want = compute(batches[0].unionByName(batches[1]))
    got = spark.read.schema(want.schema).parquet(f"{scratch_dir}/table").select(*want.columns)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_rows_stored_in_date_folders_are_taken_over(spark, scratch_dir):
    earlier, later = made_up_readings(spark, ["a"], range(3)), made_up_readings(spark, ["b"], range(2, 4))
    append_batch(earlier, 0, f"{scratch_dir}/rows", "Date_LTC")
    upsert_touched_dates(later, 1, f"{scratch_dir}/rows", f"{scratch_dir}/table", hourly_means)
    spark.sql(f"DROP TABLE {open_row_store(spark, f'{scratch_dir}/rows', later.schema)}")  # as in a new session
    upsert_touched_dates(later, 1, f"{scratch_dir}/rows", f"{scratch_dir}/table", hourly_means)
    got = spark.read.parquet(f"{scratch_dir}/table").groupBy("name", F.col("Date_LTC").cast("string")).count().collect()
    assert sorted(tuple(r) for r in got) == [("a", "2025-04-02", 24), ("b", "2025-04-02", 24), ("b", "2025-04-03", 24)]
