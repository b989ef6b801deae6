"""Upkeep jobs: reruns replace instead of adding, verification guards deletion."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from nordvaer.operators.hourly import hourly_means
from nordvaer.operators.maintenance import fingerprint
from nordvaer.plans import maintenance as M
from nordvaer.session import run_database
from nordvaer.sources.tables import append_observations, read_curated_layer, read_observations

RAW_COLUMNS = "name string, dt bigint, lat_provided double, lon_provided double, coord_lat double, " \
              "coord_lon double, main_temp double, weather_description string, ingest_date date"


def _raw(spark):
    d1, d2 = dt.date(2025, 6, 29), dt.date(2025, 6, 30)
    rows = [
        ("A", 1751234400, 60.0, 10.0, 60.01, 10.02, 290.0, "clear sky", d1),
        ("A", 1751234400, 60.0, 10.0, 60.01, 10.02, 290.0, "clear sky", d1),  # stored twice
        ("B", None, 61.0, 11.0, None, None, None, None, d1),
        ("B", 1751320800, 61.0, 11.0, 61.0, 11.0, 285.5, "light rain", d2),
    ]
    return spark.createDataFrame(rows, RAW_COLUMNS)


def test_fingerprint_counts_repeats_and_ignores_order(spark):
    df = _raw(spark)
    assert fingerprint(df) == fingerprint(df.orderBy(F.desc("name")).repartition(3))
    assert fingerprint(df)[0] == 4
    assert fingerprint(df) != fingerprint(df.dropDuplicates())


def test_snapshot_rerun_replaces_the_day(spark, tables_dir):
    db = run_database(spark, "test_snapshot")
    src = read_observations(spark, tables_dir)
    for _ in range(2):
        snap = M.observations_snapshot(spark, tables_dir, "2025-06-29", database=db)
    M.observations_snapshot(spark, tables_dir, "2025-07-06", database=db)
    assert snap.count() == src.count()
    assert snap.drop("snapshot_date").exceptAll(src).count() == 0
    per_day = dict(spark.table(f"{db}.observations_snapshots").groupBy("snapshot_date").count().collect())
    assert per_day == {dt.date(2025, 6, 29): src.count(), dt.date(2025, 7, 6): src.count()}


def test_snapshot_of_missing_source_is_empty(spark, scratch_dir):
    assert M.observations_snapshot(spark, f"{scratch_dir}/nothing").count() == 0


def test_archive_copies_verifies_and_drops_one_day(spark):
    db = run_database(spark, "test_archive")
    _raw(spark).write.partitionBy("ingest_date").format("parquet").saveAsTable(f"{db}.raw")
    out = M.archive_raw_day(spark, f"{db}.raw", f"{db}.archive", "2025-06-30").collect()
    assert [tuple(r) for r in out] == [(dt.date(2025, 6, 29), 3, True)]
    assert spark.table(f"{db}.archive").count() == 3
    assert [r.ingest_date for r in spark.table(f"{db}.raw").select("ingest_date").collect()] \
        == [dt.date(2025, 6, 30)]
    again = M.archive_raw_day(spark, f"{db}.raw", f"{db}.archive", "2025-06-30").collect()
    assert [tuple(r) for r in again] == [(dt.date(2025, 6, 29), 0, False)]
    assert spark.table(f"{db}.archive").count() == 3
    next_day = M.archive_raw_day(spark, f"{db}.raw", f"{db}.archive", "2025-07-01").collect()
    assert [tuple(r) for r in next_day] == [(dt.date(2025, 6, 30), 1, True)]
    assert dict(spark.table(f"{db}.archive").groupBy("ingest_date").count().collect()) == \
        {dt.date(2025, 6, 29): 3, dt.date(2025, 6, 30): 1}
    assert spark.table(f"{db}.raw").count() == 0


def test_archive_keeps_source_when_copy_differs(spark, monkeypatch):
    db = run_database(spark, "test_archive_fail")
    _raw(spark).write.partitionBy("ingest_date").format("parquet").saveAsTable(f"{db}.raw")
    real = M.fingerprint
    calls = []

    def lossy(df):
        calls.append(1)
        n, s = real(df)
        return (n - 1, s) if len(calls) == 2 else (n, s)

    monkeypatch.setattr(M, "fingerprint", lossy)
    with pytest.raises(M.ArchiveVerificationError):
        M.archive_raw_day(spark, f"{db}.raw", f"{db}.archive", "2025-06-30")
    assert spark.table(f"{db}.raw").count() == 4


def test_recurate_is_idempotent_and_resumes(spark, scratch_dir):
    raw = _raw(spark)
    first = M.recurate_from_raw(spark, raw, scratch_dir, days_per_job=1)
    assert first.count() == 4
    again = M.recurate_from_raw(spark, raw, scratch_dir)
    assert again.count() == 4
    forced = M.recurate_from_raw(spark, raw, scratch_dir, days=["2025-06-29"])
    assert forced.count() == 4
    row = forced.filter(F.col("dt") == 1751320800).first()
    assert (row.Date_LTC, row.Hour_LTC, row.lat_api, row.Temperature) == \
        (dt.date(2025, 7, 1), 0, 61.0, 285.5)
    nodt = forced.filter(F.col("dt").isNull()).first()
    assert nodt.Date_LTC is None and nodt.Hour_LTC is None


def test_recurate_after_a_stop_redoes_only_unfinished_days(spark, scratch_dir):
    raw = _raw(spark)
    M.recurate_from_raw(spark, raw.filter(F.col("ingest_date") == dt.date(2025, 6, 29)), scratch_dir)
    progress = f"{scratch_dir}/_progress"
    assert [d for d, _, _ in M._open_days(spark, raw, progress)] == [dt.date(2025, 6, 30)]
    out = M.recurate_from_raw(spark, raw, scratch_dir)
    assert out.count() == 4
    assert M._open_days(spark, raw, progress) == []


def test_hourly_merge_replaces_only_touched_dates(spark, tables_dir, scratch_dir):
    obs = read_observations(spark, tables_dir)
    dates = sorted(r[0] for r in obs.select("Date_LTC").distinct().collect() if r[0] is not None)
    cut = dates[len(dates) // 2]
    history = obs.filter(F.col("Date_LTC").isNull() | (F.col("Date_LTC") < cut))
    batch = obs.filter(F.col("Date_LTC") >= cut)
    store, hourly = f"{scratch_dir}/obs", f"{scratch_dir}/hourly"
    append_observations(history, store)
    M.write_hourly_table(hourly_means(read_curated_layer(spark, store)), hourly)
    append_observations(batch, store)
    for _ in range(2):
        merged = M.merge_hourly_batch(spark, hourly, read_curated_layer(spark, store), batch)
    want = hourly_means(obs)
    assert merged.count() == want.count()
    assert merged.exceptAll(want).count() == 0 and want.exceptAll(merged).count() == 0


def _partition_files(path):
    import os
    out = {}
    for d in sorted(os.listdir(path)):
        if d.startswith("Date_LTC="):
            full = os.path.join(path, d)
            out[d] = sorted(f for f in os.listdir(full) if f.endswith(".parquet"))
    return out


def test_late_batch_rewrites_only_its_own_dates(spark, tables_dir, scratch_dir):
    obs = read_observations(spark, tables_dir)
    dates = sorted(r[0] for r in obs.select("Date_LTC").distinct().collect() if r[0] is not None)
    late_date = dates[0]
    late = obs.filter(F.col("Date_LTC") == late_date)
    on_time = obs.filter(F.col("Date_LTC").isNull() | (F.col("Date_LTC") != late_date))
    store, hourly = f"{scratch_dir}/obs", f"{scratch_dir}/hourly"
    append_observations(on_time, store)
    M.write_hourly_table(hourly_means(read_curated_layer(spark, store)), hourly)
    before = _partition_files(hourly)

    # the late rows arrive after every newer date is already stored
    append_observations(late, store)
    merged = M.merge_hourly_batch(spark, hourly, read_curated_layer(spark, store), late)
    after = _partition_files(hourly)

    late_dir = f"Date_LTC={late_date}"
    assert late_dir in after
    assert {k: v for k, v in after.items() if k != late_dir} == \
        {k: v for k, v in before.items() if k != late_dir}
    want = hourly_means(obs)
    assert merged.exceptAll(want).count() == 0 and want.exceptAll(merged).count() == 0
