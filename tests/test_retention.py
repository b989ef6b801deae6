"""Compaction of the curated table and the move of old dates to an archive; all readings are made up."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from nordvaer.plans import compaction as C
from nordvaer.plans import retention as R
from nordvaer.schemas import CURATED_SCHEMA
from nordvaer.session import run_database
from nordvaer.sources.tables import curated_projection

D = [dt.date(2025, 6, day) for day in range(1, 6)]


def readings(spark, rows):
    """Curated rows from (name, date, hour, temperature)."""
    return curated_projection(spark.createDataFrame(rows, "name string, Date_LTC date, Hour_LTC int, Temperature double")).coalesce(1)


def counted(df):
    return Counter(tuple(r) for r in df.select(*CURATED_SCHEMA.fieldNames()).collect())


def test_files_of_a_date_are_merged_once(spark):
    table = f"{run_database(spark, 'test_compaction')}.curated"
    hours = [readings(spark, [("a", D[0], hour, 1.0), ("a", D[0], hour, 1.0), (None, None, hour, None)]) for hour in range(3)]
    hours.append(readings(spark, [("b", D[1], 5, 2.0)]))
    for hour in hours:
        C.append_hour(hour, table)
    want = sum((counted(h) for h in hours), Counter())
    assert {tuple(r) for r in C.compact_dates(spark, table).collect()} == {(D[0], 6, 3, 1), (None, 3, 3, 1), (D[1], 1, 1, 1)}
    assert counted(spark.table(table)) == counted(C.read_compacted(spark, table)) == want
    forms = C._forms(spark, table)
    assert forms == {D[0]: [1], None: [1], D[1]: [0]}
    assert {tuple(r)[2:] for r in C.compact_dates(spark, table).collect()} == {(1, 1)} and C._forms(spark, table) == forms
    # Later hours join the merged dates and are merged in their turn.
    C.append_hour(hours[0], table)
    assert counted(C.read_compacted(spark, table)) == want + counted(hours[0])
    assert {tuple(r) for r in C.compact_dates(spark, table).collect()} == {(D[0], 8, 2, 1), (None, 4, 2, 1), (D[1], 1, 1, 1)}
    assert counted(spark.table(table)) == want + counted(hours[0])


def test_a_stopped_or_wrong_merge_hides_and_repeats_nothing(spark, monkeypatch):
    table = f"{run_database(spark, 'test_compaction_stop')}.curated"
    hours = [readings(spark, [("a", day, hour, float(hour)) for day in (D[0], None)]) for hour in range(3)]
    for hour in hours:
        C.append_hour(hour, table)
    want = sum((counted(h) for h in hours), Counter())
    insert = C.insert_partitions
    with monkeypatch.context() as lossy:
        lossy.setattr(C, "insert_partitions", lambda rows, *to, **how: insert(rows.filter("Hour_LTC > 0"), *to, **how))
        with pytest.raises(C.CompactionError):
            C.compact_dates(spark, table)
    assert C._forms(spark, table) == {D[0]: [0, 1], None: [0, 1]}
    assert counted(C.read_compacted(spark, table)) == want
    C.append_hour(hours[1], table)
    assert {tuple(r) for r in C.compact_dates(spark, table).collect()} == {(D[0], 4, 4, 1), (None, 4, 4, 1)}
    assert counted(spark.table(table)) == want + counted(hours[1])


def test_a_large_date_takes_several_files(spark):
    table = f"{run_database(spark, 'test_compaction_large')}.curated"
    for hour in range(12):
        C.append_hour(readings(spark, [(f"station {i}", D[0], hour, i / 7) for i in range(500)]), table)
    size = C._stored(spark.table(table))[D[0]]["bytes"]
    row = C.compact_dates(spark, table, file_bytes=size // 8).first()
    assert row.readings == 6000 and row.files_before == 12 and 1 < row.files_after <= 8
    assert C.compact_dates(spark, table, file_bytes=size // 8).first().files_before == row.files_after


def test_old_dates_move_and_still_answer(spark):
    db = run_database(spark, "test_retention")
    live, archive = f"{db}.live", f"{db}.archive"
    rows = readings(spark, [("a", D[0], 1, 1.0), ("a", D[0], 1, 1.0), ("a", D[2], 1, 2.0), ("a", D[4], 1, 3.0), ("a", None, None, 4.0)])
    rows.write.partitionBy("Date_LTC").format("parquet").saveAsTable(live)

    def answer():
        found = R.hourly_range_with_archive(spark, live, archive, (str(D[0]), 0, str(D[4]), 23), D[3], days=2)
        return [(r.Date_LTC, r.Temperature, r.stored_in) for r in found.collect()]

    before = answer()
    assert before == [(D[0], 1.0, "archive"), (D[2], 2.0, "live"), (D[4], 3.0, "live")]
    for _ in range(2):
        R.roll_over(spark, live, archive, D[3], days=2)
        assert answer() == before
        assert counted(spark.table(live)) + counted(spark.table(archive)) == counted(rows)
        assert {r.Date_LTC for r in spark.table(archive).collect()} == {D[0]}
    late = readings(spark, [("a", D[0], 1, 4.0)])
    for copies in (1, 2):  # the same late row again is one more reading
        late.select(*spark.table(live).columns).write.insertInto(live)
        R.roll_over(spark, live, archive, D[3], days=2)
        assert spark.table(archive).count() == 2 + copies and spark.table(live).filter(f"Date_LTC = DATE '{D[0]}'").isEmpty()
    assert answer()[0] == (D[0], 2.5, "archive")
