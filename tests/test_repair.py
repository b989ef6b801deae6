"""Repair, recovery and archiving on a few rows: nothing is lost or repeated, also when a run is repeated."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from nordvaer.operators.repair import reconcile
from nordvaer.plans import maintenance as M
from nordvaer.session import run_database
from nordvaer.sources.tables import append_observations, curated_projection, read_curated_layer

D = [dt.date(2025, 7, d) for d in range(1, 6)]


def curated(spark, rows):
    return curated_projection(spark.createDataFrame(rows, "name string, Date_LTC date, Hour_LTC int, Temperature double"))


def test_a_table_is_put_right_and_then_left_alone(spark, scratch_dir):
    a, b, c, d, e = D
    right = [("x", a, 1, 1.0), ("x", a, 1, 1.0), ("y", a, 2, None), ("x", b, 1, 2.0), (None, None, None, 3.0), ("z", c, 0, 4.0)]
    # One copy and one row lacking, one too many, a changed value, a date that should not be there.
    held = [("x", a, 1, 1.0), ("x", b, 1, 2.0), ("x", b, 1, 2.0), (None, None, None, 5.0), ("z", c, 0, 4.0), ("w", e, 1, 1.0)]
    path = f"{scratch_dir}/observations"
    append_observations(curated(spark, held), path)
    report = {r.Date_LTC: tuple(r)[1:] for r in reconcile(curated(spark, right), path).collect()}
    assert report == {a: (3, 1, 2, 0), b: (1, 2, 0, 1), c: (1, 1, 0, 0), None: (1, 1, 1, 1), e: (0, 1, 0, 1)}
    table = read_curated_layer(spark, path)
    assert Counter(map(tuple, table.collect())) == Counter(map(tuple, curated(spark, right).collect()))
    files = set(table.inputFiles())
    again = reconcile(curated(spark, right), path)
    assert again.filter("missing_rows > 0 or surplus_rows > 0").count() == 0
    assert set(read_curated_layer(spark, path).inputFiles()) == files


def raw(spark, rows, extra=""):
    return spark.createDataFrame(rows, f"name string, dt bigint, main_temp double, {extra}ingest_date date")


def test_the_latest_snapshot_and_the_days_since(spark):
    db = run_database(spark, "test_recovery")
    rows = raw(spark, [("a", 1751320800, 1.0, D[0]), ("a", 1751320800, 1.0, D[0]), ("b", 1751320800, 2.0, D[2]), ("late", 100, 3.0, D[3])])
    lost = M.restore_observations(spark, f"{db}.snapshots", rows, f"{db}.restored")
    assert Counter(r.restored_from for r in lost.collect()) == {"raw": 4}
    for day in (D[1], D[3]):
        M.snapshot_table(spark, M.P.curate_raw(rows.filter(rows.ingest_date < day)), f"{db}.snapshots", day)
    for _ in range(2):
        found = M.restore_observations(spark, f"{db}.snapshots", rows, f"{db}.restored").collect()
        assert Counter((r.name, r.restored_from) for r in found) == {("a", "snapshot"): 2, ("b", "snapshot"): 1, ("late", "raw"): 1}


def test_closed_days_move_and_late_rows_join_them(spark, monkeypatch):
    db = run_database(spark, "test_backlog")
    table, archive = f"{db}.raw", f"{db}.archive"
    M.append_raw_table(raw(spark, [("a", 1, 1.0, D[0]), ("a", 1, 1.0, D[0]), ("b", 2, None, D[1]), ("c", 3, 3.0, D[2])]), table)
    M.append_raw_table(raw(spark, [("d", 4, 4.0, "new", D[1])], "main_dew string, "), table)

    def run(as_of=D[2]):
        return {r.ingest_date: tuple(r)[1:] for r in M.archive_closed_days(spark, table, archive, as_of).collect()}

    def stored(name):
        return Counter((r.name, r.main_dew, r.ingest_date) for r in spark.table(name).collect())

    # A run whose copies are incomplete leaves the raw days in place, and the next one replaces the copies.
    with monkeypatch.context() as broken:
        insert = M._insert_days
        broken.setattr(M, "_insert_days", lambda rows, *where: insert(rows.filter("name = 'b'"), *where))
        with pytest.raises(M.ArchiveVerificationError):
            run()
    assert spark.table(table).count() == 5
    assert run() == {D[0]: (2, 2, 0), D[1]: (2, 2, 0), D[2]: (1, 0, 1)}
    assert run() == {D[2]: (1, 0, 1)}
    first = {("a", None, D[0]): 2, ("b", None, D[1]): 1, ("d", "new", D[1]): 1}
    assert stored(archive) == first and stored(table) == {("c", None, D[2]): 1}
    M.append_raw_table(raw(spark, [("late", 9, 9.0, D[0])]), table)
    assert run()[D[0]] == (1, 1, 0)
    assert stored(archive) == first | {("late", None, D[0]): 1}
    # The same late row, delivered again, is one more row.
    M.append_raw_table(raw(spark, [("late", 9, 9.0, D[0])]), table)
    # This run stops after recording the move, before the day leaves the raw table.
    sql = spark.sql
    with monkeypatch.context() as stopped:
        def stop(text, *args, **kwargs):
            if "DROP" in text:
                raise InterruptedError
            return sql(text, *args, **kwargs)
        stopped.setattr(spark, "sql", stop)
        with pytest.raises(InterruptedError):
            run()
    M.append_raw_table(raw(spark, [("later", 10, 9.0, D[0])]), table)
    run()
    assert stored(archive) == first | {("late", None, D[0]): 2, ("later", None, D[0]): 1}
    assert stored(table) == {("c", None, D[2]): 1}
