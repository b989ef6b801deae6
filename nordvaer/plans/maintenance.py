"""Upkeep jobs: snapshots, raw-day archiving, rebuilds from raw, hourly upserts.

Each job rewrites whole partitions, so a rerun replaces rather than adds rows
and a failed run can simply be run again.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nordvaer.operators import payload as P
from nordvaer.operators.hourly import hourly_means
from nordvaer.operators.maintenance import (
    distinct_values,
    fingerprint,
    fingerprint_columns,
    insert_partitions,
    overwrite_partitions,
    overwrite_table_partition,
)
from nordvaer.plans.ingest import stage_triaged
from nordvaer.schemas import CURATED_COLUMNS, CURATED_SCHEMA, HOURLY_COLUMNS, HOURLY_SCHEMA
from nordvaer.session import run_database, run_dir
from nordvaer.sources.tables import path_exists, read_observations, read_responses, table_path
from nordvaer.streaming.batches import upsert_touched_dates

# Default days of the weekly snapshot and of the raw archive run.
SNAPSHOT_AS_OF = "2025-06-29"
ARCHIVE_AS_OF = "2025-07-01"
BACKLOG_AS_OF = "2025-09-01"
# Ingest days rebuilt per job of a backfill; progress is recorded per group.
BACKFILL_DAYS_PER_JOB = 14


def _date(d) -> _dt.date:
    return d if isinstance(d, _dt.date) else _dt.date.fromisoformat(str(d))


# ---------------------------------------------------------------------------
# Weekly snapshot of the curated table.

SNAPSHOT_SCHEMA = T.StructType(CURATED_SCHEMA.fields + [T.StructField("snapshot_date", T.DateType())])


def snapshot_table(spark: SparkSession, source: DataFrame, table: str, as_of) -> DataFrame:
    """Write a full copy of ``source`` as the ``snapshot_date = as_of`` partition of ``table``.

    The table is a managed catalog table partitioned by ``snapshot_date``; a
    second run for the same day replaces that day's partition and leaves other
    snapshots alone.  The copy is a plain scan and write: no shuffle, one
    output file per input split.  Returns the snapshot read back.
    """
    day = _date(as_of)
    rows = source.select(*CURATED_COLUMNS, F.lit(day).alias("snapshot_date"))
    overwrite_table_partition(rows, table, "snapshot_date", day)
    return spark.table(table).filter(F.col("snapshot_date") == F.lit(day))


def observations_snapshot(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF,
                          database: str | None = None) -> DataFrame:
    """Dated full copy of the observations table, written beside it in the catalog.

    A missing source writes nothing and returns no rows.
    """
    if not path_exists(spark, table_path(tables_dir, "observations")):
        return spark.createDataFrame([], SNAPSHOT_SCHEMA)
    db = database or run_database(spark, "observations_snapshot")
    return snapshot_table(spark, read_observations(spark, tables_dir),
                          f"{db}.observations_snapshots", as_of)


def restore_observations(spark: SparkSession, snapshots: str, raw: DataFrame, table: str) -> DataFrame:
    """Rebuild the lost curated table from its latest snapshot and the raw days since.

    ``snapshots`` is the table that :func:`snapshot_table` writes.  Its latest
    ``snapshot_date`` comes from the list of partitions; only that copy and the
    raw days from that date on are read.  A late observation belongs to the day
    on which it was stored.  The rows replace ``table``, so a second run gives the
    same ones.  Without a snapshot all rows come from the raw layer.  Returns the
    curated columns and ``restored_from``, 'snapshot' or 'raw'.
    """
    dates = ([r[0].partition("=")[2] for r in spark.sql(f"SHOW PARTITIONS {snapshots}").collect()]
             if spark.catalog.tableExists(snapshots) else [])
    if dates:
        latest = F.lit(_date(max(dates)))
        copy = spark.table(snapshots).filter(F.col("snapshot_date") == latest)
        since = P.curate_raw(raw.filter(F.col("ingest_date") >= latest)).withColumn("restored_from", F.lit("raw"))
        rows = copy.select(*CURATED_COLUMNS, F.lit("snapshot").alias("restored_from")).unionByName(since)
    else:
        rows = P.curate_raw(raw).withColumn("restored_from", F.lit("raw"))
    rows.write.mode("overwrite").format("parquet").saveAsTable(table)
    return spark.table(table)


# ---------------------------------------------------------------------------
# Archive one raw day, then drop it from the raw table.

ARCHIVE_RESULT_SCHEMA = T.StructType([
    T.StructField("ingest_date", T.DateType()),
    T.StructField("rows_copied", T.LongType()),
    T.StructField("source_removed", T.BooleanType()),
])


class ArchiveVerificationError(RuntimeError):
    """The archived copy does not hold the same rows as the source day."""


def archive_raw_day(spark: SparkSession, raw_table: str, archive_table: str, as_of) -> DataFrame:
    """Copy the day before ``as_of`` from ``raw_table`` into ``archive_table``, verify, then drop it.

    Both are managed catalog tables partitioned by ``ingest_date``.  The copy
    replaces that day's archive partition (a rerun copies again), and is
    compared with the source by row count and an order-free checksum of all
    columns.  Only when both match is the source partition dropped through the
    catalog; on a mismatch the source stays and ``ArchiveVerificationError`` is
    raised.  A day without rows is a no-op.  Returns one row: the day, the
    rows copied and whether the source partition was removed.
    """
    day = _date(as_of) - _dt.timedelta(days=1)
    source = spark.table(raw_table).filter(F.col("ingest_date") == F.lit(day))
    n, checksum = fingerprint(source)
    if n == 0:
        return spark.createDataFrame([(day, 0, False)], ARCHIVE_RESULT_SCHEMA)
    overwrite_table_partition(source, archive_table, "ingest_date", day)
    copy = spark.table(archive_table).filter(F.col("ingest_date") == F.lit(day))
    copied = fingerprint(copy.select(*source.columns))
    if copied != (n, checksum):
        raise ArchiveVerificationError(
            f"archive of {day} holds {copied[0]} rows (checksum {copied[1]}), "
            f"source holds {n} (checksum {checksum}); source kept")
    spark.sql(f"ALTER TABLE {raw_table} DROP IF EXISTS PARTITION (ingest_date = DATE '{day}')")
    spark.catalog.refreshTable(raw_table)
    return spark.createDataFrame([(day, n, True)], ARCHIVE_RESULT_SCHEMA)


def _grow(spark: SparkSession, table: str, df: DataFrame) -> None:
    """Give ``table`` the columns of ``df`` that it lacks; older rows have NULL there."""
    known = {c.lower() for c in spark.table(table).columns}
    new = [f for f in df.schema.fields if f.name.lower() not in known]
    if new:
        path = lambda f: f.metadata.get("comment", "").replace("\\", "\\\\").replace("'", "\\'")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()} COMMENT '{path(f)}'" for f in new)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({columns})")


def _insert_days(df: DataFrame, table: str, overwrite: bool, day_col: str = "ingest_date") -> None:
    """Add rows by column name to ``table``, partitioned by ``day_col``, or replace the days that they belong to."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        df.hint("rebalance", day_col).write.partitionBy(day_col).format("parquet").saveAsTable(table)
        return
    _grow(spark, table, df)
    rows = df.select(*(F.col(f"`{f.name}`") if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in spark.table(table).schema.fields))
    insert_partitions(rows.hint("rebalance", day_col), table, overwrite)


def append_raw_table(batch: DataFrame, table: str) -> None:
    """Append flattened responses to the raw table, whose columns grow with the fields that the provider sends."""
    _insert_days(batch, table, overwrite=False)


def flatten_for_table(accepted: DataFrame, table: str) -> DataFrame:
    """Raw-layer rows with the columns that ``table`` has for their fields; it names each column's path in the comment."""
    spark = accepted.sparkSession
    fields = spark.table(table).schema.fields if spark.catalog.tableExists(table) else []
    known = {f.metadata["comment"]: (f.name, f.dataType.simpleString()) for f in fields if "comment" in f.metadata}
    return P.flatten_payload(accepted, P.raw_columns(P.discover_leaves(accepted), known))


def _days(rows: DataFrame, day_col: str) -> dict:
    """(rows, checksum) of every day.  NULLs are skipped, so a new, empty column changes nothing."""
    values = [(c, F.col(f"`{c}`")) for c in rows.columns if c != day_col]
    fields = [F.when(v.isNotNull(), F.xxhash64(F.lit(c), v).cast("decimal(20,0)")).otherwise(0) for c, v in values]
    whole = F.xxhash64(sum(fields, F.lit(0).cast("decimal(20,0)")))
    found = rows.groupBy(day_col).agg(F.count(F.lit(1)).alias("n"), F.sum(whole.cast("decimal(20,0)")).alias("s"))
    return {r[day_col]: (r["n"], int(r["s"])) for r in found.collect()}


def archive_closed_days(spark: SparkSession, table: str, archive_table: str, before, day_col: str = "ingest_date") -> DataFrame:
    """Move every day earlier than ``before`` from ``table`` to its dated partition of the archive.

    Both are managed catalog tables partitioned by ``day_col``.  All closed days are
    copied in one job, replacing what an interrupted run left behind.  A day leaves
    ``table`` once its copy has the same number of rows and the same checksum over all
    columns.  A day that fails stays where it is; when all others are done,
    :class:`ArchiveVerificationError` names it.  Rows without a day stay.

    ``<archive_table>_moved`` names every data file whose rows are in the archive.  Rows
    that reach ``table`` for a day already archived come in new files and are added to
    that day's archive, once even if the run that adds them is interrupted.  Returns one
    row per day held at the start: ``raw_rows`` then, ``archived_rows`` and
    ``remaining_rows`` now.
    """
    held_at_start = _days(spark.table(table), day_col) if spark.catalog.tableExists(table) else {}
    closed = sorted(d for d in held_at_start if d is not None and d < _date(before))
    log = f"{archive_table}_moved"
    day = F.col(day_col)
    totals = {}  # what the archive holds of a day after its earlier moves
    if closed and spark.catalog.tableExists(log):
        latest = spark.table(log).filter(day.isin(closed)).groupBy(day_col).agg(F.max_by(F.struct("total_n", "total_s"), "finished").alias("r"))
        totals = {r[day_col]: tuple(map(int, r["r"])) for r in latest.collect()}

    def not_moved(days: list) -> DataFrame:
        rows = spark.table(table).filter(day.isin(days))
        if totals.keys().isdisjoint(days):
            return rows
        moved = spark.table(log).filter(day.isin(days)).select(F.col("file").alias("_file"))
        return rows.withColumn("_file", F.col("_metadata.file_name")).join(moved, "_file", "left_anti").drop("_file")

    def archived() -> dict:
        if not closed or not spark.catalog.tableExists(archive_table):
            return {}
        return _days(spark.table(archive_table).filter(day.isin(closed)), day_col)

    new = {d: held_at_start[d] for d in closed if d not in totals}
    if totals:
        new |= _days(not_moved(list(totals)), day_col)
    due = {d: tuple(map(sum, zip(totals.get(d, (0, 0)), new.get(d, (0, 0))))) for d in closed}
    held = archived()
    to_copy = [d for d in closed if held.get(d) != due[d]]
    if to_copy:
        rows = not_moved(to_copy)
        late = [d for d in to_copy if d in totals]
        if late:
            # The archive is read and written here, so the joined rows are stored first.
            path = run_dir(spark, "late-days")
            earlier = spark.table(archive_table).filter(day.isin(late))
            rows.unionByName(earlier, allowMissingColumns=True).write.parquet(path)
            rows = spark.read.parquet(path)
        _insert_days(rows, archive_table, True, day_col)
        held = archived()
    verified = [d for d in closed if held.get(d) == due[d]]
    if verified:
        now = _dt.datetime.now(_dt.timezone.utc)
        sums = spark.createDataFrame([(d, due[d][0], Decimal(due[d][1]), now) for d in verified],
                                     f"{day_col} date, total_n long, total_s decimal(38,0), finished timestamp")
        files = spark.table(table).filter(day.isin(verified)).select(day, F.col("_metadata.file_name").alias("file")).distinct()
        # One file, so that the record of a run appears as a whole.
        files.join(F.broadcast(sums), day_col).coalesce(1).write.mode("append").format("parquet").saveAsTable(log)
        days = ", ".join(f"PARTITION ({day_col} = DATE '{d}')" for d in verified)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {days}")
        spark.catalog.refreshTable(table)
    failed = sorted(set(closed) - set(verified))
    if failed:
        raise ArchiveVerificationError(f"the copies of {', '.join(map(str, failed))} differ from {table}, which keeps these days")
    return spark.createDataFrame([(d, n, n if d in verified else 0, 0 if d in verified else n) for d, (n, _) in held_at_start.items()],
                                 f"{day_col} date, raw_rows long, archived_rows long, remaining_rows long")


def raw_layer_archive_backlog(spark: SparkSession, tables_dir: str, as_of=BACKLOG_AS_OF, database: str | None = None) -> DataFrame:
    """Ingest all responses into a raw table and archive every day of it that is closed."""
    db = database or run_database(spark, "raw_archive_backlog")
    staged = stage_triaged(spark, read_responses(spark, tables_dir), f"{run_dir(spark, 'raw_archive_backlog')}/staged")
    append_raw_table(flatten_for_table(P.accepted_rows(staged), f"{db}.raw_layer"), f"{db}.raw_layer")
    return archive_closed_days(spark, f"{db}.raw_layer", f"{db}.raw_layer_archive", as_of)


# ---------------------------------------------------------------------------
# Rebuild the curated rows from the raw layer, one ingest day at a time.

PROGRESS_SCHEMA = "ingest_date date, n long, s decimal(38,0), finished timestamp"


def _open_days(spark: SparkSession, raw: DataFrame, progress_path: str) -> list[tuple]:
    """(day, rows, checksum) of each ingest day that has changed since it was last rebuilt."""
    now = {r["ingest_date"]: (r["n"], r["s"]) for r in
           raw.filter("ingest_date is not null").groupBy("ingest_date").agg(*fingerprint_columns(raw)).collect()}
    done = {}
    if path_exists(spark, progress_path):
        recorded = spark.read.schema(PROGRESS_SCHEMA).parquet(progress_path)
        last = recorded.groupBy("ingest_date").agg(F.max_by(F.struct("n", "s"), "finished").alias("at"))
        done = {r["ingest_date"]: tuple(r["at"]) for r in last.collect()}
    return [(d, *now[d]) for d in sorted(now) if done.get(d) != now[d]]


def recurate_from_raw(spark: SparkSession, raw: DataFrame, out_dir: str,
                      days: list | None = None,
                      days_per_job: int = BACKFILL_DAYS_PER_JOB) -> DataFrame:
    """Rebuild curated rows from ``raw`` into ``out_dir``, replacing each ingest day's output.

    Output rows are stored partitioned by the raw ``ingest_date`` they came
    from, so each day is replaced as a whole by dynamic partition overwrite:
    rebuilding a day twice leaves one copy.  Days are rebuilt in groups of
    ``days_per_job``; after each group its days are recorded in
    ``out_dir/_progress`` with their row count and checksum.  A run started
    again redoes only the days not recorded and those whose rows have changed
    since.  ``days`` rebuilds those days in any case.  Returns the sixteen
    curated columns of every rebuilt row.
    """
    rows_path, progress_path = f"{out_dir}/rows", f"{out_dir}/_progress"
    if days is None:
        todo = _open_days(spark, raw, progress_path)
    else:
        wanted = raw.filter(F.col("ingest_date").isin([_date(d) for d in days]))
        todo = _open_days(spark, wanted, f"{out_dir}/_none")
    for i in range(0, len(todo), days_per_job):
        group = todo[i:i + days_per_job]
        part = raw.filter(F.col("ingest_date").isin([d for d, _, _ in group]))
        curated = P.curate_raw(part, keep=("ingest_date",))
        overwrite_partitions(curated, rows_path, "ingest_date")
        finished = _dt.datetime.now(_dt.timezone.utc)
        spark.createDataFrame([(*day, finished) for day in group], PROGRESS_SCHEMA) \
             .coalesce(1).write.mode("append").parquet(progress_path)
    if not path_exists(spark, rows_path):
        return spark.createDataFrame([], CURATED_SCHEMA)
    return spark.read.parquet(rows_path).select(*CURATED_COLUMNS)


def raw_recurate_backfill(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the curated observations from the stored raw layer, day by day."""
    out = out_dir or run_dir(spark, "raw_recurate_backfill")
    raw = spark.read.parquet(table_path(tables_dir, "raw_readings"))
    return recurate_from_raw(spark, raw, out)


# ---------------------------------------------------------------------------
# Merge a batch of observations into a stored hourly table.

def write_hourly_table(hourly: DataFrame, path: str) -> None:
    """Store an hourly-means table partitioned by local date, replacing the dates it holds."""
    overwrite_partitions(hourly.select(*HOURLY_COLUMNS), path, "Date_LTC")


def read_hourly_table(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], HOURLY_SCHEMA)
    return spark.read.schema(HOURLY_SCHEMA).parquet(path).select(*HOURLY_COLUMNS)


def merge_hourly_batch(spark: SparkSession, hourly_path: str, observations: DataFrame,
                       batch: DataFrame) -> DataFrame:
    """Recompute and replace every local date that ``batch`` touches in the hourly table.

    ``observations`` is the whole observation store with the batch already in
    it.  Only the touched dates are read from it (a filter on the partition
    column, so a date-partitioned store is pruned) and only their partitions
    are rewritten; other dates are not touched.  Because the touched dates are
    recomputed from the store, merging the same batch again rewrites the same
    rows.  Returns the merged table read back.
    """
    touched = distinct_values(batch, "Date_LTC")
    if touched:
        fresh = hourly_means(observations.filter(F.col("Date_LTC").isin(touched)))
        write_hourly_table(fresh, hourly_path)
    return read_hourly_table(spark, hourly_path)


def deliver_hourly_batch(spark: SparkSession, store_path: str, hourly_path: str, batch: DataFrame,
                         batch_id: int) -> None:
    """Add a numbered batch to the observation store and rebuild the hourly dates it touches.

    The batch is stored under its number, so delivering it again replaces its
    rows instead of adding them.  A date is touched by a row that has an hour.
    ``last_merge`` in the hourly table is the number of the batch that last
    rewrote the date.
    """
    upsert_touched_dates(
        batch, batch_id, store_path, hourly_path,
        lambda rows: hourly_means(rows).select(*HOURLY_COLUMNS, F.lit(batch_id).cast("int").alias("last_merge")),
        touching=F.col("Hour_LTC").isNotNull())


def read_merged_hours(spark: SparkSession, hourly_path: str) -> DataFrame:
    """The hourly table with ``last_merge``; empty before the first batch."""
    schema = T.StructType([*HOURLY_SCHEMA.fields, T.StructField("last_merge", T.IntegerType())])
    if not path_exists(spark, hourly_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(hourly_path).select(*schema.fieldNames())
