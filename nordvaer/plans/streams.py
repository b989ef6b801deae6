"""Streaming jobs: ingest and triage of responses, maintained hourly, coverage and daily tables.

Each job reads a folder of Parquet files as a stream and keeps its outputs
and its checkpoint under ``out_dir``.  A call processes every file present,
in micro-batches of ``files_per_batch`` files, and returns the maintained
output read back.  Calling again with the same ``out_dir`` is a restart: it
resumes after the last committed batch and picks up files added since.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nordvaer.operators import payload as P
from nordvaer.operators.climate import daily_station_summary
from nordvaer.operators.hourly import hourly_means
from nordvaer.plans.ingest import flatten_for_layer, read_raw_layer
from nordvaer.plans.maintenance import read_hourly_table
from nordvaer.schemas import CURATED_SCHEMA, RESPONSES_SCHEMA
from nordvaer.sources.tables import curated_projection, path_exists, read_curated_layer
from nordvaer.streaming.batches import (
    BATCH_COL,
    append_batch,
    file_stream,
    run_to_end,
    spread_rows,
    start_every,
    upsert_touched_dates,
)

COVERAGE_SCHEMA = T.StructType([
    T.StructField("Date_LTC", T.DateType()),
    T.StructField("Hour_LTC", T.IntegerType()),
    T.StructField("reporting_stations", T.LongType()),
])

DAILY_SUMMARY_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("Date_LTC", T.DateType()),
    T.StructField("readings", T.LongType()),
    T.StructField("min_temperature", T.DoubleType()),
    T.StructField("max_temperature", T.DoubleType()),
    T.StructField("mean_temperature", T.DoubleType()),
    T.StructField("max_gust", T.DoubleType()),
    T.StructField("rain_total", T.DoubleType()),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("reason", T.StringType()),
])


def streamed_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table kept by a stream, columns in ``schema`` order; empty before the first batch."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


# ---------------------------------------------------------------------------
# Responses: triage, raw layer, curated table, quarantine.

def ingest_batch(out_dir: str):
    """The ``foreachBatch`` function of the ingest stream.

    The batch is parsed and triaged once and kept for its three sinks: the
    flattened raw layer, the curated table and the quarantine of rejects.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        triaged = P.with_triage(spread_rows(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            accepted = P.accepted_rows(triaged)
            if not accepted.isEmpty():
                append_batch(flatten_for_layer(accepted, f"{out_dir}/raw"), batch_id, f"{out_dir}/raw", "ingest_date")
                append_batch(curated_projection(P.curate(accepted)), batch_id,
                             f"{out_dir}/observations", "Date_LTC")
            append_batch(P.quarantine_rows(triaged), batch_id, f"{out_dir}/quarantine")
        finally:
            triaged.unpersist()
    return each_batch


def ingest_writer(spark: SparkSession, responses_dir: str, out_dir: str, files_per_batch: int = 1):
    stream = file_stream(spark, responses_dir, RESPONSES_SCHEMA, files_per_batch)
    return stream.writeStream.foreachBatch(ingest_batch(out_dir))


def run_ingest_stream(spark: SparkSession, responses_dir: str, out_dir: str,
                      files_per_batch: int = 1) -> None:
    """Ingest every response file of ``responses_dir`` not yet ingested into ``out_dir``."""
    run_to_end(ingest_writer(spark, responses_dir, out_dir, files_per_batch), f"{out_dir}/_checkpoint")


def start_ingest_stream(spark: SparkSession, responses_dir: str, out_dir: str,
                        processing_time: str = "1 hour", files_per_batch: int = 100):
    """Keep ingesting response files as they land, checking every ``processing_time``.

    Returns the running query; the outputs are read with :func:`streamed_curated`,
    :func:`streamed_raw` and :func:`streamed_quarantine`.
    """
    return start_every(ingest_writer(spark, responses_dir, out_dir, files_per_batch),
                       f"{out_dir}/_checkpoint", processing_time)


def streamed_curated(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_curated_layer(spark, f"{out_dir}/observations")


def streamed_raw(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_raw_layer(spark, f"{out_dir}/raw").drop(BATCH_COL)


def streamed_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return streamed_table(spark, f"{out_dir}/quarantine", QUARANTINE_SCHEMA)


def ingest_stream(spark: SparkSession, responses_dir: str, out_dir: str,
                  files_per_batch: int = 1) -> DataFrame:
    """Stream responses into the raw layer, curated table and quarantine; return the curated rows."""
    run_ingest_stream(spark, responses_dir, out_dir, files_per_batch)
    return streamed_curated(spark, out_dir)


def triage_stream(spark: SparkSession, responses_dir: str, out_dir: str,
                  files_per_batch: int = 1) -> DataFrame:
    """Stream responses through triage; accepted ones are ingested, rejects quarantined.

    Returns the quarantine: one row per rejected response with its reason.
    """
    run_ingest_stream(spark, responses_dir, out_dir, files_per_batch)
    return streamed_quarantine(spark, out_dir)


# ---------------------------------------------------------------------------
# Observations: tables kept up to date by replacing the local dates a batch touches.

def coverage(rows: DataFrame) -> DataFrame:
    """Distinct non-NULL names per local date and hour; 0 for an hour with only NULL names."""
    return (rows.filter(F.col("Date_LTC").isNotNull() & F.col("Hour_LTC").isNotNull())
                .groupBy("Date_LTC", "Hour_LTC")
                .agg(F.count_distinct("name").alias("reporting_stations")))


def run_date_upsert_stream(spark: SparkSession, observations_dir: str, out_dir: str, table: str,
                           compute, files_per_batch: int = 1, processing_time: str | None = None):
    """Keep ``out_dir/<table>`` equal to ``compute`` over every observation streamed so far.

    Streamed rows are kept in a row store bucketed by local date; each
    batch rebuilds the dates it touches.  Without ``processing_time`` the
    files present are processed and the table's path is returned; with it
    the query keeps running and is returned.
    """
    store, table_path = f"{out_dir}/observations", f"{out_dir}/{table}"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_touched_dates(curated_projection(batch), batch_id, store, table_path, compute)

    stream = file_stream(spark, observations_dir, CURATED_SCHEMA, files_per_batch)
    writer = stream.writeStream.foreachBatch(each_batch)
    if processing_time is not None:
        return start_every(writer, f"{out_dir}/_checkpoint", processing_time)
    run_to_end(writer, f"{out_dir}/_checkpoint")
    return table_path


def hourly_means_stream(spark: SparkSession, observations_dir: str, out_dir: str,
                        files_per_batch: int = 1) -> DataFrame:
    """Hourly station means maintained from streamed observations, late rows included."""
    path = run_date_upsert_stream(spark, observations_dir, out_dir, "hourly", hourly_means, files_per_batch)
    return read_hourly_table(spark, path)


def coverage_stream(spark: SparkSession, observations_dir: str, out_dir: str,
                    files_per_batch: int = 1) -> DataFrame:
    """Reporting stations per local date and hour maintained from streamed observations."""
    path = run_date_upsert_stream(spark, observations_dir, out_dir, "coverage", coverage, files_per_batch)
    return streamed_table(spark, path, COVERAGE_SCHEMA)


def daily_summary_stream(spark: SparkSession, observations_dir: str, out_dir: str,
                         files_per_batch: int = 1) -> DataFrame:
    """Daily station summaries maintained from streamed observations."""
    path = run_date_upsert_stream(spark, observations_dir, out_dir, "daily_summary",
                                  daily_station_summary, files_per_batch)
    return streamed_table(spark, path, DAILY_SUMMARY_SCHEMA)
