"""Exactly-once micro-batch sinks for Structured Streaming.

A streaming job here reads a folder of Parquet files as a stream and hands
each micro-batch to ``foreachBatch``.  Spark's checkpoint records which files
belong to which batch, so after a stop the job resumes at the first batch not
committed.  A batch that ran but was not committed is run again with the same
id and the same files, so every sink keys its output by that id:

* an append sink writes the batch into its own ``stream_batch`` partition and
  overwrites that partition, so a replay replaces rather than repeats;
* an upsert sink recomputes every local date the batch touches from the
  stored rows and replaces those date partitions, so late rows update old
  dates and no lateness threshold ever drops a row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from nordvaer.operators.maintenance import distinct_values, overwrite_partitions
from nordvaer.sources.tables import path_exists

BATCH_COL = "stream_batch"
MONTH_COL = "store_month"
STORE_BUCKETS = 128  # most tasks that can rebuild dates at once


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                files_per_batch: int = 1) -> DataFrame:
    """The Parquet files of ``path`` as a stream, ``files_per_batch`` files per micro-batch."""
    return (spark.readStream.schema(schema)
                 .option("maxFilesPerTrigger", files_per_batch)
                 .parquet(path))


def spread_rows(batch: DataFrame) -> DataFrame:
    """Deal a batch's rows evenly over all cores, whatever files they came in.

    One task reads a whole file of a stream, so a batch of few or uneven files
    leaves cores without work in every step that follows.
    """
    return batch.repartition(3 * batch.sparkSession.sparkContext.defaultParallelism)


def append_batch(df: DataFrame, batch_id: int, path: str, *partition_cols: str) -> None:
    """Write one micro-batch's rows under its own batch partition, replacing a replay."""
    overwrite_partitions(df.withColumn(BATCH_COL, F.lit(batch_id)), path, *partition_cols, BATCH_COL, deal_by=partition_cols)


def drop_batch_col(df: DataFrame) -> DataFrame:
    return df.drop(BATCH_COL)


def open_row_store(spark: SparkSession, path: str, schema: T.StructType) -> str:
    """The catalog name of the row store at ``path``, which is made on first use.

    The store is partitioned by batch and month and bucketed by local date, so
    all rows of a date are read by one task, and an aggregate by date and other
    columns needs no shuffle.  Rows that ``path`` holds in date folders, as
    :func:`append_batch` writes them, are taken over once.
    """
    store = f"{path}/_by_date"
    name = f"nordvaer_rows_{hashlib.sha256(store.encode()).hexdigest()[:32]}"
    if not spark.catalog.tableExists(name):
        earlier = path_exists(spark, path) and not path_exists(spark, f"{store}/_SUCCESS")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        spark.sql(f"CREATE TABLE {name} ({columns}, {BATCH_COL} BIGINT, {MONTH_COL} DATE) USING parquet "
                  f"PARTITIONED BY ({BATCH_COL}, {MONTH_COL}) CLUSTERED BY (Date_LTC) INTO {STORE_BUCKETS} BUCKETS LOCATION '{store}'")
        if path_exists(spark, store):
            spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        if earlier:
            store_batch(spark.read.schema(schema).parquet(path), -1, name)
    return name


def store_batch(batch: DataFrame, batch_id: int, store: str) -> None:
    """Write a batch to a row store, one file per bucket and month; storing it again replaces it."""
    columns = [c for c in batch.sparkSession.table(store).columns if c not in (BATCH_COL, MONTH_COL)]
    rows = (batch.repartition(STORE_BUCKETS, "Date_LTC")
                 .select(*columns, F.trunc("Date_LTC", "month").alias(MONTH_COL)))
    batch.sparkSession.sql(f"INSERT OVERWRITE TABLE {store} PARTITION ({BATCH_COL} = {batch_id}, {MONTH_COL}) SELECT * FROM {{rows}}", rows=rows)


def upsert_touched_dates(batch: DataFrame, batch_id: int, store_path: str, table_path: str,
                         compute: Callable[[DataFrame], DataFrame], touching: Column | None = None) -> None:
    """Add a batch to the row store, then rebuild and replace every local date it touches.

    ``compute`` maps the store's rows of some dates to the table's rows of the
    same dates.  Only the months of the touched dates are listed and read back,
    however long the history is, and only the touched partitions of the table
    are replaced.  The history is not shuffled: an aggregate whose keys include
    ``Date_LTC`` runs where the bucket is read, and each date is written as one
    file.  With ``touching``, only batch rows for which it holds touch their date.
    """
    spark = batch.sparkSession
    store = open_row_store(spark, store_path, batch.schema)
    store_batch(batch, batch_id, store)
    stored = spark.table(store)
    added = stored.filter(F.col(BATCH_COL) == batch_id)
    touched = distinct_values(added if touching is None else added.filter(touching), "Date_LTC")
    if touched:
        months = sorted({date.replace(day=1) for date in touched})
        history = stored.filter(F.col(MONTH_COL).isin(months) & F.col("Date_LTC").isin(touched)).drop(BATCH_COL, MONTH_COL)
        (compute(history).write.partitionBy("Date_LTC").mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").parquet(table_path))


def start_every(writer, checkpoint: str, processing_time: str) -> StreamingQuery:
    """Start a stream that checks for new files every ``processing_time`` (e.g. ``"1 hour"``).

    The query keeps running until stopped; stopping and starting again with
    the same ``checkpoint`` resumes after the last committed batch.
    """
    return writer.option("checkpointLocation", checkpoint).trigger(processingTime=processing_time).start()


def run_to_end(writer, checkpoint: str) -> StreamingQuery:
    """Start a stream that processes every file present now, in batches, then stops.

    With the same ``checkpoint`` a later call resumes after the last
    committed batch.  Errors of a batch are raised here.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
