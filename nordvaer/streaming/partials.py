"""Hourly means kept as partial sums, to which any number of streams add.

Each micro-batch stores one row per station hour: counts, sums and the smallest
description.  Partial rows add up, so a late reading changes its hour without any
earlier row being read again.  A batch is stored under the name of its stream and
its number, so a replay replaces it, and a new stream with a name of its own can
carry on after the progress record and the input of an earlier one are gone.

Compaction merges all stored batches into one and then records that it stands for
them.  Readers go by that record, so a stop at any moment counts every reading once;
files that it has replaced are passed over.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nordvaer.operators.hourly import null_nan
from nordvaer.operators.maintenance import overwrite_partitions
from nordvaer.schemas import CURATED_SCHEMA, HOURLY_COLUMNS, HOURLY_MEANS
from nordvaer.sources.tables import path_exists
from nordvaer.streaming.batches import file_stream, run_to_end, start_every

STATION_HOUR = ["name", "Date_LTC", "Hour_LTC"]
SUMS = [f"{c}_{part}" for c in HOURLY_MEANS for part in ("sum", "count")]
PARTIAL_SCHEMA = ("name string, Date_LTC date, Hour_LTC int, stream string, readings long, Weather_description string, "
                  + ", ".join(f"{c} {'double' if c.endswith('_sum') else 'long'}" for c in SUMS) + ", source string")
MERGED_SCHEMA = "source string, into string"


def partial_hours(observations: DataFrame, stream: str) -> DataFrame:
    """One row per station hour of some observations, ready to be added to others."""
    sums = [f(null_nan(c)).alias(f"{c}_{part}") for c in HOURLY_MEANS for part, f in (("sum", F.sum), ("count", F.count))]
    return (observations.filter("Date_LTC is not null and Hour_LTC is not null").groupBy(*STATION_HOUR)
            .agg(F.lit(stream).alias("stream"), F.count(F.lit(1)).alias("readings"), F.min("Weather_description").alias("Weather_description"), *sums))


def store_partial_hours(observations: DataFrame, store: str, stream: str, batch_id: int) -> None:
    """Store one batch of a stream; storing it again replaces it."""
    overwrite_partitions(partial_hours(observations, stream).withColumn("source", F.lit(f"{stream}-{batch_id}")), store, "source", deal_by=())


def stored_partial_hours(spark: SparkSession, store: str) -> DataFrame:
    """All partial rows that count: neither merged into others nor left by a compaction that did not finish."""
    if not path_exists(spark, store):
        return spark.createDataFrame([], PARTIAL_SCHEMA)
    rows = spark.read.schema(PARTIAL_SCHEMA).parquet(store)
    merged = []
    if path_exists(spark, f"{store}/_merged"):
        merged = spark.read.schema(MERGED_SCHEMA).parquet(f"{store}/_merged").collect()  # one row a batch
    finished = ~F.col("source").startswith("merged-") | F.col("source").isin(sorted({r["into"] for r in merged}))
    return rows.filter(finished & ~F.col("source").isin([r["source"] for r in merged]))


def compact_partial_hours(spark: SparkSession, store: str) -> None:
    """Merge all stored batches into one row per station hour and stream.  Not to be run while a stream is writing."""
    rows = stored_partial_hours(spark, store)
    sources = [r["source"] for r in rows.select("source").distinct().collect()]
    if len(sources) < 2:
        return
    into = f"merged-{uuid.uuid4().hex}"
    merged = rows.groupBy(*STATION_HOUR, "stream").agg(
        F.sum("readings").alias("readings"), F.min("Weather_description").alias("Weather_description"), *(F.sum(c).alias(c) for c in SUMS))
    overwrite_partitions(merged.withColumn("source", F.lit(into)), store, "source", deal_by=())
    spark.createDataFrame([(s, into) for s in sources], MERGED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{store}/_merged")


def hourly_from_partials(partials: DataFrame, streams: tuple[str, ...] = ()) -> DataFrame:
    """The hourly table, with the readings that each of ``streams`` brought as ``<stream>_readings``."""
    means = [(F.sum(f"{c}_sum") / F.nullif(F.sum(f"{c}_count"), F.lit(0))).alias(c) for c in HOURLY_MEANS]
    brought = [F.sum(F.when(F.col("stream") == s, F.col("readings")).otherwise(0)).alias(f"{s}_readings") for s in streams]
    return (partials.groupBy(*STATION_HOUR).agg(*means, F.min("Weather_description").alias("Weather_description"), *brought)
            .select(*HOURLY_COLUMNS, *(f"{s}_readings" for s in streams)))


def run_partial_hours_stream(spark: SparkSession, observations_dir: str, store: str, stream: str, checkpoint: str,
                             files_per_batch: int = 1, processing_time: str | None = None):
    """Add every observation file not yet processed to the stored hours, under the name ``stream``.

    With ``processing_time`` the query keeps running and is returned.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        store_partial_hours(batch, store, stream, batch_id)

    writer = file_stream(spark, observations_dir, CURATED_SCHEMA, files_per_batch).writeStream.foreachBatch(each_batch)
    return start_every(writer, checkpoint, processing_time) if processing_time else run_to_end(writer, checkpoint)
