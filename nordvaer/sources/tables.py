"""Reading and writing the stored tables.

Every stored table is a Parquet dataset.  The test and production layouts keep
one dataset per table in a folder (``<root>/<table>.parquet``); curated and raw
layers written by the ingest jobs are partitioned by date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nordvaer.schemas import (
    CURATED_COLUMNS,
    CURATED_SCHEMA,
    RESPONSES_SCHEMA,
    STATION_POINTS_SCHEMA,
)


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read ``<root>/<table>.parquet``; with a schema, columns bind by name."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, table))


def read_observations(spark: SparkSession, root: str) -> DataFrame:
    """The curated observations table, with the sixteen columns in stored order."""
    return read_table(spark, root, "observations", CURATED_SCHEMA).select(*CURATED_COLUMNS)


def read_responses(spark: SparkSession, root: str) -> DataFrame:
    """Stored provider responses, one row per request sent."""
    return read_table(spark, root, "poll_responses", RESPONSES_SCHEMA)


def read_station_points(spark: SparkSession, root: str) -> DataFrame:
    """The listed points, with the declared schema bound by column name."""
    return read_table(spark, root, "station_points", STATION_POINTS_SCHEMA)


def read_raw_table(spark: SparkSession, root: str) -> DataFrame:
    """The flattened raw layer as stored in ``<root>/raw_readings.parquet``."""
    return read_table(spark, root, "raw_readings")


def read_curated_layer(spark: SparkSession, path: str, dates: list | None = None) -> DataFrame:
    """A curated layer written by the ingest jobs (partitioned by ``Date_LTC``).

    The explicit schema keeps the partition column's type and lets an empty or
    missing folder read as an empty, typed table.  With ``dates``, which must
    all be in the layer, only their folders are listed and read.
    """
    if dates:
        folders = [f"{path}/Date_LTC={date}" for date in dates]
        return spark.read.schema(CURATED_SCHEMA).option("basePath", path).parquet(*folders).select(*CURATED_COLUMNS)
    return _read_or_empty(spark, path, CURATED_SCHEMA).select(*CURATED_COLUMNS)


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the Hadoop file system API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def curated_projection(df: DataFrame) -> DataFrame:
    """Keep the sixteen curated columns by name, cast to their stored types.

    A column the batch lacks becomes a typed NULL, so every batch lands with
    the same sixteen columns in the same order.
    """
    present = set(df.columns)
    cols = []
    for field in CURATED_SCHEMA.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def append_observations(df: DataFrame, path: str) -> bool:
    """Append curated rows to the observations table at ``path``.

    The table is created on the first write, partitioned by ``Date_LTC``.
    Columns are written by name.  An empty batch writes nothing; the return
    value says whether anything was written.
    """
    batch = curated_projection(df)
    if batch.isEmpty():
        return False
    partitioned_write(batch, "Date_LTC").mode("append").parquet(path)
    return True


def partitioned_write(df: DataFrame, *cols: str, deal_by: tuple[str, ...] | None = None):
    """A writer partitioned by ``cols`` whose files are sized by AQE.

    The rebalance hint shuffles rows by the partition columns, so each date
    lands in few files instead of one file per task and date, and AQE splits
    a date that holds far more rows than the others.  ``deal_by`` names other
    columns to shuffle by, or none to spread the rows evenly: by a column with
    one value, all rows would go to one task.
    """
    return df.hint("rebalance", *(cols if deal_by is None else deal_by)).write.partitionBy(*cols)


def read_station_csv(spark: SparkSession, path: str) -> DataFrame:
    """The station list kept as a CSV file with a header: ``point_id``, ``lat``, ``lon``.

    Columns are found by header name, so a file listing ``lon`` before
    ``lat`` reads the same.  Every row is kept, repeats included; a value that
    is not a number reads as NULL.  All fields are read as text (no schema
    inference pass over the file) and cast once.  ``point_id`` numbers the
    rows uniquely when the file has no such column.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    point_id = (F.col("point_id").try_cast("long") if "point_id" in raw.columns
                else F.monotonically_increasing_id())
    return raw.select(point_id.alias("point_id"),
                      F.trim(F.col("lat")).try_cast("double").alias("lat"),
                      F.trim(F.col("lon")).try_cast("double").alias("lon"))
