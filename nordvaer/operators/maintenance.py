"""Table upkeep: replace whole date partitions, fingerprint a table's rows.

Every rewrite here replaces whole partitions with Spark's dynamic partition
overwrite, so a rerun with the same input rewrites the same partitions with
the same rows and leaves every other partition alone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nordvaer.sources.tables import partitioned_write


def overwrite_partitions(df: DataFrame, path: str, *cols: str, deal_by: tuple[str, ...] | None = None) -> None:
    """Replace exactly the partitions of ``path`` that ``df`` has rows for."""
    (partitioned_write(df, *cols, deal_by=deal_by)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(path))


def fingerprint(df: DataFrame) -> tuple[int, int]:
    """Row count and an order-free checksum of every row, repeats included.

    The checksum is the sum of a 64-bit hash of all columns and of which of
    them are NULL (the hash alone skips NULLs), as a DECIMAL so it cannot overflow; two tables with the same multiset of rows get the same
    pair.  One aggregate with a map-side partial sum, one row to the driver.
    """
    row = df.agg(*fingerprint_columns(df)).first()
    return int(row["n"]), int(row["s"] or 0)


def fingerprint_columns(df: DataFrame) -> list[Column]:
    """The aggregates ``n`` and ``s`` behind :func:`fingerprint`, for use by group as well."""
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns], *[F.col(c).isNull() for c in df.columns])
    return [F.count(F.lit(1)).alias("n"), F.sum(row_hash.cast("decimal(20,0)")).alias("s")]


def overwrite_table_partition(df: DataFrame, table: str, col: str, value) -> None:
    """Replace the single partition ``col = value`` of ``table`` with ``df``'s rows.

    ``table`` is a catalog table partitioned by ``col``; it is created from
    ``df`` on first use.  A static partition spec limits the overwrite to that
    one partition whatever the session's overwrite mode, so every other
    partition is left as it is.  ``df`` carries ``col`` as a column; its value
    must be ``value`` on every row.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        df.write.partitionBy(col).format("parquet").saveAsTable(table)
        return
    data_cols = [c for c in spark.table(table).columns if c != col]
    view = f"overwrite_{uuid.uuid4().hex}"
    df.select(*data_cols).createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({col} = DATE '{value}') "
                  f"SELECT {', '.join(f'`{c}`' for c in data_cols)} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
    spark.catalog.refreshTable(table)


def insert_partitions(df: DataFrame, table: str, overwrite: bool) -> None:
    """Insert rows, with the columns in the table's order; ``overwrite`` replaces the partitions that they belong to."""
    spark = df.sparkSession
    mode = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.write.insertInto(table, overwrite=overwrite)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    spark.catalog.refreshTable(table)


def distinct_values(df: DataFrame, col: str) -> list:
    """Sorted non-null distinct values of a low-cardinality column (dates).

    Used to list the date partitions a batch touches; the list is bounded by
    the calendar, not by the number of rows.
    """
    return sorted(r[0] for r in df.select(col).filter(F.col(col).isNotNull()).distinct().collect())
