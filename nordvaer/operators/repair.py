"""Comparing a stored table with the rows it should hold, and putting it right."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nordvaer.operators.maintenance import fingerprint_columns, overwrite_partitions
from nordvaer.schemas import CURATED_COLUMNS
from nordvaer.session import run_dir
from nordvaer.sources.tables import partitioned_write, read_curated_layer


class RepairError(RuntimeError):
    """The repaired table still differs from the rows it should hold."""


def _same_date(a: DataFrame, b: DataFrame, how: str) -> DataFrame:
    """Join on ``Date_LTC``; a null date equals a null date."""
    b = b.withColumnRenamed("Date_LTC", "_date")
    return a.join(b, F.col("Date_LTC").eqNullSafe(F.col("_date")), how).drop("_date")


def compare_dates(expected: DataFrame, found: DataFrame) -> DataFrame:
    """Rows and checksums of each local date in either table, and whether they ``differ``."""
    a, b = (t.select(*CURATED_COLUMNS).groupBy("Date_LTC").agg(*fingerprint_columns(t.select(*CURATED_COLUMNS))) for t in (expected, found))
    a = a.toDF("Date_LTC", "expected_rows", "expected_sum")
    b = b.toDF("_date", "found_rows", "found_sum")
    both = a.join(b, F.col("Date_LTC").eqNullSafe(F.col("_date")), "full")
    return both.select(F.coalesce("Date_LTC", "_date").alias("Date_LTC"),
                       *(F.coalesce(c, F.lit(0)).alias(c) for c in ("expected_rows", "found_rows")),
                       (~(F.col("expected_rows").eqNullSafe(F.col("found_rows"))
                          & F.col("expected_sum").eqNullSafe(F.col("found_sum")))).alias("differ"))


def differing_rows(expected: DataFrame, found: DataFrame) -> DataFrame:
    """Distinct rows held more or less often than expected: the curated columns, ``missing`` and ``surplus``."""
    held = (expected.select(*CURATED_COLUMNS, F.lit(1).alias("_copies"))
            .unionByName(found.select(*CURATED_COLUMNS, F.lit(-1).alias("_copies")))
            .groupBy(*CURATED_COLUMNS).agg(F.sum("_copies").alias("_copies")).filter("_copies <> 0"))
    return held.select(*CURATED_COLUMNS, F.greatest("_copies", F.lit(0)).alias("missing"), F.greatest(-F.col("_copies"), F.lit(0)).alias("surplus"))


def _write_again(expected: DataFrame, dates: DataFrame, curated_path: str) -> None:
    """Replace the given dates by their expected rows; those that should have none become empty."""
    overwrite_partitions(_same_date(expected.select(*CURATED_COLUMNS), F.broadcast(dates.select("Date_LTC")), "left_semi"), curated_path, "Date_LTC")
    for row in dates.filter("expected_rows = 0").collect():
        folder = "__HIVE_DEFAULT_PARTITION__" if row["Date_LTC"] is None else row["Date_LTC"]
        (expected.limit(0).select(*(c for c in CURATED_COLUMNS if c != "Date_LTC"))
         .write.mode("overwrite").parquet(f"{curated_path}/Date_LTC={folder}"))


def reconcile(expected: DataFrame, curated_path: str) -> DataFrame:
    """Make the curated table at ``curated_path`` hold exactly the ``expected`` rows, copies included.

    Both sides are compared by date first; only dates that differ are compared
    row by row.  Dates that merely lack rows get those rows appended, dates with
    surplus rows are written again.  Returns one row per date in either table, as
    it was before: ``expected_rows``, ``found_rows``, ``missing_rows`` and
    ``surplus_rows``.  Raises :class:`RepairError` if the table differs afterwards.
    A run that stops half-way can be repeated; one over a right table writes nothing.
    """
    spark = expected.sparkSession
    run = run_dir(spark, "reconciliation")

    def found() -> DataFrame:
        return read_curated_layer(spark, curated_path)

    compare_dates(expected, found()).write.parquet(f"{run}/dates")
    dates = spark.read.parquet(f"{run}/dates")
    differ = dates.filter("differ").select("Date_LTC")
    of_these = [_same_date(t, F.broadcast(differ), "left_semi") for t in (expected, found())]  # one row a date at most
    differing_rows(*of_these).write.parquet(f"{run}/rows")
    rows = spark.read.parquet(f"{run}/rows")
    counts = rows.groupBy("Date_LTC").agg(F.sum("missing").alias("missing_rows"), F.sum("surplus").alias("surplus_rows"))
    report = _same_date(dates, counts, "left").select(
        "Date_LTC", "expected_rows", "found_rows", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("missing_rows", "surplus_rows")))
    report.write.parquet(f"{run}/report")
    report = spark.read.parquet(f"{run}/report")
    if not rows.isEmpty():
        surplus = report.filter("surplus_rows > 0").select("Date_LTC", "expected_rows")
        _write_again(expected, surplus, curated_path)
        lacking = _same_date(rows, F.broadcast(surplus.select("Date_LTC")), "left_anti").filter("missing > 0")
        lacking = lacking.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("missing").cast("int"))))
        partitioned_write(lacking.select(*CURATED_COLUMNS), "Date_LTC").mode("append").parquet(curated_path)
        wrong = compare_dates(expected, found()).filter("differ").count()
        if wrong:
            raise RepairError(f"{wrong} dates still differ after the repair")
    return report
