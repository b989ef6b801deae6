"""Merge the many small files that hourly runs leave in each date of the curated table.

The managed catalog table is partitioned by local date and ``form``, the number
of times that the date was compacted.  A date's rows are those of its lowest
form: the merged copy is written as the next form, which readers pass over until
the catalog drops the old one.  That single step puts the copy in place, so a
date is whole at any moment, in its old form or in its new one.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nordvaer.operators.maintenance import fingerprint_columns, insert_partitions
from nordvaer.schemas import CURATED_COLUMNS
from nordvaer.sources.tables import curated_projection

#: A date takes more than one file only beyond this size.
FILE_BYTES = 128 << 20


class CompactionError(RuntimeError):
    """A merged copy does not hold the same rows as the date's old files."""


def _on(dates) -> Column:
    """Whether a row's date, which may be null, is among ``dates``."""
    day = F.col("Date_LTC")
    return F.when(day.isNull(), F.lit(None in dates)).otherwise(day.isin([d for d in dates if d is not None]))


def _forms(spark: SparkSession, table: str) -> dict:
    """Each date's forms in ascending order, from the catalog's list of partitions."""
    found = defaultdict(list)
    listed = spark.sql(f"SHOW PARTITIONS {table}").select(
        F.regexp_extract("partition", "Date_LTC=([^/]*)", 1).try_cast("date"),
        F.regexp_extract("partition", "form=([^/]*)", 1).cast("int"))
    for date, form in listed.collect():
        found[date].append(form)
    return {date: sorted(forms) for date, forms in found.items()}


def _by_value(values: dict) -> dict:
    """The dates that share a value."""
    dates = defaultdict(list)
    for date, value in values.items():
        dates[value].append(date)
    return dates


def _value_of(values: dict, default: int) -> Column:
    """A date's value as a column; ``default`` for other dates."""
    column = F.lit(default)
    for value, dates in _by_value(values).items():
        if value != default:
            column = F.when(_on(dates), value).otherwise(column)
    return column


def _current(spark: SparkSession, table: str) -> DataFrame:
    rows = spark.table(table)
    unfinished = {date: forms[0] for date, forms in _forms(spark, table).items() if len(forms) > 1}
    for form, dates in _by_value(unfinished).items():
        rows = rows.filter(~_on(dates) | (F.col("form") == form))
    return rows


def read_compacted(spark: SparkSession, table: str) -> DataFrame:
    """The table's readings, each once, also while a compaction runs or after it was stopped."""
    return _current(spark, table).select(*CURATED_COLUMNS)


def append_hour(batch: DataFrame, table: str) -> None:
    """Append curated rows, nulls and repeats included, to the current form of their dates.

    An hour's batch is small, so it is not shuffled: each task writes one file per
    date.  Partition a batch that spans many dates by date first.
    """
    spark, rows = batch.sparkSession, curated_projection(batch)
    if not spark.catalog.tableExists(table):
        rows.withColumn("form", F.lit(0)).write.partitionBy("Date_LTC", "form").format("parquet").saveAsTable(table)
        return
    form = _value_of({date: forms[0] for date, forms in _forms(spark, table).items()}, 0)
    insert_partitions(rows.withColumn("form", form).select(*spark.table(table).columns), table, overwrite=False)


def _stored(rows: DataFrame) -> dict:
    """Readings, data files and their bytes of each date; reads no column of the files."""
    by_file = (rows.groupBy("Date_LTC", F.col("_metadata.file_path").alias("path"))
               .agg(F.count(F.lit(1)).alias("readings"), F.max("_metadata.file_size").alias("bytes")))
    found = by_file.groupBy("Date_LTC").agg(F.sum("readings").alias("readings"), F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"))
    return {r["Date_LTC"]: r for r in found.collect()}


def _merge(spark: SparkSession, table: str, pieces: dict) -> None:
    """Rewrite each date in the given number of files, compare the copies with the old files, and drop those."""
    old = {date: forms[0] for date, forms in _forms(spark, table).items() if date in pieces}
    rows = _current(spark, table).filter(_on(pieces))
    piece = F.pmod(F.xxhash64(*CURATED_COLUMNS), _value_of(pieces, 1))
    copies = rows.withColumn("form", F.col("form") + 1).repartition("Date_LTC", piece)
    insert_partitions(copies, table, overwrite=True)

    both = spark.table(table).filter(_on(pieces))
    sums = both.groupBy("Date_LTC", "form").agg(*fingerprint_columns(both.select(*CURATED_COLUMNS)))
    contents = {(r["Date_LTC"], r["form"]): (r["n"], r["s"]) for r in sums.collect()}
    same = [d for d, form in old.items() if contents[d, form] == contents.get((d, form + 1))]
    if same:
        literal = lambda d: "null" if d is None else f"DATE '{d}'"
        replaced = ", ".join(f"PARTITION (Date_LTC = {literal(d)}, form = {old[d]})" for d in same)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {replaced}")
        spark.catalog.refreshTable(table)
    if len(same) < len(old):
        raise CompactionError(f"the merged copies of {', '.join(str(d) for d in old if d not in same)} differ from the old files, which stay")


def compact_dates(spark: SparkSession, table: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the files of every date that has more than its size needs; other dates are not rewritten.

    Returns one row per date, the null date included: its ``readings`` afterwards and
    its data files before and after.  A second run changes nothing.  One run at a
    time, with no append to the same dates meanwhile.
    """
    before = now = _stored(_current(spark, table))
    needed = lambda stored: max(1, math.ceil(stored["bytes"] / file_bytes))
    crowded = {d: needed(s) for d, s in now.items() if s["files"] > needed(s)}
    while crowded:
        _merge(spark, table, crowded)
        merged = _stored(_current(spark, table).filter(_on(crowded)))
        # Merged files are smaller together, so that a large date may now need fewer.
        crowded = {d: needed(s) for d, s in merged.items() if needed(s) < s["files"] < now[d]["files"]}
        now = now | merged
    return spark.createDataFrame([(d, s["readings"], before[d]["files"], s["files"]) for d, s in now.items()],
                                 "Date_LTC date, readings long, files_before long, files_after long")
