"""Exact de-duplication with a two-pass Bloom filter.

The first pass marks the filter positions that two or more rows hit. The second
pass looks every row up: a row on an unmarked position cannot have a copy and
passes straight through, only the others are shuffled and compared in full.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nordvaer.llm.bitmaps import HIT_SCHEMA, PAGE_BITS, SEGMENT_BITS, hit_positions, repeated_positions
from nordvaer.session import run_dir

def fold_ascii(text: Column) -> Column:
    """Lower-case A-Z only; a null text becomes the empty one."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     most_filter_bytes: int = 32 << 20) -> DataFrame:
    """One row per document with the copy of its text that stays.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.
    Of equal texts the row with the largest id stays (a null id is the smallest;
    of rows repeated with their id, exactly one stays). Returns the id column,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. An empty table
    gives no rows, and other columns of ``docs`` are ignored.

    The filter has 16 bits a row up to ``most_filter_bytes``, which also bounds
    what is broadcast. A corpus beyond that size gives more false positives,
    that is more rows in the shuffle, and the same result.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "text-digests")
    (docs.select(F.col(id_col).alias("_id"), F.unhex(F.sha2(fold_ascii(F.col(text_col)), 256)).alias("_sha"))
         .withColumn("_row", F.monotonically_increasing_id()).write.parquet(path))
    rows = spark.read.parquet(path)
    bits = min(most_filter_bytes * 8, max(PAGE_BITS, 1 << (16 * rows.count()).bit_length()))
    rows = rows.withColumn("_at", F.pmod(F.xxhash64("_sha"), F.lit(bits)))

    flags_path = run_dir(spark, "repeated-positions")
    repeated_positions(rows.select("_at").mapInArrow(hit_positions, HIT_SCHEMA)).write.parquet(flags_path)
    flags = spark.read.parquet(flags_path)
    byte = F.expr(f"cast(conv(hex(substring(bits, cast(_at % {SEGMENT_BITS} div 8 as int) + 1, 1)), 16, 10) as int)")
    marked = F.expr("cast(_at % 8 as int)")
    checked = (rows.withColumn("segment", F.expr(f"_at div {SEGMENT_BITS}"))
               .join(F.broadcast(flags), "segment", "left")
               .withColumn("_maybe", F.coalesce(F.getbit(byte, marked) == 1, F.lit(False)))
               .select("_id", "_sha", "_row", "_maybe"))

    alone = checked.filter(~F.col("_maybe")).select(
        "_id", F.col("_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "_sha")
    suspects = checked.filter("_maybe").drop("_maybe")
    # Stored, so that the join reads it from a shuffle of its own and can split a group of very many copies.
    groups_path = run_dir(spark, "equal-texts")
    (suspects.groupBy("_sha").agg(F.max(F.struct("_id", "_row")).alias("_keep"), F.count(F.lit(1)).alias("group_size"))
     .write.parquet(groups_path))
    groups = spark.read.parquet(groups_path)
    compared = suspects.join(groups, "_sha").select(
        "_id", F.col("_keep._id").alias("keep_id"), "group_size",
        (F.col("_row") == F.col("_keep._row")).alias("kept"), "_sha")
    return alone.unionByName(compared).select(
        F.col("_id").alias(id_col), "keep_id", "group_size", "kept",
        F.lower(F.hex("_sha")).alias("text_sha256"))
