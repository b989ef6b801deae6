"""Removal of boilerplate lines by the number of distinct sites that carry them."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nordvaer.session import run_dir

SKETCH_BITS = 8  # log2 of a sketch's registers
BLANKS = " \t\r\x0b\x0c"


def _line_key(line: Column) -> Column:
    """96 bits of the trimmed line."""
    return F.struct(F.xxhash64(line).alias("a"), F.hash(line).alias("b"))


def _without_lines(batches):
    """Leave out the lines at the given positions; memory is one batch of texts."""
    for batch in batches:
        ids, texts, removed = (batch.column(i) for i in range(3))
        kept, before, gone = [], [], []
        for text, positions in zip(texts.to_pylist(), removed.to_pylist()):
            lines = [] if text is None else text.split("\n")
            drop = set(positions or ())
            before.append(len(lines))
            gone.append(len(drop))
            kept.append(text if not drop else "\n".join(x for i, x in enumerate(lines) if i not in drop))
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(before, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.string())],
            names=["id", "n_lines", "n_removed", "text"])


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Keys of lines found on at least ``min_sites`` distinct sites.

    ``lines`` has ``key`` and ``site``. Sketches of the sites merge by
    aggregation; only lines whose estimate lies within four standard errors of
    the threshold are counted exactly.
    """
    error = 4 * 1.04 / (1 << SKETCH_BITS) ** 0.5
    low, high = min_sites / (1 + error) - 1, min_sites * (1 + error) + 1
    path = run_dir(lines.sparkSession, "line-spread")
    (lines.groupBy("key").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
          .filter(F.col("sites") >= low).write.parquet(path))
    spread = lines.sparkSession.read.parquet(path)
    near = spread.filter(F.col("sites") < high).select("key")
    exact = (lines.join(near, "key", "left_semi").distinct().groupBy("key").count()
             .filter(F.col("count") >= min_sites).select("key"))
    return spread.filter(F.col("sites") >= high).select("key").unionByName(exact)


def remove_boilerplate(docs: DataFrame, min_sites: int = 5, id_col: str = "doc_id", text_col: str = "text",
                       site_col: str = "source") -> DataFrame:
    """Remove every line that occurs on ``min_sites`` or more distinct sites.

    Lines are compared without surrounding blanks; blank lines stay. Returns one
    row per document: id, ``n_lines``, ``n_removed`` and the remaining ``text``,
    whose other lines are unchanged. A null text has no lines and stays null, a
    null site counts for no line, repeated rows are treated alike, and an empty
    table gives no rows.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(site_col).cast("string").alias("site"))
    # What is removed depends on the text alone, so equal texts can share one answer.
    docs = docs.withColumn("doc", F.struct(F.xxhash64("id").alias("id"), F.xxhash64("text").alias("text")))
    lines = (docs.select("doc", "site", F.posexplode(F.split("text", "\n")).alias("at", "line"))
             .withColumn("line", F.btrim("line", F.lit(BLANKS))).filter(F.length("line") > 0)
             .select("doc", "site", "at", _line_key(F.col("line")).alias("key")))
    path = run_dir(docs.sparkSession, "boilerplate-lines")
    widespread_lines(lines.filter("site is not null").select("key", "site"), min_sites).write.parquet(path)
    common = docs.sparkSession.read.parquet(path)
    removed = lines.join(common, "key", "left_semi").groupBy("doc").agg(F.collect_set("at").alias("removed"))
    schema = f"id {docs.schema['id'].dataType.simpleString()}, n_lines long, n_removed long, text string"
    return (docs.join(removed, "doc", "left").select("id", "text", "removed")
            .mapInArrow(_without_lines, schema).withColumnRenamed("id", id_col))
