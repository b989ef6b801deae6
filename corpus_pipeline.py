"""From raw documents to a training mix, one stored table after another.

Every stage takes the documents that the one before it kept, so a failed run
can go on from the last table written.

The first stage adds a unique key of each stored row as the last column, and all
stages decide by it: rows may repeat an id or have none. Other columns, whatever
their names, pass through unchanged.

Null and empty texts are scored like any other by the first stage, count as equal
to each other in the second, have no near copies and no benchmark passages, and
have no words to add to the mix. An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nordvaer.llm.decontaminate import find_contamination, is_contaminated
from nordvaer.llm.exact_dedup import exact_duplicates
from nordvaer.llm.mixing import mix_sources
from nordvaer.llm.near_dedup import near_duplicates
from nordvaer.llm.quality import fit_quality, score_quality
from nordvaer.session import run_dir
from nordvaer.sources.tables import read_table

LEAST_QUALITY = 0.3


def _free_name(docs: DataFrame, name: str) -> str:
    """The name, with underscores added until no column has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def _with_row_keys(docs: DataFrame) -> DataFrame:
    """The documents with a unique key as last column, stored so that every reading gives a row the same one."""
    path = run_dir(docs.sparkSession, "keyed-documents")
    docs.withColumn(_free_name(docs, "row_key"), F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _row_key(docs: DataFrame) -> Column:
    return F.col(docs.columns[-1]).alias("row_key")


def _only(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows with these keys (the only column), in their own columns."""
    key = docs.columns[-1]
    return docs.join(keys.toDF(key), key, "left_semi").select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that are probably of low quality, and give the others their row key."""
    docs = _with_row_keys(docs)
    model = fit_quality(docs, read_table(spark, tables_dir, "labels"))
    scored = score_quality(docs, model, id_col=docs.columns[-1])
    return _only(docs, scored.filter(F.col("score") >= LEAST_QUALITY).select(docs.columns[-1]))


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of equal texts, that with the largest id."""
    rows = docs.select(F.struct("doc_id", _row_key(docs)).alias("row"), "text")
    return _only(docs, exact_duplicates(rows, id_col="row").filter("kept").select("row.row_key"))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, that with the smallest id; rows without an id come last."""
    rows = docs.select(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", _row_key(docs)).alias("row"), "text")
    return _only(docs, near_duplicates(rows, id_col="row").filter("row.row_key = class_id.row_key").select("row.row_key"))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that give benchmark items away."""
    found = find_contamination(docs, read_table(spark, tables_dir, "benchmark"), id_col=docs.columns[-1])
    return _only(docs, found.filter(~is_contaminated()).select(docs.columns[-1]))


def mix_to_targets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of the mix, with ``copies`` as last column, the times each is repeated.

    Where the documents have a column of that name, the new one is called ``copies_``.
    """
    *own, key = docs.columns
    copies = _free_name(docs, "copies")
    rows = docs.select("doc_id", "text", "source", _row_key(docs))
    taken = mix_sources(rows, carried=("row_key",)).filter("copies > 0").select(F.col("row_key").alias(key), F.col("copies").alias(copies))
    return docs.join(taken, key).select(*own, copies)


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", keep_one_copy),
    ("near copies", keep_one_near_copy),
    ("benchmark", keep_uncontaminated),
    ("mix", mix_to_targets),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the training mix."""
    docs = read_table(spark, tables_dir, "documents")
    folder = run_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
