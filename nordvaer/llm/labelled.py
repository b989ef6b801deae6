"""Bounded, repeatable samples of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOLDS = 5


def held_out(id_col: str) -> Column:
    """Whether a document's labels are kept for testing (one fold in five, by its id)."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % FOLDS == 0


def training_labels(labels: DataFrame, label_col: str, id_col: str = "doc_id") -> DataFrame:
    """One (``id``, ``label``) row for each training document; contradictory labels are left out."""
    return (labels.filter(~held_out(id_col) & F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
            .groupBy(F.col(id_col).alias("id"))
            .agg(F.min(label_col).alias("label"), F.max(label_col).alias("_most"))
            .filter("label = _most").drop("_most"))


def sample(ids: DataFrame, most: int) -> DataFrame:
    """At most ``most`` rows, chosen by the hash of ``id``."""
    return ids.orderBy(F.xxhash64("id"), "id").limit(most)


def with_text(docs: DataFrame, sampled: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Whole texts of a bounded sample. Only the sample is broadcast."""
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.join(F.broadcast(sampled), "id")


def within_bytes(texts: DataFrame, most_bytes: int) -> DataFrame:
    """The first texts of a bounded sample, in hash order, that fit ``most_bytes`` together.

    A text of more than a sixteenth of that is passed over, so that a few very long ones do not crowd out the others.
    """
    texts = texts.filter(F.octet_length("text") <= most_bytes // 16)
    so_far = F.sum(F.octet_length("text")).over(Window.partitionBy("label").orderBy(F.xxhash64("id"), "id"))
    return texts.withColumn("_bytes", so_far).filter(F.col("_bytes") <= most_bytes).drop("_bytes")
