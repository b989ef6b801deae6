"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nordvaer.session import ensure_checkpoint_dir


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def component_labels(edges: DataFrame) -> DataFrame:
    """Smallest vertex of the component of every vertex that has an edge (``id``, ``label``).

    ``edges`` has ``src`` and ``dst``, in either direction; loops and repeats
    are harmless. Rounds alternate between linking a vertex's larger neighbours
    and its smaller ones to the smallest of them all, which turns components
    into stars in a number of rounds that grows with the logarithm of their
    size, also for long chains. The edge table never grows, and it is
    checkpointed each round, so a lost executor costs one round at most.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = (edges.filter("src <> dst")
             .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct().checkpoint())
    before = _fingerprint(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = both.join(smallest, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(smallest, "u")
        edges = (smaller.select("u", F.col("m").alias("v"))
                 .unionByName(smaller.filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")))
                 .distinct().checkpoint())
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("id"), F.col("v").alias("label")).unionByName(
        edges.select(F.col("v").alias("id"), F.col("v").alias("label")).distinct())
