"""Mixing sources to target weights by hash thresholds.

Each document has a fixed hash. A source's budget becomes a threshold on it,
found from sums of words by hash bucket: only the bucket in which the budget
runs out is looked at more closely. Thresholds of smaller budgets are smaller,
so their mixes are subsets, and choosing the documents is a filter, not a sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nordvaer.session import run_dir

BUCKET_BITS = 12
HASH_BITS = 60


def count_words(text: Column) -> Column:
    """Words between ASCII blanks; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = (3, 1, 2)) -> DataFrame:
    """``sources`` with a ``weight`` dealt in turn by code point order, null last.

    Takes one row per source; the ranking is over that table alone.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int")))


def source_targets(weighted: DataFrame, share: float, most_repeats: int) -> DataFrame:
    """Add ``target``: ``share`` of all words dealt by weight, at most ``most_repeats`` times a source.

    What a full source cannot take goes to the others by weight. With sources
    ordered by the level at which they are full, the common level is the
    largest that the words left over give.
    """
    cap = F.col("source_size") * most_repeats
    order = Window.orderBy("_full", F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (weighted.withColumn("_full", cap / F.col("weight"))
            .withColumn("_level", (F.sum("source_size").over(everything) * share
                                   - F.coalesce(F.sum(cap).over(before), F.lit(0))) / F.sum("weight").over(after))
            .withColumn("_level", F.max("_level").over(everything))
            .withColumn("target", F.least(cap.cast("double"), F.col("_level") * F.col("weight")))
            .drop("_full", "_level"))


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Written and read again, which also tells Spark whether the table is small enough to broadcast."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _thresholds(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source, the hash below which documents fit the budget (``_until``) and the words left over.

    ``budgets`` has ``_source`` and ``_left``. Each step splits only the bucket
    in which the budget runs out. The document at the edge is taken too if that
    comes nearer to the budget. A source whose documents all fit has no row.
    """
    open_, width = budgets.select("_source", "_left", F.lit(0).cast("long").alias("_until")), HASH_BITS
    while width > 0:
        finer = max(0, width - BUCKET_BITS)
        inside = rows.join(open_, rows.source.eqNullSafe(F.col("_source"))).filter(
            F.shiftright("_hash", width) == F.shiftright("_until", width))
        sums = inside.groupBy("_source", "_left", F.shiftright("_hash", finer).alias("_bucket")).agg(
            F.sum("size").alias("_words"))
        past = F.sum("_words").over(Window.partitionBy("_source").orderBy("_bucket"))
        fits = F.col("_past") - (F.col("_words") / 2 if finer == 0 else 0) <= F.col("_left")
        edge = F.struct("_bucket", (F.col("_past") - F.col("_words")).alias("_before"))
        open_ = _stored(
            sums.withColumn("_past", past).groupBy("_source", "_left")
            .agg(F.min(F.when(~fits, edge)).alias("_edge"), F.max("_bucket").alias("_last"), F.max("_past").alias("_all"))
            .select("_source", F.shiftleft(F.coalesce("_edge._bucket", F.col("_last") + 1), finer).alias("_until"),
                    (F.col("_left") - F.coalesce("_edge._before", "_all")).alias("_left")), "mix-thresholds")
        width = finer
    return open_


def mix_sources(docs: DataFrame, weigh=cyclic_weights, share: float = 1.5, most_repeats: int = 2,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                carried: tuple[str, ...] = ()) -> DataFrame:
    """How often each document is taken so that sources reach their target words.

    ``weigh`` adds a positive ``weight`` to one row per source (``source``,
    ``source_size``). Returns one row per document: id, ``source``, ``size`` in
    words, ``source_size``, ``target``, ``copies`` (0 to ``most_repeats``) and
    ``taken`` words. A null source is a source of its own, a null or empty text
    has size 0, an empty table gives no rows, and rows repeated with id and text
    are taken or left together. Reruns give the same mix. ``carried`` names columns
    of ``docs`` to return as well; they do not influence the mix.
    """
    also = [f"_carried_{i}" for i in range(len(carried))]
    rows = _stored(
        docs.select(*(F.col(c).alias(a) for c, a in zip(carried, also)), F.col(id_col).alias("_id"), F.col(source_col).cast("string").alias("source"),
                    count_words(F.col(text_col)).alias("size"),
                    F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.col(text_col)), 64 - HASH_BITS).alias("_hash")),
        "document-sizes")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = _stored(source_targets(weigh(sources), share, most_repeats).select(
        F.col("source").alias("_source"), "source_size", "target", whole.alias("copies"),
        (F.col("target") - whole * F.col("source_size")).alias("_left")), "mix-targets")
    cuts = _thresholds(rows, targets)
    # What the document at the edge was too long for goes to shorter ones after it.
    shorter = (rows.join(cuts, rows.source.eqNullSafe(cuts["_source"]))
               .filter("_hash >= _until and size <= _left").select(rows.columns))
    last = _thresholds(shorter, cuts)
    plan = _stored(
        targets.drop("_left").join(cuts.select(F.col("_source").alias("_a"), "_until", "_left"), F.col("_source").eqNullSafe(F.col("_a")), "left")
        .join(last.select(F.col("_source").alias("_b"), F.col("_until").alias("_short_until")), F.col("_source").eqNullSafe(F.col("_b")), "left")
        .drop("_a", "_b"), "mix-plan")
    # Without a threshold among the shorter ones, all of them fit.
    more = F.expr("coalesce(_hash < _until or (size <= _left and _hash < coalesce(_short_until, _hash + 1)), false)").cast("int")
    return (rows.join(plan, rows.source.eqNullSafe(plan["_source"]))
            .select(F.col("_id").alias(id_col), "source", "size", "source_size", "target",
                    F.least(F.col("copies") + more, F.lit(most_repeats)).cast("int").alias("copies"),
                    *(F.col(a).alias(c) for c, a in zip(carried, also)))
            .withColumn("taken", F.col("size") * F.col("copies")))
