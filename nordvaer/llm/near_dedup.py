"""Similarity join on word shingles with Bayesian pruning of MinHash candidates.

Texts with equal shingles form a class that one document represents. Bands of
MinHash values bring similar representatives together. Their remaining values
are compared a few at a time, and a pair is dropped as soon as the posterior
probability that its similarity reaches the threshold is below the tolerance.
What is left is verified on the whole texts.

Where very many documents share a band, they are dealt into blocks and every two
blocks meet in one task, so all pairs are compared within bounded memory. Links
leave a task as counts and labels.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nordvaer.llm.words import BASE, mix, split_words, text_slices, windows
from nordvaer.operators.components import component_labels
from nordvaer.session import run_dir

HASHES = 96
MISSED = 1e-5  # the share of pairs at the threshold that may have no band in common
STEP = 16
BLOCK = 1024
SLICE_BYTES = 4 << 20  # of text handled at a time


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text in order, and where each text's begin.

    A text of fewer words than ``width`` has one shingle of them all; one without words has none.
    """
    words = split_words(texts)
    counts, first = words.counts, words.first[:-1]
    owner = words.text_of_word()
    values = windows(words.hashes, width)
    whole = np.flatnonzero(owner[: len(values)] == owner[width - 1 :]) if len(values) else np.empty(0, np.int64)
    short = np.flatnonzero((counts > 0) & (counts < width))
    few = [windows(words.hashes[first[t] : first[t] + counts[t]], int(counts[t]), 1)[0] for t in short]
    text = np.concatenate([owner[whole], short])
    value = np.concatenate([values[whole], np.array(few, np.uint64)])
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    return value[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def _signatures(width: int):
    multipliers = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)

    def sign(batches):
        for batch in batches:
            for low, high in text_slices(batch.column(2), SLICE_BYTES):
                values, first = shingle_sets(batch.column(2).slice(low, high - low), width)
                some = np.flatnonzero(np.diff(first))
                signatures = np.zeros((high - low, HASHES), np.uint16)
                digest = np.zeros((2, high - low), np.uint64)
                if len(some):
                    starts = first[:-1][some]
                    for k, m in enumerate(multipliers):
                        signatures[some, k] = mix(np.minimum.reduceat((values ^ m) * m, starts)) >> np.uint64(48)
                    for k in range(2):
                        digest[k, some] = np.add.reduceat(mix(values + np.uint64(k)), starts)
                empty = np.diff(first) == 0
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), batch.column(1).slice(low, high - low),
                     *(pa.array(d.view(np.int64), mask=empty) for d in digest),
                     pa.array([s.tobytes() for s in signatures], pa.binary())],
                    names=["id", "node", "a", "b", "signature"])

    return sign


def _band_rows(threshold: float) -> int:
    """MinHash values a band, the more the fewer candidates: 4 from a similarity of 0.79, 2 from 0.47, else 1."""
    return next((rows for rows in (4, 2) if (1 - threshold**rows) ** (HASHES // rows) <= MISSED), 1)


def _fewest_matches(threshold: float, tolerance: float) -> list[tuple[int, int]]:
    """(values compared, fewest that must agree) for a similarity that may still reach the threshold.

    With a uniform prior, the posterior after m of n agreements is the
    probability of at most m successes in n + 1 trials at the threshold.
    """
    limits = []
    for n in range(STEP, HASHES + 1, STEP):
        total, m = 0.0, 0
        while total + (p := comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)) < tolerance:
            total, m = total + p, m + 1
        limits.append((n, m))
    return limits


def _groups(batches):
    """Whole groups of consecutive rows with one value in the first column."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
        key = table.column(0).to_numpy()
        if not len(key):
            continue
        edges = np.append(np.flatnonzero(np.append(True, key[1:] != key[:-1])), len(key))
        for a, b in zip(edges[:-2], edges[1:-1]):
            yield table.slice(a, b - a)
        held = table.slice(edges[-2])
    if held is not None:
        yield held


def _prune(threshold: float, tolerance: float):
    limits, rows = _fewest_matches(threshold, tolerance), _band_rows(threshold)

    def prune(batches):
        for group in _groups(batches):
            block, node, members, side, band, data = (group.column(i).combine_chunks() for i in range(6))
            node, side = node.to_numpy(), side.to_numpy()
            values = np.frombuffer(b"".join(data.to_pylist()), np.uint16).reshape(-1, HASHES)
            bands = values.view(f"u{2 * rows}")
            if side[0] == 0:  # a block with itself
                left, right = np.triu_indices(len(node), 1)
            else:
                left, right = (x.ravel() for x in np.meshgrid(*(np.flatnonzero(side == s) for s in (-1, 1)), indexing="ij"))
            # A pair counts in the first bucket where both meet.
            for earlier in range(band[0].as_py()):
                new = bands[left, earlier] != bands[right, earlier]
                left, right = left[new], right[new]
            agree = np.zeros(len(left), np.int64)
            for compared, fewest in limits:
                part = slice(compared - STEP, compared)
                agree += (values[left, part] == values[right, part]).sum(axis=1)
                likely = agree >= fewest
                left, right, agree = left[likely], right[likely], agree[likely]
            if not len(left):
                continue
            involved = np.unique(np.concatenate([left, right]))
            order = np.argsort(left, kind="stable")
            edges = np.searchsorted(left[order], np.append(involved, len(node)))
            yield pa.RecordBatch.from_arrays(
                [block.take(pa.array(involved)), pa.array(node[involved]), members.take(pa.array(involved)),
                 pa.ListArray.from_arrays(edges.astype(np.int32), pa.array(node[right[order]]))],
                names=["block", "node", "members", "partners"])

    return prune


def _shared_shingles(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of the given pairs of sets."""
    if len(left) <= 4 * len(sets):
        return np.array([len(np.intersect1d(sets[i], sets[j], assume_unique=True)) for i, j in zip(left, right)])
    # Many pairs of few sets: one product of membership matrices, some columns at a time.
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = times[column] > 1
    row, column = row[common], (np.cumsum(times > 1) - 1)[column[common]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total, width = np.zeros((len(sets), len(sets)), np.float32), 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        held = np.zeros((len(sets), width), np.float32)
        held[row[a:b], column[a:b] - start] = 1
        total += held @ held.T
    return total[left, right]


def _compared(batches, width: int):
    """By group: nodes, the documents each stands for, sizes of their sets, and the pairs with what they share."""
    for group in _groups(batches):
        # Rows repeated with their id arrive as often as they are stored.
        group = group.take(pa.array(np.unique(group.column(1).to_numpy(), return_index=True)[1]))
        node, members = group.column(1).to_numpy(), group.column(2).to_numpy()
        texts = group.column(4).combine_chunks()
        sets = []
        for low, high in text_slices(texts, SLICE_BYTES):
            values, first = shingle_sets(texts.slice(low, high - low), width)
            sets += [values[a:b] for a, b in zip(first[:-1], first[1:])]
        partners = group.column(3).to_pylist()
        left = np.repeat(np.arange(len(node)), [len(p) for p in partners])
        right = np.searchsorted(node, np.array([x for p in partners for x in p], np.int64))
        yield node, members, np.array([len(s) for s in sets]), left, right, _shared_shingles(sets, left, right)


def _verify(threshold: float, width: int):
    def verify(batches):
        for node, members, sizes, left, right, shared in _compared(batches, width):
            similar = shared >= threshold * (sizes[left] + sizes[right] - shared) - 1e-6
            left, right = left[similar], right[similar]
            if not len(left):
                continue
            links = (np.bincount(left, members[right], len(node)) + np.bincount(right, members[left], len(node))).astype(np.int64)
            label = node.copy()
            while True:  # the smallest node that links lead to
                before = label.copy()
                np.minimum.at(label, left, label[right])
                np.minimum.at(label, right, label[left])
                if (label == before).all():
                    break
            linked = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(x[linked]) for x in (node, label, links)], names=["node", "label", "links"])

    return verify


def _node(id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.col(id_col), F.col(text_col))


def _buckets(classes: DataFrame, rows: int) -> DataFrame:
    """Documents by bucket (``key``) with its ``size``; of bands that make the same bucket, ``band`` is the first."""
    banded = classes.select("node", F.explode(F.array(*(
        F.struct(F.lit(b).alias("band"), F.xxhash64(F.lit(b), F.substring("signature", b * 2 * rows + 1, 2 * rows)).alias("key"))
        for b in range(HASHES // rows)))).alias("at")).select("node", "at.*")
    buckets = (banded.groupBy("key").agg(F.min("band").alias("band"), F.count(F.lit(1)).alias("size"),
                                         F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("who"))
               .filter("size > 1").groupBy("size", "who").agg(F.min(F.struct("band", "key")).alias("at")).select("at.*", "size"))
    return banded.select("node", "key").join(buckets, "key")


def _in_blocks(placed: DataFrame) -> DataFrame:
    """Buckets as blocks; of a larger bucket, every two parts meet."""
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node", F.lit(BLOCK)), blocks).cast("int")
    return (placed.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .select("node", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("block"),
                    F.signum(F.col("own") - F.col("other")).cast("int").alias("side"), "band"))


def near_duplicates(docs: DataFrame, threshold: float = 0.8, width: int = 5, tolerance: float = 1e-6,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its group of similar documents.

    Two documents are linked when the Jaccard similarity of their sets of
    ``width`` consecutive words is at least ``threshold``. Returns the id,
    ``class_id`` (the smallest id that links lead to, its own without links) and
    ``n_links`` (how many other documents it is linked to, copies included).

    Words lie between ASCII blanks. A text of fewer words has one shingle of
    them all; null and empty texts have none and are linked to nothing. Repeated
    rows are copies of each other. An empty table gives no rows and other
    columns are ignored.
    """
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = run_dir(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    texts = docs.select(F.col(id_col).alias("id"), _node(id_col, text_col).alias("node"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    signed = stored(texts.mapInArrow(_signatures(width), f"id {kind}, node long, a long, b long, signature binary"), "signatures")
    classes = stored(signed.filter("a is not null").groupBy("a", "b").agg(
        F.min("node").alias("node"), F.count(F.lit(1)).alias("members"), F.first("signature").alias("signature")), "text-classes")

    pairs = stored(_in_blocks(_buckets(classes, _band_rows(threshold))).join(classes, "node").select("block", "node", "members", "side", "band", "signature")
                   .repartition("block").sortWithinPartitions("block")
                   .mapInArrow(_prune(threshold, tolerance), "block long, node long, members long, partners array<long>"), "similar-candidates")
    # All texts are shuffled once; later steps read only those that some pair needs.
    needed = pairs.select("node").distinct()
    needed_texts = stored(texts.select("node", "text").join(needed.hint("shuffle_hash"), "node"), "texts-to-compare")
    links = stored(needed_texts.join(pairs.hint("shuffle_hash"), "node").select("block", "node", "members", "partners", "text")
                   .repartition("block").sortWithinPartitions("block")
                   .mapInArrow(_verify(threshold, width), "node long, label long, links long"), "similar-links")
    edges = links.select(F.col("node").alias("src"), F.col("label").alias("dst"))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    labels = component_labels(edges)
    linked = (classes.select("a", "b", "node", "members").join(counts, "node", "left")
              .join(labels.withColumnRenamed("id", "node"), "node", "left")
              .select("a", "b", F.coalesce("label", "node").alias("label"),
                      (F.coalesce("links", F.lit(0)) + F.col("members") - 1).alias("n_links"))
              .filter("n_links > 0"))
    placed = signed.select("id", "a", "b").join(linked, ["a", "b"], "left")
    smallest = placed.filter("label is not null").groupBy("label").agg(F.min("id").alias("class_id"))
    return (placed.join(smallest, "label", "left")
            .select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))
