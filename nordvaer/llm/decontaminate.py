"""Benchmark passages in training text, found with suffix arrays of the training text.

Each task sorts the word suffixes of its documents and looks every passage of
the benchmark up in them by binary search. The benchmark is searched in blocks
of bounded size, so it may grow as well.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nordvaer.llm.words import BASE, PUNCTUATION, Words, mix, split_words, text_slices
from nordvaer.session import run_dir

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"  # letters of either case: folding does not move word ends
LEAD_BITS = 20
MATCHES = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))


def count_terms(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _leads(hashes: np.ndarray, width: int) -> np.ndarray:
    """A small number for the first ``width`` words of every suffix that has so many."""
    count = max(0, len(hashes) - width + 1)
    total = np.zeros(count, np.uint64)
    for k in range(width):
        total = total * np.uint64(BASE) + hashes[k : k + count]
    return (mix(total) >> np.uint64(64 - LEAD_BITS)).astype(np.int64)


@dataclass
class Passages:
    """Distinct benchmark passages in suffix order, and the items that hold each."""

    keys: np.ndarray  # up to ``width`` word hashes as bytes
    ends: np.ndarray  # the largest key that begins with the passage
    lengths: np.ndarray
    items: np.ndarray
    first_item: np.ndarray
    lead_width: int
    leads: np.ndarray


def _keys(hashes: np.ndarray, at: np.ndarray, lengths: np.ndarray, width: int, filler: int) -> np.ndarray:
    """The words from each position on as bytes that sort like the words; ``filler`` stands after the end."""
    place = at[:, None] + np.arange(width)
    inside = np.arange(width) < lengths[:, None]
    # Bytes 0 and 255 are left to the fillers.
    values = np.where(inside, hashes[np.minimum(place, len(hashes) - 1)], np.uint64(0)).astype(">u8")
    data = values.view(np.uint8).reshape(len(at), width * 8)
    data = np.clip(data, 1, 254)
    data[np.repeat(~inside, 8, axis=1)] = filler
    return np.ascontiguousarray(data).view(f"S{width * 8}").ravel()


def passages_of(items: pa.Array, texts: pa.Array, width: int) -> Passages | None:
    """All passages of ``width`` words, and whole items that are shorter."""
    words = split_words(texts, PUNCTUATION, fold_case=True)
    counts, owner = words.counts, words.text_of_word()
    place = np.arange(len(owner)) - words.first[owner]
    at = np.flatnonzero((place + width <= counts[owner]) | (place == 0))
    if not len(at):
        return None
    lengths = np.minimum(counts[owner[at]], width)
    keys = _keys(words.hashes, at, lengths, width, 0)
    order = np.lexsort((owner[at], keys))
    keys, at, lengths, holder = keys[order], at[order], lengths[order], owner[at][order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    lead_width = int(min(4, lengths.min()))
    leads = np.zeros(1 << LEAD_BITS, bool)
    leads[_leads(words.hashes, lead_width)[at]] = True
    return Passages(keys[first], _keys(words.hashes, at[first], lengths[first], width, 255), lengths[first],
                    items.to_numpy(zero_copy_only=False)[holder], np.append(first, len(keys)), lead_width, leads)


def search_texts(words: Words, passages: Passages, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(word position, passage number) of every occurrence of a passage in the texts."""
    owner = words.text_of_word()
    leads = _leads(words.hashes, passages.lead_width)
    # Suffixes that begin like no passage need no place in the array.
    at = np.flatnonzero(passages.leads[leads])
    if not len(at):
        return at, at
    left = words.first[owner[at] + 1] - at
    suffixes = _keys(words.hashes, at, np.minimum(left, width), width, 0)
    order = np.argsort(suffixes, kind="stable")
    suffixes = suffixes[order]
    low = np.searchsorted(suffixes, passages.keys, "left")
    high = np.searchsorted(suffixes, passages.ends, "right")
    found = np.flatnonzero(high > low)
    number = np.repeat(found, (high - low)[found])
    offset = np.arange(len(number)) - np.repeat(np.cumsum((high - low)[found]) - (high - low)[found], (high - low)[found])
    return at[order[low[number] + offset]], number


def _search(shared, width: int):
    def search(batches):
        passages = shared.value
        for batch in batches:
            for low, high in text_slices(batch.column(1)):
                words = split_words(batch.column(1).slice(low, high - low), PUNCTUATION, fold_case=True)
                position, number = search_texts(words, passages, width)
                if not len(position):
                    continue
                owner = words.text_of_word()[position]
                out = []
                for text in np.unique(owner):
                    mine = owner == text
                    start, which = position[mine] - words.first[text], number[mine]
                    edge = np.zeros(words.counts[text] + 1, np.int64)
                    np.add.at(edge, start, 1)
                    np.add.at(edge, start + passages.lengths[which], -1)
                    covered = (np.cumsum(edge) > 0).astype(np.int8)
                    turn = np.diff(covered, prepend=0)
                    stretches = np.column_stack([np.flatnonzero(turn == 1), np.flatnonzero(turn == -1)])
                    held = np.unique(which)
                    items = {x for p in held for x in passages.items[passages.first_item[p] : passages.first_item[p + 1]]}
                    out.append((batch.column(0)[low + int(text)].as_py(), np.flatnonzero(covered), sorted(items),
                                [{"start": int(a), "length": int(b - a)} for a, b in stretches]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[0] for x in out], pa.int64()), pa.array([x[1] for x in out], pa.list_(pa.int32())),
                     pa.array([x[2] for x in out], pa.list_(pa.string())),
                     pa.array([x[3] for x in out], MATCHES)], names=["node", "hits", "items", "matches"])

    return search


def find_contamination(docs: DataFrame, benchmark: DataFrame, width: int = 13, most_block_bytes: int = 8 << 20,
                       id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """One row per document with the benchmark passages that it holds.

    A passage is ``width`` consecutive words of an item, or a whole shorter
    item. Words are runs of digits, letters and all other characters beyond
    ASCII, compared without regard to the case of A-Z. Returns the id,
    ``n_words``, ``n_hit`` (words inside some passage), ``matches``, the longest
    stretches of such words in a block of items (``start`` as a word position,
    ``length``; null without any), and ``items``, the ids of the benchmark items as sorted strings.

    Null texts have no words, items without words have no passages, items
    repeated under one id count once, repeated documents are treated alike,
    empty tables give no rows or no hits, and other columns are ignored. The
    benchmark is dealt into blocks of about ``most_block_bytes`` of text, and
    the documents are searched once for each.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"),
                             F.col("text").alias("text")).filter("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // most_block_bytes)
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("node"), F.col(text_col).alias("text"))
    path = run_dir(spark, "benchmark-hits")
    empty = spark.createDataFrame([], "node long, hits array<int>, items array<string>, matches array<struct<start:int,length:int>>")
    empty.write.parquet(path)
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if not len(part):
            continue
        passages = passages_of(part["item"].combine_chunks(), part["text"].combine_chunks(), width)
        if passages is not None:
            shared = spark.sparkContext.broadcast(passages)
            texts.select("node", "text").mapInArrow(_search(shared, width), empty.schema).write.mode("append").parquet(path)
            shared.unpersist()
    hits = (spark.read.schema(empty.schema).parquet(path).groupBy("node")
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("hits")))).alias("hits"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("matches")))).alias("matches")))
    return (texts.select("id", "node", count_terms(F.col("text")).alias("n_words")).join(hits, "node", "left")
            .select(F.col("id").alias(id_col), "n_words",
                    F.coalesce(F.size("hits"), F.lit(0)).cast("long").alias("n_hit"), "matches",
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def is_contaminated(least_share: int = 20) -> Column:
    """Whether at least one word in ``least_share`` belongs to the benchmark."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * least_share >= F.col("n_words"))
