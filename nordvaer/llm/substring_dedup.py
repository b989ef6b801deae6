"""Removal of long passages that an earlier document already has.

Recompression: in rounds, runs of one symbol and then chosen pairs of
neighbours get a name of their own. Names are hashes of what they stand for, so
all tasks agree on them, and whether two neighbours are joined depends on them
alone. Equal passages therefore have the same symbols inside, whatever is around
them. Symbols found only once rule out the passages that hold them; what remains
is compared word by word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nordvaer.llm.bitmaps import HIT_SCHEMA, PAGE_BITS, SEGMENT_BITS, page_hits, repeated_positions
from nordvaer.llm.words import BASE, Words, mix, split_words, text_slices, windows

NAME_BYTES = 22  # text for each symbol looked up, about


def _rename(name, kind, start, end, text, round_number):
    """One round: runs of a symbol become one, then each left symbol joins a right one after it.

    ``kind`` names a symbol without its run length, so that whether neighbours
    join does not depend on how far a run goes on.
    """
    new = np.ones(len(name), bool)
    new[1:] = (name[1:] != name[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    times = np.diff(np.append(at, len(name))).astype(np.uint64)
    kind, text, start, end = kind[at], text[at], start[at], end[np.append(at[1:], len(name)) - 1]
    name = np.where(times > 1, mix(name[at] + times * np.uint64(BASE)), name[at])
    right = (mix(kind + np.uint64(round_number)) >> np.uint64(63)).astype(bool)
    joins = np.zeros(len(name), bool)
    joins[:-1] = ~right[:-1] & right[1:] & (text[:-1] == text[1:])
    first = np.flatnonzero(joins)
    name, kind, end = name.copy(), kind.copy(), end.copy()
    pair = mix(name[first] * np.uint64(BASE) + name[first + 1])
    name[first], kind[first], end[first] = pair, pair, end[first + 1]
    stays = np.ones(len(name), bool)
    stays[first + 1] = False
    return name[stays], kind[stays], start[stays], end[stays], text[stays]


def named_symbols(words: Words, width: int, rounds: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of the joined symbols with their neighbours, and the words that settle them.

    A symbol is certain wherever the same words stand from the one before its
    left neighbour to the one after its right neighbour. Only symbols settled by
    at most ``width`` words of one text are returned, as (name, start, end).
    """
    count = len(words.hashes)
    text = words.text_of_word()
    level = (words.hashes, words.hashes, np.arange(count), np.arange(count) + 1, text)
    before = level
    for number in range(1, rounds + 1):
        before, level = level, _rename(*level, number)
    name, _, start, end, owner = level
    if len(name) < 3:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    # Neighbours as they were before the last round decided about them.
    earlier, starts, ends = before[0], before[2], before[3]
    left = np.maximum(np.searchsorted(starts, start) - 1, 0)
    right = np.minimum(np.searchsorted(ends, end) + 1, len(ends) - 1)
    low, high = starts[left] - 1, ends[right] + 1
    settled = (end - start > 1) & (low >= 0) & (high <= count) & (high - low <= width)
    at = np.flatnonzero(settled)
    at = at[(text[low[at]] == owner[at]) & (text[high[at] - 1] == owner[at])]
    low, high = low[at], high[at]
    name = mix((words.hashes[low] * np.uint64(BASE) + earlier[left[at]]) * np.uint64(BASE) + name[at])
    return mix((name * np.uint64(BASE) + earlier[right[at]]) * np.uint64(BASE) + words.hashes[high - 1]), low, high


def _symbol_hits(width: int, bits: int):
    def hits(batches):
        for batch in batches:
            for low, high in text_slices(batch.column(0)):
                name, _, _ = named_symbols(split_words(batch.column(0).slice(low, high - low)), width)
                if len(name):
                    yield page_hits((name & np.uint64(bits - 1)).astype(np.int64))

    return hits


def possible_repeats(words: Words, width: int, repeated: np.ndarray, bits: int) -> np.ndarray:
    """Starts of windows without a symbol that is found only once."""
    count, text = len(words.hashes), words.text_of_word()
    if count < width:
        return np.empty(0, np.int64)
    name, low, high = named_symbols(words, width)
    at = (name & np.uint64(bits - 1)).astype(np.int64)
    once = (repeated[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 0
    ruled_out = np.cumsum(np.bincount(np.maximum(high[once] - width, 0), minlength=count + 1)
                          - np.bincount(low[once] + 1, minlength=count + 1))
    starts = count - width + 1
    return np.flatnonzero((ruled_out[:starts] == 0) & (text[:starts] == text[width - 1 :]))


def _window_rows(width: int, shared, bits: int):
    def rows(batches):
        for batch in batches:
            for low, high in text_slices(batch.column(2)):
                ids, nodes = (batch.column(i).slice(low, high - low).to_numpy() for i in range(2))
                words = split_words(batch.column(2).slice(low, high - low))
                at = possible_repeats(words, width, shared.value, bits)
                if not len(at):
                    continue
                text = words.text_of_word()[at]
                window = windows(words.hashes, width)[at]
                check = (windows(words.hashes, width, 1)[at] >> np.uint64(32)).astype(np.uint32)
                # Of a window that several texts of this slice hold, only the smallest id has to ask the others.
                order = np.lexsort((ids[text], window))
                ordered, holder = window[order], ids[text][order]
                first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
                least = np.repeat(holder[first], np.diff(np.append(first, len(order))))
                known = np.empty(len(at), bool)
                known[order] = least < holder
                # What is known already needs no meeting place, so it stays with its own text.
                window = np.where(known, mix(nodes[text].view(np.uint64)), window)
                check[known] = 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(window.view(np.int64)), pa.array(check.view(np.int32)), pa.array(ids[text]),
                     pa.array(nodes[text]), pa.array((at - words.first[text]).astype(np.int32)), pa.array(known)],
                    names=["window", "check", "id", "node", "at", "known"])

    return rows


def _without_passages(width: int):
    def rebuild(batches):
        for batch in batches:
            removed, kept = [], []
            counts = []
            for text, starts in zip(batch.column(1), batch.column(2)):
                words = (text.as_py() or "").encode().split()
                counts.append(len(words))
                if starts.is_valid:
                    edge = np.zeros(len(words) + 1, np.int64)
                    at = starts.values.to_numpy()
                    edge[at] += 1
                    edge[at + width] -= 1
                    stays = np.cumsum(edge[:-1]) == 0
                    words = [w for w, s in zip(words, stays.tolist()) if s]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], names=["id", "n_words", "n_removed", "text"])

    return rebuild


def remove_repeated_passages(docs: DataFrame, width: int = 13, most_filter_bytes: int = 64 << 20,
                             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word inside a passage that starts in a document with a smaller id too.

    A passage is ``width`` consecutive words between ASCII blanks. Returns one
    row per document: id (a whole number), ``n_words``, ``n_removed`` and
    ``text``, the words that stay joined by one space. All passages are judged
    on the texts as they came. A null text has no words, a null id is neither
    smaller nor larger than another, repeated rows are treated alike, an empty
    table gives no rows, and other columns are ignored.

    The filter of repeated symbols, which every task reads, never exceeds
    ``most_filter_bytes``. A corpus too large for it has more passages to
    compare, with the same result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(id_col, text_col).alias("node"), F.col(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(most_filter_bytes * 8, max(PAGE_BITS, 1 << (16 * size // NAME_BYTES).bit_length()))
    repeated = np.zeros(bits // 8, np.uint8)
    hits = texts.select("text").mapInArrow(_symbol_hits(width, bits), HIT_SCHEMA)
    for segment in repeated_positions(hits).toLocalIterator():
        at = segment["segment"] * SEGMENT_BITS // 8
        repeated[at : at + SEGMENT_BITS // 8] = np.frombuffer(segment["bits"], np.uint8)
    shared = spark.sparkContext.broadcast(repeated)

    rows = texts.filter("id is not null").mapInArrow(
        _window_rows(width, shared, bits), "window long, check int, id long, node long, at int, known boolean")
    least = F.min("id").over(Window.partitionBy("window", "check"))
    starts = (rows.withColumn("least", least).filter("known or least < id")
              .groupBy("node").agg(F.collect_set("at").alias("starts")))
    return (texts.join(starts.hint("shuffle_hash"), "node", "left").select("id", "text", "starts")
            .mapInArrow(_without_passages(width), "id long, n_words long, n_removed long, text string")
            .withColumnRenamed("id", id_col))
