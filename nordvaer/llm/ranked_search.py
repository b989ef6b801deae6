"""The best documents for each item by their common words, through blocked posting lists.

A document's score for an item is a sum over the item's words, so the greatest
value that each word has in a group of documents bounds the score of them all.
Documents are stored in order of likeness. Each word's posting list is cut into
blocks of neighbours in that order, a block is summed up by the coordinatewise
maximum of its documents, and it is read only when that summary could reach the
item's ten best. The first bar to clear comes from the lists of the item's rarest words.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nordvaer.llm.words import PUNCTUATION, mix, split_words, text_slices
from nordvaer.session import run_dir

FILTER_BITS = 24  # the filter of asked words takes 2 MB, however many there are
BLOCK = 32
MATRIX_BYTES = 64 << 20
LEAD_DOCUMENTS = 100  # an item's rarest words stand in so many documents, about


@dataclass
class Items:
    """Some items with their words as columns: ``asks[word, item]`` is 1 where an item has a word."""

    keys: np.ndarray
    words: np.ndarray
    weights: np.ndarray
    asks: np.ndarray
    bars: np.ndarray
    lists: np.ndarray | None  # like ``asks``: the lists to look into; None for those that the bars leave


def _distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, word, occurrences) of distinct words by text, and the number of words of every text."""
    words = split_words(texts, PUNCTUATION, fold_case=True)
    text = words.text_of_word()
    order = np.lexsort((words.hashes, text))
    text, value = text[order], words.hashes[order]
    new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (value[1:] != value[:-1]))[: len(text)])
    return text[new], value[new], np.diff(np.append(new, len(text))), words.counts


def _asked_words(batches):
    for batch in batches:
        text, word, _, _ = _distinct_words(batch.column(1))
        yield pa.RecordBatch.from_pydict({"item": batch.column(0).take(pa.array(text)), "word": pa.array(word.view(np.int64))})


def _vectors(shared):
    """Documents as asked words with occurrences, and a place that similar ones share."""
    def vectors(batches):
        asked = shared.value
        for batch in batches:
            for low, high in text_slices(batch.column(1)):
                text, word, times, counts = _distinct_words(batch.column(1).slice(low, high - low))
                keep = asked[word >> np.uint64(64 - FILTER_BITS)]
                text, word, times = text[keep], word[keep], times[keep]
                edges = np.searchsorted(text, np.arange(high - low + 1))
                some = np.flatnonzero(np.diff(edges))
                place = np.zeros((2, high - low), np.uint64)
                if len(some):
                    for k in range(2):
                        place[k, some] = np.minimum.reduceat(mix(word + np.uint64(k)), edges[:-1][some])
                offsets = pa.array(edges, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), pa.array(counts, pa.int64()), *(pa.array(p.view(np.int64)) for p in place),
                     pa.ListArray.from_arrays(offsets, pa.array(word.view(np.int64))),
                     pa.ListArray.from_arrays(offsets, pa.array(times, pa.int64()))],
                    names=["id", "n", "place", "corner", "words", "times"])

    return vectors


def _values(items: Items, batch: pa.RecordBatch, n_docs: int, n_words: int) -> np.ndarray:
    """What each of the items' words adds to a document's score, by document and word.

    Whole numbers below 2**53, so that sums of doubles are exact.
    """
    lists, times = batch.column("words"), batch.column("times").flatten().to_numpy()
    word = lists.flatten().to_numpy().view(np.uint64)
    doc = np.repeat(np.arange(len(batch)), pc.list_value_length(lists).to_numpy())
    column = np.minimum(np.searchsorted(items.words, word), len(items.words) - 1)
    asked = items.words[column] == word
    doc, column, times = doc[asked], column[asked], times[asked]
    length = 10 + 90 * batch.column("n").to_numpy() * n_docs // n_words  # percent of the mean; a tenth does not depend on it
    values = np.zeros((len(batch), len(items.words)))
    values[doc, column] = items.weights[column] * (1_000_000_000 * times // (1000 * times + 8 * length[doc]))
    return values


def _lists_to_read(items: Items, values: np.ndarray) -> np.ndarray:
    """Lists that are needed to find every document that reaches the bar.

    An item's lists of smallest greatest value may be left out as long as a document in all of them stays below.
    """
    greatest = values.max(axis=0)
    needed = np.zeros(items.asks.shape, bool)
    for item in range(items.asks.shape[1]):
        mine = np.flatnonzero(items.asks[:, item])
        mine = mine[np.argsort(greatest[mine], kind="stable")]
        needed[mine[np.cumsum(greatest[mine]) >= items.bars[item]], item] = True
    return needed


def _candidates(items: Items, values: np.ndarray) -> np.ndarray:
    """Documents, by item, of all blocks whose summary reaches the item's bar."""
    found = np.zeros((values.shape[1] and items.asks.shape[1], len(values)), bool)
    lists = items.lists if items.lists is not None else _lists_to_read(items, values)
    posted, doc = np.nonzero(values.T)
    edges = np.searchsorted(posted, np.arange(len(items.words) + 1))
    for word in np.flatnonzero(lists.any(axis=1) & (np.diff(edges) > 0)):
        docs = doc[edges[word] : edges[word + 1]]
        asking = np.flatnonzero(lists[word])
        columns = np.flatnonzero(items.asks[:, asking].any(axis=1))
        starts = np.arange(0, len(docs), BLOCK)
        summaries = np.maximum.reduceat(values[np.ix_(docs, columns)], starts, axis=0)
        reaches = summaries @ items.asks[np.ix_(columns, asking)] >= items.bars[asking]
        block, item = np.nonzero(reaches)
        for b, i in zip(block.tolist(), asking[item].tolist()):
            found[i, docs[b * BLOCK : (b + 1) * BLOCK]] = True
    return found


def _search(shared, top: int, n_docs: int, n_words: int):
    def search(batches):
        items = shared.value
        most = max(BLOCK, MATRIX_BYTES // (8 * len(items.words)))
        for whole in batches:
            for low in range(0, len(whole), most):
                batch = whole.slice(low, most)
                values = _values(items, batch, n_docs, n_words)
                by_id = np.empty(len(batch), np.int64)
                by_id[pc.sort_indices(batch.column("id")).to_numpy()] = np.arange(len(batch))
                key, row, score = [], [], []
                for item, some in enumerate(_candidates(items, values)):
                    docs = np.flatnonzero(some)
                    if not len(docs):
                        continue
                    sums = values[np.ix_(docs, np.flatnonzero(items.asks[:, item]))].sum(axis=1)
                    best = np.lexsort((by_id[docs], -sums))[:top]
                    best = best[sums[best] >= items.bars[item]]
                    key += [items.keys[item]] * len(best)
                    row.append(docs[best])
                    score.append(sums[best])
                if key:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key, pa.int64()), batch.column("id").take(pa.array(np.concatenate(row))),
                         pa.array(np.concatenate(score).astype(np.int64))], names=["item", "id", "score"])

    return search


def _group_of_items(rows: pa.Table, n_docs: int) -> Items:
    """Items from rows (item, word, docs); their first lists are those of their rarest words."""
    keys, item = np.unique(rows["item"].to_numpy(), return_inverse=True)
    words, first, column = np.unique(rows["word"].to_numpy().view(np.uint64), return_index=True, return_inverse=True)
    held = rows["docs"].to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in held[first].tolist()], np.int64)
    asks = np.zeros((len(words), len(keys)))
    asks[column, item] = 1
    order = np.lexsort((held, item))
    before = np.cumsum(held[order]) - held[order]
    starts = np.flatnonzero(np.append(True, np.diff(item[order]) > 0))
    rare = order[before - np.repeat(before[starts], np.diff(np.append(starts, len(order)))) < LEAD_DOCUMENTS]
    leads = np.zeros(asks.shape, bool)
    leads[column[rare], item[rare]] = True
    return Items(keys, words, weights, asks, np.ones(len(keys), np.int64), leads)


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10, most_group_words: int = 16384, id_col: str = "doc_id",
                   text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``top`` documents of each item: item id, ``rank`` from 1, document id and ``score``.

    Words are runs of digits, letters and all characters beyond ASCII, without
    regard to the case of A-Z. A word of an item adds to a document's score by
    how rare it is and how often the document has it, with less gain from each
    repeat and less in documents longer than the mean (BM25 with k1 = 0.8 and
    b = 0.9, in whole numbers). Equal scores are ranked by id, null ids last.

    Only documents with a word of the item are ranked, so an item may have fewer
    than ``top``, or none, as have null and empty items. Null and empty documents
    have no words. Each stored row counts as a document or an item of its own,
    whatever its id. Empty tables give no rows, and other columns are ignored.

    Items are dealt into groups of about ``most_group_words`` words; the stored
    documents are searched twice for each group.
    """
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = run_dir(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    named = stored(items.select(F.monotonically_increasing_id().alias("item"), F.col(item_col).alias("name"),
                                F.col(item_text_col).alias("text")), "search-items")
    asked = stored(named.select("item", "text").mapInArrow(_asked_words, "item long, word long"), "asked-words")
    wanted = np.zeros(1 << FILTER_BITS, bool)
    for row in asked.select(F.shiftrightunsigned("word", 64 - FILTER_BITS).alias("at")).distinct().toLocalIterator():
        wanted[row["at"]] = True
    shared = spark.sparkContext.broadcast(wanted)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    vectors = stored(texts.mapInArrow(_vectors(shared), f"id {kind}, n long, place long, corner long, words array<long>, times array<long>")
                     .filter("n > 0"), "document-words")
    n_docs, n_words = vectors.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = vectors.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("docs"))
    asked = stored(asked.join(held, "word"), "asked-word-counts")
    index = stored(vectors.filter(F.size("words") > 0).repartitionByRange("place", "corner", "id")
                   .sortWithinPartitions("place", "corner"), "document-index")

    found = run_dir(spark, "found-documents")
    schema = f"item long, id {kind}, score long"
    spark.createDataFrame([], schema).write.parquet(found)
    groups = -(-asked.count() // most_group_words)
    ranked = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    for group in range(groups):
        rows = asked.filter(F.pmod(F.xxhash64("item"), F.lit(groups)) == group).toArrow()
        if not len(rows):
            continue
        part = _group_of_items(rows, n_docs)
        first = index.mapInArrow(_search(spark.sparkContext.broadcast(part), top, n_docs, n_words), schema)
        bars = first.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") == top).select("item", "score").toArrow()
        part.bars[np.searchsorted(part.keys, bars["item"].to_numpy())] = bars["score"].to_numpy()
        part.lists = None
        index.mapInArrow(_search(spark.sparkContext.broadcast(part), top, n_docs, n_words), schema).write.mode("append").parquet(found)
    best = spark.read.schema(schema).parquet(found).withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= top)
    return best.join(named.select("item", "name"), "item").select(
        F.col("name").alias(item_col), "rank", F.col("id").alias(id_col), "score")
