"""Stretches of text that repeat themselves, found by catching squares.

A square is a stretch whose two halves are equal. Every completed block of 2**k
words has a catcher, which waits for the block to come again at a distance of
2**(k+1) - 1 to 2**(k+2) - 2 words. Each appended word completes one suffix of
2**k words for every k, which is compared with the two blocks whose catchers
reach it. A square that goes on from the one caught a block earlier belongs to
the same run; where a run begins, longest common extensions to both sides show
how far it reaches.

What an appended word is compared with depends on earlier words only, so numpy
does it for all words of many texts together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nordvaer.llm.words import BASE, Words, mix, split_words, text_slices

SLICE_BYTES = 2 << 20


class _Suffixes:
    """Names of all stretches of 2**k words, for each k, over texts in order of falling length."""

    def __init__(self, words: Words):
        order = np.argsort(-words.counts, kind="stable")
        self.text = order
        self.counts = words.counts[order]
        self.first = np.append(0, np.cumsum(self.counts))
        at = np.arange(self.first[-1]) + np.repeat(words.first[:-1][order] - self.first[:-1], self.counts)
        self.names = [words.hashes[at]]
        self.begin = np.repeat(self.first[:-1], self.counts)
        self.end = np.repeat(self.first[1:], self.counts)

    def words_in_texts_of(self, least: int) -> int:
        """Only the leading texts have ``least`` words; where they end."""
        return int(self.first[np.searchsorted(-self.counts, -least, "right")])

    def grow(self, count: int) -> None:
        """Name stretches twice as long, within the first ``count`` words."""
        size, last = 1 << (len(self.names) - 1), self.names[-1]
        name = np.zeros(count, np.uint64)
        name[: count - size] = mix(last[: count - size] * np.uint64(BASE) + last[size:count])
        self.names.append(name)

    def extensions(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many words before, and from, two places in one text are the same."""
        before, after = np.zeros(len(left), np.int64), np.zeros(len(left), np.int64)
        begin, end = self.begin[left], self.end[left]
        for k in reversed(range(len(self.names))):
            name, size = self.names[k], 1 << k
            some = np.flatnonzero(right + after + size <= end)
            same = some[name[(left + after)[some]] == name[(right + after)[some]]]
            after[same] += size
            some = np.flatnonzero(left - before - size >= begin)
            same = some[name[(left - before)[some] - size] == name[(right - before)[some] - size]]
            before[same] += size
        return before, after


def find_runs(words: Words, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, length, period) of every run, by text and start.

    A run is a stretch of at least ``least_words`` words and two periods that
    cannot go on in either direction; the period is the smallest that it has.
    """
    suffixes = _Suffixes(words)
    caught = []
    size = 1
    while named := suffixes.words_in_texts_of(size + 1):
        if size > 1:
            suffixes.grow(named)
        count = suffixes.words_in_texts_of(2 * (2 * size - 1))  # texts with room for a square
        name, begin = suffixes.names[-1][:count], suffixes.begin[:count]
        at = np.arange(count)
        whole = at + size <= suffixes.end[:count]
        nearest = begin + (at - begin - (2 * size - 1)) // size * size
        for block in (nearest, nearest - size):
            square = whole & (block >= begin)
            square &= name[block] == name
            # The same distance one block earlier: the run is known already.
            known = np.zeros(count, bool)
            known[size:] = square[:-size] & (block[size:] - size >= begin[size:])
            new = np.flatnonzero(square & ~known)
            caught.append((block[new], at[new]))
        size *= 2
    none = np.empty(0, np.int64)
    left, right = (np.concatenate([none, *side]) for side in zip(*caught)) if caught else (none, none)
    before, after = suffixes.extensions(left, right)
    period = right - left
    start, length = left - before, before + after + period
    runs = length >= np.maximum(least_words, 2 * period)
    start, length, period = start[runs], length[runs], period[runs]
    # Multiples of a run's period lead to the same stretch; the smallest counts.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1]))[: len(start)]
    start, length, period = start[new], length[new], period[new]
    text = np.searchsorted(suffixes.first, start, "right") - 1
    start, text = start - suffixes.first[text], suffixes.text[text]
    order = np.lexsort((period, start, text))
    return text[order], start[order], length[order], period[order]


def _without_repeats(text: str | None, runs) -> bytes:
    """The words outside the later periods of all runs, joined by one space."""
    words = (text or "").encode().split()
    if not runs:
        return b" ".join(words)
    edge = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edge[start + period] += 1
        edge[start + length] -= 1
    return b" ".join(w for w, stays in zip(words, (np.cumsum(edge[:-1]) == 0).tolist()) if stays)


def _judge(least_words: int):
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def judge(batches):
        for batch in batches:
            for low, high in text_slices(batch.column(1), SLICE_BYTES):
                texts = batch.column(1).slice(low, high - low)
                words = split_words(texts)
                text, *runs = find_runs(words, least_words)
                edges = np.searchsorted(text, np.arange(high - low + 1))
                triples = list(zip(*(r.tolist() for r in runs)))
                kept = [_without_repeats(t, triples[a:b]) for t, a, b in zip(texts.to_pylist(), edges[:-1], edges[1:])]
                held = pa.StructArray.from_arrays([pa.array(r, pa.int64()) for r in runs], fields=list(run_type))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), pa.array(words.counts, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(edges, pa.int32()), held), pa.array(kept, pa.binary()).cast(pa.string())],
                    names=["id", "n_words", "runs", "text"])

    return judge


def collapse_runs(docs: DataFrame, least_words: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every periodic run of words of each document, and the text with one period of each.

    Words lie between ASCII blanks and are numbered from 0. Returns one row per
    stored row: the id, ``n_words``, ``runs`` (``start``, ``length`` and ``period``
    in words, by start and period) and ``text``, the words that stay, joined by one
    space. A word goes when some run holds it after that run's first period.

    Null and empty texts have no words and no runs. Repeated rows are treated
    alike, whatever their id, which may be null. An empty table gives no rows, and
    other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_judge(least_words), f"id {kind}, n_words long, "
                           "runs array<struct<start: long, length: long, period: long>>, text string").withColumnRenamed("id", id_col)
