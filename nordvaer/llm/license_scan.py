"""Mentions and notices of licences, by the places of their rarest words.

How rare a licence's words are is counted over all documents. An index holds the
rarest words of each phrase and notice with their positions in it. Where a document
has one of them, the position says where the rest would have to begin. A phrase
counts when all its words are in place; a notice when most of its weight is, some
words early or late, and its mandatory phrases stand within it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nordvaer.llm.license_texts import NOTICES, PHRASES
from nordvaer.llm.words import PUNCTUATION, split_words, text_slices

ANCHORS = 8  # words of a notice in the index; a phrase is found by one
SHIFT = 4  # words that may be missing or added before a word in place

PLACES = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()), ("share", pa.float64())]))


@dataclass
class Template:
    """A phrase, or a notice with its mandatory phrases, as hashed words and their weights."""

    label: str
    words: np.ndarray
    weights: np.ndarray
    required: list[np.ndarray] | None = None

    def anchors(self) -> np.ndarray:
        """Positions of the rarest words, rarest first."""
        distinct = np.sort(np.unique(self.words, return_index=True)[1])
        rarest = distinct[np.argsort(-self.weights[distinct], kind="stable")]
        rarest = rarest[: 1 if self.required is None else ANCHORS]
        return np.flatnonzero(np.isin(self.words, self.words[rarest])) if self.required else rarest


def _hashes(texts: list[str]) -> list[np.ndarray]:
    words = split_words(pa.array(texts, pa.string()), PUNCTUATION, fold_case=True)
    return np.split(words.hashes, words.first[1:-1])


def _count_documents(vocabulary: np.ndarray):
    """Per task, in how many documents each word of the vocabulary stands."""
    def count(batches):
        held, docs = np.zeros(len(vocabulary), np.int64), 0
        for batch in batches:
            for low, high in text_slices(batch.column(0)):
                words = split_words(batch.column(0).slice(low, high - low), PUNCTUATION, fold_case=True)
                at = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
                known = np.flatnonzero(vocabulary[at] == words.hashes)
                pairs = np.unique(words.text_of_word()[known] * len(vocabulary) + at[known])
                held += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
            docs += len(batch)
        yield pa.RecordBatch.from_pydict({"word": pa.array(np.arange(-1, len(vocabulary))), "docs": pa.array(np.append(docs, held))})

    return count


def _begin(places: np.ndarray, hashes: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """The places from which all words of the phrase stand in a row."""
    places = places[(places >= 0) & (places + len(phrase) <= len(hashes))]
    for k, word in enumerate(phrase):
        places = places[hashes[places + k] == word]
    return places


def _share_in_place(start: int, hashes: np.ndarray, notice: Template) -> float:
    """Weight of the notice's words that stand where they should, give or take ``SHIFT`` words."""
    expected = start + np.arange(len(notice.words))[:, None] + np.arange(-SHIFT, SHIFT + 1)
    inside = (expected >= 0) & (expected < len(hashes))
    found = (inside & (hashes[np.clip(expected, 0, len(hashes) - 1)] == notice.words[:, None])).any(axis=1)
    return float(notice.weights[found].sum() / notice.weights.sum())


def _notice_places(hits: np.ndarray, posting: np.ndarray, hashes: np.ndarray, notice: Template, least_share: float):
    """(first word, share) of each notice in one text whose anchors stand at ``hits``, at ``posting`` in the notice."""
    starts = np.sort(hits - posting)
    edges = np.append(np.flatnonzero(np.append(True, np.diff(starts) > SHIFT)), len(starts))
    for a, b in zip(edges[:-1], edges[1:]):
        start = int(starts[(a + b) // 2])
        share = _share_in_place(start, hashes, notice)
        low, high = max(0, start - SHIFT), start + len(notice.words) + SHIFT
        part = hashes[low:high]
        if share >= least_share and all(len(_begin(np.arange(len(part)), part, phrase)) for phrase in notice.required):
            yield max(0, start), share


def _scan(phrases: list[Template], notices: list[Template], least_share: float):
    def scan(batches):
        templates = [*phrases, *notices]
        index = sorted((int(t.words[at]), number, int(at)) for number, t in enumerate(templates) for at in t.anchors())
        rare = np.array([word for word, _, _ in index], np.uint64)
        which, position = (np.array(x) for x in zip(*((number, at) for _, number, at in index)))
        for batch in batches:
            for low, high in text_slices(batch.column(1)):
                words = split_words(batch.column(1).slice(low, high - low), PUNCTUATION, fold_case=True)
                text = words.text_of_word()
                first = np.searchsorted(rare, words.hashes, "left")
                hit = np.flatnonzero(rare[np.minimum(first, len(rare) - 1)] == words.hashes)
                first, last = first[hit], np.searchsorted(rare, words.hashes[hit], "right")
                place = np.repeat(hit, last - first)
                posting = np.arange(len(place)) - np.repeat(np.cumsum(last - first) - last, last - first)
                found = [[[] for _ in range(high - low)] for _ in range(2)]
                for number, template in enumerate(templates):
                    mine = which[posting] == number
                    at, there = place[mine], position[posting[mine]]
                    if template.required is None:
                        at = _begin(at - there, words.hashes, template.words)
                        at = at[text[at] == text[at + len(template.words) - 1]]
                        for t, word in zip(text[at].tolist(), (at - words.first[text[at]]).tolist()):
                            found[0][t].append((template.label, word, 1.0))
                        continue
                    # A notice begins where two of its rare words say the same, or nearly so.
                    order = np.lexsort((at - there, text[at]))
                    at, there = at[order], there[order]
                    near = (np.diff(at - there) <= SHIFT) & (text[at[1:]] == text[at[:-1]])
                    agree = np.append(near, False) | np.append(False, near) if len(at) else np.empty(0, bool)
                    at, there = at[agree], there[agree]
                    for t in np.unique(text[at]).tolist():
                        own, begin = text[at] == t, words.first[t]
                        for word, share in _notice_places(at[own] - begin, there[own], words.hashes[begin : words.first[t + 1]],
                                                          template, least_share):
                            found[1][t].append((template.label, word, share))
                named = [pa.array([[dict(zip(("label", "word", "share"), p)) for p in sorted(row, key=lambda p: (p[1], p[0]))]
                                   for row in rows], PLACES) for rows in found]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, high - low), pa.array(words.counts, pa.int64()), *named],
                                                 names=["id", "n_words", "phrases", "notices"])

    return scan


def scan_licenses(docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES,
                  notices: list[tuple[str, str, list[str]]] = NOTICES, least_share: float = 0.7,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where each document names or grants a licence.

    Words are runs of digits, letters and all characters beyond ASCII, without
    regard to the case of A-Z, numbered from 0. Returns one row per stored row:
    the id, ``n_words``, ``phrases``, every place where all words of a phrase
    stand in a row, and ``notices``, the places where at least ``least_share`` of a
    notice's weight and all its mandatory phrases stand. A place has ``label``,
    ``word``, where it begins, and ``share``, what is there of the text looked for.

    Null and empty texts have no words and no places. Repeated rows are treated
    alike, whatever their id. An empty table gives no rows, and other columns are ignored.
    """
    lists = [_hashes([text for _, text, *_ in given]) for given in (phrases, notices)]
    vocabulary = np.unique(np.concatenate([*lists[0], *lists[1]]))
    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(_count_documents(vocabulary), "word long, docs long")
    held = {r["word"]: r["docs"] for r in counted.groupBy("word").agg(F.sum("docs").alias("docs")).collect()}
    weight = np.array([math.log((held.get(-1, 0) + 2) / (held.get(k, 0) + 1)) for k in range(len(vocabulary))])

    def template(label: str, words: np.ndarray, required: list[str] | None = None) -> Template:
        return Template(label, words, weight[np.searchsorted(vocabulary, words)], required and _hashes(required))

    templates = [template(label, words) for (label, _), words in zip(phrases, lists[0])]
    texts = [template(label, words, required) for (label, _, required), words in zip(notices, lists[1])]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    places = "array<struct<label: string, word: long, share: double>>"
    return rows.mapInArrow(_scan(templates, texts, least_share),
                           f"id {kind}, n_words long, phrases {places}, notices {places}").withColumnRenamed("id", id_col)
