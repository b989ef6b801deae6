"""Periodic runs, ranked search and licence mentions on small rows made up here, against plain loops."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

import plain
from nordvaer.llm.license_scan import scan_licenses
from nordvaer.llm.periodic_runs import collapse_runs
from nordvaer.llm.ranked_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall((text or "").translate(plain.FOLD))


def table(spark, rows, first="doc_id"):
    """Rows of (id, text) with other columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "x", "y", 1, None) for r in rows],
                                 f"{first} long, text string, id string, item string, word long, runs string").repartition(3)


def runs_of(words, least=12):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i - start + q >= max(least, 2 * q):
                    found.setdefault((start, i - start + q), q)
                start = i + 1
    return sorted((s, size, q) for (s, size), q in found.items())


@pytest.fixture(scope="module")
def repeating():
    """Invented texts over few words, so that runs lie within, beside and across each other."""
    rng = random.Random(2)
    texts = [None, "", " \n", "one", "was " * 3000, ("a " * 20 + "b ") * 9, "a b " * 6, "a b " * 5 + "a", "\x0bx\tx " * 6]
    for size in (11, 12, 13, 40, 150, 300):
        for letters in ("ab", "abcde", "åß日c"):
            words = [rng.choice(letters) for _ in range(size)]
            period, start = rng.randint(1, size // 3), rng.randrange(size // 2)
            texts += [" ".join(words), " ".join(words[i] if i < start else words[start + (i - start) % period] for i in range(size))]
    return [(i, t) for i, t in enumerate(texts)] + [(None, "to be " * 7), (None, None), (3, "one")]


def test_every_run_is_found_and_one_period_stays(spark, repeating):
    found = collapse_runs(table(spark, repeating)).collect()
    expected = []
    for doc, text in repeating:
        words = plain.words(text)
        runs = runs_of(words) if text != "was " * 3000 else [(0, 3000, 1)]
        gone = {i for s, size, q in runs for i in range(s + q, s + size)}
        expected.append((doc, len(words), tuple(runs), " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert Counter((r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.text) for r in found) == Counter(expected)


def test_shorter_runs_count_when_asked_for(spark):
    rows = [(1, "a a b a a b c"), (2, "x x")]
    found = {r.doc_id: [tuple(x) for x in r.runs] for r in collapse_runs(table(spark, rows), least_words=2).collect()}
    assert found == {1: [(0, 2, 1), (0, 6, 3), (3, 2, 1)], 2: [(0, 2, 1)]}


def best_documents(docs, items, top):
    """Scores in whole numbers: each of an item's words by its rarity and its occurrences."""
    counts = [(doc, Counter(terms(text))) for doc, text in docs]
    counts = [(doc, c, sum(c.values())) for doc, c in counts if c]
    total = sum(n for _, _, n in counts)
    held = Counter(w for _, c, _ in counts for w in c)
    out = []
    for item, text in items:
        scored = []
        for doc, c, n in counts:
            length = 10 + 90 * n * len(counts) // total
            score = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * held[w] + 1)))
                        * (10**9 * c[w] // (1000 * c[w] + 8 * length)) for w in set(terms(text)) if w in c)
            if score > 0:
                scored.append((-score, doc is None, doc or 0, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(scored)[:top], 1)]
    return Counter(out)


def test_the_best_documents_of_each_item(spark):
    rng = random.Random(4)
    vocabulary = [f"w{int(rng.paretovariate(0.7))}" for _ in range(3000)]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.choice((1, 5, 30, 200))))) for i in range(700)]
    docs += [(1000 + i, docs[5][1].upper()) for i in range(40)]  # equal scores
    docs += [(None, docs[5][1]), (7, docs[7][1]), (2000, None), (2001, "... !"), (2002, "w1 " * 30000)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice((1, 3, 20))))) for i in range(30)]
    items += [(50, docs[5][1]), (51, None), (52, ""), (53, "never heard"), (None, "w2 W2, w3"), (50, docs[5][1])]
    for top, group in ((10, 16384), (3, 40)):
        found = rank_documents(table(spark, docs), table(spark, items, "item_id"), top=top, most_group_words=group).collect()
        assert Counter(map(tuple, found)) == best_documents(docs, items, top)


def test_licences_are_named_and_granted(spark):
    notice = ("Permission is hereby granted, free of charge,\n to any person obtaining a copy of this software and associated "
              "documentation files (the 'Software'), to deal in the Software with no restriction, including without limitation "
              "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, "
              "and to allow persons to whom the Software is furnished to do so")
    rows = [(1, None), (2, ""), (3, "The MIT License. cc-by, MIT  license and the GNU General Public License"), (4, "mit licenses gnu general public"),
            (5, "Own words first. " * 40 + notice), (6, notice.replace("free of charge", "for a fee")),
            (7, "licensed under the Apache License, Version 2.0."), (8, "licensed under the Apache License, Version 1.1"),
            (9, "word " * 50000 + "CC BY-NC 4.0"), (None, "ccby apache"), (7, "licensed under the Apache License, Version 2.0."),
            (10, "the gnu general"), (11, "public license")]
    found = scan_licenses(table(spark, rows)).collect()
    assert len(found) == len(rows)
    by = {r.doc_id: r for r in found}
    assert {d: [(p.label, p.word) for p in r.phrases] for d, r in by.items() if r.phrases} == {
        3: [("mit", 1), ("cc-by", 3), ("mit", 5), ("gpl", 9)], 7: [("apache", 3)], 8: [("apache", 3)], 9: [("cc-by", 50000)]}
    assert {d: {p.label for p in r.notices} for d, r in by.items() if r.notices} == {5: {"mit"}, 7: {"apache-2.0"}, 9: {"cc-by-nc-4.0"}}
    assert 0.9 < by[5].notices[0].share < 1 and by[5].notices[0].word == 120
    assert {d: r.n_words for d, r in by.items()} == {d: len(terms(t)) for d, t in rows}


def test_empty_tables_give_no_rows(spark):
    none, some = table(spark, []), table(spark, [(1, "a b")])
    assert collapse_runs(none).count() == scan_licenses(none).count() == 0
    assert rank_documents(none, some, item_col="doc_id").count() == rank_documents(some, none, item_col="doc_id").count() == 0
