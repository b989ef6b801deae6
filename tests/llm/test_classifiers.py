"""Classifiers on made-up text with a known rule, judged on the fold they did not see."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from nordvaer.llm.labelled import held_out
from nordvaer.llm.quality import fit_quality, score_quality
from nordvaer.llm.toxicity import fit_toxicity, score_toxicity

SYLLABLES = ["ka", "lo", "mi", "ru", "te", "so", "pan", "dir"]


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(3)
    docs, labels = [], []
    for i in range(1200):
        words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(rng.randint(30, 120))]
        good, toxic = rng.random() < 0.7, rng.random() < 0.2
        if toxic:  # invented insults
            for _ in range(4):
                words.insert(rng.randrange(len(words)), rng.choice(["grumblax", "vexolite", "snorfing"]))
        docs.append((i, " ".join(words) if good else " | ".join(w.upper() + "!!" for w in words), "x"))
        labels.append((i, int(good), int(toxic)))
    docs += [(5000, None, "x"), (5001, "", "x"), (None, "ka lo", "x"), (5002, "ka " * 50000, "x")]
    labels += [(0, 1 - labels[0][1], 0), (None, 1, 1), (9999, 1, 1), (7, None, None)]
    return (spark.createDataFrame(docs, "doc_id long, text string, label string").repartition(4),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def _accuracy(scored, labels, column, threshold):
    tested = scored.join(labels.filter("doc_id > 7"), "doc_id").filter(held_out("doc_id"))
    return tested.agg(F.avg(((F.col("score") >= threshold).cast("int") == F.col(column)).cast("int"))).first()[0]


@pytest.mark.parametrize("fit, score, column, threshold", [
    (fit_quality, score_quality, "quality", 0.3), (fit_toxicity, score_toxicity, "toxic", 0.5)])
def test_held_out_accuracy(tables, fit, score, column, threshold):
    docs, labels = tables
    scored = score(docs, fit(docs, labels)).cache()
    assert scored.count() == docs.count()
    assert scored.filter("score is null or score < 0 or score > 1").count() == 0
    assert _accuracy(scored, labels, column, threshold) > 0.95


def test_long_texts_are_judged_as_a_whole(spark, tables):
    docs, labels = tables
    known = docs.join(labels.filter("doc_id > 7"), "doc_id").filter(held_out("doc_id")).orderBy("doc_id").collect()
    # Made up: held-out texts of one kind joined into long ones, and bad texts behind one good text.
    joined = {kind: " ".join(r.text for r in known if r.quality == kind) for kind in (0, 1)}
    long = [(kind, (joined[kind] * 20)[:size]) for kind in (0, 1) for size in (20_000, 200_000)]
    long.append((0, joined[1][:2000] + joined[0] * 5))
    scored = score_quality(spark.createDataFrame(long, "doc_id long, text string"), fit_quality(docs, labels)).collect()
    assert all(r.score > 0.7 if r.doc_id else r.score < 0.3 for r in scored), scored


@pytest.mark.parametrize("fit, score", [(fit_quality, score_quality), (fit_toxicity, score_toxicity)])
def test_without_labels_or_rows(tables, fit, score):
    docs, labels = tables
    model = fit(docs, labels.filter(F.lit(False)))
    assert score(docs, model).select("score").distinct().count() == 1
    assert score(docs.filter(F.lit(False)), model).count() == 0
