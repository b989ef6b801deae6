"""The whole chain of stages over a few rows made up here."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline


def test_rows_that_repeat_an_id_or_have_none(spark, scratch_dir):
    rng = random.Random(11)
    text = lambda: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(60))
    twice, unnamed, other, clean, leaked, near = (text() for _ in range(6))
    nearly = near + " end"
    docs = [(1, twice), (1, twice), (None, unnamed), (None, other), (2, clean), (2, leaked), (3, near), (None, nearly)]
    tables = {
        "documents": spark.createDataFrame([(*d, "s") for d in docs], "doc_id long, text string, source string"),
        "labels": spark.createDataFrame([], "doc_id long, quality int"),
        "benchmark": spark.createDataFrame([(1, leaked)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{scratch_dir}/{name}.parquet")
    mix = corpus_pipeline.run(spark, scratch_dir)
    assert mix.columns == ["doc_id", "text", "source", "copies"]
    assert Counter((r.doc_id, r.text) for r in mix.collect()) == Counter(
        [(1, twice), (None, unnamed), (None, other), (2, clean), (3, near)])


def stored(spark, folder, docs, labels, items):
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_low_quality_goes_and_own_columns_stay(spark, scratch_dir):
    rng = random.Random(12)
    good = lambda: " ".join(rng.choices(["river", "stone", "walks", "evening", "slowly", "the", "light", "over", "bridge", "and"], k=80))
    bad = lambda: " ".join(rng.choices(["$$$", "WIN", "click!!", "xx1", "0000", "<<", ">>", "FREE"], k=80))
    rows = [(i, good() if i % 2 else bad(), f"s{i % 3}", i, f"key {i}") for i in range(200)]
    rows += [(200, None, "s0", 200, None), (201, "", None, 201, "key 201")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int, row_key string")
    stored(spark, scratch_dir, docs, [(i, i % 2) for i in range(160)], [])
    mix = corpus_pipeline.run(spark, scratch_dir)
    assert mix.columns == [*docs.columns, "copies_"]
    found = mix.collect()
    assert all(r.copies == r.doc_id and r.row_key == f"key {r.doc_id}" for r in found if r.doc_id < 200)
    assert len(found) > 50 and all(r.doc_id % 2 for r in found if r.doc_id < 200)


def test_no_documents_give_no_mix(spark, scratch_dir):
    stored(spark, scratch_dir, spark.createDataFrame([], "doc_id long, text string, source string"), [], [])
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
