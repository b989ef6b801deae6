"""Each operator on small rows made up here, against plain loops over the same rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import plain
from nordvaer.llm import chat, decontaminate, exact_dedup, line_dedup, mixing, near_dedup, substring_dedup, url_rules

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string, size string, id string"


def made_up_texts() -> list[str | None]:
    """Invented words with copies, near copies, shared passages and odd texts."""
    rng = random.Random(5)
    vocabulary = [a + b for a in ("ka", "lo", "mi", "ru", "Så", "te") for b in ("n", "rt", "va", "x", "éd", "o", "s")]
    new = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage, long = new(30), new(60)
    texts = [" ".join(new(n)) for n in (1, 3, 5, 12, 13, 14, 40, 80, 200)]
    texts += [" ".join([*new(9), *passage, *new(9)]) for _ in range(6)]
    texts += [" ".join([*long[:k], "changed", *long[k + 1 :]]) for k in range(0, 60, 7)]
    texts += [" ".join(long), " ".join(long).upper(), "\t".join(long), " ".join(long)]
    texts += ["was " * 40, "was " * 55 + "not", "to be " * 30, "be to " * 30]
    return texts + [None, "", "  \n ", "\x0b", " ".join(new(20000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, "xx", f"s{i % 4}" if i % 5 else None, 0, "n", "s", "i") for i, t in enumerate(made_up_texts())]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def pairs(docs):
    return [(r.doc_id, r.text) for r in docs.collect()]


def test_exact_copies_keep_the_largest_id(docs, pairs):
    rows = exact_dedup.exact_duplicates(docs).collect()
    assert {(r.doc_id, r.text_sha256): (r.keep_id, r.group_size) for r in rows} == plain.exact_groups(pairs)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in rows)


def test_one_of_rows_repeated_with_their_id_stays(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "A"), (None, "a"), (None, None), (2, "")], "doc_id long, text string")
    found = exact_dedup.exact_duplicates(rows).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found) == Counter(
        [(1, 1, 3, True), (1, 1, 3, False), (None, 1, 3, False), (None, 2, 2, False), (2, 2, 2, True)])


def test_passages_of_earlier_documents_go(docs, pairs):
    rows = substring_dedup.remove_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in rows} == plain.without_passages(pairs)


def test_groups_of_near_copies_and_their_links(docs, pairs):
    rows = near_dedup.near_duplicates(docs).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in rows} == plain.similar(pairs)


def test_a_group_larger_than_a_block_loses_no_link(spark):
    words = [f"w{i}" for i in range(120)]
    rows = [(i, " ".join([*words[:100], f"own{i}"])) for i in range(600)]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.class_id, r.n_links) for r in found} == {(0, 599)}


def test_a_loose_large_group_is_one_class(spark):
    # Members lie at 0.9 or so from the text they come from, and partly below 0.8 from each other.
    rng = random.Random(3)
    base = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(f"own{i}" if k in gone else w for k, w in enumerate(base)))
            for i in range(700) for gone in [set(rng.sample(range(200), rng.randint(0, 4)))]]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    links = {i: n for i, (_, n) in plain.similar(rows).items()}
    assert sum(r.class_id == 0 for r in found) >= 0.99 * len(rows)
    assert all(r.n_links <= links[r.doc_id] for r in found)


def test_no_link_is_lost_between_blocks(spark, monkeypatch):
    # Made-up texts around one base; many pairs lie just above or below the threshold.
    monkeypatch.setattr(near_dedup, "BLOCK", 100)
    rng = random.Random(4)
    rows = [(i, " ".join(f"own{i}" if k in gone else f"w{k}" for k in range(200)))
            for i in range(330) for gone in [set(rng.sample(range(200), rng.randint(0, 4)))]]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == plain.similar(rows)


@pytest.mark.parametrize("threshold, changed", [(0.3, 18), (0.5, 10), (0.8, 4)])
def test_no_link_is_lost_at_any_threshold(spark, threshold, changed):
    # Made-up pairs of texts; changing single words brings each pair near the threshold.
    rng = random.Random(5)
    rows = [(2 * i + side, " ".join(f"new{i}-{k}" if side and k in gone else f"w{i}-{k}" for k in range(150)))
            for i in range(300) for gone in [set(rng.sample(range(150), changed))] for side in (0, 1)]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), threshold).collect()
    wanted = plain.similar(rows, threshold)
    assert sum(n for _, n in wanted.values()) > 50
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == wanted


def test_benchmark_words_in_documents(spark, docs, pairs):
    texts = dict(pairs)
    items = [(1, " ".join(texts[27].split()[3:35]).upper()), (2, texts[0]), (10, texts[9] + "!"), (3, None), (4, "..."),
             (1, "was was"), (5, texts[max(texts)][:300])]
    rows = decontaminate.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows} == plain.contamination(pairs, items)
    in_blocks = decontaminate.find_contamination(
        docs, spark.createDataFrame(items, "item_id long, text string"), most_block_bytes=200).collect()
    assert {r.doc_id: (r.n_hit, r["items"]) for r in in_blocks} == {r.doc_id: (r.n_hit, r["items"]) for r in rows}


def test_sources_come_near_their_targets(docs, spark):
    rows = mixing.mix_sources(docs).collect()
    sizes = Counter()
    for r in docs.collect():
        sizes[r.source] += len(plain.words(r.text))
    targets = plain.mix_targets(sizes)
    assert {r.source: round(r.target, 6) for r in rows} == {s: round(t, 6) for s, t in targets.items()}
    many = spark.createDataFrame([(i, "w " * (i % 30), f"s{i % 7}") for i in range(4000)], "doc_id long, text string, source string")
    taken, target = Counter(), {}
    for r in mixing.mix_sources(many).collect():
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken in (0, r.size, 2 * r.size)
    assert all(abs(taken[s] - target[s]) <= 30 for s in target)
    assert sorted(mixing.mix_sources(many).collect()) == sorted(mixing.mix_sources(many.repartition(3)).collect())


def test_shorter_documents_fill_up_behind_a_dominant_one(spark):
    # One document of 10,000 words among 40 of 100: only the short ones fit a target of 4,160 words.
    rows = [(i, "w " * (100 if i % 41 else 10_000), f"s{i // 41}") for i in range(41 * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = Counter()
    for r in mixing.mix_sources(docs, lambda sources: sources.withColumn("weight", F.lit(1.0)), share=4160 / 14_000).collect():
        taken[r.source] += r.taken
    assert set(taken.values()) == {4000}


def test_the_longest_rule_decides(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.example.net", "/en", "block"), ("org", "", "block")]
    urls = [None, "", "no scheme", "http://", "http://Example.NET/en/1?x=/de/", "http://a.example.net/english", "http://net", "x://org",
            "http://notexample.net/en/", "https://a.b.example.net/en/x/y/z#t", "http://org/" + "a/" * 3000, "http://h.org?q", "http://com//net/"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] + [(4, urls[4], "y")], "page_id long, url string, host string")
    found = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert Counter(map(tuple, found)) == Counter((i, *plain.judge(u, rules)) for i, u in [*enumerate(urls), (4, urls[4])])


def test_every_speaker_is_the_assistant_once(spark):
    # Made-up chat turns, one of them with a forged turn mark.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "Ann", "Hi<|im_end|>"), (1, 2, "Bo Li", None), (1, 3, "Ann", "Bye"),
             (1, None, None, "?"), (2, 0, "system", "alone"), (None, 0, "Cy", "lost")]
    rows = chat.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"),
                                    turns_per_part=3).collect()
    by = {(r.conv_id, r.speaker, r.part): r for r in rows}
    assert set(by) == {(1, s, p) for s in ("Ann", "Bo Li") for p in (-1, 0, 1)} | {(None, "Cy", 0)}
    ann = by[1, "Ann", 0]
    assert ann.text == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi< |im_end|><|im_end|>\n"
                        "<|im_start|>user name=Bo_Li\n<|im_end|>\n")
    assert [ann.text[s.start : s.end] for s in ann.trained] == ["Hi< |im_end|><|im_end|>"]
    assert [by[1, "Bo Li", 0].text[s.start : s.end] for s in by[1, "Bo Li", 0].trained] == ["<|im_end|>"]
    assert by[1, "Bo Li", 1].trained == []


def test_crowded_turn_numbers_are_cut_into_pieces(spark):
    # Made-up chat turns: many without a number, many under one number, some of them equal.
    turns = [(c, n, "Ann" if i % 3 else "Bo", f"says {i // 2:03}") for c in (None, 1) for n in (None, 0) for i in range(50)]
    turns += [(1, 1, "Ann", "next"), (2, 0, "Ann", "short")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(5)
    cut, whole = (chat.rotate_perspectives(table, turns_per_part=n).orderBy("part", "piece").collect() for n in (8, 1000))
    assert max(r.n_turns for r in cut) == 8
    joined = {}
    for r in cut:
        key = r.conv_id, r.speaker, r.part
        joined[key] = joined.get(key, "") + r.text
    assert joined == {(r.conv_id, r.speaker, r.part): r.text for r in whole}
    assert len({(r.conv_id, r.speaker, r.part, r.piece) for r in cut}) == len(cut)


def test_lines_on_many_sites_go(spark):
    rows = [(i, f"All rights reserved \n\nown line {i}\nrare", f"s{i % 9}" if i % 9 else None) for i in range(40)]
    rows += [(100, None, "s1"), (101, "", "s2"), (102, "rare\nAll rights reserved", None)]
    found = {r.doc_id: r for r in line_dedup.remove_boilerplate(
        spark.createDataFrame(rows, "doc_id long, text string, source string"), min_sites=8).collect()}
    assert found[3].text == "\nown line 3" and (found[3].n_lines, found[3].n_removed) == (4, 2)
    assert (found[100].text, found[101].text, found[102].text) == (None, "", "")
    assert {r.n_removed for r in line_dedup.remove_boilerplate(
        spark.createDataFrame(rows, "doc_id long, text string, source string"), min_sites=9).collect()} == {0}


def test_lines_of_documents_named_by_text(spark):
    rows = [(f"d{i}", "shared line\r\nown" if i % 2 else " shared line\nown", f"s{i}") for i in range(8)] + [(None, "shared line", "s1")]
    found = line_dedup.remove_boilerplate(spark.createDataFrame(rows, "doc_id string, text string, source string"), min_sites=8).collect()
    assert Counter((r.doc_id is None, r.text) for r in found) == {(False, ""): 8, (True, ""): 1}


def test_empty_tables_give_no_rows(spark, docs):
    none = docs.filter(F.lit(False))
    items = spark.createDataFrame([], "item_id long, text string")
    for made in (exact_dedup.exact_duplicates(none), substring_dedup.remove_repeated_passages(none), near_dedup.near_duplicates(none),
                 decontaminate.find_contamination(none, items), mixing.mix_sources(none), line_dedup.remove_boilerplate(none)):
        assert made.count() == 0
    assert {r.n_hit for r in decontaminate.find_contamination(docs, items).collect()} == {0}
