"""Benchmark passages against a search by word lists; all texts are made up."""

import random
import re
from collections import Counter

import pytest

from chartlake.llm import decontamination
from chartlake.llm.decontamination import find_passages, without_benchmark

RULE = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(RULE, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, window):
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        w = words(passage)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            part = w[i:i + window]
            for j in range(len(own) - len(part) + 1):
                if own[j:j + len(part)] == part:
                    hit |= set(range(j, j + len(part)))
                    found.add(item)
    return len(own), len(hit), tuple(sorted(found, key=str))


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(1)
    text = lambda n: "".join(rng.choice(["a", "B", "é", "12", "c-d", "日本"]) + rng.choice([" ", ", ", "\n", "_", " "])
                             for _ in range(n))
    items = [(i, text(rng.choice([0, 2, 4, 7]))) for i in range(12)] + [(3, "a a a a b"), (20, None), (None, "a"), (21, "!!")]
    docs = [(i, text(rng.choice([0, 1, 5, 40])), i, "x") for i in range(80)] + [(5, None, 1, None), (None, "a b", 2, "y")]
    return (spark.createDataFrame(docs, "doc_id long, text string, _items int, n_words string"),
            spark.createDataFrame(items, "item_id long, text string"))


@pytest.mark.parametrize("size", [40, 2_000_000])
def test_hits_against_word_lists(tables, monkeypatch, size):
    monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", size)
    docs, items = tables
    own = [(i.item_id, i.text) for i in items.collect() if i.item_id is not None]
    got = find_passages(docs.select("doc_id", "text"), items, 4).collect()
    want = [(r.doc_id, *expected(r.text, own, 4)) for r in docs.collect()]
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in got) == Counter(want)
    texts = {r.doc_id: r.text for r in docs.collect() if r.text}
    for r in got:
        covered = [w for s in r.spans for w in words(texts[r.doc_id][s.start:s.stop])]
        assert len(covered) == r.n_hit


def test_clean_rows_stay_whole(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    rows = [(1, passage, "a"), (2, "clean text", "b"), (3, None, None), (4, "x " * 400 + passage, "c"), (5, "x " * 100 + passage, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _hits string")
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    kept = without_benchmark(docs.withColumnRenamed("_hits", "item_ids"), items)
    assert sorted(map(tuple, kept.collect())) == [rows[1], rows[2], rows[3]]
    assert without_benchmark(docs.drop("_hits"), items.limit(0)).count() == 5
    assert without_benchmark(docs.drop("_hits").limit(0), items).isEmpty()


def test_passes_over_a_split_benchmark_keep_rows_with_any_names(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", 100)
    passages = [" ".join(f"{w}{i}" for i in range(15)) for w in "abcdefgh"]
    items = spark.createDataFrame(list(enumerate(passages)), "item_id long, text string")
    rows = [(i, p, "x", "y", 1) for i, p in enumerate([*passages, "clean text", None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _text string, _items string, row long")
    kept = decontamination.without_benchmark(docs, items)
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == rows[-2:]
    assert {tuple(r.item_ids) for r in decontamination.find_passages(docs, items).collect()} == {(), *((i,) for i in range(8))}
