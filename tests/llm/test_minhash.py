"""Groups by signatures against a comparison of all pairs; all texts are made up."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from chartlake.llm import minhash
from chartlake.llm.minhash import COORDINATES, similar_documents, signature


def shingle_set(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split(" ")
    words = [w for w in words if w]
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def expected(rows):
    sets = [shingle_set(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]) and group[i] != group[j]:
            old = group[j]
            group = [group[i] if g == old else g for g in group]
    first = {}
    for (doc, _), g in zip(rows, group, strict=True):
        first[g] = min(first.get(g, doc), doc)
    return Counter((doc, len(own), first[g], doc == first[g]) for (doc, _), own, g in zip(rows, sets, group, strict=True))


def corpus(seed):
    """Edited copies, chains of small changes, and short texts that consist mostly of one shared passage."""
    rng = random.Random(seed)
    words = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    line, texts = words(60), []
    for size, copies in ((200, 50), (80, 25), (300, 12), (12, 10), (6, 8)):
        base = words(size)
        for _ in range(copies):
            own = list(base)
            for _ in range(rng.randrange(0, max(2, size // 50))):
                own[rng.randrange(len(own))] = f"x{rng.randrange(10**6)}"
            texts.append(own[rng.randrange(3):])
        for _ in range(6):
            base = base[max(1, size // 14):] + words(max(1, size // 14))
            texts.append(list(base))
    texts += [words(rng.randrange(3, 25)) + line for _ in range(60)] + [words(rng.randrange(0, 5)) for _ in range(10)]
    texts += [line, line, ["a", "b"], ["A", "b"], []]
    rng.shuffle(texts)
    return [(i, " ".join(t)) for i, t in enumerate(texts)] + [(3, "a  B"), (9001, None), (9002, " ")]


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_against_all_pairs(spark, seed):
    rows = corpus(seed)
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id bigint, text string, n int, own_set string")
    assert Counter(map(tuple, similar_documents(df.repartition(3)).collect())) == expected(rows)


def test_no_rows_and_rows_without_id(spark):
    schema = "doc_id bigint, text string"
    assert similar_documents(spark.createDataFrame([], schema)).collect() == []
    got = similar_documents(spark.createDataFrame([(None, "a b c"), (4, "a b c"), (None, "")], schema)).collect()
    assert Counter(map(tuple, got)) == Counter([(None, 1, 4, False), (4, 1, 4, True), (None, 0, None, True)])


def test_signatures_agree_as_often_as_sets_do():
    rng = np.random.default_rng(5)
    matches = []
    for _ in range(300):
        pool = rng.integers(0, 2 ** 64, 230, np.uint64)
        matches.append((signature(pool[:215]) == signature(pool[15:])).sum())  # 200 of 230 in common
    assert abs(np.mean(matches) / COORDINATES - 200 / 230) < 0.02
    assert np.std(matches) < 1.15 * np.sqrt(COORDINATES * 200 / 230 * 30 / 230)


def test_texts_that_are_not_quite_similar_are_told_apart_before_their_sets_are_compared(spark, monkeypatch):
    # Made-up texts: one of 150 words in 40 versions, each with two words of its own.
    rng = random.Random(5)
    rows = []
    for doc in range(40):
        words = [f"w{i}" for i in range(150)]
        for place in rng.sample(range(5, 145), 2):
            words[place] = f"own{doc}x{place}"
        rows.append((doc, " ".join(words)))
    compared, save = {}, minhash.save

    def counted(df, purpose):
        written = save(df, purpose)
        compared[purpose] = written.count()
        return written

    monkeypatch.setattr(minhash, "save", counted)
    got = similar_documents(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert Counter(tuple(r) for r in got.collect()) == expected(rows)
    assert compared["other-pairs"] < 80
