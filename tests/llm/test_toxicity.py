"""The toxicity model on held-out texts with made-up words; no real abuse is needed."""

import random

import numpy as np
import pytest

from chartlake.llm import toxicity
from chartlake.llm.toxicity import Scorer, fit, score, train, without_toxic


def texts(seed, n, stems=("grumpf", "zarkel", "blorx")):
    rng = random.Random(seed)
    syllables = ["ba", "ne", "ti", "lo", "shu", "ra", "mi", "ko", "del", "fen"]
    rows = []
    for i in range(n):
        words = ["".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(rng.randrange(30, 90))]
        for _ in range(3 * (i % 3 == 0)):
            words[rng.randrange(len(words))] = rng.choice(stems) + rng.choice(["", "s", "ed", "ing"])
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    return rows


@pytest.fixture(scope="module")
def model():
    rows = texts(1, 900)
    return train([r[1] for r in rows], np.array([r[2] for r in rows]))


def accuracy(model, rows):
    return np.mean((Scorer(model)([r[1] for r in rows]) >= 0.7) == np.array([r[2] for r in rows]))


def test_held_out_texts_and_unseen_spellings(model):
    assert accuracy(model, texts(2, 300)) > 0.97
    rows = texts(3, 300, ("grumpff", "zarrkel", "bloorx", "zarkell"))
    scores = Scorer(model)([r[1] for r in rows])
    toxic = np.array([r[2] for r in rows]) == 1
    assert np.mean(scores[toxic][:, None] > scores[~toxic]) > 0.95


def test_fit_and_filter_keep_rows_whole(spark):
    rows = [(i, t, "s", y) for i, t, y in texts(4, 1200)]
    docs = spark.createDataFrame([r[:3] for r in rows] + [(9000, None, "n"), (9001, "", None)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows] + [(5, None)], "doc_id long, toxic int")
    kept = without_toxic(docs, labels)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert {9000, 9001} <= ids
    assert len((ids - {9000, 9001}) ^ {r[0] for r in rows if not r[3]}) < 0.05 * len(rows)


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert {r.score < 0.5 for r in score(docs, fit(docs, labels.limit(0))).collect()} == {True}
    assert {r.score < 0.5 for r in score(docs, fit(docs, labels)).collect()} == {True}
    assert without_toxic(docs.limit(0), labels).isEmpty()


def test_an_id_that_repeats_gives_one_text_to_the_training(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "train", lambda texts, toxic: sorted(zip(texts, toxic.tolist(), strict=True)))
    rows = [(1, f"often {i}") for i in range(200)] + [(2, "once"), (3, "not labelled"), (1, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int")
    trained = fit(docs, labels)
    assert [(text.split()[0], label) for text, label in trained] == [("often", 1), ("once", 0)]
    assert trained == fit(docs.repartition(5), labels)
