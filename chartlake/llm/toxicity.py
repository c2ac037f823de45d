"""Toxicity scores from subword-bag embeddings averaged into a linear softmax.

A word is the mean of the vectors of its character n-grams and of itself, all
hashed into one table; a text is the mean of its words; a linear softmax turns it
into the probability of being toxic. Table and softmax are trained together with
numpy. Misspelled or inflected words that were never seen share n-grams with words
that were. Since everything before the softmax is linear, a trained model comes
down to one number for each n-gram, and scoring to a mean over words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm.tables import read_table
from chartlake.llm.tokens import Memo

#: Texts of each label that a model is fitted on at most, chosen by a hash of their ids.
TRAINED_TOXIC, TRAINED_CLEAN = 1500, 5000
#: Score from which a text is called toxic.
THRESHOLD = 0.7
WORD = re.compile(r"\w+")
GRAMS = (3, 4, 5)
BUCKETS = 1 << 20
DIMENSIONS = 4
ROUNDS, STEP, GAIN, DECAY, EASE = 80, 1.0, 40.0, 0.03, 1e-3
#: Log odds of a text without any known n-gram. They are fixed, so that only words can make a text toxic.
NEUTRAL = -2.0
#: N-grams that stand in fewer training texts are left out.
LEAST_TEXTS = 8
#: Words whose n-grams are listed together; this bounds the memory it takes.
WORDS_AT_ONCE = 20_000
#: What a worker remembers of word scores, in bytes.
MEMO_BYTES = 32_000_000
_FACTORS = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, np.uint64))


class Model(NamedTuple):
    """Scores of the hashed n-grams, and the log odds of a text of which nothing is known."""

    grams: np.ndarray
    neutral: float = NEUTRAL


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(word, bucket) of every n-gram of the bracketed words, and of the whole words."""
    letters = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    sizes = np.array([len(w) + 2 for w in words])
    starts = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(words)), sizes)
    place = (np.arange(len(letters)) - starts[owner]) % len(_FACTORS)
    owners, hashes = [np.arange(len(words))], [np.add.reduceat(letters * _FACTORS[place], starts) + np.uint64(1)]
    for n in GRAMS:
        last = max(0, len(letters) - n + 1)
        inside = np.flatnonzero(owner[:last] == owner[n - 1:n - 1 + last])
        owners.append(owner[inside])
        hashes.append(sum(letters[inside + i] * _FACTORS[i] for i in range(n)) + np.uint64(n))
    mixed = np.concatenate(hashes) * _FACTORS[1]
    return np.concatenate(owners), (mixed >> np.uint64(44)).astype(np.int32)


def word_scores(grams: np.ndarray, words: list[str]) -> np.ndarray:
    owner, bucket = subwords(words)
    return np.bincount(owner, grams[bucket], len(words)) / np.bincount(owner, minlength=len(words))


def train(texts: list[str], toxic: np.ndarray, seed: int = 1) -> Model:
    """Fit on whole texts; both labels weigh the same. Without texts of both labels nothing is learned."""
    if len(texts) == 0 or toxic.min() == toxic.max():
        return Model(np.zeros(BUCKETS, np.float32))
    number: dict[str, int] = {}
    text_of, word_of, weight = [], [], []
    for i, text in enumerate(texts):
        counts = Counter(WORD.findall(text.lower()))
        text_of.append(np.full(len(counts), i, np.int32))
        word_of.append(np.fromiter((number.setdefault(w, len(number)) for w in counts), np.int32, len(counts)))
        weight.append(np.fromiter(counts.values(), np.float32, len(counts)) / max(1, counts.total()))
    text_of, word_of, weight = map(np.concatenate, (text_of, word_of, weight))
    names, texts_with, seen, parts = list(number), np.bincount(word_of), np.zeros(BUCKETS), []
    listed = np.empty(len(names), np.int64)
    for i in range(0, len(names), WORDS_AT_ONCE):
        owner, bucket = subwords(names[i:i + WORDS_AT_ONCE])
        listed[i:i + WORDS_AT_ONCE] = np.bincount(owner)
        seen += np.bincount(bucket, texts_with[owner + i], BUCKETS)
        parts.append((slice(i, i + len(listed[i:i + WORDS_AT_ONCE])), owner.astype(np.int32), bucket))
    learned = np.flatnonzero(seen >= LEAST_TEXTS)
    place = np.full(BUCKETS, -1, np.int32)
    place[learned] = np.arange(len(learned))
    for i, (words, owner, bucket) in enumerate(parts):
        known = place[bucket] >= 0
        parts[i] = words, owner[known], place[bucket[known]]
    share = (1 / listed).astype(np.float32)
    del names

    def of_words(row: np.ndarray) -> np.ndarray:
        """The mean over each word's n-grams."""
        return np.concatenate([np.bincount(o, row[b], w.stop - w.start) for w, o, b in parts]) * share

    def of_grams(row: np.ndarray) -> np.ndarray:
        """What the n-grams of all words receive from them."""
        row = row * share
        return sum(np.bincount(b, row[w][o], len(learned)) for w, o, b in parts)

    rng = np.random.default_rng(seed)
    table = np.zeros((DIMENSIONS, len(learned)), np.float32)
    softmax = rng.normal(0, 1, (2, DIMENSIONS)).astype(np.float32)
    neutral = np.array([[0], [NEUTRAL]], np.float32)
    parameters = [table, softmax]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    target = np.stack([toxic == 0, toxic == 1]).astype(np.float32)
    balance = (target / target.sum(1, keepdims=True)).sum(0) / 2
    for step in range(1, ROUNDS + 1):
        means = np.stack([np.bincount(text_of, weight * of_words(row)[word_of], len(texts)) for row in table])
        logits = GAIN * softmax @ means + neutral
        odds = np.exp(logits - logits.max(0))
        error = (odds / odds.sum(0) - target) * balance
        back = GAIN * softmax.T @ error
        slopes = [np.stack([of_grams(np.bincount(word_of, weight * row[text_of], len(number))) for row in back]), GAIN * error @ means.T]
        for parameter, (mean, square), slope in zip(parameters, moments, slopes, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            parameter -= STEP * ((mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + EASE) + DECAY * parameter)
    grams = np.zeros(BUCKETS, np.float32)  # what was not learned stays neutral
    grams[learned] = GAIN * (softmax[1] - softmax[0]) @ table
    return Model(grams)


class Scorer:
    """Scores whole texts, remembering the scores of words."""

    def __init__(self, model: Model):
        self.model, self.known = model, Memo(MEMO_BYTES)

    def __call__(self, texts: list[str | None]) -> np.ndarray:
        split = [WORD.findall((t or "").lower()) for t in texts]
        new = self.known.missing(set().union(*split))
        if new:
            self.known.add(new, word_scores(self.model.grams, new).tolist())
        means = np.array([sum(map(self.known.__getitem__, words)) / max(1, len(words)) for words in split])
        return 1 / (1 + np.exp(-np.clip(means + self.model.neutral, -60, 60)))


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """A model of the labelled ids of ``docs``: at most ``TRAINED_TOXIC`` and ``TRAINED_CLEAN`` of them, with one text each."""
    labelled = docs.filter("text is not null").select("doc_id").distinct().join(
        labels.filter("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "doc_id")
    chosen = [labelled.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
              for label, most in ((1, TRAINED_TOXIC), (0, TRAINED_CLEAN))]
    # Only ids are sorted; one text of each chosen id comes to the driver, however often the id repeats.
    rows = (docs.filter("text is not null").select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
            .groupBy("doc_id", "toxic").agg(F.min_by("text", F.xxhash64("text")).alias("text")).collect())
    return train([r["text"] for r in rows], np.array([r["toxic"] for r in rows]))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1; null and empty texts get the score of no words."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(held.value)
        for texts in batches:
            yield pd.Series(np.concatenate([np.empty(0), *(scorer(texts[i:i + 500].tolist()) for i in range(0, len(texts), 500))]))

    return docs.withColumn("score", scores("text"))


def is_held_out(doc_id: str = "doc_id"):
    """Rows whose labels are never used for fitting: a third, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score below ``THRESHOLD``, with all their columns."""
    model = fit(docs.filter(~is_held_out()), labels)
    scored = score(docs.select("text", F.struct(*docs.columns).alias("row")), model)
    return scored.filter(F.col("score") < THRESHOLD).select("row.*")


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, with a model fitted on the labelled rows that are not held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = fit(docs.filter(~is_held_out()), read_table(spark, root, "labels"))
    return score(docs, model).select("doc_id", is_held_out().alias("held_out"), "score",
                                     (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
