"""Benchmark passages in documents, found by one Aho-Corasick automaton over the benchmark.

Texts are normalised to lower-case words with single spaces. The automaton holds
every window of consecutive benchmark words; one scan of a normalised text finds
all windows in it, whatever their number. Word positions lead back to the original.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm.tables import read_table, save
from chartlake.llm.tokens import slices

#: Consecutive words of an item that count as a passage; a shorter item counts as a whole.
WINDOW = 13
#: Bytes of item texts in one automaton, which then takes a few hundred MB at most. Larger
#: benchmarks are split into more automata, each of which scans all documents.
AUTOMATON_BYTES = 2_000_000
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Byte by byte: A-Z to lower case, other ASCII than letters and digits to a space. Bytes of
#: other characters stay, so that the words are those of ``WORD``.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def normalise(text: str | None) -> list[bytes]:
    """The words of a text; null has none."""
    return (text or "").encode().translate(NORMAL).split()


def _joined(words: list[bytes]) -> str:
    """Words with a space at both ends of each, one character for each byte."""
    return f" {b' '.join(words).decode('latin-1')} "


def build_automaton(items: list[tuple[object, str | None]], window: int = WINDOW):
    """An automaton whose matches give (length, item ids) of a window, or None if no item has words."""
    owners = defaultdict(set)
    for item, text in items:
        words = normalise(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            owners[_joined(words[i:i + window])].add(item)
    if not owners:
        return None
    automaton = ahocorasick.Automaton()
    for passage, ids in owners.items():
        automaton.add_word(passage, (len(passage), tuple(ids)))
    automaton.make_automaton()
    return automaton


def _scanner(items: Broadcast, window: int, kept: list[str]):
    """A pass over the documents that adds the matches of ``items`` to those of earlier passes."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = build_automaton(items.value, window)
        for batch in slices(batches):
            counts, hits, spans, found = [], [], [], []
            for text, earlier, ids in zip(*(batch[c].to_pylist() for c in ("_text", "_hits", "_items")), strict=True):
                words = normalise(text)
                matches = list(automaton.iter(_joined(words))) if automaton and words else []
                hit, own = list(zip(earlier[::2], earlier[1::2], strict=True)), set(ids)
                if matches:
                    ends = np.cumsum([len(w) + 1 for w in words])  # of each word, where its following space stands
                    for end, (length, owners) in matches:
                        hit.append((int(np.searchsorted(ends, end - length + 1, "right")),
                                    int(np.searchsorted(ends, end)) + 1))
                        own.update(owners)
                hit = merge(hit)
                counts.append(len(words))
                hits.append([x for span in hit for x in span])
                spans.append([{"start": a, "stop": b} for a, b in original_spans(text, hit)])
                found.append(sorted(own, key=str))
            made = {"_n_words": counts, "_hits": hits, "_spans": spans, "_items": found}
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), *(pa.array(v, batch[c].type) for c, v in made.items())], [*kept, *made])

    return scan


def merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same positions in half-open spans that neither touch nor overlap."""
    merged: list[list[int]] = []
    for start, stop in sorted(set(spans)):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])
    return [tuple(m) for m in merged]


def original_spans(text: str, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans of words as spans of characters in the original text."""
    words = [m.span() for m in WORD.finditer(text)] if spans else []
    return [(words[a][0], words[b - 1][1]) for a, b in spans]


def _scan(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """``docs`` with ``_n_words``, ``_hits`` (flat word positions), ``_spans`` and ``_items``."""
    spark = docs.sparkSession
    items = items.filter("item_id is not null and text is not null").select("item_id", "text")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = max(1, -(-size // AUTOMATON_BYTES))
    kind = items.schema["item_id"].dataType.simpleString()
    made = {"_n_words": "int", "_hits": "array<int>", "_spans": "array<struct<start:int, stop:int>>",
            "_items": f"array<{kind}>"}
    scanned = docs.withColumns({c: (F.lit(0) if t == "int" else F.array()).cast(t) for c, t in made.items()})
    for part in range(parts):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        held = spark.sparkContext.broadcast([tuple(r) for r in own.collect()])
        kept = [c for c in docs.columns if c != "_text" or part < parts - 1]
        scanned = scanned.mapInArrow(_scanner(held, window, kept), scanned.select(*kept, *made).schema)
        if part < parts - 1:
            scanned = save(scanned, "scanned")  # so that no worker holds two automata at once
    return scanned


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_hit, item_ids, spans) of each document.

    A word is hit if it lies in an occurrence of any window of ``items`` (item_id, text).
    ``item_ids`` are sorted as strings; ``spans`` are the hit passages as half-open
    character positions in the original text. Null texts have no words, items without
    an id or words match nothing, and rows that repeat a doc_id are judged one by one.
    """
    scanned = _scan(docs.select("doc_id", F.col("text").alias("_text")), items, window)
    return scanned.select("doc_id", F.col("_n_words").alias("n_words"), _n_hit().alias("n_hit"),
                          F.col("_items").alias("item_ids"), F.col("_spans").alias("spans"))


def _n_hit() -> Column:
    """Stops minus starts of the flat positions."""
    signed = F.transform("_hits", lambda x, i: F.when(i % 2 == 1, x).otherwise(-x))
    return F.aggregate(signed, F.lit(0), lambda total, x: total + x)


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """Whether at least a twentieth of a document's words are hit."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with all their columns."""
    rows = docs.select(F.struct("*").alias("row"), F.col("text").alias("_text"))  # no name in a row can clash
    return _scan(rows, items, WINDOW).filter(~is_contaminated(_n_hit(), F.col("_n_words"))).select("row.*")


def judge_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document comes from the benchmark, and from which items."""
    found = find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    ids = F.concat_ws(",", F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))))
    return found.select("doc_id", F.col("n_words").cast("bigint").alias("n_words"),
                        F.col("n_hit").cast("bigint").alias("n_hit"), F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(ids.cast("binary"), 256).alias("items_sha256"),
                        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))
