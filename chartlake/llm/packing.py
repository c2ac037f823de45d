"""Packing of tokenized documents into sequences of a fixed length by minimum bin slack.

Only the number of pieces of each length matters to the packing, and there are no
more lengths than tokens in a sequence. For each sequence a subset-sum search over
the lengths still there finds the fullest combination that holds the longest
piece; the combination is then removed, as often as there are pieces for it. Spark
encodes the documents, counts the lengths and deals the pieces to the places.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm.tables import default_tokenizer, numbered, read_table, save
from chartlake.llm.token_files import END_ID
from chartlake.llm.tokens import encoder, slices

CAPACITY = 2048


class Place(NamedTuple):
    """Where pieces of one length go, from the ``first``-th on: ``each`` to a sequence, from ``offset`` on."""

    length: int
    first: int
    each: int
    sequence: int
    offset: int


def fullest(counts: dict[int, int], room: int) -> list[int]:
    """The lengths, each used at most ``counts`` times, whose sum comes closest to ``room`` from below."""
    reached, within, steps = 1, (1 << room + 1) - 1, []
    for length in sorted(counts, reverse=True):
        for _ in range(min(counts[length], room // length)):
            new = (reached << length) & within & ~reached
            if not new:
                break
            steps.append((length, new))
            reached |= new
        if reached >> room & 1:
            break
    total, chosen = reached.bit_length() - 1, []
    for length, new in reversed(steps):
        if new >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


def pack(counts: dict[int, int], capacity: int = CAPACITY) -> list[Place]:
    """Places for all pieces; ``counts`` maps lengths from 1 to ``capacity`` to numbers of pieces."""
    left, used, places, sequence = {k: n for k, n in counts.items() if n}, Counter(), [], 0
    while left:
        longest = max(left)
        others = left | {longest: left[longest] - 1}
        chosen = Counter([longest, *fullest(others, capacity - longest)])
        times, offset = min(left[k] // n for k, n in chosen.items()), 0
        for length, each in chosen.items():
            places.append(Place(length, used[length], each, sequence, offset))
            offset += length * each
            used[length] += each * times
            left[length] -= each * times
            if not left[length]:
                del left[length]
        sequence += times
    return places


def cut(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: all of them full but for the first."""
    starts = range(n_tokens % capacity or capacity, n_tokens, capacity)
    return [(a, b - a) for a, b in zip([0, *starts], [*starts, n_tokens], strict=True)]


def encoded_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): whole texts as ids with ``end_id`` appended; null counts as empty."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, end = encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in slices(batches):
            rows, columns = [], []
            for row, found in enumerate(own.encode(batch["text"].to_pylist())):
                ids = memoryview(found + end)
                for piece, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                    rows.append(row)
                    columns.append((piece, start, length, zlib.crc32(ids[4 * start:4 * (start + length)])))
            numbers = np.array(columns, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(rows, pa.int32())), *(pa.array(x).cast(t) for x, t in zip(
                    numbers, (pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a written table of pieces with ``length`` from 1 to ``capacity``."""
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most one row per length
    places = np.array(sorted(pack(counts, capacity)), np.int64).reshape(-1, len(Place._fields))
    ranked = numbered(pieces, ["length"], [c for c in pieces.columns if c != "length"], "_rank")

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        span = 1 << 44
        begins = places[:, 0] * span + places[:, 1]
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch.pop("_rank").to_numpy()
            _, first, each, sequence, offset = places[np.searchsorted(begins, length * span + rank, "right") - 1].T
            yield batch.assign(sequence_id=sequence + (rank - first) // each,
                               offset=offset + (rank - first) % each * length)

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranked.drop("_rank").schema)
    return ranked.mapInPandas(look_up, f"{fields}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """The place of every piece of every document in sequences of at most ``capacity`` tokens.

    Only documents longer than a sequence are cut. Rows that repeat a doc_id are packed
    like others; an empty table gives no rows.
    """
    own = tokenizer or default_tokenizer("byte_bpe_50k.json")
    placed = place_pieces(save(encoded_pieces(docs, own, capacity), "pieces"), capacity)
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def pack_corpus(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, root, "documents"))
