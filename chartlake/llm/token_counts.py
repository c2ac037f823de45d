"""Token counts of whole texts without token ids.

A text is cut into pre-tokens, runs of other characters with the white space before
them, whose pieces do not depend on their neighbours. The pieces of every distinct
pre-token are counted once, the counts are joined to the pre-token frequencies of
each document, and summed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm.tables import default_tokenizer, most_frequent, read_table, save
from chartlake.llm.tokens import CHUNK, encoder, slices

#: The most frequent pre-tokens, whose counts every task holds (about 30 MB); all others are joined
#: by a shuffle. This is how the hot keys of the join are treated and does not alter the result.
HELD = 200_000
#: Distinct pre-tokens that a task sums up before it hands them on.
SUMMED = 500_000
TOKEN_LIMIT = 512


def pretoken_pieces(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(pretoken, frequency, pieces) of every distinct pre-token of all texts, as a written table."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()

        def summed() -> pa.RecordBatch:
            made = pa.RecordBatch.from_arrays(
                [pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())], ["pretoken", "frequency"])
            total.clear()
            return made

        for batch in slices(batches):
            for text in batch["text"].to_pylist():
                total.update(CHUNK.findall(text or ""))
            if len(total) > SUMMED:
                yield summed()
        yield summed()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(pieces=[len(ids) // 4 for ids in encoder(tokenizer).encode_chunks(batch["pretoken"].tolist())])

    found = (docs.select("text").mapInArrow(distinct, "pretoken string, frequency bigint")
             .groupBy("pretoken").agg(F.sum("frequency").alias("frequency")))
    return save(found.mapInPandas(pieces, "pretoken string, frequency bigint, pieces int"), "pretokens")


def count_tokens(docs: DataFrame, tokenizer: str, held: int = HELD) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every whole text; null texts have neither bytes nor tokens.

    Rows that repeat a doc_id each get their own row.
    """
    table = pretoken_pieces(docs, tokenizer)
    frequent = most_frequent(table, "frequency", held)
    known = docs.sparkSession.sparkContext.broadcast({r["pretoken"]: r["pieces"] for r in frequent.collect()})

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = known.value
        for batch in slices(batches):
            sums, ends, others, times = [], [0], [], []
            for text in batch["text"].to_pylist():
                total = 0
                for pretoken, n in Counter(CHUNK.findall(text or "")).items():
                    if pretoken in pieces:
                        total += n * pieces[pretoken]
                    else:
                        others.append(pretoken)
                        times.append(n)
                sums.append(total)
                ends.append(len(others))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, kind))
                     for x, kind in ((others, pa.string()), (times, pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(sums, pa.int64()), *lists],
                                             ["doc_id", "n_bytes", "n_tokens", "others", "times"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_bytes")
    counted = save(
        docs.select("doc_id", n_bytes, "text")
        .mapInArrow(split, f"doc_id {kind}, n_bytes bigint, n_tokens bigint, others array<string>, times array<int>")
        .withColumn("row", F.monotonically_increasing_id()), "token-sums")
    rare = (counted.select("row", F.explode(F.arrays_zip("others", "times")).alias("r"))
            .select("row", F.col("r.others").alias("pretoken"), F.col("r.times").alias("n"))
            .join(table.select("pretoken", "pieces"), "pretoken")
            .groupBy("row").agg(F.sum(F.col("n") * F.col("pieces")).alias("more")))
    return counted.drop("others", "times").join(rare, "row", "left").select(
        "doc_id", "n_bytes", (F.col("n_tokens") + F.coalesce("more", F.lit(0))).alias("n_tokens"))


def count_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``TOKEN_LIMIT`` tokens."""
    counted = count_tokens(read_table(spark, root, "documents"), default_tokenizer("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
