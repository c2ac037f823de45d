"""Token ids of a corpus in ORC files that can be read stripe by stripe.

Documents are sorted by id over all files. ORC stores the ids with its integer
run-length encoding; row indexes and Bloom filters on the document id let a reader
skip stripes and row groups, and stripes of one file can be read in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlake.llm.tables import default_tokenizer, read_table, save
from chartlake.llm.tokens import encoder, slices
from chartlake.session import run_dir

#: Appended to every document.
END_ID = 0
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.create.index": "true",
    "orc.row.index.stride": "10000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """(doc_id, ids) with ``end_id`` appended to the ids of each whole text; null texts count as empty."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, end = encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in slices(batches):
            ids = [x + end for x in own.encode(batch["text"].to_pylist())]
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
            values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(ends, values)], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode ``docs`` and write them to ``path`` in ascending order of doc_id (nulls first).

    The texts are dealt out by id before they are encoded, so no ids are shuffled.
    The part numbers in the file names follow the order.
    """
    ranged = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encode_documents(ranged, tokenizer, end_id).write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, ids) of written files; filters on doc_id skip stripes by their statistics and Bloom filters."""
    return spark.read.orc(path)


def token_offsets(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of written files, where ``start`` counts the ids of all documents before.

    Documents of one doc_id follow each other as they do in the files.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = 0
        for batch in batches:
            ids, row = batch["ids"], row + batch.num_rows
            ends = np.asarray(ids.offsets)
            data = memoryview(np.ascontiguousarray(np.asarray(ids.values), "<i4")).cast("B")
            sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["part"], batch["block"], pa.array(np.arange(row - batch.num_rows, row)),
                 pa.array(np.diff(ends), pa.int64()), pa.array(sums, pa.int64())],
                ["doc_id", "part", "block", "row", "n_tokens", "ids_crc32"])

    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int")
    files = read_token_files(spark, path)
    kind = files.schema["doc_id"].dataType.simpleString()
    measured = save(files.select("doc_id", "ids", part.alias("part"), F.col("_metadata.file_block_start").alias("block")).mapInArrow(
        measure, f"doc_id {kind}, part int, block bigint, row bigint, n_tokens bigint, ids_crc32 bigint"), "token-counts")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (measured.groupBy("part").agg(F.sum("n_tokens").alias("n"))
              .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("shift")))
    before = (Window.partitionBy("part").orderBy("block", "row")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (measured.withColumn("before", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).join(shifts, "part")
            .select("doc_id", (F.col("shift") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"))


def tokenize_to_files(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files in the shared folder and return what the files hold."""
    path = run_dir(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), path, tokenizer or default_tokenizer("byte_bpe_50k.json"))
    return token_offsets(spark, path)
