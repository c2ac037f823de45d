"""From raw documents to packed training sequences, one written stage after another.

Each stage is a function ``(spark, docs, root) -> DataFrame`` that takes all that
the stage before kept. All but the last return whole rows of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartlake.llm.decontamination import without_benchmark
from chartlake.llm.exact_dedup import keep_first_copies
from chartlake.llm.jaccard_join import one_of_each_group
from chartlake.llm.packing import pack_documents
from chartlake.llm.tables import read_table, save
from chartlake.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model does not reject; it is fitted on the table ``labels``."""
    return without_toxic(docs, read_table(spark, root, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    return keep_first_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_of_each_group(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without much text of the table ``benchmark``."""
    return without_benchmark(docs, read_table(spark, root, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The place of every piece of the remaining documents in the training sequences."""
    return pack_documents(docs)


STAGES = [("toxicity", drop_toxic), ("exact copies", drop_exact_copies), ("near copies", drop_near_copies),
          ("benchmark", drop_benchmark), ("packing", pack)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages, applied to the table ``documents`` below ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
