"""Helpers shared by the corpus operators: written intermediate tables and gapless numbering."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlake.session import run_dir

#: Rows that one task numbers at a time, however many rows a group has.
ROWS_PER_BUCKET = 500_000


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def save(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    This cuts the lineage: what follows survives lost executors without
    repeating the work before, and the planner knows the table's true size.
    """
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def most_frequent(counts: DataFrame, column: str, limit: int) -> DataFrame:
    """The rows of ``counts`` with the greatest numbers in ``column``, as many as surely fit into ``limit``.

    Rows are taken by steps of that number, 16 for each doubling, so that only the sizes of the steps reach the
    driver. A step that would go beyond the limit is left out whole.
    """
    step = F.floor(F.log2(column) * 16)
    sizes = counts.groupBy(step.alias("step")).agg(F.count("*").alias("rows")).orderBy(F.desc("step")).collect()
    least, total = float("inf"), 0
    for size in sizes:
        total += size["rows"]
        if total > limit:
            break
        least = size["step"]
    return counts.filter(step >= F.lit(least))


def numbered(df: DataFrame, groups: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: a gapless number from 0 within ``groups``.

    Rows of a group are dealt to buckets by a hash of ``order``, numbered within
    their bucket, and shifted by the sizes of the group's earlier buckets, so a
    group that holds most rows is spread over many tasks. ``df`` should be a
    written table, since it is read twice.
    """
    buckets = max(1, -(-df.count() // ROWS_PER_BUCKET))
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    keys = [*groups, "_bucket"]
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (dealt.groupBy(*keys).agg(F.count("*").alias("_rows"))
              .select(*keys, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_shift")))
    within = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (dealt.withColumn("_within", within).join(shifts, keys)
            .withColumn(name, (F.col("_shift") + F.col("_within") - 1).cast("bigint"))
            .drop("_bucket", "_within", "_shift"))


def default_tokenizer(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
