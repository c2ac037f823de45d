"""Cutting a sorted table into numbered batches of a fixed size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.session import shared_dir


def numbered_in_order(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """``df`` with ``name``: the place of each row from 0 in the order of these columns, without sorting in one task.

    Rows are sorted by ranges; each range then starts where the ones before it end.
    """
    shared_dir(df.sparkSession)
    placed = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_row", F.monotonically_increasing_id()).checkpoint(eager=True))
    part = F.shiftright("_row", 33).alias("_part")  # the number of the range; the place in it stands below
    sizes = placed.groupBy(part).agg(F.count("*").alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    starts = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    place = F.col("_start") + F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.withColumn("_part", part).join(F.broadcast(starts), "_part").withColumn(name, place).drop("_row", "_part", "_start")


def id_batches(ids: DataFrame, size: int) -> DataFrame:
    """(number, ids): the distinct non-null values of the column ``id`` in ascending order, ``size`` to a batch."""
    placed = numbered_in_order(ids.select("id").filter("id is not null").distinct(), ["id"], "place")
    return (placed.groupBy((F.floor(F.col("place") / size) + 1).alias("number"))
            .agg(F.array_sort(F.collect_list("id")).alias("ids")))
