"""Replays of batched delete-then-insert loads as one declarative plan.

Loading batches one after another into a table, where each batch first
deletes some target rows by key and then appends itself, leaves a row of
batch ``b`` in place unless a later batch deleted its key. That is decided by
a per-key aggregate, so the whole history is computed with one shuffle per
side instead of one table rewrite per batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Parts into which the rows of each key are dealt when they meet its deletions.
PARTS_OF_A_KEY = 16


def repeated_keys(batch: DataFrame, key: str, batch_cols: list[str] | None = None) -> DataFrame:
    """Keys occurring more than once (per batch when ``batch_cols`` is given)."""
    cols = (batch_cols or []) + [key]
    return batch.groupBy(*cols).count().filter(F.col("count") > 1).drop("count")


def delete_matching(target: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Target rows whose key is not among ``keys``; null keys always survive."""
    return target.join(keys.select(key).distinct(), key, "left_anti")


def upsert_repeated_keys(target: DataFrame, batch: DataFrame, key: str,
                         mode: str = "repeated") -> DataFrame:
    """One load: delete target rows by key, then append the whole batch.

    ``mode='repeated'`` deletes only keys occurring more than once in the
    batch; ``mode='replace'`` deletes every key of the batch (a true upsert).
    """
    if mode == "repeated":
        doomed = repeated_keys(batch, key)
    elif mode == "replace":
        doomed = batch.select(key).filter(F.col(key).isNotNull())
    else:
        raise ValueError(f"unknown upsert mode {mode!r}")
    return delete_matching(target, doomed, key).unionByName(batch)


def replay_loads(rows: DataFrame, key: str, order: Column, mode: str = "repeated") -> DataFrame:
    """Rows left after loading every batch in ``order`` with :func:`upsert_repeated_keys`.

    ``order`` is a sortable column identifying the batch of each row (for
    example a struct of date and listing rank). A row survives unless a
    strictly later batch deletes its key. One key may hold a large share of all
    rows, so they are dealt to several tasks.
    """
    stamped = rows.withColumn("_batch", order)
    if mode == "repeated":
        deleting = (stamped.groupBy(key, "_batch").count().filter(F.col("count") > 1)
                    .groupBy(key).agg(F.max("_batch").alias("_last_delete")))
    elif mode == "replace":
        deleting = stamped.groupBy(key).agg(F.max("_batch").alias("_last_delete"))
    else:
        raise ValueError(f"unknown upsert mode {mode!r}")
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(PARTS_OF_A_KEY)).cast("int")
    each_part = F.explode(F.sequence(F.lit(0), F.lit(PARTS_OF_A_KEY - 1)))
    kept = (stamped.withColumn("_part", part).join(deleting.withColumn("_part", each_part), [key, "_part"], "left")
            .filter(F.col("_last_delete").isNull() | F.col(key).isNull()
                    | (F.col("_batch") >= F.col("_last_delete"))))
    return kept.drop("_batch", "_last_delete", "_part")
