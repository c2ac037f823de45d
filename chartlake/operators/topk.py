"""Top-k rows per group, safe for groups that hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    position: str | None = "position", salt_buckets: int = 16) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (a total order), numbered 1..k.

    Two phases: rows are first ranked within (group, salt) so a hot group is
    spread over ``salt_buckets`` tasks, each keeping only its own first k;
    the survivors (at most ``salt_buckets * k`` per group) are ranked again.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets))
    first = (df.withColumn("_salt", salt)
             .withColumn("_n", F.row_number().over(Window.partitionBy(*group, "_salt").orderBy(*order)))
             .filter(F.col("_n") <= k).drop("_salt", "_n"))
    name = position or "_pos"
    ranked = (first.withColumn(name, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
              .filter(F.col(name) <= k))
    return ranked if position else ranked.drop(name)
