"""Table load modes over Parquet folders.

Full refresh, append that skips already loaded batches, stamped append,
replacement of single partitions, and versioned tables whose readers never
see a half-written version.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.session import exists


def load_replace(df: DataFrame, path: str) -> None:
    """Full refresh of a table folder."""
    df.write.mode("overwrite").parquet(path)


def load_append(df: DataFrame, path: str, batch_col: str | None = None) -> None:
    """Append to a table folder, creating it when absent.

    With ``batch_col`` the rows of batches already present in the table are
    left out, so loading a batch twice adds nothing the second time.
    """
    spark = df.sparkSession
    if batch_col and exists(spark, path):
        loaded = spark.read.parquet(path).select(batch_col).distinct()
        df = df.join(loaded, batch_col, "left_anti")
    df.write.mode("append").parquet(path)


def load_stamped(df: DataFrame, path: str, stamp_col: str, stamp: str | dt.date) -> None:
    """Add rows stamped with a constant date; rows that already have this date are replaced, so a load can be repeated."""
    replace_partition(df, path, {stamp_col: stamp})


def partition_path(path: str, spec: dict) -> str:
    parts = "/".join(f"{k}={v}" for k, v in spec.items())
    return f"{path.rstrip('/')}/{parts}"


def replace_partition(df: DataFrame, path: str, spec: dict) -> None:
    """Replace exactly one partition: emptied first, even by an empty batch.

    ``spec`` maps partition columns to values, outermost first. Other
    partitions are not touched, so rerunning a date is idempotent.
    """
    rest = df.drop(*spec.keys())
    rest.write.mode("overwrite").parquet(partition_path(path, spec))


def replace_partitions(df: DataFrame, keys: DataFrame, path: str) -> None:
    """Replace exactly the partitions that ``keys`` lists (its columns, outermost first) by the rows of ``df``.

    One write replaces all that have rows; those without any are emptied one by one.
    """
    names = keys.columns
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*names).parquet(path))
    for key in keys.join(df.select(*names).distinct(), names, "left_anti").toLocalIterator():
        replace_partition(df.limit(0), path, key.asDict())


def write_version(df: DataFrame, path: str) -> str:
    """Write a new version of a table and make it current once complete.

    The data goes to a fresh folder; only after the write succeeded is a pointer
    to it added. Older pointers stay, so a version is readable at every moment.
    """
    spark = df.sparkSession
    version = f"v{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:6]}"
    df.write.mode("errorifexists").parquet(f"{path.rstrip('/')}/{version}")
    (spark.createDataFrame([(version,)], "version string").coalesce(1)
        .write.mode("append").json(f"{path.rstrip('/')}/_current"))
    return version


def read_version(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a versioned table: the newest one with a pointer."""
    pointers = spark.read.schema("version string").json(f"{path.rstrip('/')}/_current")
    version = pointers.agg(F.max("version")).first()[0]
    return spark.read.parquet(f"{path.rstrip('/')}/{version}")
