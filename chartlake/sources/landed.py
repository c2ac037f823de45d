"""Read the landed datasets with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartlake.schemas import LANDED


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed dataset below ``root`` (``{root}/{name}.parquet``)."""
    return spark.read.schema(LANDED[name]).parquet(table_path(root, name))
