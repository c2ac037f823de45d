"""Readers of landed files: JSON documents and chart or forum CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.schemas import CHART_CSV, columns
from chartlake.sinks.files import NULL_TOKEN


def scan_json(spark: SparkSession, root: str, entity: str, date: str | None, ddl: str) -> DataFrame:
    """JSON documents of one entity, below ``{root}/{entity}/land_date={date}``.

    With ``date`` None every landed date is read and ``land_date`` is a column.
    """
    base = f"{root.rstrip('/')}/{entity}"
    if date is None:
        return spark.read.schema(f"{ddl}, land_date date").json(base)
    return spark.read.schema(ddl).json(f"{base}/land_date={date}")


def scan_chart_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Headed chart CSV files, plus their file name. Fields are bound by name, whatever their order in each file.

    Embedded quotes are doubled, as pandas writes them.
    """
    names = columns(CHART_CSV)
    lines = (spark.read.schema(", ".join(f"_{i} string" for i in range(len(names)))).option("header", False)
             .option("escape", '"').csv(paths).withColumn("file_name", F.col("_metadata.file_name")))
    values = F.array(*[f"_{i}" for i in range(len(names))])
    is_header = F.forall(values, lambda v: v.isNull() | v.isin(names)) & F.exists(values, lambda v: v.isNotNull())
    headers = lines.filter(is_header).groupBy("file_name").agg(F.first(values).alias("header"))
    field = lambda name: F.try_element_at(values, F.nullif(F.array_position("header", name).cast("int"), F.lit(0)))
    return (lines.filter(~is_header).join(headers, "file_name")
            .select(*[field(name).alias(name) for name in names], "file_name"))


def scan_csv_by_name(spark: SparkSession, paths: str | list[str], ddl_columns: list[tuple[str, str]],
                     multiline: bool = False, null_value: str | None = None) -> DataFrame:
    """Headed CSV whose fields are bound by header name, then cast (null when unparsable).

    Columns absent from a file's header come back null.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", multiline)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    raw = reader.csv(paths)
    present = set(raw.columns)
    return raw.select([
        (F.col(f"`{name}`").try_cast(dtype) if name in present else F.lit(None).cast(dtype)).alias(name)
        for name, dtype in ddl_columns])


def scan_dated_csv(spark: SparkSession, folder: str, ddl_columns: list[tuple[str, str]]) -> DataFrame:
    """Headed CSV files that ``land_csv_by`` wrote with these columns in this order, of every date in ``folder``."""
    return (spark.read.schema(", ".join(f"{name} {dtype}" for name, dtype in ddl_columns))
            .option("header", True).option("escape", '"').option("nullValue", NULL_TOKEN).csv(folder))
