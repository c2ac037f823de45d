"""Landing writers: one folder per date, never one file per entity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Written for nulls so that empty strings and nulls both survive a round trip.
NULL_TOKEN = "\\N"
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
               "nullValue": NULL_TOKEN, "emptyValue": '""'}


def land_csv(df: DataFrame, root: str, zone: str, date: str) -> str:
    """Write ``df`` as headed CSV into ``{root}/{zone}/{date}`` and return the folder.

    Quotes inside fields are doubled and nulls are written as ``NULL_TOKEN``,
    so that the file reads back unchanged.
    """
    path = f"{root.rstrip('/')}/{zone}/{date}"
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


def land_csv_by(df: DataFrame, root: str, zone: str, date_col: str) -> str:
    """Write ``df`` as headed CSV into one folder per date below ``{root}/{zone}`` and return that folder.

    Only the folders of the dates in ``df`` are replaced.
    """
    path = f"{root.rstrip('/')}/{zone}"
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**CSV_OPTIONS)
       .partitionBy(date_col).csv(path))
    return path


def land_json(df: DataFrame, root: str, entity: str, key: str = "id",
              order: list[str] | None = None, date_col: str = "land_date") -> str:
    """Land one JSON document per ``key`` and date; the last write of a key wins.

    ``order`` gives the write order (later wins). The folder is partitioned by date, and
    only the dates in ``df`` are replaced.
    """
    path = f"{root.rstrip('/')}/{entity}"
    if order:
        latest = F.max(F.struct(*[F.col(c) for c in order], F.struct(*df.columns).alias("doc")))
        df = df.groupBy(date_col, key).agg(latest.alias("_w")).select("_w.doc.*")
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(date_col).json(path)
    return path
