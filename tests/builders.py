"""Small landed tables built by tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from chartlake.schemas import LANDED, columns

LANDED_AT = dt.datetime(2021, 3, 1, 12, 0, 0)


def write_landed(spark, folder: str, name: str, rows: list[dict]) -> None:
    cols = columns(LANDED[name])
    data = [tuple(r.get(c) for c in cols) for r in rows]
    spark.createDataFrame(data, LANDED[name]).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def chart_line(file_name, line, rank, uri, streams="100", landed_at=LANDED_AT, **kw):
    row = dict(file_name=file_name, landed_at=landed_at, line_number=line, rank=str(rank), uri=uri,
               artist_names="A", track_name="T", source="L", peak_rank=str(rank), previous_rank=None,
               weeks_on_chart="1", streams=streams)
    row.update(kw)
    return row


def markets(codes):
    return [dict(code=c, position=i) for i, c in enumerate(codes, start=1)]
