"""The requests that would complete the latest catalog crawl."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.operators.batches import id_batches, numbered_in_order
from chartlake.operators.lookup import ALBUM_BATCH, TRACK_BATCH
from chartlake.plans.catalog import (ALBUM_DATA_SQL, AUDIO_DATA_SQL, TRACK_DATA_SQL, album_data_load, audio_data_load,
                                     latest_album_entries, track_data_load)

#: Tracks on one page of an album's track list.
PAGE = 50


def crawl_backlog(spark: SparkSession, root: str) -> DataFrame:
    """(kind, number, ids, offset) of each request still to be made, numbered from 1 within its kind.

    ``album`` asks for albums that no response held, ``tracks`` for a further page of an album whose list was cut off,
    and ``features`` for catalog tracks without audio features. A complete catalog gives no rows.
    """
    zero = lambda c: F.coalesce(c, F.lit(0))
    albums = album_data_load(spark, root).select("id")
    entries = (latest_album_entries(spark, root).filter("album is not null").groupBy(F.col("album.id").alias("id"))
               .agg(F.max(zero("album.tracks.total")).alias("total"), F.max(zero(F.array_size("album.tracks.items"))).alias("listed")))
    pages = (entries.join(albums, "id", "left_semi").filter("listed < total")
             .select("id", F.explode(F.sequence(F.col("listed").cast("bigint"), F.col("total") - 1, F.lit(PAGE).cast("bigint"))).alias("offset")))
    without_features = track_data_load(spark, root).select("id").join(audio_data_load(spark, root).select("id"), "id", "left_anti")
    none = F.lit(None).cast("bigint").alias("offset")
    requests = [
        id_batches(albums.join(entries, "id", "left_anti"), ALBUM_BATCH).select(F.lit("album").alias("kind"), "number", "ids", none),
        numbered_in_order(pages, ["id", "offset"], "place").select(
            F.lit("tracks").alias("kind"), (F.col("place") + 1).alias("number"), F.array("id").alias("ids"), "offset"),
        id_batches(without_features, TRACK_BATCH).select(F.lit("features").alias("kind"), "number", "ids", none),
    ]
    return reduce(DataFrame.unionByName, requests)


# DuckDB statement of the same requests.
def _batches_sql(kind: str, ids: str, size: int) -> str:
    return f"""
SELECT '{kind}' AS kind, place // {size} + 1 AS number, list(id ORDER BY id) AS ids, CAST(NULL AS BIGINT) AS offset
FROM (SELECT id, row_number() OVER (ORDER BY id) - 1 AS place FROM ({ids}) WHERE id IS NOT NULL) GROUP BY ALL"""


CRAWL_BACKLOG_SQL = f"""
WITH a AS (SELECT id FROM ({ALBUM_DATA_SQL})),
e AS (SELECT album.id AS id, max(coalesce(album.tracks.total, 0)) AS total, max(coalesce(len(album.tracks.items), 0)) AS listed
      FROM (SELECT unnest(albums) AS album FROM album_lookups WHERE land_date = (SELECT max(land_date) FROM album_lookups))
      WHERE album IS NOT NULL GROUP BY ALL),
p AS (SELECT id, unnest(range(listed, total, {PAGE})) AS first FROM e WHERE id IN (FROM a))
{_batches_sql("album", "SELECT DISTINCT id FROM a WHERE id NOT IN (SELECT id FROM e WHERE id IS NOT NULL)", ALBUM_BATCH)}
UNION ALL
{_batches_sql("features", f"SELECT DISTINCT id FROM ({TRACK_DATA_SQL}) WHERE id NOT IN (SELECT id FROM ({AUDIO_DATA_SQL}))", TRACK_BATCH)}
UNION ALL
SELECT 'tracks', row_number() OVER (ORDER BY id, first), [id], first FROM p
"""
