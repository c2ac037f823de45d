"""Batched enrichment of catalog ids, as the crawl requests them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.operators.lookup import ALBUM_BATCH, TRACK_BATCH, batched_lookup
from chartlake.plans.catalog import album_data_load, audio_data_load, track_data_load

REQUEST_SCHEMA = "id string, kind string, request_size int, position int"


def request_plan(kind: str):
    """A lookup that reports, for each id, the request it travelled in (size and position)."""
    def fetch(ids: list[str]) -> list[dict]:
        return [{"id": i, "kind": kind, "request_size": len(ids), "position": p} for p, i in enumerate(ids)]
    return fetch


def feature_enrichment_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Catalog albums in requests of up to 20 and tracks in requests of up to 100.

    The lookup here records each id's request, and the landed responses answer it:
    ``album`` holds an album's fields and ``features`` a track's audio features, null
    if none landed. A crawler passes a function that calls the catalog service instead.
    """
    found = album_data_load(spark, root)
    albums = batched_lookup(found, "id", request_plan("album"), REQUEST_SCHEMA, ALBUM_BATCH)
    tracks = batched_lookup(track_data_load(spark, root), "id", request_plan("track"), REQUEST_SCHEMA, TRACK_BATCH)
    albums = albums.join(found.select("id", F.struct("*").alias("album")), "id", "left")
    tracks = tracks.join(audio_data_load(spark, root).select("id", F.struct("*").alias("features")), "id", "left")
    return albums.unionByName(tracks, allowMissingColumns=True)
