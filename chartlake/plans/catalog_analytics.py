"""Catalog analyses: current artist records, follower growth, release
calendar, market availability and crawl integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlake.plans.catalog import (album_data_load, artist_data_load, audio_data_load, is_kpop,
                                     kpop_artist_docs, latest_album_entries, track_data_load)
from chartlake.sources.landed import read_landed


def artist_latest(spark: SparkSession, root: str) -> DataFrame:
    """One current record per K-pop artist: latest crawl, latest fetch, greatest search term."""
    docs = read_landed(spark, root, "artist_docs").filter(is_kpop())
    rec = F.struct("name", "genres", "popularity", F.col("followers.total").alias("followers_total"), "land_date")
    return (docs.groupBy("id").agg(F.max_by(rec, F.struct("land_date", "fetched_at", "query_genre")).alias("r"))
            .select("id", "r.*"))


def artist_follower_growth(spark: SparkSession, root: str) -> DataFrame:
    """Follower count of each artist per crawl and its change since the previous crawl."""
    docs = kpop_artist_docs(spark, root).select("id", "land_date", F.col("followers.total").alias("followers_total"))
    prev = F.lag("followers_total").over(Window.partitionBy("id").orderBy("land_date"))
    return (docs.withColumn("previous_followers", prev)
            .withColumn("change", F.col("followers_total") - F.col("previous_followers")))


def album_release_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Catalog albums and their track counts per release year and album type."""
    return (album_data_load(spark, root)
            .groupBy(F.year("release_date").alias("release_year"), "album_type")
            .agg(F.count("*").alias("albums"), F.coalesce(F.sum("total_tracks"), F.lit(0)).cast("bigint").alias("tracks")))


def market_availability(spark: SparkSession, root: str) -> DataFrame:
    """Number of catalog tracks available in each market."""
    return (track_data_load(spark, root)
            .select("id", F.explode(F.array_distinct("available_markets")).alias("market"))
            .groupBy("market").agg(F.count("*").alias("tracks")))


CHECKS = ["album_not_found", "tracks_truncated", "track_without_credit", "primary_artist_unknown",
          "track_without_features"]


def catalog_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts of catalog defects of the latest crawl, one row per check."""
    entries = latest_album_entries(spark, root)
    lookup = entries.agg(
        F.count(F.when(F.col("album").isNull(), 1)).alias("album_not_found"),
        F.count(F.when(F.col("album").isNotNull()
                       & (F.col("album.tracks.total") > F.coalesce(F.size("album.tracks.items"), F.lit(0))), 1))
        .alias("tracks_truncated"))
    tracks = track_data_load(spark, root)
    artist_ids = artist_data_load(spark, root).select(F.col("id").alias("first_id")).distinct()
    audio_ids = audio_data_load(spark, root).select(F.col("id").alias("audio_id")).distinct()
    flagged = (tracks.select("id", F.get("artists", 0).getField("id").alias("first_id"),
                             F.coalesce(F.size("artists") <= 0, F.lit(True)).alias("no_credit"))
               .join(artist_ids.withColumn("known", F.lit(True)), "first_id", "left")
               .join(audio_ids.withColumn("has_audio", F.lit(True)), F.col("id") == F.col("audio_id"), "left"))
    track_checks = flagged.agg(
        F.count(F.when(F.col("no_credit"), 1)).alias("track_without_credit"),
        F.count(F.when(F.col("first_id").isNotNull() & F.col("known").isNull(), 1)).alias("primary_artist_unknown"),
        F.count(F.when(F.col("has_audio").isNull(), 1)).alias("track_without_features"))
    long = (lookup.unpivot([], CHECKS[:2], "check", "failures")
            .unionByName(track_checks.unpivot([], CHECKS[2:], "check", "failures")))
    return long.select("check", F.col("failures").cast("bigint"))


# DuckDB statements computing the same analyses.
def _sql_parts():
    from chartlake.plans import catalog
    return catalog


_catalog = _sql_parts()
ARTIST_LATEST_SQL = f"""
SELECT id, name, genres, popularity, followers.total, land_date FROM artist_docs
WHERE list_has_any(genres, {_catalog._KPOP_LIST})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY land_date DESC, fetched_at DESC, query_genre DESC) = 1
"""
ARTIST_FOLLOWER_GROWTH_SQL = f"""
SELECT id, land_date, followers.total, lag(followers.total) OVER w, followers.total - lag(followers.total) OVER w
FROM ({_catalog.KPOP_ARTIST_DOCS_SQL}) WINDOW w AS (PARTITION BY id ORDER BY land_date)
"""
ALBUM_RELEASE_CALENDAR_SQL = f"""
SELECT CAST(year(release_date) AS INT), album_type, count(*), coalesce(sum(total_tracks), 0)
FROM ({_catalog.ALBUM_DATA_SQL}) GROUP BY ALL
"""
MARKET_AVAILABILITY_SQL = f"""
SELECT market, count(*) FROM (SELECT id, unnest(list_distinct(available_markets)) AS market
                              FROM ({_catalog.TRACK_DATA_SQL})) GROUP BY market
"""
CATALOG_INTEGRITY_REPORT_SQL = f"""
WITH c AS (SELECT max(land_date) AS d FROM album_lookups),
e AS (SELECT unnest(albums) AS album FROM album_lookups, c WHERE land_date = c.d),
t AS ({_catalog.TRACK_DATA_SQL})
SELECT 'album_not_found', count(*) FILTER (WHERE album IS NULL) FROM e
UNION ALL SELECT 'tracks_truncated', count(*) FILTER (WHERE album IS NOT NULL AND album.tracks.total > coalesce(len(album.tracks.items), 0)) FROM e
UNION ALL SELECT 'track_without_credit', count(*) FILTER (WHERE artists IS NULL OR len(artists) = 0) FROM t
UNION ALL SELECT 'primary_artist_unknown', count(*) FILTER (WHERE artists[1].id IS NOT NULL
  AND artists[1].id NOT IN (SELECT id FROM ({_catalog.ARTIST_DATA_SQL}) WHERE id IS NOT NULL)) FROM t
UNION ALL SELECT 'track_without_features', count(*) FILTER (WHERE id NOT IN (SELECT id FROM ({_catalog.AUDIO_DATA_SQL}))) FROM t
"""
