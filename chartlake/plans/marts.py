"""Reporting marts, rebuilt weekly from the loaded tables.

The staging steps (column selection, primary artist, audio scaling, chart
date casts) are plain functions inlined into each mart's plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartlake.functions.audio import scaled_audio
from chartlake.functions.dates import months_before
from chartlake.plans.catalog import artist_data_load, audio_data_load, primary_artist_id, track_data_load
from chartlake.plans.charts import country_weekly_chart_load, global_weekly_chart_load, global_yearly_chart_load
from chartlake.plans.hits import hit_audio_snapshot
from chartlake.session import run_dir
from chartlake.sinks.tables import write_version

AS_OF = "2024-12-31"


def trailing_months(df: DataFrame, months: int, as_of: str | dt.date, col: str = "chart_date") -> DataFrame:
    """Rows dated at least ``months`` months before ``as_of`` (inclusive, no upper bound)."""
    return df.filter(F.col(col) >= F.lit(months_before(as_of, months)))


def src_kpop_artist(artists: DataFrame) -> DataFrame:
    return artists.select("id", "name", "genres", "popularity", "followers_total")


def src_kpop_track(tracks: DataFrame) -> DataFrame:
    return tracks.select("id", primary_artist_id("artists").alias("artist_id"), "name")


def src_chart(chart: DataFrame, with_peak: bool = True) -> DataFrame:
    extra = ["peak_rank"] if with_peak else ["country_code"]
    return chart.select("rank", "track_id", "track_name", "artist_names", "streams", *extra,
                        F.to_date("chart_date").alias("chart_date"))


RAW_LOADS = {
    "country_weekly_chart": country_weekly_chart_load,
    "global_weekly_chart": global_weekly_chart_load,
    "global_yearly_chart": global_yearly_chart_load,
    "artist_data": artist_data_load,
    "track_data": track_data_load,
    "audio_data": audio_data_load,
    "global_famous_audio_data": hit_audio_snapshot,
}
DATED = {"country_weekly_chart", "global_weekly_chart", "global_yearly_chart"}


class LandedTables:
    """Raw tables computed from the landed data on demand."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def get(self, name: str, since: dt.date | None = None) -> DataFrame:
        if since is not None and name in DATED:
            return RAW_LOADS[name](self.spark, self.root, since)
        return RAW_LOADS[name](self.spark, self.root)


class StoredTables:
    """Raw tables as written by :func:`store_raw_tables` (charts partitioned by date)."""

    def __init__(self, spark: SparkSession, folder: str, schemas: dict[str, StructType]):
        self.spark, self.folder, self.schemas = spark, folder.rstrip("/"), schemas

    def get(self, name: str, since: dt.date | None = None) -> DataFrame:
        df = self.spark.read.schema(self.schemas[name]).parquet(f"{self.folder}/{name}")
        if name == "global_yearly_chart":
            df = df.withColumn("chart_date", F.col("chart_date").cast("timestamp_ntz"))
        return df


def store_raw_tables(spark: SparkSession, root: str, folder: str) -> StoredTables:
    """Load every raw table the marts read once, charts partitioned by chart date."""
    schemas = {}
    for name, load in RAW_LOADS.items():
        df = load(spark, root)
        schemas[name] = df.schema
        writer = df.write.mode("overwrite")
        if name.endswith("_chart"):
            writer = writer.partitionBy("chart_date")
        writer.parquet(f"{folder.rstrip('/')}/{name}")
    return StoredTables(spark, folder, schemas)


def country_weekly_chart_summary_of(t, as_of: str = AS_OF) -> DataFrame:
    since = months_before(as_of, 12)
    return trailing_months(src_chart(t.get("country_weekly_chart", since), with_peak=False), 12, as_of)


def global_weekly_chart_summary_of(t, as_of: str = AS_OF) -> DataFrame:
    since = months_before(as_of, 12)
    return trailing_months(src_chart(t.get("global_weekly_chart", since)), 12, as_of)


def global_yearly_chart_summary_of(t, as_of: str = AS_OF) -> DataFrame:
    since = months_before(as_of, 72)
    return trailing_months(src_chart(t.get("global_yearly_chart", since)), 72, as_of)


def kpop_artist_summary_of(t, as_of: str = AS_OF) -> DataFrame:
    return src_kpop_artist(t.get("artist_data"))


def kpop_artist_track_chart_summary_of(t, as_of: str = AS_OF) -> DataFrame:
    track = src_kpop_track(t.get("track_data")).withColumnRenamed("name", "track_name")
    artist = src_kpop_artist(t.get("artist_data")).select(
        F.col("id").alias("a_id"), F.col("name").alias("artist_name"),
        F.col("genres").alias("artist_genres"), F.col("followers_total").alias("artist_followers"),
        F.col("popularity").alias("artist_popularity"))
    history = (src_chart(t.get("global_yearly_chart")).unionByName(src_chart(t.get("global_weekly_chart")))
               .distinct())
    chart = history.select(F.col("track_id").alias("c_track_id"), "streams", "peak_rank", "rank", "chart_date")
    joined = (track.join(artist, track["artist_id"] == artist["a_id"], "left")
              .join(chart, F.col("id") == F.col("c_track_id"), "left"))
    return joined.select(
        F.col("a_id").alias("artist_id"), "artist_name", "artist_genres", "artist_followers",
        "artist_popularity", "track_name", "streams", "peak_rank", "rank", "chart_date").distinct()


def kpop_audio_summary_of(t, as_of: str = AS_OF) -> DataFrame:
    ids = t.get("track_data").select("id")
    audio = t.get("audio_data").select("id", *scaled_audio())
    chart = t.get("country_weekly_chart").select(
        F.col("track_id").alias("id"), "country_code", "artist_names", "track_name")
    return (ids.join(audio, "id").join(chart, "id")
            .select("country_code", "artist_names", "track_name", "acousticness", "danceability",
                    "energy", "liveness", "loudness", "speechiness", "tempo", "valence"))


def popular_audio_summary_of(t, as_of: str = AS_OF) -> DataFrame:
    return t.get("global_famous_audio_data").select("id", *scaled_audio())


def popular_kpop_audio_summary_of(t, as_of: str = AS_OF) -> DataFrame:
    ids = t.get("track_data").select("id")
    return popular_audio_summary_of(t).join(ids, "id", "left_semi")


def country_weekly_chart_summary(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Country weekly charts of the last year."""
    return country_weekly_chart_summary_of(LandedTables(spark, root), as_of)


def global_weekly_chart_summary(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Global weekly chart of the last year."""
    return global_weekly_chart_summary_of(LandedTables(spark, root), as_of)


def global_yearly_chart_summary(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Monthly samples of the global daily chart, last six years."""
    return global_yearly_chart_summary_of(LandedTables(spark, root), as_of)


def kpop_artist_summary(spark: SparkSession, root: str) -> DataFrame:
    """The artist table as loaded: one row per artist and crawl."""
    return kpop_artist_summary_of(LandedTables(spark, root))


def kpop_artist_track_chart_summary(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog track with its primary artist and its global chart appearances."""
    return kpop_artist_track_chart_summary_of(LandedTables(spark, root))


def kpop_audio_summary(spark: SparkSession, root: str) -> DataFrame:
    """Scaled audio features of catalog tracks, one row per country chart appearance."""
    return kpop_audio_summary_of(LandedTables(spark, root))


def popular_audio_summary(spark: SparkSession, root: str) -> DataFrame:
    """Scaled audio features of global hits, one row per weekly hit snapshot."""
    return popular_audio_summary_of(LandedTables(spark, root))


def popular_kpop_audio_summary(spark: SparkSession, root: str) -> DataFrame:
    """The hit audio rows whose track is in the catalog (membership only)."""
    return popular_kpop_audio_summary_of(LandedTables(spark, root))


MARTS = {
    "country_weekly_chart_summary": country_weekly_chart_summary_of,
    "global_weekly_chart_summary": global_weekly_chart_summary_of,
    "global_yearly_chart_summary": global_yearly_chart_summary_of,
    "kpop_artist_summary": kpop_artist_summary_of,
    "kpop_artist_track_chart_summary": kpop_artist_track_chart_summary_of,
    "kpop_audio_summary": kpop_audio_summary_of,
    "popular_audio_summary": popular_audio_summary_of,
    "popular_kpop_audio_summary": popular_kpop_audio_summary_of,
}


def materialize_marts(spark: SparkSession, root: str, out: str, as_of: str = AS_OF) -> DataFrame:
    """Load the raw tables once, then write every mart as a new version of its own table.

    Rows are counted while writing (no second pass). A mart whose write fails
    keeps its previous version current.
    """
    tables = store_raw_tables(spark, root, f"{out.rstrip('/')}/_raw")
    counts = []
    for name, build in MARTS.items():
        seen = Observation(name)
        write_version(build(tables, as_of).observe(seen, F.count(F.lit(1)).alias("rows")),
                      f"{out.rstrip('/')}/{name}")
        counts.append((name, int(seen.get["rows"])))
    return spark.createDataFrame(counts, "mart string, rows bigint")


def build_marts(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Rebuild the marts into a fresh folder below the session's shared folder."""
    return materialize_marts(spark, root, run_dir(spark, "marts"), as_of)


# DuckDB statements computing the same marts (as_of 2024-12-31).
def _sql():
    from chartlake.plans import catalog, charts, hits
    return catalog, charts, hits


_catalog, _charts, _hits = _sql()
_AUDIO_SCALED_SQL = ("acousticness, danceability, energy, liveness, loudness / -8.0 + 0.0 AS loudness, "
                     "speechiness, tempo / 130.0 + 0.0 AS tempo, valence")
COUNTRY_WEEKLY_CHART_SUMMARY_SQL = f"""
SELECT rank, track_id, track_name, artist_names, streams, country_code, chart_date
FROM ({_charts.COUNTRY_WEEKLY_CHART_SQL}) WHERE chart_date >= DATE '2023-12-31'
"""
GLOBAL_WEEKLY_CHART_SUMMARY_SQL = f"""
SELECT rank, track_id, track_name, artist_names, streams, peak_rank, chart_date
FROM ({_charts.GLOBAL_WEEKLY_CHART_SQL}) WHERE chart_date >= DATE '2023-12-31'
"""
GLOBAL_YEARLY_CHART_SUMMARY_SQL = f"""
SELECT rank, track_id, track_name, artist_names, streams, peak_rank, CAST(chart_date AS DATE) AS chart_date
FROM ({_charts.GLOBAL_YEARLY_CHART_SQL}) WHERE CAST(chart_date AS DATE) >= DATE '2018-12-31'
"""
KPOP_ARTIST_SUMMARY_SQL = f"""
SELECT id, name, genres, popularity, followers_total FROM ({_catalog.ARTIST_DATA_SQL})
"""
KPOP_ARTIST_TRACK_CHART_SUMMARY_SQL = f"""
WITH t AS (SELECT id, replace(artists[1].id, '"', '') AS artist_id, name FROM ({_catalog.TRACK_DATA_SQL})),
a AS ({_catalog.ARTIST_DATA_SQL}),
c AS (SELECT rank, track_id, track_name, artist_names, streams, peak_rank, CAST(chart_date AS DATE) AS chart_date
        FROM ({_charts.GLOBAL_YEARLY_CHART_SQL})
      UNION
      SELECT rank, track_id, track_name, artist_names, streams, peak_rank, chart_date
        FROM ({_charts.GLOBAL_WEEKLY_CHART_SQL}))
SELECT DISTINCT a.id, a.name, a.genres, a.followers_total, a.popularity, t.name, c.streams, c.peak_rank,
  c.rank, c.chart_date
FROM t LEFT JOIN a ON a.id = t.artist_id LEFT JOIN c ON c.track_id = t.id
"""
KPOP_AUDIO_SUMMARY_SQL = f"""
SELECT c.country_code, c.artist_names, c.track_name, {_AUDIO_SCALED_SQL.replace('acousticness', 'au.acousticness')}
FROM ({_catalog.TRACK_DATA_SQL}) t JOIN ({_catalog.AUDIO_DATA_SQL}) au ON au.id = t.id
JOIN ({_charts.COUNTRY_WEEKLY_CHART_SQL}) c ON c.track_id = t.id
"""
POPULAR_AUDIO_SUMMARY_SQL = f"""
SELECT id, {_AUDIO_SCALED_SQL} FROM ({_hits.HIT_AUDIO_SNAPSHOT_SQL})
"""
POPULAR_KPOP_AUDIO_SUMMARY_SQL = f"""
SELECT * FROM ({POPULAR_AUDIO_SUMMARY_SQL}) WHERE id IN (SELECT id FROM ({_catalog.TRACK_DATA_SQL}))
"""
