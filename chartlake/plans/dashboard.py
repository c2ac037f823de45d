"""Dashboard analyses over the marts: streaming overviews, country preferences,
audio profiles and artist chart history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlake.functions.audio import AUDIO_8, scaled_audio
from chartlake.operators.topk import top_k_per_group
from chartlake.plans.catalog import artist_data_load, audio_data_load, primary_artist_id, track_data_load
from chartlake.plans.hits import hit_audio_snapshot
from chartlake.plans.marts import (AS_OF, country_weekly_chart_summary, global_weekly_chart_summary,
                                   kpop_artist_track_chart_summary, kpop_audio_summary)

TOP_K = 10


def streams_by_week(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Entries, distinct tracks and total streams per global chart week, last year."""
    return global_weekly_chart_summary(spark, root, as_of).groupBy("chart_date").agg(
        F.count("*").alias("entries"), F.count_distinct("track_id").alias("tracks"),
        F.sum("streams").alias("total_streams"))


def streams_by_country(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Chart weeks, distinct tracks and total streams per country, last year."""
    return country_weekly_chart_summary(spark, root, as_of).groupBy("country_code").agg(
        F.count_distinct("chart_date").alias("weeks"), F.count_distinct("track_id").alias("tracks"),
        F.sum("streams").alias("total_streams"))


def streams_by_track(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Weeks charted, total streams, best rank and latest name per track, last year."""
    weekly = (global_weekly_chart_summary(spark, root, as_of).filter(F.col("track_id").isNotNull())
              .groupBy("track_id", "chart_date").agg(
                  F.sum("streams").alias("streams"), F.min("rank").alias("rank"),
                  F.min("track_name").alias("track_name")))
    return weekly.groupBy("track_id").agg(
        F.max_by("track_name", "chart_date").alias("track_name"),
        F.count("*").alias("weeks"), F.sum("streams").alias("total_streams"),
        F.min("rank").alias("best_rank"))


def _top_groups(summary: DataFrame, keys: list[str]) -> DataFrame:
    counts = summary.groupBy("country_code", *keys).agg(F.count("*").alias("appearances"))
    order = [F.col("appearances").desc()] + [F.col(k).asc_nulls_last() for k in keys]
    ranked = top_k_per_group(counts, ["country_code"], order, TOP_K)
    return ranked.select("country_code", F.col("position").cast("int").alias("position"), *keys,
                         "appearances")


def country_top_artists(spark: SparkSession, root: str) -> DataFrame:
    """Per country, the ten artist credits with most K-pop chart appearances."""
    return _top_groups(kpop_audio_summary(spark, root), ["artist_names"])


def country_top_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Per country, the ten K-pop tracks (name and credits) with most chart appearances."""
    return _top_groups(kpop_audio_summary(spark, root), ["track_name", "artist_names"])


def country_audio_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per country, mean scaled audio features of charting K-pop, weighted by appearances."""
    return kpop_audio_summary(spark, root).groupBy("country_code").agg(
        F.count("*").alias("appearances"), *[F.avg(c).alias(c) for c in AUDIO_8])


def _ranked_appearances(spark: SparkSession, root: str) -> DataFrame:
    return kpop_artist_track_chart_summary(spark, root).filter(
        F.col("artist_id").isNotNull() & F.col("rank").isNotNull())


def artist_best_rank(spark: SparkSession, root: str) -> DataFrame:
    """Best global rank of each artist and the first date it was reached."""
    per_rank = (_ranked_appearances(spark, root).groupBy("artist_id", "rank")
                .agg(F.min("chart_date").alias("first_reached")))
    return per_rank.groupBy("artist_id").agg(
        F.min("rank").alias("best_rank"), F.min_by("first_reached", "rank").alias("first_reached"))


def artist_rank_trend(spark: SparkSession, root: str) -> DataFrame:
    """Best rank per artist and chart date, with the change since the previous date."""
    daily = (_ranked_appearances(spark, root).filter(F.col("chart_date").isNotNull())
             .groupBy("artist_id", "chart_date").agg(F.min("rank").alias("best_rank")))
    prev = F.lag("best_rank").over(Window.partitionBy("artist_id").orderBy("chart_date"))
    return (daily.withColumn("previous_best", prev)
            .withColumn("change", F.col("previous_best") - F.col("best_rank")))


def artist_chart_share(spark: SparkSession, root: str) -> DataFrame:
    """Per global weekly chart, each catalog artist's streams and share of the chart's streams.

    A track counts for the artist credited first on it in the catalog. Only
    artists with at least one charting track that week appear.
    """
    from chartlake.plans.charts import global_weekly_chart_load

    chart = global_weekly_chart_load(spark, root)
    totals = chart.groupBy("chart_date").agg(F.sum("streams").alias("chart_streams"))
    owners = (track_data_load(spark, root)
              .select(F.col("id").alias("track_id"), primary_artist_id("artists").alias("artist_id"))
              .filter(F.col("artist_id").isNotNull()))
    per_artist = (chart.join(owners, "track_id").groupBy("chart_date", "artist_id").agg(
        F.count_distinct("track_id").alias("tracks"),
        F.coalesce(F.sum("streams"), F.lit(0)).cast("bigint").alias("streams")))
    return (per_artist.join(totals, "chart_date")
            .select("chart_date", "artist_id", "tracks", "streams",
                    F.when(F.col("chart_streams") != 0, F.col("streams") / F.col("chart_streams")).alias("share")))


COHORTS = ["global_hits", "kpop_hits", "kpop_charting"]


def cohort_audio_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Mean scaled audio features of global hits, K-pop hits and charting K-pop."""
    snapshots = hit_audio_snapshot(spark, root)
    latest = (snapshots.groupBy("id")
              .agg(F.max_by(F.struct(*scaled_audio()), "recorded_at").alias("f"))
              .select("id", "f.*"))
    ids = track_data_load(spark, root).select("id")
    cohorts = (latest.withColumn("cohort", F.lit(COHORTS[0])).drop("id")
               .unionByName(latest.join(ids, "id", "left_semi").withColumn("cohort", F.lit(COHORTS[1])).drop("id"))
               .unionByName(kpop_audio_summary(spark, root).select(*AUDIO_8).withColumn("cohort", F.lit(COHORTS[2]))))
    long = cohorts.unpivot("cohort", AUDIO_8, "feature", "value")
    stats = long.groupBy("cohort", "feature").agg(F.count("*").alias("members"), F.avg("value").alias("mean"))
    grid = (spark.range(1).select(F.explode(F.array(*[F.lit(c) for c in COHORTS])).alias("cohort"))
            .select("cohort", F.explode(F.array(*[F.lit(f) for f in AUDIO_8])).alias("feature")))
    return (grid.join(stats, ["cohort", "feature"], "left")
            .select("cohort", "feature", F.coalesce("members", F.lit(0)).cast("bigint").alias("members"), "mean"))


def artist_audio_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per artist, mean scaled audio features of the tracks it is credited first on."""
    artists = artist_data_load(spark, root).select(F.col("id").alias("artist_id")).distinct()
    tracks = track_data_load(spark, root).select("id", primary_artist_id("artists").alias("artist_id"))
    audio = audio_data_load(spark, root).select("id", *scaled_audio())
    return (tracks.join(audio, "id").join(artists, "artist_id", "left_semi")
            .groupBy("artist_id").agg(F.count("*").alias("tracks"), *[F.avg(c).alias(c) for c in AUDIO_8]))


# DuckDB statements computing the same analyses.
def _marts():
    from chartlake.plans import catalog, hits, marts
    return catalog, hits, marts


_catalog, _hits, _m = _marts()
_AVG8 = ", ".join(f"avg({c})" for c in AUDIO_8)
STREAMS_BY_WEEK_SQL = f"""
SELECT chart_date, count(*), count(DISTINCT track_id), sum(streams)
FROM ({_m.GLOBAL_WEEKLY_CHART_SUMMARY_SQL}) GROUP BY chart_date
"""
STREAMS_BY_COUNTRY_SQL = f"""
SELECT country_code, count(DISTINCT chart_date), count(DISTINCT track_id), sum(streams)
FROM ({_m.COUNTRY_WEEKLY_CHART_SUMMARY_SQL}) GROUP BY country_code
"""
STREAMS_BY_TRACK_SQL = f"""
WITH w AS (SELECT * FROM ({_m.GLOBAL_WEEKLY_CHART_SUMMARY_SQL}) WHERE track_id IS NOT NULL),
l AS (SELECT track_id, min(track_name) AS track_name FROM w
      WHERE (track_id, chart_date) IN (SELECT (track_id, max(chart_date)) FROM w GROUP BY track_id) GROUP BY track_id)
SELECT track_id, l.track_name, count(DISTINCT chart_date), sum(streams), min(rank)
FROM w JOIN l USING (track_id) GROUP BY track_id, l.track_name
"""
COUNTRY_TOP_ARTISTS_SQL = f"""
SELECT country_code, CAST(row_number() OVER (PARTITION BY country_code ORDER BY n DESC, artist_names ASC NULLS LAST) AS INT) AS p,
  artist_names, n
FROM (SELECT country_code, artist_names, count(*) AS n FROM ({_m.KPOP_AUDIO_SUMMARY_SQL}) GROUP BY ALL)
QUALIFY p <= 10
"""
COUNTRY_TOP_TRACKS_SQL = f"""
SELECT country_code, CAST(row_number() OVER (PARTITION BY country_code
    ORDER BY n DESC, track_name ASC NULLS LAST, artist_names ASC NULLS LAST) AS INT) AS p, track_name, artist_names, n
FROM (SELECT country_code, track_name, artist_names, count(*) AS n FROM ({_m.KPOP_AUDIO_SUMMARY_SQL}) GROUP BY ALL)
QUALIFY p <= 10
"""
COUNTRY_AUDIO_PROFILE_SQL = f"""
SELECT country_code, count(*), {_AVG8} FROM ({_m.KPOP_AUDIO_SUMMARY_SQL}) GROUP BY country_code
"""
_RANKED_SQL = f"SELECT * FROM ({_m.KPOP_ARTIST_TRACK_CHART_SUMMARY_SQL}) WHERE id IS NOT NULL AND rank IS NOT NULL"
ARTIST_BEST_RANK_SQL = f"""
WITH r AS ({_RANKED_SQL}), b AS (SELECT id, min(rank) AS best FROM r GROUP BY id)
SELECT b.id, b.best, min(r.chart_date) FROM b JOIN r ON r.id = b.id AND r.rank = b.best GROUP BY b.id, b.best
"""
ARTIST_RANK_TREND_SQL = f"""
WITH d AS (SELECT id, chart_date, min(rank) AS best FROM ({_RANKED_SQL}) WHERE chart_date IS NOT NULL GROUP BY ALL)
SELECT id, chart_date, best, lag(best) OVER w, lag(best) OVER w - best FROM d
WINDOW w AS (PARTITION BY id ORDER BY chart_date)
"""
_UNPIVOT = " UNION ALL ".join(
    f"SELECT cohort, '{f}' AS feature, {f} AS value FROM u" for f in AUDIO_8)
COHORT_AUDIO_COMPARISON_SQL = f"""
WITH g AS (SELECT id, {_m._AUDIO_SCALED_SQL} FROM ({_hits.HIT_AUDIO_SNAPSHOT_SQL})
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY recorded_at DESC) = 1),
u AS (SELECT 'global_hits' AS cohort, * EXCLUDE (id) FROM g
      UNION ALL SELECT 'kpop_hits', * EXCLUDE (id) FROM g WHERE id IN (SELECT id FROM ({_catalog.TRACK_DATA_SQL}))
      UNION ALL SELECT 'kpop_charting', {', '.join(AUDIO_8)} FROM ({_m.KPOP_AUDIO_SUMMARY_SQL})),
v AS ({_UNPIVOT}),
grid AS (SELECT * FROM (VALUES ('global_hits'), ('kpop_hits'), ('kpop_charting')) c(cohort),
         (VALUES {', '.join(f"('{f}')" for f in AUDIO_8)}) f(feature))
SELECT grid.cohort, grid.feature, count(v.cohort), avg(v.value)
FROM grid LEFT JOIN v USING (cohort, feature) GROUP BY ALL
"""
ARTIST_AUDIO_PROFILE_SQL = f"""
WITH t AS (SELECT id, replace(artists[1].id, '"', '') AS artist_id FROM ({_catalog.TRACK_DATA_SQL})),
au AS (SELECT id, {_m._AUDIO_SCALED_SQL} FROM ({_catalog.AUDIO_DATA_SQL}))
SELECT artist_id, count(*), {_AVG8} FROM t JOIN au USING (id)
WHERE artist_id IN (SELECT id FROM ({_catalog.ARTIST_DATA_SQL})) GROUP BY artist_id
"""
ARTIST_CHART_SHARE_SQL = f"""
WITH c AS ({_m._charts.GLOBAL_WEEKLY_CHART_SQL}),
t AS (SELECT id AS track_id, replace(artists[1].id, '"', '') AS artist_id FROM ({_catalog.TRACK_DATA_SQL})
      WHERE artists[1].id IS NOT NULL),
tot AS (SELECT chart_date, sum(streams) AS s FROM c GROUP BY chart_date),
a AS (SELECT chart_date, artist_id, count(DISTINCT c.track_id) AS tracks, coalesce(sum(streams), 0) AS streams
      FROM c JOIN t USING (track_id) GROUP BY ALL)
SELECT a.chart_date, artist_id, tracks, streams, CASE WHEN tot.s <> 0 THEN streams / tot.s END
FROM a JOIN tot USING (chart_date)
"""
