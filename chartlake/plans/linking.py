"""Links between charts, catalog and forum: who is credited, who is talked about, and where tracks arrive first."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.functions.dates import epoch_to_local
from chartlake.functions.text import clean_text, materialized, ngrams, tokens
from chartlake.plans.catalog import ALBUM_DATA_SQL, TRACK_DATA_SQL, album_data_load, primary_artist_id, track_data_load
from chartlake.plans.catalog_analytics import ARTIST_LATEST_SQL, artist_latest
from chartlake.plans.charts import (COUNTRY_WEEKLY_CHART_SQL, GLOBAL_WEEKLY_CHART_SQL, GLOBAL_YEARLY_CHART_SQL,
                                    country_weekly_chart_load, global_weekly_chart_load, global_yearly_chart_load)
from chartlake.plans.forum import FORUM_TZ, drop_tombstones
from chartlake.sources.landed import read_landed

#: Days before a release, and from it on, that are compared.
IMPACT_DAYS = 56


def plain_name(name: Column | str) -> Column:
    """A name without quotes, in lower case, with single spaces."""
    bare = F.lower(F.translate(name, "\"'", ""))
    return F.btrim(F.regexp_replace(bare, r"(?U)\s+", " "))


def chart_credit_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Each artist named in a chart credit with the catalog artist it means.

    Artists that the catalog credits on the same track come first; only a name that none of them has is looked up
    among all catalog artists. A name with several candidates stays open, and their number says so.
    """
    loads = (global_weekly_chart_load, country_weekly_chart_load, global_yearly_chart_load)
    charted = reduce(DataFrame.unionByName, [load(spark, root).select("track_id", "artist_names") for load in loads]).distinct()
    credits = (charted.select("track_id", F.explode(F.split("artist_names", ", ")).alias("piece"))
               .select("track_id", plain_name("piece").alias("credit"))
               .filter("track_id is not null and credit <> ''").distinct())

    def candidates(named: DataFrame, keys: list[str], source: str) -> DataFrame:
        return (named.filter("id is not null and credit <> ''").groupBy(*keys)
                .agg(F.count_distinct("id").alias(f"{source}_count"), F.min("id").alias(f"{source}_artist")))

    on_track = (track_data_load(spark, root).select(F.col("id").alias("track_id"), F.explode("artists").alias("a"))
                .select("track_id", F.col("a.id").alias("id"), plain_name("a.name").alias("credit")))
    in_catalog = artist_latest(spark, root).select("id", plain_name("name").alias("credit"))
    found = (credits.join(candidates(on_track, ["track_id", "credit"], "track"), ["track_id", "credit"], "left")
             .join(candidates(in_catalog, ["credit"], "catalog"), "credit", "left"))
    count = F.coalesce("track_count", "catalog_count", F.lit(0))
    matched = F.when(F.col("track_count").isNotNull(), "track").when(F.col("catalog_count").isNotNull(), "catalog")
    return found.select("track_id", "credit", F.when(count == 1, F.coalesce("track_artist", "catalog_artist")).alias("artist_id"),
                        count.cast("bigint").alias("candidates"), matched.alias("matched_by"))


def market_lead_lag(spark: SparkSession, root: str) -> DataFrame:
    """For each pair of countries, which of them charted their shared catalog tracks first, and by how many days."""
    entered = (country_weekly_chart_load(spark, root).groupBy("track_id", "country_code").agg(F.min("chart_date").alias("entry"))
               .join(track_data_load(spark, root).select(F.col("id").alias("track_id")), "track_id", "left_semi"))
    a = entered.select("track_id", F.col("country_code").alias("country_a"), F.col("entry").alias("entry_a"))
    b = entered.select("track_id", F.col("country_code").alias("country_b"), F.col("entry").alias("entry_b"))
    # A track enters at most as many countries as there are markets, so its pairs are few.
    lag = F.date_diff("entry_b", "entry_a")
    return (a.join(b, "track_id").filter("country_a < country_b").groupBy("country_a", "country_b")
            .agg(F.count("*").alias("tracks"), F.count_if(lag > 0).alias("a_first"), F.count_if(lag < 0).alias("b_first"),
                 F.count_if(lag == 0).alias("same_date"), F.avg(lag).alias("mean_lag_days")))


def week_end(date: Column | str) -> Column:
    """The Thursday on or after a date, which names its chart week."""
    return F.date_add(date, F.pmod(F.lit(5) - F.dayofweek(date), F.lit(7)))


def naming_comments(comments: DataFrame, artists: DataFrame) -> DataFrame:
    """(comment_id, artist_id): the artists whose name occurs in a comment as a run of whole words."""
    names = (artists.select(F.col("id").alias("artist_id"), tokens(clean_text("name")).alias("t")).filter(F.size("t") > 0)
             .select("artist_id", F.size("t").alias("k"), F.array_join("t", " ").alias("gram")))
    lengths = sorted(r["k"] for r in names.select("k").distinct().collect())  # a few: words in a name
    if not lengths:
        return comments.sparkSession.createDataFrame([], "comment_id string, artist_id string")
    words = materialized(comments.select("comment_id", "body"), tokens(clean_text("body")), "t").select("comment_id", "t")
    grams = words.select("comment_id", F.explode(F.array_distinct(F.concat(*[ngrams(F.col("t"), k) for k in lengths]))).alias("gram"))
    return grams.join(names, "gram").select("comment_id", "artist_id").distinct()


def dated_mentions(spark: SparkSession, root: str, artists: DataFrame) -> DataFrame:
    """(artist_id, day) for each comment that names an artist, on the day it was written, however often it was fetched."""
    comments = drop_tombstones(read_landed(spark, root, "forum_comments")).filter("body is not null")
    written = comments.groupBy("comment_id").agg(F.min("created").alias("created"))
    return (naming_comments(comments.select("comment_id", "body").distinct(), artists).join(written, "comment_id")
            .select("artist_id", F.to_date(epoch_to_local("created", FORUM_TZ)).alias("day")))


def artist_buzz_by_week(spark: SparkSession, root: str) -> DataFrame:
    """Comments that name each K-pop artist and the artist's global streams, week by week.

    A comment counts once, in the week it was written, however often it was fetched.
    """
    artists = artist_latest(spark, root).select("id", "name")
    talk = dated_mentions(spark, root, artists).select(
        "artist_id", week_end("day").alias("week_end"), F.lit(1).alias("comments"), F.lit(0).cast("bigint").alias("streams"))
    own = track_data_load(spark, root).select(F.col("id").alias("track_id"), primary_artist_id().alias("artist_id"))
    charted = (global_weekly_chart_load(spark, root).join(own, "track_id")
               .join(artists.select(F.col("id").alias("artist_id")), "artist_id", "left_semi")
               .select("artist_id", week_end("chart_date").alias("week_end"), F.lit(0).alias("comments"), "streams"))
    return (talk.unionByName(charted).groupBy("artist_id", "week_end")
            .agg(F.sum("comments").alias("comments"), F.coalesce(F.sum("streams"), F.lit(0)).alias("streams")))


def comeback_impact(spark: SparkSession, root: str) -> DataFrame:
    """What each release day of an artist does for the artist's earlier songs and for the talk about the artist.

    Streams are means over the global weekly charts of the eight weeks before and after, in which a chart without such
    a song counts as 0; they are null if a period has no chart. Comments are counted in the same periods.
    """
    artists = artist_latest(spark, root).select("id", "name")
    albums = album_data_load(spark, root).select("id", "release_date", "release_date_precision", primary_artist_id().alias("artist_id"))
    releases = (albums.filter("release_date is not null and release_date_precision = 'day'")
                .join(artists.select(F.col("id").alias("artist_id")), "artist_id", "left_semi")
                .select("artist_id", "release_date").distinct())
    # One row for each day around a release, so that all that follows joins on equal days.
    around = F.explode(F.sequence(F.date_sub("release_date", IMPACT_DAYS), F.date_add("release_date", IMPACT_DAYS - 1)))
    days = releases.select("artist_id", "release_date", around.alias("day"))
    is_after = F.col("day") >= F.col("release_date")

    chart = global_weekly_chart_load(spark, root)
    periods = (releases.select("release_date").distinct().select("release_date", around.alias("day"))
               .join(chart.select(F.col("chart_date").alias("day")).distinct(), "day")
               .groupBy("release_date").agg(F.count_if(~is_after).alias("charts_before"), F.count_if(is_after).alias("charts_after")))
    tracks = (track_data_load(spark, root).select(F.col("id").alias("track_id"), "album_id", primary_artist_id().alias("artist_id"))
              .join(albums.select(F.col("id").alias("album_id"), F.col("release_date").alias("released")), "album_id"))
    charted = (chart.join(tracks, "track_id").groupBy("artist_id", "released", F.col("chart_date").alias("day"))
               .agg(F.sum("streams").alias("streams")))
    streams = (days.join(charted, ["artist_id", "day"]).filter("released < release_date").groupBy("artist_id", "release_date")
               .agg(F.sum(F.when(~is_after, F.col("streams"))).alias("sum_before"), F.sum(F.when(is_after, F.col("streams"))).alias("sum_after")))
    talk = (days.join(dated_mentions(spark, root, artists).groupBy("artist_id", "day").count(), ["artist_id", "day"])
            .groupBy("artist_id", "release_date")
            .agg(F.sum(F.when(~is_after, F.col("count"))).alias("comments_before"), F.sum(F.when(is_after, F.col("count"))).alias("comments_after")))
    sides = ("before", "after")
    mean = lambda side: F.when(F.col(f"charts_{side}") > 0, F.coalesce(f"sum_{side}", F.lit(0)) / F.col(f"charts_{side}"))
    return (releases.join(periods, "release_date", "left").join(streams, ["artist_id", "release_date"], "left")
            .join(talk, ["artist_id", "release_date"], "left")
            .select("artist_id", "release_date", *[mean(side).alias(f"streams_{side}") for side in sides],
                    *[F.coalesce(f"comments_{side}", F.lit(0)).alias(f"comments_{side}") for side in sides]))


def market_release_reach(spark: SparkSession, root: str) -> DataFrame:
    """For each album, the countries where its tracks charted, apart by whether the album is available there."""
    tracks = track_data_load(spark, root).select("album_id", F.col("id").alias("track_id"))
    charted = (country_weekly_chart_load(spark, root).select("track_id", "country_code").distinct().join(tracks, "track_id")
               .groupBy("album_id").agg(F.array_sort(F.collect_set("country_code")).alias("countries")))
    markets = F.array_distinct(F.filter(F.coalesce("available_markets", F.array()), lambda m: m.isNotNull()))
    albums = album_data_load(spark, root).select(F.col("id").alias("album_id"), "name", markets.alias("markets"))
    countries = F.coalesce("countries", F.array().cast("array<string>"))
    return albums.join(charted, "album_id", "left").select(
        "album_id", "name", F.size("markets").cast("bigint").alias("available_markets"),
        F.filter(countries, lambda c: F.array_contains("markets", c)).alias("charted_available"),
        F.filter(countries, lambda c: ~F.array_contains("markets", c)).alias("charted_unavailable"))


# DuckDB statements of the same results.
def _plain_sql(name: str) -> str:
    return f"trim(regexp_replace(lower(translate({name}, '\"''', '')), '[\\s\\x{{00A0}}\\x{{2000}}-\\x{{200A}}\\x{{3000}}]+', ' ', 'g'))"


CHART_CREDIT_RESOLUTION_SQL = f"""
WITH charted AS (
  SELECT track_id, artist_names FROM ({GLOBAL_WEEKLY_CHART_SQL}) UNION
  SELECT track_id, artist_names FROM ({COUNTRY_WEEKLY_CHART_SQL}) UNION
  SELECT track_id, artist_names FROM ({GLOBAL_YEARLY_CHART_SQL})),
credits AS (SELECT DISTINCT track_id, {_plain_sql("piece")} AS credit
            FROM (SELECT track_id, unnest(string_split(artist_names, ', ')) AS piece FROM charted WHERE track_id IS NOT NULL)),
on_track AS (SELECT DISTINCT track_id, a.id AS id, {_plain_sql("a.name")} AS credit
             FROM (SELECT id AS track_id, unnest(artists) AS a FROM ({TRACK_DATA_SQL})) WHERE a.id IS NOT NULL),
known AS (SELECT id, {_plain_sql("name")} AS credit FROM ({ARTIST_LATEST_SQL})),
found AS (SELECT track_id, credit,
            (SELECT list(id) FROM on_track t WHERE t.track_id = c.track_id AND t.credit = c.credit) AS here,
            (SELECT list(id) FROM known k WHERE k.credit = c.credit) AS anywhere
          FROM credits c WHERE credit <> '')
SELECT track_id, credit, CASE WHEN len(coalesce(here, anywhere)) = 1 THEN coalesce(here, anywhere)[1] END AS artist_id,
  coalesce(len(coalesce(here, anywhere)), 0) AS candidates,
  CASE WHEN here IS NOT NULL THEN 'track' WHEN anywhere IS NOT NULL THEN 'catalog' END AS matched_by
FROM found
"""
MARKET_LEAD_LAG_SQL = f"""
WITH e AS (SELECT track_id, country_code, min(chart_date) AS entry FROM ({COUNTRY_WEEKLY_CHART_SQL})
           WHERE track_id IN (SELECT id FROM ({TRACK_DATA_SQL})) GROUP BY ALL)
SELECT a.country_code AS country_a, b.country_code AS country_b, count(*) AS tracks,
  count(*) FILTER (WHERE a.entry < b.entry) AS a_first, count(*) FILTER (WHERE b.entry < a.entry) AS b_first,
  count(*) FILTER (WHERE a.entry = b.entry) AS same_date, avg(b.entry - a.entry) AS mean_lag_days
FROM e a JOIN e b ON a.track_id = b.track_id AND a.country_code < b.country_code GROUP BY ALL
"""
MARKET_RELEASE_REACH_SQL = f"""
WITH c AS (SELECT DISTINCT album_id, country_code FROM ({COUNTRY_WEEKLY_CHART_SQL}) JOIN ({TRACK_DATA_SQL}) t ON track_id = t.id),
a AS (SELECT id AS album_id, name, list_distinct(coalesce(available_markets, [])) AS markets FROM ({ALBUM_DATA_SQL}))
SELECT album_id, name, len(markets) AS available_markets,
  coalesce(list_sort(list(country_code) FILTER (WHERE list_contains(markets, country_code))), []) AS charted_available,
  coalesce(list_sort(list(country_code) FILTER (WHERE NOT list_contains(markets, country_code))), []) AS charted_unavailable
FROM a LEFT JOIN c USING (album_id) GROUP BY ALL
"""
