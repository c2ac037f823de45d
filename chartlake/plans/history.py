"""What each catalog crawl changed: album versions over time, and the rows every run leaves in the catalog tables.

All crawls are worked out in one plan. Each table's state after a run depends only on the latest crawl of its
inputs by then, so runs are joined to crawls instead of loading the tables run by run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlake.plans.catalog import (album_data_load, audio_data_load, feature_entries, is_kpop, kpop_artist_docs,
                                     release_date, shred_artists, track_data_load)
from chartlake.schemas import LANDED
from chartlake.session import run_dir
from chartlake.sinks.files import land_json
from chartlake.sinks.tables import load_append, load_replace
from chartlake.sources.files import scan_json
from chartlake.sources.landed import read_landed


def albums_by_crawl(spark: SparkSession, root: str) -> DataFrame:
    """Album documents of every crawl, one per crawl and album, listed for an artist selected in the same crawl."""
    selected = (read_landed(spark, root, "artist_docs").filter(is_kpop())
                .select("land_date", F.col("id").alias("listed_for")).distinct())
    kept = read_landed(spark, root, "album_docs").join(selected, ["land_date", "listed_for"], "left_semi")
    state = F.struct("name", "album_type", "release_date", "total_tracks", "available_markets")
    return (kept.groupBy("land_date", "id").agg(F.max_by(state, F.struct("fetched_at", "listed_for")).alias("d"))
            .select("land_date", "id", "d.*"))


def album_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each album with the crawls between which it held.

    A version ends with the first crawl that shows the album changed or misses it; one that comes back starts anew.
    """
    crawls = read_landed(spark, root, "album_docs").select("land_date").distinct()
    by_date = Window.orderBy("land_date")  # one row per crawl
    crawls = crawls.select("land_date", F.row_number().over(by_date).alias("crawl"), F.lead("land_date").over(by_date).alias("next"))
    markets = F.array_sort(F.array_distinct(F.filter("available_markets", lambda m: m.isNotNull())))
    states = albums_by_crawl(spark, root).join(F.broadcast(crawls), "land_date").select(
        F.col("id").alias("album_id"), "crawl", "land_date", "next",
        F.struct("name", "album_type", release_date("release_date").alias("release_date"), "total_tracks",
                 markets.alias("available_markets")).alias("state"))
    album = Window.partitionBy("album_id").orderBy("crawl")
    goes_on = (F.lag("crawl").over(album) == F.col("crawl") - 1) & F.lag("state").over(album).eqNullSafe(F.col("state"))
    versions = (states.withColumn("new", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
                .withColumn("version", F.sum("new").over(album)))
    last = F.max(F.struct("crawl", "next"))
    return (versions.groupBy("album_id", "version")
            .agg(F.min("land_date").alias("valid_from"), last["next"].alias("valid_to"), F.min_by("state", "crawl").alias("state"))
            .select("album_id", "valid_from", "valid_to", "state.*"))


def catalog_runs(spark: SparkSession, root: str) -> DataFrame:
    """(run, run_date, albums, lookups, features): each run with the latest crawl of each input by its date."""
    names = {"albums": "album_docs", "lookups": "album_lookups", "features": "feature_lookups", "artists": "artist_docs"}
    dates = []
    for column, table in names.items():
        landed = read_landed(spark, root, table)
        if column == "features":
            landed = landed.filter(F.col("lookup") == "catalog")
        dates.append(landed.select(F.col("land_date").alias("run_date"), F.lit(column).alias("input")).distinct())
    by_date = Window.orderBy("run_date")  # one row per run
    present = reduce(DataFrame.unionByName, dates).groupBy("run_date").agg(
        *[F.max(F.when(F.col("input") == c, F.col("run_date"))).alias(c) for c in names])
    latest = [F.last(c, ignorenulls=True).over(by_date).alias(c) for c in ("albums", "lookups", "features")]
    return present.select("run_date", F.row_number().over(by_date).alias("run"), *latest)


def catalog_changes(spark: SparkSession, root: str) -> DataFrame:
    """Rows, added ids and removed ids of the four catalog tables after every run, from the landed documents."""
    runs = F.broadcast(catalog_runs(spark, root))
    albums = (albums_by_crawl(spark, root).select(F.col("land_date").alias("albums"), F.col("id"))
              .join(runs, "albums").select("run", "id"))
    listed = (read_landed(spark, root, "album_lookups")
              .select(F.col("land_date").alias("lookups"), F.explode("albums").alias("album"))
              .select("lookups", F.col("album.id").alias("album_id"), F.explode("album.tracks.items").alias("track"))
              .select("lookups", "album_id", F.col("track.id").alias("id")).distinct())
    tracks = (listed.join(runs, "lookups").join(albums.withColumnRenamed("id", "album_id"), ["run", "album_id"], "left_semi")
              .select("run", "id").distinct())
    features = feature_entries(read_landed(spark, root, "feature_lookups").filter(F.col("lookup") == "catalog"))
    audio = (features.select(F.col("land_date").alias("features"), F.col("f.id").alias("id")).distinct()
             .join(runs, "features").select("run", "id").join(tracks, ["run", "id"], "left_semi"))
    full = reduce(DataFrame.unionByName, [df.withColumn("table_name", F.lit(name)) for name, df in
                                          (("album_data", albums), ("track_data", tracks), ("audio_data", audio))])
    entity = Window.partitionBy("table_name", "id").orderBy("run")
    steps = full.select("table_name", "run", "id", F.lag("run").over(entity).alias("before"), F.lead("run").over(entity).alias("after"))
    arrived = steps.groupBy("table_name", "run").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("id").isNotNull() & ~F.col("before").eqNullSafe(F.col("run") - 1)).alias("added"))
    left = (steps.filter(F.col("id").isNotNull() & ~F.col("after").eqNullSafe(F.col("run") + 1))
            .groupBy("table_name", (F.col("run") + 1).alias("run")).agg(F.count("*").alias("removed")))

    # Artists are only ever appended: rows add up, and an id is new on its first day.
    daily = kpop_artist_docs(spark, root).select("id", F.col("land_date").alias("run_date"))
    first = daily.groupBy("id").agg(F.min("run_date").alias("run_date")).groupBy("run_date").agg(F.count("id").alias("added"))
    so_far = F.sum(F.coalesce("landed", F.lit(0))).over(Window.orderBy("run_date"))
    artists = (runs.join(daily.groupBy("run_date").agg(F.count("*").alias("landed")), "run_date", "left")
               .join(first, "run_date", "left")
               .select("run_date", F.lit("artist_data").alias("table_name"), so_far.alias("rows"), "added", F.lit(0).alias("removed")))
    names = F.explode(F.array(*[F.lit(n) for n in ("album_data", "track_data", "audio_data")])).alias("table_name")
    refreshed = (runs.select("run_date", "run", names).join(arrived, ["table_name", "run"], "left")
                 .join(left, ["table_name", "run"], "left").select("run_date", "table_name", "rows", "added", "removed"))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "added", "removed")]
    return artists.unionByName(refreshed).select("run_date", "table_name", *counts)


def land_catalog(spark: SparkSession, root: str, landing: str) -> None:
    """Land one JSON document per artist, album, track and audio-feature id and day; other days stay as they are."""
    land_json(read_landed(spark, root, "artist_docs").filter(is_kpop()), landing, "artist", order=["fetched_at", "query_genre"])
    land_json(read_landed(spark, root, "album_docs"), landing, "album", order=["fetched_at", "listed_for"])
    tracks = (read_landed(spark, root, "album_lookups")
              .select("land_date", "fetched_at", F.posexplode("albums").alias("album_pos", "album"))
              .select("land_date", "fetched_at", "album_pos", F.col("album.id").alias("album_id"),
                      F.posexplode("album.tracks.items").alias("pos", "track")))
    land_json(tracks.select("track.*", "album_id", "land_date", "fetched_at", "album_pos", "pos"), landing, "track",
              order=["fetched_at", "album_pos", "pos"])
    features = feature_entries(read_landed(spark, root, "feature_lookups").filter(F.col("lookup") == "catalog"))
    land_json(features.select("f.*", "land_date", "fetched_at", "pos"), landing, "audio-features", order=["fetched_at", "pos"])


def refresh_catalog(spark: SparkSession, root: str, landing: str, warehouse: str) -> DataFrame:
    """Land all catalog documents, load the four catalog tables, and report what each crawl's run changed.

    Days already in the artist table are not appended again, and the other tables are overwritten, so a second
    call changes nothing.
    """
    land_catalog(spark, root, landing)
    landed = scan_json(spark, landing, "artist", None, LANDED["artist_docs"].replace(", land_date date", ""))
    load_append(shred_artists(landed, extra=("land_date",)), f"{warehouse}/artist_data", "land_date")
    for name, load in (("album_data", album_data_load), ("track_data", track_data_load), ("audio_data", audio_data_load)):
        load_replace(load(spark, root), f"{warehouse}/{name}")
    return catalog_changes(spark, root)


def catalog_refresh(spark: SparkSession, root: str) -> DataFrame:
    """A catalog refresh into new folders below the session's shared folder."""
    work = run_dir(spark, "catalog-refresh")
    return refresh_catalog(spark, root, f"{work}/landing", f"{work}/warehouse")
